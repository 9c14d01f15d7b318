"""Raw landing text files as streams: a line table, a quarantine and live reports.

The file source remembers in its checkpoint which files it has read, and it
reads a file in one micro-batch.  Every output is written to a folder of its
micro-batch, which a repeated batch overwrites.  A stop and restart therefore
loads no line twice, and a line keeps its number.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions import reports, rules
from eventlens.operators.ranking import top_n_per_window
from eventlens.sources import behavior_csv
from eventlens.sources.text import line_position, number_lines, without_line_break
from eventlens.streaming.rankings import hot_urls_stream, window_counts
from eventlens.streaming.sinks import batch_folder_writer, read_batch_folders, start

LINE_TABLE_SCHEMA = "source string, file_name string, line_no int, value string"
REPORT_SCHEMA = "window_end timestamp, report string"


def text_stream(spark: SparkSession, landing: str, name_column: str | None = None,
                files_per_batch: int | None = None) -> DataFrame:
    """Lines of text files as they arrive; only a line feed ends a line.

    A line's file name is its path, or the value of the partition column
    ``name_column`` where the landing folder is partitioned by one.
    """
    schema = "value string" if name_column is None else f"value string, {name_column} string"
    reader = spark.readStream.schema(schema).option("lineSep", "\n")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(landing).select(*line_position(None if name_column is None else F.col(name_column)), "value")


def load_line_table(lines: DataFrame, source: str, table: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Append every line of a text stream to the part ``source`` of a line table, numbered within its file.

    One carriage return before the line feed is dropped; all else stays as written.
    """
    def numbered(batch: DataFrame) -> DataFrame:
        return number_lines(batch).select("file_name", "line_no", without_line_break(F.col("value")).alias("value"))

    return start(lines, checkpoint, batch_writer=batch_folder_writer(f"{table}/source={source}", numbered),
                 trigger=trigger)


def read_line_table(spark: SparkSession, table: str) -> DataFrame:
    """``(source, file_name, line_no, value)`` of all lines loaded so far."""
    rows = spark.read.schema(LINE_TABLE_SCHEMA).option("basePath", table).parquet(f"{table}/source=*/batch_id=*")
    return rows.select("source", "file_name", "line_no", "value")


def start_quarantine(lines: DataFrame, parser, path: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Write the malformed lines of a text stream with file name, line number and reason.

    ``parser`` maps line records to parsed ones with a ``reason``, as
    ``parse_behavior_lines`` and ``parse_access_log`` do.
    """
    def rejected(batch: DataFrame) -> DataFrame:
        return behavior_csv.rejected_rows(parser(number_lines(batch)))

    return start(lines, checkpoint, batch_writer=batch_folder_writer(path, rejected), trigger=trigger)


def start_live_report(counts: DataFrame, key: str, n: int, sink: str, checkpoint: str, key_label: str,
                      count_label: str, show: Callable[[str], None] = print, trigger: dict | None = None,
                      state_partitions: int | None = None) -> StreamingQuery:
    """Report the top ``n`` keys of each window in the micro-batch that closes the window.

    Reports are written first and then shown one after another in time order;
    ``show`` prints them by default.  A batch repeated after a failure
    overwrites its reports, so the table holds each window once.
    """
    def report(batch: DataFrame, batch_id: int) -> None:
        ranked = top_n_per_window(batch, key, n)
        folder = f"{sink}/batch_id={batch_id}"
        reports.ranking_report(ranked, key, key_label=key_label, count_label=count_label).write.mode(
            "overwrite").parquet(folder)
        written = batch.sparkSession.read.schema(REPORT_SCHEMA).parquet(folder)
        for row in written.orderBy("window_end").toLocalIterator():
            show(row.report)

    return start(counts, checkpoint, batch_writer=report, trigger=trigger, state_partitions=state_partitions)


def start_hot_items_report(lines: DataFrame, sink: str, checkpoint: str, size="1 hour", slide="5 minutes", n: int = 3,
                           delay="0 seconds", **options) -> StreamingQuery:
    """Live report of the most viewed items from behaviour CSV lines.

    Time ascends: a window closes as soon as a later view has been read.
    """
    rows = behavior_csv.valid_rows(behavior_csv.parse_behavior_lines(lines.select("value")))
    views = rows.filter(rules.is_view("behavior")).select("item_id", "ts")
    return start_live_report(window_counts(views, "item_id", size, slide, delay, n=n), "item_id", n, sink, checkpoint,
                             reports.ITEM_LABEL, reports.ITEM_VIEWS_LABEL, **options)


def start_hot_urls_report(lines: DataFrame, sink: str, checkpoint: str, size="10 minutes", slide="5 seconds",
                          n: int = 5, delay="5 seconds", **options) -> StreamingQuery:
    """Live report of the most requested URLs from access-log lines, tolerating ``delay`` of disorder."""
    counts = hot_urls_stream(lines.select("value"), size, slide, delay, n)
    return start_live_report(counts, "url", n, sink, checkpoint, reports.URL_LABEL, reports.URL_VIEWS_LABEL, **options)


def read_reports(spark: SparkSession, sink: str) -> DataFrame:
    """``(window_end, report)`` of every window reported so far."""
    return read_batch_folders(spark, sink, REPORT_SCHEMA).select("window_end", "report")
