"""Incremental loads of landing files into day-partitioned tables.

A file-stream source records in its checkpoint which landing files it has
read, and the Parquet file sink records which output files each micro-batch
committed; together they make a load that is stopped midway and re-run add
no line twice.  Valid lines go to the table and malformed lines to a
quarantine, each through its own query over the same landing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import utc_day
from eventlens.sources import access_log, behavior_csv
from eventlens.sources.tables import LINES_SCHEMA
from eventlens.streaming.sinks import start

BEHAVIOR_TABLE_COLUMNS = ["line_id", "user_id", "item_id", "category_id", "behavior", "ts", "day"]
ACCESS_TABLE_COLUMNS = ["line_id", "ip", "user_id", "ts", "method", "url", "day"]


def landing_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Line records ``(line_id, file_name, line_no, value)`` from Parquet landing files, as a stream."""
    reader = spark.readStream.schema(LINES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _load(spark: SparkSession, lines: DataFrame, parse, columns: list[str], table: str, quarantine: str,
          checkpoints: str, trigger: dict | None) -> None:
    parsed = parse.parse(lines)
    rows = parse.valid_rows(parsed).withColumn("day", utc_day(F.col("ts"))).select(*columns)
    first = start(rows, f"{checkpoints}/table", path=table, partition_by=["day"], trigger=trigger)
    second = start(parse.rejected_rows(parsed), f"{checkpoints}/quarantine", path=quarantine, trigger=trigger)
    first.awaitTermination()
    second.awaitTermination()


class _BehaviorRules:
    parse = staticmethod(behavior_csv.parse_behavior_lines)
    valid_rows = staticmethod(behavior_csv.valid_rows)
    rejected_rows = staticmethod(behavior_csv.rejected_rows)


class _AccessRules:
    parse = staticmethod(access_log.parse_access_log)
    valid_rows = staticmethod(access_log.valid_rows)
    rejected_rows = staticmethod(access_log.rejected_rows)


def load_behavior_lines(spark: SparkSession, landing: str, table: str, quarantine: str, checkpoints: str,
                        files_per_batch: int | None = None, trigger: dict | None = None) -> None:
    """Load every landing file not loaded before into the behaviour table, then stop."""
    _load(spark, landing_stream(spark, landing, files_per_batch), _BehaviorRules, BEHAVIOR_TABLE_COLUMNS,
          table, quarantine, checkpoints, trigger)


def load_access_log_lines(spark: SparkSession, landing: str, table: str, quarantine: str, checkpoints: str,
                          files_per_batch: int | None = None, trigger: dict | None = None) -> None:
    """Load every log file not loaded before into the request table, then stop."""
    _load(spark, landing_stream(spark, landing, files_per_batch), _AccessRules, ACCESS_TABLE_COLUMNS,
          table, quarantine, checkpoints, trigger)


def read_loaded(spark: SparkSession, table: str, columns: list[str]) -> DataFrame:
    """The committed content of a loaded table (the sink's log hides uncommitted files)."""
    return spark.read.parquet(table).select(*columns)
