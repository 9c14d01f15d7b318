"""Raw landing text as line records ``(line_id, file_name, line_no, value)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """Read text files, one row per line, numbered within each file; only a line feed ends a line."""
    return number_lines(spark.read.text(path, lineSep="\n").select(*line_position(), "value"))


def line_position(file_name: Column | None = None) -> list[Column]:
    """The file and the input split that a line was read from, for ``number_lines``."""
    name = F.col("_metadata.file_path") if file_name is None else file_name
    return [name.alias("file_name"), F.col("_metadata.file_block_start").alias("_block")]


def number_lines(lines: DataFrame) -> DataFrame:
    """Line records ``(line_id, file_name, line_no, value)`` from ``(file_name, _block, value)`` just read from files.

    ``line_id`` rises in file order within each input split; ``line_no`` is the
    1-based position of the line in its file.  Lines are counted per input
    split (file and block start); a prefix sum over the splits of each file,
    one small row per split, gives each split's first line number, so no file
    is ever gathered into one task.
    """
    lines = lines.select(F.monotonically_increasing_id().alias("line_id"), "file_name", "_block", "value")
    splits = lines.groupBy("file_name", "_block").agg(F.count(F.lit(1)).alias("_lines"),
                                                      F.min("line_id").alias("_first_id"))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    line_no = (F.col("line_id") - F.col("_first_id") + F.col("_before") + F.lit(1)).cast("int")
    return lines.join(splits, ["file_name", "_block"]).select("line_id", "file_name", line_no.alias("line_no"),
                                                              "value")


def without_line_break(value: Column) -> Column:
    """Drop one trailing carriage return (``\\z`` anchors at the very end of the text)."""
    return F.regexp_replace(value, "\\r\\z", "")


def integer_text(token: Column) -> Column:
    """True when ``token`` is an ASCII decimal integer with an optional sign and nothing else."""
    return F.coalesce(token.rlike("^[+-]?[0-9]+\\z"), F.lit(False))


def first_fault(*checks: tuple[Column, str]) -> Column:
    """The message of the first failing check, or null when all pass."""
    expr = None
    for ok, message in reversed(checks):
        expr = F.when(~ok, F.lit(message)).otherwise(expr if expr is not None else F.lit(None).cast("string"))
    return expr


def parsed_once(df: DataFrame) -> DataFrame:
    """Keep later filters above the parsing projections of ``df``.

    Spark pushes a filter below a projection by substituting the projected
    expressions into it, which would re-run the whole parse inside the filter.
    Passing each row through a one-element generator stops that: filters on
    generated columns stay above it, so every parsed value is computed once.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
