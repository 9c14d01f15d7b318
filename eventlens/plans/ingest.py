"""Queries over the raw landing lines: typed rows, quarantines and a per-file audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import fresh_dir
from eventlens.sources import access_log, behavior_csv
from eventlens.sources.sinks import store, write_table
from eventlens.sources.tables import read_table


def behavior_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour CSV landing lines as line records."""
    return read_table(spark, data_dir, "behavior_lines")


def access_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access-log landing lines as line records."""
    return read_table(spark, data_dir, "access_log_lines")


def ingest_behavior_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed behaviour rows, one per valid CSV line; malformed lines go to a quarantine table."""
    parsed = store(behavior_csv.parse_behavior_lines(behavior_lines(spark, data_dir)), fresh_dir(spark, "parsed_behavior"))
    write_table(behavior_csv.rejected_rows(parsed), fresh_dir(spark, "rejected_behavior_lines"))
    return behavior_csv.valid_rows(parsed).select("line_id", *behavior_csv.TYPED_COLUMNS)


def behavior_lines_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed behaviour CSV lines with their file, line number, text and a reason."""
    return behavior_csv.rejected_rows(behavior_csv.parse_behavior_lines(behavior_lines(spark, data_dir)))


def ingest_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed requests in UTC, one per valid access-log line; malformed lines go to a quarantine table."""
    parsed = store(access_log.parse_access_log(access_log_lines(spark, data_dir)), fresh_dir(spark, "parsed_access_log"))
    write_table(access_log.rejected_rows(parsed), fresh_dir(spark, "rejected_access_log_lines"))
    return access_log.valid_rows(parsed).select("line_id", *access_log.TYPED_COLUMNS)


def access_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed access-log lines with their file, line number, text and a reason."""
    return access_log.rejected_rows(access_log.parse_access_log(access_log_lines(spark, data_dir)))


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid access-log requests with their line records, malformed lines left out."""
    return access_log.valid_rows(access_log.parse_access_log(access_log_lines(spark, data_dir)))


def _audit(parsed: DataFrame, source: str) -> DataFrame:
    valid = ~F.col("blank") & F.col("reason").isNull()
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("blank")).alias("blank"),
        F.count_if(~F.col("blank") & F.col("reason").isNotNull()).alias("malformed"),
        F.count_if(valid).alias("valid"),
        F.min(F.when(valid, F.col("ts"))).alias("min_ts"),
        F.max(F.when(valid, F.col("ts"))).alias("max_ts"),
    ).select(F.lit(source).alias("source"), "file_name", "lines", "blank", "malformed", "valid", "min_ts", "max_ts")


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file: blank, malformed and valid line counts and the span of valid event times."""
    b = _audit(behavior_csv.parse_behavior_lines(behavior_lines(spark, data_dir)), "behavior")
    a = _audit(access_log.parse_access_log(access_log_lines(spark, data_dir)), "access")
    return b.unionByName(a)
