"""Data-quality queries across the event tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.lateness import behind_newest
from eventlens.sources.tables import dealt_by_offset, read_table, records

EVENT_TABLES = ("behavior_events", "login_events", "order_events")


def replayed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offsets delivered more than once, per source table, with their number of copies."""
    parts = [
        dealt_by_offset(read_table(spark, data_dir, name).select("seq")).groupBy("seq").agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2).select(F.lit(name).alias("source"), "seq", "copies")
        for name in EVENT_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)


def late_behavior_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour events that arrived behind the newest time already seen, with the lag."""
    rows = records(spark, data_dir, "behavior_events", ["item_id", "behavior", "ts"], where=F.col("ts").isNotNull())
    return behind_newest(rows).select("seq", "item_id", "behavior", "ts", "max_seen_ts", "lag_seconds")
