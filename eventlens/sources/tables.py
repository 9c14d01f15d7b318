"""Typed event tables.

The collectors deliver each record with an arrival offset ``seq``; after a
restart some records arrive again as exact copies with the same ``seq``.
Every query that counts records therefore works on one row per ``seq``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.session import shuffle_partitions

BEHAVIOR_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("category_id", T.IntegerType()),
    T.StructField("behavior", T.StringType()),
    T.StructField("ts", T.TimestampType()),
])

LOGIN_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("ip", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("ts", T.TimestampType()),
])

ORDER_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("ts", T.TimestampType()),
])

LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

SCHEMAS = {
    "behavior_events": BEHAVIOR_SCHEMA,
    "login_events": LOGIN_SCHEMA,
    "order_events": ORDER_SCHEMA,
    "behavior_lines": LINES_SCHEMA,
    "access_log_lines": LINES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its fixed schema; nothing is inferred from the data."""
    schema = SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(data_dir, name))
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def distinct_records(df: DataFrame, key: str = "seq") -> DataFrame:
    """One row per arrival offset.

    Copies share every column, so any filter or projection may run before this
    step; put them first so that fewer rows reach the shuffle on ``seq``.
    """
    return dealt_by_offset(df, key).dropDuplicates([key])


def dealt_by_offset(df: DataFrame, key: str = "seq") -> DataFrame:
    """The rows with equal offsets in one task each, over all shuffle partitions.

    Offsets are nearly unique, so no hot key can skew this, and grouping before
    the shuffle would hold an input split in memory and drop next to nothing.
    """
    return df.repartition(shuffle_partitions(df.sparkSession), key)


def records(spark: SparkSession, data_dir: str, name: str, columns: Iterable[str] | None = None,
            where=None) -> DataFrame:
    """Read a table, filter and prune it, then drop replayed copies."""
    df = read_table(spark, data_dir, name)
    if where is not None:
        df = df.filter(where)
    if columns is not None:
        cols = list(columns)
        if "seq" not in cols:
            cols = ["seq", *cols]
        df = df.select(*cols)
    return distinct_records(df)


def typed_events(spark: SparkSession, rows, schema: T.StructType) -> DataFrame:
    """Literal rows as a typed event DataFrame, for examples and small fixtures."""
    return spark.createDataFrame(rows, schema)
