"""Writing results: tables, routed outcomes and console output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    """Write a result table as Parquet, optionally partitioned."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def store(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a table and return what was written; an empty table keeps its columns."""
    write_table(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def store_checked(df: DataFrame, ok: Column, path: str) -> DataFrame:
    """Write usable rows to ``status=valid`` and the others to the quarantine ``status=rejected`` in one pass."""
    return store(df.withColumn("status", F.when(ok, F.lit("valid")).otherwise(F.lit("rejected"))), path, ["status"])


def write_results(df: DataFrame, path: str | None = None, fmt: str = "parquet", shown: int = 1000) -> None:
    """Write every result row to files, or print the first ``shown`` rows when no path is given."""
    if path is None:
        df.show(n=shown, truncate=False)
        return
    df.write.mode("overwrite").format(fmt).save(path)
