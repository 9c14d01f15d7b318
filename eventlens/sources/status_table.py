"""A keyed status table kept current by merging batches of events.

Each merge writes a new version folder ``v=<n>`` holding ``status`` (one row
per key) and ``merged`` (the ``(key, seq)`` of every record merged so far).
Records already in ``merged`` are ignored, so merging a batch twice changes
nothing.  A version counts once its ``status`` write has committed; a merge
that stopped midway is simply written again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def committed_version(spark: SparkSession, root: str) -> int | None:
    """The newest version whose status write committed, or None for an empty table."""
    fs, jvm = _fs(spark, root)
    base = jvm.org.apache.hadoop.fs.Path(root)
    if not fs.exists(base):
        return None
    versions = []
    for status in fs.listStatus(base):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{root}/{name}/status/_SUCCESS")):
            versions.append(int(name[2:]))
    return max(versions) if versions else None


def read_status(spark: SparkSession, root: str) -> DataFrame | None:
    """The status rows of the newest committed version, or None for an empty table."""
    version = committed_version(spark, root)
    return None if version is None else spark.read.parquet(f"{root}/v={version}/status")


def merge(spark: SparkSession, root: str, batch: DataFrame, key: str,
          summarize: Callable[[DataFrame], DataFrame], combine: Callable[[DataFrame, DataFrame], DataFrame]) -> int:
    """Merge distinct new records of ``batch`` into the table at ``root``; returns the new version.

    ``summarize`` turns new records into one status row per key; ``combine``
    joins the old status with those rows into the new status.
    """
    version = committed_version(spark, root)
    records = batch.dropDuplicates(["seq"])
    if version is None:
        new = records
        merged = new.select(key, "seq")
        status = summarize(new)
    else:
        seen = spark.read.parquet(f"{root}/v={version}/merged")
        new = records.join(seen, [key, "seq"], "left_anti")
        merged = seen.unionByName(new.select(key, "seq"))
        status = combine(spark.read.parquet(f"{root}/v={version}/status"), summarize(new))
    target = 0 if version is None else version + 1
    merged.write.mode("overwrite").parquet(f"{root}/v={target}/merged")
    status.write.mode("overwrite").parquet(f"{root}/v={target}/status")
    return target
