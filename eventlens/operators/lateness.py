"""Rows that arrive behind the newest event time already seen.

For each row, ``max_seen_ts`` is the greatest time among rows earlier in
arrival order.  A global running maximum over the whole table would run in one
task, so it is computed as a prefix scan over blocks of the arrival key:

1. the maximum time of every block of ``block`` consecutive key values;
2. the maximum over all earlier blocks, itself in two levels (blocks within a
   super-block, then super-blocks, of which there are very few);
3. a running maximum inside each block, which holds at most ``block`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.time import whole_seconds_between

BLOCK = 1 << 16
BLOCKS_PER_SUPER = 1 << 12


def running_max_before(rows: DataFrame, order: str = "seq", ts: str = "ts", block: int = BLOCK,
                       blocks_per_super: int = BLOCKS_PER_SUPER) -> DataFrame:
    """Add ``max_seen_ts``: the greatest ``ts`` among rows with a smaller ``order`` (null for none).

    ``order`` must be unique among ``rows``; rows with a null time neither
    receive a value nor count.
    """
    r = rows.filter(F.col(ts).isNotNull()).withColumn("_blk", F.floor(F.col(order) / F.lit(block)).cast("bigint"))
    blocks = (
        r.groupBy("_blk").agg(F.max(ts).alias("_bmax"))
        .withColumn("_sb", F.floor(F.col("_blk") / F.lit(blocks_per_super)).cast("bigint"))
    )
    supers = blocks.groupBy("_sb").agg(F.max("_bmax").alias("_sbmax"))
    supers = supers.withColumn("_sbprev", F.max("_sbmax").over(Window.orderBy("_sb").rowsBetween(
        Window.unboundedPreceding, -1)))
    blocks = (
        blocks.withColumn("_inprev", F.max("_bmax").over(Window.partitionBy("_sb").orderBy("_blk")
                                                          .rowsBetween(Window.unboundedPreceding, -1)))
        .join(supers.select("_sb", "_sbprev"), "_sb")
        .select("_blk", F.greatest("_inprev", "_sbprev").alias("_prev"))
    )
    inside = Window.partitionBy("_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        r.withColumn("_run", F.max(ts).over(inside))
        .join(blocks, "_blk")
        .withColumn("max_seen_ts", F.greatest("_run", "_prev"))
        .drop("_blk", "_run", "_prev")
    )


def behind_newest(rows: DataFrame, order: str = "seq", ts: str = "ts", **kw) -> DataFrame:
    """Rows whose ``ts`` is earlier than ``max_seen_ts``, with ``lag_seconds`` and ``lag_us``."""
    seen = running_max_before(rows, order, ts, **kw)
    return (
        seen.filter(F.col(ts) < F.col("max_seen_ts"))
        .withColumn("lag_seconds", whole_seconds_between(F.col("max_seen_ts"), F.col(ts)))
        .withColumn("lag_us", F.unix_micros(F.col("max_seen_ts")) - F.unix_micros(F.col(ts)))
    )
