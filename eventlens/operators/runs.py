"""Runs, as-of lookups and pair counts over a key's events, split so that no task holds a hot key whole."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.sequences import DEFAULT_BUCKET, with_halo
from eventlens.operators.windows import duration_micros

BASKET_BLOCK = 256


def runs_to_marker(events: DataFrame, keys: Sequence[str], is_marker: Column, counts: dict[str, Column],
                   first_times: dict[str, Column], carry: Sequence[str] = (), ts: str = "ts", seq: str = "seq",
                   bucket=DEFAULT_BUCKET) -> DataFrame:
    """Cut each key's events, in ``(ts, seq)`` order, into runs that end at a marker event.

    Returns one row per marker: the keys, its ``ts``, ``seq`` and ``carry``
    columns, how many events of its run meet each condition in ``counts``, and
    the time of the first one that meets each condition in ``first_times``
    (null if none).  Events after a key's last marker belong to no run.

    Runs are first summed up within time buckets, then across them, so the
    second step sees a row per bucket and marker instead of every event.
    """
    size = F.lit(duration_micros(bucket))
    marked = events.withColumn("_end", is_marker).withColumn("_bucket", F.floor(F.unix_micros(ts) / size))

    def numbered(rows: DataFrame, within: Sequence[str], order: Sequence[str]) -> DataFrame:
        before = Window.partitionBy(*within).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return rows.withColumn("_run", F.coalesce(F.count_if("_end").over(before), F.lit(0)))

    end = F.max(F.when(F.col("_end"), F.struct(ts, seq, *carry))).alias("_marker")
    parts = numbered(marked, [*keys, "_bucket"], [ts, seq]).groupBy(*keys, "_bucket", "_run").agg(
        end, *[F.count_if(when).alias(name) for name, when in counts.items()],
        *[F.min(F.when(when, F.col(ts))).alias(name) for name, when in first_times.items()])
    parts = parts.withColumnRenamed("_run", "_part").withColumn("_end", F.col("_marker").isNotNull())
    runs = numbered(parts, keys, ["_bucket", "_part"]).groupBy(*keys, "_run").agg(
        F.max("_marker").alias("_marker"), *[F.sum(name).alias(name) for name in counts],
        *[F.min(name).alias(name) for name in first_times])
    return runs.filter(F.col("_marker").isNotNull()).select(*keys, "_marker.*", *counts, *first_times)


def latest_before(events: DataFrame, earlier: DataFrame, key: str, within: str, carry: Sequence[str], ts: str = "ts",
                  seq: str = "seq", bucket=DEFAULT_BUCKET) -> DataFrame:
    """Events with the latest row of ``earlier`` of the same key, at the same time or less than ``within`` before.

    Adds ``earlier_<c>`` for ``ts``, ``seq`` and ``carry``; ties go to the
    greater ``seq`` and events without such a row are left out.  Both tables are
    put in one order and every event looks back to the last earlier row, so
    many rows close together give no pairs.  A key is split by time bucket.
    """
    reach = duration_micros(within)
    found = F.struct(ts, seq, *carry)
    rows = earlier.select(key, ts, F.col(seq).alias("_order"), F.lit(0).alias("_kind"), found.alias("_found"))
    rows = with_halo(rows, ts, reach, duration_micros(bucket)).drop("_context")
    own = events.select(key, ts, F.col(seq).alias("_order"), F.lit(1).alias("_kind"), F.struct(*events.columns).alias("_event"),
                        F.unix_micros(ts).alias("_us"))
    own = own.withColumn("_bucket", F.floor(F.col("_us") / F.lit(duration_micros(bucket))))
    order = Window.partitionBy(key, "_bucket").orderBy("_us", "_kind", "_order")
    both = rows.unionByName(own, allowMissingColumns=True)
    looked = both.withColumn("_last", F.last("_found", ignorenulls=True).over(order)).filter("_kind = 1")
    near = looked.filter(F.col("_us") - F.unix_micros(F.col("_last")[ts]) < F.lit(reach))
    return near.select("_event.*", *[F.col("_last")[c].alias(f"earlier_{c}") for c in (ts, seq, *carry)])


def pair_counts(rows: DataFrame, basket: Sequence[str], item: str, block: int = BASKET_BLOCK) -> DataFrame:
    """In how many baskets each pair of different items occurs: ``(first, second, baskets)`` with first < second.

    Every basket counts whole.  A large one is cut into blocks of items, and each
    pair of blocks is worked off on its own, so its pairs spread over many tasks.
    """
    items = rows.select(*basket, item).distinct()
    ordered = Window.partitionBy(*basket).orderBy(item)
    placed = items.withColumn("_block", F.floor((F.row_number().over(ordered) - 1) / block).cast("int"))
    blocks = placed.groupBy(*basket, "_block").agg(F.collect_list(item).alias("_items"))
    blocks = blocks.withColumn("_last", F.max("_block").over(Window.partitionBy(*basket)))
    dealt = blocks.withColumn("_other", F.explode(F.sequence(F.lit(0), "_last")))
    sides = dealt.groupBy(*basket, F.least("_block", "_other").alias("_low"), F.greatest("_block", "_other").alias("_high")).agg(
        F.min_by("_items", "_block").alias("_a"), F.max_by("_items", "_block").alias("_b"))
    # Within one block every pair comes up both ways round, between two blocks once.
    pairs = sides.select("_low", "_high", F.explode("_a").alias("_x"), "_b").select("_low", "_high", "_x", F.explode("_b").alias("_y"))
    pairs = pairs.filter((F.col("_low") != F.col("_high")) | (F.col("_x") < F.col("_y")))
    return pairs.groupBy(F.least("_x", "_y").alias("first"), F.greatest("_x", "_y").alias("second")).agg(
        F.count(F.lit(1)).alias("baskets"))
