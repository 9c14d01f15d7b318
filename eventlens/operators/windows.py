"""Sliding event-time windows.

Windows are half-open ``[end - size, end)`` with ends at whole multiples of
the slide since the epoch; a row counts in every window containing its time
and empty windows give no rows.

Counts follow changes: rows are first counted per key and slide-sized pane, and a
window's count differs from the one before only by the pane that enters and the
pane that leaves.  So panes cross the shuffle, not their ``size / slide`` windows,
and each task spells out the windows of its own keys.  Panes are dealt by block of
windows and bucket of keys: a hot key is spread over many tasks, and few tasks have
keys of the same window, so a ranking gathers few rows from them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.session import shuffle_partitions

_UNITS_US = {
    "microsecond": 1, "millisecond": 1_000, "second": 1_000_000, "minute": 60_000_000,
    "hour": 3_600_000_000, "day": 86_400_000_000,
}


#: Length of a block of windows, in window sizes.
BLOCK_SIZES = 4
#: Tasks that spell out windows, for each of the session's shuffle partitions.
TASKS_PER_PARTITION = 4
#: Parts into which the keys of a block of windows are dealt.
KEY_BUCKETS = 32


def duration_micros(value) -> int:
    """Microseconds of ``'5 minutes'``, ``'1 hour'``, a ``timedelta`` or a number of seconds."""
    import datetime

    if isinstance(value, datetime.timedelta):
        return int(value.total_seconds() * 1_000_000)
    if isinstance(value, (int, float)):
        return int(value * 1_000_000)
    amount, unit = str(value).strip().split()
    unit = unit.lower().rstrip("s")
    return int(float(amount) * _UNITS_US[unit])


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def pane_ends(ts: Column, size_us: int, slide_us: int) -> Column:
    """Array of the end times (micros) of every window containing ``ts``."""
    if size_us % slide_us:
        raise ValueError("window size must be a whole multiple of the slide")
    first = (F.floor(F.unix_micros(ts) / F.lit(slide_us)).cast("bigint") + F.lit(1)) * F.lit(slide_us)
    return F.sequence(first, first + F.lit(size_us - slide_us), F.lit(slide_us))


def _pane_counts(df: DataFrame, keys: list[str], slide_us: int, ts: str, weight: Column | None) -> DataFrame:
    amount = F.lit(1).cast("bigint") if weight is None else weight.cast("bigint")
    return (
        df.filter(F.col(ts).isNotNull())
        .select(*keys, F.floor(F.unix_micros(F.col(ts)) / F.lit(slide_us)).cast("bigint").alias("_pane"),
                amount.alias("_n"))
        .groupBy(*keys, "_pane")
        .agg(F.sum("_n").alias("_n"))
    )


def _running_counts(df: DataFrame, keys: list[str], size, slide, ts: str, weight: Column | None, count_name: str) -> DataFrame:
    """``(keys, _end, count)`` for every window in which the key's count is above 0; ``_end`` counts slides."""
    size_us, slide_us = duration_micros(size), duration_micros(slide)
    if size_us % slide_us:
        raise ValueError("window size must be a whole multiple of the slide")
    panes = size_us // slide_us
    # A fixed number, since Spark would merge small partitions without knowing that each pane becomes many windows.
    tasks = TASKS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    length = F.lit(BLOCK_SIZES * panes).cast("bigint")
    block = lambda end: F.floor(end / length).cast("bigint")
    enters, leaves = F.col("_pane") + F.lit(1), F.col("_pane") + F.lit(panes + 1)
    dealt = _pane_counts(df, keys, slide_us, ts, weight).select(
        *keys, F.explode(F.sequence(block(enters), block(leaves - 1))).alias("_block"), enters.alias("_enters"),
        leaves.alias("_leaves"), "_n", F.pmod(F.xxhash64(*keys), F.lit(KEY_BUCKETS)).alias("_bucket"),
    ).repartition(tasks, "_block", "_bucket")
    part = [*keys, "_block", "_bucket"]
    stop = (F.col("_block") + F.lit(1)) * length
    change = F.array(F.struct(F.greatest("_enters", F.col("_block") * length).alias("_at"), F.col("_n").alias("_n")),
                     F.struct(F.col("_leaves").alias("_at"), (-F.col("_n")).alias("_n")))
    changes = (
        dealt.select(*part, F.explode(change).alias("_c")).select(*part, "_c.*")
        .filter(F.col("_at") < stop).groupBy(*part, "_at").agg(F.sum("_n").alias("_n"))
    )
    order = Window.partitionBy(*part).orderBy("_at")
    running = changes.select(*keys, "_at", F.sum("_n").over(order).alias(count_name),
                             F.coalesce(F.lead("_at").over(order), stop).alias("_until"))
    ends = F.explode(F.sequence(F.col("_at"), F.col("_until") - F.lit(1))).alias("_end")
    return running.filter(F.col(count_name) > 0).select(*keys, ends, count_name)


def sliding_count(df: DataFrame, keys: str | Sequence[str], size="1 hour", slide="5 minutes",
                  ts: str = "ts", weight: Column | None = None, count_name: str = "view_count") -> DataFrame:
    """Count rows (or sum ``weight``) per key and sliding window.

    Returns ``window_end`` (timestamp), the keys and ``count_name``.  Rows with
    a null time are ignored; a null key is a group of its own, as in SQL.
    """
    keys = _keys(keys)
    counts = _running_counts(df, keys, size, slide, ts, weight, count_name)
    return counts.select(_end_time(slide), *keys, count_name)


def _end_time(slide) -> Column:
    return F.timestamp_micros(F.col("_end") * F.lit(duration_micros(slide))).alias("window_end")


def sliding_top_n(df: DataFrame, key: str, n: int, size="1 hour", slide="5 minutes", ts: str = "ts",
                  count_name: str = "view_count", extra_group: Sequence[str] = ()) -> DataFrame:
    """Top ``n`` keys per sliding window (and ``extra_group``): count descending, then key ascending.

    Each task ranks its own keys first (Spark's partial ``WindowGroupLimit``) and
    sends at most ``n`` rows per window, so no task holds all keys of a window.
    """
    extra = list(extra_group)
    counts = _running_counts(df, [*extra, key], size, slide, ts, None, count_name)
    order = Window.partitionBy(*extra, "_end").orderBy(F.col(count_name).desc(), F.col(key).asc())
    ranked = counts.withColumn("rank", F.row_number().over(order).cast("int")).filter(F.col("rank") <= n)
    return ranked.select(*extra, _end_time(slide), "rank", key, count_name)


def window_assignments(df: DataFrame, size="1 hour", slide="5 minutes", ts: str = "ts") -> DataFrame:
    """Every (row, window) pair: the row's columns plus the ``window_end`` of each window it is in."""
    size_us, slide_us = duration_micros(size), duration_micros(slide)
    ends = pane_ends(F.col(ts), size_us, slide_us)
    return (
        df.filter(F.col(ts).isNotNull())
        .withColumn("_end_us", F.explode(ends))
        .withColumn("window_end", F.timestamp_micros("_end_us"))
        .drop("_end_us")
    )
