"""Event sequences per key: bursts before a timer, adjacent pairs, and first follower.

Events of a key are ordered by ``(ts, seq)``; ``seq`` breaks ties in time.

Bursts and adjacent pairs only look back a bounded time ``within``.  They
partition by ``(key, time bucket)`` rather than by key alone, and copy the rows
that lie within ``within`` of a bucket's start into that bucket as context
rows that are never emitted.  A hot key is then spread over many buckets and
sorted by many tasks, with the same answers as a per-key pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.windows import duration_micros

DEFAULT_BUCKET = "1 hour"


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def with_halo(df: DataFrame, ts: str, reach_us: int, bucket_us: int) -> DataFrame:
    """Assign each row to its time bucket, plus a context copy in the next bucket if within reach of it.

    Adds ``_us`` (event time in micros), ``_bucket`` and ``_context`` (true on copies).
    """
    if reach_us > bucket_us:
        raise ValueError("bucket must be at least as long as the look-back")
    us = F.unix_micros(F.col(ts))
    own = F.floor(us / F.lit(bucket_us)).cast("bigint")
    nxt = F.floor((us + F.lit(reach_us)) / F.lit(bucket_us)).cast("bigint")
    buckets = F.when(nxt != own, F.array(own, nxt)).otherwise(F.array(own))
    return (
        df.withColumn("_us", us)
        .select("*", F.posexplode(buckets).alias("_copy", "_bucket"))
        .withColumn("_context", F.col("_copy") == 1)
        .drop("_copy")
    )


def burst_fire_times(events: DataFrame, key: str | Sequence[str], within="2 seconds", ts: str = "ts",
                     bucket=DEFAULT_BUCKET) -> DataFrame:
    """Add ``_fire_us`` to every event: when the timer that flushes it fires.

    Every event of a key sets a timer ``within`` after its time; a buffered
    event is flushed by the earliest timer at or after it, so it fires at
    ``within`` plus the earliest event time ``t`` of the key with
    ``ts - within <= t <= ts``.
    """
    keys = _keys(key)
    d_us, b_us = duration_micros(within), duration_micros(bucket)
    rows = with_halo(events.filter(F.col(ts).isNotNull()), ts, d_us, b_us)
    frame = Window.partitionBy(*keys, "_bucket").orderBy("_us").rangeBetween(-d_us, 0)
    return (
        rows.withColumn("_fire_us", F.min("_us").over(frame) + F.lit(d_us))
        .filter(~F.col("_context"))
        .drop("_context", "_bucket")
    )


def bursts(events: DataFrame, key: str | Sequence[str], is_member: Column, within="2 seconds",
           first_columns: Sequence[str] = (), extra_aggs: Sequence[Column] = (), min_size: int = 2,
           ts: str = "ts", seq: str = "seq", bucket=DEFAULT_BUCKET) -> DataFrame:
    """Groups of member events (e.g. failures) of one key flushed by the same timer.

    Returns one row per burst of at least ``min_size`` members: the keys, the
    first member's ``ts``, ``seq`` and ``first_columns``, ``failures`` (the
    size), ``fire_ts`` and any ``extra_aggs`` over the burst's members.
    """
    keys = _keys(key)
    members = burst_fire_times(events.withColumn("_member", is_member), keys, within, ts, bucket).filter("_member")
    first = F.min(F.struct(F.col(ts).alias("ts"), F.col(seq).alias("seq"), *[F.col(c) for c in first_columns]))
    grouped = members.groupBy(*keys, "_fire_us").agg(
        F.count(F.lit(1)).alias("failures"), first.alias("_first"), *extra_aggs)
    extra_names = [c for c in grouped.columns if c not in (*keys, "_fire_us", "failures", "_first")]
    return grouped.filter(F.col("failures") >= min_size).select(
        *keys, *[F.col("_first")[c].alias(c) for c in first_columns],
        F.col("_first.ts").alias(ts), F.col("_first.seq").alias(seq),
        "failures", *extra_names, F.timestamp_micros("_fire_us").alias("fire_ts"),
    )


def adjacent_pairs(events: DataFrame, key: str | Sequence[str], is_first: Column, is_second: Column,
                   within="2 seconds", carry: Sequence[str] = (), ts: str = "ts", seq: str = "seq",
                   bucket=DEFAULT_BUCKET) -> DataFrame:
    """An event immediately preceded, in its key's order, by a matching event less than ``within`` earlier.

    Any event of the key in between breaks a pair, so nothing is filtered
    before ordering.  Pairs may overlap.  Returns the second event's columns
    plus ``first_<c>`` for ``ts``, ``seq`` and each column in ``carry``.
    """
    keys = _keys(key)
    d_us, b_us = duration_micros(within), duration_micros(bucket)
    rows = with_halo(
        events.filter(F.col(ts).isNotNull()).withColumn("_a", is_first).withColumn("_b", is_second),
        ts, d_us, b_us)
    order = Window.partitionBy(*keys, "_bucket").orderBy("_us", seq)
    prev = [ts, seq, "_us", "_a", *carry]
    paired = rows.select("*", *[F.lag(c).over(order).alias(f"_prev_{c}") for c in prev])
    match = (
        ~F.col("_context") & F.col("_b") & F.coalesce(F.col("_prev__a"), F.lit(False))
        & (F.col("_us") - F.col("_prev__us") < F.lit(d_us))
    )
    out = paired.filter(match)
    for c in [ts, seq, *carry]:
        out = out.withColumnRenamed(f"_prev_{c}", f"first_{c}")
    return out.drop(*[c for c in out.columns if c.startswith("_")])


def first_follower(events: DataFrame, key: str | Sequence[str], is_start: Column, is_follower: Column,
                   ts: str = "ts", seq: str = "seq", bucket=DEFAULT_BUCKET) -> DataFrame:
    """For each start event, the first follower event after it in its key's ``(ts, seq)`` order.

    Other events in between are skipped.  Returns the start rows with
    ``next_ts`` and ``next_seq`` (null when nothing follows).

    A follower may come any time later, so this works in two steps that never
    sort all of a key's events in one task: a backwards running scan inside
    each ``(key, time bucket)``, and for starts with no follower later in their
    bucket, the first follower of the nearest later bucket, found by a
    per-key scan over one summary row per bucket.
    """
    keys = _keys(key)
    b_us = duration_micros(bucket)
    rows = (
        events.filter(F.col(ts).isNotNull())
        .withColumn("_start", is_start)
        .withColumn("_follower", is_follower)
        .withColumn("_bucket", F.floor(F.unix_micros(F.col(ts)) / F.lit(b_us)).cast("bigint"))
    )
    follower = F.when(F.col("_follower"), F.struct(F.col(ts).alias("ts"), F.col(seq).alias("seq")))
    later_in_bucket = (
        Window.partitionBy(*keys, "_bucket").orderBy(F.col(ts).desc(), F.col(seq).desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    starts = rows.withColumn("_next", F.last(follower, ignorenulls=True).over(later_in_bucket)).filter("_start")
    summary = rows.groupBy(*keys, "_bucket").agg(F.min(follower).alias("_first"),
                                                  F.max(F.col("_start").cast("int")).alias("_starts"))
    later_bucket = Window.partitionBy(*keys).orderBy(F.col("_bucket").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    after = (
        summary.withColumn("_after", F.last("_first", ignorenulls=True).over(later_bucket))
        .filter(F.col("_starts") == 1)
        .select(*keys, "_bucket", "_after")
    )
    nxt = F.coalesce(F.col("_next"), F.col("_after"))
    return starts.join(after, [*keys, "_bucket"]).select(
        *[c for c in events.columns], nxt["ts"].alias("next_ts"), nxt["seq"].alias("next_seq"))


def within_bound(later: Column, earlier: Column, within) -> Column:
    """True when ``later - earlier`` is less than ``within`` (an exclusive bound)."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) < F.lit(duration_micros(within))
