"""Bounded-memory summaries: heavy hitters, distinct counts and quantiles.

All are Spark aggregate functions with mergeable states, so the map side
builds partial summaries and only those cross the shuffle.

* Heavy hitters use the frequent-items sketch behind ``approx_top_k``.  With
  ``max_tracked`` counters an estimate is off by at most about
  ``3.5 / max_tracked`` of the rows summarised, independent of how many
  distinct keys there are.
* Distinct counts use HyperLogLog++ (``approx_count_distinct``).
* Quantiles use ``percentile_approx``, whose rank error is at most
  ``n / accuracy`` and which always returns a value from the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.operators.windows import duration_micros

DEFAULT_TRACKED = 4096


def heavy_hitters(df: DataFrame, group: Sequence[str], key: str, share: float, listed_share: float | None = None,
                  max_tracked: int = DEFAULT_TRACKED, count_name: str = "est_count") -> DataFrame:
    """Keys holding at least ``share`` of their group's rows, with estimated counts.

    A key is listed when its estimate reaches ``listed_share`` (default: three
    quarters of ``share``), which keeps every key at ``share`` and leaves out
    keys far below it, given the sketch's error bound.
    """
    listed_share = share * 0.75 if listed_share is None else listed_share
    most = int(1 / listed_share) + 1
    summary = df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.expr(f"approx_top_k({key}, {most}, {max_tracked})").alias("_top"),
    )
    return (
        summary.select(*group, "_rows", F.explode("_top").alias("_t"))
        .filter(F.col("_t.count") >= F.col("_rows") * F.lit(listed_share))
        .select(*group, F.col("_t.item").alias(key), F.col("_t.count").cast("bigint").alias(count_name))
    )


def _block_size(panes_per_window: int) -> int:
    """The divisor of the window's pane count closest to its square root."""
    divisors = [d for d in range(1, panes_per_window + 1) if panes_per_window % d == 0]
    return min(divisors, key=lambda d: abs(d - panes_per_window ** 0.5))


def sliding_top_k(df: DataFrame, key: str, n: int, size="1 hour", slide="5 minutes", ts: str = "ts",
                  max_tracked: int = DEFAULT_TRACKED, count_name: str = "est_count") -> DataFrame:
    """Approximate top ``n`` keys per sliding window from per-pane sketches.

    One frequent-items sketch is built per slide-sized pane.  Panes are
    grouped in blocks of ``B`` panes, and each block also gets the sketches
    of its suffixes and prefixes.  A window of ``W`` panes starting inside a
    block is then that block's suffix, the full blocks after it and a prefix
    of the block where it ends: at most ``W / B + 1`` merges per window
    instead of ``W``.  Memory per window is bounded by ``max_tracked``
    whatever the number of distinct keys.

    A sketch lists only keys that stand out from its error.  Where these are
    fewer than ``n``, pseudo-random keys of the window fill the ranks with an
    estimate of 1: no key then has more rows than the error allows.
    """
    size_us, slide_us = duration_micros(size), duration_micros(slide)
    if size_us % slide_us:
        raise ValueError("window size must be a whole multiple of the slide")
    w = size_us // slide_us
    b = _block_size(w)
    spares = [f"_spare{i}" for i in range(n + 2)]  # the key with the smallest hash, for several hashes
    drawn = [F.min(F.when(F.col(key).isNotNull(), F.struct(F.xxhash64(key, F.lit(i)).alias("h"), F.col(key).alias("k")))).alias(s)
             for i, s in enumerate(spares)]
    merged = [F.min(s).alias(s) for s in spares]
    panes = (
        df.filter(F.col(ts).isNotNull())
        .select(key, F.floor(F.unix_micros(F.col(ts)) / F.lit(slide_us)).cast("bigint").alias("_pane"))
        .groupBy("_pane")
        .agg(F.expr(f"approx_top_k_accumulate({key}, {max_tracked})").alias("_sketch"), *drawn)
        .select("_sketch", *spares, F.floor(F.col("_pane") / F.lit(b)).cast("bigint").alias("_blk"),
                F.pmod(F.col("_pane"), F.lit(b)).cast("int").alias("_off"))
    )
    # A pane at offset o belongs to the suffixes starting at 0..o (0 is the full block)
    # and to the prefixes of length o+1..b-1.
    suffixes = F.transform(F.sequence(F.lit(0), F.col("_off")), lambda r: F.struct(F.lit("S").alias("kind"),
                                                                                    r.alias("r")))
    prefixes = F.transform(F.sequence(F.col("_off") + 1, F.greatest(F.col("_off") + 1, F.lit(b - 1))),
                           lambda r: F.struct(F.lit("P").alias("kind"), r.alias("r")))
    prefixes = F.filter(prefixes, lambda p: p["r"] <= b - 1)
    pieces = (
        panes.select("_blk", "_sketch", *spares, F.explode(F.concat(suffixes, prefixes)).alias("_piece"))
        .groupBy("_blk", F.col("_piece.kind").alias("_kind"), F.col("_piece.r").alias("_r"))
        .agg(F.expr(f"approx_top_k_combine(_sketch, {max_tracked})").alias("_sketch"), *merged)
    )
    start = F.col("_blk") * F.lit(b)
    # Window end (in panes) of every window each piece belongs to; a window covers [end - w, end).
    ends = (
        F.when((F.col("_kind") == "S") & (F.col("_r") == 0),
               F.sequence(start + F.lit(b), start + F.lit(w)))
        .when(F.col("_kind") == "S", F.array(start + F.col("_r") + F.lit(w)))
        .otherwise(F.array(start + F.col("_r")))
    )
    windows = (
        pieces.select(F.explode(ends).alias("_end"), "_sketch", *spares)
        .groupBy("_end")
        .agg(F.expr(f"approx_top_k_combine(_sketch, {max_tracked})").alias("_sketch"), *merged)
    )
    # Ask for spare candidates, then order by estimate descending and key ascending.
    spare = max(4 * n, n + 16)
    listed = F.expr(f"approx_top_k_estimate(_sketch, {spare})")
    others = F.array_except(F.array_compact(F.array(*[F.col(s)["k"] for s in spares])), F.transform(listed, lambda t: t["item"]))
    filled = F.concat(listed, F.transform(others, lambda k: F.struct(k.alias("item"), F.lit(1).cast("bigint").alias("count"))))
    ordered = F.slice(
        F.array_sort(F.transform(filled,
                                 lambda t: F.struct((-t["count"]).alias("neg"), t["item"].alias("item"),
                                                    t["count"].alias("count")))),
        1, n,
    )
    return (
        windows.select("_end", F.posexplode(ordered).alias("_pos", "_t"))
        .select(
            F.timestamp_micros(F.col("_end") * F.lit(slide_us)).alias("window_end"),
            (F.col("_pos") + 1).cast("int").alias("rank"),
            F.col("_t.item").alias(key),
            F.col("_t.count").cast("bigint").alias(count_name),
        )
    )


def approx_distinct(col: str, rsd: float = 0.01) -> Column:
    """HyperLogLog++ distinct count with relative standard error ``rsd``, as a double."""
    return F.approx_count_distinct(col, rsd).cast("double")


def approx_quantiles(col: str, probabilities: Sequence[float], accuracy: int = 10_000) -> Column:
    """Quantiles at ``probabilities``, each a value of the input within ``n / accuracy`` ranks."""
    return F.percentile_approx(col, list(probabilities), accuracy)
