"""Groups of keys that are joined by a chain of shared values, however long."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def groups_by_shared_value(pairs: DataFrame, scope: Sequence[str], key: str, shared: str) -> DataFrame:
    """The group of every key within its scope: ``(scope, key, group_id, group_keys, group_shared)``.

    Two keys of a scope are linked if both occur with one shared value; a group
    is all that links join.  ``group_id`` is its smallest key, the other two are
    its distinct keys and shared values.  Columns must not be null.

    Each shared value links its keys to the smallest of them only, so a value
    that very many keys share gives one link per key, not one per pair.
    """
    pairs = pairs.select(*scope, key, shared).distinct().checkpoint()
    first = pairs.groupBy(*scope, shared).agg(F.min(key).alias("_first"))
    links = pairs.join(first, [*scope, shared]).select(*scope, F.col(key).alias("_node"), F.col("_first").alias("_smaller"))
    roots = _smallest_reachable(links, scope)
    keys = pairs.select(*scope, F.col(key).alias("_node")).distinct().join(roots, [*scope, "_node"], "left")
    keys = keys.select(*scope, F.col("_node").alias(key), F.coalesce("_root", "_node").alias("group_id"))
    # A shared value is in the group of its smallest key.
    values = first.join(keys.withColumnRenamed(key, "_first"), [*scope, "_first"])
    sizes = keys.groupBy(*scope, "group_id").agg(F.count(F.lit(1)).alias("group_keys")).join(
        values.groupBy(*scope, "group_id").agg(F.count(F.lit(1)).alias("group_shared")), [*scope, "group_id"])
    return keys.join(sizes, [*scope, "group_id"]).select(*scope, key, "group_id", "group_keys", "group_shared")


def _smallest_reachable(links: DataFrame, scope: Sequence[str]) -> DataFrame:
    """``(scope, _node, _root)`` for every node that has a smaller one in reach.

    Every pass hangs a node's larger neighbours, then its smaller ones, on the
    smallest neighbour; passes grow with the logarithm of the longest chain.
    Each is kept in the checkpoint folder, and the last one changes nothing.
    """
    links = links.filter("_node > _smaller").distinct().checkpoint()
    before, now = None, _fingerprint(links, scope)
    while before != now:
        ways = links.unionByName(links.select(*scope, F.col("_smaller").alias("_node"), F.col("_node").alias("_smaller")))
        least = ways.groupBy(*scope, "_node").agg(F.least(F.min("_smaller"), F.col("_node")).alias("_least"))
        larger = ways.filter("_smaller > _node").join(least, [*scope, "_node"]).select(
            *scope, F.col("_smaller").alias("_node"), F.col("_least").alias("_smaller")).distinct()
        least = larger.groupBy(*scope, "_node").agg(F.min("_smaller").alias("_least"))
        smaller = larger.join(least, [*scope, "_node"]).filter("_smaller > _least").select(
            *scope, F.col("_smaller").alias("_node"), F.col("_least").alias("_smaller"))
        links = smaller.unionByName(least.withColumnRenamed("_least", "_smaller")).distinct().checkpoint()
        before, now = now, _fingerprint(links, scope)
    return links.withColumnRenamed("_smaller", "_root")


def _fingerprint(links: DataFrame, scope: Sequence[str]) -> tuple:
    checksum = F.sum(F.xxhash64(*scope, "_node", "_smaller").cast("decimal(38,0)"))
    return tuple(links.agg(F.count(F.lit(1)), checksum).first())
