"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows of (node, root) for the nodes in edges of two long columns a and b; root is the smallest node reachable.

    Alternates two steps that hang every node on smaller neighbours until nothing changes: first the
    larger neighbours of a node, then the smaller ones. The rounds needed grow with the logarithm of
    the longest chain. Each round is written to the session's checkpoint folder.
    """
    links = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct().checkpoint()
    state = _state(links)
    while state[0]:
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = larger.where("u != v").distinct()
        least = links.groupBy("u").agg(F.min("v").alias("m"))
        smaller = links.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = smaller.union(least.select("u", "m")).where("u != v").distinct().checkpoint()
        before, state = state, _state(links)
        if before == state:
            break
    roots = links.select(F.col("v").alias("node")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots.select("node", F.col("node").alias("root")))


def _state(links: DataFrame) -> tuple:
    """A count and checksum of the links, to see whether a round changed them."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
