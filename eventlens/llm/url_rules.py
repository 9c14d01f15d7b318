"""Allow and block rules for page URLs.

A rule is a host with a path start. It fits the URLs of that host and of all its subdomains whose path
begins the same way. A blocked Bloom filter of all rules sorts out most URLs cheaply: each key sets and
tests bits of one 512-bit block only. What passes goes on to an exact join with the rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 8  # 64-bit words of a block
PROBES = 6  # bits that each key sets
BITS_PER_KEY = 12
MOST_BLOCKS = 1 << 17  # 8 MB, so the filter can always be broadcast; longer lists only make it less selective
BROADCAST_RULES = 100_000
SALTS = 16
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, in lower case; empty without ://."""
    return F.translate(_part(url, 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ? or #."""
    return _part(url, 2)


def _part(url: Column, number: int) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)([^?#]*)", number), F.lit(""))


def _blocks(count: int) -> int:
    return max(1, min(MOST_BLOCKS, -(-count * BITS_PER_KEY // (64 * WORDS))))


def _block_of(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def _probes(key: Column) -> list[Column]:
    """Places of a key's bits in its block: nine bits of a second hash for each."""
    second = F.xxhash64(key, F.lit(1))
    return [F.shiftrightunsigned(second, 9 * i).bitwiseAND(F.lit(64 * WORDS - 1)).cast("int") for i in range(PROBES)]


def bloom_filter(keys: DataFrame, blocks: int) -> DataFrame:
    """The filter of a column `key` as rows (block, bits): eight 64-bit words for each block in use."""
    places = keys.select(_block_of(F.col("key"), blocks).alias("block"), F.explode(F.array(*_probes(F.col("key")))).alias("place"))
    bit = F.expr("shiftleft(1L, place % 64)")
    words = [F.coalesce(F.bit_or(F.when(F.floor(F.col("place") / 64) == w, bit)), F.lit(0).cast("long")) for w in range(WORDS)]
    return places.groupBy("block").agg(F.array(*words).alias("bits"))


def _may_hold(bits: Column, key: Column) -> Column:
    """Whether a block has all bits of a key set."""
    found = F.lit(True)
    for place in _probes(key):
        word = F.get(bits, F.floor(place / 64).cast("int"))
        found = found & (F.call_function("shiftrightunsigned", word, place % 64).bitwiseAND(F.lit(1)) == 1)
    return found


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """One row per page: its id, host, path, rule and verdict.

    rules has columns host, path and verdict (allow or block). Of the rules that fit a URL the longest
    counts, then the one with the longer host; a rule listed with both verdicts blocks. URLs that no rule
    fits get a null rule and the default verdict. A null URL, or one without ://, has an empty host and
    path. Repeated pages stay repeated, null ids stay null, and an empty list of rules fits nothing.
    """
    rules = rules.where(F.col("path").startswith("/") | (F.col("path") == ""))  # others fit no URL
    rules = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict")).withColumn("key", F.concat("host", "path"))
    labels = F.split(F.col("host"), r"\.", -1)
    shapes = rules.groupBy(F.size(labels).alias("labels"), F.length("path").alias("size")).agg(F.count("*").alias("n")).collect()
    blocks = _blocks(sum(s.n for s in shapes))

    rows = pages.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    # Only key shapes that the list has; the null key keeps pages without any hit.
    keys = [F.when((F.size("labels") >= s.labels) & (F.length("path") >= s["size"]), F.concat(_last(F.col("labels"), s.labels), F.substring("path", 1, s["size"]))) for s in shapes]
    tried = rows.withColumn("labels", labels).withColumn("key", F.explode(F.array_distinct(F.array(F.lit(None).cast("string"), *keys)))).drop("labels")
    tried = tried.withColumn("block", _block_of(F.col("key"), blocks))
    hits = tried.join(F.broadcast(bloom_filter(rules, blocks)), "block", "left").where(F.col("key").isNull() | _may_hold(F.col("bits"), F.col("key")))

    listed = rules.select("key", F.struct(F.length("key").alias("size"), F.length("host").alias("host_size"), F.col("key").alias("rule"), "verdict").alias("found"))
    if sum(s.n for s in shapes) <= BROADCAST_RULES:
        judged = hits.join(F.broadcast(listed), "key", "left")
    else:  # a rule that fits very many pages is dealt over several tasks
        copies = listed.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        judged = hits.withColumn("salt", F.pmod("row", F.lit(SALTS)).cast("int")).join(copies, ["key", "salt"], "left")
    best = judged.groupBy("row", "id", "host", "path").agg(F.max("found").alias("found"))
    return best.select(F.col("id").alias(id_col), "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", F.lit(default)).alias("verdict"))


def _last(labels: Column, count: int) -> Column:
    return F.array_join(F.slice(labels, F.size(labels) - count + 1, F.lit(count)), ".")
