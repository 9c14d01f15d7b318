"""Rule and likelihood filter for documents, with Spark functions only.

Words are hashed to buckets. A document's score is the mean over its words of the log-likelihood ratio
between the buckets' shares in trusted documents and in the whole corpus.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))


def _bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def _without(text: Column, characters: str) -> Column:
    """Code points of a text without some characters."""
    return F.length(F.translate(text, characters, ""))


def _let(value: Column, use) -> Column:
    """Compute value once and use it several times."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_window_words(words: Column, size: int = 3) -> Column:
    """Words covered by windows of `size` words that occur twice or more in the array.

    Each window is a hash whose low bits are replaced by its place, so one sort brings equal windows
    together and still tells where they stand. In very long texts few bits of the hash are left, so the
    words of the windows found are compared as well.
    """
    hashes = words
    for k in range(1, size):
        hashes = F.zip_with(hashes, F.slice(words, k + 1, F.greatest(F.size(words), F.lit(1))), _window_hash)
    places = F.pow(F.lit(2.0), F.length(F.bin(F.size(words)))).cast("long") - 1  # the bits that a place needs

    def covered(places: Column) -> Column:
        gaps = F.transform(places, lambda p, i: F.least(F.lit(size), F.coalesce(F.get(places, i + 1) - p, F.lit(size))))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    def equal(windows: Column) -> Column:
        same = lambda a, b: F.coalesce(a.text == b.text, F.lit(False))
        found = F.filter(windows, lambda w, i: same(w, F.get(windows, i - 1)) | same(w, F.get(windows, i + 1)))
        return F.sort_array(F.transform(found, lambda w: w.place))

    def repeated(keys: Column, low: Column) -> Column:
        same = lambda a, b: F.coalesce(a.bitwiseXOR(b).bitwiseAND(F.bitwise_not(low)) == 0, F.lit(False))
        found = F.filter(keys, lambda key, i: same(key, F.get(keys, i - 1)) | same(key, F.get(keys, i + 1)))
        window = lambda place: F.struct(F.concat_ws(" ", F.slice(words, place.cast("int") + 1, F.lit(size))).alias("text"), place.alias("place"))
        return _let(_let(F.array_sort(F.transform(found, lambda key: window(key.bitwiseAND(low)))), equal), covered)

    windows = F.slice(hashes, F.lit(1), F.greatest(F.size(words) - size + 1, F.lit(0)))
    keyed = lambda low: F.sort_array(F.transform(windows, lambda h, i: h.bitwiseAND(F.bitwise_not(low)).bitwiseOR(i.cast("long"))))
    return F.when(F.size(words) < size + 1, F.lit(0).cast("long")).otherwise(_let(places, lambda low: _let(keyed(low), lambda keys: repeated(keys, low))))


def _window_hash(start: Column, word: Column) -> Column:
    return F.xxhash64(start, word)


def likelihood_ratios(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text", prior: float = 1.0) -> Column:
    """A literal array with each bucket's log ratio of its share in trusted documents to its share in all.

    trusted has a doc_id column and can be of any size. All documents are counted. Only bucket numbers of
    two bytes a word are shuffled, and the join is the same at every size.
    """
    marks = trusted.select(F.col("doc_id").alias("trusted_id")).distinct().hint("merge")
    packed = F.transform(_words(F.col(text_col)), lambda word: (_bucket(word) - BUCKETS // 2).cast("smallint"))
    rows = docs.select(F.col(id_col).alias("doc_id"), packed.alias("buckets")).join(marks, F.col("doc_id") == F.col("trusted_id"), "left")
    buckets = rows.select(F.col("trusted_id").isNotNull().cast("long").alias("target"), F.explode("buckets").alias("bucket"))
    counts = buckets.groupBy((F.col("bucket") + BUCKETS // 2).alias("bucket")).agg(F.count("*").alias("raw"), F.sum("target").alias("target")).collect()
    raw, target = sum(r.raw for r in counts), sum(r.target for r in counts)
    ratios = [0.0] * BUCKETS
    for r in counts:
        expected = r.raw / raw * BUCKETS * prior  # the prior follows the corpus, so that unseen words stay neutral
        ratios[r.bucket] = round(math.log((r.target + expected) / (target + BUCKETS * prior) / (r.raw / raw)), 4)
    return F.from_json(F.lit(json.dumps(ratios)), "array<double>")


def filter_documents(docs: DataFrame, ratios: Column, id_col: str = "doc_id", text_col: str = "text", threshold: float = -0.3) -> DataFrame:
    """One row per input row: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, score, kept.

    A document fails the base rules with under 50 words or with over half its words in repeated windows
    of three words. Others are kept if the mean ratio of their words reaches `threshold`. A null text has
    no words; repeated rows stay repeated; every document is scored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn("words", _words(F.col("text")))
    lines = F.filter(F.split("text", "\n", -1), lambda line: _without(line, SPACES) > 0)
    total = F.aggregate("words", F.lit(0.0), lambda sum_, word: sum_ + F.get(ratios, _bucket(word)))
    measured = rows.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        _without(F.col("text"), SPACES).cast("long").alias("word_chars"),
        (F.length("text") - _without(F.col("text"), SYMBOLS)).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("words")).alias("n_repeat_words"),
        total.alias("total"),
    )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    score = F.col("total") / F.greatest("n_words", F.lit(1))
    return measured.withColumn("base_failed", failed).withColumn("score", score).withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold)).drop("total")
