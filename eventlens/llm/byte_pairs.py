"""Byte-level BPE encoding and decoding.

A fold of Spark's higher-order functions merges the best-ranked neighbours of a word's bytes until none
is left. It runs once for each common distinct word of the collection, with the vocabulary as the value
of a subquery. Tasks then split whole texts and look words up; they merge the remaining rare words with
the same rule. Decoding joins the tokens' bytes, again with higher-order functions.
"""

from __future__ import annotations

import base64
import heapq
import json
import re
import zlib
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How the rank files' tokenizer splits text into words.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The characters that \\s stands for there; Python's \\s has four more.
WHITE_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
SLOTS = 1 << 16
MEMO_WORDS = 100_000
ROWS_AT_ONCE = 200
SHORT_WORD = 64  # bytes
NO_RANK = 1 << 62


def read_ranks(path: str) -> dict[bytes, int]:
    """The rank of each token of a rank file: lines of a base64 token and its number."""
    with Path(path).open("rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text", common_words: int = 100_000, sample_docs: int = 20_000) -> DataFrame:
    """One row per input row: doc_id and ids, the token numbers of the whole text without special tokens.

    A null or empty text has no tokens; repeated rows stay repeated. `common_words` words at most, counted
    in about `sample_docs` documents, are encoded ahead; this changes the time, not the result.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    known = _common_words(rows, ranks, common_words, sample_docs)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(ranks, known)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):  # so that few texts are in memory as Python strings
                part = batch.slice(start, ROWS_AT_ONCE)
                ids = [encoder.encode(text) for text in part.column("text").to_pylist()]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.ListArray.from_arrays(ends, np.concatenate(ids))], ["doc_id", "ids"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"doc_id {kind}, ids array<int>")


def _common_words(rows: DataFrame, ranks: dict[bytes, int], limit: int, sample_docs: int) -> dict[str, list[int]]:
    """Token numbers of the most frequent words, at most `limit`."""
    words = F.regexp_extract_all("text", F.lit("(?U)" + SPLIT_PATTERN), F.lit(0))
    sample = rows.sample(min(1.0, sample_docs / max(1, rows.count())), 1)
    counts = sample.select(F.explode(words).alias("word")).where(F.length("word") < 64).groupBy("word").count()
    common = counts.orderBy(F.desc("count"), "word").limit(limit).repartition(16)
    # Not a literal: the driver keeps a text of every version of a plan, each with all literals.
    slots = rows.sparkSession.createDataFrame([(_slotted({token.hex().upper(): rank for token, rank in ranks.items()}),)], "slots string")
    rank_map = slots.select(F.from_json("slots", "array<map<string,int>>")).scalar()
    merged = _let(F.col("ranks"), lambda r: _merged(F.col("word"), r))
    return {row.word: row.ids for row in common.select("word", rank_map.alias("ranks")).select("word", merged.alias("ids")).collect()}


class _Encoder:
    """Encodes texts in a task. It remembers what it did with each stretch between single spaces."""

    def __init__(self, ranks: dict[bytes, int], known: dict[str, list[int]]) -> None:
        self.ranks, self.known, self.memo = ranks, known, {}
        not_white = f"[^{WHITE_SPACE}]"
        pattern = SPLIT_PATTERN.replace(r"[^\s", "[^" + WHITE_SPACE).replace(r"\S", not_white).replace(r"\s", f"[{WHITE_SPACE}]")
        self.split = regex.compile(pattern).findall
        self.white_runs = re.compile(f"[{WHITE_SPACE}] | [{WHITE_SPACE}]|^ | $").search

    def encode(self, text: str) -> np.ndarray:
        if self.white_runs(text):
            parts = [self._stretch(text)]
        else:  # no word goes on past a single space
            first, *rest = text.split(" ")
            memo = self.memo
            parts = [self._stretch(first)]
            for stretch in rest:
                found = memo.get(stretch)
                if found is None:
                    if len(memo) >= MEMO_WORDS:
                        memo.clear()
                    found = memo[stretch] = self._stretch(" " + stretch)
                parts.append(found)
        return np.fromiter(chain.from_iterable(parts), np.int32)

    def _stretch(self, text: str) -> list[int]:
        return [i for word in self.split(text) for i in self.known.get(word) or merge_bytes(word.encode(), self.ranks)]


def decoded(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes of the tokens in ids, one after another."""
    pieces = [""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        pieces[rank] = token.hex()
    table = F.split(F.lit(" ".join(pieces)), " ", -1)
    return F.unhex(F.array_join(F.transform(ids, lambda i: F.get(table, i)), ""))


def merge_bytes(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token numbers of one word, merging the best-ranked neighbours first; n log n for n bytes."""
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    if size <= SHORT_WORD:
        return _merge_short(word, ranks)
    end = list(range(1, size + 1))  # of the token that starts here
    before = list(range(-1, size - 1))
    queue = [(r, i, i + 2) for i in range(size - 1) if (r := ranks.get(word[i : i + 2])) is not None]
    heapq.heapify(queue)
    while queue:
        _, start, stop = heapq.heappop(queue)
        middle = end[start]
        if not start < middle < stop or end[middle] != stop:
            continue  # one of the two has been merged since
        end[start], end[middle] = stop, 0
        if stop < size:
            before[stop] = start
            if (r := ranks.get(word[start : end[stop]])) is not None:
                heapq.heappush(queue, (r, start, end[stop]))
        if (left := before[start]) >= 0 and (r := ranks.get(word[left:stop])) is not None:
            heapq.heappush(queue, (r, left, stop))
    found, at = [], 0
    while at < size:
        found.append(ranks[word[at : end[at]]])
        at = end[at]
    return found


def _merge_short(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same for a short word, where searching all pairs takes less time than a queue."""
    rank, none = ranks.get, NO_RANK
    starts = list(range(len(word) + 1))
    pairs = [rank(word[i : i + 2], none) for i in range(len(word) - 1)]
    while pairs and (best := min(pairs)) != none:
        i = pairs.index(best)
        del starts[i + 1], pairs[i]
        if i < len(pairs):
            pairs[i] = rank(word[starts[i] : starts[i + 2]], none)
        if i:
            pairs[i - 1] = rank(word[starts[i - 1] : starts[i + 1]], none)
    return [ranks[word[start:stop]] for start, stop in pairwise(starts)]


def _slotted(values: dict[str, int]) -> str:
    """An array of small maps as JSON; a key's checksum tells its map, since Spark searches a map from its start."""
    slots: list[dict] = [{} for _ in range(SLOTS)]
    for key, value in values.items():
        slots[zlib.crc32(key.encode()) % SLOTS][key] = value
    return json.dumps(slots)


def _look_up(slots: Column, key: Column) -> Column:
    return F.element_at(F.get(slots, F.crc32(key.cast("binary")) % SLOTS), key)


def _let(value: Column, use) -> Column:
    """Compute value once and use it several times."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _merged(word: Column, ranks: Column) -> Column:
    """Token numbers of one word: a fold that merges its best-ranked neighbours, leftmost first."""

    def step(tokens: Column, _: Column) -> Column:
        size = F.size(tokens)
        pairs = F.zip_with(tokens, F.slice(tokens, 2, size), lambda a, b: _look_up(ranks, F.concat(a, b)))
        place = _let(pairs, lambda p: F.array_position(p, F.array_min(p)).cast("int"))
        merged = lambda p: F.concat(F.slice(tokens, F.lit(1), p - 1), F.array(F.concat(F.get(tokens, p - 1), F.get(tokens, p))), F.slice(tokens, p + 2, size))
        return _let(place, lambda p: F.when(p.isNull(), tokens).otherwise(merged(p)))

    whole = F.hex(word.cast("binary"))
    folded = F.aggregate(F.sequence(F.lit(1), F.octet_length(word)), F.regexp_extract_all(whole, F.lit(".."), F.lit(0)), step)
    return F.when(_look_up(ranks, whole).isNotNull(), F.array(_look_up(ranks, whole))).otherwise(F.transform(folded, lambda t: _look_up(ranks, t)))
