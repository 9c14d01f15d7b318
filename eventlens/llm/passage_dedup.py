"""Remove every run of words that already stands earlier in the collection.

Positions are hashed only where their number modulo 13 is 0, 1, 3 or 9. For any two positions some
shift below 13 moves both onto such places, so two equal windows of 20 words always share an aligned
anchor of 8 words. Anchors that repeat are then extended to whole windows, which decide.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from eventlens.llm.blocks import (
    ANCHOR_SCHEMA,
    SubstringHasher,
    anchor_bits,
    anchor_rows,
    by_bucket,
    document_blocks,
    hits_by_document,
    is_in,
    original_id,
    pack,
    repeated_anchors,
    unpack,
)

PERIOD = 13
COVER = (0, 1, 3, 9)  # every difference modulo 13 occurs between two of these
WINDOW_SCHEMA = "bucket int, windows binary, ids binary, checks binary, starts binary, known binary"
REPEAT_SCHEMA = "block int, ids binary, checks binary, starts binary"
RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long, kept_sha256 string"


def dedup_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20) -> DataFrame:
    """Documents without the words covered by a `window`-word run that also starts earlier.

    Words are runs of characters other than space, tab and line breaks. Earlier means a smaller id, or
    an earlier start in the same document; windows are judged on the input. Returns one row per input
    row: doc_id, text (words left, joined by one space), n_words, n_removed, kept_sha256. A null text has
    no words, a null id counts as the largest, and rows with the same id are ordered by their text's
    checksum. Identical rows with the same id count as one document. An empty table gives an empty
    result. `window` must be at least 16.
    """
    if window < PERIOD + 3:
        raise ValueError(f"window must be at least {PERIOD + 3}")
    blocks, count, total = document_blocks(docs, id_col, text_col)
    bits = anchor_bits(total)
    finder = _Finder(window, bits)

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield anchor_rows(batch.doc_id.tolist(), [finder.anchors(t) for t in batch.text], count, bits)

    def windows(block: pd.DataFrame, hits: pd.DataFrame) -> pd.DataFrame:
        return _candidates(block, hits_by_document(hits), finder, count)

    def repeats(rows: pd.DataFrame) -> pd.DataFrame:
        return _repeats(rows, count)

    def cut(block: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        return _cut(block, found, window)

    hits = repeated_anchors(blocks.select("doc_id", "text").mapInPandas(anchors, ANCHOR_SCHEMA), count)
    by_block = blocks.groupBy("block")
    found = by_block.cogroup(hits.groupBy("block")).applyInPandas(windows, WINDOW_SCHEMA)
    removed = found.groupBy("bucket").applyInPandas(repeats, REPEAT_SCHEMA)
    return original_id(by_block.cogroup(removed.groupBy("block")).applyInPandas(cut, RESULT_SCHEMA))


class _Finder:
    """Hashes the anchors and windows of a text."""

    def __init__(self, window: int, bits: int) -> None:
        self.window, self.words, self.shift = window, window - PERIOD + 1, np.uint64(64 - bits)
        self.hasher = SubstringHasher()

    def _spans(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = text.split()
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes + 1) - 1
        return self.hasher.prefixes(np.frombuffer(b" ".join(words), np.uint8)), ends - sizes, ends

    def _anchors(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        places = np.arange(max(0, len(starts) - self.words + 1))
        places = places[np.isin(places % PERIOD, COVER)]
        return places, self.hasher.spans(sums, starts[places], ends[places + self.words - 1])

    def anchors(self, text: bytes) -> np.ndarray:
        sums, starts, ends = self._spans(text)
        return self._anchors(sums, starts, ends)[1] if len(starts) >= self.window else np.zeros(0, np.uint64)

    def windows(self, text: bytes, hits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the windows around anchors that occur elsewhere too."""
        sums, starts, ends = self._spans(text)
        places, hashes = self._anchors(sums, starts, ends)
        marks = np.zeros(len(starts) + 1, np.int64)
        marks[places[is_in(hashes >> self.shift, hits)] + 1] = 1
        marks = np.cumsum(marks)
        first = np.arange(len(starts) - self.window + 1)
        first = first[marks[first + PERIOD] > marks[first]]
        return first, self.hasher.spans(sums, starts[first], ends[first + self.window - 1])


def _earliest_first(windows: np.ndarray, ids: np.ndarray, checks: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order by window, then place, and which entries of that order are the first of their window."""
    order = np.lexsort((starts, checks, ids, windows))
    ordered = windows[order]
    return order, np.concatenate([[True], ordered[1:] != ordered[:-1]])[: len(order)]


def _candidates(block: pd.DataFrame, hits: dict[int, np.ndarray], finder: _Finder, count: int) -> pd.DataFrame:
    """The first place in this block of every candidate window; later places are known repeats."""
    parts = []
    for doc_id, text in {(i, t) for i, t in zip(block.doc_id, block.text, strict=True) if i in hits}:
        if len(text) < 2 * finder.window - 1:
            continue
        first, hashes = finder.windows(text, hits[doc_id]) if len(text.split()) >= finder.window else (np.zeros(0, np.int64), np.zeros(0, np.uint64))
        parts.append((hashes, np.full(len(first), doc_id), np.full(len(first), zlib.crc32(text)), first))
    rows = []
    if parts:
        columns = [np.concatenate(x) for x in zip(*parts, strict=True)]
        order, first = _earliest_first(*columns)
        columns = [c[order] for c in columns]
        for bucket, (*places, kept) in by_bucket((columns[0] % np.uint64(count)).astype(np.int64), *columns, first):
            known = b"".join(pack(c[~kept]) for c in places[1:])
            rows.append((bucket, *(pack(c[kept]) for c in places), known))
    return pd.DataFrame(rows, columns=["bucket", "windows", "ids", "checks", "starts", "known"])


def _repeats(rows: pd.DataFrame, count: int) -> pd.DataFrame:
    """Starts of all windows that have an earlier copy."""
    windows = np.concatenate([unpack(x) for x in rows.windows])
    places = [np.concatenate([unpack(x) for x in rows[c]]).astype(np.int64) for c in ("ids", "checks", "starts")]
    order, first = _earliest_first(windows, *places)
    later = order[~first]
    known = [np.concatenate([unpack(x[k * (len(x) // 3) : (k + 1) * (len(x) // 3)]) for x in rows.known]).astype(np.int64) for k in range(3)]
    ids, checks, starts = (np.concatenate([p[later], k]) for p, k in zip(places, known, strict=True))
    order = np.lexsort((starts, checks, ids))
    parts = by_bucket(ids[order] % count, ids[order], checks[order], starts[order])
    return pd.DataFrame([(b, *map(pack, c)) for b, c in parts], columns=["block", "ids", "checks", "starts"])


def _cut(block: pd.DataFrame, found: pd.DataFrame, window: int) -> pd.DataFrame:
    """Drop the words that the repeated windows of a block cover."""
    gone: dict[tuple[int, int], np.ndarray] = {}
    if len(found):
        ids, checks, starts = (np.concatenate([unpack(x) for x in found[c]]).astype(np.int64) for c in ("ids", "checks", "starts"))
        for doc_id, (check, start) in by_bucket(ids, checks, starts):
            gone |= {(doc_id, c): s for c, (s,) in by_bucket(check, start)}
    rows = []
    for doc_id, text in zip(block.doc_id, block.text, strict=True):
        words = text.split()
        total = len(words)
        starts = gone.get((doc_id, zlib.crc32(text))) if gone else None
        if starts is not None:
            edges = np.bincount(starts, minlength=total + 1) - np.bincount(starts + window, minlength=total + 1)
            words = [words[i] for i in np.flatnonzero(np.cumsum(edges)[:total] == 0)]
        left = b" ".join(words)
        rows.append((doc_id, left.decode(), total, total - len(words), hashlib.sha256(left).hexdigest()))
    return pd.DataFrame(rows, columns=["doc_id", "text", "n_words", "n_removed", "kept_sha256"])
