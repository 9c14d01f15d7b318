"""Remove every stretch of bytes that an earlier document already holds.

Equal strings have to meet in one task, so the text is cut into short pieces by its own content:
consecutive windows whose smallest 12-byte hash is the same form a piece, and that hash picks the
bucket. Each bucket sorts all suffixes of its pieces with a Burrows-Wheeler transform built column
by column, and reads repeated windows from the common prefixes.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterable, Iterator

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
    sliding_min,
    unpack,
)
from eventlens.llm.collection_index import smallest_sharing

PIECE_WINDOWS = 39  # as many as one smallest hash covers in a text without repeats
PIECE_SCHEMA = "bucket int, texts binary, sizes binary, ids binary, checks binary, starts binary, known binary"
SPAN_SCHEMA = "block int, ids binary, checks binary, starts binary, ends binary"
RESULT_SCHEMA = "doc_id long, text string, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def dedup_substrings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50, whole_characters: bool = False) -> DataFrame:
    """Documents without the bytes covered by a `length`-byte string that also starts in a smaller id.

    Returns one row per input row: doc_id, text (what is left, cut bytes of a split character replaced
    by U+FFFD), n_bytes, n_removed, n_spans (maximal removed runs) and kept_sha256 of the bytes left.
    Strings are judged on the input. A null text counts as empty and a null id as the largest. Rows
    with the same id never remove bytes from each other. An empty table gives an empty result.
    `length` must be at least 32. With `whole_characters` a character goes only if all of its bytes do,
    so that the text left is free of broken ones.
    """
    if length < 32:
        raise ValueError("length must be at least 32")
    blocks, count, total = document_blocks(docs, id_col, text_col)
    bits = anchor_bits(total)
    cutter = _Cutter(length, bits)

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield anchor_rows(batch.doc_id.tolist(), [cutter.anchors(t) for t in batch.text], count, bits)

    def pieces(block: pd.DataFrame, hits: pd.DataFrame) -> pd.DataFrame:
        return _pieces(block, hits_by_document(hits), cutter, count)

    def spans(rows: pd.DataFrame) -> pd.DataFrame:
        return _removed_spans(rows, cutter, count)

    def cut(block: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        return _cut(block, found, whole_characters)

    hits = repeated_anchors(blocks.select("doc_id", "text").mapInPandas(anchors, ANCHOR_SCHEMA), count)
    by_block = blocks.groupBy("block")
    cuts = by_block.cogroup(hits.groupBy("block")).applyInPandas(pieces, PIECE_SCHEMA)
    removed = cuts.repartition(count, "bucket").groupBy("bucket").applyInPandas(spans, SPAN_SCHEMA)
    return original_id(by_block.cogroup(removed.groupBy("block")).applyInPandas(cut, RESULT_SCHEMA))


class _Cutter:
    """Finds, by content alone, the anchors of a text and the pieces that need a comparison."""

    def __init__(self, length: int, bits: int) -> None:
        self.length, self.shift = length, np.uint64(64 - bits)
        self.hasher = SubstringHasher()

    def _windows(self, sums: np.ndarray, gram: int) -> np.ndarray:
        return sliding_min(self.hasher.grams(sums, gram), self.length - gram + 1)

    def _runs(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Runs of windows with the same smallest 24-byte hash: starts and hashes."""
        least = self._windows(sums, 24)
        starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        return starts, least[starts]

    def anchors(self, text: bytes) -> np.ndarray:
        if len(text) < self.length:
            return np.zeros(0, np.uint64)
        return self._runs(self.hasher.prefixes(np.frombuffer(text, np.uint8)))[1]

    def pieces(self, text: bytes, hits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First and last window and routing hash of each piece whose anchors occur elsewhere too."""
        sums = self.hasher.prefixes(np.frombuffer(text, np.uint8))
        starts, hashes = self._runs(sums)
        size = len(text) - self.length + 1
        wanted = np.repeat(is_in(hashes >> self.shift, hits), np.diff(np.append(starts, size)))
        route = self._windows(sums, 12)
        fresh = np.concatenate([[True], (route[1:] != route[:-1]) | (wanted[1:] != wanted[:-1])])
        begin = np.maximum.accumulate(np.where(fresh, np.arange(size), 0))
        fresh |= (np.arange(size) - begin) % PIECE_WINDOWS == 0
        first = np.flatnonzero(fresh)
        last = np.append(first[1:], size) - 1
        keep = wanted[first]
        return first[keep], last[keep], route[first[keep]]

    def has_partner(self, pieces: list[bytes]) -> np.ndarray:
        """Whether another piece has the same text around its routing gram; only such pieces can share a window.

        A shared window holds the gram in both pieces. A quarter of the gram's possible places in the
        window fixes how far the window reaches at least before and after it, and that text must agree.
        """
        if not pieces:
            return np.zeros(0, bool)
        sizes = np.array([len(p) for p in pieces])
        ends = np.cumsum(sizes)
        starts = ends - sizes
        sums = self.hasher.prefixes(np.frombuffer(b"".join(pieces), np.uint8))
        hashes = self.hasher.grams(sums, 12)
        spans = np.column_stack([starts, np.minimum(ends - 11, len(hashes))]).ravel()
        least = np.minimum.reduceat(np.append(hashes, np.uint64(0)), spans)[::2]
        at = np.flatnonzero(hashes == np.repeat(least, sizes)[: len(hashes)])
        owner = np.searchsorted(ends, at, "right")
        places = self.length - 11
        around, owners = [], []
        for quarter in range(4):
            begin, end = at - places * quarter // 4, at + self.length + 1 - places * (quarter + 1) // 4
            inside = (begin >= starts[owner]) & (end <= ends[owner])
            around.append(self.hasher.spans(sums, begin[inside], end[inside]))
            owners.append(owner[inside])
        around, owner = np.concatenate(around), np.concatenate(owners)
        order = np.lexsort((owner, around))
        around, owner = around[order], owner[order]
        first = np.flatnonzero(np.concatenate([[True], around[1:] != around[:-1]]))[: len(around)]
        last = np.append(first[1:], len(around)) - 1
        shared = np.repeat(owner[first] != owner[last], last - first + 1)
        found = np.zeros(len(pieces), bool)
        found[owner[shared]] = True
        return found


def _pieces(block: pd.DataFrame, hits: dict[int, np.ndarray], cutter: _Cutter, count: int) -> pd.DataFrame:
    """The distinct pieces of a block with their smallest document; later copies are known to go."""
    held: dict[bytes, list] = {}
    known = []
    order = np.argsort(block.doc_id.to_numpy(), kind="stable")
    for at in order:
        doc_id, text = int(block.doc_id.iat[at]), block.text.iat[at]
        if doc_id not in hits or len(text) < cutter.length:
            continue
        check = zlib.crc32(text)
        for a, b, route in zip(*(x.tolist() for x in cutter.pieces(text, hits[doc_id])), strict=True):
            piece = text[a : b + cutter.length]
            entry = (doc_id, check, a, route % count)
            places = held.setdefault(piece, [])
            if places and places[0][0] != doc_id:
                known.append((*entry, b + cutter.length))
            else:
                places.append(entry)
    texts = [(piece, *entry) for piece, places in held.items() for entry in places]
    buckets: dict[int, tuple[list, list]] = {}
    for item in texts:
        buckets.setdefault(item[4], ([], []))[0].append(item)
    for item in known:
        buckets.setdefault(item[3], ([], []))[1].append(item)
    rows = []
    for bucket, (items, gone) in buckets.items():
        column = lambda k, items=items: pack(np.array([i[k] for i in items], np.int64))
        spans = b"".join(pack(np.array([g[k] for g in gone], np.int64)) for k in (0, 1, 2, 4))
        rows.append((bucket, b"".join(i[0] for i in items), pack(np.array([len(i[0]) for i in items], np.int64)), column(1), column(2), column(3), spans))
    return pd.DataFrame(rows, columns=["bucket", "texts", "sizes", "ids", "checks", "starts", "known"])


def _removed_spans(rows: pd.DataFrame, cutter: _Cutter, count: int) -> pd.DataFrame:
    """Spans to remove from the documents of a bucket's pieces."""
    known, texts, parts = [], [], []
    for row in rows.itertuples():
        quarter = len(row.known) // 4
        known.append(np.stack([unpack(row.known[k * quarter : (k + 1) * quarter]) for k in range(4)]).astype(np.int64))
        sizes = unpack(row.sizes).astype(np.int64)
        ends = np.cumsum(sizes)
        texts += [row.texts[a:b] for a, b in zip(ends - sizes, ends, strict=True)]
        parts.append(np.stack([unpack(row.ids), unpack(row.checks), unpack(row.starts)]).astype(np.int64))
    entries = np.concatenate(parts, axis=1)
    place: dict[bytes, int] = {}
    distinct = np.array([place.setdefault(t, len(place)) for t in texts], np.int64)
    smallest = np.full(len(place), np.iinfo(np.int64).max)
    np.minimum.at(smallest, distinct, entries[0])
    pieces = list(place)
    partners = np.flatnonzero(cutter.has_partner(pieces))
    sharing = dict(zip(partners.tolist(), smallest_sharing([pieces[i] for i in partners], smallest[partners], cutter.length), strict=True))
    sharing = {i: s for i, s in sharing.items() if (s < smallest[i]).any()}
    sizes = np.array([len(t) for t in texts], np.int64)
    later = entries[0] > smallest[distinct]
    found = [*known, np.stack([*entries[:, later], entries[2, later] + sizes[later]])]
    for at in np.flatnonzero(~later & np.isin(distinct, list(sharing))):
        doc_id, check, start = entries[:, at].tolist()
        gone = np.concatenate([[False], sharing[distinct[at]] < doc_id, [False]])
        edges = np.flatnonzero(gone[1:] != gone[:-1]).reshape(-1, 2) + start
        found.append(np.stack([np.full(len(edges), doc_id), np.full(len(edges), check), edges[:, 0], edges[:, 1] + cutter.length - 1]))
    ids, checks, starts, ends = np.concatenate(found, axis=1)
    order = np.lexsort((starts, ids))
    parts = by_bucket(ids[order] % count, ids[order], checks[order], starts[order], ends[order])
    return pd.DataFrame([(b, *map(pack, columns)) for b, columns in parts], columns=["block", "ids", "checks", "starts", "ends"])


def _cut(block: pd.DataFrame, found: pd.DataFrame, whole_characters: bool) -> pd.DataFrame:
    """Apply the removed spans to the texts of a block."""
    spans: dict[tuple[int, int], list] = {}
    for row in found.itertuples():
        columns = (unpack(x).astype(np.int64).tolist() for x in (row.ids, row.checks, row.starts, row.ends))
        for doc_id, check, start, end in zip(*columns, strict=True):
            spans.setdefault((doc_id, check), []).append((start, end))
    rows = []
    for doc_id, text in zip(block.doc_id, block.text, strict=True):
        runs = _joined(spans.get((doc_id, zlib.crc32(text)), ())) if spans else []
        if whole_characters:
            runs = [run for run in (_inside_characters(text, *run) for run in runs) if run[0] < run[1]]
        borders = [0, *(at for run in runs for at in run), len(text)]
        left = b"".join(text[a:b] for a, b in zip(borders[::2], borders[1::2], strict=True))
        rows.append((doc_id, left.decode("utf-8", "replace"), len(text), len(text) - len(left), len(runs), hashlib.sha256(left).hexdigest()))
    return pd.DataFrame(rows, columns=["doc_id", "text", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def _joined(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, with those that touch or overlap made one."""
    runs: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if runs and start <= runs[-1][1]:
            start, end = runs[-1][0], max(end, runs.pop()[1])
        runs.append((start, end))
    return runs


def _inside_characters(text: bytes, start: int, end: int) -> tuple[int, int]:
    """The part of a span that holds whole UTF-8 characters only."""
    while start < end and text[start] & 0xC0 == 0x80:
        start += 1
    while start < end < len(text) and text[end] & 0xC0 == 0x80:
        end -= 1
    return start, end
