"""Shared pieces of the text operators: document blocks, packed columns and fast substring hashes.

The deduplication operators compare very many short strings. One Spark row for each of them would
cost far more than the strings themselves, so tasks send sorted arrays: a row holds all values that
one task has for one bucket. Spark still partitions, shuffles and retries the work.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 4 << 20
LAST_ID = (1 << 63) - 1
MIX = np.uint64(0x9E3779B97F4A7C15)


def document_blocks(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, int, int]:
    """Documents as (block, doc_id, text as UTF-8 bytes), the number of blocks and the total bytes.

    The number of blocks follows the total size, so a block stays near BLOCK_BYTES. It is a prime, so that
    ids in regular steps fill all blocks. A null text is empty and a null id sorts last.
    """
    rows = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID)).alias("doc_id"),
        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"),
    )
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = prime_from(64 + total // BLOCK_BYTES)
    return rows.select(block_of(F.col("doc_id"), count).alias("block"), "doc_id", "text"), count, total


def prime_from(least: int) -> int:
    """The smallest prime that is not below `least`."""
    while any(least % d == 0 for d in range(2, math.isqrt(least) + 1)):
        least += 1
    return least


def block_of(key: Column, count: int) -> Column:
    """The block of a document: its id modulo the number of blocks."""
    return F.pmod(key, F.lit(count)).cast("int")


def original_id(frame: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Give documents without an id their null back."""
    return frame.withColumn(id_col, F.when(F.col(id_col) != LAST_ID, F.col(id_col)))


def pack(values: np.ndarray) -> bytes:
    """Integers as eight planes of equal-ranked bytes of their differences; Spark's codec shrinks the planes."""
    values = values.astype(np.uint64, copy=False)
    steps = np.diff(values, prepend=np.uint64(0))
    return steps.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    """The unsigned integers that pack() wrote."""
    planes = np.frombuffer(data, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def by_bucket(buckets: np.ndarray, *columns: np.ndarray) -> list[tuple]:
    """Split columns by bucket; rows of a bucket keep their order. Returns (bucket, columns) entries."""
    order = np.argsort(buckets, kind="stable")
    buckets = buckets[order]
    columns = [c[order] for c in columns]
    if not len(buckets):
        return []
    cuts = np.flatnonzero(np.concatenate([[True], buckets[1:] != buckets[:-1]]))
    ends = [*cuts[1:], len(buckets)]
    return [(int(buckets[a]), [c[a:b] for c in columns]) for a, b in zip(cuts, ends, strict=True)]


class SubstringHasher:
    """Hashes of any substrings of a text from prefix sums of a polynomial over random byte values."""

    BASE = 0x5851F42D4C957F2B

    def __init__(self, seed: int = 1) -> None:
        self.values = np.random.default_rng(seed).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
        self.up = self.down = np.ones(1, np.uint64)

    def prefixes(self, data: np.ndarray) -> np.ndarray:
        """Prefix sums of data, an array of bytes, for use with spans()."""
        while len(self.up) <= len(data):
            base, size = self.BASE, 1 << 64
            up = pow(base, len(self.up), size)
            down = pow(pow(base, -1, size), len(self.up), size)
            self.up = np.concatenate([self.up, self.up * np.uint64(up)])
            self.down = np.concatenate([self.down, self.down * np.uint64(down)])
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.up[: len(data)], out=sums[1:])
        return sums

    def spans(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each text[start:end]."""
        found = (sums[ends] - sums[starts]) * self.down[starts]
        return mixed(found)

    def grams(self, sums: np.ndarray, length: int) -> np.ndarray:
        """A 64-bit hash of every substring of one length."""
        count = max(0, len(sums) - length)
        return mixed((sums[length:] - sums[:count]) * self.down[:count])


def mixed(found: np.ndarray) -> np.ndarray:
    """Spread each value's information over all of its bits."""
    found = found ^ (found >> np.uint64(32))
    found *= MIX
    return found ^ (found >> np.uint64(29))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every run of width values."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.minimum(values[:-step], values[step:]) if len(values) > step else values[:0]
        reach += step
    return values


def anchor_rows(doc_ids: list[int], found: list[np.ndarray], buckets: int, bits: int) -> pd.DataFrame:
    """Rows of (bucket, ids, owners, hashes) for the anchor hashes of a batch of documents, bits of each hash."""
    hashes = np.concatenate(found) >> np.uint64(64 - bits) if found else np.zeros(0, np.uint64)
    owners = np.repeat(np.arange(len(found)), [len(x) for x in found])
    order = np.argsort(hashes)
    hashes, owners = hashes[order], owners[order]
    rows = []
    ids = np.array(doc_ids, np.int64)
    for bucket, (h, o) in by_bucket((hashes % np.uint64(buckets)).astype(np.int64), hashes, owners):
        used, o = np.unique(o, return_inverse=True)
        rows.append((bucket, pack(ids[used]), o.astype(np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes(), pack(h)))
    return pd.DataFrame(rows, columns=["bucket", "ids", "owners", "hashes"])


ANCHOR_SCHEMA = "bucket int, ids binary, owners binary, hashes binary"
HIT_SCHEMA = "block int, ids binary, hashes binary"


def repeated_anchors(anchors: DataFrame, blocks: int) -> DataFrame:
    """Rows of (block, ids, hashes): for each document the anchor hashes that occur anywhere else as well."""

    def repeated(rows: pd.DataFrame) -> pd.DataFrame:
        ids, hashes = [], []
        for row in rows.itertuples():
            owners = np.ascontiguousarray(np.frombuffer(row.owners, np.uint8).reshape(4, -1).T).view(np.uint32).ravel()
            ids.append(unpack(row.ids)[owners])
            hashes.append(unpack(row.hashes))
        ids, hashes = np.concatenate(ids), np.concatenate(hashes)
        order = np.argsort(hashes, kind="stable")
        ids, hashes = ids[order], hashes[order]
        equal = np.concatenate([[False], hashes[1:] == hashes[:-1], [False]])
        keep = equal[1:] | equal[:-1]
        ids, hashes = ids[keep], hashes[keep]
        order = np.argsort(ids, kind="stable")
        ids, hashes = ids[order], hashes[order]
        parts = by_bucket((ids.astype(np.int64) % blocks), ids, hashes)
        return pd.DataFrame([(b, pack(i), pack(h)) for b, (i, h) in parts], columns=["block", "ids", "hashes"])

    return anchors.groupBy("bucket").applyInPandas(repeated, HIT_SCHEMA)


def hits_by_document(hits: pd.DataFrame) -> dict[int, np.ndarray]:
    """The sorted anchor hashes of each document of a block."""
    if not len(hits):
        return {}
    ids = np.concatenate([unpack(x) for x in hits.ids]).astype(np.int64)
    hashes = np.concatenate([unpack(x) for x in hits.hashes])
    order = np.lexsort((hashes, ids))
    return {i: h for i, (h,) in by_bucket(ids[order], hashes[order])}


def is_in(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Whether each value is in among, which is sorted and not empty."""
    at = np.minimum(np.searchsorted(among, values), len(among) - 1)
    return among[at] == values


def anchor_bits(total_bytes: int) -> int:
    """Bits of an anchor hash, such that chance repeats stay rare at any input size."""
    return min(64, max(40, total_bytes.bit_length() + 10))
