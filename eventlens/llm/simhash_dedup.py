"""Link documents whose SimHash fingerprints differ in a few bits, by meeting in the middle.

Two fingerprints at most 2r bits apart share a value that is at most r bits from both. So every
fingerprint emits all values within r bits, equal values meet in one bucket, and fingerprints that
share a value are neighbours. Values travel as sorted, shortened hashes; the few that repeat are then
compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.blocks import by_bucket, is_in, mixed, pack, unpack
from eventlens.llm.components import connected_components

GROUP_FINGERPRINTS = 4096
BUCKET_VARIANTS = 1 << 21


def fingerprint(text: str | None, words: int = 4, seed: int = 42) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 for a text without words.

    A-Z are lower-cased first. A text with fewer words has one shingle of all its words.
    """
    tokens = text.encode().lower().split() if text else []
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
    ends = np.cumsum(sizes + 1) - 1
    last = min(words, len(tokens)) - 1
    places = zip((ends - sizes)[: len(tokens) - last].tolist(), ends[last:].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in places], np.uint64)
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[part : part + (1 << 16)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def simhash_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4, distance: int = 4) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    Fingerprints link at `distance` or fewer differing bits; component_id is the smallest doc_id
    reachable over links. Texts without words have fingerprint 0 and link like any other. Documents with
    a null id take part and are never the smallest unless no other is reachable. Repeated rows stay
    repeated. An empty table gives an empty result.
    """

    def prints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.array([fingerprint(t, words) for t in batch.text], np.uint64)
            yield pd.DataFrame({"doc_id": batch.doc_id, "print": found.view(np.int64)})

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    documents = rows.mapInPandas(prints, "doc_id long, print long").checkpoint()
    distinct = documents.groupBy("print").agg(F.min("doc_id").alias("first"))
    roots = connected_components(ball_links(distinct.select("print"), distance)).withColumnRenamed("node", "print")
    classes = distinct.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    smallest = classes.groupBy("root").agg(F.min("first").alias("component_id"))
    members = classes.join(smallest, "root").select("print", "component_id")
    hexadecimal = F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint")
    return documents.join(members, "print").select("doc_id", hexadecimal, "component_id")


def ball_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most `distance` bits apart.

    Fingerprints that share a variant link to the smallest of them, not to each other, so the links of
    a dense group grow with its size only.
    """
    total = prints.count()
    near, far = distance // 2, distance - distance // 2
    masks = _masks(far)
    inner = np.bitwise_count(masks) <= near
    groups = 64 + total // GROUP_FINGERPRINTS
    buckets = 64 + total * len(masks) // BUCKET_VARIANTS
    drop = np.uint64(64 - min(64, (total * len(masks)).bit_length() + 10))

    def variants(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        own = rows["print"].to_numpy(np.int64).view(np.uint64)
        values = (own[:, None] ^ masks[None, :]).ravel()
        return own, values, mixed(values) >> drop

    def bucket_of(hashes: np.ndarray) -> np.ndarray:
        scale = np.uint64(max(0, 48 - int(drop)))  # leaves 16 bits
        return ((hashes >> scale) * np.uint64(buckets) >> np.uint64(64 - int(drop)) - scale).astype(np.int64)

    def emit(rows: pd.DataFrame) -> pd.DataFrame:
        hashes = variants(rows)[2]
        hashes.sort()
        cuts = np.searchsorted(bucket_of(hashes), np.arange(buckets + 1))
        group = int(rows["group"].iat[0])
        parts = [(b, group, pack(hashes[x:y])) for b, (x, y) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if y > x]
        return pd.DataFrame(parts, columns=["bucket", "group", "hashes"])

    def collide(rows: pd.DataFrame) -> pd.DataFrame:
        parts = [unpack(x) for x in rows.hashes]
        hashes = np.concatenate(parts)
        hashes.sort()
        repeated = hashes[1:][hashes[1:] == hashes[:-1]]
        found = [(g, p[is_in(p, repeated)]) for g, p in zip(rows["group"], parts, strict=True)] if len(repeated) else []
        return pd.DataFrame([(g, pack(h)) for g, h in found if len(h)], columns=["group", "hashes"])

    def resolve(rows: pd.DataFrame, hits: pd.DataFrame) -> pd.DataFrame:
        parts = []
        if len(hits) and len(rows):
            own, values, hashes = variants(rows)
            wanted = np.flatnonzero(is_in(hashes, np.sort(np.concatenate([unpack(x) for x in hits.hashes]))))
            values, owner, close = values[wanted], own[wanted // len(masks)], inner[wanted % len(masks)]
            order = np.argsort(values)
            parts = by_bucket((mixed(values[order]) % np.uint64(buckets)).astype(np.int64), values[order], owner[order], close[order])
        return pd.DataFrame([(b, pack(v), pack(o), pack(c)) for b, (v, o, c) in parts], columns=["bucket", "variants", "prints", "close"])

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        values, owners, close = (np.concatenate([unpack(x) for x in rows[c]]) for c in ("variants", "prints", "close"))
        order = np.lexsort((owners, close == 0, values))
        values, owners, close = values[order], owners[order], close[order]
        first = np.concatenate([[True], values[1:] != values[:-1]])
        head = np.maximum.accumulate(np.where(first, np.arange(len(values)), 0))
        pairs = np.stack([owners[head], owners], axis=1)[(head != np.arange(len(values))) & (close[head] == 1)]
        pairs = np.unique(pairs, axis=0)
        pairs = pairs[np.bitwise_count(pairs[:, 0] ^ pairs[:, 1]) <= distance]
        return pd.DataFrame(pairs.view(np.int64), columns=["a", "b"])

    grouped = prints.select(F.pmod(F.xxhash64("print"), F.lit(groups)).cast("int").alias("group"), "print").repartition(groups, "group")
    emitted = grouped.groupBy("group").applyInPandas(emit, "bucket int, group int, hashes binary")
    hits = emitted.repartition(buckets, "bucket").groupBy("bucket").applyInPandas(collide, "group int, hashes binary")
    shared = grouped.groupBy("group").cogroup(hits.groupBy("group")).applyInPandas(resolve, "bucket int, variants binary, prints binary, close binary")
    return shared.groupBy("bucket").applyInPandas(link, "a long, b long")


def _masks(radius: int) -> np.ndarray:
    """All 64-bit values with at most `radius` bits set."""
    bits = (sum(1 << b for b in chosen) for size in range(radius + 1) for chosen in combinations(range(64), size))
    return np.fromiter(bits, np.uint64)
