"""Toxicity scores from a linear classifier over character n-grams.

Each feature is an n-gram found at least once, twice or three times in a text, scaled by its naive
Bayes log-count ratio between toxic and other texts. A logistic regression weighs the scaled features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.blocks import SubstringHasher
from eventlens.llm.linear import fit_sparse, sigmoid

ORDERS = (5, 7)  # bytes in an n-gram
BITS = 19
LEVELS = 3
SLICES = 64


@dataclass
class ToxicityModel:
    """Weight of every hashed feature, and the intercept."""

    weights: np.ndarray
    intercept: float


def features(text: str | None, hasher: SubstringHasher) -> np.ndarray:
    """Feature numbers of a whole text, each once."""
    data = np.frombuffer(f" {(text or '').lower()} ".encode(), np.uint8)
    sums = hasher.prefixes(data)
    grams = np.sort(np.concatenate([hasher.grams(sums, n) >> np.uint64(64 - BITS) for n in ORDERS]).astype(np.int32))
    if not len(grams):
        return grams
    first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    counts, grams = np.diff(np.append(first, len(grams))), grams[first]
    return np.concatenate([grams[counts > level] + (level << BITS) for level in range(LEVELS)])


def train_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", max_rows: int = 20_000) -> ToxicityModel:
    """Fit on rows with a label of 0 or 1, on a fixed pseudo-random sample if there are over `max_rows`.

    With only one label in the rows, every text gets the share of toxic rows, 0 for no rows.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    counts = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    total = sum(counts.values())
    if len(counts) < 2:
        share = counts.get(1, 0) / max(1, total)
        return ToxicityModel(np.zeros(LEVELS << BITS, np.float32), 35.0 * (2 * share - 1))
    rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int((1 << 20) * min(1.0, max_rows / total)))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher, found = SubstringHasher(), np.zeros((2, LEVELS << BITS), np.int32)
        for batch in batches:
            for text, label in zip(batch.text, batch.label, strict=True):
                found[label][features(text, hasher)] += 1
        parts = np.split(found, SLICES, axis=1)
        yield pd.DataFrame({"part": range(SLICES), "counts": [p.tobytes() for p in parts]})

    def ratios(parts: pd.DataFrame) -> pd.DataFrame:
        clean, toxic = sum(np.frombuffer(c, np.int32).reshape(2, -1).astype(float) for c in parts.counts)
        ratio = np.log((toxic + 1) / (counts[1] * shrink + 2)) - np.log((clean + 1) / (counts[0] * shrink + 2))
        used = np.flatnonzero((np.abs(ratio) > 1) & (toxic + clean >= 5))
        return pd.DataFrame({"number": used + int(parts.part.iat[0]) * len(ratio), "ratio": ratio[used]})

    shrink = min(1.0, max_rows / total)
    chosen = rows.mapInPandas(count, "part int, counts binary").groupBy("part").applyInPandas(ratios, "number int, ratio double").toPandas()
    numbers = chosen.number.to_numpy()
    place = np.full(LEVELS << BITS, -1, np.int32)
    place[numbers] = np.arange(len(numbers))

    def select(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = SubstringHasher()
        for batch in batches:
            found = [place[features(text, hasher)] for text in batch.text]
            yield pd.DataFrame({"label": batch.label, "used": [f[f >= 0].tobytes() for f in found]})

    sample = rows.mapInPandas(select, "label int, used binary").toPandas()
    scales = chosen.ratio.to_numpy()
    weights, intercept = fit_sparse([np.frombuffer(u, np.int32) for u in sample.used], scales, sample.label.to_numpy())
    full = np.zeros(LEVELS << BITS, np.float32)
    full[numbers] = weights * scales
    return ToxicityModel(full, intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, score from 0 to 1 and predicted, 1 if the score is at least 0.5.

    The whole text counts. A null text is scored as an empty one; repeated rows stay repeated.
    """

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = SubstringHasher()
        for batch in batches:
            margins = np.array([model.weights[features(text, hasher)].sum(dtype=float) for text in batch.text])
            scores = sigmoid(margins + model.intercept)
            yield pd.DataFrame({"doc_id": batch.doc_id, "score": scores, "predicted": (scores >= 0.5).astype(np.int32)})

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double, predicted int")
