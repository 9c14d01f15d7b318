"""Document quality from two views that teach each other.

One classifier sees what a text looks like, the other only the document's metadata. In each round,
either one labels the unlabelled documents it is surest of for the other. A last regression on held-back
labels calibrates and combines both.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.llm.linear import fit_dense, sigmoid

CATEGORIES = 32
#: Byte classes: lower case, upper case, digits, spaces, line breaks, usual punctuation, other ASCII, non-ASCII.
BYTE_CLASS = np.full(256, 7, np.uint8)
BYTE_CLASS[:128] = 6
for _number, _members in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\r\n", b".,;:'\"-()?")):
    BYTE_CLASS[list(_members)] = _number


@dataclass
class QualityModel:
    """Per view the features' means, spreads and weights; then the weights that combine both views."""

    views: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    combine: np.ndarray

    def score(self, rows: list[np.ndarray]) -> np.ndarray:
        """Chance that each document is good."""
        margins = np.column_stack([_margin(view, x) for view, x in zip(self.views, rows, strict=True)])
        return sigmoid(margins @ self.combine[:-1] + self.combine[-1])


def text_view(text: str | None) -> list[float]:
    """What a whole text looks like: shares of kinds of characters, repetition, lengths."""
    data = (text or "").encode()
    size = max(1, len(data))
    shares = np.bincount(BYTE_CLASS[np.frombuffer(data, np.uint8)], minlength=8) / size
    words = data.split()
    count = max(1, len(words))
    lines = [line for line in data.split(b"\n") if line.strip()]
    same = sum(map(bytes.__eq__, words, words[1:])) / count
    new_lines = len(set(lines)) / max(1, len(lines))
    return [*shares, np.sqrt(shares[6]), np.sqrt(shares[1]), same, len(set(words)) / np.sqrt(count), new_lines, np.log1p(count), np.log1p(size / count)]


def metadata_view(values: tuple) -> np.ndarray:
    """Categories hashed to columns, numbers as logarithms; a null is a category of its own."""
    found = np.zeros(len(values) * CATEGORIES)
    for place, value in enumerate(values):
        if isinstance(value, (int, float)) and value == value:
            found[place * CATEGORIES] = np.log1p(abs(value))
        else:
            found[place * CATEGORIES + 1 + zlib.crc32(str(value).encode()) % (CATEGORIES - 1)] = 1
    return found


def _packed(values: list[float] | np.ndarray) -> bytes:
    return np.asarray(values, np.float32).tobytes()


def _unpacked(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.float32).reshape(len(column), -1) if len(column) else np.zeros((0, 1), np.float32)


def document_views(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", metadata: tuple[str, ...] = ("source", "lang", "n_chars")) -> DataFrame:
    """One small row per document: doc_id and the features of both views."""

    def views(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            others = zip(*(batch[c].astype(object).where(batch[c].notna(), None) for c in names), strict=True) if names else [()] * len(batch)
            yield pd.DataFrame({"doc_id": batch.doc_id, "content": [_packed(text_view(t)) for t in batch.text], "about": [_packed(metadata_view(v)) for v in others]})

    names = [f"about_{i}" for i in range(len(metadata))]
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), *(F.col(c).alias(n) for c, n in zip(metadata, names, strict=True)))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(views, f"doc_id {kind}, content binary, about binary")


def train_quality(views: DataFrame, labels: DataFrame, label_col: str = "quality", max_rows: int = 20_000, rounds: int = 4) -> QualityModel:
    """Co-train on at most about `max_rows` labelled and as many unlabelled documents.

    views comes from document_views(); labels has doc_id and a label of 1 for good or 0. A quarter of the
    labelled rows is held back for the combination. Without both labels, all documents score as good.
    """
    marks = labels.select(F.col("doc_id").alias("id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)").dropDuplicates(["id"])
    joined = views.join(marks, views.doc_id == marks.id, "left").select("content", "about", "label", F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)).alias("draw"))
    labelled, total = joined.agg(F.count("label"), F.count("*")).first()
    share = lambda count: int((1 << 20) * min(1.0, max_rows / max(1, count)))
    sample = joined.where(F.col("draw") < F.when(F.col("label").isNull(), share(total - labelled)).otherwise(share(labelled))).toPandas().sort_values("draw")
    known = sample.label.notna().to_numpy()
    label = sample.label.to_numpy(float)
    held = known & (sample.draw.to_numpy() % 4 == 0)
    rows = [_unpacked(sample[c]) for c in ("content", "about")]
    if min(len(np.unique(label[known & ~held])), len(np.unique(label[held]))) < 2:
        blank = [(np.zeros(x.shape[1]), np.ones(x.shape[1]), np.zeros(x.shape[1] + 1)) for x in rows]
        return QualityModel(blank, np.array([0.0, 0.0, 35.0]))
    taught = [np.where(known & ~held, label, np.nan) for _ in rows]
    for turn in range(rounds + 1):
        models = [_fit(x, y) for x, y in zip(rows, taught, strict=True)]
        if turn == rounds:
            break
        for teacher, pupil in ((0, 1), (1, 0)):
            chance = sigmoid(_margin(models[teacher], rows[teacher]))
            for value, sure in ((1, chance), (0, 1 - chance)):
                free = np.flatnonzero(np.isnan(taught[pupil]) & ~known & (sure > 0.95))
                most = max(1, int((label[known] == value).sum()) // 4)
                taught[pupil][free[np.argsort(-sure[free], kind="stable")[:most]]] = value
    margins = np.column_stack([_margin(m, x[held]) for m, x in zip(models, rows, strict=True)])
    return QualityModel(models, fit_dense(margins, label[held]))


def score_quality(views: DataFrame, model: QualityModel, threshold: float = 0.25) -> DataFrame:
    """One row per document: doc_id, score (chance that it is good) and kept, whether that reaches the threshold."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = model.score([_unpacked(batch[c]) for c in ("content", "about")]) if len(batch) else np.zeros(0)
            yield pd.DataFrame({"doc_id": batch.doc_id, "score": scores, "kept": scores >= threshold})

    return views.mapInPandas(score, T.StructType([views.schema["doc_id"], T.StructField("score", T.DoubleType()), T.StructField("kept", T.BooleanType())]))


def _fit(rows: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    used = ~np.isnan(labels)
    mean, spread = rows[used].mean(axis=0), rows[used].std(axis=0) + 1e-3
    return mean, spread, fit_dense((rows[used] - mean) / spread, labels[used])


def _margin(view: tuple[np.ndarray, np.ndarray, np.ndarray], rows: np.ndarray) -> np.ndarray:
    mean, spread, weights = view
    return np.clip((rows - mean) / spread, -10, 10) @ weights[:-1] + weights[-1]
