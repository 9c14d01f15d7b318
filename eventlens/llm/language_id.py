"""Language identification with a bit-sliced Bloom filter of byte n-grams.

A slot of the filter holds one bit per language, so one lookup tells every language that knows an
n-gram. The language with the most n-grams, after taking off expected false positives, wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.blocks import SubstringHasher

ORDER = 5  # bytes in an n-gram
SLOT_BITS = 22
HASHES = 2
UNDETERMINED = "und"
LETTER = re.compile(r"[^\W\d_]")


@dataclass
class LanguageModel:
    """Languages, the filter (slots by bytes of language bits) and each language's false-positive rate."""

    languages: list[str]
    slots: np.ndarray
    false_rate: np.ndarray


def _grams(text: str, hasher: SubstringHasher) -> np.ndarray:
    data = np.frombuffer(f" {text.lower()} ".encode(), np.uint8)
    return hasher.grams(hasher.prefixes(data), ORDER)


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    return [(grams >> np.uint64(k * SLOT_BITS)).astype(np.int64) & ((1 << SLOT_BITS) - 1) for k in range(HASHES)]


def train_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", max_rows: int = 2_000) -> LanguageModel:
    """Fit on rows with a text and a language, on a fixed sample of about `max_rows` per language if there are more.

    A language knows an n-gram that it uses at least a quarter as often as the language that uses it most.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    shares = rows.groupBy("lang").count().select("lang", ((1 << 20) * F.least(F.lit(1.0), max_rows / F.col("count"))).alias("share"))
    # One row per language, as in the model itself; texts are drawn before anything is shuffled.
    sample = rows.join(F.broadcast(shares), "lang").where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.col("share"))
    sample = sample.select("lang", "text").distinct()  # copies of a text are drawn together, so count them once

    def count(texts: pd.DataFrame) -> pd.DataFrame:
        hasher = SubstringHasher()
        grams, counts = np.unique(np.concatenate([np.unique(_grams(t, hasher)) for t in texts.text]), return_counts=True)
        used = counts > (1 if len(texts) > 20 else 0)
        return pd.DataFrame({"lang": texts.lang.iloc[:1], "grams": [grams[used].tobytes()], "rates": [(counts[used] / len(texts)).tobytes()]})

    found = sample.groupBy("lang").applyInPandas(count, "lang string, grams binary, rates binary").toPandas().sort_values("lang")
    languages = found.lang.tolist()
    slots = np.zeros((-(-max(1, len(languages)) // 8), 1 << SLOT_BITS), np.uint8)
    if languages:
        parts = [np.frombuffer(g, np.uint64) for g in found.grams]
        grams, place = np.unique(np.concatenate(parts), return_inverse=True)
        rates = np.concatenate([np.frombuffer(r, float) for r in found.rates])
        highest = np.zeros(len(grams))
        np.maximum.at(highest, place, rates)
        known = np.split(rates * 4 >= highest[place], np.cumsum([len(p) for p in parts])[:-1])
        for number, (part, keep) in enumerate(zip(parts, known, strict=True)):
            for slot in _slots(part[keep]):
                slots[number // 8, slot] |= 1 << number % 8
    fill = np.array([np.count_nonzero(slots[n // 8] & (1 << n % 8)) for n in range(len(languages))]) / (1 << SLOT_BITS)
    return LanguageModel(languages, slots, fill**HASHES)


def identify(text: str | None, model: LanguageModel, hasher: SubstringHasher) -> tuple[str, float]:
    """The language of a whole text and how clearly it leads, from 0 to 1."""
    if not text or not model.languages or not LETTER.search(text):
        return UNDETERMINED, 0.0
    grams = _grams(text, hasher)
    first, *others = _slots(grams)
    hits = []
    for plane in model.slots:
        masks = plane[first]
        for slot in others:
            masks &= plane[slot]
        hits.append(np.bincount(masks, minlength=256) @ np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"))
    counts = np.concatenate(hits)[: len(model.languages)]
    counts = np.maximum(0, (counts - len(grams) * model.false_rate) / (1 - model.false_rate))
    best = int(np.argmax(counts))
    second = np.delete(counts, best).max(initial=0)
    return model.languages[best], float(counts[best] / (counts[best] + second)) if counts[best] else 0.0


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, lang_pred and score.

    lang_pred is `und` with score 0 for a null text, a text without letters, or a model without languages.
    Ties go to the language that sorts first; repeated rows stay repeated.
    """

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = SubstringHasher()
        for batch in batches:
            found = [identify(text, model, hasher) for text in batch.text]
            yield pd.DataFrame({"doc_id": batch.doc_id, "lang_pred": [x[0] for x in found], "score": [x[1] for x in found]})

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(predict, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
