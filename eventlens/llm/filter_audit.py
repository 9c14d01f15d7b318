"""How quality filters interact: what each removes in every order of application.

Documents are counted per part of the collection and per combination of filters that they fail. All
orders of the filters then follow from the survivors of each subset of filters. The subsets are walked in
Gray-code order, which turns one filter on or off at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#$%&*|"
TEXT_FILTERS = "ABCDE"


def text_failures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """One row per document: doc_id, part and fails, whose bits say which of five filters the text fails.

    A: under 100 words. B: distinct words are under 80 % of the words. C: letters A to Z are over 10 % of
    the characters. D: holds one of #$%&*|. E: the same text has a smaller id anywhere in the collection.
    A null text is empty and a null part is an empty string. Rows that repeat an id and its text share one
    verdict on E; a null id comes after all others.
    """
    kind = docs.schema[id_col].dataType
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("digest", F.unhex(F.sha2(F.col("text").cast("binary"), 256)))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(fails=[_failures(text) for text in batch.text]).drop(columns="text")

    # Small rows take the place of the texts before anything is shuffled.
    facts = rows.mapInPandas(measure, f"doc_id {kind.simpleString()}, part string, digest binary, fails int").checkpoint()
    first = facts.groupBy(F.col("digest").alias("first_digest")).agg(F.min("doc_id").alias("first_id"))
    # Joined on both columns, so that the copies of a frequent text are spread by their ids.
    same = (F.col("digest") == F.col("first_digest")) & F.col("doc_id").eqNullSafe(F.col("first_id"))
    repeats = F.when(F.col("first_digest").isNull(), F.lit(16)).otherwise(F.lit(0))
    return facts.join(first, same, "left").select("doc_id", "part", (F.col("fails") + repeats).alias("fails"))


def _failures(text: str) -> int:
    data = text.encode()
    words = data.split()  # at the six ASCII white-space characters only
    upper = len(data) - len(data.translate(None, UPPER))
    symbols = len(data) != len(data.translate(None, SYMBOLS))
    return (len(words) < 100) + 2 * (100 * len(set(words)) < 80 * len(words)) + 4 * (100 * upper > 10 * len(text)) + 8 * symbols


def audit_filters(documents: DataFrame, labels: DataFrame, filters: str = TEXT_FILTERS) -> DataFrame:
    """One row per part, order of the filters and step.

    documents has doc_id, part and fails, where bit i says that the document fails filters[i]. labels has
    doc_id, quality and toxic. A step's counts: kept after it, removed by it, redundant (fail its filter but
    went earlier), unique_fails (fail its filter only), good_lost and toxic_lost (removed, labelled so), and
    shapley, what its filter removes summed over all orders. Documents without a label count as neither; a
    document labelled twice is good or toxic if one of the labels says so. An empty table gives no rows.
    """
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    cells = documents.join(marks, "doc_id", "left").groupBy("part", "fails").agg(F.count("*").alias("documents"), F.sum(F.coalesce("good", F.lit(0))).alias("good"), F.sum(F.coalesce("toxic", F.lit(0))).alias("toxic"))

    def steps(part: pd.DataFrame) -> pd.DataFrame:  # one row for each combination of failed filters
        rows = interaction_steps(filters, part.fails.to_numpy(), part[["documents", "good", "toxic"]].to_numpy(np.int64))
        rows.insert(0, "part", part.part.iloc[0])
        return rows

    counts = ", ".join(f"{name} long" for name in ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"])
    return cells.groupBy("part").applyInPandas(steps, f"part string, filter_order string, step int, {counts}")


def surviving(filters: int, fails: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The counts that survive each subset of filters, by the subset's bits.

    Every cell keeps the number of its failed filters that are on. A cell leaves the running survivors when
    that number rises from zero and comes back when it falls to zero.
    """
    active = np.zeros(len(fails), np.int64)
    running = counts.sum(axis=0)
    states = np.zeros((1 << filters, counts.shape[1]), np.int64)
    states[0] = running
    for number in range(1, 1 << filters):
        subset = number ^ (number >> 1)
        toggled = subset ^ ((number - 1) ^ ((number - 1) >> 1))
        hit = (fails & toggled) != 0
        if subset & toggled:
            running = running - counts[hit & (active == 0)].sum(axis=0)
            active[hit] += 1
        else:
            active[hit] -= 1
            running = running + counts[hit & (active == 0)].sum(axis=0)
        states[subset] = running
    return states


def interaction_steps(filters: str, fails: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
    """All orders and steps of one part; the columns of counts are documents, good and toxic ones."""
    states = surviving(len(filters), fails, counts)
    every = len(states) - 1
    rows, shares = [], dict.fromkeys(filters, 0)
    for order in permutations(sorted(filters)):
        before = 0
        for step, name in enumerate(order, 1):
            bit = 1 << filters.index(name)
            removed, good, toxic = states[before] - states[before | bit]
            failing = states[0][0] - states[bit][0]
            alone = states[every ^ bit][0] - states[every][0]
            before |= bit
            shares[name] += removed
            rows.append(("".join(order), step, states[before][0], removed, failing - removed, alone, good, toxic))
    found = pd.DataFrame(rows, columns=["filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"])
    return found.assign(shapley=[shares[order[step - 1]] for order, step, *_ in rows])
