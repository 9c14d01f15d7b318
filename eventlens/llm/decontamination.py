"""Find benchmark items in documents, also with other numbers, names and units.

Words become templates: numbers, names and units turn into typed placeholders. A capitalised word at the
start of a sentence is tried both as a word and as a name. Windows of eight template words are joined by
hash. An item is found where enough of its windows occur together and each value that was replaced is
replaced the same way throughout that occurrence. Windows that are mostly placeholders are joined by their
own words instead.
"""

from __future__ import annotations

import collections
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.blocks import mixed

WINDOW = 8
LINE_WORDS = 3
FILTER_BITS = 1 << 23
NUMBER = re.compile(r"[-+]?[$€£]?[-+]?\d[\d.,:/]*(?:e[-+]?\d+)?(%|[a-z°]{1,4})?")
UNITS = frozenset("% percent mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres kilometers kilometres mg g kg t lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces ton tons ml l liter liters litre litres gallon gallons s sec second seconds min minute minutes h hr hour hours day days week weeks month months year years cent cents dollar dollars euro euros usd eur gbp kmh mph hz w kw v a j n pa c f k".split())
#: Bits of a word's code: capitalised, ends a sentence, number, unit.
CAPITAL, STOP, IS_NUMBER, IS_UNIT = 1, 2, 4, 8
PLACEHOLDERS = np.array([1, 2, 3], np.uint64) << np.uint64(40)
STEP = np.uint64(0x9E3779B97F4A7C15)
#: Words that are hashed together.
GROUP = 1 << 17
#: Kinds of windows.
PLAIN, NAMED, EXACT = 0, 1, 2
#: Marks the value of a word that starts a sentence.
START = 1 << 60
WINDOW_SCHEMA = "id long, place int, kind int, window long, slots array<long>"


class Hit(NamedTuple):
    """An item's window at a place of a document, with the values in the slots of both."""

    place: int
    at: int
    part: int
    template: bool
    old: list[int]
    new: list[int]


class _Words(dict):
    """Codes of words: a hash of the word without case and outer punctuation, with four flag bits."""

    def __missing__(self, word: str) -> int:
        if len(self) > 300_000:
            self.clear()
        core = word.strip(".,;:!?\"'()[]{}«»“”‘’…¿¡")
        lower = core.lower()
        flags = CAPITAL * (core[:1].isupper() and (len(core) == 1 or not core.isupper())) | STOP * word.rstrip("\"')]»”’").endswith((".", "!", "?", ":"))
        flags |= IS_NUMBER * bool(NUMBER.fullmatch(lower)) | IS_UNIT * (lower in UNITS or word == "%")
        self[word] = code = xxhash.xxh64_intdigest(lower.encode()) & ~15 | flags
        return code


def _hashes(kinds: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
    """A hash of the size template words from each place on."""
    spread, found = mixed(kinds), np.zeros(len(places), np.uint64)
    for k in range(size):
        found *= STEP
        found += spread[places + k]
    return mixed(found)


def _counts(marks: np.ndarray, size: int) -> np.ndarray:
    """How many places of every run of size places are marked."""
    total = np.concatenate([[0], np.cumsum(marks)])
    return total[size:] - total[:-size]


def _windows(codes: np.ndarray, lengths: np.ndarray, sizes: list[int] | None) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, int]]:
    """Windows of texts that stand one after another: kind, places, hashes, all values, size.

    A capitalised word at the start of a sentence may be a name or not. PLAIN windows take it as it is, NAMED
    ones have a placeholder there. Where more than half the words could be placeholders, an EXACT window
    holds the words themselves. Without sizes, windows have WINDOW words or all words of a shorter text.
    """
    flags, codes = (codes & np.uint64(15)).astype(np.int64), codes >> np.uint64(4)
    ends, own = np.cumsum(lengths), np.repeat(lengths, lengths)
    left = np.repeat(ends, lengths) - np.arange(len(codes))
    after = np.where(left == own, STOP, np.roll(flags, 1))
    number = flags & IS_NUMBER > 0
    unit = (flags & IS_UNIT > 0) & (after & IS_NUMBER > 0)
    capital = flags & CAPITAL > 0
    first = capital & (after & STOP > 0) & ~number & ~unit
    values = codes | first * np.uint64(START)
    slots = [number | unit | capital & ~first, number | unit | capital, np.zeros(len(codes), bool)]
    kinds = [np.select([number & slot, unit & slot, slot], PLACEHOLDERS, codes) for slot in slots]
    for size in np.unique(np.minimum(own, WINDOW)).tolist() if sizes is None else sizes:
        places = np.flatnonzero((left >= size) & ((sizes is not None) | (np.minimum(own, WINDOW) == size)))
        plain, named = (_counts(slot, size)[places] for slot in slots[:2])
        chosen = [plain * 2 <= size, (named * 2 <= size) & (named > plain), named * 2 > size]
        for kind in (PLAIN, NAMED, EXACT):
            at = places[chosen[kind]]
            yield kind, at, _hashes(kinds[kind], at, size), np.where(slots[kind], values, np.uint64(0)).astype(np.int64), size


def _coded(batch: pd.DataFrame, words: _Words) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The ids, word codes and lengths of the rows, some hundred thousand words at a time."""
    ids, parts, total = [], [], 0
    for number, text in zip(batch.id, batch.text, strict=True):
        tokens = text.split()
        ids.append(number)
        parts.append(np.fromiter(map(words.__getitem__, tokens), np.uint64, len(tokens)))
        total += len(tokens)
        if total > GROUP:
            yield np.array(ids), np.concatenate(parts), np.array([len(p) for p in parts])
            ids, parts, total = [], [], 0
    if total:
        yield np.array(ids), np.concatenate(parts), np.array([len(p) for p in parts])


def template_windows(rows: DataFrame, wanted: np.ndarray | None = None, sizes: list[int] | None = None) -> DataFrame:
    """Template windows of (id, text) rows: id, place, kind, window and the values in its slots.

    wanted is a bit for each window hash modulo FILTER_BITS; other windows are left out. sizes are the
    lengths of the windows; without them, texts shorter than WINDOW words are one window.
    """

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = _Words()
        for batch in batches:
            for ids, codes, lengths in _coded(batch, words):
                starts = np.cumsum(lengths) - lengths
                for kind, places, found, values, size in _windows(codes, lengths, sizes):
                    if wanted is not None:
                        at = found % np.uint64(FILTER_BITS)
                        keep = wanted[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 == 1
                        places, found = places[keep], found[keep]
                    text = np.searchsorted(starts, places, "right") - 1
                    slots = pd.Series([values[p : p + size] for p in places.tolist()], dtype=object)
                    yield pd.DataFrame({"id": ids[text], "place": (places - starts[text]).astype(np.int32), "kind": np.int32(kind), "window": found.view(np.int64), "slots": slots})

    return rows.mapInPandas(windows, WINDOW_SCHEMA)


def _wanted_bits(windows: DataFrame) -> np.ndarray:
    """A filter of one megabyte at any size of the benchmark; more items only let more windows through."""
    bit = F.pmod("window", F.lit(FILTER_BITS)) + 1  # Spark's bitmaps count from 1
    buckets = windows.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("bucket"))
    found = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in buckets.agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect():
        found[(row.bucket - 1) * 4096 : row.bucket * 4096] = np.frombuffer(row.bits, np.uint8)
    return found


def _judged(hits: list[Hit], windows: int, templates: int, share: float) -> tuple[float, bool] | None:
    """The share of an item's windows in one occurrence and whether all values are the same, if it counts.

    Names inside sentences, numbers and units must be replaced the same way everywhere. A word at the start
    of a sentence may be no name: a window where it disagrees is left out.
    """
    rules, loose = collections.defaultdict(set), collections.defaultdict(collections.Counter)
    for hit in hits:
        for old, new in zip(hit.old, hit.new, strict=True):
            if (old | new) & START:
                loose[old & ~START][new & ~START] += 1
            elif old:
                rules[old].add(new)
    if any(len(new) > 1 for new in rules.values()) and not all(old in new for old, new in rules.items()):
        return None
    allowed = {old: {new.most_common(1)[0][0]} for old, new in loose.items()} | rules
    fits = lambda hit: all(not old or new & ~START in allowed[old & ~START] for old, new in zip(hit.old, hit.new, strict=True))
    hits = [hit for hit in hits if fits(hit)]
    found = max(len({hit.part for hit in hits}) / windows, len({hit.part for hit in hits if hit.template}) / max(1, templates))
    same = all(old & ~START == new & ~START for hit in hits for old, new in zip(hit.old, hit.new, strict=True))
    return (found, same) if found >= share else None


def _occurrences(hits: list[Hit], reach: int) -> Iterator[list[list[Hit]]]:
    """Ways to group the hits of an item in a document by occurrence, the strictest first.

    Word for word, with up to `reach` words more or less in between, and in parts all over the document.
    """
    shifts = collections.defaultdict(list)
    for hit in hits:
        shifts[hit.at - hit.place].append(hit)
    yield list(shifts.values())
    near = []
    for shift in shifts:
        places, group = {}, []
        for other in sorted(range(shift - reach, shift + reach + 1), key=lambda other: abs(other - shift)):
            group += [hit for hit in shifts.get(other, []) if places.setdefault(hit.place, other) == other]
        near.append(group)
    yield near
    yield [hits]


def _verdicts(batches: Iterator[pd.DataFrame], share: float) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for row in batch.itertuples():
            hits = [Hit(p, a, w, t, o.tolist(), n.tolist()) for p, a, w, t, o, n in zip(row.place, row.at, row.part, row.template, row.old, row.new, strict=True)]
            for groups in _occurrences(hits, max(WINDOW, row.windows // 2)):
                passed = [found for group in groups if (found := _judged(group, row.windows, row.templates, share))]
                if passed:
                    rows.append((row.doc_id, row.item_id, max(found for found, _ in passed), any(same for _, same in passed)))
                    break
        yield pd.DataFrame(rows, columns=["doc_id", "item_id", "share", "same_values"])


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", share: float = 0.5) -> DataFrame:
    """One row for each document and benchmark item found in it: doc_id, item_id, share, same_values.

    An item counts as found if at least `share` of its windows, or of those that are at least half literal
    words, stand in one occurrence, where every replaced value is replaced consistently; other occurrences
    may have other values. Windows with fewer literal words only match the same words. same_values tells that
    one occurrence is an exact copy. Items shorter than eight words are one window and are found wherever
    these words stand; those of up to three words only where they are a whole line. Null texts match nothing; repeated rows give one result; empty tables give an empty one.
    """
    rows = lambda frame, number, text: frame.select(F.col(number).cast("long").alias("id"), F.col(text).alias("text")).where("text is not null and id is not null")
    place = Window.partitionBy("id", "place")  # all windows of a place are one part of the item
    parts = template_windows(rows(benchmark, item_col, item_text_col).distinct())
    items = parts.withColumns({"part": F.min_by("window", "kind").over(place), "template": F.min("kind").over(place) == PLAIN}).withColumnRenamed("id", "item_id").checkpoint()
    counts = items.groupBy("item_id").agg(F.countDistinct("part").alias("windows"), F.countDistinct(F.when(F.col("template"), F.col("part"))).alias("templates"))
    sizes = sorted(row[0] for row in items.select(F.size("slots")).distinct().collect())
    texts, wanted = rows(docs, id_col, text_col), _wanted_bits(items)
    found = template_windows(texts, wanted, [size for size in sizes if size > LINE_WORDS])
    if sizes and sizes[0] <= LINE_WORDS:
        lines = texts.select("id", F.explode(F.split("text", "\n")).alias("text"))
        short = F.regexp_count("text", F.lit(r"\S+")).between(1, LINE_WORDS)
        found = found.union(template_windows(lines.where(short), wanted))
    found = found.select(F.col("id").alias("doc_id"), "window", F.col("place").alias("at"), F.col("slots").alias("new"))
    pairs = found.join(items.withColumnRenamed("slots", "old"), "window")
    fields = ["place", "at", "part", "template", "old", "new"]
    hits = pairs.groupBy("doc_id", "item_id").agg(F.collect_set(F.struct(fields)).alias("hits"))
    seen = lambda hits: F.size(F.array_distinct(F.transform(hits, lambda hit: hit.part)))
    enough = (seen(F.col("hits")) >= share * F.col("windows")) | (seen(F.filter("hits", lambda hit: hit.template)) >= share * F.greatest("templates", F.lit(1)))
    return hits.join(counts, "item_id").where(enough).select("doc_id", "item_id", "windows", "templates", *(f"hits.{name}" for name in fields)).mapInPandas(
        lambda batches: _verdicts(batches, share), "doc_id long, item_id long, share double, same_values boolean"
    )
