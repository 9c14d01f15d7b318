"""The filter audit against applying the filters one by one. Texts are made up for the test."""

from collections import Counter
from itertools import permutations

from eventlens.llm.filter_audit import audit_filters, text_failures

LONG = " ".join(f"word{i}" for i in range(120))
ROWS = [
    (1, LONG, "en"), (2, LONG, "de"), (3, "few words", "en"), (4, "", "en"), (5, None, "en"), (6, "a " * 150, None), (7, "A B C " * 60, ""), (8, LONG + " 5%", "en"),
    (9, "few words", "en"), (9, "few words", "en"), (10, LONG.upper(), "de"), (11, LONG + "\x85x\u2003y", "de"), (12, "Été " * 99 + "$", "fr"), (13, LONG + "!", "fr"),
    *[(i, LONG, "de") for i in range(20, 60)],
]
LABELS = [(1, 1, 0), (2, 1, 1), (3, 0, 1), (8, 1, 0), (8, 0, 1), (20, 1, None), (77, 1, 1)]
COLUMNS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def failed(row):
    text = row[1] or ""
    words = [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in text).split(" ") if w]
    upper = sum("A" <= c <= "Z" for c in text)
    tests = {
        "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * upper > 10 * len(text),
        "D": any(c in "#$%&*|" for c in text), "E": any((other[1] or "") == text and other[0] < row[0] for other in ROWS),
    }
    return {name for name, fails in tests.items() if fails}


def expected():
    good, toxic = {d for d, q, _ in LABELS if q == 1}, {d for d, _, t in LABELS if t == 1}
    found, shares = {}, Counter()
    for part in {r[2] or "" for r in ROWS}:
        rows = [(r[0], failed(r)) for r in ROWS if (r[2] or "") == part]
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[1]]
                left = [r for r in left if name not in r[1]]
                shares[part, name] += len(gone)
                failing = sum(name in f for _, f in rows)
                found[part, "".join(order), step] = [len(left), len(gone), failing - len(gone), sum(f == {name} for _, f in rows), sum(d in good for d, _ in gone), sum(d in toxic for d, _ in gone)]
    return {(part, order, step): (*counts, shares[part, order[step - 1]]) for (part, order, step), counts in found.items()}


def test_every_order_equals_applying_the_filters_one_by_one(spark):
    docs = spark.createDataFrame([(*r, 0) for r in ROWS], "doc_id long, text string, lang string, fails int").repartition(5)
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    found = audit_filters(text_failures(docs), labels).collect()
    assert {(r.part, r.filter_order, r.step): tuple(r[c] for c in COLUMNS) for r in found} == expected()
    assert len(found) == 4 * 120 * 5


def test_empty_tables_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "x", "en"), (None, "x", "en"), (3, "x", "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(text_failures(docs.limit(0)), labels).count() == 0
    last = audit_filters(text_failures(docs), labels).where("filter_order = 'EABCD' and step = 1").first()
    assert (last.kept, last.removed) == (1, 2)  # rows without an id come after the one with an id
