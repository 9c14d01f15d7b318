"""Deduplication operators against brute-force models on made-up texts."""

import hashlib
import random

import numpy as np
import pytest
import xxhash

from eventlens.llm.blocks import document_blocks
from eventlens.llm.collection_index import smallest_sharing
from eventlens.llm.components import connected_components
from eventlens.llm.passage_dedup import dedup_passages
from eventlens.llm.simhash_dedup import ball_links, simhash_components
from eventlens.llm.suffix_dedup import dedup_substrings

SCHEMA = "doc_id long, block string, text string, bucket int, n_removed int"  # with names the operators use themselves


def made_up(seed: int = 3) -> list[tuple]:
    """Texts that share passages, with nulls, empty texts, repeated rows and one long text."""
    rng = random.Random(seed)
    words = ["alpha", "be", "Gamma", "dé", "e", "zeta,", "ημ", "iota.", "x", "k" * 9]
    line = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared = [line(40) for _ in range(4)]
    texts = [line(30) + "\n" + rng.choice(shared)[rng.randrange(30) :] + "\t" + line(rng.randrange(30)) for _ in range(60)]
    texts += [texts[5], shared[0], "", None, "word", " \n ", "ab" * 400, "ab" * 300, line(6000) + shared[1]]
    return [(i, "b", t, 1, 2) for i, t in enumerate(texts)] + [(5, "b", texts[5], 1, 2), (None, None, shared[0], None, None)]


@pytest.fixture(scope="module")
def rows():
    return made_up()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def order(doc_id):
    return (doc_id is None, doc_id or 0)


def test_smallest_sharing_equals_a_dictionary():
    for seed in range(40):
        rng = random.Random(seed)
        letters = b"ab" if seed % 2 else b"\x00\xffabc"
        strings = [bytes(rng.choice(letters) for _ in range(rng.choice([0, 1, 5, 20, 40]))) for _ in range(rng.randint(1, 30))]
        ranks = np.array([rng.randint(0, 9) for _ in strings])
        size = rng.choice([1, 3, 6])
        least = {}
        for text, rank in zip(strings, ranks, strict=True):
            for i in range(len(text) - size + 1):
                least[text[i : i + size]] = min(least.get(text[i : i + size], 99), rank)
        want = [[least[t[i : i + size]] for i in range(len(t) - size + 1)] for t in strings]
        assert [list(x) for x in smallest_sharing(strings, ranks, size, chunk=rng.choice([1, 7, 1000]))] == want


def test_substrings_equal_brute_force(docs, rows):
    first = {}
    texts = [(r[0], (r[2] or "").encode()) for r in rows]
    for doc_id, text in texts:
        for i in range(len(text) - 49):
            first[text[i : i + 50]] = min(first.get(text[i : i + 50], (True, 9)), order(doc_id))
    want = []
    for doc_id, text in texts:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 49):
            if first[text[i : i + 50]] < order(doc_id):
                gone[i : i + 50] = True
        left = bytes(np.frombuffer(text, np.uint8)[~gone])
        runs = int(np.sum(np.diff(gone.astype(int), prepend=0) == 1))
        want.append((doc_id, len(text), int(gone.sum()), runs, hashlib.sha256(left).hexdigest()))
    got = [tuple(r) for r in dedup_substrings(docs).drop("text").collect()]
    assert sorted(got, key=lambda r: (order(r[0]), r[1:])) == sorted(want, key=lambda r: (order(r[0]), r[1:]))
    assert any(r[2] for r in want)


def test_cuts_in_whole_characters_keep_split_ones(spark):
    shared = "é" * 10 + "".join(chr(0x3B1 + i % 24) for i in range(40))
    # è and é start with the same byte, so the cut ends inside a character.
    rows = [(1, "x" + shared + "è"), (2, "yy" + shared + "é"), (3, None)]
    left = {r.doc_id: r for r in dedup_substrings(spark.createDataFrame(rows, "doc_id long, text string"), whole_characters=True).collect()}
    assert left[1].text == rows[0][1] and left[3].text == ""
    assert left[2].text == "yyé" and left[2].n_removed == len(shared.encode()) and left[2].n_spans == 1
    assert "\ufffd" in dedup_substrings(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id = 2").first().text


def test_ids_in_regular_steps_fill_all_blocks(spark):
    for step in (64, 65, 4096):
        ids = spark.range(0, 2000 * step, step).selectExpr("id doc_id", "'text' text")
        blocks, count, _ = document_blocks(ids, "doc_id", "text")
        assert blocks.select("block").distinct().count() == count


def test_passages_equal_brute_force(docs, rows):
    seen, found = set(), {}
    for doc_id, text in sorted({(r[0], r[2] or "") for r in rows}, key=lambda r: order(r[0])):
        words = text.encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone[i : i + 20] = [True] * 20
            seen.add(window)
        left = b" ".join(w for w, g in zip(words, gone, strict=True) if not g)
        found[doc_id] = (len(words), sum(gone), hashlib.sha256(left).hexdigest())
    got = dedup_passages(docs).drop("text").collect()
    assert len(got) == len(rows)
    assert all(tuple(r)[1:] == found[r.doc_id] for r in got)


def brute_print(text: str) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text).encode().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(len(words) - 3)] or [b" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles] if words else []
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_fingerprints_and_groups_equal_brute_force(docs, rows):
    prints = {(r[0], brute_print(r[2] or "")) for r in rows}
    group = {p: {p} for _, p in prints}
    for a in list(group):
        for b in list(group):
            if (a ^ b).bit_count() <= 4 and group[a] is not group[b]:
                group[a] |= group[b]
                for p in group[a]:
                    group[p] = group[a]
    got = simhash_components(docs).collect()
    assert len(got) == len(rows)
    for row in got:
        number = int(row.fingerprint, 16)
        assert (row.doc_id, number) in prints
        assert row.component_id == min((i for i, p in prints if p in group[number]), key=order)


@pytest.mark.parametrize("distance", [3, 4])
def test_ball_links_connect_every_close_pair(spark, distance):
    rng = random.Random(1)
    base = [rng.getrandbits(64) for _ in range(30)]
    values = {b ^ sum(1 << k for k in rng.sample(range(64), rng.randrange(7))) for b in base for _ in range(8)}
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    links = ball_links(spark.createDataFrame([(signed(v),) for v in values], "print long"), distance)
    roots = {r.node: r.root for r in connected_components(links).collect()}
    for a in values:
        for b in values:
            if a != b and (a ^ b).bit_count() <= distance:
                assert roots[signed(a)] == roots[signed(b)]
    assert all((r.a ^ r.b).bit_count() <= distance or ((r.a ^ r.b) % (1 << 64)).bit_count() <= distance for r in links.collect())


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    roots = {r.node: r.root for r in connected_components(edges).collect()}
    assert roots == {i: 0 for i in range(61)} | {100: 100, 101: 100}


@pytest.mark.parametrize("operator", [dedup_substrings, dedup_passages, simhash_components])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).collect() == []
