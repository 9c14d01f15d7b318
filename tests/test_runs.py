"""Runs, as-of lookups and pair counts against plain models on random rows with one very active user. All rows are made up."""

import collections
import itertools
import random

import pytest
from pyspark.sql import functions as F

from eventlens.operators.runs import latest_before, pair_counts, runs_to_marker

START = 1_772_409_600  # 2026-03-02 00:00 UTC


def random_events(count, seed, kinds="vvvcfb"):
    rng = random.Random(seed)
    users = [1] * 6 + [2, 3, 4]  # user 1 has most rows
    return [(seq, rng.choice(users), rng.randrange(3), rng.choice(kinds), START + rng.randrange(4 * 3600) // 7 * 7) for seq in range(count)]


def frame(spark, rows):
    events = spark.createDataFrame(rows, "seq long, user_id long, item_id long, kind string, at long").repartition(5)
    return events.select("seq", "user_id", "item_id", "kind", F.timestamp_seconds("at").alias("ts"))


@pytest.mark.parametrize("bucket", ["1 hour", "1 minute"])
def test_runs_equal_a_walk_over_each_key(spark, bucket):
    rows = random_events(3000, 1)
    views, carts = F.col("kind") == "v", F.col("kind") == "c"
    found = runs_to_marker(frame(spark, rows), ["user_id", "item_id"], F.col("kind") == "b", {"views": views, "carts": carts}, {"first": views}, bucket=bucket)
    got = {r.seq: (r.user_id, r.item_id, r.views, r.carts, r.first and r.first.timestamp()) for r in found.collect()}
    expected, opened = {}, collections.defaultdict(list)
    for seq, user, item, kind, at in sorted(rows, key=lambda r: (r[4], r[0])):
        if kind == "b":
            run = opened.pop((user, item), [])
            seen = [t for k, t in run if k == "v"]
            expected[seq] = (user, item, len(seen), sum(k == "c" for k, _ in run), min(seen, default=None))
        else:
            opened[user, item].append((kind, at))
    assert got == expected


def test_lookups_take_the_latest_row_and_leave_out_the_exact_bound(spark):
    buys, logins = random_events(800, 2), random_events(150, 3)
    buys += [(9001, 50, 0, "b", START + 3600), (9002, 51, 0, "b", START + 3599), (9003, 52, 0, "b", START)]
    logins += [(1, 50, 0, "l", START), (2, 51, 0, "l", START), (3, 52, 0, "l", START), (4, 52, 0, "m", START)]
    found = latest_before(frame(spark, buys), frame(spark, logins), "user_id", "1 hour", ["kind"])
    expected = {}
    for seq, user, _, _, at in buys:
        near = [(t, s, k) for s, u, _, k, t in logins if u == user and 0 <= at - t < 3600]
        if near:
            expected[seq] = max(near)[1:]
    assert {r.seq: (r.earlier_seq, r.earlier_kind) for r in found.collect()} == expected
    assert 9001 not in expected and expected[9003] == (4, "m")


@pytest.mark.parametrize("block", [256, 4])
def test_pairs_of_a_large_basket_count_once(spark, block):
    rng = random.Random(4)
    baskets = {0: range(300), **{b: rng.sample(range(60), rng.randrange(1, 12)) for b in range(1, 60)}}
    rows = [(b, i) for b, items in baskets.items() for i in items] * 2
    found = pair_counts(spark.createDataFrame(rows, "basket long, item long"), ["basket"], "item", block)
    expected = collections.Counter(pair for items in baskets.values() for pair in itertools.combinations(sorted(items), 2))
    assert {(r["first"], r["second"]): r.baskets for r in found.collect()} == expected
