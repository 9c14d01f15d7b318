"""Bursts, adjacent pairs and first followers against the project's fixtures and brute-force models.

Events here are made up for the tests.
"""

import random

import pytest
from pyspark.sql import functions as F

from eventlens.functions.reports import alert_text
from eventlens.operators.sequences import adjacent_pairs, bursts
from eventlens.plans.orders import create_outcomes
from eventlens.sources.tables import LOGIN_SCHEMA, ORDER_SCHEMA
from tests.helpers import at, epoch



def is_fail():
    return F.coalesce(F.col("event_type") == "fail", F.lit(False))


def logins(spark, rows):
    return spark.createDataFrame([(seq, u, ip, t, at(s)) for seq, (u, ip, t, s) in enumerate(rows)], LOGIN_SCHEMA)


def orders_df(spark, rows):
    return spark.createDataFrame([(seq, o, t, at(s)) for seq, (o, t, s) in enumerate(rows)], ORDER_SCHEMA)


def test_timer_job_fixture(spark):
    df = logins(spark, [(1, "192.168.0.1", "fail", 1558430842), (1, "192.168.0.2", "fail", 1558430843),
                        (1, "192.168.0.3", "fail", 1558430844), (2, "192.168.10.10", "success", 1558430845)])
    got = bursts(df, "user_id", is_fail(), "2 seconds", first_columns=["ip"]).collect()
    assert [(r.user_id, r.ip, epoch(r.ts)) for r in got] == [(1, "192.168.0.1", 1558430842)]


def test_pattern_job_fixture(spark):
    df = logins(spark, [(1, "192.168.0.1", "fail", 1558430832), (1, "192.168.0.2", "fail", 1558430843),
                        (1, "192.168.0.3", "fail", 1558430844), (1, "192.168.0.3", "fail", 1558430845),
                        (2, "192.168.10.10", "success", 1558430845)])
    pairs = adjacent_pairs(df, "user_id", is_fail(), is_fail(), "2 seconds")
    alerts = sorted(r.alert for r in pairs.select(alert_text(F.col("user_id"), F.col("ip"), F.col("event_type"))
                                                   .alias("alert")).collect())
    assert alerts == ["1+192.168.0.3+fail", "1+192.168.0.3+fail"]
    assert sorted(epoch(r.ts) for r in pairs.collect()) == [1558430844, 1558430845]


CASES = [  # events as (type, second), bursts, pairs
    ([("fail", 0)], 0, 0),
    ([("fail", 0), ("fail", 0)], 1, 1),
    ([("fail", 0), ("success", 1), ("fail", 1)], 1, 0),
    ([("fail", 0), ("fail", 2)], 1, 0),
    ([("fail", 0), ("fail", 3)], 0, 0),
    ([("success", 0), ("fail", 2), ("fail", 3)], 0, 1),
    ([("fail", 0), ("fail", 1), ("fail", 2), ("fail", 3), ("fail", 4)], 1, 4),
]


@pytest.mark.parametrize("events,n_bursts,n_pairs", CASES)
def test_burst_and_pair_edge_cases(spark, events, n_bursts, n_pairs):
    df = logins(spark, [(7, "ip", t, 1_000_000 + s) for t, s in events])
    assert bursts(df, "user_id", is_fail(), "2 seconds").count() == n_bursts
    assert adjacent_pairs(df, "user_id", is_fail(), is_fail(), "2 seconds").count() == n_pairs


def test_order_sample(spark):
    df = orders_df(spark, [(1, "create", 1558430842), (2, "create", 1558430843), (2, "pay", 1558430844)])
    got = sorted((r.order_id, r.matched) for r in create_outcomes(df).collect())
    assert got == [(1, False), (2, True)]


ORDER_CASES = [  # events, successes, timeouts
    ([("create", 0), ("pay", 14)], 1, 0),
    ([("create", 0), ("pay", 15)], 0, 1),
    ([("create", 0), ("pay", 0)], 1, 0),
    ([("create", 0), ("modify", 1), ("pay", 2)], 1, 0),
    ([("create", 0), ("pay", 1), ("pay", 2)], 1, 0),
    ([("create", 0), ("create", 1), ("pay", 2)], 2, 0),
    ([("create", 0), ("create", 10), ("pay", 20)], 1, 1),
    ([("pay", 0), ("create", 1)], 0, 1),
    ([("pay", 0)], 0, 0),
]


@pytest.mark.parametrize("events,successes,timeouts", ORDER_CASES)
def test_order_edge_cases(spark, events, successes, timeouts):
    got = create_outcomes(orders_df(spark, [(5, t, 2_000_000 + s) for t, s in events])).collect()
    assert sum(r.matched for r in got) == successes
    assert sum(not r.matched for r in got) == timeouts


# Brute-force models: walk one key's events in (ts, seq) order.

def model_bursts(events, d):
    """events: list of (ts, seq, type) sorted; returns {(first_seq, size, fire)}."""
    times = [e[0] for e in events]
    groups = {}
    for ts, seq, kind in events:
        if kind != "fail":
            continue
        fire = min(t for t in times if ts - d <= t <= ts) + d
        groups.setdefault(fire, []).append(seq)
    return {(seqs[0], len(seqs), fire) for fire, seqs in groups.items() if len(seqs) >= 2}


def model_pairs(events, d):
    return {(b[1], a[1]) for a, b in zip(events, events[1:])
            if a[2] == "fail" and b[2] == "fail" and b[0] - a[0] < d}


def model_outcomes(events, d):
    out = set()
    for i, (ts, seq, kind) in enumerate(events):
        if kind == "create":
            nxt = next((e for e in events[i + 1:] if e[2] == "pay"), None)
            out.add((seq, nxt is not None and nxt[0] - ts < d))
    return out


def random_keys(seed, keys=300):
    rng = random.Random(seed)
    rows = []
    seq = 0
    for key in range(keys):
        t = rng.randrange(0, 7200)
        for _ in range(rng.randrange(1, 12)):
            t += rng.choice([0, 0, 1, 1, 2, 3, 5, 14, 15, 16, 3599, 3600, 3601])
            rows.append((key, seq, rng.choice(["fail", "fail", "success", "create", "pay", None]), t))
            seq += 1
    rng.shuffle(rows)
    return rows


def by_key(rows):
    keys = {}
    for key, seq, kind, t in rows:
        keys.setdefault(key, []).append((t, seq, kind))
    return {k: sorted(v, key=lambda e: (e[0], e[1])) for k, v in keys.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_bursts_and_pairs_match_models(spark, seed):
    rows = random_keys(seed)
    df = spark.createDataFrame([(seq, key, "ip", kind, at(1_700_000_000 + t)) for key, seq, kind, t in rows],
                               LOGIN_SCHEMA)
    got_bursts = {(r.user_id, r.seq, r.failures, int(epoch(r.fire_ts)) - 1_700_000_000)
                  for r in bursts(df, "user_id", is_fail(), "2 seconds").collect()}
    got_pairs = {(r.user_id, r.seq, r.first_seq) for r in adjacent_pairs(df, "user_id", is_fail(), is_fail()).collect()}
    want_bursts, want_pairs = set(), set()
    for key, events in by_key(rows).items():
        want_bursts |= {(key, *b) for b in model_bursts(events, 2)}
        want_pairs |= {(key, *p) for p in model_pairs(events, 2)}
    assert got_bursts == want_bursts
    assert got_pairs == want_pairs


def test_bursts_match_models_across_small_buckets(spark):
    rows = random_keys(3)
    df = spark.createDataFrame([(seq, key, "ip", kind, at(1_700_000_000 + t)) for key, seq, kind, t in rows],
                               LOGIN_SCHEMA)
    small = bursts(df, "user_id", is_fail(), "2 seconds", bucket="3 seconds")
    large = bursts(df, "user_id", is_fail(), "2 seconds", bucket="1 day")
    assert sorted(small.collect()) == sorted(large.collect())
    pairs_small = adjacent_pairs(df, "user_id", is_fail(), is_fail(), bucket="2 seconds")
    pairs_large = adjacent_pairs(df, "user_id", is_fail(), is_fail(), bucket="1 day")
    assert sorted(pairs_small.collect()) == sorted(pairs_large.collect())


def test_order_outcomes_match_model(spark):
    rows = random_keys(4)
    df = spark.createDataFrame([(seq, key, kind, at(1_700_000_000 + t)) for key, seq, kind, t in rows],
                               ORDER_SCHEMA)
    got = {(r.create_seq, r.matched) for r in create_outcomes(df, "15 seconds").collect()}
    want = set()
    for events in by_key(rows).values():
        want |= model_outcomes(events, 15)
    assert got == want


def test_first_follower_matches_across_small_buckets(spark):
    from eventlens.operators.sequences import first_follower
    rows = random_keys(5)
    df = spark.createDataFrame([(seq, key, kind, at(1_700_000_000 + t)) for key, seq, kind, t in rows],
                               ORDER_SCHEMA)
    create = F.coalesce(F.col("event_type") == "create", F.lit(False))
    pay = F.coalesce(F.col("event_type") == "pay", F.lit(False))
    small = first_follower(df, "order_id", create, pay, bucket="2 seconds")
    large = first_follower(df, "order_id", create, pay, bucket="1 day")
    assert sorted(small.collect()) == sorted(large.collect())
