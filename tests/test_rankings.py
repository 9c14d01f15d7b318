"""Sliding-window counts, top-N and reports on made-up page views."""

import collections
import random

import pytest
from pyspark.sql import functions as F

from eventlens.functions.reports import ranking_report
from eventlens.operators.windows import sliding_count, sliding_top_n
from eventlens.plans.behavior import rank_hot_items
from eventlens.sources.tables import BEHAVIOR_SCHEMA
from tests.helpers import at, epoch

BASE = 1511658000  # 2017-11-26 01:00:00 UTC


def views(spark, pairs):
    rows = [(i, 1, item, 1, "pv", at(BASE + off)) for i, (item, off) in enumerate(pairs)]
    return spark.createDataFrame(rows, BEHAVIOR_SCHEMA)


def test_single_view_falls_in_twelve_windows(spark):
    counts = sliding_count(views(spark, [(3611281, 0)]), "item_id", "1 hour", "5 minutes").collect()
    ends = sorted(int(epoch(r.window_end)) for r in counts)
    assert ends == list(range(1511658300, 1511661600 + 1, 300))


def test_top_three_with_ties_overlap_and_short_windows(spark):
    df = views(spark, [(10, 0), (20, 1), (30, 2), (40, 3), (10, 299), (40, 300), (40, 301)])
    got = {}
    for r in rank_hot_items(df).collect():
        got.setdefault(int(epoch(r.window_end)) - BASE, []).append((r.rank, r.item_id, r.view_count))
    assert sorted(got[300]) == [(1, 10, 2), (2, 20, 1), (3, 30, 1)]
    for end in range(600, 3601, 300):
        assert sorted(got[end]) == [(1, 40, 3), (2, 10, 2), (3, 20, 1)]
    assert got[3900] == [(1, 40, 2)]
    assert sorted(got) == [300, *range(600, 3601, 300), 3900]


def test_report_text_of_the_last_window(spark):
    df = views(spark, [(10, 0), (20, 1), (30, 2), (40, 3), (10, 299), (40, 300), (40, 301)])
    reports = ranking_report(rank_hot_items(df), "item_id")
    last = reports.orderBy(F.col("window_end").desc()).first().report
    assert last == "=" * 20 + "\n时间：2017-11-26 02:05:00.0\nNo1:  商品ID=40  浏览量=2\n" + "=" * 21 + "\n\n"


def test_window_end_is_exclusive_and_start_inclusive(spark):
    df = views(spark, [(1, 299), (1, 300)])
    counts = {int(epoch(r.window_end)) - BASE: r.view_count
              for r in sliding_count(df, "item_id", "1 hour", "5 minutes").collect()}
    assert counts[300] == 1 and counts[600] == 2 and counts[3600] == 2 and counts[3900] == 1


@pytest.mark.parametrize("size, slide", [(3600, 300), (600, 5), (60, 60)])
def test_counts_and_ranks_equal_a_plain_count(spark, size, slide):
    rng = random.Random(size)
    # One hot item, gaps longer than a window, and times before 1970.
    pairs = [(rng.choice([1, 1, 1, 2, 3, None]), rng.choice([0, 40_000, -BASE - 5000]) + rng.randrange(size * 2)) for _ in range(400)]
    df = views(spark, pairs).repartition(3)
    expected = collections.Counter()
    for item, offset in pairs:
        first = (BASE + offset) // slide + 1
        expected.update((end * slide, item) for end in range(first, first + size // slide))
    counts = sliding_count(df, "item_id", f"{size} seconds", f"{slide} seconds").collect()
    assert len(counts) == len(expected)
    assert {(int(epoch(r.window_end)), r.item_id): r.view_count for r in counts} == expected
    named = df.filter("item_id is not null")
    ranked = sliding_top_n(named, "item_id", 2, f"{size} seconds", f"{slide} seconds").collect()
    windows = collections.defaultdict(list)
    for (end, item), count in expected.items():
        if item is not None:
            windows[end].append((-count, item))
    want = {(end, rank, item, -count) for end, found in windows.items() for rank, (count, item) in enumerate(sorted(found)[:2], 1)}
    assert {(int(epoch(r.window_end)), r["rank"], r.item_id, r.view_count) for r in ranked} == want and len(ranked) == len(want)


def test_windows_are_spelled_out_by_many_tasks(spark):
    """A pane becomes many windows, so small shuffled panes must not be merged into few tasks."""
    df = views(spark, [(item, item * 60) for item in range(2000)])
    tasks = sliding_count(df, "item_id").groupBy(F.spark_partition_id()).count().count()
    assert tasks > int(spark.conf.get("spark.sql.shuffle.partitions"))
