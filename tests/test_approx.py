"""Approximate queries against exact counts and their stated error bounds."""

import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from eventlens.functions.time import floor_time, utc_day
from eventlens.operators.sketches import sliding_top_k
from eventlens.operators.windows import sliding_count
from eventlens.plans import behavior, orders, traffic
from eventlens.plans.ingest import requests


def test_visitors_per_hour_within_five_percent(spark, sf_mid):
    exact = behavior.page_views_per_hour(spark, sf_mid).filter("visitors > 0")
    got = behavior.visitors_per_hour_approx(spark, sf_mid)
    joined = exact.join(got, "hour_start", "full_outer")
    assert joined.filter(F.col("approx_visitors").isNull() | F.col("visitors").isNull()).count() == 0
    assert joined.filter(F.abs(F.col("approx_visitors") - F.col("visitors")) > 0.05 * F.col("visitors")).count() == 0


def test_url_clients_within_bounds(spark, sf_mid):
    exact = requests(spark, sf_mid).groupBy(utc_day(F.col("ts")).alias("day"), "url").agg(
        F.countDistinct("ip").alias("clients"))
    joined = exact.join(traffic.url_clients_daily_approx(spark, sf_mid), ["day", "url"], "full_outer")
    err = F.abs(F.col("approx_clients") - F.col("clients"))
    bad = joined.filter(F.col("approx_clients").isNull() | F.col("clients").isNull()
                        | ((F.col("clients") >= 100) & (err > 0.05 * F.col("clients")))
                        | ((F.col("clients") < 100) & (err > 5)))
    assert bad.count() == 0


def test_heavy_items_listing_rules(spark, sf_mid):
    views = behavior.views(spark, sf_mid, ["item_id", "ts"]).withColumn("day", utc_day(F.col("ts")))
    exact = views.groupBy("day", "item_id").agg(F.count(F.lit(1)).alias("n"))
    totals = views.groupBy("day").agg(F.count(F.lit(1)).alias("v"))
    got = behavior.heavy_items_daily_approx(spark, sf_mid)
    table = exact.join(totals, "day").join(got, ["day", "item_id"], "left")
    assert table.filter((F.col("n") >= 0.01 * F.col("v")) & F.col("est_views").isNull()).count() == 0
    assert table.filter((F.col("n") < 0.005 * F.col("v")) & F.col("est_views").isNotNull()).count() == 0
    assert table.filter(F.col("est_views").isNotNull()
                        & (F.abs(F.col("est_views") - F.col("n")) > 0.001 * F.col("v"))).count() == 0
    assert got.join(exact, ["day", "item_id"], "left_anti").count() == 0


def _check_top_k(got, exact, key, n, measure="est_count"):
    totals = exact.groupBy("window_end").agg(F.sum("c").alias("v"), F.count(F.lit(1)).alias("keys"))
    nth = exact.withColumn("r", F.row_number().over(
        Window.partitionBy("window_end").orderBy(F.col("c").desc()))).filter(
        F.col("r") == n).select("window_end", F.col("c").alias("nth"))
    rows = got.join(exact, ["window_end", key], "left").join(totals, "window_end").join(nth, "window_end", "left")
    assert rows.filter(F.col("c").isNull()).count() == 0
    assert rows.filter(F.abs(F.col(measure) - F.col("c")) > 0.01 * F.col("v")).count() == 0
    assert rows.filter(F.col("nth").isNotNull() & (F.col("c") < F.col("nth") - 0.02 * F.col("v"))).count() == 0
    sizes = got.groupBy("window_end").agg(F.count(F.lit(1)).alias("k")).join(totals, "window_end", "right")
    assert sizes.filter(F.coalesce(F.col("k"), F.lit(0)) != F.least(F.lit(n), F.col("keys"))).count() == 0


def test_hot_items_approx_bounds(spark, sf_mid):
    exact = behavior.item_window_counts(spark, sf_mid).withColumnRenamed("view_count", "c")
    _check_top_k(behavior.hot_items_approx(spark, sf_mid), exact, "item_id", 3)


def test_hot_urls_approx_bounds(spark, sf_mid):
    exact = sliding_count(requests(spark, sf_mid).select("url", "ts"), "url", "10 minutes", "5 seconds",
                          count_name="c")
    _check_top_k(traffic.hot_urls_approx(spark, sf_mid), exact, "url", 5)


def _check_quantiles(values: dict, got: dict, probs):
    for k, vs in values.items():
        vs = sorted(vs)
        n = len(vs)
        for p, value in zip(probs, got[k]):
            slack = math.ceil(0.01 * n)
            positions = [i + 1 for i, v in enumerate(vs) if v == value]
            assert positions, (k, value)
            assert any(abs(pos - p * n) <= slack for pos in positions), (k, p, value)


def test_url_minute_load_quantiles(spark, sf_mid):
    per_minute = requests(spark, sf_mid).groupBy("url", floor_time(F.col("ts"), "minute").alias("m")).agg(
        F.count(F.lit(1)).alias("n"))
    values = {}
    for r in per_minute.collect():
        values.setdefault(r.url, []).append(r.n)
    rows = traffic.url_minute_load_quantiles_approx(spark, sf_mid).collect()
    assert {r.url: r.minutes for r in rows} == {k: len(v) for k, v in values.items()}
    _check_quantiles(values, {r.url: (r.p50, r.p99) for r in rows}, (0.5, 0.99))


def test_payment_latency_quantiles(spark, sf_mid):
    outcomes = orders.create_outcomes(orders.order_events(spark, sf_mid)).filter(F.col("pay_ts").isNotNull())
    values = {}
    for r in outcomes.select(floor_time(F.col("create_ts"), "hour").alias("h"),
                             ((F.unix_micros("pay_ts") - F.unix_micros("create_ts")) / 1e6).alias("l")).collect():
        values.setdefault(r.h, []).append(r.l)
    rows = orders.payment_latency_quantiles_approx(spark, sf_mid).collect()
    assert {r.hour_start: r.paid for r in rows} == {k: len(v) for k, v in values.items()}
    _check_quantiles(values, {r.hour_start: (r.p50, r.p95) for r in rows}, (0.5, 0.95))


def test_every_rank_is_filled_when_no_key_stands_out(spark):
    """400,000 made-up views spread evenly over 100,000 items, then the same with one frequent item."""
    even = spark.range(400_000).selectExpr("id % 100000 as item_id", "timestamp_seconds(1000) as ts")
    hot = even.union(spark.range(8_000).selectExpr("7L as item_id", "timestamp_seconds(1000) as ts"))
    for rows, total in ((even, 400_000), (hot, 408_000)):
        windows = {}
        for r in sliding_top_k(rows, "item_id", 3).collect():
            windows.setdefault(r.window_end, []).append(r)
        assert len(windows) == 12
        for ranked in windows.values():
            assert sorted(r.rank for r in ranked) == [1, 2, 3]
            assert len({r.item_id for r in ranked}) == 3
            assert all(abs(r.est_count - (8_004 if r.item_id == 7 and total > 400_000 else 4)) <= 0.01 * total for r in ranked)
