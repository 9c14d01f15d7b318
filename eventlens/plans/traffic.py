"""Queries over access-log requests: URL and client rankings, load series and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.reports import URL_LABEL, URL_VIEWS_LABEL, ranking_report
from eventlens.functions.time import floor_time, utc_day
from eventlens.operators import sketches
from eventlens.operators.lateness import behind_newest
from eventlens.operators.ranking import top_n
from eventlens.operators.sequences import adjacent_pairs
from eventlens.operators.windows import sliding_count, sliding_top_n
from eventlens.plans.ingest import access_log_lines, requests
from eventlens.session import fresh_dir
from eventlens.sources import access_log
from eventlens.sources.sinks import store, write_table


def rank_hot_urls(rows: DataFrame, size="10 minutes", slide="5 seconds", n: int = 5) -> DataFrame:
    """Top ``n`` URLs per sliding window over request rows (``url``, ``ts``)."""
    return sliding_top_n(rows, "url", n, size, slide)


def url_window_counts(spark: SparkSession, data_dir: str, size="10 minutes", slide="5 seconds") -> DataFrame:
    """Requests per exact URL in every sliding window, labelled by window end."""
    return sliding_count(requests(spark, data_dir).select("url", "ts"), "url", size, slide)


def hot_urls(spark: SparkSession, data_dir: str, size="10 minutes", slide="5 seconds", n: int = 5) -> DataFrame:
    """The ``n`` most requested URLs of every sliding window: ``(window_end, rank, url, view_count)``."""
    return rank_hot_urls(requests(spark, data_dir).select("url", "ts"), size, slide, n)


def hot_urls_report(spark: SparkSession, data_dir: str, size="10 minutes", slide="5 seconds",
                    n: int = 5) -> DataFrame:
    """One fixed-format text block per window with its hot-URL ranking."""
    return ranking_report(hot_urls(spark, data_dir, size, slide, n), "url", key_label=URL_LABEL,
                          count_label=URL_VIEWS_LABEL)


def hot_ips(spark: SparkSession, data_dir: str, size="10 minutes", slide="5 seconds", n: int = 5) -> DataFrame:
    """The ``n`` busiest client addresses of every sliding window, to spot crawlers and abuse."""
    return sliding_top_n(requests(spark, data_dir).select("ip", "ts"), "ip", n, size, slide,
                         count_name="request_count")


def hot_urls_approx(spark: SparkSession, data_dir: str, size="10 minutes", slide="5 seconds", n: int = 5,
                    max_tracked: int = sketches.DEFAULT_TRACKED) -> DataFrame:
    """Approximate top ``n`` URLs per sliding window from bounded-size per-pane sketches."""
    return sketches.sliding_top_k(requests(spark, data_dir).select("url", "ts"), "url", n, size, slide,
                                  max_tracked=max_tracked)


def requests_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, distinct clients and distinct URLs per UTC minute and method as written."""
    return (
        requests(spark, data_dir)
        .groupBy(floor_time(F.col("ts"), "minute").alias("minute_start"), "method")
        .agg(F.count(F.lit(1)).alias("requests"), F.countDistinct("ip").alias("clients"),
             F.countDistinct("url").alias("urls"))
    )


def top_urls_daily(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most requested URLs of each UTC day, with their distinct clients."""
    per_url = (
        requests(spark, data_dir)
        .groupBy(utc_day(F.col("ts")).alias("day"), "url")
        .agg(F.count(F.lit(1)).alias("requests"), F.countDistinct("ip").alias("clients"))
    )
    return top_n(per_url, "day", "requests", "url", n).select("day", "rank", "url", "requests", "clients")


def next_urls(spark: SparkSession, data_dir: str, within="30 minutes", n: int = 5) -> DataFrame:
    """The ``n`` URLs that clients most often request next after each URL, less than ``within`` later.

    Malformed lines go to a quarantine table.
    """
    parsed = store(access_log.parse_access_log(access_log_lines(spark, data_dir)), fresh_dir(spark, "parsed_access_log"))
    write_table(access_log.rejected_rows(parsed), fresh_dir(spark, "rejected_access_log_lines"))
    rows = access_log.valid_rows(parsed).select("line_id", "ip", "url", "ts")
    steps = adjacent_pairs(rows, "ip", F.lit(True), F.lit(True), within, carry=["url"], seq="line_id")
    times = steps.groupBy(F.col("first_url").alias("url"), F.col("url").alias("next_url")).agg(
        F.count(F.lit(1)).alias("times"))
    return top_n(times, "url", "times", "next_url", n).select("url", "rank", "next_url", "times")


def url_clients_daily_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct client addresses per URL and UTC day."""
    return (
        requests(spark, data_dir)
        .groupBy(utc_day(F.col("ts")).alias("day"), "url")
        .agg(sketches.approx_distinct("ip", rsd).alias("approx_clients"))
    )


def url_minute_load_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per URL: minutes with requests and approximate median and 99th percentile requests per minute."""
    per_minute = (
        requests(spark, data_dir)
        .groupBy("url", floor_time(F.col("ts"), "minute").alias("minute"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    q = sketches.approx_quantiles("n", [0.5, 0.99], accuracy)
    return per_minute.groupBy("url").agg(F.count(F.lit(1)).alias("minutes"), q.alias("_q")).select(
        "url", "minutes", F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p99"))


def late_access_log_lines(spark: SparkSession, data_dir: str, tolerance_seconds: int = 5) -> DataFrame:
    """Valid log lines more than ``tolerance_seconds`` behind the newest time already seen."""
    rows = requests(spark, data_dir).select("line_id", "file_name", "url", "ts")
    late = behind_newest(rows, order="line_id")
    return late.filter(F.col("lag_us") > tolerance_seconds * 1_000_000).select(
        "line_id", "file_name", "url", "ts", "max_seen_ts", "lag_seconds")
