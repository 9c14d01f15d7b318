"""The five end-to-end jobs: read input, detect or rank, and write every output.

Each ``run_*`` function takes input and output locations and the job
constants, writes its tables under the output folder and returns the main
result read back from what it wrote.  The short-named functions run a job over
a folder of event tables, writing into a fresh folder under the shared
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions import rules
from eventlens.functions.reports import URL_LABEL, URL_VIEWS_LABEL, alert_text, ranking_report
from eventlens.operators.sequences import adjacent_pairs
from eventlens.plans.behavior import rank_hot_items
from eventlens.plans.logins import COLUMNS as LOGIN_COLUMNS
from eventlens.plans.logins import failure_bursts
from eventlens.plans.orders import COLUMNS as ORDER_COLUMNS
from eventlens.plans.orders import create_outcomes
from eventlens.plans.traffic import rank_hot_urls
from eventlens.session import fresh_dir
from eventlens.sources import access_log, behavior_csv
from eventlens.sources.sinks import store, write_table
from eventlens.sources.tables import LINES_SCHEMA, LOGIN_SCHEMA, ORDER_SCHEMA, distinct_records, table_path
from eventlens.sources.text import scan_text


def read_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landing lines from raw text files (``fmt='text'``) or from a table of line records."""
    if fmt == "text":
        return scan_text(spark, path)
    return spark.read.schema(LINES_SCHEMA).parquet(path)


def run_hot_items_job(spark: SparkSession, lines_path: str, output_dir: str, size="1 hour", slide="5 minutes",
                      n: int = 3, fmt: str = "parquet") -> DataFrame:
    """Behaviour CSV lines to ``ranking``, ``reports`` and ``rejects`` tables under ``output_dir``."""
    parsed = store(behavior_csv.parse_behavior_lines(read_lines(spark, lines_path, fmt)), f"{output_dir}/parsed")
    write_table(behavior_csv.rejected_rows(parsed), f"{output_dir}/rejects")
    views = behavior_csv.valid_rows(parsed).filter(rules.is_view("behavior")).select("item_id", "ts")
    write_table(rank_hot_items(views, size, slide, n), f"{output_dir}/ranking")
    ranking = spark.read.parquet(f"{output_dir}/ranking")
    write_table(ranking_report(ranking, "item_id"), f"{output_dir}/reports")
    return ranking


def run_hot_urls_job(spark: SparkSession, lines_path: str, output_dir: str, size="10 minutes", slide="5 seconds",
                     n: int = 5, fmt: str = "parquet") -> DataFrame:
    """Access-log lines to ``ranking``, ``reports`` and ``rejects`` tables under ``output_dir``."""
    parsed = store(access_log.parse_access_log(read_lines(spark, lines_path, fmt)), f"{output_dir}/parsed")
    write_table(access_log.rejected_rows(parsed), f"{output_dir}/rejects")
    rows = access_log.valid_rows(parsed).select("url", "ts")
    write_table(rank_hot_urls(rows, size, slide, n), f"{output_dir}/ranking")
    ranking = spark.read.parquet(f"{output_dir}/ranking")
    write_table(ranking_report(ranking, "url", key_label=URL_LABEL, count_label=URL_VIEWS_LABEL),
                f"{output_dir}/reports")
    return ranking


def _distinct_keyed(spark: SparkSession, path: str, schema, key: str) -> DataFrame:
    df = spark.read.schema(schema).parquet(path).filter(F.col(key).isNotNull() & F.col("ts").isNotNull())
    return distinct_records(df)


def run_login_failure_bursts_job(spark: SparkSession, events_path: str, output_dir: str,
                                 within="2 seconds") -> DataFrame:
    """Login events to an ``alerts`` table: the first failure of each burst of two or more."""
    events = _distinct_keyed(spark, events_path, LOGIN_SCHEMA, "user_id").select(*LOGIN_COLUMNS)
    alerts = failure_bursts(events, "user_id", within).select(
        "user_id", "ip", "event_type", "ts", "seq", "failures", "fire_ts")
    write_table(alerts, f"{output_dir}/alerts")
    return spark.read.parquet(f"{output_dir}/alerts")


def run_consecutive_login_failures_job(spark: SparkSession, events_path: str, output_dir: str,
                                       within="2 seconds") -> DataFrame:
    """Login events to an ``alerts`` table: each failure right after a failure less than ``within`` earlier."""
    events = _distinct_keyed(spark, events_path, LOGIN_SCHEMA, "user_id").select(*LOGIN_COLUMNS)
    fail = rules.is_value("event_type", rules.FAIL)
    alerts = adjacent_pairs(events, "user_id", fail, fail, within).select(
        "user_id", "ip", "event_type", "ts", "seq", "first_seq", "first_ts",
        alert_text(F.col("user_id"), F.col("ip"), F.col("event_type")).alias("alert"))
    write_table(alerts, f"{output_dir}/alerts")
    return spark.read.parquet(f"{output_dir}/alerts")


def run_order_outcomes_job(spark: SparkSession, events_path: str, output_dir: str, within="15 seconds") -> DataFrame:
    """Order events to ``outcomes/outcome=success`` (main output) and ``outcomes/outcome=timeout``.

    Detection runs once and one partitioned write routes its rows.
    """
    events = _distinct_keyed(spark, events_path, ORDER_SCHEMA, "order_id").select(*ORDER_COLUMNS)
    outcomes = create_outcomes(events, within).select(
        "order_id", "create_seq", "create_ts",
        F.when(F.col("matched"), F.lit("success")).otherwise(F.lit("timeout")).alias("outcome"))
    return store(outcomes, f"{output_dir}/outcomes", partition_by=["outcome"])


def hot_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hot-items job over the behaviour landing lines of ``data_dir``; returns its ranking."""
    return run_hot_items_job(spark, table_path(data_dir, "behavior_lines"), fresh_dir(spark, "hot_items_job"))


def hot_urls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hot-URL job over the access-log lines of ``data_dir``; returns its ranking."""
    return run_hot_urls_job(spark, table_path(data_dir, "access_log_lines"), fresh_dir(spark, "hot_urls_job"))


def login_failure_bursts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the login-burst job over the login events of ``data_dir``; returns its alerts."""
    return run_login_failure_bursts_job(spark, table_path(data_dir, "login_events"),
                                        fresh_dir(spark, "login_failure_bursts_job"))


def consecutive_login_failures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the consecutive-failure job over the login events of ``data_dir``; returns its alerts."""
    return run_consecutive_login_failures_job(spark, table_path(data_dir, "login_events"),
                                              fresh_dir(spark, "consecutive_login_failures_job"))


def order_outcomes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the order-outcome job over the order events of ``data_dir``; returns both outputs together."""
    return run_order_outcomes_job(spark, table_path(data_dir, "order_events"), fresh_dir(spark, "order_outcomes_job"))
