"""Queries over login attempts: failure bursts, adjacent failures and daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions import rules
from eventlens.functions.reports import alert_text
from eventlens.functions.time import floor_time, utc_day
from eventlens.operators.groups import groups_by_shared_value
from eventlens.operators.lateness import behind_newest
from eventlens.operators.sequences import adjacent_pairs, bursts
from eventlens.session import fresh_dir, shared_dir
from eventlens.sources.sinks import store_checked
from eventlens.sources.tables import records

COLUMNS = ["seq", "user_id", "ip", "event_type", "ts"]


def logins(spark: SparkSession, data_dir: str, key: str = "user_id") -> DataFrame:
    """Login events with a key and a time, one row per seq."""
    return records(spark, data_dir, "login_events", COLUMNS,
                   where=F.col(key).isNotNull() & F.col("ts").isNotNull())


def failure_bursts(events: DataFrame, key: str = "user_id", within="2 seconds") -> DataFrame:
    """Bursts of failed logins per key, each described by its first failure."""
    others = [c for c in ("user_id", "ip", "event_type") if c != key]
    return bursts(events, key, rules.is_value("event_type", rules.FAIL), within, first_columns=others)


def login_failure_bursts(spark: SparkSession, data_dir: str, within="2 seconds") -> DataFrame:
    """The first failure of every burst of two or more failed logins per user."""
    return failure_bursts(logins(spark, data_dir), "user_id", within).select(
        "user_id", "ip", "event_type", "ts", "seq", "failures", "fire_ts")


def ip_failure_bursts(spark: SparkSession, data_dir: str, within="2 seconds") -> DataFrame:
    """Failure bursts per client address, with the distinct accounts each burst touched."""
    users = F.countDistinct("user_id").alias("users")
    found = bursts(logins(spark, data_dir, "ip"), "ip", rules.is_value("event_type", rules.FAIL), within,
                   first_columns=["user_id"], extra_aggs=[users])
    return found.select("ip", "user_id", "ts", "seq", "failures", "users", "fire_ts")


def consecutive_login_failures(spark: SparkSession, data_dir: str, within="2 seconds") -> DataFrame:
    """Each failed login right after another failure of the same user less than ``within`` earlier."""
    fail = rules.is_value("event_type", rules.FAIL)
    pairs = adjacent_pairs(logins(spark, data_dir), "user_id", fail, fail, within)
    return pairs.select("user_id", "ip", "event_type", "ts", "seq", "first_seq", "first_ts",
                        alert_text(F.col("user_id"), F.col("ip"), F.col("event_type")).alias("alert"))


def consecutive_ip_failures(spark: SparkSession, data_dir: str, within="2 seconds") -> DataFrame:
    """Each failed login right after another failure from the same address less than ``within`` earlier."""
    fail = rules.is_value("event_type", rules.FAIL)
    pairs = adjacent_pairs(logins(spark, data_dir, "ip"), "ip", fail, fail, within, carry=["user_id"])
    return pairs.select("ip", "user_id", "ts", "seq", "first_seq", "first_user_id")


def success_after_failure(spark: SparkSession, data_dir: str, within="2 seconds") -> DataFrame:
    """Successful logins right after a failure of the same user less than ``within`` earlier."""
    pairs = adjacent_pairs(logins(spark, data_dir), "user_id", rules.is_value("event_type", rules.FAIL),
                           rules.is_value("event_type", rules.SUCCESS), within, carry=["ip"])
    return pairs.select("user_id", "ip", "ts", "seq", F.col("first_seq").alias("fail_seq"),
                        F.col("first_ip").alias("fail_ip"), F.col("first_ts").alias("fail_ts"))


def login_bursts_unbounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """First failure of each user with two or more failures in the whole data."""
    failures = logins(spark, data_dir).filter(rules.is_value("event_type", rules.FAIL))
    first = F.min(F.struct("ts", "seq", "ip"))
    return (
        failures.groupBy("user_id").agg(F.count(F.lit(1)).alias("failures"), first.alias("_f"))
        .filter(F.col("failures") >= 2)
        .select("user_id", F.col("_f.ip").alias("ip"), F.col("_f.ts").alias("ts"), F.col("_f.seq").alias("seq"),
                "failures")
    )


def burst_accounts_daily(spark: SparkSession, data_dir: str, within="2 seconds") -> DataFrame:
    """Per user and UTC day of a burst's first failure: bursts, failures in them and the largest burst."""
    found = failure_bursts(logins(spark, data_dir), "user_id", within)
    return found.groupBy("user_id", utc_day(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("bursts"), F.sum("failures").cast("bigint").alias("failures"),
        F.max("failures").alias("max_failures"))


def login_summary_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and UTC day: attempts, failures, successes and distinct addresses."""
    return logins(spark, data_dir).groupBy("user_id", utc_day(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("event_type") == F.lit(rules.FAIL)).alias("failures"),
        F.count_if(F.col("event_type") == F.lit(rules.SUCCESS)).alias("successes"),
        F.countDistinct("ip").alias("ips"),
    )


def ip_login_summary_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client address and UTC hour: attempts, failures and distinct accounts tried."""
    return logins(spark, data_dir, "ip").groupBy("ip", floor_time(F.col("ts"), "hour").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("event_type") == F.lit(rules.FAIL)).alias("failures"),
        F.countDistinct("user_id").alias("accounts"),
    )


def login_attack_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose logins failed from shared addresses in the same UTC hour, grouped into attacks.

    One row per hour and account of a group of two accounts or more; ``group_id``
    is the group's smallest account.
    """
    shared_dir(spark)
    failed = rules.is_value("event_type", rules.FAIL) & F.col("user_id").isNotNull() & F.col("ip").isNotNull()
    rows = records(spark, data_dir, "login_events", ["user_id", "ip", "ts"], where=failed & F.col("ts").isNotNull())
    hourly = rows.groupBy(floor_time(F.col("ts"), "hour").alias("hour_start"), "user_id", "ip").agg(F.count(F.lit(1)).alias("failures"))
    groups = groups_by_shared_value(hourly, ["hour_start"], "user_id", "ip").filter("group_keys > 1")
    failures = hourly.groupBy("hour_start", "user_id").agg(F.sum("failures").alias("failures"))
    return groups.join(failures, ["hour_start", "user_id"]).select(
        "hour_start", "user_id", "group_id", "failures", F.col("group_keys").alias("group_accounts"),
        F.col("group_shared").alias("group_addresses"))


def validate_login_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write distinct login records to a ``valid`` and a ``rejected`` folder; returns both, marked by status."""
    ok = F.col("user_id").isNotNull() & F.col("ts").isNotNull() & rules.one_of("event_type", rules.LOGIN_TYPES)
    return store_checked(records(spark, data_dir, "login_events", COLUMNS), ok, fresh_dir(spark, "validated_login_events"))


def late_login_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Login events that arrived behind the newest time already seen, with the lag."""
    rows = records(spark, data_dir, "login_events", ["user_id", "event_type", "ts"], where=F.col("ts").isNotNull())
    return behind_newest(rows).select("seq", "user_id", "event_type", "ts", "max_seen_ts", "lag_seconds")
