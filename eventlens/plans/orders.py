"""Queries over order events: paid in time or timed out, and what follows from it.

For each create, its first later pay in the order's ``(ts, seq)`` sequence
decides the outcome: paid less than the bound after the create is a success,
otherwise a timeout.  Several creates may share one pay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions import rules
from eventlens.functions.time import floor_time, whole_seconds_between
from eventlens.operators import sketches
from eventlens.operators.lateness import behind_newest
from eventlens.operators.sequences import first_follower, within_bound
from eventlens.operators.windows import duration_micros
from eventlens.session import fresh_dir
from eventlens.sources import status_table
from eventlens.sources.sinks import store_checked
from eventlens.sources.tables import read_table, records

COLUMNS = ["seq", "order_id", "event_type", "ts"]
TIMEOUT = "15 seconds"


def order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order events with an order id and a time, one row per seq."""
    return records(spark, data_dir, "order_events", COLUMNS,
                   where=F.col("order_id").isNotNull() & F.col("ts").isNotNull())


def create_outcomes(events: DataFrame, within=TIMEOUT) -> DataFrame:
    """One row per create: ``order_id, create_seq, create_ts, pay_seq, pay_ts, matched``.

    ``pay_*`` describe the first pay after the create (null if none);
    ``matched`` is true when it came less than ``within`` after the create.
    """
    found = first_follower(events, "order_id", rules.is_value("event_type", rules.CREATE),
                           rules.is_value("event_type", rules.PAY))
    return found.select(
        "order_id", F.col("seq").alias("create_seq"), F.col("ts").alias("create_ts"),
        F.col("next_seq").alias("pay_seq"), F.col("next_ts").alias("pay_ts"),
        F.coalesce(within_bound(F.col("next_ts"), F.col("ts"), within), F.lit(False)).alias("matched"),
    )


def order_outcomes(spark: SparkSession, data_dir: str, within=TIMEOUT) -> DataFrame:
    """One outcome per create: ``success`` when paid less than ``within`` later, else ``timeout``."""
    return create_outcomes(order_events(spark, data_dir), within).select(
        "order_id", "create_seq", "create_ts",
        F.when(F.col("matched"), F.lit("success")).otherwise(F.lit("timeout")).alias("outcome"))


def order_payment_matches(spark: SparkSession, data_dir: str, within=TIMEOUT) -> DataFrame:
    """Creates paid in time, with the matching pay and the whole seconds it took."""
    return create_outcomes(order_events(spark, data_dir), within).filter("matched").select(
        "order_id", "create_seq", "create_ts", "pay_seq", "pay_ts",
        whole_seconds_between(F.col("pay_ts"), F.col("create_ts")).alias("latency_seconds"))


def order_timeouts(spark: SparkSession, data_dir: str, within=TIMEOUT) -> DataFrame:
    """Creates not paid in time, with their deadline and the late pay if one came."""
    deadline = F.timestamp_micros(F.unix_micros(F.col("create_ts")) + F.lit(duration_micros(within)))
    return create_outcomes(order_events(spark, data_dir), within).filter(~F.col("matched")).select(
        "order_id", "create_seq", "create_ts", deadline.alias("deadline_ts"), F.col("pay_ts").alias("late_pay_ts"))


def unmatched_payments(spark: SparkSession, data_dir: str, within=TIMEOUT) -> DataFrame:
    """Pays that settle no create: before any create, too late, repeated, or for an order never created."""
    events = order_events(spark, data_dir)
    has_create = F.max(rules.is_value("event_type", rules.CREATE).cast("int")).over(Window.partitionBy("order_id"))
    pays = (
        events.withColumn("has_create", has_create == 1)
        .filter(rules.is_value("event_type", rules.PAY))
        .select("order_id", F.col("seq").alias("pay_seq"), F.col("ts").alias("pay_ts"), "has_create")
    )
    settled = create_outcomes(events, within).filter("matched").select("order_id", "pay_seq").distinct()
    return pays.join(settled, ["order_id", "pay_seq"], "left_anti")


def order_outcome_rates_hourly(spark: SparkSession, data_dir: str, within=TIMEOUT) -> DataFrame:
    """Per UTC hour of creation: creates, successes, timeouts and the success rate."""
    outcomes = create_outcomes(order_events(spark, data_dir), within)
    return (
        outcomes.groupBy(floor_time(F.col("create_ts"), "hour").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("creates"), F.count_if("matched").alias("successes"))
        .select("hour_start", "creates", "successes", (F.col("creates") - F.col("successes")).alias("timeouts"),
                (F.col("successes") / F.col("creates")).cast("double").alias("success_rate"))
    )


def order_outcomes_by_order(spark: SparkSession, data_dir: str, within=TIMEOUT) -> DataFrame:
    """One verdict per order: ``success`` when any of its creates was paid in time."""
    outcomes = create_outcomes(order_events(spark, data_dir), within)
    return (
        outcomes.groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("creates"), F.count_if("matched").alias("matched"))
        .withColumn("outcome", F.when(F.col("matched") > 0, F.lit("success")).otherwise(F.lit("timeout")))
    )


def payment_latency_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per UTC hour of creation: paid creates and approximate median and 95th percentile latency."""
    outcomes = create_outcomes(order_events(spark, data_dir)).filter(F.col("pay_ts").isNotNull())
    latency = ((F.unix_micros("pay_ts") - F.unix_micros("create_ts")) / F.lit(1_000_000)).cast("double")
    q = sketches.approx_quantiles("latency", [0.5, 0.95], accuracy)
    return (
        outcomes.select(floor_time(F.col("create_ts"), "hour").alias("hour_start"), latency.alias("latency"))
        .groupBy("hour_start").agg(F.count(F.lit(1)).alias("paid"), q.alias("_q"))
        .select("hour_start", "paid", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
    )


def order_status(events: DataFrame) -> DataFrame:
    """Current status per order from distinct events: latest event by ``(ts, seq)``, count, first time."""
    latest = F.max(F.struct("ts", "seq", "event_type"))
    return events.groupBy("order_id").agg(
        latest.alias("_last"), F.count(F.lit(1)).alias("events"), F.min("ts").alias("first_ts")
    ).select("order_id", F.col("_last.event_type").alias("last_event"), F.col("_last.ts").alias("last_ts"),
             F.col("_last.seq").alias("last_seq"), "events", "first_ts")


def combine_status(old: DataFrame, new: DataFrame) -> DataFrame:
    """Old status rows updated with the status of newly merged events, by order id."""
    o, n = old.alias("o"), new.alias("n")
    last_o = F.struct(F.col("o.last_ts").alias("ts"), F.col("o.last_seq").alias("seq"),
                      F.col("o.last_event").alias("event_type"))
    last_n = F.struct(F.col("n.last_ts").alias("ts"), F.col("n.last_seq").alias("seq"),
                      F.col("n.last_event").alias("event_type"))
    last = F.when(F.col("o.order_id").isNull(), last_n).when(F.col("n.order_id").isNull(), last_o).otherwise(
        F.greatest(last_o, last_n))
    return o.join(n, F.col("o.order_id") == F.col("n.order_id"), "full_outer").select(
        F.coalesce("o.order_id", "n.order_id").alias("order_id"),
        last["event_type"].alias("last_event"), last["ts"].alias("last_ts"), last["seq"].alias("last_seq"),
        (F.coalesce("o.events", F.lit(0)) + F.coalesce("n.events", F.lit(0))).alias("events"),
        F.least("o.first_ts", "n.first_ts").alias("first_ts"),
    )


def merge_order_status(spark: SparkSession, root: str, batch: DataFrame) -> DataFrame:
    """Merge a batch of order events into the status table at ``root`` and return the new status."""
    keep = F.col("order_id").isNotNull() & F.col("ts").isNotNull() & F.col("event_type").isNotNull()
    status_table.merge(spark, root, batch.filter(keep).select(*COLUMNS), "order_id", order_status, combine_status)
    return status_table.read_status(spark, root)


def order_current_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order events merged as one batch into a new status table."""
    root = fresh_dir(spark, "order_current_status")
    return merge_order_status(spark, root, read_table(spark, data_dir, "order_events"))


def validate_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write distinct order records to a ``valid`` and a ``rejected`` folder; returns both, marked by status."""
    ok = F.col("order_id").isNotNull() & F.col("ts").isNotNull() & rules.one_of("event_type", rules.ORDER_TYPES)
    return store_checked(records(spark, data_dir, "order_events", COLUMNS), ok, fresh_dir(spark, "validated_order_events"))


def late_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order events that arrived behind the newest time already seen, with the lag."""
    rows = records(spark, data_dir, "order_events", ["order_id", "event_type", "ts"], where=F.col("ts").isNotNull())
    return behind_newest(rows).select("seq", "order_id", "event_type", "ts", "max_seen_ts", "lag_seconds")
