"""Queries over the typed behaviour events: rankings, traffic and conversion.

Every query counts one row per ``seq``: filters and projections run first,
then replayed copies are dropped, then the aggregate runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions import rules
from eventlens.functions.reports import ranking_report
from eventlens.functions.time import floor_time, utc_day
from eventlens.operators import sketches
from eventlens.operators.ranking import top_n
from eventlens.operators.windows import sliding_count, sliding_top_n
from eventlens.session import fresh_dir
from eventlens.sources.sinks import store, store_checked
from eventlens.sources.tables import read_table, records

ALL_COLUMNS = ["seq", "user_id", "item_id", "category_id", "behavior", "ts"]


def views(spark: SparkSession, data_dir: str, columns=ALL_COLUMNS) -> DataFrame:
    """Page views: behaviour exactly 'pv', item and time present, one row per seq."""
    keep = rules.is_view("behavior") & F.col("item_id").isNotNull() & F.col("ts").isNotNull()
    return records(spark, data_dir, "behavior_events", columns, where=keep)


def known_behaviors(spark: SparkSession, data_dir: str, columns, extra=None) -> DataFrame:
    """Events whose behaviour is one of the four known values, one row per seq."""
    keep = rules.one_of("behavior", rules.BEHAVIORS) & F.col("ts").isNotNull()
    if extra is not None:
        keep = keep & extra
    return records(spark, data_dir, "behavior_events", columns, where=keep)


def rank_hot_items(view_rows: DataFrame, size="1 hour", slide="5 minutes", n: int = 3) -> DataFrame:
    """Top ``n`` items per sliding window over page-view rows (``item_id``, ``ts``)."""
    return sliding_top_n(view_rows, "item_id", n, size, slide)


def filter_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct page-view records with all six columns."""
    return views(spark, data_dir)


def item_window_counts(spark: SparkSession, data_dir: str, size="1 hour", slide="5 minutes") -> DataFrame:
    """Views per item in every sliding window, labelled by window end."""
    return sliding_count(views(spark, data_dir, ["item_id", "ts"]), "item_id", size, slide)


def hot_items(spark: SparkSession, data_dir: str, size="1 hour", slide="5 minutes", n: int = 3) -> DataFrame:
    """The ``n`` most viewed items of every sliding window: ``(window_end, rank, item_id, view_count)``."""
    return rank_hot_items(views(spark, data_dir, ["item_id", "ts"]), size, slide, n)


def hot_items_report(spark: SparkSession, data_dir: str, size="1 hour", slide="5 minutes", n: int = 3) -> DataFrame:
    """One fixed-format text block per window with its hot-items ranking."""
    return ranking_report(hot_items(spark, data_dir, size, slide, n), "item_id")


def hot_categories(spark: SparkSession, data_dir: str, size="1 hour", slide="5 minutes", n: int = 3) -> DataFrame:
    """The ``n`` most viewed categories of every sliding window, by the category on each view."""
    rows = views(spark, data_dir, ["category_id", "ts"]).filter(F.col("category_id").isNotNull())
    return sliding_top_n(rows, "category_id", n, size, slide)


def top_items_by_behavior(spark: SparkSession, data_dir: str, size="1 hour", slide="5 minutes",
                          n: int = 3) -> DataFrame:
    """The ``n`` top items of every sliding window for each behaviour: views, carts, favourites, buys."""
    rows = known_behaviors(spark, data_dir, ["behavior", "item_id", "ts"], F.col("item_id").isNotNull())
    return sliding_top_n(rows, "item_id", n, size, slide, count_name="event_count", extra_group=["behavior"])


def page_views_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views and distinct viewing users per UTC hour."""
    return (
        views(spark, data_dir, ["user_id", "ts"])
        .groupBy(floor_time(F.col("ts"), "hour").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("page_views"), F.countDistinct("user_id").alias("visitors"))
    )


def page_views_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views and distinct viewing users per UTC day, the daily traffic summary."""
    return (
        views(spark, data_dir, ["user_id", "ts"])
        .groupBy(utc_day(F.col("ts")).alias("day"))
        .agg(F.count(F.lit(1)).alias("page_views"), F.countDistinct("user_id").alias("visitors"))
    )


def visitors_per_hour_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate per hour; the standard error is ``rsd`` of the true count."""
    return (
        views(spark, data_dir, ["user_id", "ts"])
        .filter(F.col("user_id").isNotNull())
        .groupBy(floor_time(F.col("ts"), "hour").alias("hour_start"))
        .agg(sketches.approx_distinct("user_id", rsd).alias("approx_visitors"))
    )


def heavy_items_daily_approx(spark: SparkSession, data_dir: str, share: float = 0.01,
                             max_tracked: int = sketches.DEFAULT_TRACKED) -> DataFrame:
    """Items holding at least ``share`` of a UTC day's views, with sketch-estimated counts."""
    rows = views(spark, data_dir, ["item_id", "ts"]).select(utc_day(F.col("ts")).alias("day"), "item_id")
    return sketches.heavy_hitters(rows, ["day"], "item_id", share, max_tracked=max_tracked, count_name="est_views")


def hot_items_approx(spark: SparkSession, data_dir: str, size="1 hour", slide="5 minutes", n: int = 3,
                     max_tracked: int = sketches.DEFAULT_TRACKED) -> DataFrame:
    """Approximate top ``n`` items per sliding window from bounded-size per-pane sketches."""
    return sketches.sliding_top_k(views(spark, data_dir, ["item_id", "ts"]), "item_id", n, size, slide,
                                  max_tracked=max_tracked)


def _behavior_counts():
    return [F.count_if(F.col("behavior") == F.lit(b)).alias(name)
            for b, name in zip(rules.BEHAVIORS, ("views", "carts", "favs", "buys"))]


def _rate(num: str, den: str):
    return F.when(F.col(den) > 0, F.col(num) / F.col(den)).cast("double")


def item_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: views, carts, favourites, buys, distinct viewers and buys per view."""
    rows = known_behaviors(spark, data_dir, ["item_id", "user_id", "behavior", "ts"], F.col("item_id").isNotNull())
    viewer = F.when(F.col("behavior") == F.lit(rules.VIEW), F.col("user_id"))
    return (
        rows.groupBy("item_id")
        .agg(*_behavior_counts(), F.countDistinct(viewer).alias("viewers"))
        .select("item_id", "views", "carts", "favs", "buys", "viewers", _rate("buys", "views").alias("buy_rate"))
    )


def category_conversion_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category and UTC day: counts of each behaviour, distinct buyers and buys per view."""
    rows = known_behaviors(spark, data_dir, ["category_id", "user_id", "behavior", "ts"],
                           F.col("category_id").isNotNull())
    buyer = F.when(F.col("behavior") == F.lit("buy"), F.col("user_id"))
    return (
        rows.groupBy("category_id", utc_day(F.col("ts")).alias("day"))
        .agg(*_behavior_counts(), F.countDistinct(buyer).alias("buyers"))
        .select("category_id", "day", "views", "carts", "favs", "buys", "buyers",
                _rate("buys", "views").alias("buy_rate"))
    )


def behavior_counts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, distinct users and distinct items per UTC day and behaviour value as written."""
    keep = F.col("ts").isNotNull() & F.col("behavior").isNotNull()
    rows = records(spark, data_dir, "behavior_events", ["user_id", "item_id", "behavior", "ts"], where=keep)
    return rows.groupBy(utc_day(F.col("ts")).alias("day"), "behavior").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("user_id").alias("users"),
        F.countDistinct("item_id").alias("items"),
    )


def item_category_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items whose rows carry two or more categories.

    Rows are first counted per (item, category), so the second step gathers
    only the distinct categories of an item, never its rows.
    """
    keep = F.col("item_id").isNotNull() & F.col("category_id").isNotNull()
    pairs = (
        records(spark, data_dir, "behavior_events", ["item_id", "category_id"], where=keep)
        .groupBy("item_id", "category_id").agg(F.count(F.lit(1)).alias("n"))
    )
    per_item = pairs.groupBy("item_id").agg(
        F.sort_array(F.collect_list("category_id")).alias("categories"),
        F.sum("n").cast("bigint").alias("rows"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("category_id").alias("c")))["c"].alias("top_category"),
    )
    return per_item.filter(F.size("categories") >= 2)


def hot_items_per_category_daily(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` most viewed items of each category on each UTC day."""
    rows = views(spark, data_dir, ["category_id", "item_id", "ts"]).filter(F.col("category_id").isNotNull())
    counts = rows.groupBy(utc_day(F.col("ts")).alias("day"), "category_id", "item_id").agg(
        F.count(F.lit(1)).alias("view_count"))
    return top_n(counts, ["day", "category_id"], "view_count", "item_id", n).select(
        "day", "category_id", "rank", "item_id", "view_count")


def user_views_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and UTC day: views, distinct items and first and last view time."""
    rows = views(spark, data_dir, ["user_id", "item_id", "ts"]).filter(F.col("user_id").isNotNull())
    return rows.groupBy("user_id", utc_day(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("views"),
        F.countDistinct("item_id").alias("items"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def dedup_behavior_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the behaviour table with replayed copies removed, one row per ``seq``, and return it."""
    return store(records(spark, data_dir, "behavior_events", ALL_COLUMNS), fresh_dir(spark, "behavior_events"))


def validate_behavior_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write distinct behaviour records to a ``valid`` and a ``rejected`` folder; returns both, marked by status."""
    ok = (F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & F.col("ts").isNotNull()
          & rules.one_of("behavior", rules.BEHAVIORS))
    rows = records(spark, data_dir, "behavior_events", ALL_COLUMNS)
    return store_checked(rows, ok, fresh_dir(spark, "validated_behavior_events"))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of each user, separated by half an hour without activity, with counts per behaviour."""
    active = F.col("user_id").isNotNull() & F.col("ts").isNotNull()
    rows = records(spark, data_dir, "behavior_events", ["user_id", "behavior", "ts"], where=active)
    gap = "1799 seconds 999999 microseconds"  # Spark still joins events that are exactly a gap apart
    kinds = {"pv": "views", "cart": "carts", "fav": "favs", "buy": "buys"}
    return rows.groupBy("user_id", F.session_window("ts", gap).alias("visit")).agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("events"),
        *[F.count_if(rules.is_value("behavior", kind)).alias(name) for kind, name in kinds.items()],
    ).drop("visit")


def user_retention_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """For the users first seen on each UTC day, how many were active each number of days later."""
    seen = F.col("user_id").isNotNull() & F.col("ts").isNotNull()
    days = read_table(spark, data_dir, "behavior_events").filter(seen).select("user_id", utc_day(F.col("ts")).alias("day"))
    days = days.distinct().withColumn("first_day", F.min("day").over(Window.partitionBy("user_id")))
    active = days.groupBy("first_day", F.date_diff("day", "first_day").alias("days_later")).agg(
        F.count(F.lit(1)).alias("active_users"))
    # One row per pair of days by now, so the window per first day is small.
    new = F.max(F.when(F.col("days_later") == 0, F.col("active_users"))).over(Window.partitionBy("first_day"))
    counted = active.withColumn("new_users", new)
    return counted.select("first_day", "days_later", "new_users", "active_users",
                          (F.col("active_users") / F.col("new_users")).alias("retention"))
