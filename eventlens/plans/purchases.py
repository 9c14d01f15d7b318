"""Queries over purchases: what led to them, which look fraudulent, and what is bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions import rules
from eventlens.functions.time import utc_day
from eventlens.operators.ranking import top_n
from eventlens.operators.runs import latest_before, pair_counts, runs_to_marker
from eventlens.plans.behavior import known_behaviors
from eventlens.plans.logins import success_after_failure
from eventlens.sources.tables import records


def purchase_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each purchase, the buyer's views, carts and favourites of that item since their previous purchase of it."""
    named = F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
    events = known_behaviors(spark, data_dir, ["user_id", "item_id", "behavior", "ts"], named)
    kinds = {name: F.col("behavior") == value for name, value in (("views", "pv"), ("carts", "cart"), ("favs", "fav"))}
    paths = runs_to_marker(events, ["user_id", "item_id"], F.col("behavior") == "buy", kinds,
                           {"first_view_ts": kinds["views"]})
    return paths.select(F.col("seq").alias("buy_seq"), "user_id", "item_id", F.col("ts").alias("buy_ts"),
                        "views", "carts", "favs", "first_view_ts")


def purchases_after_guessed_login(spark: SparkSession, data_dir: str, within="1 hour") -> DataFrame:
    """Purchases less than ``within`` after the buyer's latest login that followed right on a failed one."""
    known = rules.is_value("behavior", "buy") & F.col("user_id").isNotNull() & F.col("ts").isNotNull()
    buys = records(spark, data_dir, "behavior_events", ["seq", "user_id", "item_id", "ts"], where=known)
    found = latest_before(buys, success_after_failure(spark, data_dir), "user_id", within, ["ip"])
    return found.select(F.col("seq").alias("buy_seq"), "user_id", "item_id", F.col("ts").alias("buy_ts"),
                        F.col("earlier_seq").alias("login_seq"), F.col("earlier_ts").alias("login_ts"),
                        F.col("earlier_ip").alias("ip"))


def items_bought_together(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """For each item, the ``n`` other items that most users bought on the same UTC day."""
    known = rules.is_value("behavior", "buy") & F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
    buys = records(spark, data_dir, "behavior_events", ["user_id", "item_id", "ts"], where=known & F.col("ts").isNotNull())
    pairs = pair_counts(buys.select("user_id", utc_day(F.col("ts")).alias("day"), "item_id"), ["user_id", "day"], "item_id")
    both = F.explode(F.array(F.struct(F.col("first").alias("item_id"), F.col("second").alias("other_item_id")),
                             F.struct(F.col("second").alias("item_id"), F.col("first").alias("other_item_id"))))
    partners = pairs.select(both.alias("pair"), "baskets").select("pair.*", "baskets")
    return top_n(partners, "item_id", "baskets", "other_item_id", n).select("item_id", "rank", "other_item_id", "baskets")
