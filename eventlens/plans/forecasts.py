"""Forecasts learned from past behaviour events."""

from __future__ import annotations

import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions import rules
from eventlens.session import shared_dir
from eventlens.sources.tables import records

DAY = 86_400
#: What a user did on one day, as counts.
ACTIONS = {"events": None, "views": "pv", "carts": "cart", "favs": "fav", "buys": "buy"}


def next_day_buyers(spark: SparkSession, data_dir: str, day: str = "2026-03-04") -> DataFrame:
    """How likely each user active on the day before ``day`` (UTC) is to buy something on ``day``.

    A logistic regression learns from the users active two days before, and from
    whether they bought a day later, how a day's actions lead to a purchase on
    the next.  Nothing from ``day`` on is read.  Where no such user bought, or
    all did, everyone gets the smoothed share of buyers.
    """
    shared_dir(spark)
    start = int(datetime.datetime.fromisoformat(day).replace(tzinfo=datetime.timezone.utc).timestamp())
    since = lambda seconds: F.col("ts") >= F.timestamp_seconds(F.lit(seconds))
    recent = F.col("user_id").isNotNull() & since(start - 2 * DAY) & ~since(start)
    events = records(spark, data_dir, "behavior_events", ["user_id", "behavior", "ts"], where=recent)
    last = since(start - DAY)
    users = events.groupBy("user_id").agg(*_counts("past", ~last), *_counts("last", last)).checkpoint()
    known = _features(users, "past").withColumn("label", (F.col("last_buys") > 0).cast("double"))
    total, buyers = known.agg(F.count(F.lit(1)), F.count_if(F.col("label") > 0)).first()
    if buyers in (0, total):
        chance = F.lit((buyers + 1) / (total + 2))
    else:
        inputs = VectorAssembler(inputCols=list(ACTIONS), outputCol="features")
        model = LogisticRegression(regParam=1e-3).fit(inputs.transform(known))
        margin = sum((F.col(name) * float(w) for name, w in zip(ACTIONS, model.coefficients)), F.lit(float(model.intercept)))
        chance = 1 / (1 + F.exp(-margin))
    return _features(users, "last").select("user_id", chance.alias("buy_probability"))


def _counts(prefix: str, when: Column) -> list[Column]:
    kinds = {name: when if value is None else when & rules.is_value("behavior", value) for name, value in ACTIONS.items()}
    return [F.count_if(kind).alias(f"{prefix}_{name}") for name, kind in kinds.items()]


def _features(users: DataFrame, prefix: str) -> DataFrame:
    """Users active on the day of ``prefix``, with the logarithms of their counts of that day."""
    return users.filter(F.col(f"{prefix}_events") > 0).select(
        "user_id", "last_buys", *[F.log1p(f"{prefix}_{name}").alias(name) for name in ACTIONS])
