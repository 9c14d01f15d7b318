"""The purchase forecast against what users did on the forecast day."""

import os

import pytest
from pyspark.sql import functions as F

from eventlens.plans.forecasts import next_day_buyers
from eventlens.sources.tables import BEHAVIOR_SCHEMA, read_table
from tests.helpers import at

NOON = 1_772_539_200  # 2026-03-03 12:00 UTC


def test_forecast_beats_the_share_of_buyers(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    found = next_day_buyers(spark, folder)
    events = read_table(spark, folder, "behavior_events").filter("user_id is not null")
    day = lambda text: events.filter(F.to_date("ts") == text)
    buyers = day("2026-03-04").filter("behavior = 'buy'").select("user_id").distinct().withColumn("bought", F.lit(1))
    judged = found.join(buyers, "user_id", "left").fillna(0, ["bought"]).toPandas()
    assert len(judged) == day("2026-03-03").select("user_id").distinct().count()
    assert judged.buy_probability.between(0, 1).all() and judged.bought.sum() >= 300
    share = judged.bought.mean()
    assert ((judged.buy_probability - judged.bought) ** 2).mean() < 0.97 * share * (1 - share)


@pytest.mark.parametrize("past", [[], [(9, 5, 1, 1, "pv", at(NOON - 86_400))]])
def test_users_get_a_chance_without_anything_to_learn_from(spark, tmp_path, past):
    rows = [(1, 1, 1, 1, "pv", at(NOON)), (2, 2, 1, 1, None, at(NOON)), (2, 2, 1, 1, None, at(NOON)), (3, None, 1, 1, "buy", at(NOON)),
            (4, 3, 1, 1, "buy", at(NOON + 86_400)), *past]
    spark.createDataFrame(rows, BEHAVIOR_SCHEMA).write.parquet(f"{tmp_path}/behavior_events.parquet")
    found = {r.user_id: r.buy_probability for r in next_day_buyers(spark, str(tmp_path)).collect()}
    assert set(found) == {1, 2} and all(0 < p < 1 for p in found.values())
