"""Hours, days and report text are UTC whatever the session time zone."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.plans import behavior, ingest, logins, orders, traffic

QUERIES = [behavior.page_views_per_hour, behavior.user_views_daily, logins.login_summary_daily,
           orders.order_outcome_rates_hourly, traffic.requests_per_minute, behavior.hot_items_report,
           ingest.ingest_access_log]


def as_numbers(df):
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.TimestampType):
            cols.append(F.unix_micros(field.name).alias(field.name))
        elif isinstance(field.dataType, T.DateType):
            cols.append(F.unix_date(field.name).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return sorted(df.select(*cols).collect())


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_same_result_in_another_session_time_zone(spark, sf_small, query):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = as_numbers(query(spark, sf_small))
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        other = as_numbers(query(spark, sf_small))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert utc == other
