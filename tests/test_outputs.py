"""Tables that jobs write, and report text in a session zone with daylight saving. Rows are made up for the tests."""

from pyspark.sql import functions as F

from eventlens.functions.reports import ranking_report
from eventlens.plans.jobs import run_order_outcomes_job
from eventlens.sources.sinks import store_checked
from eventlens.sources.tables import ORDER_SCHEMA


def test_order_job_without_creates(spark, tmp_path):
    spark.createDataFrame([], ORDER_SCHEMA).write.parquet(f"{tmp_path}/in")
    assert run_order_outcomes_job(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect() == []


def test_checked_rows_are_split_into_two_folders(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a"), (2, None), (3, "b")], "seq long, kind string")
    marked = store_checked(rows, F.col("kind").isNotNull(), f"{tmp_path}/t")
    assert {(r.seq, r.status) for r in marked.collect()} == {(1, "valid"), (2, "rejected"), (3, "valid")}
    assert spark.read.parquet(f"{tmp_path}/t/status=rejected").count() == 1
    assert store_checked(rows.limit(0), F.lit(True), f"{tmp_path}/empty").columns == ["seq", "kind", "status"]


def test_report_hour_when_clocks_go_back(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        ranked = spark.range(1).selectExpr("timestamp_seconds(1793514600) as window_end", "1 as rank", "5L as item_id", "2L as view_count")
        assert "2026-11-01 06:30:00.0" in ranking_report(ranked, "item_id").first().report
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
