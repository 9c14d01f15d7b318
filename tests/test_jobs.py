"""End-to-end jobs write every output they promise."""

import os

from eventlens.plans import ingest, jobs, orders
from eventlens.session import fresh_dir
from eventlens.sources.tables import table_path


def test_hot_items_job_writes_ranking_reports_and_rejects(spark, sf_small):
    out = fresh_dir(spark, "job-test")
    ranking = jobs.run_hot_items_job(spark, table_path(sf_small, "behavior_lines"), out)
    reports = spark.read.parquet(f"{out}/reports")
    rejects = spark.read.parquet(f"{out}/rejects")
    assert ranking.count() > 0
    assert reports.count() == ranking.select("window_end").distinct().count()
    assert rejects.count() == ingest.behavior_lines_rejects(spark, sf_small).count()


def test_hot_urls_job_writes_ranking_reports_and_rejects(spark, sf_small):
    out = fresh_dir(spark, "job-test")
    ranking = jobs.run_hot_urls_job(spark, table_path(sf_small, "access_log_lines"), out)
    assert spark.read.parquet(f"{out}/reports").count() == ranking.select("window_end").distinct().count()
    assert spark.read.parquet(f"{out}/rejects").count() == ingest.access_log_rejects(spark, sf_small).count()


def test_order_job_routes_successes_and_timeouts(spark, sf_small):
    out = fresh_dir(spark, "job-test")
    result = jobs.run_order_outcomes_job(spark, table_path(sf_small, "order_events"), out)
    assert sorted(n for n in os.listdir(f"{out}/outcomes") if n.startswith("outcome=")) == [
        "outcome=success", "outcome=timeout"]
    success = spark.read.parquet(f"{out}/outcomes/outcome=success")
    want = orders.order_outcomes(spark, sf_small)
    assert success.count() == want.filter("outcome = 'success'").count()
    assert result.count() == want.count()


def test_hot_items_job_reads_raw_text_files(spark, sf_small, tmp_path):
    lines = spark.read.parquet(table_path(sf_small, "behavior_lines"))
    text_dir = str(tmp_path / "landing")
    lines.orderBy("line_id").select("value").coalesce(1).write.text(text_dir)
    out = fresh_dir(spark, "job-test")
    from_text = jobs.run_hot_items_job(spark, text_dir, out, fmt="text")
    from_table = jobs.run_hot_items_job(spark, table_path(sf_small, "behavior_lines"), fresh_dir(spark, "job-test"))
    assert sorted(from_text.collect()) == sorted(from_table.collect())
