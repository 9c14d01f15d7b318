"""Physical plan shape: JVM-only batch plans, pushed filters, partial top-N, no single-task windows."""

import contextlib
import importlib
import inspect
import io

import pytest

MODULES = ["eventlens.plans.behavior", "eventlens.plans.ingest", "eventlens.plans.traffic",
           "eventlens.plans.logins", "eventlens.plans.orders", "eventlens.plans.quality"]
# Queries that write a table as part of their work are checked through their parts.
WRITERS = {"order_current_status"}


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def batch_queries():
    found = []
    for name in MODULES:
        module = importlib.import_module(name)
        for fname, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn).parameters
            params = list(sig)
            required = [p for p in params[2:] if sig[p].default is inspect.Parameter.empty]
            if (fn.__module__ == name and params[:2] == ["spark", "data_dir"] and not required
                    and not fname.startswith("_")):
                if fname not in WRITERS:
                    found.append((name, fname))
    return found


@pytest.mark.parametrize("module,name", batch_queries())
def test_batch_plans_stay_in_the_jvm(spark, sf_small, module, name):
    plan = plan_text(getattr(importlib.import_module(module), name)(spark, sf_small))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_hot_items_plan(spark, sf_small):
    from eventlens.plans import behavior
    plan = plan_text(behavior.hot_items(spark, sf_small))
    assert "WindowGroupLimit" in plan
    assert "PushedFilters: [IsNotNull(behavior), EqualTo(behavior,pv)" in plan
    assert "ReadSchema: struct<seq:bigint,item_id:bigint,behavior:string,ts:timestamp>" in plan
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("name", ["login_failure_bursts", "consecutive_login_failures", "ip_failure_bursts"])
def test_sequence_plans_have_no_single_partition(spark, sf_small, name):
    from eventlens.plans import logins
    plan = plan_text(getattr(logins, name)(spark, sf_small))
    assert "SinglePartition" not in plan
    assert "_bucket" in plan


@pytest.mark.parametrize("name", ["behavior_csv", "access_log", "behavior_lines_rejects"])
def test_line_filters_stay_above_the_parse(spark, sf_small, name):
    from eventlens.plans import ingest
    from eventlens.sources import access_log, behavior_csv

    df = {
        "behavior_csv": lambda: behavior_csv.ingest_behavior_csv(ingest.behavior_lines(spark, sf_small), on_error="drop"),
        "access_log": lambda: access_log.ingest_access_log(ingest.access_log_lines(spark, sf_small), on_error="drop"),
        "behavior_lines_rejects": lambda: ingest.behavior_lines_rejects(spark, sf_small),
    }[name]()
    tree = df._jdf.queryExecution().optimizedPlan().toString().split("\n")
    filters = [i for i, line in enumerate(tree) if "Filter" in line and "reason" in line]
    generate = [i for i, line in enumerate(tree) if "Generate" in line]
    assert filters and generate
    assert max(filters) < min(generate), "the reason filter was pushed below the parse"


@pytest.mark.parametrize("module, name", [("quality", "replayed_records"), ("behavior", "user_sessions"), ("behavior", "item_conversion")])
def test_offsets_are_grouped_after_their_shuffle(spark, tmp_path, module, name):
    """Grouping nearly unique offsets before the shuffle would hold a whole input split in memory."""
    from eventlens.sources.tables import SCHEMAS, table_path

    for table, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(table_path(str(tmp_path), table))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        getattr(importlib.import_module(f"eventlens.plans.{module}"), name)(spark, str(tmp_path)).explain()
    lines = out.getvalue().split("\n")
    below = [after for line, after in zip(lines, lines[1:]) if "Exchange hashpartitioning(seq" in line]
    assert below and not any("Aggregate" in line for line in below)
