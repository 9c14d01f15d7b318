"""Every query that has reference SQL must return exactly the rows DuckDB returns."""

import importlib

import pytest

from eventlens.plans import reference_sql
from tests.oracle import assert_same

PLAN_MODULES = ["eventlens.plans.behavior", "eventlens.plans.ingest", "eventlens.plans.traffic", "eventlens.plans.logins",
                "eventlens.plans.orders", "eventlens.plans.quality", "eventlens.plans.jobs", "eventlens.plans.purchases"]


def find_query(name):
    for module_name in PLAN_MODULES:
        try:
            module = importlib.import_module(module_name)
        except ModuleNotFoundError:
            continue
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", reference_sql.available())
def test_matches_reference_sql(spark, sf_mid, name):
    query = find_query(name)
    assert_same(query(spark, sf_mid), sf_mid, reference_sql.load(name))


@pytest.mark.parametrize("name", reference_sql.available())
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    query = find_query(name)
    assert_same(query(spark, odd_dir), odd_dir, reference_sql.load(name))
