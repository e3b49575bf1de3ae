"""Every job that has a reference SQL agrees with DuckDB on sf0.01 and on the odd tables."""

import importlib
import inspect

import pytest

from tests.oracle import assert_same

MODULES = [
    "quarry.plans.marketplace",
    "quarry.plans.items",
    "quarry.plans.products",
    "quarry.plans.retail",
    "quarry.plans.store",
    "quarry.plans.rental",
    "quarry.plans.churn",
    "quarry.plans.experiments",
    "quarry.plans.reports",
    "quarry.plans.merchandise",
    "quarry.plans.integrity",
]


def _pairs():
    out = []
    for modname in MODULES:
        try:
            mod = importlib.import_module(modname)
        except ModuleNotFoundError:
            continue
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            sql = getattr(mod, f"{name.upper()}_SQL", None)
            if fn.__module__ == modname and sql and not name.startswith("_"):
                out.append(pytest.param(fn, sql, id=name))
    return out


@pytest.mark.parametrize("fn,sql", _pairs())
def test_matches_reference_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), sql, sf001)


@pytest.mark.parametrize("fn,sql", _pairs())
def test_matches_reference_sql_on_odd_rows(spark, odd, fn, sql):
    assert_same(fn(spark, odd), sql, odd)
