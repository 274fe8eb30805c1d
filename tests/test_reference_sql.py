"""Every report with reference SQL equals it on the odd-rows tables and the smallest scale."""

import importlib
import os

import pytest

from .oracle import compare, duckdb_over

MODULES = ["feed", "keyed", "markers", "commits", "events", "jobs"]


def _pairs():
    for modname in MODULES:
        mod = importlib.import_module(f"keyflux.plans.{modname}")
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                if hasattr(mod, name):
                    yield pytest.param(getattr(mod, name), getattr(mod, attr), id=name)


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(request, data_dir):
    root = os.path.join(data_dir, request.param)
    if not os.path.isdir(root):
        pytest.skip(f"no tables at {root}")
    return root, duckdb_over(root)


@pytest.mark.parametrize("query,sql", list(_pairs()))
def test_report_equals_reference_sql(spark, tables, query, sql):
    root, con = tables
    problems = compare(query(spark, root), con, sql)
    assert not problems, "\n".join(problems)
