"""Plan checks: batch reports run without Python and never window over a single partition."""

import inspect
import os
import re

import pytest

from keyflux.plans import commits, events, feed, keyed, markers

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def bracket_groups(text: str) -> list[str]:
    """The top-level [...] groups of a plan line."""
    depth, groups, current = 0, [], []
    for ch in text:
        if ch == "[":
            depth += 1
            if depth == 1:
                current = []
                continue
        elif ch == "]":
            depth -= 1
            if depth == 0:
                groups.append("".join(current))
                continue
        if depth >= 1:
            current.append(ch)
    return groups


def _is_order(group: str) -> bool:
    return " ASC" in group or " DESC" in group


def unpartitioned_windows(plan: str) -> list[str]:
    """Window operators without partition columns.

    Spark prints a window as [expressions], [partition columns], [order]; an
    empty partition or order list is left out, so a window whose second list
    is an ordering (or that has no second list) has no partition columns.
    """
    bad = []
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            groups = bracket_groups(line.split("Window ", 1)[1])
            if len(groups) < 2 or (len(groups) == 2 and _is_order(groups[1])):
                bad.append(line)
    return bad


def _reports():
    for mod in (feed, keyed, markers, commits, events):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "root"]:
                    yield pytest.param(fn, id=name)


@pytest.mark.parametrize("report", list(_reports()))
def test_batch_plan_is_jvm_only_and_partitioned(spark, data_dir, report):
    df = report(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert not unpartitioned_windows(plan), plan


def test_window_check_detects_a_global_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    global_window = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    keyed_window = spark.range(10).withColumn("r", F.row_number().over(Window.partitionBy(F.col("id") % 2).orderBy("id")))
    assert unpartitioned_windows(global_window._jdf.queryExecution().executedPlan().toString())
    assert not unpartitioned_windows(keyed_window._jdf.queryExecution().executedPlan().toString())
