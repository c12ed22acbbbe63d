"""Plan shape: answers stay on the JVM and never funnel all rows into one task."""

from __future__ import annotations

import inspect

import pytest

from tillflow.plans import questions

JOBS = sorted(name for name, fn in inspect.getmembers(questions, inspect.isfunction)
              if fn.__module__ == questions.__name__)
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


@pytest.mark.parametrize("name", JOBS)
def test_no_python_and_no_single_partition_stage(spark, odd, name):
    df = getattr(questions, name)(spark, odd)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert "SinglePartition" not in plan, plan
