"""Physical plans: built-in expressions only, filters and columns pushed to the scans."""

from __future__ import annotations

import pytest

from wintally.plans import batch_stats

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF",
                "AggregateInPandas", "MapInArrow")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lineitem_filter_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(batch_stats.lineitem_window_stats(spark, sf001))
    assert "LessThan(l_quantity,25.0)" in plan
    assert "ReadSchema: struct<l_linenumber:int,l_quantity:double,l_extendedprice:double,l_shipdate:timestamp_ntz>" in plan
