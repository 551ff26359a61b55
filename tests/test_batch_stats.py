"""Batch windowed statistics against DuckDB reference SQL at sf0.01."""

from __future__ import annotations

import os

import pytest

from wintally.plans import batch_stats as b

from tests.helpers import assert_same_rows, duck, spark_rows

KEY = ["window_start", "window_end", "group_value"]

CASES = [
    (b.trip_window_stats, b.TRIP_WINDOW_STATS_SQL),
    (b.trip_window_stats_sliding, b.TRIP_WINDOW_STATS_SLIDING_SQL),
    (b.trip_window_stats_sliding_uneven, b.TRIP_WINDOW_STATS_SLIDING_UNEVEN_SQL),
    (b.trip_window_stats_greater, b.TRIP_WINDOW_STATS_GREATER_SQL),
    (b.trip_window_stats_equal, b.TRIP_WINDOW_STATS_EQUAL_SQL),
    (b.trip_window_stats_unknown_comparison, b.TRIP_WINDOW_STATS_UNKNOWN_COMPARISON_SQL),
    (b.trip_window_stats_min_count, b.TRIP_WINDOW_STATS_MIN_COUNT_SQL),
    (b.trip_window_stats_by_flag, b.TRIP_WINDOW_STATS_BY_FLAG_SQL),
    (b.trip_window_stats_integer_measure, b.TRIP_WINDOW_STATS_INTEGER_MEASURE_SQL),
    (b.trip_window_stats_tips_by_payment, b.TRIP_WINDOW_STATS_TIPS_BY_PAYMENT_SQL),
    (b.trip_window_stats_daily, b.TRIP_WINDOW_STATS_DAILY_SQL),
    (b.trip_window_stats_weekly, b.TRIP_WINDOW_STATS_WEEKLY_SQL),
    (b.trip_window_stats_dropoff_time, b.TRIP_WINDOW_STATS_DROPOFF_TIME_SQL),
    (b.trip_window_stats_exact_median, b.TRIP_WINDOW_STATS_EXACT_MEDIAN_SQL),
    (b.trip_window_stats_short_slide, b.TRIP_WINDOW_STATS_SHORT_SLIDE_SQL),
    (b.lineitem_window_stats, b.LINEITEM_WINDOW_STATS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    actual = spark_rows(job(spark, tables))
    expected = duck(tables, sql)
    assert_same_rows(actual, expected, KEY)


def test_columns_are_the_result_columns(spark, sf001):
    from wintally.schemas import STATS_COLUMNS

    for job, _ in CASES:
        assert job(spark, sf001).columns == STATS_COLUMNS


def test_sliding_counts_each_trip_twice(spark, sf001):
    from pyspark.sql import functions as F

    sliding = b.trip_window_stats_sliding(spark, sf001).agg(F.sum("count")).first()[0]
    tumbling = b.trip_window_stats(spark, sf001).agg(F.sum("count")).first()[0]
    assert sliding == 2 * tumbling


def test_short_slide_three_windows(spark, sf001):
    from pyspark.sql import functions as F

    from wintally.operators.window_stats import kept_rows
    from wintally.spec import StatsSpec

    spec = StatsSpec("30 minutes", "10 minutes", "payment_type", "less", 2, "RateCodeID", "tolls_amount")
    kept = kept_rows(b.trips(spark, sf001), spec).count()
    total = b.trip_window_stats_short_slide(spark, sf001).agg(F.sum("count")).first()[0]
    assert total == 3 * kept


def test_plan_pushes_filter_and_shuffles_once(spark, sf001):
    df = b.trip_window_stats(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(passenger_count), LessThan(passenger_count,3)" in plan
    assert "ReadSchema: struct<VendorID:int,tpep_pickup_datetime:timestamp,passenger_count:int,trip_distance:double>" in plan
    assert plan.count("hashpartitioning") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
