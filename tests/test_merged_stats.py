"""Merged statistics equal those computed from the trips directly."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, duck, spark_rows
from wintally.operators.partials import pane_statistics, roll_up
from wintally.operators.threshold_sweep import threshold_sweep
from wintally.operators.window_stats import window_statistics
from wintally.plans import merged_stats
from wintally.spec import StatsSpec, flagship_spec

KEY = ["window_start", "window_end", "group_value"]


def check(got, want, key=KEY):
    assert_same_rows(spark_rows(got.drop("median")), spark_rows(want.drop("median")), key)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_roll_up_equals_direct_statistics(spark, tables):
    rows = spark.read.parquet(f"{tables}/taxi_trips.parquet")
    direct = window_statistics(rows, flagship_spec(window="1 day")).union(window_statistics(rows, flagship_spec(window="7 days")))
    got = merged_stats.roll_up_stored_stats(spark, tables)
    assert got.columns == direct.columns
    check(got, direct)


def test_medians_are_near_the_middle(spark, tables):
    rows = spark.read.parquet(f"{tables}/taxi_trips.parquet")
    spec = flagship_spec(window="7 days")
    values = {}
    kept = rows.where("passenger_count < 3 and tpep_pickup_datetime is not null")
    for r in kept.select(F.window("tpep_pickup_datetime", "7 days").start.alias("w"), "VendorID", "trip_distance").collect():
        values.setdefault((r["w"], r["VendorID"]), []).append(r["trip_distance"])
    order = lambda x: (math.isnan(x), 0 if math.isnan(x) else x)
    for r in roll_up(pane_statistics(rows, spec), spec).collect():
        own = sorted(filter(lambda x: x is not None, values[r["window_start"], r["group_value"]]), key=order)
        if not own:
            assert r["median"] is None
            continue
        target, slack = math.ceil(len(own) / 2), max(1, len(own) / 100)
        near = own[max(0, math.floor(target - 1 - slack)) : math.ceil(target + slack)]
        assert order(near[0]) <= order(r["median"]) <= order(near[-1])


def test_sliding_windows_from_panes(spark, tables):
    rows = spark.read.parquet(f"{tables}/taxi_trips.parquet")
    spec = flagship_spec(slide="60 minutes")
    panes = pane_statistics(rows.where("total_amount < 12"), spec).union(pane_statistics(rows.where("not coalesce(total_amount < 12, false)"), spec))
    check(roll_up(panes, spec), window_statistics(rows, spec))
    with pytest.raises(ValueError):
        roll_up(panes, flagship_spec(window="90 minutes"))


def test_busiest_week(spark, tables):
    want = duck(tables, merged_stats.BUSIEST_WEEK_PER_VENDOR_SQL)
    assert_same_rows(spark_rows(merged_stats.busiest_week_per_vendor(spark, tables)), want, ["group_value"])


def test_sweep_equals_single_queries(spark, tables):
    rows = spark.read.parquet(f"{tables}/taxi_trips.parquet").withColumn("odd", F.expr("CASE VendorID % 7 WHEN 0 THEN double('NaN') WHEN 1 THEN -0.5 WHEN 2 THEN 2.5 WHEN 3 THEN 1e300 ELSE VendorID % 5 END"))
    columns, thresholds = ["passenger_count", "trip_distance", "odd"], 5
    got = threshold_sweep(rows, columns, thresholds, 7 * 86400, "payment_type", "total_amount", "tpep_pickup_datetime").cache()
    n = 0
    for name in columns:
        for comparison in ("greater", "less", "equal"):
            for threshold in (0, 2, 4):
                spec = StatsSpec(window="7 days", slide=None, filter_column=name, comparison=comparison, threshold=threshold, group_column="payment_type", measure="total_amount")
                own = got.where((F.col("filter_column") == name) & (F.col("comparison") == comparison) & (F.col("threshold") == threshold))
                want = window_statistics(rows, spec)
                check(own.select(want.columns), want)
                n += want.count()
    assert n > 0
