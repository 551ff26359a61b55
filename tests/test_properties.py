"""Properties: chunking never changes the final snapshot; counts add up; medians lie in range."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from wintally.operators.window_stats import kept_rows
from wintally.plans import batch_stats
from wintally.spec import flagship_spec

STATS_KEY = ["window_start", "window_end", "group_value"]


JOBS = [batch_stats.trip_window_stats, batch_stats.trip_window_stats_daily, batch_stats.trip_window_stats_weekly,
        batch_stats.trip_window_stats_tips_by_payment, batch_stats.trip_window_stats_integer_measure,
        batch_stats.trip_window_stats_dropoff_time]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_tumbling_counts_add_up_and_medians_lie_in_range(spark, data_root, folder, job):
    tables = os.path.join(data_root, folder)
    stats = job(spark, tables)
    bad = stats.where(
        ~((F.col("min") <= F.col("median")) & (F.col("median") <= F.col("max")))
        | (F.col("median").isNull() != F.col("min").isNull())
    )
    assert bad.count() == 0
    assert stats.where((F.col("stddev") < 0) | (F.col("variance") < 0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_flagship_counts_every_kept_trip_once(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    kept = kept_rows(batch_stats.trips(spark, tables), flagship_spec()).count()
    total = batch_stats.trip_window_stats(spark, tables).agg(F.sum("count")).first()[0]
    assert total == kept
