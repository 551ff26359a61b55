"""Round trips and guarantees: JSON results, sink failure, replay, pacing."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from wintally.functions.json_results import encode_results, parse_document
from wintally.plans import batch_stats
from tests.helpers import assert_same_rows, spark_rows

STATS_KEY = ["window_start", "window_end", "group_value"]


@pytest.mark.parametrize("job", [batch_stats.trip_window_stats, batch_stats.trip_window_stats_by_flag,
                                 batch_stats.trip_window_stats_integer_measure])
def test_result_json_round_trip(spark, sf001, job):
    stats = job(spark, sf001)
    types = dict(stats.dtypes)
    doc = encode_results(stats).select(parse_document(F.col("value")).alias("d"))
    back = doc.select(
        F.col("d.window.start").try_cast("timestamp").alias("window_start"),
        F.col("d.window.end").try_cast("timestamp").alias("window_end"),
        F.col("d.group_value").cast(types["group_value"]).alias("group_value"),
        *[F.col(f"d.{c}").cast(types[c]).alias(c) for c in
          ["count", "sum", "min", "max", "avg", "stddev", "variance", "median", "condition", "group_column_name"]],
    )
    assert_same_rows(spark_rows(back), spark_rows(stats), STATS_KEY, rel=0.0)


def test_json_leaves_null_fields_out(spark, sf001):
    stats = batch_stats.trip_window_stats(spark, sf001)
    row = encode_results(stats.where(F.col("group_value").isNull())).first()
    assert row is not None and '"group_value"' not in row["value"]
    assert row["value"].startswith('{"window":{"start":"') and row["value"].count("T") >= 2
