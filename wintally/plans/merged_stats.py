"""Batch jobs on statistics that merge: roll-ups, the busiest week, threshold sweeps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.stats import statistics
from ..operators.ordered_scan import null_safe_join
from ..operators.partials import busiest_windows, pane_statistics, roll_up
from ..operators.threshold_sweep import threshold_sweep
from ..operators.window_stats import kept_rows
from ..schemas import TRIP_SCHEMA
from ..session import new_run_dir
from ..spec import flagship_spec, is_numeric
from .batch_stats import trips


def roll_up_stored_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily and weekly flagship statistics from stored hourly ones.

    The hours are stored by date, so that a day or a week reads its own files only.
    """
    hours = pane_statistics(trips(spark, tables_dir), flagship_spec()).withColumn("pane_date", F.to_date("pane_start"))
    path = new_run_dir(spark, "hourly-stats")
    hours.hint("rebalance", "pane_date").write.partitionBy("pane_date").parquet(path)
    stored = spark.read.parquet(path)
    return roll_up(stored, flagship_spec(window="1 day")).union(roll_up(stored, flagship_spec(window="7 days")))


def busiest_week_per_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each vendor the seven days, starting at any minute, with most flagship trips,
    and the statistics of these trips."""
    spec, rows = flagship_spec(window="7 days", slide="1 minute"), trips(spark, tables_dir)
    best = busiest_windows(rows, spec)
    kept = kept_rows(rows, spec).select(F.col(spec.group_column).alias("group_value"), spec.time_column, spec.measure)
    inside = null_safe_join(kept, best, ["group_value"]).where(
        (F.col(spec.time_column) >= F.col("window_start")) & (F.col(spec.time_column) < F.col("window_end"))
    )
    return inside.groupBy("group_value", "window_start", "window_end").agg(*statistics(spec.measure)).select(
        "*", F.lit(spec.condition).alias("condition"), F.lit(spec.group_column).alias("group_column_name")
    )


def threshold_sweep_stats(spark: SparkSession, tables_dir: str, thresholds: int = 250) -> DataFrame:
    """Weekly statistics of total_amount per payment type for every numeric column as a
    filter, each comparison and each threshold: 12,000 queries in one scan."""
    columns = [f.name for f in TRIP_SCHEMA.fields if is_numeric(f.dataType)]
    return threshold_sweep(trips(spark, tables_dir), columns, thresholds, 7 * 86400, "payment_type", "total_amount", "tpep_pickup_datetime")


# The busiest week in DuckDB: candidate windows end with the minute of a trip.
BUSIEST_WEEK_PER_VENDOR_SQL = """
WITH kept AS (
  SELECT "VendorID" AS g, trip_distance AS x, epoch_us(tpep_pickup_datetime) AS t, epoch_us(tpep_pickup_datetime) // 60000000 AS m
  FROM taxi_trips WHERE passenger_count < 3 AND tpep_pickup_datetime IS NOT NULL
), minutes AS (SELECT g, m, count(*) AS n FROM kept GROUP BY g, m),
ends AS (SELECT g, m, sum(n) OVER (PARTITION BY g ORDER BY m RANGE BETWEEN 10079 PRECEDING AND CURRENT ROW) AS n FROM minutes),
best AS (SELECT g, (arg_max(m, (n, -m)) - 10079) * 60000000 AS w FROM ends GROUP BY g)
SELECT k.g AS group_value, make_timestamp(w) AS window_start, make_timestamp(w + 604800000000) AS window_end, count(*) AS "count",
       sum(x) AS "sum", min(x) AS "min", max(x) AS "max", avg(x) AS "avg", coalesce(stddev_samp(x), 0.0) AS "stddev",
       coalesce(var_samp(x), 0.0) AS "variance", quantile_disc(x, 0.5) AS "median",
       'Data where passenger_count less 3' AS condition, 'VendorID' AS group_column_name
FROM kept k JOIN best b ON k.g IS NOT DISTINCT FROM b.g AND t >= w AND t < w + 604800000000
GROUP BY k.g, w
"""
