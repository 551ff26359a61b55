"""Batch windowed-statistics jobs over a folder of Parquet tables.

Each function takes a session and the folder holding the tables and returns
the result DataFrame without running it.  They differ only in the query
specification: window shape, filter, group column, measure and event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.window_stats import window_statistics
from .reference_sql import window_stats_sql
from ..schemas import DROPOFF_TIME
from ..session import prepare_session, read_table
from ..spec import StatsSpec, flagship_spec


def trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed trips, spread over the cores when they come in few files."""
    return read_table(prepare_session(spark), tables_dir, "taxi_trips")


def run_spec(spark: SparkSession, tables_dir: str, spec: StatsSpec) -> DataFrame:
    """Window statistics of any specification over the typed trips."""
    return window_statistics(trips(spark, tables_dir), spec)


def trip_window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """120-minute tumbling windows of trip_distance per VendorID, passenger_count < 3."""
    return run_spec(spark, tables_dir, flagship_spec())


def trip_window_stats_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """120-minute windows sliding every 60 minutes: each trip counts twice."""
    return run_spec(spark, tables_dir, flagship_spec(slide="60 minutes"))


def trip_window_stats_sliding_uneven(spark: SparkSession, tables_dir: str) -> DataFrame:
    """90-minute windows sliding every 60 minutes: a trip falls in one or two."""
    return run_spec(spark, tables_dir, flagship_spec(window="90 minutes", slide="60 minutes"))


def trip_window_stats_greater(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship windows over trips with more than three passengers."""
    return run_spec(spark, tables_dir, flagship_spec(comparison="greater"))


def trip_window_stats_equal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship windows over trips with exactly three passengers."""
    return run_spec(spark, tables_dir, flagship_spec(comparison="equal"))


def trip_window_stats_unknown_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The command-line form with the word 'lesser': compares for equality,
    warns, and keeps the typed word in the label."""
    spec = StatsSpec.from_args(
        "120 minutes", "60 minutes", "tumbling", "passenger_count", "3", "VendorID", "trip_distance", "lesser"
    )
    return run_spec(spark, tables_dir, spec)


def trip_window_stats_min_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship statistics of window groups with at least five trips."""
    return run_spec(spark, tables_dir, flagship_spec(min_count=5))


def trip_window_stats_by_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """total_amount per 1-hour window sliding every 30 minutes and flag text,
    for fares below 20; flag text is compared exactly."""
    spec = StatsSpec(
        window="1 hour",
        slide="30 minutes",
        filter_column="fare_amount",
        comparison="less",
        threshold=20,
        group_column="store_and_fwd_flag",
        measure="total_amount",
    )
    return run_spec(spark, tables_dir, spec)


def trip_window_stats_integer_measure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An integer measure: passenger_count per VendorID, fewer than seven
    passengers; sum is 64-bit, min, max and median stay integers."""
    return run_spec(
        spark, tables_dir, flagship_spec(threshold=7, measure="passenger_count")
    )


def trip_window_stats_tips_by_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly tip_amount per payment_type for trips with at least one passenger."""
    spec = StatsSpec(
        window="60 minutes",
        slide=None,
        filter_column="passenger_count",
        comparison="greater",
        threshold=0,
        group_column="payment_type",
        measure="tip_amount",
    )
    return run_spec(spark, tables_dir, spec)


def trip_window_stats_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC calendar-day fare_amount per VendorID for standard-rate trips."""
    spec = StatsSpec(
        window="1 day",
        slide=None,
        filter_column="RateCodeID",
        comparison="equal",
        threshold=1,
        group_column="VendorID",
        measure="fare_amount",
    )
    return run_spec(spark, tables_dir, spec)


def trip_window_stats_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day windows (Thursday to Thursday, as the epoch) of trip_distance
    per payment_type for trips with more than one passenger."""
    spec = StatsSpec(
        window="7 days",
        slide=None,
        filter_column="passenger_count",
        comparison="greater",
        threshold=1,
        group_column="payment_type",
        measure="trip_distance",
    )
    return run_spec(spark, tables_dir, spec)


def trip_window_stats_dropoff_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship statistics with the drop-off time as event time."""
    return run_spec(spark, tables_dir, flagship_spec(time_column=DROPOFF_TIME))


def trip_window_stats_exact_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship statistics with the exact lower median (rank ceil(n/2))."""
    return run_spec(spark, tables_dir, flagship_spec(exact_median=True))


def trip_window_stats_short_slide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """tolls_amount per RateCodeID over 30-minute windows sliding every 10
    minutes, for payment_type below 2: each trip lies in three windows."""
    spec = StatsSpec(
        window="30 minutes",
        slide="10 minutes",
        filter_column="payment_type",
        comparison="less",
        threshold=2,
        group_column="RateCodeID",
        measure="tolls_amount",
    )
    return run_spec(spark, tables_dir, spec)


def lineitem_window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The statistics job on order lines: weekly ship-date windows of
    l_extendedprice per l_linenumber for quantities below 25."""
    prepare_session(spark)
    lines = read_table(spark, tables_dir, "lineitem").select(
        "l_linenumber",
        "l_quantity",
        "l_extendedprice",
        F.col("l_shipdate").cast("timestamp").alias("l_shipdate"),
    )
    spec = StatsSpec(
        window="7 days",
        slide=None,
        filter_column="l_quantity",
        comparison="less",
        threshold=25,
        group_column="l_linenumber",
        measure="l_extendedprice",
        time_column="l_shipdate",
    )
    return window_statistics(lines, spec)


def _sql(spec: StatsSpec, table: str = "taxi_trips", **extra) -> str:
    return window_stats_sql(
        table=table,
        time_column=spec.time_column,
        filter_column=spec.filter_column,
        comparison=spec.comparison,
        threshold=spec.threshold,
        group_column=spec.group_column,
        measure=spec.measure,
        window_s=spec.window_s,
        slide_s=spec.slide_s,
        condition=spec.condition,
        min_count=spec.min_count,
        **extra,
    )


# Reference answers in DuckDB SQL, one per job above, over views named as the tables.
TRIP_WINDOW_STATS_SQL = _sql(flagship_spec())
TRIP_WINDOW_STATS_SLIDING_SQL = _sql(flagship_spec(slide="60 minutes"))
TRIP_WINDOW_STATS_SLIDING_UNEVEN_SQL = _sql(flagship_spec(window="90 minutes", slide="60 minutes"))
TRIP_WINDOW_STATS_GREATER_SQL = _sql(flagship_spec(comparison="greater"))
TRIP_WINDOW_STATS_EQUAL_SQL = _sql(flagship_spec(comparison="equal"))
TRIP_WINDOW_STATS_UNKNOWN_COMPARISON_SQL = _sql(
    flagship_spec(comparison="equal", comparison_word="lesser")
)
TRIP_WINDOW_STATS_MIN_COUNT_SQL = _sql(flagship_spec(min_count=5))
TRIP_WINDOW_STATS_BY_FLAG_SQL = _sql(
    StatsSpec("1 hour", "30 minutes", "fare_amount", "less", 20, "store_and_fwd_flag", "total_amount")
)
TRIP_WINDOW_STATS_INTEGER_MEASURE_SQL = _sql(
    flagship_spec(threshold=7, measure="passenger_count"), integer_measure=True
)
TRIP_WINDOW_STATS_TIPS_BY_PAYMENT_SQL = _sql(
    StatsSpec("60 minutes", None, "passenger_count", "greater", 0, "payment_type", "tip_amount")
)
TRIP_WINDOW_STATS_DAILY_SQL = _sql(StatsSpec("1 day", None, "RateCodeID", "equal", 1, "VendorID", "fare_amount"))
TRIP_WINDOW_STATS_WEEKLY_SQL = _sql(
    StatsSpec("7 days", None, "passenger_count", "greater", 1, "payment_type", "trip_distance")
)
TRIP_WINDOW_STATS_DROPOFF_TIME_SQL = _sql(flagship_spec(time_column=DROPOFF_TIME))
TRIP_WINDOW_STATS_EXACT_MEDIAN_SQL = _sql(flagship_spec(exact_median=True))
TRIP_WINDOW_STATS_SHORT_SLIDE_SQL = _sql(
    StatsSpec("30 minutes", "10 minutes", "payment_type", "less", 2, "RateCodeID", "tolls_amount")
)
LINEITEM_WINDOW_STATS_SQL = _sql(
    StatsSpec("7 days", None, "l_quantity", "less", 25, "l_linenumber", "l_extendedprice", time_column="l_shipdate"),
    table="lineitem",
)
