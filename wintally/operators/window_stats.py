"""Windowed statistics: filter, bucket by event time, group, summarise, label.

This is the job's one question: keep the rows where a column compares with a
number, bucket them into tumbling or sliding event-time windows, group by one
column within each window and report eight statistics of a measure.  The same
function serves batch DataFrames and streaming ones.

Plan shape: the filter sits directly on the scan (pushed into Parquet), the
window is a projection (tumbling) or an ``Expand`` (sliding), then a single
partial/final aggregation with one shuffle keyed by window and group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.stats import statistics
from .exact_median import exact_lower_median
from .ordered_scan import null_safe_join
from ..functions.windows import time_window
from ..spec import StatsSpec


def comparison_filter(column: Column, comparison: str, threshold) -> Column:
    """Strict comparison with a number; a null value never passes.

    NaN compares above every number, as Spark orders doubles.
    """
    value = F.lit(threshold)
    if comparison == "greater":
        return column > value
    if comparison == "less":
        return column < value
    return column == value


def kept_rows(rows: DataFrame, spec: StatsSpec) -> DataFrame:
    """Rows that pass the query's filter and have an event time."""
    cond = comparison_filter(F.col(spec.filter_column), spec.comparison, spec.threshold)
    return rows.where(cond & F.col(spec.time_column).isNotNull())


def window_statistics(rows: DataFrame, spec: StatsSpec) -> DataFrame:
    """One row per window and group value having rows, with eight statistics.

    A null group value is a group of its own.  Columns: ``window_start``,
    ``window_end``, ``group_value`` (type of the group column), the eight
    statistics, ``condition`` and ``group_column_name``.
    """
    spec.check_columns(dict((f.name, f.dataType) for f in rows.schema.fields))
    kept = kept_rows(rows, spec)
    window = time_window(F.col(spec.time_column), spec.window_s, spec.slide_s)
    windowed = kept.select(window.alias("window"), F.col(spec.group_column).alias("group_value"), spec.measure)
    grouped = windowed.groupBy("window", "group_value")
    floating = windowed.schema[spec.measure].dataType.typeName() in ("float", "double")
    if spec.exact_median:
        stats = grouped.agg(*statistics(spec.measure, floating=floating)[:-1])
        medians = exact_lower_median(windowed, ["window", "group_value"], spec.measure)
        stats = null_safe_join(stats, medians, ["window", "group_value"], how="left")
    else:
        stats = grouped.agg(*statistics(spec.measure, accuracy=spec.median_accuracy, floating=floating))
    if spec.min_count > 1:
        stats = stats.where(F.col("count") >= spec.min_count)
    return stats.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "group_value",
        "count",
        "sum",
        "min",
        "max",
        "avg",
        "stddev",
        "variance",
        "median",
        F.lit(spec.condition).alias("condition"),
        F.lit(spec.group_column).alias("group_column_name"),
    )


def as_stored_rows(stats: DataFrame) -> DataFrame:
    """Window statistics in the thirteen columns of the result table.

    The group value becomes text (numbers in decimal digits) and every
    statistic a double, so results of any query fit one table.
    """
    return stats.select(
        "window_start",
        "window_end",
        "group_column_name",
        F.col("group_value").cast("string").alias("group_column_value"),
        "condition",
        F.col("count").cast("long").alias("count"),
        *[F.col(c).cast("double").alias(c) for c in ["sum", "min", "max", "avg", "stddev", "variance", "median"]],
    )


__all__ = ["window_statistics", "kept_rows", "comparison_filter", "as_stored_rows"]
