"""One query for every filter column, comparison and threshold, in one scan.

Running thousands of filters on every row would multiply the work.  Instead the values
of each filter column are cut at the thresholds: each row falls into one interval, or
onto a threshold.  Statistics are kept per interval; those of ``greater 7`` are
all intervals above 7 merged, and a running merge along the thresholds gives all of
them.  The merges work on at most two intervals a threshold, however many rows there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.windows import time_window
from ..session import new_run_dir
from .partials import finished_statistics, merge_statistics, partial_statistics

KEY = ["filter_column", "window", "group_value"]


def threshold_sweep(
    rows: DataFrame, filter_columns: list[str], thresholds: int, window_s: int, group_column: str, measure: str, time_column: str
) -> DataFrame:
    """Statistics for each filter column, comparison (greater, less, equal) and integer
    threshold from 0 to ``thresholds`` - 1, per tumbling window and group.

    Columns: filter_column, comparison, threshold, window_start, window_end, group_value,
    the eight statistics, condition and group_column_name.  A null never passes a
    filter, and NaN is greater than every number.
    """
    top = 2 * thresholds - 1

    def place(name: str):
        """Even numbers are thresholds, odd ones the intervals between them."""
        x = F.col(name).cast("double")
        between = F.when(x == F.floor(x), 2 * x).otherwise(2 * F.floor(x) + 1)
        return F.when(x < 0, -1).when(x > thresholds - 1, top).otherwise(between).cast("int")

    places = F.map_from_arrays(F.array(*map(F.lit, filter_columns)), F.array(*map(place, filter_columns)))
    cut = rows.where(F.col(time_column).isNotNull()).select(
        time_window(F.col(time_column), window_s, window_s).alias("window"), F.col(group_column).alias("group_value"),
        F.col(measure).alias("_measure"), F.explode(places).alias("filter_column", "place"),
    )
    intervals = cut.where("place is not null").groupBy(*KEY, "place").agg(*partial_statistics("_measure"))
    # Three merges read the intervals; written once, they need one scan of the rows.
    path = new_run_dir(rows.sparkSession, "sweep")
    intervals.write.parquet(path)
    intervals = rows.sparkSession.read.schema(intervals.schema).parquet(path)

    def running(comparison: str, order) -> DataFrame:
        """Merges from one end up to each interval, for all thresholds up to the next interval."""
        along = Window.partitionBy(*KEY).orderBy(order)
        merged = intervals.select(*KEY, "place", F.lead("place").over(along).alias("next"), *merge_statistics(along))
        if comparison == "greater":  # thresholds below this interval, down to the next one
            first, last = F.greatest(F.floor((F.coalesce("next", F.lit(-1)) + 1) / 2), F.lit(0)), F.floor((F.col("place") - 1) / 2)
        else:
            first, last = F.floor(F.col("place") / 2) + 1, F.floor(F.coalesce("next", F.lit(top)) / 2)
        span = F.when(first <= last, F.sequence(first.cast("int"), last.cast("int")))
        return merged.withColumns({"comparison": F.lit(comparison), "threshold": F.explode(span)}).drop("place", "next")

    exact = intervals.where("place % 2 = 0").groupBy(*KEY, "place").agg(*merge_statistics())
    exact = exact.withColumns({"comparison": F.lit("equal"), "threshold": (F.col("place") / 2).cast("int")}).drop("place")
    merged = exact.unionByName(running("greater", F.desc("place"))).unionByName(running("less", F.asc("place")))
    stats = finished_statistics(merged)
    return stats.select(
        "filter_column", "comparison", "threshold", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "group_value", "count", "sum", "min", "max", "avg", "stddev", "variance", "median",
        F.concat_ws(" ", F.lit("Data where"), "filter_column", "comparison", "threshold").alias("condition"),
        F.lit(group_column).alias("group_column_name"),
    )
