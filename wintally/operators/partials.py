"""Partial statistics that merge: hours into days, panes into sliding windows.

Count, sum, minimum and maximum merge as they are.  Variances merge by their sums of
squared deviations, each from its own mean, so that nothing cancels out.  Medians
merge as KLL quantile sketches, whose answer has a rank within about n / 300 of the
middle.  A group of any size is one row of a few kilobytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from ..functions.windows import MICROS, time_window
from ..spec import StatsSpec
from .window_stats import kept_rows

SKETCH_SIZE = 1000


def partial_statistics(measure: str) -> list[Column]:
    """Aggregates of a numeric column, to be merged later."""
    x = F.col(measure)
    value = x.cast("double")
    return [
        F.count(F.lit(1)).alias("count"),
        F.count(x).alias("n"),
        F.count(F.nullif(value, F.lit(float("nan")))).alias("numbers"),
        F.sum(x).alias("sum"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
        F.struct(F.count(x).alias("n"), F.avg(value).alias("mean"), (F.var_pop(value) * F.count(x)).alias("squares")).alias("spread"),
        # The sketch takes no NaN.  Infinity stands for it, and the counts tell the two apart.
        F.call_function("kll_sketch_agg_double", F.nanvl(value, F.lit(float("inf"))), F.lit(SKETCH_SIZE)).alias("sketch"),
    ]


def merge_statistics(over: WindowSpec | None = None) -> list[Column]:
    """Aggregates that merge rows of partial statistics, of a group or along a window;
    ``spreads`` has one entry for each row."""
    merged = {c: F.sum(c) for c in ("count", "n", "numbers", "sum")} | {
        "min": F.min("min"),
        "max": F.max("max"),
        "spreads": F.collect_list("spread"),
        "sketch": F.expr(f"kll_merge_agg_double(sketch, {SKETCH_SIZE})"),
    }
    return [(c if over is None else c.over(over)).alias(name) for name, c in merged.items()]


def _merged_spread(spreads: Column) -> Column:
    def add(a: Column, b: Column) -> Column:
        n, apart = a["n"] + b["n"], b["mean"] - a["mean"]
        both = F.struct(
            n.alias("n"),
            (a["mean"] + apart * b["n"] / n).alias("mean"),
            (a["squares"] + b["squares"] + apart * apart * a["n"] * b["n"] / n).alias("squares"),
        )
        return F.when(b["n"] == 0, a).when(a["n"] == 0, b).otherwise(both)

    none = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("mean"), F.lit(0.0).alias("squares"))
    return F.aggregate(spreads, none, add)


def finished_statistics(merged: DataFrame) -> DataFrame:
    """Turn merged partial statistics into the eight statistics."""
    variance = F.when(F.col("n") > 1, F.col("spread.squares") / (F.col("n") - 1)).otherwise(0.0)
    median = F.when(F.col("n") == 0, F.lit(None)).when(F.ceil(F.col("n") / 2) > F.col("numbers"), F.lit(float("nan")))
    median = median.otherwise(F.call_function("kll_sketch_get_quantile_double", F.col("sketch"), F.lit(0.5)))
    done = merged.withColumn("spread", _merged_spread(F.col("spreads"))).withColumns(
        {"avg": F.try_divide("sum", "n"), "variance": variance, "median": median}
    )
    done = done.withColumn("stddev", F.sqrt("variance"))
    kept = [c for c in merged.columns if c not in ("count", "n", "numbers", "sum", "min", "max", "spreads", "sketch")]
    return done.select(*kept, "count", "sum", "min", "max", "avg", "stddev", "variance", "median")


def pane_statistics(rows: DataFrame, spec: StatsSpec, pane: str = "1 hour") -> DataFrame:
    """Partial statistics per pane (``pane_start``) and group of the rows that pass the filter."""
    kept = kept_rows(rows, spec)
    start = F.window(F.col(spec.time_column), pane).start
    panes = kept.select(start.alias("pane_start"), F.col(spec.group_column).alias("group_value"), spec.measure)
    return panes.groupBy("pane_start", "group_value").agg(*partial_statistics(spec.measure))


def roll_up(panes: DataFrame, spec: StatsSpec, pane_s: int = 3600) -> DataFrame:
    """The statistics of ``spec`` from panes of its filter, group and measure.

    Window and slide must be whole numbers of panes.  Several rows for one pane, such as
    those of trips that came later, count together.
    """
    if spec.window_s % pane_s or spec.slide_s % pane_s:
        raise ValueError(f"windows of {spec.window_s} s sliding by {spec.slide_s} s don't consist of panes of {pane_s} s")
    window = time_window(F.col("pane_start"), spec.window_s, spec.slide_s)
    merged = panes.withColumn("window", window).groupBy("window", "group_value").agg(*merge_statistics())
    return finished_statistics(merged).select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "group_value",
        "count", "sum", "min", "max", "avg", "stddev", "variance", "median",
        F.lit(spec.condition).alias("condition"), F.lit(spec.group_column).alias("group_column_name"),
    )


def busiest_windows(rows: DataFrame, spec: StatsSpec) -> DataFrame:
    """For each group the window with most rows, and the earliest of several, among all
    windows of the spec's length that start at a multiple of its slide; columns
    ``group_value``, ``window_start`` and ``window_end``.

    Rows are counted per slide.  A row counts in the windows from one start to another:
    their number rises by one at the first and falls again after the last, so a running
    sum over the changes has the count of every window.  It has at most two rows for
    each slide that holds data, however many rows fall into it.
    """
    length, slide = spec.window_s * MICROS, spec.slide_s * MICROS
    if length % slide:
        raise ValueError("the window must be a whole number of slides")
    time = F.unix_micros(spec.time_column)
    counts = kept_rows(rows, spec).select(F.col(spec.group_column).alias("group_value"), (time - F.pmod(time, F.lit(slide))).alias("last"))
    counts = counts.groupBy("group_value", "last").agg(F.count("*").alias("n"))
    rise = counts.select("group_value", (F.col("last") - length + slide).alias("start"), F.col("n").alias("change"))
    fall = counts.select("group_value", F.col("last") + slide, -F.col("n"))
    changes = rise.union(fall).groupBy("group_value", "start").agg(F.sum("change").alias("change"))
    count = F.expr("sum(change) OVER (PARTITION BY group_value ORDER BY start)")
    best = changes.withColumn("count", count).groupBy("group_value").agg(F.max_by("start", F.struct(F.col("count"), -F.col("start"))).alias("start"))
    return best.select("group_value", F.timestamp_micros("start").alias("window_start"), F.timestamp_micros(F.col("start") + length).alias("window_end"))
