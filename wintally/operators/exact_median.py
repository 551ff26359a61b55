"""Exact lower median per group without holding a group in one buffer.

The lower median is the value of ascending rank ceil(n/2) among a group's
non-null values (NaN above every number).  Collecting a group's values, or
even its distinct values, into one aggregation buffer fails when one group
holds a large share of the data and the measure is continuous.

Two passes keep every buffer bounded:

1. Per group: ``n`` and ``percentile_approx`` at 0.5 - 2e and 0.5 + 2e
   (e = 1 / accuracy).  The sketch's rank error is at most e*n, so the
   exact median lies between the two values.
2. The rows are joined to their group's band (adaptive execution turns the
   join into a broadcast when the band table is small and splits skewed
   partitions otherwise).  Values below the band collapse into one count;
   values inside it are counted per distinct value.  A running sum over the
   band (about 4e*n values at most) finds the value of rank ceil(n/2).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .ordered_scan import null_safe_join

BAND_ACCURACY = 100_000


def exact_lower_median(rows: DataFrame, keys: list[str], measure: str, out: str = "median",
                       accuracy: int = BAND_ACCURACY) -> DataFrame:
    """One row per group with a non-null measure: ``keys`` and ``out``."""
    d = 2.0 / accuracy
    x = F.col(measure)
    floating = rows.select(measure).schema[0].dataType.typeName() in ("float", "double")
    nan = F.isnan(x) if floating else F.lit(False)
    # Sketches can't merge NaN: it counts as +Infinity and is told apart by a flag.
    number = F.when(nan, F.lit(float("inf"))).otherwise(x) if floating else x
    values = rows.where(x.isNotNull()).select(*keys, number.alias("_x"), nan.alias("_nan"))
    bounds = values.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_x", [max(0.0, 0.5 - d), min(1.0, 0.5 + d)], accuracy).alias("_b"),
    ).select(*keys, "_n", F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi"))
    joined = null_safe_join(values, bounds, keys)
    below = F.col("_x") < F.col("_lo")
    band = joined.where(F.col("_x") <= F.col("_hi")).groupBy(
        *keys, below.alias("_below"), F.when(~below, F.struct("_x", "_nan")).alias("_v")
    ).agg(F.count(F.lit(1)).alias("_c"), F.first("_n").alias("_n"))
    ordered = Window.partitionBy(*keys).orderBy(F.col("_below").desc(), F.col("_v").asc_nulls_first())
    running = band.withColumn("_cum", F.sum("_c").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    target = F.ceil(F.col("_n") / 2)
    found = running.where(~F.col("_below") & (F.col("_cum") >= target)).groupBy(*keys).agg(F.min("_v").alias("_v"))
    value = F.when(F.col("_v._nan"), F.lit(float("nan"))).otherwise(F.col("_v._x")) if floating else F.col("_v._x")
    return found.select(*keys, value.alias(out))
