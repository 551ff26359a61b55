"""What a statistics stream shows batch by batch, for a fixed batching.

With messages cut into micro-batches by offset (batch ``floor(offset / size)``)
these batch computations state what the complete-mode stream emits after each
batch and how often late trips revise windows already past.  Per-batch tables
have one row per batch; running totals over them use block-split scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.windows import MICROS
from ..spec import StatsSpec
from .ordered_scan import prior_max, running_total
from .window_stats import kept_rows

BATCH_BLOCK = 1024


def batch_of(offset: str = "offset", size: int = 1000):
    return F.floor(F.col(offset) / size).cast("long")


def snapshot_summary(trips: DataFrame, spec: StatsSpec, size: int = 1000) -> DataFrame:
    """Per batch: ``groups`` in the snapshot after it, ``counted`` (sum of the
    snapshot's count column) and ``changed`` (groups receiving rows in it).

    ``trips`` are decoded messages with ``offset``; tumbling windows only.
    """
    if not spec.tumbling:
        raise ValueError("snapshot summaries are stated for tumbling windows")
    length = spec.window_s * MICROS
    t = F.unix_micros(spec.time_column)
    kept = kept_rows(trips, spec).select(
        batch_of(size=size).alias("batch_id"),
        (t - F.pmod(t, F.lit(length))).alias("w"),
        F.col(spec.group_column).alias("g"),
    )
    batches = trips.select(batch_of(size=size).alias("batch_id")).distinct()
    first_seen = kept.groupBy("w", "g").agg(F.min("batch_id").alias("batch_id"))
    new_groups = first_seen.groupBy("batch_id").agg(F.count(F.lit(1)).alias("new_groups"))
    rows = kept.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))
    changed = kept.select("batch_id", "w", "g").distinct().groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("changed")
    )
    per_batch = (
        batches.join(new_groups, "batch_id", "left")
        .join(rows, "batch_id", "left")
        .join(changed, "batch_id", "left")
        .fillna(0, ["new_groups", "rows", "changed"])
        .withColumn("_blk", F.floor(F.col("batch_id") / BATCH_BLOCK))
        .withColumn("_blk2", F.floor(F.col("batch_id") / (BATCH_BLOCK * BATCH_BLOCK)))
    )
    with_groups = running_total(per_batch, ["batch_id"], "_blk", "new_groups", "groups", coarse=["_blk2"])
    with_counted = running_total(with_groups, ["batch_id"], "_blk", "rows", "counted", coarse=["_blk2"])
    return with_counted.select(
        "batch_id", "groups", "counted", F.col("changed").cast("long").alias("changed")
    )


def _rows_with_seen(trips: DataFrame, spec: StatsSpec, size: int) -> DataFrame:
    """Kept rows after the first batch: ``batch_id``, window start ``w``, group
    ``g`` and ``past_us``, how far the latest event time of kept rows in earlier
    batches lies past the end of the row's window."""
    if not spec.tumbling:
        raise ValueError("late rows are stated for tumbling windows")
    length = spec.window_s * MICROS
    t = F.unix_micros(spec.time_column)
    kept = kept_rows(trips, spec).select(
        batch_of(size=size).alias("batch_id"),
        t.alias("t"),
        (t - F.pmod(t, F.lit(length))).alias("w"),
        F.col(spec.group_column).alias("g"),
    )
    per_batch = kept.groupBy("batch_id").agg(F.max("t").alias("batch_max"))
    per_batch = per_batch.withColumn("_all", F.lit(0))
    seen = prior_max(per_batch, ["_all"], "batch_id", "batch_max", F.floor(F.col("batch_id") / BATCH_BLOCK), "seen")
    timed = kept.join(seen.where("seen is not null").select("batch_id", "seen"), "batch_id")
    return timed.select("batch_id", "w", "g", (F.col("seen") - F.col("w") - length).alias("past_us"))


def late_revisions(trips: DataFrame, spec: StatsSpec, size: int = 1000) -> DataFrame:
    """Per batch with late rows: ``late_rows`` and ``revised_groups``.

    A kept row is late when its window ended at or before the latest event time
    of kept rows in earlier batches.
    """
    late = _rows_with_seen(trips, spec, size).where("past_us >= 0")
    return late.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.count_distinct(F.struct("w", "g")).alias("revised_groups"),
    )


def delay_sweep(trips: DataFrame, spec: StatsSpec, delays_min: tuple[int, ...], size: int = 1000) -> DataFrame:
    """Per watermark delay in minutes: ``dropped_rows``, and ``differing_groups``
    that lose at least one of them.

    A batch's watermark is the latest event time of kept rows in earlier batches
    minus the delay; a row is dropped when its window ended at or before it.
    One aggregation by group serves all delays.
    """
    past = F.col("past_us")
    lost = [F.count_if(past >= d * 60 * MICROS).alias(f"lost_{i}") for i, d in enumerate(delays_min)]
    groups = _rows_with_seen(trips, spec, size).where("past_us >= 0").groupBy("w", "g").agg(*lost)
    totals = groups.agg(*[
        F.struct(
            F.lit(d).cast("long").alias("delay_minutes"),
            F.coalesce(F.sum(f"lost_{i}"), F.lit(0)).cast("long").alias("dropped_rows"),
            F.count_if(F.col(f"lost_{i}") > 0).alias("differing_groups"),
        ).alias(f"d{i}")
        for i, d in enumerate(delays_min)
    ])
    return totals.select(F.inline(F.array(*totals.columns)))
