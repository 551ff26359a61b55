"""Newest version per key, revision history and point-in-time snapshots.

Result messages are versions of rows: the statistics job republishes every
group each micro-batch.  Versions apply in message order (timestamp,
partition, offset); the greatest is the newest.  Keys compare null equal to
null and text exactly.

``latest_per_key`` is one aggregation with ``max_by``: partial aggregation
runs map side, so a key with many versions reaches its reducer as one
partial row per map task.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import MESSAGE_ORDER, STORED_COLUMNS
from .ordered_scan import previous_row

STATISTICS = STORED_COLUMNS[STORED_COLUMNS.index("count") :]


def latest_per_key(rows: DataFrame, key: list[str], order: list[str] | None = None,
                   columns: list[str] | None = None) -> DataFrame:
    """One row per key holding ``columns`` of its newest version by ``order``."""
    order = order or MESSAGE_ORDER
    columns = columns or [c for c in rows.columns if c not in key]
    carried = [c for c in columns if c not in key]
    newest = rows.groupBy(*key).agg(
        F.max_by(F.struct(*carried), F.struct(*order)).alias("_newest")
    )
    return newest.select(*key, *[F.col(f"_newest.{c}").alias(c) for c in carried])


def revision_history(rows: DataFrame, key: list[str], block_seconds: int = 60) -> DataFrame:
    """Per key: versions, distinct counts, first and last broker time and count,
    and ``drops``, the consecutive version pairs in which count fell.

    ``rows`` carry ``timestamp``, ``partition``, ``offset`` and ``count``.
    The consecutive pairs come from :func:`previous_row` with blocks of
    ``block_seconds`` of broker time.
    """
    order = F.struct(*MESSAGE_ORDER)
    block = F.floor(F.unix_micros("timestamp") / (block_seconds * 1_000_000))
    paired = previous_row(rows, key, MESSAGE_ORDER, ["count"], block)
    return paired.groupBy(*key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("count").alias("distinct_counts"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.min_by("count", order).alias("first_count"),
        F.max_by("count", order).alias("last_count"),
        F.count_if(F.col("count") < F.col("prev_count")).alias("drops"),
    )


def result_changes(rows: DataFrame, key: list[str], block_seconds: int = 60) -> DataFrame:
    """The versions that change what is stored under their key, in message order.

    Adds ``change`` ('insert' for the first version of a key, 'update' where a statistic
    differs from the version just before) and ``previous_count``.
    """
    block = F.floor(F.unix_micros("timestamp") / (block_seconds * 1_000_000))
    known = rows.withColumn("known", F.lit(True))
    paired = previous_row(known, key, MESSAGE_ORDER, ["known", *STATISTICS], block, prefix="previous_")
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"previous_{c}")) for c in STATISTICS])
    change = F.when(F.col("previous_known").isNull(), "insert").when(~same, "update")
    return paired.withColumn("change", change).where("change is not null").select(*rows.columns, "change", "previous_count")
