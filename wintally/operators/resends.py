"""Removal of at-least-once resends from a topic.

A resend repeats an earlier message's key and value byte for byte.  Of each
set of such messages only the one with the lowest (partition, offset) stays;
messages with a null key or value are never resends.  Lines repeated under
new keys (a replayer restart) are new messages and stay.

The set is found with one aggregation keyed by (key, value) that keeps the
smallest (partition, offset, timestamp) struct.  Partial aggregation runs map
side, so even a value repeated by a third of the topic arrives at its reducer
as one partial row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_resends(messages: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Messages without resends: partition, offset, key, value, timestamp (+ ``extra``)."""
    extra = list(extra or [])
    cols = ["partition", "offset", "key", "value", "timestamp"] + extra
    keyed = messages.where(F.col("key").isNotNull() & F.col("value").isNotNull())
    first = keyed.groupBy("key", "value").agg(
        F.min(F.struct("partition", "offset", "timestamp", *extra)).alias("_first")
    )
    kept = first.select(
        F.col("_first.partition").alias("partition"),
        F.col("_first.offset").alias("offset"),
        "key",
        "value",
        F.col("_first.timestamp").alias("timestamp"),
        *[F.col(f"_first.{c}").alias(c) for c in extra],
    )
    unkeyed = messages.where(F.col("key").isNull() | F.col("value").isNull()).select(*cols)
    return kept.unionByName(unkeyed)
