"""Compare what a statistics stream remembers with what is stored of its results.

The counts come from the stream's own checkpoint, through Spark's state data source.
A stored result that the state doesn't know, or knows with another count, is one that
the stream no longer stands behind: its checkpoint was deleted, or replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

GROUP = ["window_start", "window_end", "group_value"]


def state_counts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Window, group and count of every group in the state of a statistics stream."""
    state = spark.read.format("statestore").load(checkpoint)
    # Names in the state may repeat.  Its order is that of the query: window and group, and the row count first.
    by_place = lambda column: F.col(column).cast(
        T.StructType([T.StructField(f"f{i}", f.dataType) for i, f in enumerate(state.schema[column].dataType.fields)])
    )
    state = state.select(by_place("key").alias("key"), by_place("value").alias("value"))
    return state.select(
        F.col("key.f0.start").alias("window_start"), F.col("key.f0.end").alias("window_end"),
        F.col("key.f1").alias("group_value"), F.col("value.f0").alias("state_count"),
    )


def audit_state(state: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per group of either side; ``stored`` has the columns of a statistics
    result.  ``differs`` marks unequal counts and groups that one side lacks."""
    counts = stored.select(*GROUP, F.col("count").alias("stored_count"), F.lit(None).cast("long").alias("state_count"))
    both = counts.unionByName(state.withColumn("stored_count", F.lit(None).cast("long")))
    found = both.groupBy(*GROUP).agg(F.max("state_count").alias("state_count"), F.max("stored_count").alias("stored_count"))
    return found.withColumn("differs", ~F.col("state_count").eqNullSafe(F.col("stored_count")))
