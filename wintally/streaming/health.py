"""Counts of read, malformed, late and lost messages for every micro-batch.

The statistics stream hands on, beside the groups that a micro-batch changed, the
position and state of each of its messages.  The counts of a batch are written once
under its id, with the two things that the next batch needs: the last offset of each
partition and the newest event time.  A batch that is repeated after a failure replaces
its own counts.

With a ``batch_size`` the counts are those of fixed batches of so many offsets instead,
and a micro-batch may take any number of them at once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.windows import last_window_end
from ..operators.latest import latest_per_key
from ..operators.window_stats import comparison_filter, window_statistics
from ..sources.trip_messages import decode_trip_messages
from ..spec import StatsSpec
from .stats_stream import DEFAULT_TRIGGER, stats_checkpoint

GROUP = ["window_start", "window_end", "group_value"]


@dataclass
class HealthLog:
    """Sink of :func:`start_monitored_stream`, writing below the folder ``root``.

    Fixed batches of ``batch_size`` offsets must arrive whole and in order.
    """

    root: str
    batch_size: int | None = None

    def _path(self, kind: str, batch_id: int | str) -> str:
        return f"{self.root}/{kind}/batch_id={batch_id}"

    def _before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Last offset and newest event time of each partition before a batch."""
        schema = "partition int, last long, newest timestamp"
        return spark.read.schema(schema).parquet(self._path("marks", batch_id - 1)) if batch_id else spark.createDataFrame([], schema)

    def __call__(self, both: DataFrame, batch_id: int) -> None:
        both.persist()
        try:
            both.where("stats is not null").select("stats.*").write.mode("overwrite").parquet(self._path("groups", batch_id))
            number = F.floor(F.col("offset") / self.batch_size) if self.batch_size else F.lit(0)
            messages = both.where("message is not null").select("message.*").withColumn("batch", number.cast("long"))
            before = self._before(both.sparkSession, batch_id)
            # The newest event time of all earlier batches; one row for each batch.
            newest = before.agg(F.max("newest")).first()[0]
            earlier = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
            seen = messages.groupBy("batch").agg(F.max("time").alias("time")).select(
                "batch", F.greatest(F.max("time").over(earlier), F.lit(newest).cast("timestamp")).alias("seen")
            )
            late = F.coalesce(F.col("window_end") <= F.col("seen"), F.lit(False))
            parts = messages.join(F.broadcast(seen), "batch").groupBy("batch", "partition").agg(
                F.count("*").alias("messages"), F.count_if("malformed").alias("malformed"), F.count_if(late).alias("late"),
                F.min("offset").alias("first"), F.max("offset").alias("last"), F.max("time").alias("newest"),
            ).persist()
            # Offsets run on by one: what is missing between the last message before and the last one now is lost.
            previous = F.lag("last").over(Window.partitionBy("partition").orderBy("batch"))
            lost = F.col("last") - F.coalesce(previous, "old_last", F.lit(-1)) - F.col("messages")
            old = before.select("partition", F.col("last").alias("old_last"))
            counts = parts.join(old, "partition", "left").withColumn("lost", lost).groupBy("batch").agg(
                F.min("first").alias("first_offset"), *(F.sum(c).alias(c) for c in ("messages", "malformed", "late", "lost"))
            )
            counts.drop("batch").coalesce(1).write.mode("overwrite").parquet(self._path("counts", batch_id))
            marks = before.unionByName(parts.select("partition", "last", "newest"))
            marks = marks.groupBy("partition").agg(F.max("last").alias("last"), F.max("newest").alias("newest"))
            marks.coalesce(1).write.mode("overwrite").parquet(self._path("marks", batch_id))
            parts.unpersist()
        finally:
            both.unpersist()

    def counts(self, spark: SparkSession) -> DataFrame:
        """first_offset, messages, malformed, late and lost of every batch with messages,
        and the micro-batch (``batch_id``) that took it."""
        schema = "first_offset long, messages long, malformed long, late long, lost long, batch_id long"
        return spark.read.schema(schema).parquet(f"{self.root}/counts")

    def statistics(self, spark: SparkSession) -> DataFrame:
        """The stream's statistics as of its last batch."""
        return latest_per_key(spark.read.parquet(f"{self.root}/groups"), GROUP, ["batch_id"]).drop("batch_id")


def start_monitored_stream(
    spark: SparkSession, messages: DataFrame, spec: StatsSpec, log: HealthLog, checkpoint_root: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start the statistics stream with ``log`` as its sink.

    A message is late if it passes the filter and its window ended at or before the
    newest event time of such messages in earlier batches.
    """
    trips = decode_trip_messages(messages)
    stats = window_statistics(trips, spec)
    passes = comparison_filter(F.col(spec.filter_column), spec.comparison, spec.threshold)
    time = F.when(passes, F.col(spec.time_column))
    state = trips.select(F.struct(
        "partition", "offset", "malformed", time.alias("time"), last_window_end(time, spec.window_s, spec.slide_s).alias("window_end")
    ).alias("message"))
    both = stats.select(F.struct(*stats.columns).alias("stats")).unionByName(state, allowMissingColumns=True)
    checkpoint = stats_checkpoint(spark, checkpoint_root, spec, "monitored")
    writer = both.writeStream.outputMode("update").foreachBatch(log).option("checkpointLocation", f"{checkpoint}/state")
    return writer.trigger(**(trigger or DEFAULT_TRIGGER)).start()
