"""A stream that passes a topic on without at-least-once resends, in bounded state.

Two messages of a partition are the same when key and value are equal byte for byte
and not null.  A message is dropped if the last kept one that is the same is at most
an hour older.  The time of a message is the newest broker time on its partition up
to it, so the outcome depends on the order of the topic alone, not on micro-batches.

Each micro-batch leaves in the store's folder

* ``topic``: the messages it kept, which make up the new topic;
* ``memory``: the kept messages of the last hour, as digests, and the newest time of
  every partition.  Batches use two slots in turn: one reads what the batch before it
  left and replaces what the one before that left.  So a batch that is repeated finds
  its input unchanged, and nothing older than an hour is remembered.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.windows import MICROS
from ..operators.lateness import OFFSET_BLOCK
from ..operators.ordered_scan import prior_max
from ..sources.topics import TOPIC_COLUMNS
from .stats_stream import DEFAULT_TRIGGER

if TYPE_CHECKING:
    import pyarrow as pa

MEMORY = "partition int, message binary, time long"


def _first_of_each_span(span_us: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keep, of rows in order of (partition, message, time), those that come more than
    ``span_us`` after the last kept one of the same message."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, kept_at = None, 0
        for batch in batches:
            keep = []
            for *message, time in zip(*(batch.column(c).to_pylist() for c in ("partition", "message", "time")), strict=True):
                fresh = message != last or time > kept_at + span_us
                if fresh:
                    last, kept_at = message, time
                keep.append(fresh)
            yield batch.take([i for i, fresh in enumerate(keep) if fresh]) if not all(keep) else batch

    return scan


@dataclass
class ResendFreeTopic:
    """What the stream keeps in the folder ``root``."""

    root: str
    span_s: int = 3600

    def read(self, spark: SparkSession) -> DataFrame:
        """The topic without resends."""
        return spark.read.option("basePath", f"{self.root}/topic").parquet(f"{self.root}/topic/batch_id=*").select(*TOPIC_COLUMNS)

    def memory(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Digest and time of the messages that a batch left for the next; the newest
        time of each partition stands in a row without a digest."""
        if batch_id < 0:
            return spark.createDataFrame([], MEMORY)
        return spark.read.schema(MEMORY).parquet(f"{self.root}/memory/slot={batch_id % 2}")

    def __call__(self, messages: DataFrame, batch_id: int) -> None:
        spark = messages.sparkSession
        before = self.memory(spark, batch_id - 1)
        clock = before.where("message is null").select("partition", F.col("time").alias("_clock"))
        timed = messages.select(*TOPIC_COLUMNS, F.unix_micros("timestamp").alias("_own"))
        timed = prior_max(timed, ["partition"], "offset", "_own", F.floor(F.col("offset") / OFFSET_BLOCK), "_prior")
        # A null key or value makes the digest null.
        both = F.concat(F.sha2("key", 256), F.sha2("value", 256))
        timed = timed.join(F.broadcast(clock), "partition", "left").select(
            *TOPIC_COLUMNS, F.greatest("_own", "_prior", "_clock").alias("time"), F.unhex(F.sha2(both, 256)).alias("message")
        ).persist()
        try:
            # Same messages of one time are one row before they are shuffled.
            new = timed.where("message is not null").groupBy("partition", "message", "time").agg(F.min("offset").alias("offset"))
            known = before.where("message is not null").withColumn("offset", F.lit(None).cast("long"))
            # Nulls sort first: at equal times, a remembered message comes before new ones.
            order = ["partition", "message", "time", "offset"]
            rows = new.unionByName(known).repartition("partition", "message").sortWithinPartitions(*order)
            kept = rows.mapInArrow(_first_of_each_span(self.span_s * MICROS), rows.schema).persist()
            first = kept.where("offset is not null").select("partition", "offset", F.lit(True).alias("_first"))
            passed = timed.join(first, ["partition", "offset"], "left").where("message is null or _first")
            passed.select(*TOPIC_COLUMNS).write.mode("overwrite").parquet(f"{self.root}/topic/batch_id={batch_id}")

            newest = timed.select("partition", "time").unionByName(clock.withColumnRenamed("_clock", "time"))
            newest = newest.groupBy("partition").agg(F.max("time").alias("_clock"))
            recent = kept.join(F.broadcast(newest), "partition").where(F.col("time") >= F.col("_clock") - self.span_s * MICROS)
            recent = recent.groupBy("partition", "message").agg(F.max("time").alias("time"))
            memory = recent.unionByName(newest.select("partition", F.lit(None).cast("binary").alias("message"), F.col("_clock").alias("time")))
            memory.write.mode("overwrite").parquet(f"{self.root}/memory/slot={batch_id % 2}")
            kept.unpersist()
        finally:
            timed.unpersist()


def start_resend_free_stream(messages: DataFrame, store: ResendFreeTopic, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the stream that feeds ``store``.  Messages of a partition must arrive in
    the order of their offsets, as a broker delivers them."""
    return (
        messages.writeStream.foreachBatch(store)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )
