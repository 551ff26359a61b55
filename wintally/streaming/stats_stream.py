"""The streaming statistics job: trip topic in, complete snapshots out.

Messages are decoded as they arrive (every message counts; unparsable fields
are null), filtered, bucketed and aggregated by the same
:func:`~wintally.operators.window_stats.window_statistics` as the batch job.
With no watermark a late trip always revises its window, so the output mode
is ``complete``: every micro-batch emits every group seen so far.  One query
feeds all sinks through ``foreachBatch`` and keeps one checkpoint, under the
fingerprint of its specification.

For long-running jobs :func:`start_watermarked_stream` bounds the state with
a watermark, in update or append mode; late trips beyond the delay are then
dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..operators.window_stats import window_statistics
from ..sources.trip_messages import all_trips
from ..spec import StatsSpec
from .checkpoints import claim_checkpoint, spec_checkpoint
from .sinks import SnapshotFolderSink, fan_out

# Default refresh: a complete snapshot every 30 seconds.
DEFAULT_TRIGGER = {"processingTime": "30 seconds"}

# State store that keeps aggregation state off the JVM heap, on local disk
# of each executor, with incremental checkpoints.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB; set before a query's first start
    (a checkpoint keeps the store it was made with)."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)


@contextmanager
def one_state_partition_per_core(spark: SparkSession) -> Iterator[None]:
    """Streams that are started inside keep their state in as many partitions as there are cores.

    Every micro-batch runs a task, commits a state file and writes an output file for each
    partition, with or without rows.  For streams of many small micro-batches that is most
    of the time.  A checkpoint keeps the number it was made with.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(min(int(before), spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(key, before)


@dataclass
class SnapshotTracker:
    """A sink that remembers the last batch id it saw (on the driver)."""

    last_batch_id: int | None = None
    batch_ids: list = field(default_factory=list)

    def __call__(self, snapshot: DataFrame, batch_id: int) -> None:
        self.last_batch_id = batch_id
        self.batch_ids.append(batch_id)


def stats_checkpoint(spark: SparkSession, root: str, spec: StatsSpec, name: str = "stats") -> str:
    """The checkpoint folder of ``spec`` under ``root``, claimed for it."""
    path = spec_checkpoint(root, spec.fingerprint(), name)
    return claim_checkpoint(spark, path, spec.fingerprint(), {"condition": spec.condition, "window_s": spec.window_s,
                                                              "slide_s": spec.slide_s, "measure": spec.measure,
                                                              "group_column": spec.group_column})


def stats_of_messages(messages: DataFrame, spec: StatsSpec) -> DataFrame:
    """Window statistics of a (streaming or batch) DataFrame of trip messages."""
    return window_statistics(all_trips(messages), spec)


def start_stats_stream(
    spark: SparkSession,
    messages: DataFrame,
    spec: StatsSpec,
    checkpoint_root: str,
    sinks: list,
    trigger: dict | None = None,
    name: str = "stats",
) -> StreamingQuery:
    """Start the complete-mode statistics stream feeding ``sinks``."""
    checkpoint = stats_checkpoint(spark, checkpoint_root, spec, name)
    stats = stats_of_messages(messages, spec)
    return (
        stats.writeStream.outputMode("complete")
        .foreachBatch(fan_out(sinks))
        .option("checkpointLocation", f"{checkpoint}/state")
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def start_watermarked_stream(
    spark: SparkSession,
    messages: DataFrame,
    spec: StatsSpec,
    checkpoint_root: str,
    delay: str,
    mode: str,
    sinks: list | None = None,
    path: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Statistics with bounded state: a watermark of ``delay`` on the event time.

    ``mode='update'`` feeds changed groups to ``sinks`` each batch;
    ``mode='append'`` writes each window group once, after the watermark
    passes its end, to Parquet files at ``path``.
    """
    if mode not in ("update", "append"):
        raise ValueError("mode must be 'update' or 'append'")
    checkpoint = stats_checkpoint(spark, checkpoint_root, spec, f"watermark-{mode}")
    trips = all_trips(messages).withWatermark(spec.time_column, delay)
    stats = window_statistics(trips, spec)
    writer = stats.writeStream.outputMode(mode).option("checkpointLocation", f"{checkpoint}/state")
    writer = writer.trigger(**(trigger or DEFAULT_TRIGGER))
    if mode == "append":
        return writer.format("parquet").option("path", path).start()
    return writer.foreachBatch(fan_out(sinks or [])).start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a bounded (``availableNow``) query and raise its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


def final_snapshot(spark: SparkSession, snapshots: SnapshotFolderSink, tracker: SnapshotTracker) -> DataFrame:
    """The snapshot written by the last micro-batch."""
    if tracker.last_batch_id is None:
        raise RuntimeError("the stream processed no batch")
    return spark.read.parquet(snapshots.path(tracker.last_batch_id))
