"""Streams over the trip topic that keep bounded state and account for what they leave out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir, prepare_session, read_table
from ..sources.result_table import ResultTable
from ..sources.topics import FolderTopic
from ..spec import flagship_spec
from ..streaming.health import HealthLog, start_monitored_stream
from ..streaming.late_trips import LateTripStore, corrected_statistics, start_late_safe_stream
from ..streaming.replay import deliver_chunks, stage_chunks
from ..streaming.sinks import TableSink
from ..streaming.state_audit import audit_state, state_counts
from ..streaming.stats_stream import one_state_partition_per_core, run_to_end, start_stats_stream, stats_checkpoint
from ..streaming.without_resends import ResendFreeTopic, start_resend_free_stream
from .plans_common import BOUNDED, halves

# The topic is staged in so many files, and read a few at a time, so that the watermark moves.
FILES, FILES_PER_BATCH = 16, 4

# Fixed batches that one micro-batch takes: a million offsets, if each has a thousand.
BATCHES_TOGETHER = 1000


def staged_in_parts(spark: SparkSession, tables_dir: str, path: str) -> FolderTopic:
    """The trip topic as files of consecutive offsets."""
    topic = FolderTopic(path, "initial_data")
    topic.append(read_table(prepare_session(spark), tables_dir, "trip_messages"), files=FILES)
    return topic


def window_stats_late_correction(spark: SparkSession, tables_dir: str, delay: str = "1 hour") -> DataFrame:
    """Flagship statistics from a stream that forgets windows once they are ``delay``
    behind, with windows of later trips corrected afterwards: no trip is lost."""
    run = new_run_dir(spark, "late-correction")
    topic = staged_in_parts(spark, tables_dir, f"{run}/topic")
    store = LateTripStore(f"{run}/store", flagship_spec(), delay)
    messages = topic.read_stream(spark, "earliest", FILES_PER_BATCH)
    run_to_end(start_late_safe_stream(spark, messages, store, f"{run}/checkpoints", BOUNDED))
    return corrected_statistics(spark, store)


def stream_health_per_batch(spark: SparkSession, tables_dir: str, batch_size: int = 1000, together: int = BATCHES_TOGETHER) -> DataFrame:
    """Read, malformed, late and lost messages of each batch of ``batch_size`` offsets,
    counted by the flagship stream itself, which takes ``together`` batches at a time."""
    run = new_run_dir(spark, "health")
    messages = read_table(prepare_session(spark), tables_dir, "trip_messages")
    batches = stage_chunks(messages, F.floor(F.col("offset") / batch_size), f"{run}/staged")
    topic, log = FolderTopic(f"{run}/topic", "initial_data"), HealthLog(f"{run}/health", batch_size)
    if not len(batches):
        return spark.createDataFrame([], "batch_id long, messages long, malformed long, late long, lost long")

    def publish(rows: DataFrame, _: int) -> None:
        topic.append(rows, files=spark.sparkContext.defaultParallelism)

    def take(_: int) -> None:
        # Each run takes all that is new in one micro-batch, so no batch is divided.
        with one_state_partition_per_core(spark):
            query = start_monitored_stream(spark, topic.read_stream(spark), flagship_spec(), log, f"{run}/checkpoints", BOUNDED)
        run_to_end(query)

    deliver_chunks(spark, f"{run}/staged", batches, publish, after_each=take, together=together)
    return log.counts(spark).select(F.floor(F.col("first_offset") / batch_size).alias("batch_id"), "messages", "malformed", "late", "lost")


def checkpoint_state_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored results that a stream no longer stands behind after its checkpoint was
    given up halfway through the topic."""
    prepare_session(spark)
    run, spec = new_run_dir(spark, "state-audit"), flagship_spec()
    table = ResultTable(f"{run}/table").create_if_absent(spark)
    for i, part in enumerate(halves(read_table(spark, tables_dir, "trip_messages"))):
        topic = FolderTopic(f"{run}/topic-{i}", "initial_data")
        topic.append(part)
        # The second run starts from a checkpoint of its own, without the first one's state.
        messages = topic.read_stream(spark, "earliest", FILES_PER_BATCH)
        run_to_end(start_stats_stream(spark, messages, spec, f"{run}/checkpoints-{i}", [TableSink(table)], BOUNDED))
    state = state_counts(spark, f"{stats_checkpoint(spark, f'{run}/checkpoints-1', spec)}/state")
    group = F.col("group_column_value").cast(state.schema["group_value"].dataType)
    return audit_state(state, table.read(spark).withColumn("group_value", group))


def stream_without_resends(spark: SparkSession, tables_dir: str, span_s: int = 3600) -> DataFrame:
    """The trip topic without messages that were sent again within ``span_s`` seconds,
    from a stream that is stopped halfway and goes on from its checkpoint."""
    run = new_run_dir(spark, "without-resends")
    topic, store = FolderTopic(f"{run}/topic", "initial_data"), ResendFreeTopic(f"{run}/store", span_s)
    for part in halves(read_table(prepare_session(spark), tables_dir, "trip_messages")):
        topic.append(part)
        run_to_end(start_resend_free_stream(topic.read_stream(spark), store, f"{run}/checkpoint", BOUNDED))
    return store.read(spark).select("partition", "offset", "key", "value", "timestamp")
