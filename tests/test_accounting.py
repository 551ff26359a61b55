"""Streams that account for their messages, and tables that change as a whole."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, spark_rows
from wintally.operators.micro_batches import late_revisions
from wintally.plans import bounded_streams
from wintally.plans.plans_common import BOUNDED, halves
from wintally.session import new_run_dir
from wintally.sources.topics import FolderTopic
from wintally.sources.trip_messages import decode_trip_messages
from wintally.spec import flagship_spec
from wintally.streaming.health import HealthLog, start_monitored_stream
from wintally.streaming.state_audit import audit_state, state_counts
from wintally.streaming.stats_stream import run_to_end, start_stats_stream, stats_checkpoint, stats_of_messages

KEY = ["window_start", "window_end", "group_value"]


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_health_counts(spark, odd):
    got = {r["batch_id"]: r for r in bounded_streams.stream_health_per_batch(spark, odd).collect()}
    decoded = decode_trip_messages(spark.read.parquet(f"{odd}/trip_messages.parquet"))
    late = {r["batch_id"]: r["late_rows"] for r in late_revisions(decoded, flagship_spec()).collect()}
    plain = decoded.groupBy(F.floor(F.col("offset") / 1000).alias("b")).agg(F.count("*").alias("n"), F.count_if("malformed").alias("bad"))
    assert {b: (r["messages"], r["malformed"]) for b, r in got.items()} == {r["b"]: (r["n"], r["bad"]) for r in plain.collect()}
    assert {b: r["late"] for b, r in got.items() if r["late"]} == late


def test_health_of_many_batches_at_once(spark, odd):
    """A micro-batch takes many batches, and counts do not depend on how many."""
    one, few = (bounded_streams.stream_health_per_batch(spark, odd, 50, together) for together in (1000, 17))
    files = len({f.rpartition("/")[0] for f in one.inputFiles()})
    assert files == 1 < one.count()
    assert sorted(one.collect()) == sorted(few.collect())
    decoded = decode_trip_messages(spark.read.parquet(f"{odd}/trip_messages.parquet"))
    late = {r["batch_id"]: r["late_rows"] for r in late_revisions(decoded, flagship_spec(), 50).collect()}
    assert {r["batch_id"]: r["late"] for r in one.collect() if r["late"]} == late


def test_health_after_restart_and_losses(spark, odd):
    """Offsets 0-9 and 400-499 are missing, and each batch is a run of its own."""
    messages = spark.read.parquet(f"{odd}/trip_messages.parquet").where("offset >= 10 and not offset between 400 and 499")
    run = new_run_dir(spark, "health-test")
    topic, log = FolderTopic(f"{run}/topic", "initial_data"), HealthLog(f"{run}/health")
    for i in range(3):
        topic.append(messages.where(F.least(F.floor(F.col("offset") / 300), F.lit(2)) == i).coalesce(1))
        run_to_end(start_monitored_stream(spark, topic.read_stream(spark), flagship_spec(), log, f"{run}/checkpoints", BOUNDED))
    counts = log.counts(spark).orderBy("batch_id").collect()
    partitions = messages.select("partition").distinct().count()
    assert [r["lost"] for r in counts] == [10 * partitions, 100 * partitions, 0]
    assert sum(r["messages"] for r in counts) == messages.count()
    want = stats_of_messages(messages, flagship_spec())
    assert_same_rows(spark_rows(log.statistics(spark).select(want.columns)), spark_rows(want), KEY)


def test_state_audit(spark, sf001):
    early, late = (stats_of_messages(m, flagship_spec()) for m in halves(spark.read.parquet(f"{sf001}/trip_messages.parquet")))
    first, second = ({tuple(r[c] for c in KEY): r["count"] for r in part.collect()} for part in (early, late))
    want = {k: (second.get(k), second.get(k, first.get(k)), k not in second) for k in first | second}
    got = {tuple(r[c] for c in KEY): (r["state_count"], r["stored_count"], r["differs"]) for r in bounded_streams.checkpoint_state_audit(spark, sf001).collect()}
    assert got == want and any(r[2] for r in got.values())


def test_state_audit_of_a_kept_checkpoint(spark, odd):
    run, spec = new_run_dir(spark, "audit-test"), flagship_spec()
    messages = spark.read.parquet(f"{odd}/trip_messages.parquet")
    topic = FolderTopic(f"{run}/topic", "initial_data")
    for part in halves(messages):
        topic.append(part)
        run_to_end(start_stats_stream(spark, topic.read_stream(spark), spec, f"{run}/checkpoints", [lambda df, i: df.count()], BOUNDED))
    state = state_counts(spark, stats_checkpoint(spark, f"{run}/checkpoints", spec) + "/state")
    found = audit_state(state, stats_of_messages(messages, spec))
    assert found.count() > 0 and found.where("differs").count() == 0
