"""The stream with bounded state and corrections equals one that never forgets."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, spark_rows
from wintally.plans.bounded_streams import window_stats_late_correction
from wintally.plans.plans_common import BOUNDED
from wintally.session import new_run_dir
from wintally.sources.topics import FolderTopic
from wintally.spec import flagship_spec
from wintally.streaming.checkpoints import spec_checkpoint
from wintally.streaming.late_trips import LateTripStore, corrected_statistics, start_late_safe_stream
from wintally.streaming.stats_stream import run_to_end, stats_of_messages

KEY = ["window_start", "window_end", "group_value"]


def without_median(df):
    return spark_rows(df.drop("median"))


def test_job_equals_batch_statistics(spark, sf001):
    want = stats_of_messages(spark.read.parquet(f"{sf001}/trip_messages.parquet"), flagship_spec())
    assert_same_rows(spark_rows(window_stats_late_correction(spark, sf001)), spark_rows(want), KEY)


@pytest.mark.parametrize("slide", [None, "60 minutes"])
def test_one_batch_after_the_other(spark, data_root, slide):
    """Batches arrive one by one, the stream restarts for each, and its state stays small."""
    messages = spark.read.parquet(f"{data_root}/odd/trip_messages.parquet")
    spec = flagship_spec(slide=slide)
    run = new_run_dir(spark, "late-test")
    topic = FolderTopic(f"{run}/topic", "initial_data")
    store = LateTripStore(f"{run}/store", spec, "1 hour")
    end = messages.agg(F.max("offset")).first()[0]
    for i in range(4):
        topic.append(messages.where(F.floor(F.col("offset") * 4 / (end + 1)) == i).coalesce(1))
        query = start_late_safe_stream(spark, topic.read_stream(spark), store, f"{run}/checkpoints", BOUNDED)
        run_to_end(query)
    assert store.read(spark, "late").agg(F.sum("late_trips")).first()[0] > 0
    assert_same_rows(without_median(corrected_statistics(spark, store)), without_median(stats_of_messages(messages, spec)), KEY)

    # Windows behind the watermark have left the checkpoint.
    newest = spark.read.parquet(f"{store.root}/newest").agg(F.max("newest")).first()[0]
    checkpoint = spec_checkpoint(f"{run}/checkpoints", spec.fingerprint(), "late-safe") + "/state"
    state = spark.read.format("statestore").load(checkpoint).select("key.window.end")
    groups = store.read(spark, "groups").select(*KEY).distinct().count()
    assert state.where(F.col("end") <= F.lit(newest) - F.expr("INTERVAL 1 HOUR")).count() == 0
    assert state.count() < groups

