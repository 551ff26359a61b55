"""Resends in a stream, and lines that a restarted replayer published again."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, spark_rows
from wintally.operators.replay_runs import recovered_lines
from wintally.plans.bounded_streams import stream_without_resends
from wintally.plans.plans_common import BOUNDED
from wintally.schemas import TOPIC_SCHEMA, TRIP_HEADER
from wintally.session import new_run_dir
from wintally.sources.topics import FolderTopic
from wintally.streaming.stats_stream import run_to_end
from wintally.streaming.without_resends import ResendFreeTopic, start_resend_free_stream

START = dt.datetime(2015, 1, 1)


def topic_rows(spark, rows):
    """Messages from (partition, offset, key, value, minute)."""
    full = [(k, v, "initial_data", p, o, START + dt.timedelta(minutes=m), 0) for p, o, k, v, m in rows]
    return spark.createDataFrame(full, TOPIC_SCHEMA)


def kept_one_by_one(rows, minutes=60):
    """The rule as a loop over all messages in order."""
    clock, last, kept = {}, {}, []
    for p, o, k, v, m in sorted(rows, key=lambda r: r[:2]):
        clock[p] = max(clock.get(p, m), m)
        if k is not None and v is not None:
            if (p, k, v) in last and clock[p] <= last[p, k, v] + minutes:
                continue
            last[p, k, v] = clock[p]
        kept.append((p, o))
    return kept


@pytest.mark.parametrize("batches", [1, 5])
def test_stream_follows_the_rule_however_it_is_cut(spark, batches):
    """Made-up messages: few keys, so most repeat, at times that also go back."""
    rng = random.Random(3)
    rows = [
        (p, o, rng.choice([None, b"", b"a", b"b"]), rng.choice([None, b"", b"a", b"ab"]), o * 7 + rng.choice([0, 0, -90, 30]))
        for p in range(2) for o in range(150)
    ]
    run = new_run_dir(spark, "resend-test")
    topic, store = FolderTopic(f"{run}/topic", "initial_data"), ResendFreeTopic(f"{run}/store")
    for i in range(batches):
        topic.append(topic_rows(spark, [r for r in rows if r[1] * batches // 150 == i]).coalesce(1))
        run_to_end(start_resend_free_stream(topic.read_stream(spark), store, f"{run}/checkpoint", BOUNDED))
    got = sorted((r["partition"], r["offset"]) for r in store.read(spark).collect())
    assert got == kept_one_by_one(rows)

    memory = store.memory(spark, batches - 1)
    clock = {r["partition"]: r["time"] for r in memory.where("message is null").collect()}
    assert all(r["time"] >= clock[r["partition"]] - 3600 * 10**6 for r in memory.where("message is not null").collect())


def test_repeated_batch_changes_nothing(spark):
    """The clock stands still where the first batch ends and the second begins."""
    rows = [(0, o, b"k", b"v%d" % (o % 3), 100 if 3 <= o < 9 else o * 25) for o in range(12)]
    store = ResendFreeTopic(new_run_dir(spark, "resend-retry"))
    for batch_id, part in enumerate([rows[:6], rows[6:]]):
        for _ in range(2):
            store(topic_rows(spark, part), batch_id)
    assert sorted((r["partition"], r["offset"]) for r in store.read(spark).collect()) == kept_one_by_one(rows)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_stream_over_the_trip_topic(spark, data_root, tables):
    messages = spark.read.parquet(f"{data_root}/{tables}/trip_messages.parquet")
    rows = [
        (r["partition"], r["offset"], r["key"] and bytes(r["key"]), r["value"] and bytes(r["value"]), r["us"])
        for r in messages.withColumn("us", F.unix_micros("timestamp")).collect()
    ]
    got = sorted((r["partition"], r["offset"]) for r in stream_without_resends(spark, f"{data_root}/{tables}").collect())
    assert got == kept_one_by_one(rows, 3600 * 10**6)


def recovered_one_by_one(rows):
    runs, number = {}, Counter()
    for p, o, _, v, _ in sorted(rows, key=lambda r: r[:2]):
        line = v[:-2] if v.endswith(b"\r\n") else v[:-1] if v.endswith(b"\n") else v
        if line == TRIP_HEADER.encode():
            number[p] += 1
        else:
            runs.setdefault((p, line), {}).setdefault(number[p], []).append((p, o))
    return sorted(x for found in runs.values() for x in max(found.values(), key=len))


def test_recovered_lines(spark):
    """Made-up lines: runs repeat them, some more often than others."""
    rng = random.Random(5)
    lines = [TRIP_HEADER.encode(), TRIP_HEADER.encode() + b"\r\n", b"", b"\n", b"\r\n", b"a", b"a\n", b"a\r", b"\xff", b"b\n\n", b"\xff\r\n"]
    rows = [(p, o, b"%d" % o, rng.choice(lines), 0) for p in range(2) for o in range(80)]
    got = recovered_lines(topic_rows(spark, [*rows, (0, 99, b"k", None, 0)]), block=16)
    assert sorted((r["partition"], r["offset"]) for r in got.collect()) == recovered_one_by_one(rows)

    # Publishing the recovered lines again, below a header and under new keys, changes nothing.
    again = [(r["partition"], 1000 + r["offset"], b"new", bytes(r["value"]), 0) for r in got.collect()]
    heads = [(p, 999, b"new", TRIP_HEADER.encode(), 0) for p in range(2)]
    assert_same_rows(spark_rows(recovered_lines(topic_rows(spark, rows + heads + again))), spark_rows(got), ["partition", "offset"])
    assert recovered_lines(topic_rows(spark, [])).count() == 0
