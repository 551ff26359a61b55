"""Console output, Kafka option maps and the folder topic's offsets."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wintally.session import new_run_dir
from wintally.sources.topics import FolderTopic, KafkaTopic


def test_kafka_options():
    topic = KafkaTopic("broker:9092", "initial_data")
    src = topic.source_options()
    assert src == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "initial_data",
                   "startingOffsets": "latest", "failOnDataLoss": "false"}
    assert topic.source_options("earliest")["startingOffsets"] == "earliest"
    assert topic.sink_options() == {"kafka.bootstrap.servers": "broker:9092", "topic": "initial_data"}
    extra = KafkaTopic("b:1", "t", {"kafka.security.protocol": "SSL"})
    assert extra.source_options()["kafka.security.protocol"] == "SSL"


def test_folder_topic_offsets_grow_with_each_publish(spark):
    topic = FolderTopic(new_run_dir(spark, "topic"), "aggregated_results")
    rows = spark.range(3000).select(F.lit(None).cast("binary").alias("key"), F.col("id").cast("string").alias("value"))
    topic.publish(rows.repartition(300))
    first = {r["offset"] for r in topic.read(spark).collect()}
    topic.publish(rows.repartition(300))
    both = {r["offset"] for r in topic.read(spark).collect()}
    assert len(first) == 3000 and len(both) == 6000
    assert min(both - first) > max(first)
    with pytest.raises(ValueError):
        topic.read_stream(spark, "latest")


def test_publish_does_not_read_the_topic(spark):
    topic = FolderTopic(new_run_dir(spark, "topic"), "aggregated_results")
    rows = spark.range(5).select(F.col("id").cast("string").alias("value"))
    topic.publish(rows)
    noted = topic._noted_offset(spark)
    assert noted == topic.read(spark).agg(F.max("offset")).first()[0] + 1
    topic.append(topic.read(spark).limit(1).withColumn("offset", F.lit(1 << 50)))
    topic.publish(rows.limit(0))
    assert topic._noted_offset(spark) == (1 << 50) + 1
    # A write that fails leaves the offset open, and the next publish looks it up.
    with pytest.raises(Exception):
        topic.publish(rows.withColumn("value", F.raise_error(F.lit("stop")).cast("string")))
    assert topic._noted_offset(spark) == -1
    topic.publish(rows)
    assert topic.read(spark).where(F.col("offset") > 1 << 50).count() == 5
