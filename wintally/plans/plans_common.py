"""Pieces shared by the job modules: staging topics, splitting halves, column lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import prepare_session, read_table
from ..sources.topics import FolderTopic

BOUNDED = {"availableNow": True}

# Files of a staged topic that one micro-batch takes.
FILES_PER_TRIGGER = 64

# Columns of a window-and-minimum keyed table's rows, key columns first.
WINDOW_MIN_COLUMNS = ["window_start", "window_end", "min", "group_column_name", "group_column_value", "condition",
                      "count", "sum", "max", "avg", "stddev", "variance", "median"]


def stage_topic(spark: SparkSession, tables_dir: str, table: str, path: str) -> FolderTopic:
    """A topic table as a folder topic, written by as many tasks as read the table."""
    name = "aggregated_results" if table == "result_messages" else "initial_data"
    topic = FolderTopic(path, name)
    topic.append(read_table(prepare_session(spark), tables_dir, table))
    return topic


def halves(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Messages with offsets below half their partition's last offset, and the rest."""
    last = messages.groupBy("partition").agg(F.max("offset").alias("_last"))
    marked = messages.join(F.broadcast(last), "partition").withColumn("_early", F.col("offset") < F.col("_last") / 2)
    cols = messages.columns
    return marked.where("_early").select(*cols), marked.where(~F.col("_early")).select(*cols)
