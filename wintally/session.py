"""Session settings and the shared work folder.

Every job in this library reads and writes times in UTC, so the session time
zone is pinned before any plan is built.  Jobs that stage data, keep streaming
checkpoints or cut lineage use the folder the cluster names as its checkpoint
directory (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``);
each run takes a fresh sub-folder there so that concurrent or repeated runs
never share files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"
ARROW_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs rely on: UTC times, adaptive execution, and
    no whole-stage code too large for the JIT."""
    spark.conf.set("spark.sql.session.timeZone", UTC)
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    # Generated methods above the JIT's size limit would run interpreted; let
    # such stages (the 19-field trip parse) fall back to compiled expressions.
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")
    return spark


def limit_python_batches(spark: SparkSession) -> None:
    """Hand rows to Python in Arrow batches of at most 6 MB, unless the session sets a
    limit of its own.

    Spark counts rows otherwise, 10,000 to a batch, so that the memory of executors and
    their Python workers, which keep what they once took, would grow with the texts.
    """
    if ARROW_LIMIT not in spark.conf.getAll:
        spark.conf.set(ARROW_LIMIT, "6m")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Where none is set, a folder in the warehouse serves, which all executors
    share as well.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    return (root or f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints").rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A folder no other run uses, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/wintally/{purpose}-{uuid.uuid4().hex[:12]}"


def remove_run_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run took from :func:`new_run_dir`."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a table folder, such as ``taxi_trips``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
