"""The command line over small made-up files: replay, stats, store, clean."""

from __future__ import annotations

from pyspark.sql import functions as F

from wintally import cli
from wintally.schemas import TRIP_HEADER
from wintally.session import new_run_dir
from wintally.sources.replay import read_line_files


def test_cli_chain(spark, sf001):
    run = new_run_dir(spark, "cli")
    lines = spark.read.parquet(f"{sf001}/trip_lines.parquet").orderBy("file_name", "line_no")
    lines.select(F.col("line").alias("value")).coalesce(1).write.text(f"{run}/files")
    want = [r["line"].rstrip("\r") for r in lines.collect()]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "40000")
    try:
        numbered = read_line_files(spark, f"{run}/files")
        got = [r["line"] for r in numbered.orderBy("seq").collect()]
        assert spark.read.text(f"{run}/files").rdd.getNumPartitions() > 1
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == want and got[0] == TRIP_HEADER
    cli.main(["replay", f"{run}/files", "--output", f"{run}/in", "--chunk", "700"])
    assert spark.read.parquet(f"{run}/in").count() == len(want)
    cli.main(["stats", "120 minutes", "60 minutes", "tumbling", "passenger_count", "3", "VendorID",
              "trip_distance", "less", "--input", f"{run}/in", "--output", f"{run}/out", "--checkpoint",
              f"{run}/ckpt", "--once"])
    cli.main(["store", "--input", f"{run}/out", "--table", f"{run}/table", "--checkpoint", f"{run}/ckpt2", "--once"])
    stored = spark.read.parquet(f"{run}/table")
    assert stored.count() > 0
    cli.main(["clean", f"{run}/files", f"{run}/clean", "--typed", "--single-file"])
    assert spark.read.option("header", True).csv(f"{run}/clean").count() > 0
