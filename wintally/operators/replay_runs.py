"""The lines of a file that was replayed into a topic, each as often as the file has it.

A replayer that is started again publishes the file from its header on, so lines
of earlier runs come once more under new keys.  A run starts at a header line;
messages before the first header are a run too.  A line is in the file as often as
in the run that holds it most often; on a tie, the earliest such run counts.  Each
partition is taken on its own.

Lines are compared by a SHA-256 of their bytes, and counted on the map side first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import TRIP_HEADER
from .lateness import OFFSET_BLOCK
from .ordered_scan import prior_max


def line_bytes(value: str) -> Column:
    """A binary column without its trailing line feed, or carriage return and line feed."""
    return F.expr(
        f"substring({value}, 1, octet_length({value}) - CASE WHEN substring({value}, -2, 2) = X'0D0A' THEN 2 "
        f"WHEN substring({value}, -1, 1) = X'0A' THEN 1 ELSE 0 END)"
    )


def recovered_lines(messages: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """The messages that make up the file: partition, offset and value.

    Header lines and null values are left out; empty lines and repeats within a run
    stay.  ``messages`` should be free of resends.
    """
    lines = messages.where("value is not null").select("partition", "offset", "value")
    header = line_bytes("value") == F.lit(TRIP_HEADER.encode())
    marked = lines.withColumn("_header", F.when(header, F.col("offset")))
    runs = prior_max(marked, ["partition"], "offset", "_header", F.floor(F.col("offset") / block), "_run")
    body = runs.where("_header is null").select(
        "partition", "offset", "value", F.coalesce("_run", F.lit(-1)).alias("_run"),
        F.unhex(F.sha2(line_bytes("value"), 256)).alias("_line"),
    )
    counts = body.groupBy("partition", "_line", "_run").agg(F.count("*").alias("n"))
    fullest = counts.groupBy("partition", "_line").agg(F.max(F.struct("n", -F.col("_run"))).alias("best"))
    fullest = fullest.select("partition", "_line", (-F.col("best")["col2"]).alias("_run"))
    return body.join(fullest, ["partition", "_line", "_run"], "left_semi").select("partition", "offset", "value")


def write_recovered_file(lines: DataFrame, out_dir: str) -> None:
    """Write recovered lines to a new folder as text, below one header line.

    Tasks write ranges of the order (partition, offset), so the part files, one after
    the other, are the trip file.
    """
    header = lines.sparkSession.createDataFrame([(-1, -1, TRIP_HEADER)], "partition int, offset long, line string")
    body = lines.select("partition", "offset", line_bytes("value").cast("string").alias("line"))
    order = ["partition", "offset"]
    header.union(body).repartitionByRange(*order).sortWithinPartitions(*order).select("line").write.text(out_dir)
