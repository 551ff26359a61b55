"""Replaying trip files and tables as messages of the input topic.

A replay publishes one message per line, header and empty lines included,
under a fresh random key (a version-4 UUID as text), in file order: files by
name, lines by number.  Lines get a dense sequence number ``seq`` in that
order, computed with block-split running counts rather than one global
window, so numbering a very large file is spread over many tasks.  Chunks of
``chunk_size`` consecutive lines are the unit of paced delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import random_key, utf8_bytes
from ..operators.ordered_scan import ordered_positions
from ..schemas import TRIP_COLUMNS

LINE_BLOCK = 1 << 16

# Options that make the CSV text of a trip keep every value exactly: text with
# its spaces, quotes doubled, times to the microsecond in UTC, null as empty.
CSV_LINE_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "nullValue": "",
    "emptyValue": '""',
}


def numbered_lines(lines: DataFrame, block: int = LINE_BLOCK) -> DataFrame:
    """Lines with ``seq`` = 0, 1, 2, ... in order of file_name, then line_no."""
    blocked = lines.withColumn("_blk", F.struct("file_name", F.floor(F.col("line_no") / block).alias("b")))
    blocked = blocked.withColumn("_file", F.col("file_name"))
    ranked = ordered_positions(blocked, ["file_name", "line_no"], "_blk", "_pos", coarse=["_file"])
    return ranked.withColumn("seq", F.col("_pos") - 1).drop("_pos", "_blk", "_file")


def read_line_files(spark, path: str) -> DataFrame:
    """Text files as a numbered lines table (``file_name``, ``seq_in_files``, ``line``).

    Lines keep file order: by file path, then the start of the file block
    a task read, then the line's position in that task.  ``seq`` over all
    files comes from block-split running counts, so no task reads
    everything.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"),
    )
    blocked = raw.withColumn("_blk", F.struct("file_name", "_start")).withColumn("_file", F.col("file_name"))
    ranked = ordered_positions(blocked, ["file_name", "_start", "_row"], "_blk", "_pos", coarse=["_file"])
    return ranked.select("file_name", (F.col("_pos") - 1).alias("seq"), "line")


def file_replay_messages(spark, path: str) -> DataFrame:
    """One message per line of text files at ``path``, in file order."""
    lines = read_line_files(spark, path)
    text = F.concat(F.regexp_replace(F.col("line"), r"\r\z", ""), F.lit("\n"))
    return lines.select("seq", utf8_bytes(random_key()).alias("key"), utf8_bytes(text).alias("value"))


def replay_messages(lines: DataFrame) -> DataFrame:
    """One message per line: ``seq``, a random key and the line (without a
    trailing carriage return) followed by one newline, as UTF-8 bytes."""
    numbered = numbered_lines(lines)
    text = F.concat(F.regexp_replace(F.col("line"), r"\r\z", ""), F.lit("\n"))
    return numbered.select("seq", utf8_bytes(random_key()).alias("key"), utf8_bytes(text).alias("value"))


def replay_chunks(lines: DataFrame, chunk_size: int = 1000, block: int = LINE_BLOCK) -> DataFrame:
    """Per chunk of ``chunk_size`` lines: its size and first and last line."""
    numbered = numbered_lines(lines, block).withColumn("chunk", F.floor(F.col("seq") / chunk_size).cast("long"))
    pos = F.struct("file_name", "line_no")
    return numbered.groupBy("chunk").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min(pos).alias("_first"),
        F.max(pos).alias("_last"),
    ).select(
        "chunk",
        "n_lines",
        F.col("_first.file_name").alias("first_file"),
        F.col("_first.line_no").alias("first_line_no"),
        F.col("_last.file_name").alias("last_file"),
        F.col("_last.line_no").alias("last_line_no"),
    )


def as_topic_rows(messages: DataFrame, topic: str, partition: int = 0) -> DataFrame:
    """Numbered messages as rows of a one-partition topic: ``seq`` becomes the offset."""
    return messages.select(
        "key",
        "value",
        F.lit(topic).alias("topic"),
        F.lit(partition).alias("partition"),
        F.col("seq").cast("long").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def trip_csv_line(columns: list[str] | None = None):
    """CSV text of the trip fields in schema order, ending in a newline."""
    cols = columns or TRIP_COLUMNS
    return F.concat(F.to_csv(F.struct(*[F.col(c) for c in cols]), CSV_LINE_OPTIONS), F.lit("\n"))


def trips_as_messages(trips: DataFrame) -> DataFrame:
    """One input-topic message per trip row: a random key and the CSV line."""
    return trips.select(utf8_bytes(random_key()).alias("key"), utf8_bytes(trip_csv_line()).alias("value"))


__all__ = ["numbered_lines", "replay_messages", "replay_chunks", "trips_as_messages", "as_topic_rows",
           "read_line_files", "file_replay_messages"]
