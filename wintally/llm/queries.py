"""The corpus operators applied to whole tables with production parameters.

Each function takes the session and the folder of the tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wintally.llm.contamination import find_contamination
from wintally.llm.language_spans import fit_languages, label_languages
from wintally.llm.line_quality import fit_quality, score_quality
from wintally.llm.near_duplicates import near_duplicates
from wintally.llm.neighbour_graph import build_graph, search_graph
from wintally.llm.packing import pack_tokens, read_packed, write_packed
from wintally.llm.piece_codec import decode_pieces, encode_pieces
from wintally.llm.repeated_text import remove_repeated_text
from wintally.llm.token_counts import count_tokens
from wintally.llm.warc import read_archives, write_archives
from wintally.session import new_run_dir, read_table

GOOD_QUALITY = 0.7


def _fold(folds: int):
    """Which of several folds a document is in, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that share at least 80 % of their word pairs, and mark the
    first of each group, which stays."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=2)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the quality of every document with a model of three quarters of the
    labels; held_out marks the documents that training never saw."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs, read_table(spark, tables_dir, "labels").where(_fold(4) != 2))
    scored = score_quality(docs, model)
    good = (F.col("quality_score") >= GOOD_QUALITY).cast("int")
    return scored.select("doc_id", (_fold(4) == 2).alias("held_out"), F.col("quality_score").alias("score"), good.alias("predicted"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest other vectors of every hundredth embedding, from a neighbour
    graph over all embeddings."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return search_graph(build_graph(vectors), vectors.where("vec_id % 100 = 0"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token ids, packed into training sequences of 2,048 tokens,
    written for training jobs and read back."""
    folder = new_run_dir(spark, "packed")
    write_packed(pack_tokens(read_table(spark, tables_dir, "documents")), folder)
    return read_packed(spark, folder)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens of every document."""
    return count_tokens(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "n_tokens")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a copy, also an edited one, of a benchmark item."""
    return find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text again."""
    decoded = decode_pieces(encode_pieces(read_table(spark, tables_dir, "documents").select("doc_id", "text")))
    return decoded.select("doc_id", "piece_ids", F.col("piece_text").eqNullSafe(F.col("text")).alias("lossless"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages as WARC files, read the archives back, and list what they
    hold of each page."""
    folder = f"{new_run_dir(spark, 'archives')}/warc"
    write_archives(read_table(spark, tables_dir, "pages"), folder)
    number = lambda column: F.expr(f"cast(nullif(substring_index({column}, ':', -1), '') as long)")
    return read_archives(spark, folder).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to")
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main language of every document with a model of two thirds of them; held_out
    marks those that training never saw."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = fit_languages(docs.where(_fold(3) != 1))
    found = label_languages(docs.select("doc_id", "text"), model)
    return found.select(
        "doc_id", (_fold(3) == 1).alias("held_out"), F.col("language").alias("lang_pred"), F.col("language_score").alias("score")
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that an earlier
    document has."""
    return remove_repeated_text(read_table(spark, tables_dir, "documents")).drop("kept")
