"""From raw documents to token ids for training, in five stages.

Each stage takes the documents that the one before kept, and its result is written
as Parquet and read again, so that a lost executor or a new run never repeats a
finished stage.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wintally.llm.contamination import find_contamination
from wintally.llm.line_quality import fit_quality, score_quality
from wintally.llm.near_duplicates import near_duplicates
from wintally.llm.piece_codec import encode_pieces
from wintally.llm.queries import GOOD_QUALITY
from wintally.llm.repeated_text import remove_repeated_text
from wintally.llm.staging import Staging
from wintally.session import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality model, trained on the labels, rejects."""
    model = fit_quality(docs, read_table(spark, tables_dir, "labels"))
    return score_quality(docs, model).where(F.col("quality_score") >= GOOD_QUALITY).drop("quality_score")


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``row_key``, a number that no other row has: the document's id, or for rows
    that share an id or have none a number below all ids.

    ``docs`` is read more than once and has to be a table that stays as it is.
    """
    ids = docs.groupBy("doc_id").agg(F.count("*").alias("row_count"))
    shared = ids.where("row_count > 1 or doc_id is null").select("doc_id")
    if shared.isEmpty():
        return docs.withColumn("row_key", F.col("doc_id"))
    below = F.lit(docs.agg(F.coalesce(F.min("doc_id"), F.lit(0))).first()[0])
    numbered = docs.withColumn("row_key", below - 1 - F.monotonically_increasing_id())
    alone = numbered.join(shared, "doc_id", "left_anti").where("doc_id is not null").withColumn("row_key", F.col("doc_id"))
    others = numbered.join(shared, numbered["doc_id"].eqNullSafe(shared["doc_id"]), "left_semi")
    return alone.select(numbered.columns).union(others)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, and one of repeated rows."""
    keyed = with_row_key(docs)
    others = near_duplicates(keyed, id_column="row_key").where("not kept").select("row_key")
    return keyed.join(others, "row_key", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document has.  Where a cut parts a character,
    the rest of the character goes too.  Every document stays."""
    keyed = with_row_key(docs)
    cut = remove_repeated_text(keyed, id_column="row_key", whole_characters=True).where("n_removed > 0")
    cut = cut.select("row_key", F.col("kept").cast("string").alias("kept_text"))
    text = F.coalesce("kept_text", "text")
    length = F.when(F.col("kept_text").isNull(), F.col("n_chars")).otherwise(F.length("kept_text"))
    joined = keyed.join(cut, "row_key", "left").withColumns({"text": text, "n_chars": length.cast("long")})
    return joined.select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a copy of a benchmark item."""
    keyed = with_row_key(docs)
    leaks = find_contamination(keyed, read_table(spark, tables_dir, "benchmark"), id_column="row_key").select("row_key").distinct()
    return keyed.join(leaks, "row_key", "left_anti").select(docs.columns)


def encode_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add each text's piece ids."""
    return encode_pieces(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("piece ids", encode_text),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the last one's result."""
    staging = Staging(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staging.keep(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
