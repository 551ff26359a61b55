"""Intermediate tables and connected components shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wintally.session import new_run_dir


class Staging:
    """Writes intermediate tables to one fresh folder below the shared checkpoint
    folder.  A table that is read again comes from there, so losing an executor
    costs no more than the tasks it was running."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.folder = new_run_dir(spark, purpose)
        self.count = 0

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write a table and return it as read back."""
        self.count += 1
        path = f"{self.folder}/{self.count:03d}-{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def components(edges: DataFrame, staging: Staging) -> DataFrame:
    """Connected components of an undirected graph.

    ``edges`` has long columns ``a`` and ``b``.  Returns ``node`` and
    ``component``, the smallest node of each component, for every node that has
    an edge.  Each pass lets every node follow the neighbour, or itself, that has
    the most neighbours, then the one which that node follows, and merges the
    nodes that end at the same one.  Ties are broken by an order drawn anew for
    the pass.  So a hub takes in all its neighbours at once, and long chains
    shrink by a constant share a pass.
    """
    edges = staging.keep(edges.where("a <> b").select("a", "b").distinct(), "edges")
    labels = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    labels = staging.keep(labels.select("node", F.col("node").alias("label")), "labels")
    turn = 0
    while not edges.isEmpty():
        turn += 1
        both = edges.union(edges.select("b", "a"))
        order = F.struct((-F.count("*")).alias("n"), F.xxhash64("a", F.lit(turn)).alias("h"), F.col("a").alias("to"))
        ranked = both.groupBy("a").agg(order.alias("rank")).withColumnRenamed("a", "b")
        near = both.union(ranked.select(F.col("b").alias("a"), "b"))
        first = near.join(ranked, "b").groupBy("a").agg(F.min("rank").alias("rank")).select("a", "rank.to")
        second = first.select(F.col("a").alias("to"), F.col("to").alias("next"))
        follows = staging.keep(first.join(second, "to").select("a", F.col("next").alias("to")), "follows")
        edges = (
            edges.join(follows.withColumnRenamed("to", "x"), "a")
            .join(follows.select(F.col("a").alias("b"), F.col("to").alias("y")), "b")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
        )
        edges = staging.keep(edges.where("a <> b").distinct(), "edges")
        labels = staging.keep(
            labels.join(follows.withColumnRenamed("a", "label"), "label", "left").select(
                "node", F.coalesce("to", "label").alias("label")
            ),
            "labels",
        )
    smallest = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(smallest, "label").select("node", "component")
