"""Approximate nearest neighbours by NN-descent and greedy graph search.

Equal vectors are one node, so that copies, however many, neither crowd the lists
of neighbours nor meet in one task.  Nodes start with the best neighbours within
blocks around sampled pivots; large blocks are divided by the pivot that is next
nearest, so that nodes of one region stay together.  Then rounds of joins bring each node's neighbours
together, in both directions; those that are closer to each other than what they
know become neighbours themselves.  This ends when few lists change.

A search starts at the pivots nearest to the query and at its own node if it has
one.  It keeps the closest nodes found, follows the edges of all those that it has
not followed yet, and ends when there are none.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wintally.llm.staging import Staging

PIVOTS = 256  # least number of sampled vectors that place blocks and start searches
MOST_PIVOTS = 1024  # however many vectors there are; every task gets all pivots
BLOCK = 400  # vectors that are compared with each other at the start
PIVOT_CELLS = 4_000_000  # distances to pivots that a task holds at a time


@dataclass
class NeighbourGraph:
    nodes: DataFrame  # node, vector (64-bit floats)
    copies: DataFrame  # node, id: the smallest ids of each vector
    edges: DataFrame  # node, other, distance
    pivots: np.ndarray
    pivot_nodes: np.ndarray
    staging: Staging


def usable(vector: str) -> Column:
    """Whether a vector is neither null nor zero and has finite numbers only."""
    whole = f"{vector} is not null and forall({vector}, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
    return F.expr(f"coalesce({whole} and exists({vector}, x -> x <> 0), false)")


def _matrix(column: pa.Array, kind: type = np.float64) -> np.ndarray:
    return np.frombuffer(b"".join(x.as_buffer() for x in column), kind).reshape(len(column), -1)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0))


def _pack(vectors: DataFrame) -> DataFrame:
    """Vectors as bytes, which joins and tasks handle faster than arrays."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            each = [np.asarray(x, np.float64).tobytes() for x in batch.column("vector").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(each, pa.binary())], ["id", "vector"])

    return vectors.mapInArrow(scan, "id long, vector binary")


def _shorten(nodes: DataFrame) -> DataFrame:
    """Vectors as 16-bit floats: enough to tell who may be a neighbour, and a quarter
    of the bytes in the joins that build the graph.  Each is divided by a power of two
    that suits its own largest number; the exponent follows as one more number."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            each = []
            for x in batch.column("vector"):
                own = np.frombuffer(x.as_buffer())
                power = np.frexp(np.abs(own).max())[1]
                each.append(np.append(np.ldexp(own, -power), power).astype(np.float16).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(each, pa.binary())], ["node", "vector"])

    return nodes.select("node", "vector").mapInArrow(scan, "node long, vector binary")


def _lengthen(column: pa.Array) -> np.ndarray:
    short = _matrix(column, np.float16).astype(np.float64)
    return np.ldexp(short[:, :-1], short[:, -1:].astype(np.int64))


def _first(rows: DataFrame, key: str, order: list, n: int) -> DataFrame:
    """The first n rows of each key; most of the rest goes before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return rows.withColumn("rank", rank).where(F.col("rank") <= n).drop("rank")


def _closest_pairs(groups: DataFrame, n: int) -> DataFrame:
    """For each group of ``members`` (node, limit, vector), the up to n closest
    others of every member that are nearer than its limit."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column("members")
            flat, ends = members.flatten(), members.offsets.to_numpy() - members.offsets[0].as_py()
            if not len(flat):
                continue
            node, limit, vector = flat.field("node").to_numpy(), flat.field("limit").to_numpy(), _lengthen(flat.field("vector"))
            found = []
            for a, b in zip(ends, ends[1:], strict=False):
                if b - a < 2:
                    continue
                apart = _distances(vector[a:b], vector[a:b])
                apart[node[a:b, None] == node[None, a:b]] = np.inf
                k = min(n, b - a - 1)
                near = np.argpartition(apart, k - 1, axis=1)[:, :k]
                value = np.take_along_axis(apart, near, 1)
                row, place = np.nonzero(value < limit[a:b, None])
                found.append((node[a:b][row], node[a:b][near[row, place]], value[row, place]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)).cast(kind) for x, kind in zip(zip(*found, strict=True), (pa.int64(), pa.int64(), pa.float64()), strict=True)], ["node", "other", "distance"])

    return groups.select("members").mapInArrow(scan, "node long, other long, distance double")


def build_graph(
    vectors: DataFrame, neighbours: int = 20, least_change: float = 0.02,
    id_column: str = "vec_id", vector_column: str = "embedding", copies: int = 11,
) -> NeighbourGraph:
    """Build the graph over all usable vectors.

    ``neighbours`` is the length of each node's list.  The rounds end when
    fewer than ``least_change`` of all list entries are new.  ``copies`` is how many
    ids of equal vectors a search can return.
    """
    staging = Staging(vectors.sparkSession, "neighbour-graph")
    source = vectors.where(usable(vector_column)).where(F.col(id_column).isNotNull())
    packed = _pack(source.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")))
    packed = staging.keep(packed, "vectors")
    nodes = staging.keep(packed.groupBy("vector").agg(F.min("id").alias("node")).select("node", "vector"), "nodes")
    same = _first(packed.distinct(), "vector", ["id"], copies).join(nodes, "vector").select("node", "id")
    same = staging.keep(same, "copies")
    total = nodes.count()
    sample = nodes.orderBy(F.xxhash64("node"), "node").limit(min(max(PIVOTS, 4 * math.isqrt(total)), MOST_PIVOTS)).collect()
    pivots = np.array([np.frombuffer(row["vector"]) for row in sample])
    pivot_nodes = np.array([row["node"] for row in sample], np.int64)
    if total < 2:
        edges = staging.spark.createDataFrame([], "node long, other long, distance double")
        return NeighbourGraph(nodes, same, edges, pivots, pivot_nodes, staging)

    member = F.struct("node", "limit", "vector")
    short = staging.keep(_shorten(nodes), "short-vectors")
    blocks = staging.keep(_nearest_pivots(nodes, pivots, pivot_nodes, 3).select("node", "pivot", "beside"), "blocks")
    blocks = _divided(_divided(blocks, ["pivot"], "beside", "region"), ["pivot", "region"], "node", "part")
    blocks = blocks.join(short, "node").withColumn("limit", F.lit(float("inf")))
    start = _closest_pairs(blocks.groupBy("pivot", "region", "part").agg(F.collect_list(member).alias("members")), neighbours)
    edges = staging.keep(_first(start.groupBy("node", "other").agg(F.min("distance").alias("distance")), "node", ["distance", "other"], neighbours).withColumn("fresh", F.lit(True)), "edges")
    for turn in count():
        limits = edges.groupBy("node").agg(
            F.when(F.count("*") >= neighbours, F.max("distance")).otherwise(float("inf")).alias("limit")
        )
        known = short.join(limits, "node", "left").select(F.col("node"), F.coalesce("limit", F.lit(float("inf"))).alias("limit"), "vector")
        forth = edges.select(F.col("node").alias("at"), F.col("other").alias("node"), "fresh", "distance")
        back = _first(edges.select(F.col("other").alias("at"), "node", "fresh", "distance"), "at", [F.desc("fresh"), F.xxhash64("node", F.lit(turn))], neighbours)
        meet = forth.union(back).groupBy("at", "node").agg(F.max("fresh").alias("fresh"))
        meet = meet.join(known, "node").groupBy("at").agg(F.collect_list(member).alias("members"), F.max("fresh").alias("fresh"))
        found = _closest_pairs(meet.where("fresh"), neighbours // 2).distinct().withColumn("fresh", F.lit(True))
        both = edges.withColumn("fresh", F.lit(False)).union(found)
        both = both.groupBy("node", "other").agg(F.min("distance").alias("distance"), F.min("fresh").alias("fresh"))
        edges = staging.keep(_first(both, "node", ["distance", "other"], neighbours), "edges")
        if edges.where("fresh").count() < least_change * total * neighbours:
            break
    return NeighbourGraph(nodes, same, edges.drop("fresh"), pivots, pivot_nodes, staging)


def _divided(blocks: DataFrame, keys: list[str], by: str, name: str) -> DataFrame:
    """Number the parts of each block, about one for every ``BLOCK`` rows.  Rows that
    are equal in ``by`` stay together."""
    parts = blocks.groupBy(*keys).agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    return blocks.join(parts, keys).withColumn(name, F.pmod(F.xxhash64(by, *keys), "parts")).drop("parts")


def _nearest_pivots(rows: DataFrame, pivots: np.ndarray, names: np.ndarray, n: int) -> DataFrame:
    """Each row with a ``vector`` once for each of its n nearest pivots, with the
    names of that pivot and of the nearest one beside it."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, step = min(n, len(pivots)), max(1, PIVOT_CELLS // max(1, len(pivots)))
        for whole in batches:
            for first in range(0, len(whole), step):
                batch = whole.slice(first, step)
                apart = _distances(_matrix(batch.column("vector")), pivots)
                near = np.argpartition(apart, k - 1, axis=1)[:, :k]
                near = np.take_along_axis(near, np.take_along_axis(apart, near, 1).argsort(1), 1)
                beside = np.repeat(near[:, :1], k, axis=1)
                beside[:, 0] = near[:, min(1, k - 1)]
                part = batch.take(pa.array(np.repeat(np.arange(len(batch)), k)))
                both = [pa.array(names[x.ravel()]) for x in (near, beside)]
                yield pa.RecordBatch.from_arrays([*part.columns, *both], [*part.schema.names, "pivot", "beside"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(scan, f"{fields}, pivot long, beside long")


def _measured(pairs: DataFrame, queries: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add the exact distance to pairs of ``query`` and ``node``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                apart = np.sqrt(((_matrix(batch.column("target")) - _matrix(batch.column("vector"))) ** 2).sum(1))
                yield pa.RecordBatch.from_arrays([batch.column("query"), batch.column("node"), pa.array(apart)], ["query", "node", "distance"])

    both = pairs.join(nodes, "node").join(queries.select("query", F.col("vector").alias("target")), "query")
    return both.select("query", "node", "vector", "target").mapInArrow(scan, "query long, node long, distance double")


def search_graph(
    graph: NeighbourGraph, queries: DataFrame, n: int = 10, width: int = 320, rounds: int = 30,
    id_column: str = "vec_id", vector_column: str = "embedding",
) -> DataFrame:
    """The n nearest vectors found for each query, other than the row of its own id.

    Returns query_id, rank (from 1), the id and score, the Euclidean distance in
    double precision; ties go to the smaller id.  ``width`` is how many nodes a
    search keeps.  Unusable query vectors return nothing; queries that repeat an id
    count once.  ``n`` must be less than the graph's ``copies``.
    """
    staging, pivots = graph.staging, graph.pivots
    source = queries.where(usable(vector_column)).where(F.col(id_column).isNotNull())
    asked = _pack(source.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")))
    asked = staging.keep(asked.dropDuplicates(["id"]).withColumnRenamed("id", "query"), "queries")
    starts = asked.limit(0).select("query", F.col("query").alias("node"))
    if len(pivots):
        starts = _nearest_pivots(asked, pivots, graph.pivot_nodes, 4).select("query", F.col("pivot").alias("node"))
    own = asked.join(graph.nodes, "vector").select("query", "node")
    both = graph.edges.select("node", "other").union(
        _first(graph.edges.select(F.col("other").alias("node"), F.col("node").alias("other"), "distance"), "node", ["distance", "other"], 48).select("node", "other")
    )
    links = staging.keep(both.distinct(), "links")
    fresh = _measured(starts.union(own).distinct(), asked, graph.nodes).withColumn("open", F.lit(True))
    state = staging.keep(fresh, "found")
    for _ in range(rounds):
        ahead = state.where("open").select("query", "node").join(links, "node").select("query", F.col("other").alias("node")).distinct()
        ahead = ahead.join(state.select("query", "node"), ["query", "node"], "left_anti")
        new = _measured(ahead, asked, graph.nodes).withColumn("open", F.lit(True))
        order = ["distance", "node"]
        state = staging.keep(_first(state.withColumn("open", F.lit(False)).union(new), "query", order, width), "found")
        if state.where("open").isEmpty():
            break
    found = state.join(graph.copies, "node").where("id <> query")
    rank = F.row_number().over(Window.partitionBy("query").orderBy("distance", "id"))
    found = found.withColumn("rank", rank).where(F.col("rank") <= n)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias(id_column), F.col("distance").alias("score"))
