"""A trie of conversations: which turns many of them start with, and what sharing saves.

1. Turns are sorted over all tasks, and each gets a key that stands for its whole
   prefix, a hash that is carried from turn to turn, also from task to task.  So a
   conversation of any length is spread over tasks.
2. Equal keys are one node.  Each node gets an arc that enters it and one that leaves
   it; all arcs in order are the Euler tour of the trie.
3. The tour is a linked list, ranked by contraction: in each round, arcs whose coin
   shows heads after an arc with tails are spliced out, until few enough for one task
   are left; then they return in reverse order.
4. Between the two arcs of a node lies its subtree.  Its sums are differences of
   prefix sums along the tour.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wintally.llm.staging import Staging
from wintally.operators.ordered_scan import previous_row

MODULUS, BASE = 2**127 - 1, 0x5DEECE66D1B54A32D192ED03A6C4F1E3
ROOT = bytes(16)
RANK_AT_ONCE = 100_000  # arcs that one task ranks
BLOCK = 1 << 16  # arcs whose sums one window adds up
WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class PrefixTrie:
    """``nodes`` has a row for each distinct prefix: node (its key), parent (null for
    the root), depth, conv_id (the smallest of its conversations), parent_conv_id,
    n_convs, n_children, n_leaves and saved_words.  ``ends`` has the node at which
    each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def turn_hash(role: str, text: str) -> int:
    """A turn as a number; the length keeps role and text apart."""
    role, text = role.encode(), text.encode()
    digest = hashlib.sha256(b"%d " % len(role) + role + text).digest()
    return int.from_bytes(digest[:16], "big") % (MODULUS - 1) + 1


def _key(value: int) -> bytes:
    return value.to_bytes(16, "big")


def prefix_keys(turns: DataFrame, order: list[str], staging: Staging) -> DataFrame:
    """conv_id, depth, node and parent (keys of the prefix with and without the turn)
    and words of every turn."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, last, depth, value = TaskContext.get().partitionId(), None, 0, 0
        for batch in batches:
            conv_ids = batch.column("conv_id").to_pylist()
            depths, keys = [], []
            for conv_id, role, text in zip(conv_ids, batch.column("role"), batch.column("text"), strict=True):
                if conv_id != last:
                    last, depth, value = conv_id, 0, 0
                before, depth = value, depth + 1
                value = (value * BASE + turn_hash(role.as_py(), text.as_py())) % MODULUS
                depths.append(depth)
                keys.append((_key(value), _key(before)))
            columns = [[task] * len(keys), conv_ids, depths, [k for k, _ in keys], [k for _, k in keys]]
            arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary()), strict=True)]
            yield pa.RecordBatch.from_arrays([*arrays, batch.column("words")], ["task", "conv_id", "depth", "node", "parent", "words"])

    place = [F.col("conv_id"), *(F.col(c).asc_nulls_first() for c in order), F.col("role"), F.col("text")]
    # The row number splits even equal rows; these are interchangeable.
    turns = turns.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(*place, "row").sortWithinPartitions(*place)
    schema = "task int, conv_id long, depth long, node binary, parent binary, words long"
    found = staging.keep(turns.select("conv_id", "role", "text", "words").mapInArrow(scan, schema), "prefixes")

    # A conversation that goes on in the next task takes its depth and key along: one row for each task.
    latest = F.max_by(F.struct("conv_id", "depth", "node"), F.struct("conv_id", "depth")).alias("last")
    edges = found.groupBy("task").agg(F.min("conv_id").alias("first"), latest).orderBy("task").collect()
    carried, open_id, depth, value = {}, None, 0, 0
    for edge in edges:
        conv_id, more, key = edge["last"]
        goes_on = edge["first"] == open_id
        if goes_on:
            carried[edge["task"]] = (open_id, depth, value)
        if not goes_on or conv_id != open_id:
            depth, value = 0, 0
        open_id, depth, value = conv_id, depth + more, (value * pow(BASE, more, MODULUS) + int.from_bytes(key, "big")) % MODULUS

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                conv_id, depth, value = carried[row["task"]]
                for name, n in (("parent", row["depth"] - 1), ("node", row["depth"])):
                    row[name] = _key((value * pow(BASE, n, MODULUS) + int.from_bytes(row[name], "big")) % MODULUS)
                row["depth"] += depth
            yield pa.RecordBatch.from_pylist(rows, batch.schema)

    if carried:
        firsts = F.create_map(*(F.lit(x) for task, (conv_id, _, _) in carried.items() for x in (task, conv_id)))
        continued = F.coalesce(F.col("conv_id") == firsts[F.col("task")], F.lit(False))
        found = found.where(~continued).union(found.where(continued).mapInArrow(move, schema))
    return found.drop("task")


def list_ranks(arcs: DataFrame, staging: Staging, at_once: int = RANK_AT_ONCE) -> DataFrame:
    """arc and position (from 0) of every element of a linked list, given as ``arc``
    and ``before`` (the element before it, null for the first)."""
    coin = lambda name, turn: F.xxhash64(name, F.lit(turn)) % 2 == 0
    arcs = arcs.withColumn("steps", F.when(F.col("before").isNull(), 0).otherwise(1).cast("long"))
    removed, turn = [], 0
    while arcs.count() > at_once:
        turn += 1
        goes = F.col("before").isNotNull() & coin("arc", turn) & ~coin("before", turn)
        marked = staging.keep(arcs.withColumn("goes", goes), "coins")
        gone = marked.where("goes").drop("goes")
        removed.append(gone)
        skipped = gone.select(F.col("arc").alias("before"), F.col("before").alias("further"), F.col("steps").alias("more"))
        arcs = marked.where("not goes").join(skipped, "before", "left").select(
            "arc", F.coalesce("further", "before").alias("before"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps")
        )
        arcs = staging.keep(arcs, "arcs")

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        after = {}
        for batch in batches:
            for arc, before, steps in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                after[before] = (arc, steps)
        names, positions, arc, position = [], [], None, 0
        while arc in after:
            arc, steps = after[arc]
            position += steps
            names.append(arc)
            positions.append(position)
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.binary()), pa.array(positions, pa.int64())], ["arc", "position"])

    ranked = arcs.select("arc", "before", "steps").repartition(1).mapInArrow(walk, "arc binary, position long")
    for gone in reversed(removed):
        ranked = staging.keep(ranked, "ranks")
        before = ranked.select(F.col("arc").alias("before"), F.col("position").alias("from"))
        ranked = ranked.union(gone.join(before, "before").select("arc", F.col("from") + F.col("steps")))
    return ranked


def _tour(nodes: DataFrame) -> DataFrame:
    """arc and before: the Euler tour of nodes with node, parent and last_child.  An arc
    is the node's key with one more byte, 0 where the tour enters it and 1 where it leaves."""
    enter, leave = (lambda name, side=side: F.concat(F.col(name), F.lit(side)) for side in (b"\0", b"\1"))
    # Keys are hashes, so their first bytes spread the children of one node evenly.
    block = F.conv(F.hex(F.substring("node", 1, 2)), 16, 10).cast("long")
    siblings = nodes.where("parent is not null").select("node", "parent")
    siblings = previous_row(siblings, ["parent"], ["node"], ["node"], block)
    entering = siblings.select(enter("node").alias("arc"), F.coalesce(leave("prev_node"), enter("parent")).alias("before"))
    root = nodes.where("parent is null").select(enter("node"), F.lit(None).cast("binary"))
    leaving = nodes.select(leave("node"), F.coalesce(leave("last_child"), enter("node")))
    return entering.union(root).union(leaving)


def build_trie(
    turns: DataFrame, order: list[str] | None = None, conversations: DataFrame | None = None, at_once: int = RANK_AT_ONCE
) -> PrefixTrie:
    """Build the trie of all conversations in ``turns`` (conv_id, role, text and the
    ``order`` columns, by default turn).

    Turns are ordered with nulls first, ties by role and text.  A null role or text
    counts as empty; rows without conversation id are left out; repeated rows are
    repeated turns.  ``conversations`` may name more conversations (conv_id), which have
    no turns and end at the root.  saved_words adds up, over the subtree, the words of
    each node's last turn times one less than its conversations.  Without conversations
    there are no nodes.
    """
    staging = Staging(turns.sparkSession, "prefix-trie")
    order = order or ["turn"]
    filled = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    turns = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), *(F.col(c).alias(f"order_{c}") for c in order), filled("role"), filled("text")
    )
    turns = turns.withColumn("words", F.regexp_count("text", F.lit(WORD)).cast("long"))
    prefixes = staging.keep(prefix_keys(turns, [f"order_{c}" for c in order], staging), "keys")

    everyone = prefixes.select("conv_id", "depth", "node")
    if conversations is not None:
        everyone = everyone.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.lit(0).cast("long"), F.lit(ROOT)))
    ends = everyone.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    ends = staging.keep(ends, "ends")

    count = [F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")]
    root = ends.agg(*count).where("n_convs > 0")
    root = root.select(F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("words"), "conv_id", "n_convs")
    nodes = prefixes.groupBy("node", "parent", "depth", "words").agg(*count)
    nodes = staging.keep(nodes.union(root.select(nodes.columns)), "nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children"), F.max("node").alias("last_child")
    )
    nodes = staging.keep(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "families")

    ranks = list_ranks(staging.keep(_tour(nodes), "tour"), staging, at_once)
    enters = F.substring("arc", 17, 1) == F.lit(b"\0")
    ranks = ranks.select(F.substring("arc", 1, 16).alias("node"), enters.alias("enters"), "position")
    own = nodes.select("node", (F.col("n_children") == 0).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    arcs = ranks.join(own, "node").withColumn("block", F.floor(F.col("position") / BLOCK))
    arcs = staging.keep(arcs.withColumns({c: F.when(F.col("enters"), F.col(c)).otherwise(0) for c in ("leaf", "saved")}), "positions")
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("block").orderBy("position")
    blocks = arcs.groupBy("block").agg(F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved"))
    blocks = blocks.select("block", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("leaf", "saved")))
    summed = arcs.withColumns({f"{c}_upto": F.sum(c).over(within) for c in ("leaf", "saved")}).join(blocks, "block")
    # The sum at the leaving arc, less the sum before the entering one.
    signed = lambda c: F.sum(F.when(F.col("enters"), F.col(c) - F.col(f"{c}_upto") - F.col(f"{c}_before")).otherwise(F.col(f"{c}_upto") + F.col(f"{c}_before")))
    subtrees = summed.groupBy("node").agg(signed("leaf").alias("n_leaves"), signed("saved").alias("saved_words"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.join(subtrees, "node").join(parents, "parent", "left")
    return PrefixTrie(
        nodes.select("node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_words"), ends
    )
