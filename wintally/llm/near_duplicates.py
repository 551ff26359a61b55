"""Near-duplicate documents by MinHash with sequential Bayesian verification.

1. Every text becomes its set of distinct word shingles.  Texts with equal sets
   are collapsed to one node before anything is compared.
2. 160 MinHash values per set give 32 band keys of 5 values, which bring
   candidates together, and a sketch of 2 bits per value in 5 batches.
3. Candidates are compared batch by batch.  After each batch a pair goes if the
   posterior probability of it reaching the threshold falls below the chosen
   miss probability, or if a count of parity bits proves that it can't.
4. Survivors are verified exactly on their full shingle sets.
5. Links are joined into components.

A group of many near copies would give a quadratic number of candidates.  So
the members of a band bucket are first compared with one pivot, and linked parts
are merged; after a few such rounds only pairs from different parts are left to
compare, and all of these are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wintally.llm.staging import Staging, components
from wintally.llm.textscan import distinct_shingles, mix, text_slices
from wintally.session import limit_python_batches

BANDS, BAND_SIZE, BATCH = 32, 5, 32
HASHES = BANDS * BAND_SIZE
BATCHES = HASHES // BATCH
SKETCH = [f"s{i}" for i in range(BATCHES)]
PARITY = [f"p{i}" for i in range(8)]
CARRIED = ["n_shingles", *SKETCH, *PARITY]
PIVOT_ROUNDS = 3
SLICE_BYTES = 250_000  # of text that a scan holds hashes for at a time; more takes memory, not less time

_RANDOM = np.random.default_rng(1)
_FLIP = _RANDOM.integers(0, 2**32, HASHES, dtype=np.uint32)
_FACTOR = _RANDOM.integers(0, 2**31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def minhash(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """MinHash values (HASHES x sets) of sets that start at ``first``."""
    values = (hashes >> np.uint64(32)).astype(np.uint32)
    return np.stack([np.minimum.reduceat((values ^ f) * a, first) for f, a in zip(_FLIP, _FACTOR, strict=True)])


def profiles(docs: DataFrame, shingle_words: int) -> DataFrame:
    """id, n_shingles, set fingerprint, band keys and sketch of every document."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in text_slices(batch.column("text"), SLICE_BYTES):
                row, hashes = distinct_shingles(text, shingle_words)
                n = np.bincount(row, minlength=text.rows)
                full = np.flatnonzero(n)
                prints, keys, sketch = (np.zeros((text.rows, k), np.uint64) for k in (2, BANDS, BATCHES))
                if len(full):
                    first = (np.cumsum(n) - n)[full]
                    prints[full, 0] = np.add.reduceat(hashes, first)
                    prints[full, 1] = np.add.reduceat(mix(hashes), first)
                    least = minhash(hashes, first).astype(np.uint64)
                    for b in range(BANDS):
                        key = np.full(len(full), b, np.uint64)
                        for value in least[b * BAND_SIZE : (b + 1) * BAND_SIZE]:
                            key = mix(key + value)
                        keys[full, b] = key
                    for i, value in enumerate(least):
                        sketch[full, i // BATCH] |= (value & np.uint64(3)) << np.uint64(2 * (i % BATCH))
                bits = 64 * len(PARITY)
                odd = np.bincount(row * bits + (hashes % np.uint64(bits)).astype(np.int64), minlength=text.rows * bits) & 1
                parity = np.packbits(odd.astype(bool)).view(np.uint64).reshape(text.rows, -1)
                longs = [pa.array(x.view(np.int64)) for x in (*prints.T.copy(), *sketch.T.copy(), *parity.T.copy())]
                flat = pa.array(keys.view(np.int64).ravel())
                lists = pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, BANDS, dtype=np.int32), flat)
                ids = batch.column("id").slice(text.first, text.rows)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(n), longs[0], longs[1], lists, *longs[2:]],
                    ["id", "n_shingles", "print_a", "print_b", "keys", *SKETCH, *PARITY],
                )

    columns = ", ".join(f"{c} long" for c in SKETCH + PARITY)
    return docs.mapInArrow(
        scan, f"id long, n_shingles long, print_a long, print_b long, keys array<long>, {columns}"
    )


def allowed_differences(threshold: float, miss: float) -> list[int]:
    """For each number of batches, the most differing sketch values with which a
    pair can still reach the threshold with at least the miss probability.

    Two values differ with probability 3/4 (1 - J) at similarity J; the prior of
    J is uniform.
    """
    grid = (np.arange(4000) + 0.5) / 4000
    differ = 0.75 * (1 - grid)
    limits = []
    for n in range(BATCH, HASHES + 1, BATCH):
        x = np.arange(n + 1)[:, None]
        log = x * np.log(differ) + (n - x) * np.log1p(-differ)
        weight = np.exp(log - log.max(1, keepdims=True))
        likely = weight[:, grid >= threshold].sum(1) / weight.sum(1)
        limits.append(int(np.flatnonzero(likely >= miss).max()))
    return limits


def differences(left: str, right: str, batch: int) -> Column:
    """How many sketch values of one batch differ."""
    x = f"({left}.s{batch} ^ {right}.s{batch})"
    return F.expr(f"bit_count(({x} | shiftrightunsigned({x}, 1)) & 6148914691236517205)")


def plausible(left: str, right: str, threshold: float, miss: float) -> Column:
    """The sequential test: later batches are looked at only if earlier ones pass."""
    total, tests = F.lit(0), []
    for i, limit in enumerate(allowed_differences(threshold, miss)):
        total = total + differences(left, right, i)
        tests.append(total <= limit)
    return reduce(lambda a, b: a & b, tests)


def not_too_different(left: str, right: str, percent: int) -> Column:
    """False only for pairs that are certainly below the threshold.

    Each shingle flips one of 512 bits.  So two sets differ in at least as many
    shingles as their bits differ, and their sizes tell how many may.
    """
    flipped = " + ".join(f"bit_count({left}.{p} ^ {right}.{p})" for p in PARITY)
    return F.expr(f"{100 + percent} * ({flipped}) <= {100 - percent} * ({left}.n_shingles + {right}.n_shingles)")


def verified(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = 256
            for i in range(0, len(batch), step):
                part = batch.slice(i, step)
                sides = [list(_sets(part.column(c), shingle_words)) for c in ("text_a", "text_b")]
                good = []
                for x, y in zip(*sides, strict=True):
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    good.append(100 * common >= percent * (len(x) + len(y) - common))
                yield part.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    both = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"
    )
    return both.select("a", "b", "text_a", "text_b").mapInArrow(scan, "a long, b long")


def _sets(column: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    for text in text_slices(column, SLICE_BYTES):
        row, hashes = distinct_shingles(text, shingle_words)
        yield from np.split(hashes, np.searchsorted(row, np.arange(1, text.rows)))


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    miss: float = 1e-7,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least
    ``percent`` hundredths, and return one row per document: the id, n_shingles
    (size of its set), component_id (smallest id that links lead to) and kept
    (whether that is the document itself).

    A text with fewer words than a shingle is one shingle.  Null, empty and blank
    texts have no shingle and no links.  Rows that repeat an id count as one
    document.  A row with a null id is kept and has a null component.  Other
    columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    limit_python_batches(spark)
    staging = Staging(spark, "near-duplicates")
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    profile = staging.keep(profiles(docs, shingle_words), "profiles")
    sets = profile.where("id is not null and n_shingles > 0")
    prints = ["print_a", "print_b"]
    nodes = staging.keep(sets.groupBy(*prints).agg(F.min("id").alias("node")), "nodes")
    firsts = sets.join(nodes.withColumnRenamed("node", "id"), [*prints, "id"], "left_semi").dropDuplicates([*prints, "id"])

    # Only documents that share a band key with another take part from here on.
    entries = firsts.select(F.explode("keys").alias("key"), "id")
    shared = entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    entries = entries.join(shared, "key").join(firsts.select("id", *CARRIED), "id")
    entries = staging.keep(entries, "entries")
    texts = docs.join(entries.select("id").distinct(), "id", "left_semi")
    texts = staging.keep(texts, "texts")

    test = plausible("x", "y", percent / 100, miss) & not_too_different("x", "y", percent)
    apart = reduce(lambda a, b: a + b, [differences("x", "y", i) for i in range(BATCHES)])
    labels = staging.keep(entries.select("id", F.col("id").alias("label")).distinct(), "labels")
    turn = 0
    while turn <= PIVOT_ROUNDS:
        members = entries.join(labels, "id")
        mixed = members.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high"))
        members = staging.keep(members.join(mixed.where("low <> high").select("key"), "key"), "members")
        if turn < PIVOT_ROUNDS:
            order = F.struct(F.xxhash64("id", "key", F.lit(turn)), "id")  # each bucket has a pivot of its own
            pivot = members.groupBy("key").agg(F.min_by(F.struct("id", "label", *CARRIED), order).alias("pivot"))
            met = members.alias("x").join(pivot.select("key", "pivot.*").alias("y"), "key").where("x.label <> y.label").where(test)
            # One candidate for each part, the most similar: others wait until it is known what this one joins.
            pairs = met.groupBy("x.label").agg(
                F.min(F.struct(apart.alias("apart"), F.col("x.id").alias("a"), F.col("y.id").alias("b"))).alias("best")
            ).select("best.a", "best.b")
        else:
            pairs = members.alias("x").join(members.alias("y"), "key").where("x.id < y.id and x.label <> y.label")
            pairs = pairs.where(test).select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        found = staging.keep(verified(pairs, texts, shingle_words, percent), "links")
        empty = found.isEmpty()
        # When pivots lead to nothing more, all that is still apart is compared.
        turn = PIVOT_ROUNDS if empty and turn < PIVOT_ROUNDS else turn + 1
        if empty:
            continue
        ends = found.join(labels.select(F.col("id").alias("a"), F.col("label").alias("from")), "a")
        ends = ends.join(labels.select(F.col("id").alias("b"), F.col("label").alias("to")), "b")
        merged = components(ends.select(F.col("from").alias("a"), F.col("to").alias("b")), staging)
        labels = labels.join(merged.withColumnRenamed("node", "label"), "label", "left")
        labels = staging.keep(labels.select("id", F.coalesce("component", "label").alias("label")), "labels")
    joined = labels.select(F.col("id").alias("node"), F.col("label").alias("component"))
    result = (
        profile.join(nodes, prints, "left")
        .join(joined, "node", "left")
        .select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")).otherwise(F.col("id")).alias("component_id"))
    )
    result = result.withColumn("component_id", F.when(F.col("id").isNotNull(), F.col("component_id")))
    return result.select(
        F.col("id").alias(id_column), "n_shingles", "component_id",
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"),
    )
