"""Benchmark passages in training documents.

1. Every run of four words of a test item is a seed.  A scan of the documents lists
   the places that hold one.  Bitmaps of bounded size tell it which runs may be.
2. A seed is common if it stands between many different pairs of words that no item
   has there, or in many items.  Copies of an item bring their own neighbours along,
   so they never make a seed common, however many or differently edited they are.
3. Places and items are joined by the seeds that are not common.  Of the seeds of an
   item that documents hold at all, the rarer half always takes part.
4. The words around each place are compared with the item's.  Of the documents' texts,
   only those that a bitmap says may have such a place are shuffled.  A passage scores at
   most the number of words that it shares with the item, which settles most; Smith-
   Waterman alignment scores the rest.  It also finds copies with replaced, added or
   missing words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wintally.llm.staging import Staging
from wintally.llm.textscan import Words, mix, shingles, text_slices, words
from wintally.session import limit_python_batches

SEED_WORDS = 4
COMMON = 50  # pairs of neighbours and items; a seed with more is common
BITMAP_BITS = (16, 28)  # powers of two: least and most bits of the bitmap of all runs
FILTER_BITS = (16, 25)  # the same of the bitmaps that only spare rows
ALIGN_CELLS = 2_000_000
PASSAGE_WORDS = 2_000_000  # words of passages that are compared with their items at a time


def _runs(found: Words, size: int, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``size`` words within one text."""
    if len(found.row) < size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.flatnonzero(found.row[: len(found.row) - size + 1] == found.row[size - 1 :])
    return at, shingles(found, size, rows)[1][: len(at)]


def _first_words(found: Words, rows: int) -> np.ndarray:
    """Where each text's words start; one more entry than rows."""
    return np.searchsorted(found.row, np.arange(rows + 1))


def item_words(items: DataFrame) -> DataFrame:
    """Each item's word hashes, seeds and, to tell neighbours, runs of one word more."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in text_slices(batch.column("text")):
                found = words(text)
                edge = _first_words(found, text.rows)
                columns = [batch.column("item").slice(text.first, text.rows), _lists(found.hash, edge)]
                for size in (SEED_WORDS, SEED_WORDS + 1):
                    at, hashes = _runs(found, size, text.rows)
                    columns.append(_lists(hashes, np.searchsorted(at, edge)))
                yield pa.RecordBatch.from_arrays(columns, ["item", "words", "seeds", "longer"])

    return items.select("item", "text").mapInArrow(
        scan, "item long, words array<long>, seeds array<long>, longer array<long>"
    )


def _lists(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(values.view(np.int64)))


def seed_bitmap(items: DataFrame) -> np.ndarray:
    """Bits of the seeds and longer runs of all items."""
    return hash_bitmap(items.select(F.explode(F.concat("seeds", "longer")).alias("hash")), BITMAP_BITS)


def second_bitmap(items: DataFrame) -> np.ndarray:
    """Bits of the seeds alone, by the lower half of their hashes.  Of the runs that
    :func:`seed_bitmap` takes for seeds by mistake, it lets few through."""
    return hash_bitmap(items.select(F.explode("seeds").alias("seed")).select(F.shiftleft("seed", 32).alias("hash")), FILTER_BITS)


def hash_bitmap(hashes: DataFrame, limits: tuple[int, int]) -> np.ndarray:
    """A bitmap with the bits that the highest bits of each ``hash`` point to.  Tasks set
    them; only the bitmap, of at most 32 MB, reaches the driver."""
    least, most = limits
    bits = min(max(int(hashes.count() * 16).bit_length(), least), most)
    place = F.shiftrightunsigned("hash", 64 - bits)
    cells = hashes.select(F.shiftright(place, 3).cast("int").alias("cell"), F.expr(f"shiftleft(1, cast(shiftrightunsigned(hash, {64 - bits}) & 7 as int))").alias("bit"))
    cells = cells.groupBy("cell").agg(F.bit_or("bit").cast("short").alias("bits")).toArrow()
    bitmap = np.zeros(2 ** (bits - 3), np.uint8)
    bitmap[cells.column("cell").to_numpy()] = cells.column("bits").to_numpy()
    return bitmap


def _marked(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes >> np.uint64(64 - (len(bitmap) * 8 - 1).bit_length())
    return bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 > 0


def seed_places(docs: DataFrame, bitmap: np.ndarray, second: np.ndarray) -> DataFrame:
    """Words of documents at which a seed may start, by both bitmaps.  ``around`` stands
    for the words before and after it, and is null where an item has one of them there
    as well."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in text_slices(batch.column("text")):
                found = words(text)
                at, seed = _runs(found, SEED_WORDS, text.rows)
                hit = np.flatnonzero(_marked(bitmap, seed))
                hit = hit[_marked(second, seed[hit] << np.uint64(32))]
                at, seed = at[hit], seed[hit]
                start, longer = _runs(found, SEED_WORDS + 1, text.rows)
                known = np.zeros(len(found.row) + 1, bool)  # a longer run of an item starts here
                known[start] = _marked(bitmap, longer)
                row, edge = found.row[at], _first_words(found, text.rows)
                inner = at > edge[row]
                own = known[at] | (known[at - 1] & inner)
                last = at + SEED_WORDS >= edge[row + 1]
                before = np.where(inner, found.hash[at - 1], 0) if len(at) else seed
                after = np.where(last, 0, found.hash[np.minimum(at + SEED_WORDS, len(found.hash) - 1)]) if len(at) else seed
                around = mix(mix(before) + after).view(np.int64)
                source = pa.array(text.first + row)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(source), batch.column("copy").take(source), pa.array(seed.view(np.int64)),
                     pa.array(at - edge[row]), pa.array(around, mask=own)],
                    ["id", "copy", "seed", "at", "around"],
                )

    return docs.select("id", "copy", "text").mapInArrow(scan, "id long, copy long, seed long, at long, around long")


def joining_seeds(items: DataFrame, places: DataFrame) -> DataFrame:
    """The seeds (seed, item, place, size) by which items are joined to documents."""
    seeds = items.select("item", F.size("words").alias("size"), F.posexplode("seeds").alias("place", "seed"))
    holders = seeds.groupBy("seed").agg(F.count_distinct("item").alias("items"))
    around = places.select("seed", "around").distinct().groupBy("seed").agg(F.count("around").alias("pairs"))
    cost = holders.join(around, "seed").select("seed", (F.col("items") + F.col("pairs")).alias("cost"))
    seeds = seeds.join(cost, "seed")
    middle = seeds.groupBy("item").agg(F.percentile("cost", F.lit(0.5)).alias("middle"))
    return seeds.join(middle, "item").where(F.col("cost") <= F.greatest(F.lit(COMMON), "middle")).drop("cost", "middle")


def documents_with(docs: DataFrame, bitmap: np.ndarray) -> DataFrame:
    """The documents whose ``copy`` the bitmap has, and the few others that share its bits."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_marked(bitmap, batch.column("copy").to_numpy().view(np.uint64))))

    return docs.select("id", "copy", "text").mapInArrow(scan, "id long, copy long, text string")


def passages(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """The word hashes of each span (item, first_word, low, high) of the documents."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["item", "first_word", "low", "high"]
        for batch in batches:
            for text in text_slices(batch.column("text")):
                found = words(text)
                edge = _first_words(found, text.rows)
                spans = batch.column("spans").slice(text.first, text.rows)
                row = np.repeat(np.arange(text.rows), spans.value_lengths().to_numpy())
                item, first, low, high = (spans.flatten().field(name).to_numpy() for name in names)
                low = edge[row] + np.maximum(low, 0)
                high = np.minimum(edge[row] + high, edge[row + 1])
                part = np.cumsum(high - low) // PASSAGE_WORDS
                cut = np.searchsorted(part, np.arange(part[-1] + 2)) if len(part) else []
                for a, b in zip(cut, cut[1:], strict=False):
                    size = (high - low)[a:b]
                    end = np.append(0, np.cumsum(size))
                    at = np.arange(end[-1]) + np.repeat(low[a:b] - end[:-1], size)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("id").take(pa.array(text.first + row[a:b])), pa.array(item[a:b]),
                         pa.array(np.maximum(first[a:b], 0)), _lists(found.hash[at], end)],
                        ["id", "item", "first_word", "passage"],
                    )

    spans = spans.groupBy("id", "copy").agg(F.collect_list(F.struct("item", "first_word", "low", "high")).alias("spans"))
    return docs.join(spans, ["id", "copy"]).select("id", "text", "spans").mapInArrow(
        scan, "id long, item long, first_word long, passage array<long>"
    )


def shared_words(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many words the two sides of each pair have in common; a repeated word
    counts as often as both have it."""
    sides = []
    for side in (left, right):
        pair = np.repeat(np.arange(len(side)), [len(x) for x in side])
        own = mix(np.concatenate(side) + mix(pair.astype(np.uint64) + np.uint64(1)))
        known, first, times = np.unique(own, return_index=True, return_counts=True)
        sides.append((known, pair[first], times))
    (a, pair, n), (b, _, m) = sides
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    return np.bincount(pair[i], np.minimum(n[i], m[j]), len(left))


def align(passages: list[np.ndarray], items: list[np.ndarray]) -> np.ndarray:
    """Best local alignment score of each passage with its item: 1 for each equal
    word, less 1 for each differing, added or missing one."""
    width, rows = max(map(len, passages)), max(map(len, items))
    right = np.zeros((len(passages), width), np.uint64)
    left = np.ones((len(items), rows), np.uint64)
    for i, (p, x) in enumerate(zip(passages, items, strict=True)):
        right[i, : len(p)] = p | np.uint64(2)
        left[i, : len(x)] = x | np.uint64(2)
    column = np.arange(width + 1, dtype=np.int32)
    score = np.zeros((len(passages), width + 1), np.int32)
    best = np.zeros(len(passages), np.int32)
    for i in range(rows):
        step = np.where(right == left[:, i : i + 1], 1, -1).astype(np.int32)
        new = np.maximum(score - 1, 0)
        new[:, 1:] = np.maximum(new[:, 1:], score[:, :-1] + step)
        score = np.maximum.accumulate(new + column, axis=1) - column
        np.maximum(best, score.max(1), out=best)
    return best


def scored(pairs: DataFrame, threshold: float) -> DataFrame:
    """The pairs of a passage and an item's words that score at least ``threshold``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = []
            for name in ("passage", "words"):
                lists = batch.column(name)
                ends = np.cumsum(lists.value_lengths().to_numpy())[:-1]
                sides.append(np.split(lists.flatten().to_numpy().view(np.uint64), ends) if len(batch) else [])
            score = _scores(*sides, threshold)
            keep = np.flatnonzero(score >= threshold)
            kept = batch.select(["id", "item", "first_word"]).take(pa.array(keep))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(score[keep])], ["id", "item", "first_word", "score"])

    return pairs.select("id", "item", "first_word", "passage", "words").mapInArrow(
        scan, "id long, item long, first_word long, score double"
    )


def _scores(texts: list[np.ndarray], items: list[np.ndarray], threshold: float) -> np.ndarray:
    """Alignment scores over the items' sizes; 0 for pairs that cannot reach the threshold."""
    score = np.zeros(len(texts))
    if not len(texts):
        return score
    width, size = (np.array([len(x) for x in side]) for side in (texts, items))
    able = np.flatnonzero(shared_words(texts, items) / size >= threshold)
    order = able[np.argsort(width[able], kind="stable")]
    while len(order):
        n = max(1, ALIGN_CELLS // width[order[-1]])
        own, order = order[-n:], order[:-n]
        score[own] = align([texts[i] for i in own], [items[i] for i in own]) / size[own]
    return score


def find_contamination(
    docs: DataFrame, items: DataFrame, threshold: float = 0.5, id_column: str = "doc_id"
) -> DataFrame:
    """Documents that hold a copy of a test item, also an edited one.

    ``docs`` has an integer id and ``text``; ``items`` has ``item_id`` and
    ``text``.  Returns a row for each document and item: the id, item_id, score
    (best alignment score over the item's number of words, up to 1) and
    first_word, the word at which the best passage starts.  ``threshold`` is the
    least score.

    Null, empty and blank texts match nothing; nor do items of fewer than four
    words, which say too little.  Repeated items are reported under each of their
    ids, repeated documents once.
    """
    limit_python_batches(docs.sparkSession)
    staging = Staging(docs.sparkSession, "contamination")
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.lower("text").alias("text"))
    docs = docs.where("id is not null and text is not null").withColumn("copy", F.xxhash64("text"))
    items = items.where("item_id is not null and text is not null").select("item_id", F.lower("text").alias("text"))
    names = items.select("item_id", F.xxhash64("text").alias("item")).distinct()
    texts = items.select(F.xxhash64("text").alias("item"), "text").dropDuplicates(["item"])
    known = staging.keep(item_words(texts).where(F.size("seeds") > 0), "items")
    places = staging.keep(seed_places(docs, seed_bitmap(known), second_bitmap(known)), "places")

    # An alignment that reaches the threshold misses or adds at most this many words.
    slack = F.ceil((1 - threshold) * F.col("size")).cast("long")
    start = F.col("at") - F.col("place")
    met = places.join(joining_seeds(known, places), "seed").select("id", "copy", "item", "size", start.alias("start"))
    spans = met.groupBy("id", "copy", "item", "size", F.floor(F.col("start") / F.col("size")).alias("part")).agg(
        F.min("start").alias("first_word"), F.max("start").alias("last")
    )
    spans = spans.withColumns({"low": F.col("first_word") - slack, "high": F.col("last") + F.col("size") + slack})
    spans = staging.keep(spans, "spans")
    holders = documents_with(docs, hash_bitmap(spans.select(F.col("copy").alias("hash")), FILTER_BITS))
    pairs = passages(holders, spans).join(known.select("item", "words"), "item")
    result = scored(pairs, threshold).join(names, "item")
    best = result.groupBy("id", "item_id").agg(F.max(F.struct("score", (-F.col("first_word")).alias("w"))).alias("best"))
    return best.select(F.col("id").alias(id_column), "item_id", "best.score", (-F.col("best.w")).alias("first_word"))
