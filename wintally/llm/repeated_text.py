"""Removal of long passages that repeat an earlier document.

Every byte goes that lies in a string of ``length`` bytes which also occurs in a
document with a smaller id.  The result is exact, but comparing the suffixes at
all positions would move many times the corpus.  So:

1. Exact copies of whole documents are settled by their digest.
2. Adjacent strings whose least 16-byte gram (by hash) is the same form a run.
   Equal strings have equal grams.  The grams' hashes, packed into few rows, are
   dealt to buckets, which report grams that more than one document has.
3. Only runs of reported grams are dealt out with their bytes.  Where a task has
   already met the same bytes in an earlier document, it settles the run at once.  So
   of a passage in very many documents only the runs at its edges, which hold other
   bytes too, reach their buckets once a document.  Each bucket takes its runs in
   batches of ascending ids.  A batch gets a sorted suffix array, which is scanned
   against the levels that earlier batches left; then it becomes a level, and levels
   of about equal size are merged.  So an entry is merged only a logarithmic number
   of times.
4. The strings found are joined into spans and cut from their documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wintally.llm.staging import Staging
from wintally.llm.textscan import TextSlice, mix, text_slices
from wintally.session import limit_python_batches

GRAM = 16
BUCKET_BYTES = 8_000_000  # of documents to a bucket
BATCH_BYTES = 200_000_000  # of documents to a batch
MOST_TASKS = 20_000  # further buckets follow one another within a task
HASHED_BYTES = 500_000  # of text whose grams are hashed at a time; they take 40 times as much memory
REMEMBERED = 100_000  # contents of runs that a task keeps in mind
SETTLED = -1  # stands in place of a batch for spans that need no bucket
_VALUE = np.random.default_rng(3).integers(1, 2**63, 256, dtype=np.uint64)


def runs(text: TextSlice, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of adjacent strings with the same least gram: the text's row, the first
    string's start, the number of strings and the gram's hash."""
    found, passed = [], 0
    for part in text.parts(HASHED_BYTES):
        row, start, n, gram = _part_runs(part, length)
        found.append((row + part.first, start + passed, n, gram))
        passed += len(part.data)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _part_runs(text: TextSlice, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    none = np.zeros(0, np.int64)
    if len(text.data) < length:
        return none, none, none, none.astype(np.uint64)
    grams, size, factor = _VALUE[text.data], 1, 0x9E3779B97F4A7C15
    while size < GRAM:
        grams = grams[:-size] * np.uint64(factor) + grams[size:]
        size, factor = size * 2, factor * factor % 2**64
    least, size, width = mix(grams), 1, length - GRAM + 1
    while size * 2 <= width:
        least, size = np.minimum(least[:-size], least[size:]), size * 2
    if size < width:
        least = np.minimum(least[: size - width], least[width - size :])
    count = np.maximum(np.diff(text.offsets) - length + 1, 0)
    row = np.repeat(np.arange(text.rows), count)
    start = np.arange(len(row)) + np.repeat(text.offsets[:-1] - (np.cumsum(count) - count), count)
    least = least[start]
    if not len(least):
        return none, none, none, none.astype(np.uint64)
    first = np.flatnonzero(np.append(True, (least[1:] != least[:-1]) | (row[1:] != row[:-1])))
    n = np.diff(np.append(first, len(least)))
    pieces = -(-n // width)  # repetitive text: long runs are cut
    piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    n, first = np.repeat(n, pieces) - piece * width, np.repeat(first, pieces) + piece * width
    return row[first], start[first], np.minimum(n, width), least[first]


def _grams(docs: DataFrame, length: int, buckets: int) -> DataFrame:
    """The distinct grams of documents, packed into a row for each bucket and slice."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            for text in text_slices(batch.column("text"), 6_000_000):
                row, _, _, gram = runs(text, length)
                bucket = (gram % np.uint64(buckets)).astype(np.int64)
                order = np.lexsort((row, bucket))
                yield _packed(bucket[order], {"ids": ids[text.first + row[order]], "grams": gram[order]})

    return docs.select("id", "text").mapInArrow(scan, "bucket long, ids binary, grams binary")


def _packed(key: np.ndarray, columns: dict[str, np.ndarray], extra: dict[str, np.ndarray] | None = None) -> pa.RecordBatch:
    """A row for each run of equal keys, with the columns' values as bytes."""
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else key
    ends = np.append(first[1:], len(key)) if len(key) else key
    packed = [pa.array([x[a:b].tobytes() for a, b in zip(first, ends, strict=True)], pa.binary()) for x in columns.values()]
    plain = [pa.array(x[first]) for x in (extra or {}).values()]
    return pa.RecordBatch.from_arrays([pa.array(key[first]), *plain, *packed], ["bucket", *(extra or {}), *columns])


def shared_grams(packed: DataFrame, buckets: int) -> DataFrame:
    """(id, gram) for every gram that several documents have.

    A bucket's rows are taken in turn; only the distinct grams seen so far stay in
    memory, each with the first document that had it until a second one comes.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, known, owner = None, np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for bucket, ids, grams in _gathered(batches, ("ids", np.int64), ("grams", np.uint64)):
            if bucket != current:
                current, known, owner = bucket, known[:0], owner[:0]
            before = np.full(len(known), 1)
            gram, own, fresh = (np.concatenate(x) for x in ((known, grams), (owner, ids), (1 - before, np.ones(len(grams), int))))
            order = np.lexsort((own, gram))  # an owner of -1 says that the gram is known to be shared
            gram, own, fresh = gram[order], own[order], fresh[order]
            new = np.append(True, (gram[1:] != gram[:-1]) | (own[1:] != own[:-1]))
            fresh = np.minimum.reduceat(fresh, np.flatnonzero(new))
            gram, own = gram[new], own[new]
            first = np.flatnonzero(np.append(True, gram[1:] != gram[:-1]))
            n = np.diff(np.append(first, len(gram)))
            told = np.repeat(own[first] == -1, n)
            report = np.repeat(n > 1, n) & (own != -1) & ((fresh == 1) | ~told)
            known, owner = gram[first], np.where(n > 1, -1, own[first])
            yield pa.RecordBatch.from_arrays([pa.array(own[report]), pa.array(gram[report].view(np.int64))], ["id", "gram"])

    return packed.repartition(min(buckets, MOST_TASKS), "bucket").sortWithinPartitions("bucket").mapInArrow(scan, "id long, gram long")


def _gathered(batches: Iterator[pa.RecordBatch], *columns: tuple[str, type], key: tuple[str, ...] = ("bucket",), limit: int = 32_000_000) -> Iterator[tuple]:
    """Join the packed rows of the same key, up to ``limit`` bytes at a time."""
    held, current, size = [], None, 0

    def joined():
        return (*current, *(np.frombuffer(b"".join(x[i] for x in held), kind) for i, (_, kind) in enumerate(columns)))

    for batch in batches:
        for row in zip(*(batch.column(k).to_pylist() for k in key), *(batch.column(c) for c, _ in columns), strict=True):
            if held and (row[: len(key)] != current or size > limit):
                yield joined()
                held, size = [], 0
            current = row[: len(key)]
            held.append([x.as_buffer() for x in row[len(key) :]])
            size += sum(map(len, held[-1]))
    if held:
        yield joined()


class SuffixLevels:
    """Sorted arrays of distinct strings, each level at least twice the next."""

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []

    def contains(self, strings: np.ndarray) -> np.ndarray:
        """Scan a sorted array of strings against every level."""
        found = np.zeros(len(strings), bool)
        for level in self.levels:
            at = np.minimum(np.searchsorted(level, strings), len(level) - 1)
            found |= level[at] == strings
        return found

    def add(self, strings: np.ndarray) -> None:
        """Add a sorted array of strings that no level has."""
        if not len(strings):
            return
        self.levels.append(strings)
        while len(self.levels) > 1 and len(self.levels[-2]) < 2 * len(self.levels[-1]):
            last = self.levels.pop()
            self.levels[-1] = np.sort(np.concatenate([self.levels[-1], last]), kind="stable")


class MetRuns:
    """Contents that a task met more than once, each with the smallest id that had it.

    Forgetting them is harmless: what is not settled here goes to its bucket."""

    def __init__(self) -> None:
        self.first: dict[bytes, int] = {}

    def later(self, contents: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Whether a document with a smaller id is known to have the same content."""
        later = np.zeros(len(ids), bool)
        if not len(ids):
            return later
        order = np.argsort(ids, kind="stable")
        order = order[np.argsort(contents[order], kind="stable")]
        ordered = contents[order]
        top = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
        size = np.diff(np.append(top, len(order)))
        keys, never = ordered[top].tolist(), np.iinfo(np.int64).max
        before = np.fromiter((self.first.get(key, never) for key in keys), np.int64, len(keys))
        least = np.minimum(ids[order[top]], before)
        if len(self.first) > REMEMBERED:
            self.first.clear()
        self.first.update((keys[i], int(least[i])) for i in np.flatnonzero((size > 1) | (before < never)))
        later[order] = ids[order] > np.repeat(least, size)
        return later


def _contexts(docs: DataFrame, length: int, buckets: int, bounds: list[int]) -> DataFrame:
    """The bytes of every run whose gram is in ``grams``, packed by bucket and batch,
    and the spans that the task could settle itself."""
    width = 2 * length - GRAM

    def settled(spans: pa.RecordBatch) -> pa.RecordBatch:
        ids, span = (x.to_numpy() for x in spans.columns)
        order = np.argsort(ids % buckets, kind="stable")
        ids, span = ids[order], span[order]
        n = ((span & 65535) - length + 1).astype(np.int32)
        part = _packed(ids % buckets, {"ids": ids, "start": span >> 16, "n": n})
        rows = len(part)
        return pa.RecordBatch.from_arrays(
            [part.column(0), pa.array(np.full(rows, SETTLED)), *part.columns[1:], pa.array([b""] * rows, pa.binary())],
            ["bucket", "turn", "ids", "start", "n", "bytes"],
        )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = MetRuns()
        for batch in batches:
            ids = batch.column("id").to_numpy()
            for text in text_slices(batch.column("text"), 6_000_000):
                row, start, n, gram = runs(text, length)
                wanted = batch.column("grams").slice(text.first, text.rows)
                flat = wanted.flatten().to_numpy().view(np.uint64)
                owner = np.repeat(np.arange(text.rows), wanted.value_lengths().to_numpy())
                keys = np.sort(mix(flat + mix(owner.astype(np.uint64))))
                own = mix(gram + mix(row.astype(np.uint64)))
                at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
                hit = np.flatnonzero(keys[at] == own)
                row, start, n, gram = row[hit], start[hit], n[hit], gram[hit]
                bucket = (gram % np.uint64(buckets)).astype(np.int64)
                turn = np.searchsorted(bounds, ids[text.first + row], "right")
                order = np.lexsort((row, turn, bucket))
                row, start, n, turn, bucket = (x[order] for x in (row, start, n, turn, bucket))
                data = np.append(text.data, np.zeros(width, np.uint8))
                view = np.lib.stride_tricks.sliding_window_view(data, width)[start]
                view = (view * (np.arange(width) < (n + length - 1)[:, None])).astype(np.uint8)
                own, start, n = ids[text.first + row], start - text.offsets[row], n.astype(np.int32)
                # The number of strings, never 0, ends each content, so that zero bytes before it count.
                contents = np.hstack([view, n[:, None].astype(np.uint8)]).view(f"S{width + 1}").ravel()
                later = met.later(contents, own)
                if later.any():
                    yield settled(_spans(own[later], start[later], n[later] + length - 1))
                columns = {"ids": own[~later], "start": start[~later], "n": n[~later], "bytes": view[~later]}
                bucket, turn = bucket[~later], turn[~later]
                part = _packed(bucket * (len(bounds) + 1) + turn, columns)
                both = part.column("bucket").to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(both // (len(bounds) + 1)), pa.array(both % (len(bounds) + 1)), *part.columns[1:]],
                    ["bucket", "turn", *columns],
                )

    schema = "bucket long, turn long, ids binary, start binary, n binary, bytes binary"
    return docs.select("id", "text", "grams").mapInArrow(scan, schema)


def _repeated(contexts: DataFrame, length: int, buckets: int) -> DataFrame:
    """(id, span) for strings that an earlier document has; a span is its start
    times 2**16 plus its length."""
    width = 2 * length - GRAM

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, index, waiting, last = None, SuffixLevels(), [], None
        kinds = (("ids", np.int64), ("start", np.int64), ("n", np.int32), ("bytes", np.uint8))
        for bucket, turn, ids, start, n, data in _gathered(batches, *kinds, key=("bucket", "turn"), limit=2**62):
            if turn == SETTLED:
                yield _spans(ids, start, n + length - 1)
                continue
            if bucket != current:
                current, index = bucket, SuffixLevels()
            yield from _scan_batch(index, ids, start, n, data.reshape(-1, width), length)

    return contexts.repartition(min(buckets, MOST_TASKS), "bucket").sortWithinPartitions("bucket", "turn").mapInArrow(scan, "id long, span long")


def _scan_batch(index: SuffixLevels, ids, start, n, data, length) -> Iterator[pa.RecordBatch]:
    """Find the strings of a batch in earlier documents, and add the others."""
    # Runs with the same bytes: all but those of the smallest id are repeated whole.
    whole = np.ascontiguousarray(data).view(f"S{data.shape[1]}").ravel()
    order = np.argsort(ids, kind="stable")
    order = order[np.argsort(whole[order], kind="stable")]
    same = (whole[order][1:] == whole[order][:-1]) & (n[order][1:] == n[order][:-1])
    first = np.flatnonzero(np.append(True, ~same))
    size = np.diff(np.append(first, len(order)))
    later = ids[order] > np.repeat(ids[order][first], size)
    again = order[later]
    yield _spans(ids[again], start[again], n[again] + length - 1)
    # The suffix array of the rest: every string, sorted, with the smallest id first.
    # One run stands for all with the same bytes in its document.
    alike = np.add.reduceat((~later).astype(np.int64), first)
    turn = np.argsort(ids[order[first]], kind="stable")
    first, alike = first[turn], alike[turn]
    rest = order[first]
    step = 8_000  # runs; a batch is taken in parts of ascending ids
    edge = 0
    while edge < len(rest):
        end = min(edge + step, len(rest))
        end = int(np.searchsorted(ids[rest], ids[rest[end - 1]], "right"))  # never splits a document
        part = rest[edge:end]
        run = np.repeat(np.arange(edge, end), n[part])
        place = np.arange(len(run)) - np.repeat(np.cumsum(n[part]) - n[part], n[part])
        edge = end
        view = np.lib.stride_tricks.sliding_window_view(data, length, axis=1)
        suffix = np.ascontiguousarray(view[rest[run], place]).view(f"S{length}").ravel()
        sort = np.argsort(suffix, kind="stable")  # runs are in order of id
        suffix, owner = suffix[sort], ids[rest[run[sort]]]
        top = np.flatnonzero(np.append(True, suffix[1:] != suffix[:-1]))
        known = index.contains(suffix[top])
        count = np.diff(np.append(top, len(suffix)))
        hit = np.sort(sort[np.repeat(known, count) | (owner > np.repeat(owner[top], count))])
        index.add(suffix[top[~known]])
        if not len(hit):
            continue
        # Strings of a run that overlap or touch are one span, which every run alike has.
        new = np.append(True, (run[hit][1:] != run[hit][:-1]) | (np.diff(place[hit]) > length))
        low, high = hit[new], hit[np.append(new[1:], True)]
        times = alike[run[low]]
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        low, high = np.repeat(low, times), np.repeat(high, times)
        copy = order[first[run[low]] + nth]
        yield _spans(ids[copy], start[copy] + place[low], place[high] - place[low] + length)


def _spans(ids: np.ndarray, start: np.ndarray, size: np.ndarray) -> pa.RecordBatch:
    """Spans of the same document that overlap or touch become one."""
    order = np.lexsort((start, ids))
    ids, start, end = ids[order], start[order], (start + size)[order]
    if len(ids):
        # Lengths differ little, so that the end of the span before tells; what stays apart is joined later.
        new = np.flatnonzero(np.append(True, (ids[1:] != ids[:-1]) | (start[1:] > end[:-1]) | (end[1:] - start[:-1] > 2**15)))
        far = np.zeros(len(ids), bool)
        far[new] = True
        long = _cut_long(start, end, far)
        new = np.flatnonzero(long)
        ids, start, end = ids[new], start[new], np.maximum.reduceat(end, new)
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(start * 2**16 + (end - start))], ["id", "span"])


def _cut_long(start: np.ndarray, end: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Open a new span also every 2**15 bytes, so that lengths fit 16 bits."""
    group = np.cumsum(new) - 1
    offset = start - start[new][group]
    piece = offset // 2**15
    return new | np.append(False, piece[1:] != piece[:-1])


def _cut(docs: DataFrame, whole_characters: bool) -> DataFrame:
    """id, n_removed, n_spans, kept_sha256 and kept bytes of documents with spans."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
                data, span = text.as_buffer(), np.sort(spans.values.to_numpy())
                start, end = span >> 16, (span >> 16) + (span & 65535)
                if whole_characters:
                    inside = np.append(np.frombuffer(data, np.uint8) >> 6 == 2, False)  # not a character's first byte
                    for _ in range(3):
                        start, end = start - inside[start], end + inside[end]
                end = np.maximum.accumulate(end)
                new = np.append(True, start[1:] > end[:-1])
                start, end = start[new], end[np.append(new[1:], True)]
                kept = b"".join(data[a:b] for a, b in zip(np.append(0, end), np.append(start, len(data)), strict=True))
                out.append((int((end - start).sum()), len(start), hashlib.sha256(kept).hexdigest(), kept))
            columns = [pa.array(x, kind) for x, kind in zip(zip(*out, strict=True), (pa.int64(), pa.int64(), pa.string(), pa.binary()), strict=True)] if out else [pa.array([], k) for k in (pa.int64(), pa.int64(), pa.string(), pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", "n_removed", "n_spans", "kept_sha256", "kept"])

    return docs.select("id", "text", "spans").mapInArrow(
        scan, "id long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )


def remove_repeated_text(
    docs: DataFrame, length: int = 50, id_column: str = "doc_id", whole_characters: bool = False
) -> DataFrame:
    """Cut every byte that lies in a string of ``length`` bytes which also starts in
    a document with a smaller id.

    Texts count as UTF-8 bytes and null as empty; matches stay within a document
    and are judged on the texts as given.  Returns the id, n_bytes, n_removed,
    n_spans (maximal removed runs), kept_sha256 (hex digest of the bytes left) and
    kept, the bytes left (null where nothing was removed).  With ``whole_characters``
    the rest of a character that a cut would part goes too, so kept is valid UTF-8.

    An id names one text: rows that repeat an id and its text get the same result.
    Texts with a null id are compared with nothing.  Other columns are not read.
    """
    limit_python_batches(docs.sparkSession)
    staging = Staging(docs.sparkSession, "repeated-text")
    docs = docs.select(
        F.col(id_column).cast("long").alias("id"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")
    )
    heads = docs.select("id", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("digest"))
    heads = staging.keep(heads, "heads")
    known = heads.where(f"id is not null and n_bytes >= {length}")
    firsts = staging.keep(known.groupBy("digest").agg(F.min("id").alias("first"), F.max("n_bytes").alias("n_bytes")), "firsts")
    size = firsts.agg(F.sum("n_bytes")).first()[0] or 0
    buckets = max(12, size // BUCKET_BYTES)
    turns = min(1000, size // BATCH_BYTES + 2)
    bounds = firsts.agg(F.percentile_approx("first", [i / turns for i in range(1, turns)])).first()[0] or []
    texts = docs.join(firsts.select(F.col("first").alias("id")).distinct(), "id", "left_semi").where(F.octet_length("text") >= length)

    shared = shared_grams(_grams(texts, length, buckets), buckets)
    shared = staging.keep(shared.groupBy("id").agg(F.collect_list("gram").alias("grams")), "grams")
    spans = _repeated(_contexts(texts.join(shared, "id"), length, buckets, sorted(set(bounds))), length, buckets)
    spans = staging.keep(spans.groupBy("id").agg(F.collect_list("span").alias("spans")), "spans")
    cut = _cut(texts.join(spans, "id"), whole_characters).dropDuplicates(["id"])

    copy = F.col("first") < F.col("id")
    result = heads.join(firsts.select("digest", "first"), "digest", "left").join(cut, "id", "left")
    empty = hashlib.sha256(b"").hexdigest()
    alone = F.col("id").isNull()
    return result.select(
        F.col("id").alias(id_column),
        "n_bytes",
        F.when(alone, 0).when(copy, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).cast("long").alias("n_removed"),
        F.when(alone, 0).when(copy, 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(alone, F.col("digest")).when(copy, F.lit(empty)).otherwise(F.coalesce("kept_sha256", "digest")).alias("kept_sha256"),
        F.when(copy, F.lit(b"")).when(~alone, F.col("kept")).alias("kept"),
    )
