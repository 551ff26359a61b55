"""Fixed-length training sequences of token ids, packed with little padding.

Texts become token ids.  A text longer than a sequence is split into full
sequences and a rest, so nothing is lost.  Pieces are placed by best-fit decreasing:
the longest first, each into the sequence with the least room that still holds it.
A segment tree over the possible amounts of room finds that sequence.

Each task packs its own rows, a bounded number of tokens at a time, so token ids
are never shuffled.  Packed sequences can be written as numpy archives, which training
jobs load without Spark: a matrix of ids with the segments of each row.
"""

from __future__ import annotations

import base64
import io
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

# How the rank files' tokenizer splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
POOL_TOKENS = 4_000_000
MOST_TASKS = 50_000
SCHEMA = (
    "token_ids binary, segment_ends array<int>, position_resets array<int>, "
    "doc_ids array<long>, doc_offsets array<long>, n_tokens int, id_bytes int"
)


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})


class RoomTree:
    """A segment tree over room sizes that knows which sizes are on offer."""

    def __init__(self, most: int) -> None:
        self.leaves = 1 << most.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(most + 1)]

    def add(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        self._change(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return (room, row) with the least room of at least ``size``."""
        node = size + self.leaves
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return room, self.rows[room].pop()

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1


def best_fit(sizes: np.ndarray, length: int) -> list[list[int]]:
    """Which pieces go into each sequence; sizes are from 1 to ``length``."""
    tree, rows = RoomTree(length), []
    for piece in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[piece])
        found = tree.take(size)
        if found is None:
            found = length, len(rows)
            rows.append([])
        room, row = found
        rows[row].append(piece)
        if room > size:
            tree.add(room - size, row)
    return rows


def pack_tokens(
    docs: DataFrame, length: int = 2048, padding: int = 50256, ranks_path: str | None = None,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Pack whole texts into rows of ``length`` token ids.

    ``ranks_path`` names a rank file, by default byte_bpe_50k.tiktoken of the folder
    in TOKENIZER_DIR.  Returns for each sequence: token_ids (little-endian 16-bit
    ids, or 32-bit if the vocabulary needs them, padded at the end), segment_ends
    (cumulative lengths, from 0), position_resets (where positions start again at
    0), doc_ids and doc_offsets (the text that each segment is from, and its first
    token there), n_tokens (without padding) and id_bytes (2 or 4, the size of an id).

    Null and empty texts have no tokens and appear nowhere.  Rows that repeat an id
    are packed each.
    """
    with open(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    kind = np.dtype("<u2" if max(padding, ranks.count(b"\n")) < 2**16 else "<u4")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, pool, held = _encoding(ranks).encode_ordinary, [], 0
        for batch in batches:
            for doc, text in zip(*batch.columns, strict=True):
                ids = np.array(encode(text.as_py() or ""), kind)
                pool.extend((doc.as_py(), at, ids[at : at + length]) for at in range(0, len(ids), length))
                held += len(ids)
                if held >= POOL_TOKENS:
                    yield from _sequences(pool, length, padding, kind)
                    pool, held = [], 0
        yield from _sequences(pool, length, padding, kind)

    return docs.select(id_column, text_column).mapInArrow(scan, SCHEMA)


def _sequences(pool: list[tuple], length: int, padding: int, kind: np.dtype) -> Iterator[pa.RecordBatch]:
    rows = best_fit(np.array([len(ids) for _, _, ids in pool], np.int64), length)
    for first in range(0, len(rows), 500):
        part = [[pool[i] for i in row] for row in rows[first : first + 500]]
        matrix = np.full((len(part), length), padding, kind)
        ends = [np.cumsum([0, *(len(ids) for _, _, ids in row)]) for row in part]
        for line, row, end in zip(matrix, part, ends, strict=True):
            line[: end[-1]] = np.concatenate([ids for _, _, ids in row])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([line.tobytes() for line in matrix], pa.binary()),
                pa.array([e.tolist() for e in ends], pa.list_(pa.int32())),
                pa.array([e[:-1].tolist() for e in ends], pa.list_(pa.int32())),
                pa.array([[doc for doc, _, _ in row] for row in part], pa.list_(pa.int64())),
                pa.array([[at for _, at, _ in row] for row in part], pa.list_(pa.int64())),
                pa.array([int(e[-1]) for e in ends], pa.int32()),
                pa.array([kind.itemsize] * len(part), pa.int32()),
            ],
            [name.split()[0] for name in SCHEMA.split(", ")],
        )


def _place(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def write_packed(sequences: DataFrame, path: str) -> None:
    """Write the rows of :func:`pack_tokens` to a new folder of .npz files.

    Each file holds ``token_ids`` (a matrix), ``row_ends`` (how many segments the rows up
    to each one have), and one entry per segment in ``segment_ends`` (cumulative length
    within its row), ``position_resets``, ``doc_ids`` and ``doc_offsets``.  A table in
    the sub-folder ``index`` lists the files of finished tasks.  The file system must be
    one that Arrow writes to (local, HDFS, S3, GCS).
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        files, folder = _place(path)
        files.create_dir(f"{folder}/data")
        for number, batch in enumerate(b for b in batches if len(b)):
            flat = {c: batch.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("position_resets", "doc_ids", "doc_offsets")}
            ends = np.concatenate([np.asarray(row.values)[1:] for row in batch.column("segment_ends")])
            rows = np.cumsum([len(row) for row in batch.column("doc_ids")])
            ids = batch.column("token_ids")
            width = len(ids[0].as_py()) // batch.column("id_bytes")[0].as_py()
            matrix = np.frombuffer(b"".join(ids.to_pylist()), f"<u{batch.column('id_bytes')[0].as_py()}").reshape(-1, width)
            data = io.BytesIO()
            np.savez(data, token_ids=matrix, row_ends=rows, segment_ends=ends, **flat)
            # A repeated attempt writes files of its own; only those of the one that counts are listed.
            name = f"data/{task.partitionId():06d}-{task.taskAttemptId()}-{number}.npz"
            with files.open_output_stream(f"{folder}/{name}") as out:
                out.write(data.getbuffer())
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([len(batch)])], ["file", "n_sequences"])

    sequences.mapInArrow(scan, "file string, n_sequences long").write.parquet(f"{path}/index")


def read_packed(spark: SparkSession, path: str) -> DataFrame:
    """The sequences that :func:`write_packed` wrote, with its input's columns."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = _place(path)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                with files.open_input_file(f"{folder}/{name}") as file:
                    found = np.load(io.BytesIO(file.read()))
                yield _rows(**found)

    index = spark.read.parquet(f"{path}/index").select("file")
    return index.repartition(min(max(1, index.count()), MOST_TASKS)).mapInArrow(scan, SCHEMA)


def _rows(token_ids, row_ends, segment_ends, position_resets, doc_ids, doc_offsets) -> pa.RecordBatch:
    """The sequences of one file."""
    edges = pa.array(np.append(0, row_ends), pa.int32())
    listed = lambda values, kind: pa.ListArray.from_arrays(edges, pa.array(values, kind))
    with_start = np.insert(segment_ends, np.append(0, row_ends[:-1]), 0)
    starts = pa.array(np.append(0, row_ends) + np.arange(len(row_ends) + 1), pa.int32())
    return pa.RecordBatch.from_arrays(
        [
            pa.array([row.tobytes() for row in token_ids], pa.binary()),
            pa.ListArray.from_arrays(starts, pa.array(with_start, pa.int32())),
            listed(position_resets, pa.int32()),
            listed(doc_ids, pa.int64()),
            listed(doc_offsets, pa.int64()),
            pa.array(segment_ends[row_ends - 1], pa.int32()),
            pa.array(np.full(len(token_ids), token_ids.itemsize), pa.int32()),
        ],
        [name.split()[0] for name in SCHEMA.split(", ")],
    )
