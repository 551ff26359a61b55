"""SentencePiece encoding and decoding with a weighted finite-state transducer.

The vocabulary is compiled to a transducer that reads characters and writes piece
ids; characters outside the vocabulary take an arc that writes their bytes.  The
normaliser feeds it.  Composed with a text it gives a lattice, whose shortest path
in the tropical semiring (weights add along a path, the least total wins) is the
encoding.

For a unigram model an arc weighs its piece's negative score.  For a BPE model
all arcs weigh nothing, but two neighbours that the merge order would not leave
side by side weigh infinitely much, which leaves the one path that merging gives.

Parts of a text that no piece reaches over are encoded on their own.  With a unigram
model, a path can differ from another implementation's where two paths weigh the
same but for the rounding of a sum that ran over the text before.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from wintally.llm.piece_model import BLANK, BPE, BYTE, CONTROL, UNKNOWN, Memo, model_bytes, parsed
from wintally.session import limit_python_batches

UNKNOWN_PENALTY = 10.0  # below the least score, as the format defines
BATCH_CHARS = 4_000_000


class PieceTransducer:
    """States are dictionaries from a character to the next state; the key ""
    holds (id, weight) of the piece that ends in a state and leads back to the start."""

    def __init__(self, data: bytes) -> None:
        self.model = model = parsed(data)
        self.start: dict = {}
        self.ordered = model.algorithm == BPE
        for piece, number in model.words().items():
            state = self.start
            for char in piece:
                state = state.setdefault(char, {})
            state[""] = (number, np.float32(-model.scores[number]))
        least = min((model.scores[i] for i in model.words().values()), default=0.0)
        self.other = np.float32(UNKNOWN_PENALTY - least)
        self.bytes = model.byte_ids() if model.byte_fallback else None
        self.unknown = model.kinds.index(UNKNOWN)
        self.parts = Memo(lambda part: array("i", self.shortest_path(part)).tobytes())
        self.cut = model.cutter().findall

    def encode(self, text: str) -> bytes:
        """Piece ids of a text as 32-bit integers."""
        return b"".join(map(self.parts.__getitem__, self.cut(self.model.normalise(text))))

    def shortest_path(self, part: str) -> list[int]:
        """Compose the transducer with normalised text and find the best path."""
        if self.ordered:
            return self.spell(self.only_path(part), part)
        n, start = len(part), self.start
        weight: list[float | None] = [None] * (n + 1)
        piece, origin = [-1] * (n + 1), [0] * (n + 1)
        weight[0] = np.float32(0)  # as the format's own sums
        for i in range(n):
            total = weight[i]
            if total is None:
                continue
            state = start
            for j in range(i, n):
                state = state.get(part[j])
                if state is None:
                    break
                end = state.get("")
                if end is not None and (weight[j + 1] is None or total + end[1] < weight[j + 1]):
                    weight[j + 1], piece[j + 1], origin[j + 1] = total + end[1], end[0], i
            single = start.get(part[i])
            if (single is None or "" not in single) and (weight[i + 1] is None or total + self.other < weight[i + 1]):
                weight[i + 1], piece[i + 1], origin[i + 1] = total + self.other, -1, i
        path = []
        while n:
            path.append((piece[n], n))
            n = origin[n]
        return self.spell(path[::-1], part)

    def only_path(self, part: str) -> list[tuple[int, int]]:
        """The one path of finite weight under a merge order, as (piece, end).

        Long pieces are tried first.  A place from which no piece leads on is not
        tried again: only one path of finite weight leads to it.
        """
        path, closed, at, last, length = [], set(), 0, -1, len(part)
        apart, matches = self.model.apart, self.matches
        waiting = [matches(part, 0)]
        while at < length:
            ways = waiting[-1]
            while ways:
                number, end = way = ways.pop()
                if end not in closed and (number < 0 or apart[last, number]):
                    path.append(way)
                    if end < length:
                        waiting.append(matches(part, end))
                    last, at = number, end
                    break
            else:
                closed.add(at)
                waiting.pop()
                path.pop()
                last, at = path[-1] if path else (-1, 0)
        return path

    def matches(self, part: str, at: int) -> list[tuple[int, int]]:
        """The pieces that can be read from a place on, short ones first."""
        found, state, end = [], self.start, at
        for char in part[at:] if at else part:
            state = state.get(char)
            if state is None:
                break
            end += 1
            if "" in state:
                found.append((state[""][0], end))
        return found if found and found[0][1] == at + 1 else [(-1, at + 1), *found]

    def spell(self, path: list[tuple[int, int]], part: str) -> list[int]:
        """Ids of a path; an unknown character gives its bytes, or several one id."""
        ids: list[int] = []
        for number, end in path:
            if number >= 0:
                ids.append(number)
            elif self.bytes:
                ids.extend(self.bytes[b] for b in part[end - 1].encode("utf-8", "replace"))
            elif not ids or ids[-1] != self.unknown:
                ids.append(self.unknown)
        return ids

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids."""
        if not hasattr(self, "spelled"):
            spelled = []
            for piece, kind in zip(self.model.pieces, self.model.kinds, strict=True):
                plain = piece.replace(BLANK, " ").encode()
                spelled.append(bytes([int(piece[3:5], 16)]) if kind == BYTE else b"" if kind == CONTROL else plain)
            spelled[self.unknown] = " ⁇ ".encode()
            self.spelled = spelled
        text = b"".join(map(self.spelled.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.model.add_prefix and text.startswith(" ") else text


@lru_cache(maxsize=2)
def transducer(data: bytes) -> PieceTransducer:
    """The transducer of a model file, compiled once in each Python process."""
    return PieceTransducer(data)


def _parts(batch: pa.RecordBatch, sizes: np.ndarray, limit: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the sizes of a part's rows add up to about the limit."""
    total, first = np.append(0, np.cumsum(sizes)), 0
    while first < len(batch):
        end = max(first + 1, int(np.searchsorted(total, total[first] + limit, "right")) - 1)
        yield batch.slice(first, end - first)
        first = end


def encode_pieces(docs: DataFrame, model_path: str | None = None, text_column: str = "text") -> DataFrame:
    """Add ``piece_ids``, the ids of the whole text, to every row.

    Null texts have null ids, empty texts none.  All columns and rows are kept; an
    existing column of that name is replaced.
    """
    data = model_bytes(model_path)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = transducer(data).encode
        for whole in batches:
            sizes = whole.column(text_column).cast(pa.large_string()).fill_null("").cast(pa.large_binary())
            for batch in _parts(whole, np.diff(np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset :][: len(whole) + 1]), BATCH_CHARS):
                each = [None if text is None else encode(text) for text in batch.column(text_column).to_pylist()]
                ends = np.append(0, np.cumsum([len(x or b"") // 4 for x in each])).astype(np.int32)
                flat = pa.array(np.frombuffer(b"".join(x or b"" for x in each), np.int32))
                absent = pa.array([x is None for x in each], pa.bool_())
                ids = pa.ListArray.from_arrays(pa.array(ends), flat, mask=absent)
                yield pa.RecordBatch.from_arrays([*batch.columns, ids], [*batch.schema.names, "piece_ids"])

    limit_python_batches(docs.sparkSession)
    docs = docs.drop("piece_ids")
    return docs.mapInArrow(scan, T.StructType([*docs.schema, T.StructField("piece_ids", T.ArrayType(T.IntegerType()))]))


def decode_pieces(encoded: DataFrame, model_path: str | None = None, ids_column: str = "piece_ids") -> DataFrame:
    """Add ``piece_text``, the text that the ids stand for, to every row.

    It equals the encoded text if the model neither trims spaces nor lacks bytes,
    and the text has no blank mark of its own.  Null ids give null.
    """
    data = model_bytes(model_path)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = transducer(data).decode
        for batch in batches:
            texts = [None if x.values is None else decode(x.values.to_numpy()) for x in batch.column(ids_column)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "piece_text"])

    encoded = encoded.drop("piece_text")
    return encoded.mapInArrow(scan, T.StructType([*encoded.schema, T.StructField("piece_text", T.StringType())]))
