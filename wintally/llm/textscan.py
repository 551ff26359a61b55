"""Vectorised scans of text columns inside Spark tasks.

Words are the runs of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return, with A-Z lower-cased.  Each word gets a 64-bit hash; a
sequence of words gets a hash of its words' hashes.  All arrays cover one slice
of rows at a time, so that memory follows the slice and the longest text, not
the size of an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 500_000  # more takes memory, hardly less time

SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_RANDOM = np.random.default_rng(20)
_BYTE_VALUE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)[LOWER]
_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class TextSlice:
    """Some rows of a text column as one run of bytes."""

    first: int  # row of the batch, or of the slice cut, that it starts with
    data: np.ndarray  # uint8
    offsets: np.ndarray  # int64, one more than rows; relative to data

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def parts(self, limit: int) -> Iterator[TextSlice]:
        """Cut between texts into slices of at most ``limit`` bytes, or one text if
        that is longer."""
        first = 0
        while first < self.rows:
            end = int(np.searchsorted(self.offsets, self.offsets[first] + limit, "right")) - 1
            end = min(max(end, first + 1), self.rows)
            start = self.offsets[first]
            yield TextSlice(first, self.data[start : self.offsets[end]], self.offsets[first : end + 1] - start)
            first = end


@dataclass
class Words:
    """The words of a slice in order."""

    row: np.ndarray  # row within the slice
    hash: np.ndarray  # uint64
    start: np.ndarray  # first byte
    end: np.ndarray  # after the last byte


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string or binary column into slices of at most ``limit`` bytes, or
    one text if that is longer.  Null texts count as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    yield from TextSlice(0, data[offsets[0] : offsets[-1]], offsets - offsets[0]).parts(limit)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers = np.ones(1, np.uint64)


def powers(n: int) -> np.ndarray:
    """The first n powers of an odd constant, modulo 2**64."""
    global _powers
    if len(_powers) < n:
        steps = np.full(max(n, 4096), _STEP, np.uint64)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
    return _powers[:n]


def words(text: TextSlice) -> Words:
    """Split a slice into words and hash them."""
    inside = ~SPACE[text.data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    starts = text.offsets[:-1][text.offsets[:-1] < text.offsets[1:]]
    opens[starts] = inside[starts]  # a text's first byte never continues the text before
    at = np.flatnonzero(inside)
    if not len(at):
        none = np.zeros(0, np.int64)
        return Words(none, none.astype(np.uint64), none, none)
    first = np.flatnonzero(opens[at])
    length = np.diff(np.append(first, len(at)))
    place = np.arange(len(at)) - np.repeat(first, length)
    hashes = np.add.reduceat(_BYTE_VALUE[text.data[at]] * powers(int(length.max()))[place], first)
    start = at[first]
    return Words(np.searchsorted(text.offsets, start, "right") - 1, mix(hashes), start, start + length)


def shingles(found: Words, size: int, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every run of ``size`` words; the whole sequence of a text
    that has fewer words, and nothing for a text without words."""
    n = np.bincount(found.row, minlength=rows)
    first = np.cumsum(n) - n
    full = np.zeros(0, np.int64)
    if len(found.row) >= size:
        full = np.flatnonzero(found.row[: len(found.row) - size + 1] == found.row[size - 1 :])
    hashes = np.zeros(len(full), np.uint64)
    for j in range(size):
        hashes = (hashes + found.hash[full + j]) * _STEP
    short = np.flatnonzero((n > 0) & (n < size))
    few = np.zeros(len(short), np.uint64)
    for j in range(size - 1):
        more = n[short] > j
        few[more] = (few[more] + found.hash[first[short[more]] + j]) * _STEP
    return np.concatenate([found.row[full], short]), mix(np.concatenate([hashes, few + n[short].astype(np.uint64)]))


def distinct_shingles(text: TextSlice, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, ordered by row and hash."""
    row, hashes = shingles(words(text), size, text.rows)
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
    return row[new], hashes[new]
