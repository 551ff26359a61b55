"""Document quality from a linear-chain conditional random field over lines.

The field labels every line good or bad.  Its potentials look at the line and at
both neighbouring lines, and at the pair of labels of adjacent lines.  Training
needs document labels only: a good document has only good lines, a bad one has at
least one bad line.  A document's quality is the mean of its lines' marginal
probabilities of being good, weighted by line length, put on the scale of the
labels by a logistic curve.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wintally.llm.textscan import TextSlice, text_slices, words
from wintally.session import limit_python_batches

FEATURES = 10
_CLASSES = {
    "symbol": b"#$%&*|<>{}[]\\^~_=+@/",
    "upper": bytes(range(65, 91)),
    "digit": b"0123456789",
    "mark": b"!?;:",
    "stop": b".,",
    "other": bytes([*range(9), *range(14, 32), 127]),
}
_IN_CLASS = {name: np.isin(np.arange(256), list(chars)).astype(np.float32) for name, chars in _CLASSES.items()}


@dataclass
class Lines:
    """Non-empty lines of a slice: their text's row, byte length and features."""

    row: np.ndarray
    length: np.ndarray
    features: np.ndarray


def line_features(text: TextSlice) -> Lines:
    """Cut the texts of a slice at line feeds and describe every line by shares of
    character kinds, length, word length and repetition."""
    breaks = np.flatnonzero(text.data == 10)
    start = np.unique(np.concatenate([text.offsets[:-1], breaks + 1]))
    end = np.append(start[1:], len(text.data))
    end = end - ((end > start) & (text.data[np.maximum(end, 1) - 1] == 10)) if len(text.data) else end
    start, end = start[end > start], end[end > start]
    row = np.searchsorted(text.offsets, start, "right") - 1
    length = end - start
    if not len(start):
        return Lines(row, length, np.zeros((0, FEATURES), np.float32))
    shares = [np.add.reduceat(kind[text.data], start) / length for kind in _IN_CLASS.values()]
    found = words(text)
    line = np.searchsorted(start, found.start, "right") - 1
    n = np.bincount(line, minlength=len(start))
    order = np.lexsort((found.hash, line))
    same = (line[order][1:] == line[order][:-1]) & (found.hash[order][1:] == found.hash[order][:-1])
    repeated = np.bincount(line[order][1:][same], minlength=len(start)) / np.maximum(n, 1)
    content = np.bincount(line, (found.hash >> np.uint64(20)).astype(np.float64), len(start))
    order = np.lexsort((np.arange(len(start)), content, row))
    again = np.zeros(len(start))
    again[order[1:]] = (row[order][1:] == row[order][:-1]) & (content[order][1:] == content[order][:-1])
    columns = [*map(np.sqrt, shares), np.log(length), length / np.maximum(n, 1) / 10, repeated, again]
    return Lines(row, length, np.minimum(np.stack(columns, 1), 12).astype(np.float32))


def with_neighbours(lines: Lines) -> np.ndarray:
    """Features of each line, of the lines before and after it in the text, and 1."""
    x = lines.features
    before, after = np.zeros_like(x), np.zeros_like(x)
    same = (lines.row[1:] == lines.row[:-1])[:, None]
    before[1:], after[:-1] = x[:-1] * same, x[1:] * same
    return np.hstack([x, before, after, np.ones((len(x), 1), np.float32)])


@dataclass
class QualityModel:
    weights: np.ndarray  # of with_neighbours, for the label good
    stay: np.ndarray  # potentials of two good and of two bad lines in a row
    curve: np.ndarray  # slope and offset over the log of the bad share
    share: float  # of good documents; the score of texts without lines

    def score(self, lines: Lines, rows: int) -> np.ndarray:
        """Quality from 0 to 1 of each text of a slice."""
        good = forward_backward(with_neighbours(lines) @ self.weights, lines.row, self.stay)[0]
        return self.scale(weighted_bad_share(lines, good, rows), np.bincount(lines.row, minlength=rows) > 0)

    def scale(self, bad: np.ndarray, has_lines: np.ndarray) -> np.ndarray:
        return np.where(has_lines, _sigmoid(self.curve[0] * np.log(bad + 1e-3) + self.curve[1]), self.share)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def weighted_bad_share(lines: Lines, good: np.ndarray, rows: int) -> np.ndarray:
    total = np.bincount(lines.row, lines.length, rows)
    return np.bincount(lines.row, lines.length * (1 - good), rows) / np.maximum(total, 1)


def forward_backward(good: np.ndarray, row: np.ndarray, stay: np.ndarray) -> tuple[np.ndarray, ...]:
    """Marginals of chains that lie one after another.

    ``good`` holds each line's potential for the label good (bad has 0).
    Returns each line's probability of being good, those of this line and the
    next both being good and both bad, and the log of each chain's normaliser.
    All chains advance together, a line at a time.
    """
    if not len(good):
        return good, good, good, good
    first = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
    n = np.diff(np.append(first, len(row)))
    order = np.argsort(-n, kind="stable")
    first, active = first[order], np.searchsorted(-n[order], -np.arange(n.max()), "left")
    ahead, back = np.zeros((2, len(good))), np.zeros((2, len(good)))
    ahead[1] = good
    for t in range(1, len(active)):
        at = first[: active[t]] + t
        bad0, good0 = ahead[:, at - 1]
        ahead[0, at] = np.logaddexp(bad0 + stay[1], good0)
        ahead[1, at] = np.logaddexp(bad0, good0 + stay[0]) + good[at]
    for t in range(len(active) - 2, -1, -1):
        at = first[: active[t + 1]] + t
        bad1, good1 = back[0, at + 1], back[1, at + 1] + good[at + 1]
        back[0, at] = np.logaddexp(bad1 + stay[1], good1)
        back[1, at] = np.logaddexp(bad1, good1 + stay[0])
    norm = np.empty(len(first))
    norm[order] = np.logaddexp(*ahead[:, first + n[order] - 1])
    each = np.repeat(norm, n)
    both = np.zeros((2, len(good)))
    inner = np.flatnonzero(row[1:] == row[:-1])
    both[0, inner] = np.exp(ahead[1, inner] + stay[0] + good[inner + 1] + back[1, inner + 1] - each[inner])
    both[1, inner] = np.exp(ahead[0, inner] + stay[1] + back[0, inner + 1] - each[inner])
    return np.exp(ahead[1] + back[1] - each), both[0], both[1], norm


def train(lines: Lines, label: np.ndarray, steps: int = 400, rate: float = 0.08) -> QualityModel:
    """Fit the field to documents whose ``label`` is 1 (all lines good) or 0 (not
    all).  ``lines.row`` indexes ``label``; documents without lines only count for
    the share of good documents."""
    x = with_neighbours(lines).astype(np.float64)
    row, rows = lines.row, len(label)
    first = np.flatnonzero(np.append(True, row[1:] != row[:-1])) if len(row) else row
    y = label[row[first]]
    size = np.diff(np.append(first, len(row)))
    theta = np.zeros(x.shape[1] + 2)
    theta[-3] = 2.0
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1 if len(first) else 1):
        good = x @ theta[:-2]
        p, gg, bb, norm = forward_backward(good, row, theta[-2:])
        all_good = np.add.reduceat(good, first) + (size - 1) * theta[-2] - norm
        chance = np.minimum(np.exp(all_good), 1 - 1e-6)
        weight = np.where(y == 1, 1.0, -chance / (1 - chance))
        each = np.repeat(weight, size)
        inner = np.append(row[1:] == row[:-1], False)
        slope = np.concatenate([x.T @ (each * (1 - p)), [each @ (inner - gg), -(each @ bb)]]) / len(first) - 1e-4 * theta
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    model = QualityModel(theta[:-2], theta[-2:], np.array([-1.0, -3.0]), float(label.mean()) if rows else 0.5)
    if len(first) and 0 < y.mean() < 1:
        good = forward_backward(x @ model.weights, row, model.stay)[0]
        bad = np.log(weighted_bad_share(lines, good, rows)[row[first]] + 1e-3)
        z = np.stack([bad, np.ones_like(bad)], 1)
        for _ in range(50):  # Newton steps of a logistic regression
            q = _sigmoid(z @ model.curve)
            h = (z * (q * (1 - q) + 1e-6)[:, None]).T @ z + 1e-2 * np.eye(2)
            model.curve = model.curve + np.linalg.solve(h, z.T @ (y - q) - 1e-2 * model.curve)
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = 6000) -> QualityModel:
    """Train on at most ``sample`` labelled documents, those that come first in a
    hashed order of ids.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality``
    (0 or 1; null labels don't count).  Only line features reach the driver.
    """
    limit_python_batches(docs.sparkSession)
    chosen = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in text_slices(batch.column("text")):
                lines = line_features(text)
                cut = np.searchsorted(lines.row, np.arange(text.rows + 1))
                each = [lines.features[a:b].tobytes() for a, b in zip(cut, cut[1:], strict=False)]
                length = [lines.length[a:b].astype(np.int64).tobytes() for a, b in zip(cut, cut[1:], strict=False)]
                quality = batch.column("quality").slice(text.first, text.rows)
                yield pa.RecordBatch.from_arrays([quality, pa.array(each), pa.array(length)], ["quality", "features", "length"])

    found = (
        docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", F.col("quality").cast("int").alias("quality"))), "doc_id")
        .select("text", "quality").mapInArrow(scan, "quality int, features binary, length binary").toPandas()
    )
    features = [np.frombuffer(x, np.float32).reshape(-1, FEATURES) for x in found["features"]]
    row = np.repeat(np.arange(len(found)), [len(x) for x in features])
    length = np.frombuffer(b"".join(map(bytes, found["length"])), np.int64)
    lines = Lines(row, length, np.concatenate([np.zeros((0, FEATURES), np.float32), *features]))
    return train(lines, found["quality"].to_numpy(np.float64))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality_score``, from 0 to 1, to documents with a ``text`` column.

    Null, empty and blank-line texts get the share of good documents in training.
    All columns and rows are kept.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in text_slices(batch.column("text")):
                part = batch.slice(text.first, text.rows)
                score = pa.array(model.score(line_features(text), text.rows))
                yield pa.RecordBatch.from_arrays([*part.columns, score], [*part.schema.names, "quality_score"])

    limit_python_batches(docs.sparkSession)
    docs = docs.drop("quality_score")
    return docs.mapInArrow(scan, T.StructType([*docs.schema, T.StructField("quality_score", T.DoubleType())]))
