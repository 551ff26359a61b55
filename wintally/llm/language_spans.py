"""Language of texts, also mixed ones, by Viterbi decoding over words.

The script of a word narrows the languages it can be in.  Each word then has a
score for each language, the summed log probabilities of its runs of three bytes.
The best sequence of languages is found with a penalty for every switch, so that
spans of words get one language.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wintally.llm.textscan import LOWER, TextSlice, text_slices, words

UNDETERMINED = "und"
BINS = 1 << 16
SWITCH = 12.0
SCRIPTS = ("latin", "greek", "cyrillic", "armenian", "hebrew", "arabic", "indic", "other", "kana", "han", "hangul")
# The first code point of each range of scripts; a range ends where the next begins.
RANGES = [
    (0, "latin"), (0x370, "greek"), (0x400, "cyrillic"), (0x530, "armenian"), (0x590, "hebrew"), (0x600, "arabic"),
    (0x700, "other"), (0x750, "arabic"), (0x780, "other"), (0x860, "arabic"), (0x900, "indic"), (0x1000, "other"),
    (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x3005, "han"),
    (0x3031, "kana"), (0x3105, "other"), (0x3131, "hangul"), (0x31A0, "other"), (0x31F0, "kana"), (0x3400, "han"),
    (0xA000, "other"), (0xA960, "hangul"), (0xA980, "other"), (0xAC00, "hangul"), (0xF900, "han"), (0xFB00, "latin"),
    (0xFB13, "armenian"), (0xFB1D, "hebrew"), (0xFB50, "arabic"), (0xFF21, "latin"), (0xFF66, "kana"),
    (0xFFA0, "hangul"), (0x10000, "other"), (0x20000, "han"), (0x40000, "other"),
]


@cache
def _scripts() -> np.ndarray:
    """The script of each code point, from 1; 0 for all that Unicode does not class
    as letters."""
    starts = [start for start, _ in RANGES]
    numbers = np.array([SCRIPTS.index(name) + 1 for _, name in RANGES], np.int16)
    table = np.repeat(numbers, np.diff([*starts, sys.maxunicode + 1]))
    table[[unicodedata.category(chr(i))[0] != "L" for i in range(len(table))]] = 0
    return table


def _letters(data: np.ndarray) -> np.ndarray:
    """The script at the first byte of each letter of UTF-8 text, 0 at other bytes."""
    table = _scripts()
    kind = np.where(data < 128, table[data], 0)
    for size, least, end in ((2, 0xC0, 0xE0), (3, 0xE0, 0xF0), (4, 0xF0, 0xF8)):
        at = np.flatnonzero((data >= least) & (data < end))
        at = at[at <= len(data) - size]
        point = data[at].astype(np.int64) - least
        for i in range(1, size):
            point = point << 6 | data[at + i] & 63
        kind[at] = table[np.minimum(point, sys.maxunicode)]
    return kind


@dataclass
class LetterWords:
    """Words that have letters: row, length in bytes, script, and the bins of their
    three-byte runs one after another, ``runs`` for each word."""

    row: np.ndarray
    start: np.ndarray
    size: np.ndarray
    script: np.ndarray
    first: np.ndarray
    bins: np.ndarray


def letter_words(text: TextSlice) -> LetterWords:
    found = words(text)
    kind = _letters(text.data)
    if not len(found.row):
        none = np.zeros(0, np.int64)
        return LetterWords(*[none] * 6)
    # The script of a word is the highest in it, so that a Latin letter or two don't hide another script.
    size = found.end - found.start
    first = np.cumsum(size) - size
    at = np.arange(size.sum()) - np.repeat(first - found.start, size)
    script = np.maximum.reduceat(kind[at], first)
    keep = script > 0
    row, start, size, script = found.row[keep], found.start[keep], size[keep], script[keep]
    first = np.cumsum(size) - size
    at = np.arange(size.sum()) - np.repeat(first - start, size)
    # Runs are taken with a blank before and after the word.
    low = LOWER[text.data].astype(np.uint32)
    here, before, after = low[at], low[np.maximum(at - 1, 0)], low[np.minimum(at + 1, len(low) - 1)]
    before[first], after[first + size - 1] = 32, 32
    bins = ((before * np.uint32(0x9E3779B1) ^ here * np.uint32(0x85EBCA77) ^ after * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F)) >> np.uint32(16)
    return LetterWords(row, start, size, script, first, bins.astype(np.int64))


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # bins x languages, log probabilities
    scripts: np.ndarray  # scripts x languages, 0 where seen, else a large negative number

    def decode(self, found: LetterWords, switch: float = SWITCH) -> np.ndarray:
        """The language of each word.  All texts advance together, a word at a time."""
        if not len(found.row) or not self.languages:
            return np.zeros(len(found.row), np.int64)
        each = np.add.reduceat(self.scores[found.bins], found.first) + self.scripts[found.script]
        first = np.flatnonzero(np.append(True, found.row[1:] != found.row[:-1]))
        n = np.diff(np.append(first, len(found.row)))
        order = np.argsort(-n, kind="stable")
        first, n = first[order], n[order]
        active = np.searchsorted(-n, -np.arange(n.max()), "left")
        came = np.zeros((len(each), len(self.languages)), np.int16)
        best = each[first]
        ends = np.zeros(len(first), np.int64)
        own = np.arange(len(self.languages), dtype=np.int16)
        for t in range(1, len(active) + 1):
            k = active[t] if t < len(active) else 0
            ends[k : len(best)] = best[k:].argmax(1)
            if not k:
                break
            best, at = best[:k], first[:k] + t
            top = best.argmax(1)
            leave = best[np.arange(k), top][:, None] - switch
            stay = best >= leave
            came[at] = np.where(stay, own, top[:, None])
            best = np.where(stay, best, leave) + each[at]
        path = np.zeros(len(each), np.int64)
        path[first + n - 1] = ends
        for t in range(len(active) - 1, 0, -1):
            at = first[: active[t]] + t
            path[at - 1] = came[at, path[at]]
        return path


def fit_languages(docs: DataFrame, sample: int = 8000) -> LanguageModel:
    """Learn from at most ``sample`` documents, those that come first in a hashed
    order of ids, with ``doc_id``, ``text`` and a non-null ``lang``.

    Tasks count runs of bytes for each language; the driver gets the counts only.
    """
    chosen = docs.where("lang is not null and text is not null").select("doc_id", "lang")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "lang").limit(sample).distinct()
    texts = docs.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            names = batch.column("lang").to_numpy(zero_copy_only=False)
            for text in text_slices(batch.column("text")):
                found = letter_words(text)
                own = names[text.first + found.row]
                for name in set(own):
                    held = counts.setdefault(name, np.zeros(BINS + len(SCRIPTS) + 1, np.int64))
                    mine = own == name
                    held[:BINS] += np.bincount(found.bins[np.repeat(mine, found.size)], minlength=BINS)
                    held[BINS:] += np.bincount(found.script[mine], minlength=len(SCRIPTS) + 1)
        for name, held in counts.items():
            at = np.flatnonzero(held)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at)), pa.array(at), pa.array(held[at])], ["lang", "bin", "n"])

    counted = texts.select("lang", "text").mapInArrow(scan, "lang string, bin long, n long")
    found = counted.groupBy("lang", "bin").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(found["lang"].unique())
    table = np.zeros((BINS + len(SCRIPTS) + 1, len(languages)))
    table[found["bin"], [languages.index(x) for x in found["lang"]]] = found["n"]
    runs, scripts = table[:BINS] + 0.5, table[BINS:]
    known = scripts / np.maximum(scripts.sum(0), 1) >= 1e-3
    known |= ~known.any(1, keepdims=True)  # a script that no language uses leaves all of them
    return LanguageModel(languages, np.log(runs / runs.sum(0)).astype(np.float32), np.where(known, 0, -1e4).astype(np.float32))


def label_languages(docs: DataFrame, model: LanguageModel, switch: float = SWITCH) -> DataFrame:
    """Add ``language``, ``language_score`` and ``language_spans`` to documents with
    a ``text`` column.

    Spans are maximal runs of words in one language: its name, the first byte and
    the number of letters' bytes.  The language with most bytes is the text's (ties
    go to the first by name), and the score its share.  Null texts and those without
    a letter are ``und`` with score 0 and no spans.  Columns and rows are kept.
    """
    names = np.array([*model.languages, UNDETERMINED], object)
    span = pa.struct([("language", pa.string()), ("start", pa.int64()), ("size", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in text_slices(batch.column("text"), 6_000_000):
                found = letter_words(text)
                path = model.decode(found, switch)
                k = len(names)
                share = np.bincount(found.row * k + path, found.size, text.rows * k).reshape(-1, k)
                total = share.sum(1)
                top = np.where(total > 0, share.argmax(1), k - 1)
                score = share[np.arange(text.rows), top] / np.maximum(total, 1)
                new = np.flatnonzero(np.append(True, (path[1:] != path[:-1]) | (found.row[1:] != found.row[:-1]))) if len(path) else path
                size = np.add.reduceat(found.size, new) if len(new) else new
                parts = [pa.array(names[path[new]], pa.string()), pa.array(found.start[new] - text.offsets[found.row[new]]), pa.array(size)]
                ends = np.searchsorted(found.row[new], np.arange(text.rows + 1)).astype(np.int32)
                spans = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(parts, fields=list(span)))
                part = batch.slice(text.first, text.rows)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(names[top], pa.string()), pa.array(score), spans],
                    [*part.schema.names, "language", "language_score", "language_spans"],
                )

    docs = docs.drop("language", "language_score", "language_spans")
    more = "language string, language_score double, language_spans array<struct<language: string, start: long, size: long>>"
    return docs.mapInArrow(scan, T.StructType([*docs.schema, *T.StructType.fromDDL(more)]))
