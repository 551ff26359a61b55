"""Token counts without token ids, by a Viterbi pass that carries counts.

An Aho-Corasick automaton lists the vocabulary pieces that end at each character.
For each position the pass keeps the best score that reaches it and the number of
pieces on that path, nothing else.

Ties follow the tokenizer: sums are 32-bit floats, and of equal ones the path
whose last piece starts first stands.  With a BPE vocabulary, a piece can extend a
path only if the merge order leaves it beside the path's last piece; that leaves
one path, so counts are those of the tokenizer for both kinds of model.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from wintally.llm.piece_model import BPE, Memo, model_bytes, parsed

UNKNOWN_PENALTY = 10.0  # below the least score, as the format defines


class TokenCounter:
    def __init__(self, data: bytes) -> None:
        self.model = model = parsed(data)
        self.ordered = model.algorithm == BPE
        self.automaton = ahocorasick.Automaton()
        words = model.words()
        for piece, number in words.items():
            self.automaton.add_word(piece, (len(piece), number, np.float32(model.scores[number])))
        self.automaton.make_automaton()
        self.single = {p for p in words if len(p) == 1}
        self.other = np.float32(min((model.scores[i] for i in words.values()), default=0.0) - UNKNOWN_PENALTY)
        self.parts = Memo(self.count_part)
        self.cut = model.cutter().findall

    def count(self, text: str) -> int:
        """Number of tokens of a text."""
        return sum(map(self.parts.__getitem__, self.cut(self.model.normalise(text))))

    def count_part(self, part: str) -> int:
        """Number of tokens of a part that no piece reaches beyond."""
        return self.count_merged(part) if self.ordered else self.count_best(part)

    def unknown_tokens(self, char: str, after_unknown: bool) -> int:
        """An unknown character gives its bytes, or one token with those next to it."""
        return len(char.encode("utf-8", "replace")) if self.model.byte_fallback else int(not after_unknown)

    def count_best(self, part: str) -> int:
        n = len(part)
        score, count, unknown = [None] * (n + 1), [0] * (n + 1), [False] * (n + 1)
        score[0] = np.float32(0)
        ends: list[list] = [[] for _ in range(n + 1)]
        for at, match in self.automaton.iter(part):
            ends[at + 1].append(match)
        for i in range(1, n + 1):
            if part[i - 1] not in self.single:
                ends[i].append((1, -1, self.other))
            for size, number, own in ends[i]:  # long pieces come first
                total = score[i - size] + own
                if score[i] is None or total > score[i]:
                    more = 1 if number >= 0 else self.unknown_tokens(part[i - 1], unknown[i - 1])
                    score[i], count[i], unknown[i] = total, count[i - size] + more, number < 0
        return count[n]

    def count_merged(self, part: str) -> int:
        n, follows = len(part), self.model.follows
        count, last = [0] * (n + 1), [None] * (n + 1)
        last[0], filled = -1, 0
        for at, (size, number, _) in self.automaton.iter(part):
            while filled <= at:
                self._pass_unknown(part, filled, count, last)
                filled += 1
            before = last[at + 1 - size]
            if last[at + 1] is None and before is not None and follows(before if before >= 0 else -1, number):
                last[at + 1], count[at + 1] = number, count[at + 1 - size] + 1
        for i in range(filled, n):
            self._pass_unknown(part, i, count, last)
        return count[n]

    def _pass_unknown(self, part: str, i: int, count: list, last: list) -> None:
        if part[i] not in self.single:
            count[i + 1], last[i + 1] = count[i] + self.unknown_tokens(part[i], last[i] == -2), -2


@lru_cache(maxsize=2)
def counter(data: bytes) -> TokenCounter:
    """The counter of a model file, built once in each Python process."""
    return TokenCounter(data)


def count_tokens(docs: DataFrame, model_path: str | None = None, text_column: str = "text") -> DataFrame:
    """Add ``n_tokens``, the number of tokens of the whole text, to every row.

    Null and empty texts have 0.  All columns and rows are kept; an existing column
    of that name is replaced.
    """
    data = model_bytes(model_path)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(data).count
        for batch in batches:
            n = pa.array([count(text.as_py() or "") for text in batch.column(text_column)], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, n], [*batch.schema.names, "n_tokens"])

    docs = docs.drop("n_tokens")
    return docs.mapInArrow(scan, T.StructType([*docs.schema, T.StructField("n_tokens", T.LongType())]))
