"""Vocabulary files of the SentencePiece format, and what both operators that read
them share: the normaliser, safe places to cut a text, and the merge order."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

BLANK = "▁"  # stands for a space in pieces
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
MEMO_ENTRIES, MEMO_CHARS = 600_000, 40


def model_bytes(path: str | None = None) -> bytes:
    """Read a model file, by default piece_bpe_32k.model of the folder that the
    environment variable TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def _fields(data: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """Numbers and values of the fields of a protocol buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        tag = varint()
        kind = tag & 7
        if kind == 0:
            yield tag >> 3, varint()
            continue
        size = varint() if kind == 2 else {1: 8, 5: 4}[kind]
        value = data[at : at + size]
        at += size
        yield tag >> 3, struct.unpack("<f", value)[0] if kind == 5 else value


@dataclass
class PieceModel:
    pieces: list[str] = field(default_factory=list)
    scores: list[float] = field(default_factory=list)
    kinds: list[int] = field(default_factory=list)
    algorithm: int = UNIGRAM
    byte_fallback: bool = False
    add_prefix: bool = True
    trim_blanks: bool = True

    @classmethod
    def parse(cls, data: bytes) -> PieceModel:
        model, trainer, rules = cls(), {}, {}
        for number, value in _fields(data):
            if number == 1:
                piece = dict(_fields(value))
                model.pieces.append(piece[1].decode())
                model.scores.append(piece.get(2, 0.0))
                model.kinds.append(piece.get(3, NORMAL))
            elif number == 2:
                trainer.update(_fields(value))
            elif number == 3:
                rules.update(_fields(value))
        model.algorithm = trainer.get(3, UNIGRAM)
        model.byte_fallback = bool(trainer.get(35, 0))
        model.add_prefix, model.trim_blanks = bool(rules.get(3, 1)), bool(rules.get(4, 1))
        if trainer.get(24, 0):
            raise ValueError("models that mark spaces at the end of words are not supported")
        if rules.get(2):
            raise ValueError("models with a character map are not supported; normalise the text first")
        if model.algorithm not in (UNIGRAM, BPE):
            raise ValueError("only unigram and BPE models are supported")
        if USER_DEFINED in model.kinds:
            raise ValueError("models with user-defined pieces are not supported")
        return model

    def __post_init__(self) -> None:
        self.apart = Memo(lambda pair: self._stays_apart(*pair))  # what follows() says, by pair
        self._edges: dict[int, tuple[list, list] | None] = {}

    def words(self) -> dict[str, int]:
        """Ids of the pieces that text can match."""
        return {p: i for i, (p, kind) in enumerate(zip(self.pieces, self.kinds, strict=True)) if kind == NORMAL}

    def byte_ids(self) -> list[int]:
        """Id of the piece of each byte value."""
        by_name = {p: i for i, (p, kind) in enumerate(zip(self.pieces, self.kinds, strict=True)) if kind == BYTE}
        return [by_name[f"<0x{b:02X}>"] for b in range(256)]

    def normalise(self, text: str) -> str:
        """Spaces become the blank mark; the model may trim them and put one first."""
        if self.trim_blanks:
            text = re.sub(" +", " ", text).strip(" ")
        if not text:
            return ""
        return (BLANK if self.add_prefix else "") + text.replace(" ", BLANK)

    def cutter(self) -> re.Pattern:
        """Matches the parts of a normalised text that can be encoded on their own,
        since no piece reaches over their bounds."""
        words = self.words()
        inner = re.compile(f"[^{BLANK}]{BLANK}")
        if any(inner.search(p) for p in words):
            return re.compile("(?s).+")
        if any("\n" in p for p in words):
            return re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")
        return re.compile(f"\n|{BLANK}*[^{BLANK}\n]+|{BLANK}+")

    def follows(self, left: int, right: int) -> bool:
        """Whether merging pairs in order of score leaves these two pieces as they
        are when they stand side by side; with -1 for ``left``, whether it makes the
        right one at all.  A sequence of pieces is what merging makes of a text
        exactly if this holds for all neighbours."""
        return self.apart[left, right]

    def _stays_apart(self, left: int, right: int) -> bool:
        """Replay the merges on both sides of the bound in order of score, and see
        whether a merge across the bound would ever come first."""
        before, after = self.edges(left) if left >= 0 else ([], []), self.edges(right)
        if before is None or after is None:
            return False
        if left < 0:
            return True
        ends, starts, scores = before[1], after[0], self._scores()
        i = j = 0
        while True:
            next_left = ends[i + 1][1] if i + 1 < len(ends) else float("-inf")
            next_right = starts[j + 1][1] if j + 1 < len(starts) else float("-inf")
            across = scores.get(ends[i][0] + starts[j][0])
            if across is not None and across > next_left and across >= next_right:
                return False
            if next_left == next_right == float("-inf"):
                return True
            if next_left >= next_right:
                i += 1
            else:
                j += 1

    def edges(self, number: int) -> tuple[list, list] | None:
        """The parts that stand first and last while merging makes this piece, each
        with the score of the merge; None if merging doesn't make it."""
        if number not in self._edges:
            scores, parts = self._scores(), list(self.pieces[number])
            first, last = [(parts[0], 0.0)], [(parts[-1], 0.0)]
            while len(parts) > 1:
                found = [(scores[pair], -i) for i in range(len(parts) - 1) if (pair := parts[i] + parts[i + 1]) in scores]
                if not found:
                    break
                score, at = max(found)
                parts[-at : 2 - at] = [parts[-at] + parts[1 - at]]
                if at == 0:
                    first.append((parts[0], score))
                if -at == len(parts) - 1:
                    last.append((parts[-1], score))
            self._edges[number] = (first, last) if len(parts) == 1 else None
        return self._edges[number]

    def _scores(self) -> dict[str, float]:
        if not hasattr(self, "_score_of"):
            self._score_of = {p: self.scores[i] for p, i in self.words().items()}
        return self._score_of


@lru_cache(maxsize=4)
def parsed(data: bytes) -> PieceModel:
    """The model of a file's bytes, parsed once in each Python process."""
    return PieceModel.parse(data)


class Memo(dict):
    """Remembers results for short parts of text, up to a bounded number."""

    def __init__(self, compute) -> None:
        self.compute = compute

    def __missing__(self, part: str):
        value = self.compute(part)
        if len(part) <= MEMO_CHARS:
            if len(self) >= MEMO_ENTRIES:
                self.clear()
            self[part] = value
        return value
