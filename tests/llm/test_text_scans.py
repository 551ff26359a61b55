"""How much memory and work the scans of texts take."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from wintally.llm import near_duplicates
from wintally.llm.line_quality import QualityModel, score_quality
from wintally.llm.piece_codec import PieceTransducer
from wintally.llm.piece_model import model_bytes
from wintally.llm.repeated_text import runs
from wintally.llm.textscan import text_slices
from wintally.session import ARROW_LIMIT


def test_sets_take_little_memory_beside_their_texts():
    """Three megabytes of text are hashed in slices, not at once."""
    rng = np.random.default_rng(5)
    column = pa.array([" ".join(map(str, rng.integers(0, 10**6, 150))) for _ in range(3000)])
    tracemalloc.start()
    try:
        assert sum(len(hashes) > 0 for hashes in near_duplicates._sets(column, 5)) == 3000
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 20e6


def test_runs_take_little_memory_beside_their_texts():
    """Five megabytes of text are hashed in parts, and every part's places count from the slice's start."""
    rng = np.random.default_rng(6)
    column = pa.array([" ".join(map(str, rng.integers(0, 10**6, 250))) for _ in range(3000)])
    (text,) = text_slices(column, 6_000_000)
    tracemalloc.start()
    try:
        row, start, n, gram = runs(text, 50)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 60e6
    last = runs(next(text_slices(column.slice(2999))), 50)
    mine = row == 2999
    assert (start[mine] - text.offsets[2999]).tolist() == last[1].tolist()
    assert n[mine].tolist() == last[2].tolist() and gram[mine].tolist() == last[3].tolist()


def test_long_texts_reach_python_in_small_batches(spark):
    """5,000 texts of 4 kB are 20 MB, and fewer rows than Spark puts into a batch."""
    docs = spark.range(0, 5000, 1, 1).selectExpr("id as doc_id", "repeat('text', 1000) as text")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    before = spark.conf.getAll.get(ARROW_LIMIT)
    spark.conf.unset(ARROW_LIMIT)
    try:
        score_quality(docs, QualityModel(np.zeros(31), np.zeros(2), np.zeros(2), 0.5))
        found = [r["size"] for r in docs.mapInArrow(sizes, "size long").collect()]
        assert sum(found) > 20e6 and max(found) < 7e6
        spark.conf.set(ARROW_LIMIT, "1m")
        score_quality(docs, QualityModel(np.zeros(31), np.zeros(2), np.zeros(2), 0.5))
        assert spark.conf.get(ARROW_LIMIT) == "1m"
    finally:
        spark.conf.unset(ARROW_LIMIT)
        if before is not None:
            spark.conf.set(ARROW_LIMIT, before)


def test_path_search_stops_at_the_end_of_a_part():
    fst, places = PieceTransducer(model_bytes(None)), []
    matches = fst.matches
    fst.matches = lambda part, at: places.append(at) or matches(part, at)
    assert fst.decode(np.array(fst.shortest_path("▁running"))) == "running" and max(places) < len("▁running")
