"""Each stage of the corpus pipeline on documents with odd rows.  Texts are made up."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline
from wintally.session import new_run_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng, n):
    return " ".join("".join(rng.choice("abcdefghijé") for _ in range(rng.randint(2, 7))) for _ in range(n))


def stored(spark, rows, columns=SCHEMA):
    path = new_run_dir(spark, "pipeline-test")
    spark.createDataFrame(rows, columns).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def rng():
    return random.Random(31)


def listed(docs):
    return sorted(((r["doc_id"], r["text"]) for r in docs.collect()), key=str)


def test_one_of_near_duplicates_stays(spark, rng):
    a, b, c = (sentence(rng, 60) for _ in range(3))
    odd = [(None, sentence(rng, 30)), (None, None), (7, None), (8, ""), (9, "x")]
    rows = [(1, a), (2, a + " end"), (5, b), (5, c), (6, c), (4, b), (4, b), *odd]
    docs = stored(spark, [(i, t, "en", None, 1) for i, t in rows])
    left = listed(pipeline.keep_one_of_near_duplicates(spark, docs, ""))
    assert [t for _, t in left].count(b) == [t for _, t in left].count(c) == 1
    assert (1, a) in left and (2, a + " end") not in left and all(x in left for x in odd)


def test_only_repeated_passages_are_cut(spark, rng):
    shared, alone = sentence(rng, 60), sentence(rng, 50)
    rows = [(1, f"x {shared} y"), (2, f"� {sentence(rng, 9)}#{shared}#�"), (3, alone), (3, sentence(rng, 40)), (4, None), (5, ""), (None, "no id")]
    # Equal last bytes of different characters: the cut starts inside of one.
    tail = "b" * 49
    rows += [(10, "é" + tail), (11, "ǩ" + tail + "c")]
    docs = stored(spark, [(i, t, "en", "s", 7) for i, t in rows])
    got = pipeline.cut_repeated_passages(spark, docs, "")
    assert got.columns == docs.columns
    texts = listed(got)
    assert (2, rows[1][1].replace(shared, "")) in texts and (11, "c") in texts
    assert all(row in texts for row in (*rows[:1], *rows[2:8]))
    assert {r["doc_id"]: r["n_chars"] for r in got.collect()}[11] == 1


def test_leaks_go_and_clean_documents_stay(spark, rng):
    item = sentence(rng, 40)
    rows = [(1, f"{sentence(rng, 9)} {item}"), (1, sentence(rng, 30)), (2, None), (None, sentence(rng, 20)), (3, item.split()[0])]
    folder = new_run_dir(spark, "pipeline-items")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = stored(spark, [(i, t, "en", "s", 7) for i, t in rows])
    assert listed(pipeline.drop_benchmark_leaks(spark, docs, folder)) == sorted(rows[1:], key=str)


def test_bad_quality_goes(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    kept = pipeline.keep_good_quality(spark, docs, sf001)
    assert kept.columns == docs.columns
    ids = {r["doc_id"] for r in kept.select("doc_id").collect()}
    assert sum((i in ids) == bool(q) for i, q in labels.items()) >= 0.95 * len(labels)


def test_last_stage_encodes_every_document(spark, rng):
    docs = stored(spark, [(1, "a b", "en", "s", 3), (2, None, None, None, None), (2, "", "en", "s", 0)])
    got = pipeline.encode_text(spark, docs, "").collect()
    assert len(got) == 3 and {r["text"]: bool(r["piece_ids"]) for r in got} == {"a b": True, None: False, "": False}
