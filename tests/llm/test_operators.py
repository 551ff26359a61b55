"""Corpus operators against plain-Python versions, exact round trips and held-out labels.

Texts are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import struct

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from wintally.llm import contamination, queries
from wintally.llm.contamination import find_contamination
from wintally.llm.language_spans import fit_languages, label_languages
from wintally.llm.line_quality import fit_quality, forward_backward, score_quality
from wintally.llm.near_duplicates import near_duplicates
from wintally.llm.neighbour_graph import build_graph, search_graph
from wintally.llm.packing import best_fit, pack_tokens, read_packed, write_packed
from wintally.llm.piece_codec import PieceTransducer, decode_pieces, encode_pieces
from wintally.llm.piece_model import PieceModel, model_bytes
from wintally.llm.repeated_text import MetRuns, SuffixLevels, _contexts, _grams, remove_repeated_text, shared_grams
from wintally.llm.staging import Staging, components
from wintally.llm.token_counts import TokenCounter, count_tokens
from wintally.llm.warc import read_archives, write_archives
from wintally.session import new_run_dir

ODD = [None, "", " \n\t ", "a", "É\x00ß 😀\r\nx", "x" * 5000, "w " * 30000]


def sentence(rng, n):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    base = [sentence(rng, rng.randint(5, 120)) for _ in range(60)]
    for text in base[:20]:
        for _ in range(4):
            words = text.split()
            for _ in range(rng.randint(0, max(1, len(words) // 12))):
                words[rng.randrange(len(words))] = "edited"
            base.append(" ".join(words))
    shared = sentence(rng, 25)
    base += [f"{sentence(rng, 20)} {shared} {sentence(rng, 9)}" for _ in range(10)] + base[:5] + ODD
    rng.shuffle(base)
    return base


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i * 3, text, "x", 1) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, label int").repartition(5)


def shingle_set(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


@pytest.mark.parametrize("k", [2, 5])
def test_near_duplicates_match_all_pairs(docs, texts, k):
    sets = [shingle_set(t, k) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    got = {r["doc_id"]: r for r in near_duplicates(docs, shingle_words=k).collect()}
    for i, own in enumerate(sets):
        row = got[3 * i]
        assert (row["n_shingles"], row["component_id"], row["kept"]) == (len(own), 3 * group[i], group[i] == i)


def test_components_of_a_long_chain(spark):
    edges = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    edges = edges.union(spark.createDataFrame([(900, 901)], "a long, b long"))
    got = {r["node"]: r["component"] for r in components(edges, Staging(spark, "chain")).collect()}
    assert got == {**dict.fromkeys(range(201), 0), 900: 900, 901: 900}


def test_repeated_text_matches_a_scan(docs, texts):
    seen, want = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        strings = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = np.zeros(len(data) + 1, bool)
        for k, string in enumerate(strings):
            if string in seen:
                gone[k : k + 50] = True
        seen.update(strings)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        want[3 * i] = (len(data), int(gone.sum()), int((gone[:-1] & ~np.append(False, gone[:-2])).sum()) if data else 0, hashlib.sha256(kept).hexdigest())
    got = remove_repeated_text(docs).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in got} == want


def test_passages_held_twice_are_cut_twice(spark):
    rng = random.Random(6)
    shared = sentence(rng, 40)
    rows = [(i, sentence(rng, 60)) for i in range(40)]
    rows[2] = (2, f"{sentence(rng, 9)} {shared} {sentence(rng, 9)}")
    rows[38] = (38, f"{sentence(rng, 9)}#{shared}#{sentence(rng, 30)}#{shared}#{sentence(rng, 9)}#{shared}#")
    got = {r["doc_id"]: r for r in remove_repeated_text(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[38]["n_spans"], got[38]["n_removed"]) == (3, 3 * len(shared))
    assert got[38]["kept"].decode() == rows[38][1].replace(shared, "")
    assert sum(r["n_removed"] for r in got.values()) == 3 * len(shared)


def test_tasks_settle_runs_that_they_met_before():
    met = MetRuns()
    contents = np.array([b"a\1", b"b\1", b"a\1", b"a\1", b"a\2"])
    assert met.later(contents, np.array([5, 1, 3, 3, 9])).tolist() == [True, False, False, False, False]
    assert met.later(contents, np.array([4, 0, 3, 2, 8])).tolist() == [True, False, True, False, False]


def test_of_a_passage_in_every_document_only_the_edges_are_dealt_out(spark):
    rng = random.Random(14)
    shared = sentence(rng, 40)
    rows = [(i, f"{sentence(rng, 4)}#{shared}#{sentence(rng, 4)}") for i in range(3000)]
    docs = spark.createDataFrame(rows, "id long, text string").repartition(4)
    packed = _grams(docs.withColumn("text", F.col("text").cast("binary")), 50, 12)
    grams = shared_grams(packed, 12).groupBy("id").agg(F.collect_list("gram").alias("grams"))
    dealt = _contexts(docs.withColumn("text", F.col("text").cast("binary")).join(grams, "id"), 50, 12, [])
    sent = dealt.where("turn >= 0").agg(F.sum(F.octet_length("ids") / 8)).first()[0]
    assert sent < 2.3 * 3000
    got = remove_repeated_text(docs, id_column="id").where("id > 0 and n_removed >= %d" % len(shared))
    assert got.count() == 2999


def test_suffix_levels_shrink_geometrically():
    levels = SuffixLevels()
    for i in range(64):
        levels.add(np.array([b"%04d" % i]))
    assert len(levels.levels) <= 7 and levels.contains(np.array([b"0000", b"0063", b"0064"])).tolist() == [True, True, False]


def test_edited_benchmark_items_are_found(spark, docs, texts):
    rng = random.Random(9)
    item = sentence(rng, 40)
    edited = item.split()
    edited[7], edited[20] = "other", "words here"
    more = spark.createDataFrame([(10_000, f"{texts[0]} {item.upper()} end"), (10_001, " ".join(edited))], "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "two words"), (1, item)], "item_id long, text string")
    got = find_contamination(docs.select("doc_id", "text").union(more), items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == {(10_000, 1), (10_001, 1)}


def test_edited_items_are_found_however_many_documents_copy_them(spark):
    rng = random.Random(12)
    item = sentence(rng, 38)
    edited = item.split()
    for place in (5, 12, 19, 26, 33):
        edited[place] = "other"
    rows = [(i, f"{sentence(rng, 30)} {' '.join(edited)} {sentence(rng, 30)}") for i in range(40)]
    rows += [(i, f"{sentence(rng, 30)} {' '.join(item.split()[:6])} {sentence(rng, 30)}") for i in range(40, 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = find_contamination(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert {r["doc_id"] for r in got} == set(range(40)) and {round(r["score"] * 38) for r in got} == {28}


def best_alignment(left, right):
    """Smith-Waterman, cell by cell: 1 for equal words, -1 for all else."""
    above, best = [0] * (len(right) + 1), 0
    for x in left:
        row = [0]
        for j, y in enumerate(right):
            row.append(max(0, above[j] + (1 if x == y else -1), above[j + 1] - 1, row[j] - 1))
        above, best = row, max(best, *row)
    return best


def test_leak_scores_match_plain_alignment(spark):
    """Every item starts alike, and so do most documents, so those seeds are common."""
    rng = random.Random(31)
    opening = "which of the following statements is true of"
    items = [f"{opening} {sentence(rng, rng.randint(12, 45))}" for _ in range(70)]
    rows = []
    for i in range(120):
        copy = rng.choice(items).split()
        for _ in range(rng.randint(0, len(copy) // 4)):
            at = rng.randrange(len(copy))
            copy[at : at + rng.randint(0, 2)] = sentence(rng, rng.randint(0, 2)).split()
        middle = " ".join(copy) if i % 2 else f"{sentence(rng, 3)} {opening} {sentence(rng, 20)}"
        rows.append((i, f"{sentence(rng, rng.randint(0, 30))} {middle} {sentence(rng, rng.randint(0, 30))}"))
    got = find_contamination(
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame(list(enumerate(items)), "item_id long, text string"),
    ).collect()
    want = {}
    for i, text in rows:
        for k, item in enumerate(items):
            score = best_alignment(text.split(), item.split()) / len(item.split())
            if score >= 0.5:
                want[i, k] = score
    assert len(want) > 30 and {(r["doc_id"], r["item_id"]): r["score"] for r in got} == pytest.approx(want)


def test_many_differently_edited_copies_are_found(spark):
    """Thousands of copies, each with edits of its own, do not make an item's seeds common."""
    rng = random.Random(8)
    item = sentence(rng, 40).split()
    rows = []
    for i in range(3000):
        copy = list(item)
        for at in rng.sample(range(40), 5):
            copy[at] = f"edit{i}"
        rows.append((i, f"{sentence(rng, 5)} {' '.join(copy)} {sentence(rng, 5)}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    assert find_contamination(docs, items).select("doc_id").distinct().count() == 3000


def test_only_documents_with_an_items_words_are_joined(spark, monkeypatch):
    """Hardly a place is taken for a seed by mistake, and texts without one are dropped where they are read."""
    rng = random.Random(14)
    items = [sentence(rng, 40) for _ in range(50)]
    rows = [(i, f"{sentence(rng, 200)} {items[i // 100] if i % 100 == 0 else ''}") for i in range(1000)]
    joined = {}
    for name, rows_of in (("joining_seeds", lambda items, places: places), ("passages", lambda docs, spans: docs)):
        def counted(*tables, name=name, rows_of=rows_of, plain=getattr(contamination, name)):
            joined[name] = rows_of(*tables).count()
            return plain(*tables)

        monkeypatch.setattr(contamination, name, counted)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = find_contamination(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == {(i * 100, i) for i in range(10)}
    assert 370 <= joined["joining_seeds"] < 1000 and 10 <= joined["passages"] < 20


def test_leaks_in_repeated_and_missing_documents(spark):
    """An id with several texts counts once, with its best score; rows without id or text match nothing."""
    rng = random.Random(15)
    item, more = sentence(rng, 30), sentence(rng, 50)
    part = " ".join(item.split()[:20])
    rows = [(1, f"{more} {part}"), (1, f"{more} {item}"), (1, more), (2, part), (2, part), (3, part), (None, item), (4, None), (5, ""), (6, more)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = find_contamination(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["item_id"], round(r["score"] * 30)) for r in got) == [(1, 7, 30), (2, 7, 20), (3, 7, 20)]


def message(number: int, data: bytes) -> bytes:
    return bytes([number << 3 | 2, len(data)]) + data


def unigram(data: bytes) -> bytes:
    """The vocabulary as a unigram model, with made-up log probabilities."""
    model, out = PieceModel.parse(data), b""
    for i, (piece, kind) in enumerate(zip(model.pieces, model.kinds)):
        score = struct.pack("<f", -np.log(i + 10) - i % 7 / 8)
        out += message(1, message(1, piece.encode()) + b"\x15" + score + bytes([3 << 3, kind]))
    trainer = bytes([3 << 3, 1]) + b"\x98\x02\x01"  # unigram, byte fallback
    return out + message(2, trainer) + message(3, message(1, b"identity") + bytes([3 << 3, 1, 4 << 3, 0]))


def test_piece_ids_and_counts_are_those_of_the_library(spark, docs, texts):
    data = model_bytes()
    library = sentencepiece.SentencePieceProcessor(model_proto=data)
    encoded = encode_pieces(docs)
    got = {r["doc_id"]: r for r in decode_pieces(count_tokens(encoded)).collect()}
    for i, text in enumerate(texts):
        row = got[3 * i]
        assert row["piece_text"] == text and row["id"] == "x"
        assert row["piece_ids"] == (None if text is None else library.encode(text))
        assert row["n_tokens"] == len(row["piece_ids"] or [])
    best = unigram(data)
    library, codec, counter = sentencepiece.SentencePieceProcessor(model_proto=best), PieceTransducer(best), TokenCounter(best)
    # Word by word: in longer texts, the rounding of the running sum can decide between equal paths.
    for text in {word for t in texts for word in (t or "").split(" ")}:
        ids = library.encode(text)
        assert np.frombuffer(codec.encode(text), np.int32).tolist() == ids and counter.count(text) == len(ids)


def test_documents_come_back_from_their_pieces(spark, data_root):
    got = queries.document_piece_ids(spark, os.path.join(data_root, "odd")).collect()
    assert got and all(r["lossless"] for r in got)


def test_packed_files_hold_the_sequences(spark, docs):
    packed = pack_tokens(docs, length=128).cache()
    folder = new_run_dir(spark, "packed-test")
    write_packed(packed, folder)
    back = read_packed(spark, folder)
    assert back.columns == packed.columns and back.count() == packed.count()
    assert sorted(map(str, back.collect())) == sorted(map(str, packed.collect()))
    write_packed(packed.limit(0), f"{folder}/empty")
    assert read_packed(spark, f"{folder}/empty").count() == 0


def test_packing_loses_no_token(docs, texts):
    import tiktoken

    from wintally.llm.packing import _encoding

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        encoding: tiktoken.Encoding = _encoding(file.read())
    back = {}
    for row in pack_tokens(docs, length=256).collect():
        ids = np.frombuffer(row["token_ids"], "<u2")
        assert len(ids) == 256 and row["segment_ends"][-1] == row["n_tokens"] and row["position_resets"] == row["segment_ends"][:-1]
        for doc, at, a, b in zip(row["doc_ids"], row["doc_offsets"], row["segment_ends"], row["segment_ends"][1:]):
            back.setdefault(doc, {})[at] = ids[a:b].tolist()
    for i, text in enumerate(texts):
        assert sum((x for _, x in sorted(back.get(3 * i, {}).items())), []) == encoding.encode_ordinary(text or "")


def test_best_fit_decreasing():
    sizes = np.array([5, 7, 3, 2, 10, 4, 8, 1])
    room, rows = [], []
    for piece in np.argsort(-sizes, kind="stable"):
        fits = [r for r in range(len(room)) if room[r] >= sizes[piece]]
        if not fits:
            room.append(10), rows.append([])
            fits = [len(room) - 1]
        best = min(fits, key=lambda r: room[r])
        room[best] -= sizes[piece]
        rows[best].append(piece)
    assert sorted(sizes[r].sum() for r in best_fit(sizes, 10)) == sorted(sizes[r].sum() for r in rows)


def test_archives_keep_every_page(spark):
    big = "0é\x1f" * 6_000_000
    pages = [(1, "http://a/ b", "<p>"), (2, None, "same"), (3, "u", "same"), (4, "u", None), (5, "u", ""), (6, "u", big)]
    folder = f"{new_run_dir(spark, 'archives')}/warc"
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2), folder)
    tasks = read_archives(spark, folder, range_bytes=100).select("file", F.spark_partition_id().alias("task")).distinct()
    assert tasks.groupBy("file").count().agg(F.max("count")).first()[0] > 1  # tasks share an archive
    got = {int(r["record_id"].split(":")[-1]): r for r in read_archives(spark, folder, range_bytes=100).where("file is not null").collect()}
    assert len(got) == 6 and got[3]["refers_to"] == "urn:page:2" and got[5]["record_type"] == "revisit"
    assert got[6]["payload"] == big.encode() and got[3]["payload_bytes"] == 4 and got[1]["target_uri"] == "http://a/%20b"


def test_archived_pages_match_plain_python(spark, data_root):
    folder = os.path.join(data_root, "odd")
    pages = {r["page_id"]: (r["html"] or "").encode() for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    first = {}
    for page_id in sorted(pages):
        first.setdefault(pages[page_id], page_id)
    want = set()
    for page_id, payload in pages.items():
        original = first[payload]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        again = original != page_id
        want.add((page_id, len(payload), digest, "revisit" if again else "response", original if again else None))
    assert set(map(tuple, queries.archived_pages(spark, folder).collect())) == want


def test_search_finds_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(600, 12))
    x[100:200] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 12), (902, [float("nan")] * 12)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = search_graph(build_graph(vectors), vectors.where("vec_id % 50 = 0")).collect()
    right = 0
    for q in range(0, 600, 50):
        apart = np.sqrt(((x - x[q]) ** 2).sum(1))
        apart[q] = np.inf
        own = sorted((r for r in got if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11)) and np.allclose([r["score"] for r in own], apart[[r["vec_id"] for r in own]])
        right += len({r["vec_id"] for r in own} & set(np.lexsort((np.arange(600), apart))[:10].tolist()))
    assert right >= 0.9 * 120


def edge_recall(graph, x, n):
    """Share of each vector's n nearest others that its list in the graph has."""
    apart = ((x[:, None] - x) ** 2).sum(2)
    np.fill_diagonal(apart, np.inf)
    near = np.argsort(apart, axis=1)[:, :n]
    known = {(r["node"], r["other"]) for r in graph.edges.collect()}
    return np.mean([(i, j) in known for i, row in enumerate(near.tolist()) for j in row])


def test_one_large_vector_leaves_the_graph_as_it_is(spark):
    x = np.random.default_rng(3).normal(size=(900, 12))
    x[5, 3] = 1e9
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    assert edge_recall(build_graph(vectors), x, 10) > 0.95


@pytest.mark.parametrize(("most", "block"), [(1024, 4), (12, 20)])
def test_pivots_grow_with_the_table_up_to_a_bound(spark, monkeypatch, most, block):
    monkeypatch.setattr("wintally.llm.neighbour_graph.PIVOTS", 1)
    monkeypatch.setattr("wintally.llm.neighbour_graph.MOST_PIVOTS", most)
    monkeypatch.setattr("wintally.llm.neighbour_graph.BLOCK", block)
    x = np.random.default_rng(4).normal(size=(600, 6))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    graph = build_graph(vectors)
    assert len(graph.pivots) == min(most, 4 * 24) and edge_recall(graph, x, 8) > 0.9


def test_marginals_match_all_labelings():
    good, stay = np.array([0.3, -1.0, 2.0]), np.array([0.7, 0.2])
    total, each = 0.0, np.zeros(3)
    for bits in range(8):
        y = [bits >> i & 1 for i in range(3)]
        w = np.exp(np.dot(y, good) + sum(stay[1 - a] for a, b in zip(y, y[1:]) if a == b))
        total, each = total + w, each + w * np.array(y)
    found = forward_backward(good, np.zeros(3, int), stay)
    assert np.allclose(found[0], each / total) and np.isclose(found[3][0], np.log(total))


def test_quality_and_language_on_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    scored = queries.document_quality(spark, sf001).join(labels, "doc_id").where("held_out").toPandas()
    assert (scored["predicted"] == scored["quality"]).mean() > 0.95
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = queries.document_languages(spark, sf001).join(docs, "doc_id").where("held_out").toPandas()
    assert (found["lang_pred"] == found["lang"]).mean() > 0.98


def test_models_on_odd_and_mixed_texts(spark, docs):
    rows = [(1, "the cat sat on the mat and the dog", "en"), (2, "der hund und die katze sind nicht hier", "de"), (3, "кот и собака", "ru")]
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    mixed = spark.createDataFrame([(1, "the cat and the dog sat on the mat der hund und die katze sind nicht hier"), (2, "собака"), (3, "12 !"), (4, None)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in label_languages(mixed, model, switch=3.0).collect()}
    assert [s["language"] for s in got[1]["language_spans"]] == ["en", "de"]
    assert got[2]["language"] == "ru" and got[3]["language"] == got[4]["language"] == "und"
    assert label_languages(docs, model).count() == docs.count()
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    scores = score_quality(docs, fit_quality(docs, labels)).select("quality_score").toPandas()["quality_score"]
    assert scores.between(0, 1).all() and len(scores) == docs.count()


def test_many_languages(spark):
    rng = random.Random(200)
    words = {f"l{i:03d}": [sentence(rng, 1) + chr(0x3B1 + i % 20) + sentence(rng, 1) for _ in range(6)] for i in range(200)}
    rows = [(i, " ".join(own * 5), name) for i, (name, own) in enumerate(words.items())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = label_languages(docs, fit_languages(docs))
    assert found.where("language = lang").count() == 200


def test_only_letters_give_a_text_a_language(spark):
    model = fit_languages(spark.createDataFrame([(1, "the cat", "en"), (2, "кот", "ru")], "doc_id long, text string, lang string"))
    signs = ["— 12", "“5” • 7 €", "× ÷ 3", "、。", "😀 1", "٣"]
    letters = ["ＡＢＣ", "ﻣﺮﺣﺒﺎ", "𠀀𠀁", "é", "ª", "ɐ", "ܐ", "— a", "語", "한"]
    rows = list(enumerate(signs + letters))
    got = {r["doc_id"]: r["language"] for r in label_languages(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert [text for i, text in rows if got[i] == "und"] == signs


def test_empty_tables(spark, docs):
    none = docs.where("doc_id < 0")
    items = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates(none).count() == remove_repeated_text(none).count() == find_contamination(none, items).count() == 0
    assert find_contamination(docs, items).count() == 0
    assert pack_tokens(none).count() == encode_pieces(none).count() == count_tokens(none).count() == 0
    model = fit_quality(none, spark.createDataFrame([], "doc_id long, quality int"))
    assert score_quality(docs, model).count() == docs.count()
    languages = fit_languages(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert label_languages(docs, languages).where("language = 'und'").count() == docs.count()
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert search_graph(build_graph(vectors), vectors).count() == 0
