"""Near duplicates, repeated passages and vector search against brute force."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from propcast.llm import near_duplicates, passages, queries, vector_search
from propcast.llm.components import connected


def text_of(seed: int, length: int) -> list[str]:
    r = random.Random(seed)
    return ["w%d" % r.randrange(5000) for _ in range(length)]


def edited(tokens: list[str], seed: int, share: float) -> list[str]:
    r = random.Random(seed)
    return [f"e{seed}x{i}" if r.random() < share else w for i, w in enumerate(tokens)]


def groups_of(texts: list, size: int, percent: int) -> list[int]:
    sets = []
    for t in texts:
        w = (t or "").split()
        sets.append({tuple(w[i : i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set()))
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((root[i], root[j]))
                root = [a if r == b else r for r in root]
    return root


@pytest.mark.parametrize("short_list, block", [(40, 500), (3, 7)])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, short_list, block):
    monkeypatch.setattr(near_duplicates, "SHORT_LIST", short_list)
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    base = text_of(1, 150)
    texts = [" ".join(edited(base, i, 0.01 * (i % 9))) for i in range(60)]
    texts += [" ".join(text_of(i, 60)) for i in range(100, 130)] + [" ".join(base)] * 5 + ["", None, "a", "A", "a b", " "]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, component_id long")
    rows = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, shingle=2).collect()}
    lower = [t.lower() if t else t for t in texts]
    assert [rows[i].component_id for i in range(len(texts))] == groups_of(lower, 2, 80)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows.values())


def test_sets_around_the_size_of_a_sketch_lose_no_partner(spark):
    texts = [text_of(i, 41) for i in range(200)]
    rows = [(i, " ".join(t[:33])) for i, t in enumerate(texts)] + [(1000 + i, " ".join(t)) for i, t in enumerate(texts)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle=2).collect()
    assert {r.doc_id: r.component_id for r in found} == {k: k % 1000 for k, _ in rows}


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(200)] + [(500, i) for i in range(501, 700)] + [(900, 900), (None, 3)]
    got = {r.node: r.component for r in connected(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(201)} | {i: 500 for i in range(500, 700)} | {900: 900}


def test_repeated_passages_are_found_and_cut(spark):
    shared = text_of(777, 70)
    texts = [text_of(i, 100) for i in range(20)]
    for i in (3, 8, 15):
        texts[i] = texts[i][:40] + shared + texts[i][40:]
    texts[16] = texts[16][:10] + edited(shared, 1, 0.02)
    joined = [" ".join(t) for t in texts] + [None, "", "short text"]
    docs = spark.createDataFrame(list(enumerate(joined)), "doc_id long, text string")
    rows = passages.repeated_passages(docs).collect()
    assert {(r.doc_id, r.source) for r in rows} == {(8, 3), (15, 3), (16, 3)}
    exact = {r.doc_id: (r.start_word, r.end_word) for r in rows}
    assert exact[8] == exact[15] == (40, 110)
    spans = F.array(F.struct(F.lit(40).alias("start_word"), F.lit(110).alias("end_word")))
    cut = docs.where("doc_id in (8, 20, 21, 22)").select("doc_id", passages.without_words(F.col("text"), spans).alias("t")).collect()
    assert {r.doc_id: r.t for r in cut} == {8: " ".join(text_of(8, 100)), 20: None, 21: "", 22: "short text"}


@pytest.mark.parametrize("short_list", [40, 2])
def test_passages_with_a_common_line_are_found(spark, monkeypatch, short_list):
    monkeypatch.setattr(passages, "SHORT_LIST", short_list)
    line = text_of(5, 34)
    texts = [text_of(i, 60) + line + text_of(1000 + i, 60) for i in range(60)]
    for i in range(60, 90):
        passage = text_of(2000 + i, 10) + line + text_of(3000 + i, 10)
        texts += [text_of(4000 + i, 60) + passage + text_of(5000 + i, 60), text_of(6000 + i, 60) + passage + text_of(7000 + i, 60)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = passages.repeated_passages(docs).collect()
    assert {(r.doc_id, r.source) for r in rows} == {(i + 1, i) for i in range(60, 120, 2)}


def test_near_copies_at_the_limit_are_found(spark):
    texts = []
    for i in range(300):
        passage = text_of(i, 50)
        copy = passage.copy()
        copy[20 + i % 10] = "changed"
        if i % 2:
            copy[24 + i % 10] = "changed"
        texts += [text_of(1000 + i, 60) + passage + text_of(2000 + i, 60), text_of(3000 + i, 60) + copy + text_of(4000 + i, 60)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {(r.doc_id, r.source) for r in passages.repeated_passages(docs).collect()}
    assert found <= {(i + 1, i) for i in range(0, 600, 2)} and len(found) >= 297


def test_every_copy_with_a_changed_word_is_found(spark):
    texts = []
    for i in range(600):
        passage = text_of(i, 52)
        copy = passage.copy()
        copy[8 + i % 36] = "changed"
        texts += [text_of(1000 + i, 60) + passage + text_of(2000 + i, 60), text_of(3000 + i, 60) + copy + text_of(4000 + i, 60)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {(r.doc_id, r.source) for r in passages.repeated_passages(docs).collect()} == {(i + 1, i) for i in range(0, 1200, 2)}


def test_passages_made_of_common_lines_are_found(spark, monkeypatch):
    monkeypatch.setattr(passages, "SHORT_LIST", 4)
    lines = [text_of(i, 30) for i in range(12)]
    texts = [text_of(100 + i, 60) + lines[i % 12] + text_of(300 + i, 60) for i in range(96)]
    # Each line stands in many documents, but these two lines follow each other in three only.
    texts += [text_of(500 + i, 60) + lines[3] + lines[7] + text_of(600 + i, 60) for i in range(3)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {(r.doc_id, r.source) for r in passages.repeated_passages(docs).collect()} == {(97, 96), (98, 96)}


def test_parts_of_one_long_source_are_found(spark):
    source = text_of(1, 6000)
    texts = [source] + [text_of(10 + i, 60) + source[150 * i : 150 * i + 70] for i in range(40)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = {r.doc_id: (r.source, r.start_word, r.end_word, r.source_word) for r in passages.repeated_passages(docs).collect()}
    assert rows == {i + 1: (0, 60, 130, 150 * i) for i in range(40)}


def test_long_rows_travel_in_small_batches(spark, tmp_out):
    rows = spark.range(40, numPartitions=1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 200_000).alias("text"))
    rows.write.parquet(f"{tmp_out}/documents.parquet")

    @F.arrow_udf("long")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts), pa.int64())

    largest = queries.read(spark, tmp_out, "documents").select(batch_bytes("text").alias("n")).agg(F.max("n")).first()[0]
    assert largest < 2 * queries.BYTES_PER_BATCH


def test_interleaved_alignments_are_merged_by_shift():
    met = [{"shift": 100 * k, "first": f, "last": 60 + f, "function": f} for f in range(2) for k in range(30)]
    assert len(passages._merged(met, 2)) == 30


def test_windows_cover_every_long_run():
    sequence = np.random.default_rng(1).integers(0, 50, 300).astype(np.uint64)
    values, left, at, right = passages.compact_windows(sequence, 0)
    for a in range(0, 300 - passages.LEAST, 7):
        b = a + passages.LEAST + a % 60
        if b < 300:
            assert ((left <= a) & (a <= at) & (at <= b) & (b <= right)).sum() == 1


@pytest.mark.parametrize("part, block", [(4000, 4000), (50, 20)])
def test_search_matches_brute_force(spark, monkeypatch, part, block):
    monkeypatch.setattr(vector_search, "PART", part)
    monkeypatch.setattr(vector_search, "BLOCK", block)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(400, 8)).round(2).tolist()
    vectors[100:180] = [vectors[100]] * 80
    odd = [None, [], [None] * 8, [float("nan")] + [0.0] * 7, [float("inf")] + [1.0] * 7]
    rows = [(i, v) for i, v in enumerate(vectors + odd)]
    table = spark.createDataFrame(rows, "vec_id long, e array<double>").select("vec_id", vector_search.whole_numbers(F.col("e")).alias("v"))
    got = vector_search.top_k(table, "vec_id", "v", F.col("vec_id") % 20 == 0, 5).collect()
    whole = np.floor(64 * np.array(vectors))
    expected = []
    for q in range(0, 400, 20):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:5]
        expected += [(q, r + 1, i, int(scores[i])) for r, i in enumerate(best)]
    assert sorted(map(tuple, got)) == expected


@pytest.mark.parametrize("count, part", [(1, 4000), (2, 1), (15, 4000), (15, 4), (60, 7)])
def test_fewer_candidates_than_asked_for(spark, monkeypatch, count, part):
    monkeypatch.setattr(vector_search, "PART", part)
    vectors = np.random.default_rng(count).integers(-50, 50, size=(count, 3))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, v array<long>")
    got = vector_search.top_k(table, "vec_id", "v", F.col("vec_id") % 5 == 0, 20).collect()
    expected = []
    for q in range(0, count, 5):
        best = sorted((-int(vectors[i] @ vectors[q]), i) for i in range(count) if i != q)[:20]
        expected += [(q, r, i, -score) for r, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == expected


def test_search_in_an_empty_table(spark):
    empty = spark.createDataFrame([], "vec_id long, v array<long>")
    assert vector_search.top_k(empty, "vec_id", "v", F.lit(True)).count() == 0
