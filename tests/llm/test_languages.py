"""Language identification against sums over all segmentations, and on texts that were not learned."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from propcast.llm import languages, pieces

LETTERS = {"xa": "kalo miren tusa", "xb": "gnofra belix ouka", "xc": "åsül ñórt ëki"}


@pytest.fixture(scope="module")
def model():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return pieces.read_model(os.path.join(folder, "piece_bpe_32k.model"))


def segmentations(word, known):
    if not word:
        return [[]]
    return [[word[:k], *rest] for k in range(1, len(word) + 1) if word[:k] in known for rest in segmentations(word[k:], known)]


def test_chances_are_sums_over_all_segmentations():
    known = [b" ", b" a", b"a", b"ab", b"b", b"bab", b"c", b"abc"]
    table = np.random.default_rng(1).dirichlet(np.ones(len(known)), 2)
    words = [b"a", b"abab", b"babcab", b"", b"ccc"]
    lattice = languages.Lattice(languages.Pieces(known), words)
    logs = lattice.log_chances(table)
    row = np.array([0, 1, 1, 0, 1])
    shares = lattice.expected(table, row)
    for w, word in enumerate(words):
        ways = [[known.index(p) for p in way] for way in segmentations(b" " + word, known)]
        chances = np.array([[np.prod(t[way]) for way in ways] for t in table])
        assert np.exp(logs[w]) == pytest.approx(chances.sum(1))
        counts = np.array([np.bincount(way, minlength=len(known)) for way in ways])
        mine = lattice.word == w
        found = np.bincount(lattice.found[mine], shares[mine], len(known))
        assert found == pytest.approx(chances[row[w]] @ counts / chances[row[w]].sum())


def test_long_words_are_read_in_parts():
    tree = languages.Pieces(sorted({bytes([b]) for b in range(256)} | {b"xx"}))
    table = np.full((1, 257), 1 / 257)
    one, eleven, many = languages.Lattice(tree, [b"x" * 59, b"x" * 659, b"x" * 60_059]).log_chances(table)[:, 0]
    assert np.isfinite(many) and many - one == pytest.approx(100 * (eleven - one))


def sentence(seed, language, length=12):
    r = random.Random(seed)
    parts = [w[i : i + 2] for w in LETTERS[language].split() for i in range(len(w) - 1)]
    return " ".join("".join(r.choices(parts, k=r.randint(1, 4))) for _ in range(length))


def test_unseen_texts(spark, model):
    names = sorted(LETTERS)
    rows = [(i, sentence(i, names[i % 3]), names[i % 3], 0.5) for i in range(300)] + [(900, None, "xa", 0.1), (901, "no label", None, 0.1), (902, "", "xa", 0.1)]
    learned = languages.fit(spark.createDataFrame(rows, "id long, text string, lang string, score double"), "text", "lang", model)
    assert learned.languages == names and learned.chances.sum(1) == pytest.approx(np.ones(3))
    texts = [sentence(i, names[i % 3]).upper() for i in range(1000, 1150)] + [None, "", " 12 !? ", sentence(5, "xb", 30_000), "x" * 300_000, "日本"]
    unseen = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    got = {r.id: r.f for r in unseen.select("id", languages.identify(F.col("text"), learned).alias("f")).collect()}
    assert len(got) == len(texts) and all(0 <= f.score <= 1 for f in got.values())
    assert sum(got[i].language == names[(1000 + i) % 3] for i in range(150)) >= 147
    assert [got[i].language for i in range(150, 154)] == ["und", "und", "und", "xb"]
    assert {got[154].language, got[155].language} <= set(names)


def test_nothing_to_learn_from(spark, model):
    nothing = spark.createDataFrame([(None, "xa"), ("words", None)], "text string, lang string")
    learned = languages.fit(nothing, "text", "lang", model)
    assert [tuple(r.f) for r in nothing.select(languages.identify(F.col("text"), learned).alias("f")).collect()] == [("und", 0.0)] * 2
