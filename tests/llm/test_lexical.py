"""Ranked search against scoring every document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from propcast.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def scored(docs, items, k):
    counts = [(key, Counter(terms_of(text))) for key, text in docs]
    counts = [(key, c) for key, c in counts if c]
    total, df = sum(sum(c.values()) for _, c in counts), Counter(t for _, c in counts for t in c)
    wanted = {}
    for item, text in items:
        if item is not None:
            wanted.setdefault(item, set()).update(terms_of(text))
    out = []
    for item, terms in wanted.items():
        found = []
        for key, c in counts:
            size = 10 + 90 * sum(c.values()) * len(counts) // total
            score = sum(
                math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1_000 * c[t] + 8 * size)) for t in terms if t in c
            )
            if score > 0 and key is not None:
                found.append((-score, key))
        out += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(found)[:k], 1)]
    return out


@pytest.mark.parametrize("cells, documents, block", [(1_000_000, 8_192, 500_000), (300, 70, 15)])
def test_search_matches_scoring_every_document(spark, monkeypatch, cells, documents, block):
    monkeypatch.setattr(lexical, "CELLS", cells)
    monkeypatch.setattr(lexical, "DOCUMENTS", documents)
    monkeypatch.setattr(lexical, "BLOCK_TERMS", block)
    monkeypatch.setattr(lexical, "OPENED", 4)
    monkeypatch.setattr("propcast.llm.texts.SLICE", 20_000)
    r = random.Random(4)
    words = [f"w{i}" for i in range(400)] + ["É1", "é1", "The", "the", "日本"]
    text = lambda n: "".join(r.choice(words[: r.choice((20, 405))]) + r.choice((" ", "\n", "--", "_")) for _ in range(n))
    docs = [(i, text(r.randint(0, 80))) for i in range(600)]
    docs += [(600 + i, docs[7][1]) for i in range(40)] + [(700, None), (701, "!?"), (702, "w1 " * 50_000), (None, docs[8][1]), (5, docs[9][1])]
    items = [(i, text(r.randint(1, 12))) for i in range(12)] + [(20, docs[7][1]), (21, None), (22, ""), (23, "unknown"), (0, "w300 w301"), (None, "w1")]
    frame = lambda rows, names: spark.createDataFrame([(*row, 1) for row in rows], names)
    got = lexical.top_documents(frame(docs, "doc_id long, text string, score long"), frame(items, "item_id long, text string, rank long"), k=10)
    assert sorted(map(tuple, got.collect())) == sorted(scored(docs, items, 10))


def test_empty_tables(spark):
    nothing, docs = (spark.createDataFrame(rows, "doc_id long, item_id long, text string") for rows in ([], [(1, 1, "some words")]))
    assert lexical.top_documents(nothing, docs).count() == lexical.top_documents(docs, nothing).count() == 0


def test_bounds_hold_in_every_square():
    rng = np.random.default_rng(3)
    grid = rng.integers(1, 1000, (37, 90)) * (rng.random((37, 90)) < 0.2)
    rows, columns = np.nonzero(grid)
    tree = lexical.Treap(rows, columns, grid[rows, columns], 7)
    for asked in (np.array([3]), np.arange(0, 37, 4), np.arange(37)):
        found, sums = tree.best(asked, 5, 1)
        whole = grid[asked].sum(0)
        limit = max(np.sort(whole)[-5], 1)
        assert dict(zip(found.tolist(), sums.tolist())) == {c: s for c, s in enumerate(whole.tolist()) if s >= limit}
