"""Fill-in-the-middle texts against a plain version that works on one text at a time."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from propcast.llm import infill

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
# Markers and broken markers in these texts are made up for the test.
ODD = [None, "", " ", "\n \n", "one", "one ", " a<P>b c", "x <S>", "<M", "a<P b<S c> <M", "é ü 日本 \U0001f600\x0b.", "<P", ">", "<", "S> <P"]


def plain_version(key, text):
    text = text or ""
    digest = hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()
    one, two, moves, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    units = UNIT.findall(text)
    a, b = sorted((one % (len(units) + 1), two % (len(units) + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or moves % 100 >= 50:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    spm = order % 100 < 80
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), "spm" if spm else "psm", len(prefix), len(middle), output


def texts_of(count):
    r = random.Random(3)
    pieces = ["a", "bc", "é", "日本", " ", "  ", "\n", "\t", "<", ">", "P>", "<S", "M", "\U0001f600", "word"]
    return ODD * 6 + ["".join(r.choices(pieces, k=r.randint(0, 60))) for _ in range(count)] + ["long text " * 150_000]


@pytest.mark.parametrize("slice_size", [1 << 20, 50])
def test_rearranged_texts_match_the_plain_version(spark, monkeypatch, slice_size):
    monkeypatch.setattr("propcast.llm.texts.SLICE", slice_size)
    texts = texts_of(500)
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)] + [(None, "no key at all", None)], "id long, text string, form string")
    cut = docs.select("id", "text", infill.rearranged(F.col("text"), infill.draws(F.col("id"))).alias("f")).select("id", "text", "f.*")
    rows = cut.withColumn("back", infill.restored(F.col("output"), F.col("form"))).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        assert (r.n_units, r.form, r.prefix_chars, r.middle_chars, r.output) == plain_version(r.id, r.text)
        assert r.back == (r.text or "")
    assert {r.form for r in rows} == set(infill.FORMS)


def test_other_markers_and_shares(spark):
    markers, shares = infill.Markers("<|before|>", "<|after|>", "<|mid|>"), infill.Shares(moved=100, suffix_first=0)
    docs = spark.createDataFrame([(i, f"some words {i} of text") for i in range(50)], "id long, text string")
    cut = docs.select("text", infill.rearranged(F.col("text"), infill.draws(F.col("id"), seed=7), markers, shares).alias("f")).select("text", "f.*")
    for r in cut.withColumn("back", infill.restored(F.col("output"), F.col("form"), markers)).collect():
        assert r.form == "psm" and r.output.startswith("<|before|>") and r.back == r.text


def test_no_rows(spark):
    empty = spark.createDataFrame([], "id long, text string")
    assert empty.select(infill.rearranged(F.col("text"), infill.draws(F.col("id")))).count() == 0
