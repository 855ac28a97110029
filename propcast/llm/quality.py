"""Quality classifier: logistic regression on hashed word n-grams.

Words and runs of symbols, single and in pairs, are hashed to a fixed number of
weights, which are learned by follow-the-regularised-leader updates.  A text's
score is the dot product of its n-gram counts and those weights, divided by the
square root of its length so that long and short texts compare.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from propcast.llm.texts import cut_texts, in_slices, mix64

WEIGHT_BITS = 18

_KIND = np.full(256, 2)
_KIND[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = 1
_KIND[[0x20, *range(0x09, 0x0E)]] = 0
_CUTS = _KIND[:, None] != _KIND[None, :]


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weight numbers of the single words and of the pairs of all texts, and where each text's words begin.

    The last word of a text has no pair; its number there is -1.
    """
    spans = cut_texts(texts, _CUTS)
    solid = _KIND[spans.data[spans.starts]] > 0
    hashes = spans.hashes[solid]
    bounds = np.concatenate([[0], np.cumsum(solid)])[spans.bounds]
    shift = np.uint64(64 - WEIGHT_BITS)
    pairs = np.full(len(hashes), -1)
    pairs[:-1] = mix64(hashes[:-1] * np.uint64(3) + hashes[1:]) >> shift
    pairs[bounds[1:][bounds[1:] > bounds[:-1]] - 1] = -1
    return (hashes >> shift).astype(np.int64), pairs, bounds


def counted_features(text: Column) -> Column:
    """Distinct n-grams of a text and their values, for training."""

    @arrow_udf("struct<ids: array<int>, values: array<float>>")
    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield in_slices(_counted, texts)

    return features(text)


def _counted(texts: pa.Array) -> pa.Array:
    singles, pairs, bounds = ngrams(texts)
    ids, values = [], []
    for a, b in zip(bounds[:-1], bounds[1:]):
        both = np.concatenate([singles[a:b], pairs[a : b - 1]]) if b > a else singles[:0]
        found, counts = np.unique(both, return_counts=True)
        ids.append(found)
        values.append(counts / np.sqrt(max(len(both), 1)))
    return pa.StructArray.from_arrays([pa.array(ids, pa.list_(pa.int32())), pa.array(values, pa.list_(pa.float32()))], ["ids", "values"])


def learn(rows: list, alpha: float = 0.2, beta: float = 1.0, l1: float = 0.02, l2: float = 0.02, rounds: int = 4) -> np.ndarray:
    """Weights, and the offset as last element, from ``(ids, values, label)`` rows.

    Without rows of both labels all weights are zero and the offset gives the
    share of label 1 (one half without rows).
    """
    size = (1 << WEIGHT_BITS) + 1
    z, n = np.zeros(size), np.zeros(size)

    def weights(at):
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - np.where(at == size - 1, 0, l1), 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    ones = sum(label for *_, label in rows)
    if ones in (0, len(rows)):
        out = np.zeros(size)
        out[-1] = np.log((ones + 0.5) / (len(rows) - ones + 0.5))
        return out
    order = np.random.default_rng(7)
    data = [(np.append(ids, size - 1), np.append(values, 1.0), label) for ids, values, label in rows]
    for _ in range(rounds):
        for k in order.permutation(len(data)):
            at, x, label = data[k]
            w = weights(at)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    return weights(np.arange(size))


def fit(sample: DataFrame) -> np.ndarray:
    """Weights learned from a bounded sample with ``text`` and ``label``."""
    rows = sample.select(counted_features(sample["text"]).alias("f"), "label").select("f.ids", "f.values", "label").toArrow()
    columns = [rows["ids"].to_pylist(), rows["values"].to_pylist(), rows["label"].to_pylist()]
    data = sorted(((np.array(i, np.int64), np.array(v), y) for i, v, y in zip(*columns)), key=lambda r: (r[2], len(r[0]), r[0].tobytes(), r[1].tobytes()))
    return learn(data)


def score(text: Column, weights: np.ndarray) -> Column:
    """Chance of label 1, from the whole text; NULL and empty texts get that of a text without words."""
    table = np.append(weights[:-1], 0.0).astype(np.float32)
    offset = float(weights[-1])

    def scored(texts: pa.Array) -> pa.Array:
        singles, pairs, bounds = ngrams(texts)
        sums = np.concatenate([[0.0], np.cumsum(table[singles] + table[pairs], dtype=np.float64)])[bounds]
        features = np.maximum(2 * np.diff(bounds) - 1, 1)
        return pa.array(1 / (1 + np.exp(-np.clip(np.diff(sums) / np.sqrt(features) + offset, -500, 500))))

    @arrow_udf("double")
    def chance(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield in_slices(scored, texts)

    return chance(text)
