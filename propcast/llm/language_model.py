"""Log probabilities of whole texts under an attention model and corpus word counts.

The counts of all training texts give the chance of a known word.  They are kept
by register: groups of texts that use the most frequent words alike, such as those
in one language.  Which register a text is in follows, for each word, from the
words before it.  The attention model spells words out of subwords in their
context, which also covers words that no training text holds.  A word's chance is
a mixture of both.

The attention model starts from a few texts and then learns from all training texts:
each task reads its share and reports sums, which Spark adds up by subword.

Texts are dealt to chunks of a few thousand.  A chunk sends each of its distinct
words once, not every occurrence, and gets the corpus counts back the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propcast.llm.attention import REPORTED, Learner, Model, log_probabilities, merged, train, widened
from propcast.llm.pieces import PartEncoder
from propcast.llm.stored import kept
from propcast.llm.texts import Spans, gather, words

#: Texts per chunk.
CHUNK = 3500
#: Texts from which one copy of the attention model learns.
PART = 10_000
#: Share of a word's chance that comes from the corpus counts.
COUNTED = 0.8
#: Groups of texts with word counts of their own, and frequent words that tell them apart.
REGISTERS, FREQUENT = 6, 200
#: Words whose pieces are scored at once, and bytes of text that are learned from at once.
WORDS_AT_ONCE, TEXT_AT_ONCE = 60_000, 1 << 22
#: Hashes that stand for the end of a text, for all tokens and for the number of distinct ones.
END, ALL, DISTINCT = -1, -2, -3


class Speller:
    """Pieces of lower-case words, each as it is spelled after a space."""

    def __init__(self, model: bytes):
        self.encoder = PartEncoder(model)
        self.size = self.encoder.model.get_piece_size()

    def spell(self, distinct: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Joined piece ids and the position where each word's pieces begin."""
        texts = [w.decode("utf-8", "replace") for w in distinct]
        ids = self.encoder.model.encode([self.encoder.prefix + t for t in texts], num_threads=1) if texts else []
        starts = np.concatenate([[0], np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)))]).astype(np.int64)
        return np.fromiter((i for word in ids for i in word), np.int64, starts[-1]), starts


class Registers(NamedTuple):
    """Hashes of the frequent words, and their log chances in each register (last row: all other words)."""

    words: np.ndarray
    chances: np.ndarray

    def of(self, found: Spans) -> np.ndarray:
        """Likeliest register of each text."""
        return (_frequent_counts(self.words, found) @ self.chances).argmax(1)


def _frequent_counts(frequent: np.ndarray, found: Spans) -> np.ndarray:
    """How often each text holds each frequent word, and any other word."""
    texts, size = len(found.bounds) - 1, len(frequent) + 1
    at = np.searchsorted(frequent, found.hashes)
    at[np.append(frequent, 0)[at] != found.hashes] = len(frequent)
    owner = np.repeat(np.arange(texts), np.diff(found.bounds))
    return np.bincount(owner * size + at, minlength=texts * size).reshape(texts, size).astype(np.float64)


def learn_registers(found: Spans, rounds: int = 40, seed: int = 3) -> Registers:
    """Registers of some texts, by expectation-maximisation over mixtures of word distributions."""
    hashes, counts = np.unique(found.hashes, return_counts=True)
    frequent = np.sort(hashes[np.argsort(-counts, kind="stable")[:FREQUENT]])
    held = _frequent_counts(frequent, found)
    usual = (held.sum(0) + 1) / (held.sum() + held.shape[1])
    rng = np.random.default_rng(seed)
    some = rng.permutation(len(held))[:REGISTERS]
    chances = np.tile(usual[:, None], (1, REGISTERS))
    chances[:, : len(some)] = (held[some].T + 20 * usual[:, None]) / (held[some].sum(1) + 20)
    for _ in range(rounds):
        fit = held @ np.log(chances)
        fit = np.exp(fit - fit.max(1, keepdims=True))
        fit /= fit.sum(1, keepdims=True)
        chances = held.T @ fit + usual[:, None]
        chances /= chances.sum(0)
    return Registers(frequent, np.log(chances))


def start(sample: DataFrame, piece_model: bytes) -> tuple[Registers, Model]:
    """Registers, and an attention model to start from, of a few texts with a column ``text``."""
    found = words(pc.fill_null(sample.orderBy(F.xxhash64("text")).toArrow()["text"].combine_chunks(), ""))
    speller = Speller(piece_model)
    ids, bounds = _spelled(found, speller)
    return learn_registers(found), train(ids, bounds, speller.size)


def _spelled(found: Spans, speller: Speller) -> tuple[np.ndarray, np.ndarray]:
    """Joined piece ids of some texts, and where each text's pieces begin."""
    _, first, codes = np.unique(found.hashes, return_index=True, return_inverse=True)
    ids, lengths = gather(*speller.spell([w.lower() for w in found.strings(first)]), codes)
    return ids, np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)[found.bounds]


def learn(texts: DataFrame, first: Model, piece_model: bytes) -> Model:
    """Adjust an attention model to every text of a column ``text``, in parallel."""
    first, names = widened(first), [f"v{i}" for i in range(REPORTED)]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner, speller = Learner(first), Speller(piece_model)
        for batch in batches:
            column = pc.fill_null(batch["text"], "")
            for a, b in _runs(np.concatenate([[0], np.cumsum(pc.binary_length(column).to_numpy())]), TEXT_AT_ONCE):
                learner.learn(*_spelled(words(column.slice(a, b - a)), speller))
        rows, sums = learner.report()
        for a in range(0, len(rows), 2000):
            yield pa.RecordBatch.from_arrays([pa.array(rows[a : a + 2000], pa.int32()), *map(pa.array, sums[a : a + 2000].T.copy())], ["row", *names])

    parts = texts.coalesce(-(-max(texts.count(), 1) // PART))
    reports = parts.mapInArrow(read, ", ".join(["row int", *(f"{n} float" for n in names)]))
    sums = reports.groupBy("row").agg(*(F.sum(n).cast("float").alias(n) for n in names)).toArrow()
    return merged(first, sums["row"].to_numpy(), np.column_stack([sums[n].to_numpy() for n in names]))


def _texts_of(group: pa.Table) -> pa.Array:
    return pc.fill_null(group["text"].combine_chunks() if group.num_rows else pa.array([], pa.string()), "")


def _by_register(names: tuple[str, ...] = ("n",)) -> str:
    return ", ".join(f"{name}{r} long" for name in names for r in range(REGISTERS))


def _distinct_words(group: pa.Table, registers: Registers) -> pa.Table:
    """Each distinct word of a chunk and how often its training texts of each register hold it."""
    found = words(_texts_of(group))
    learns, register = group["learns"].to_numpy(), registers.of(found)
    lengths = np.diff(found.bounds)
    hashes, codes = np.unique(found.hashes.view(np.int64), return_inverse=True)
    kinds = codes * REGISTERS + np.repeat(register, lengths)
    counts = np.bincount(kinds, np.repeat(learns, lengths).astype(np.float64), len(hashes) * REGISTERS).reshape(-1, REGISTERS)
    counts = np.vstack([counts, np.bincount(register, learns.astype(np.float64), REGISTERS)]).astype(np.int64)
    chunk = pa.array(np.full(len(counts), group["chunk"][0].as_py()), pa.int32())
    return pa.table({"chunk": chunk, "word": np.append(hashes, END)} | {f"n{r}": counts[:, r] for r in range(REGISTERS)})


def _shares(counts: np.ndarray, sizes: np.ndarray, found_codes: np.ndarray, bounds: np.ndarray, ending: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log chance by counts of each word and of each text's end, with registers judged by the words before.

    Every text starts with the registers' shares of the corpus.
    """
    total = max(sizes.sum(), 1)
    usual = counts.sum(1, keepdims=True) / total
    smooth = np.log((counts + usual + 1 / total) / (sizes + 2))
    evidence = np.vstack([np.zeros((1, len(sizes))), np.cumsum(smooth[found_codes], axis=0)])
    prior = np.log((sizes + 1) / (total + len(sizes)))
    lengths = np.diff(bounds)
    before = prior + evidence[:-1] - np.repeat(evidence[bounds[:-1]], lengths, axis=0)
    after = prior + evidence[bounds[1:]] - evidence[bounds[:-1]]

    def mixed(fits: np.ndarray, chances: np.ndarray) -> np.ndarray:
        fits = np.exp(fits - fits.max(1, keepdims=True))
        return np.log(np.maximum((fits * chances).sum(1) / fits.sum(1), 1e-300))

    chances = counts / np.maximum(sizes, 1)
    return mixed(before, chances[found_codes]), mixed(after, ending / np.maximum(sizes, 1))


def score_texts(
    docs: DataFrame, learns: Column, registers: Registers, model: Model, piece_model: bytes, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Score the words and the end of every text.

    Word counts come from all rows where ``learns`` holds.  Returns ``key``,
    ``n_tokens`` (words and one end), ``n_known`` (those with a count),
    ``train_tokens``, ``base_score`` (log10 probability by add-one smoothed word
    counts) and ``score`` (log10 probability by the mixture), one row per row of
    ``docs``.  NULL and empty texts consist of their end.
    """
    chunks = -(-max(docs.count(), 1) // CHUNK)
    dealt = docs.select(
        F.col(key).alias("key"), F.col(text).alias("text"), F.coalesce(learns, F.lit(False)).alias("learns"), F.pmod(F.xxhash64(F.col(key)), F.lit(chunks)).cast("int").alias("chunk")
    ).repartition("chunk")
    columns = [f"n{r}" for r in range(REGISTERS)]
    local = kept(dealt.groupBy("chunk").applyInArrow(lambda group: _distinct_words(group, registers), f"chunk int, word long, {_by_register()}"))
    corpus = kept(local.groupBy("word").agg(*(F.sum(c).alias(c) for c in columns)).where(" + ".join(columns) + " > 0"))
    sums = corpus.agg(F.count("*").alias("distinct"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in columns))
    every = F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk")
    size = sums.select(every, F.lit(ALL).cast("long").alias("word"), *columns)
    kinds = sums.select(every, F.lit(DISTINCT).cast("long").alias("word"), *(F.col("distinct").alias(c) for c in columns))
    known = local.select("chunk", "word").join(corpus, "word").select("chunk", "word", *columns).unionByName(size).unionByName(kinds)

    def score(group: pa.Table, counts: pa.Table) -> pa.Table:
        found = words(_texts_of(group))
        order = np.argsort(counts["word"].to_numpy())
        names = counts["word"].to_numpy()[order]
        table = np.column_stack([counts[c].to_numpy()[order] for c in columns])
        hashes, first, codes = np.unique(found.hashes.view(np.int64), return_index=True, return_inverse=True)

        def looked_up(wanted: np.ndarray) -> np.ndarray:
            if not len(names):
                return np.zeros((len(wanted), REGISTERS), np.int64)
            at = np.minimum(np.searchsorted(names, wanted), len(names) - 1)
            return table[at] * (names[at] == wanted)[:, None]

        by_register = looked_up(hashes)
        end_counts, sizes, distinct = looked_up(np.array([END, ALL, DISTINCT]))
        tokens, distinct = int(sizes.sum()), int(distinct[0])
        count, ending = by_register.sum(1), int(end_counts.sum())
        pieces, starts = Speller(piece_model).spell([w.lower() for w in found.strings(first)])
        lengths = np.diff(found.bounds)
        sums = lambda per_word: np.diff(np.concatenate([[0.0], np.cumsum(per_word)])[found.bounds])
        seen = sums((count > 0)[codes]) + (ending > 0)
        base = sums(np.log10(count + 1.0)[codes]) + np.log10(ending + 1.0) - (lengths + 1) * np.log10(tokens + distinct + 1.0)
        total = np.zeros(group.num_rows)
        for a, b in _runs(found.bounds, WORDS_AT_ONCE):
            own = codes[found.bounds[a] : found.bounds[b]]
            ids, spans = gather(pieces, starts, own)
            word_ends = np.concatenate([[0], np.cumsum(spans)]).astype(np.int64)
            bounds = word_ends[found.bounds[a : b + 1] - found.bounds[a]]
            spelled = log_probabilities(model, ids, bounds)
            ends = bounds[1:] + np.arange(b - a)
            inside = np.concatenate([[0.0], np.cumsum(np.delete(spelled, ends))])
            by_word = np.diff(inside[word_ends])
            own_bounds = found.bounds[a : b + 1] - found.bounds[a]
            counted, closing = _shares(by_register, sizes, own, own_bounds, end_counts)
            mixed = np.logaddexp(np.log(COUNTED) + counted, np.log(1 - COUNTED) + by_word)
            total[a:b] = np.diff(np.concatenate([[0.0], np.cumsum(mixed)])[own_bounds])
            total[a:b] += np.logaddexp(np.log(COUNTED) + closing, np.log(1 - COUNTED) + spelled[ends])
        return pa.table(
            {
                "key": group["key"],
                "n_tokens": pa.array(lengths + 1, pa.int64()),
                "n_known": pa.array(seen.astype(np.int64)),
                "train_tokens": pa.array(np.full(group.num_rows, tokens), pa.int64()),
                "base_score": pa.array(base),
                "score": pa.array(total / np.log(10)),
            }
        )

    kind = docs.schema[key].dataType.simpleString()
    scored = dealt.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInArrow(
        score, f"key {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
    return scored.withColumnRenamed("key", key)


def _runs(bounds: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Neighbouring texts that are about ``size`` long together; a longer text stands alone or ends a run."""
    number = bounds[1:] // size
    cuts = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), len(number)]
    return [(a, b) for a, b in zip(cuts[:-1], cuts[1:]) if b > a]
