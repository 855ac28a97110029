"""Language identification with one table of piece probabilities per language.

The pieces come from a fixed public vocabulary.  A word can be put together from
them in many ways, and its probability in a language is the sum over all of these.
The same sums, run from both ends of a word, give the expected number of times
that each piece occurs, from which the probabilities are learned.

Words are read in lower case, and each task looks at a word only once, however often
it occurs.  ASCII digits and signs separate words; they say little about the language.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from sentencepiece import sentencepiece_model_pb2

from propcast.llm.texts import cut_texts, in_slices

UNDETERMINED = "und"
#: Longer words are read in parts of so many bytes, which bounds the products below.
PART = 60
#: Every byte multiplies a probability by this, so that those of long words stay within the range of a double.
LIFT = 1000.0
#: Expected occurrences, of all pieces together, that the shared table adds to a language's own.
SHARED = 2000.0
#: Rounds of learning; the first one takes all pieces to be equally likely.
ROUNDS = 2
#: Distinct words that a task remembers at once, and words that are put together at once.
REMEMBERED, AT_ONCE = 300_000, 40_000

_LETTER = np.ones(256, bool)
_LETTER[:0x80] = [chr(b).isalpha() for b in range(0x80)]
_CUTS = _LETTER[:, None] != _LETTER[None, :]


def vocabulary(model: bytes) -> list[bytes]:
    """Pieces of a SentencePiece model that can stand inside one word, and all single bytes.

    A leading space marks the begin of a word.  With the bytes, every word can be put together.
    """
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(model)
    normal = sentencepiece_model_pb2.ModelProto.SentencePiece.NORMAL
    texts = {p.piece.replace("▁", " ") for p in proto.pieces if p.type == normal}
    pieces = {t.encode() for t in texts if " " not in t[1:] and t == t.lower()}
    return sorted(pieces | {bytes([b]) for b in range(256)})


class Pieces:
    """A vocabulary as a tree of bytes, searched for many positions at once."""

    def __init__(self, pieces: list[bytes]):
        self.lengths = np.array([len(p) for p in pieces])
        letters = np.zeros((len(pieces), self.lengths.max()), np.int64)
        for row, piece in zip(letters, pieces):
            row[: len(piece)] = list(piece)
        node, edges, count = np.zeros(len(pieces), np.int64), [], 1
        for k in range(letters.shape[1]):
            longer = self.lengths > k
            found, which = np.unique(node[longer] * 256 + letters[longer, k], return_inverse=True)
            node[longer] = which + count
            edges.append(found)
            count += len(found)
        self.edges = np.concatenate(edges)
        self.piece = np.full(count, -1)
        self.piece[node] = np.arange(len(pieces))

    def occurrences(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position and number of each piece in the data; none goes beyond the end given for its position."""
        at, node, starts, found = np.arange(len(data)), np.zeros(len(data), np.int64), [], []
        for k in range(self.lengths.max()):
            fits = at + k < ends[at]
            at, node = at[fits], node[fits]
            wanted = node * 256 + data[at + k]
            edge = np.minimum(np.searchsorted(self.edges, wanted), len(self.edges) - 1)
            known = self.edges[edge] == wanted
            at, node = at[known], edge[known] + 1
            whole = self.piece[node] >= 0
            starts.append(at[whole])
            found.append(self.piece[node[whole]])
        return np.concatenate(starts), np.concatenate(found)


class Lattice:
    """All ways to put words together from pieces."""

    def __init__(self, pieces: Pieces, words: list[bytes]):
        parts = [b" " + w for w in words]
        sizes = np.array([len(p) for p in parts], np.int64)
        data = np.frombuffer(b"".join(parts), np.uint8)
        offsets = np.append(0, np.cumsum(sizes))
        self.word_of = np.repeat(np.arange(len(parts)), -(-sizes // PART))
        order = np.arange(len(self.word_of)) - np.searchsorted(self.word_of, self.word_of)
        self.begins = offsets[self.word_of] + order * PART
        self.ends = np.minimum(self.begins + PART, offsets[self.word_of + 1])
        lengths = self.ends - self.begins
        part = np.repeat(np.arange(len(lengths)), lengths)
        starts, self.found = pieces.occurrences(data, self.ends[part])
        self.weight = LIFT ** pieces.lengths[self.found]
        part = self.part = part[starts]
        self.word = self.word_of[part]
        self.depth = starts - self.begins[part]
        self.reach = self.depth + pieces.lengths[self.found]
        first = self.begins + np.arange(len(lengths))  # each part has a place before its first and after each of its bytes
        self.source, self.target = first[part] + self.depth, first[part] + self.reach
        self.first, self.last, self.places, self.lengths = first, first + lengths, len(data) + len(lengths), lengths

    def _swept(self, chances: np.ndarray, begin: np.ndarray, source: np.ndarray, target: np.ndarray, step: np.ndarray) -> np.ndarray:
        """Sum, for each place, of the products of chances over all ways from ``begin``; ``step`` orders the pieces."""
        order = np.lexsort((target, step))
        sums = np.zeros((self.places, chances.shape[1]))
        sums[begin] = 1
        cuts = np.flatnonzero(np.diff(step[order], prepend=-1, append=-1)) if len(order) else []
        for a, b in zip(cuts[:-1], cuts[1:]):
            now = order[a:b]
            heads = np.flatnonzero(np.diff(target[now], prepend=-1))
            sums[target[now[heads]]] = np.add.reduceat(sums[source[now]] * chances[now], heads)
        return sums

    def log_chances(self, table: np.ndarray) -> np.ndarray:
        """Natural logarithm of each word's probability for each row of ``table``."""
        chances = table.T[self.found] * self.weight[:, None]
        total = self._swept(chances, self.first, self.source, self.target, self.reach)[self.last]
        logs = np.log(total) - self.lengths[:, None] * np.log(LIFT)
        return np.add.reduceat(logs, np.flatnonzero(np.diff(self.word_of, prepend=-1))) if len(logs) else logs

    def expected(self, table: np.ndarray, row: np.ndarray) -> np.ndarray:
        """For each occurrence in ``found`` its share of all ways; ``row`` names each word's row of the table."""
        chances = (table[row[self.word], self.found] * self.weight)[:, None]
        ahead = self._swept(chances, self.first, self.source, self.target, self.reach)
        back = self._swept(chances, self.last, self.target, self.source, PART - self.depth)
        return (ahead[self.source] * chances * back[self.target])[:, 0] / ahead[self.last[self.part], 0]


class Model(NamedTuple):
    """Piece probabilities and share of learned words, one row per language."""

    pieces: list[bytes]
    languages: list[str]
    chances: np.ndarray
    shares: np.ndarray


def _distinct(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Distinct words, the place of each text's words in that list, and where each text's words begin."""
    spans = cut_texts(texts, _CUTS)
    solid = _LETTER[spans.data[spans.starts]]
    _, first, codes = np.unique(spans.hashes[solid], return_index=True, return_inverse=True)
    return spans.strings(np.flatnonzero(solid)[first]), codes, np.append(0, np.cumsum(solid))[spans.bounds]


def _counter(pieces: list[bytes], model: Model | None):
    """Partition function: expected occurrences of each piece in the texts of each language."""
    table = model.chances if model else np.full((1, len(pieces)), 1 / len(pieces))

    def expected(tree: Pieces, counts: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for language, words in counts.items():
            row = model.languages.index(language) if model else 0
            total, names = np.zeros(len(pieces)), list(words)
            for start in range(0, len(names), AT_ONCE):
                some = names[start : start + AT_ONCE]
                lattice = Lattice(tree, some)
                shares = lattice.expected(table, np.full(len(some), row)) * np.array([words[w] for w in some])[lattice.word]
                total += np.bincount(lattice.found, shares, len(pieces))
            found = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(found), pa.string()), pa.array(found), pa.array(total[found])], ["language", "piece", "count"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, counts = Pieces(pieces), defaultdict(Counter)

        def add(texts: pa.Array, languages: pa.Array) -> pa.Array:
            for language in pc.unique(languages).to_pylist():
                words, codes, _ = _distinct(texts.filter(pc.equal(languages, language)))
                counts[language].update(dict(zip(words, np.bincount(codes, minlength=len(words)).tolist())))
            return pa.nulls(len(texts))

        for batch in batches:
            in_slices(add, batch["text"], batch["language"])
            if sum(map(len, counts.values())) > REMEMBERED:
                yield from expected(tree, counts)
                counts.clear()
        yield from expected(tree, counts)

    return count


def fit(docs: DataFrame, text: str, language: str, model: bytes) -> Model:
    """Piece probabilities of every language, learned from all rows that have a text and a language.

    The sums that reach the driver have one row per language and piece of it.
    """
    pieces = vocabulary(model)
    rows = docs.where(F.col(text).isNotNull() & F.col(language).isNotNull()).select(F.lower(text).alias("text"), F.col(language).alias("language"))
    learned = None
    for _ in range(ROUNDS):
        counted = rows.mapInArrow(_counter(pieces, learned), "language string, piece long, count double")
        sums = counted.groupBy("language", "piece").agg(F.sum("count").alias("count")).toArrow()
        languages = sorted(set(sums["language"].to_pylist()))
        counts = np.zeros((len(languages), len(pieces)))
        counts[np.searchsorted(languages, sums["language"].to_pylist()), sums["piece"].to_numpy()] = sums["count"].to_numpy()
        shared = counts.sum(0) + 0.5
        own = counts + SHARED * shared / shared.sum()
        learned = Model(pieces, languages, own / own.sum(1, keepdims=True), counts.sum(1) / max(counts.sum(), 1))
        if not languages:
            break
    return learned


def identify(text: Column, model: Model) -> Column:
    """Most likely language of a text and its probability: struct of ``language`` and ``score``.

    NULL and texts without a letter get ``und`` and 0, and so does every text if
    no language was learned.  Equal probabilities go to the name that comes first.
    """
    nothing = F.struct(F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score"))
    if not model.languages:
        return nothing

    @arrow_udf("struct<language: string, score: double>")
    def best(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tree = Pieces(model.pieces)
        known: dict[bytes, np.ndarray] = {}

        def of_slice(texts: pa.Array) -> pa.Array:
            words, codes, bounds = _distinct(texts)
            if len(known) > REMEMBERED:
                known.clear()
            new = [w for w in words if w not in known]
            for start in range(0, len(new), AT_ONCE):
                some = new[start : start + AT_ONCE]
                known.update(zip(some, Lattice(tree, some).log_chances(model.chances)))
            logs = np.array([known[w] for w in words]).reshape(-1, len(model.languages))
            text_of = np.repeat(np.arange(len(texts)), np.diff(bounds))
            totals = np.column_stack([np.bincount(text_of, column[codes], len(texts)) for column in logs.T]) + np.log(model.shares)
            first = totals.argmax(1)
            chance = 1 / np.exp(totals - totals.max(1, keepdims=True)).sum(1)
            return pa.StructArray.from_arrays([pa.array(np.array(model.languages, object)[first], pa.string()), pa.array(chance)], ["language", "score"])

        for texts in batches:
            yield in_slices(of_slice, texts)

    return F.when(text.rlike(r"\p{L}"), best(F.lower(text))).otherwise(nothing)
