"""Toxicity scores from a weighted finite-state grammar over clauses.

Three small transducers read a clause word by word and are composed into one
machine: the first marks words that a negation reaches, the second words after a
verb of reporting, the third insults and threats that are aimed at a person.  The
composed machine gives each matched insult or threat the circumstances it stands
in.  How much each kind of match counts is learned from labelled documents, and so
are insults that the built-in word lists lack, with their endings left open.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from propcast.llm.texts import cut_texts, in_slices

#: Words of the grammar by class.
WORDS = {
    "insult": "idiot idiots moron morons stupid dumb pathetic worthless scum trash loser losers disgusting imbecile clown "
    "vermin filth idiota estúpido estúpida imbécil basura idiotin dumm dummkopf abschaum widerlich idiote stupide crétin connard ordure",
    "threat": "kill murder hurt strangle stab shoot destroy töten umbringen tuer frapper matar matarte",
    "target": "you your you're youre yourself they them their he him his she her these those du dich dir ihr euch sie tu toi te vous tú ti usted ustedes",
    "negation": "not no never don't isn't aren't wasn't cannot nicht kein keine nie pas jamais aucun nunca jamás tampoco",
    "report": "said says say told called claims claimed wrote quoted reported sagte sagt nannte schrieb dit disait écrit dijo dice llamó escribió",
}
CLASSES = {word.encode(): kind for kind, words in WORDS.items() for word in words.split()}
#: Words after a negation that it reaches.
REACH = 3

_TOKEN = np.full(256, 2, np.int8)
_TOKEN[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), ord("'"), *range(0x80, 0x100)]] = 1
_TOKEN[[0x20, 0x09]] = 0
_CUTS = _TOKEN[:, None] != _TOKEN[None, :]
_STEMS = range(4, 9)


class Transducer(NamedTuple):
    """``moves[state, symbol]`` is the next state and the mark that is put on the symbol."""

    start: object
    moves: dict


def _negation() -> Transducer:
    """Marks the symbols within REACH words after a negation."""
    kinds = ("insult", "threat", "target", "negation", "report", "other")
    return Transducer(0, {(left, kind): (REACH if kind == "negation" else max(left - 1, 0), left > 0) for left in range(REACH + 1) for kind in kinds})


def _flag(*opening: str) -> Transducer:
    """Marks all symbols of a clause after one of the given kinds."""
    kinds = ("insult", "threat", "target", "negation", "report", "other")
    return Transducer(False, {(on, kind): (on or kind in opening, on) for on in (False, True) for kind in kinds})


def compose(*machines: Transducer) -> Transducer:
    """One machine that reads a symbol once and gives the marks of all."""
    kinds = {kind for _, kind in machines[0].moves}
    states = [sorted({state for state, _ in m.moves}) for m in machines]
    moves = {}
    for joint in product(*states):
        for kind in kinds:
            steps = [m.moves[state, kind] for m, state in zip(machines, joint)]
            moves[joint, kind] = (tuple(s for s, _ in steps), tuple(mark for _, mark in steps))
    return Transducer(tuple(m.start for m in machines), moves)


#: Marks in this order: negated, reported, aimed at somebody.
GRAMMAR = compose(_negation(), _flag("report"), _flag("target"))
#: What a match may be: plain, aimed, negated or reported.
CIRCUMSTANCES = 4


def match_clause(kinds: list[str]) -> list[tuple[int, int]]:
    """Position and circumstances (0 plain, 1 aimed, 2 negated, 3 reported) of each insult or threat of a clause."""
    state, out = GRAMMAR.start, []
    for at, kind in enumerate(kinds):
        state, (negated, reported, aimed) = GRAMMAR.moves[state, kind]
        if kind in ("insult", "threat"):
            out.append((at, 2 if negated else 3 if reported else int(aimed)))
    return out


class Lexicon(NamedTuple):
    """Learned weights of whole words and of stems, and of the kinds of match."""

    words: dict[bytes, float]
    stems: dict[bytes, float]
    factors: np.ndarray


def _forms(word: bytes) -> list[tuple[bool, bytes]]:
    """The word itself and the stems that it may have; a stem leaves at least one character open."""
    return [(False, word), *((True, word[:n]) for n in _STEMS if n < len(word))]


def _tokens(texts: pa.Array):
    spans = cut_texts(texts, _CUTS)
    kinds = _TOKEN[spans.data[spans.starts]]
    solid = kinds > 0
    bounds = np.concatenate([[0], np.cumsum(solid)])[spans.bounds]
    return spans._replace(starts=spans.starts[solid], ends=spans.ends[solid], hashes=spans.hashes[solid], bounds=bounds), kinds[solid] == 2


def _openings(raw: list[bytes]) -> np.ndarray:
    """Which pairs of first bytes and lengths a lexicon entry can have, as a lookup table."""
    table = np.zeros(1 << 16, bool)
    for word in raw:
        table[_opening(np.frombuffer(word[:4].ljust(4, b"\0"), np.uint8)[None, :])] = True
    return table


def _opening(first: np.ndarray) -> np.ndarray:
    """16-bit code of the first four bytes, A-Z in lower case."""
    first = first.astype(np.uint32)
    first = np.where((first >= 65) & (first <= 90), first + 32, first)
    code = (first[:, 0] | first[:, 1] << 8 | first[:, 2] << 16 | first[:, 3] << 24) * np.uint32(2654435761)
    return code >> np.uint32(16)


def match_features(texts: pa.Array, words: dict[bytes, float], stems: dict[bytes, float]) -> np.ndarray:
    """Weights of all matches of each text, summed by circumstances."""
    spans, breaks = _tokens(texts)
    out = np.zeros((len(texts), CIRCUMSTANCES))
    strong = {w: 4.0 for w, kind in CLASSES.items() if kind in ("insult", "threat")}
    whole = {**strong, **words}
    padded = np.append(spans.data, np.zeros(4, np.uint8))
    first = padded[spans.starts[:, None] + np.arange(4)]
    first[np.arange(4) >= (spans.ends - spans.starts)[:, None]] = 0
    hits = np.flatnonzero(_openings([*whole, *stems])[_opening(first)] & ~breaks)
    found: dict[int, float] = {}
    for at, raw in zip(hits.tolist(), spans.strings(hits)):
        raw = raw.lower()
        weight = max([whole.get(raw, 0.0), *(stems.get(stem, 0.0) for _, stem in _forms(raw)[1:])])
        if weight:
            found[at] = weight
    if not found:
        return out
    clause = np.concatenate([[0], np.cumsum(breaks)])
    positions = np.array(sorted(found))
    docs = np.searchsorted(spans.bounds, positions, "right") - 1
    ends = np.append(np.flatnonzero(breaks), len(breaks))
    done = -1
    for at, doc in zip(positions.tolist(), docs.tolist()):
        if at <= done:
            continue
        k = int(clause[at])
        low = max(int(ends[k - 1]) + 1 if k else 0, int(spans.bounds[doc]))
        high = min(int(ends[k]), int(spans.bounds[doc + 1]))
        done = high - 1
        kinds = [CLASSES.get(w.lower(), "other") for w in spans.strings(np.arange(low, high))]
        for position in range(low, high):
            if position in found and kinds[position - low] not in ("insult", "threat"):
                kinds[position - low] = "insult"
        for position, circumstances in match_clause(kinds):
            out[doc, circumstances] += found.get(low + position, 0.0)
    return out


def _counted(texts: Column, wanted: dict | None) -> Column:
    """Number of texts of a batch that hold each form (of ``wanted``, if given)."""

    @arrow_udf("array<struct<stem: boolean, form: binary, texts: int>>")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("stem", pa.bool_()), ("form", pa.binary()), ("texts", pa.int32())]))
        def of_slice(column: pa.Array) -> pa.Array:
            spans, breaks = _tokens(column)
            total: Counter = Counter()
            for a, b in zip(spans.bounds[:-1], spans.bounds[1:]):
                own = np.arange(a, b)[~breaks[a:b]]
                forms = {form for word in {w.lower() for w in spans.strings(own)} if len(word) > 3 for form in _forms(word)}
                total.update(forms if wanted is None else forms & wanted.keys())
            rows = [[{"stem": s, "form": f, "texts": n} for (s, f), n in total.items()]] if len(column) else []
            return pa.array(rows + [[]] * (len(column) - 1), kind)

        for column in batches:
            yield in_slices(of_slice, column)

    return count(texts)


def _texts_with(sample: DataFrame, least: int, wanted: dict | None = None) -> dict:
    forms = sample.select(F.explode(_counted(F.col("text"), wanted)).alias("f")).groupBy("f.stem", "f.form")
    rows = forms.agg(F.sum("f.texts").alias("n")).where(F.col("n") >= least).collect()
    return {(r.stem, bytes(r.form)): r.n for r in rows}


def learn_forms(sample: DataFrame, least: int = 3, share: float = 0.004, odds: float = 3.0) -> tuple[dict, dict]:
    """Words and stems that mark toxic texts of a bounded sample with ``text`` and ``label``.

    A form counts if at least ``least`` toxic texts and ``share`` of them hold it,
    and if its log odds against the other texts, less their standard error, reach
    ``odds``.
    """
    sizes = {r.label: r.n for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return {}, {}
    often = _texts_with(sample.where("label = 1"), max(least, int(np.ceil(share * toxic))))
    against = _texts_with(sample.where("label = 0"), 1, often)
    words, stems = {}, {}
    for (is_stem, form), n in often.items():
        m = against.get((is_stem, form), 0)
        weight = np.log((n + 0.5) / (toxic + 1)) - np.log((m + 0.5) / (clean + 1))
        if weight - np.sqrt(1 / (n + 0.5) + 1 / (m + 0.5)) >= odds:
            (stems if is_stem else words)[form] = float(weight)
    return words, stems


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.05) -> np.ndarray:
    """Weights of a logistic regression by Newton steps; the last one is the offset."""
    x = np.column_stack([x, np.ones(len(x))])
    w, penalty = np.zeros(x.shape[1]), ridge * np.eye(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, x.T @ (y - p) - penalty @ w)
        w += step * min(1.0, 4 / max(np.abs(step).max(), 1e-9))
    return w


def fit(sample: DataFrame) -> Lexicon:
    """Learn the lexicon and the weight of each kind of match from a bounded sample.

    Without texts of both labels, the built-in words count with fixed weights.
    """
    words, stems = learn_forms(sample)
    rows = sample.select(features(F.col("text"), words, stems).alias("f"), "label").toArrow()
    x, y = np.array(rows["f"].to_pylist(), float).reshape(-1, CIRCUMSTANCES), rows["label"].to_numpy()
    if len(set(y.tolist())) < 2:
        return Lexicon(words, stems, np.array([1.2, 1.5, 0.3, 0.6, -2.0]))
    return Lexicon(words, stems, _logistic(np.log1p(x), y))


def features(text: Column, words: dict, stems: dict) -> Column:
    """The four sums of matched weights of a text, as an array."""

    @arrow_udf("array<double>")
    def of(texts: pa.Array) -> pa.Array:
        return in_slices(lambda part: pa.array(list(match_features(part, words, stems)), pa.list_(pa.float64())), texts)

    return of(text)


def score(text: Column, lexicon: Lexicon) -> Column:
    """Chance that a text is toxic, from the clauses of the whole text; texts without matches share the lowest one."""

    def scored(texts: pa.Array) -> pa.Array:
        x = np.log1p(match_features(texts, lexicon.words, lexicon.stems)) @ lexicon.factors[:-1] + lexicon.factors[-1]
        return pa.array(1 / (1 + np.exp(-np.clip(x, -500, 500))), pa.float64())

    @arrow_udf("double")
    def chance(texts: pa.Array) -> pa.Array:
        return in_slices(scored, texts)

    return chance(text)
