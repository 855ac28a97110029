"""Repeated passages across documents, found by marked shingles.

A text is read as a sequence of shingles of five words.  Of any WIDTH neighbours the
one with the smallest hash is marked, so two texts that share so many shingles in a
row have a mark in common.  Marks that other documents hold too lead to their
documents, and the passages are verified on the shingles themselves.

Each marked shingle leads to the earliest document that holds it, which settles most
copies.  Marks that this leaves open lead to all earlier documents with them, unless
these are many, as for common lines.  A passage with any stretch of its own is found
by the marks in there.  What is left are stretches of nothing but common lines, long
enough for a passage.  These are compared by compact windows.

Under one hash function, all subsequences of LEAST shingles or more fall into few
groups with the same smallest hash: one group for each node of the Cartesian tree
over the hashes that spans so many shingles.  Such a node is a compact window (left
end, place of the smallest hash, right end).  Two stretches that share a passage
share the smallest hash of its subsequences, so their windows meet under that value.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from propcast.llm.stored import kept
from propcast.llm.texts import Spans, in_slices, mix64, shingles, words

SHINGLE = 5
#: Shingles of a passage at least: those of 50 words.
LEAST = 50 - SHINGLE + 1
#: Of so many neighbouring shingles one is marked.
WIDTH = 8
#: Marks that a passage of LEAST shingles with up to SHARE of them has in common with its source at least.
MARKS = 3
#: Marks of up to so many documents lead to all of them.
SHORT_LIST = 40
#: Hash functions of compact windows, and how many must agree on a candidate.
FUNCTIONS, AGREE = 8, 2
#: Share of a passage's shingles that its source must hold.
SHARE = 0.8
#: Source intervals are rounded to so many shingles, so that few are cut from a much-copied source.
STEP = 64
#: Most keys that are sent to all executors to pick out rows (8 bytes each).
SENT_KEYS = 5_000_000

_MARK = pa.struct([("value", pa.int64()), ("at", pa.int32())])
_WINDOW = pa.struct([("value", pa.int64()), ("function", pa.int8()), ("left", pa.int32()), ("at", pa.int32()), ("right", pa.int32())])
_SPAN = pa.struct([("shift", pa.int32()), ("first", pa.int32()), ("last", pa.int32())])
_FOUND = pa.struct([("source", pa.int64()), ("start_word", pa.int32()), ("end_word", pa.int32()), ("source_word", pa.int32())])


def _sequences(texts: pa.Array) -> tuple[Spans, list[np.ndarray]]:
    found = words(texts)
    short = np.zeros(0, np.uint64)
    return found, [shingles(found.hashes[a:b], SHINGLE) if b - a >= SHINGLE else short for a, b in zip(found.bounds, found.bounds[1:])]


def marks_of(text: Column) -> Column:
    """Marked shingles of a text (hash and place), none for texts too short for a passage.

    Of equal ones at neighbouring places, as in runs of one word, the first stands for all.
    """

    def of_texts(texts: pa.Array) -> pa.Array:
        found = words(texts)
        hashes, bounds = found.hashes, found.bounds
        if len(hashes) < SHINGLE + WIDTH:
            return _lists_at(np.zeros(len(texts) + 1, np.int64), [np.zeros(0, np.int64)] * 2, _MARK)
        values = shingles(hashes, SHINGLE)
        places = np.uint64((1 << int(len(values)).bit_length()) - 1)
        low = (mix64(values + np.uint64(1)) & ~places) | np.arange(len(values), dtype=np.uint64)
        width = 1
        while width < WIDTH:
            low = np.minimum(low[:-width], low[width:])
            width *= 2
        # Neighbours must lie in one text.
        sizes = np.diff(bounds)
        inside = np.repeat(sizes >= LEAST + SHINGLE - 1, sizes)
        for back in range(1, WIDTH + SHINGLE - 1):
            inside[(bounds[1:] - back)[sizes >= back]] = False
        at = np.unique((low[inside[: len(low)]] & places).astype(np.int64))
        owner = np.searchsorted(bounds, at, "right") - 1
        place = at - bounds[owner]
        block = mix64((owner.astype(np.uint64) << np.uint64(32)) + (place // (STEP // 4)).astype(np.uint64))
        first = np.sort(np.unique(values[at] ^ block, return_index=True)[1])
        at, owner, place = at[first], owner[first], place[first]
        return _lists_at(np.searchsorted(owner, np.arange(len(texts) + 1)), [values[at].view(np.int64), place], _MARK)

    return _arrow(of_texts, "array<struct<value: long, at: int>>")(text)


def compact_windows(sequence: np.ndarray, function: int) -> tuple[np.ndarray, ...]:
    """Smallest hashes, left ends, places and right ends of a sequence's compact windows.

    A node of the Cartesian tree spans LEAST shingles exactly if it is the smallest
    of some LEAST neighbours.  The first and last of these runs give its ends, unless
    they begin or end with it; then the next smaller node does.  Of equal hashes the
    first counts as smaller.
    """
    if len(sequence) < LEAST:
        none = np.zeros(0, np.int64)
        return none.view(np.uint64), none, none, none
    hashes = mix64(sequence + np.uint64(0x632BE59BD9B4E019 * (function + 1) % 2**64))
    places = np.uint64((1 << max(int(len(sequence)).bit_length(), 1)) - 1)
    low = (hashes & ~places) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while 2 * width <= LEAST:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    if width < LEAST:
        low = np.minimum(low[: width - LEAST], low[LEAST - width :])
    at = (low & places).astype(np.int64)
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    places, left, right = at[first], first, np.append(first[1:], len(at)) + LEAST - 2
    before, after = _next_smaller(low[first].tolist(), places.tolist(), len(hashes))
    left = np.where(left == places - LEAST + 1, before, left)
    right = np.where(right == places + LEAST - 1, after, right)
    return hashes[places], left, places, right


def _next_smaller(values: list[int], places: list[int], size: int) -> tuple[list[int], list[int]]:
    """How far each node of the tree reaches before a smaller one comes, to the left and to the right."""
    before, after, path = [0] * len(values), [size - 1] * len(values), []
    for i, value in enumerate(values):
        while path and values[path[-1]] > value:
            after[path.pop()] = places[i] - 1
        before[i] = places[path[-1]] + 1 if path else 0
        path.append(i)
    return before, after


def _lists_at(offsets: np.ndarray, columns: list[np.ndarray], kind: pa.StructType) -> pa.Array:
    """Lists of structs from their fields; ``offsets`` tells where each list begins."""
    flat = pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kind)], fields=list(kind))
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), flat)


def windows_of(text: Column, places: Column) -> Column:
    """Compact windows, under each hash function, of the stretches of a text that are full of the marks at ``places``.

    All runs of LEAST shingles follow, as windows of function number FUNCTIONS.
    """

    @arrow_udf("array<struct<value: long, function: tinyint, left: int, at: int, right: int>>")
    def of_texts(texts: pa.Array, places: pa.Array) -> pa.Array:
        rows = []
        for a in range(0, len(texts), 64):
            for sequence, marks in zip(_sequences(texts.slice(a, 64))[1], places.slice(a, 64)):
                marks = np.sort(marks.values.to_numpy())
                found = [[np.zeros(0, np.int64)] * 5]
                for part in np.split(marks, np.flatnonzero(np.diff(marks) > STEP // 4) + 1):
                    start = max(int(part[0]) - WIDTH + 1, 0)
                    stretch = sequence[start : int(part[-1]) + WIDTH]
                    for f in range(FUNCTIONS if len(stretch) >= LEAST else 0):
                        values, left, at, right = compact_windows(stretch, f)
                        found.append([values.view(np.int64), np.full(len(at), f), left + start, at + start, right + start])
                    if len(stretch) >= LEAST:
                        runs = shingles(stretch, LEAST)
                        at = np.arange(len(runs)) + start
                        found.append([runs.view(np.int64), np.full(len(at), FUNCTIONS), at, at, at + LEAST - 1])
                rows.append([np.concatenate(c) for c in zip(*found)])
        return _lists_at(np.cumsum([0, *(len(r[0]) for r in rows)]), [np.concatenate(c) for c in zip(*rows)] if rows else [[]] * 5, _WINDOW)

    return of_texts(text, places)


def _arrow(function: Callable[..., pa.Array], kind: str):
    @arrow_udf(kind)
    def one(a: pa.Array) -> pa.Array:
        return in_slices(function, a)

    return one


def _merged(met: list[dict], agree: int) -> list[dict]:
    """Intervals of a text on which ``agree`` functions line it up with the same place of its source."""
    out: list[dict] = []
    near = LEAST // 8
    spans: dict[int, list[dict]] = {}
    for w in sorted(met, key=lambda w: (w["first"], w["shift"])):
        place = w["shift"] // near
        for k in (place, place - 1, place + 1):
            spans[k] = [s for s in spans.get(k, ()) if w["first"] <= s["last"] + 1]
        last = next((s for k in (place, place - 1, place + 1) for s in spans[k] if abs(s["shift"] - w["shift"]) <= near), None)
        if last:
            last["last"] = max(last["last"], w["last"])
            last["functions"].add(w["function"])
        else:
            out.append({**w, "functions": {w["function"]}})
            spans[place].append(out[-1])
    return [{k: s[k] for k in ("shift", "first", "last")} for s in out if len(s["functions"]) >= agree]


def _dense(own: np.ndarray, source: np.ndarray, first: int, end: int, taken: np.ndarray) -> list[tuple[int, int]]:
    """First and last shingles of the parts of a text that the source holds to SHARE, without those taken."""
    held = np.isin(own[first:end], source) & ~taken[first:end]
    if len(held) < LEAST:
        return []
    sums = np.concatenate([[0], np.cumsum(held)])
    dense = np.flatnonzero(sums[LEAST:] - sums[:-LEAST] >= SHARE * LEAST)
    if not len(dense):
        return []
    runs = [np.flatnonzero(held[r[0] : r[-1] + LEAST]) + r[0] + first for r in np.split(dense, np.flatnonzero(np.diff(dense) > LEAST) + 1)]
    return [(int(r[0]), int(r[-1])) for r in runs]


def _verified(own: np.ndarray, candidates: list[dict]) -> list[dict]:
    """Parts of the candidates whose shingles the source holds to SHARE, without parts found before.

    Candidates without shingles are such parts.
    """
    taken = np.zeros(len(own), bool)
    for c in candidates:
        if c["shingles"] is None:
            taken[c["first"] : c["last"] + 1] = True
    candidates = [c for c in candidates if c["shingles"] is not None]
    out = []
    for c in sorted(candidates, key=lambda c: (c["first"] - c["last"], c["source"], c["first"], c["low"])):
        source = np.frombuffer(c["shingles"], np.uint64)
        for a, b in _dense(own, source, max(c["first"], 0), c["last"] + 1, taken):
            # Only what stands near the same place of the source is one passage.
            known, places = np.unique(source, return_index=True)
            held = np.flatnonzero(np.isin(own[a : b + 1], source)) + a
            shifts, counts = np.unique((held - places[np.searchsorted(known, own[held])]) // WIDTH, return_counts=True)
            for shift in (shifts[np.argsort(-counts, kind="stable")][: np.count_nonzero(counts >= MARKS)] * WIDTH).tolist():
                near = max(a - shift - LEAST // 2, 0)
                # A passage of LEAST shingles may begin and end with some that the source lacks.
                for first, last in _dense(own, source[near : max(b - shift + LEAST // 2, 0)], max(a - STEP // 4, 0), b + 1 + STEP // 4, taken):
                    taken[first : last + 1] = True
                    place = c["low"] + near + int(np.argmax(source[near:] == own[first]))
                    out.append({"source": c["source"], "start_word": first, "end_word": last + SHINGLE, "source_word": place})
    return sorted(out, key=lambda s: s["start_word"])


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Passages of 50 words or more that a document with a smaller key holds too.

    Returns ``key``, ``source`` (key of the other document), ``start_word`` and
    ``end_word`` (words from 0, end excluded) and ``source_word`` (about where the
    passage begins there).  Of all documents that share a passage, the first one
    is the source of the others, so copies are not paired with each other.  Keys
    are whole numbers that tell documents apart.  NULL keys, NULL texts and texts
    of fewer words take no part, nor do repeats inside one document.
    """
    texts = docs.where(F.col(key).isNotNull() & F.col(text).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    marks = texts.select("id", F.explode(marks_of(F.col("text"))).alias("m")).select("id", "m.*")
    same = Window.partitionBy("value")
    lists = {"listed": F.count("*").over(same), "earliest": F.min(F.struct("id", "at")).over(same), "latest": F.max("id").over(same)}
    shared = marks.withColumns(lists).where("earliest.id != latest").select("id", "value", "at", "listed", F.col("earliest.id").alias("source"), F.col("earliest.at").alias("of_at"))
    # A mark belongs to a passage only if others are near.  Those of common lines count for any source.
    near = Window.partitionBy("id").orderBy("at").rangeBetween(1 - LEAST, LEAST - 1)
    common = F.count_if(F.col("listed") > SHORT_LIST).over(near)
    rows = kept(shared.withColumns({"near": F.count("*").over(near), "common": common}).where(F.col("near") >= MARKS).drop("near"))
    found = kept(_found(texts, _hulls(rows.where("source != id").withColumn("common", F.lit(0)))))

    left_open = kept(_outside(rows.where("source != id"), found))
    of = rows.where(F.col("listed") <= SHORT_LIST).select("value", F.col("id").alias("source"), F.col("at").alias("of_at"))
    met = left_open.where(F.col("listed") <= SHORT_LIST).drop("source", "of_at").join(of, "value").where("source < id")
    found = kept(found.unionByName(_found(texts, _hulls(met), found)))

    lines = _outside(left_open.where(F.col("listed") > SHORT_LIST), found).groupBy("id").agg(F.collect_list("at").alias("places"))
    lines = kept(lines.where(F.size("places") >= MARKS))
    windows = _some(texts, lines.select("id")).join(lines, "id").select("id", F.explode(windows_of(F.col("text"), F.col("places"))).alias("w")).select("id", "w.*")
    same = Window.partitionBy("function", "value")
    windows = kept(windows.withColumns({"listed": F.count("*").over(same), "earliest": F.min(F.struct("id", "at")).over(same)}).where("listed > 1"))
    if windows.take(1):
        whole = windows.where((F.col("function") == FUNCTIONS) & (F.col("id") != F.col("earliest.id")))
        whole = whole.select("id", "at", F.col("earliest.id").alias("source"), F.col("earliest.at").alias("of_at"), F.lit(MARKS).alias("common"))
        near_copies = windows.where((F.col("function") < FUNCTIONS) & (F.col("listed") <= SHORT_LIST))
        parts = _hulls(whole).unionByName(_lined_up(_met(near_copies, near_copies), AGREE))
        found = found.unionByName(_found(texts, parts, found))
    return found.withColumnRenamed("id", key)


def _outside(marks: DataFrame, found: DataFrame) -> DataFrame:
    """Marks that lie in no passage found before."""
    inside = (F.col("id") == F.col("in")) & F.col("at").between(F.col("start_word"), F.col("end_word") - SHINGLE)
    return marks.join(found.select(F.col("id").alias("in"), "start_word", "end_word"), inside, "left_anti")


def _hulls(met: DataFrame) -> DataFrame:
    """For each two documents with enough marks in common, the parts of both that can hold their passages."""
    hulls = met.groupBy("id", "source").agg(
        (F.count("*") + F.max("common")).alias("marks"),
        *(f(c).alias(n) for c, names in (("at", ("first", "last")), ("of_at", ("low", "high"))) for f, n in zip((F.min, F.max), names)),
    )
    hulls = hulls.where(F.col("marks") >= MARKS)
    return hulls.select("id", "source", *((F.col(c) + F.lit(by)).alias(c) for c, by in (("first", -LEAST), ("last", LEAST), ("low", -LEAST), ("high", LEAST))))


def _met(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Windows lined up with the windows of earlier documents that have the same hash."""
    of = sources.select("value", F.col("id").alias("source"), *(F.col(c).alias(f"of_{c}") for c in ("left", "at", "right")))
    shift = F.col("at") - F.col("of_at")
    first, last = F.greatest("left", F.col("of_left") + shift), F.least("right", F.col("of_right") + shift)
    met = rows.join(of, "value").where((F.col("source") < F.col("id")) & (last - first + 1 >= int(SHARE * LEAST)))
    return met.select("id", "source", shift.alias("shift"), first.alias("first"), last.alias("last"), "function")


def _lined_up(met: DataFrame, agree: int) -> DataFrame:
    """Parts of two documents that ``agree`` hash functions line up."""
    merge = _arrow(lambda lists: pa.array([_merged(m.as_py(), agree) for m in lists], pa.list_(_SPAN)), "array<struct<shift: int, first: int, last: int>>")
    spans = met.groupBy("id", "source").agg(F.collect_list(F.struct("shift", "first", "last", "function")).alias("met"))
    spans = spans.select("id", "source", F.explode(merge("met")).alias("s")).select("id", "source", "s.*")
    low, high = F.col("first") - F.col("shift") - STEP // 4, F.col("last") - F.col("shift") + STEP // 4
    return spans.select("id", "source", "first", "last", low.alias("low"), high.alias("high"))


def _found(texts: DataFrame, spans: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """Verified passages in parts of documents (``first`` to ``last``) and their sources (``low`` to ``high``), apart from those found ``before``."""
    spans = kept(
        spans.withColumn("low", (F.floor(F.greatest("low", F.lit(0)) / STEP) * STEP).cast("int")).withColumn("high", (F.ceil(F.col("high") / STEP) * STEP).cast("int"))
    )
    # Each source's shingles travel once, however many parts of it are asked for.
    sources = _some(texts, spans.select(F.col("source").alias("id"))).select(F.col("id").alias("source"), _sequence()("text").alias("whole"))
    columns = ["id", "source", "low", "first", "last", "shingles"]
    part = F.substring("whole", F.col("low") * 8 + 1, (F.col("high") - F.col("low")) * 8)
    candidates = spans.join(sources, "source").withColumn("shingles", part).select(columns)
    if before is not None:
        taken = before.join(spans.select("id").distinct(), "id", "left_semi")
        taken = taken.select("id", "source", F.lit(0).alias("low"), F.col("start_word").alias("first"), (F.col("end_word") - SHINGLE).alias("last"))
        candidates = candidates.unionByName(taken.withColumn("shingles", F.lit(None).cast("binary")))
    candidates = candidates.groupBy("id").agg(F.collect_list(F.struct(columns[1:])).alias("candidates"))
    return _some(texts, spans.select("id")).join(candidates, "id").select("id", F.explode(_verify()("text", "candidates")).alias("f")).select("id", "f.*")


def _some(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts with given keys, without moving the others where the keys are few enough."""
    ids = kept(ids.distinct())
    return texts.join(F.broadcast(ids) if ids.count() <= SENT_KEYS else ids, "id", "left_semi")


def _sequence():
    """All shingles of a text, as bytes."""

    @arrow_udf("binary")
    def whole(texts: pa.Array) -> pa.Array:
        out = []
        for a in range(0, len(texts), 64):
            out += [s.tobytes() for s in _sequences(texts.slice(a, 64))[1]]
        return pa.array(out, pa.binary())

    return whole


def _verify():
    @arrow_udf("array<struct<source: long, start_word: int, end_word: int, source_word: int>>")
    def verify(texts: pa.Array, candidates: pa.Array) -> pa.Array:
        out = []
        for a in range(0, len(texts), 64):
            _, sequences = _sequences(texts.slice(a, 64))
            # One document's candidates at a time; those of a batch would fill the memory.
            out += [_verified(s, c.as_py()) for s, c in zip(sequences, candidates.slice(a, 64))]
        return pa.array(out, pa.list_(_FOUND))

    return verify


def without_words(text: Column, spans: Column) -> Column:
    """A text without the words of some spans (``start_word``, ``end_word``) and the white space after them."""

    @arrow_udf("string")
    def remaining(texts: pa.Array, cuts: pa.Array) -> pa.Array:
        out = []
        for a in range(0, len(texts), 64):
            part = texts.slice(a, 64)
            found = words(part)
            for k, (whole, spans) in enumerate(zip(part.to_pylist(), cuts.slice(a, 64).to_pylist())):
                if not whole or not spans:
                    out.append(whole)
                    continue
                raw, low, high = whole.encode("utf-8"), found.bounds[k], found.bounds[k + 1]
                starts = found.starts[low:high]
                offset = int(starts[0]) - (len(raw) - len(raw.lstrip(b" \t\n\r\x0b\x0c"))) if len(starts) else 0
                edges = np.append(starts - offset, len(raw))
                keep, at = [], 0
                for s in sorted(spans, key=lambda s: s["start_word"]):
                    keep.append(raw[at : edges[min(s["start_word"], len(edges) - 1)]])
                    at = max(at, int(edges[min(s["end_word"], len(edges) - 1)]))
                out.append(b"".join([*keep, raw[at:]]).decode("utf-8"))
        return pa.array(out, pa.string())

    return remaining(text, spans)
