"""Ranked search for words: the documents that match an item's terms best.

Each task lays the terms that the items ask for and a range of its documents out
as a grid whose cells hold what a term adds to a document's score.  The grid is
kept as a tree of ever smaller squares; empty ones are left out, and each square
knows its largest value.  An item goes down the rows of all of its terms at once.
The sum of the squares' values is a bound for every document below them, so only
the most promising document ranges are opened, down to single documents with
exact scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from propcast.llm.stored import kept
from propcast.llm.texts import column_bytes, cut_texts, in_slices

#: Most cells and documents of one tree, which bounds a task's memory.
CELLS, DOCUMENTS = 1_000_000, 8_192
#: Terms of items that are searched for in one pass over the documents.
BLOCK_TERMS = 500_000
#: Document ranges that an item opens at once.
OPENED = 64

_TERM = np.ones(256, bool)
_TERM[:0x80] = [chr(b).isalnum() for b in range(0x80)]
_CUTS = _TERM[:, None] != _TERM[None, :]


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every term of a column and where each text's terms begin."""
    spans = cut_texts(texts, _CUTS)
    solid = _TERM[spans.data[spans.starts]]
    return spans.hashes[solid].view(np.int64), np.append(0, np.cumsum(solid))[spans.bounds]


def _lists(values: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, kind))


def term_hashes(text: Column) -> Column:
    """Hashes of a text's terms with A-Z in lower case, in order and with repeats; NULL has none."""

    @arrow_udf("array<long>")
    def hashed(texts: pa.Array) -> pa.Array:
        return in_slices(lambda part: _lists(*_terms(part), pa.int64()), pc.ascii_lower(texts))

    return hashed(text)


def _counts(asked: np.ndarray):
    """Column function: number of terms of a text, and the asked terms in it with their frequencies."""

    def of_slice(texts: pa.Array) -> pa.Array:
        hashes, bounds = _terms(texts)
        at = np.minimum(np.searchsorted(asked, hashes), len(asked) - 1)
        known = asked[at] == hashes
        row = np.repeat(np.arange(len(texts)), np.diff(bounds))[known]
        cells, counts = np.unique(row * len(asked) + at[known], return_counts=True)
        ends = np.searchsorted(cells, np.arange(len(texts) + 1) * len(asked))
        columns = [pa.array(np.diff(bounds), pa.int64()), _lists(cells % len(asked), ends, pa.int32()), _lists(counts, ends, pa.int32())]
        return pa.StructArray.from_arrays(columns, ["length", "terms", "counts"])

    @arrow_udf("struct<length: long, terms: array<int>, counts: array<int>>")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield in_slices(of_slice, pc.ascii_lower(texts))

    return counted


class Treap:
    """Largest values of the non-empty squares of a grid, from single cells up to the whole.

    ``value[s]`` belongs to squares of 2**s rows and columns.  ``child[s]`` gives
    for the quarters of a square (two rows by two columns) their numbers on the
    level below, -1 where nothing is.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, height: int):
        self.height = height
        order = np.lexsort((columns, rows))
        rows, columns, values = rows[order].astype(np.int64), columns[order].astype(np.int64), values[order]
        self.cells = rows, columns
        self.value, self.child = [values], [None]
        for _ in range(height):
            quarter = (rows & 1) * 2 + (columns & 1)
            squares, first, which = np.unique((rows >> 1 << 32) | (columns >> 1), return_index=True, return_inverse=True)
            rows, columns = squares >> 32, squares & 0xFFFFFFFF
            child = np.full((len(squares), 4), -1)
            child[which, quarter] = np.arange(len(which))
            largest = np.zeros(len(squares), values.dtype)
            np.maximum.at(largest, which, values)
            values = largest
            self.value.append(values)
            self.child.append(child)

    def best(self, rows: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Columns whose values in ``rows`` add up to the ``k`` largest sums, and all that equal the last of these.

        Only sums above zero that are not below ``least`` count.
        """
        waiting, turn = [], count()

        def wait(level, places, squares):
            bounds = np.append(self.value[level], 0)[squares].sum(1)
            open_ = bounds >= least
            if open_.any():
                heappush(waiting, (-int(bounds.max()), next(turn), level, places[open_], squares[open_], bounds[open_]))

        columns, sums = np.zeros(0, np.int64), np.zeros(0, np.int64)
        least = max(least, 1)
        wait(self.height, np.zeros(1, np.int64), np.zeros((1, len(rows)), np.int64))
        while waiting:
            highest, _, level, places, squares, bounds = heappop(waiting)
            if -highest < least:
                break
            if not level:
                columns, sums = np.append(columns, places), np.append(sums, bounds)
                if len(sums) >= k:
                    least = max(least, int(np.partition(sums, -k)[-k]))
                    stays = sums >= least
                    columns, sums = columns[stays], sums[stays]
                continue
            if len(places) > OPENED:
                order = np.argsort(-bounds, kind="stable")
                wait(level, places[order[OPENED:]], squares[order[OPENED:]])
                places, squares = places[order[:OPENED]], squares[order[:OPENED]]
            half = (rows >> (level - 1) & 1) * 2
            children = np.concatenate([np.where(squares < 0, -1, self.child[level][squares, half + side]) for side in (0, 1)])
            wait(level - 1, np.concatenate([2 * places, 2 * places + 1]), children)
        return columns, sums


def _merged(sums: np.ndarray, keys: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k largest sums, equal ones by ascending key."""
    order = np.lexsort((keys, -sums))[:k]
    return sums[order], keys[order]


def _searcher(items: list[tuple[int, np.ndarray]], weights: np.ndarray, documents: int, length: int, k: int):
    """Partition function: the best documents of a partition for each item, given by numbers of its terms."""
    # Terms of like weight share squares, which keeps the bounds close.
    order = np.argsort(weights, kind="stable")
    place = np.argsort(order)
    items = [(item, place[terms]) for item, terms in items]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in items]

        def look(keys, sizes, terms, counts, bounds):
            of_size = 10 + 90 * sizes * documents // length
            column = np.repeat(np.arange(len(keys)), np.diff(bounds))
            values = weights[terms] * (1_000_000_000 * counts // (1_000 * counts + 8 * of_size[column]))
            some = values > 0
            if not some.any():
                return
            tree = Treap(place[terms[some]], column[some], values[some], max(len(weights) - 1, len(keys) - 1, 1).bit_length())
            for i, (_, rows) in enumerate(items):
                sums, found = best[i]
                columns, new = tree.best(rows, k, int(sums[-1]) if len(sums) == k else 1)
                if len(new):
                    best[i] = _merged(np.append(sums, new), np.append(found, keys[columns]), k)

        waiting, cells, rows = [], 0, 0
        for batch in batches:
            for start in range(0, len(batch), 64):
                part = batch.slice(start, 64)
                size = pc.sum(pc.list_value_length(part["terms"])).as_py() or 0
                if waiting and (cells + size > CELLS or rows + len(part) > DOCUMENTS):
                    look(*_joined(waiting))
                    waiting, cells, rows = [], 0, 0
                waiting.append(part)
                cells, rows = cells + size, rows + len(part)
        if waiting:
            look(*_joined(waiting))
        for (item, _), (sums, keys) in zip(items, best):
            if len(sums):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(sums), item)), pa.array(keys), pa.array(sums)], ["item", "key", "score"])

    return search


def _joined(parts: list[pa.RecordBatch]) -> tuple[np.ndarray, ...]:
    """Keys, lengths, terms and their counts of all rows, and where each row's terms begin."""
    keys, lengths, terms, counts = pa.Table.from_batches(parts).combine_chunks().columns
    bounds = np.append(0, np.cumsum(pc.list_value_length(terms).to_numpy()))
    flat = lambda lists: pc.list_flatten(lists).to_numpy().astype(np.int64)
    return keys.to_numpy(), lengths.to_numpy(), flat(terms), flat(counts), bounds


def top_documents(docs: DataFrame, items: DataFrame, doc_key: str = "doc_id", item_key: str = "item_id", text: str = "text", k: int = 10) -> DataFrame:
    """For each item its ``k`` best documents: ``item_key``, ``rank`` from 1, ``doc_key``, ``score``.

    A term counts once per item, more the fewer documents hold it, and more the
    more often it occurs in a document for its length.  Only scores above 0 are
    returned, equal ones by ascending key.  Keys are whole numbers.  Items with
    the same key are one item with the terms of all; NULL keys take no part as
    items, and documents without a key count in the statistics but are not
    returned.  Items are searched for in blocks of a bounded number of terms.
    """
    asked = kept(
        items.where(F.col(item_key).isNotNull())
        .select(F.col(item_key).cast("long").alias("item"), F.explode(F.array_distinct(term_hashes(F.col(text)))).alias("term"))
        .distinct()
    )
    blocks = -(-asked.count() // BLOCK_TERMS)
    found = docs.sparkSession.createDataFrame([], "item long, key long, score long, rank int")
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).toArrow()
        if len(rows):
            found = found.unionByName(_search_block(docs, rows, doc_key, text, k))
    return found.select(F.col("item").alias(item_key), "rank", F.col("key").alias(doc_key), "score")


def _search_block(docs: DataFrame, rows: pa.Table, doc_key: str, text: str, k: int) -> DataFrame:
    """The search for items given as rows of ``item`` and ``term``."""
    hashes, which = np.unique(rows["term"].to_numpy(), return_inverse=True)
    counted = kept(docs.select(F.col(doc_key).cast("long").alias("key"), _counts(hashes)(F.col(text)).alias("c")).where("c.length > 0").select("key", "c.*"))
    documents, length = counted.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df")).toArrow()
    df = np.zeros(len(hashes), np.int64)
    df[holding["term"].to_numpy()] = holding["df"].to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)
    by_item: dict[int, list[int]] = {}
    for item, term in zip(rows["item"].to_pylist(), which.tolist()):
        by_item.setdefault(item, []).append(term)
    search = _searcher([(item, np.array(terms)) for item, terms in by_item.items()], weights, documents, max(length, 1), k)
    best = counted.where("key is not null").mapInArrow(search, "item long, key long, score long")
    first = Window.partitionBy("item").orderBy(F.col("score").desc(), "key")
    return best.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)
