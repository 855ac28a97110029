"""Exact top-k search by inner product in M-trees.

Largest inner products become smallest distances when every candidate gets one
more component that lifts all of them to the same norm.  The candidates are dealt
to the nearest of a few pivots, and each such part is an M-tree of its own: pages
of vectors with a routing vector, a covering radius and stored distances to it.

A query first searches its home part.  Its k-th best score then rules out other
parts by their radius.  In each part it opens pages in the order of their bounds,
and stored distances spare the computation of most others.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from propcast.llm.stored import kept

#: Vectors per part and per page, queries per block, and most pivots.
PART, PAGE, BLOCK, PIVOTS = 4000, 64, 4000, 4096
#: Distances are compared with this much room for rounding.
_ROOM = 1e-6


def whole_numbers(vector: Column, scale: float = 64.0) -> Column:
    """Components as floor(scale * x); NULL if the vector is NULL or empty or holds NULL, NaN or infinity."""
    good = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    usable = vector.isNotNull() & (F.size(vector) > 0) & F.forall(vector, good)
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _matrix(column, width: int | None = None) -> np.ndarray:
    """Rows of vectors as a matrix; shorter vectors end in zeros."""
    rows = list(column)
    width = width or max(map(len, rows), default=0)
    out = np.zeros((len(rows), width))
    for row, values in zip(out, rows):
        row[: len(values)] = values
    return out


def _lifted(x: np.ndarray, limit: float) -> np.ndarray:
    return np.column_stack([x, np.sqrt(np.maximum(limit - (x * x).sum(1), 0))])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * a @ b.T, 0))


class Pages:
    """One M-tree node over pages of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, limit: float):
        order = np.argsort(ids)
        lifted = _lifted(vectors[order], limit)
        routing = lifted[:: max(PAGE // 2, 1)]
        page = _distances(lifted, routing).argmin(1)
        order = order[np.argsort(page, kind="stable")]
        page = np.sort(page, kind="stable")
        starts = np.flatnonzero(np.r_[True, (page[1:] != page[:-1]) | (np.arange(1, len(page)) % (4 * PAGE) == 0)])
        self.ids, self.vectors = ids[order], vectors[order]
        self.bounds = np.append(starts, len(page))
        self.routing = routing[page[starts]]
        lifted = _lifted(self.vectors, limit)
        self.to_routing = np.concatenate([_distances(lifted[a:b], c[None, :])[:, 0] for a, b, c in zip(self.bounds, self.bounds[1:], self.routing)])
        self.radius = np.maximum.reduceat(self.to_routing, starts)
        self.root = self.routing[:1]
        self.to_root = _distances(self.routing, self.root)[:, 0]

    def search(self, ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int, limit: float) -> tuple[np.ndarray, np.ndarray]:
        """Up to k best scores of each query that are not below ``least``, and their ids (-1: none)."""
        count = len(ids)
        scores, found = np.full((count, k), -np.inf), np.full((count, k), np.iinfo(np.int64).max)
        norms = (queries * queries).sum(1)
        flat = np.column_stack([queries, np.zeros(count)])

        def reach(which):  # a vector at a larger distance scores less than the k-th best
            worst = np.maximum(scores[which, -1], least[which])
            return np.sqrt(np.maximum(norms[which] + limit - 2 * worst, 0)) + _ROOM if len(which) else np.zeros(0)

        everyone = np.arange(count)
        bound = np.abs(_distances(flat, self.root) - self.to_root[None, :]) - self.radius[None, :]
        near = np.flatnonzero((bound <= reach(everyone)[:, None]).any(0))
        to_page = np.full(bound.shape, np.inf)
        to_page[:, near] = _distances(flat, self.routing[near])
        bound = np.maximum(bound, to_page - self.radius[None, :])
        active = everyone
        while len(active):
            best = bound[active].argmin(1)
            open_ = np.isfinite(bound[active, best]) & (bound[active, best] <= reach(active))
            active, best = active[open_], best[open_]
            for p in np.unique(best):
                who = active[best == p]
                a, b = self.bounds[p], self.bounds[p + 1]
                gap = np.abs(to_page[who, p][:, None] - self.to_routing[a:b][None, :])
                rows = np.flatnonzero((gap <= reach(who)[:, None]).any(0)) + a
                values = queries[who] @ self.vectors[rows].T
                values[(ids[who][:, None] == self.ids[rows][None, :]) | (values < least[who][:, None])] = -np.inf
                names = np.where(np.isfinite(values), self.ids[rows][None, :], np.iinfo(np.int64).max)
                values, names = np.hstack([scores[who], values]), np.hstack([found[who], names])
                order = np.lexsort((names, -values), axis=-1)[:, :k]
                scores[who], found[who] = np.take_along_axis(values, order, 1), np.take_along_axis(names, order, 1)
                bound[who, p] = np.inf
        return scores, found


def top_k(vectors: DataFrame, key: str, vector: str, is_query: Column, k: int = 20) -> DataFrame:
    """For each query row its ``k`` best other rows by inner product.

    ``vector`` holds whole numbers; rows where it or the key is NULL take no part.
    Returns ``query_id``, ``rank`` from 1, ``key`` and ``score``, ties to smaller
    keys.  A query never finds rows with its own key.
    """
    rows = kept(
        vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v"), is_query.alias("asks"))
    )
    norm = F.aggregate("v", F.lit(0).cast("long"), lambda total, x: total + x * x)
    size, limit, width, asking = rows.agg(F.count("*"), F.max(norm), F.max(F.size("v")), F.count_if("asks")).first()
    spread = rows.orderBy(F.xxhash64("id"), "id").limit(min(PIVOTS, -(-max(size, 1) // PART))).toPandas()
    if not size:
        return rows.select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), F.col("id").alias(key), F.col("id").alias("score"))
    limit = float(limit)
    pivots = np.unique(_lifted(_matrix(spread["v"], width), limit), axis=0)

    @arrow_udf("struct<part: int, far: double>")
    def nearest(v: pa.Array) -> pa.Array:
        far = _distances(_lifted(_matrix(v.to_pylist(), width), limit), pivots) if len(v) else np.zeros((0, 1))
        return pa.StructArray.from_arrays([pa.array(far.argmin(1), pa.int32()), pa.array(far.min(1), pa.float64())], ["part", "far"])

    dealt = kept(rows.select("*", nearest("v").alias("p")).select("id", "v", "asks", "p.*"))
    sizes = dealt.groupBy("part").agg(F.count("*").alias("size"), F.max("far").alias("radius")).toPandas()
    radius = np.full(len(pivots), -np.inf)
    radius[sizes["part"]] = sizes["radius"]
    splits = np.ones(len(pivots), int)
    splits[sizes["part"]] = -(-sizes["size"] // (2 * PART))
    blocks = -(-max(asking, 1) // BLOCK)
    split = F.element_at(F.array(*(F.lit(int(x)) for x in splits)), F.col("part") + 1)
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    candidates = dealt.select(
        "part", F.pmod(F.xxhash64("id", F.lit(1)), split).cast("int").alias("split"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "id", "v"
    )

    def search(tree: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(tree) or not len(asked):
            return pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")
        pages = Pages(tree["id"].to_numpy(), _matrix(tree["v"], width), limit)
        ids = asked["query"].to_numpy()
        scores, found = pages.search(ids, _matrix(asked["query_v"], width), asked["least"].to_numpy(float), k, limit)
        q, r = np.nonzero(np.isfinite(scores))
        return pd.DataFrame({"query_id": ids[q], "id": found[q, r], "score": scores[q, r].astype("int64")})

    def searched(asked: DataFrame) -> DataFrame:
        asked = asked.select("part", F.explode(F.sequence(F.lit(0), split - 1)).alias("split"), block.alias("block"), F.col("id").alias("query"), F.col("v").alias("query_v"), "least")
        on = ("part", "split", "block")
        return candidates.groupBy(*on).cogroup(asked.groupBy(*on)).applyInPandas(search, "query_id long, id long, score long")

    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    ranked = lambda found: found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    queries = dealt.where("asks").select("id", "v", F.col("part").alias("home"))
    at_home = kept(ranked(searched(queries.select("id", "v", F.col("home").alias("part"), F.lit(-np.inf).alias("least")))))

    @arrow_udf("array<int>")
    def other_parts(v: pa.Array, home: pa.Array, least: pa.Array) -> pa.Array:
        x = _matrix(v.to_pylist(), width)
        reach = np.sqrt(np.maximum((x * x).sum(1) + limit - 2 * least.to_numpy(zero_copy_only=False), 0)) + _ROOM
        near = _distances(np.column_stack([x, np.zeros(len(x))]), pivots) - radius[None, :] <= reach[:, None]
        near[np.arange(len(x)), home.to_numpy()] = False
        return pa.array([np.flatnonzero(row) for row in near], pa.list_(pa.int32()))

    kth = at_home.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("least"))
    asked = queries.join(kth, "id", "left").withColumn("least", F.coalesce("least", F.lit(-np.inf)))
    elsewhere = searched(asked.select("id", "v", "least", F.explode(other_parts("v", "home", "least")).alias("part")))
    return ranked(at_home.drop("rank").unionByName(elsewhere)).select("query_id", "rank", F.col("id").alias(key), "score")
