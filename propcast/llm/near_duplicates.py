"""Near-duplicate documents from bottom-k sketches of one hash function.

A document's sketch holds its SKETCH smallest shingle hashes.  Documents with
equal shingle sets become one class first.  Inverted lists of the retained values
then bring similar classes together: as similar sets share most of their sketches,
each class is listed only under its rarest values, which keeps frequent word pairs
out.  Estimates from the union of two sketches drop most of the pairs, and exact
Jaccard similarity on the full sets confirms the rest.

In each list every class is first compared with a few others, which joins most
near copies to groups.  After that only pairs of a list that lie in different
groups are compared, for long lists in blocks.  No group is missed by that, since
further links inside a group change nothing.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from propcast.llm.components import connected
from propcast.llm.stored import kept
from propcast.llm.texts import in_slices, shingles, words

SKETCH = 32
#: Values of a full sketch under which a class is listed.  Two sets with a
#: similarity of 0.8 differ in 6.4 of 32 values on average, and in 14 or more
#: once in several thousand pairs; such pairs still meet unless all 14 come first.
LISTED = 14
#: Classes of a list with which its others are compared first.
HUBS = 2
#: Lists up to this length give pairs by a join, longer ones in blocks.
SHORT_LIST = 40
#: Rows of a block when the rest of a long list is compared.
BLOCK = 500
#: Most keys that are sent to all executors to pick out rows (8 bytes each).
SENT_KEYS = 5_000_000


def _sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    found = words(texts)
    return [np.unique(shingles(found.hashes[a:b], size)) for a, b in zip(found.bounds[:-1], found.bounds[1:])]


def sketch(text: Column, size: int) -> Column:
    """Number of distinct shingles, digest of the whole set (NULL if empty) and its smallest hashes."""

    def described(texts: pa.Array) -> pa.Array:
        sets = _sets(texts, size)
        digests = [hashlib.blake2b(s.tobytes(), digest_size=16).hexdigest() if len(s) else None for s in sets]
        return pa.StructArray.from_arrays(
            [
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(digests, pa.string()),
                pa.array([s[:SKETCH].view(np.int64) for s in sets], pa.list_(pa.int64())),
            ],
            ["n", "digest", "values"],
        )

    @arrow_udf("struct<n: long, digest: string, values: array<long>>")
    def of(texts: pa.Array) -> pa.Array:
        return in_slices(described, texts)

    return of(text)


def full_set(text: Column, size: int) -> Column:
    """All distinct shingle hashes of a text."""

    @arrow_udf("array<long>")
    def of(texts: pa.Array) -> pa.Array:
        return in_slices(lambda part: pa.array([s.view(np.int64) for s in _sets(part, size)], pa.list_(pa.int64())), texts)

    return of(text)


def inverted_lists(classes: DataFrame, share: float) -> DataFrame:
    """``value``, ``id``, ``n``, ``values`` and ``listed`` (length of the list) of lists with two classes at least.

    A set whose partners all fit into their sketches needs as many values as it can
    have without a partner, plus one; then some shared value is among them.  Around
    the size of a sketch one of two partners may fit and the other not, so such sets
    are listed under all their values.
    """
    prefix = F.floor(F.round((1 - share) * F.col("n"), 6)) + 1
    room = F.when(F.col("n") * share > SKETCH, LISTED).when(F.col("n") > SKETCH * share, SKETCH).otherwise(prefix)
    entries = classes.select("id", "n", room.alias("room"), F.size("values").alias("k"), F.explode("values").alias("value"))
    often = entries.groupBy("value").agg(F.count("*").alias("holders")).where("holders > 1")
    shared = entries.join(often, "value")
    own = Window.partitionBy("id")
    place = F.row_number().over(own.orderBy("holders", "value")) + F.col("k") - F.count("*").over(own)
    chosen = shared.withColumn("place", place).where("place <= room").select("value", "id", "n")
    lengths = chosen.groupBy("value").agg(F.count("*").alias("listed")).where("listed > 1")
    return chosen.join(lengths, "value")


def _similar_sizes(a: Column, b: Column, share: float) -> Column:
    return F.least(a, b) >= F.greatest(a, b) * (share - 1e-9)


def _ordered(pairs: DataFrame, share: float) -> DataFrame:
    alike = (F.col("id") != F.col("other")) & _similar_sizes(F.col("n"), F.col("m"), share)
    return pairs.where(alike).select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()


def first_pairs(lists: DataFrame, share: float) -> DataFrame:
    """Each entry of a list with the HUBS entries that come first in a random order of all classes."""
    first = F.min(F.struct(F.xxhash64("id").alias("order"), F.col("id").alias("other"), F.col("n").alias("m")))
    hubs = lists.groupBy("value", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(HUBS)).alias("draw")).agg(first.alias("hub"))
    return _ordered(lists.join(hubs.select("value", "hub.other", "hub.m"), "value"), share)


def short_list_pairs(members: DataFrame, share: float) -> DataFrame:
    """Pairs of short lists whose classes are in different groups."""
    short = members.where(F.col("listed") <= SHORT_LIST).select("value", "id", "n", "component")
    return _ordered(short.join(short.toDF("value", "other", "m", "group"), "value").where("id < other and component != group"), share)


def estimated(a: Column, b: Column) -> Column:
    """Similarity estimate: share of the smallest values of the union that both sketches hold."""
    union = F.slice(F.sort_array(F.array_union(a, b)), 1, SKETCH)
    return F.size(F.array_intersect(F.array_intersect(a, b), union)) / F.size(union)


def _least_estimate(share: float) -> float:
    """Estimates of a pair at the limit fall below this once in a million."""
    return share - 4.8 * (share * (1 - share) / SKETCH) ** 0.5


def confirmed(pairs: DataFrame, classes: DataFrame, sets: DataFrame, share: float) -> DataFrame:
    """Pairs whose sketches let them reach ``share`` and whose full sets do."""
    sketches = classes.select("id", "values")
    near = (
        pairs.join(sketches.toDF("a", "values_a"), "a")
        .join(sketches.toDF("b", "values_b"), "b")
        .where(estimated(F.col("values_a"), F.col("values_b")) >= _least_estimate(share))
        .select("a", "b")
    )
    common = F.size(F.array_intersect("set_a", "set_b"))
    total = F.size("set_a") + F.size("set_b") - common
    percent = round(share * 100)
    return near.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b").where(common * 100 >= total * percent).select("a", "b")


def _common(a: pd.Series, b: pd.Series, columns: int = 4096) -> np.ndarray:
    """Number of values that each set of ``a`` shares with each set of ``b``."""
    sizes = np.array([len(s) for s in [*a, *b]])
    values, codes, held = np.unique(np.concatenate([*a, *b]), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sizes)), sizes)
    column = np.where(held > 1, np.cumsum(held > 1) - 1, -1)[codes]
    out = np.zeros((len(a), len(b)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for start in range(0, int(column[-1]) + 1, columns):
        low, high = np.searchsorted(column, [start, start + columns])
        table = np.zeros((len(sizes), columns), np.float32)
        table[row[low:high], column[low:high] - start] = 1
        out += table[: len(a)] @ table[len(a) :].T
    return out


def long_list_links(members: DataFrame, sets: DataFrame, share: float) -> DataFrame:
    """Links between the groups that the classes of a long list belong to.

    Classes outside a list's main group are compared with all others of the list,
    in blocks and on their full sets.  One link for each class and group is enough.
    """
    members = members.where(F.col("listed") > SHORT_LIST)
    main = members.groupBy("value", "component").agg(F.count("*").alias("size")).groupBy("value")
    main = main.agg(F.max(F.struct("size", "component"))["component"].alias("main"), F.count("*").alias("groups")).where("groups > 1")
    members = members.join(main, "value").join(sets, "id")
    blocks = F.ceil(F.col("listed") / BLOCK).cast("int")
    block = F.pmod(F.xxhash64("id"), blocks).cast("int")
    every = F.explode(F.sequence(F.lit(0), blocks - 1))
    columns = ["value", "id", "component", "set"]
    dealt = (
        members.where("component != main")
        .select(*columns, F.lit(True).alias("outside"), block.alias("i"), every.alias("j"))
        .unionByName(members.select(*columns, F.lit(False).alias("outside"), every.alias("i"), block.alias("j")))
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        x, y = rows[rows["outside"]], rows[~rows["outside"]]
        if not len(x) or not len(y):
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        common = _common(x["set"], y["set"])
        total = x["set"].map(len).to_numpy()[:, None] + y["set"].map(len).to_numpy()[None, :] - common
        linked = common * 100 >= total * round(share * 100)
        i, j = np.nonzero(linked & (x["component"].to_numpy()[:, None] != y["component"].to_numpy()[None, :]))
        links = pd.DataFrame({"a": x["id"].to_numpy()[i], "b": y["id"].to_numpy()[j], "to": y["component"].to_numpy()[j]})
        return links.drop_duplicates(["a", "to"])[["a", "b"]]

    return dealt.groupBy("value", "i", "j").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 5, share: float = 0.8) -> DataFrame:
    """Groups of documents that are linked by a Jaccard similarity of ``share`` or more.

    Returns ``key``, ``n_shingles``, ``component_id`` (smallest key reachable over
    links) and ``kept`` (whether the document is that one), one row per row of
    ``docs``.  Keys are whole numbers; of rows that share a key but not a text, one
    text is compared.  Rows with a NULL key are kept without a group.  Texts with fewer words than a
    shingle are one shingle.  NULL texts and texts without words have no shingles
    and no links.
    """
    described = kept(docs.select(F.col(key).cast("long").alias("id"), sketch(F.col(text), shingle).alias("s")).select("id", "s.*"))
    copies = kept(described.where("digest is not null and id is not null").groupBy("digest").agg(F.min("id").alias("first")))
    firsts = copies.select(F.col("digest"), F.col("first").alias("id"))
    classes = kept(described.join(firsts, ["digest", "id"]).select("id", "n", "values").dropDuplicates(["id"]))
    lists = kept(inverted_lists(classes, share))
    listed = kept(lists.select("id").distinct())
    chosen = F.broadcast(listed) if listed.count() <= SENT_KEYS else listed
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).join(chosen, "id", "left_semi")
    sets = kept(texts.select("id", full_set(F.col("text"), shingle).alias("set")))
    links = confirmed(first_pairs(lists, share), classes, sets, share)
    groups = kept(connected(links).toDF("id", "component"))
    members = kept(lists.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id")))
    of = members.select("id", "component").distinct()
    more = confirmed(short_list_pairs(members, share), classes, sets, share).union(long_list_links(members, sets, share))
    more = more.join(of.toDF("a", "group_a"), "a").join(of.toDF("b", "group_b"), "b")
    wider = connected(more.select(F.col("group_a").alias("a"), F.col("group_b").alias("b"))).toDF("component", "wider")
    groups = of.join(wider, "component", "left").select(F.col("id").alias("first"), F.coalesce("wider", "component").alias("component"))
    return (
        described.join(copies, "digest", "left")
        .join(groups, "first", "left")
        .withColumn("component_id", F.coalesce("component", "first", "id"))
        .withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)))
        .select(F.col("id").alias(key), F.col("n").alias("n_shingles"), "component_id", "kept")
    )
