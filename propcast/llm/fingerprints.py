"""Document fingerprints: all shingle hashes below a fixed share of the hash range.

Every text keeps the same share of its shingles, whatever its length, so two
fingerprints hold the same shingles where the texts do.  That gives the share of
a short text that lies in a long one, and the fingerprint of joined texts is the
union of theirs.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from propcast.llm.stored import kept
from propcast.llm.texts import in_slices, shingles, words

SHINGLE = 5
#: One in so many shingles is kept; a power of two.
SCALE = 8
_SHIFT = np.uint64(32 - (SCALE.bit_length() - 1))
#: Keys per group in which neighbours are looked up.
SPAN = 1000
#: Most groups whose first keys are sent to all executors (16 bytes each).
SENT_GROUPS = 1_000_000


def sketches(texts: pa.Array) -> list[np.ndarray]:
    """Sorted kept hashes of each text, as 32-bit numbers.

    A text whose shingles all lie above the limit keeps the smallest one, so only
    texts without words have an empty fingerprint.
    """
    found = words(texts)
    out = []
    for a, b in zip(found.bounds[:-1], found.bounds[1:]):
        all_hashes = shingles(found.hashes[a:b], SHINGLE)
        low = all_hashes[all_hashes < np.uint64(2**64 // SCALE)]
        if not len(low) and len(all_hashes):
            low = all_hashes.min(keepdims=True)
        out.append(np.unique((low >> _SHIFT).astype(np.uint32)))
    return out


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Fingerprint of two texts together."""
    return np.union1d(a, b)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the smaller text that lies in the other one; 1 if both are empty."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    return len(np.intersect1d(a, b, assume_unique=True)) / min(len(a), len(b))


def to_text(sketch: np.ndarray) -> str:
    """Eight hexadecimal digits per kept hash."""
    return sketch.astype(">u4").tobytes().hex()


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text; "" for NULL and for texts without words."""

    @arrow_udf("string")
    def of(texts: pa.Array) -> pa.Array:
        return in_slices(lambda part: pa.array([to_text(s) for s in sketches(part)], pa.string()), texts)

    return of(text)


def with_next_text(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``key``, ``text`` and ``next_text``: the text of the next smaller key, and of the largest after the smallest.

    Keys are whole numbers; NULL keys have no place in the order and are left out.
    Rows that share a key follow each other in the order of their texts.  Each
    group of neighbouring keys also gets the first row of the next group, so no
    task sees more than a group and each text moves once.
    """
    rows = docs.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")
    ).withColumn("part", F.floor(F.col("key") / SPAN))
    parts = Window.orderBy(F.col("part").desc())
    heads = kept(rows.groupBy("part").agg(F.max("key").alias("head")))
    linked = heads.select(
        F.coalesce(F.lag("part").over(parts), F.min("part").over(Window.partitionBy())).alias("to_part"), F.col("head").alias("head_key")
    )
    linked = F.broadcast(linked) if heads.count() <= SENT_GROUPS else linked
    first = (
        rows.join(linked, F.col("key") == F.col("head_key"))
        .groupBy("to_part", "key")
        .agg(F.min("text").alias("text"))
        .select("key", "text", F.col("to_part").alias("part"), F.lit(1).alias("added"))
    )
    order = Window.partitionBy("part").orderBy("added", F.col("key").desc(), "text")
    return (
        rows.withColumn("added", F.lit(0))
        .unionByName(first)
        .withColumn("next_text", F.lead("text").over(order))
        .where("added = 0")
        .select(F.col("key").alias(key), F.col("text").alias(text), "next_text")
    )


def half_replaced(text: str, other: str) -> str:
    """The text with its last half replaced by as many characters from the start of another, or all of that."""
    half = len(text) // 2
    return text[: len(text) - half] + other[:half]


_COMPARED = pa.struct(
    [
        ("n_chars", pa.int64()),
        ("edited_sha256", pa.string()),
        ("fingerprint", pa.string()),
        ("edited_fingerprint", pa.string()),
        ("near_edited", pa.float64()),
        ("near_next", pa.float64()),
    ]
)


def _compared(own: pa.Array, following: pa.Array) -> pa.Array:
    texts = own.to_pylist()
    edited = [half_replaced(t, n) for t, n in zip(texts, following.to_pylist())]
    a, b, c = sketches(own), sketches(pa.array(edited, pa.string())), sketches(following)
    columns = [
        map(len, texts),
        [hashlib.sha256(t.encode("utf-8")).hexdigest() for t in edited],
        map(to_text, a),
        map(to_text, b),
        map(likeness, a, b),
        map(likeness, a, c),
    ]
    return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _COMPARED)], fields=list(_COMPARED))


def compare_edited(text: Column, next_text: Column) -> Column:
    """Fingerprints of a text and of its half-replaced version, and likeness to that and to the next text."""

    @arrow_udf(from_arrow_type(_COMPARED))
    def compared(own: pa.Array, following: pa.Array) -> pa.Array:
        return in_slices(_compared, own, following)

    return compared(text, next_text)
