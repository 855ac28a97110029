"""Grouped figures on every row, for keys that a large share of all rows may have."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propcast.session import fresh_dir

#: A key is frequent if it holds at least this share of all rows, so there are at most 1 / FREQUENT such keys.
FREQUENT = 0.001


def with_key_counts(rows: DataFrame, key: str, out: str = "key_count") -> DataFrame:
    """Adds the number of rows that have the same ``key``, NULL for a NULL key.

    The counts of frequent keys are few and go to the rows; only rows of other keys
    are shuffled, and none of those keys makes a large group.  ``rows`` is computed
    once, into a table of its own.
    """
    path = fresh_dir(rows.sparkSession, "counted")
    rows.write.parquet(path)
    rows = rows.sparkSession.read.schema(rows.schema).parquet(path)
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias(out))
    limit = max(rows.count() * FREQUENT, 2)
    frequent = F.broadcast(counts.where(F.col(out) >= limit))
    known = rows.join(frequent, key, "left")
    rest = known.where(F.col(out).isNull()).drop(out).join(counts.where(F.col(out) < limit), key, "left")
    return known.where(F.col(out).isNotNull()).unionByName(rest).select(*rows.columns, out)
