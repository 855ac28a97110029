"""Bounded samples of labelled documents, from which the text classifiers learn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learns: Column, rows: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``text`` and ``label`` (0 or 1) of at most ``rows`` documents that have a label.

    ``learns`` says which rows of ``labels`` may be used.  The rows with the
    smallest hashes of their key are taken, so the sample is the same on every
    run.  It holds ``rows`` short rows before the texts are joined, which makes
    it safe to send to all executors.
    """
    chosen = (
        labels.where(learns & F.col(label).isin(0, 1) & F.col(key).isNotNull())
        .select(F.col(key).alias("labelled_key"), F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("labelled_key"), "labelled_key", "label")
        .limit(rows)
    )
    texts = docs.select(F.col(key).alias("text_key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), F.col("text_key") == F.col("labelled_key")).select("text", "label")
