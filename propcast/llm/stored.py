"""Intermediate tables that survive the loss of an executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from propcast.session import fresh_dir


def kept(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a new table in the shared checkpoint folder and read it from there.

    Unlike a checkpoint, the table tells Spark its true size, which later joins
    need.  The folder can be deleted once the results of a job are stored.
    """
    path = fresh_dir(df.sparkSession, "kept")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
