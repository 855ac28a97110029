"""Loading the stored tables a job reads, and SQL over them."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from propcast.session import shuffle_by_size

TABLES = [
    "price_offers", "snapshot_payloads", "object_manifest", "roster", "player_weekly",
    "name_aliases", "participant_updates", "feed_catalog",
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet``.  Also fits the session's shuffles to the table's size."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    table = spark.read.parquet(path)
    shuffle_by_size(spark, path)
    return table


def register_views(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> list[str]:
    """Expose stored tables as temporary views under their own names."""
    registered = []
    for name in names or TABLES:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
        registered.append(name)
    return registered


def sql_query(spark: SparkSession, data_dir: str, query: str | Path, args: dict | None = None) -> DataFrame:
    """Run SQL over the stored tables: a text, or the content of a file given as
    ``Path``.  Named parameters (``:name``) are bound by Spark rather than pasted
    into the text."""
    register_views(spark, data_dir)
    return spark.sql(query.read_text(encoding="utf-8") if isinstance(query, Path) else query, args=args or None)
