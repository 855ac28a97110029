"""Structured Streaming jobs over a landing folder of payload files.

The landing folder receives Parquet files of landed payloads
(file_name, feed, landed_at, body) as they arrive.  Spark's file source
tracks which files it has read in the checkpoint, so a stopped and restarted
query neither loses nor repeats a file.

``stream_ingest`` is stateless (parse and flatten per file), so it writes
through Spark's Parquet file sink, whose commit log makes each micro-batch
appear exactly once.  Corrupt payloads go to a quarantine sink the same way.

``stream_projection_refresh`` keeps the prices of the latest poll run as state:
one entry per player, market, side, line and stamp, carried from batch to batch.
A batch adds its own rows, drops what the newest stamp has made old, and publishes
the projection of what is left.  It never reads the offers table, so its cost
follows the batch and the number of priced players, not the table's age.  State,
offers and projection of a batch lie in its own ``batch_id=`` folders, so a
replay after a failure adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from propcast.operators import board
from propcast.schemas import OFFERS_SCHEMA
from propcast.session import child_dirs, path_exists
from propcast.sources import payloads as P

LANDING_SCHEMA = "file_name string, feed string, landed_at timestamp_ntz, body string"


def landed(spark: SparkSession, landing_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream of payload rows."""
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_path)


def stream_ingest(spark: SparkSession, landing_path: str, table_path: str, quarantine_path: str,
                  checkpoint_path: str, max_files_per_trigger: int | None = None,
                  available_now: bool = True) -> list[StreamingQuery]:
    """Start the ingest: usable payloads flattened into the offers table,
    corrupt ones into the quarantine table.  Returns both queries; with
    ``available_now`` they stop once every landed file is processed."""
    parsed = P.parse(landed(spark, landing_path, max_files_per_trigger))
    offers = P.offers_flatten(parsed.where("parsed"))
    corrupt = parsed.where(~F.col("parsed")).select("file_name", "feed", "landed_at", "body")

    def start(df: DataFrame, path: str, name: str) -> StreamingQuery:
        writer = df.writeStream.format("parquet").outputMode("append").option(
            "checkpointLocation", f"{checkpoint_path.rstrip('/')}/{name}"
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start(path)

    return [start(offers, table_path, "offers"), start(corrupt, quarantine_path, "quarantine")]


def read_offers_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The offers table a stream wrote (its commit log decides which files count)."""
    return spark.read.schema(OFFERS_SCHEMA).parquet(table_path)


#: What tells prices apart.  Everything else that an offer row holds plays no part in the projection.
PRICE_KEY = ["participant_name", "subcategory_name", "offer_label", "outcome_label", "outcome_line", "timestamp"]


def newest_prices(offers: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """The latest run's prices among new offers and an earlier state.

    Prices that differ only in their odds stay apart.  The newest stamp never goes
    back, so a price once outside the latest run cannot return and need not be kept;
    late files count by their stamp.
    """
    rows = offers.select(*PRICE_KEY, "outcome_oddsAmerican")
    rows = rows if before is None else rows.unionByName(before)
    return board.latest_run_filter(rows).distinct()


def stream_projection_refresh(spark: SparkSession, landing_path: str, table_path: str, publish_path: str,
                              checkpoint_path: str, project, max_files_per_trigger: int | None = None,
                              available_now: bool = True) -> StreamingQuery:
    """After each ingested batch, bring the projection up to date and publish it.

    ``project`` maps the prices of the latest run (a DataFrame as from
    :func:`newest_prices`) to the projection.  They are kept beside the offers
    table, under ``<table_path>_prices``.  A replayed batch whose publication
    finished is skipped; unfinished parts of a batch are replaced in its own folders.
    """
    parsed = P.parse(landed(spark, landing_path, max_files_per_trigger))
    offers = P.offers_flatten(parsed.where("parsed"))
    state_path = f"{table_path.rstrip('/')}_prices"

    def stored(session: SparkSession, rows: DataFrame, folder: str) -> DataFrame:
        """Write rows unless an earlier attempt finished that; read them back."""
        if not path_exists(session, f"{folder}/_SUCCESS"):
            rows.write.mode("overwrite").parquet(folder)
        return session.read.schema(rows.schema).parquet(folder)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if path_exists(session, f"{publish_path.rstrip('/')}/batch_id={batch_id}/_SUCCESS"):
            return
        new = stored(session, batch, f"{table_path.rstrip('/')}/batch_id={batch_id}")
        earlier = max((i for i in _batch_ids(session, state_path) if i < batch_id), default=None)
        schema = new.select(*PRICE_KEY, "outcome_oddsAmerican").schema
        before = None if earlier is None else session.read.schema(schema).parquet(f"{state_path}/batch_id={earlier}")
        prices = stored(session, newest_prices(new, before), f"{state_path}/batch_id={batch_id}")
        stored(session, project(prices), f"{publish_path.rstrip('/')}/batch_id={batch_id}")

    writer = offers.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _batch_ids(spark: SparkSession, path: str) -> list[int]:
    return [int(d.split("=", 1)[1]) for d in child_dirs(spark, path) if d.startswith("batch_id=")]


def latest_publication(spark: SparkSession, publish_path: str) -> DataFrame:
    """The projection published by the newest batch (read from its folder, so
    an empty publication still has its schema)."""
    ids = _batch_ids(spark, publish_path)
    if not ids:
        raise ValueError(f"nothing has been published under {publish_path}")
    return spark.read.parquet(f"{publish_path.rstrip('/')}/batch_id={max(ids)}")
