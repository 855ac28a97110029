"""Ingest jobs: landed payloads to the offers fact table, and the payload
inspections around it (stamps, digests, change detection, events, outcomes,
generic JSON views, the feed catalog).

Each job takes a SparkSession and the folder of stored tables.  Jobs that
write take their output location from :func:`propcast.session.fresh_dir`,
under the cluster's shared checkpoint folder, and return what they wrote
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propcast.functions.stamps import filename_stamp, seconds_between, stamp_to_timestamp
from propcast.operators import json_tree
from propcast.operators.skew import with_key_counts
from propcast.schemas import OFFERS_COLUMNS, OFFERS_SCHEMA
from propcast.session import dealt, fresh_dir
from propcast.sources import payloads as P
from propcast.sources import storage
from propcast.tables import read_table

#: Bytes that travel to Python at once; every worker holds a batch of whole payloads several times over.
BATCH_BYTES = 4 << 20


def _payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "snapshot_payloads")


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.parsed_only(_payloads(spark, data_dir))


def _bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable payloads for Python functions.  Also limits the session's Arrow batches to BATCH_BYTES."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return _parsed(spark, data_dir).select("file_name", "body")


# --- the ingest pipeline ----------------------------------------------------


def ingest_into(payloads: DataFrame, table_path: str, quarantine_path: str, staging_path: str) -> dict:
    """Land payloads in the offers table.

    Bodies are parsed once, by all tasks and with the declared schema, into a stored
    table of the run.  From there corrupt files go to the quarantine table with their file
    name, and the offer rows are staged as JSON Lines under one folder per stamp
    and appended to the typed offers table.
    """
    spark = payloads.sparkSession
    run = fresh_dir(spark, "landed")
    P.landed_rows(P.parse(dealt(payloads, "file_name"))).write.parquet(run)
    landed = spark.read.parquet(run)
    P.corrupt_payloads(landed).write.mode("append").parquet(quarantine_path)
    rows = landed.where("parsed").select(*OFFERS_COLUMNS)
    storage.parsed_json_write(rows, staging_path)
    storage.table_append(spark, rows, table_path)
    return {"table": table_path, "quarantine": quarantine_path, "staging": staging_path}


def ingest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed payload as offers-table rows: runs the whole ingest into
    a fresh location and returns the fact table."""
    root = fresh_dir(spark, "ingest")
    paths = ingest_into(_payloads(spark, data_dir), f"{root}/offers", f"{root}/quarantine", f"{root}/staging")
    return storage.table_read(spark, paths["table"])


def offers_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flattened offer rows of all usable payloads, without writing."""
    return P.offers_flatten(_parsed(spark, data_dir))


def parsed_json_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage flattened rows as JSON Lines by stamp and read them back."""
    path = fresh_dir(spark, "staging")
    storage.parsed_json_write(P.offers_flatten(P.parsed_only(dealt(_payloads(spark, data_dir), "file_name"))), path)
    return storage.parsed_json_read(spark, path)


def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the typed offers table and append the stored prices twice.  They are arranged by day once, for both."""
    path, batch = fresh_dir(spark, "offers"), fresh_dir(spark, "batch")
    storage.table_append(spark, read_table(spark, data_dir, "price_offers"), batch)
    offers = storage.table_read(spark, batch)
    storage.table_create(spark, path, OFFERS_SCHEMA)
    storage.table_append(spark, offers, path, arranged=True)
    storage.table_append(spark, offers, path, arranged=True)
    return storage.table_read(spark, path)


# --- archive ----------------------------------------------------------------


def raw_snapshot_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive payloads by feed and stamp and read the archive back."""
    path = fresh_dir(spark, "raw")
    storage.raw_snapshot_write(_payloads(spark, data_dir), path)
    return storage.raw_snapshot_read(spark, path).drop("archive_file")


def game_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest known teams, start and clock of every weekly game."""
    return P.game_status(P.parsed_only(_payloads(spark, data_dir)))


def raw_snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payload: whether it parses, and its event and offer counts.
    Corrupt files are written aside to a quarantine folder."""
    parsed = P.parse(_payloads(spark, data_dir))
    parsed.where(~F.col("parsed")).select("file_name", "feed", "landed_at", "body").write.parquet(
        fresh_dir(spark, "quarantine")
    )
    ok = F.col("parsed")
    return parsed.select(
        "file_name",
        "parsed",
        F.when(ok, P.event_count(F.col("doc"))).cast("int").alias("event_count"),
        F.when(ok, P.offer_count(F.col("doc"))).cast("int").alias("offer_count"),
    )


# --- payload inspections ----------------------------------------------------


def filename_stamp_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payload's stamp from its file name, as text and timestamp, and
    how many seconds after the stamp it landed."""
    stamped = _payloads(spark, data_dir).select(
        "file_name", "landed_at", filename_stamp(F.col("file_name")).alias("stamp")
    ).withColumn("snapshot_ts", stamp_to_timestamp(F.col("stamp")))
    return stamped.select(
        "file_name",
        "stamp",
        "snapshot_ts",
        seconds_between(F.col("snapshot_ts"), F.col("landed_at")).cast("bigint").alias("lag_seconds"),
    )


def payload_md5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hex MD5 of every payload body and how many other files share it."""
    digests = _payloads(spark, data_dir).select("file_name", F.md5(F.col("body")).alias("digest"))
    return with_key_counts(digests, "digest").select("file_name", "digest", (F.col("key_count") - 1).alias("same_as"))


def stored_path(file_name: F.Column) -> F.Column:
    """Where a landed file is stored: raw/<feed prefix>/<file name>."""
    return F.concat(F.lit("raw/"), F.substring_index(file_name, "_", 1), F.lit("/"), file_name)


def stored_changes(payloads: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per payload: its digest, whether it was never stored (is_new) and
    whether the stored ETag differs from the digest (is_changed).

    A missing stored object reports is_changed false; multipart ETags never
    equal a digest.
    """
    digests = payloads.select(
        "file_name", F.md5(F.col("body")).alias("digest"), stored_path(F.col("file_name")).alias("path")
    )
    manifest = manifest.select(
        "path", F.expr("btrim(etag, '\"')").alias("stored_digest"), F.lit(True).alias("_stored")
    )
    joined = digests.join(manifest, "path", "left")
    stored = F.coalesce(F.col("_stored"), F.lit(False))
    return joined.select(
        "file_name",
        "digest",
        (~stored).alias("is_new"),
        (stored & (F.col("stored_digest") != F.col("digest"))).alias("is_changed"),
    )


def content_change_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads that were never stored or differ from what was stored."""
    return stored_changes(_payloads(spark, data_dir), read_table(spark, data_dir, "object_manifest"))


def longest_gaps(stamps: DataFrame) -> DataFrame:
    """Per feed the newest stamp and the most seconds between neighbouring ones (NULL with fewer than two).

    Gaps are taken within days first and then between days, so that no task sorts
    all stamps of a feed.
    """
    day = F.to_date("snapshot_ts").alias("day")
    stamps = stamps.where("snapshot_ts is not null").select("feed", "snapshot_ts", day).distinct()
    before = F.lag("snapshot_ts").over(Window.partitionBy("feed", "day").orderBy("snapshot_ts"))
    gap = seconds_between(before, F.col("snapshot_ts"))
    days = stamps.withColumn("gap", gap).groupBy("feed", "day").agg(F.max("gap").alias("gap"), F.min("snapshot_ts").alias("first"), F.max("snapshot_ts").alias("last"))
    night = seconds_between(F.lag("last").over(Window.partitionBy("feed").orderBy("day")), F.col("first"))
    return days.withColumn("night", night).groupBy("feed").agg(
        F.max("last").alias("last_snapshot"), F.max(F.greatest("gap", "night")).cast("bigint").alias("max_gap_seconds")
    )


def feed_report(payloads: DataFrame, manifest: DataFrame, routes: DataFrame, league: str) -> DataFrame:
    """One row per feed that the league's catalog expects or that has landed: how
    many files it has, how many are corrupt, never stored or changed since, and how
    regularly it arrives.  A feed without files is silent: all its counts are 0."""
    season = F.col("horizon") == "season"
    slug = F.when(season, F.concat(F.lit(P.SEASON_PREFIX), "subcategory_name")).otherwise(F.col("category_name"))
    expected = routes.where(F.col("group_name") == league).select(slug.alias("feed")).where("feed is not null").distinct()
    parsed = P.parse(payloads).select("file_name", "feed", "parsed")
    files = parsed.join(stored_changes(payloads, manifest), "file_name")
    stamp = stamp_to_timestamp(filename_stamp(F.col("file_name")))
    counts = files.groupBy("feed").agg(
        F.count("*").alias("file_count"),
        F.count_if(~F.col("parsed")).alias("corrupt_count"),
        F.count_if("is_new").alias("unstored_count"),
        F.count_if("is_changed").alias("changed_count"),
    )
    gaps = longest_gaps(parsed.where("parsed").select("feed", stamp.alias("snapshot_ts")))
    feeds = counts.join(gaps, "feed", "left").join(expected.withColumn("in_catalog", F.lit(True)), "feed", "full")
    none = F.lit(0).cast("bigint")
    return feeds.select(
        "feed",
        F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"),
        *(F.coalesce(c, none).alias(c) for c in ("file_count", "corrupt_count", "unstored_count", "changed_count")),
        "last_snapshot",
        "max_gap_seconds",
    )


def feed_health(spark: SparkSession, data_dir: str, league: str = "Pro Football") -> DataFrame:
    """Silent, corrupt, unarchived and interrupted feeds of a league."""
    return feed_report(_payloads(spark, data_dir), read_table(spark, data_dir, "object_manifest"), feed_route(spark, data_dir), league)


def events_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per event of each usable payload."""
    return P.events_table(_parsed(spark, data_dir))


def outcomes_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per outcome with its offer, category and descriptor fields."""
    return P.outcomes_flatten(_parsed(spark, data_dir))


def outcome_event_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly outcomes with event and team details, kept when the event is missing."""
    return P.outcome_event_left_join(_parsed(spark, data_dir))


def offers_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per offer with outcomes spread over indexed columns."""
    return P.offers_wide(_parsed(spark, data_dir))


def label_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season outcome labels split into side and line."""
    return P.label_split(_parsed(spark, data_dir))


def event_offer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season offers of the newest file per feed with player name, line and prices."""
    return P.season_offer_prices(_parsed(spark, data_dir)).drop("feed")


def feeds_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season prices of all feeds in one table, tagged with their feed."""
    return P.season_offer_prices(_parsed(spark, data_dir))


def json_flatten_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf paths and values of every usable payload, 'tags' kept whole."""
    usable = _bodies(spark, data_dir)
    return json_tree.json_flatten_paths(usable, exclude=["tags"])


def json_find_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """First eventId found depth first in each usable payload, and its count."""
    usable = _bodies(spark, data_dir)
    return json_tree.json_find_key(usable, "eventId")


# --- feed catalog -----------------------------------------------------------


def feed_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """One routable feed per event group, category and subcategory, with its
    request URL and horizon ('season' for the player-stats category)."""
    catalog = read_table(spark, data_dir, "feed_catalog")
    cats = catalog.select(
        F.col("name").alias("group_name"), "eventgroup_id", "url_template", F.explode("categories").alias("c")
    )
    subs = cats.select(
        "group_name", "eventgroup_id", "url_template",
        F.col("c.name").alias("category_name"), F.col("c.category_id").alias("category_id"),
        F.explode("c.subcategories").alias("s"),
    )
    url = F.replace(
        F.replace(F.col("url_template"), F.lit("{eventgroup_id}"), F.col("eventgroup_id")),
        F.lit("{category_id}"),
        F.col("category_id"),
    )
    return subs.select(
        "group_name", "eventgroup_id", "category_name", "category_id",
        F.col("s.name").alias("subcategory_name"), F.col("s.subcategory_id").alias("subcategory_id"),
        url.alias("url"),
        F.when(F.col("category_name") == "player-stats", F.lit("season")).otherwise(F.lit("weekly")).alias("horizon"),
    )
