"""The participant dimension: sportsbook participant ids with their latest
name and type, built from the offers table or maintained by upsert batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propcast import rules
from propcast.operators.players import alias_lookup
from propcast.session import fresh_dir
from propcast.sources.keyed import KeyedTable
from propcast.tables import read_table

KEYS = ["participant_id"]


def dimension_from_offers(offers: DataFrame) -> DataFrame:
    """One row per non-NULL participant_id: the name and type of its newest
    row (ties broken by the greatest name, then type), first and last seen
    stamps and the row count.

    A grouped aggregate with partial aggregation: a participant holding a
    large share of all rows is combined on every task before the shuffle, so
    no task receives its raw rows.
    """
    latest = F.max(F.struct("timestamp", "participant_name", "participant_type"))
    return (
        offers.where(F.col("participant_id").isNotNull())
        .groupBy("participant_id")
        .agg(
            latest.alias("_l"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
            F.count(F.lit(1)).alias("offer_rows"),
        )
        .select(
            "participant_id",
            F.col("_l.participant_name").alias("participant_name"),
            F.col("_l.participant_type").alias("participant_type"),
            "first_seen",
            "last_seen",
            "offer_rows",
        )
    )


def participant_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The participant dimension built from the stored offers."""
    return dimension_from_offers(read_table(spark, data_dir, "price_offers"))


def crosswalk(dimension: DataFrame, aliases: DataFrame, roster: DataFrame) -> DataFrame:
    """Roster player of each participant, looked up by name through the alias map.

    Only a name with exactly one player at a fantasy position is matched; namesakes
    make it ambiguous.  Empty names match nothing.
    """
    candidates = roster.where(F.col("position").isin(*rules.FANTASY_POSITIONS)).groupBy("display_name")
    candidates = candidates.agg(F.count("*").cast("int").alias("found"), F.max("player_id").alias("player"))
    named = dimension.join(alias_lookup(aliases), F.col("participant_name") == F.col("sportsbook_name"), "left")
    name = F.when(F.col("participant_name") != "", F.coalesce("roster_name", "participant_name"))
    met = named.withColumn("looked_up", name).join(candidates, F.col("looked_up") == F.col("display_name"), "left")
    found = F.coalesce("found", F.lit(0))
    return met.select(
        "participant_id",
        "participant_name",
        F.when(found == 1, F.col("player")).alias("player_id"),
        found.alias("candidate_count"),
        F.when(found == 0, "unmatched").when(found == 1, "matched").otherwise("ambiguous").alias("status"),
    )


def player_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links sportsbook participant ids to roster player ids."""
    return crosswalk(participant_dimension(spark, data_dir), read_table(spark, data_dir, "name_aliases"), read_table(spark, data_dir, "roster"))


def participant_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the update batches in ascending order to an empty dimension and return its rows.

    The batch numbers are the only thing that the driver collects.
    """
    updates = read_table(spark, data_dir, "participant_updates").select(
        "batch_id", "participant_id", "participant_name", "participant_type", "updated_at"
    )
    dimension = KeyedTable(spark, fresh_dir(spark, "participants"), updates.schema, KEYS, buckets=4)
    for (number,) in updates.select("batch_id").distinct().orderBy("batch_id").collect():
        dimension.apply(updates.where(F.col("batch_id") == number), number)
    return dimension.read()
