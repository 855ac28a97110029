"""Season-long projection: season player markets to implied season means and
fantasy totals under PPR, Half PPR and Standard scoring.

Chain: newest file per season feed -> offers joined to their events ->
one price per (player, market) -> implied mean (Poisson for touchdowns and
interceptions, normal with sigma a quarter of the line otherwise) -> weight
per scoring system -> per-player totals, pivot and rollup.  All three
systems are scored in one pass by joining the 24-row weight table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propcast import rules
from propcast.functions import odds, solvers
from propcast.functions.distributions import round_half_even
from propcast.session import fresh_dir
from propcast.sources import payloads as P
from propcast.tables import read_table


def _prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.season_offer_prices(P.parsed_only(read_table(spark, data_dir, "snapshot_payloads")))


def market_means(prices: DataFrame) -> DataFrame:
    """One implied mean per (name, market) of the eight season markets.

    A repeated (name, market) uses its first offer in document order, and the
    solver runs on these rows, of which a player has at most eight.
    """
    first = prices.groupBy("name", "market").agg(
        F.min_by(F.struct("line", "over_odds", "under_odds"), F.struct("offer_ordinal", "file_name")).alias("p")
    ).select("name", "market", "p.*")
    models = F.broadcast(rules.season_models(prices.sparkSession))
    routed = first.join(models, "market")
    pu = odds.fair_under(F.col("over_odds"), F.col("under_odds"))
    sigma = F.when(F.col("model") == "normal", F.col("line") * rules.SEASON_SIGMA_SHARE)
    solved = solvers.implied_struct(F.col("model"), F.col("line"), pu, sigma, F.lit(None), rules.POISSON_MAX_RATE)
    return routed.select("name", "market", "model", solved["mean_outcome"].alias("mean_outcome"))


def weighted_scores(means: DataFrame) -> DataFrame:
    """mean * weight for each scoring system; markets without a weight give no row."""
    weights = F.broadcast(rules.season_weights(means.sparkSession).drop("model"))
    return means.join(weights, "market").select(
        "name", "market", "scoring_system", (F.col("mean_outcome") * F.col("weight")).alias("weighted_score")
    )


def with_player_total(scores: DataFrame) -> DataFrame:
    """The player's total per scoring system on each of the player's rows.

    A partition holds one player's markets for one system (at most eight
    rows), so the window never gathers a large group.
    """
    w = Window.partitionBy("name", "scoring_system")
    return scores.withColumn("player_total", F.sum("weighted_score").over(w))


def _slug(market: str) -> str:
    return market.replace("-", "_")


def pivot(means: DataFrame) -> DataFrame:
    """One row per name, one ``<market>_mean`` column per season market
    (fixed set, NULL when absent)."""
    wide = means.groupBy("name").pivot("market", rules.SEASON_MARKETS).agg(F.first("mean_outcome"))
    return wide.select("name", *[F.col(f"`{m}`").alias(f"{_slug(m)}_mean") for m in rules.SEASON_MARKETS])


def rollup(scores: DataFrame) -> DataFrame:
    """Per (name, scoring_system): has_<market> flags and the total, rounded
    to one decimal with halves to even (NULL when no market has a score).

    Every market has a weight in every system, so it has a score where it has a mean.
    """
    scored = F.col("weighted_score").isNotNull()
    flags = [F.bool_or((F.col("market") == m) & scored).alias(f"has_{_slug(m)}") for m in rules.SEASON_MARKETS]
    total = round_half_even(F.sum("weighted_score"), 1).alias("total_points")
    return scores.groupBy("name", "scoring_system").agg(*flags, total)


def projection(scores: DataFrame) -> DataFrame:
    """Per name and scoring system with at least one mean: the number of
    markets with a mean and the rounded season total."""
    priced = scores.where(F.col("weighted_score").isNotNull())
    return priced.groupBy("name", "scoring_system").agg(
        F.count(F.lit(1)).cast("int").alias("market_count"),
        round_half_even(F.sum("weighted_score"), 1).alias("total_points"),
    )


# --- jobs ---------------------------------------------------------------------


def season_market_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implied season mean per player and market."""
    return market_means(_prices(spark, data_dir))


def season_weighted_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season means weighted under the three scoring systems."""
    return weighted_scores(season_market_means(spark, data_dir))


def player_total_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's season total on every market row, per scoring system."""
    return with_player_total(season_weighted_score(spark, data_dir))


def season_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per season player with a column per market mean."""
    return pivot(season_market_means(spark, data_dir))


def season_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player and scoring system: market flags and the season total."""
    return rollup(season_weighted_score(spark, data_dir))


def write_season_reports(projected: DataFrame, out_dir: str) -> str:
    """One headered CSV report per scoring system under ``out_dir``."""
    projected.repartition("scoring_system").write.partitionBy("scoring_system").mode("errorifexists").csv(
        out_dir, header=True
    )
    return out_dir


def season_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season totals per player and scoring system; writes one report per
    system and returns the reports read back."""
    projected = projection(season_weighted_score(spark, data_dir))
    out = write_season_reports(projected, fresh_dir(spark, "season"))
    return (
        spark.read.schema("name string, market_count int, total_points double, scoring_system string")
        .option("header", "true")
        .option("basePath", out)
        .csv(out)
        .select("name", "scoring_system", "market_count", "total_points")
    )
