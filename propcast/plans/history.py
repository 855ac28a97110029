"""Jobs over past games and over stored tables as a whole."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propcast import rules
from propcast.functions import odds
from propcast.operators import board, players
from propcast.session import fresh_dir, shuffle_partitions
from propcast.tables import read_table, sql_query

#: Offers, players and first and last stamp per market.
MARKET_OVERVIEW = Path(__file__).with_name("market_overview.sql")


def game_points(history: DataFrame) -> DataFrame:
    """Fantasy points of each player's past games, rounded to 2 decimals.

    Uses the weekly projection's weights and its bonus for more than 100 rushing
    or receiving and more than 300 passing yards.  Missing statistics count as 0;
    repeated rows of a game count once.
    """
    stat = lambda name: F.coalesce(F.col(name).cast("double"), F.lit(0.0))
    weight = {market: points for market, _, points, _, _ in rules.WEEKLY_MARKET_RULES}
    points = (
        weight["TD Scorer"] * (stat("rushing_tds") + stat("receiving_tds"))
        + weight["Receptions"] * stat("receptions")
        + weight["Pass TDs O/U"] * stat("passing_tds")
        + weight["Interceptions O/U"] * stat("interceptions")
    )
    for market, _, points_per_yard, threshold, yards in rules.WEEKLY_MARKET_RULES:
        if yards:
            bonus = F.when(stat(yards) > threshold, rules.BONUS_POINTS).otherwise(0.0)
            points = points + points_per_yard * stat(yards) + bonus
    games = history.dropDuplicates(["player_id", "season", "week"])
    columns = ["player_id", "player_display_name", "position", "season", "week", "season_type"]
    return games.select(*columns, F.round(points, 2).alias("fpts"))


def actual_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fantasy points that players scored in each past game."""
    return game_points(read_table(spark, data_dir, "player_weekly"))


#: Everything that tells one price series from another.
SERIES = ["offer_eventId", "subcategory_name", "offer_label", "outcome_label", "participant_name", "outcome_line"]


def price_stretches(offers: DataFrame) -> DataFrame:
    """One row per period in which a price stood unchanged.

    A series has one price per stamp, the greatest if rows differ.  A stretch lasts
    until the series' next stamp with another price; missed polls end nothing, and
    late rows count at their own stamp.  Rows are dealt by series, all lines together,
    and only then combined: a task that combined the polls of a large stored file
    would hold them all.  One shuffle serves the groups and the windows.
    """
    price = odds.parse_american("outcome_oddsAmerican", zero_is_null=True)
    polls = offers.select(*SERIES, "timestamp", price.alias("odds")).where("odds is not null")
    polls = polls.repartition(shuffle_partitions(offers.sparkSession), *SERIES[:-1])
    polls = polls.groupBy(*SERIES, "timestamp").agg(F.max("odds").alias("odds"))
    series = Window.partitionBy(*SERIES)
    ordered = series.orderBy("timestamp")
    numbered = polls.select(
        "*", F.row_number().over(ordered).alias("n"), F.count("*").over(series).alias("polls"), F.lag("odds").over(ordered).alias("before")
    )
    starts = numbered.where("before is null or before != odds")
    count = F.coalesce(F.lead("n").over(ordered), F.col("polls") + 1) - F.col("n")
    return starts.select(
        *SERIES, "odds", F.col("timestamp").alias("valid_from"), F.lead("timestamp").over(ordered).alias("valid_to"), count.alias("poll_count")
    )


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored polls condensed to the periods in which each price stood."""
    return price_stretches(read_table(spark, data_dir, "price_offers"))


def hit_rates(prices: DataFrame, positions: DataFrame, history: DataFrame) -> DataFrame:
    """How often each player beat the current line in past games, beside the market's fair chance.

    Games are those of the roster name and position that the price resolves to, each
    counted once.  Players without games stay, with no rate.
    """
    value = None
    for market, columns in rules.MARKET_STATISTICS.items():
        total = sum((F.col(c).cast("double") for c in columns[1:]), F.col(columns[0]).cast("double"))
        value = F.when(F.col("subcategory_name") == market, total) if value is None else value.when(F.col("subcategory_name") == market, total)
    games = history.dropDuplicates(["player_id", "season", "week"]).withColumnsRenamed({"position": "played", "player_display_name": "player"})
    priced = prices.where(F.col("subcategory_name").isin(*rules.MARKET_STATISTICS)).join(positions, "participant_name", "left")
    met = priced.join(games, (F.col("resolved_name") == F.col("player")) & (F.col("position") == F.col("played")), "left").withColumn("value", value)
    counted = met.groupBy("participant_name", "subcategory_name", "position", "outcome_line", "over_odds", "under_odds").agg(
        F.count("value").alias("games"), F.count_if(F.col("value") > F.col("outcome_line")).alias("overs")
    )
    fair = odds.fair_probabilities(F.col("over_odds"), F.col("under_odds"))["fair_over"]
    rated = counted.withColumn("hit_rate", F.when(F.col("games") > 0, F.col("overs") / F.col("games"))).withColumn("fair_over", fair)
    columns = ["participant_name", "subcategory_name", "position", "outcome_line", "games", "overs", "hit_rate", "fair_over"]
    return rated.select(*columns, (F.col("hit_rate") - F.col("fair_over")).alias("edge"))


def line_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lines against the players' past games."""
    offers, aliases, roster, games = (read_table(spark, data_dir, t) for t in ("price_offers", "name_aliases", "roster", "player_weekly"))
    prices = board.current_price(board.latest_run_filter(offers))
    return hit_rates(prices, players.player_positions(prices, aliases, roster), games)


def market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stored market overview query over the tables."""
    return sql_query(spark, data_dir, MARKET_OVERVIEW)


def scaled_sum(spark: SparkSession, data_dir: str, factor: float = 1.1) -> DataFrame:
    """Store every event's value times ``factor`` in single precision, and sum the stored values."""
    path = fresh_dir(spark, "scaled")
    events = read_table(spark, data_dir, "events")
    events.select(F.col("event_id").alias("id"), (F.col("value") * factor).cast("float").alias("value")).write.parquet(path)
    return spark.read.parquet(path).agg(F.sum(F.col("value").cast("double")).alias("sum_values"))
