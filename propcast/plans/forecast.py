"""Game-by-game projection of fantasy points, learned from past seasons.

Each game is described by what was known before it: the average of its position,
the player's own average, and that of the player's latest games.  The weights of
these three are fitted by least squares on the earlier seasons.  Spark adds up the
products that the fit needs; the driver solves four equations.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propcast.plans.history import game_points
from propcast.tables import read_table

#: Games of a position's average that a player's own average starts from, and the latest games that count apart.
PRIOR_GAMES, LATEST = 4, 6
FEATURES = ["one", "usual", "own", "latest"]


def known_before(games: DataFrame) -> DataFrame:
    """Adds the features of each game, from earlier weeks only.

    ``usual`` is NULL in the first week of all, when nothing is known yet.
    """
    group = F.coalesce("position", F.lit(""))
    weeks = games.groupBy(group.alias("group"), "season", "week").agg(F.sum("fpts").alias("points"), F.count("*").alias("games"))
    every = weeks.groupBy("season", "week").agg(F.sum("points").alias("all_points"), F.sum("games").alias("all_games"))
    # One row per position and week, and one per week: small however many games there are.
    earlier = lambda *keys: Window.partitionBy(*keys).orderBy("season", "week").rowsBetween(Window.unboundedPreceding, -1)
    mean = lambda points, games, window: F.sum(points).over(window) / F.sum(games).over(window)
    overall = every.select("season", "week", mean("all_points", "all_games", earlier()).alias("overall"))
    by_group = weeks.select("group", "season", "week", mean("points", "games", earlier("group")).alias("of_group"))
    usual = by_group.join(overall, ["season", "week"]).select("group", "season", "week", F.coalesce("of_group", "overall").alias("usual"))
    own = earlier("player_id")
    recent = Window.partitionBy("player_id").orderBy("season", "week").rowsBetween(-LATEST, -1)
    shrunk = lambda window: (F.coalesce(F.sum("fpts").over(window), F.lit(0.0)) + PRIOR_GAMES * F.col("usual")) / (F.count("fpts").over(window) + PRIOR_GAMES)
    known = games.withColumn("group", group).join(usual, ["group", "season", "week"])
    return known.select("player_id", "season", "week", "fpts", F.lit(1.0).alias("one"), "usual", shrunk(own).alias("own"), shrunk(recent).alias("latest"))


def fit(known: DataFrame) -> np.ndarray:
    """Weights of the features, by least squares."""
    columns = [*FEATURES, "fpts"]
    sums = [F.sum(F.col(a) * F.col(b)) for a in FEATURES for b in columns]
    row = known.where("usual is not null").agg(*sums).first()
    table = np.array([x or 0.0 for x in row]).reshape(len(FEATURES), len(columns))
    return np.linalg.lstsq(table[:, :-1], table[:, -1], rcond=None)[0]


def project_newest_season(games: DataFrame) -> DataFrame:
    """Actual and projected points of every game of the newest season.

    The weights come from the earlier seasons; without any there are no rows.
    """
    known = known_before(games)
    first, newest = games.agg(F.min("season"), F.max("season")).first()
    weights = fit(known.where(F.col("season") < newest)) if newest != first else np.zeros(len(FEATURES))
    projected = sum((float(w) * F.col(c) for w, c in zip(weights, FEATURES)), F.lit(0.0))
    rows = known.where((F.col("season") == newest) & F.lit(newest != first))
    return rows.select("player_id", "season", "week", F.col("fpts").alias("actual_points"), projected.alias("predicted_points"))


def game_projection_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projected points of the newest season's games, learned from the seasons before it."""
    return project_newest_season(game_points(read_table(spark, data_dir, "player_weekly")))
