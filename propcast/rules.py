"""Market rules as data: which markets are on the board, how each is modelled
and how many fantasy points one unit of it is worth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Weekly over/under markets that are paired into the board.
BOARD_MARKETS = [
    "FG Made",
    "Interceptions O/U",
    "Pass TDs O/U",
    "Pass Yards O/U",
    "Rec Yards O/U",
    "Receptions",
    "Rush + Rec Yards O/U",
    "Rush Yards O/U",
    "PAT Made",
]

# The one-sided touchdown market and the offer label that selects it.
TD_MARKET = "TD Scorer"
TD_OFFER_LABEL = "Anytime TD Scorer"
TD_LINE = 0.5
# Share of the implied touchdown mean kept after the margin haircut.
TD_HAIRCUT = 0.11

# Latest-run window width in minutes.
LATEST_RUN_MINUTES = 15

# Weekly modelled markets: (market, model, points per unit, bonus threshold,
# history statistic used to fit the distribution).
WEEKLY_MARKET_RULES = [
    ("TD Scorer", "poisson", 6.0, None, None),
    ("Receptions", "poisson", 1.0, None, None),
    ("Pass TDs O/U", "poisson", 4.0, None, None),
    ("Interceptions O/U", "poisson", -1.0, None, None),
    ("Rush Yards O/U", "gamma", 0.1, 100.0, "rushing_yards"),
    ("Rec Yards O/U", "gamma", 0.1, 100.0, "receiving_yards"),
    ("Pass Yards O/U", "normal", 0.04, 300.0, "passing_yards"),
]
MODELLED_MARKETS = [r[0] for r in WEEKLY_MARKET_RULES]

# Columns of the weekly statistics that add up to what a market counts.
MARKET_STATISTICS = {
    "TD Scorer": ["rushing_tds", "receiving_tds"],
    "Receptions": ["receptions"],
    "Pass TDs O/U": ["passing_tds"],
    "Interceptions O/U": ["interceptions"],
    "Rush Yards O/U": ["rushing_yards"],
    "Rec Yards O/U": ["receiving_yards"],
    "Pass Yards O/U": ["passing_yards"],
}

# Points for clearing a bonus threshold (100 rushing/receiving, 300 passing yards).
BONUS_POINTS = 3.0
GAMMA_BONUS_YARDS = 100.0
NORMAL_BONUS_YARDS = 300.0

# Markets each position needs priced before its projection is exported.
REQUIRED_MARKETS = {
    "QB": ["TD Scorer", "Pass TDs O/U", "Interceptions O/U", "Rush Yards O/U", "Pass Yards O/U"],
    "RB": ["TD Scorer", "Receptions", "Rush Yards O/U", "Rec Yards O/U"],
    "WR": ["TD Scorer", "Receptions", "Rec Yards O/U"],
    "TE": ["TD Scorer", "Receptions", "Rec Yards O/U"],
}
FANTASY_POSITIONS = ["QB", "RB", "WR", "TE"]

# History positions and statistics used for distribution fits.
FIT_POSITIONS = ["QB", "RB", "WR", "TE"]
FIT_STATISTICS = ["passing_yards", "rushing_yards", "receiving_yards"]
# Quarterback passing history needs more than this many attempts.
QB_MIN_ATTEMPTS = 10

# Season-long markets: (market, model, PPR, Half PPR, Standard points per unit).
SEASON_MARKET_RULES = [
    ("passing-yards", "normal", 0.04, 0.04, 0.04),
    ("passing-tds", "poisson", 4.0, 4.0, 4.0),
    ("rushing-yards", "normal", 0.1, 0.1, 0.1),
    ("rushing-tds", "poisson", 6.0, 6.0, 6.0),
    ("receiving-yards", "normal", 0.1, 0.1, 0.1),
    ("receiving-tds", "poisson", 6.0, 6.0, 6.0),
    ("receptions", "normal", 1.0, 0.5, 0.0),
    ("qb-ints", "poisson", -1.0, -1.0, -1.0),
]
SEASON_MARKETS = [r[0] for r in SEASON_MARKET_RULES]
SCORING_SYSTEMS = ["PPR", "Half PPR", "Standard"]
# Season normal markets use a standard deviation of this share of the line.
SEASON_SIGMA_SHARE = 0.25
# Upper bound of the implied Poisson rate.
POISSON_MAX_RATE = 50.0


def season_weights(spark: SparkSession) -> DataFrame:
    """(market, model, scoring_system, weight), 24 rows."""
    rows = []
    for market, model, ppr, half, std in SEASON_MARKET_RULES:
        for system, w in zip(SCORING_SYSTEMS, (ppr, half, std)):
            rows.append((market, model, system, float(w)))
    return spark.createDataFrame(
        rows, "market string, model string, scoring_system string, weight double"
    )


def season_models(spark: SparkSession) -> DataFrame:
    """(market, model), eight rows."""
    return spark.createDataFrame(
        [(r[0], r[1]) for r in SEASON_MARKET_RULES], "market string, model string"
    )
