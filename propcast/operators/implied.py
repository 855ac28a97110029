"""Market-implied means: invert each board pair's fair under probability
through a Poisson, gamma or normal model.

Solving is the costly step, and many board rows share the same
(line, over, under, parameter).  Each solver therefore runs once per distinct
input tuple and the result is joined back; the distinct set is bounded by
the price grid, not by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propcast import rules
from propcast.functions import distributions as dist
from propcast.functions import odds, solvers
from propcast.schemas import BOARD_COLUMNS

POISSON_MARKETS = [r[0] for r in rules.WEEKLY_MARKET_RULES if r[1] == "poisson"]
GAMMA_MARKETS = [r[0] for r in rules.WEEKLY_MARKET_RULES if r[1] == "gamma"]
NORMAL_MARKETS = [r[0] for r in rules.WEEKLY_MARKET_RULES if r[1] == "normal"]
PRICE = ["outcome_line", "over_odds", "under_odds"]


def _solve_distinct(rows: DataFrame, keys: list[str], solve) -> DataFrame:
    """Run ``solve`` (a DataFrame transform adding result columns) once per
    distinct ``keys`` tuple and join the results back.

    Keys holding NULL cannot be solved; they get NULL outputs through the
    left join, which never matches NULL keys.
    """
    solved = solve(rows.select(*keys).distinct())
    return rows.join(solved, keys, "left")


def with_fair_under(df: DataFrame, out: str = "_pu") -> DataFrame:
    """Adds the margin-free under probability of (over_odds, under_odds)."""
    return df.withColumn(out, odds.fair_under(F.col("over_odds"), F.col("under_odds")))


def solve(df: DataFrame, model: F.Column, parameter: F.Column, threshold: F.Column) -> DataFrame:
    """Adds shape, mean_outcome and prob_bonus from the model, line and odds.

    The solver is a vectorised pandas UDF; its input is projected first so the
    fair probability is computed once on the JVM side.
    """
    staged = with_fair_under(df).withColumn(
        "_s", solvers.implied_struct(model, F.col("outcome_line"), F.col("_pu"), parameter, threshold,
                                     rules.POISSON_MAX_RATE)
    )
    return staged.select(
        *[c for c in df.columns], F.col("_s.shape"), F.col("_s.mean_outcome"), F.col("_s.prob_bonus")
    )


def poisson_columns(df: DataFrame) -> DataFrame:
    """Adds mean_outcome: the Poisson rate implied at outcome_line."""
    null = F.lit(None).cast("double")
    return solve(df, F.lit("poisson"), null, null).drop("shape", "prob_bonus")


def gamma_columns(df: DataFrame, scale_col: str) -> DataFrame:
    """Adds shape, mean_outcome and the chance of more than 100 yards of a
    gamma market with location 0 and the scale in ``scale_col``."""
    return solve(df, F.lit("gamma"), F.col(scale_col), F.lit(rules.GAMMA_BONUS_YARDS))


def normal_columns(df: DataFrame, sigma_col: str) -> DataFrame:
    """Adds mean_outcome = line - sigma * PhiInv(pu) and the chance of more
    than 300 yards."""
    return solve(df, F.lit("normal"), F.col(sigma_col), F.lit(rules.NORMAL_BONUS_YARDS)).drop("shape")


def route(rows: DataFrame) -> DataFrame:
    """Keep modelled markets and add model, weight and bonus_threshold.

    The rules are seven rows, a proven bound, so they are broadcast.
    """
    table = rows.sparkSession.createDataFrame(
        [(m, model, w, b) for m, model, w, b, _ in rules.WEEKLY_MARKET_RULES],
        "subcategory_name string, model string, weight double, bonus_threshold double",
    )
    return rows.join(F.broadcast(table), "subcategory_name")


def model_route(board: DataFrame) -> DataFrame:
    """Modelled board markets only, with model, weight and bonus threshold."""
    return route(board).select(*BOARD_COLUMNS, "model", "weight", "bonus_threshold")


def poisson_mean(board: DataFrame) -> DataFrame:
    """mean_outcome for the counting markets: the Poisson rate implied by the
    fair under at the line (closed form for lines below 1, capped at 50)."""
    rows = board.where(F.col("subcategory_name").isin(*POISSON_MARKETS))
    return _solve_distinct(rows, PRICE, poisson_columns).select(*BOARD_COLUMNS, "mean_outcome")


def gamma_mean(board: DataFrame, scale: float = 25.0) -> DataFrame:
    """shape, mean_outcome and the chance of more than 100 yards for the
    yardage markets, under one gamma scale for all rows (location 0)."""
    rows = board.where(F.col("subcategory_name").isin(*GAMMA_MARKETS)).withColumn(
        "_scale", F.lit(float(scale))
    )
    solved = _solve_distinct(rows, PRICE + ["_scale"], lambda d: gamma_columns(d, "_scale"))
    return solved.select(*BOARD_COLUMNS, "shape", "mean_outcome", "prob_bonus")


def normal_mean(board: DataFrame, sigma: float | None) -> DataFrame:
    """mean_outcome and the chance of more than 300 yards for passing yards,
    with the fitted quarterback sigma."""
    rows = board.where(F.col("subcategory_name").isin(*NORMAL_MARKETS)).withColumn(
        "sigma", F.lit(sigma).cast("double")
    )
    solved = _solve_distinct(rows, PRICE + ["sigma"], lambda d: normal_columns(d, "sigma"))
    return solved.select(*BOARD_COLUMNS, "sigma", "mean_outcome", "prob_bonus")


def juice_haircut(means: DataFrame, mean_col: str = "mean_outcome", out_col: str = "adjusted_mean") -> DataFrame:
    """Cut the touchdown mean by 11%; other markets pass unchanged."""
    adjusted = F.when(
        F.col("subcategory_name") == rules.TD_MARKET, F.col(mean_col) * (1.0 - rules.TD_HAIRCUT)
    ).otherwise(F.col(mean_col))
    return means.withColumn(out_col, adjusted)


def market_weight(market: F.Column) -> F.Column:
    """Fantasy points per unit of a weekly modelled market."""
    out = None
    for m, _model, w, _b, _s in rules.WEEKLY_MARKET_RULES:
        out = F.when(market == m, F.lit(w)) if out is None else out.when(market == m, F.lit(w))
    return out


def fantasy_points(mean: F.Column, weight: F.Column, prob_bonus: F.Column) -> F.Column:
    """mean * weight + 3 * bonus chance, to one decimal, halves to even."""
    return dist.round_half_even(mean * weight + F.lit(rules.BONUS_POINTS) * prob_bonus, 1)


def market_points(board: DataFrame, gamma_scale: float = 25.0, sigma: float | None = None) -> DataFrame:
    """Points of each modelled board pair under one gamma scale and sigma.

    mean_outcome is the reported mean after the touchdown haircut.
    """
    poisson = poisson_mean(board).withColumn("prob_bonus", F.lit(0.0))
    gamma = gamma_mean(board, gamma_scale).drop("shape")
    normal = normal_mean(board, sigma).drop("sigma")
    means = poisson.unionByName(gamma).unionByName(normal)
    adjusted = juice_haircut(means, "mean_outcome", "mean_outcome")
    return adjusted.select(
        *BOARD_COLUMNS,
        "mean_outcome",
        "prob_bonus",
        fantasy_points(F.col("mean_outcome"), market_weight(F.col("subcategory_name")), F.col("prob_bonus")).alias(
            "fpts"
        ),
    )
