"""Weekly projection jobs, from the offers table to fantasy points.

The chain is: latest-run board -> margin removal -> alias and roster position
-> model routing -> fitted parameters -> implied means -> touchdown haircut ->
points per market -> per-player pivot, totals, market list, completeness and
the optimizer export.  It is one lazy plan per output; nothing is collected
except two scalars (the newest stamp and the quarterback sigma).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propcast import rules
from propcast.functions import distributions as dist
from propcast.functions import odds
from propcast.operators import board as B
from propcast.operators import fitting, implied, players
from propcast.schemas import BOARD_COLUMNS
from propcast.tables import read_table

GAMMA_DEFAULT_SCALE = 25.0


def _offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_offers")


def _board(spark: SparkSession, data_dir: str, ordered: bool = False) -> DataFrame:
    return B.market_board(_offers(spark, data_dir), ordered=ordered)


def _positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return players.player_positions(
        _offers(spark, data_dir),
        read_table(spark, data_dir, "name_aliases"),
        read_table(spark, data_dir, "roster"),
    )


def _qb_sigma(spark: SparkSession, data_dir: str) -> float | None:
    row = fitting.normal_fit(read_table(spark, data_dir, "player_weekly")).first()
    return None if row is None else row["sigma"]


# --- board -------------------------------------------------------------------

def latest_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest price stamp of the offers table."""
    return B.latest_stamp(_offers(spark, data_dir))


def latest_run_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices of the latest poll run (15-minute window)."""
    return B.latest_run_filter(_offers(spark, data_dir))


def market_side_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Over and under rows of the nine paired markets in the latest run."""
    return B.market_side_filter(B.latest_run_filter(_offers(spark, data_dir)))


def one_sided_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """The anytime touchdown market of the latest run, made two-sided."""
    return B.one_sided_market(B.latest_run_filter(_offers(spark, data_dir)))


def over_under_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every latest over joined to every latest under of its player and market."""
    return B.over_under_pair(B.market_side_filter(B.latest_run_filter(_offers(spark, data_dir))))


def market_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current board in board order."""
    return _board(spark, data_dir, ordered=True)


def odds_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored price as INT odds, decimal odds and implied probability."""
    o = odds.parse_american("outcome_oddsAmerican", zero_is_null=True)
    return _offers(spark, data_dir).select(
        "participant_name", "subcategory_name", "outcome_label", "outcome_oddsAmerican", "timestamp",
        o.alias("odds"),
    ).select(
        "*",
        odds.decimal_odds(F.col("odds")).alias("decimal_odds"),
        odds.implied_probability(F.col("odds")).alias("implied_probability"),
    )


def devig(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fair over and under probabilities and the vig of each board pair."""
    return B.devig(_board(spark, data_dir))


def report_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first twenty board rows in board order, ranked."""
    return B.report_preview(_board(spark, data_dir))


def weekly_td_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anytime-touchdown points: Poisson mean at line 0.5, 11% haircut, 6 per TD.

    With a line below 1 the Poisson mean has the closed form -ln(pu), so this
    job needs no solver and stays in whole-stage code generation.
    """
    td = B.one_sided_market(B.latest_run_filter(_offers(spark, data_dir)))
    pu = odds.fair_under(F.col("over_odds"), F.col("under_odds"))
    mean = -F.log(pu) * (1.0 - rules.TD_HAIRCUT)
    return td.select("participant_name", "over_odds", "timestamp", mean.alias("td_mean")).withColumn(
        "td_points", dist.round_half_even(F.col("td_mean") * 6.0, 1)
    )


# --- players -----------------------------------------------------------------

def player_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sportsbook name -> resolved name and fantasy position."""
    return _positions(spark, data_dir)


def positioned_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """The board with resolved names and positions."""
    return players.positioned_board(_board(spark, data_dir), _positions(spark, data_dir))


def complete_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each positioned player has every required market priced."""
    return players.complete_flag(positioned_board(spark, data_dir))


def market_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct modelled markets priced per positioned player."""
    return players.market_list(positioned_board(spark, data_dir))


# --- models ------------------------------------------------------------------

def model_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modelled board rows with distribution family, weight and bonus threshold."""
    return implied.model_route(_board(spark, data_dir))


def poisson_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implied Poisson means of the counting markets."""
    return implied.poisson_mean(_board(spark, data_dir))


def gamma_mean(spark: SparkSession, data_dir: str, scale: float = GAMMA_DEFAULT_SCALE) -> DataFrame:
    """Implied gamma means of the yardage markets under one scale."""
    return implied.gamma_mean(_board(spark, data_dir), scale)


def normal_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implied normal means of passing yards with the fitted quarterback sigma."""
    return implied.normal_mean(_board(spark, data_dir), _qb_sigma(spark, data_dir))


def juice_haircut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counting-market means with the touchdown haircut applied."""
    return implied.juice_haircut(implied.poisson_mean(_board(spark, data_dir))).drop("mean_outcome")


def market_points(spark: SparkSession, data_dir: str, scale: float = GAMMA_DEFAULT_SCALE) -> DataFrame:
    """Points per modelled board pair under one gamma scale and the QB sigma."""
    return implied.market_points(_board(spark, data_dir), scale, _qb_sigma(spark, data_dir))


def history_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The positive weekly values behind the yardage fits."""
    return fitting.history_sample(read_table(spark, data_dir, "player_weekly"))


def normal_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal fit of quarterback passing yards."""
    return fitting.normal_fit(read_table(spark, data_dir, "player_weekly"))


def gamma_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-parameter gamma fits per position and yardage statistic."""
    return fitting.gamma_fit(fitting.history_sample(read_table(spark, data_dir, "player_weekly")))


# --- the weekly projection ---------------------------------------------------

def statistic_of(market: F.Column) -> F.Column:
    """History statistic behind a yardage market, NULL for counting markets."""
    out = None
    for m, _model, _w, _b, stat in rules.WEEKLY_MARKET_RULES:
        if stat is None:
            continue
        out = F.when(market == m, F.lit(stat)) if out is None else out.when(market == m, F.lit(stat))
    return out


def with_parameters(routed: DataFrame, gamma_fits: DataFrame, sigma: float | None) -> DataFrame:
    """Attach each price's model parameter: the gamma scale of its position and
    statistic, or the quarterback sigma for the normal market.

    The fits hold at most twelve rows, so they are broadcast.
    """
    scales = gamma_fits.select("position", "statistic", F.col("scale").alias("gamma_scale"))
    keyed = routed.withColumn("statistic", statistic_of(F.col("subcategory_name")))
    joined = keyed.join(F.broadcast(scales), ["position", "statistic"], "left")
    parameter = (
        F.when(F.col("model") == "gamma", F.col("gamma_scale"))
        .when(F.col("model") == "normal", F.lit(sigma).cast("double"))
    )
    return joined.withColumn("parameter", parameter).drop("gamma_scale")


def implied_outcomes(priced: DataFrame) -> DataFrame:
    """mean_outcome and prob_bonus of every routed price, by its model.

    Poisson rows get bonus 0.  Invalid inputs (NULL odds, line or parameter)
    give NULLs instead of failing.  The solver runs once per distinct
    (model, line, over, under, parameter, threshold); the distinct set is
    bounded by the price grid, not by the number of rows, and is joined back
    null-safely.
    """
    keys = ["model", "outcome_line", "over_odds", "under_odds", "parameter", "bonus_threshold"]
    distinct = priced.select(*keys).distinct()
    solved = implied.solve(distinct, F.col("model"), F.col("parameter"), F.col("bonus_threshold")).select(
        *keys,
        "mean_outcome",
        F.when(F.col("model") == "poisson", F.lit(0.0)).otherwise(F.col("prob_bonus")).alias("prob_bonus"),
    )
    joined = priced.join(solved, [priced[k].eqNullSafe(solved[k]) for k in keys], "left")
    return joined.select(priced["*"], solved["mean_outcome"], solved["prob_bonus"])


def long_report_from(offers: DataFrame, aliases: DataFrame, roster: DataFrame, history: DataFrame,
                     sigma: float | None = None, board: DataFrame | None = None) -> DataFrame:
    """One row per price of a modelled market (of ``board``, else of the whole board): odds, fair probabilities,
    vig, resolved player and position, model parameter, implied mean (after the
    touchdown haircut), bonus chance and points."""
    if sigma is None:
        row = fitting.normal_fit(history).first()
        sigma = None if row is None else row["sigma"]
    board = B.devig(B.market_board(offers, ordered=False) if board is None else board)
    # Only names on the board need a position, so they are resolved from the
    # board itself rather than from a second scan of the whole offers table.
    positioned = board.join(players.player_positions(board, aliases, roster), "participant_name", "left")
    routed = implied.route(positioned)
    gamma_fits = fitting.gamma_fit(fitting.history_sample(history))
    priced = with_parameters(routed, gamma_fits, sigma)
    means = implied_outcomes(priced)
    adjusted = implied.juice_haircut(means, "mean_outcome", "mean_outcome")
    return adjusted.select(
        "participant_name", "resolved_name", "position", "subcategory_name", "model",
        "outcome_line", "over_odds", "under_odds", "timestamp",
        "fair_over", "fair_under", "vig", "parameter",
        "mean_outcome", "prob_bonus",
        implied.fantasy_points(F.col("mean_outcome"), F.col("weight"), F.col("prob_bonus")).alias("fpts"),
    )


def _summary(long: DataFrame) -> DataFrame:
    """Per (resolved_name, position): the market pivot of summed means and
    bonus chances, total points, the market list and completeness, in one
    grouped aggregate.  Players without a position are left out."""
    positioned = long.where(F.col("position").isNotNull())
    market = F.col("subcategory_name")
    cells = []
    for m in rules.MODELLED_MARKETS:
        slug = market_slug(m)
        cells.append(F.sum(F.when(market == m, F.col("mean_outcome"))).alias(f"mean_{slug}"))
        cells.append(F.sum(F.when(market == m, F.col("prob_bonus"))).alias(f"prob_bonus_{slug}"))
    have = F.collect_set(F.when(F.col("mean_outcome").isNotNull(), market))
    grouped = positioned.groupBy("resolved_name", "position").agg(
        *cells,
        F.sum("fpts").alias("_fpts"),
        F.array_join(F.array_sort(F.collect_set(market)), ", ").alias("markets"),
        have.alias("_have"),
    )
    missing = F.array_except(players.required_markets_column(F.col("position")), F.col("_have"))
    return grouped.select(
        "resolved_name",
        "position",
        dist.round_half_even(F.col("_fpts"), 1).alias("fpts"),
        *[c for c in grouped.columns if c.startswith("mean_") or c.startswith("prob_bonus_")],
        "markets",
        F.size("_have").cast("int").alias("market_count"),
        F.coalesce(F.size(missing) == 0, F.lit(False)).alias("is_complete"),
    )


def market_slug(market: str) -> str:
    """Report column suffix of a market: ' O/U' and ' Scorer' dropped, snake case."""
    short = market.replace(" O/U", "").replace(" Scorer", "")
    return "".join(ch if ch.isalnum() else "_" for ch in short.lower()).strip("_")


def _inputs(spark: SparkSession, data_dir: str):
    return (
        _offers(spark, data_dir),
        read_table(spark, data_dir, "name_aliases"),
        read_table(spark, data_dir, "roster"),
        read_table(spark, data_dir, "player_weekly"),
    )


def weekly_long_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long weekly report: one row per player and modelled board pair."""
    return long_report_from(*_inputs(spark, data_dir))


def parameter_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yardage prices with their fitted gamma scale or the quarterback sigma."""
    offers, aliases, roster, history = _inputs(spark, data_dir)
    board = B.market_board(offers, ordered=False)
    positioned = board.join(players.player_positions(offers, aliases, roster), "participant_name", "left")
    routed = implied.route(positioned).where(F.col("model") != "poisson")
    priced = with_parameters(routed, fitting.gamma_fit(fitting.history_sample(history)), _qb_sigma(spark, data_dir))
    return priced.select(*BOARD_COLUMNS, "resolved_name", "position", "model", "statistic", "parameter")


def market_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player by market pivot with total points and the market list."""
    return _summary(weekly_long_report(spark, data_dir)).drop("market_count", "is_complete")


def player_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total weekly points per player and position (sum of rounded market points)."""
    long = weekly_long_report(spark, data_dir).where(F.col("position").isNotNull())
    return long.groupBy("resolved_name", "position").agg(
        dist.round_half_even(F.sum("fpts"), 1).alias("fpts")
    )


def summary_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot, total points and market list per player and position."""
    return market_pivot(spark, data_dir)


def project(offers: DataFrame, aliases: DataFrame, roster: DataFrame, history: DataFrame) -> DataFrame:
    """The per-player weekly projection of an offers table.

    Every player and market counts once, with its current price, so alternate
    lines and repeated polls do not add up.
    """
    prices = B.current_price(B.latest_run_filter(offers))
    return _summary(long_report_from(offers, aliases, roster, history, board=prices))


def current_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one price per player and market that the projection uses."""
    return B.current_price(B.latest_run_filter(_offers(spark, data_dir)))


def weekly_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: per-player weekly projection with completeness."""
    return project(*_inputs(spark, data_dir))


def optimizer_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete players only, as Name and Projection."""
    summary = weekly_projection(spark, data_dir)
    return summary.where("is_complete").select(
        F.col("resolved_name").alias("Name"), F.col("fpts").alias("Projection")
    )


def write_weekly_reports(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write the long report, the player summary and the optimizer export as
    headered CSV folders under ``out_dir`` (which must not hold them yet);
    returns their paths.

    The summary is written first and read back for the export.
    """
    out = out_dir.rstrip("/")
    paths = {"long": f"{out}/long", "summary": f"{out}/summary", "export": f"{out}/export"}
    weekly_long_report(spark, data_dir).write.mode("errorifexists").csv(paths["long"], header=True)
    weekly_projection(spark, data_dir).write.mode("errorifexists").parquet(f"{out}/summary_parquet")
    summary = spark.read.parquet(f"{out}/summary_parquet")
    summary.write.mode("errorifexists").csv(paths["summary"], header=True)
    summary.where("is_complete").select(
        F.col("resolved_name").alias("Name"), F.col("fpts").alias("Projection")
    ).write.mode("errorifexists").csv(paths["export"], header=True)
    return paths
