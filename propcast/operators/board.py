"""The board: the latest paired over/under prices of each player and market.

Every function takes the offers fact table (or the output of an earlier step)
and returns a DataFrame, so steps compose with ``df.transform``.

The latest-run cutoff is one scalar (the table's newest stamp).  It is
computed once and applied as a literal, so the predicate reaches the Parquet
scan as a pushed filter and prunes row groups by their statistics; a scalar
subquery would not be pushed down.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propcast import rules
from propcast.functions import odds
from propcast.schemas import BOARD_COLUMNS

#: Groups over which the overs of one player and market are dealt when they are paired.
SHARES = 32


def latest_stamp(offers: DataFrame) -> DataFrame:
    """One row, ``max_timestamp``: the newest stamp of the whole table.

    NULL stamps are ignored; an empty table gives one NULL row.
    """
    return offers.agg(F.max("timestamp").alias("max_timestamp"))


def latest_cutoff(offers: DataFrame, minutes: int = rules.LATEST_RUN_MINUTES) -> dt.datetime | None:
    """The exclusive lower bound of the latest run: newest stamp minus the width.

    Spark answers the global maximum with a partial aggregate per task and a
    single-row final step, so only one value reaches the driver.
    """
    row = latest_stamp(offers).first()
    newest = None if row is None else row[0]
    return None if newest is None else newest - dt.timedelta(minutes=minutes)


def latest_run_filter(offers: DataFrame, minutes: int = rules.LATEST_RUN_MINUTES,
                      cutoff: dt.datetime | None = None) -> DataFrame:
    """Rows strictly newer than the newest stamp minus ``minutes``, unchanged.

    The cutoff depends only on the table, not on the clock, player or market.
    Pass ``cutoff`` to reuse one computed earlier.
    """
    if cutoff is None:
        cutoff = latest_cutoff(offers, minutes)
    if cutoff is None:
        return offers.where(F.lit(False))
    return offers.where(F.col("timestamp") > ntz_literal(cutoff))


def ntz_literal(value: dt.datetime) -> F.Column:
    """A TIMESTAMP_NTZ literal from a naive datetime, free of any time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def market_side_filter(latest: DataFrame) -> DataFrame:
    """Over and Under rows (exact labels) of the nine paired markets, odds as INT."""
    return latest.where(
        F.col("outcome_label").isin("Over", "Under")
        & F.col("subcategory_name").isin(*rules.BOARD_MARKETS)
    ).select(
        "participant_name",
        "subcategory_name",
        "outcome_label",
        "outcome_line",
        odds.parse_american("outcome_oddsAmerican").alias("odds"),
        "timestamp",
    )


def one_sided_market(latest: DataFrame) -> DataFrame:
    """The anytime touchdown market made two-sided.

    Line 0.5 whatever is stored, under odds = -over odds, one row per distinct
    (participant_name, over_odds, timestamp).  Other touchdown offers (first,
    last, 2+) are not part of it.
    """
    over = odds.parse_american("outcome_oddsAmerican")
    return (
        latest.where(
            (F.col("subcategory_name") == rules.TD_MARKET)
            & (F.col("offer_label") == rules.TD_OFFER_LABEL)
        )
        .select("participant_name", "timestamp", over.alias("over_odds"))
        .distinct()
        .select(
            "participant_name",
            F.lit(rules.TD_MARKET).alias("subcategory_name"),
            F.lit(rules.TD_LINE).cast("double").alias("outcome_line"),
            "over_odds",
            (-F.col("over_odds")).alias("under_odds"),
            "timestamp",
        )
    )


def _sides(sides: DataFrame):
    over = sides.where(F.col("outcome_label") == "Over").select(
        "participant_name", "subcategory_name", "outcome_line",
        F.col("odds").alias("over_odds"), "timestamp",
    )
    under = sides.where(F.col("outcome_label") == "Under").select(
        "participant_name", "subcategory_name", F.col("odds").alias("under_odds"),
    )
    return over, under


def _joined(over: DataFrame, under: DataFrame) -> DataFrame:
    """Overs with the unders of their player and market.

    The overs of one player and market are dealt over ``SHARES`` groups, which
    all get the unders, so that no task makes all pairs of a hot player.
    """
    share = F.pmod(F.xxhash64("outcome_line", "over_odds", "timestamp"), F.lit(SHARES)).alias("_share")
    shares = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SHARES - 1).cast("long"))).alias("_share")
    keys = ["participant_name", "subcategory_name", "_share"]
    return over.select("*", share).join(under.select("*", shares).hint("merge"), keys).drop("_share")


def over_under_pair(sides: DataFrame) -> DataFrame:
    """Every over row joined to every under row of the same player and market.

    Line and stamp come from the over.  Repeated inputs give repeated pairs, so
    the output is a bag.  To keep a hot player from multiplying raw rows in one
    task, each side is first reduced to distinct price groups with a count;
    the join pairs groups, and each group pair is expanded by the product of
    the counts, which is exactly the number of raw pairs it stands for.
    """
    over, under = _sides(sides)
    keys = ["participant_name", "subcategory_name"]
    over_groups = over.groupBy(*keys, "outcome_line", "over_odds", "timestamp").agg(
        F.count(F.lit(1)).alias("n_over")
    )
    under_groups = under.groupBy(*keys, "under_odds").agg(F.count(F.lit(1)).alias("n_under"))
    paired = _joined(over_groups, under_groups)
    # Two explodes, one per side, keep the arrays as short as a side's own repeats.
    repeats = lambda n: F.explode(F.sequence(F.lit(1).cast("long"), F.col(n))).alias("_copy")
    per_over = paired.select(*BOARD_COLUMNS, "n_under", repeats("n_over")).drop("_copy")
    return per_over.select(*BOARD_COLUMNS, repeats("n_under")).drop("_copy")


def distinct_pairs(sides: DataFrame) -> DataFrame:
    """The distinct over/under pairs: the set behind :func:`over_under_pair`.

    Both sides are deduplicated before the join, so the join emits each
    distinct pair once and the hot player's repeats never meet.
    """
    over, under = _sides(sides)
    return _joined(over.distinct(), under.distinct()).select(*BOARD_COLUMNS)


def market_board(offers: DataFrame, minutes: int = rules.LATEST_RUN_MINUTES,
                 cutoff: dt.datetime | None = None, ordered: bool = True) -> DataFrame:
    """The current board: distinct union of paired prices and touchdown prices.

    Ordered by player (nulls last), then stamp descending, when ``ordered``.
    """
    latest = latest_run_filter(offers, minutes, cutoff)
    # Both parts are sets, and of different markets, so the union needs no pass to remove copies.
    board = distinct_pairs(market_side_filter(latest)).unionByName(one_sided_market(latest))
    if ordered:
        board = board.orderBy(F.asc_nulls_last("participant_name"), F.desc("timestamp"))
    return board


def current_price(latest: DataFrame) -> DataFrame:
    """One usable price per player and market of the latest run.

    An over with an under of the same line and stamp comes first, then the newest
    over, the newest under, the smallest line and the greatest odds.  Prices
    without a line or with missing or zero odds are not usable.  The choice is made
    by aggregates alone; overs and unders are never joined.
    """
    usable = F.col("odds").isNotNull() & (F.col("odds") != 0) & (F.col("participant_name") != "")
    keys = ["participant_name", "subcategory_name"]
    at = market_side_filter(latest).where(usable).groupBy(*keys, "outcome_line", "timestamp").agg(
        F.max(F.when(F.col("outcome_label") == "Over", F.col("odds"))).alias("over_odds"),
        F.max(F.when(F.col("outcome_label") == "Under", F.col("odds"))).alias("under_odds"),
    )
    lined = F.col("outcome_line").isNotNull()
    has_over, has_under = F.col("over_odds").isNotNull() & lined, F.col("under_odds").isNotNull()
    over = F.struct("timestamp", (-F.col("outcome_line")).alias("low"), "over_odds")
    best = at.groupBy(*keys).agg(
        F.max(F.when(has_over & has_under, F.struct(over.alias("over"), F.col("under_odds")))).alias("together"),
        F.max(F.when(has_over, over)).alias("over"),
        F.max(F.when(has_under, F.struct("timestamp", "under_odds"))).alias("under"),
    )
    chosen = F.coalesce("together", F.when(F.col("over").isNotNull() & F.col("under").isNotNull(), F.struct("over", F.col("under.under_odds"))))
    touchdowns = one_sided_market(latest).where((F.col("over_odds") != 0) & (F.col("participant_name") != ""))
    touchdowns = touchdowns.groupBy(*keys).agg(F.max(F.struct(over.alias("over"), F.col("under_odds"))).alias("price"))
    prices = best.select(*keys, chosen.alias("price")).where("price is not null").unionByName(touchdowns)
    return prices.select(
        *keys,
        (-F.col("price.over.low")).alias("outcome_line"),
        F.col("price.over.over_odds").alias("over_odds"),
        F.col("price.under_odds").alias("under_odds"),
        F.col("price.over.timestamp").alias("timestamp"),
    ).select(*BOARD_COLUMNS)


def devig(board: DataFrame) -> DataFrame:
    """Adds fair_over, fair_under and vig to each board pair."""
    fair = odds.fair_probabilities(F.col("over_odds"), F.col("under_odds"))
    return board.select(*BOARD_COLUMNS, fair.alias("_f")).select(
        *BOARD_COLUMNS, "_f.fair_over", "_f.fair_under", "_f.vig"
    )


def report_preview(board: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` board rows in board order, with their 1-based rank.

    The order is total (all six columns), so the top-k is deterministic; Spark
    plans ``orderBy().limit()`` as a per-partition top-k and a merge of ``n``
    rows per partition, never a full sort.
    """
    order = [
        F.asc_nulls_last("participant_name"),
        F.desc_nulls_last("timestamp"),
        F.asc_nulls_last("subcategory_name"),
        F.asc_nulls_last("outcome_line"),
        F.asc_nulls_last("over_odds"),
        F.asc_nulls_last("under_odds"),
    ]
    top = board.orderBy(*order).limit(n)
    rank = F.row_number().over(Window.orderBy(*order))
    return top.select(rank.cast("int").alias("rank"), *BOARD_COLUMNS)
