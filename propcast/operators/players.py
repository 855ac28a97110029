"""Player resolution: alias map, roster position, and per-player market coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propcast import rules
from propcast.schemas import BOARD_COLUMNS


def alias_lookup(aliases: DataFrame) -> DataFrame:
    """One roster name per sportsbook name: the greatest by code point."""
    return aliases.groupBy("sportsbook_name").agg(F.max("roster_name").alias("roster_name"))


def roster_positions(roster: DataFrame) -> DataFrame:
    """One fantasy position per display name: the smallest of QB, RB, WR, TE.

    Namesakes with different positions collapse deterministically instead of
    depending on row order.
    """
    return (
        roster.where(F.col("position").isin(*rules.FANTASY_POSITIONS))
        .groupBy("display_name")
        .agg(F.min("position").alias("position"))
    )


def player_positions(offers: DataFrame, aliases: DataFrame, roster: DataFrame) -> DataFrame:
    """participant_name -> resolved_name (through the alias map) and position.

    Names absent from the roster keep a NULL position.
    """
    names = offers.where(F.col("participant_name") != "").select("participant_name").distinct()
    resolved = names.join(
        alias_lookup(aliases), names["participant_name"] == F.col("sportsbook_name"), "left"
    ).select(
        "participant_name",
        F.coalesce("roster_name", "participant_name").alias("resolved_name"),
    )
    positions = roster_positions(roster)
    return resolved.join(
        positions, resolved["resolved_name"] == positions["display_name"], "left"
    ).select("participant_name", "resolved_name", "position")


def positioned_board(board: DataFrame, positions: DataFrame) -> DataFrame:
    """Board rows with resolved_name and position; unmatched prices stay."""
    return board.join(positions, "participant_name", "left").select(
        *BOARD_COLUMNS, "resolved_name", "position"
    )


def _priced_markets(positioned: DataFrame) -> DataFrame:
    return positioned.where(
        F.col("position").isNotNull()
        & F.col("subcategory_name").isin(*rules.MODELLED_MARKETS)
    )


def market_list(positioned: DataFrame) -> DataFrame:
    """Per (resolved_name, position): distinct modelled markets, sorted, ', '-joined."""
    return (
        _priced_markets(positioned)
        .groupBy("resolved_name", "position")
        .agg(
            F.array_join(F.array_sort(F.collect_set("subcategory_name")), ", ").alias("markets")
        )
    )


def required_markets_column(position: F.Column) -> F.Column:
    """The markets a position needs, as an array literal chosen per row."""
    out = None
    for pos, markets in rules.REQUIRED_MARKETS.items():
        arr = F.array(*[F.lit(m) for m in markets])
        out = F.when(position == pos, arr) if out is None else out.when(position == pos, arr)
    return out


def complete_flag(positioned: DataFrame) -> DataFrame:
    """Per (resolved_name, position): distinct priced markets and completeness.

    Only prices with both odds count.  A position without requirements is
    never complete.
    """
    priced = _priced_markets(positioned).where(
        F.col("over_odds").isNotNull() & F.col("under_odds").isNotNull()
    )
    have = priced.groupBy("resolved_name", "position").agg(
        F.collect_set("subcategory_name").alias("_have")
    )
    missing = F.array_except(required_markets_column(F.col("position")), F.col("_have"))
    return have.select(
        "resolved_name",
        "position",
        F.size("_have").cast("int").alias("market_count"),
        F.coalesce(F.size(missing) == 0, F.lit(False)).alias("is_complete"),
    )
