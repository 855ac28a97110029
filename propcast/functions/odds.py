"""American odds as Spark column expressions.

American odds of +150 win 150 on a stake of 100; -150 need a stake of 150 to
win 100.  Stored odds are text and may be dirty ("EVEN", "", a Unicode minus,
padding), so parsing is explicit and never fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNICODE_MINUS = "−"


def parse_american(col: Column | str, zero_is_null: bool = False) -> Column:
    """Odds text -> INT.

    Outer white space is removed and U+2212 is read as '-'; the rest must be an
    optional sign followed by ASCII digits, else NULL.  Values outside INT are
    NULL.  With ``zero_is_null`` a zero price (no valid odds) is NULL too.
    """
    c = F.col(col) if isinstance(col, str) else col
    text = F.regexp_replace(F.regexp_replace(c, r"^\s+|\s+$", ""), UNICODE_MINUS, "-")
    parsed = F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("int"))
    if zero_is_null:
        parsed = F.when(parsed != 0, parsed)
    return parsed


def decimal_odds(odds: Column) -> Column:
    """1 + o/100 for positive odds, else 1 + 100/|o|; NULL for NULL or 0."""
    o = odds.cast("double")
    return F.when(o > 0, 1.0 + o / 100.0).when(o < 0, 1.0 + 100.0 / F.abs(o))


def implied_probability(odds: Column) -> Column:
    """Break-even probability of a price: 100/(o+100) or -o/(100-o)."""
    o = odds.cast("double")
    return F.when(o > 0, 100.0 / (o + 100.0)).when(o < 0, -o / (100.0 - o))


def fair_probabilities(over_odds: Column, under_odds: Column) -> Column:
    """Remove the margin from a pair: struct(fair_over, fair_under, vig).

    With a and b the reciprocal decimal odds, fair_over = a/(a+b),
    fair_under = b/(a+b) and vig = a+b-1.  A NULL or zero price gives NULLs.
    """
    a = 1.0 / decimal_odds(over_odds)
    b = 1.0 / decimal_odds(under_odds)
    return F.struct(
        (a / (a + b)).alias("fair_over"),
        (b / (a + b)).alias("fair_under"),
        (a + b - 1.0).alias("vig"),
    )


def fair_under(over_odds: Column, under_odds: Column) -> Column:
    """Margin-free probability of the under: the target CDF value of a model."""
    a = 1.0 / decimal_odds(over_odds)
    b = 1.0 / decimal_odds(under_odds)
    return b / (a + b)
