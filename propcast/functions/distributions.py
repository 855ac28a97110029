"""Rounding as reports need it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(x: Column, digits: int) -> Column:
    """Round to ``digits`` decimals, halves to even on the binary value (as
    NumPy does), with -0.0 normalized to 0.0."""
    scale = float(10**digits)
    return F.rint(x * scale) / scale + 0.0
