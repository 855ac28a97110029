"""Snapshot stamps: 14-digit yyyyMMddHHmmss text <-> TIMESTAMP_NTZ."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def filename_stamp(name: Column) -> Column:
    """The first run of 14 consecutive ASCII digits in a name, else ""."""
    return F.regexp_extract(name, r"[0-9]{14}", 0)


def stamp_to_timestamp(stamp: Column) -> Column:
    """14-digit stamp -> TIMESTAMP_NTZ in whole seconds; NULL if not a valid
    date and time.  Built from its fields, so no session time zone is involved."""
    ok = stamp.rlike(r"^[0-9]{12}[0-5][0-9]$")

    def part(start: int, length: int) -> Column:
        return F.substring(stamp, start, length).cast("int")

    return F.when(
        ok,
        F.try_make_timestamp_ntz(
            part(1, 4), part(5, 2), part(7, 2), part(9, 2), part(11, 2), part(13, 2).cast("decimal(16,6)")
        ),
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``."""
    return F.timestamp_diff("SECOND", start, end)
