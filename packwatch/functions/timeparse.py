"""Strict wall-clock parsing of telemetry time text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WALL_CLOCK = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"


def parse_wall_clock(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as TIMESTAMP_NTZ; NULL for anything else.

    Built from the matched fields, so it needs no session time zone and an
    impossible date (such as February 30) yields NULL instead of an error.
    """
    part = [F.regexp_extract(text, WALL_CLOCK, i).cast("int") for i in range(1, 7)]
    return F.when(
        text.rlike(WALL_CLOCK),
        F.try_make_timestamp_ntz(part[0], part[1], part[2], part[3], part[4], part[5]),
    )


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later`` (both TIMESTAMP_NTZ)."""
    return F.timestamp_diff("SECOND", earlier, later)
