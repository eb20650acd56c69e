"""Per-model bands with open or closed ends, as ``(lo, hi, lo_closed, hi_closed)``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_band(value: Column, band: Column) -> Column:
    """``lo < v < hi``, with equality allowed at an end flagged closed."""
    above = (value > band["lo"]) | (band["lo_closed"] & (value == band["lo"]))
    below = (value < band["hi"]) | (band["hi_closed"] & (value == band["hi"]))
    return above & below


def in_any_band(value: Column, bands: Column) -> Column:
    """The value lies in at least one band; NULL for a NULL value."""
    return F.when(value.isNotNull(), F.exists(bands, lambda b: in_band(value, b)))
