"""Broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Calibration and rule tables hold one row per model or curve knot; a few
# thousand rows is far beyond any real catalogue.
SMALL_ROWS = 20_000


def small_side(df: DataFrame, max_rows: int = SMALL_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``.

    The probe reads at most ``max_rows + 1`` rows.  Above the limit the join
    falls back to the planner's choice (a sort-merge join, or a runtime
    broadcast by adaptive execution when the data turns out small).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
