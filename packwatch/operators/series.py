"""Per-cell daily series of screened vehicles and the features of their history.

Series windows are partitioned by (vin, cell): one partition holds one cell's
daily history, bounded by the number of days, never by fleet size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from packwatch.operators.screening import day_text

CELL_KEYS = ["vin", "cell"]


def soc_cell_series(candidates: DataFrame) -> DataFrame:
    """One row per candidate row and cell position (NULL elements kept)."""
    out = candidates.select(
        "vin", "car_type", F.try_to_date(F.col("date")).alias("date"),
        F.col("endMileage").alias("mileage"), F.posexplode("delta_soc").alias("pos", "value"),
    )
    return out.select(
        "vin", "car_type", "date", (F.col("pos") + 1).cast("int").alias("cell"), "mileage", "value"
    )


def suspect_cells(series: DataFrame, as_of: str, lookback_days: int = 43, limit: float = 5.0,
                  pack_cells: int = 5) -> DataFrame:
    """Per vehicle with rows in the look-back slice: each cell whose value went
    strictly above ``limit`` (kind 'cell'), or one 'pack' row when
    ``pack_cells`` or more did, or one 'healthy' row when none did."""
    start = F.to_date(F.lit(day_text(as_of, lookback_days, "%Y-%m-%d")))
    recent = series.where(F.col("date") >= start)
    per_cell = recent.groupBy("vin", "cell").agg((F.max("value") > limit).alias("_hot"))
    per_vin = per_cell.groupBy("vin").agg(
        F.sort_array(F.collect_list(F.when(F.col("_hot"), F.col("cell")))).alias("_cells")
    )
    n = F.size("_cells")
    null_cell = F.array(F.lit(None).cast("int"))
    cells = F.when(n >= pack_cells, null_cell).when(n == 0, null_cell).otherwise(F.col("_cells"))
    kind = F.when(n >= pack_cells, "pack").when(n == 0, "healthy").otherwise("cell")
    out = per_vin.select("vin", kind.alias("kind"), F.explode(cells).alias("cell"))
    level = F.when(F.col("kind") == "cell", F.lit(None).cast("int")).otherwise(F.lit(-1))
    return out.select("vin", "cell", "kind", level.alias("level"))


def suspect_series(series: DataFrame, suspects: DataFrame) -> DataFrame:
    """Rows of the series whose (vin, cell) is a suspect cell."""
    pairs = suspects.where(F.col("kind") == "cell").select(*CELL_KEYS)
    return series.join(pairs, CELL_KEYS, "left_semi")


def daily_points(series: DataFrame) -> DataFrame:
    """NULL values dropped, one row per (vin, cell, date) with the largest value
    (and that row's mileage)."""
    best = series.where(F.col("value").isNotNull()).groupBy("vin", "cell", "date").agg(
        F.max(F.struct("value", "mileage")).alias("_b")
    )
    return best.select("vin", "cell", "date", F.col("_b.value").alias("value"),
                       F.col("_b.mileage").alias("mileage"))


def cell_history_summary(series: DataFrame, as_of: str, lookback_days: int = 43,
                         recent_days: int = 8) -> DataFrame:
    """Span, first and last values, maxima and end mileage of each cell's series."""
    s = series.where(F.col("value").isNotNull())
    start = F.to_date(F.lit(day_text(as_of, lookback_days, "%Y-%m-%d")))
    start7 = F.to_date(F.lit(day_text(as_of, recent_days, "%Y-%m-%d")))
    in_slice = F.col("date") >= start
    agg = s.groupBy(*CELL_KEYS).agg(
        F.min(F.when(in_slice, F.col("date"))).alias("startDate"),
        F.max(F.when(in_slice, F.col("date"))).alias("endDate"),
        F.max(F.when(in_slice, F.struct("date", "mileage"))).alias("_end"),
        F.min(F.struct(F.col("date"), (-F.col("value")).alias("nv"))).alias("_first"),
        F.max(F.struct("date", "value")).alias("_last"),
        F.max(F.when(in_slice, F.col("value"))).alias("maxSOC"),
        F.max(F.when(F.col("date") >= start7, F.col("value"))).alias("max7"),
    )
    return agg.select(
        *CELL_KEYS, "startDate", "endDate", F.col("_end.mileage").alias("endMileage"),
        (-F.col("_first.nv")).alias("startSOC"), F.col("_last.value").alias("endSOC"),
        "maxSOC", "max7",
    )


def _cell_window():
    return Window.partitionBy(*CELL_KEYS).orderBy("date")


def gap_context(points: DataFrame) -> DataFrame:
    """Day index, gap since the previous row, local means and the slope before.

    ``points`` holds one row per (vin, cell, date) with ``value`` and ``mileage``.
    """
    w = _cell_window()
    first = F.min("date").over(Window.partitionBy(*CELL_KEYS))
    out = points.withColumn("x", F.datediff("date", first).cast("int"))
    out = out.withColumn("gap_days", F.datediff("date", F.lag("date").over(w)).cast("int"))
    out = out.withColumn("mean_before", F.avg("value").over(w.rowsBetween(-3, -1)))
    out = out.withColumn("mean_after", F.avg("value").over(w.rowsBetween(0, 2)))
    out = out.withColumn(
        "slope_before", F.round(F.regr_slope("value", "x").over(w.rowsBetween(-6, -1)), 9)
    )
    out = out.withColumn("n_before", (F.row_number().over(w) - 1).cast("int"))
    out = out.withColumn("prev_date", F.lag("date").over(w))
    return out.withColumn("prev_mileage", F.lag("mileage").over(w))


def compressed_day_axis(context: DataFrame, max_gap: int = 15) -> DataFrame:
    """Add ``x_c``: the day index where every gap over ``max_gap`` days counts 1."""
    w = _cell_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shrink = F.when(F.col("gap_days") > max_gap, F.col("gap_days") - 1).otherwise(0)
    return context.withColumn("x_c", (F.col("x") - F.sum(shrink).over(w)).cast("int"))


def smoothed_series(points: DataFrame) -> DataFrame:
    """Centred three-row mean (two rows at the ends) and the day index."""
    w = _cell_window()
    first = F.min("date").over(Window.partitionBy(*CELL_KEYS))
    out = points.withColumn("x", F.datediff("date", first).cast("int"))
    return out.withColumn("smooth", F.avg("value").over(w.rowsBetween(-1, 1)))
