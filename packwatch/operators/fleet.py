"""Fleet-wide views of the daily SOC features: drift summaries, quantiles,
per-cell trends, chart series and partition retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from packwatch.operators.rules import linear_fit

QUANTILES = [0.5, 0.9, 0.99]
# Relative rank error of the quantile sketch is 1 / ACCURACY.
ACCURACY = 10_000


def with_max_diff(history: DataFrame) -> DataFrame:
    """Distinct rows with ``maxDiff``, the largest non-NULL element of delta_soc."""
    return history.distinct().withColumn("maxDiff", F.array_max("delta_soc"))


def fleet_soc_drift_summary(history: DataFrame, warn: float = 5.0, high: float = 10.0) -> DataFrame:
    """Per (date, car_type): drifting vehicles and how far they drift."""
    rows = with_max_diff(history).where(F.col("maxDiff").isNotNull())
    per_vehicle = rows.groupBy("vin", "date", "car_type").agg(F.max("maxDiff").alias("m"))
    return per_vehicle.groupBy("date", "car_type").agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.count(F.when(F.col("m") >= warn, 1)).alias("over5"),
        F.count(F.when(F.col("m") >= high, 1)).alias("over10"),
        F.avg("m").alias("mean_max"),
        F.max("m").alias("worst"),
    )


def approx_fleet_drift_quantiles(history: DataFrame) -> DataFrame:
    """Per (month, car_type): rows and approximate p50, p90 and p99 of maxDiff.

    ``percentile_approx`` keeps a fixed-size quantile sketch per group and
    returns values of the group whose rank is within ``n / ACCURACY`` of the
    exact one, so no group is ever sorted whole.
    """
    rows = with_max_diff(history).where(F.col("maxDiff").isNotNull())
    agg = rows.groupBy(F.substring("date", 1, 7).alias("month"), "car_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("maxDiff", QUANTILES, ACCURACY).alias("_q"),
    )
    return agg.select(
        "month", "car_type", "n",
        F.get(F.col("_q"), 0).alias("p50"), F.get(F.col("_q"), 1).alias("p90"),
        F.get(F.col("_q"), 2).alias("p99"),
    )


def cell_points(history: DataFrame) -> DataFrame:
    """Distinct history as (vin, date, startMileage, cell, value) rows, NULL kept."""
    rows = history.distinct().select(
        "vin", F.try_to_date(F.col("date")).alias("date"), "startMileage",
        F.posexplode("delta_soc").alias("pos", "value"),
    )
    return rows.select("vin", "date", "startMileage", (F.col("pos") + 1).cast("int").alias("cell"), "value")


def soc_cell_trend(history: DataFrame, origin: str) -> DataFrame:
    """Least-squares line of each cell's value on days since ``origin``."""
    pts = cell_points(history).where(F.col("value").isNotNull())
    pts = pts.withColumn("x", F.datediff("date", F.to_date(F.lit(origin))))
    return pts.groupBy("vin", "cell").agg(F.count(F.lit(1)).alias("points"), *linear_fit("value", "x"))


def highlight_cells(history: DataFrame, limit: float = 5.0) -> DataFrame:
    """Cells whose largest value is above ``limit``; if a vehicle has none, its
    cell with the largest mean absolute value (lowest number on ties)."""
    pts = cell_points(history).where(F.col("value").isNotNull())
    per_cell = pts.groupBy("vin", "cell").agg(
        F.max("value").alias("max_value"), F.avg(F.abs("value")).alias("mean_abs")
    )
    by_vin = Window.partitionBy("vin")
    rank = Window.partitionBy("vin").orderBy(F.col("mean_abs").desc_nulls_last(), F.col("cell"))
    marked = per_cell.withColumn("_any", F.max((F.col("max_value") > limit).cast("int")).over(by_vin))
    marked = marked.withColumn("_rk", F.row_number().over(rank))
    keep = F.when(F.col("_any") == 1, F.col("max_value") > limit).otherwise(
        (F.col("_rk") == 1) & F.col("mean_abs").isNotNull()
    )
    return marked.where(keep).select("vin", "cell", "max_value", "mean_abs")


def weak_cell_positions(history: DataFrame, snapshot: DataFrame, limit: float = 5.0) -> DataFrame:
    """Per pack type and cell position, the vehicles seen there and those that
    ever drifted above ``limit``.  Vehicles without a known pack type form one
    group.  Each vehicle is reduced to its worst value per position first."""
    cells = history.select("vin", F.posexplode("delta_soc").alias("at", "value")).where("value IS NOT NULL")
    worst = cells.groupBy("vin", (F.col("at") + 1).alias("cell")).agg(F.max("value").alias("worst"))
    drifting = F.count_if(F.col("worst") > limit)
    return worst.join(snapshot.select("vin", "pkg_type"), "vin", "left").groupBy("pkg_type", "cell").agg(
        F.count("*").alias("vehicles"), drifting.alias("drifting"), (drifting / F.count("*")).alias("drifting_share"),
        F.max("worst").alias("worst"),
    )


def chart_series(history: DataFrame, highlights: DataFrame) -> DataFrame:
    """Long chart table of daily per-cell values with highlighted cells marked,
    sorted by vin, date, start mileage and cell."""
    pts = cell_points(history)
    marks = highlights.select("vin", "cell", F.lit(True).alias("_h"))
    out = pts.join(marks, ["vin", "cell"], "left").select(
        "vin", "date", "startMileage", "cell", "value",
        F.coalesce(F.col("_h"), F.lit(False)).alias("highlighted"),
    )
    return out.orderBy("vin", "date", "startMileage", "cell")


def partition_retention(history: DataFrame, keep_latest: int = 90) -> DataFrame:
    """Per distinct ``pt``: its rows and whether it is among the ``keep_latest``
    newest partitions (a count of partitions, not an age).

    The ranking window runs over the per-partition counts, one row per day.
    """
    counts = history.groupBy("pt").agg(F.count(F.lit(1)).alias("rows"))
    newest = Window.orderBy(F.col("pt").desc())
    return counts.withColumn("keep", F.row_number().over(newest) <= keep_latest).select(
        "pt", "rows", "keep"
    )
