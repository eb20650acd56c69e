"""Temperature-imbalance trend, forecast and maintenance alerts per vehicle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from packwatch.operators.rules import first_reaching, linear_fit
from packwatch.sources.schemas import PROBE_COLUMNS
from packwatch.sources.tables import latest_snapshot

# Maintenance advice per temperature warning level.
TEMP_ADVICE = {
    3: "Probe temperature imbalance is severe: replace the battery module now.",
    2: "Probe temperature imbalance is rising: replace the battery module before the forecast date.",
    1: "Probe temperature imbalance is high: replace the battery module soon.",
}


def unpivot_probes(df: DataFrame, keep: list[str]) -> DataFrame:
    """One row per input row and probe 1..16: ``probe`` and ``value`` (NULL kept)."""
    pairs = F.array(*[
        F.struct(F.lit(i + 1).alias("probe"), F.col(c).alias("value"))
        for i, c in enumerate(PROBE_COLUMNS)
    ])
    out = df.select(*keep, F.inline(pairs))
    return out


def temp_history_long(history: DataFrame) -> DataFrame:
    """Wide daily temperature history as (vin, date, probe) rows, NULLs dropped."""
    long = unpivot_probes(history, ["vin", "date", "pt", "startMileage", "endMileage", "num"])
    return long.where(F.col("value").isNotNull()).select(
        "vin", F.try_to_date(F.col("date")).alias("date"), "pt", "probe", "value",
        "startMileage", "endMileage", "num",
    )


def complete_probe_series(candidates: DataFrame) -> DataFrame:
    """Per-probe daily series of screened vehicles, keeping only probes that are
    non-NULL on every row of their vehicle."""
    long = unpivot_probes(candidates, ["vin", "date"])
    w = Window.partitionBy("vin", "probe")
    complete = F.min(F.col("value").isNotNull().cast("int")).over(w) == 1
    kept = long.withColumn("_complete", complete).where(F.col("_complete"))
    return kept.select("vin", F.try_to_date(F.col("date")).alias("date"), "probe", "value")


def worst_probe_daily(complete: DataFrame) -> DataFrame:
    """Per (vin, date): the probe with the largest absolute value (lowest probe
    number on ties) and its signed value."""
    best = complete.groupBy("vin", "date").agg(
        F.max(F.struct(F.abs("value").alias("a"), (-F.col("probe")).alias("np"), "value")).alias("_b")
    )
    return best.select("vin", "date", (-F.col("_b.np")).alias("probe"), F.col("_b.value").alias("value"))


def temp_trend_forecast(candidates: DataFrame, complete: DataFrame, worst: DataFrame,
                        horizon: int = 90, threshold: float = 30.0, high: float = 10.0) -> DataFrame:
    """Per screened vehicle with a complete probe: the first day (from the first
    observed day to ``horizon`` days after the last) on which the line fitted to
    the smoothed daily maximum reaches ``threshold``; else, with a sustained
    high deviation, an undated result; else a zero row."""
    vins = complete.select("vin").distinct()
    rows = candidates.join(vins, "vin", "left_semi").withColumn(
        "date", F.try_to_date(F.col("date"))
    )
    daily = rows.groupBy("vin", "date").agg(F.max("maxDiff").alias("m"))
    w = Window.partitionBy("vin").orderBy("date")
    first = F.min("date").over(Window.partitionBy("vin"))
    daily = daily.withColumn("x", F.datediff("date", first))
    daily = daily.withColumn("s", F.avg("m").over(w.rowsBetween(-1, 1)))
    fit = daily.groupBy("vin").agg(
        *linear_fit("s", "x"),
        F.min("date").alias("startDate"),
        F.max("date").alias("endDate"),
        F.max("x").alias("_last"),
        F.min(F.struct("date", "m")).alias("_first"),
        F.max(F.struct("date", "m")).alias("_final"),
        F.max("m").alias("_top"),
    )
    k = first_reaching(F.col("intercept"), F.col("slope"), F.lit(0),
                       F.col("_last") + (horizon - 1), threshold)
    fit = fit.withColumn("date30", F.when(k.isNotNull(), F.date_add("startDate", k)))
    last_worst = worst.select(F.col("vin").alias("_wv"), F.col("date").alias("_wd"), F.col("probe").alias("_wp"))
    fit = fit.join(last_worst, (fit["vin"] == last_worst["_wv"]) & (fit["endDate"] == last_worst["_wd"]), "left")
    start_t, end_t = F.col("_first.m"), F.col("_final.m")
    keep = F.col("date30").isNotNull() | (
        (F.col("_top") >= high) & (F.bround(start_t, 0) <= F.bround(end_t, 0))
    )
    return fit.select(
        "vin", "startDate", "endDate",
        F.when(keep, start_t).otherwise(F.lit(0.0)).alias("startTemp"),
        F.when(keep, end_t).otherwise(F.lit(0.0)).alias("endTemp"),
        "date30",
        F.when(keep, F.col("_wp")).otherwise(F.lit(0)).cast("int").alias("cell"),
    )


def temp_alerts(trend: DataFrame, vehicle_info: DataFrame, warn_date: str,
                severe: float = 29.0, high: float = 10.0) -> DataFrame:
    """Graded temperature alerts for vehicles of the newest fleet snapshot."""
    snap = latest_snapshot(vehicle_info).select("vin", "car_type", "declare_type", "pkg_type")
    hot = trend.where((F.col("cell") != 0) & (F.col("endTemp") > high)).join(snap, "vin", "inner")
    end_temp = F.round("endTemp", 2)
    level = (
        F.when(end_temp >= severe, 3)
        .when(F.col("date30").isNotNull() & (F.col("date30") > F.to_date(F.lit(warn_date))), 2)
        .otherwise(1)
    )
    hot = hot.withColumn("endTemp", end_temp).withColumn("warn_level", level.cast("int"))
    advice = F.create_map(*[x for k, v in TEMP_ADVICE.items() for x in (F.lit(k), F.lit(v))])
    return hot.select(
        "vin", "endTemp", "date30",
        F.concat(F.lit("U"), F.col("cell").cast("string")).alias("abnormal_units"),
        "warn_level", F.lit(48).alias("warn_kind"), "car_type", "declare_type", "pkg_type",
        advice[F.col("warn_level")].alias("suggestion"),
    )
