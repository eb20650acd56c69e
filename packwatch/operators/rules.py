"""Warning rules, recovery, crossings, trend forecast and severity per suspect cell."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from packwatch.operators.screening import day_text
from packwatch.operators.series import CELL_KEYS

# Series are ordered by a long key (tenths of km x SLOTS + rank) so that a
# range frame covers exactly "this and later points less than d km ahead";
# a plain RANGE frame on mileage would also take earlier points at the same
# mileage.  SLOTS bounds the number of points in one cell's series.
SLOTS = 1 << 20


def level_rules(summary: DataFrame, onset: DataFrame) -> DataFrame:
    """Rule 1: recent maximum above 20.  Rule 2: above 15 with onset before 3000 km."""
    j = summary.join(onset, CELL_KEYS, "inner")
    rule1 = F.coalesce(F.col("max7") > 20, F.lit(False))
    rule2 = F.coalesce((F.col("max7") > 15) & (F.col("onset_mileage") < 3000), F.lit(False))
    return j.select(*CELL_KEYS, rule1.alias("rule1"), rule2.alias("rule2"))


def _rise(value: Column, key: Column, km: float, keys=CELL_KEYS) -> Column:
    w = Window.partitionBy(*keys).orderBy(key).rangeBetween(0, int(round(km * 10)) * SLOTS - 1)
    return F.max(value).over(w) - value


def rise_within_distance(series: DataFrame, near_km: float = 50.0, far_km: float = 500.0,
                         start_floor: float = 3.0) -> DataFrame:
    """Largest rise of the value within ``near_km`` and within ``far_km`` of
    driving, over each cell's whole history ordered by mileage then date.
    A series starting at ``start_floor`` or more is preceded by (0 km, 0)."""
    pts = series.where(F.col("value").isNotNull() & F.col("mileage").isNotNull())
    pts = pts.select(*CELL_KEYS, "mileage", "date", "value", F.lit(1).alias("_real"))
    w = Window.partitionBy(*CELL_KEYS).orderBy("mileage", "date", "value")
    starts = pts.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    pre = starts.where(F.col("value") >= start_floor).select(
        *CELL_KEYS, F.lit(0.0).alias("mileage"), F.lit(None).cast("date").alias("date"),
        F.lit(0.0).alias("value"), F.lit(0).alias("_real"),
    )
    allp = pts.unionByName(pre)
    order = Window.partitionBy(*CELL_KEYS).orderBy("mileage", "_real", "date", "value")
    allp = allp.withColumn("_rn", F.row_number().over(order))
    key = F.round(F.col("mileage") * 10).cast("long") * SLOTS + F.col("_rn")
    allp = allp.withColumn("_key", key)
    allp = allp.withColumn("_r50", _rise(F.col("value"), F.col("_key"), near_km))
    allp = allp.withColumn("_r500", _rise(F.col("value"), F.col("_key"), far_km))
    out = allp.groupBy(*CELL_KEYS).agg(
        F.max("_r50").alias("rise_50km"), F.max("_r500").alias("rise_500km")
    )
    return out.select(
        *CELL_KEYS, "rise_50km", "rise_500km",
        (F.col("rise_50km") > 3).alias("rule3"), (F.col("rise_500km") > 10).alias("rule4"),
    )


def rate_rule(series: DataFrame, onset: DataFrame, max_onset_km: float = 3000.0,
              limit: float = 0.3) -> DataFrame:
    """Rule 5: growth per 100 km from the first row on or after the onset to the
    first row holding the largest value exceeds ``limit``.  Only for onsets
    before ``max_onset_km``; others get a NULL rate and ``rule5`` false."""
    early = onset.where(F.col("onset_mileage") < max_onset_km).select(
        *CELL_KEYS, F.col("onset_date").alias("_od")
    )
    rows = series.where(F.col("value").isNotNull()).join(early, CELL_KEYS, "inner")
    rows = rows.where(F.col("date") >= F.col("_od"))
    rows = rows.withColumn("_top", F.max("value").over(Window.partitionBy(*CELL_KEYS)))
    order = F.struct(F.col("mileage").isNull().alias("_mn"), "mileage", "date", "value")
    agg = rows.groupBy(*CELL_KEYS).agg(
        F.min(order).alias("_f"),
        F.min(F.when(F.col("value") == F.col("_top"), order)).alias("_t"),
    )
    dv = F.col("_t.value") - F.col("_f.value")
    dm = F.col("_t.mileage") - F.col("_f.mileage")
    rate = (
        F.when(dm == 0, F.when(dv > 0, F.lit(float("inf"))).otherwise(F.lit(None)))
        .otherwise(dv / dm * 100)
        .cast("double")
    )
    rated = agg.select(*CELL_KEYS, rate.alias("rate"))
    out = onset.select(*CELL_KEYS).join(rated, CELL_KEYS, "left")
    return out.select(*CELL_KEYS, "rate", F.coalesce(F.col("rate") > limit, F.lit(False)).alias("rule5"))


def recovery_drop(series: DataFrame, as_of: str, lookback_days: int = 43, fall: float = 4.0) -> DataFrame:
    """Whether the value fell by ``fall`` or more against one or two rows earlier
    within the look-back slice, and the first day it did."""
    start = F.to_date(F.lit(day_text(as_of, lookback_days, "%Y-%m-%d")))
    s = series.where(F.col("value").isNotNull() & (F.col("date") >= start))
    w = Window.partitionBy(*CELL_KEYS).orderBy("date", "value")
    v = F.col("value")
    drop = (v <= F.lag("value", 1).over(w) - fall) | (v <= F.lag("value", 2).over(w) - fall)
    s = s.withColumn("_drop", F.coalesce(drop, F.lit(False)))
    out = s.groupBy(*CELL_KEYS).agg(
        F.bool_or("_drop").alias("dropped"), F.min(F.when(F.col("_drop"), F.col("date"))).alias("drop_date")
    )
    return out


def first_crossing(series: DataFrame, threshold: float = 30.0) -> DataFrame:
    """The first observed date whose value reached ``threshold``."""
    return series.groupBy(*CELL_KEYS).agg(
        F.min(F.when(F.col("value") >= threshold, F.col("date"))).alias("date30")
    )


def linear_fit(y: str, x: str) -> list[Column]:
    """Least-squares slope and intercept; one point (or all x equal) gives slope
    0 and the mean as intercept."""
    slope = F.regr_slope(y, x)
    return [
        F.coalesce(slope, F.lit(0.0)).alias("slope"),
        F.when(slope.isNull(), F.avg(y)).otherwise(F.regr_intercept(y, x)).alias("intercept"),
    ]


def first_reaching(intercept: Column, slope: Column, first: Column, last: Column,
                   threshold: float) -> Column:
    """Smallest whole k in [first, last] with intercept + slope * k >= threshold."""
    ks = F.filter(F.sequence(first, last), lambda k: intercept + slope * k >= threshold)
    return F.get(ks, 0)


def soc_forecast_crossing(smoothed: DataFrame, as_of: str, lookback_days: int = 43,
                          horizon: int = 90, threshold: float = 30.0) -> DataFrame:
    """Fit the smoothed series of the look-back slice and find the first day,
    from the last observed day up to ``horizon`` days on, where the line
    reaches ``threshold``."""
    start = F.to_date(F.lit(day_text(as_of, lookback_days, "%Y-%m-%d")))
    s = smoothed.where(F.col("date") >= start)
    s = s.withColumn("_x", F.datediff("date", F.min("date").over(Window.partitionBy(*CELL_KEYS))))
    fit = s.groupBy(*CELL_KEYS).agg(
        *linear_fit("smooth", "_x"), F.min("date").alias("_d0"), F.max("_x").alias("_last")
    )
    k = first_reaching(F.col("intercept"), F.col("slope"), F.col("_last"),
                       F.col("_last") + (horizon - 1), threshold)
    return fit.select(
        *CELL_KEYS, "slope", "intercept",
        F.when(k.isNotNull(), F.date_add("_d0", k)).alias("date30_forecast"),
    )


def soc_severity(suspects: DataFrame, drops: DataFrame, summary: DataFrame,
                 crossing: DataFrame, forecast: DataFrame) -> DataFrame:
    """Level 4 recovered, 3 reached 30, 2 forecast to reach 30, 1 high, 0 raised,
    -1 below 5 (maximum reported as 0)."""
    cells = suspects.where(F.col("kind") == "cell").select(*CELL_KEYS)
    j = (
        cells.join(drops, CELL_KEYS, "left")
        .join(summary.select(*CELL_KEYS, "max7"), CELL_KEYS, "left")
        .join(crossing, CELL_KEYS, "left")
        .join(forecast.select(*CELL_KEYS, "date30_forecast"), CELL_KEYS, "left")
    )
    m = F.col("max7")
    level = (
        F.when(F.coalesce(F.col("dropped"), F.lit(False)), 4)
        .when(m >= 30, 3)
        .when(m >= 10, F.when(F.col("date30_forecast").isNotNull(), 2).otherwise(1))
        .when(m >= 5, 0)
        .otherwise(-1)
    )
    j = j.withColumn("level", level.cast("int"))
    date30 = (
        F.when(F.col("level") == 3, F.col("date30"))
        .when(F.col("level") == 2, F.col("date30_forecast"))
    )
    max7 = F.when(F.col("level") == -1, F.lit(0.0)).otherwise(m)
    return j.select(*CELL_KEYS, "level", max7.alias("max7"), date30.alias("date30"))
