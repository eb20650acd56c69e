"""How far past SOC forecasts came true."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from packwatch.operators.rules import first_reaching, linear_fit
from packwatch.operators.screening import soc_screen_replay

KEYS = ["as_of", "vin", "cell"]


def _days_after(day: str, n: int, last: str) -> F.Column:
    """The ``n`` days after ``day``, up to ``last``."""
    return F.explode(F.sequence(F.date_add(day, 1), F.least(F.date_add(day, n), F.lit(last).cast("date"))))


def forecast_backtest(history: DataFrame, as_of: str, lookback_days: int = 43, limit: float = 5.0, pack_cells: int = 5,
                      horizon: int = 90, threshold: float = 30.0) -> DataFrame:
    """The forecast of every day up to ``as_of`` for each cell that was suspect
    then and had not reached ``threshold``, beside the day on which it did.

    Only high values can make a cell suspect, and only suspect cells need their
    series, so nothing but these is spread over the days on which it counts.
    The mean of three neighbouring days is the same on all of these days, but
    for the newest value, which has no neighbour yet.
    """
    screened = soc_screen_replay(history, as_of, lookback_days).select("as_of", "vin")
    cells = history.select("vin", F.try_to_date("date").alias("date"), F.posexplode("delta_soc").alias("pos", "value"))
    cells = cells.where("value IS NOT NULL AND date IS NOT NULL").select("vin", (F.col("pos") + 1).alias("cell"), "date", "value")
    points = cells.groupBy("vin", "cell", "date").agg(F.max("value").alias("value"))
    high = points.where(F.col("value") > limit).select("vin", "cell", _days_after("date", lookback_days, as_of).alias("as_of")).distinct()
    few = high.groupBy("as_of", "vin").count().where(F.col("count") < pack_cells).select("as_of", "vin")
    suspects = high.join(few, ["as_of", "vin"]).join(screened, ["as_of", "vin"], "left_semi")

    days = Window.partitionBy("vin", "cell").orderBy("date")
    reached = F.min(F.when(F.col("value") >= threshold, F.col("date"))).over(Window.partitionBy("vin", "cell"))
    near = points.select(
        "vin", "cell", "date", F.lead("date").over(days).alias("next_date"), F.avg("value").over(days.rowsBetween(-1, 0)).alias("newest"),
        F.avg("value").over(days.rowsBetween(-1, 1)).alias("smooth"), reached.alias("date30_actual"),
    )
    slices = suspects.withColumn("date", F.explode(F.sequence(F.date_sub("as_of", lookback_days), F.date_sub("as_of", 1))))
    rows = slices.join(near, ["vin", "cell", "date"]).where("date30_actual IS NULL OR date30_actual >= as_of")
    has_next = F.coalesce(F.col("next_date") < F.col("as_of"), F.lit(False))
    rows = rows.withColumn("smooth", F.when(has_next, F.col("smooth")).otherwise(F.col("newest"))).withColumn(
        "x", F.datediff("date", F.min("date").over(Window.partitionBy(*KEYS)))
    )
    fit = rows.groupBy(*KEYS).agg(
        *linear_fit("smooth", "x"), F.min("date").alias("first"), F.max("x").alias("last"), F.first("date30_actual").alias("date30_actual")
    )
    k = first_reaching(F.col("intercept"), F.col("slope"), F.col("last"), F.col("last") + (horizon - 1), threshold)
    found = fit.select(*KEYS, F.when(k.isNotNull(), F.date_add("first", k)).alias("date30_forecast"), "date30_actual")
    return found.withColumn("error_days", F.datediff("date30_forecast", "date30_actual"))
