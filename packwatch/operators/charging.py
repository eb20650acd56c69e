"""Charging sessions and the pack capacity they imply."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from packwatch.functions.timeparse import seconds_between


def charge_sessions(frames: DataFrame, max_gap: int = 300) -> DataFrame:
    """Charging frames of each vehicle, cut where over ``max_gap`` seconds pass
    between two of them.

    Frames are first grouped into sessions within their day, so that no task
    holds more than a day of one vehicle.  The few resulting rows are then
    joined over midnight.  ``charged_ah`` counts charging current, which is
    negative, as positive; the first frame of a session adds nothing.
    """
    order = F.struct("ts", "rowkey")
    in_day = Window.partitionBy("vin", "day").orderBy("ts", "rowkey")
    steps = frames.where("charging_status = 1").select(
        "vin", "day", "ts", "rowkey", "soc", F.coalesce("current_a", F.lit(0.0)).alias("current_a"),
        seconds_between(F.col("ts"), F.lag("ts").over(in_day)).alias("dt"),
    )
    begins = F.coalesce(F.col("dt") > max_gap, F.lit(True))
    steps = steps.withColumn("part", F.sum(begins.cast("int")).over(in_day)).withColumn("dt", F.when(~begins, F.col("dt")))
    known = F.when(F.col("soc").isNotNull(), order)
    parts = steps.groupBy("vin", "day", "part").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count("*").alias("frames"),
        F.sum(F.col("current_a") * F.coalesce("dt", F.lit(0))).alias("moved"),
        F.min_by("current_a", order).alias("first_current"),
        F.min_by("soc", known).alias("soc_start"), F.max_by("soc", known).alias("soc_end"),
    )
    by_vin = Window.partitionBy("vin").orderBy("start_ts")
    parts = parts.withColumn("gap", seconds_between(F.col("start_ts"), F.lag("end_ts").over(by_vin)))
    begins = F.coalesce(F.col("gap") > max_gap, F.lit(True))
    parts = parts.withColumn("session", F.sum(begins.cast("int")).over(by_vin)).withColumn(
        "moved", F.col("moved") + F.when(begins, 0.0).otherwise(F.col("first_current") * F.col("gap"))
    )
    known = F.when(F.col("soc_start").isNotNull(), F.col("start_ts"))
    sessions = parts.groupBy("vin", "session").agg(
        F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), F.sum("frames").alias("frames"),
        (F.sum("moved") / -3600).alias("charged_ah"),
        F.min_by("soc_start", known).alias("soc_start"), F.max_by("soc_end", known).alias("soc_end"),
    )
    gained = F.col("soc_end") - F.col("soc_start")
    return sessions.drop("session").withColumn("capacity_ah", F.when(gained > 0, F.col("charged_ah") / gained * 100))


def capacity_fade(sessions: DataFrame, specs: DataFrame) -> DataFrame:
    """Capacity of each vehicle by month, from all its charging sessions with a
    known SOC at both ends, beside the nominal one of ``specs`` (``vin``,
    ``capacity_ah``).  ``fade_pct`` is what the battery's health has lost since
    the first month that has one."""
    gained = F.col("soc_end") - F.col("soc_start")
    monthly = sessions.where(gained.isNotNull()).groupBy("vin", F.trunc("start_ts", "month").alias("month")).agg(
        F.count("*").alias("sessions"), F.sum("charged_ah").alias("charged_ah"), F.sum(gained).alias("soc_gain")
    )
    nominal = specs.where("capacity_ah > 0").groupBy("vin").agg(F.max("capacity_ah").alias("nominal_ah"))
    rows = monthly.withColumn("capacity_ah", F.when(F.col("soc_gain") > 0, F.col("charged_ah") / F.col("soc_gain") * 100))
    rows = rows.join(nominal, "vin", "left").withColumn("health_pct", F.col("capacity_ah") / F.col("nominal_ah") * 100)
    months = Window.partitionBy("vin").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return rows.withColumn("fade_pct", F.first("health_pct", ignorenulls=True).over(months) - F.col("health_pct"))
