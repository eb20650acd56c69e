"""Pack-current profiles: usage histogram, charge throughput and coulomb counting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from packwatch.functions.timeparse import seconds_between
from packwatch.operators.voltage import model_rules_by_model


def current_bucket(current: Column) -> Column:
    """-1 below 0 A, 5 at 50 A or more, else floor(current / 10)."""
    return (
        F.when(current < 0, F.lit(-1))
        .when(current >= 50, F.lit(5))
        .otherwise(F.floor(current / 10).cast("int"))
    )


def current_bucket_histogram(frames: DataFrame) -> DataFrame:
    """Frames per (vin, day, current bucket)."""
    live = frames.where(F.col("current_a").isNotNull())
    return live.groupBy("vin", "day", current_bucket(F.col("current_a")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("frames")
    )


def charge_contributions(frames: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``moved_pct``: current x seconds since the vehicle-day's previous frame
    / capacity / 3600 x 100, positive while discharging.  Unknown capacity or
    NULL current contribute 0.  Adds ``cum_pct``, its running sum by rowkey."""
    caps = model_rules_by_model(rules).select("model", "capacity_ah")
    joined = frames.join(caps, "model", "left")
    w = Window.partitionBy("vin", "pt").orderBy("rowkey")
    dt = F.coalesce(seconds_between(F.col("ts"), F.lag("ts").over(w)), F.lit(0))
    moved = F.coalesce(F.col("current_a") * dt / F.col("capacity_ah") / 3600 * 100, F.lit(0.0))
    out = joined.withColumn("moved_pct", moved)
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return out.withColumn("cum_pct", F.sum("moved_pct").over(run))


def charge_throughput(frames: DataFrame, rules: DataFrame) -> DataFrame:
    """Per (vin, day): discharged, charged and net charge in % of capacity."""
    moved = charge_contributions(frames, rules)
    out = moved.groupBy("vin", "pt", "day").agg(
        F.coalesce(F.sum(F.when(F.col("moved_pct") > 0, F.col("moved_pct"))), F.lit(0.0)).alias("discharged_pct"),
        F.coalesce(-F.sum(F.when(F.col("moved_pct") < 0, F.col("moved_pct"))), F.lit(0.0)).alias("charged_pct"),
        F.count(F.lit(1)).alias("frames"),
    )
    return out.select(
        "vin", "day", "discharged_pct", "charged_pct",
        (F.col("discharged_pct") - F.col("charged_pct")).alias("net_pct"), "frames",
    )


def coulomb_shifted_soc(segment_frames: DataFrame, day_frames: DataFrame, curves, rules: DataFrame) -> DataFrame:
    """Carry each cell's SOC from the end of one rest segment to the start of the
    next rest segment of the same vehicle-day by subtracting the charge moved in
    between (coulomb counting, in % of capacity), next to the SOC measured by
    OCV at that start.

    One row per (vin, day, segment, cell) for every segment that has an earlier
    segment that day: ``carried_soc``, ``measured_soc``, ``moved_pct`` and
    ``error`` = measured - carried.  Windows are keyed by (vin, pt) and the
    boundary frames are joined to the running charge on (vin, pt, rowkey), so
    both sides share one partitioning.
    """
    from packwatch.operators import soc as So

    seg = Window.partitionBy("vin", "pt", "segment")
    ends = segment_frames.withColumn("_first", F.min("rowkey").over(seg)).withColumn(
        "_last", F.max("rowkey").over(seg)
    )
    ends = ends.where((F.col("rowkey") == F.col("_first")) | (F.col("rowkey") == F.col("_last")))
    ends = So.with_curve_bounds(ends, curves)
    cells = So.explode_cells(
        ends, ["vin", "pt", "day", "segment", "rowkey", "_first", "_last", "model", "lo_mv", "hi_mv"]
    )
    cells = curves.soc_of(cells, "mv", "soc", how="inner")
    charge = charge_contributions(day_frames, rules).select("vin", "pt", "rowkey", "cum_pct")
    cells = cells.join(charge, ["vin", "pt", "rowkey"], "inner")
    is_first = F.col("rowkey") == F.col("_first")
    is_last = F.col("rowkey") == F.col("_last")
    per_seg = cells.groupBy("vin", "pt", "day", "segment", "pos").agg(
        F.max(F.when(is_first, F.col("soc"))).alias("measured_soc"),
        F.max(F.when(is_last, F.col("soc"))).alias("_end_soc"),
        F.max(F.when(is_first, F.col("cum_pct"))).alias("_cum_first"),
        F.max(F.when(is_last, F.col("cum_pct"))).alias("_cum_last"),
    )
    w = Window.partitionBy("vin", "pt", "pos").orderBy("segment")
    moved = F.col("_cum_first") - F.lag("_cum_last").over(w)
    out = per_seg.withColumn("moved_pct", moved).withColumn(
        "carried_soc", F.lag("_end_soc").over(w) - F.col("moved_pct")
    )
    out = out.where(F.col("carried_soc").isNotNull())
    return out.select(
        "vin", "day", "segment", (F.col("pos") + 1).cast("int").alias("cell"),
        "carried_soc", "measured_soc", "moved_pct",
        (F.col("measured_soc") - F.col("carried_soc")).alias("error"),
    )
