"""Cell-voltage checks per frame: pack under/over-voltage alerts, flag patterns,
deviation from the pack median and chemistry or model band checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from packwatch.functions import arrays as A
from packwatch.functions.bands import in_any_band, in_band
from packwatch.plans.broadcast import small_side

UNDER_MV = 2500.0
OVER_MV = 4500.0

# Safe per-cell window of each chemistry, in mV, ends included.
CHEMISTRY_WINDOW_MV = {"NCM": (2500.0, 4400.0), "LFP": (1500.0, 3700.0)}


def pack_voltage_alerts(
    clean: DataFrame, min_frames: int = 10, min_share: float = 0.5
) -> DataFrame:
    """Vehicle-days where every cell of at least ``min_frames`` frames, and of at
    least ``min_share`` of the day's frames, is under-voltage (all <= 2500 mV,
    flag pattern ``[1]``) or over-voltage (all >= 4500 mV, pattern ``[2]``).

    One aggregate per vehicle-day: "every cell low" is ``array_max <= 2500``
    and "every cell high" is ``array_min >= 4500``, so no per-cell lambda runs.
    Both are told before the frames are grouped, which then go without their
    cells.  A 50/50 split yields both rows.
    """
    flagged = clean.select(
        "vin", "pt", "day", "rowkey", F.struct("mileage_km", "car_type", "pkg_type", "model").alias("last"),
        (F.array_max("cell_mv") <= UNDER_MV).alias("low"), (F.array_min("cell_mv") >= OVER_MV).alias("high"),
    )
    day = flagged.groupBy("vin", "pt", "day").agg(
        F.count(F.lit(1)).alias("total"),
        F.max_by("last", "rowkey").alias("last"),
        F.count_if("low").alias("n_under"),
        F.count_if("high").alias("n_over"),
    )
    faults = F.array(
        F.struct(F.lit("under_voltage").alias("fault"), F.col("n_under").alias("frames")),
        F.struct(F.lit("over_voltage").alias("fault"), F.col("n_over").alias("frames")),
    )
    rows = day.select("vin", "pt", "day", "total", "last", F.explode(faults).alias("f"))
    rows = rows.select(
        "vin", "pt", "day", F.col("f.fault").alias("fault"), F.col("f.frames").alias("frames"),
        (F.col("f.frames") / F.col("total")).alias("share"), "last.*",
    )
    rows = rows.where((F.col("frames") >= min_frames) & (F.col("share") >= min_share))
    return rows.select(
        "vin", "day", "fault", "frames", "share", "mileage_km",
        F.lit(3).alias("warn_level"), F.lit(18).alias("warn_kind"),
        F.lit("PACK").alias("abnormal_units"), "car_type", "pkg_type", "model", "pt",
    )


def voltage_flag_distribution(clean: DataFrame) -> DataFrame:
    """Frames per (vin, day, flag pattern) and their share of the vehicle-day."""
    flagged = clean.withColumn("flags", A.voltage_flags(F.col("cell_mv"), UNDER_MV, OVER_MV))
    counts = flagged.groupBy("vin", "pt", "day", "flags").agg(F.count(F.lit(1)).alias("frames"))
    w = Window.partitionBy("vin", "pt")
    return counts.select(
        "vin", "day", "flags", "frames", (F.col("frames") / F.sum("frames").over(w)).alias("share")
    )


def frame_cell_deviation(clean: DataFrame) -> DataFrame:
    """Per frame: median cell voltage, each cell minus it, and the signs."""
    med = clean.withColumn("median_mv", A.median(F.col("cell_mv")))
    dev = med.withColumn("deviation", A.minus_scalar(F.col("cell_mv"), F.col("median_mv")))
    return dev.select(
        "vin", "rowkey", "median_mv", "deviation", A.signs(F.col("deviation")).alias("signs")
    )


def model_rules_by_model(rules: DataFrame) -> DataFrame:
    """Model rules keyed by the trimmed model code (bounded by the catalogue)."""
    keyed = rules.withColumn("model", F.trim("declare_type")).drop("declare_type")
    return small_side(keyed.dropDuplicates(["model"]))


def chemistry_voltage_check(frames: DataFrame, rules: DataFrame) -> DataFrame:
    """Whether every cell lies in its chemistry's safe window (NCM 2500..4400,
    LFP 1500..3700 mV); NULL for an unknown chemistry, an empty array or an
    array holding NULL."""
    joined = frames.join(model_rules_by_model(rules).select("model", "chemistry"), "model", "left")
    lo = F.lit(None).cast("double")
    hi = F.lit(None).cast("double")
    for chem, (a, b) in CHEMISTRY_WINDOW_MV.items():
        lo = F.when(F.col("chemistry") == chem, F.lit(a)).otherwise(lo)
        hi = F.when(F.col("chemistry") == chem, F.lit(b)).otherwise(hi)
    cells = F.col("cell_mv")
    valid = (F.size(cells) > 0) & ~A.has_null(cells)
    in_range = F.when(
        lo.isNotNull() & valid, (F.array_min(cells) >= lo) & (F.array_max(cells) <= hi)
    )
    return joined.select("vin", "rowkey", "chemistry", in_range.alias("in_range"))


def lfp_band_check(frames: DataFrame, rules: DataFrame) -> DataFrame:
    """Pack SOC inside one of the model's SOC bands and every cell inside one of
    its voltage bands.  A model without rules or bands passes; a NULL SOC or a
    NULL cell makes that check NULL."""
    joined = frames.join(
        model_rules_by_model(rules).select("model", "soc_bands", "voltage_bands"), "model", "left"
    )
    soc = F.col("soc").cast("double")
    soc_ok = F.when(F.col("soc_bands").isNull(), F.lit(True)).otherwise(
        in_any_band(soc, F.col("soc_bands"))
    )
    cells = F.col("cell_mv")
    cells_ok = (
        F.when(F.col("voltage_bands").isNull(), F.lit(True))
        .when(A.has_null(cells), F.lit(None).cast("boolean"))
        .otherwise(
            F.forall(cells, lambda v: F.exists(F.col("voltage_bands"), lambda b: in_band(v, b)))
        )
    )
    return joined.select("vin", "rowkey", soc_ok.alias("soc_ok"), cells_ok.alias("cells_ok"))


def alert_location(alerts: DataFrame, locations: DataFrame) -> DataFrame:
    """Previous day's province + city for each alert (NULL if either is NULL)."""
    prev = alerts.withColumn("_loc_pt", F.date_format(F.date_sub("day", 1), "yyyyMMdd"))
    loc = locations.select(
        F.col("vin").alias("_lvin"), F.col("pt").alias("_lpt"),
        F.concat("province", "city").alias("warn_location"),
    )
    cond = (prev["vin"] == loc["_lvin"]) & (prev["_loc_pt"] == loc["_lpt"])
    return prev.join(loc, cond, "left").drop("_lvin", "_lpt", "_loc_pt")
