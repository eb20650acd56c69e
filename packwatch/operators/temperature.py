"""Daily probe-temperature imbalance features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packwatch.functions import arrays as A
from packwatch.operators import frames as Fr
from packwatch.sources.schemas import PROBE_COLUMNS
from packwatch.operators.soc import positional_daily, pt_to_date, with_day_mileage


def temp_clean_frames(frames: DataFrame, min_cells: int = 95, min_probes: int = 8) -> DataFrame:
    """Rest frames with narrow extremes that survive stale deduplication, with
    valid arrays and usable cells.  The extremes are tested first, so that a
    frame with a bad maximum does not stand for its whole stale group."""
    narrow = Fr.extremes_within(Fr.at_rest(frames), 2.5, 4.4)
    survivors = Fr.stale_survivors(narrow).drop("frames")
    return Fr.cells_usable(Fr.shape_ok(survivors, min_cells, min_probes), 2500, 4400)


def history_arrays(history: DataFrame) -> DataFrame:
    """The wide history's probe columns as one array ``delta_temp`` up to the
    last value that is not NULL; element p is probe p."""
    probes = F.array(*PROBE_COLUMNS)
    filled = F.array_max(F.array(*[F.when(F.col(c).isNotNull(), p).otherwise(0) for p, c in enumerate(PROBE_COLUMNS, 1)]))
    return history.select(
        "vin", "date", "startMileage", "endMileage", "num", F.slice(probes, 1, filled).alias("delta_temp"), "pt"
    )


def history_columns(daily: DataFrame) -> DataFrame:
    """Daily features in the wide layout of the history: probe p in ``avgp``."""
    probes = [F.get("delta_temp", p).alias(c) for p, c in enumerate(PROBE_COLUMNS)]
    return daily.select("vin", "date", "startMileage", "endMileage", "num", *probes, "pt")


def temp_daily_features(clean: DataFrame) -> DataFrame:
    """Per (vin, date): ``delta_temp[p]`` = signed mean over frames of probe p
    minus the frame's probe median."""
    med = with_day_mileage(clean.withColumn("_med", A.median(F.col("probe_raw"))), ["vin", "pt"])
    cells = med.select(
        "vin", "pt", "_start_mileage", "_end_mileage", "_med", F.posexplode("probe_raw").alias("pos", "p")
    ).withColumn("d", F.col("p") - F.col("_med"))
    daily = positional_daily(cells, ["vin", "pt"], "delta_temp")
    return daily.select(
        "vin", pt_to_date(F.col("pt")).alias("date"), "startMileage", "endMileage", "num",
        "delta_temp", "pt",
    )
