"""Cell internal resistance from current steps between consecutive frames.

A current step of at least a tenth of the pack capacity (0.1 C) between two
frames of a vehicle-day moves every cell's voltage; |dU| / |dI| per cell is
its internal resistance in milliohms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from packwatch.functions import arrays as A
from packwatch.functions.bands import in_any_band
from packwatch.functions.timeparse import seconds_between
from packwatch.operators import frames as Fr
from packwatch.operators.screening import pack_spec
from packwatch.operators.voltage import model_rules_by_model
from packwatch.sources.tables import latest_snapshot

PAIR_KEYS = ["vin", "day", "subsystem"]
STALE_RES_KEYS = ["vin", "subsystem", "insulation", "current_a", "cell_mv", "motor_v"]


def resistance_clean_frames(decoded: DataFrame, vehicle_info: DataFrame) -> DataFrame:
    """Decoded frames with a live pack and valid arrays, one survivor per stale
    group (smallest rowkey), limited to vehicles of the newest snapshot with a
    known pack type."""
    ok = decoded.where(
        (F.col("pack_v") != 0)
        & (F.size("cell_mv") == F.col("n_cells"))
        & (F.size("probe_raw") == F.col("n_probes"))
        & ~F.coalesce(A.has_null(F.col("cell_mv")), F.lit(True))
        & A.not_all_equal(F.col("cell_mv"))
        & A.tail_varies(F.col("probe_raw"))
        & A.all_within(F.col("probe_raw"), 1, 125)
    )
    survivors = Fr.stale_survivors(
        ok, keys=STALE_RES_KEYS, colocate=False, whole_mv=False, per=()
    ).drop("frames")
    packs = latest_snapshot(vehicle_info).where(F.col("pkg_type").isNotNull()).select("vin", "pkg_type")
    # Dealt anew by day: after a join on vehicles, one vehicle's whole history would share a task.
    return survivors.join(packs, "vin", "inner").select(
        "rowkey", "vin", "ts", "day", "subsystem", "cell_mv", "current_a", "mileage_km", "pkg_type"
    ).repartition(*PAIR_KEYS)


def current_step_pairs(clean: DataFrame, gap_s: int = 11) -> DataFrame:
    """Each frame paired with the next of its (vin, day, subsystem); pairs whose
    current changes by at least capacity / 10 are kept and numbered into
    segments that break when a kept pair follows the previous one by
    ``gap_s`` seconds or more."""
    w = Window.partitionBy(*PAIR_KEYS).orderBy("rowkey")
    cap = pack_spec(F.col("pkg_type"))[0]
    nxt = clean.withColumn("_next_i", F.lead("current_a").over(w)).withColumn(
        "next_mv", F.lead("cell_mv").over(w)
    )
    nxt = nxt.withColumn("d_current", F.abs(F.col("_next_i") - F.col("current_a")))
    kept = nxt.where(F.col("d_current") >= cap / 10)
    brk = F.when(seconds_between(F.col("ts"), F.lag("ts").over(w)) >= gap_s, 1).otherwise(0)
    kept = kept.withColumn("brk", brk.cast("int"))
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    kept = kept.withColumn("segment", F.sum("brk").over(run).cast("bigint"))
    return kept.select(
        "rowkey", "vin", "day", "subsystem", "ts", "mileage_km", "d_current", "cell_mv", "next_mv",
        "brk", "segment",
    )


def step_directions(pairs: DataFrame) -> DataFrame:
    """Per current step, how many cells rose, fell and stayed, and whether all
    moved the same way.  Arrays of unequal length cannot be compared."""
    signs = F.when(
        F.size("cell_mv") == F.size("next_mv"), F.zip_with("cell_mv", "next_mv", lambda a, b: F.signum(b - a))
    )

    def moved(name: str, sign: int) -> Column:
        cells = F.size(F.filter("_signs", lambda x: x == sign))
        return F.when(F.col("_signs").isNotNull(), cells).alias(name)

    counts = pairs.withColumn("_signs", signs).select(
        "rowkey", "subsystem", "vin", "day", moved("rising", 1), moved("falling", -1), moved("unchanged", 0)
    )
    cells = F.col("rising") + F.col("falling") + F.col("unchanged")
    together = (cells > 0) & ((F.col("rising") == cells) | (F.col("falling") == cells))
    return counts.withColumn("same_direction", F.coalesce(together, F.lit(False)))


def resistance_break_counts(pairs: DataFrame, min_breaks: int = 100) -> DataFrame:
    """Per (vin, day, subsystem): the highest segment number, pairs and the gate."""
    out = pairs.groupBy(*PAIR_KEYS).agg(
        F.max("segment").alias("breaks"), F.count(F.lit(1)).alias("pairs")
    )
    return out.withColumn("active", F.col("breaks") >= min_breaks)


def cell_resistance_pairs(pairs: DataFrame, vehicle_info: DataFrame, rules: DataFrame,
                          min_breaks: int = 100, max_cells: int = 118) -> DataFrame:
    """Per kept pair on an active day: per-cell resistance |dU| / |dI| (mOhm) and
    the pair median, which must lie in a resistance band of the model.

    Cells are exploded to rows so the per-cell arithmetic runs in generated
    code; the per-pair regrouping keys start with the windows' partitioning
    (vin, day, subsystem), so it needs no shuffle.  All resistances are 0 (and
    the pair is dropped) for packs over ``max_cells`` cells, a zero current
    step or voltage arrays of different sizes.
    """
    active = F.max("segment").over(Window.partitionBy(*PAIR_KEYS)) >= min_breaks
    p = pairs.withColumn("_active", active).where(F.col("_active") & (F.col("brk") == 0))
    n = F.size("cell_mv")
    p = p.withColumn(
        "_invalid", (n > max_cells) | (F.col("d_current") == 0) | (n != F.size("next_mv"))
    )
    cells = p.select(
        "rowkey", *PAIR_KEYS, "mileage_km", "d_current", "_invalid",
        F.posexplode(F.arrays_zip(F.col("cell_mv").alias("u0"), F.col("next_mv").alias("u1"))).alias("pos", "c"),
    )
    r = F.when(F.col("_invalid"), F.lit(0.0)).otherwise(F.abs(F.col("c.u1") - F.col("c.u0")) / F.col("d_current"))
    cells = cells.withColumn("r", r)
    per_pair = cells.groupBy(*PAIR_KEYS, "rowkey", "mileage_km").agg(
        F.sort_array(F.collect_list(F.struct("pos", "r"))).alias("_r"),
        F.median("r").alias("median"),
        F.count(F.when(F.col("r") == 0, 1)).alias("_zeros"),
        F.max(F.when(F.col("pos") == 0, F.col("r").isNotNull())).alias("_first_ok"),
    )
    kept = per_pair.where((F.col("_zeros") == 0) & F.col("_first_ok"))
    kept = kept.withColumn("r", F.col("_r.r"))
    models = latest_snapshot(vehicle_info).select("vin", F.col("declare_type").alias("model"))
    bands = model_rules_by_model(rules).select("model", "resistance_bands")
    kept = kept.join(models, "vin", "inner").join(bands, "model", "inner")
    kept = kept.where(F.coalesce(in_any_band(F.col("median"), F.col("resistance_bands")), F.lit(False)))
    return kept.select("rowkey", "vin", "day", "subsystem", "mileage_km", "r", "median")


def _daily(cell_pairs: DataFrame, exact: bool, accuracy: int = 10_000) -> DataFrame:
    cells = cell_pairs.select(
        "vin", "day", "subsystem", "rowkey", "mileage_km", "median", F.posexplode("r").alias("pos", "r_i")
    ).withColumn("d", F.col("r_i") - F.col("median"))
    first = F.col("pos") == 0
    med = F.median("d") if exact else F.percentile_approx("d", 0.5, accuracy)
    per_pos = cells.groupBy(*PAIR_KEYS, "pos").agg(
        med.alias("d"),
        F.min(F.when(first, F.struct("rowkey", "mileage_km"))).alias("_first"),
        F.max(F.when(first, F.struct("rowkey", "mileage_km"))).alias("_last"),
        F.count(F.when(first, F.lit(1))).alias("_n"),
    )
    daily = per_pos.groupBy(*PAIR_KEYS).agg(
        F.sort_array(F.collect_list(F.struct("pos", "d"))).alias("_v"),
        F.min("_first").alias("_first"), F.max("_last").alias("_last"), F.sum("_n").alias("num"),
    )
    return daily.select(
        "vin", F.date_format("day", "yyyy-MM-dd").alias("date"), "subsystem",
        F.col("_first.mileage_km").alias("startMileage"), F.col("_last.mileage_km").alias("endMileage"),
        "num", F.col("_v.d").alias("delta_r"),
    )


def resistance_daily_features(cell_pairs: DataFrame) -> DataFrame:
    """Per (vin, date, subsystem): exact median over the day's pairs of each
    cell's resistance minus the pair median.  The exact median holds one
    vehicle-day's values per cell, bounded by the frames of one day."""
    return _daily(cell_pairs, exact=True)


def approx_resistance_daily_features(cell_pairs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """As :func:`resistance_daily_features` with ``percentile_approx``: each
    element is one of the day's values within ``pairs / accuracy`` ranks of
    the exact median rank."""
    return _daily(cell_pairs, exact=False, accuracy=accuracy)


def wide_cells(daily: DataFrame, n_cells: int, prefix: str = "U") -> DataFrame:
    """``delta_r`` spread over columns ``U1..Un`` (NULL beyond a row's array)."""
    keep = [c for c in daily.columns if c != "delta_r"]
    return daily.select(*keep, *[F.get(F.col("delta_r"), i).alias(f"{prefix}{i + 1}") for i in range(n_cells)])


def worn_cells(daily: DataFrame, soc_history: DataFrame, limit: float = 5.0) -> DataFrame:
    """Mean resistance deviation of every cell beside its largest SOC deviation,
    to tell worn cells from cells that are only out of balance.

    Cells are numbered through the pack: those of a subsystem follow the longest
    ``delta_r`` that the vehicle has for each one before it.
    """
    sizes = daily.groupBy("vin", "subsystem").agg(F.max(F.size("delta_r")).alias("n"))
    before = Window.partitionBy("vin").orderBy("subsystem").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("vin", "subsystem", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    values = daily.select("vin", "subsystem", F.posexplode("delta_r").alias("pos", "r")).where("r IS NOT NULL")
    means = values.groupBy("vin", "subsystem", "pos").agg(F.count("*").alias("days"), F.avg("r").alias("delta_r"))
    cells = means.join(sizes, ["vin", "subsystem"]).withColumn("cell", (F.col("before") + F.col("pos") + 1).cast("int"))
    worst = Window.partitionBy("vin").orderBy(F.desc(F.round("delta_r", 6)))
    cells = cells.select("vin", "cell", "days", "delta_r", F.rank().over(worst).alias("resistance_rank"))
    drift = soc_history.select("vin", F.posexplode("delta_soc").alias("pos", "soc")).groupBy("vin", "pos").agg(F.max("soc").alias("soc_drift"))
    drift = drift.select("vin", (F.col("pos") + 1).alias("cell"), "soc_drift")
    return cells.join(drift, ["vin", "cell"], "left").withColumn("drifting", F.col("soc_drift") > limit)
