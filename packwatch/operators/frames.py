"""Canonical decoded frames and the frame-level cleaning steps.

A *frame* is one telemetry record of one vehicle, sent about every 10 s.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packwatch.functions import arrays as A
from packwatch.functions.timeparse import parse_wall_clock
from packwatch.sources.tables import scan_partitions

FRAME_COLUMNS = [
    "vin", "rowkey", "ts", "day", "insulation", "current_a", "pack_v", "cell_mv",
    "probe_raw", "n_cells", "n_probes", "max_v", "min_v", "mileage_km",
    "charging_status", "motor_v", "soc", "car_type", "pkg_type", "model", "pt",
]

# Frames that repeat all of these while the battery controller sleeps are stale.
STALE_KEYS = ["vin", "insulation", "current_a", "cell_mv", "motor_v", "mileage_km"]


def day_frames(vehicle_frames: DataFrame, days=None) -> DataFrame:
    """Frames in the canonical schema, only those stamped inside their own day.

    ``days`` lists ``yyyyMMdd`` partitions to read (``None`` = all); the
    partition filter is applied at the scan.  Frames whose time text does not
    parse, or that were filed under another day, are dropped.
    """
    src = scan_partitions(vehicle_frames, days)
    ts = parse_wall_clock(F.col("sending_time"))
    out = src.select(
        "vin",
        "rowkey",
        ts.alias("ts"),
        ts.cast("date").alias("day"),
        F.col("vehicle_bir").alias("insulation"),
        F.col("vehicle_total_current").alias("current_a"),
        F.col("vehicle_total_voltage").alias("pack_v"),
        F.col("vol_units").cast("array<double>").alias("cell_mv"),
        F.col("temp_units").cast("array<double>").alias("probe_raw"),
        F.col("batt_total_cells").alias("n_cells"),
        F.col("total_pb_probes").alias("n_probes"),
        F.col("extreme_max_vofcells").alias("max_v"),
        F.col("extreme_min_vofcells").alias("min_v"),
        F.col("vehicle_mileage").alias("mileage_km"),
        F.col("vehicle_charging_status").alias("charging_status"),
        F.col("dr_motor_voltage").alias("motor_v"),
        F.col("vehicle_soc").alias("soc"),
        "car_type",
        "pkg_type",
        F.col("declare_type").alias("model"),
        "pt",
    )
    return out.where(F.date_format("ts", "yyyyMMdd") == F.col("pt"))


def own_partition() -> Column:
    """The ``pt`` under which a stored frame belongs: the day of its sending
    time, or where it lies if that is unreadable."""
    return F.coalesce(F.date_format(parse_wall_clock(F.col("sending_time")), "yyyyMMdd"), F.col("pt"))


def fill_numeric_nulls(frames: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace NULL and NaN by 0 in the numeric ``columns`` (all by default).
    Text, times and arrays with their elements stay as they are."""
    return frames.fillna(0, columns)


def fleet_frames(frames: DataFrame, car_types: list[str], models: list[str]) -> DataFrame:
    """Frames whose car type and model are both listed, compared exactly."""
    return frames.where(F.col("car_type").isin(car_types) & F.col("model").isin(models))


def distinct_rowkeys(frames: DataFrame) -> DataFrame:
    """Exact re-deliveries (same ``rowkey``) reduced to one frame."""
    return frames.dropDuplicates(["rowkey"])


def at_rest(frames: DataFrame, max_abs_current: float = 2.0) -> DataFrame:
    """Not charging (status 3), live pack and |current| within the rest limit."""
    return frames.where(
        (F.col("charging_status") == 3)
        & (F.col("pack_v") != 0)
        & F.col("current_a").between(-max_abs_current, max_abs_current)
    )


def stale_survivors(
    frames: DataFrame, keys=None, colocate: bool = True, whole_mv: bool = True,
    per: tuple = ("pt",),
) -> DataFrame:
    """One frame per stale group: the member with the smallest ``rowkey``.

    Groups are formed per ``pt`` on ``keys`` (arrays compare element-wise,
    NULL equals NULL).  Returns the survivor's full row plus ``frames``, the
    group size including exact repeats.

    With ``colocate`` the frames are first hash-partitioned by (vin, pt): the
    grouping, the per-vehicle-day windows and the daily aggregates downstream
    then all reuse that one shuffle.  With ``whole_mv`` (cell voltages that
    come from 32-bit integer telemetry) the voltage array is grouped as such
    integers and carried in the key only: it is by far the widest column, and
    every row is held in memory while it is sorted or kept in a stream's state.
    """
    keys = list(keys or STALE_KEYS)
    group = list(per) + keys
    cols = [c for c in frames.columns if c not in group]
    src = frames.repartition("vin", "pt") if colocate else frames
    if whole_mv and "cell_mv" in keys:
        src = src.withColumn("cell_mv", F.col("cell_mv").cast("array<int>"))
    agg = src.groupBy(*group).agg(
        F.min_by(F.struct(*cols), F.col("rowkey")).alias("_s"),
        F.count(F.lit(1)).alias("frames"),
    )
    out = agg.select(*group, *[F.col(f"_s.{c}").alias(c) for c in cols], "frames")
    if whole_mv and "cell_mv" in keys:
        out = out.withColumn("cell_mv", F.col("cell_mv").cast("array<double>"))
    return out.select(*frames.columns, "frames")


def stale_frame_dedup(frames: DataFrame) -> DataFrame:
    """Survivor ``rowkey`` and group size per stale group of rest frames.

    Without the full row this is a plain two-phase aggregate: partial
    aggregation collapses stale runs before the shuffle.
    """
    rest = at_rest(frames).withColumn("cell_mv", F.col("cell_mv").cast("array<bigint>"))
    return rest.groupBy("pt", *STALE_KEYS).agg(
        F.min("rowkey").alias("rowkey"), F.count(F.lit(1)).alias("frames")
    ).select("vin", "pt", "rowkey", "frames")


def shape_ok(frames: DataFrame, min_cells: int = 95, min_probes: int = 8) -> DataFrame:
    """Declared counts reach the minimums and match the array sizes, no NULL
    cell, probes 2..N vary and every raw probe lies in 1..125."""
    return frames.where(
        (F.col("n_cells") >= min_cells)
        & (F.col("n_probes") >= min_probes)
        & (F.size("probe_raw") == F.col("n_probes"))
        & (F.size("cell_mv") == F.col("n_cells"))
        & ~F.coalesce(A.has_null(F.col("cell_mv")), F.lit(True))
        & A.tail_varies(F.col("probe_raw"))
        & A.all_within(F.col("probe_raw"), 1, 125)
    )


def extremes_within(frames: DataFrame, lo_v: float, hi_v: float) -> DataFrame:
    """Reported lowest cell >= ``lo_v`` and highest <= ``hi_v`` volts; NULL fails."""
    return frames.where((F.col("min_v") >= lo_v) & (F.col("max_v") <= hi_v))


def cells_usable(frames: DataFrame, lo_mv: float = 2500, hi_mv: float = 4400) -> DataFrame:
    """Cells are not all equal and every cell lies in ``[lo_mv, hi_mv]``."""
    return frames.where(
        A.not_all_equal(F.col("cell_mv")) & A.all_within(F.col("cell_mv"), lo_mv, hi_mv)
    )


SOC_CLEAN_COLUMNS = [
    "vin", "rowkey", "ts", "day", "current_a", "cell_mv", "n_cells", "mileage_km",
    "soc", "car_type", "model", "pt",
]


def soc_clean_frames(
    frames: DataFrame, min_cells: int = 95, min_probes: int = 8, colocate: bool = True
) -> DataFrame:
    """Rest-frame survivors of stale deduplication with allowed shape and range.

    Keeps every canonical column (callers project); partitioned by (vin, pt).
    """
    survivors = stale_survivors(at_rest(frames), colocate=colocate).drop("frames")
    return extremes_within(shape_ok(survivors, min_cells, min_probes), 0.5, 4.95)


def frame_quality_report(vehicle_frames: DataFrame) -> DataFrame:
    """Per ``pt``: frames and how many fail each data-quality check.

    Every check looks at every stored row independently (repeats included),
    so one frame may count under several checks.
    """
    ts = parse_wall_clock(F.col("sending_time"))
    vol, temp = F.col("vol_units"), F.col("temp_units")
    bad_time = ts.isNull() | (F.date_format(ts, "yyyyMMdd") != F.col("pt"))
    dead = F.coalesce(F.col("vehicle_total_voltage") == 0, F.lit(True))
    cell_shape = ~F.coalesce(
        (F.size(vol) == F.col("batt_total_cells")) & ~A.has_null(vol), F.lit(False)
    )
    probe_shape = ~F.coalesce(F.size(temp) == F.col("total_pb_probes"), F.lit(False))
    cells_equal = F.coalesce(F.array_min(vol) == F.array_max(vol), F.lit(False))
    probe_range = F.coalesce(F.exists(temp, lambda x: (x < 1) | (x > 125)), F.lit(False))
    probes_equal = ~A.tail_varies(temp)
    extreme = ~F.coalesce(
        (F.col("extreme_max_vofcells") <= 4.95) & (F.col("extreme_min_vofcells") >= 0.5), F.lit(False)
    )

    def n(cond):
        return F.count(F.when(cond, 1))

    return vehicle_frames.groupBy("pt").agg(
        F.count(F.lit(1)).alias("frames"),
        n(bad_time).alias("bad_time"),
        n(dead).alias("dead_pack"),
        n(cell_shape).alias("cell_shape"),
        n(probe_shape).alias("probe_shape"),
        n(cells_equal).alias("cells_equal"),
        n(probe_range).alias("probe_range"),
        n(probes_equal).alias("probes_equal"),
        n(extreme).alias("extreme_range"),
        (F.count(F.lit(1)) - F.count_distinct("rowkey")).alias("repeats"),
    )


def daily_reporting_vehicles(vehicle_frames: DataFrame) -> DataFrame:
    """Per ``pt``: stored frames and distinct reporting vehicles.

    The distinct count is exact: Spark plans it as a two-phase aggregate whose
    shuffle carries at most one row per (pt, vin) per task.  A HyperLogLog
    sketch (``approx_count_distinct``) would be smaller still but is not exact
    for small fleets, which this report must be.
    """
    return vehicle_frames.groupBy("pt").agg(
        F.count(F.lit(1)).alias("frames"), F.count_distinct("vin").alias("vehicles")
    )
