"""Full SOC diagnosis per screened vehicle and suspect cell, and graded alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packwatch.operators import onset as On
from packwatch.operators import rules as Ru
from packwatch.operators import series as Se
from packwatch.operators.maintenance import alert_rows, soc_alert_rows
from packwatch.operators.screening import day_text
from packwatch.operators.series import CELL_KEYS
from packwatch.sources import sinks
from packwatch.sources.tables import latest_snapshot

# Risk labels and the advice that goes with them.
SOC_ADVICE = {
    "high": "Cell SOC imbalance is worsening: repair the battery now.",
    "medium": "Cell SOC imbalance is an outlier: confirm with the battery supplier.",
    "low": "Cell SOC imbalance is an outlier: confirm with the battery supplier.",
}
PACK_ADVICE = "Five or more cells drift from the pack: inspect the whole battery pack."


def soc_diagnosis(candidates: DataFrame, vehicle_info: DataFrame, as_of: str) -> DataFrame:
    """One row per screened vehicle and suspect cell (or one pack-wide or
    healthy row): history summary, onset, the five rules, severity, forecast
    and the warning flag, with the vehicle's newest snapshot attributes."""
    series = Se.soc_cell_series(candidates)
    # Every rule reads the suspects and their series.  They are stored once, with
    # the compressed axis, in buckets by cell: the rules and the joins of their
    # results then shuffle none of them again.
    suspects = sinks.materialize(Se.suspect_cells(series, as_of), by=CELL_KEYS)
    sus = sinks.materialize(Se.suspect_series(series, suspects), by=CELL_KEYS)
    compressed = sinks.materialize(Se.compressed_day_axis(Se.gap_context(Se.daily_points(sus))), by=CELL_KEYS)
    onset = On.degradation_onset(compressed)
    summary = Se.cell_history_summary(sus, as_of)
    severity = Ru.soc_severity(
        suspects, Ru.recovery_drop(sus, as_of), summary, Ru.first_crossing(sus),
        Ru.soc_forecast_crossing(Se.smoothed_series(Se.daily_points(sus)), as_of),
    )
    rules = (
        Ru.level_rules(summary, onset)
        .join(Ru.rise_within_distance(sus).select(*CELL_KEYS, "rule3", "rule4"), CELL_KEYS, "left")
        .join(Ru.rate_rule(sus, onset).select(*CELL_KEYS, "rule5"), CELL_KEYS, "left")
    )
    cells = (
        suspects.where(F.col("kind") == "cell").select(*CELL_KEYS, "kind")
        .join(summary, CELL_KEYS, "left")
        .join(onset, CELL_KEYS, "left")
        .join(rules, CELL_KEYS, "left")
        .join(severity.select(*CELL_KEYS, "level", F.col("max7").alias("_sev_max7"), "date30"), CELL_KEYS, "left")
    )
    rule_cols = [f"rule{i}" for i in range(1, 6)]
    for c in rule_cols:
        cells = cells.withColumn(c, F.coalesce(F.col(c), F.lit(False)))
    cells = cells.withColumn("warn", F.greatest(*[F.col(c) for c in rule_cols]))
    span = series.groupBy("vin").agg(
        F.min("date").alias("startDate"), F.max("date").alias("endDate"), F.max_by("mileage", "date").alias("endMileage")
    )
    markers = suspects.where(F.col("kind") != "cell").join(span, "vin", "left")
    diag = cells.unionByName(markers, allowMissingColumns=True)
    own_type = candidates.groupBy("vin").agg(F.max(F.struct("date", "car_type")).alias("_ct"))
    snap = latest_snapshot(vehicle_info).select(
        "vin", F.col("car_type").alias("_sct"), "declare_type", "pkg_type", F.lit(True).alias("_in")
    )
    diag = diag.join(own_type, "vin", "left").join(snap, "vin", "left")
    car_type = F.when(F.col("_in"), F.col("_sct")).otherwise(F.col("_ct.car_type"))
    return diag.select(
        "vin", car_type.alias("car_type"), "declare_type", "pkg_type", "cell", "kind",
        "startDate", "endDate", "startSOC", "endSOC", "maxSOC",
        F.coalesce("_sev_max7", "max7").alias("max7"), "endMileage",
        "type", "onset_date", "onset_mileage", *rule_cols, "warn",
        F.col("level").cast("int").alias("level"), "date30",
    )


def soc_alert_details(diagnosis: DataFrame, locations: DataFrame, as_of: str,
                      include_pack: bool = False) -> DataFrame:
    """Detail rows of SOC alerts: suspect cells at level 0 or above (recovered
    cells, level 4, included), with risk, the previous day's location and the
    advice.  ``include_pack`` also reports vehicles with five or more drifting
    cells, which carry level -1."""
    keep = F.col("level") >= 0
    if include_pack:
        keep = keep | (F.col("kind") == "pack")
    d = diagnosis.where(keep)
    risk = (
        F.when(F.col("warn"), "high")
        .when(F.col("max7") >= 10, "medium")
        .when(F.col("max7") >= 5, "low")
    )
    d = d.withColumn("risk", risk)
    loc_day = day_text(as_of, 1)
    loc = locations.where(F.col("pt") == loc_day).select(
        "vin", F.concat("province", "city").alias("warn_location")
    ).dropDuplicates(["vin"])
    d = d.join(loc, "vin", "left")
    advice = F.create_map(*[x for k, v in SOC_ADVICE.items() for x in (F.lit(k), F.lit(v))])
    units = F.when(F.col("kind") == "pack", F.lit("PACK")).otherwise(
        F.concat(F.lit("U"), F.col("cell").cast("string"))
    )
    detail = F.when(F.col("kind") == "pack", F.lit("Five or more cells drift from the pack")).otherwise(
        F.format_string("Cell %s SOC deviation %.2f over the last 8 days", F.col("cell").cast("string"), F.col("max7"))
    )
    suggestion = F.when(F.col("kind") == "pack", F.lit(PACK_ADVICE)).otherwise(advice[F.col("risk")])
    return d.select(
        "vin", "car_type", "declare_type", "pkg_type", "cell", "level", "risk",
        F.col("risk").alias("warn_level"), units.alias("abnormal_units"),
        F.round("max7", 2).alias("max7"), F.round("endMileage", 1).alias("mileage"),
        "startDate", "endDate", "date30", "warn_location", detail.alias("fault_details"),
        suggestion.alias("suggestion"), F.lit(18).alias("warn_kind"),
        *[f"rule{i}" for i in range(1, 6)], "type", "onset_date", "onset_mileage",
    )


def soc_alerts(details: DataFrame) -> DataFrame:
    """Alerts in the layout of all sources: details without recovered cells (level 4)."""
    return soc_alert_rows(details.where(F.coalesce(F.col("level") != 4, F.lit(True))))


def pack_imbalance_alerts(diagnosis: DataFrame) -> DataFrame:
    """Alerts for vehicles with five or more drifting cells, which have no
    alerts for single cells."""
    return alert_rows(
        diagnosis.where("kind = 'pack'"), warn_level=F.lit("high"), abnormal_units=F.lit("PACK"), warn_kind=F.lit(18),
        start_time=F.col("startDate"), end_time=F.col("endDate"), mileage=F.round("endMileage", 1),
        suggestion=F.lit("Repair the battery now."), fault_details=F.lit("The whole pack is poorly balanced."),
    )
