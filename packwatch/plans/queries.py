"""Named queries over a folder of stored tables.

Each function takes ``(spark, root)``, where ``root`` holds one Parquet file
per table (``vehicle_frames.parquet``, ``soc_history.parquet``, ...), and
returns a DataFrame.  Parameters that the daily jobs receive from their
scheduler (run date, thresholds) are fixed here to the values of the stored
data; the operators they call take them as arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from packwatch.operators import backtest as Bt
from packwatch.operators import charging as Ch
from packwatch.operators import current as Cu
from packwatch.operators import diagnosis as Dg
from packwatch.operators import fleet as Fl
from packwatch.operators import frames as Fr
from packwatch.operators import resistance as Re
from packwatch.operators import rules as Ru
from packwatch.operators import screening as Sc
from packwatch.operators import series as Se
from packwatch.operators import voltage as Vo
from packwatch.operators import temp_trend as Tt
from packwatch.operators import temperature as Te
from packwatch.sources import sinks
from packwatch.sources.schemas import TEMP_HISTORY
from packwatch.sources.tables import latest_snapshot, read_table

AS_OF = "2026-04-01"

#: Car types and models that the daily jobs monitor.
FLEET_CAR_TYPES = ["KT1E", "KT1E-EX", "LM2E"]
FLEET_MODELS = [
    "QX7100BEV01", "QX7100BEV02", "QX7100BEV03", "QX7100BEV05", "QX7100BEV06", "QX7100BEV09",
    "QX6540BEV02", "QX6540BEV04",
]


def _frames(spark: SparkSession, root: str, days=None) -> DataFrame:
    return Fr.day_frames(read_table(spark, root, "vehicle_frames"), days)


def day_frames(spark: SparkSession, root: str) -> DataFrame:
    return _frames(spark, root).select(*Fr.FRAME_COLUMNS)


def fleet_frames(spark: SparkSession, root: str) -> DataFrame:
    """Frames of the monitored fleet only."""
    return Fr.fleet_frames(_frames(spark, root), FLEET_CAR_TYPES, FLEET_MODELS).select(*Fr.FRAME_COLUMNS)


def stale_frame_dedup(spark: SparkSession, root: str) -> DataFrame:
    return Fr.stale_frame_dedup(_frames(spark, root))


def soc_clean_frames(spark: SparkSession, root: str) -> DataFrame:
    return Fr.soc_clean_frames(_frames(spark, root)).select(*Fr.SOC_CLEAN_COLUMNS)


SOC_DAILY_COLUMNS = ["vin", "date", "startMileage", "endMileage", "num", "delta_soc", "car_type"]


def _temp_daily(spark: SparkSession, root: str) -> DataFrame:
    return Te.temp_daily_features(Te.temp_clean_frames(_frames(spark, root)))


def temp_daily_features(spark: SparkSession, root: str) -> DataFrame:
    """Daily temperature features, each day's partition overwritten."""
    from packwatch.plans import jobs

    path = sinks.run_folder(spark, "temp_daily_features")
    jobs.write_temp_daily(_temp_daily(spark, root), path, frame_days(spark, root))
    return jobs.read_temp_daily(spark, path).drop("pt")


def temp_history_arrays(spark: SparkSession, root: str) -> DataFrame:
    """The stored temperature history with one array of probe values per day."""
    return Te.history_arrays(read_table(spark, root, "temp_history"))


def _soc_clean(spark: SparkSession, root: str) -> DataFrame:
    return Fr.soc_clean_frames(_frames(spark, root))


def _distinct_frames(spark: SparkSession, root: str) -> DataFrame:
    return Fr.distinct_rowkeys(_frames(spark, root))


def _pack_alerts(spark: SparkSession, root: str) -> DataFrame:
    return Vo.pack_voltage_alerts(_soc_clean(spark, root))


PACK_ALERT_COLUMNS = [
    "vin", "day", "fault", "frames", "share", "mileage_km", "warn_level", "warn_kind",
    "abnormal_units",
]


def pack_voltage_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Pack alerts appended to the alert table's day partitions, read back."""
    from packwatch.plans import jobs

    path = sinks.run_folder(spark, "pack_voltage_alerts")
    jobs.append_alerts(_pack_alerts(spark, root), path, AS_OF)
    return jobs.read_alerts(spark, path).select(*PACK_ALERT_COLUMNS)


def alert_location(spark: SparkSession, root: str) -> DataFrame:
    located = Vo.alert_location(_pack_alerts(spark, root), read_table(spark, root, "vehicle_locations"))
    return located.select("vin", "day", "fault", "warn_location")


def voltage_flag_distribution(spark: SparkSession, root: str) -> DataFrame:
    return Vo.voltage_flag_distribution(_soc_clean(spark, root))


def frame_cell_deviation(spark: SparkSession, root: str) -> DataFrame:
    return Vo.frame_cell_deviation(_soc_clean(spark, root))


def chemistry_voltage_check(spark: SparkSession, root: str) -> DataFrame:
    return Vo.chemistry_voltage_check(_distinct_frames(spark, root), read_table(spark, root, "model_rules"))


def lfp_band_check(spark: SparkSession, root: str) -> DataFrame:
    return Vo.lfp_band_check(_distinct_frames(spark, root), read_table(spark, root, "model_rules"))


def current_bucket_histogram(spark: SparkSession, root: str) -> DataFrame:
    return Cu.current_bucket_histogram(_distinct_frames(spark, root))


def charge_throughput(spark: SparkSession, root: str) -> DataFrame:
    return Cu.charge_throughput(_distinct_frames(spark, root), read_table(spark, root, "model_rules"))


def charge_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Charging sessions, the charge taken in and the capacity it implies."""
    return Ch.charge_sessions(_distinct_frames(spark, root))


def battery_capacity_fade(spark: SparkSession, root: str) -> DataFrame:
    """Each vehicle's capacity by month, as measured while charging."""
    return Ch.capacity_fade(charge_sessions(spark, root), pack_spec_parse(spark, root))


def fill_numeric_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Frames with 0 for every missing number."""
    return Fr.fill_numeric_nulls(day_frames(spark, root))


def frame_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return Fr.frame_quality_report(read_table(spark, root, "vehicle_frames"))


def approx_daily_reporting_vehicles(spark: SparkSession, root: str) -> DataFrame:
    return Fr.daily_reporting_vehicles(read_table(spark, root, "vehicle_frames"))


# ---------------------------------------------------------------- SOC history


def _candidates(spark: SparkSession, root: str) -> DataFrame:
    return Sc.soc_candidate_screen(read_table(spark, root, "soc_history"), AS_OF)


def soc_candidate_screen(spark: SparkSession, root: str) -> DataFrame:
    """Screened candidates written to the candidate partition pt = as-of day."""
    from packwatch.plans import jobs

    path = sinks.run_folder(spark, "soc_candidates")
    jobs.write_candidates(_candidates(spark, root), path, AS_OF)
    return jobs.read_candidates(spark, path).drop("pt")


def soc_screen_replay(spark: SparkSession, root: str) -> DataFrame:
    """Which vehicles the screen would have picked on every past day."""
    return Sc.soc_screen_replay(read_table(spark, root, "soc_history"), AS_OF)


def weak_cell_positions(spark: SparkSession, root: str) -> DataFrame:
    """How many vehicles of each pack type drift at each cell position."""
    return Fl.weak_cell_positions(read_table(spark, root, "soc_history"), latest_vehicle_snapshot(spark, root))


def vehicle_enrichment(spark: SparkSession, root: str) -> DataFrame:
    return Sc.vehicle_enrichment(_candidates(spark, root), read_table(spark, root, "vehicle_info"))


def _series(spark: SparkSession, root: str) -> DataFrame:
    return Se.soc_cell_series(_candidates(spark, root))


def soc_cell_series(spark: SparkSession, root: str) -> DataFrame:
    return _series(spark, root)


def _suspects(series: DataFrame) -> DataFrame:
    return Se.suspect_cells(series, AS_OF)


def suspect_cells(spark: SparkSession, root: str) -> DataFrame:
    return _suspects(_series(spark, root))


def _suspect_series(spark: SparkSession, root: str) -> DataFrame:
    """Whole-history series of suspect cells, materialised once: every history
    rule reads it, so the screening is not recomputed per rule."""
    series = sinks.materialize(_series(spark, root))
    return Se.suspect_series(series, _suspects(series))


def cell_history_summary(spark: SparkSession, root: str) -> DataFrame:
    return Se.cell_history_summary(_suspect_series(spark, root), AS_OF)


def _context(spark: SparkSession, root: str) -> DataFrame:
    return Se.gap_context(Se.daily_points(_suspect_series(spark, root)))


def gap_context(spark: SparkSession, root: str) -> DataFrame:
    return _context(spark, root).select(
        "vin", "cell", "date", "x", "value", "gap_days", "mean_before", "mean_after",
        "slope_before", "n_before",
    )


def _compressed(spark: SparkSession, root: str) -> DataFrame:
    return Se.compressed_day_axis(_context(spark, root))


def compressed_day_axis(spark: SparkSession, root: str) -> DataFrame:
    return _compressed(spark, root).select("vin", "cell", "date", "x_c")


def rise_within_distance(spark: SparkSession, root: str) -> DataFrame:
    return Ru.rise_within_distance(_suspect_series(spark, root))


def recovery_drop(spark: SparkSession, root: str) -> DataFrame:
    return Ru.recovery_drop(_suspect_series(spark, root), AS_OF)


def first_crossing(spark: SparkSession, root: str) -> DataFrame:
    return Ru.first_crossing(_suspect_series(spark, root))


def _smoothed(spark: SparkSession, root: str) -> DataFrame:
    return Se.smoothed_series(Se.daily_points(_suspect_series(spark, root)))


def smoothed_cell_series(spark: SparkSession, root: str) -> DataFrame:
    return _smoothed(spark, root).select("vin", "cell", "date", "x", "value", "smooth")


def soc_forecast_crossing(spark: SparkSession, root: str) -> DataFrame:
    return Ru.soc_forecast_crossing(_smoothed(spark, root), AS_OF)


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Every past day's SOC forecasts beside what happened."""
    return Bt.forecast_backtest(read_table(spark, root, "soc_history"), AS_OF)


def soc_severity(spark: SparkSession, root: str) -> DataFrame:
    series = sinks.materialize(_series(spark, root))
    suspects = _suspects(series)
    sus = Se.suspect_series(series, suspects)
    return Ru.soc_severity(
        suspects,
        Ru.recovery_drop(sus, AS_OF),
        Se.cell_history_summary(sus, AS_OF),
        Ru.first_crossing(sus),
        Ru.soc_forecast_crossing(Se.smoothed_series(Se.daily_points(sus)), AS_OF),
    )


def latest_vehicle_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return latest_snapshot(read_table(spark, root, "vehicle_info"))


def pack_spec_parse(spark: SparkSession, root: str) -> DataFrame:
    return Sc.pack_spec_parse(latest_vehicle_snapshot(spark, root))


# ------------------------------------------------------------ temperature trend

WARN_DATE = "2026-04-01"


def _temp_candidates(spark: SparkSession, root: str) -> DataFrame:
    return Sc.temp_candidate_screen(read_table(spark, root, "temp_history"), AS_OF)


def temp_candidate_screen(spark: SparkSession, root: str) -> DataFrame:
    """Screened temperature candidates written to partition pt = as-of day."""
    from packwatch.plans import jobs

    path = sinks.run_folder(spark, "temp_candidates")
    jobs.write_temp_candidates(_temp_candidates(spark, root), path, AS_OF)
    return jobs.read_temp_candidates(spark, path).drop("pt")


def temp_history_long(spark: SparkSession, root: str) -> DataFrame:
    return Tt.temp_history_long(read_table(spark, root, "temp_history"))


def complete_probe_series(spark: SparkSession, root: str) -> DataFrame:
    return Tt.complete_probe_series(_temp_candidates(spark, root))


def worst_probe_daily(spark: SparkSession, root: str) -> DataFrame:
    return Tt.worst_probe_daily(Tt.complete_probe_series(_temp_candidates(spark, root)))


def _temp_trend(spark: SparkSession, root: str) -> DataFrame:
    cands = sinks.materialize(_temp_candidates(spark, root))
    complete = Tt.complete_probe_series(cands)
    return Tt.temp_trend_forecast(cands, complete, Tt.worst_probe_daily(complete))


def temp_trend_forecast(spark: SparkSession, root: str) -> DataFrame:
    return _temp_trend(spark, root)


def temp_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Temperature alerts written to the alert partition pt = warning day."""
    from packwatch.plans import jobs

    alerts = Tt.temp_alerts(_temp_trend(spark, root), read_table(spark, root, "vehicle_info"), WARN_DATE)
    path = sinks.run_folder(spark, "temp_alerts")
    jobs.write_temp_alerts(alerts, path, WARN_DATE)
    return jobs.read_temp_alerts(spark, path).drop("pt")


# ------------------------------------------------------------------ fleet views

TREND_ORIGIN = "2025-12-02"


def _soc_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "soc_history")


def fleet_soc_drift_summary(spark: SparkSession, root: str) -> DataFrame:
    return Fl.fleet_soc_drift_summary(_soc_history(spark, root))


def approx_fleet_drift_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return Fl.approx_fleet_drift_quantiles(_soc_history(spark, root))


def soc_cell_trend(spark: SparkSession, root: str) -> DataFrame:
    return Fl.soc_cell_trend(_soc_history(spark, root), TREND_ORIGIN)


def highlight_cells(spark: SparkSession, root: str) -> DataFrame:
    return Fl.highlight_cells(_soc_history(spark, root))


def chart_series(spark: SparkSession, root: str) -> DataFrame:
    history = _soc_history(spark, root)
    return Fl.chart_series(history, Fl.highlight_cells(history))


def feature_jsonl_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """SOC features exported as JSON lines and read back with their schema."""
    from packwatch.sources.schemas import SOC_HISTORY

    path = sinks.run_folder(spark, "soc_features_jsonl")
    sinks.write_jsonl(_soc_history(spark, root), path)
    return sinks.read_jsonl(spark, path, SOC_HISTORY)


# ------------------------------------------------------------------ resistance

SCAN_START = 1735689600
SCAN_STOP = 1751328000


def raw_frames_decode(spark: SparkSession, root: str) -> DataFrame:
    """Decoded messages; those that are no JSON object are stored in a
    quarantine beside them."""
    from packwatch.plans import jobs

    return jobs.decode_messages(read_table(spark, root, "raw_frames"), sinks.run_folder(spark, "raw_frames_decode"))


def frames_from_messages(spark: SparkSession, root: str) -> DataFrame:
    """Stored messages as whole-pack frames, filed by day; those that do not
    parse are kept apart."""
    from packwatch.plans import jobs

    folder = sinks.run_folder(spark, "frames_from_messages")
    several, single = (read_table(spark, root, name) for name in ("raw_frames_multi", "raw_frames"))
    messages = several.union(single.join(several, "rowkey", "left_anti"))
    frames = jobs.store_messages(messages, latest_vehicle_snapshot(spark, root), folder)
    return frames.read()


# ------------------------------------------------------------ diagnosis, alerts


def soc_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    cands = sinks.materialize(_candidates(spark, root))
    return Dg.soc_diagnosis(cands, read_table(spark, root, "vehicle_info"), AS_OF)


def _soc_details(spark: SparkSession, root: str) -> DataFrame:
    diag = sinks.materialize(soc_diagnosis(spark, root))
    return Dg.soc_alert_details(diag, read_table(spark, root, "vehicle_locations"), AS_OF)


def soc_alert_details(spark: SparkSession, root: str) -> DataFrame:
    return _soc_details(spark, root)


def soc_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Graded SOC alerts; alert and detail rows are written to their tables'
    partition pt = as-of day, and the alert table is returned."""
    from packwatch.plans import jobs

    details = sinks.materialize(_soc_details(spark, root))
    alerts = Dg.soc_alerts(details)
    alert_path = sinks.run_folder(spark, "soc_alerts")
    detail_path = sinks.run_folder(spark, "soc_alert_details")
    jobs.write_day(details, detail_path, AS_OF)
    jobs.write_day(alerts, alert_path, AS_OF)
    return jobs.read_day(spark, alert_path, alerts.schema)


def pack_imbalance_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles with five or more drifting cells."""
    return Dg.pack_imbalance_alerts(soc_diagnosis(spark, root))


# ------------------------------------------------------- backfill and merge

MERGE_FROM, MERGE_TO = "2025-12-02", "2026-03-31"


def frame_days(spark: SparkSession, root: str) -> list[str]:
    """Distinct ``pt`` values of the frame table (one per stored day)."""
    pts = read_table(spark, root, "vehicle_frames").select("pt").distinct()
    return sorted(r.pt for r in pts.collect())


def _merge_days(spark: SparkSession, root: str) -> list[str]:
    lo, hi = MERGE_FROM.replace("-", ""), MERGE_TO.replace("-", "")
    return [d for d in frame_days(spark, root) if lo <= d <= hi]


def refile_late_frames(spark: SparkSession, root: str) -> DataFrame:
    """The frame table with every frame filed once, under its own day."""
    from packwatch.plans import jobs

    table = jobs.frame_table(spark, sinks.run_folder(spark, "refile_late_frames"))
    table.overwrite(read_table(spark, root, "vehicle_frames"))
    jobs.refile_frames(table)
    return table.read()


# ------------------------------------------------------------------ streaming


def _frame_stream(spark: SparkSession, root: str) -> DataFrame:
    from packwatch.sources.schemas import VEHICLE_FRAMES
    from packwatch.streaming.sources import stream_table, table_glob

    return Fr.day_frames(stream_table(spark, table_glob(root, "vehicle_frames"), VEHICLE_FRAMES))


def _canonical_schema(spark: SparkSession):
    from packwatch.sources.schemas import VEHICLE_FRAMES

    return Fr.day_frames(spark.createDataFrame([], VEHICLE_FRAMES)).schema


def _settled_days(spark: SparkSession, root: str, name: str, decide, schema, columns=None) -> DataFrame:
    """Stream all stored frames and return what ``decide`` gives for each day."""
    from packwatch.streaming.settled import SettledDayStream

    stream = SettledDayStream(spark, sinks.run_folder(spark, name), schema, decide, columns=columns)
    stream.end_input()
    stream.start(_frame_stream(spark, root)).awaitTermination()
    return stream.results()


def streaming_frame_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Stale-frame deduplication run as a stream over the stored frames, with
    state for days that can still get frames only."""
    from packwatch.streaming.dedup import SURVIVORS

    decide = lambda survivors: survivors.select(*SURVIVORS.fieldNames())
    return _settled_days(spark, root, "streaming_frame_dedup", decide, SURVIVORS, columns=["rowkey"])


def _decided_days(spark: SparkSession, root: str, name: str, decide, schema) -> DataFrame:
    """Stream all stored frames through ``decide`` and return the results."""
    from packwatch.streaming.days import DayClosingStream

    stream = DayClosingStream(spark, sinks.run_folder(spark, name), _canonical_schema(spark), decide)
    stream.start(_frame_stream(spark, root)).awaitTermination()
    stream.finish()
    return stream.results(schema)


def decide_pack_alerts(frames: DataFrame) -> DataFrame:
    from packwatch.plans import jobs

    return sinks.with_schema(Vo.pack_voltage_alerts(Fr.soc_clean_frames(frames)), jobs.ALERTS)


def streaming_pack_voltage_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Pack alerts per vehicle-day from the stream."""
    from packwatch.plans import jobs

    alerts = _decided_days(spark, root, "streaming_pack_voltage_alerts", decide_pack_alerts, jobs.ALERTS)
    return alerts.select(*PACK_ALERT_COLUMNS)
