"""Diagnosis, alerts, vehicle health and charging on small made-up histories."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from packwatch.operators.charging import charge_sessions
from packwatch.operators.diagnosis import soc_alert_details, soc_alerts, soc_diagnosis
from packwatch.operators.fleet import weak_cell_positions
from packwatch.operators.screening import soc_candidate_screen, soc_screen_replay
from packwatch.plans import queries
from packwatch.sources.schemas import VEHICLE_INFO
from tests.test_operators import history_df

AS_OF = "2026-04-01"


def fleet_df(spark, vins):
    row = {"declare_type": "M1", "car_type": "T1", "pkg_type": "P1", "pt": "20260401"}
    return spark.createDataFrame([tuple({**row, "vin": v}.get(f.name) for f in VEHICLE_INFO) for v in vins], VEHICLE_INFO)


def days(vin, values):
    """Daily rows up to the day before ``AS_OF``, two quiet cells beside the given one."""
    first = dt.date.fromisoformat(AS_OF) - dt.timedelta(len(values))
    return [(vin, str(first + dt.timedelta(i)), [v if isinstance(v, list) else [0.1, v, 0.2]][0]) for i, v in enumerate(values)]


def test_charging_over_midnight(spark):
    start = dt.datetime(2026, 1, 1, 23, 58, 20)
    rows = [(0, 50), (100, 50), (200, 52), (501, None), (801, 60)]
    data = [("V", f"K{s:04}", start + dt.timedelta(seconds=s), -36.0, 1, soc) for s, soc in rows]
    frames = spark.createDataFrame(data, "vin string, rowkey string, ts timestamp_ntz, current_a double, charging_status int, soc int")
    found = charge_sessions(frames.withColumn("day", F.to_date("ts"))).orderBy("start_ts").collect()
    assert [(r.frames, round(r.charged_ah, 6), r.soc_start, r.soc_end, r.capacity_ah) for r in found] == [
        (3, 2.0, 50, 52, 100.0), (2, 3.0, 60, 60, None),
    ]


def test_screen_replay_counts_a_row_for_its_lookback(spark):
    found = soc_screen_replay(history_df(spark, [("V", "2026-01-01", [10.0])] * 2), AS_OF).orderBy("as_of").collect()
    assert (len(found), str(found[0].as_of), str(found[-1].as_of)) == (43, "2026-01-02", "2026-02-13")
    assert [r.is_new for r in found] == [True] + [False] * 42 and {r.recent_rows for r in found} == {1}


def test_weak_positions_count_vehicles_once(spark):
    rows = [("A", "2026-01-01", [None, 6.0]), ("A", "2026-01-02", [None, 7.0]), ("B", "2026-01-01", [None, 5.0]), ("C", "2026-01-01", [1.0])]
    found = weak_cell_positions(history_df(spark, rows), fleet_df(spark, "AB")).collect()
    assert {tuple(r) for r in found} == {("P1", 2, 2, 1, 0.5, 7.0), (None, 1, 1, 0, 0.0, 1.0)}
