"""Hand-computed cases on both sides of each threshold, on small built inputs.

All VINs, model codes, curves and messages below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from packwatch.functions import arrays as A
from packwatch.operators import current as Cu
from packwatch.operators import frames as Fr
from packwatch.operators import resistance as Re
from packwatch.operators import rules as Ru
from packwatch.operators import screening as Sc
from packwatch.operators import series as Se
from packwatch.operators import temp_trend as Tt
from packwatch.operators import voltage as Vo
from packwatch.sources.schemas import PROBE_COLUMNS, SOC_HISTORY, TEMP_HISTORY
from packwatch.sources.tables import read_table

DAY = dt.date(2024, 1, 1)


def ts(seconds: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(seconds=seconds)


def frames_df(spark, rows):
    """Canonical frames from dicts; unspecified columns get rest-frame defaults."""
    schema = T.StructType([
        T.StructField("vin", T.StringType()), T.StructField("rowkey", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()), T.StructField("day", T.DateType()),
        T.StructField("current_a", T.DoubleType()), T.StructField("cell_mv", T.ArrayType(T.DoubleType())),
        T.StructField("mileage_km", T.DoubleType()), T.StructField("car_type", T.StringType()),
        T.StructField("model", T.StringType()), T.StructField("pt", T.StringType()),
        T.StructField("min_v", T.DoubleType()), T.StructField("max_v", T.DoubleType()),
        T.StructField("pkg_type", T.StringType()),
    ])
    base = dict(vin="V1", current_a=0.0, mileage_km=10.0, car_type="T1", pkg_type="P1", model="M1", pt="20240101",
                cell_mv=[3600.0, 3610.0],
                day=DAY, min_v=3.0, max_v=4.0)
    out = []
    for i, r in enumerate(rows):
        row = {**base, "rowkey": f"K{i:05d}", "ts": ts(10 * i), **r}
        out.append(tuple(row[f.name] for f in schema.fields))
    return spark.createDataFrame(out, schema)


def test_array_checks(spark):
    df = spark.createDataFrame(
        [([3700.0, 3700.0], [60.0, 65.0, 65.0]), ([3700.0, 3701.0], [65.0, 65.0, 66.0]),
         ([3700.0, None], [60.0, 65.0]), ([], [])],
        "cells array<double>, probes array<double>",
    )
    got = df.select(A.not_all_equal(F.col("cells")).alias("a"), A.tail_varies(F.col("probes")).alias("b")).collect()
    assert [(r.a, r.b) for r in got] == [(False, False), (True, True), (False, False), (False, False)]


def test_median_and_deviation(spark):
    df = spark.createDataFrame([("V1", "K1", [50.0, 52.0, 48.0, 40.0])], "vin string, rowkey string, cell_mv array<double>")
    row = Vo.frame_cell_deviation(df).first()
    assert row.median_mv == 49.0
    assert row.deviation == [1.0, 3.0, -1.0, -9.0]
    assert row.signs == [1, 1, -1, -1]


def test_pack_voltage_alert_thresholds(spark):
    low, ok = [2400.0, 2450.0], [3600.0, 3610.0]
    ten_of_twenty = frames_df(spark, [{"cell_mv": low}] * 10 + [{"cell_mv": ok}] * 10)
    assert [r.fault for r in Vo.pack_voltage_alerts(ten_of_twenty).collect()] == ["under_voltage"]
    nine = frames_df(spark, [{"cell_mv": low}] * 9)
    assert Vo.pack_voltage_alerts(nine).count() == 0
    ten_of_21 = frames_df(spark, [{"cell_mv": low}] * 10 + [{"cell_mv": ok}] * 11)
    assert Vo.pack_voltage_alerts(ten_of_21).count() == 0


def test_current_buckets(spark):
    df = spark.createDataFrame([(-0.1,), (0.0,), (49.9,), (50.0,)], "c double")
    assert [r.b for r in df.select(Cu.current_bucket(F.col("c")).alias("b")).collect()] == [-1, 0, 4, 5]


def test_resistance_from_current_step(spark):
    pairs = spark.createDataFrame(
        [("K1", "V1", DAY, 1, ts(0), 1.0, 20.0, [3700.0, 3700.0], [3690.0, 3712.0], 0, 100)],
        "rowkey string, vin string, day date, subsystem int, ts timestamp_ntz, mileage_km double, "
        "d_current double, cell_mv array<double>, next_mv array<double>, brk int, segment bigint",
    )
    info = spark.createDataFrame([("V1", "T1", "M1", "P_10Ah_1P2S", "C", "20240101")],
                                 "vin string, car_type string, declare_type string, pkg_type string, battery_pack_code string, pt string")
    band = [{"lo": 0.3, "hi": 0.9, "lo_closed": False, "hi_closed": False}]
    rules = spark.createDataFrame([(" M1", "NCM", 10.0, band, None, None)],
                                  "declare_type string, chemistry string, capacity_ah double, "
                                  "resistance_bands array<struct<lo:double,hi:double,lo_closed:boolean,hi_closed:boolean>>, "
                                  "soc_bands array<struct<lo:double,hi:double,lo_closed:boolean,hi_closed:boolean>>, "
                                  "voltage_bands array<struct<lo:double,hi:double,lo_closed:boolean,hi_closed:boolean>>")
    row = Re.cell_resistance_pairs(pairs, info, rules, min_breaks=100).first()
    assert row.r == pytest.approx([0.5, 0.6]) and row.median == pytest.approx(0.55)


def test_pack_spec(spark):
    df = spark.createDataFrame([("V1", "ACME_100Ah_1P8S"), ("V2", "ACME_1P"), ("V3", "NOCODE"), ("V4", None)],
                               "vin string, pkg_type string")
    got = {r.vin: (r.capacity_ah, r.series_cells) for r in Sc.pack_spec_parse(df).collect()}
    assert got == {"V1": (100.0, 8), "V2": (None, 0), "V3": (None, None), "V4": (None, None)}


def history_df(spark, rows):
    """soc_history rows from (vin, date, maxima list) with dates as yyyy-MM-dd."""
    data = [(v, d, 1.0, 2.0, 10, arr, "T1", d.replace("-", "")) for v, d, arr in rows]
    return spark.createDataFrame(data, SOC_HISTORY)


def test_candidate_screen_thresholds(spark):
    rows = [("A", "2026-03-01", [5.0]), ("A", "2026-03-02", [5.0]), ("A", "2026-03-03", [5.0]),
            ("B", "2026-03-01", [9.9]), ("B", "2026-03-02", [9.9]),
            ("C", "2026-03-01", [10.0]), ("C", "2025-01-01", [0.1]),
            ("D", "2026-04-01", [50.0])]
    got = Sc.soc_candidate_screen(history_df(spark, rows), "2026-04-01")
    assert sorted({r.vin for r in got.collect()}) == ["A", "C"]
    assert got.where("vin = 'C'").count() == 2


def test_suspect_cells_markers(spark):
    rows = [("H", "2026-03-20", [5.0, 1.0]), ("P", "2026-03-20", [6.0] * 5 + [1.0]), ("S", "2026-03-20", [1.0, 7.0])]
    series = Se.soc_cell_series(history_df(spark, rows).withColumn("maxDiff", F.lit(1.0)))
    got = {(r.vin, r.cell, r.kind, r.level) for r in Se.suspect_cells(series, "2026-04-01").collect()}
    assert got == {("H", None, "healthy", -1), ("P", None, "pack", -1), ("S", 2, "cell", None)}


def series_df(spark, points, start=dt.date(2026, 1, 1)):
    """One cell's series from (day offset, value[, mileage]) points."""
    data = []
    for p in points:
        day, value = p[0], p[1]
        mileage = p[2] if len(p) > 2 else 1000.0 + day
        data.append(("V", 1, start + dt.timedelta(days=day), float(value), float(mileage)))
    return spark.createDataFrame(data, "vin string, cell int, date date, value double, mileage double")


def test_compressed_axis(spark):
    comp = Se.compressed_day_axis(Se.gap_context(Se.daily_points(series_df(spark, [(0, 1), (15, 1), (31, 1)]))))
    assert [r.x_c for r in comp.orderBy("date").collect()] == [0, 15, 16]


def test_rise_within_distance_is_strict(spark):
    near = series_df(spark, [(0, 1, 100.0), (1, 4.5, 149.9)])
    assert Ru.rise_within_distance(near).first().rise_50km == pytest.approx(3.5)
    far = series_df(spark, [(0, 1, 100.0), (1, 4.5, 150.0)])
    assert Ru.rise_within_distance(far).first().rise_50km == 0.0
    high_start = series_df(spark, [(0, 3.5, 20.0)])
    assert Ru.rise_within_distance(high_start).first().rise_50km == pytest.approx(3.5)


def test_recovery_drop(spark):
    s = series_df(spark, [(0, 12), (1, 11), (2, 8)], start=dt.date(2026, 3, 28))
    row = Ru.recovery_drop(s, "2026-04-01").first()
    assert row.dropped and row.drop_date == dt.date(2026, 3, 30)


def temp_candidates_df(spark, values):
    """Screened temperature rows of one vehicle with probe 1 = value."""
    data = []
    for i, v in enumerate(values):
        d = (dt.date(2026, 3, 1) + dt.timedelta(days=i)).isoformat()
        probes = [float(v)] + [0.0] * 7 + [None] * 8
        data.append(("T", d, 1.0, 2.0, 5, *probes, float(v)))
    schema = T.StructType([f for f in TEMP_HISTORY.fields if f.name != "pt"] + [T.StructField("maxDiff", T.DoubleType())])
    return spark.createDataFrame(data, schema)


def trend_of(spark, values):
    cands = temp_candidates_df(spark, values)
    complete = Tt.complete_probe_series(cands)
    return Tt.temp_trend_forecast(cands, complete, Tt.worst_probe_daily(complete))


def test_temp_trend_keeps_sustained_high(spark):
    row = trend_of(spark, [10.5, 10.5, 10.4]).first()
    assert (row.cell, row.startTemp, row.endTemp, row.date30) == (1, 10.5, 10.4, None)


def test_temp_alert_levels(spark):
    info = spark.createDataFrame([("T", "T1", "M1", "P", "C", "20260331")],
                                 "vin string, car_type string, declare_type string, pkg_type string, battery_pack_code string, pt string")
    def level(values):
        rows = Tt.temp_alerts(trend_of(spark, values), info, "2026-04-01").collect()
        return rows[0].warn_level if rows else None
    assert level([10.0, 10.0, 10.0]) is None
    assert level([10.01, 10.01, 10.01]) == 1
    assert level([29.0, 29.0, 29.0]) == 3


def test_temp_history_long_drops_nulls(spark):
    data = [("T", "2026-03-01", 1.0, 2.0, 5, 1.5, None, *[None] * 14, "20260301")]
    got = Tt.temp_history_long(spark.createDataFrame(data, TEMP_HISTORY)).collect()
    assert [(r.probe, r.value) for r in got] == [(1, 1.5)]


def test_dedup_keeps_smallest_rowkey_and_counts_repeats(spark):
    base = {"insulation": 1.0, "motor_v": 300.0, "charging_status": 3, "pack_v": 350.0}
    rows = [{"rowkey": "K2"}, {"rowkey": "K1"}, {"rowkey": "K1"}, {"rowkey": "K3", "current_a": 1.0}]
    df = frames_df(spark, rows)
    for k, v in base.items():
        df = df.withColumn(k, F.lit(v))
    got = {(r.rowkey, r.frames) for r in Fr.stale_frame_dedup(df).collect()}
    assert got == {("K1", 3), ("K3", 1)}


def test_cells_are_held_once_while_frames_are_grouped(spark, root, capsys):
    """Cell voltages are the widest column of frames that are sorted in memory."""
    frames = Fr.day_frames(read_table(spark, root, "vehicle_frames"))
    Fr.stale_survivors(frames.select("rowkey", "pt", *Fr.STALE_KEYS)).explain()
    Vo.pack_voltage_alerts(Fr.soc_clean_frames(frames)).explain()
    steps = [line for line in capsys.readouterr().out.splitlines() if "Aggregate(" in line]
    assert steps and not [line for line in steps if "cell_mv, cell_mv#" in line or "array_max(" in line]
