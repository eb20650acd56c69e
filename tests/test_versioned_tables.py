"""Tables with a log: interrupted writes, repeated runs, emptied days, retention
of existing tables, and the jobs built on them."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from packwatch.plans import jobs
from packwatch.plans import queries as Q
from packwatch.sources import message_store, sinks
from packwatch.sources.schemas import SOC_HISTORY
from packwatch.sources.tables import read_table
from tests.conftest import data_root


def rows(spark, *pairs):
    return spark.createDataFrame(list(pairs), "id long, pt string")


def content(df):
    return sorted((r.pt, r.id) for r in df.collect())


def test_refiled_frames_touch_only_their_days(spark):
    frames = read_table(spark, data_root("sf0.001"), "vehicle_frames")
    table = jobs.frame_table(spark, sinks.run_folder(spark, "test-refile"))
    table.overwrite(frames)
    before = table.partitions()
    days = jobs.refile_frames(table)
    changed = {name[3:] for name, folders in table.partitions().items() if before.get(name) != folders}
    assert days and changed <= set(days) and len(changed) < len(before)
    assert jobs.refile_frames(table) == []


def test_alerts_of_a_source_that_are_gone_go(spark):
    path = sinks.run_folder(spark, "test-alerts")
    alert = lambda vin, pt: spark.createDataFrame([(vin, pt)], "vin string, pt string").select(
        *[F.col(f.name) if f.name in ("vin", "pt") else F.lit(None).cast(f.dataType).alias(f.name) for f in jobs.BATTERY_ALERTS if f.name != "source"])
    jobs.write_battery_alerts({"soc": alert("A", "1"), "voltage": alert("B", "1").union(alert("C", "2"))}, path)
    jobs.write_battery_alerts({"soc": alert("A", "1").limit(0), "voltage": alert("C", "2")}, path, {"soc": ["1"]})
    assert [r.vin for r in jobs.read_battery_alerts(spark, path).collect()] == ["C"]


def test_pack_alerts_are_what_single_cell_alerts_leave_out(spark, root):
    packs = {r.vin for r in Q.pack_imbalance_alerts(spark, root).collect()}
    assert packs == {r.vin for r in Q.suspect_cells(spark, root).where("kind = 'pack'").collect()}
    assert not packs & {r.vin for r in Q.soc_alerts(spark, root).collect()}


def test_a_scan_opens_only_the_files_of_its_vehicles(spark):
    raw = read_table(spark, data_root("sf0.1"), "raw_frames")
    path = sinks.run_folder(spark, "test-messages")
    message_store.write_messages(raw, path, 24)
    vins = raw.select(F.reverse(F.substring("rowkey", 1, 17)).alias("vin")).distinct().orderBy(F.reverse("vin"))
    listed = [vins.first().vin, vins.collect()[-1].vin]
    few = spark.createDataFrame([(vin,) for vin in listed], "vin string")
    start, stop = 1_600_000_000, 1_900_000_000
    found = message_store.scan_messages(spark, path, few, start, stop)
    expected = raw.where(F.reverse(F.substring("rowkey", 1, 17)).isin(listed))
    assert sorted(r.rowkey for r in found.collect()) == sorted(r.rowkey for r in expected.collect())
    read, stored = (len(df.inputFiles()) for df in (message_store.messages_near(spark, path, few, start, stop), spark.read.parquet(f"{path}/messages")))
    holding = spark.read.parquet(f"{path}/messages").where(F.reverse(F.substring("rowkey", 1, 17)).isin(listed)).select(F.input_file_name()).distinct().count()
    assert read <= holding + 2 < stored
    assert message_store.scan_messages(spark, path, few.limit(0), start, stop).count() == 0
    assert os.path.isdir(path)
