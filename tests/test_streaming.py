"""Streams give the batch result whatever the order and number of micro-batches."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from packwatch.operators import frames as Fr
from packwatch.plans import jobs
from packwatch.plans import queries as Q
from packwatch.sources import sinks
from packwatch.sources.schemas import VEHICLE_FRAMES
from packwatch.sources.tables import read_table
from packwatch.streaming import dedup as Sd
from packwatch.streaming.days import DayClosingStream
from packwatch.streaming.settled import SettledDayStream
from packwatch.streaming.sources import stream_table
from tests.compare import rows_of_spark
from tests.conftest import data_root


def bag(df):
    return sorted(rows_of_spark(df), key=repr)


@pytest.fixture(scope="module")
def arrivals(spark):
    """A folder to which parts of the frame table can be added, each with
    frames of every day."""
    frames = read_table(spark, data_root("sf0.001"), "vehicle_frames")
    folder = sinks.run_folder(spark, "test-arrivals")

    def arrive(name, parts):
        chosen = frames.where(F.pmod(F.xxhash64("rowkey"), F.lit(4)).isin(parts))
        chosen.repartition(len(parts), "vin").write.mode("append").parquet(f"{folder}/{name}")
        return f"{folder}/{name}"

    return arrive


def frame_stream(spark, path):
    return Fr.day_frames(stream_table(spark, path, VEHICLE_FRAMES, files_per_trigger=1))


def test_dedup_over_many_batches_and_a_restart(spark, arrivals):
    work = sinks.run_folder(spark, "test-stream-dedup")
    for parts in ([2, 0], [3, 1]):
        path = arrivals("dedup", parts)
        Sd.run_stream_dedup(spark, frame_stream(spark, path), f"{work}/out", f"{work}/ck").awaitTermination()
    assert bag(Sd.current_survivors(spark, f"{work}/out")) == bag(Q.stale_frame_dedup(spark, data_root("sf0.001")))


@pytest.mark.parametrize(
    ("decide", "schema", "batch"),
    [
        (Q.decide_pack_alerts, jobs.ALERTS, Q.pack_voltage_alerts),
    ],
)
def test_days_are_decided_again_when_frames_arrive_late(spark, arrivals, decide, schema, batch):
    root = data_root("sf0.001")
    work = sinks.run_folder(spark, "test-stream-days")
    name = f"days-{decide.__name__}"
    for parts in ([1, 3], [0, 2]):
        path = arrivals(name, parts)
        stream = DayClosingStream(spark, work, Q._canonical_schema(spark), decide)
        stream.start(frame_stream(spark, path)).awaitTermination()
    stream.finish()
    expected = batch(spark, root)
    assert bag(stream.results(schema).select(*expected.columns)) == bag(expected)


def test_a_day_that_loses_its_rows_is_replaced(spark):
    """The made-up decision keeps days with an odd number of frames only."""
    source = Q._canonical_schema(spark)
    frames = read_table(spark, data_root("sf0.001"), "vehicle_frames").limit(1)
    folder = sinks.run_folder(spark, "test-stream-empty")
    schema = "pt string, n long"
    odd = lambda df: df.groupBy("pt").agg(F.count("*").alias("n")).where("n % 2 = 1")
    counts = []
    for _ in range(2):
        frames.write.mode("append").parquet(f"{folder}/in")
        stream = DayClosingStream(spark, f"{folder}/work", source, odd)
        stream.start(frame_stream(spark, f"{folder}/in")).awaitTermination()
        stream.finish()
        counts.append(stream.results(spark.createDataFrame([], schema).schema).count())
    assert counts == [1, 0]


def test_settled_days_are_given_once_though_frames_are_late_and_the_stream_stops(spark):
    """Half of the frames arrive a day late, together with those of the next
    day.  The second run stops after it has stored its results."""
    root = data_root("sf0.001")
    folder = sinks.run_folder(spark, "test-settled-days")
    frames = read_table(spark, root, "vehicle_frames")
    arrival = F.date_format(F.date_add(F.to_date("pt", "yyyyMMdd"), F.pmod(F.xxhash64("rowkey"), F.lit(2)).cast("int")), "yyyyMMdd")
    cuts = ["20000101", "20240620", "20240714", "20241202", "99990101"]
    expected = Q.stale_frame_dedup(spark, root)

    def stream():
        decide = lambda survivors: survivors.select(*Sd.SURVIVORS.fieldNames())
        return SettledDayStream(spark, f"{folder}/work", Sd.SURVIVORS, decide, columns=["rowkey"])

    def run(stream):
        query = stream.start(frame_stream(spark, f"{folder}/in"))
        query.awaitTermination()
        return query.lastProgress["stateOperators"][0]["numRowsTotal"]

    for number, (start, end) in enumerate(zip(cuts, cuts[1:], strict=False)):
        frames.where((arrival >= start) & (arrival < end)).coalesce(1).write.mode("append").parquet(f"{folder}/in")
        if number == 1:
            stopping = stream()
            store = stopping._on_batch

            def store_and_stop(survivors, batch_id):
                store(survivors, batch_id)
                raise RuntimeError("stopped")

            stopping._on_batch = store_and_stop
            with pytest.raises(StreamingQueryException):
                run(stopping)
        in_state = run(stream())
        settled = stream().results()
        days = [row.pt for row in settled.select("pt").distinct().collect()]
        assert bag(settled) == bag(expected.where(F.col("pt").isin(days)))
        assert in_state + settled.count() <= expected.count()
    assert 0 < in_state < 50
    stream().end_input()
    run(stream())
    assert bag(stream().results()) == bag(expected)


def test_frames_of_a_settled_day_are_dropped(spark):
    """The same made-up delivery comes again after all days have settled."""
    folder = sinks.run_folder(spark, "test-settled-late")
    frames = read_table(spark, data_root("sf0.001"), "vehicle_frames")
    counts = []
    for _ in range(2):
        frames.write.mode("append").parquet(f"{folder}/in")
        decide = lambda survivors: survivors.select(*Sd.SURVIVORS.fieldNames())
        stream = SettledDayStream(spark, f"{folder}/work", Sd.SURVIVORS, decide, columns=["rowkey"])
        stream.end_input()
        stream.start(frame_stream(spark, f"{folder}/in")).awaitTermination()
        counts.append(stream.results().agg(F.count("*"), F.sum("frames")).first())
    assert counts[0] == counts[1] and counts[0][0] > 0


def test_a_large_day_lands_through_several_tasks(spark):
    """The frames of one day arrive in several files; a task may get few bytes."""
    folder = sinks.run_folder(spark, "test-stream-large-day")
    frames = read_table(spark, data_root("sf0.001"), "vehicle_frames")
    day = frames.groupBy("pt").count().orderBy(F.desc("count")).first().pt
    frames.where(F.col("pt") == day).repartition(4).write.parquet(f"{folder}/in")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "1k")
    try:
        stream = DayClosingStream(spark, f"{folder}/work", Q._canonical_schema(spark), lambda df: df.select("pt"))
        stream.start(Fr.day_frames(stream_table(spark, f"{folder}/in", VEHICLE_FRAMES))).awaitTermination()
    finally:
        spark.conf.unset(size)
    assert len(spark.read.parquet(stream.landing).inputFiles()) > 1


def test_a_micro_batch_is_stored_in_one_file_a_day(spark):
    """The frames arrive together, in several files with frames of most days."""
    folder = sinks.run_folder(spark, "test-stream-files")
    read_table(spark, data_root("sf0.001"), "vehicle_frames").repartition(4).write.parquet(f"{folder}/in")
    frames = Fr.day_frames(stream_table(spark, f"{folder}/in", VEHICLE_FRAMES))
    decide = lambda survivors: survivors.select(*Sd.SURVIVORS.fieldNames())
    settled = SettledDayStream(spark, f"{folder}/settled", Sd.SURVIVORS, decide, columns=["rowkey"])
    settled.end_input()
    settled.start(frames).awaitTermination()
    landed = DayClosingStream(spark, f"{folder}/closing", Q._canonical_schema(spark), lambda df: df.select("pt"))
    landed.start(frames).awaitTermination()
    for name, stored in {"settled": settled.results(), "landed": spark.read.parquet(landed.landing)}.items():
        assert len(stored.inputFiles()) == stored.select("pt").distinct().count(), name


def test_state_of_a_stale_group_holds_its_cells_once(spark):
    """The frames' cells take up most of the state."""
    folder = sinks.run_folder(spark, "test-state-size")
    frames = read_table(spark, data_root("sf0.001"), "vehicle_frames")
    frames.write.parquet(f"{folder}/in")
    decide = lambda survivors: survivors.select(*Sd.SURVIVORS.fieldNames())
    stream = SettledDayStream(spark, f"{folder}/work", Sd.SURVIVORS, decide, columns=["rowkey"])
    query = stream.start(frame_stream(spark, f"{folder}/in"))
    query.awaitTermination()
    full = max((p["stateOperators"][0] for p in query.recentProgress if p["stateOperators"]), key=lambda state: state["numRowsTotal"])
    assert full["customMetrics"]["stateOnCurrentVersionSizeBytes"] < 1000 * full["numRowsTotal"], full
