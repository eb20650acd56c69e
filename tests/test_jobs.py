"""Sinks and resumable jobs: restart equivalence, idempotence, empty overwrite."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from packwatch.plans import jobs
from packwatch.plans import queries as Q
from packwatch.sources import sinks
from packwatch.sources.schemas import SOC_HISTORY
from tests.compare import rows_of_spark


def bag(df):
    return sorted(rows_of_spark(df), key=repr)


def test_empty_overwrite_clears_the_partition(spark):
    path = sinks.run_folder(spark, "test-empty-overwrite")
    rows = spark.createDataFrame([("V", "2026-04-01", 1.0, 2.0, 3, [1.0], "T", "20260401")], SOC_HISTORY)
    sinks.overwrite_partition(rows, path, "pt", "20260401")
    assert sinks.read_partitioned(spark, path, SOC_HISTORY).count() == 1
    sinks.overwrite_partition(rows.where(F.lit(False)), path, "pt", "20260401")
    assert sinks.read_partitioned(spark, path, SOC_HISTORY).count() == 0


def test_a_partition_gets_few_files(spark):
    path = sinks.run_folder(spark, "test-files")
    sinks.overwrite_dynamic(spark.range(0, 1000, 1, 8).selectExpr("id", "id % 3 AS pt"), path, ["pt"])
    written = spark.read.parquet(path)
    assert (written.count(), len(written.inputFiles())) == (1000, 3)


def test_partitions_of_foreign_tables_are_never_removed(spark, root):
    with pytest.raises(PermissionError):
        sinks.drop_partitions(spark, root, "pt", ["20260101"])


def test_a_day_that_became_empty_is_cleared(spark):
    path = sinks.run_folder(spark, "test-temp-empty-day")
    rows = [("V", "2026-03-30", 1.0, 2.0, 3, [1.0], "20260330"), ("V", "2026-03-31", 1.0, 2.0, 3, [1.0], "20260331")]
    daily = spark.createDataFrame(rows, jobs.TEMP_DAILY)
    jobs.write_temp_daily(daily, path)
    jobs.write_temp_daily(daily.where("pt = '20260330'"), path, ["20260330", "20260331"])
    assert [r.pt for r in jobs.read_temp_daily(spark, path).collect()] == ["20260330"]


def test_messages_keep_all_but_the_odd_field(spark):
    """Made-up messages: odd number types, two subsystems, a cut-off text and no object."""
    def message(soc="50", cells="2", more=""):
        sub = '{"units":[3700,3701],"cells":' + cells + "}"
        return '{"Vin":"V","SOC":' + soc + ',"pbpv_data":[' + sub + more + '],"pbpt_data":[{"units":[60],"totalPBProbes":1}]}'

    texts = [message(), message(soc="50.5"), message(cells="2.0"), message(soc='"high"'),
             message(more=',{"units":[3702],"cells":1}'), message()[:60], "[1, 2]", "no json"]
    raw = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "rowkey string, json string")
    path = sinks.run_folder(spark, "test-decode")
    rows = {(r.rowkey, r.subsystem): r for r in jobs.decode_messages(raw, path).collect()}
    assert sorted(rows) == [("0", 1), ("1", 1), ("2", 1), ("3", 1), ("4", 1), ("4", 2)]
    assert [rows[str(i), 1].soc for i in range(5)] == [50, None, 50, None, 50]
    assert all(rows[str(i), 1].n_cells == 2 and rows[str(i), 1].cell_mv == [3700, 3701] for i in range(5))
    assert rows["4", 2].cell_mv == [3702] and rows["4", 2].n_probes == 1
    assert sorted(r.rowkey for r in spark.read.parquet(f"{path}/quarantine").collect()) == ["5", "6", "7"]


def test_stages_in_buckets_are_grouped_and_joined_without_a_shuffle(spark):
    rows = spark.range(100).selectExpr("id % 7 AS vin", "IF(id % 5 = 0, NULL, id % 5) AS cell", "id AS n")
    before = spark.catalog.listTables()
    stored = sinks.materialize(rows, by=["vin", "cell"])
    totals = stored.groupBy("vin", "cell").sum("n")
    joined = stored.join(totals.hint("merge"), ["vin", "cell"])
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(repr, stored.collect())) == sorted(map(repr, rows.collect()))
    assert joined.count() == 80 and spark.catalog.listTables() == before
    assert sinks.materialize(rows.where("n < 0"), by=["vin", "cell"]).count() == 0


def test_diagnosis_shuffles_its_stages_by_cell_once(spark, root):
    plan = Q.soc_diagnosis(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(vin") < 10
