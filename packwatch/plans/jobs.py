"""Jobs that persist results: daily feature tables, alerts and exports."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from packwatch.operators.maintenance import ALERT_COLUMNS
from packwatch.sources import sinks
from packwatch.sources.schemas import PROBE_COLUMNS, SOC_HISTORY, TEMP_HISTORY, VEHICLE_FRAMES
from packwatch.sources.versioned import VersionedTable

TEMP_DAILY = T.StructType(
    [
        T.StructField("vin", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("startMileage", T.DoubleType()),
        T.StructField("endMileage", T.DoubleType()),
        T.StructField("num", T.LongType()),
        T.StructField("delta_temp", T.ArrayType(T.DoubleType())),
        T.StructField("pt", T.StringType()),
    ]
)


def of_days(days: Collection[str] | None) -> Callable[[dict[str, str]], bool] | None:
    """Tells for a partition whether its ``pt`` is among the computed ``days``."""
    return None if days is None else lambda partition: partition["pt"] in days


def soc_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, SOC_HISTORY, ("pt", "car_type"))


def write_soc_daily(daily: DataFrame, path: str, days: Collection[str] | None = None) -> None:
    """Replace the (pt, car_type) partitions present in ``daily``.  ``days``
    lists the days that were computed: of these, partitions that have become
    empty are cleared too."""
    soc_table(daily.sparkSession, path).overwrite(daily, of_days(days))


def read_soc_daily(spark: SparkSession, path: str) -> DataFrame:
    return soc_table(spark, path).read()


def write_temp_daily(daily: DataFrame, path: str, days: Collection[str] | None = None) -> None:
    """Replace each day's partition.  ``days`` lists the days that were
    computed: one that has become empty is cleared too."""
    VersionedTable(daily.sparkSession, path, TEMP_DAILY).overwrite(daily, of_days(days))


def read_temp_daily(spark: SparkSession, path: str) -> DataFrame:
    return VersionedTable(spark, path, TEMP_DAILY).read()


ALERTS = T.StructType(
    [
        T.StructField("vin", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("fault", T.StringType()),
        T.StructField("frames", T.LongType()),
        T.StructField("share", T.DoubleType()),
        T.StructField("mileage_km", T.DoubleType()),
        T.StructField("warn_level", T.IntegerType()),
        T.StructField("warn_kind", T.IntegerType()),
        T.StructField("abnormal_units", T.StringType()),
        T.StructField("pt", T.StringType()),
    ]
)


def append_alerts(alerts: DataFrame, path: str, run: str) -> bool:
    """Append the pack alerts of one ``run`` to the alert table's day partitions
    (``pt``); a run that was appended before adds nothing."""
    return VersionedTable(alerts.sparkSession, path, ALERTS).append(alerts, run)


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    return VersionedTable(spark, path, ALERTS).read()


ALERT_TYPES = {
    "longitude": T.DoubleType(), "latitude": T.DoubleType(), "start_time": T.DateType(), "end_time": T.DateType(),
    "mileage": T.DoubleType(), "warn_kind": T.IntegerType(),
}
BATTERY_ALERTS = T.StructType([T.StructField(name, ALERT_TYPES.get(name, T.StringType())) for name in [*ALERT_COLUMNS, "pt", "source"]])


def write_battery_alerts(alerts: dict[str, DataFrame], path: str, days: dict[str, Collection[str]] | None = None) -> None:
    """Write alerts by source to one table partitioned by ``pt`` and ``source``.

    ``days`` names the days that a source was computed for; without an entry it
    was computed for all.  Alerts of these days that a rerun no longer finds go,
    and those of other sources stay.
    """
    for source, rows in alerts.items():
        table = VersionedTable(rows.sparkSession, path, BATTERY_ALERTS, ("pt", "source"))
        own = (days or {}).get(source)
        covers = lambda partition, source=source, own=own: partition["source"] == source and (own is None or partition["pt"] in own)
        table.overwrite(rows.withColumn("source", F.lit(source)), covers)


def read_battery_alerts(spark: SparkSession, path: str) -> DataFrame:
    return VersionedTable(spark, path, BATTERY_ALERTS, ("pt", "source")).read().drop("source")


CANDIDATES = T.StructType(
    [f for f in SOC_HISTORY.fields if f.name != "pt"]
    + [T.StructField("maxDiff", T.DoubleType()), T.StructField("pt", T.StringType())]
)


def write_candidates(candidates: DataFrame, path: str, as_of: str) -> None:
    """Overwrite the candidate partition ``pt = as_of``; an empty screen still
    clears that partition."""
    write_day(candidates.select(CANDIDATES.names[:-1]), path, as_of)


def read_candidates(spark: SparkSession, path: str) -> DataFrame:
    return VersionedTable(spark, path, CANDIDATES).read()


TEMP_CANDIDATES = T.StructType(
    [
        T.StructField("vin", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("startMileage", T.DoubleType()),
        T.StructField("endMileage", T.DoubleType()),
        T.StructField("num", T.LongType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in PROBE_COLUMNS]
    + [T.StructField("maxDiff", T.DoubleType()), T.StructField("pt", T.StringType())]
)


def write_temp_candidates(candidates: DataFrame, path: str, as_of: str) -> None:
    """Overwrite the temperature candidate partition ``pt = as_of``."""
    write_day(candidates.select(TEMP_CANDIDATES.names[:-1]), path, as_of)


def read_temp_candidates(spark: SparkSession, path: str) -> DataFrame:
    return VersionedTable(spark, path, TEMP_CANDIDATES).read()


TEMP_ALERTS = T.StructType(
    [
        T.StructField("vin", T.StringType()),
        T.StructField("endTemp", T.DoubleType()),
        T.StructField("date30", T.DateType()),
        T.StructField("abnormal_units", T.StringType()),
        T.StructField("warn_level", T.IntegerType()),
        T.StructField("warn_kind", T.IntegerType()),
        T.StructField("car_type", T.StringType()),
        T.StructField("declare_type", T.StringType()),
        T.StructField("pkg_type", T.StringType()),
        T.StructField("suggestion", T.StringType()),
        T.StructField("pt", T.StringType()),
    ]
)


def write_temp_alerts(alerts: DataFrame, path: str, warn_date: str) -> None:
    """Overwrite the alert partition ``pt = warn_date`` (also when empty)."""
    write_day(alerts.select(TEMP_ALERTS.names[:-1]), path, warn_date)


def read_temp_alerts(spark: SparkSession, path: str) -> DataFrame:
    return VersionedTable(spark, path, TEMP_ALERTS).read()


def retain_latest_partitions(table: VersionedTable, keep_latest: int) -> DataFrame:
    """Take the partitions beyond the ``keep_latest`` newest out of ``table`` and
    return the retention report.  Files go too if this process wrote them; of
    other tables they are left to the storage's own clean-up."""
    from packwatch.operators.fleet import partition_retention

    # Stored, not cached: it has to outlive the files that it was computed from.
    report = sinks.materialize(partition_retention(table.read(), keep_latest), "retention")
    table.keep_latest(keep_latest)
    for place in table.unused():
        folder, value = place.rsplit("/pt=", 1)
        if sinks.is_own(folder):
            sinks.drop_partitions(table.spark, folder, "pt", [value])
    return report


def export_resistance_csv(daily: DataFrame, path: str) -> str:
    """Append one CSV folder (header row, columns U1..UN) for this run."""
    from packwatch.operators.resistance import wide_cells

    widest = daily.agg(F.max(F.size("delta_r")).alias("n")).first()["n"] or 0
    return sinks.export_csv(wide_cells(daily, widest), path)


def write_day(df: DataFrame, path: str, day: str) -> None:
    """Replace the partition ``pt = day`` (``yyyy-MM-dd``) of a table, also by
    nothing."""
    pt = day.replace("-", "")
    rows = df.withColumn("pt", F.lit(pt))
    VersionedTable(df.sparkSession, path, rows.schema).overwrite(rows, of_days([pt]))


def read_day(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of a table that :func:`write_day` keeps; ``schema`` has no ``pt``."""
    stored = T.StructType([*schema, T.StructField("pt", T.StringType())])
    return VersionedTable(spark, path, stored).read().drop("pt")


LEDGER = T.StructType([T.StructField("pt", T.StringType())])


def completed_days(spark: SparkSession, ledger_path: str) -> set[str]:
    """Days recorded as complete in a job's ledger (empty when none yet)."""
    from pyspark.errors import AnalysisException

    try:
        return {r.pt for r in spark.read.schema(LEDGER).parquet(ledger_path).collect()}
    except AnalysisException:
        return set()


def record_days(spark: SparkSession, ledger_path: str, days: list[str]) -> None:
    """Append completed days to the ledger, after their partitions committed."""
    spark.createDataFrame([(d,) for d in days], LEDGER).write.mode("append").parquet(ledger_path)


def backfill_soc_features(
    spark: SparkSession,
    daily_for: Callable[[list[str]], DataFrame],
    all_days: list[str],
    table_path: str,
    days_per_batch: int = 31,
) -> list[str]:
    """Build the daily SOC feature table for ``all_days``, resumably.

    Days are processed in batches; each batch is one Spark job that reads only
    its days' partitions and replaces their (pt, car_type) partitions in one
    commit.  After a batch commits, its days are appended to the ledger beside
    the table.  A restarted run skips recorded days and redoes any day that was
    written but not recorded, so the final table equals one uninterrupted run.
    Returns the days processed by this call.
    """
    ledger = f"{table_path.rstrip('/')}/_ledger"
    done = completed_days(spark, ledger)
    pending = [d for d in sorted(all_days) if d not in done]
    processed: list[str] = []
    for i in range(0, len(pending), days_per_batch):
        batch = pending[i : i + days_per_batch]
        write_soc_daily(daily_for(batch), table_path, batch)
        record_days(spark, ledger, batch)
        processed.extend(batch)
    return processed


def merge_temp_history(fresh: DataFrame, table: VersionedTable) -> None:
    """Merge ``fresh`` daily temperature features into the wide history: each
    day that has new rows is replaced, the others are not touched."""
    from packwatch.operators.temperature import history_columns

    table.overwrite(history_columns(fresh))


def refile_frames(table: VersionedTable) -> list[str]:
    """Move the frames of a stored frame table that were filed under another day
    than their own, and reduce repeated deliveries to one.

    Only partitions whose rows change are written again, in one commit, so a
    stop half-way loses no frame.  Returns the days whose features have to be
    computed again.
    """
    from packwatch.operators.frames import own_partition

    frames = table.read().withColumn("own", own_partition())
    moved = frames.where("NOT own <=> pt").select(F.explode(F.array("own", "pt")).alias("pt"))
    repeated = frames.groupBy("rowkey").agg(F.count("*").alias("n"), F.collect_set("pt").alias("pts")).where("n > 1")
    days = sorted(row.pt for row in moved.union(repeated.select(F.explode("pts"))).distinct().collect())
    if days:
        touched = frames.where(F.col("pt").isin(days)).dropDuplicates(["rowkey"]).withColumn("pt", F.col("own"))
        table.overwrite(touched, of_days(days))
    return days


def frame_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, VEHICLE_FRAMES)


def nightly_soc_run(
    fresh: DataFrame, vehicle_info: DataFrame, locations: DataFrame, as_of: str, folder: str,
) -> DataFrame:
    """One night's SOC run over the stored tables under ``folder``.

    New daily features are merged into ``history``; the candidates screened from
    it, the alert details and the alerts replace the partition of ``as_of`` in
    their tables, also if there are none.  Every step is one commit and starts
    from stored tables, so a run after a stop gives the same as one without.
    """
    from packwatch.operators import diagnosis as Dg
    from packwatch.operators.screening import soc_candidate_screen

    spark = fresh.sparkSession
    write_soc_daily(fresh, f"{folder}/history")
    write_candidates(soc_candidate_screen(read_soc_daily(spark, f"{folder}/history"), as_of), f"{folder}/candidates", as_of)
    candidates = read_candidates(spark, f"{folder}/candidates").where(F.col("pt") == as_of.replace("-", "")).drop("pt")
    diagnosis = sinks.materialize(Dg.soc_diagnosis(candidates, vehicle_info, as_of), "diagnosis")
    details = Dg.soc_alert_details(diagnosis, locations, as_of)
    write_day(details, f"{folder}/details", as_of)
    details = read_day(spark, f"{folder}/details", details.schema)
    alerts = Dg.soc_alerts(details).union(Dg.pack_imbalance_alerts(diagnosis))
    write_day(alerts, f"{folder}/alerts", as_of)
    return read_day(spark, f"{folder}/alerts", alerts.schema)


def decode_messages(raw: DataFrame, path: str) -> DataFrame:
    """Decode messages, parsing each once, and write those that are no JSON
    object to ``<path>/quarantine`` as they are."""
    from packwatch.sources import raw as Raw

    parsed = sinks.materialize(Raw.parse_messages(raw), "messages")
    Raw.quarantined(parsed).write.parquet(f"{path}/quarantine")
    return Raw.decode_frames(parsed)


def store_messages(raw: DataFrame, vehicles: DataFrame, folder: str) -> VersionedTable:
    """File messages as whole-pack frames in the frame table under ``folder``,
    and those that are no JSON object beside it, in ``quarantine``."""
    from packwatch.sources import raw as Raw

    parsed = sinks.materialize(Raw.parse_messages(raw), "messages")
    Raw.quarantined(parsed).write.parquet(f"{folder}/quarantine")
    table = frame_table(raw.sparkSession, f"{folder}/frames")
    table.overwrite(Raw.frames_from_messages(parsed, vehicles))
    return table


SEGMENTS = T.StructType(
    [
        T.StructField("vin", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("segment", T.IntegerType()),
        T.StructField("start_ts", T.TimestampNTZType()),
        T.StructField("end_ts", T.TimestampNTZType()),
        T.StructField("duration_s", T.LongType()),
        T.StructField("frames", T.LongType()),
        T.StructField("pt", T.StringType()),
    ]
)
