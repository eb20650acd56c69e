"""Continuous stale-frame deduplication that frames may reach in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from packwatch.operators import frames as Fr
from packwatch.sources import sinks
from packwatch.sources.versioned import VersionedTable

GROUP = ["pt", "vin", "insulation", "current_a", "mv_key", "motor_v", "mileage_km"]

PARTIALS = T.StructType(
    [
        T.StructField("pt", T.StringType()),
        T.StructField("vin", T.StringType()),
        T.StructField("insulation", T.DoubleType()),
        T.StructField("current_a", T.DoubleType()),
        T.StructField("mv_key", T.ArrayType(T.LongType())),
        T.StructField("motor_v", T.DoubleType()),
        T.StructField("mileage_km", T.DoubleType()),
        T.StructField("rowkey", T.StringType()),
        T.StructField("frames", T.LongType()),
    ]
)

SURVIVORS = T.StructType([PARTIALS[name] for name in ("vin", "pt", "rowkey", "frames")])


def partial_groups(frames: DataFrame) -> DataFrame:
    """Stale groups of one micro-batch: smallest row key and number of frames."""
    rest = Fr.at_rest(frames).withColumn("mv_key", F.col("cell_mv").cast("array<bigint>"))
    return rest.groupBy(*GROUP).agg(F.min("rowkey").alias("rowkey"), F.count(F.lit(1)).alias("frames"))


def groups_table(spark: SparkSession, out_path: str) -> VersionedTable:
    return VersionedTable(spark, out_path, PARTIALS)


def run_stream_dedup(spark: SparkSession, frames: DataFrame, out_path: str, checkpoint: str,
                     available_now: bool = True):
    """Start the dedup stream and return its query.

    The table at ``out_path`` holds one row per stale group.  Each micro-batch is
    reduced to its groups, which are merged into the days that they belong to;
    other days are neither read nor written.  Minimum and count combine whatever
    the order of arrival, so no frame is too late.  A micro-batch that is
    delivered again after a stop was committed under its id and changes nothing.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        table, run = groups_table(spark, out_path), f"{checkpoint} {batch_id}"
        if table.has_run(run):
            return
        fresh = sinks.materialize(partial_groups(batch).select(*PARTIALS.fieldNames()), "stale-groups")
        days = [row.pt for row in fresh.select("pt").distinct().collect()]
        known = table.read().where(F.col("pt").isin(days))
        merged = known.union(fresh).groupBy(*GROUP).agg(F.min("rowkey").alias("rowkey"), F.sum("frames").alias("frames"))
        table.overwrite(merged, run=run)

    writer = frames.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_survivors(spark: SparkSession, out_path: str, days: list[str] | None = None) -> DataFrame:
    """One row per stale group over all micro-batches so far, of all ``days``
    (``yyyyMMdd``) or of those listed."""
    groups = groups_table(spark, out_path).read()
    if days is not None:
        groups = groups.where(F.col("pt").isin(days))
    return groups.select("vin", "pt", "rowkey", "frames")
