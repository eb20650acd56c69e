"""Streams that give the result of each day once, when no frame can join it any more."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from packwatch.operators import frames as Fr
from packwatch.sources.versioned import VersionedTable

ENDS = T.StructType([T.StructField("closes", T.TimestampType())])
END_OF_INPUT = "9999-01-01"


class SettledDayStream:
    """Deduplicate a stream of frames and run ``decide`` on each settled day.

    Spark's streaming state holds one row per stale group of rest frames.  A day
    settles once a rest frame arrives that was sent more than ``late_days`` whole
    days after it.  Its survivors then leave the state together, so ``decide``
    sees every vehicle-day whole and gives the result of the batch query.
    Frames of a day that has settled are dropped.  The state therefore never holds
    more than ``late_days + 2`` days, whatever the stream has seen.

    Results are appended under the micro-batch's id; one that is delivered again
    after a stop adds nothing.  ``columns`` names what ``decide`` needs beside the
    keys of a stale group (all columns by default), as each of them takes up state.
    """

    def __init__(self, spark: SparkSession, work: str, schema: T.StructType, decide: Callable[[DataFrame], DataFrame],
                 late_days: int = 1, columns: Collection[str] | None = None):
        self.spark, self.decide, self.late_days, self.columns = spark, decide, late_days, columns
        work = work.rstrip("/")
        self.table = VersionedTable(spark, f"{work}/settled", schema)
        self.ends, self.checkpoint = f"{work}/ends", f"{work}/checkpoint"

    def _survivors(self, frames: DataFrame) -> DataFrame:
        rest = Fr.at_rest(frames).withColumn("closes", F.date_add("day", 1).cast("timestamp"))
        if self.columns is not None:
            rest = rest.select("closes", "pt", *Fr.STALE_KEYS, *self.columns)
        ends = self.spark.readStream.schema(ENDS).parquet(self.ends)
        timed = rest.unionByName(ends, allowMissingColumns=True).withWatermark("closes", f"{self.late_days + 1} days")
        return Fr.stale_survivors(timed, colocate=False, per=("closes", "pt"))

    def _on_batch(self, survivors: DataFrame, batch_id: int) -> None:
        if not self.table.append(self.decide(survivors), run=f"{self.checkpoint} {batch_id}"):
            # Spark stores the state of a micro-batch while its rows are read.
            survivors.write.format("noop").mode("overwrite").save()

    def start(self, frames: DataFrame, available_now: bool = True):
        """Start or resume the stream over ``frames`` and return its query."""
        self.spark.createDataFrame([], ENDS).write.mode("append").parquet(self.ends)
        writer = self._survivors(frames).writeStream.outputMode("append").foreachBatch(self._on_batch)
        writer = writer.option("checkpointLocation", self.checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def end_input(self) -> None:
        """Say that no frames follow those stored so far: the stream settles all
        days when it next runs, and drops whatever arrives after that."""
        end = self.spark.range(1).select(F.lit(END_OF_INPUT).cast("timestamp").alias("closes"))
        end.write.mode("append").parquet(self.ends)

    def results(self) -> DataFrame:
        """The results of all days settled so far."""
        return self.table.read()
