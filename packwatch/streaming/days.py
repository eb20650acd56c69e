"""Streams that decide whole days: land micro-batches by day and run the batch
operators on every day that has closed or has changed since."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from packwatch.sources.sinks import write_gathered
from packwatch.streaming.sources import batch_folder

PROGRESS = T.StructType([
    T.StructField("pt", T.StringType()), T.StructField("batch", T.LongType()), T.StructField("max_ts", T.TimestampNTZType()),
])
LEDGER = T.StructType([
    T.StructField("pt", T.StringType()), T.StructField("batch", T.LongType()), T.StructField("decision", T.StringType()),
])


class DayClosingStream:
    """Land a stream of frames by day and run ``decide`` on whole days.

    A day closes when the newest frame time seen is at least ``delay`` past
    its end.  It is decided then, and again whenever later micro-batches bring
    more of its frames, so that the result does not depend on the order of
    arrival.  Every decision is written beside the others and named in a
    ledger only when complete; readers take the newest one of each day, also if
    it has no rows.  A restart therefore neither repeats nor loses a day.

    Small tables note which days a micro-batch touched, so only days that are
    due are read again.  :meth:`finish` decides the remaining days when the
    input is known to be complete.
    """

    def __init__(self, spark: SparkSession, work: str, schema: T.StructType,
                 decide: Callable[[DataFrame], DataFrame], delay: dt.timedelta = dt.timedelta(days=1)):
        self.spark = spark
        self.schema = schema
        self.decide = decide
        self.delay = delay
        work = work.rstrip("/")
        self.landing, self.progress, self.ledger, self.decisions, self.checkpoint = (
            f"{work}/{name}" for name in ("landing", "progress", "ledger", "decisions", "checkpoint")
        )

    def _read(self, path: str, schema: T.StructType) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException:  # nothing written yet
            return self.spark.createDataFrame([], schema)

    def _decide_due(self, final: bool) -> None:
        """Decide closed days (all, if ``final``) with frames newer than their
        last decision."""
        seen = self._read(self.progress, PROGRESS).groupBy("pt").agg(F.max("batch").alias("batch"), F.max("max_ts").alias("max_ts"))
        done = self._read(self.ledger, LEDGER).groupBy("pt").agg(F.max("batch").alias("decided"))
        days = seen.join(done, "pt", "left").collect()
        newest = max((day.max_ts for day in days if day.max_ts), default=None)
        due = [
            day for day in days
            if (day.decided is None or day.batch > day.decided)
            and (final or newest - self.delay >= dt.datetime.strptime(day.pt, "%Y%m%d") + dt.timedelta(days=1))
        ]
        if not due:
            return
        decision = uuid.uuid4().hex
        frames = self._read(self.landing, self.schema).select(*self.schema.fieldNames())
        frames = frames.where(F.col("pt").isin([day.pt for day in due]))
        self.decide(frames).write.parquet(f"{self.decisions}/decision={decision}")
        rows = self.spark.createDataFrame([(day.pt, day.batch, decision) for day in due], LEDGER)
        rows.coalesce(1).write.mode("append").parquet(self.ledger)

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        landed = batch_folder(self.landing, batch_id)
        write_gathered(batch, landed, ["pt"], "overwrite")
        stored = self._read(landed, self.schema)
        days = stored.groupBy("pt").agg(F.lit(batch_id).cast("long").alias("batch"), F.max("ts").alias("max_ts"))
        days.coalesce(1).write.mode("overwrite").parquet(batch_folder(self.progress, batch_id))
        self._decide_due(final=False)

    def start(self, frames: DataFrame, available_now: bool = True):
        """Start landing ``frames`` (a streaming DataFrame with ``ts`` and ``pt``)."""
        writer = frames.writeStream.foreachBatch(self._on_batch).option("checkpointLocation", self.checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def finish(self) -> None:
        """Decide every day that is still open (end of input)."""
        self._decide_due(final=True)

    def results(self, schema: T.StructType) -> DataFrame:
        """The newest decision of every day; ``schema`` has ``pt``."""
        newest = self._read(self.ledger, LEDGER).groupBy("pt").agg(F.max_by("decision", "batch").alias("decision"))
        rows = self._read(self.decisions, T.StructType([*schema, T.StructField("decision", T.StringType())]))
        return rows.join(newest, ["pt", "decision"], "left_semi").select(*schema.fieldNames())
