"""Continuous decoding of stored telemetry messages with a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from packwatch.sources import raw as Raw
from packwatch.streaming.sources import batch_folder, read_batches


def run_stream_decode(spark: SparkSession, messages: DataFrame, decoded_path: str,
                      quarantine_path: str, checkpoint: str, available_now: bool = True):
    """Decode each micro-batch of (rowkey, json) messages; decoded frames and
    unparsable messages are written under their folders keyed by batch id, so
    a retried batch replaces its own output and nothing is written twice."""

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = Raw.parse_messages(batch).cache()
        try:
            Raw.decode_frames(parsed).write.mode("overwrite").parquet(batch_folder(decoded_path, batch_id))
            Raw.quarantined(parsed).write.mode("overwrite").parquet(batch_folder(quarantine_path, batch_id))
        finally:
            parsed.unpersist()

    writer = messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def decoded(spark: SparkSession, decoded_path: str, schema) -> DataFrame:
    return read_batches(spark, decoded_path, schema).drop("_batch")
