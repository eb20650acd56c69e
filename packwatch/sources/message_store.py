"""Telemetry messages stored in the order of their row keys.

A row key starts with its vehicle, so each file holds a few vehicles, and a scan
for some of them opens only their files.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packwatch.sources.raw import key_ranges, raw_frames_range_scan
from packwatch.sources.schemas import RAW_FRAMES

#: Longer lists of vehicles touch nearly every file.
MAX_LISTED = 20_000


def write_messages(raw: DataFrame, path: str, files: int | None = None) -> None:
    """Store messages (``rowkey``, ``json``) in key order in about so many
    ``files``, with the first and last key of each file beside them."""
    rows = raw.select("rowkey", "json")
    ranges = rows.repartitionByRange(files, "rowkey") if files else rows.repartitionByRange("rowkey")
    ranges.sortWithinPartitions("rowkey").write.parquet(f"{path}/messages")
    stored = raw.sparkSession.read.schema(RAW_FRAMES).parquet(f"{path}/messages")
    spans = stored.groupBy(F.input_file_name().alias("file")).agg(F.min("rowkey").alias("first"), F.max("rowkey").alias("last"))
    spans.coalesce(1).write.parquet(f"{path}/spans")


def messages_near(spark: SparkSession, path: str, vins: DataFrame, start: int, stop: int) -> DataFrame:
    """The messages of all files that can hold a listed vehicle's keys of a time
    range.  Files follow each other in key order, so they are found by bisection."""
    stored = spark.read.schema(RAW_FRAMES)
    ranges = key_ranges(vins, start, stop).limit(MAX_LISTED + 1).collect()
    if len(ranges) > MAX_LISTED:
        return stored.parquet(f"{path}/messages")
    spans = spark.read.parquet(f"{path}/spans").orderBy("first", "last").collect()
    firsts, lasts = [span.first for span in spans], [span.last for span in spans]
    chosen = {at for keys in ranges for at in range(bisect_left(lasts, keys.lo), bisect_right(firsts, keys.hi))}
    files = [spans[at].file for at in sorted(chosen)]
    return stored.parquet(*files) if files else spark.createDataFrame([], RAW_FRAMES)


def scan_messages(spark: SparkSession, path: str, vins: DataFrame, start: int, stop: int) -> DataFrame:
    """Stored messages of the listed vehicles from epoch second ``start`` up to
    but without ``stop``."""
    return raw_frames_range_scan(messages_near(spark, path, vins, start, stop), vins, start, stop)
