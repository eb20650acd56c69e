"""Streaming reads of stored tables and micro-batch sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_glob(root: str, name: str) -> str:
    """A glob that matches exactly ``<root>/<name>.parquet``; the file stream
    source lists globs, while a bare file path is refused."""
    return f"{root.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"


def stream_table(spark: SparkSession, path: str, schema: T.StructType,
                 files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over Parquet files arriving under ``path``."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def batch_folder(path: str, batch_id: int) -> str:
    """Folder of one micro-batch's output; rewriting it on a retry of the same
    batch replaces the partial attempt, so every batch lands exactly once."""
    return f"{path.rstrip('/')}/_batch={batch_id}"


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All committed micro-batch outputs under ``path`` (``_batch`` dropped)."""
    from pyspark.errors import AnalysisException

    with_batch = T.StructType(schema.fields + [T.StructField("_batch", T.LongType())])
    try:
        return spark.read.schema(with_batch).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], with_batch)
