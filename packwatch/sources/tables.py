"""Scans of the stored tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packwatch.sources.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table under ``root`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def scan_partitions(df: DataFrame, days=None, column: str = "pt") -> DataFrame:
    """Keep the requested ``yyyyMMdd`` partitions; ``None`` keeps all.

    The predicate is a plain ``IN`` on the partition column so that it is
    pushed into the Parquet scan (or prunes directories of a partitioned table).
    """
    if days is None:
        return df
    if isinstance(days, str):
        days = [days]
    return df.where(F.col(column).isin(list(days)))


def scan_history(df: DataFrame, as_of: str, column: str = "pt") -> DataFrame:
    """Partitions strictly before ``as_of`` (``yyyy-MM-dd``)."""
    return df.where(F.col(column) < as_of.replace("-", ""))


def latest_snapshot(dim: DataFrame, column: str = "pt") -> DataFrame:
    """Rows of the table-wide newest snapshot (not the newest per vehicle).

    The maximum is a one-row aggregate, so the semi join broadcasts it and the
    dimension is scanned without a shuffle.
    """
    newest = dim.agg(F.max(column).alias(column))
    return dim.join(F.broadcast(newest), column, "left_semi").select(*dim.columns)
