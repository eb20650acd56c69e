"""Sinks: partition overwrite and append, CSV and JSON-lines export.

Jobs write under a per-run folder inside the cluster's shared checkpoint
folder (``spark.checkpoint.dir``), never to machine-local scratch space.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from packwatch.session import checkpoint_root

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ADAPTIVE = "spark.sql.adaptive.enabled"
# Table roots created by this process; only these may have partitions removed.
_OWNED_ROOTS: set[str] = set()


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the shared checkpoint
    folder.  Nothing is ever written twice into the same run folder."""
    root = checkpoint_root(spark).rstrip("/")
    folder = f"{root}/packwatch-runs/{name}/{uuid.uuid4().hex}"
    _OWNED_ROOTS.add(folder)
    return folder


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned Parquet table with a declared schema, so partition
    values keep their declared types (a car type of digits stays text)."""
    return spark.read.schema(schema).parquet(path)


def write_gathered(df: DataFrame, path: str, partition_cols: Sequence[str], mode: str = "error", **options: str) -> None:
    """Write ``df`` as Parquet files partitioned by ``partition_cols``.

    Rows are gathered by partition first, so that each gets few files; Spark
    splits those too large for one task.  Only adaptive execution does so, and
    streams turn it off for their micro-batches, where every task would write a
    file of its own to every partition.  It is therefore on during the write.
    """
    conf = df.sparkSession.conf
    before = conf.get(ADAPTIVE)
    conf.set(ADAPTIVE, "true")
    try:
        gathered = df.hint("rebalance", *map(F.col, partition_cols))
        gathered.write.mode(mode).options(**options).partitionBy(*partition_cols).parquet(path)
    finally:
        conf.set(ADAPTIVE, before)


def overwrite_dynamic(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Replace exactly the partitions present in ``df``; others are untouched."""
    write_gathered(df, path, partition_cols, "overwrite", partitionOverwriteMode="dynamic")


def overwrite_partition(df: DataFrame, path: str, column: str, value: str) -> None:
    """Replace one static partition ``column=value``, also with an empty result.

    The partition folder is written directly, so an empty ``df`` still
    clears the stale contents of that day.
    """
    target = f"{path.rstrip('/')}/{column}={value}"
    df.drop(column).write.mode("overwrite").parquet(target)


def export_csv(df: DataFrame, path: str) -> str:
    """Append one CSV folder with a header row per run; returns its path."""
    target = f"{path.rstrip('/')}/run={uuid.uuid4().hex}"
    df.write.mode("append").option("header", "true").csv(target)
    return target


def write_jsonl(df: DataFrame, path: str) -> None:
    """JSON lines, one object per row, NULLs written as ``null``."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_jsonl(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)


def is_own(path: str) -> bool:
    """Whether this process created the run folder that ``path`` lies in."""
    return any(path == root or path.startswith(f"{root}/") for root in _OWNED_ROOTS)


def drop_partitions(spark: SparkSession, root: str, column: str, values: list[str]) -> None:
    """Delete partition folders ``column=value`` of a table this process
    created (see :func:`run_folder`); any other root is refused."""
    root = root.rstrip("/")
    if not is_own(root):
        raise PermissionError(f"not a table created by this run: {root}")
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    base = jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(conf)
    for value in values:
        fs.delete(jvm.org.apache.hadoop.fs.Path(f"{root}/{column}={value}"), True)


def with_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project and cast ``df`` to ``schema``'s columns in order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def materialize(df: DataFrame, name: str = "stage", by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` once as Parquet under a fresh run folder and read it back.

    This cuts the lineage like a reliable checkpoint, but computes the plan a
    single time, and the files live in the cluster's shared checkpoint folder,
    so a lost executor costs a re-read instead of a recomputation.  Shuffle
    files of the plan are of no use after that and are removed at once.

    With ``by`` the rows are stored in buckets of these columns, so that Spark
    groups and joins by them without another shuffle.
    """
    spark = df.sparkSession
    path = run_folder(spark, f"stage-{name}")
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        if by:
            return _in_buckets(df, path, by)
        df.write.mode("overwrite").parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def _in_buckets(df: DataFrame, path: str, by: Sequence[str]) -> DataFrame:
    """Buckets are known to Spark's catalog only.  The table's entry there goes
    once it has been looked up; the files at ``path`` stay."""
    spark, table = df.sparkSession, f"stage_{uuid.uuid4().hex}"
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.repartition(n, *by).write.bucketBy(n, *by).option("path", path).format("parquet").saveAsTable(table)
    stored = spark.table(table).select("*")
    stored.schema  # looks the table up
    spark.sql(f"DROP TABLE {table}")
    return stored
