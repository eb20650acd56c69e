"""Spark session settings that the library's jobs are tuned for."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def build_session(
    master: str = "local[8]",
    app_name: str = "packwatch",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and UTC wall clock.

    Shuffle partitions are set to the local core count and not coalesced: the
    per-row array work of the jobs is CPU-bound, so small shuffles are better
    spread over all cores than merged into one task.  On a cluster the
    session's own shuffle settings are kept.

    ``spark.checkpoint.dir`` is only set when the cluster has not already named
    one: to ``checkpoint_dir`` or, on a local master, to a fresh temporary
    folder.  Any other master without either is an error.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "false")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_root(spark, create=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
    checkpoint_root(spark)
    return spark


def checkpoint_root(spark: SparkSession, create: bool = True) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that must write intermediate tables (sinks, lineage cuts, streaming
    checkpoints) put them under this folder so that every executor can read
    them.  When nothing is configured and the master is local, a temporary
    folder is created; on a real cluster a missing setting is an error.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if folder or not create:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="packwatch-ckpt-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder
