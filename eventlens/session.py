"""Spark session settings and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "eventlens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library relies on.

    Times are UTC wall times, adaptive execution re-plans joins and skewed
    partitions at run time, and the web UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a folder every executor can reach.  In
    local mode, when nothing is set, a fresh folder is created and registered.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running eventlens jobs")
    folder = tempfile.mkdtemp(prefix="eventlens-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def results_folder(spark: SparkSession, name: str) -> str:
    """Stable output folder for a named result table.

    ``eventlens.results.dir`` chooses the root; by default results go under
    the shared checkpoint root so that a rerun replaces the earlier output.
    """
    root = spark.conf.get("eventlens.results.dir", None) or os.path.join(checkpoint_root(spark), "results")
    return os.path.join(root, name)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet into a new folder under the shared checkpoint
    root and continue from the stored copy, cutting the lineage.

    Used for intermediate tables that several later steps read (per-user
    metrics, feature tables, histograms): they are computed once, survive
    the loss of an executor, and later reads prune columns.  A plain write
    computes the input once, where an eager ``checkpoint()`` without caching
    computes it twice.
    """
    spark = df.sparkSession
    path = work_folder(spark, "stage")
    df.write.parquet(path)
    return spark.read.parquet(path)


@contextmanager
def shuffle_partitions(spark: SparkSession, count: int | None):
    """Use ``count`` shuffle partitions inside the block (no change when
    None), restoring the session's setting afterwards.  Jobs whose input
    size is known (one day of events, one micro-batch) size their shuffles
    with it."""
    if not count:
        yield
        return
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(int(count)))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
