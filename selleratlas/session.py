"""Spark session and shared-storage helpers.

Iterative jobs (K-Means, connected components, exact quantiles) cut their
lineage with tables and checkpoints in the folder the cluster names in
``spark.checkpoint.dir``; when nothing is configured, a folder on Hadoop's
default file system is used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "selleratlas", master: str | None = None, partitions: int | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(partitions))
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def default_checkpoint_dir(spark: SparkSession) -> str:
    """A fresh folder on Hadoop's default file system, which all executors can reach."""
    jvm, sc = spark.sparkContext._jvm, spark.sparkContext
    root = jvm.org.apache.hadoop.fs.FileSystem.getDefaultUri(sc._jsc.hadoopConfiguration()).toString().rstrip("/")
    if root.startswith("file:"):
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = "file://"
    return f"{root}/tmp/selleratlas-checkpoints-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, configuring one only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = default_checkpoint_dir(spark)
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def shared_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for this run's intermediate tables, under the checkpoint root."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/selleratlas-{purpose}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a file: scheme so local tools can open a path Spark returned."""
    return path[len("file:"):] if path.startswith("file:") else path


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


__all__ = ["build_session", "ensure_checkpoint_dir", "shared_work_dir", "local_path", "exists", "materialize"]


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    This cuts the lineage, so a lost executor costs no earlier work, and tells
    Spark the table's true size for the joins that follow. Rows of several
    partitions may come back in another order. The files go when the session's
    JVM ends.
    """
    spark = df.sparkSession
    path = shared_work_dir(spark, "step")
    df.write.parquet(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)
