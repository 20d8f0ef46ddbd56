"""Spark session defaults and shared helpers for lineage cuts."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job in the library relies on. Timestamps in the filings carry no
# time zone, so the session zone is pinned to UTC to keep parsing symmetrical.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    # Checkpoints cut lineage for gap-free numbering; remove them once unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "filingstat",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library defaults applied.

    ``conf`` entries override the defaults, e.g. ``spark.sql.shuffle.partitions``
    sized to the cluster.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage write there, so on a cluster the folder must be visible
    to every executor (HDFS, object store, shared mount) and is never invented
    here. Only a single-machine ``local`` session without the setting gets a new
    private folder, since its one JVM is the only reader.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if path:
        return path
    if spark.sparkContext.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="filingstat-checkpoint-")
        spark.sparkContext.setCheckpointDir(path)
        return path
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors")


def hadoop_path(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path in its own form."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_path(spark, path)
    return fs.exists(hpath)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a later step must see exactly the same rows and partition
    assignment as an earlier one, even when executors are lost and stages rerun.
    """
    spark = df.sparkSession
    path = checkpoint_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return df.checkpoint(eager=True)
