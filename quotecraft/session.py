"""Spark session settings and the shared work folder.

Jobs that store tables (deduplicated histories, staged imputation sets,
saved models, streaming state) write below the folder the cluster names in
``spark.checkpoint.dir``, which every executor can reach. Only a local-mode
session without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.driver.memory": "8g",
    # Checkpointed layouts are removed once no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state (seen keys, per-customer aggregates) kept in RocksDB rather than the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def local_session(app_name: str = "quotecraft", cores: str = "*", **extra: str) -> SparkSession:
    """A local session for development and tests."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for k, v in {**LOCAL_SETTINGS, **extra}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    A local session without one gets a new temporary folder, which is also
    registered as the context's checkpoint folder. A cluster session without
    one is an error: a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir") or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        # The context appends a unique folder; its parent is the shared root.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="quotecraft-")
    sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, job: str) -> str:
    """A new folder below the shared root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/quotecraft/{job}/{uuid.uuid4().hex}"


def scratch_dir(spark: SparkSession, job: str) -> str:
    """A new folder like ``work_dir``'s for tables that only this session reads.

    The file system removes it when the session's JVM ends.
    """
    folder = work_dir(spark, job)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(path)
    return folder


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a scratch folder and read back, which cuts its lineage and its plan."""
    folder = scratch_dir(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def job_dir(spark: SparkSession, job: str) -> str:
    """A stable folder below the shared root for a job that resumes after a stop."""
    return f"{checkpoint_root(spark)}/quotecraft/{job}/current"
