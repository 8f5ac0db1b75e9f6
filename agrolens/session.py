"""Spark session settings and shared-storage locations used by the jobs.

Jobs that write layers, checkpoint a sorted dataset or keep streaming state
put their files under the folder named by ``spark.checkpoint.dir``, which on
a cluster is shared storage that survives the loss of an executor.  Only a
local session without that setting gets a private folder of its own.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str = "local[8]", app_name: str = "agrolens",
                  shuffle_partitions: int = 8, conf: dict | None = None) -> SparkSession:
    """Session for local runs and tests; on a cluster use the platform's session."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(DEFAULT_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up for a local session when unset.

    A cluster must name shared storage in ``spark.checkpoint.dir``; a local
    session without it gets a fresh private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder on this cluster")
        configured = tempfile.mkdtemp(prefix="agrolens-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def checkpoint(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the checkpoint folder, with its lineage cut."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh folder below the checkpoint folder for one run's written outputs."""
    base = checkpoint_dir(spark)
    return posixpath.join(base, "agrolens-output", uuid.uuid4().hex, *parts)


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and written below the checkpoint folder as Parquet, which takes less room than a checkpoint.

    Executors drop the shuffle files behind it as soon as it is written; otherwise these stay until the JVM collects garbage.
    """
    spark = df.sparkSession
    path = work_path(spark)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.parquet(path)
