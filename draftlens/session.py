"""Spark session and shared-folder helpers.

Jobs that write tables or streaming checkpoints put them under the folder the
cluster names in ``spark.checkpoint.dir``; a session without one (a test or a
laptop run) gets its own folder, set once.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def get_spark(app_name: str = "draftlens", master: str | None = None, partitions: int | None = None) -> SparkSession:
    """Return the active session or build one: by default a local one with few shuffle partitions."""
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.driver.memory", os.environ.get("DRAFTLENS_DRIVER_MEMORY", "8g"))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if master:
        builder = builder.master(master)
    elif not os.environ.get("SPARK_MASTER") and "spark.master" not in os.environ.get("PYSPARK_SUBMIT_ARGS", ""):
        builder = builder.master("local[*]")
        partitions = partitions or 8
    if partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is the folder named by ``spark.checkpoint.dir``, so tables written by
    one application (a saved bundle, say) are found by the next. Without the
    setting, the context's own checkpoint folder is used. A local session gets a
    new local folder once; on a cluster executors would not see each other's files there, so that is an error.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="draftlens-checkpoints-"))
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, *parts: str, unique: bool = True) -> str:
    """A path for a table written by a job, under the shared checkpoint folder.

    With ``unique`` each call gets a fresh folder, so runs never overwrite each other.
    """
    root = checkpoint_root(spark).rstrip("/")
    path = "/".join([root, "draftlens", *parts])
    if unique:
        path = f"{path}/{uuid.uuid4().hex}"
    return path
