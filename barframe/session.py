"""Session settings and the shared work folder.

Jobs that write (merges, history, staged batches, stream progress) keep their
files under the folder the cluster names in ``spark.checkpoint.dir``. On a local
master with no such setting a private folder is created and registered as the
checkpoint folder, so tests and single-machine runs work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app: str = "barframe",
    driver_memory: str | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    ``driver_memory`` takes effect only when this call starts the JVM (in local
    mode the driver runs every task, so it is the memory that matters).
    """
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    work_dir(spark)
    return spark


def _checkpoint_setting(spark: SparkSession) -> str | None:
    value = spark.sparkContext.getCheckpointDir()
    if value:
        return value
    return spark.conf.get("spark.checkpoint.dir", None)


def work_dir(spark: SparkSession) -> str:
    """The shared folder for job output: ``spark.checkpoint.dir``.

    Only a local master may fall back to a private temporary folder; a cluster
    must name a shared folder, because executors on other machines cannot see a
    machine-local path.
    """
    configured = _checkpoint_setting(spark)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="barframe-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of one job, under the shared work folder."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
