"""Session settings and the shared working folder.

Jobs never hard-code a folder: intermediate tables and checkpoints go under
the cluster's ``spark.checkpoint.dir``.  Only when that setting is absent
(a laptop or a test run) does :func:`work_root` pick a fresh local folder and
register it as the checkpoint directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, ANSI casts, adaptive
# execution with skew handling, and size-checked automatic broadcasts.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "zstd",
    # A batch handed to Python ends at so many bytes; a longer value is a batch of its own.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
    # A task may write so many partitions side by side before it has to sort its rows by partition.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Streaming state (running counts per key) lives in RocksDB: off-heap,
    # spilling to local disk and checkpointed to the shared folder, so state
    # far larger than executor memory is fine.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "panelforge",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`SESSION_SETTINGS` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # static settings of an already running session
            pass


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The checkpoint folder configured for this session, if any."""
    sc = spark.sparkContext
    configured = sc.getCheckpointDir()
    if configured:
        return configured
    return spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)


def work_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables and stream checkpoints.

    Uses the session's checkpoint directory.  When none is configured, a new
    local folder is created and registered, which only suits local runs.
    """
    root = checkpoint_dir(spark)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="panelforge-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique sub-folder of :func:`work_root` for one job run.

    The folder is not removed by the library: lazily evaluated results read
    from it after the job function has returned.
    """
    path = f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def materialize(df, label: str = "stage"):
    """Write ``df`` once as a Parquet table under the working root and read it back.

    Used for intermediate results that several branches of a job read: they
    are computed once (not per branch), the lineage is cut, the files survive
    the loss of an executor, and the re-read table carries real size
    statistics for later join planning.
    """
    spark = df.sparkSession
    path = f"{new_work_dir(spark, label)}/data"
    df.write.parquet(path)
    return spark.read.parquet(path)
