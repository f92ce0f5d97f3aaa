"""Session helpers: where jobs keep their outputs, and a local session builder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in this library assumes: UTC instants, adaptive execution
# (runtime broadcast of small sides, skew splitting, partition coalescing).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

# Settings the streaming jobs start their queries with: state in RocksDB
# (spills to local disk instead of living on the executor heap), commits that
# write a changelog instead of a full snapshot, and no extra micro-batches
# without data (none of the jobs emits on watermark progress alone).  The last
# one is what decoding JSON needs.  Micro-batches run in a session of their own; if
# the two differed in it, Spark would not know the decoded rows it has cached
# and decode them again for every use.
STREAMING_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that write intermediate logs, checkpoints or result tables put them
    under this folder, so that on a cluster they land on shared storage.  A
    local-mode session without the setting gets a fresh local folder (one
    machine is the whole cluster there); a cluster session without it fails.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or \
        spark.sparkContext.getCheckpointDir()
    if not value:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder")
        value = ensure_checkpoint_dir(spark)
    return value.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/tidelog/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Give a local session a fresh checkpoint folder when it has none.

    For local runs and tests only; on a cluster the folder comes from the
    cluster configuration and is left alone.
    """
    current = spark.conf.get("spark.checkpoint.dir", None) or \
        spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = tempfile.mkdtemp(prefix="tidelog-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir()


def use_streaming_defaults(spark: SparkSession) -> SparkSession:
    """Apply ``STREAMING_DEFAULTS`` to the session (a setting the deployment
    has locked is left as it is).  A query keeps the state settings it was
    first started with, as recorded in its checkpoint."""
    for key, value in STREAMING_DEFAULTS.items():
        try:
            spark.conf.set(key, value)
        except Exception:
            pass
    return spark


def apply_defaults(spark: SparkSession) -> SparkSession:
    for key, value in SESSION_DEFAULTS.items():
        if key.startswith("spark.sql.streaming.stateStore"):
            # Static for a running session on some deployments; skip if locked.
            try:
                spark.conf.set(key, value)
            except Exception:
                pass
        else:
            spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, app_name: str = "tidelog",
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session configured like the library expects (tests, CLI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", os.environ.get("TIDELOG_DRIVER_MEMORY", "8g"))
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in {**SESSION_DEFAULTS, **STREAMING_DEFAULTS}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark
