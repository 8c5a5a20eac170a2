"""Session settings and the shared folder where jobs keep their stored tables."""

from __future__ import annotations

import os
import tempfile
import uuid
import zlib

from pyspark.sql import SparkSession

STORE_CONF = "spark.cinelytics.store.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "cinelytics") -> SparkSession:
    """A session tuned for these jobs: AQE with skew handling, UTC, no web UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; a fresh local one only in local mode when none is set."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="cinelytics-ckpt-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def store_root(spark: SparkSession) -> str:
    """Root folder for stored tables: the configured store, else a folder beside the checkpoints."""
    configured = spark.conf.get(STORE_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = checkpoint_dir(spark).rstrip("/")
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, "store")


def service_folder(spark: SparkSession, root: str) -> str:
    """The folder that keeps the stored tables of the service whose raw tables lie under `root`."""
    root = root.rstrip("/")
    return f"{store_root(spark)}/services/{os.path.basename(root)}-{zlib.crc32(root.encode()):08x}"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used, so a job never overwrites its own input."""
    return f"{store_root(spark)}/{job}/run-{uuid.uuid4().hex}"
