"""Spark session settings the jobs rely on, and the shared folder for checkpoints."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: ANSI arithmetic, UTC, adaptive execution with skew splitting.
JOB_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app_name: str = "cuadra",
                  driver_memory: str = "8g") -> SparkSession:
    """A session with JOB_CONF; for tests and single-machine runs."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.driver.memory", driver_memory)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
    shared = shared_dir(spark, required=False)
    if shared:
        spark.sparkContext.setCheckpointDir(shared)
    return spark


def shared_dir(spark: SparkSession, required: bool = True) -> str | None:
    """The cluster's shared folder for checkpoints and job stores: spark.checkpoint.dir, else the warehouse."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return path or (spark.conf.get("spark.sql.warehouse.dir") if required else None)


def new_work_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder, for one run's store or checkpoint."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/cuadra-{label}-{uuid.uuid4().hex}"
