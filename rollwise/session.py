"""Session settings and shared storage locations.

Jobs never pick a machine-local folder for data they write. Stored tables go under the
session's warehouse directory and lineage cuts go to the checkpoint directory the
cluster configures; a fallback is only chosen when the session leaves one unset.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# SQL settings every job here relies on or benefits from at scale.
RECOMMENDED_SQL_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(master: str = "local[*]", app_name: str = "rollwise",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create a session with the settings the jobs expect (used by tests and the CLI)."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    for key, value in {**RECOMMENDED_SQL_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def warehouse_dir(spark: SparkSession) -> str:
    """The session's warehouse directory, where stored tables live."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint directory named by the session.

    Reads ``spark.checkpoint.dir`` (or the SparkContext's checkpoint directory). Only
    when neither is set does it choose a folder under the warehouse directory and
    register it with the SparkContext, so that ``DataFrame.checkpoint`` works.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = f"{warehouse_dir(spark)}/_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the warehouse for one run of a stored job."""
    return f"{warehouse_dir(spark)}/_runs/{purpose}-{uuid.uuid4().hex[:12]}"


def apply_recommended_conf(spark: SparkSession) -> None:
    """Turn on the runtime settings the refresh jobs rely on."""
    for key, value in RECOMMENDED_SQL_CONF.items():
        spark.conf.set(key, value)
