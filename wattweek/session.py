"""Spark session settings the jobs rely on.

Only runtime SQL settings are touched: the session time zone is pinned to
UTC, the zone of the stored instants, and adaptive execution features that
the plans count on are turned on: runtime re-planning of joins
(a small activity side becomes a broadcast), splitting of skewed join
partitions (one activity or athlete may hold a large share of all samples)
and coalescing of small shuffle partitions.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

RUNTIME_SETTINGS = {
    # Instants are rendered and converted in UTC, the zone of the stored data.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`RUNTIME_SETTINGS` to a session and return it."""
    for key, value in RUNTIME_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(app: str = "wattweek", master: str | None = None, **conf: str) -> SparkSession:
    """A session with UTC time, no web UI and the runtime settings above."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.ui.enabled": "false",
        **RUNTIME_SETTINGS,
        **conf,
    }
    for key, value in settings.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def scratch_root(spark: SparkSession) -> str:
    """The checkpoint folder, for tables that a job keeps beside its result.

    Only a local session takes a temporary folder when none is set: on a cluster
    every machine would write to a disk of its own.
    """
    root = checkpoint_root(spark)
    if not root:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="wattweek-")
        spark.sparkContext.setCheckpointDir(root)
    return root
