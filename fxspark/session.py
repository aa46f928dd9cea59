"""Session settings the library relies on, and where jobs keep their state."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every fxspark session should carry.  Timestamps are wall-clock UTC
# without a zone, decimals must never silently lose digits (ANSI), and adaptive
# execution re-plans joins and partition counts from runtime statistics.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "fxspark", **extra: str) -> SparkSession:
    """Create (or reuse) a session configured for fxspark."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_SETTINGS, **extra}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime settings to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)


def work_root(spark: SparkSession) -> str:
    """The shared folder this cluster names for checkpoints and job state.

    Jobs that write stored tables or stream progress put them below it, so a
    lost executor or a restarted driver finds them again.  The folder comes
    from ``spark.checkpoint.dir``; it is an error to run such a job without it.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; fxspark jobs that keep state need a shared folder"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the work root for one run of ``job``."""
    return f"{work_root(spark)}/fxspark/{job}/{uuid.uuid4().hex}"
