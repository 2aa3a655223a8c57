"""Session settings and the shared working folder of a job."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "adsentry", **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on.

    Timestamps are zone-less UTC values, so the session zone is pinned to UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for written tables and checkpoints.

    It is the session's `spark.checkpoint.dir`; jobs never fall back to a
    machine-local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        try:
            path = spark.sparkContext.getCheckpointDir()
        except AttributeError:
            path = None
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their outputs")
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh sub-folder of the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


def prepare(spark: SparkSession) -> None:
    """Apply the settings the jobs rely on to an existing session."""
    for key in ("spark.sql.session.timeZone", "spark.sql.parquet.inferTimestampNTZ.enabled"):
        spark.conf.set(key, DEFAULT_CONF[key])
