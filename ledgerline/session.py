"""Session settings the jobs rely on, and where durable scratch data goes."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job expects.  ANSI mode stays on (Spark's default), times are
# zone-free (TIMESTAMP_NTZ) so the session time zone only matters for logging.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.timestampType": "TIMESTAMP_NTZ",
}


def build_session(app_name: str = "ledgerline", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the runtime-settable job settings to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for durable intermediate data.

    Read from ``spark.checkpoint.dir``, else from the session's context.  Only a
    single-machine session without either gets a new folder on its own disk.
    """
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder")
        path = tempfile.mkdtemp(prefix="ledgerline-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), *parts)


def fresh_scratch_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique path below the shared checkpoint folder for one run."""
    return scratch_path(spark, *parts, uuid.uuid4().hex)
