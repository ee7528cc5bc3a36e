"""Spark session settings the library relies on, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job needs: times are UTC instants, and adaptive execution
# re-plans joins and partition counts from runtime sizes.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(app_name: str = "retainwise", master: str | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {**REQUIRED_CONF, "spark.ui.enabled": "false",
            "spark.sql.execution.arrow.pyspark.enabled": "true",
            # checkpoints (ranks, folds, lineage cuts) are removed once unreferenced
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true"}
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings and a checkpoint folder to a session that someone else created."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    shared_dir(spark)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Taken from the session's checkpoint directory or `spark.checkpoint.dir`.
    Only a local-mode session may fall back to a fresh local folder; on a
    cluster an unset checkpoint directory is an error, because a local folder
    is not visible to every executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return _parent_of_checkpoint(current, spark)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="retainwise-")
    sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def _parent_of_checkpoint(current: str, spark: SparkSession) -> str:
    # SparkContext.setCheckpointDir appends a random sub-folder; our own
    # tables sit beside it, in the configured folder.
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    return current.rstrip("/").rsplit("/", 1)[0]


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique path under the shared folder for one run's output."""
    return "/".join([shared_dir(spark), "retainwise", *parts, uuid.uuid4().hex])


def local_path(path: str) -> str:
    """Strip a `file:` scheme so that plain-file helpers can use the path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.normpath(path)
