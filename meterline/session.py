"""Session settings and the shared working folder of a job."""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "meterline", master: str | None = None) -> SparkSession:
    """A session with the settings the jobs are written for.

    Adaptive execution re-plans joins and partition counts at run time and
    splits skewed shuffle partitions; the time zone is pinned so fetch days
    are UTC calendar days.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, if the session names one.

    The configured ``spark.checkpoint.dir`` comes first: Spark checkpoints go
    to a per-application folder inside it, while tables and models written
    there stay findable by later applications.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.sparkContext.getCheckpointDir() or None


def work_root(spark: SparkSession) -> str:
    """Folder for the tables, models and stream state the jobs write.

    It lives in the shared checkpoint folder, so every executor and a
    restarted driver see the same files.
    """
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError(
            "set spark.checkpoint.dir (a folder every executor can reach) "
            "before running jobs that write tables or models"
        )
    return base.rstrip("/") + "/meterline"


def fingerprint(*parts: object) -> str:
    """Short stable name for a set of inputs and parameters."""
    text = "|".join(repr(p) for p in parts)
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]


def new_run_id() -> str:
    """Sortable unique name of one run: start time, then a random suffix."""
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]
