"""Session settings the jobs rely on, and where they keep their state."""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

# Every day boundary in the jobs is a UTC day.
SESSION_TIME_ZONE = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC, so ``to_date`` and ``date_format`` mean UTC days."""
    if spark.conf.get("spark.sql.session.timeZone") != SESSION_TIME_ZONE:
        spark.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their tables, zones and stream checkpoints below it, so that every executor
    can read what another one wrote and a lost executor costs only a task retry.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: point it at a folder shared by the cluster"
            )
        # A single-machine session has no shared folder to name; use a private one.
        root = tempfile.mkdtemp(prefix="dayloom-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def new_run_id(prefix: str = "run") -> str:
    """A sortable, unique name for one run of a job."""
    return f"{prefix}-{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def run_time(run_id: str) -> int:
    """The epoch milliseconds in a name made by ``new_run_id``."""
    return int(run_id.split("-")[1])


def run_root(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/dayloom/{job}/{new_run_id()}"
