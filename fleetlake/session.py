"""Session settings the jobs rely on, and where jobs keep their own files.

Event times are UTC, so every job runs with the session zone set to UTC.
Adaptive execution re-plans joins at run time: a side that turns out small
is broadcast, and a skewed shuffle partition (a depot shuttle sending a large
share of all rows) is split.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A JSON object that repeats a key keeps its last value instead of failing the task.
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings every job needs (UTC, adaptive execution)."""
    for key, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their landed tables, streaming checkpoints and lineage cuts
    below it. Only a local-mode session without the setting gets a fresh
    temporary folder; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="fleetlake-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_table(spark: SparkSession, name: str) -> str:
    """The folder of the table that a job keeps from run to run, below the shared root."""
    return f"{shared_root(spark)}/tables/{name}"


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A folder below the shared root that no earlier run has used."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
