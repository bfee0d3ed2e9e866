"""Where jobs keep the files they write for themselves.

Jobs that cut lineage, keep streaming progress or write intermediate tables
put them under the shared folder the session names in
``spark.checkpoint.dir``.  On a local master with no such folder (tests,
a laptop) a fresh temporary folder is created and set as the checkpoint
folder; on a cluster the setting is required.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, creating a local one only in local mode."""
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if configured:
        _ensure_checkpoint_dir(spark, configured)
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder every executor can reach; "
            "jobs keep checkpoints and intermediate tables there"
        )
    local = tempfile.mkdtemp(prefix="collision-analytics-")
    spark.conf.set(CHECKPOINT_DIR_KEY, local)
    sc.setCheckpointDir(local)
    return local


def _ensure_checkpoint_dir(spark: SparkSession, folder: str) -> None:
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return _join(shared_dir(spark), "collision_analytics", job, uuid.uuid4().hex)


def _join(base: str, *parts: str) -> str:
    if "://" in base:
        return "/".join([base.rstrip("/"), *parts])
    return os.path.join(base, *parts)
