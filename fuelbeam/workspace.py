"""Shared working folders for jobs that write intermediate tables.

Folders live under the cluster's ``spark.checkpoint.dir``, which must name
storage every executor can reach. Only a local-mode session without that
setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; in local mode one is created if unset."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current.rstrip("/")
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")
        base = tempfile.mkdtemp(prefix="fuelbeam-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path (not yet created) for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/fuelbeam-{name}-{uuid.uuid4().hex}"
