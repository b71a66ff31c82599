"""Where jobs write intermediate and side-output tables.

Jobs never choose a machine-local folder on their own: they use the shared
folder that the cluster names in ``spark.checkpoint.dir`` (or the checkpoint
folder set on the context). Only a local-mode session without one gets a fresh
temporary folder, which is what single-machine runs and tests need.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a new temporary folder only in local mode."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="shoplens-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path (not yet created) under the shared folder, unique to this call."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
