"""Where jobs keep checkpoints and intermediate tables.

A cluster names a shared folder in ``spark.checkpoint.dir``; jobs that need
a checkpoint, a stored table or a cut in lineage put it under that folder,
one fresh sub-folder per run. Only a local session without the setting gets
a temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_PREFIX = "adpulse"


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up for a local session if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix=f"{_PREFIX}-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of job ``name``."""
    return f"{shared_root(spark)}/{_PREFIX}/{name}-{uuid.uuid4().hex[:12]}"
