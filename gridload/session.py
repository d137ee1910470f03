"""Where jobs write their intermediate tables and streaming checkpoints.

Jobs that cut lineage or keep state write under the folder the cluster names
in ``spark.checkpoint.dir`` (read from the session, never overridden).  Only
when it is unset and Spark runs in local mode, as in tests and on a laptop, do
they create a private temporary folder and register it as the checkpoint
directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the cluster before running gridload jobs"
        )
    root = tempfile.mkdtemp(prefix="gridload-")
    sc.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root, for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
