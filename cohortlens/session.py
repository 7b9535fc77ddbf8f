"""Session helpers: where a job may write its intermediate folders.

Jobs that cut lineage or keep streaming progress write below the shared
folder the cluster names in ``spark.checkpoint.dir``.  A job never invents
a machine-local folder of its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder (for example an "
            "object-store or HDFS path) so jobs can keep checkpoints and outputs there"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path below the shared root (not created yet)."""
    return f"{shared_root(spark)}/cohortlens/{purpose}-{uuid.uuid4().hex[:12]}"
