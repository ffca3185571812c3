"""Where intermediate data lives.

Jobs that cut lineage or stage intermediate tables write into the folder the
cluster names in ``spark.checkpoint.dir``: a shared file system that every
executor can reach and that survives the loss of any one of them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Raises when the cluster names none: a machine-local folder would not
    survive an executor loss, so there is no silent fallback.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the shared checkpoint folder."""
    return f"{work_dir(spark)}/linewise-{name}-{uuid.uuid4().hex}"
