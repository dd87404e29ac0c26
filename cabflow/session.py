"""Where jobs write their tables.

Jobs that materialize a layer write below the shared folder that the cluster
names in ``spark.checkpoint.dir``.  Each run takes a fresh sub-folder, so a
retried or concurrent run never clobbers another run's output.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for written intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the SparkContext's checkpoint
    directory).  Only a local-mode session without the setting gets a fresh
    folder of its own: on a single machine every executor sees it.  A cluster
    session without the setting is an error, because a machine-local folder
    is not visible to the other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="cabflow-")
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of the job ``name``."""
    return f"{shared_folder(spark)}/cabflow/{name}-{uuid.uuid4().hex[:12]}"
