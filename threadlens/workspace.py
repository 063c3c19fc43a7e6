"""Where jobs keep their intermediate tables, checkpoints and results.

Everything goes under the folder the session names in ``spark.checkpoint.dir``,
which on a cluster is shared storage that every executor and the Spark driver
can reach. Each run takes a fresh sub-folder, so reruns never see old files and
nothing has to be deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage that all executors can reach"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job``."""
    return f"{checkpoint_root(spark)}/threadlens/{job}/{uuid.uuid4().hex}"
