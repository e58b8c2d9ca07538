"""The shared working folder.

Jobs that write tables, checkpoints or models put them under the folder the
cluster names in ``spark.checkpoint.dir``: a location every executor can reach,
so that written state survives the loss of any executor.  A machine-local
temporary folder is never used on a cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared working folder.

    Reads ``spark.checkpoint.dir`` (or the folder set with
    ``SparkContext.setCheckpointDir``).  Only a local-mode session, whose
    executors share the driver's disk, gets a folder of its own when neither
    is set; on a cluster an unset folder is an error.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: name a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="lmframe-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: point it at the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/rdd-checkpoints")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the shared folder for one job's output."""
    return f"{shared_dir(spark)}/lmframe/{name}/{uuid.uuid4().hex}"
