"""Run folders for job outputs, stream checkpoints and saved models.

Jobs that write (sinks, checkpoints, models, lineage cuts) put their files under
the shared folder the cluster names in ``spark.checkpoint.dir``. Each run takes
a fresh sub-folder, so nothing is ever cleared or overwritten in place.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Read from the SparkContext or ``spark.checkpoint.dir``. When neither is set
    and the master is local (one machine, so its folders are shared by every
    executor thread), a fresh scratch folder is set; on a cluster an unset
    folder is an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    if sc.master.startswith("local"):
        root = os.path.join(tempfile.mkdtemp(prefix="run-"), "checkpoints")
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    raise RuntimeError(
        "no checkpoint folder: set spark.checkpoint.dir (or call "
        "SparkContext.setCheckpointDir) to a folder every executor can reach"
    )


def model_folder(spark: SparkSession, name: str) -> str:
    """The folder that holds all versions of a model."""
    return os.path.join(checkpoint_root(spark), "models", name)


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder path for one run of ``job`` (not created yet)."""
    return os.path.join(checkpoint_root(spark), f"{job}-{uuid.uuid4().hex[:12]}")
