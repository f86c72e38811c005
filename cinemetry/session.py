"""Where jobs keep what they write: the cluster's shared checkpoint folder.

Jobs never pick a machine-local folder. They read ``spark.checkpoint.dir``
(or the folder already given to ``SparkContext.setCheckpointDir``) and make a
fresh sub-folder per run beneath it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    On a cluster a missing setting is an error, since only the operator knows
    which folder every executor reaches. A local-mode session (a single
    machine, as in tests) without one gets a fresh scratch folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "No shared folder for job output: set spark.checkpoint.dir (or call "
                "SparkContext.setCheckpointDir) to a folder every executor can reach."
            )
        root = tempfile.mkdtemp(prefix="cinemetry-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of job ``name`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/cinemetry/{name}-{uuid.uuid4().hex[:12]}"


def default_parallelism(spark: SparkSession) -> int:
    """Number of tasks the cluster runs at once (at least 1)."""
    return max(1, spark.sparkContext.defaultParallelism)
