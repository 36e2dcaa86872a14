"""Where jobs write intermediate and published tables.

On a cluster the shared folder is the one named by ``spark.checkpoint.dir``
(or set with ``SparkContext.setCheckpointDir``); every executor can read it,
so checkpoints and written tables survive the loss of an executor. Only a
local session without that setting gets a private scratch folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up for local sessions when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ridepulse-"))
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark).rstrip('/')}/{job}/{uuid.uuid4().hex}"


def materialize(df):
    """Checkpoint ``df`` (eagerly, reliably) into the shared folder, cutting its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
