"""Where jobs keep intermediate and streaming state: the session's checkpoint folder.

On a cluster, ``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``)
names a shared folder that survives the loss of any executor. Jobs read it
from the session; only a local session without one gets a fresh folder of
its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up for a local session lacking one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder: jobs keep their state there"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerwise-checkpoints-"))
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def reliable(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and cut its lineage.

    Later uses of the result all read the same stored rows, even when the
    plan holds expressions such as partition ids that are only stable for a
    single evaluation.

    Spark deletes the shuffle files behind earlier results when the driver collects
    garbage, which one with much free memory may put off until the disks are full.
    So it is asked to first.
    """
    checkpoint_root(df.sparkSession)
    df.sparkSession.sparkContext._jvm.System.gc()
    return df.checkpoint(eager=True)


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def local_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def ensure_parent(path: str) -> None:
    if is_local_path(path):
        os.makedirs(os.path.dirname(local_path(path)) or ".", exist_ok=True)
