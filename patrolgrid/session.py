"""Session helpers: the shared work folder and checkpointing.

Jobs that write stage snapshots, models, stream checkpoints or CSV exports put
them under the shared folder the cluster names in ``spark.checkpoint.dir``.
It is read from the session and never invented here, so that on a cluster every
executor sees the same storage.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir`` (or, failing that, the folder the
    application gave ``SparkContext.setCheckpointDir``); an error when neither is set."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder on shared storage that "
            "every executor can reach"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext`` checkpoints at the shared folder if not done yet."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_root(spark) + "/rdd-checkpoints")


def job_root(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for one job over one source, so reruns find earlier output.

    The library version is part of the path: output written by another version
    of the code is never mistaken for a finished stage.
    """
    from patrolgrid import __version__

    tag = hashlib.md5(source.encode("utf-8")).hexdigest()[:12]
    return f"{shared_root(spark)}/patrolgrid-{__version__}/{job}/{tag}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder.

    A reliable checkpoint survives the loss of executors, unlike a cache or a
    local checkpoint, and stops long plans from being recomputed by each action.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
