"""Where jobs keep tables they write: a folder under the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master with no setting, a private folder is created and registered; on a cluster
    the setting is required, because a machine-local folder is not visible to every executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="bourse-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    return root


_made: set[str] = set()


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; never reused, so reruns start clean."""
    path = f"{checkpoint_root(spark)}/bourse/{job}/{uuid.uuid4().hex}"
    _made.add(path)
    return path


def remove_run_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder that ``new_run_dir`` named in this process, and no other."""
    if path not in _made:
        raise ValueError(f"{path} was not made by this run")
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
    _made.remove(path)
