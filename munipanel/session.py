"""Where jobs keep what they write.

Jobs write their layers, models and stream progress under one shared folder.
On a cluster that folder is the one named by ``spark.checkpoint.dir``, which
every executor can reach. Only a local-mode session without that setting gets
a fresh temporary folder, so single-machine runs work out of the box.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with ``setCheckpointDir``).

    A local session without either gets a new temporary folder, which is
    also registered as the checkpoint directory. A cluster session without
    one is an error: a machine-local folder is not visible to the executors.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    app = sc.applicationId
    if app in _LOCAL_ROOTS:
        return _LOCAL_ROOTS[app]
    current = sc.getCheckpointDir()
    if current:
        # setCheckpointDir(d) checkpoints under d/<application uuid>; share d itself.
        _LOCAL_ROOTS[app] = current.rstrip("/").rsplit("/", 1)[0]
        return _LOCAL_ROOTS[app]
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="munipanel-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(root, "checkpoints"))
    _LOCAL_ROOTS[app] = root
    return root


def job_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, e.g. ``job_path(spark, "silver", "exam_results")``."""
    return "/".join([shared_root(spark), "munipanel", *parts])


def folder_tag(folder: str) -> str:
    """A short name for a source folder; what is kept per folder lies under it."""
    return hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]


def table_path(folder: str, name: str) -> str:
    """Path of the parquet table ``name`` inside a folder of source tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"
