"""Session settings the jobs rely on, and where jobs put what they write."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def prepare_session(spark: SparkSession) -> None:
    """Pin the time zone to UTC, as EOD dates are UTC instants, and let JSON objects repeat a key (the last value counts)."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _local_path(uri: str) -> str:
    """A ``file:`` URI as a plain path; other URIs and plain paths unchanged."""
    return "/" + uri[len("file:"):].lstrip("/") if uri.startswith("file:") else uri


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage.  Only a local-mode
    session without the setting gets a fresh folder of its own, which is then
    set as the Spark context's checkpoint folder so every later job uses it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root and not spark.sparkContext.getCheckpointDir():
        # DataFrame.checkpoint() writes to the context's folder, which a
        # context built before the setting existed does not have yet.
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return _local_path(root)
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="closingbell-"))
    return _local_path(spark.sparkContext.getCheckpointDir())


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint root."""
    root = checkpoint_root(spark)
    path = os.path.join(root, "runs", job, uuid.uuid4().hex)
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
