"""Session-level helpers: where jobs keep their working tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables written by jobs.

    On a cluster this is the folder named by ``spark.checkpoint.dir``, which every executor can
    reach. Only a local session without that setting gets a fresh temporary folder, which is then
    also registered as its checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        root = tempfile.mkdtemp(prefix="campaignflow-")
        spark.sparkContext.setCheckpointDir(root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, under the work root, for one run of ``job``."""
    return os.path.join(work_root(spark), "campaignflow", job, uuid.uuid4().hex)
