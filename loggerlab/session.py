"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written work tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without
    one gets a fresh temporary folder, which is then set for the session."""
    conf = spark.sparkContext.getConf()
    path = spark.conf.get(CHECKPOINT_KEY, None) or conf.get(CHECKPOINT_KEY, None)
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a shared folder of the cluster")
        path = tempfile.mkdtemp(prefix="loggerlab-")
        spark.conf.set(CHECKPOINT_KEY, path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, under the work folder."""
    return os.path.join(work_dir(spark), "loggerlab", job, uuid.uuid4().hex)


def job_dir(spark: SparkSession, job: str, key: str) -> str:
    """A stable folder for a restartable job, named by the job and a key that
    identifies its inputs, so a rerun after a stop finds its own progress."""
    return os.path.join(work_dir(spark), "loggerlab", job, key)
