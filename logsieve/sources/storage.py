"""Where jobs keep intermediate tables, checkpoints and run folders.

A cluster names a shared folder in ``spark.checkpoint.dir``; everything a job
writes for itself goes under it. Only when the setting is missing (a local
session, as in tests) is a fresh local folder taken and recorded in the
session, so later calls agree on it. On a cluster a missing setting is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up if the session has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    conf = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if conf:
        if current is None:
            sc.setCheckpointDir(conf)
        return conf
    if current is not None:
        return current
    if not sc.master.startswith("local"):
        raise ValueError(f"a cluster needs {CHECKPOINT_CONF}, a folder that all executors share")
    local = tempfile.mkdtemp(prefix="logsieve-")
    sc.setCheckpointDir(local)
    spark.conf.set(CHECKPOINT_CONF, local)
    return local


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
