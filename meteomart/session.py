"""Where jobs keep intermediate data: the session's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder ``spark.checkpoint.dir`` names, set on the context.

    On a cluster the setting must name a shared folder; only a local
    session without it gets a fresh folder of its own under the system
    temporary directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        conf = tempfile.mkdtemp(prefix="meteomart-checkpoints-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir()


def scratch_root(spark: SparkSession, name: str) -> str:
    """A new, empty folder under the checkpoint folder for one run's tables."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
