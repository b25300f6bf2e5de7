"""Where jobs keep the tables they write when the caller gives no location.

The cluster names shared storage in spark.checkpoint.dir; it is read from the session.
Only when it is unset in a local session is a fresh local folder taken and set; a cluster must name one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, setting a fresh local one only when none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="strata-checkpoints-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def new_workspace(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one job's tables and stream state."""
    return f"{checkpoint_root(spark)}/strata/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame) -> DataFrame:
    """The frame written to the shared folder and read back, for jobs that build on their own results
    many times. Unlike a checkpoint it has the size of its files: Spark would otherwise go on
    multiplying estimates from join to join until the numbers alone fill the driver."""
    path = new_workspace(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
