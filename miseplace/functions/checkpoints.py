"""Cutting lineage through the cluster's shared checkpoint folder.

Iterative jobs (the account settling passes) checkpoint each pass so that a
lost executor recomputes one pass, not the whole history.  The folder is the
one the cluster names in ``spark.checkpoint.dir``; only a local session
without one gets a fresh private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder configured for this session, if any."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    return configured or spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder; a local session without one gets a new private folder."""
    found = checkpoint_dir(spark)
    if found:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(found)
        return found
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="miseplace-checkpoints-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """``df`` written to the checkpoint folder and read back, with its lineage cut."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet below the checkpoint folder and read back.

    For loops that join each pass's result to the next: a checkpoint keeps the size estimates of the plan
    it came from, which such joins multiply pass by pass, while a written table is as large as its files.
    """
    folder = f"{ensure_checkpoint_dir(df.sparkSession).rstrip('/')}/pass-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
