"""The order-event stream and the folders a streaming job keeps its state in.

Events are read as a file stream with their declared schema.  Results that
change over time go to a *versioned* sink: each micro-batch writes the new
rows of the keys it touched under ``batch_id=<n>``, overwriting that folder
if the batch is retried, and readers keep, per key, the rows of the newest
batch.  Together with the query checkpoint this makes every output exactly
once per batch, across restarts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from miseplace.functions.checkpoints import ensure_checkpoint_dir, written
from miseplace.sources.schemas import ORDER_EVENTS
from miseplace.sources.snapshot import new_folder


def read_event_stream(
    spark: SparkSession, folder: str, pattern: str = "order_events*.parquet", files_per_batch: int | None = None
) -> DataFrame:
    """The order events under ``folder`` as a stream; what matches ``pattern`` may be files or folders of part files."""
    reader = spark.readStream.schema(ORDER_EVENTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder}/{pattern}")


@dataclass(frozen=True)
class Workspace:
    """Folders of one streaming job: its checkpoint and its outputs."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def output(self, name: str) -> str:
        return f"{self.root}/{name}"


def new_workspace(spark: SparkSession, job: str) -> Workspace:
    """A fresh workspace for ``job`` under the session's shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark)
    return Workspace(new_folder(f"{base.rstrip('/')}/streams", job))


def write_version(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's rows; a retried batch overwrites its own folder only."""
    df.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def latest_by_key(
    spark: SparkSession, folder: str, schema: StructType, keys: list[str], before: int | None = None
) -> DataFrame:
    """Per key, the rows written by the newest batch that wrote the key, only counting batches ``before`` one."""
    with_batch = StructType(schema.fields + [StructField("batch_id", LongType())])
    try:
        rows = spark.read.schema(with_batch).parquet(folder)
        rows.limit(1).collect()
    except Exception as e:
        if "PATH_NOT_FOUND" not in str(e) and "does not exist" not in str(e):
            raise
        return spark.createDataFrame([], schema)
    if before is not None:
        rows = rows.filter(F.col("batch_id") < before)
    if rows.select("batch_id").distinct().limit(2).count() < 2:
        return rows.select(*schema.names)
    # Most keys are written once: only those written again are looked up, so the rows themselves stay in place.
    again = rows.groupBy(*keys).agg(F.min("batch_id").alias("_first"), F.max("batch_id").alias("_newest"))
    again = written(again.filter(F.col("_first") < F.col("_newest")).drop("_first"))
    newest = rows.join(again, keys, "left").filter(F.col("batch_id") == F.coalesce("_newest", "batch_id"))
    return newest.select(*schema.names)


def run_until_caught_up(query: StreamingQuery, timeout_s: int | None = None) -> None:
    """Wait for an available-now query to finish, raising its error if it failed."""
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError(f"stream {query.name} did not catch up in {timeout_s} s")
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"stream {query.name} failed: {err}")
