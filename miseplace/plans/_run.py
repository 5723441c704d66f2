"""Shared plumbing of the runnable jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from miseplace.operators.change import Change
from miseplace.functions.checkpoints import ensure_checkpoint_dir
from miseplace.sources.snapshot import has_manifest, new_folder, open_snapshot, publish
from miseplace.sources.tables import Tables, load_tables


def tables(spark: SparkSession, source: str) -> Tables:
    """The tables under ``source``: a published snapshot if it is one, else raw tables normalised on read."""
    if has_manifest(spark, source):
        return open_snapshot(spark, source, logs=source)
    return load_tables(spark, source)


def output_folder(spark: SparkSession, target: str | None, kind: str, job: str) -> str:
    """``target``, else a new folder for the job under ``kind`` in the session's checkpoint folder."""
    return target or new_folder(f"{ensure_checkpoint_dir(spark).rstrip('/')}/{kind}", job)


def finish(change: Change, t: Tables, target: str | None, job: str = "change") -> DataFrame:
    """Publish the job's new snapshot, rejects and side outputs, and return its result as written.

    Without a target the snapshot goes to a new folder under the session's
    checkpoint folder.  The result is read back from the published folder, so
    it is computed once.
    """
    target = output_folder(t.spark, target, "snapshots", job)
    publish(change, t, target)
    return t.spark.read.schema(change.result.schema).parquet(f"{target}/_result")
