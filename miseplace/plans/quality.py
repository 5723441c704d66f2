"""Runnable data-quality audits and the typed snapshot load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from miseplace.functions.checkpoints import ensure_checkpoint_dir
from miseplace.operators import quality as ops
from miseplace.plans._run import output_folder, tables
from miseplace.sources import snapshot
from miseplace.sources.tables import table_path


def check_keys(spark: SparkSession, source: str) -> DataFrame:
    return ops.check_keys(tables(spark, source))


def check_references(spark: SparkSession, source: str) -> DataFrame:
    return ops.check_references(tables(spark, source))


def check_domains(spark: SparkSession, source: str) -> DataFrame:
    return ops.check_domains(tables(spark, source))


def validate_phones(spark: SparkSession, source: str) -> DataFrame:
    return ops.validate_phones(tables(spark, source))


def validate_requests(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Split the request logs into ``quarantine`` and, under their own names, the requests that jobs may apply.

    Returns the quarantined rows with their reasons.
    """
    t = tables(spark, source)
    folder = output_folder(spark, target, "requests", "validated")
    for log in ops.REQUIRED_FIELDS:
        ops.passing_requests(t, log).write.mode("errorifexists").parquet(table_path(folder, log))
    failing = ops.validate_requests(t)
    failing.write.mode("errorifexists").parquet(f"{folder}/quarantine")
    return spark.read.schema(failing.schema).parquet(f"{folder}/quarantine")


def load_snapshot(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Load the typed snapshot and write it to ``target``, else to a new folder under the checkpoint folder."""
    if target is None:
        target = snapshot.new_folder(f"{ensure_checkpoint_dir(spark).rstrip('/')}/snapshots")
    return snapshot.load_snapshot(spark, source, target)
