"""Prepares a text collection for training: filters, deduplicates, decontaminates and encodes ``documents``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from miseplace.functions.checkpoints import ensure_checkpoint_dir
from miseplace.llm import queries

#: Each stage takes (spark, docs, source) and works on all that the one before it kept.
STAGES = [
    ("toxicity", queries.drop_toxic),
    ("line_dedup", queries.drop_repeated_lines),
    ("near_copies", queries.drop_near_copies),
    ("decontamination", queries.drop_leaks),
    ("encoding", queries.encode),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Apply all stages to the source's documents; each one's result is written and read again."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    folder = os.path.join(ensure_checkpoint_dir(spark), f"corpus-{uuid.uuid4().hex}")
    for name, stage in STAGES:
        stage(spark, docs, source).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
