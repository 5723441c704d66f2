"""Runnable jobs ``(spark, source)`` over the tables ``documents``, ``labels`` and ``benchmark`` of a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from miseplace.llm import alignment, bpe, decontamination, lines, neighbours, ngram_join, packing, quality, scoring, substrings, suffixes, toxicity, whitening


def _table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def suffix_dedup(spark: SparkSession, source: str) -> DataFrame:
    """What is left of each document without 400-byte strings that occur more than once."""
    return suffixes.without_repeats(_table(spark, source, "documents"), with_rest=False)


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontamination.benchmark_leaks(_table(spark, source, "documents"), _table(spark, source, "benchmark"))


def line_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Documents without lines that nearly repeat an earlier line."""
    return lines.without_repeated_lines(_table(spark, source, "documents"))


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Toxicity of each document and its significant segments."""
    return toxicity.held_out_toxicity(_table(spark, source, "documents"), _table(spark, source, "labels"))


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Quality measures and verdict of each document."""
    return quality.quality_verdicts(_table(spark, source, "documents"))


def window_dedup(spark: SparkSession, source: str) -> DataFrame:
    """What is left of each document without 13-word windows of earlier ones."""
    return substrings.without_earlier_windows(_table(spark, source, "documents"), with_text=False)


def packed_sequences(spark: SparkSession, source: str) -> DataFrame:
    """All documents as rows of a token id matrix."""
    return packing.packed_sequences(_table(spark, source, "documents"))


def encoded_digests(spark: SparkSession, source: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    return bpe.encoded_digests(_table(spark, source, "documents"))


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Log10 probability of each document under the neural model and under word counts."""
    return scoring.held_out_scores(_table(spark, source, "documents"))


def ngram_components(spark: SparkSession, source: str) -> DataFrame:
    """Groups of documents linked by similar sets of word 4-grams."""
    return ngram_join.ngram_components(_table(spark, source, "documents"))


def token_alignment(spark: SparkSession, source: str) -> DataFrame:
    """Tokens of two tokenizers that cover the same bytes of each document."""
    return alignment.aligned_tokens(_table(spark, source, "documents"))


def embedding_whitening(spark: SparkSession, source: str) -> DataFrame:
    """Each embedding along the leading components, in standard deviations."""
    return whitening.whitened(_table(spark, source, "embeddings"))


def embedding_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Links of each embedding to those that nearly repeat it, and its group."""
    return neighbours.near_duplicates(_table(spark, source, "embeddings"))


def drop_toxic(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents not judged toxic."""
    return toxicity.without_toxic(docs, toxicity.fit_toxicity(docs, _table(spark, source, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents without repeated lines; those that consist of nothing else go."""
    found = lines.without_repeated_lines(docs)
    kept = found.where((F.col("lines_removed") == 0) | F.col("text").rlike("[^\\x20\\x09-\\x0D]"))
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """One document of each group that shares most of its 5-word n-grams."""
    groups = ngram_join.ngram_components(docs, size=5, threshold=0.8)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id").hint("shuffle_hash"), "doc_id", "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontamination.benchmark_leaks(docs, _table(spark, source, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Token ids of each document."""
    return bpe.encoded_texts(docs)
