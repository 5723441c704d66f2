"""Runnable menu jobs: catalog, ratings, reviews, and back-office menu changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from miseplace.operators import menu as ops
from miseplace.plans._run import finish, tables
from miseplace.sources import photos


def menu_catalog(spark: SparkSession, source: str, category: str | None = None) -> DataFrame:
    return ops.menu_catalog(tables(spark, source), category)


def mains_catalog(spark: SparkSession, source: str) -> DataFrame:
    """The catalog filtered to the mains category, matched without regard to case."""
    return ops.menu_catalog(tables(spark, source), "Mains")


def review_tags(spark: SparkSession, source: str) -> DataFrame:
    return ops.review_tags(tables(spark, source))


def review_feed(spark: SparkSession, source: str) -> DataFrame:
    return ops.review_feed(tables(spark, source))


def menu_ratings(spark: SparkSession, source: str) -> DataFrame:
    return ops.menu_ratings(tables(spark, source))


def category_counts(spark: SparkSession, source: str) -> DataFrame:
    return ops.category_counts(tables(spark, source))


def menu_sections(spark: SparkSession, source: str) -> DataFrame:
    return ops.menu_sections(tables(spark, source))


def upsert_menu_items(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    t = tables(spark, source)
    return finish(ops.upsert_menu_items(t), t, target, "upsert_menu_items")


def delete_menu_items(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    t = tables(spark, source)
    return finish(ops.delete_menu_items(t), t, target, "delete_menu_items")


def ingest_reviews(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    t = tables(spark, source)
    return finish(ops.ingest_reviews(t), t, target, "ingest_reviews")


def ingest_item_photos(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    t = tables(spark, source)
    return finish(photos.ingest_item_photos(t), t, target, "ingest_item_photos")


def export_item_photos(spark: SparkSession, source: str) -> DataFrame:
    return photos.export_item_photos(tables(spark, source))
