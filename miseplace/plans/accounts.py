"""Runnable account jobs: directories, lookups, and account changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from miseplace.operators import accounts as ops
from miseplace.plans._run import finish, output_folder, tables
from miseplace.sources import feeds


def customer_directory(spark: SparkSession, source: str) -> DataFrame:
    return ops.customer_directory(tables(spark, source))


def staff_directory(spark: SparkSession, source: str) -> DataFrame:
    return ops.staff_directory(tables(spark, source))


def search_customers(spark: SparkSession, source: str, q: str = "ka") -> DataFrame:
    return ops.search_customers(tables(spark, source), q)


def customer_directory_page(spark: SparkSession, source: str, page: int = 2, size: int = 10) -> DataFrame:
    return ops.customer_directory_page(tables(spark, source), page, size)


def resolve_user_refs(spark: SparkSession, source: str) -> DataFrame:
    return ops.resolve_user_refs(tables(spark, source))


def duplicate_account_matches(spark: SparkSession, source: str) -> DataFrame:
    return ops.duplicate_account_matches(tables(spark, source))


def import_accounts(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    t = tables(spark, source)
    return finish(ops.import_accounts(t), t, target, "import_accounts")


def update_accounts(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    t = tables(spark, source)
    return finish(ops.update_accounts(t), t, target, "update_accounts")


def delete_staff(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    t = tables(spark, source)
    return finish(ops.delete_staff(t), t, target, "delete_staff")


def session_feed_json(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Write the session list as a folder of JSON lines and return its rows."""
    return _written(spark, feeds.session_feed_json(tables(spark, source)), target, "sessions")


def customer_feed_json(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Write the customer lookup as a folder of JSON lines and return its rows."""
    return _written(spark, feeds.customer_feed_json(tables(spark, source)), target, "customers")


def _written(spark: SparkSession, feed: DataFrame, target: str | None, job: str) -> DataFrame:
    folder = output_folder(spark, target, "feeds", job)
    feeds.write_json_feed(feed, folder)
    return feeds.read_json_feed(spark, folder, feed.columns[0])
