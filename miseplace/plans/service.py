"""Runnable jobs for the kitchen board, sessions, customer history and notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from miseplace.operators import service as ops
from miseplace.plans._run import tables


def order_timers(spark: SparkSession, source: str) -> DataFrame:
    return ops.order_timers(tables(spark, source))


def kitchen_order_lines(spark: SparkSession, source: str) -> DataFrame:
    return ops.kitchen_order_lines(tables(spark, source))


def order_board(spark: SparkSession, source: str) -> DataFrame:
    return ops.order_board(tables(spark, source))


def board_stats(spark: SparkSession, source: str) -> DataFrame:
    return ops.board_stats(tables(spark, source))


def board_status_filter(spark: SparkSession, source: str, status: str = "preparing") -> DataFrame:
    return ops.board_status_filter(tables(spark, source), status)


def session_order_counts(spark: SparkSession, source: str) -> DataFrame:
    return ops.session_order_counts(tables(spark, source))


def closed_sessions_head(spark: SparkSession, source: str, k: int = 8) -> DataFrame:
    return ops.closed_sessions_head(tables(spark, source), k)


def resolve_session_visits(spark: SparkSession, source: str) -> DataFrame:
    return ops.resolve_session_visits(tables(spark, source))


def session_owners(spark: SparkSession, source: str) -> DataFrame:
    return ops.session_owners(tables(spark, source))


def table_availability(spark: SparkSession, source: str) -> DataFrame:
    return ops.table_availability(tables(spark, source))


def order_history(spark: SparkSession, source: str) -> DataFrame:
    return ops.order_history(tables(spark, source))


def history_spend(spark: SparkSession, source: str) -> DataFrame:
    return ops.history_spend(tables(spark, source))


def past_orders_sorted(spark: SparkSession, source: str, by: str = "newest") -> DataFrame:
    return ops.past_orders_sorted(tables(spark, source), by)


def session_history(spark: SparkSession, source: str) -> DataFrame:
    return ops.session_history(tables(spark, source))


def session_history_search(spark: SparkSession, source: str, customer: str = "ka", period: str = "week") -> DataFrame:
    return ops.session_history_search(tables(spark, source), customer, period)


def pending_notifications(spark: SparkSession, source: str) -> DataFrame:
    return ops.pending_notifications(tables(spark, source))
