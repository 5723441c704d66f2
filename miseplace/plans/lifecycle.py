"""Runnable order- and session-lifecycle jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from miseplace.operators import lifecycle as ops
from miseplace.plans._run import finish, tables


def apply_status_updates(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    t = tables(spark, source)
    return finish(ops.apply_status_updates(t), t, target, "apply_status_updates")


def close_sessions_on_ready(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    t = tables(spark, source)
    return finish(ops.close_sessions_on_ready(t), t, target, "close_sessions_on_ready")


def auto_ready_orders(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    t = tables(spark, source)
    return finish(ops.auto_ready_orders(t), t, target, "auto_ready_orders")


def expire_idle_sessions(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    t = tables(spark, source)
    return finish(ops.expire_idle_sessions(t), t, target, "expire_idle_sessions")


def start_table_sessions(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    t = tables(spark, source)
    return finish(ops.start_table_sessions(t), t, target, "start_table_sessions")


def close_table_sessions(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    t = tables(spark, source)
    return finish(ops.close_table_sessions(t), t, target, "close_table_sessions")


def ack_notifications(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    t = tables(spark, source)
    return finish(ops.ack_notifications(t), t, target, "ack_notifications")


def staff_dashboard_refresh(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    t = tables(spark, source)
    return finish(ops.staff_dashboard_refresh(t), t, target, "staff_dashboard_refresh")


def board_changes(spark: SparkSession, source: str) -> DataFrame:
    return ops.board_changes(tables(spark, source))
