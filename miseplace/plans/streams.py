"""Runnable streaming jobs over the order-event log of a source folder.

Each job starts its stream in a fresh workspace under the session's
checkpoint folder, runs it until it has caught up with the events present
(``availableNow``), and returns the job's current result as a DataFrame.
Deployed, the same ``start_*`` functions run with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from miseplace.functions.scale import enough_partitions
from miseplace.plans._run import finish, tables
from miseplace.sources.tables import load_tables
from miseplace.streaming import jobs
from miseplace.streaming.repair import repair_snapshot
from miseplace.streaming.replay import ready_times, replay_log
from miseplace.streaming.source import new_workspace, run_until_caught_up


def dedupe_event_stream(spark: SparkSession, source: str) -> DataFrame:
    """The landed event table: one row per seq, columns exactly as delivered."""
    ws = new_workspace(spark, "events")
    run_until_caught_up(jobs.start_dedupe(jobs.open_event_stream(spark, source), ws))
    return jobs.landed_events(spark, ws)


def stream_session_counts(spark: SparkSession, source: str) -> DataFrame:
    """Live order counts per table session."""
    ws = new_workspace(spark, "session-counts")
    run_until_caught_up(jobs.start_session_counts(jobs.open_event_stream(spark, source), ws))
    return jobs.session_counts(spark, ws)


def _lifecycle(spark: SparkSession, source: str):
    ws = new_workspace(spark, "lifecycle")
    run_until_caught_up(jobs.start_lifecycle(jobs.open_event_stream(spark, source), ws))
    return ws


def stream_notifications(spark: SparkSession, source: str) -> DataFrame:
    """Customer and staff records for every accepted manual status update."""
    ws = _lifecycle(spark, source)
    return jobs.notifications(jobs.lifecycle_changes(spark, ws))


def stream_order_lifecycle(spark: SparkSession, source: str) -> DataFrame:
    """Every order and session change the lifecycle made: created, manual, auto_ready, all_ready, expired."""
    ws = _lifecycle(spark, source)
    return jobs.lifecycle_changes(spark, ws)


def stream_session_expiry(spark: SparkSession, source: str) -> DataFrame:
    """Session closures: idle expiry, manual close, or all orders ready."""
    ws = _lifecycle(spark, source)
    return jobs.session_closures(jobs.lifecycle_changes(spark, ws))


def stream_dashboard(spark: SparkSession, source: str) -> DataFrame:
    """The staff dashboard as the stream keeps it: kitchen board, session list and counts."""
    ws = _lifecycle(spark, source)
    return jobs.dashboard(spark, ws)


def replay_order_events(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Batch repair: stored orders and sessions corrected from the whole event log, late events included."""
    t = tables(spark, source)
    with enough_partitions(spark, t.order_events.count() + t.meal_orders.count()):
        return finish(repair_snapshot(t), t, target, "replay_order_events")


def kitchen_lateness(spark: SparkSession, source: str) -> DataFrame:
    """Per order: minutes from placement to ready against its prep estimate, from the event log."""
    return ready_times(replay_log(load_tables(spark, source).order_events))
