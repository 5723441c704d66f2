"""Repairing a snapshot from the event log: late events correct what is stored."""

import datetime as dt

from miseplace.functions.scale import ROWS_A_TASK
from miseplace.plans import streams
from miseplace.plans._run import tables
from miseplace.sources.tables import tables_from_frames
from miseplace.streaming.repair import repair_snapshot
from sample_data import data

T0 = dt.datetime(2024, 2, 15, 10, 0)
EVENTS = (
    "seq long, ts timestamp_ntz, kind string, session_id long, table_number int, order_id long, user_id long, status string, preparation_time int, total_amount decimal(10,2)"
)


def mins(n):
    return T0 + dt.timedelta(minutes=n)


def test_late_events_correct_stored_orders_and_sessions(spark):
    """Made-up log: order 1 was made ready by an update that came a day late, order 2 was never stored."""
    log = [
        (1, mins(0), "session_started", 7, 4, None, None, None, None, None),
        (2, mins(1), "order_placed", 7, None, 1, 9, None, 30, None),
        (3, mins(2), "order_placed", None, None, 2, 9, None, 60, None),
        (4, mins(3), "order_placed", None, None, 3, 9, None, 60, None),
        (9, mins(5), "tick", None, None, None, None, None, None, None),
        (10, mins(4), "status_update", None, None, 1, None, "READY", None, None),
    ]
    orders = [
        (1, 9, 7, mins(1), "pending", 30, True, True),
        (3, 9, None, mins(3), "completed", 0, True, True),
        (4, 9, None, mins(3), "pending", 5, True, True),
    ]
    t = tables_from_frames(
        spark,
        order_events=spark.createDataFrame(log, EVENTS),
        meal_orders=spark.createDataFrame(
            orders, "order_id long, user_id long, session_id long, timestamp timestamp_ntz, status string, preparation_time int, notified boolean, ready_notified boolean"
        ),
        table_sessions=spark.createDataFrame([(7, 4, "ordered")], "session_id long, table_number int, status string"),
    )
    change = repair_snapshot(t)
    got = {(r.entity, r.id): (r.status, r.stored_status, r.repair) for r in change.result.collect()}
    assert got == {
        ("order", 1): ("ready", "pending", "corrected"),
        ("order", 2): ("pending", None, "added"),
        ("order", 3): ("pending", "completed", "foreign"),
        ("session", 7): ("closed", "ordered", "corrected"),
    }
    stored = {r.order_id: (r.status, r.preparation_time, r.ready_notified) for r in change.tables["meal_orders"].collect()}
    assert stored == {1: ("ready", 0, False), 2: ("pending", 60, False), 3: ("completed", 0, True), 4: ("pending", 5, True)}
    assert [(r.status, r.closed_at) for r in change.tables["table_sessions"].collect()] == [("closed", mins(4))]


def test_a_repaired_snapshot_needs_no_second_repair(spark, scratch):
    first = streams.replay_order_events(spark, data("sf0.001"), target=f"{scratch}/repaired")
    assert first.filter("repair = 'corrected'").count() > 0
    t = tables(spark, f"{scratch}/repaired").replace(order_events=tables(spark, data("sf0.001")).order_events)
    again = {r.repair for r in repair_snapshot(t).result.select("repair").distinct().collect()}
    assert again <= {"kept", "foreign"}


def test_large_logs_are_shuffled_into_more_partitions(spark, monkeypatch):
    """A task's share of the rows stays the same however long the log is, and the session's setting comes back."""
    name, seen = "spark.sql.shuffle.partitions", []
    own = spark.conf.get(name)
    few = type("Rows", (), {"count": lambda self: 50 * ROWS_A_TASK})()
    monkeypatch.setattr(streams, "tables", lambda *_: type("Tables", (), {"order_events": few, "meal_orders": few})())
    monkeypatch.setattr(streams, "repair_snapshot", lambda t: None)
    monkeypatch.setattr(streams, "finish", lambda *_: seen.append(int(spark.conf.get(name))))
    streams.replay_order_events(spark, "unused")
    assert seen == [100] and spark.conf.get(name) == own
