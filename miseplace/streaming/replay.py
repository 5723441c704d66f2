"""Replaying the order-event log: order lifecycle, session close and idle expiry.

Every event belongs to one *sitting*: the session it names, or, for a status
update, the session its order was placed in (an order placed without a
session is a sitting of its own).  A sitting's events are few, so each is
replayed in (ts, seq) order by a small state machine in ``mapInArrow``;
sittings are spread over tasks by key, and none is large.

Rules, as the live app applies them:

* ``order_placed`` creates a pending order (prep: the given minutes, or the
  default when missing or 0) and counts as a checkout: the session becomes
  ``ordered`` and its idle clock restarts.
* ``status_update`` (stripped, lower-cased) is accepted when the order
  exists, the status is pending, preparing, ready or closed, and a ready
  order only moves to ready or closed.  ready sets prep 0; pending turns
  prep 0 into the default.
* A pending or preparing order becomes ready when time reaches its placement
  plus prep minutes, before any event at that moment.
* After an accepted update or an auto-ready, an open session whose orders
  are all ready closes (``all_ready``).
* An open session closes when idle for the timeout since its start or its
  last checkout (``expired``), or on an accepted ``close_requested``
  (``manual``; refused while an order is not ready).

Each replay emits one row per change and, at the end, one state row per
entity with its next deadline, which the incremental stream uses to wake the
sitting up when time passes it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from miseplace.functions.expressions import norm
from miseplace.functions.rules import DEFAULT_RULES, ORDER_STATUSES, Rules

MINUTE_US = 60_000_000

REPLAY_SCHEMA = (
    "record string, key string, seq bigint, ts_us bigint, session_id bigint, order_id bigint, user_id bigint, "
    "table_number int, old_status string, new_status string, cause string, prep int, due_us bigint"
)

def _epoch() -> F.Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def to_micros(ts: str | F.Column) -> F.Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock timestamp, whatever the session zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", _epoch(), c.cast("timestamp_ntz"))


def from_micros(us: str | F.Column) -> F.Column:
    c = F.col(us) if isinstance(us, str) else us
    return F.timestamp_add("MICROSECOND", c, _epoch())


def sitting_keys(events: DataFrame) -> DataFrame:
    """Order id -> sitting key, from each order's first placement."""
    first = (
        events.filter(F.col("kind") == "order_placed")
        .groupBy("order_id")
        .agg(F.min(F.struct("ts", "seq", "session_id")).alias("_p"))
    )
    key = F.when(
        F.col("_p.session_id").isNotNull(), F.concat(F.lit("s"), F.col("_p.session_id").cast("string"))
    ).otherwise(F.concat(F.lit("o"), F.col("order_id").cast("string")))
    return first.select("order_id", key.alias("key"))


def keyed_events(events: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Events with their sitting key; ticks (which only carry time) are left out."""
    keys = keys if keys is not None else sitting_keys(events)
    order_scoped = F.col("kind").isin("order_placed", "status_update")
    by_order = events.filter(order_scoped).join(keys.withColumnRenamed("key", "_okey"), "order_id", "left")
    order_key = F.coalesce(F.col("_okey"), F.concat(F.lit("o"), F.col("order_id").cast("string")))
    order_events = by_order.withColumn("key", order_key).drop("_okey")
    session_events = events.filter(F.col("kind").isin("session_started", "close_requested")).withColumn(
        "key", F.concat(F.lit("s"), F.col("session_id").cast("string"))
    )
    both = order_events.unionByName(session_events).filter(F.col("key").isNotNull())
    return both.select(
        "key",
        "seq",
        to_micros("ts").alias("ts_us"),
        "kind",
        "session_id",
        "table_number",
        "order_id",
        "user_id",
        norm("status").alias("requested"),
        "preparation_time",
    )


_OPEN = ("active", "ordered")
_WAITING = ("pending", "preparing")


@dataclass(slots=True)
class _Order:
    status: str
    prep: int
    placed: int
    user: int | None


def _replay_sitting(key: str, events: list[tuple], now_us: int, rules: Rules, out: list[tuple]) -> None:
    """Replay one sitting's events (``_EVENT``), sorted by (ts, seq); appends change rows and final state rows."""
    default_prep = rules.default_prep_minutes
    idle_us = rules.idle_timeout_minutes * MINUTE_US
    own = status = table = clock = None
    orders: dict[int, _Order] = {}

    def emit(seq, ts, order_id, order, old, new, cause):
        user_id, prep = (order.user, order.prep) if order else (None, None)
        out.append(("change", key, seq, ts, own, order_id, user_id, table, old, new, cause, prep, None))

    def move_session(seq, ts, new, cause):
        nonlocal status
        old, status = status, new
        emit(seq, ts, None, None, old, new, cause)

    def close_if_all_ready(ts, seq):
        if status in _OPEN and orders and all(o.status == "ready" for o in orders.values()):
            move_session(seq, ts, "closed", "all_ready")

    def session_due():
        return clock + idle_us if status in _OPEN and clock is not None else None

    def run_deadlines(until):
        while True:
            # The earliest deadline; at the same moment orders go before the session, the smaller id first.
            when = oid = None
            for other, o in orders.items():
                if o.status in _WAITING:
                    due = o.placed + o.prep * MINUTE_US
                    if when is None or due < when or (due == when and other < oid):
                        when, oid = due, other
            idle = session_due()
            if idle is not None and (when is None or idle < when):
                when, oid = idle, None
            if when is None or when > until:
                return
            if oid is None:
                move_session(None, when, "closed", "expired")
            else:
                o = orders[oid]
                old, o.status, o.prep = o.status, "ready", 0
                emit(None, when, oid, o, old, "ready", "auto_ready")
                close_if_all_ready(when, None)

    for seq, ts, kind, session_id, table_number, oid, user_id, requested, prep in events:
        run_deadlines(ts)
        if kind == "session_started":
            if status is None:
                own, table, clock = session_id, table_number, ts
                move_session(seq, ts, "active", "created")
        elif kind == "order_placed":
            if oid is None or oid in orders:
                continue
            if own is None:
                own = session_id
            orders[oid] = o = _Order("pending", prep or default_prep, ts, user_id)
            emit(seq, ts, oid, o, None, "pending", "created")
            if status in _OPEN:
                if status != "ordered":
                    move_session(seq, ts, "ordered", "checkout")
                clock = ts
        elif kind == "status_update":
            o = orders.get(oid)
            if o is None or requested not in ORDER_STATUSES:
                continue
            if o.status == "ready" and requested not in ("ready", "closed"):
                continue
            old, o.status = o.status, requested
            if requested == "ready":
                o.prep = 0
            elif requested == "pending" and o.prep == 0:
                o.prep = default_prep
            emit(seq, ts, oid, o, old, requested, "manual")
            close_if_all_ready(ts, seq)
        elif kind == "close_requested":
            if status in _OPEN and all(o.status == "ready" for o in orders.values()):
                move_session(seq, ts, "closed", "manual")
    run_deadlines(now_us)

    for oid, o in orders.items():
        due = o.placed + o.prep * MINUTE_US if o.status in _WAITING else None
        out.append(("state", key, None, None, own, oid, o.user, table, None, o.status, None, o.prep, due))
    if status is not None:
        out.append(("state", key, None, clock, own, None, None, table, None, status, None, None, session_due()))
    # The sitting's first event: no event of this sitting is older, so a replay may start reading there.
    out.append(("span", key, None, events[0][1], own, None, None, None, None, None, None, None, None))


_EVENT = ("seq", "ts_us", "kind", "session_id", "table_number", "order_id", "user_id", "requested", "preparation_time")
_ARROW = {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32()}
_OUT = pa.schema([(name, _ARROW[kind]) for name, kind in (f.split(" ") for f in REPLAY_SCHEMA.split(", "))])


def _values(column: pa.Array) -> list:
    """The column as Python values, several times faster than ``to_pylist``."""
    return column.to_pandas(integer_object_nulls=True).tolist()


def _rows(out: list[tuple]) -> pa.RecordBatch:
    columns = zip(*out) if out else [()] * len(_OUT)
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, _OUT.types)], schema=_OUT)


def replay_sittings(keyed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Replay each sitting's events up to its ``now_us`` column; change and state rows (REPLAY_SCHEMA).

    Sittings arrive whole, sorted by (key, ts, seq); one
    Python pass per Arrow batch walks many sittings, and only the events of the
    sitting it is in are held.
    """
    # A window, unlike repartition, obliges Spark to keep a key's rows in one task, in this order.
    path = Window.partitionBy("key").orderBy("ts_us", "seq")
    ordered = keyed.withColumn("place", F.row_number().over(path))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, events, now = None, [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            out: list[tuple] = []
            keys = batch.column("key")
            starts = np.flatnonzero(pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False)) + 1
            starts = [0, *starts.tolist()]
            rows = list(zip(*(_values(batch.column(c)) for c in _EVENT)))
            found = zip(keys.take(pa.array(starts)).to_pylist(), batch.column("now_us").take(pa.array(starts)).to_pylist())
            for (own, clock), start, end in zip(found, starts, [*starts[1:], len(rows)]):
                if own != key:
                    if events:
                        _replay_sitting(key, events, now, rules, out)
                    key, events, now = own, [], clock
                events += rows[start:end]
            yield _rows(out)
        if events:
            out = []
            _replay_sitting(key, events, now, rules, out)
            yield _rows(out)

    return ordered.mapInArrow(run, REPLAY_SCHEMA)


def log_clock(events: DataFrame) -> DataFrame:
    """One row: ``now_us``, the latest event time of the log in microseconds (ticks included)."""
    return events.agg(F.max(to_micros("ts")).alias("now_us"))


def replay_log(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Replay the whole event log (one row per seq) up to its last event."""
    distinct = events.dropDuplicates(["seq"])
    keyed = keyed_events(distinct).crossJoin(F.broadcast(log_clock(distinct)))
    return replay_sittings(keyed, rules)


def changes_view(replayed: DataFrame) -> DataFrame:
    """Change rows in the change-log shape: seq, ts, session_id, order_id, user_id, statuses, cause."""
    return replayed.filter(F.col("record") == "change").select(
        "seq",
        from_micros("ts_us").alias("ts"),
        "session_id",
        "order_id",
        "user_id",
        "old_status",
        "new_status",
        "cause",
    )


def ready_times(replayed: DataFrame) -> DataFrame:
    """Per order placed in the log: when it was placed, when it first became ready, and its prep estimate.

    minutes_to_ready is whole minutes from placement to the first change to
    ready (manual or automatic), NULL while never ready; late tells whether
    that exceeded the prep minutes the order was placed with.
    """
    changes = replayed.filter((F.col("record") == "change") & F.col("order_id").isNotNull())
    # One pass over the changes: joining placements to ready times would replay the log for each.
    created = F.when(F.col("cause") == "created", F.struct("ts_us", "session_id", "prep"))
    ready = F.when(F.col("new_status") == "ready", F.struct("ts_us", "cause"))
    orders = changes.groupBy("order_id").agg(F.min(created).alias("_c"), F.min(ready).alias("_r")).filter(F.col("_c").isNotNull())
    orders = orders.select("order_id", "_c.session_id", F.col("_c.ts_us").alias("_placed"), F.col("_c.prep").alias("prep"), "_r")
    minutes = F.floor((F.col("_r.ts_us") - F.col("_placed")) / F.lit(MINUTE_US)).cast("bigint")
    return orders.select(
        "order_id",
        "session_id",
        from_micros("_placed").alias("placed_at"),
        from_micros(F.col("_r.ts_us")).alias("ready_at"),
        F.col("_r.cause").alias("ready_by"),
        F.col("prep").cast("int").alias("prep"),
        minutes.alias("minutes_to_ready"),
        (minutes > F.col("prep")).alias("late"),
    )
