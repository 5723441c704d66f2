"""Order and session lifecycle: status updates, auto-ready, auto-close, expiry.

Status updates depend on their path: a refused update must not affect the
next one, and an order that is ready may only move to ready or closed.  So
each order's updates are folded in (ts, seq) order with ``aggregate`` over
the sorted list of that order's updates (a short list: the moves of one
order).  The fold also keeps a log of every update with the status before
and after, which drives session auto-close: a session closes at the first
accepted update after which all its orders are ready, found with a running
count of ready orders per session.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from miseplace.functions.expressions import add_minutes, is_in, norm, prep_minutes, ts_lit
from miseplace.functions.rules import DEFAULT_AS_OF, DEFAULT_RULES, OPEN_SESSION_STATUSES, ORDER_STATUSES, Rules
from miseplace.functions.checkpoints import materialize
from miseplace.operators.change import Change
from miseplace.operators.service import board_orders, pending_notifications, timer_columns
from miseplace.operators.table_starts import accepted_starts
from miseplace.sources.tables import Tables, distinct_seq, of_kind

_LOG_T = "array<struct<seq:bigint,ts:timestamp_ntz,old_status:string,new_status:string,ok:boolean>>"


def status_step(
    status: Column, prep: Column, notified: Column, ready_notified: Column, requested: Column, rules: Rules = DEFAULT_RULES
) -> dict[str, Column]:
    """One status update applied to an order: whether it is accepted, and the fields after it."""
    valid = is_in(requested, ORDER_STATUSES)
    from_ready = F.coalesce(status == "ready", F.lit(False))
    ok = valid & (~from_ready | requested.isin("ready", "closed"))
    return {
        "ok": ok,
        "status": F.when(ok, requested).otherwise(status),
        "prep": F.when(ok & (requested == "ready"), F.lit(0))
        .when(ok & (requested == "pending") & (prep == 0), F.lit(rules.default_prep_minutes))
        .otherwise(prep),
        "notified": F.when(ok & (requested == "preparing"), F.lit(False)).otherwise(notified),
        "ready_notified": F.when(ok & (requested == "ready"), F.lit(False)).otherwise(ready_notified),
    }


def status_updates(t: Tables) -> DataFrame:
    """Distinct status_update events with the requested status normalised."""
    return distinct_seq(of_kind(t.order_events, "status_update")).select(
        "seq", "ts", "order_id", norm("status").alias("requested")
    )


def fold_status_updates(orders: DataFrame, updates: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Apply each order's updates in (ts, seq) order; one row per known order named by an update.

    Columns: the order's columns after the updates, plus ``accepted``,
    ``rejected`` and ``_log`` (every update with the status before and after).
    """
    per_order = updates.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.sort_array(F.collect_list(F.struct("ts", "seq", "requested"))).alias("_ups")
    )
    start = F.struct(
        F.col("status").alias("status"),
        F.col("preparation_time").cast("int").alias("prep"),
        F.col("notified").alias("notified"),
        F.col("ready_notified").alias("ready_notified"),
        F.lit(0).cast("bigint").alias("accepted"),
        F.lit(0).cast("bigint").alias("rejected"),
        F.array().cast(_LOG_T).alias("log"),
    )

    def merge(acc: Column, u: Column) -> Column:
        s = status_step(acc["status"], acc["prep"], acc["notified"], acc["ready_notified"], u["requested"], rules)
        entry = F.struct(
            u["seq"].alias("seq"),
            u["ts"].alias("ts"),
            acc["status"].alias("old_status"),
            s["status"].alias("new_status"),
            s["ok"].alias("ok"),
        )
        return F.struct(
            s["status"].alias("status"),
            s["prep"].cast("int").alias("prep"),
            s["notified"].alias("notified"),
            s["ready_notified"].alias("ready_notified"),
            (acc["accepted"] + F.when(s["ok"], 1).otherwise(0)).cast("bigint").alias("accepted"),
            (acc["rejected"] + F.when(s["ok"], 0).otherwise(1)).cast("bigint").alias("rejected"),
            F.array_append(acc["log"], entry).alias("log"),
        )

    folded = orders.join(per_order, "order_id").withColumn("_end", F.aggregate("_ups", start, merge))
    return folded.withColumns(
        {
            "_old_status": F.col("status"),
            "status": F.col("_end.status"),
            "preparation_time": F.col("_end.prep"),
            "notified": F.col("_end.notified"),
            "ready_notified": F.col("_end.ready_notified"),
            "accepted": F.col("_end.accepted"),
            "rejected": F.col("_end.rejected"),
            "_log": F.col("_end.log"),
        }
    ).drop("_ups", "_end")


def _apply_to_orders(orders: DataFrame, folded: DataFrame) -> DataFrame:
    """The order table with folded orders replaced."""
    cols = orders.columns
    changed = folded.select(*cols)
    return orders.join(changed.select("order_id"), "order_id", "left_anti").unionByName(changed)


def accepted_changes(t: Tables, folded: DataFrame) -> DataFrame:
    """One change row per accepted update: seq, ts, session_id, order_id, user_id, old and new status."""
    return (
        folded.select("order_id", "user_id", "session_id", F.explode("_log").alias("u"))
        .filter(F.col("u.ok"))
        .select(
            F.col("u.seq").alias("seq"),
            F.col("u.ts").alias("ts"),
            "session_id",
            "order_id",
            "user_id",
            F.col("u.old_status").alias("old_status"),
            F.col("u.new_status").alias("new_status"),
            F.lit("manual").alias("cause"),
        )
    )


def apply_status_updates(t: Tables, rules: Rules = DEFAULT_RULES) -> Change:
    """Staff status updates applied in event-time order with the kitchen's transition rules."""
    # The new orders, the change log and the session closes all derive from the fold: compute it once.
    folded = materialize(fold_status_updates(t.meal_orders, status_updates(t), rules))
    result = folded.select(
        "order_id", "status", "preparation_time", "notified", "ready_notified", "accepted", "rejected"
    )
    changes = accepted_changes(t, folded)
    closes = sessions_closed_by(t, changes)
    return Change(
        result=result,
        tables={"meal_orders": _apply_to_orders(t.meal_orders, folded), "table_sessions": close_sessions(t, closes)},
        extras={"changes": changes},
    )


def sessions_closed_by(t: Tables, changes: DataFrame) -> DataFrame:
    """Sessions that close at the first accepted update after which all their orders are ready.

    ``changes`` holds accepted updates (seq, ts, session_id, old_status,
    new_status).  Per session, a running count of ready orders starts from the
    snapshot; the first update where it equals the session's order count
    closes it, with closed_at = that update's ts.
    """
    open_sessions = t.table_sessions.filter(F.col("status").isin(*OPEN_SESSION_STATUSES)).select("session_id")
    counts = t.meal_orders.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("status") == "ready").alias("_ready0")
    )
    delta = F.when(F.col("new_status") == "ready", 1).otherwise(0) - F.when(
        F.coalesce(F.col("old_status") == "ready", F.lit(False)), 1
    ).otherwise(0)
    moves = (
        changes.filter(F.col("session_id").isNotNull())
        .join(open_sessions, "session_id", "left_semi")
        .join(counts, "session_id")
        .withColumn("_d", delta)
    )
    # One session's updates are the moves of one sitting's orders: a short, bounded path.
    path = Window.partitionBy("session_id").orderBy("ts", "seq").rowsBetween(Window.unboundedPreceding, 0)
    moves = moves.withColumn("_ready", F.col("_ready0") + F.sum("_d").over(path))
    return (
        moves.filter(F.col("_ready") == F.col("_n"))
        .groupBy("session_id")
        .agg(F.min(F.struct("ts", "seq"))["ts"].alias("closed_at"))
    )


def close_sessions(t: Tables, closes: DataFrame, keep_closed_at: bool = False) -> DataFrame:
    """The session table with the given sessions closed (closed_at set unless kept)."""
    c = closes.select("session_id", F.col("closed_at").alias("_closed_at"), F.lit(True).alias("_hit"))
    out = t.table_sessions.join(c, "session_id", "left").withColumn(
        "status", F.when(F.col("_hit"), F.lit("closed")).otherwise(F.col("status"))
    )
    if not keep_closed_at:
        out = out.withColumn("closed_at", F.when(F.col("_hit"), F.col("_closed_at")).otherwise(F.col("closed_at")))
    return out.select(*t.table_sessions.columns)


def close_sessions_on_ready(t: Tables, rules: Rules = DEFAULT_RULES) -> Change:
    """Sessions closed by replaying status updates: at the first moment all their orders are ready."""
    folded = fold_status_updates(t.meal_orders, status_updates(t), rules)
    closes = sessions_closed_by(t, accepted_changes(t, folded))
    return Change(result=closes, tables={"table_sessions": close_sessions(t, closes)})


def overdue(as_of: dt.datetime, rules: Rules = DEFAULT_RULES) -> Column:
    now = ts_lit(as_of)
    return (
        is_in("status", ("pending", "preparing"))
        & F.col("timestamp").isNotNull()
        & (add_minutes("timestamp", prep_minutes("preparation_time", rules)) <= now)
    )


def _auto_ready(t: Tables, as_of: dt.datetime, rules: Rules) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Overdue orders made ready; returns (new orders, changed order ids with session, sessions closed)."""
    late = F.coalesce(overdue(as_of, rules), F.lit(False))
    orders = t.meal_orders.withColumn("_late", late)
    changed = orders.filter("_late").select("order_id", "session_id")
    new_orders = orders.withColumns(
        {
            "status": F.when(F.col("_late"), F.lit("ready")).otherwise(F.col("status")),
            "preparation_time": F.when(F.col("_late"), F.lit(0)).otherwise(F.col("preparation_time")),
            "ready_notified": F.when(F.col("_late"), F.lit(False)).otherwise(F.col("ready_notified")),
        }
    ).drop("_late")
    touched = changed.filter(F.col("session_id").isNotNull()).select("session_id").distinct()
    all_ready = new_orders.join(touched, "session_id", "left_semi").groupBy("session_id").agg(
        F.bool_and(F.coalesce(F.col("status") == "ready", F.lit(False))).alias("_all")
    )
    closes = (
        t.table_sessions.filter(F.col("status").isin(*OPEN_SESSION_STATUSES))
        .join(all_ready.filter("_all"), "session_id", "left_semi")
        .select("session_id", ts_lit(as_of).alias("closed_at"))
    )
    return new_orders, changed, closes


def auto_ready_orders(t: Tables, as_of: dt.datetime = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES) -> Change:
    """Mark overdue orders ready at as_of, then close open sessions whose orders are all ready."""
    new_orders, changed, closes = _auto_ready(t, as_of, rules)
    result = changed.select(
        F.lit("order").alias("kind"),
        F.col("order_id").alias("id"),
        F.lit("ready").alias("new_status"),
        F.lit(None).cast("timestamp_ntz").alias("closed_at"),
    ).unionByName(
        closes.select(F.lit("session").alias("kind"), F.col("session_id").alias("id"), F.lit("closed").alias("new_status"), "closed_at")
    )
    return Change(
        result=result,
        tables={"meal_orders": new_orders, "table_sessions": close_sessions(t, closes)},
        extras={"changes": result},
    )


def expire_idle_sessions(t: Tables, as_of: dt.datetime = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES) -> Change:
    """Close open sessions idle for the timeout since they started or last checked out."""
    now = ts_lit(as_of)
    cutoff = F.timestamp_add("MINUTE", F.lit(-rules.idle_timeout_minutes), now)
    idle = is_in("status", OPEN_SESSION_STATUSES) & F.coalesce(
        F.coalesce(F.col("updated_at"), F.col("created_at")) <= cutoff, F.lit(False)
    )
    expired = t.table_sessions.filter(idle).select("session_id", "table_number", now.alias("closed_at"))
    return Change(result=expired, tables={"table_sessions": close_sessions(t, expired)})


def start_table_sessions(t: Tables, rules: Rules = DEFAULT_RULES) -> Change:
    """Open an active session per start request unless an earlier one is still active at the table.

    The log starts with no session active.  A session is active until it orders, is asked to close or
    has been idle for the timeout.  Accepted sessions that the table lacks are added to it.
    """
    events = distinct_seq(of_kind(t.order_events, "session_started", "order_placed", "close_requested"))
    reqs = events.filter(F.col("kind") == "session_started").select("seq", "ts", "table_number", "session_id")
    ends = events.filter((F.col("kind") != "session_started") & F.col("session_id").isNotNull()).select("session_id", "ts", "seq")
    free = accepted_starts(reqs.filter(F.col("table_number").isNotNull()), ends, rules.idle_timeout_minutes)
    checked = reqs.join(free.withColumn("accepted", F.lit(True)), "seq", "left").withColumn(
        "accepted", F.coalesce("accepted", F.lit(False))
    )
    reason = F.when(F.col("table_number").isNull(), "no_table").when(~F.col("accepted"), "table_active")
    checked = checked.withColumn("reason", reason)
    result = checked.select("seq", "table_number", "accepted", "reason")
    top = t.table_sessions.agg(F.coalesce(F.max("session_id"), F.lit(0)).alias("_top"))
    opened = checked.filter("accepted").crossJoin(F.broadcast(top)).withColumn(
        "session_id", F.coalesce("session_id", F.col("_top") + F.col("seq"))
    )
    # A session started twice is added once, with its first start.
    opened = opened.join(t.table_sessions.select("session_id"), "session_id", "left_anti")
    opened = opened.groupBy("session_id").agg(F.min(F.struct("ts", "seq", "table_number")).alias("_start"))
    new = opened.select(
        "session_id",
        F.col("_start.table_number").cast("int").alias("table_number"),
        F.lit("active").alias("status"),
        F.col("_start.ts").alias("created_at"),
        F.lit(None).cast("timestamp_ntz").alias("closed_at"),
        F.lit(None).cast("timestamp_ntz").alias("updated_at"),
    )
    rejects = checked.filter(~F.col("accepted")).select("seq", "table_number", "reason")
    return Change(result=result, appends={"table_sessions": new}, rejects=rejects)


def close_table_sessions(t: Tables) -> Change:
    """Close sessions on staff request unless an order of the session is not ready."""
    reqs = distinct_seq(of_kind(t.order_events, "close_requested")).select("seq", "session_id")
    known = t.table_sessions.select("session_id", F.lit(True).alias("_known"))
    blocking = (
        t.meal_orders.filter(~F.coalesce(F.col("status") == "ready", F.lit(False)))
        .select("session_id")
        .distinct()
        .withColumn("_blocked", F.lit(True))
    )
    checked = reqs.join(known, "session_id", "left").join(blocking, "session_id", "left")
    reason = F.when(F.col("_known").isNull(), "unknown_session").when(F.col("_blocked"), "open_orders")
    checked = checked.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    result = checked.select("seq", "session_id", "accepted", "reason")
    closes = checked.filter("accepted").select("session_id", F.lit(None).cast("timestamp_ntz").alias("closed_at")).distinct()
    rejects = checked.filter(~F.col("accepted")).select("seq", "session_id", "reason")
    return Change(
        result=result, tables={"table_sessions": close_sessions(t, closes, keep_closed_at=True)}, rejects=rejects
    )


def ack_notifications(t: Tables, rules: Rules = DEFAULT_RULES) -> Change:
    """Mark the notifications pending_notifications delivers, so no order is announced twice."""
    delivered = pending_notifications(t, rules=rules).select("order_id", "status")
    ready_like = F.col("status").isin("ready", "closed")
    flags = delivered.select(
        "order_id",
        F.when(ready_like, F.lit(None)).otherwise(F.lit(True)).cast("boolean").alias("_n"),
        F.when(ready_like, F.lit(True)).otherwise(F.lit(None)).cast("boolean").alias("_rn"),
    )
    orders = t.meal_orders.join(flags, "order_id", "left").withColumns(
        {
            "notified": F.coalesce(F.col("_n"), F.col("notified")),
            "ready_notified": F.coalesce(F.col("_rn"), F.col("ready_notified")),
        }
    )
    result = orders.join(flags.select("order_id"), "order_id", "left_semi").select("order_id", "notified", "ready_notified")
    return Change(result=result, tables={"meal_orders": orders.select(*t.meal_orders.columns)})


def staff_dashboard_refresh(t: Tables, as_of: dt.datetime = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES) -> Change:
    """One dashboard cycle: auto-ready, auto-close, then the board's timers, counts and sessions."""
    from miseplace.operators.service import board_stats, session_order_counts

    new_orders, _, closes = _auto_ready(t, as_of, rules)
    sessions = close_sessions(t, closes)
    after = t.replace(meal_orders=new_orders, table_sessions=sessions)
    board = board_orders(new_orders).withColumns(timer_columns(as_of, rules)).select(
        "order_id", "status", "prep", "wait_minutes", "remaining_minutes"
    )
    return Change(
        result=board,
        tables={"meal_orders": new_orders, "table_sessions": sessions},
        extras={"board_counts": board_stats(after), "sessions": session_order_counts(after)},
    )


def board_changes(t: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Orders new on, removed from, or changed on the board after a batch of status updates.

    Only orders named by an update can change, so only those are compared.
    """
    folded = fold_status_updates(t.meal_orders, status_updates(t), rules)

    def on_board(c: str) -> Column:
        return F.when(is_in(c, ORDER_STATUSES), F.col(c))

    both = folded.select("order_id", on_board("_old_status").alias("old_status"), on_board("status").alias("new_status"))
    change = (
        F.when(F.col("old_status").isNull() & F.col("new_status").isNotNull(), "new")
        .when(F.col("new_status").isNull() & F.col("old_status").isNotNull(), "removed")
        .when(F.col("old_status") != F.col("new_status"), "status")
    )
    return both.withColumn("change", change).filter(F.col("change").isNotNull()).select(
        "order_id", "change", "old_status", "new_status"
    )


# ---------------------------------------------------------------- result SQL (DuckDB)

_N = "lower(trim({}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))"
_AS_OF = "TIMESTAMP '2024-02-15 12:00:00'"

AUTO_READY_ORDERS_SQL = f"""
WITH o AS (SELECT * REPLACE ({_N.format('status')} AS status) FROM meal_orders),
late AS (SELECT order_id, session_id FROM o
         WHERE status IN ('pending', 'preparing') AND "timestamp" IS NOT NULL
           AND "timestamp" + to_minutes(CASE WHEN preparation_time IS NULL OR preparation_time = 0 THEN 10 ELSE preparation_time END) <= {_AS_OF}),
after AS (SELECT order_id, session_id, CASE WHEN order_id IN (SELECT order_id FROM late) THEN 'ready' ELSE status END AS status FROM o),
closes AS (SELECT s.session_id FROM table_sessions s
           WHERE {_N.format('s.status')} IN ('active', 'ordered')
             AND s.session_id IN (SELECT session_id FROM late WHERE session_id IS NOT NULL)
             AND NOT EXISTS (SELECT 1 FROM after a WHERE a.session_id = s.session_id AND a.status IS DISTINCT FROM 'ready'))
SELECT 'order' AS kind, order_id AS id, 'ready' AS new_status, CAST(NULL AS TIMESTAMP) AS closed_at FROM late
UNION ALL SELECT 'session', session_id, 'closed', {_AS_OF} FROM closes
"""

EXPIRE_IDLE_SESSIONS_SQL = f"""
SELECT session_id, table_number, {_AS_OF} AS closed_at FROM table_sessions
WHERE {_N.format('status')} IN ('active', 'ordered') AND coalesce(updated_at, created_at) <= {_AS_OF} - INTERVAL 20 MINUTE
"""

CLOSE_TABLE_SESSIONS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (seq) seq, session_id FROM order_events WHERE kind = 'close_requested')
SELECT seq, session_id,
       coalesce(session_id IN (SELECT session_id FROM table_sessions), false)
       AND NOT EXISTS (SELECT 1 FROM meal_orders o WHERE o.session_id = r.session_id
                       AND {_N.format('o.status')} IS DISTINCT FROM 'ready') AS accepted,
       CASE WHEN session_id IS NULL OR session_id NOT IN (SELECT session_id FROM table_sessions) THEN 'unknown_session'
            WHEN EXISTS (SELECT 1 FROM meal_orders o WHERE o.session_id = r.session_id
                         AND {_N.format('o.status')} IS DISTINCT FROM 'ready') THEN 'open_orders' END AS reason
FROM r
"""

ACK_NOTIFICATIONS_SQL = f"""
WITH o AS (SELECT * REPLACE ({_N.format('status')} AS status) FROM meal_orders),
has_items AS (SELECT DISTINCT d.order_id FROM order_details d JOIN menu_items m USING (item_id)),
cand AS (SELECT o.* FROM o JOIN has_items USING (order_id)
         WHERE (o.status IN ('pending', 'preparing') AND o.notified = false)
            OR (o.status IN ('ready', 'closed') AND o.ready_notified = false)),
top5 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY "timestamp" DESC NULLS LAST, order_id DESC) AS pos
                        FROM cand) WHERE pos <= 5)
SELECT order_id,
       CASE WHEN status IN ('ready', 'closed') THEN notified ELSE true END AS notified,
       CASE WHEN status IN ('ready', 'closed') THEN true ELSE ready_notified END AS ready_notified
FROM top5
"""
