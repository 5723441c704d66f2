"""Correcting a stored snapshot from the whole event log.

A live stream may miss events that reach it too late, and a snapshot keeps what it missed.  The log is
replayed as a whole, and orders and sessions whose stored state differs from the replayed one are
corrected; those the snapshot lacks are added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from miseplace.functions.checkpoints import written
from miseplace.functions.expressions import is_in
from miseplace.functions.rules import DEFAULT_RULES, OPEN_SESSION_STATUSES, ORDER_STATUSES, Rules
from miseplace.operators.change import Change
from miseplace.sources.tables import Tables, distinct_seq, of_kind
from miseplace.streaming.replay import from_micros, replay_log

#: Session statuses that the lifecycle sets; stored ones outside these lists were set by other means and stay.
SESSION_STATUSES = (*OPEN_SESSION_STATUSES, "closed")


def _verdict(stored: str, statuses: tuple[str, ...]) -> F.Column:
    """added, corrected, kept (the same) or foreign (a status that the lifecycle doesn't set)."""
    known = F.col(stored).isNull() | is_in(stored, statuses)
    return (
        F.when(F.col("_missing"), "added")
        .when(~known, "foreign")
        .when(F.col(stored).eqNullSafe(F.col("status")), "kept")
        .otherwise("corrected")
    )


def _orders(t: Tables, replayed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replayed orders with their verdict, and the corrected order table."""
    states = replayed.filter((F.col("record") == "state") & F.col("order_id").isNotNull())
    states = states.select("order_id", "session_id", "table_number", "user_id", F.col("new_status").alias("status"), "prep")
    stored = t.meal_orders.select("order_id", F.col("status").alias("stored_status"), F.lit(False).alias("_missing"))
    checked = states.join(stored, "order_id", "left").withColumn("_missing", F.coalesce("_missing", F.lit(True)))
    checked = checked.withColumn("repair", _verdict("stored_status", ORDER_STATUSES))

    fixes = checked.filter(F.col("repair") == "corrected").select("order_id", F.col("status").alias("_s"), F.col("prep").alias("_p"))
    hit = F.col("_s").isNotNull()
    orders = t.meal_orders.join(fixes, "order_id", "left").withColumns(
        {
            "status": F.coalesce("_s", "status"),
            "preparation_time": F.when(hit, F.col("_p")).otherwise(F.col("preparation_time")),
            # Customers still have to be told of a status that was missed.
            "notified": F.when(F.col("_s") == "preparing", False).otherwise(F.col("notified")),
            "ready_notified": F.when(F.col("_s") == "ready", False).otherwise(F.col("ready_notified")),
        }
    )
    placed = distinct_seq(of_kind(t.order_events, "order_placed")).groupBy("order_id")
    placed = placed.agg(F.min(F.struct("ts", "seq", "total_amount")).alias("_e"))
    new = checked.filter(F.col("repair") == "added").join(placed, "order_id")
    new = new.select(
        "order_id",
        "user_id",
        F.lit(None).cast("bigint").alias("cart_id"),
        F.col("_e.ts").alias("timestamp"),
        F.col("prep").alias("preparation_time"),
        "status",
        F.col("_e.total_amount").alias("total_amount"),
        "session_id",
        F.lit(False).alias("notified"),
        F.lit(False).alias("ready_notified"),
    )
    columns = t.meal_orders.columns
    return checked, orders.select(*columns).unionByName(new.select(*columns))


def _sessions(t: Tables, replayed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replayed sessions with their verdict, and the corrected session table."""
    own = replayed.filter(F.col("order_id").isNull())
    states = own.filter(F.col("record") == "state").select("session_id", "table_number", F.col("new_status").alias("status"))
    moments = own.filter(F.col("record") == "change").groupBy("session_id").agg(
        F.min(F.when(F.col("cause") == "created", F.col("ts_us"))).alias("_opened"),
        F.max(F.when(F.col("new_status") == "closed", F.col("ts_us"))).alias("_closed"),
    )
    stored = t.table_sessions.select("session_id", F.col("status").alias("stored_status"), F.lit(False).alias("_missing"))
    checked = states.join(moments, "session_id").join(stored, "session_id", "left")
    checked = checked.withColumn("_missing", F.coalesce("_missing", F.lit(True)))
    checked = checked.withColumn("repair", _verdict("stored_status", SESSION_STATUSES))

    fixes = checked.filter(F.col("repair") == "corrected").select("session_id", F.col("status").alias("_s"), from_micros("_closed").alias("_c"))
    hit = F.col("_s").isNotNull()
    sessions = t.table_sessions.join(fixes, "session_id", "left").withColumns(
        {"status": F.coalesce("_s", "status"), "closed_at": F.when(hit, F.col("_c")).otherwise(F.col("closed_at"))}
    )
    new = checked.filter(F.col("repair") == "added").select(
        "session_id",
        "table_number",
        "status",
        from_micros("_opened").alias("created_at"),
        from_micros("_closed").alias("closed_at"),
        F.lit(None).cast("timestamp_ntz").alias("updated_at"),
    )
    columns = t.table_sessions.columns
    return checked, sessions.select(*columns).unionByName(new.select(*columns))


def repair_snapshot(t: Tables, rules: Rules = DEFAULT_RULES) -> Change:
    """The snapshot with its orders and sessions corrected to what the whole event log leads to.

    One result row per order and session of the log: its replayed state, the status that was stored, and
    ``repair``: kept, corrected, added, or foreign (a stored status that the lifecycle never sets stays).
    """
    replayed = written(replay_log(t.order_events, rules))
    orders, new_orders = _orders(t, replayed)
    sessions, new_sessions = _sessions(t, replayed)
    result = orders.select(
        F.lit("order").alias("entity"), F.col("order_id").alias("id"), "session_id", "table_number", "user_id", "status", "prep", "stored_status", "repair"
    ).unionByName(
        sessions.select(
            F.lit("session").alias("entity"),
            F.col("session_id").alias("id"),
            "session_id",
            "table_number",
            F.lit(None).cast("bigint").alias("user_id"),
            "status",
            F.lit(None).cast("int").alias("prep"),
            "stored_status",
            "repair",
        )
    )
    return Change(result=result, tables={"meal_orders": new_orders, "table_sessions": new_sessions})
