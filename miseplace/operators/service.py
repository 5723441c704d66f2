"""Operational views for staff and customers: kitchen board, timers, sessions, history.

These are pure reads: unlike the live app, reading the board never changes
orders.  The dashboard cycle that does change them lives in ``lifecycle``.

Nested results (lines of an order, orders of a session) are collected per
order or per session, groups whose size is bounded by one sitting; positions
within users, items or the whole table go through ``positions`` so that a hot
user never lands in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from miseplace.functions.expressions import (
    MONEY,
    add_minutes,
    floor_minutes,
    is_in,
    prep_minutes,
    strip_space,
    sum_money,
    title_case,
    ts_lit,
)
from miseplace.functions.rules import (
    DEFAULT_AS_OF,
    DEFAULT_RULES,
    OPEN_SESSION_STATUSES,
    ORDER_STATUSES,
    STATUS_MESSAGES,
    Rules,
)
from miseplace.functions.scale import positions
from miseplace.operators.listing import filter_status
from miseplace.sources.tables import Tables, distinct_seq, of_kind

ACTIVE_HISTORY = ("pending", "preparing")
PAST_HISTORY = ("ready", "completed", "cancelled")


def board_orders(orders: DataFrame) -> DataFrame:
    """Orders shown on the kitchen board: the four statuses the kitchen writes."""
    return orders.filter(F.col("status").isin(*ORDER_STATUSES))


def timer_columns(as_of: dt.datetime, rules: Rules = DEFAULT_RULES) -> dict:
    """prep, wait_minutes, remaining_minutes and overdue of an order at as_of."""
    now = ts_lit(as_of)
    prep = prep_minutes("preparation_time", rules)
    wait = F.when(
        F.col("timestamp").isNull(), F.lit(0).cast("bigint")
    ).otherwise(F.greatest(floor_minutes("timestamp", now), F.lit(0).cast("bigint")))
    overdue = (
        is_in("status", ("pending", "preparing"))
        & F.col("timestamp").isNotNull()
        & (add_minutes("timestamp", prep) <= now)
    )
    return {
        "prep": prep,
        "wait_minutes": wait,
        "remaining_minutes": F.greatest(prep - wait, F.lit(0).cast("bigint")).cast("bigint"),
        "overdue": F.coalesce(overdue, F.lit(False)),
    }


def order_timers(t: Tables, as_of: dt.datetime = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each order's prep minutes, minutes waited, minutes left and whether it is overdue."""
    return t.meal_orders.withColumns(timer_columns(as_of, rules)).select(
        "order_id", "prep", "wait_minutes", "remaining_minutes", "overdue"
    )


def one_payment_per_order(payments: DataFrame) -> DataFrame:
    """The payment of each order (lowest payment_id if the unique key is broken)."""
    first = F.min(F.struct("payment_id", "payment_method", "payment_status"))
    return (
        payments.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(first.alias("_p"))
        .select("order_id", "_p.payment_method", "_p.payment_status")
    )


def kitchen_order_lines(t: Tables) -> DataFrame:
    """Board orders flattened to one row per line with customer, table, payment and item."""
    orders = board_orders(t.meal_orders).select(
        "order_id", "user_id", "session_id", "status", "timestamp", "total_amount"
    )
    lines = t.order_details.join(t.menu().select("item_id", F.col("name").alias("item_name")), "item_id", "left")
    return (
        orders.join(one_payment_per_order(t.raw("payments")), "order_id", "left")
        .join(lines, "order_id", "left")
        .join(t.app_users.select("user_id", "username"), "user_id", "left")
        .join(t.table_sessions.select("session_id", "table_number"), "session_id", "left")
        .select(
            "order_id",
            "order_item_id",
            "status",
            "timestamp",
            "total_amount",
            "username",
            "table_number",
            "payment_method",
            "payment_status",
            "item_id",
            "item_name",
            "quantity",
            "customization_note",
        )
    )


def _board_lines(t: Tables) -> DataFrame:
    """Per order: its lines with a non-empty item name, in order_item_id order."""
    named = t.menu().select("item_id", "name").filter(F.col("name") != "")
    line = F.struct(
        F.col("order_item_id"),
        F.concat(F.col("quantity").cast("string"), F.lit("x "), F.col("name")).alias("item"),
        F.coalesce(strip_space("customization_note"), F.lit("")).alias("note"),
    )
    return (
        t.order_details.join(named, "item_id")
        .groupBy("order_id")
        .agg(F.sort_array(F.collect_list(line)).alias("_lines"))
        .select("order_id", F.transform("_lines", lambda l: F.struct(l["item"].alias("item"), l["note"].alias("note"))).alias("lines"))
    )


def order_board(t: Tables, as_of: dt.datetime = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Kitchen board: one row per board order with customer, table, payment label, timers and lines."""
    orders = board_orders(t.meal_orders)
    users = t.app_users.select("user_id", "username")
    name = F.when(F.coalesce(F.col("username"), F.lit("")) == "", F.concat(F.lit("Customer #"), F.col("user_id").cast("string"))).otherwise(F.col("username"))
    method = F.when(F.coalesce(F.col("payment_method"), F.lit("")) == "", F.lit("unknown")).otherwise(F.col("payment_method"))
    pstatus = F.when(F.coalesce(F.col("payment_status"), F.lit("")) == "", F.lit("pending")).otherwise(F.col("payment_status"))
    label = F.concat(F.upper(method), F.lit(" - "), title_case(pstatus))
    lines_t = "array<struct<item:string,note:string>>"
    return (
        orders.join(users, "user_id", "left")
        .join(t.table_sessions.select("session_id", "table_number"), "session_id", "left")
        .join(one_payment_per_order(t.raw("payments")), "order_id", "left")
        .join(_board_lines(t), "order_id", "left")
        .withColumns(timer_columns(as_of, rules))
        .withColumn("lines", F.coalesce(F.col("lines"), F.array().cast(lines_t)))
        .select(
            "order_id",
            "session_id",
            "table_number",
            name.alias("customer_name"),
            "status",
            label.alias("payment_label"),
            F.coalesce(F.col("total_amount"), F.lit(0).cast(MONEY)).alias("total_amount"),
            "prep",
            "wait_minutes",
            "remaining_minutes",
            F.coalesce(F.date_format("timestamp", "yyyy-MM-dd HH:mm"), F.lit("Unknown")).alias("created_label"),
            "lines",
            F.when(F.size("lines") > 0, F.array_join(F.transform("lines", lambda l: l["item"]), ", "))
            .otherwise(F.lit("No items"))
            .alias("summary"),
        )
    )


def board_stats(t: Tables) -> DataFrame:
    """All board orders, and the pending, preparing and ready ones."""
    s = F.col("status")
    return board_orders(t.meal_orders).agg(
        F.count(F.lit(1)).alias("active_orders"),
        F.count_if(s == "pending").cast("bigint").alias("pending_orders"),
        F.count_if(s == "preparing").cast("bigint").alias("preparing_orders"),
        F.count_if(s == "ready").cast("bigint").alias("ready_orders"),
    )


def board_status_filter(t: Tables, status: str = "preparing") -> DataFrame:
    """Board orders in one status, or all of them for ``all``."""
    return filter_status(board_orders(t.meal_orders), status).select("order_id", "status", "timestamp")


# ---------------------------------------------------------------- sessions


def _orders_per_session(t: Tables) -> DataFrame:
    return t.meal_orders.groupBy("session_id").agg(F.count(F.lit(1)).alias("order_count"))


def session_order_counts(t: Tables) -> DataFrame:
    """Orders of any status per session, zeros included, with an open/closed bucket."""
    bucket = (
        F.when(is_in("status", OPEN_SESSION_STATUSES), "open").when(F.col("status") == "closed", "closed")
    )
    return t.table_sessions.join(_orders_per_session(t), "session_id", "left").select(
        "session_id",
        "table_number",
        "status",
        "created_at",
        F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
        bucket.alias("bucket"),
    )


def closed_sessions_head(t: Tables, k: int = 8) -> DataFrame:
    """The first k closed sessions by table number, with their order counts."""
    head = (
        t.table_sessions.filter(F.col("status") == "closed")
        .select("session_id", "table_number")
        .orderBy("table_number", "session_id")
        .limit(k)
    )
    # At most k rows: numbering them in one window is bounded by k.
    head = head.withColumn("pos", F.row_number().over(Window.orderBy("table_number", "session_id")))
    counts = t.meal_orders.join(F.broadcast(head.select("session_id")), "session_id", "left_semi")
    counts = counts.groupBy("session_id").agg(F.count(F.lit(1)).alias("order_count"))
    return head.join(counts, "session_id", "left").select(
        "session_id", "table_number", "pos", F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count")
    )


def resolve_session_visits(t: Tables) -> DataFrame:
    """Each QR scan resolved to its table, and whether the session can be joined."""
    scans = distinct_seq(of_kind(t.customer_requests, "scan")).select("seq", "session_id", "user_id")
    sessions = t.table_sessions.select(
        "session_id", "table_number", is_in("status", OPEN_SESSION_STATUSES).alias("_open")
    )
    return scans.join(sessions, "session_id", "left").select(
        "seq", "session_id", "user_id", "table_number", F.coalesce("_open", F.lit(False)).alias("valid")
    )


def session_owners(t: Tables) -> DataFrame:
    """Owner of each ordered session: the user of its lowest-id pending (or legacy ordered) order."""
    ordered = t.table_sessions.filter(F.col("status") == "ordered").select("session_id")
    owners = (
        t.meal_orders.filter(F.col("status").isin("pending", "ordered"))
        .groupBy("session_id")
        .agg(F.min(F.struct("order_id", "user_id"))["user_id"].alias("owner_id"))
    )
    return ordered.join(owners, "session_id", "left")


def table_availability(t: Tables, tables: tuple[int, ...] | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """For each listed table number, whether an open session uses it."""
    numbers = list(tables if tables is not None else rules.dashboard_tables)
    listed = t.spark.createDataFrame([(int(n),) for n in numbers], "table_number int").distinct()
    in_use = t.table_sessions.filter(F.col("status").isin(*OPEN_SESSION_STATUSES)).select("table_number").distinct()
    in_use = in_use.withColumn("in_use", F.lit(True))
    return listed.join(in_use, "table_number", "left").select(
        "table_number", F.coalesce("in_use", F.lit(False)).alias("in_use")
    )


# ---------------------------------------------------------------- customer history


def _history_summary(t: Tables) -> DataFrame:
    """Per order: 'Soup x2, Tea x1' over lines with an existing item, by order_item_id."""
    part = F.struct(
        F.col("order_item_id"),
        F.concat(F.col("name"), F.lit(" x"), F.col("quantity").cast("string")).alias("text"),
    )
    return (
        t.order_details.join(t.menu().select("item_id", "name"), "item_id")
        .groupBy("order_id")
        .agg(F.array_join(F.transform(F.sort_array(F.collect_list(part)), lambda p: p["text"]), ", ").alias("summary"))
    )


def order_history(t: Tables) -> DataFrame:
    """Each customer's active and past orders with display status, summary, date and total."""
    bucket = F.when(is_in("status", ACTIVE_HISTORY), "active").when(is_in("status", PAST_HISTORY), "past")
    orders = t.meal_orders.withColumn("bucket", bucket).filter(F.col("bucket").isNotNull())
    out = orders.join(_history_summary(t), "order_id", "left").select(
        "user_id",
        "order_id",
        "bucket",
        F.when(F.col("status") == "ready", "completed").otherwise(F.col("status")).alias("status"),
        F.coalesce("summary", F.lit("")).alias("summary"),
        F.coalesce(F.date_format("timestamp", "MMM dd, yyyy  HH:mm"), F.lit("-")).alias("date"),
        F.coalesce(F.col("total_amount"), F.lit(0).cast(MONEY)).alias("total"),
        "timestamp",
    )
    ranked = positions(
        out, [("timestamp", True), ("order_id", True)], by=["user_id", "bucket"]
    )
    return ranked.drop("timestamp")


def history_spend(t: Tables) -> DataFrame:
    """What each customer's history page shows as spent: ready and completed orders."""
    counted = is_in("status", ("ready", "completed"))
    return t.meal_orders.groupBy("user_id").agg(
        sum_money(F.when(counted, F.coalesce(F.col("total_amount"), F.lit(0)))).alias("total_spent")
    )


def past_orders_sorted(t: Tables, by: str = "newest") -> DataFrame:
    """Each customer's past orders numbered newest first, or by price ascending or descending."""
    orders = t.meal_orders.filter(F.col("status").isin(*PAST_HISTORY)).select(
        "user_id",
        "order_id",
        F.coalesce(F.col("total_amount"), F.lit(0).cast(MONEY)).alias("total"),
        "timestamp",
    )
    keys = {
        "newest": [("timestamp", True)],
        "price_asc": [("total", False)],
        "price_desc": [("total", True)],
    }
    if by not in keys:
        raise ValueError(f"by must be one of {sorted(keys)}, not {by!r}")
    ranked = positions(orders, keys[by] + [("order_id", True)], by=["user_id"])
    return ranked.select("user_id", "order_id", "total", "pos")


def _customer_name(user_col: str = "user_id", name_col: str = "username"):
    return F.coalesce(F.col(name_col), F.concat(F.lit("Customer #"), F.col(user_col).cast("string")))


def session_history(t: Tables) -> DataFrame:
    """Closed sessions with orders: bill, customers, nested orders; numbered newest first."""
    closed = t.table_sessions.filter(F.col("status") == "closed").select("session_id", "table_number", "created_at")
    summary = (
        t.order_details.join(t.menu().select("item_id", "name"), "item_id")
        .groupBy("order_id")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct("order_item_id", F.concat(F.col("quantity").cast("string"), F.lit("x "), F.col("name")).alias("t"))
                )
            ).alias("_parts")
        )
        .select("order_id", F.array_join(F.transform("_parts", lambda p: p["t"]), ", ").alias("summary"))
    )
    # Order status is shown lower-cased as stored (not stripped), 'completed' when missing or empty.
    orders = (
        t.raw("meal_orders").join(closed.select("session_id"), "session_id", "left_semi")
        .join(t.app_users.select("user_id", "username"), "user_id", "left")
        .join(summary, "order_id", "left")
        .select(
            "session_id",
            "order_id",
            _customer_name().alias("customer"),
            F.when(F.coalesce(F.col("status"), F.lit("")) == "", "completed").otherwise(F.lower("status")).alias("status"),
            F.coalesce(F.col("total_amount"), F.lit(0).cast(MONEY)).alias("amount"),
            F.coalesce(F.col("summary"), F.lit("No items")).alias("summary"),
        )
    )
    entry = F.struct(
        (-F.col("order_id")).alias("_k"),
        "order_id",
        "status",
        "customer",
        "amount",
        "summary",
    )
    per_session = orders.groupBy("session_id").agg(
        sum_money("amount").alias("total_bill"),
        F.array_join(F.sort_array(F.collect_set("customer")), ", ").alias("customers"),
        F.sort_array(F.collect_list(entry)).alias("_orders"),
    )
    order_t = "array<struct<order_id:bigint,status:string,customer:string,amount:decimal(10,2),summary:string>>"
    out = closed.join(per_session, "session_id").select(
        "session_id",
        "table_number",
        "created_at",
        F.coalesce(F.date_format("created_at", "MMM dd, yyyy '#' hh:mm a"), F.lit("N/A")).alias("formatted_date"),
        "total_bill",
        "customers",
        F.transform("_orders", lambda o: F.struct(o["order_id"].alias("order_id"), o["status"].alias("status"), o["customer"].alias("customer"), o["amount"].alias("amount"), o["summary"].alias("summary"))).cast(order_t).alias("orders"),
    )
    return positions(out, [("created_at", True), ("session_id", True)])


def session_history_search(
    t: Tables, customer: str = "ka", period: str = "week", as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Past sessions filtered by a customer-name text and a period (all, today, week)."""
    if period not in ("all", "today", "week"):
        raise ValueError(f"period must be all, today or week, not {period!r}")
    closed = t.table_sessions.filter(F.col("status") == "closed").select("session_id", "table_number", "created_at")
    orders = t.meal_orders.join(closed.select("session_id"), "session_id", "left_semi").select("session_id", "user_id")
    names = orders.join(t.app_users.select("user_id", "username"), "user_id", "left")
    needle = customer.strip().lower()
    if needle:
        hit = F.coalesce(F.lower(F.col("username")).contains(F.lit(needle)), F.lit(False))
        matched = names.groupBy("session_id").agg(F.max(hit).alias("_hit")).filter("_hit").select("session_id")
    else:
        matched = orders.select("session_id").distinct()
    now = ts_lit(as_of)
    if period == "all":
        when = F.lit(True)
    elif period == "today":
        when = F.col("created_at").isNull() | (F.to_date("created_at") == F.to_date(now))
    else:
        when = F.col("created_at").isNull() | (F.col("created_at") >= F.timestamp_add("DAY", F.lit(-7), now))
    return closed.filter(when).join(matched, "session_id", "left_semi")


# ---------------------------------------------------------------- notifications


def notification_candidates(t: Tables) -> DataFrame:
    """Orders with an undelivered status notification and at least one line of an existing item."""
    s = F.col("status")
    waiting = (is_in("status", ("pending", "preparing")) & (F.col("notified") == F.lit(False))) | (
        is_in("status", ("ready", "closed")) & (F.col("ready_notified") == F.lit(False))
    )
    items = (
        t.order_details.join(t.menu().select("item_id", "name"), "item_id")
        .groupBy("order_id")
        .agg(F.array_join(F.sort_array(F.collect_list("name")), ", ").alias("items"))
    )
    return t.meal_orders.filter(F.coalesce(waiting, F.lit(False))).join(items, "order_id").withColumn("_s", s)


def pending_notifications(t: Tables, k: int | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per customer, up to k newest orders with an undelivered notification, items and message."""
    k = k or rules.notification_limit
    newest = Window.partitionBy("user_id").orderBy(F.col("timestamp").desc_nulls_last(), F.desc("order_id"))
    messages = F.create_map(*[x for kv in STATUS_MESSAGES.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    return (
        notification_candidates(t)
        .withColumn("pos", F.row_number().over(newest))
        .filter(F.col("pos") <= k)
        .select(
            "user_id",
            "order_id",
            "pos",
            "status",
            "items",
            F.try_element_at(messages, F.col("status")).alias("message"),
        )
    )


# ---------------------------------------------------------------- result SQL (DuckDB)

_N = "lower(trim({}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))"
_ORDERS = f"orders_n AS (SELECT * REPLACE ({_N.format('status')} AS status) FROM meal_orders)"
_SESSIONS = f"sessions_n AS (SELECT * REPLACE ({_N.format('status')} AS status) FROM table_sessions)"
_AS_OF = "TIMESTAMP '2024-02-15 12:00:00'"

ORDER_TIMERS_SQL = f"""
WITH {_ORDERS},
t AS (SELECT *, CAST(CASE WHEN preparation_time IS NULL OR preparation_time = 0 THEN 10 ELSE preparation_time END AS INTEGER) AS prep,
             CAST(CASE WHEN "timestamp" IS NULL THEN 0
                  ELSE greatest(floor((epoch_us({_AS_OF}) - epoch_us("timestamp")) / 60000000.0), 0) END AS BIGINT) AS wait_minutes
      FROM orders_n)
SELECT order_id, prep, wait_minutes, CAST(greatest(prep - wait_minutes, 0) AS BIGINT) AS remaining_minutes,
       coalesce(status IN ('pending', 'preparing') AND "timestamp" IS NOT NULL
                AND "timestamp" + to_minutes(prep) <= {_AS_OF}, false) AS overdue
FROM t
"""

BOARD_STATS_SQL = f"""
WITH {_ORDERS}
SELECT count(*) AS active_orders, count(*) FILTER (WHERE status = 'pending') AS pending_orders,
       count(*) FILTER (WHERE status = 'preparing') AS preparing_orders, count(*) FILTER (WHERE status = 'ready') AS ready_orders
FROM orders_n WHERE status IN ('pending', 'preparing', 'ready', 'closed')
"""

BOARD_STATUS_FILTER_SQL = f"""
WITH {_ORDERS} SELECT order_id, status, "timestamp" FROM orders_n WHERE status = 'preparing'
"""

SESSION_ORDER_COUNTS_SQL = f"""
WITH {_SESSIONS}, per AS (SELECT session_id, count(*) AS n FROM meal_orders GROUP BY 1)
SELECT s.session_id, s.table_number, s.status, s.created_at, CAST(coalesce(p.n, 0) AS BIGINT) AS order_count,
       CASE WHEN s.status IN ('active', 'ordered') THEN 'open' WHEN s.status = 'closed' THEN 'closed' END AS bucket
FROM sessions_n s LEFT JOIN per p USING (session_id)
"""

CLOSED_SESSIONS_HEAD_SQL = f"""
WITH {_SESSIONS},
head AS (SELECT session_id, table_number, CAST(row_number() OVER (ORDER BY table_number, session_id) AS INTEGER) AS pos
         FROM sessions_n WHERE status = 'closed' ORDER BY table_number, session_id LIMIT 8),
per AS (SELECT session_id, count(*) AS n FROM meal_orders GROUP BY 1)
SELECT h.session_id, h.table_number, h.pos, CAST(coalesce(p.n, 0) AS BIGINT) AS order_count FROM head h LEFT JOIN per p USING (session_id)
"""

RESOLVE_SESSION_VISITS_SQL = f"""
WITH {_SESSIONS}, scans AS (SELECT DISTINCT ON (seq) seq, session_id, user_id FROM customer_requests WHERE kind = 'scan')
SELECT c.seq, c.session_id, c.user_id, s.table_number, coalesce(s.status IN ('active', 'ordered'), false) AS valid
FROM scans c LEFT JOIN sessions_n s USING (session_id)
"""

SESSION_OWNERS_SQL = f"""
WITH {_ORDERS}, {_SESSIONS},
own AS (SELECT session_id, arg_min(user_id, order_id) AS owner_id FROM orders_n WHERE status IN ('pending', 'ordered') GROUP BY 1)
SELECT s.session_id, o.owner_id FROM sessions_n s LEFT JOIN own o USING (session_id) WHERE s.status = 'ordered'
"""

TABLE_AVAILABILITY_SQL = f"""
WITH {_SESSIONS}
SELECT CAST(n AS INTEGER) AS table_number,
       n IN (SELECT table_number FROM sessions_n WHERE status IN ('active', 'ordered')) AS in_use
FROM range(1, 16) r(n)
"""

HISTORY_SPEND_SQL = f"""
WITH {_ORDERS}
SELECT user_id, CAST(coalesce(sum(coalesce(total_amount, 0)) FILTER (WHERE status IN ('ready', 'completed')), 0) AS DECIMAL(20,2)) AS total_spent
FROM orders_n GROUP BY user_id
"""

PAST_ORDERS_SORTED_SQL = f"""
WITH {_ORDERS}
SELECT user_id, order_id, coalesce(total_amount, 0) AS total,
       row_number() OVER (PARTITION BY user_id ORDER BY "timestamp" DESC NULLS LAST, order_id DESC) AS pos
FROM orders_n WHERE status IN ('ready', 'completed', 'cancelled')
"""

ORDER_HISTORY_SQL = f"""
WITH {_ORDERS},
summary AS (SELECT d.order_id, string_agg(m.name || ' x' || CAST(d.quantity AS VARCHAR), ', ' ORDER BY d.order_item_id) AS s
            FROM order_details d JOIN menu_items m USING (item_id) GROUP BY 1),
h AS (SELECT o.*, CASE WHEN status IN ('pending', 'preparing') THEN 'active' ELSE 'past' END AS bucket
      FROM orders_n o WHERE status IN ('pending', 'preparing', 'ready', 'completed', 'cancelled'))
SELECT h.user_id, h.order_id, h.bucket, CASE WHEN h.status = 'ready' THEN 'completed' ELSE h.status END AS status,
       coalesce(s.s, '') AS summary, coalesce(strftime(h."timestamp", '%b %d, %Y  %H:%M'), '-') AS date,
       coalesce(h.total_amount, 0) AS total,
       row_number() OVER (PARTITION BY h.user_id, h.bucket ORDER BY h."timestamp" DESC NULLS LAST, h.order_id DESC) AS pos
FROM h LEFT JOIN summary s USING (order_id)
"""

PENDING_NOTIFICATIONS_SQL = f"""
WITH {_ORDERS},
items AS (SELECT d.order_id, string_agg(m.name, ', ' ORDER BY m.name) AS items
          FROM order_details d JOIN menu_items m USING (item_id) GROUP BY 1),
cand AS (SELECT o.user_id, o.order_id, o.status, o."timestamp", i.items FROM orders_n o JOIN items i USING (order_id)
         WHERE (o.status IN ('pending', 'preparing') AND o.notified = false)
            OR (o.status IN ('ready', 'closed') AND o.ready_notified = false)),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY "timestamp" DESC NULLS LAST, order_id DESC) AS INTEGER) AS pos FROM cand)
SELECT user_id, order_id, pos, status, items,
       CASE status WHEN 'pending' THEN 'Your order has been received!' WHEN 'preparing' THEN 'Your order is being prepared!'
       ELSE 'Your order is ready! Enjoy your meal ' || chr(127869) || chr(65039) END AS message
FROM ranked WHERE pos <= 5
"""

_PAY = """pay AS (SELECT order_id, arg_min(payment_method, payment_id) AS payment_method,
                     arg_min(payment_status, payment_id) AS payment_status
              FROM payments WHERE order_id IS NOT NULL GROUP BY 1)"""

KITCHEN_ORDER_LINES_SQL = f"""
WITH {_ORDERS}, {_PAY}
SELECT o.order_id, d.order_item_id, o.status, o."timestamp", o.total_amount, u.username, s.table_number,
       p.payment_method, p.payment_status, d.item_id, m.name AS item_name, d.quantity, d.customization_note
FROM orders_n o
LEFT JOIN pay p USING (order_id)
LEFT JOIN order_details d ON d.order_id = o.order_id
LEFT JOIN menu_items m ON m.item_id = d.item_id
LEFT JOIN app_users u ON u.user_id = o.user_id
LEFT JOIN table_sessions s ON s.session_id = o.session_id
WHERE o.status IN ('pending', 'preparing', 'ready', 'closed')
"""

ORDER_BOARD_SQL = f"""
WITH {_ORDERS}, {_PAY},
lines AS (SELECT d.order_id,
                 list({{'item': CAST(d.quantity AS VARCHAR) || 'x ' || m.name,
                       'note': coalesce(trim(d.customization_note, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '')}}
                      ORDER BY d.order_item_id) AS lines
          FROM order_details d JOIN menu_items m USING (item_id) WHERE m.name <> '' GROUP BY 1),
b AS (SELECT o.*, u.username, s.table_number, p.payment_method, p.payment_status, coalesce(l.lines, []) AS lines,
             CAST(CASE WHEN o.preparation_time IS NULL OR o.preparation_time = 0 THEN 10 ELSE o.preparation_time END AS INTEGER) AS prep,
             CAST(CASE WHEN o."timestamp" IS NULL THEN 0
                  ELSE greatest(floor((epoch_us({_AS_OF}) - epoch_us(o."timestamp")) / 60000000.0), 0) END AS BIGINT) AS wait_minutes
      FROM orders_n o LEFT JOIN app_users u USING (user_id) LEFT JOIN table_sessions s USING (session_id)
      LEFT JOIN pay p USING (order_id) LEFT JOIN lines l USING (order_id)
      WHERE o.status IN ('pending', 'preparing', 'ready', 'closed'))
SELECT order_id, session_id, table_number,
       CASE WHEN coalesce(username, '') = '' THEN 'Customer #' || CAST(user_id AS VARCHAR) ELSE username END AS customer_name,
       status,
       upper(CASE WHEN coalesce(payment_method, '') = '' THEN 'unknown' ELSE payment_method END) || ' - ' ||
       CASE WHEN coalesce(payment_status, '') = '' THEN 'Pending'
            ELSE upper(left(lower(payment_status), 1)) || substr(lower(payment_status), 2) END AS payment_label,
       coalesce(total_amount, 0) AS total_amount, prep, wait_minutes,
       CAST(greatest(prep - wait_minutes, 0) AS BIGINT) AS remaining_minutes,
       coalesce(strftime("timestamp", '%Y-%m-%d %H:%M'), 'Unknown') AS created_label, lines,
       CASE WHEN len(lines) > 0 THEN array_to_string(list_transform(lines, lambda x: x.item), ', ') ELSE 'No items' END AS summary
FROM b
"""

SESSION_HISTORY_SQL = f"""
WITH {_SESSIONS},
closed AS (SELECT session_id, table_number, created_at FROM sessions_n WHERE status = 'closed'),
summary AS (SELECT d.order_id, string_agg(CAST(d.quantity AS VARCHAR) || 'x ' || m.name, ', ' ORDER BY d.order_item_id) AS s
            FROM order_details d JOIN menu_items m USING (item_id) GROUP BY 1),
o AS (SELECT o.session_id, o.order_id,
             CASE WHEN coalesce(o.status, '') = '' THEN 'completed' ELSE lower(o.status) END AS status,
             coalesce(u.username, 'Customer #' || CAST(o.user_id AS VARCHAR)) AS customer,
             coalesce(o.total_amount, 0) AS amount, coalesce(s.s, 'No items') AS summary
      FROM meal_orders o LEFT JOIN app_users u USING (user_id) LEFT JOIN summary s USING (order_id)
      WHERE o.session_id IN (SELECT session_id FROM closed)),
per AS (SELECT session_id, CAST(sum(amount) AS DECIMAL(20,2)) AS total_bill,
               array_to_string(list_sort(list_distinct(list(customer))), ', ') AS customers,
               list({{'order_id': order_id, 'status': status, 'customer': customer, 'amount': amount, 'summary': summary}}
                    ORDER BY order_id DESC) AS orders
        FROM o GROUP BY 1)
SELECT c.session_id, c.table_number, c.created_at,
       coalesce(strftime(c.created_at, '%b %d, %Y # %I:%M %p'), 'N/A') AS formatted_date,
       p.total_bill, p.customers, p.orders,
       row_number() OVER (ORDER BY c.created_at DESC NULLS LAST, c.session_id DESC) AS pos
FROM closed c JOIN per p USING (session_id)
"""
