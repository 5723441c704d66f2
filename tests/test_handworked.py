"""A small restaurant day worked out by hand, and the figures every operator must give on it.

All times are on 2024-02-15; the reports are taken at 12:00.
"""

import datetime as dt
from decimal import Decimal as D

import pytest

from miseplace.operators import carts, lifecycle, reports, service
from miseplace.sources.tables import tables_from_frames

AS_OF = dt.datetime(2024, 2, 15, 12, 0)


def at(hhmm):
    if hhmm is None:
        return None
    h, m = hhmm.split(":")
    return dt.datetime(2024, 2, 15, int(h), int(m))


@pytest.fixture(scope="module")
def day(spark):
    users = spark.createDataFrame(
        [(1, "ana", 1, 250), (2, "Ben", 1, 0), (3, "cy", 1, 100), (4, "sam", 2, 0)],
        "user_id long, username string, role_id long, loyalty_point int",
    )
    items = spark.createDataFrame(
        [(1, "Soup", "starters", D("5.00"), 5), (2, "Steak", "mains", D("50.00"), 20),
         (3, "Tea", "drinks", D("2.50"), None), (4, "Cake", "desserts", D("7.25"), 8)],
        "item_id long, name string, category string, price decimal(10,2), preparation_time int",
    )
    sessions = spark.createDataFrame(
        [(1, 1, "closed", at("09:00"), at("09:10"), at("09:30")), (2, 1, "ordered", at("11:30"), at("11:55"), None),
         (3, 2, "ordered", at("11:25"), at("11:40"), None), (4, 2, "active", at("11:50"), None, None),
         (5, 3, "closed", at("08:00"), None, None)],
        "session_id long, table_number int, status string, created_at timestamp_ntz, updated_at timestamp_ntz, closed_at timestamp_ntz",
    )
    orders = spark.createDataFrame(
        [(1, 1, 1, at("09:05"), "ready", 0, D("200.00"), True, False),
         (2, 2, 1, at("09:10"), "closed", 0, D("5.00"), True, True),
         (3, 2, 2, at("11:35"), "ready", 0, D("11.50"), True, True),
         (4, 2, 2, at("11:55"), "pending", 20, D("50.00"), False, False),
         (5, 1, 3, at("11:40"), "preparing", 20, D("50.00"), True, False),
         (6, 3, None, None, None, 10, None, False, False)],
        "order_id long, user_id long, session_id long, timestamp timestamp_ntz, status string, preparation_time int, "
        "total_amount decimal(10,2), notified boolean, ready_notified boolean",
    )
    details = spark.createDataFrame(
        [(1, 1, 2, 4), (2, 2, 1, 1), (3, 3, 3, 3), (4, 3, 1, 1), (5, 4, 2, 1), (6, 5, 2, 1)],
        "order_item_id long, order_id long, item_id long, quantity int",
    )
    reviews = spark.createDataFrame(
        [(1, 1, 2, 4, "Service,Speed"), (2, 2, 2, 5, None), (3, 1, 1, None, None)],
        "review_id long, user_id long, item_id long, rating int, tag string",
    )
    carts_ = spark.createDataFrame([(7, 1, "open"), (8, 1, "open")], "cart_id long, user_id long, status string")
    lines = spark.createDataFrame([(1, 7, 2, 1), (2, 8, 4, 2)], "cart_item_id long, cart_id long, item_id long, quantity int")
    return tables_from_frames(
        spark, app_users=users, menu_items=items, table_sessions=sessions, meal_orders=orders,
        order_details=details, reviews=reviews, carts=carts_, cart_lines=lines,
    )


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0].asDict()


def test_order_kpis(day):
    assert one(reports.order_kpis(day)) == {
        "total_orders": 2, "avg_prep": 0.0, "net_revenue": D("211.50"), "success_rate": 33,
    }


def test_item_sales(day):
    got = {(r.name, r.volume, r.gross_revenue, r.rank) for r in reports.item_sales(day).collect()}
    assert got == {("Steak", 4, D("200.00"), 1), ("Tea", 3, D("7.50"), 2), ("Soup", 1, D("5.00"), 3)}


def test_revenue_summary(day):
    assert one(reports.revenue_summary(day)) == {
        "net_sales": D("211.50"), "tax": D("12.69"), "discounts": D("0.00"), "refunds": D("0.00"), "gross_total": D("224.19"),
    }


def test_customer_report_and_segments(day):
    got = {r.username: (r.order_count, r.total_spend, r.rank) for r in reports.customer_report(day).collect()}
    assert got == {"ana": (1, D("200.00"), 1), "Ben": (1, D("11.50"), 2), "cy": (0, D("0.00"), 3)}
    seg = {r.username: r.segment for r in reports.customer_segments(day).collect()}
    assert seg == {"ana": "VIP", "Ben": "Active", "cy": "Inactive"}


def test_customer_kpis(day):
    assert one(reports.customer_kpis(day)) == {
        "total_registered": 3, "active_customers": 2, "active_rate": 67, "avg_lifetime_value": D("105.75"),
    }


def test_table_report_and_kpis(day):
    got = {r.table_number: (r.order_count, r.revenue, r.primary_category, r.efficiency) for r in reports.table_report(day).collect()}
    assert got == {1: (2, D("211.50"), "mains", 100), 2: (0, D("0.00"), "-", 0), 3: (0, D("0.00"), "-", 0)}
    assert one(reports.table_kpis(day)) == {"total_tables": 3, "active_tables": 3, "most_used": 1, "avg_turnover": 0}


def test_floor(day):
    got = {(r.table_number, r.session_id, r.order_count, r.running_total) for r in reports.floor_status(day).collect()}
    assert got == {(1, 2, 2, D("61.50")), (2, 3, 1, D("50.00")), (2, 4, 0, D("0.00")), (3, None, 0, D("0.00"))}
    assert one(reports.floor_occupancy(day)) == {
        "total": 4, "occupied": 3, "occupied_pct": 75, "available": 1, "active_sessions": 3,
    }


def test_pending_notifications(day):
    got = {(r.user_id, r.order_id) for r in service.pending_notifications(day).collect()}
    assert got == {(1, 1), (2, 4)}


def test_auto_ready_then_close(day):
    change = lifecycle.auto_ready_orders(day, AS_OF)
    got = {(r.kind, r.id, r.new_status) for r in change.result.collect()}
    assert got == {("order", 5, "ready"), ("session", 3, "closed")}
    after = day.replace(meal_orders=change.tables["meal_orders"])
    assert one(service.board_stats(after)) == {
        "active_orders": 5, "pending_orders": 1, "preparing_orders": 0, "ready_orders": 3,
    }


def test_expire_idle_sessions(day):
    got = [(r.session_id, r.closed_at) for r in lifecycle.expire_idle_sessions(day, AS_OF).result.collect()]
    assert got == [(3, AS_OF)]


def test_checkout_with_points(day, spark):
    req = spark.createDataFrame(
        [(1, AS_OF, "checkout", 1, 3, "cash", True)],
        "seq long, ts timestamp_ntz, kind string, user_id long, session_id long, payment_method string, redeem boolean",
    )
    t = day.replace(customer_requests=tables_from_frames(spark, customer_requests=req).customer_requests)
    change = carts.checkout_orders(t)
    r = one(change.result)
    assert (r["accepted"], r["subtotal"], r["discount"], r["total"], r["prep"], r["new_balance"]) == (
        True, D("14.50"), D("2.00"), D("12.50"), 8, 62,
    )
    order = one(change.new_table("meal_orders", t.meal_orders).filter("status = 'pending' and cart_id = 8"))
    assert order["total_amount"] == D("12.50") and order["preparation_time"] == 8
    assert {c.cart_id: c.status for c in change.tables["carts"].collect() if c.user_id == 1}[8] == "closed"
    assert one(change.tables["app_users"].filter("user_id = 1"))["loyalty_point"] == 62
    assert one(change.tables["table_sessions"].filter("session_id = 3"))["updated_at"] == AS_OF


def test_top_items(day):
    got = [(r.name, r.rank) for r in reports.item_sales(day, top=2).orderBy("rank").collect()]
    assert got == [("Steak", 1), ("Tea", 2)]
