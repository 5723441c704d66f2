"""Boundary cases of single rules, each on a few rows built here."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from miseplace.operators import accounts, carts, lifecycle, quality, reports, service
from miseplace.sources import photos
from miseplace.sources.tables import tables_from_frames

T0 = dt.datetime(2024, 2, 15, 10, 0)


def mins(n):
    return T0 + dt.timedelta(minutes=n)


def rows(df):
    return [r.asDict() for r in df.collect()]


def orders_frame(spark, data):
    return spark.createDataFrame(
        data,
        "order_id long, user_id long, session_id long, timestamp timestamp_ntz, status string, "
        "preparation_time int, total_amount decimal(10,2), notified boolean, ready_notified boolean",
    )


def test_success_rate_rounds_half_to_even(spark):
    data = [(i, 1, None, T0, "ready" if i == 1 else "pending", 5, D("1.00"), False, False) for i in range(1, 9)]
    t = tables_from_frames(spark, meal_orders=orders_frame(spark, data))
    assert rows(reports.order_kpis(t))[0]["success_rate"] == 12


def test_kpis_on_empty_tables_are_one_row_of_zeros(spark):
    t = tables_from_frames(spark)
    assert rows(reports.order_kpis(t)) == [{"total_orders": 0, "avg_prep": 0.0, "net_revenue": D("0.00"), "success_rate": 0}]
    assert rows(reports.revenue_summary(t))[0]["gross_total"] == D("0.00")
    assert rows(reports.customer_kpis(t)) == [
        {"total_registered": 0, "active_customers": 0, "active_rate": 0, "avg_lifetime_value": D("0.00")}
    ]


def test_loyalty_progress(spark):
    users = spark.createDataFrame([(i, f"u{i}", 1, p) for i, p in enumerate([0, 99, 100, 250, None, -30])],
                                  "user_id long, username string, role_id long, loyalty_point int")
    got = {r["user_id"]: (r["points_to_next"], r["discount"], r["can_redeem"]) for r in rows(carts.loyalty_status(tables_from_frames(spark, app_users=users)))}
    assert got == {0: (0, 0, False), 1: (1, 0, False), 2: (0, 1, True), 3: (50, 2, True), 4: (0, 0, False), 5: (30, -1, False)}


def test_board_defaults_without_payment_or_lines(spark):
    t = tables_from_frames(spark, meal_orders=orders_frame(spark, [(1, 9, None, None, " Pending", 0, None, False, False)]))
    r = rows(service.order_board(t, T0))[0]
    assert (r["payment_label"], r["summary"], r["prep"], r["customer_name"], r["created_label"]) == (
        "UNKNOWN - Pending", "No items", 10, "Customer #9", "Unknown"
    )
    assert r["lines"] == [] and r["total_amount"] == D("0.00")


def test_dwell_time_weights_sessions_by_orders(spark):
    sessions = spark.createDataFrame(
        [(1, 5, "closed", mins(0), mins(10)), (2, 5, "closed", mins(60), mins(110))],
        "session_id long, table_number int, status string, created_at timestamp_ntz, closed_at timestamp_ntz",
    )
    data = [(i, 1, 1, mins(1), "ready", 0, D("1.00"), True, True) for i in (1, 2, 3)] + [(4, 1, 2, mins(61), "ready", 0, D("1.00"), True, True)]
    t = tables_from_frames(spark, table_sessions=sessions, meal_orders=orders_frame(spark, data))
    assert rows(reports.table_dwell_report(t))[0]["avg_minutes"] == 20
    assert rows(reports.table_dwell_kpis(t))[0]["avg_turnover"] == 30


def test_notifications_are_paged_five_at_a_time(spark):
    items = spark.createDataFrame([(1, "Soup", D("5.00"))], "item_id long, name string, price decimal(10,2)")
    data = [(i, 1, None, mins(i), "pending", 5, D("5.00"), False, False) for i in range(1, 8)]
    details = spark.createDataFrame([(i, i, 1, 1) for i in range(1, 8)], "order_item_id long, order_id long, item_id long, quantity int")
    t = tables_from_frames(spark, meal_orders=orders_frame(spark, data), order_details=details, menu_items=items)
    seen = []
    for expected in (5, 2, 0):
        got = rows(service.pending_notifications(t))
        assert len(got) == expected
        seen += [r["order_id"] for r in got]
        t = t.replace(meal_orders=lifecycle.ack_notifications(t).tables["meal_orders"])
    assert seen == [7, 6, 5, 4, 3, 2, 1]


def test_line_that_reaches_zero_stays_deleted(spark):
    lines = spark.createDataFrame([(1, 1, 1, 1)], "cart_item_id long, cart_id long, item_id long, quantity int")
    reqs = spark.createDataFrame(
        [(1, T0, "decrease", 1), (2, mins(1), "increase", 1), (3, mins(2), "increase", 99)],
        "seq long, ts timestamp_ntz, kind string, cart_item_id long",
    )
    t = tables_from_frames(spark, cart_lines=lines, customer_requests=reqs)
    change = carts.adjust_cart_lines(t)
    got = {r["cart_item_id"]: (r["exists"], r["deleted"], r["quantity"]) for r in rows(change.result)}
    assert got == {1: (True, True, None), 99: (False, False, None)}
    assert change.tables["cart_lines"].count() == 0


def _updates(spark, data):
    return spark.createDataFrame(
        [(s, mins(s), "status_update", o, st) for s, o, st in data],
        "seq long, ts timestamp_ntz, kind string, order_id long, status string",
    )


def test_ready_order_moves_only_to_ready_or_closed(spark):
    orders = orders_frame(spark, [(1, 1, None, T0, "ready", 0, None, True, True), (2, 1, None, T0, "ready", 0, None, True, True)])
    events = _updates(spark, [(1, 1, "pending"), (2, 2, " CLOSED"), (3, 2, "pending"), (4, 2, "served")])
    t = tables_from_frames(spark, meal_orders=orders, order_events=events)
    got = {r["order_id"]: (r["status"], r["preparation_time"], r["accepted"], r["rejected"]) for r in rows(lifecycle.apply_status_updates(t).result)}
    assert got == {1: ("ready", 0, 0, 1), 2: ("pending", 10, 2, 1)}


def test_session_with_a_closed_order_stays_open(spark):
    sessions = spark.createDataFrame([(1, 1, "ordered")], "session_id long, table_number int, status string")
    orders = orders_frame(spark, [(1, 1, 1, T0, "preparing", 5, None, True, True), (2, 1, 1, T0, "closed", 0, None, True, True)])
    events = _updates(spark, [(1, 1, "ready")]).unionByName(
        spark.createDataFrame([(2, mins(2), "close_requested", None, None)], "seq long, ts timestamp_ntz, kind string, order_id long, status string")
        .withColumn("session_id", F.lit(1).cast("long")),
        allowMissingColumns=True,
    )
    t = tables_from_frames(spark, table_sessions=sessions, meal_orders=orders, order_events=events)
    assert lifecycle.close_sessions_on_ready(t).result.count() == 0
    assert rows(lifecycle.close_table_sessions(t).result)[0]["reason"] == "open_orders"


def test_second_start_on_a_table_is_refused(spark):
    sessions = spark.createDataFrame([(1, 4, "ordered")], "session_id long, table_number int, status string")
    events = spark.createDataFrame([(1, T0, "session_started", 4), (2, mins(1), "session_started", 4)],
                                   "seq long, ts timestamp_ntz, kind string, table_number int")
    t = tables_from_frames(spark, table_sessions=sessions, order_events=events)
    got = {r["seq"]: (r["accepted"], r["reason"]) for r in rows(lifecycle.start_table_sessions(t).result)}
    assert got == {1: (True, None), 2: (False, "table_active")}


def test_refused_signup_reserves_nothing(spark):
    reqs = spark.createDataFrame(
        [(1, T0, "signup", "a", "+1 555 0100 001"), (2, mins(1), "signup", "A", "+1 555 0100 002"),
         (3, mins(2), "signup", "b", "+1 555 0100 002")],
        "seq long, ts timestamp_ntz, kind string, username string, phone_number string",
    )
    t = tables_from_frames(spark, admin_requests=reqs)
    got = {r["seq"]: (r["accepted"], r["reason"]) for r in rows(accounts.import_accounts(t).result)}
    assert got == {1: (True, None), 2: (False, "username_taken"), 3: (True, None)}


def test_photo_extensions(spark):
    reqs = spark.createDataFrame(
        [(1, T0, "item_insert", "a.JPG", b"x"), (2, T0, "item_insert", "a.png.exe", b"x"), (3, T0, "item_insert", "png", b"x")],
        "seq long, ts timestamp_ntz, kind string, photo_filename string, photo binary",
    )
    got = {r["seq"]: r["accepted"] for r in rows(photos.ingest_item_photos(tables_from_frames(spark, admin_requests=reqs)).result)}
    assert got == {1: True, 2: False, 3: False}


def test_points_settle_in_order(spark):
    users = spark.createDataFrame([(1, "ana", 1, 1000)], "user_id long, username string, role_id long, loyalty_point int")
    purchases = spark.createDataFrame(
        [(1, 1, D("4.35"), True, None), (1, 2, D("20.00"), True, None)],
        "user_id long, seq long, subtotal decimal(10,2), redeem boolean, quoted_discount decimal(10,2)",
    )
    got = [(r["seq"], r["discount"], r["total"], r["balance"]) for r in rows(carts.settle_loyalty(tables_from_frames(spark, app_users=users), purchases).orderBy("seq"))]
    assert got == [(1, D("4.35"), D("0.00"), 565), (2, D("5.00"), D("15.00"), 80)]


def test_search_is_literal_and_ignores_case(spark):
    from miseplace.operators.listing import search_rows

    df = spark.createDataFrame([(1, "Anna_%x", None), (2, "bob", "KAT@x"), (3, "c", "")], "id int, name string, email string")
    assert sorted(r["id"] for r in rows(search_rows(df, "ka", ["name", "email"]))) == [2]
    assert sorted(r["id"] for r in rows(search_rows(df, "_%", ["name", "email"]))) == [1]
    assert sorted(r["id"] for r in rows(search_rows(df, "", ["name"]))) == [1, 2, 3]


def test_missing_parents_are_found_without_sorting_child_rows(spark, capsys):
    orders = orders_frame(spark, [(1, None, None, T0, "ready", 5, D("1.00"), False, False)] * 2).selectExpr("*", "CAST(NULL AS BIGINT) AS cart_id")
    payments = spark.createDataFrame([(10, 1), (11, 2), (12, None), (13, 2)], "payment_id long, order_id long")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for large tables
    try:
        found = quality.check_references(tables_from_frames(spark, meal_orders=orders, payments=payments))
        assert sorted((r.table_name, r.column_name, r.row_id, r.value) for r in found.collect()) == [("payments", "order_id", 11, 2), ("payments", "order_id", 13, 2)]
        capsys.readouterr()
        found.explain()
        assert "SortMergeJoin" not in capsys.readouterr().out
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
