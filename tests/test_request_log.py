"""The customer request log against a plain model that applies requests one at a time to whole tables."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sample_data import data
from miseplace.operators.request_log import apply_customer_requests
from miseplace.sources.schemas import ALL_SCHEMAS
from miseplace.sources.tables import load_tables, tables_from_frames

NAMES = ("customer_requests", "app_users", "menu_items", "table_sessions", "carts", "cart_lines")


def model(rows):
    """Verdicts by seq, and what carts, lines, orders and accounts hold in the end."""
    users = {r["user_id"]: r["loyalty_point"] or 0 for r in rows["app_users"]}
    menu = {r["item_id"]: r for r in rows["menu_items"]}
    sessions = {r["session_id"]: r["status"] for r in rows["table_sessions"]}
    carts = {r["cart_id"]: [r["user_id"], r["status"]] for r in rows["carts"]}
    lines = {r["cart_item_id"]: dict(r) for r in rows["cart_lines"]}
    owned, filled = {}, {}
    for k, (user, _) in carts.items():
        owned.setdefault(user, []).append(k)
    for k, line in sorted(lines.items()):
        filled.setdefault(line["cart_id"], []).append(k)
    verdicts, orders = {}, []

    def current(user):
        return max((k for k in owned.get(user, ()) if carts[k][1] == "open"), default=None)

    def open_cart(user):
        key = ("new", len(carts))
        carts[key] = [user, "open"]
        owned[user] = [key]  # carts below a newer open one are never current again
        return key

    def discount(user, subtotal, r, quoted):
        if not r["redeem"] or users.get(user, 0) < 100:
            return Decimal(0)
        return quoted if quoted is not None else min(Decimal(users[user] // 100), subtotal)

    for r in sorted({r["seq"]: r for r in rows["customer_requests"]}.values(), key=lambda r: r["seq"]):
        kind, user, reason, total, balance = r["kind"], r["user_id"], None, None, None
        visit = sessions.get(r["session_id"])
        cart = current(user)
        here = [lines[k] for k in filled.get(cart, ()) if k in lines]
        priced = [x for x in here if x["item_id"] in menu]
        subtotal = sum((menu[x["item_id"]]["price"] * x["quantity"] for x in priced), Decimal(0))
        if kind in ("add_item", "review"):
            reason = "unknown_user" if user not in users else "unknown_item" if r["item_id"] not in menu else None
            if kind == "add_item" and not reason:
                cart = open_cart(user) if cart is None else cart
                same = [x for x in here if x["item_id"] == r["item_id"]]
                if same:
                    same[0]["quantity"] += 1
                else:
                    key = ("new", r["seq"])
                    lines[key] = {"cart_id": cart, "item_id": r["item_id"], "quantity": 1, "customization_note": None}
                    filled.setdefault(cart, []).append(key)
        elif kind in ("increase", "decrease", "remove", "note"):
            line = lines.get(r["cart_item_id"])
            if line is None:
                reason = "unknown_line"
            elif kind == "note":
                line["customization_note"] = (r["note"] or "").strip() or None
            else:
                line["quantity"] += 1 if kind == "increase" else -1
                if kind == "remove" or kind == "decrease" and line["quantity"] <= 0:
                    del lines[r["cart_item_id"]]
        elif kind == "quote":
            reason = None if priced else "no_open_cart"
            total = subtotal - discount(user, subtotal, r, None) if priced else None
        elif kind == "checkout":
            if r["session_id"] not in sessions:
                reason = "no_session"
            elif visit not in ("active", "ordered"):
                reason = "session_closed"
            elif cart is None or not priced:
                reason = "no_cart" if cart is None else "empty_cart"
            elif r["payment_method"] not in ("cash", "card"):
                reason = "bad_method"
            else:
                off = discount(user, subtotal, r, r["quoted_discount"])
                total = max(subtotal - off, Decimal(0))
                balance = int(users.get(user, 0) - 100 * off + total // 1)
                if user in users:
                    users[user] = balance
                bought = sorted((x["item_id"], x["quantity"], x["customization_note"] or "") for x in priced)
                orders.append((user, r["session_id"], r["ts"], total, bought))
                sessions[r["session_id"]] = "ordered"
                carts[cart][1] = "closed"
                open_cart(user)
        elif kind == "scan":
            reason = None if visit in ("active", "ordered") else "invalid_session"
        else:
            reason = "unknown_kind"
        verdicts[r["seq"]] = (kind, reason is None, reason, total, balance)
    held = sorted((carts[x["cart_id"]][0] if x["cart_id"] in carts else -1, x["item_id"], x["quantity"], x["customization_note"] or "") for x in lines.values())
    return verdicts, orders, held, users, sorted(map(tuple, carts.values()), key=str), sessions


def check(t):
    rows = {n: [r.asDict() for r in t.table(n).drop("photo").collect()] for n in NAMES}
    verdicts, orders, held, users, carts, sessions = model(rows)
    change = apply_customer_requests(t)
    got = {r.seq: (r.kind, r.accepted, r.reason, r.total, r.balance) for r in change.result.collect()}
    assert got == verdicts
    bought = {}
    for r in change.appends["order_details"].collect():
        bought.setdefault(r.order_id, []).append((r.item_id, r.quantity, r.customization_note or ""))
    placed = change.appends["meal_orders"].collect()
    key = lambda o: (o[2], str(o))
    assert sorted([(o.user_id, o.session_id, o.timestamp, o.total_amount, sorted(bought[o.order_id])) for o in placed], key=key) == sorted(orders, key=key)
    assert change.appends["payments"].count() == len(orders)
    lines = change.tables["cart_lines"].join(change.tables["carts"].select("cart_id", "user_id"), "cart_id", "left")
    assert sorted((-1 if r.user_id is None else r.user_id, r.item_id, r.quantity, r.customization_note or "") for r in lines.collect()) == held
    assert {r.user_id: r.loyalty_point or 0 for r in change.tables["app_users"].collect()} == users
    assert sorted(((r.user_id, r.status) for r in change.tables["carts"].collect()), key=str) == carts
    assert {r.session_id: r.status for r in change.tables["table_sessions"].collect()} == sessions
    for name, table in {**change.tables, **change.appends}.items():
        ids = table.select(F.col(ALL_SCHEMAS[name].fieldNames()[0]).alias("k"))
        assert ids.groupBy("k").count().filter("count > 1").isEmpty(), name
    return verdicts


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sample_log_matches_model(spark, scale):
    check(load_tables(spark, data(scale)))


def test_dense_log_matches_model(spark):
    """Made-up requests of few customers who edit each other's lines, buy again and again, and redeem points."""
    rng = random.Random(11)
    day = dt.datetime(2024, 1, 1)
    users = [(u, None if u == 1 else 90 * u) for u in range(1, 6)]
    menu = [(i, f"dish {i}", Decimal(i * 7) / 2, None if i == 3 else i) for i in range(1, 7)]
    sessions = [(1, 1, "active"), (2, 2, " Ordered"), (3, 3, "closed"), (4, 4, None)]
    carts = [(c, c % 6, "open" if c % 4 else "closed") for c in range(12)]  # customer 0 has no account
    lines = [(k, k % 13, k % 7, k % 3, None if k % 2 else "no salt") for k in range(60)]  # item 0, cart 12: unknown
    kinds = ["add_item"] * 5 + ["increase", "decrease", "decrease", "remove", "note", "quote", "checkout", "checkout", "review", "scan", "refund"]
    log = []
    for seq in range(1500):
        log.append((
            seq, day + dt.timedelta(seconds=seq - rng.choice([0, 0, 90])), rng.choice(kinds), rng.choice([None, *range(8)]), rng.choice([None, 1, 1, 1, 2, 2, 3, 4, 9]),
            rng.choice([None, *range(8)]), rng.choice([None, *range(70)]), rng.choice([None, " ", "\tmild\n", "hot"]),
            rng.choice(["cash", "card", "card", "voucher", None]), rng.choice([None, True, True, False]), rng.choice([None, None, None, Decimal("1.25")]),
        ))
    log += log[::50]
    rng.shuffle(log)
    t = tables_from_frames(
        spark,
        app_users=spark.createDataFrame(users, "user_id long, loyalty_point int"),
        menu_items=spark.createDataFrame(menu, "item_id long, name string, price decimal(10,2), preparation_time int"),
        table_sessions=spark.createDataFrame(sessions, "session_id long, table_number int, status string"),
        carts=spark.createDataFrame(carts, "cart_id long, user_id long, status string"),
        cart_lines=spark.createDataFrame(lines, "cart_item_id long, cart_id long, item_id long, quantity int, customization_note string"),
        customer_requests=spark.createDataFrame(
            log,
            "seq long, ts timestamp_ntz, kind string, user_id long, session_id long, item_id long, cart_item_id long,"
            " note string, payment_method string, redeem boolean, quoted_discount decimal(10,2)",
        ),
    )
    verdicts = check(t)
    assert {v[2] for v in verdicts.values()} >= {None, "empty_cart", "bad_method", "unknown_line", "unknown_kind", "no_session"}


def test_empty_log_changes_nothing(spark):
    change = apply_customer_requests(tables_from_frames(spark))
    assert change.result.isEmpty() and all(x.isEmpty() for x in {**change.tables, **change.appends}.values())
