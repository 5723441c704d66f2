"""Request jobs against plain one-at-a-time Python models, on the sample tables.

Each model reads the same Parquet files with pandas, walks the requests in
order with dictionaries, and must agree row for row with the Spark job.
"""

import os
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sample_data import data
from miseplace.functions.expressions import name_key
from miseplace.operators import accounts, carts, lifecycle, quality, service
from miseplace.sources.tables import load_tables, tables_from_frames

SCALES = ["sf0.01", "odd"]


def read(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def norm(s):
    return None if s is None or (isinstance(s, float) and pd.isna(s)) else s.strip().lower()


def val(v):
    if v is None or v is pd.NA or (isinstance(v, float) and pd.isna(v)):
        return None
    return v.item() if hasattr(v, "item") else v


def distinct(df):
    return df.drop_duplicates("seq")


@pytest.fixture(scope="module", params=SCALES)
def folder(request):
    return data(request.param)


def test_apply_status_updates_matches_model(spark, folder):
    orders = read(folder, "meal_orders")
    state = {
        int(r.order_id): {"status": norm(r.status), "prep": int(r.preparation_time), "notified": val(r.notified),
                          "ready_notified": val(r.ready_notified), "accepted": 0, "rejected": 0}
        for r in orders.itertuples()
    }
    ev = distinct(read(folder, "order_events"))
    ev = ev[ev.kind == "status_update"].sort_values(["ts", "seq"])
    touched = set()
    for e in ev.itertuples():
        o = state.get(val(e.order_id))
        if o is None:
            continue
        touched.add(int(e.order_id))
        req = norm(e.status)
        ok = req in ("pending", "preparing", "ready", "closed") and not (o["status"] == "ready" and req not in ("ready", "closed"))
        if not ok:
            o["rejected"] += 1
            continue
        o["accepted"] += 1
        o["status"] = req
        if req == "ready":
            o["prep"], o["ready_notified"] = 0, False
        elif req == "preparing":
            o["notified"] = False
        elif req == "pending" and o["prep"] == 0:
            o["prep"] = 10
    expected = {k: (v["status"], v["prep"], v["notified"], v["ready_notified"], v["accepted"], v["rejected"]) for k, v in state.items() if k in touched}
    got = {
        r.order_id: (r.status, r.preparation_time, r.notified, r.ready_notified, r.accepted, r.rejected)
        for r in lifecycle.apply_status_updates(load_tables(spark, folder)).result.collect()
    }
    assert got == expected


def test_close_sessions_on_ready_matches_model(spark, folder):
    orders = read(folder, "meal_orders")
    sessions = read(folder, "table_sessions")
    status = {int(r.order_id): norm(r.status) for r in orders.itertuples()}
    session_of = {int(r.order_id): val(r.session_id) for r in orders.itertuples()}
    members = {}
    for oid, sid in session_of.items():
        if sid is not None:
            members.setdefault(sid, []).append(oid)
    open_ = {int(r.session_id) for r in sessions.itertuples() if norm(r.status) in ("active", "ordered")}
    ev = distinct(read(folder, "order_events"))
    ev = ev[ev.kind == "status_update"].sort_values(["ts", "seq"])
    closed = {}
    for e in ev.itertuples():
        oid = val(e.order_id)
        if oid not in status:
            continue
        req, cur = norm(e.status), status[oid]
        if req not in ("pending", "preparing", "ready", "closed") or (cur == "ready" and req not in ("ready", "closed")):
            continue
        status[oid] = req
        sid = session_of[oid]
        if sid in open_ and sid not in closed and all(status[m] == "ready" for m in members[sid]):
            closed[sid] = e.ts.to_pydatetime()
    got = {r.session_id: r.closed_at for r in lifecycle.close_sessions_on_ready(load_tables(spark, folder)).result.collect()}
    assert got == closed


def test_save_cart_notes_matches_model(spark, folder):
    lines = set(read(folder, "cart_lines").cart_item_id.astype(int))
    reqs = distinct(read(folder, "customer_requests"))
    reqs = reqs[reqs.kind == "note"].sort_values("seq")
    expected = {}
    for r in reqs.itertuples():
        cid = val(r.cart_item_id)
        if cid in lines:
            note = val(r.note)
            note = None if note is None else note.strip()
            expected[cid] = note or None
    got = {r.cart_item_id: r.customization_note for r in carts.save_cart_notes(load_tables(spark, folder)).result.collect()}
    assert got == expected


def test_checkout_matches_model(spark, folder):
    sessions = {int(r.session_id): norm(r.status) for r in read(folder, "table_sessions").itertuples()}
    menu = {int(r.item_id): (r.price, val(r.preparation_time)) for r in read(folder, "menu_items").itertuples()}
    carts_ = read(folder, "carts")
    open_carts = {}
    for r in carts_.itertuples():
        if norm(r.status) == "open":
            open_carts[int(r.user_id)] = max(open_carts.get(int(r.user_id), -1), int(r.cart_id))
    lines = read(folder, "cart_lines")
    by_cart = {}
    for r in lines.itertuples():
        if int(r.item_id) in menu:
            by_cart.setdefault(int(r.cart_id), []).append((int(r.item_id), int(r.quantity)))
    points = {int(r.user_id): int(val(r.loyalty_point) or 0) for r in read(folder, "app_users").itertuples()}
    emptied = set()
    reqs = distinct(read(folder, "customer_requests"))
    reqs = reqs[reqs.kind == "checkout"].sort_values("seq")
    expected = {}
    for r in reqs.itertuples():
        uid, sid = val(r.user_id), val(r.session_id)
        cart = open_carts.get(uid)
        items = [] if uid in emptied else by_cart.get(cart, [])
        if sid not in sessions:
            reason = "no_session"
        elif sessions[sid] not in ("active", "ordered"):
            reason = "session_closed"
        elif cart is None:
            reason = "no_cart"
        elif not items:
            reason = "empty_cart"
        elif val(r.payment_method) not in ("cash", "card"):
            reason = "bad_method"
        else:
            reason = None
        if reason:
            expected[int(r.seq)] = (False, reason, None, None, None)
            continue
        subtotal = sum(menu[i][0] * q for i, q in items)
        p = points.get(uid, 0)
        discount = 0
        if val(r.redeem) and p >= 100:
            quoted = val(r.quoted_discount)
            discount = quoted if quoted is not None else min(p // 100, subtotal)
        total = max(subtotal - discount, 0)
        preps = [menu[i][1] for i, _ in items if menu[i][1] is not None]
        prep = max(preps) if preps else None
        prep = 10 if not prep else prep
        expected[int(r.seq)] = (True, None, total, prep, int(p - 100 * discount + int(total // 1)))
        points[uid] = expected[int(r.seq)][4]
        emptied.add(uid)
    got = {r.seq: (r.accepted, r.reason, r.total, r.prep, r.new_balance) for r in carts.checkout_orders(load_tables(spark, folder)).result.collect()}
    assert got == expected


def _name_classes(spark, names):
    """Each name's class under the case- and accent-insensitive collation, as Spark defines it."""
    df = spark.createDataFrame([(n,) for n in set(names) if n is not None], "n string")
    rows = df.select("n", name_key("n").alias("k")).groupBy("k").agg(F.min("n").alias("c"), F.collect_list("n").alias("ns")).collect()
    return {n: r.c for r in rows for n in r.ns}


def test_import_accounts_matches_model(spark, folder):
    import re

    users = read(folder, "app_users")
    reqs = read(folder, "admin_requests")
    reqs = reqs[reqs.kind.isin(["signup", "staff_add"])].sort_values("seq")
    cls = _name_classes(spark, list(users.username) + list(reqs.username))
    names = {cls[n] for n in users.username}
    phones = {p for p in users.phone_number if p is not None}
    expected = {}
    for r in reqs.itertuples():
        role = 1 if r.kind == "signup" else val(r.role_id)
        phone = val(r.phone_number)
        shape = None if phone is None else re.sub(r"[ \-.()]", "", phone)
        if role not in (1, 2, 3):
            reason = "bad_role"
        elif not shape or not re.fullmatch(r"\+[0-9]{7,15}", shape):
            reason = "invalid_phone"
        elif val(r.username) is not None and cls[r.username] in names:
            reason = "username_taken"
        elif phone in phones:
            reason = "phone_taken"
        else:
            reason = None
            if val(r.username) is not None:
                names.add(cls[r.username])
            phones.add(phone)
        expected[int(r.seq)] = (reason is None, reason)
    got = {r.seq: (r.accepted, r.reason) for r in accounts.import_accounts(load_tables(spark, folder)).result.collect()}
    assert got == expected


def test_update_accounts_matches_model(spark, folder):
    users = read(folder, "app_users")
    reqs = read(folder, "admin_requests")
    reqs = reqs[reqs.kind.isin(["profile_edit", "staff_edit"])].sort_values("seq")

    def trim(s):
        return None if s is None else s.strip()

    cls = _name_classes(spark, list(users.username) + [trim(n) if k == "profile_edit" else n for n, k in zip(reqs.username, reqs.kind)])
    acct = {int(r.user_id): {"name": r.username, "phone": val(r.phone_number), "role": val(r.role_id)} for r in users.itertuples()}
    expected = {}
    for r in reqs.itertuples():
        uid = val(r.user_id)
        profile = r.kind == "profile_edit"
        name = trim(val(r.username)) if profile else val(r.username)
        phone = val(r.phone_number)
        if profile:
            phone = trim(phone) or None
        others = [a for k, a in acct.items() if k != uid]
        if uid not in acct:
            reason = "unknown_user"
        elif profile and not name:
            reason = "empty_username"
        elif not profile and acct[uid]["role"] != 2:
            reason = "not_staff"
        elif name is not None and any(a["name"] is not None and cls.get(a["name"]) == cls.get(name) for a in others):
            reason = "username_taken"
        elif not profile and phone is not None and any(a["phone"] == phone for a in others):
            reason = "phone_taken"
        else:
            reason = None
            acct[uid]["name"], acct[uid]["phone"] = name, phone
        expected[int(r.seq)] = (reason is None, reason, name if reason is None else None, phone if reason is None else None)
    got = {r.seq: (r.accepted, r.reason, r.username, r.phone_number) for r in accounts.update_accounts(load_tables(spark, folder)).result.collect()}
    assert got == expected


def accepted_starts(events, timeout=pd.Timedelta(minutes=20)):
    """Verdict per start request, taking events one at a time in (ts, seq) order."""
    active, verdicts = {}, {}
    for e in events.sort_values(["ts", "seq"]).itertuples():
        table, session = val(e.table_number), val(e.session_id)
        if e.kind in ("order_placed", "close_requested"):
            active = {t: a for t, a in active.items() if session is None or a[0] != session}
        elif e.kind == "session_started":
            held = active.get(table)
            if table is None:
                verdicts[int(e.seq)] = (False, "no_table")
            elif held and e.ts < held[1] + timeout:
                verdicts[int(e.seq)] = (False, "table_active")
            else:
                active[table] = (session, e.ts)
                verdicts[int(e.seq)] = (True, None)
    return verdicts


def test_start_table_sessions_matches_model(spark, folder):
    change = lifecycle.start_table_sessions(load_tables(spark, folder))
    got = {r.seq: (r.accepted, r.reason) for r in change.result.collect()}
    assert got == accepted_starts(distinct(read(folder, "order_events")))


def test_busy_table_accepts_one_start_after_another(spark):
    """Made-up starts seconds to minutes apart at one table, for two days, with early ends and ties."""
    rng = random.Random(5)
    now, rows = pd.Timestamp("2024-01-01"), []
    for session in range(1500):
        now += pd.Timedelta(minutes=rng.choice([0, 1, 1, 2, 5, 10]))
        rows.append((now, "session_started", 1 if rng.random() < 0.9 else 2, session))
        if rng.random() < 0.6:
            rows.append((now + pd.Timedelta(minutes=rng.choice([0, 3, 8, 20, 30])), rng.choice(["order_placed", "close_requested"]), None, session))
    rng.shuffle(rows)
    events = [(i, ts.to_pydatetime(), kind, table, session) for i, (ts, kind, table, session) in enumerate(rows)]
    log = spark.createDataFrame(events, "seq long, ts timestamp_ntz, kind string, table_number int, session_id long")
    change = lifecycle.start_table_sessions(tables_from_frames(spark, order_events=log))
    got = {r.seq: (r.accepted, r.reason) for r in change.result.collect()}
    assert got == accepted_starts(pd.DataFrame(events, columns=["seq", "ts", "kind", "table_number", "session_id"]).astype({"table_number": "Int64"}))


def test_add_to_carts_matches_model(spark, folder):
    users = set(read(folder, "app_users").user_id.astype(int))
    items = set(read(folder, "menu_items").item_id.astype(int))
    carts_ = read(folder, "carts")
    current = {}
    for r in carts_.itertuples():
        if norm(r.status) == "open":
            current[int(r.user_id)] = max(current.get(int(r.user_id), -1), int(r.cart_id))
    lines = {}
    for r in read(folder, "cart_lines").sort_values("cart_item_id").itertuples():
        lines.setdefault((int(r.cart_id), int(r.item_id)), int(r.quantity))
    reqs = distinct(read(folder, "customer_requests"))
    reqs = reqs[reqs.kind == "add_item"].sort_values("seq")
    added, qty, new_cart = {}, {}, {}
    for r in reqs.itertuples():
        uid, iid = val(r.user_id), val(r.item_id)
        if uid is None or uid not in users or iid not in items:
            continue
        cart = current.get(uid)
        if cart is None:
            cart = new_cart.setdefault(uid, ("new", uid))
        key = (cart, iid)
        qty[key] = qty.get(key, lines.get(key, 0)) + 1
        added[(uid, iid)] = added.get((uid, iid), 0) + 1
    expected = {k: (added[k], qty[(current.get(k[0], ("new", k[0])), k[1])], k[0] in current) for k in added}
    got = {}
    for r in carts.add_to_carts(load_tables(spark, folder)).result.collect():
        got[(r.user_id, r.item_id)] = (r.added, r.quantity, r.cart_id == current.get(r.user_id))
    assert got == expected


def test_delete_staff_matches_model(spark, folder):
    users = {int(r.user_id): val(r.role_id) for r in read(folder, "app_users").itertuples()}
    refs = set(read(folder, "carts").user_id) | set(read(folder, "meal_orders").user_id) | set(read(folder, "reviews").user_id)
    reqs = read(folder, "admin_requests")
    reqs = reqs[reqs.kind == "staff_delete"].sort_values("seq")
    gone, expected = set(), {}
    for r in reqs.itertuples():
        uid = val(r.user_id)
        if uid is None or uid not in users or uid in gone or users[uid] != 2:
            reason = "not_staff"
        elif uid in refs:
            reason = "referenced"
        else:
            reason = None
            gone.add(uid)
        expected[int(r.seq)] = (reason is None, reason)
    got = {r.seq: (r.accepted, r.reason) for r in accounts.delete_staff(load_tables(spark, folder)).result.collect()}
    assert got == expected


def test_check_keys_matches_model(spark, folder):
    expected = set()
    for name, key in [("app_users", "user_id"), ("menu_items", "item_id"), ("table_sessions", "session_id"), ("carts", "cart_id"),
                      ("cart_lines", "cart_item_id"), ("meal_orders", "order_id"), ("order_details", "order_item_id"),
                      ("payments", "payment_id"), ("reviews", "review_id"), ("meal_orders", "cart_id"), ("payments", "order_id")]:
        counts = read(folder, name)[key].dropna().astype("int64").value_counts()
        expected |= {(name, key, str(v), int(n)) for v, n in counts.items() if n > 1}
    names = list(read(folder, "app_users").username)
    cls = _name_classes(spark, names)
    groups = {}
    for n in names:
        groups.setdefault(cls[n], []).append(n)
    expected |= {("app_users", "username", min(g), len(g)) for g in groups.values() if len(g) > 1}
    got = {(r.table_name, r.key_column, r.value, r.n) for r in quality.check_keys(load_tables(spark, folder)).collect()}
    assert got == expected


def test_duplicate_account_matches_matches_model(spark, folder):
    users = read(folder, "app_users")
    reqs = read(folder, "admin_requests")
    reqs = reqs[reqs.kind.isin(["signup", "staff_add", "profile_edit", "staff_edit"])]
    cls = _name_classes(spark, list(users.username) + list(reqs.username))
    expected = set()
    for r in reqs.itertuples():
        own = val(r.user_id)
        for u in users.itertuples():
            if own is not None and int(u.user_id) == own:
                continue
            if val(r.username) is not None and cls[r.username] == cls[u.username]:
                expected.add((int(r.seq), int(u.user_id), "username"))
            if val(r.phone_number) is not None and val(u.phone_number) is not None and r.phone_number == u.phone_number:
                expected.add((int(r.seq), int(u.user_id), "phone"))
    got = {(r.seq, r.user_id, r.matched_on) for r in accounts.duplicate_account_matches(load_tables(spark, folder)).collect()}
    assert got == expected


def test_customer_directory_page_is_a_slice_of_the_name_order(spark, folder):
    users = read(folder, "app_users")
    customers = users[users.role_id == 1]
    df = spark.createDataFrame([(int(r.user_id), r.username) for r in customers.itertuples()], "user_id long, username string")
    ordered = [r.user_id for r in df.orderBy(name_key("username"), "user_id").collect()]
    page = accounts.customer_directory_page(load_tables(spark, folder), page=3, size=7).orderBy("pos").collect()
    assert [r.user_id for r in page] == ordered[14:21]
    assert [r.pos for r in page] == list(range(15, 22))
    assert {r.total_pages for r in page} == {-(-len(ordered) // 7)}


def test_session_history_search_matches_model(spark, folder):
    import datetime as dt

    as_of = dt.datetime(2024, 2, 15, 12, 0)
    sessions = read(folder, "table_sessions")
    orders = read(folder, "meal_orders")
    names = {int(r.user_id): r.username for r in read(folder, "app_users").itertuples()}
    closed = sessions[[norm(s) == "closed" for s in sessions.status]]
    by_session = {}
    for r in orders.itertuples():
        if val(r.session_id) is not None:
            by_session.setdefault(int(r.session_id), set()).add(names.get(int(r.user_id)))
    for customer, period in [("ka", "week"), ("  KA ", "today"), ("", "all"), ("zz-none", "all")]:
        needle = customer.strip().lower()
        expected = set()
        for r in closed.itertuples():
            sid = int(r.session_id)
            if sid not in by_session:
                continue
            who = {n for n in by_session[sid] if n is not None}
            if needle and not any(needle in n.lower() for n in who):
                continue
            created = None if pd.isna(r.created_at) else r.created_at.to_pydatetime()
            if period == "today" and created is not None and created.date() != as_of.date():
                continue
            if period == "week" and created is not None and created < as_of - dt.timedelta(days=7):
                continue
            expected.add(sid)
        got = {r.session_id for r in service.session_history_search(load_tables(spark, folder), customer, period).collect()}
        assert got == expected, (customer, period)


def test_board_changes_match_model(spark, folder):
    board = ("pending", "preparing", "ready", "closed")
    orders = read(folder, "meal_orders")
    before = {int(r.order_id): norm(r.status) for r in orders.itertuples()}
    after = dict(before)
    ev = distinct(read(folder, "order_events"))
    for e in ev[ev.kind == "status_update"].sort_values(["ts", "seq"]).itertuples():
        oid = val(e.order_id)
        if oid not in after:
            continue
        req, cur = norm(e.status), after[oid]
        if req in board and not (cur == "ready" and req not in ("ready", "closed")):
            after[oid] = req
    expected = set()
    for oid in before:
        old = before[oid] if before[oid] in board else None
        new = after[oid] if after[oid] in board else None
        if old is None and new is not None:
            expected.add((oid, "new", None, new))
        elif new is None and old is not None:
            expected.add((oid, "removed", old, None))
        elif old != new:
            expected.add((oid, "status", old, new))
    got = {(r.order_id, r.change, r.old_status, r.new_status) for r in lifecycle.board_changes(load_tables(spark, folder)).collect()}
    assert got == expected


def test_dashboard_refresh_matches_timers_after_auto_ready(spark, folder):
    t = load_tables(spark, folder)
    change = lifecycle.staff_dashboard_refresh(t)
    ready = {r.id for r in lifecycle.auto_ready_orders(t).result.collect() if r.kind == "order"}
    timers = {r.order_id: r for r in service.order_timers(t).collect()}
    statuses = {r.order_id: r.status for r in t.meal_orders.collect()}
    expected = {}
    for oid, s in statuses.items():
        s = "ready" if oid in ready else s
        if s in ("pending", "preparing", "ready", "closed"):
            prep = 10 if oid in ready else timers[oid].prep
            expected[oid] = (s, prep, timers[oid].wait_minutes, max(prep - timers[oid].wait_minutes, 0))
    got = {r.order_id: (r.status, r.prep, r.wait_minutes, r.remaining_minutes) for r in change.result.collect()}
    assert got == expected
    counts = change.extras["board_counts"].first()
    assert counts.active_orders == len(expected)
    assert counts.ready_orders == sum(1 for v in expected.values() if v[0] == "ready")


def test_json_feeds_match_tables(spark, folder):
    import json

    from miseplace.sources import feeds

    users = read(folder, "app_users")
    expected = {
        int(r.user_id): {"user_id": int(r.user_id), "username": r.username, "email": val(r.email),
                         "phone_number": val(r.phone_number), "loyalty_point": None if pd.isna(r.loyalty_point) else int(r.loyalty_point)}
        for r in users.itertuples() if val(r.role_id) == 1
    }
    got = {r.user_id: json.loads(r.json) for r in feeds.customer_feed_json(load_tables(spark, folder)).collect()}
    assert got == expected
    counts = read(folder, "meal_orders").session_id.dropna().astype("int64").value_counts()
    sessions = read(folder, "table_sessions")
    expected = {
        int(r.session_id): {"session_id": int(r.session_id), "table_number": int(r.table_number), "status": norm(r.status),
                            "created_at": "None" if pd.isna(r.created_at) else r.created_at.strftime("%Y-%m-%d %H:%M:%S"),
                            "order_count": int(counts.get(r.session_id, 0))}
        for r in sessions.itertuples()
    }
    got = {r.session_id: json.loads(r.json) for r in feeds.session_feed_json(load_tables(spark, folder)).collect()}
    assert got == expected
