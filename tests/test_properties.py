"""Properties of the request jobs on random small inputs built here.

* status updates and cart-line edits equal a one-at-a-time model;
* applying a batch in two halves equals applying it whole;
* auto-ready and idle expiry change nothing when run again at the same moment.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from miseplace.operators import carts, lifecycle
from miseplace.sources.tables import tables_from_frames

T0 = dt.datetime(2024, 2, 15, 10, 0)
STATUSES = ["pending", "preparing", "ready", "closed", " Ready", "served", None]
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

orders_st = st.lists(st.sampled_from(["pending", "preparing", "ready", "closed", "completed"]), min_size=1, max_size=4)
updates_st = st.lists(st.tuples(st.integers(0, 5), st.sampled_from(STATUSES), st.integers(0, 3)), max_size=12)


def _orders(spark, statuses):
    rows = [(i, 1, 1, T0, s, 0 if s == "ready" else 15, None, True, True) for i, s in enumerate(statuses)]
    return spark.createDataFrame(
        rows,
        "order_id long, user_id long, session_id long, timestamp timestamp_ntz, status string, "
        "preparation_time int, total_amount decimal(10,2), notified boolean, ready_notified boolean",
    )


def _events(spark, updates, first_seq=1):
    rows = [(first_seq + i, T0 + dt.timedelta(minutes=m), "status_update", o, s) for i, (o, s, m) in enumerate(updates)]
    return spark.createDataFrame(rows, "seq long, ts timestamp_ntz, kind string, order_id long, status string")


def _status_model(statuses, updates):
    state = {i: [s, 0 if s == "ready" else 15] for i, s in enumerate(statuses)}
    closed_at = None
    for seq, (o, s, m) in sorted(enumerate(updates, 1), key=lambda x: (x[1][2], x[0])):
        if o not in state:
            continue
        req = None if s is None else s.strip().lower()
        cur = state[o][0]
        if req not in ("pending", "preparing", "ready", "closed") or (cur == "ready" and req not in ("ready", "closed")):
            continue
        state[o][0] = req
        if req == "ready":
            state[o][1] = 0
        elif req == "pending" and state[o][1] == 0:
            state[o][1] = 10
        if closed_at is None and all(v[0] == "ready" for v in state.values()):
            closed_at = T0 + dt.timedelta(minutes=m)
    return {k: tuple(v) for k, v in state.items()}, closed_at


@SETTINGS
@given(statuses=orders_st, updates=updates_st)
def test_status_updates_equal_model(spark, statuses, updates):
    sessions = spark.createDataFrame([(1, 1, "ordered")], "session_id long, table_number int, status string")
    t = tables_from_frames(spark, meal_orders=_orders(spark, statuses), order_events=_events(spark, updates),
                           table_sessions=sessions)
    expected, closed_at = _status_model(statuses, updates)
    change = lifecycle.apply_status_updates(t)
    got = {r.order_id: (r.status, r.preparation_time) for r in change.tables["meal_orders"].collect()}
    assert got == expected
    closes = [r.closed_at for r in lifecycle.close_sessions_on_ready(t).result.collect()]
    assert closes == ([closed_at] if closed_at else [])


@SETTINGS
@given(statuses=orders_st, updates=updates_st)
def test_status_updates_in_two_halves_equal_whole(spark, statuses, updates):
    updates = [(o, s, i) for i, (o, s, _) in enumerate(updates)]
    half = len(updates) // 2
    whole = tables_from_frames(spark, meal_orders=_orders(spark, statuses), order_events=_events(spark, updates))
    first = tables_from_frames(spark, meal_orders=_orders(spark, statuses), order_events=_events(spark, updates[:half]))
    after_first = lifecycle.apply_status_updates(first).tables["meal_orders"]
    second = tables_from_frames(
        spark, meal_orders=after_first, order_events=_events(spark, updates[half:], first_seq=half + 1)
    )
    split = lifecycle.apply_status_updates(second).tables["meal_orders"]
    full = lifecycle.apply_status_updates(whole).tables["meal_orders"]
    cols = ["order_id", "status", "preparation_time", "notified", "ready_notified"]
    assert sorted(split.select(cols).collect()) == sorted(full.select(cols).collect())


edits_st = st.lists(st.tuples(st.integers(1, 3), st.sampled_from(["increase", "decrease", "remove"])), max_size=10)


@SETTINGS
@given(quantities=st.lists(st.integers(0, 3), min_size=1, max_size=3), edits=edits_st)
def test_cart_edits_equal_model(spark, quantities, edits):
    lines = spark.createDataFrame([(i + 1, 1, 1, q) for i, q in enumerate(quantities)],
                                  "cart_item_id long, cart_id long, item_id long, quantity int")
    reqs = spark.createDataFrame([(i + 1, T0, k, c) for i, (c, k) in enumerate(edits)],
                                 "seq long, ts timestamp_ntz, kind string, cart_item_id long")
    t = tables_from_frames(spark, cart_lines=lines, customer_requests=reqs)
    state = {i + 1: q for i, q in enumerate(quantities)}
    for c, k in edits:
        if state.get(c) is None:
            continue
        q = state[c] + (1 if k == "increase" else -1)
        state[c] = None if k == "remove" or (k == "decrease" and q <= 0) else q
    expected = {c: q for c, q in state.items() if q is not None}
    got = {r.cart_item_id: r.quantity for r in carts.adjust_cart_lines(t).tables["cart_lines"].collect()}
    assert got == expected


@SETTINGS
@given(statuses=orders_st, minutes=st.lists(st.integers(-40, 40), min_size=4, max_size=4))
def test_time_driven_jobs_are_idempotent(spark, statuses, minutes):
    as_of = T0 + dt.timedelta(minutes=30)
    orders = _orders(spark, statuses)
    sessions = spark.createDataFrame(
        [(1, 1, "ordered", T0 + dt.timedelta(minutes=minutes[0]), None), (2, 2, "active", T0 + dt.timedelta(minutes=minutes[1]), None)],
        "session_id long, table_number int, status string, created_at timestamp_ntz, updated_at timestamp_ntz",
    )
    t = tables_from_frames(spark, meal_orders=orders, table_sessions=sessions)
    once = lifecycle.auto_ready_orders(t, as_of)
    again = t.replace(meal_orders=once.tables["meal_orders"], table_sessions=once.tables["table_sessions"])
    assert lifecycle.auto_ready_orders(again, as_of).result.count() == 0
    expired = lifecycle.expire_idle_sessions(t, as_of)
    after = t.replace(table_sessions=expired.tables["table_sessions"])
    assert lifecycle.expire_idle_sessions(after, as_of).result.count() == 0
