"""Carts, loyalty points and checkout.

A user's current cart is the open cart with the highest id.  Points: a
purchase earns one point per whole dollar paid; 100 points redeem one dollar.

Request jobs are set-based but equal to applying the requests one by one in
``seq`` order:

* adding to a cart only counts units per (user, item);
* cart-line edits depend on their path (a line that reaches zero is gone for
  good), so they use a running sum per line;
* checkout succeeds at most once per user and batch, because a successful
  checkout leaves the user an empty cart; later checkouts find it empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from miseplace.functions.expressions import (
    MONEY_SUM,
    blank_to_null,
    is_in,
    money_sum,
    prep_minutes,
    strip_space,
    zero_money,
)
from miseplace.functions.rules import DEFAULT_RULES, OPEN_SESSION_STATUSES, PAYMENT_METHODS, Rules
from miseplace.functions.checkpoints import materialize
from miseplace.operators.change import Change
from miseplace.operators.reports import customers
from miseplace.sources.tables import Tables, distinct_seq, of_kind


def current_carts(t: Tables) -> DataFrame:
    """Each user's current cart: the open cart with the highest id."""
    return t.carts.filter(F.col("status") == "open").groupBy("user_id").agg(F.max("cart_id").alias("cart_id"))


def current_cart_lines(t: Tables) -> DataFrame:
    """Lines of every current cart priced at today's menu price, with the note as a list."""
    lines = t.cart_lines.join(current_carts(t), "cart_id")
    priced = lines.join(t.menu().select("item_id", "name", "category", "price"), "item_id")
    note = F.col("customization_note")
    return priced.select(
        "user_id",
        "cart_id",
        "cart_item_id",
        "item_id",
        "name",
        "category",
        "price",
        "quantity",
        money_sum(F.col("price") * F.col("quantity")).alias("line_total"),
        F.when(note.isNull() | (note == ""), F.array().cast("array<string>")).otherwise(F.array(note)).alias(
            "customisations"
        ),
    )


def _cart_subtotals(t: Tables) -> DataFrame:
    """Per user with a current cart: cart_id, subtotal of priced lines (NULL without any) and max prep."""
    lines = t.cart_lines.join(t.menu().select("item_id", "price", "preparation_time"), "item_id")
    per_cart = lines.groupBy("cart_id").agg(
        F.sum(F.col("price") * F.col("quantity")).cast(MONEY_SUM).alias("subtotal"),
        F.max("preparation_time").alias("max_prep"),
    )
    return current_carts(t).join(per_cart, "cart_id", "left")


def _points(c: str = "loyalty_point") -> F.Column:
    return F.coalesce(F.col(c), F.lit(0))


def _dollars(points: F.Column, rules: Rules) -> F.Column:
    """Whole dollars the points are worth, rounded down (negative balances give negative dollars)."""
    return F.floor(points / F.lit(rules.points_per_dollar_redeemed)).cast("bigint")


def loyalty_status(t: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each customer's progress to the next redeemable dollar and what can be redeemed now."""
    per = rules.points_per_dollar_redeemed
    p = _points()
    progress = F.pmod(p, F.lit(per))
    return customers(t).select(
        "user_id",
        p.cast("int").alias("points"),
        progress.cast("int").alias("progress"),
        F.when(progress == 0, F.lit(0)).otherwise(F.lit(per) - progress).cast("int").alias("points_to_next"),
        _dollars(p, rules).cast("int").alias("discount"),
        (_dollars(p, rules) * per).cast("int").alias("redeemable_points"),
        (p >= per).alias("can_redeem"),
    )


def cart_totals(t: Tables, redeem: bool = True, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each customer's current cart total, the optional points redemption, and points earned."""
    per = rules.points_per_dollar_redeemed
    carts = _cart_subtotals(t).select("user_id", "cart_id", "subtotal")
    joined = customers(t).join(carts, "user_id", "left")
    subtotal = F.coalesce(F.col("subtotal"), zero_money())
    p = _points()
    applies = F.lit(bool(redeem)) & (p >= per)
    shown = F.when(applies, F.greatest(subtotal - _dollars(p, rules), zero_money())).otherwise(subtotal)
    return joined.select(
        "user_id",
        "cart_id",
        subtotal.alias("subtotal"),
        money_sum(shown).alias("displayed_total"),
        F.floor(shown).cast("bigint").alias("points_earned"),
    )


def loyalty_quotes(t: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Answer quote requests with the cart total, the points discount and the new total."""
    per = rules.points_per_dollar_redeemed
    reqs = distinct_seq(of_kind(t.customer_requests, "quote")).select("seq", "user_id", "redeem")
    carts = _cart_subtotals(t).select("user_id", "subtotal")
    joined = reqs.join(carts, "user_id", "left").join(t.app_users.select("user_id", "loyalty_point"), "user_id", "left")
    p = _points()
    ok = F.col("subtotal").isNotNull()
    applies = F.coalesce(F.col("redeem"), F.lit(False)) & (p >= per)
    discount = F.when(applies, F.least(_dollars(p, rules).cast(MONEY_SUM), F.col("subtotal"))).otherwise(zero_money())
    return joined.select(
        "seq",
        "user_id",
        F.when(ok, F.col("subtotal")).alias("order_total"),
        F.when(ok, money_sum(discount)).alias("discount"),
        F.when(ok, money_sum(F.col("subtotal") - discount)).alias("new_total"),
        F.when(~ok, F.lit("no_open_cart")).alias("error"),
    )


# ---------------------------------------------------------------- cart requests


def _known(df: DataFrame, key: str, flag: str) -> DataFrame:
    return df.select(key).distinct().withColumn(flag, F.lit(True))


def add_to_carts(t: Tables) -> Change:
    """Add one unit per request to the user's current cart, creating the cart or line if needed."""
    reqs = distinct_seq(of_kind(t.customer_requests, "add_item")).select("seq", "ts", "user_id", "item_id")
    checked = reqs.join(_known(t.app_users, "user_id", "_u"), "user_id", "left").join(
        _known(t.menu_items, "item_id", "_i"), "item_id", "left"
    )
    reason = F.when(F.col("_u").isNull(), "unknown_user").when(F.col("_i").isNull(), "unknown_item")
    checked = checked.withColumn("reason", reason)
    accepted = checked.filter(F.col("reason").isNull())

    tops = t.carts.agg(F.coalesce(F.max("cart_id"), F.lit(0)).alias("_top_cart")).crossJoin(
        t.cart_lines.agg(F.coalesce(F.max("cart_item_id"), F.lit(0)).alias("_top_line"))
    )
    per_user = accepted.groupBy("user_id").agg(F.min("seq").alias("_first_seq"), F.min("ts").alias("_first_ts"))
    carts = (
        per_user.join(current_carts(t), "user_id", "left")
        .crossJoin(F.broadcast(tops))
        .withColumn("_new_cart", F.col("cart_id").isNull())
        .withColumn("cart_id", F.coalesce(F.col("cart_id"), F.col("_top_cart") + F.col("_first_seq")))
    )
    adds = accepted.groupBy("user_id", "item_id").agg(
        F.count(F.lit(1)).alias("added"), F.min("seq").alias("_first_seq")
    )
    existing = t.cart_lines.groupBy("cart_id", "item_id").agg(
        F.min(F.struct("cart_item_id", "quantity")).alias("_line")
    )
    lines = materialize(
        adds.join(carts.select("user_id", "cart_id", "_new_cart"), "user_id")
        .join(existing, ["cart_id", "item_id"], "left")
        .crossJoin(F.broadcast(tops.select("_top_line")))
        .withColumns(
            {
                "cart_item_id": F.coalesce(F.col("_line.cart_item_id"), F.col("_top_line") + F.col("_first_seq")),
                "quantity": (F.coalesce(F.col("_line.quantity"), F.lit(0)) + F.col("added")).cast("int"),
                "_new_line": F.col("_line").isNull(),
            }
        )
    )
    result = lines.select("user_id", "item_id", "cart_id", F.col("added").cast("bigint"), "quantity")

    new_carts = carts.filter("_new_cart").select(
        "cart_id", "user_id", F.col("_first_ts").alias("c_date"), F.col("_first_ts").alias("u_date"), F.lit("open").alias("status")
    )
    changed = lines.select("cart_item_id", F.col("quantity").alias("_q"), "_new_line")
    kept = t.cart_lines.join(changed.filter(~F.col("_new_line")), "cart_item_id", "left").select(
        "cart_item_id", "cart_id", "item_id", F.coalesce("_q", "quantity").cast("int").alias("quantity"), "customization_note"
    )
    created = lines.filter("_new_line").select(
        "cart_item_id", "cart_id", "item_id", "quantity", F.lit(None).cast("string").alias("customization_note")
    )
    rejects = checked.filter(F.col("reason").isNotNull()).select("seq", "user_id", "item_id", "reason")
    return Change(
        result=result,
        tables={"carts": t.carts.unionByName(new_carts), "cart_lines": kept.unionByName(created)},
        rejects=rejects,
    )


def adjust_cart_lines(t: Tables) -> Change:
    """Apply increase, decrease and remove requests per line in seq order; zero deletes for good."""
    named = of_kind(t.customer_requests, "increase", "decrease", "remove").filter(F.col("cart_item_id").isNotNull())
    reqs = distinct_seq(named).select("seq", "kind", "cart_item_id")
    start = t.cart_lines.select("cart_item_id", F.col("quantity").alias("_q0"))
    step = F.when(F.col("kind") == "increase", 1).when(F.col("kind") == "decrease", -1).otherwise(0)
    # Requests for one line form a short path; the running sum follows it in seq order.
    path = Window.partitionBy("cart_item_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    steps = reqs.join(start, "cart_item_id", "left").withColumn("_after", F.col("_q0") + F.sum(step).over(path))
    kills = (F.col("kind") == "remove") | ((F.col("kind") == "decrease") & (F.col("_after") <= 0))
    per_line = steps.groupBy("cart_item_id").agg(
        F.max(F.col("_q0").isNotNull()).alias("exists"),
        F.max(F.coalesce(kills, F.lit(False))).alias("_killed"),
        F.max_by("_after", "seq").alias("_final"),
    )
    result = per_line.select(
        "cart_item_id",
        "exists",
        (F.col("exists") & F.col("_killed")).alias("deleted"),
        F.when(F.col("exists") & ~F.col("_killed"), F.col("_final")).cast("int").alias("quantity"),
    )
    finals = result.filter("exists").select("cart_item_id", "deleted", F.col("quantity").alias("_q"))
    lines = (
        t.cart_lines.join(finals, "cart_item_id", "left")
        .filter(~F.coalesce(F.col("deleted"), F.lit(False)))
        .withColumn("quantity", F.coalesce(F.col("_q"), F.col("quantity")).cast("int"))
        .select(*t.cart_lines.columns)
    )
    return Change(result=result, tables={"cart_lines": lines})


def save_cart_notes(t: Tables) -> Change:
    """Save notes on existing cart lines: trimmed, blank as NULL, the latest request wins."""
    reqs = distinct_seq(of_kind(t.customer_requests, "note")).select("seq", "cart_item_id", "note")
    latest = reqs.groupBy("cart_item_id").agg(F.max_by(F.struct("note"), "seq")["note"].alias("_note"))
    latest = latest.join(t.cart_lines.select("cart_item_id"), "cart_item_id", "left_semi")
    result = latest.select("cart_item_id", blank_to_null(strip_space("_note")).alias("customization_note"))
    lines = (
        t.cart_lines.join(result.withColumnRenamed("customization_note", "_new").withColumn("_hit", F.lit(True)), "cart_item_id", "left")
        .withColumn("customization_note", F.when(F.col("_hit"), F.col("_new")).otherwise(F.col("customization_note")))
        .select(*t.cart_lines.columns)
    )
    return Change(result=result, tables={"cart_lines": lines})


# ---------------------------------------------------------------- checkout


def checkout_orders(t: Tables, rules: Rules = DEFAULT_RULES) -> Change:
    """Turn checkout requests into pending orders, settle points, rotate carts, mark sessions ordered."""
    per = rules.points_per_dollar_redeemed
    reqs = distinct_seq(of_kind(t.customer_requests, "checkout")).select(
        "seq", "ts", "user_id", "session_id", "payment_method", "redeem", "quoted_discount"
    )
    sessions = t.table_sessions.select("session_id", is_in("status", OPEN_SESSION_STATUSES).alias("_open"))
    carts = _cart_subtotals(t)
    users = t.app_users.select("user_id", "loyalty_point")
    checked = reqs.join(sessions, "session_id", "left").join(carts, "user_id", "left").join(users, "user_id", "left")
    base = (
        F.when(F.col("_open").isNull(), "no_session")
        .when(~F.col("_open"), "session_closed")
        .when(F.col("cart_id").isNull(), "no_cart")
        .when(F.col("subtotal").isNull(), "empty_cart")
        .when(~is_in("payment_method", PAYMENT_METHODS), "bad_method")
    )
    checked = checked.withColumn("_snapshot_reason", base)
    # The first request of a user that passes on the snapshot succeeds; it leaves an empty cart behind.
    winners = (
        checked.filter(F.col("_snapshot_reason").isNull())
        .groupBy("user_id")
        .agg(F.min("seq").alias("_win"))
    )
    checked = checked.join(winners, "user_id", "left")
    after_win = F.col("_win").isNotNull() & (F.col("seq") > F.col("_win"))
    session_fail = F.col("_snapshot_reason").isin("no_session", "session_closed", "no_cart")
    reason = F.when(after_win & ~F.coalesce(session_fail, F.lit(False)), F.lit("empty_cart")).otherwise(
        F.col("_snapshot_reason")
    )
    p = _points()
    applies = F.coalesce(F.col("redeem"), F.lit(False)) & (p >= per)
    discount = F.when(
        applies, F.coalesce(F.col("quoted_discount").cast(MONEY_SUM), F.least(_dollars(p, rules).cast(MONEY_SUM), F.col("subtotal")))
    ).otherwise(zero_money())
    total = F.greatest(F.col("subtotal") - F.col("discount"), zero_money())
    # Every output table derives from these per-request decisions: compute them once.
    checked = materialize(
        checked.withColumn("reason", reason)
        .withColumn("accepted", F.col("reason").isNull())
        .withColumn("discount", money_sum(discount))
        .withColumn("total", money_sum(total))
        .withColumn("prep", prep_minutes("max_prep", rules))
        .withColumn(
            "new_balance",
            (p - F.col("discount") * per + F.floor(F.col("total"))).cast("bigint"),
        )
    )
    ok = F.col("accepted")
    result = checked.select(
        "seq",
        "user_id",
        "accepted",
        "reason",
        F.when(ok, F.col("subtotal")).alias("subtotal"),
        F.when(ok, F.col("discount")).alias("discount"),
        F.when(ok, F.col("total")).alias("total"),
        F.when(ok, F.col("prep")).alias("prep"),
        F.when(ok, F.col("new_balance")).alias("new_balance"),
    )
    done = checked.filter(ok)
    replaced, appended = _checkout_tables(t, done)
    rejects = checked.filter(~ok).select("seq", "user_id", "session_id", "reason")
    return Change(result=result, tables=replaced, appends=appended, rejects=rejects)


def pending_orders(done: DataFrame) -> DataFrame:
    """The order each successful checkout places, timed at the request."""
    return done.select(
        "order_id",
        "user_id",
        "cart_id",
        F.col("ts").alias("timestamp"),
        F.col("prep").alias("preparation_time"),
        F.lit("pending").alias("status"),
        F.col("total").cast("decimal(10,2)").alias("total_amount"),
        "session_id",
        F.lit(False).alias("notified"),
        F.lit(False).alias("ready_notified"),
    )


def confirmed_payments(done: DataFrame) -> DataFrame:
    """The payment of each successful checkout."""
    return done.select(
        "payment_id", "order_id", "payment_method", F.lit("confirmed").alias("payment_status"), F.col("ts").alias("date")
    )


def _checkout_tables(t: Tables, done: DataFrame) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """The six tables a batch of successful checkouts changes: (replaced tables, appended rows)."""
    tops = (
        t.meal_orders.agg(F.coalesce(F.max("order_id"), F.lit(0)).alias("_o"))
        .crossJoin(t.order_details.agg(F.coalesce(F.max("order_item_id"), F.lit(0)).alias("_d")))
        .crossJoin(t.payments.agg(F.coalesce(F.max("payment_id"), F.lit(0)).alias("_p")))
        .crossJoin(t.carts.agg(F.coalesce(F.max("cart_id"), F.lit(0)).alias("_c")))
    )
    done = done.crossJoin(F.broadcast(tops)).withColumn("order_id", F.col("_o") + F.col("seq"))
    orders = pending_orders(done)
    cart_lines = t.cart_lines.join(t.menu().select("item_id"), "item_id", "left_semi")
    details = cart_lines.join(done.select("cart_id", "order_id", "_d"), "cart_id").select(
        (F.col("_d") + F.col("cart_item_id")).alias("order_item_id"), "order_id", "item_id", "quantity", "customization_note"
    )
    payments = confirmed_payments(done.withColumn("payment_id", F.col("_p") + F.col("seq")))
    closed = done.select("cart_id", F.col("ts").alias("_ts"))
    carts = (
        t.carts.join(closed, "cart_id", "left")
        .withColumn("status", F.when(F.col("_ts").isNotNull(), F.lit("closed")).otherwise(F.col("status")))
        .withColumn("u_date", F.coalesce(F.col("_ts"), F.col("u_date")))
        .select(*t.carts.columns)
        .unionByName(
            done.select(
                (F.col("_c") + F.col("seq")).alias("cart_id"), "user_id", F.col("ts").alias("c_date"), F.col("ts").alias("u_date"), F.lit("open").alias("status")
            )
        )
    )
    touched = done.groupBy("session_id").agg(F.max("ts").alias("_ts"))
    sessions = (
        t.table_sessions.join(touched, "session_id", "left")
        .withColumn("status", F.when(F.col("_ts").isNotNull(), F.lit("ordered")).otherwise(F.col("status")))
        .withColumn("updated_at", F.coalesce(F.col("_ts"), F.col("updated_at")))
        .select(*t.table_sessions.columns)
    )
    balances = done.select("user_id", F.col("new_balance").cast("int").alias("_b"))
    users = (
        t.app_users.join(balances, "user_id", "left")
        .withColumn("loyalty_point", F.coalesce(F.col("_b"), F.col("loyalty_point")))
        .select(*t.app_users.columns)
    )
    replaced = {"carts": carts, "table_sessions": sessions, "app_users": users}
    appended = {"meal_orders": orders, "order_details": details, "payments": payments}
    return replaced, appended


def settle_loyalty(t: Tables, purchases: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Points settled over each user's purchases in seq order.

    ``purchases`` has user_id, seq, subtotal, redeem and quoted_discount.  When
    redeeming with at least 100 points, the discount is the quoted one, else
    min(floor(points / 100), subtotal); 100 points are used per dollar of
    discount, and the discounted total, rounded down, is earned.  Each
    discount depends on the balance the previous purchase left, so a user's
    purchases are folded in order (one batch's purchases of one user).
    Returns user_id, seq, discount, total, points_used, points_earned, balance.
    """
    per = rules.points_per_dollar_redeemed
    money = "decimal(20,2)"
    entries = purchases.select(
        "user_id",
        F.struct(
            "seq",
            F.col("subtotal").cast(money).alias("subtotal"),
            F.coalesce(F.col("redeem"), F.lit(False)).alias("redeem"),
            F.col("quoted_discount").cast(money).alias("quoted"),
        ).alias("p"),
    )
    per_user = entries.groupBy("user_id").agg(F.sort_array(F.collect_list("p")).alias("_ps"))
    start = F.struct(
        F.coalesce(F.col("loyalty_point"), F.lit(0)).cast("bigint").alias("balance"),
        F.array().cast(
            "array<struct<seq:bigint,discount:decimal(20,2),total:decimal(20,2),points_used:bigint,"
            "points_earned:bigint,balance:bigint>>"
        ).alias("out"),
    )

    def step(acc, p):
        bal = acc["balance"]
        applies = p["redeem"] & (bal >= per)
        dollars = F.floor(bal / F.lit(per)).cast(money)
        discount = F.when(applies, F.coalesce(p["quoted"], F.least(dollars, p["subtotal"]))).otherwise(F.lit(0).cast(money))
        discount = discount.cast(money)
        total = F.greatest(p["subtotal"] - discount, F.lit(0).cast(money)).cast(money)
        used = (discount * per).cast("bigint")
        earned = F.floor(total).cast("bigint")
        new_bal = (bal - used + earned).cast("bigint")
        row = F.struct(
            p["seq"].alias("seq"), discount.alias("discount"), total.alias("total"),
            used.alias("points_used"), earned.alias("points_earned"), new_bal.alias("balance"),
        )
        return F.struct(new_bal.alias("balance"), F.array_append(acc["out"], row).alias("out"))

    folded = per_user.join(t.app_users.select("user_id", "loyalty_point"), "user_id", "left").select(
        "user_id", F.explode(F.aggregate("_ps", start, step)["out"]).alias("r")
    )
    return folded.select("user_id", "r.*")


# ---------------------------------------------------------------- result SQL (DuckDB)

_N = "lower(trim({}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))"
_CURRENT = f"""
cur AS (SELECT user_id, max(cart_id) AS cart_id FROM carts WHERE {_N.format('status')} = 'open' GROUP BY 1),
sub AS (SELECT c.user_id, c.cart_id, CAST(sum(l.quantity * m.price) AS DECIMAL(20,2)) AS subtotal
        FROM cur c LEFT JOIN cart_lines l USING (cart_id) LEFT JOIN menu_items m ON m.item_id = l.item_id GROUP BY 1, 2)
"""

CURRENT_CARTS_SQL = f"WITH {_CURRENT} SELECT user_id, cart_id FROM cur"

CURRENT_CART_LINES_SQL = f"""
WITH {_CURRENT}
SELECT c.user_id, c.cart_id, l.cart_item_id, l.item_id, m.name, m.category, m.price, l.quantity,
       CAST(m.price * l.quantity AS DECIMAL(20,2)) AS line_total,
       CASE WHEN l.customization_note IS NULL OR l.customization_note = '' THEN []::VARCHAR[] ELSE [l.customization_note] END AS customisations
FROM cur c JOIN cart_lines l USING (cart_id) JOIN menu_items m ON m.item_id = l.item_id
"""

CART_TOTALS_SQL = f"""
WITH {_CURRENT},
t AS (SELECT u.user_id, s.cart_id, coalesce(s.subtotal, 0) AS subtotal, coalesce(u.loyalty_point, 0) AS p
      FROM app_users u LEFT JOIN sub s USING (user_id) WHERE u.role_id = 1),
d AS (SELECT *, CASE WHEN p >= 100 THEN greatest(subtotal - floor(p / 100), 0) ELSE subtotal END AS shown FROM t)
SELECT user_id, cart_id, CAST(subtotal AS DECIMAL(20,2)) AS subtotal, CAST(shown AS DECIMAL(20,2)) AS displayed_total,
       CAST(floor(shown) AS BIGINT) AS points_earned
FROM d
"""

LOYALTY_STATUS_SQL = """
WITH c AS (SELECT user_id, coalesce(loyalty_point, 0) AS p FROM app_users WHERE role_id = 1)
SELECT user_id, CAST(p AS INTEGER) AS points, CAST(((p % 100) + 100) % 100 AS INTEGER) AS progress,
       CAST(CASE WHEN ((p % 100) + 100) % 100 = 0 THEN 0 ELSE 100 - ((p % 100) + 100) % 100 END AS INTEGER) AS points_to_next,
       CAST(floor(p / 100) AS INTEGER) AS discount, CAST(100 * floor(p / 100) AS INTEGER) AS redeemable_points,
       p >= 100 AS can_redeem
FROM c
"""

LOYALTY_QUOTES_SQL = f"""
WITH {_CURRENT},
q AS (SELECT DISTINCT ON (seq) seq, user_id, redeem FROM customer_requests WHERE kind = 'quote'),
j AS (SELECT q.seq, q.user_id, q.redeem, s.subtotal, coalesce(u.loyalty_point, 0) AS p
      FROM q LEFT JOIN sub s USING (user_id) LEFT JOIN app_users u USING (user_id)),
d AS (SELECT *, CASE WHEN coalesce(redeem, false) AND p >= 100 THEN least(CAST(floor(p / 100) AS DECIMAL(20,2)), subtotal)
                     ELSE CAST(0 AS DECIMAL(20,2)) END AS disc FROM j)
SELECT seq, user_id, subtotal AS order_total,
       CASE WHEN subtotal IS NOT NULL THEN CAST(disc AS DECIMAL(20,2)) END AS discount,
       CASE WHEN subtotal IS NOT NULL THEN CAST(subtotal - disc AS DECIMAL(20,2)) END AS new_total,
       CASE WHEN subtotal IS NULL THEN 'no_open_cart' END AS error
FROM d
"""
