"""The whole customer request log, applied in ``seq`` order to one shared state.

A checkout buys the cart as earlier adds, edits and notes left it, with the points earlier checkouts left.
Requests touch each other only through one customer's current cart and points, so the log is split by the
customer whose cart a request reads or changes, whoever sent it; lines outside current carts stand alone.
Each customer's part then passes in order through a fold that holds that customer's cart and nothing else,
however long the part is.  What needs no cart (scans, reviews, closed sessions) is decided by joins before.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from miseplace.functions.checkpoints import written
from miseplace.functions.expressions import blank_to_null, is_in, money_sum, strip_space
from miseplace.functions.rules import DEFAULT_RULES, OPEN_SESSION_STATUSES, PAYMENT_METHODS, Rules
from miseplace.operators.carts import confirmed_payments, current_carts, pending_orders
from miseplace.operators.change import Change
from miseplace.operators.menu import ingest_reviews
from miseplace.sources.tables import Tables, distinct_seq, of_kind

LINE_EDITS = ("increase", "decrease", "remove", "note")
KINDS = ("add_item", *LINE_EDITS, "quote", "checkout", "review", "scan")

# Order of a customer's rows in the fold: the account and its cart, the cart's lines, the requests.
ACCOUNT, LINE, REQUEST = 0, 1, 2

# What the fold reads; money is in cents.
_STEPS = {
    "in_cart": "boolean", "owner": "bigint", "step": "int", "seq": "bigint", "kind": "string", "ts": "timestamp_ntz",
    "cart_id": "bigint", "cart_item_id": "bigint", "item_id": "bigint", "quantity": "int", "note": "string",
    "price": "bigint", "prep": "int", "redeem": "boolean", "quoted": "bigint", "payable": "boolean",
    "known": "boolean", "points": "bigint",
}
# What it returns: verdicts on requests, lines bought, lines changed (quantity NULL: deleted) and carts opened.
_EFFECTS = (
    "effect string, seq bigint, ts timestamp_ntz, user_id bigint, cart_id bigint, cart_item_id bigint, item_id bigint,"
    " quantity int, note string, reason string, total bigint, balance bigint, prep int"
)
_ARROW = pa.schema(
    [("effect", pa.string()), ("seq", pa.int64()), ("ts", pa.timestamp("us")), ("user_id", pa.int64()), ("cart_id", pa.int64()),
     ("cart_item_id", pa.int64()), ("item_id", pa.int64()), ("quantity", pa.int32()), ("note", pa.string()),
     ("reason", pa.string()), ("total", pa.int64()), ("balance", pa.int64()), ("prep", pa.int32())]
)


@dataclass
class _Line:
    cart: int
    item: int
    quantity: int | None
    note: str | None
    price: int | None
    prep: int | None
    created_by: int | None = None
    changed: bool = False


@dataclass
class _Customer:
    """One customer's cart and points while the log is applied; each call returns what a request changed."""

    top_cart: int
    top_line: int
    per_dollar: int
    default_prep: int
    user: int | None = None
    known: bool = False
    points: int = 0
    cart: int | None = None
    lines: dict[int, _Line] = field(default_factory=dict)
    # Lines of the current cart by item, lowest id first.
    shelf: dict[int, list[int]] = field(default_factory=dict)

    def hold(self, r: dict) -> None:
        self.lines[r["cart_item_id"]] = _Line(r["cart_id"], r["item_id"], r["quantity"], r["note"], r["price"], r["prep"])
        self.shelf.setdefault(r["item_id"], []).append(r["cart_item_id"])

    def apply(self, r: dict) -> Iterator[dict]:
        if r["kind"] == "add_item":
            yield from self.add(r)
        elif r["kind"] == "quote":
            yield self.quote(r)
        elif r["kind"] == "checkout":
            yield from self.checkout(r)
        else:
            yield self.edit(r)

    def open_cart(self, r: dict) -> dict:
        self.cart, self.shelf = self.top_cart + r["seq"], {}
        return {"effect": "cart", "cart_id": self.cart, "user_id": self.user, "ts": r["ts"]}

    def add(self, r: dict) -> Iterator[dict]:
        reason = None if self.known else "unknown_user"
        if self.known and r["price"] is None:
            reason = "unknown_item"
        if reason is None:
            if self.cart is None:
                yield self.open_cart(r)
            held = self.shelf.setdefault(r["item_id"], [])
            if not held:
                held.append(self.top_line + r["seq"])
                self.lines[held[0]] = _Line(self.cart, r["item_id"], 0, None, r["price"], r["prep"], created_by=r["seq"])
            line = self.lines[held[0]]
            line.quantity, line.changed = line.quantity + 1, True
        yield verdict(r, reason)

    def edit(self, r: dict) -> dict:
        line = self.lines.get(r["cart_item_id"])
        if line is None or line.quantity is None:
            return verdict(r, "unknown_line")
        line.changed = True
        if r["kind"] == "note":
            line.note = r["note"]
        elif r["kind"] == "increase":
            line.quantity += 1
        else:
            line.quantity -= 1
            if r["kind"] == "remove" or line.quantity <= 0:
                line.quantity = None
                if line.cart == self.cart:
                    self.shelf[line.item].remove(r["cart_item_id"])
        return verdict(r)

    def priced(self) -> list[tuple[int, _Line]]:
        held = ((k, self.lines[k]) for ids in self.shelf.values() for k in ids)
        return [(k, line) for k, line in held if line.price is not None]

    def discount(self, r: dict, subtotal: int, quoted: int | None = None) -> int:
        if not r["redeem"] or self.points < self.per_dollar:
            return 0
        return min(self.points // self.per_dollar * 100, subtotal) if quoted is None else quoted

    def quote(self, r: dict) -> dict:
        lines = self.priced() if self.cart is not None else []
        if not lines:
            return verdict(r, "no_open_cart")
        subtotal = sum(line.price * line.quantity for _, line in lines)
        return verdict(r, total=subtotal - self.discount(r, subtotal))

    def checkout(self, r: dict) -> Iterator[dict]:
        lines = self.priced() if self.cart is not None else []
        if self.cart is None or not lines or not r["payable"]:
            yield verdict(r, "no_cart" if self.cart is None else "bad_method" if lines else "empty_cart")
            return
        subtotal = sum(line.price * line.quantity for _, line in lines)
        discount = self.discount(r, subtotal, r["quoted"])
        total = max(subtotal - discount, 0)
        balance = self.points - discount * self.per_dollar // 100 + total // 100
        prep = max((line.prep for _, line in lines if line.prep is not None), default=0) or self.default_prep
        yield verdict(r, total=total, balance=balance, prep=prep, cart_id=self.cart)
        for k, line in lines:
            yield {"effect": "bought", "seq": r["seq"], "cart_item_id": k, "item_id": line.item, "quantity": line.quantity, "note": line.note}
        # Points have no place to stay when the account is gone.
        self.points = balance if self.known else 0
        # No request can name the lines that the log itself made, so they are final once their cart closes.
        yield from self.settle([k for ids in self.shelf.values() for k in ids if self.lines[k].created_by is not None])
        yield self.open_cart(r)

    def settle(self, ids: list[int] | None = None) -> Iterator[dict]:
        """Hand over the changed lines among ``ids``, or among all that are held."""
        for k in list(self.lines) if ids is None else ids:
            line = self.lines.pop(k)
            if line.changed:
                yield {
                    "effect": "line", "seq": line.created_by, "cart_item_id": k, "cart_id": line.cart,
                    "item_id": line.item, "quantity": line.quantity, "note": line.note,
                }


def verdict(r: dict, reason: str | None = None, **found: int | None) -> dict:
    return {"effect": "verdict", "seq": r["seq"], "reason": reason, **found}


def _fold(top_cart: int, top_line: int, rules: Rules):
    """Applies rows sorted by owner, step and seq; memory holds one customer's cart and one batch."""

    def effects(batches: Iterable[pa.RecordBatch]) -> Iterator[list[dict]]:
        owner, customer = None, None
        for batch in batches:
            out = []
            for r in batch.to_pylist():
                if (r["in_cart"], r["owner"]) != owner:
                    if customer:
                        out.extend(customer.settle())
                    owner = r["in_cart"], r["owner"]
                    customer = _Customer(top_cart, top_line, rules.points_per_dollar_redeemed, rules.default_prep_minutes, r["owner"])
                if r["step"] == ACCOUNT:
                    customer.known, customer.points, customer.cart = r["known"], r["points"], r["cart_id"]
                elif r["step"] == LINE:
                    customer.hold(r)
                else:
                    out.extend(customer.apply(r))
            yield out
        if customer:
            yield list(customer.settle())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for out in effects(batches):
            yield pa.RecordBatch.from_pylist(out, schema=_ARROW)

    return run


def _cents(c: str) -> F.Column:
    return (F.col(c) * 100).cast("bigint")


def _steps(*parts: DataFrame) -> DataFrame:
    """The parts under one schema, each customer's rows together and in order."""
    rows = None
    for part in parts:
        full = part.select(*[(F.col(c) if c in part.columns else F.lit(None)).cast(kind).alias(c) for c, kind in _STEPS.items()])
        rows = full if rows is None else rows.unionByName(full)
    return rows.repartition("in_cart", "owner").sortWithinPartitions("in_cart", "owner", "step", "seq")


def apply_customer_requests(t: Tables, rules: Rules = DEFAULT_RULES) -> Change:
    """Apply every customer request, one per ``seq``, in order; each sees what the earlier ones changed.

    Result: one row per request with its verdict, the total of a checkout or quote and the balance a checkout
    leaves.  An edit of a line that never existed or is gone is an ``unknown_line``, a scan of a session that
    can't be joined an ``invalid_session``, any other kind an ``unknown_kind``.  New ids lie above all ids
    stored or named in the log, so no request can mean a row that the log itself made.
    """
    reqs = written(distinct_seq(t.customer_requests))
    menu = t.menu().select("item_id", _cents("price").alias("price"), F.col("preparation_time").alias("prep"))
    current = current_carts(t)
    top = t.carts.agg(F.max("cart_id").alias("cart")).crossJoin(t.cart_lines.agg(F.max("cart_item_id").alias("line")))
    top = top.crossJoin(reqs.agg(F.max("cart_item_id").alias("named"))).first()

    edits = of_kind(reqs, *LINE_EDITS).withColumn("note", blank_to_null(strip_space("note")))
    named = edits.select("cart_item_id").distinct().withColumn("_named", F.lit(True))
    lines = t.cart_lines.join(current.select("cart_id", F.col("user_id").alias("_user")), "cart_id", "left").join(named, "cart_item_id", "left")
    lines = written(
        lines.filter(F.col("_user").isNotNull() | F.col("_named"))
        .withColumns({"in_cart": F.col("_user").isNotNull(), "owner": F.coalesce("_user", "cart_item_id")})
        .select("in_cart", "owner", "cart_item_id", "cart_id", "item_id", "quantity", F.col("customization_note").alias("note"))
    )
    edits = edits.drop("item_id").join(lines.select("cart_item_id", "in_cart", "owner"), "cart_item_id", "left")
    sessions = t.table_sessions.select("session_id", is_in("status", OPEN_SESSION_STATUSES).alias("_open"))
    visits = of_kind(reqs, "checkout", "scan").join(sessions, "session_id", "left")

    by_user = {"in_cart": F.lit(True), "owner": F.col("user_id")}
    checkouts = of_kind(visits, "checkout").withColumns(
        {"payable": is_in("payment_method", PAYMENT_METHODS), "quoted": _cents("quoted_discount"), **by_user}
    )
    shopping = of_kind(reqs, "add_item", "quote", "checkout").select("user_id").filter("user_id IS NOT NULL").distinct()
    accounts = t.app_users.select("user_id", F.coalesce("loyalty_point", F.lit(0)).alias("points"), F.lit(True).alias("known"))
    accounts = shopping.join(accounts, "user_id", "left").join(current, "user_id", "left").withColumns(by_user).fillna({"points": 0, "known": False})
    asked = [
        of_kind(reqs, "add_item").join(menu, "item_id", "left").withColumns(by_user),
        of_kind(reqs, "quote").withColumns(by_user),
        checkouts.filter("_open"),
        edits,
    ]
    effects = written(
        _steps(
            accounts.withColumn("step", F.lit(ACCOUNT)),
            lines.join(menu, "item_id", "left").withColumns({"step": F.lit(LINE), "seq": F.col("cart_item_id")}),
            *[part.filter("owner IS NOT NULL").withColumn("step", F.lit(REQUEST)) for part in asked],
        ).mapInArrow(_fold(top["cart"] or 0, max(top["line"] or 0, top["named"] or 0), rules), _EFFECTS)
    )

    reviews = ingest_reviews(t.replace(customer_requests=reqs))
    no_session = F.when(F.col("_open").isNull(), "no_session").when(~F.col("_open"), "session_closed")
    plain = [
        edits.filter("owner IS NULL").select("seq", F.lit("unknown_line").alias("reason")),
        of_kind(reqs, "add_item").filter("user_id IS NULL").select("seq", F.lit("unknown_user").alias("reason")),
        of_kind(reqs, "quote").filter("user_id IS NULL").select("seq", F.lit("no_open_cart").alias("reason")),
        checkouts.filter(no_session.isNotNull() | F.col("user_id").isNull()).select("seq", F.coalesce(no_session, F.lit("no_cart")).alias("reason")),
        of_kind(visits, "scan").select("seq", F.when(~F.coalesce("_open", F.lit(False)), "invalid_session").alias("reason")),
        reqs.filter(~F.col("kind").isin(*KINDS)).select("seq", F.lit("unknown_kind").alias("reason")),
        reviews.result.select("seq", "reason"),
    ]
    verdicts = effects.filter("effect = 'verdict'").select("seq", "reason", "total", "balance", "prep", "cart_id")
    for part in plain:
        verdicts = verdicts.unionByName(part, allowMissingColumns=True)
    judged = written(
        reqs.select("seq", "ts", "kind", "user_id", "session_id", "payment_method")
        .join(verdicts, "seq")
        .withColumns({"accepted": F.col("reason").isNull(), "total": money_sum(F.col("total") * F.lit(Decimal("0.01")))})
    )
    replaced, appended = _changed_tables(t, effects, judged.filter("accepted AND kind = 'checkout'"))
    return Change(
        result=judged.select("seq", "kind", "accepted", "reason", "total", "balance"),
        tables=replaced,
        appends=appended | reviews.appends,
        rejects=judged.filter("NOT accepted").select("seq", "kind", "user_id", "session_id", "reason"),
    )


def _changed_tables(t: Tables, effects: DataFrame, done: DataFrame) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """The tables after the log, from the fold's effects and the successful checkouts: (replaced, appended rows)."""
    tops = t.meal_orders.agg(F.coalesce(F.max("order_id"), F.lit(0)).alias("_order")).crossJoin(
        t.payments.agg(F.coalesce(F.max("payment_id"), F.lit(0)).alias("_payment"))
    ).crossJoin(t.order_details.agg(F.coalesce(F.max("order_item_id"), F.lit(0)).alias("_detail")))
    tops = F.broadcast(tops)
    order_id = (F.col("_order") + F.col("seq")).alias("order_id")
    placed = done.crossJoin(tops).withColumns({"order_id": order_id, "payment_id": F.col("_payment") + F.col("seq")})
    # A line is bought at most once, since its cart closes with the order.
    details = effects.filter("effect = 'bought'").crossJoin(tops).select(
        (F.col("_detail") + F.col("cart_item_id")).alias("order_item_id"), order_id, "item_id", "quantity", F.col("note").alias("customization_note")
    )

    opened = effects.filter("effect = 'cart'").select("cart_id", "user_id", F.col("ts").alias("c_date"), F.col("ts").alias("u_date"), F.lit("open").alias("status"))
    closed = done.select("cart_id", F.col("ts").alias("_closed"))
    carts = t.carts.unionByName(opened).join(closed, "cart_id", "left").withColumns(
        {"status": F.when(F.col("_closed").isNotNull(), "closed").otherwise(F.col("status")), "u_date": F.coalesce("_closed", "u_date")}
    )

    changed = effects.filter("effect = 'line'").withColumnRenamed("note", "customization_note")
    edited = changed.filter("seq IS NULL").select("cart_item_id", F.struct("quantity", "customization_note").alias("_new"))
    kept = t.cart_lines.join(edited, "cart_item_id", "left").filter("_new IS NULL OR _new.quantity IS NOT NULL")
    kept = kept.withColumns({c: F.when(F.col("_new").isNull(), F.col(c)).otherwise(F.col(f"_new.{c}")) for c in ("quantity", "customization_note")})
    columns = t.cart_lines.columns
    cart_lines = kept.select(*columns).unionByName(changed.filter("seq IS NOT NULL").select(*columns))

    touched = done.groupBy("session_id").agg(F.max_by("ts", "seq").alias("_ts"))
    sessions = t.table_sessions.join(touched, "session_id", "left").withColumns(
        {"status": F.when(F.col("_ts").isNotNull(), "ordered").otherwise(F.col("status")), "updated_at": F.coalesce("_ts", "updated_at")}
    )
    balances = done.groupBy("user_id").agg(F.max_by("balance", "seq").cast("int").alias("_balance"))
    users = t.app_users.join(balances, "user_id", "left").withColumn("loyalty_point", F.coalesce("_balance", "loyalty_point"))
    replaced = {
        "carts": carts.select(*t.carts.columns),
        "cart_lines": cart_lines,
        "table_sessions": sessions.select(*t.table_sessions.columns),
        "app_users": users.select(*t.app_users.columns),
    }
    return replaced, {"meal_orders": pending_orders(placed), "order_details": details, "payments": confirmed_payments(placed)}
