"""Data-quality audits: the keys, references and domains the store would enforce.

Spark enforces no constraints, so each rule becomes a job that returns the
offending rows.  Every table is scanned once per audit; rules of one table
are evaluated together and exploded, and key checks are plain aggregations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from miseplace.functions.expressions import col_, name_key, norm
from miseplace.functions.rules import (
    CART_STATUSES,
    DEFAULT_RULES,
    LEGACY_ORDER_STATUSES,
    ORDER_STATUSES,
    PAYMENT_METHODS,
    PAYMENT_STATUSES,
    ROLES,
    SESSION_STATUSES,
    TEXT_LIMITS,
    Rules,
)
from miseplace.sources.schemas import SNAPSHOT_SCHEMAS
from miseplace.sources.tables import Tables, distinct_seq


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def check_keys(t: Tables) -> DataFrame:
    """Values repeated in the nine primary keys and the three unique keys."""
    found = []
    for name, schema in SNAPSHOT_SCHEMAS.items():
        key = schema.fields[0].name
        found.append(_repeats(t.table(name), name, key, F.col(key)))
    found.append(_repeats(t.meal_orders, "meal_orders", "cart_id", F.col("cart_id")))
    found.append(_repeats(t.payments, "payments", "order_id", F.col("order_id")))
    users = t.app_users.select(name_key("username").alias("_k"), "username")
    names = (
        users.groupBy("_k")
        .agg(F.count(F.lit(1)).alias("n"), F.min(F.col("username").cast("string")).alias("value"))
        .filter(F.col("n") > 1)
        .select(F.lit("app_users").alias("table_name"), F.lit("username").alias("key_column"), "value", "n")
    )
    return _union(found + [names])


def _repeats(df: DataFrame, table: str, column: str, key: Column) -> DataFrame:
    return (
        df.filter(key.isNotNull())
        .groupBy(key.alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
        .select(F.lit(table).alias("table_name"), F.lit(column).alias("key_column"), F.col("value").cast("string").alias("value"), "n")
    )


# (child table, column, parent table, parent key)
REFERENCES = (
    ("carts", "user_id", "app_users", "user_id"),
    ("meal_orders", "user_id", "app_users", "user_id"),
    ("reviews", "user_id", "app_users", "user_id"),
    ("cart_lines", "cart_id", "carts", "cart_id"),
    ("meal_orders", "cart_id", "carts", "cart_id"),
    ("cart_lines", "item_id", "menu_items", "item_id"),
    ("order_details", "item_id", "menu_items", "item_id"),
    ("reviews", "item_id", "menu_items", "item_id"),
    ("meal_orders", "session_id", "table_sessions", "session_id"),
    ("order_details", "order_id", "meal_orders", "order_id"),
    ("payments", "order_id", "meal_orders", "order_id"),
)


def check_references(t: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Child rows whose non-NULL foreign key has no parent, across the twelve references."""
    found = []
    for child, column, parent, key in REFERENCES:
        rows = t.table(child)
        row_id = SNAPSHOT_SCHEMAS[child].fields[0].name
        # Hashing the parents' keys lets child rows stream past; a merge join would sort them all in memory.
        parents = t.table(parent).select(F.col(key).alias(column)).hint("shuffle_hash")
        orphans = rows.filter(F.col(column).isNotNull()).join(parents, column, "left_anti")
        found.append(
            orphans.select(
                F.lit(child).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.col(row_id).alias("row_id"),
                F.col(column).cast("bigint").alias("value"),
            )
        )
    roles = t.app_users.filter(F.col("role_id").isNotNull() & ~F.col("role_id").isin(list(ROLES)))
    found.append(
        roles.select(
            F.lit("app_users").alias("table_name"),
            F.lit("role_id").alias("column_name"),
            F.col("user_id").alias("row_id"),
            F.col("role_id").alias("value"),
        )
    )
    return _union(found)


def _too_long(*cols: str) -> list[Column]:
    return [F.when(F.char_length(F.col(c)) > TEXT_LIMITS[c], F.lit("too_long")) for c in cols]


def _outside(c: str, values, rule: str, normalise: bool = True) -> Column:
    v = norm(c) if normalise else F.col(c)
    return F.when(F.col(c).isNotNull() & ~v.isin(list(values)), F.lit(rule))


def _range(c: str, low, high, rule: str) -> Column:
    return F.when((F.col(c) < low) | (F.col(c) > high), F.lit(rule))


def check_domains(t: Tables) -> DataFrame:
    """Values that break declared lengths, value domains, and the form limits."""
    # Lengths are checked on the text as stored.
    raw = {name: t.raw(name) for name in SNAPSHOT_SCHEMAS}
    status_limit = TEXT_LIMITS["status"]
    rules = {
        "app_users": _too_long("username", "phone_number", "email") + [_range("role_id", 1, 3, "bad_role")],
        "menu_items": _too_long("name", "category")
        + [F.when(F.col("price") < 0, F.lit("bad_price")), _range("preparation_time", 1, 180, "bad_prep")],
        "table_sessions": [
            F.when(F.char_length("status") > status_limit, F.lit("too_long")),
            _outside("status", SESSION_STATUSES, "bad_status"),
        ],
        "carts": [
            F.when(F.char_length("status") > status_limit, F.lit("too_long")),
            _outside("status", CART_STATUSES, "bad_status"),
        ],
        "meal_orders": [
            F.when(F.char_length("status") > status_limit, F.lit("too_long")),
            _outside("status", ORDER_STATUSES + LEGACY_ORDER_STATUSES, "bad_status"),
        ],
        "payments": _too_long("payment_method", "payment_status")
        + [
            _outside("payment_status", PAYMENT_STATUSES, "bad_status"),
            _outside("payment_method", PAYMENT_METHODS, "bad_method"),
        ],
        "reviews": [_range("rating", 1, 5, "bad_rating")],
    }
    found = []
    for name, checks in rules.items():
        row_id = SNAPSHOT_SCHEMAS[name].fields[0].name
        broken = F.array_distinct(F.array_compact(F.array(*checks)))
        found.append(
            raw[name]
            .select(F.col(row_id).alias("row_id"), F.explode(broken).alias("rule"))
            .select(F.lit(name).alias("table_name"), "row_id", "rule")
        )
    return _union(found)


def phone_digits(c: str | Column) -> Column:
    """The phone with blanks, dashes, dots and parentheses removed."""
    return F.regexp_replace(col_(c), r"[ \-.()]", "")


def phone_reason(c: str | Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Why a phone is not in international shape ('+' then 7 to 15 digits); NULL when it is."""
    p = phone_digits(c)
    digits = F.substring(p, 2, 1 << 30)
    return (
        F.when(p.isNull() | (p == ""), "missing")
        .when(~p.startswith("+") | p.startswith("++"), "no_plus")
        .when(~digits.rlike("^[0-9]*$"), "not_digits")
        .when(
            (F.char_length(digits) < rules.phone_min_digits) | (F.char_length(digits) > rules.phone_max_digits),
            "bad_length",
        )
    )


def validate_phones(t: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every account's phone screened for international shape, with the reason it fails."""
    reason = phone_reason("phone_number", rules)
    return t.app_users.select("user_id", "phone_number", reason.isNull().alias("phone_ok"), reason.alias("reason"))


# Fields each request kind needs, in the order they are reported when missing.
REQUIRED_FIELDS = {
    "customer_requests": {
        "add_item": ("user_id", "item_id"),
        "review": ("user_id", "item_id"),
        "increase": ("cart_item_id",),
        "decrease": ("cart_item_id",),
        "remove": ("cart_item_id",),
        "note": ("cart_item_id",),
        "quote": ("user_id",),
        "checkout": ("user_id", "session_id"),
        "scan": ("user_id", "session_id"),
    },
    "admin_requests": {
        "item_insert": (),
        "item_update": ("item_id",),
        "item_delete": ("item_id",),
        "signup": ("username",),
        "staff_add": ("username",),
        "profile_edit": ("user_id",),
        "staff_edit": ("user_id",),
        "staff_delete": ("user_id",),
    },
}


def request_reason(source: str) -> Column:
    """Why a request of the given log cannot be applied; NULL when it can."""
    kinds = REQUIRED_FIELDS[source]
    reason = F.when(~F.col("kind").isin(list(kinds)), F.lit("unknown_kind"))
    for kind, fields in kinds.items():
        for f in fields:
            reason = reason.when((F.col("kind") == kind) & F.col(f).isNull(), F.lit(f"missing_{f}"))
    return reason


def validate_requests(t: Tables) -> DataFrame:
    """Request-log rows that lack a field their kind needs or carry an unknown kind."""
    found = []
    for source in REQUIRED_FIELDS:
        rows = distinct_seq(t.table(source))
        found.append(
            rows.withColumn("reason", request_reason(source))
            .filter(F.col("reason").isNotNull())
            .select(F.lit(source).alias("source"), "seq", "kind", "reason")
        )
    return _union(found)


def passing_requests(t: Tables, source: str) -> DataFrame:
    """The requests of a log that pass validation, once each."""
    return distinct_seq(t.table(source)).filter(request_reason(source).isNull())


# ---------------------------------------------------------------- result SQL (DuckDB)

CHECK_REFERENCES_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT '{child}' AS table_name, '{column}' AS column_name, c.{SNAPSHOT_SCHEMAS[child].fields[0].name} AS row_id, "
        f"CAST(c.{column} AS BIGINT) AS value FROM {child} c "
        f"WHERE c.{column} IS NOT NULL AND c.{column} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)"
        for child, column, parent, key in REFERENCES
    ]
    + [
        "SELECT 'app_users', 'role_id', user_id, role_id FROM app_users WHERE role_id IS NOT NULL AND role_id NOT IN (1, 2, 3)"
    ]
)

VALIDATE_PHONES_SQL = """
WITH p AS (SELECT user_id, phone_number, regexp_replace(phone_number, '[ .()-]', '', 'g') AS ph FROM app_users),
r AS (SELECT *, CASE WHEN ph IS NULL OR ph = '' THEN 'missing'
                     WHEN NOT starts_with(ph, '+') OR starts_with(ph, '++') THEN 'no_plus'
                     WHEN NOT regexp_full_match(substr(ph, 2), '[0-9]*') THEN 'not_digits'
                     WHEN length(ph) - 1 < 7 OR length(ph) - 1 > 15 THEN 'bad_length' END AS reason FROM p)
SELECT user_id, phone_number, reason IS NULL AS phone_ok, reason FROM r
"""

_NS = "lower(trim({c}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))"

CHECK_DOMAINS_SQL = f"""
WITH r AS (
  SELECT 'app_users' AS table_name, user_id AS row_id,
         [CASE WHEN length(username) > 50 OR length(phone_number) > 20 OR length(email) > 255 THEN 'too_long' END,
          CASE WHEN role_id < 1 OR role_id > 3 THEN 'bad_role' END] AS rules FROM app_users
  UNION ALL SELECT 'menu_items', item_id,
         [CASE WHEN length(name) > 100 OR length(category) > 50 THEN 'too_long' END,
          CASE WHEN price < 0 THEN 'bad_price' END,
          CASE WHEN preparation_time < 1 OR preparation_time > 180 THEN 'bad_prep' END] FROM menu_items
  UNION ALL SELECT 'table_sessions', session_id,
         [CASE WHEN length(status) > 50 THEN 'too_long' END,
          CASE WHEN {_NS.format(c='status')} NOT IN ('active', 'ordered', 'closed') THEN 'bad_status' END] FROM table_sessions
  UNION ALL SELECT 'carts', cart_id,
         [CASE WHEN length(status) > 50 THEN 'too_long' END,
          CASE WHEN {_NS.format(c='status')} NOT IN ('open', 'closed') THEN 'bad_status' END] FROM carts
  UNION ALL SELECT 'meal_orders', order_id,
         [CASE WHEN length(status) > 50 THEN 'too_long' END,
          CASE WHEN {_NS.format(c='status')} NOT IN ('pending', 'preparing', 'ready', 'closed', 'completed', 'cancelled', 'ordered')
               THEN 'bad_status' END] FROM meal_orders
  UNION ALL SELECT 'payments', payment_id,
         [CASE WHEN length(payment_method) > 20 OR length(payment_status) > 50 THEN 'too_long' END,
          CASE WHEN {_NS.format(c='payment_status')} <> 'confirmed' THEN 'bad_status' END,
          CASE WHEN {_NS.format(c='payment_method')} NOT IN ('cash', 'card') THEN 'bad_method' END] FROM payments
  UNION ALL SELECT 'reviews', review_id, [CASE WHEN rating < 1 OR rating > 5 THEN 'bad_rating' END] FROM reviews)
SELECT table_name, row_id, rule FROM (SELECT table_name, row_id, unnest(list_distinct(list_filter(rules, lambda x: x IS NOT NULL))) AS rule FROM r)
"""

VALIDATE_REQUESTS_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) * FROM customer_requests), a AS (SELECT DISTINCT ON (seq) * FROM admin_requests),
r AS (
  SELECT 'customer_requests' AS source, seq, kind,
         CASE WHEN kind NOT IN ('add_item', 'review', 'increase', 'decrease', 'remove', 'note', 'quote', 'checkout', 'scan') THEN 'unknown_kind'
              WHEN kind IN ('add_item', 'review') AND user_id IS NULL THEN 'missing_user_id'
              WHEN kind IN ('add_item', 'review') AND item_id IS NULL THEN 'missing_item_id'
              WHEN kind IN ('increase', 'decrease', 'remove', 'note') AND cart_item_id IS NULL THEN 'missing_cart_item_id'
              WHEN kind IN ('quote', 'checkout', 'scan') AND user_id IS NULL THEN 'missing_user_id'
              WHEN kind IN ('checkout', 'scan') AND session_id IS NULL THEN 'missing_session_id' END AS reason
  FROM c
  UNION ALL
  SELECT 'admin_requests', seq, kind,
         CASE WHEN kind NOT IN ('item_insert', 'item_update', 'item_delete', 'signup', 'staff_add', 'profile_edit', 'staff_edit', 'staff_delete')
                   THEN 'unknown_kind'
              WHEN kind IN ('item_update', 'item_delete') AND item_id IS NULL THEN 'missing_item_id'
              WHEN kind IN ('signup', 'staff_add') AND username IS NULL THEN 'missing_username'
              WHEN kind IN ('profile_edit', 'staff_edit', 'staff_delete') AND user_id IS NULL THEN 'missing_user_id' END
  FROM a)
SELECT * FROM r WHERE reason IS NOT NULL
"""
