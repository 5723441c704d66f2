"""Declared schemas of the snapshot tables and request logs.

Tables are always read with these schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_L, _I, _S, _B = LongType(), IntegerType(), StringType(), BooleanType()
_T, _M, _BIN = TimestampNTZType(), DecimalType(10, 2), BinaryType()


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, typ, nullable) for name, typ, nullable in fields])


APP_USERS = _schema(
    ("user_id", _L, False),
    ("username", _S, False),
    ("phone_number", _S, True),
    ("role_id", _L, True),
    ("loyalty_point", _I, True),
    ("email", _S, True),
    ("created_at", _T, True),
)

MENU_ITEMS = _schema(
    ("item_id", _L, False),
    ("name", _S, False),
    ("description", _S, True),
    ("preparation_time", _I, True),
    ("price", _M, False),
    ("photo", _BIN, True),
    ("photo_mimetype", _S, True),
    ("category", _S, True),
)

TABLE_SESSIONS = _schema(
    ("session_id", _L, False),
    ("table_number", _I, False),
    ("status", _S, True),
    ("created_at", _T, True),
    ("closed_at", _T, True),
    ("updated_at", _T, True),
)

CARTS = _schema(
    ("cart_id", _L, False),
    ("user_id", _L, False),
    ("c_date", _T, True),
    ("u_date", _T, True),
    ("status", _S, True),
)

CART_LINES = _schema(
    ("cart_item_id", _L, False),
    ("cart_id", _L, False),
    ("item_id", _L, False),
    ("quantity", _I, False),
    ("customization_note", _S, True),
)

MEAL_ORDERS = _schema(
    ("order_id", _L, False),
    ("user_id", _L, False),
    ("cart_id", _L, True),
    ("timestamp", _T, True),
    ("preparation_time", _I, False),
    ("status", _S, True),
    ("total_amount", _M, True),
    ("session_id", _L, True),
    ("notified", _B, False),
    ("ready_notified", _B, True),
)

ORDER_DETAILS = _schema(
    ("order_item_id", _L, False),
    ("order_id", _L, False),
    ("item_id", _L, False),
    ("quantity", _I, False),
    ("customization_note", _S, True),
)

PAYMENTS = _schema(
    ("payment_id", _L, False),
    ("order_id", _L, True),
    ("payment_method", _S, True),
    ("payment_status", _S, True),
    ("date", _T, True),
)

REVIEWS = _schema(
    ("review_id", _L, False),
    ("user_id", _L, False),
    ("item_id", _L, False),
    ("rating", _I, True),
    ("tag", _S, True),
    ("comment", _S, True),
)

ORDER_EVENTS = _schema(
    ("seq", _L, False),
    ("ts", _T, False),
    ("kind", _S, False),
    ("session_id", _L, True),
    ("table_number", _I, True),
    ("order_id", _L, True),
    ("user_id", _L, True),
    ("status", _S, True),
    ("preparation_time", _I, True),
    ("total_amount", _M, True),
)

CUSTOMER_REQUESTS = _schema(
    ("seq", _L, False),
    ("ts", _T, False),
    ("kind", _S, False),
    ("user_id", _L, True),
    ("session_id", _L, True),
    ("item_id", _L, True),
    ("cart_item_id", _L, True),
    ("note", _S, True),
    ("payment_method", _S, True),
    ("redeem", _B, True),
    ("quoted_discount", _M, True),
    ("rating", _I, True),
    ("comment", _S, True),
    ("tags", ArrayType(_S), True),
)

ADMIN_REQUESTS = _schema(
    ("seq", _L, False),
    ("ts", _T, False),
    ("kind", _S, False),
    ("item_id", _L, True),
    ("user_id", _L, True),
    ("username", _S, True),
    ("phone_number", _S, True),
    ("role_id", _L, True),
    ("name", _S, True),
    ("description", _S, True),
    ("price", _M, True),
    ("preparation_time", _I, True),
    ("category", _S, True),
    ("photo", _BIN, True),
    ("photo_filename", _S, True),
    ("photo_mimetype", _S, True),
)

# The nine snapshot tables, in dependency order (parents first).
SNAPSHOT_SCHEMAS: dict[str, StructType] = {
    "app_users": APP_USERS,
    "menu_items": MENU_ITEMS,
    "table_sessions": TABLE_SESSIONS,
    "carts": CARTS,
    "cart_lines": CART_LINES,
    "meal_orders": MEAL_ORDERS,
    "order_details": ORDER_DETAILS,
    "payments": PAYMENTS,
    "reviews": REVIEWS,
}

# Request and event logs, append-only, ordered by seq.
LOG_SCHEMAS: dict[str, StructType] = {
    "order_events": ORDER_EVENTS,
    "customer_requests": CUSTOMER_REQUESTS,
    "admin_requests": ADMIN_REQUESTS,
}

ALL_SCHEMAS: dict[str, StructType] = {**SNAPSHOT_SCHEMAS, **LOG_SCHEMAS}

# Status columns normalised (stripped, lower-cased) once when a snapshot is loaded.
STATUS_COLUMNS: dict[str, tuple[str, ...]] = {
    "table_sessions": ("status",),
    "carts": ("status",),
    "meal_orders": ("status",),
    "payments": ("payment_method", "payment_status"),
}
