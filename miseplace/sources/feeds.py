"""JSON feeds: one object per row, as the staff and admin pages consume them.

NULL fields are written as JSON null, never dropped, so every object has the
same keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from miseplace.operators.reports import customers
from miseplace.sources.tables import Tables

_KEEP_NULLS = {"ignoreNullFields": "false"}


def to_json_feed(df: DataFrame, key: str, fields: list) -> DataFrame:
    """(key, json): each row's fields as one JSON object with nulls kept."""
    return df.select(key, F.to_json(F.struct(*fields), _KEEP_NULLS).alias("json"))


def write_json_feed(feed: DataFrame, folder: str) -> None:
    """Write one JSON object per line to ``folder``."""
    feed.select("json").write.mode("errorifexists").text(folder)


def read_json_feed(spark: SparkSession, folder: str, key: str) -> DataFrame:
    """The (key, json) rows of a feed folder; ``key`` is a whole-number field of the objects."""
    number = F.get_json_object("value", f"$.{key}").cast("bigint")
    return spark.read.text(folder).select(number.alias(key), F.col("value").alias("json"))


def session_feed_json(t: Tables) -> DataFrame:
    """One JSON object per table session with its table, status, start time and order count."""
    counts = t.meal_orders.groupBy("session_id").agg(F.count(F.lit(1)).alias("order_count"))
    rows = t.table_sessions.join(counts, "session_id", "left")
    return to_json_feed(
        rows,
        "session_id",
        [
            "session_id",
            "table_number",
            "status",
            F.coalesce(F.date_format("created_at", "yyyy-MM-dd HH:mm:ss"), F.lit("None")).alias("created_at"),
            F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
        ],
    )


def customer_feed_json(t: Tables) -> DataFrame:
    """One JSON object per customer account with contact details and points balance."""
    return to_json_feed(
        customers(t), "user_id", ["user_id", "username", "email", "phone_number", "loyalty_point"]
    )
