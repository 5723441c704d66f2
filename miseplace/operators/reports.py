"""Admin reports: revenue, best-selling dishes, customer value and table use.

"Completed" means the statuses in ``Rules.completed_statuses`` (only ``ready``
by default), so a closed order leaves the revenue figures.  Item revenue is
valued at today's menu price; the revenue statement uses stored order totals.
One-row KPI reports return a row of zeros on empty input.

Aggregations run before joins wherever the grain allows, so a hot user or
table only feeds partial aggregates, never one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from miseplace.functions.expressions import (
    MONEY_SUM,
    floor_minutes,
    half_even,
    is_in,
    money_sum,
    sum_money,
    ts_lit,
    whole_percent,
    zero_money,
)
from miseplace.functions.rules import DEFAULT_AS_OF, DEFAULT_RULES, OPEN_SESSION_STATUSES, ROLE_CUSTOMER, Rules
from miseplace.functions.scale import positions
from miseplace.sources.tables import Tables


def completed(c: str = "status", rules: Rules = DEFAULT_RULES):
    return is_in(c, rules.completed_statuses)


def customers(t: Tables) -> DataFrame:
    return t.app_users.filter(F.col("role_id") == ROLE_CUSTOMER)


def completed_orders(t: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return t.meal_orders.filter(F.col("status").isin(*rules.completed_statuses))


def _menu_rank(df: DataFrame, by: str) -> DataFrame:
    """Items ranked from the highest ``by`` down, ties by item id."""
    ranked = positions(df, [(by, True), ("item_id", False)], name="rank")
    return ranked.withColumn("rank", F.col("rank").cast("int"))


# ---------------------------------------------------------------- items


def item_sales(t: Tables, rules: Rules = DEFAULT_RULES, top: int | None = None) -> DataFrame:
    """Units sold per menu item over completed orders, valued at today's price, ranked by volume.

    With ``top``, only the best ``top`` items are kept.
    """
    done = completed_orders(t, rules).select("order_id")
    volume = (
        t.order_details.join(done, "order_id", "left_semi")
        .groupBy("item_id")
        .agg(F.sum("quantity").cast("bigint").alias("volume"))
    )
    out = volume.join(t.menu(), "item_id").select(
        "item_id",
        "name",
        "category",
        "price",
        "volume",
        money_sum(F.col("volume") * F.col("price")).alias("gross_revenue"),
    )
    ranked = _menu_rank(out, "volume")
    return ranked if top is None else ranked.filter(F.col("rank") <= top)


def item_sales_all(t: Tables, by: str = "revenue") -> DataFrame:
    """Units and line revenue per item over orders of any status, ranked by revenue or volume."""
    if by not in ("revenue", "volume"):
        raise ValueError(f"by must be revenue or volume, not {by!r}")
    lines = t.order_details.join(t.meal_orders.select("order_id"), "order_id", "left_semi")
    units = lines.groupBy("item_id").agg(F.sum("quantity").cast("bigint").alias("units_sold"))
    out = units.join(t.menu(), "item_id").select(
        "item_id",
        "name",
        "category",
        "price",
        "units_sold",
        money_sum(F.col("units_sold") * F.col("price")).alias("total_revenue"),
    )
    key = "total_revenue" if by == "revenue" else "units_sold"
    return _menu_rank(out, key)


def _priced_lines(t: Tables) -> DataFrame:
    """Order lines with an existing item, valued quantity x today's price."""
    return t.order_details.join(t.menu().select("item_id", "price"), "item_id").select(
        "order_id", "item_id", "quantity", (F.col("quantity") * F.col("price")).alias("value")
    )


def _order_line_value(t: Tables) -> DataFrame:
    """Per order: the value of its lines at today's prices (orders without priced lines absent)."""
    return _priced_lines(t).groupBy("order_id").agg(F.sum("value").alias("line_value"))


# ---------------------------------------------------------------- revenue


def order_kpis(t: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Completed orders, their mean prep time and revenue, and the completed share of all orders."""
    done = completed(rules=rules)
    return t.meal_orders.agg(
        F.count_if(done).cast("bigint").alias("total_orders"),
        F.coalesce(F.avg(F.when(done, F.col("preparation_time"))), F.lit(0.0)).alias("avg_prep"),
        sum_money(F.when(done, F.col("total_amount"))).alias("net_revenue"),
        whole_percent(F.count_if(done), F.count(F.lit(1))).alias("success_rate"),
    )


def _with_tax(net: str, rules: Rules) -> dict:
    tax = money_sum(half_even(F.col(net) * F.lit(rules.tax_rate), 2))
    return {"tax": tax}


def revenue_summary(t: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Net sales of completed orders, tax on the total, gross; discounts and refunds are zero."""
    net = t.meal_orders.agg(sum_money(F.when(completed(rules=rules), F.col("total_amount"))).alias("net_sales"))
    return net.withColumns(_with_tax("net_sales", rules)).select(
        "net_sales",
        "tax",
        zero_money().alias("discounts"),
        zero_money().alias("refunds"),
        money_sum(F.col("net_sales") + F.col("tax")).alias("gross_total"),
    )


def line_revenue_summary(t: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Revenue of all lines of existing orders at today's prices, with tax and gross."""
    lines = _priced_lines(t).join(t.meal_orders.select("order_id"), "order_id", "left_semi")
    net = lines.agg(sum_money("value").alias("net_sales"))
    return net.withColumns(_with_tax("net_sales", rules)).select(
        "net_sales", "tax", money_sum(F.col("net_sales") + F.col("tax")).alias("gross")
    )


def order_totals_all(t: Tables) -> DataFrame:
    """Count of all orders and revenue of all lines at today's prices, orphan lines included."""
    count = t.meal_orders.agg(F.count(F.lit(1)).alias("total_orders"))
    revenue = _priced_lines(t).agg(sum_money("value").alias("net_revenue"))
    return count.crossJoin(revenue)


def daily_order_counts(t: Tables, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Orders per calendar day from midnight six days before as_of onward."""
    start = F.date_sub(F.to_date(ts_lit(as_of)), 6).cast("timestamp_ntz")
    return (
        t.meal_orders.filter(F.col("timestamp") >= start)
        .groupBy(F.to_date("timestamp").alias("order_date"))
        .agg(F.count(F.lit(1)).alias("daily_count"))
    )


# ---------------------------------------------------------------- customers


def _completed_per_user(t: Tables, rules: Rules) -> DataFrame:
    return (
        completed_orders(t, rules)
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum(F.coalesce(F.col("total_amount"), F.lit(0))).alias("spend"),
        )
    )


def _customer_spend(t: Tables, rules: Rules) -> DataFrame:
    """Every customer with completed-order count and spend, zeros included."""
    return customers(t).join(_completed_per_user(t, rules), "user_id", "left").withColumns(
        {
            "order_count": F.coalesce("order_count", F.lit(0)).cast("bigint"),
            "total_spend": F.coalesce(F.col("spend").cast(MONEY_SUM), zero_money()),
        }
    )


def customer_report(t: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every customer with completed orders and spend, ranked by spend, then count."""
    spend = _customer_spend(t, rules).select(
        "user_id", "username", "email", "phone_number", "loyalty_point", "order_count", "total_spend"
    )
    return positions(
        spend, [("total_spend", True), ("order_count", True), ("user_id", False)], name="rank"
    )


def customer_kpis(t: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Registered and active customers, active share, and lifetime value per active customer."""
    spend = _customer_spend(t, rules)
    return spend.agg(
        F.count(F.lit(1)).alias("total_registered"),
        F.count_if(F.col("order_count") > 0).cast("bigint").alias("active_customers"),
        F.sum("total_spend").alias("_spend"),
    ).select(
        "total_registered",
        "active_customers",
        whole_percent("active_customers", "total_registered").alias("active_rate"),
        F.coalesce(
            money_sum(half_even(F.try_divide(F.col("_spend"), F.col("active_customers")), 2)),
            zero_money(),
        ).alias("avg_lifetime_value"),
    )


def customer_segments(t: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Inactive, Active or VIP per customer, with the first usable contact."""
    spend = _customer_spend(t, rules)
    segment = (
        F.when(F.col("order_count") == 0, "Inactive")
        .when(F.col("total_spend") >= F.lit(rules.vip_spend), "VIP")
        .otherwise("Active")
    )
    contact = F.coalesce(
        F.when(F.col("email") != "", F.col("email")),
        F.when(F.col("phone_number") != "", F.col("phone_number")),
        F.lit("-"),
    )
    return spend.select(
        "user_id", "username", "order_count", "total_spend", segment.alias("segment"), contact.alias("contact")
    )


def _user_line_spend(t: Tables) -> DataFrame:
    """Per user: orders of any status and their line value at today's prices."""
    return (
        t.meal_orders.select("order_id", "user_id")
        .join(_order_line_value(t), "order_id", "left")
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("total_orders"), F.sum("line_value").alias("line_spend"))
    )


def customer_line_spend(t: Tables) -> DataFrame:
    """Per customer: join date, orders of any status, and line spend; ranked by spend."""
    out = customers(t).join(_user_line_spend(t), "user_id", "left").select(
        "user_id",
        "username",
        "email",
        F.col("created_at").alias("joined_date"),
        F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce(money_sum("line_spend"), zero_money()).alias("total_spend"),
    )
    return positions(out, [("total_spend", True), ("user_id", False)], name="rank")


def customer_growth_kpis(t: Tables, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Registered customers, sign-ups in as_of's month, and mean line spend over all customers."""
    now = ts_lit(as_of)
    month = (F.year("created_at") == F.year(now)) & (F.month("created_at") == F.month(now))
    spend = customers(t).join(_user_line_spend(t), "user_id", "left")
    return spend.agg(
        F.count(F.lit(1)).alias("total_registered"),
        F.count_if(month).cast("bigint").alias("new_this_month"),
        F.coalesce(F.sum("line_spend"), F.lit(0)).alias("_spend"),
    ).select(
        "total_registered",
        "new_this_month",
        F.coalesce(
            money_sum(half_even(F.try_divide(F.col("_spend"), F.col("total_registered")), 2)), zero_money()
        ).alias("avg_ltv"),
    )


# ---------------------------------------------------------------- tables


def _orders_by_table(t: Tables, orders: DataFrame) -> DataFrame:
    """Orders with the table number of their session; orders outside sessions drop out."""
    return orders.join(t.table_sessions.select("session_id", "table_number"), "session_id")


def _category_units(t: Tables, orders: DataFrame) -> DataFrame:
    """Units per (table_number, category) over lines with existing items of the given orders."""
    tabled = _orders_by_table(t, orders.select("order_id", "session_id")).select("order_id", "table_number")
    # Lines are shuffled once, to their orders; after that only sums per table and category move.
    return (
        t.order_details.join(tabled, "order_id")
        .join(t.menu().select("item_id", "category"), "item_id")
        .groupBy("table_number", "category")
        .agg(F.sum("quantity").cast("bigint").alias("units"))
    )


def _top_category(units: DataFrame) -> DataFrame:
    # Highest units; ties go to the lowest category, NULL first (struct order puts NULL first).
    best = F.min(F.struct((-F.col("units")).alias("neg"), F.col("category").alias("category")))
    return (
        units.groupBy("table_number")
        .agg(best.alias("_best"))
        .select("table_number", F.col("_best.category").alias("top_category"), (-F.col("_best.neg")).alias("units"))
    )


def table_top_category(t: Tables, completed_only: bool = True, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per table number, the category sold most by units (completed orders by default)."""
    orders = completed_orders(t, rules) if completed_only else t.meal_orders
    return _top_category(_category_units(t, orders))


def _tables(t: Tables) -> DataFrame:
    return t.table_sessions.select("table_number").distinct()


def _completed_per_table(t: Tables, rules: Rules) -> DataFrame:
    return (
        _orders_by_table(t, completed_orders(t, rules))
        .groupBy("table_number")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum("total_amount").alias("revenue"),
            F.avg("preparation_time").alias("avg_prep"),
        )
    )


def _table_figures(t: Tables, rules: Rules) -> DataFrame:
    return _tables(t).join(_completed_per_table(t, rules), "table_number", "left").select(
        "table_number",
        F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
        F.coalesce(money_sum("revenue"), zero_money()).alias("revenue"),
        F.coalesce("avg_prep", F.lit(0.0)).alias("avg_prep"),
    )


def table_report(t: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per table number: completed orders, revenue, mean prep, top category and relative use."""
    figures = _table_figures(t, rules)
    top = table_top_category(t, True, rules).select("table_number", "top_category")
    busiest = figures.agg(F.max("order_count").alias("_max"))
    primary = F.when(F.coalesce(F.col("top_category"), F.lit("")) == "", F.lit("-")).otherwise(F.col("top_category"))
    return (
        figures.join(top, "table_number", "left")
        .crossJoin(F.broadcast(busiest))
        .select(
            "table_number",
            "order_count",
            "revenue",
            "avg_prep",
            primary.alias("primary_category"),
            whole_percent("order_count", "_max").alias("efficiency"),
        )
    )


def _busiest(count_col: str) -> F.Column:
    # Highest count, ties to the lowest table number.
    return F.min(F.struct((-F.col(count_col)).alias("neg"), F.col("table_number").alias("tn")))["tn"]


def table_kpis(t: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Number of tables, open sessions, the busiest table and mean turnover."""
    figures = _table_figures(t, rules).agg(
        F.count(F.lit(1)).alias("total_tables"),
        _busiest("order_count").alias("most_used"),
        F.coalesce(F.bround(F.avg("avg_prep"), 0), F.lit(0.0)).cast("bigint").alias("avg_turnover"),
    )
    active = t.table_sessions.agg(
        F.count_if(is_in("status", OPEN_SESSION_STATUSES)).cast("bigint").alias("active_tables")
    )
    return figures.crossJoin(active).select("total_tables", "active_tables", "most_used", "avg_turnover")


def _session_orders(t: Tables) -> DataFrame:
    """Per session: orders of any status and their running bill."""
    return t.meal_orders.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum(F.coalesce(F.col("total_amount"), F.lit(0))).alias("running_total"),
    )


def floor_status(t: Tables) -> DataFrame:
    """Each open session with its orders and bill, plus an available row per table with none."""
    is_open = is_in("status", OPEN_SESSION_STATUSES)
    open_sessions = t.table_sessions.filter(is_open).select(
        "table_number", "session_id", F.col("status").alias("session_status")
    )
    occupied = open_sessions.join(_session_orders(t), "session_id", "left").select(
        "table_number",
        "session_id",
        "session_status",
        F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
        F.coalesce(money_sum("running_total"), zero_money()).alias("running_total"),
        F.when(F.col("session_status") == "ordered", "attention").otherwise("occupied").alias("state"),
    )
    free = _tables(t).join(open_sessions.select("table_number"), "table_number", "left_anti").select(
        "table_number",
        F.lit(None).cast("bigint").alias("session_id"),
        F.lit(None).cast("string").alias("session_status"),
        F.lit(0).cast("bigint").alias("order_count"),
        zero_money().alias("running_total"),
        F.lit("available").alias("state"),
    )
    return occupied.unionByName(free)


def floor_occupancy(t: Tables) -> DataFrame:
    """Floor rows, occupied rows and share, available rows and open sessions."""
    per_table = t.table_sessions.groupBy("table_number").agg(
        F.count_if(is_in("status", OPEN_SESSION_STATUSES)).alias("n_open")
    )
    return per_table.agg(
        F.coalesce(F.sum(F.greatest("n_open", F.lit(1))), F.lit(0)).cast("bigint").alias("total"),
        F.coalesce(F.sum("n_open"), F.lit(0)).cast("bigint").alias("occupied"),
    ).select(
        "total",
        "occupied",
        whole_percent("occupied", "total").alias("occupied_pct"),
        (F.col("total") - F.col("occupied")).alias("available"),
        F.col("occupied").alias("active_sessions"),
    )


# ---------------------------------------------------------------- dwell time


def _session_lengths(t: Tables) -> DataFrame:
    return t.table_sessions.select(
        "session_id", "table_number", floor_minutes("created_at", "closed_at").alias("minutes")
    )


def _orders_per_session(t: Tables) -> DataFrame:
    return t.meal_orders.groupBy("session_id").agg(F.count_distinct("order_id").alias("n_orders"))


def table_dwell_report(t: Tables) -> DataFrame:
    """Per table number: orders of any status, order-weighted mean session minutes, top category."""
    sessions = _session_lengths(t).join(_orders_per_session(t), "session_id", "left").withColumn(
        "n_orders", F.coalesce("n_orders", F.lit(0))
    )
    weight = F.greatest(F.col("n_orders"), F.lit(1))
    per_table = sessions.groupBy("table_number").agg(
        F.sum("n_orders").cast("bigint").alias("order_count"),
        F.sum(F.when(F.col("minutes").isNotNull(), F.col("minutes") * weight)).alias("_num"),
        F.sum(F.when(F.col("minutes").isNotNull(), weight)).alias("_den"),
    )
    top = _top_category(_category_units(t, t.meal_orders)).select("table_number", "top_category")
    avg = F.coalesce(F.round(F.try_divide(F.col("_num").cast("double"), F.col("_den")), 0), F.lit(0.0))
    return per_table.join(top, "table_number", "left").select(
        "table_number", "order_count", avg.cast("bigint").alias("avg_minutes"), "top_category"
    )


def table_dwell_kpis(t: Tables) -> DataFrame:
    """Tables, tables in use, busiest table, mean session length and the top order count."""
    sessions = t.table_sessions.join(_orders_per_session(t), "session_id", "left")
    per_table = sessions.groupBy("table_number").agg(
        F.coalesce(F.sum("n_orders"), F.lit(0)).alias("order_count"),
        F.max(is_in("status", OPEN_SESSION_STATUSES)).alias("in_use"),
    )
    tables = per_table.agg(
        F.count(F.lit(1)).alias("total_tables"),
        F.count_if("in_use").cast("bigint").alias("active_tables"),
        _busiest("order_count").alias("most_used"),
        F.greatest(F.max("order_count"), F.lit(1)).cast("bigint").alias("max_orders"),
    )
    turnover = _session_lengths(t).agg(
        F.coalesce(F.round(F.avg("minutes"), 0), F.lit(0.0)).cast("bigint").alias("avg_turnover")
    )
    return tables.crossJoin(turnover).select(
        "total_tables", "active_tables", "most_used", "avg_turnover", "max_orders"
    )


def hourly_order_load(t: Tables) -> DataFrame:
    """Orders and units per weekday (1 Monday .. 7 Sunday) and hour of day, for kitchen staffing.

    Orders of any status with a timestamp; units count their lines.
    """
    units = t.order_details.groupBy("order_id").agg(F.sum("quantity").alias("_units"))
    timed = t.meal_orders.filter(F.col("timestamp").isNotNull()).select("order_id", "timestamp")
    return (
        timed.join(units, "order_id", "left")
        .groupBy(
            ((F.dayofweek("timestamp") + 5) % 7 + 1).alias("weekday"),
            F.hour("timestamp").alias("hour"),
        )
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.coalesce(F.sum("_units"), F.lit(0)).cast("bigint").alias("units"),
        )
    )


# ---------------------------------------------------------------- result SQL (DuckDB)
# Each statement reads the tables registered as views under their names and
# states what the operator above of the same name returns.

_N = "lower(trim({}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))"
_ORDERS = f"orders_n AS (SELECT * REPLACE ({_N.format('status')} AS status) FROM meal_orders)"
_SESSIONS = f"sessions_n AS (SELECT * REPLACE ({_N.format('status')} AS status) FROM table_sessions)"

ITEM_SALES_SQL = f"""
WITH {_ORDERS},
vol AS (SELECT item_id, CAST(sum(quantity) AS BIGINT) AS volume FROM order_details
        WHERE order_id IN (SELECT order_id FROM orders_n WHERE status = 'ready') GROUP BY item_id)
SELECT v.item_id, m.name, m.category, m.price, v.volume,
       CAST(v.volume * m.price AS DECIMAL(20,2)) AS gross_revenue,
       CAST(row_number() OVER (ORDER BY v.volume DESC, v.item_id) AS INTEGER) AS "rank"
FROM vol v JOIN menu_items m USING (item_id)
"""

ORDER_KPIS_SQL = f"""
WITH {_ORDERS}
SELECT CAST(count(*) FILTER (WHERE status = 'ready') AS BIGINT) AS total_orders,
       CAST(coalesce(avg(preparation_time) FILTER (WHERE status = 'ready'), 0) AS DOUBLE) AS avg_prep,
       CAST(coalesce(sum(total_amount) FILTER (WHERE status = 'ready'), 0) AS DECIMAL(20,2)) AS net_revenue,
       CAST(CASE WHEN count(*) = 0 THEN 0
            ELSE round_even(CAST(count(*) FILTER (WHERE status = 'ready') AS DOUBLE) / count(*) * 100, 0) END AS BIGINT) AS success_rate
FROM orders_n
"""

REVENUE_SUMMARY_SQL = f"""
WITH {_ORDERS},
net AS (SELECT CAST(coalesce(sum(total_amount) FILTER (WHERE status = 'ready'), 0) AS DECIMAL(20,2)) AS net_sales FROM orders_n)
SELECT net_sales, CAST(round_even(net_sales * 0.06, 2) AS DECIMAL(20,2)) AS tax,
       CAST(0 AS DECIMAL(20,2)) AS discounts, CAST(0 AS DECIMAL(20,2)) AS refunds,
       CAST(net_sales + round_even(net_sales * 0.06, 2) AS DECIMAL(20,2)) AS gross_total
FROM net
"""

_CUSTOMER_SPEND = f"""
{_ORDERS},
per_user AS (SELECT user_id, count(*) AS n, sum(coalesce(total_amount, 0)) AS spend
             FROM orders_n WHERE status = 'ready' GROUP BY user_id),
spend AS (SELECT u.user_id, u.username, u.email, u.phone_number, u.loyalty_point,
                 CAST(coalesce(p.n, 0) AS BIGINT) AS order_count,
                 CAST(coalesce(p.spend, 0) AS DECIMAL(20,2)) AS total_spend
          FROM app_users u LEFT JOIN per_user p USING (user_id) WHERE u.role_id = 1)
"""

CUSTOMER_REPORT_SQL = f"""
WITH {_CUSTOMER_SPEND}
SELECT *, row_number() OVER (ORDER BY total_spend DESC, order_count DESC, user_id) AS "rank" FROM spend
"""

CUSTOMER_KPIS_SQL = f"""
WITH {_CUSTOMER_SPEND}
SELECT count(*) AS total_registered,
       count(*) FILTER (WHERE order_count > 0) AS active_customers,
       CAST(CASE WHEN count(*) = 0 THEN 0
            ELSE round_even(CAST(count(*) FILTER (WHERE order_count > 0) AS DOUBLE) / count(*) * 100, 0) END AS BIGINT) AS active_rate,
       CAST(CASE WHEN count(*) FILTER (WHERE order_count > 0) = 0 THEN 0
            ELSE round_even(sum(total_spend) / count(*) FILTER (WHERE order_count > 0), 2) END AS DECIMAL(20,2)) AS avg_lifetime_value
FROM spend
"""

CUSTOMER_SEGMENTS_SQL = f"""
WITH {_CUSTOMER_SPEND}
SELECT user_id, username, order_count, total_spend,
       CASE WHEN order_count = 0 THEN 'Inactive' WHEN total_spend >= 200 THEN 'VIP' ELSE 'Active' END AS segment,
       coalesce(nullif(email, ''), nullif(phone_number, ''), '-') AS contact
FROM spend
"""

_CATEGORY_UNITS = """
units AS (SELECT s.table_number, m.category, CAST(sum(d.quantity) AS BIGINT) AS units
          FROM order_details d JOIN counted o USING (order_id)
          JOIN table_sessions s ON s.session_id = o.session_id
          JOIN menu_items m ON m.item_id = d.item_id
          GROUP BY s.table_number, m.category),
top AS (SELECT table_number, category AS top_category, units FROM (
          SELECT *, row_number() OVER (PARTITION BY table_number ORDER BY units DESC, category ASC NULLS FIRST) AS rn
          FROM units) WHERE rn = 1)
"""

TABLE_TOP_CATEGORY_SQL = f"""
WITH {_ORDERS}, counted AS (SELECT * FROM orders_n WHERE status = 'ready'), {_CATEGORY_UNITS}
SELECT table_number, top_category, units FROM top
"""

_TABLE_FIGURES = f"""
{_ORDERS}, counted AS (SELECT * FROM orders_n WHERE status = 'ready'), {_CATEGORY_UNITS},
per_table AS (SELECT s.table_number, count(*) AS n, sum(o.total_amount) AS revenue, avg(o.preparation_time) AS prep
              FROM counted o JOIN table_sessions s ON s.session_id = o.session_id GROUP BY s.table_number),
figures AS (SELECT t.table_number, CAST(coalesce(p.n, 0) AS BIGINT) AS order_count,
                   CAST(coalesce(p.revenue, 0) AS DECIMAL(20,2)) AS revenue, CAST(coalesce(p.prep, 0) AS DOUBLE) AS avg_prep
            FROM (SELECT DISTINCT table_number FROM table_sessions) t LEFT JOIN per_table p USING (table_number))
"""

TABLE_REPORT_SQL = f"""
WITH {_TABLE_FIGURES}
SELECT f.table_number, f.order_count, f.revenue, f.avg_prep,
       CASE WHEN coalesce(t.top_category, '') = '' THEN '-' ELSE t.top_category END AS primary_category,
       CAST(CASE WHEN max(f.order_count) OVER () = 0 THEN 0
            ELSE round_even(CAST(f.order_count AS DOUBLE) / max(f.order_count) OVER () * 100, 0) END AS BIGINT) AS efficiency
FROM figures f LEFT JOIN top t USING (table_number)
"""

TABLE_KPIS_SQL = f"""
WITH {_TABLE_FIGURES}, {_SESSIONS}
SELECT (SELECT count(*) FROM figures) AS total_tables,
       (SELECT count(*) FROM sessions_n WHERE status IN ('active', 'ordered')) AS active_tables,
       (SELECT table_number FROM figures ORDER BY order_count DESC, table_number LIMIT 1) AS most_used,
       CAST(coalesce((SELECT round_even(avg(avg_prep), 0) FROM figures), 0) AS BIGINT) AS avg_turnover
"""

_FLOOR = f"""
{_ORDERS}, {_SESSIONS},
open_s AS (SELECT * FROM sessions_n WHERE status IN ('active', 'ordered')),
per_session AS (SELECT session_id, count(*) AS n, sum(coalesce(total_amount, 0)) AS bill FROM orders_n GROUP BY session_id),
floor_rows AS (
  SELECT s.table_number, s.session_id, s.status AS session_status, CAST(coalesce(p.n, 0) AS BIGINT) AS order_count,
         CAST(coalesce(p.bill, 0) AS DECIMAL(20,2)) AS running_total,
         CASE WHEN s.status = 'ordered' THEN 'attention' ELSE 'occupied' END AS state
  FROM open_s s LEFT JOIN per_session p USING (session_id)
  UNION ALL
  SELECT t.table_number, NULL, NULL, 0, CAST(0 AS DECIMAL(20,2)), 'available'
  FROM (SELECT DISTINCT table_number FROM table_sessions) t
  WHERE t.table_number NOT IN (SELECT table_number FROM open_s))
"""

FLOOR_STATUS_SQL = f"WITH {_FLOOR} SELECT * FROM floor_rows"

FLOOR_OCCUPANCY_SQL = f"""
WITH {_FLOOR}
SELECT count(*) AS total, count(session_id) AS occupied,
       CAST(CASE WHEN count(*) = 0 THEN 0 ELSE round_even(CAST(count(session_id) AS DOUBLE) / count(*) * 100, 0) END AS BIGINT) AS occupied_pct,
       count(*) - count(session_id) AS available, count(session_id) AS active_sessions
FROM floor_rows
"""

ITEM_SALES_ALL_SQL = """
WITH units AS (SELECT item_id, CAST(sum(quantity) AS BIGINT) AS units_sold FROM order_details
               WHERE order_id IN (SELECT order_id FROM meal_orders) GROUP BY item_id)
SELECT u.item_id, m.name, m.category, m.price, u.units_sold, CAST(u.units_sold * m.price AS DECIMAL(20,2)) AS total_revenue,
       CAST(row_number() OVER (ORDER BY u.units_sold * m.price DESC, u.item_id) AS INTEGER) AS "rank"
FROM units u JOIN menu_items m USING (item_id)
"""

LINE_REVENUE_SUMMARY_SQL = """
WITH net AS (SELECT CAST(coalesce(sum(d.quantity * m.price), 0) AS DECIMAL(20,2)) AS net_sales
             FROM order_details d JOIN menu_items m USING (item_id)
             WHERE d.order_id IN (SELECT order_id FROM meal_orders))
SELECT net_sales, CAST(round_even(net_sales * 0.06, 2) AS DECIMAL(20,2)) AS tax,
       CAST(net_sales + round_even(net_sales * 0.06, 2) AS DECIMAL(20,2)) AS gross
FROM net
"""

ORDER_TOTALS_ALL_SQL = """
SELECT (SELECT count(*) FROM meal_orders) AS total_orders,
       (SELECT CAST(coalesce(sum(d.quantity * m.price), 0) AS DECIMAL(20,2))
        FROM order_details d JOIN menu_items m USING (item_id)) AS net_revenue
"""

DAILY_ORDER_COUNTS_SQL = """
SELECT CAST("timestamp" AS DATE) AS order_date, count(*) AS daily_count FROM meal_orders
WHERE "timestamp" >= CAST(DATE '2024-02-15' - INTERVAL 6 DAY AS TIMESTAMP)
GROUP BY 1
"""

_LINE_SPEND = """
order_value AS (SELECT d.order_id, sum(d.quantity * m.price) AS v FROM order_details d JOIN menu_items m USING (item_id) GROUP BY 1),
per_user AS (SELECT o.user_id, count(*) AS n, sum(ov.v) AS spend FROM meal_orders o LEFT JOIN order_value ov USING (order_id) GROUP BY 1),
cust AS (SELECT u.*, CAST(coalesce(p.n, 0) AS BIGINT) AS total_orders, CAST(coalesce(p.spend, 0) AS DECIMAL(20,2)) AS total_spend
         FROM app_users u LEFT JOIN per_user p USING (user_id) WHERE u.role_id = 1)
"""

CUSTOMER_LINE_SPEND_SQL = f"""
WITH {_LINE_SPEND}
SELECT user_id, username, email, created_at AS joined_date, total_orders, total_spend,
       row_number() OVER (ORDER BY total_spend DESC, user_id) AS "rank"
FROM cust
"""

CUSTOMER_GROWTH_KPIS_SQL = f"""
WITH {_LINE_SPEND}
SELECT count(*) AS total_registered,
       count(*) FILTER (WHERE year(created_at) = 2024 AND month(created_at) = 2) AS new_this_month,
       CAST(CASE WHEN count(*) = 0 THEN 0 ELSE round_even(sum(total_spend) / count(*), 2) END AS DECIMAL(20,2)) AS avg_ltv
FROM cust
"""

_DWELL = """
len AS (SELECT session_id, table_number, status,
               floor((epoch_us(closed_at) - epoch_us(created_at)) / 60000000.0) AS minutes FROM table_sessions),
per_session AS (SELECT session_id, count(DISTINCT order_id) AS n FROM meal_orders GROUP BY 1),
sess AS (SELECT l.*, coalesce(p.n, 0) AS n FROM len l LEFT JOIN per_session p USING (session_id))
"""

TABLE_DWELL_REPORT_SQL = f"""
WITH {_DWELL}, counted AS (SELECT * FROM meal_orders), {_CATEGORY_UNITS},
per_table AS (SELECT table_number, CAST(sum(n) AS BIGINT) AS order_count,
                     sum(minutes * greatest(n, 1)) FILTER (WHERE minutes IS NOT NULL) AS num,
                     sum(greatest(n, 1)) FILTER (WHERE minutes IS NOT NULL) AS den
              FROM sess GROUP BY 1)
SELECT p.table_number, p.order_count,
       CAST(coalesce(round(CAST(p.num AS DOUBLE) / p.den, 0), 0) AS BIGINT) AS avg_minutes, t.top_category
FROM per_table p LEFT JOIN top t USING (table_number)
"""

TABLE_DWELL_KPIS_SQL = f"""
WITH {_DWELL},
per_table AS (SELECT table_number, sum(n) AS order_count,
                     bool_or(lower(trim(status, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IN ('active', 'ordered')) AS in_use
              FROM sess GROUP BY 1)
SELECT (SELECT count(*) FROM per_table) AS total_tables,
       (SELECT count(*) FROM per_table WHERE in_use) AS active_tables,
       (SELECT table_number FROM per_table ORDER BY order_count DESC, table_number LIMIT 1) AS most_used,
       CAST(coalesce((SELECT round(avg(minutes), 0) FROM sess), 0) AS BIGINT) AS avg_turnover,
       CAST(greatest(coalesce((SELECT max(order_count) FROM per_table), 1), 1) AS BIGINT) AS max_orders
"""

HOURLY_ORDER_LOAD_SQL = """
WITH units AS (SELECT order_id, sum(quantity) AS u FROM order_details GROUP BY 1)
SELECT CAST(isodow(o."timestamp") AS INTEGER) AS weekday, CAST(hour(o."timestamp") AS INTEGER) AS hour,
       count(*) AS orders, CAST(coalesce(sum(u.u), 0) AS BIGINT) AS units
FROM meal_orders o LEFT JOIN units u USING (order_id) WHERE o."timestamp" IS NOT NULL GROUP BY 1, 2
"""
