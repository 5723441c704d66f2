"""Runnable report jobs: each reads the tables under ``source`` and returns the report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from miseplace.operators import reports as ops
from miseplace.plans._run import tables


def item_sales(spark: SparkSession, source: str) -> DataFrame:
    return ops.item_sales(tables(spark, source))


def order_kpis(spark: SparkSession, source: str) -> DataFrame:
    return ops.order_kpis(tables(spark, source))


def revenue_summary(spark: SparkSession, source: str) -> DataFrame:
    return ops.revenue_summary(tables(spark, source))


def customer_report(spark: SparkSession, source: str) -> DataFrame:
    return ops.customer_report(tables(spark, source))


def customer_kpis(spark: SparkSession, source: str) -> DataFrame:
    return ops.customer_kpis(tables(spark, source))


def customer_segments(spark: SparkSession, source: str) -> DataFrame:
    return ops.customer_segments(tables(spark, source))


def table_top_category(spark: SparkSession, source: str) -> DataFrame:
    return ops.table_top_category(tables(spark, source))


def table_report(spark: SparkSession, source: str) -> DataFrame:
    return ops.table_report(tables(spark, source))


def table_kpis(spark: SparkSession, source: str) -> DataFrame:
    return ops.table_kpis(tables(spark, source))


def floor_status(spark: SparkSession, source: str) -> DataFrame:
    return ops.floor_status(tables(spark, source))


def floor_occupancy(spark: SparkSession, source: str) -> DataFrame:
    return ops.floor_occupancy(tables(spark, source))


def item_sales_all(spark: SparkSession, source: str, by: str = "revenue") -> DataFrame:
    return ops.item_sales_all(tables(spark, source), by)


def line_revenue_summary(spark: SparkSession, source: str) -> DataFrame:
    return ops.line_revenue_summary(tables(spark, source))


def order_totals_all(spark: SparkSession, source: str) -> DataFrame:
    return ops.order_totals_all(tables(spark, source))


def daily_order_counts(spark: SparkSession, source: str) -> DataFrame:
    return ops.daily_order_counts(tables(spark, source))


def customer_line_spend(spark: SparkSession, source: str) -> DataFrame:
    return ops.customer_line_spend(tables(spark, source))


def customer_growth_kpis(spark: SparkSession, source: str) -> DataFrame:
    return ops.customer_growth_kpis(tables(spark, source))


def table_dwell_report(spark: SparkSession, source: str) -> DataFrame:
    return ops.table_dwell_report(tables(spark, source))


def table_dwell_kpis(spark: SparkSession, source: str) -> DataFrame:
    return ops.table_dwell_kpis(tables(spark, source))


def hourly_order_load(spark: SparkSession, source: str) -> DataFrame:
    return ops.hourly_order_load(tables(spark, source))
