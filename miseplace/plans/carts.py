"""Runnable cart, loyalty and checkout jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from miseplace.operators import carts as ops
from miseplace.operators import request_log
from miseplace.plans._run import finish, tables


def current_carts(spark: SparkSession, source: str) -> DataFrame:
    return ops.current_carts(tables(spark, source))


def current_cart_lines(spark: SparkSession, source: str) -> DataFrame:
    return ops.current_cart_lines(tables(spark, source))


def cart_totals(spark: SparkSession, source: str, redeem: bool = True) -> DataFrame:
    return ops.cart_totals(tables(spark, source), redeem)


def loyalty_status(spark: SparkSession, source: str) -> DataFrame:
    return ops.loyalty_status(tables(spark, source))


def loyalty_quotes(spark: SparkSession, source: str) -> DataFrame:
    return ops.loyalty_quotes(tables(spark, source))


def add_to_carts(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    t = tables(spark, source)
    return finish(ops.add_to_carts(t), t, target, "add_to_carts")


def adjust_cart_lines(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    t = tables(spark, source)
    return finish(ops.adjust_cart_lines(t), t, target, "adjust_cart_lines")


def save_cart_notes(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    t = tables(spark, source)
    return finish(ops.save_cart_notes(t), t, target, "save_cart_notes")


def checkout_orders(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    t = tables(spark, source)
    return finish(ops.checkout_orders(t), t, target, "checkout_orders")


def apply_customer_requests(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """The whole request log in order; its tables are published together, rejects beside them."""
    t = tables(spark, source)
    return finish(request_log.apply_customer_requests(t), t, target, "apply_customer_requests")
