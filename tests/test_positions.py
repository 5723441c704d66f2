"""Skew-safe positions equal row_number, on data with one hot group and NULL keys."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from miseplace.functions.scale import positions


@pytest.fixture(scope="module")
def skewed(spark):
    # Group 0 holds a third of all rows; some sort keys are NULL, and many values repeat.
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(3000):
        group = 0 if i % 3 == 0 else (i % 97) + 1
        ts = None if i % 41 == 0 else base + dt.timedelta(minutes=(i * 7919) % 500)
        amount = None if i % 53 == 0 else (i * 31) % 40
        rows.append((i, group, ts, amount))
    return spark.createDataFrame(rows, "id long, grp long, ts timestamp_ntz, amount int")


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("column", ["ts", "amount"])
@pytest.mark.parametrize("grouped", [False, True])
def test_positions_equal_row_number(skewed, descending, column, grouped):
    by = ["grp"] if grouped else []
    order = [(column, descending), ("id", True)]
    sort = [F.col(column).desc() if descending else F.col(column).asc(), F.col("id").desc()]
    expected = skewed.withColumn("rn", F.row_number().over(Window.partitionBy(*by).orderBy(*sort)))
    got = positions(skewed, order, by=by, buckets=16)
    joined = got.join(expected.select("id", "rn"), "id")
    for _ in range(2):
        assert joined.filter(F.col("pos") != F.col("rn")).count() == 0
    assert got.count() == skewed.count()


def test_a_value_most_rows_share_is_spread_over_ranges(spark):
    # Nine rows in ten have spent nothing.
    spend = spark.range(4000).withColumn("spend", F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(0))
    got = positions(spend, [("spend", True), ("id", False)], buckets=8)
    sizes = [r["count"] for r in got.groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) < 1500
    expected = spend.withColumn("pos", F.row_number().over(Window.orderBy(F.desc("spend"), "id")).cast("bigint"))
    assert got.exceptAll(expected).isEmpty() and got.count() == 4000
