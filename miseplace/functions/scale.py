"""Helpers that keep plans safe when keys are skewed or tables are large.

``positions`` numbers rows 1, 2, 3, ... within groups in a given order
without ever placing one group in one task: a hot user or a hot menu item may
own a third of all rows.  ``small_side`` broadcasts a table only after its row
count has been checked, and otherwise leaves the join to a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from miseplace.functions.checkpoints import materialize

# Tables at most this many rows may be broadcast to every executor (a menu row
# with its description is a few hundred bytes, so this stays in the tens of MB).
BROADCAST_ROW_LIMIT = 100_000

# Rows that one task of a shuffle sorts at most, on average: a few hundred bytes each in memory.
ROWS_A_TASK = 500_000

_PLACE, _RANGE, _OF, _BEFORE, _N = "_pos_place", "_pos_range", "_pos_of", "_pos_before", "_pos_n"


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def enough_partitions(spark: SparkSession, rows: int) -> Iterator[None]:
    """Queries run inside shuffle ``rows`` rows into so many partitions that a task's memory doesn't grow with them.

    Never fewer than the session's own number, which is back afterwards.
    """
    name = "spark.sql.shuffle.partitions"
    own = spark.conf.get(name)
    spark.conf.set(name, str(max(int(own), -(-rows // ROWS_A_TASK))))
    try:
        yield
    finally:
        spark.conf.set(name, own)


def positions(
    df: DataFrame,
    order: Sequence[tuple[str, bool]],
    by: Sequence[str] = (),
    name: str = "pos",
    buckets: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its ``by`` group.

    ``order`` lists (column, descending) pairs and must end in a unique key;
    ascending puts NULL first and descending puts NULL last.  The result equals
    ``row_number()`` over ``partitionBy(by).orderBy(order)``.

    A plain window sends each group to one task.  Here rows are cut into
    ``buckets`` ranges of the whole sort key, so neither a hot group nor a value
    that most rows share lands in one range.  The sorted ranges are checkpointed
    with each row's place in its range; counts of the earlier ranges turn that
    into a place in the whole table, and the group's first place is subtracted.
    """
    k = buckets or shuffle_partitions(df)
    sort = [F.col(c).asc() for c in by] + [F.col(c).desc() if d else F.col(c).asc() for c, d in order]
    ranged = df.repartitionByRange(k, *sort).sortWithinPartitions(*sort)
    # The id holds the range's number above 33 bits that count its rows from 0.
    ranged = materialize(ranged.withColumn(_PLACE, F.monotonically_increasing_id()))
    ranged = ranged.withColumn(_RANGE, F.shiftright(_PLACE, 33))
    counts = ranged.groupBy(F.col(_RANGE).alias(_OF)).agg(F.count(F.lit(1)).alias(_N))
    # One row per range, so one task numbers them and every task may hold them.
    earlier = Window.orderBy(_OF).rowsBetween(Window.unboundedPreceding, -1)
    offsets = F.broadcast(counts.select(_OF, F.coalesce(F.sum(_N).over(earlier), F.lit(0)).alias(_BEFORE)))
    local = F.col(_PLACE).bitwiseAND(F.lit((1 << 33) - 1))
    placed = ranged.join(offsets, F.col(_RANGE) == F.col(_OF)).withColumn(_PLACE, F.col(_BEFORE) + local + 1)
    placed = placed.drop(_RANGE, _OF, _BEFORE)
    if not by:
        return placed.withColumnRenamed(_PLACE, name)
    starts = placed.groupBy(*by).agg(F.min(_PLACE).alias(_BEFORE))
    left, right = placed.alias("_l"), starts.alias("_r")
    same = [F.col(f"_l.{c}").eqNullSafe(F.col(f"_r.{c}")) for c in by]
    place = (F.col(_PLACE) - F.col(_BEFORE) + 1).alias(name)
    return left.join(right, same).select(*(F.col(f"_l.{c}") for c in df.columns), place)


def small_side(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` with a broadcast hint when it holds at most ``limit`` rows.

    The count is one cheap action on a dimension table (the menu, the role
    list).  Past the limit the hint is left off and the join shuffles, with
    adaptive skew handling for hot keys.
    """
    if df.count() <= limit:
        return F.broadcast(df)
    return df
