"""Generic list operations the admin and staff pages apply to any listing.

Searches are literal and case-insensitive (``%`` and ``_`` are ordinary
characters), status filters keep one status or all, and pages are top-k
slices of an ordered list, so no page needs a ranking of every row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def search_rows(df: DataFrame, query: str, cols: Sequence[str]) -> DataFrame:
    """Rows where the lower-cased query is a substring of any listed column (NULL as empty)."""
    if query == "":
        return df
    needle = F.lower(F.lit(query))
    hits = [F.lower(F.coalesce(F.col(c).cast("string"), F.lit(""))).contains(needle) for c in cols]
    cond = hits[0]
    for h in hits[1:]:
        cond = cond | h
    return df.filter(cond)


def filter_status(df: DataFrame, status: str, column: str = "status") -> DataFrame:
    """Rows in one status, or every row for ``all``."""
    if status == "all":
        return df
    return df.filter(F.col(column) == status)


def paginate(df: DataFrame, order: Sequence[Column], page: int, size: int) -> DataFrame:
    """One 1-based page of ``df`` in ``order`` (ending in a unique key), with pos and total_pages.

    The page is cut from a top-k sort (``offset`` + ``limit``); total_pages is
    ceil(rows / size), at least 1.
    """
    if page < 1 or size < 1:
        raise ValueError("page and size must be at least 1")
    first = (page - 1) * size
    chunk = df.orderBy(*order).offset(first).limit(size)
    # At most ``size`` rows: numbering them in one window is bounded by the page size.
    chunk = chunk.withColumn("pos", (F.row_number().over(Window.orderBy(*order)) + F.lit(first)).cast("bigint"))
    pages = df.agg(F.greatest(F.ceil(F.count(F.lit(1)) / F.lit(size)), F.lit(1)).cast("bigint").alias("total_pages"))
    return chunk.crossJoin(F.broadcast(pages))
