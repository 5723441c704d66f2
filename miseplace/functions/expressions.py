"""Column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none calls back into Python.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from miseplace.functions.rules import DEFAULT_RULES

MONEY = DecimalType(10, 2)
MONEY_SUM = DecimalType(20, 2)

# Leading or trailing white space: Unicode white space plus the ASCII
# separators 0x1c-0x1f, the same set Python's str.strip() removes.
_EDGE_SPACE = r"^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"

# Collation for comparing and ordering people's names: Unicode root
# collation at primary strength (case and accents ignored).
NAME_COLLATION = "UNICODE_CI_AI"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind; NULL stays NULL."""
    return F.regexp_replace(col_(c), "(?U)" + _EDGE_SPACE, "")


def norm(c: str | Column) -> Column:
    """Status text as compared everywhere: stripped and lower-cased."""
    return F.lower(strip_space(c))


def blank_to_null(c: str | Column) -> Column:
    """NULL for NULL or empty text, the text otherwise."""
    c = col_(c)
    return F.when(c == "", F.lit(None)).otherwise(c)


def name_key(c: str | Column) -> Column:
    """The name under the case- and accent-insensitive collation."""
    return F.collate(col_(c), NAME_COLLATION)


def money(c: str | Column) -> Column:
    return col_(c).cast(MONEY)


def money_sum(c: str | Column) -> Column:
    return col_(c).cast(MONEY_SUM)


def zero_money() -> Column:
    return F.lit(0).cast(MONEY_SUM)


def sum_money(c: str | Column) -> Column:
    """Sum of a money column as DECIMAL(20,2), 0.00 when there is nothing to sum."""
    return F.coalesce(F.sum(col_(c)).cast(MONEY_SUM), zero_money())


def half_even(c: str | Column, scale: int = 0) -> Column:
    return F.bround(col_(c), scale)


def whole_percent(part: str | Column, whole: str | Column) -> Column:
    """part / whole * 100 rounded half-to-even, 0 when whole is 0 or NULL."""
    ratio = F.try_divide(col_(part).cast("double"), col_(whole).cast("double"))
    return F.coalesce(F.bround(ratio * 100, 0), F.lit(0.0)).cast("bigint")


def prep_minutes(c: str | Column, rules=DEFAULT_RULES) -> Column:
    """Preparation minutes as the kitchen uses them: the default when NULL or 0."""
    c = col_(c)
    return F.when(c.isNull() | (c == 0), F.lit(rules.default_prep_minutes)).otherwise(c).cast("int")


def ts_lit(value: dt.datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def floor_minutes(start: str | Column, end: str | Column) -> Column:
    """Whole minutes from start to end, rounded down (also when negative)."""
    micros = F.timestamp_diff("MICROSECOND", col_(start), col_(end))
    return F.floor(micros / F.lit(60_000_000)).cast("bigint")


def add_minutes(ts: str | Column, minutes: str | Column) -> Column:
    return F.timestamp_add("MINUTE", col_(minutes), col_(ts))


def is_in(c: str | Column, values: Iterable) -> Column:
    """Membership that is false, never NULL, for a NULL input."""
    return F.coalesce(col_(c).isin(list(values)), F.lit(False))


def title_case(c: str | Column) -> Column:
    """Python-style str.title(): a letter after a non-letter is upper-cased, others lower-cased."""
    # initcap only starts words after blanks, so split into runs of letters and
    # non-letters and capitalise the first letter of each letter run instead.
    c = F.lower(col_(c))
    parts = F.regexp_extract_all(c, F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    caps = F.transform(
        parts,
        lambda p: F.when(p.rlike(r"^\p{L}"), F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))).otherwise(p),
    )
    return F.when(c.isNull(), F.lit(None)).otherwise(F.array_join(caps, ""))


def first_present(*cols: str | Column, default: str) -> Column:
    """First of the columns that is neither NULL nor empty text, else the default."""
    return F.coalesce(*[blank_to_null(c) for c in cols], F.lit(default))
