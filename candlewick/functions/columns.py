"""Scalar column expressions: all built-in, so they stay inside codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(col: str | Column) -> Column:
    """NaN becomes NULL; Spark orders NaN above every number, so it must not survive."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def first_token(line: str | Column) -> Column:
    """First token of a line, tokens split on any run of Unicode white space.

    ``(?U)`` makes ``\\s`` the Unicode white-space class, so tabs, carriage
    returns and no-break spaces all separate.  An empty or blank line gives NULL.
    """
    c = F.col(line) if isinstance(line, str) else line
    token = F.regexp_extract(c, r"(?U)^\s*(\S+)", 1)
    return F.when(token != "", token)


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, NULL when either is NULL or den is 0 (never an error)."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.try_divide(n, d)


def band(value: Column, lo: float, hi: float) -> Column:
    """lo <= value <= hi with NULL read as false."""
    return F.coalesce((value >= F.lit(lo)) & (value <= F.lit(hi)), F.lit(False))


def week_end(ts: str | Column) -> Column:
    """The Sunday closing the Monday-to-Sunday week that holds ts (UTC date)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.next_day(F.date_sub(F.to_date(c), 1), "Sun")
