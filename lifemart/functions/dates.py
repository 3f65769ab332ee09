"""Date and duration expressions.

The feature tables use three different notions of a month: 30-day blocks,
calendar ``months_between`` with day fractions, and a calendar month index.
Each has its own helper so the choice is always explicit at the call site.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value) -> Column:
    """A literal DATE column from an ISO string or a ``datetime.date``."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value)


def parse_date(value) -> _dt.date:
    return value if isinstance(value, _dt.date) else _dt.date.fromisoformat(value)


def day_after(as_of) -> Column:
    """Start of the day after ``as_of``: events strictly before it belong to the reporting day or earlier."""
    return F.date_add(as_date(as_of), 1)


def month_end_back(as_of, n: int) -> Column:
    """Month-end ``n`` months before ``as_of``: ``last_day(add_months(as_of, -n))``."""
    return F.last_day(F.add_months(as_date(as_of), -n))


def month_end_ahead(as_of, n: int) -> Column:
    return F.last_day(F.add_months(as_date(as_of), n))


def whole_months(end: Column, start: Column) -> Column:
    """Calendar months from ``start`` to ``end`` with day fractions, floored (not rounded)."""
    return F.floor(F.months_between(end, start, False)).cast("int")


def whole_years_by_months(end: Column, start: Column) -> Column:
    """Whole years elapsed, as floor(calendar months / 12)."""
    return F.floor(F.months_between(end, start, False) / F.lit(12)).cast("int")


def years_365(end: Column, start: Column) -> Column:
    """Fractional years as days / 365.25, in double precision."""
    return F.datediff(end, start).cast("double") / F.lit(365.25)


def whole_years_365(end: Column, start: Column) -> Column:
    return F.floor(years_365(end, start)).cast("int")


def month_index(d: Column) -> Column:
    """Calendar month number (year * 12 + month) for month-distance arithmetic."""
    return F.year(d) * 12 + F.month(d)


def thirty_day_bucket(as_of, d: Column) -> Column:
    """Index of the 30-day block, counted back from ``as_of`` (0 is the latest block)."""
    return F.floor(F.datediff(as_date(as_of), d) / F.lit(30)).cast("int")


def quarter_label(d: Column) -> Column:
    """``YYYY Qn`` label of a date's quarter."""
    return F.concat(F.year(d).cast("string"), F.lit(" Q"), F.quarter(d).cast("string"))
