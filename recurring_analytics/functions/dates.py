"""Calendar expressions.

Months are identified by their first day as a ``DateType`` value. ``trunc``
is used instead of ``date_trunc`` because the latter returns a timestamp.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day ordinal of 1970-01-01 when 0001-01-01 is day 1 (proleptic Gregorian).
EPOCH_DAY_ORDINAL = 719163


def to_date_value(value: dt.date | str) -> dt.date:
    """Accept a date or an ISO ``yyyy-MM-dd`` string and return a date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def first_of_month(value: dt.date | str) -> dt.date:
    """First day of the month of a Python date (driver-side constant)."""
    return to_date_value(value).replace(day=1)


def month_start(c: Column | str) -> Column:
    """First day of the calendar month of a date or timestamp column."""
    col = F.col(c) if isinstance(c, str) else c
    return F.trunc(F.to_date(col), "month")


def next_month_start(c: Column | str) -> Column:
    """First day of the month after the month of ``c``."""
    return F.add_months(month_start(c), 1)


def month_index(later: Column | str, earlier: Column | str) -> Column:
    """12 * year difference + month difference; NULL if either side is NULL."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return ((F.year(a) - F.year(b)) * 12 + (F.month(a) - F.month(b))).cast("int")


def day_ordinal(c: Column | str) -> Column:
    """Proleptic Gregorian day number where 0001-01-01 is 1."""
    col = F.col(c) if isinstance(c, str) else c
    return (F.unix_date(col) + F.lit(EPOCH_DAY_ORDINAL)).cast("int")
