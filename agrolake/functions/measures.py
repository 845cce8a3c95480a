"""Unit conversions and date arithmetic used by the KPI tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def kg_to_tonnes(c: Column | str) -> Column:
    """Kilograms to tonnes as a double, unrounded."""
    return _col(c).cast("double") / F.lit(1000.0)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Quotient as a double; NULL when the denominator is zero or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def days_between(end: Column | str, start: Column | str) -> Column:
    """Number of UTC calendar-day boundaries from start to end (23:59 to 00:01 is 1)."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def minutes_between(end: Column | str, start: Column | str) -> Column:
    """Fractional minutes from start to end."""
    seconds = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return seconds.cast("double") / F.lit(60_000_000.0)


def event_date(c: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.to_date(_col(c))


def first_non_null(*cols: Column | str) -> Column:
    """First non-NULL value among the columns."""
    return F.coalesce(*[_col(c) for c in cols])
