"""Date and time expressions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def days_between(start: Column | str, end: Column | str) -> Column:
    """Signed calendar days from the date of ``start`` to the date of ``end``."""
    return F.datediff(F.to_date(_c(end)), F.to_date(_c(start)))


def month_start(col: Column | str) -> Column:
    """First day of the month, as a date."""
    return F.trunc(F.to_date(_c(col)), "month")


def quarter_start(col: Column | str) -> Column:
    """First day of the calendar quarter, as a date."""
    return F.trunc(F.to_date(_c(col)), "quarter")


def year_start(col: Column | str) -> Column:
    """First day of the year, as a date."""
    return F.trunc(F.to_date(_c(col)), "year")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Exact seconds from ``start`` to ``end`` (timestamps), fractions included, as a double."""
    between = _c(end).cast("timestamp_ntz") - _c(start).cast("timestamp_ntz")
    return between.cast("interval second").cast("decimal(24,6)").cast("double")


def as_date(value: str | _dt.date) -> _dt.date:
    """Parse an ISO date argument."""
    return _dt.date.fromisoformat(value) if isinstance(value, str) else value
