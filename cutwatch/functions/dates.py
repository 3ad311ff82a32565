"""Calendar expressions over dates and naive timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of(ts: str | Column) -> Column:
    """Calendar date of a naive timestamp."""
    return F.to_date(_c(ts))


def month_key(d: str | Column) -> Column:
    """``yyyy-MM`` of a date or timestamp."""
    return F.date_format(_c(d), "yyyy-MM")


def at_hour(d: str | Column, hour: int) -> Column:
    """Naive timestamp at ``hour``:00 of date ``d``."""
    return F.make_timestamp_ntz(F.year(_c(d)), F.month(_c(d)), F.dayofmonth(_c(d)), F.lit(hour), F.lit(0), F.lit(0))


def report_close(day: str | Column, hour: int = 8) -> Column:
    """The moment a day's figures are reported: ``hour``:00 of the next day."""
    return at_hour(F.date_add(_c(day), 1), hour)


def hours_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in hours, as a double."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end)).cast("double") / 3.6e9




def month_period_start(report_date: str | Column) -> Column:
    """Start of the report month: the first of the month of ``D - 1``.

    On day 1 that is the previous month (a month close); on other days it is
    the first of D's own month.
    """
    return F.trunc(F.date_sub(_c(report_date), 1), "MM")


def month_period_end(report_date: str | Column) -> Column:
    """Exclusive end (as a date) of the report month: D on day 1, else D + 1."""
    d = _c(report_date)
    return F.when(F.dayofmonth(d) == 1, d).otherwise(F.date_add(d, 1))
