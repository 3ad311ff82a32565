"""Report calendars and periods.

A *period* is a row with key columns and a day range ``[start_day, end_day)``
(end exclusive, both dates). Every report period covers whole days, so facts
can be pre-aggregated per day and branch once and any set of periods,
overlapping or not, is answered by joining its days to those daily rows
(:func:`period_days`). The period tables are small: their size is set by the
calendar range a caller asks for, not by the data.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cutwatch.functions.dates import month_key, month_period_end, month_period_start
from cutwatch.functions.text import month_label
from cutwatch.sources.tables import date_lit

YESTERDAY, MONTH = "yesterday", "month"
DAILY, CLOSING, SKIP = "DAILY", "CLOSING", "SKIP"


def calendar(spark: SparkSession, first: date, last: date, name: str = "day") -> DataFrame:
    """One row per date from ``first`` to ``last`` inclusive."""
    n = (last - first).days + 1
    return spark.range(max(n, 0)).select(F.date_add(date_lit(first), F.col("id").cast("int")).alias(name))


def dates_frame(spark: SparkSession, dates: list[date], name: str = "report_date") -> DataFrame:
    """A one-column frame of the given report dates."""
    rows = [(d,) for d in sorted(set(dates))]
    return spark.createDataFrame(rows, f"{name} date")


def month_bounds(d: date) -> tuple[date, date]:
    """``[start, end)`` of the report month of report date ``d`` (Python side)."""
    prev = d - timedelta(days=1)
    start = prev.replace(day=1)
    end = d if d.day == 1 else d + timedelta(days=1)
    return start, end


def next_month_start(d: date) -> date:
    """First day of the month after ``d``'s month."""
    return (d.replace(day=28) + timedelta(days=4)).replace(day=1)


def yesterday_bounds(d: date) -> tuple[date, date]:
    return d - timedelta(days=1), d


def report_periods(report_dates: DataFrame, col: str = "report_date") -> DataFrame:
    """Both periods of each report date.

    ``yesterday`` is ``[D-1, D)``. ``month`` is the month so far including D's
    rows, ``[first of D's month, D+1)``, except on day 1 where it is the
    whole previous month (a month close). Columns: ``report_date, period,
    start_day, end_day, is_closing, label``.
    """
    d = F.col(col)
    closing = F.dayofmonth(d) == 1
    prev = F.date_sub(d, 1)
    yesterday = report_dates.select(
        d.alias("report_date"),
        F.lit(YESTERDAY).alias("period"),
        prev.alias("start_day"),
        d.alias("end_day"),
        closing.alias("is_closing"),
        F.lit("Ontem").alias("label"),
    )
    month = report_dates.select(
        d.alias("report_date"),
        F.lit(MONTH).alias("period"),
        month_period_start(d).alias("start_day"),
        month_period_end(d).alias("end_day"),
        closing.alias("is_closing"),
        F.when(closing, F.concat(F.lit("Fechamento - "), month_label(prev)))
        .otherwise(F.concat(F.lit("Mês Atual - "), month_label(d)))
        .alias("label"),
    )
    return yesterday.unionByName(month)


def month_periods(spark: SparkSession, first_month: date, last_month: date) -> DataFrame:
    """One period per calendar month from ``first_month`` to ``last_month`` (by their months)."""
    n = (last_month.year - first_month.year) * 12 + last_month.month - first_month.month + 1
    start = F.add_months(date_lit(first_month.replace(day=1)), F.col("id").cast("int"))
    return spark.range(max(n, 0)).select(
        month_key(start).alias("month"), start.alias("start_day"), F.add_months(start, 1).alias("end_day")
    )


def period_days(periods: DataFrame, keys: list[str]) -> DataFrame:
    """Each period exploded into its days: ``keys + [day]``. Periods must not be empty."""
    return periods.select(
        *keys, F.explode(F.sequence(F.col("start_day"), F.date_sub(F.col("end_day"), 1))).alias("day")
    )
