"""The daily cut report's datasets, one function per dataset.

Each function takes a session and the folder holding the tables, plus the
report date, and returns a lazy DataFrame. The report has two periods:
*yesterday* ``[D-1, D)`` and the *month* (month so far with today's rows, or
the whole previous month on day 1). Filters on ``ts`` are literal ranges, so
they reach the Parquet scan.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cutwatch.functions.dates import at_hour
from cutwatch.functions.text import export_name, report_title
from cutwatch.operators.detail import cut_detail
from cutwatch.operators.display import kpi_display as kpi_display_columns
from cutwatch.operators.display import top_products_display as top_display_columns
from cutwatch.operators.gate import billing_gate as gate_columns
from cutwatch.operators.gate import due_reports as decide_due
from cutwatch.operators.kpi import daily_branch_totals, kpi_for_range
from cutwatch.operators.periods import calendar, month_bounds, report_periods, yesterday_bounds
from cutwatch.operators.products import available_stock as stock_available
from cutwatch.operators.products import product_cut_totals as cut_totals
from cutwatch.operators.products import product_summary, top_products
from cutwatch.sources.tables import Tables, in_range

DEFAULT_REPORT_DATE = date(2026, 3, 17)
SPAN_FIRST = date(2025, 1, 1)
SPAN_LAST = date(2026, 6, 30)


def kpi_between(t: Tables, start: date, end: date) -> DataFrame:
    """Branch KPI with its TOTAL row over ``[start, end)``."""
    daily = daily_branch_totals(in_range(t.cuts, start, end), in_range(t.billing, start, end))
    return kpi_for_range(daily)


def branch_kpi_yesterday(spark: SparkSession, sf_dir: str, report_date: date = DEFAULT_REPORT_DATE) -> DataFrame:
    """Yesterday's cut value as a share of revenue per branch, with a TOTAL row."""
    return kpi_between(Tables(spark, sf_dir), *yesterday_bounds(report_date))


def branch_kpi_month(spark: SparkSession, sf_dir: str, report_date: date = DEFAULT_REPORT_DATE) -> DataFrame:
    """The report month's cut value as a share of revenue per branch, with a TOTAL row."""
    return kpi_between(Tables(spark, sf_dir), *month_bounds(report_date))


def branch_kpi_year_to_date(spark: SparkSession, sf_dir: str, report_date: date = date(2026, 6, 30)) -> DataFrame:
    """Cut KPI from 1 January of D's year through D's rows, with a TOTAL row."""
    start = report_date.replace(month=1, day=1)
    return kpi_between(Tables(spark, sf_dir), start, date.fromordinal(report_date.toordinal() + 1))


def summary_between(t: Tables, start: date, end: date) -> DataFrame:
    return product_summary(in_range(t.cuts, start, end), t.products, t.stock)


def product_summary_yesterday(spark: SparkSession, sf_dir: str, report_date: date = DEFAULT_REPORT_DATE) -> DataFrame:
    """Per branch and product cut yesterday: quantity, value, distinct orders and stock."""
    return summary_between(Tables(spark, sf_dir), *yesterday_bounds(report_date))


def product_summary_month(spark: SparkSession, sf_dir: str, report_date: date = DEFAULT_REPORT_DATE) -> DataFrame:
    """Per branch and product cut in the report month: quantity, value, distinct orders and stock."""
    return summary_between(Tables(spark, sf_dir), *month_bounds(report_date))


def detail_between(t: Tables, start: date, end: date) -> DataFrame:
    return cut_detail(in_range(t.cuts, start, end), t.products, t.stock, t.order_headers, t.supervisors, t.reps)


def cut_detail_month(spark: SparkSession, sf_dir: str, report_date: date = DEFAULT_REPORT_DATE) -> DataFrame:
    """Every cut line of the report month with order status, supervisor, rep and description."""
    return detail_between(Tables(spark, sf_dir), *month_bounds(report_date))


def top_products_yesterday(spark: SparkSession, sf_dir: str, report_date: date = DEFAULT_REPORT_DATE) -> DataFrame:
    """Each branch's five products with the highest cut value yesterday."""
    return top_products(product_summary_yesterday(spark, sf_dir, report_date))


def top_products_month(spark: SparkSession, sf_dir: str, report_date: date = DEFAULT_REPORT_DATE) -> DataFrame:
    """Each branch's five products with the highest cut value in the report month."""
    return top_products(product_summary_month(spark, sf_dir, report_date))


def kpi_display(spark: SparkSession, sf_dir: str, report_date: date = DEFAULT_REPORT_DATE) -> DataFrame:
    """Yesterday's KPI with branch label, money and percent text, deviation text and flags."""
    kpi = branch_kpi_yesterday(spark, sf_dir, report_date)
    return kpi_display_columns(kpi, Tables(spark, sf_dir).branch_labels)


def top_products_display(spark: SparkSession, sf_dir: str, report_date: date = DEFAULT_REPORT_DATE) -> DataFrame:
    """The month's top five products per branch with label, whole counts and money text."""
    top = top_products_month(spark, sf_dir, report_date)
    return top_display_columns(top, Tables(spark, sf_dir).branch_labels)


def product_cut_totals(
    spark: SparkSession, sf_dir: str, start: date = date(2026, 2, 1), end: date = date(2026, 3, 1)
) -> DataFrame:
    """Quantity, value, lines and distinct orders per branch and product, from every cut line."""
    return cut_totals(in_range(Tables(spark, sf_dir).cuts, start, end))


def active_branches(
    spark: SparkSession, sf_dir: str, start: date = date(2026, 3, 1), end: date = date(2026, 4, 1)
) -> DataFrame:
    """Branches with a cut or billing row in ``[start, end)`` and which sources they appear in."""
    t = Tables(spark, sf_dir)
    c = in_range(t.cuts, start, end).select("branch_id", F.lit(1).alias("c"), F.lit(0).alias("b"))
    b = in_range(t.billing, start, end).select("branch_id", F.lit(0).alias("c"), F.lit(1).alias("b"))
    return (
        c.unionByName(b)
        .where(F.col("branch_id").isNotNull())
        .groupBy("branch_id")
        .agg((F.max("c") == 1).alias("has_cuts"), (F.max("b") == 1).alias("has_billing"))
    )


def available_stock(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stock available for sale per product and branch, beside on-hand, blocked and damaged."""
    return stock_available(Tables(spark, sf_dir).stock)


def gate_billing(t: Tables, first: date, last: date) -> DataFrame:
    """The billing rows that decide the report dates of ``[first, last]``: those of the days before them."""
    return in_range(t.billing, first - timedelta(days=1), last)


def billing_gate(
    spark: SparkSession, sf_dir: str, first: date = date(2025, 1, 2), last: date = date(2026, 7, 1)
) -> DataFrame:
    """Per report date, the previous day's net billing and whether it is above zero."""
    return gate_columns(gate_billing(Tables(spark, sf_dir), first, last), calendar(spark, first, last, "report_date"))


def due_reports(
    spark: SparkSession,
    sf_dir: str,
    first: date = date(2025, 1, 2),
    last: date = date(2026, 6, 30),
    force: bool = False,
) -> DataFrame:
    """CLOSING, DAILY or SKIP for each report date not yet in the run ledger."""
    t = Tables(spark, sf_dir)
    out = decide_due(gate_billing(t, first, last), calendar(spark, first, last, "report_date"), t.run_ledger, force)
    return out.select("report_date", "decision", "closing_key")


def kpi_display_month(spark: SparkSession, sf_dir: str, report_date: date = DEFAULT_REPORT_DATE) -> DataFrame:
    """The report month's KPI (the report's second table) with labels, money and percent text, flags."""
    kpi = branch_kpi_month(spark, sf_dir, report_date)
    return kpi_display_columns(kpi, Tables(spark, sf_dir).branch_labels)


def top_products_display_yesterday(
    spark: SparkSession, sf_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Yesterday's top five products per branch with label, whole counts and money text."""
    top = top_products_yesterday(spark, sf_dir, report_date)
    return top_display_columns(top, Tables(spark, sf_dir).branch_labels)


def report_titles(
    spark: SparkSession,
    sf_dir: str,
    first: date = date(2025, 1, 2),
    last: date = date(2026, 6, 30),
    prefix: str = "Cortes",
) -> DataFrame:
    """Per due report date, the report's title, month label and export file name.

    The run moment is the date's first daily poll at or after 08:00 in
    ``report_requests`` (08:00 itself when there was none), so the titles of
    daily reports carry the time the service actually sent them.
    """
    t = Tables(spark, sf_dir)
    due = decide_due(gate_billing(t, first, last), calendar(spark, first, last, "report_date"), t.run_ledger).where(
        F.col("decision") != "SKIP"
    )
    polls = (
        t.report_requests.where(F.col("mode") == "daily")
        .withColumn("report_date", F.to_date("requested_at"))
        .where(F.col("requested_at") >= at_hour("report_date", 8))
        .groupBy("report_date")
        .agg(F.min("requested_at").alias("run_ts"))
    )
    closing = F.col("decision") == "CLOSING"
    periods = report_periods(due.select("report_date")).where(F.col("period") == "month").select("report_date", "label")
    return (
        due.join(polls, "report_date", "left")
        .withColumn("run_ts", F.coalesce(F.col("run_ts"), at_hour("report_date", 8)))
        .join(periods, "report_date")
        .select(
            "report_date",
            "decision",
            "run_ts",
            F.col("label").alias("month_label"),
            report_title("run_ts", closing, prefix).alias("title"),
            export_name("run_ts", closing, prefix).alias("export_name"),
        )
    )
