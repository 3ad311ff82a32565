"""Branch cut KPI: cut value as a share of billed revenue, against the target.

Plan shape: cuts and billing are projected to ``(day, branch_id, value)``,
unioned and aggregated once per day and branch (partial aggregation runs
before the shuffle, so a hot branch costs one row per map task). The sums are
left unrounded, so adding days is exact; a period's figures are the sums over
its days, rounded to cents at the end. The daily table has one row per day
and branch, so the join to the periods' days and the per-period aggregation
run on a table whose size does not grow with the fact tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutwatch.functions.dates import day_of
from cutwatch.functions.money import line_value, round_money
from cutwatch.functions.rates import deviation_pct, rate_pct, rate_status, rounded_rate_status
from cutwatch.operators.periods import period_days
from cutwatch.sources.schemas import MONEY

LINE_SUM = "decimal(38,9)"
AMOUNT_SUM = "decimal(38,6)"
TOTAL = "TOTAL"

KPI_COLUMNS = ["branch_id", "cut_value", "revenue", "rate_pct", "deviation_pct", "status"]


def fact_amounts(cuts: DataFrame, billing: DataFrame, *more: str) -> DataFrame:
    """Cut lines and billing rows as one table: ``day, branch_id, cut_amount, bill_amount, is_cut`` and the columns ``more``."""
    c = cuts.select(
        day_of("ts").alias("day"),
        "branch_id",
        line_value().cast(LINE_SUM).alias("cut_amount"),
        F.lit(None).cast(AMOUNT_SUM).alias("bill_amount"),
        F.lit(1).alias("is_cut"),
        *more,
    )
    b = billing.select(
        day_of("ts").alias("day"),
        "branch_id",
        F.lit(None).cast(LINE_SUM).alias("cut_amount"),
        F.col("amount").cast(AMOUNT_SUM).alias("bill_amount"),
        F.lit(0).alias("is_cut"),
        *more,
    )
    return c.unionByName(b)


def daily_branch_totals(cuts: DataFrame, billing: DataFrame) -> DataFrame:
    """Unrounded cut value and revenue per calendar day and branch.

    Columns: ``day, branch_id, cut_sum, revenue_sum, cut_rows, bill_rows``.
    NULL prices and amounts add nothing; a NULL branch forms its own group.
    Every row counts, repeats included.
    """
    return (
        fact_amounts(cuts, billing)
        .groupBy("day", "branch_id")
        .agg(
            F.sum("cut_amount").alias("cut_sum"),
            F.sum("bill_amount").alias("revenue_sum"),
            F.sum("is_cut").cast("long").alias("cut_rows"),
            F.sum(1 - F.col("is_cut")).cast("long").alias("bill_rows"),
        )
    )


def branch_rows(sums: DataFrame) -> DataFrame:
    """Round period sums to cents and derive rate, deviation and status per branch."""
    keys = [c for c in sums.columns if c not in ("cut_sum", "revenue_sum")]
    cv = round_money(F.coalesce(F.col("cut_sum"), F.lit(0)))
    rev = round_money(F.coalesce(F.col("revenue_sum"), F.lit(0)))
    rounded = sums.select(*keys, cv.alias("cut_value"), rev.alias("revenue"))
    return rounded.select(
        *keys,
        "cut_value",
        "revenue",
        rate_pct("cut_value", "revenue").alias("rate_pct"),
        rate_status("cut_value", "revenue").alias("status"),
    ).withColumn("deviation_pct", deviation_pct("rate_pct"))


def total_rows(branches: DataFrame, periods: DataFrame | None, keys: list[str]) -> DataFrame:
    """One ``TOTAL`` row per period: sums of the rounded branch figures.

    The total's status compares its rate rounded to 2 decimals. A period with
    no branch rows still gets a TOTAL row, with NULL sums and rate.
    """
    if keys:
        sums = branches.groupBy(*keys).agg(
            F.sum("cut_value").cast(MONEY).alias("cut_value"), F.sum("revenue").cast(MONEY).alias("revenue")
        )
        sums = periods.select(*keys).join(sums, keys, "left")
    else:
        sums = branches.agg(
            F.sum("cut_value").cast(MONEY).alias("cut_value"), F.sum("revenue").cast(MONEY).alias("revenue")
        )
    return sums.select(
        *keys,
        F.lit(TOTAL).alias("branch_id"),
        "cut_value",
        "revenue",
        rate_pct("cut_value", "revenue").alias("rate_pct"),
        rounded_rate_status("cut_value", "revenue").alias("status"),
    ).withColumn("deviation_pct", deviation_pct("rate_pct"))


def kpi_over_periods(daily: DataFrame, periods: DataFrame, keys: list[str], with_total: bool = True) -> DataFrame:
    """Branch KPI rows (and TOTAL rows) for every period of ``periods``.

    ``periods`` holds ``keys + [start_day, end_day]``; ``daily`` comes from
    :func:`daily_branch_totals`. One row per period and non-NULL branch with
    a cuts or billing row in the period.
    """
    days = period_days(periods, keys)
    sums = (
        days.join(daily.where(F.col("branch_id").isNotNull()), "day")
        .groupBy(*keys, "branch_id")
        .agg(F.sum("cut_sum").alias("cut_sum"), F.sum("revenue_sum").alias("revenue_sum"))
    )
    branches = branch_rows(sums)
    cols = [*keys, *KPI_COLUMNS]
    if not with_total:
        return branches.select(*cols)
    return branches.select(*cols).unionByName(total_rows(branches, periods, keys).select(*cols))


def kpi_for_range(daily: DataFrame) -> DataFrame:
    """Branch KPI plus TOTAL over all rows of ``daily`` (already cut to one period)."""
    sums = (
        daily.where(F.col("branch_id").isNotNull())
        .groupBy("branch_id")
        .agg(F.sum("cut_sum").alias("cut_sum"), F.sum("revenue_sum").alias("revenue_sum"))
    )
    branches = branch_rows(sums)
    return branches.select(*KPI_COLUMNS).unionByName(total_rows(branches, None, []).select(*KPI_COLUMNS))


def sort_kpi(kpi: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Branches in text order (``'1' < '10' < '2'``) with TOTAL last, per period."""
    keys = keys or []
    return kpi.orderBy(*keys, (F.col("branch_id") == TOTAL).cast("int"), "branch_id")
