"""Laws: many periods at once equal the periods one by one; totals add up; partitioning changes nothing."""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cutwatch.operators.kpi import daily_branch_totals, kpi_for_range
from cutwatch.plans import history, reports
from cutwatch.sources.schemas import BILLING, CUTS

KPI = ["branch_id", "cut_value", "revenue", "rate_pct", "deviation_pct", "status"]


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


@pytest.mark.parametrize("d", [date(2025, 3, 1), date(2025, 3, 2), date(2026, 1, 1), date(2026, 3, 17)])
def test_all_dates_equal_one_by_one(spark, sf, d):
    both = history.report_kpi_all_dates(spark, sf, d - timedelta(days=2), d + timedelta(days=2)).where(
        F.col("report_date") == d
    )
    assert rows(both.where(F.col("period") == "yesterday"), KPI) == rows(reports.branch_kpi_yesterday(spark, sf, d), KPI)
    assert rows(both.where(F.col("period") == "month"), KPI) == rows(reports.branch_kpi_month(spark, sf, d), KPI)


def test_month_to_date_ends_at_monthly_kpi(spark, sf):
    mtd = history.month_to_date_kpi_by_day(spark, sf).where(F.col("day") == date(2025, 6, 30))
    monthly = history.monthly_branch_kpi(spark, sf).where((F.col("month") == "2025-06") & (F.col("branch_id") != "TOTAL"))
    assert rows(mtd, ["branch_id", "mtd_cut_value", "mtd_revenue"]) == rows(monthly, ["branch_id", "cut_value", "revenue"])


def test_backfill_day_equals_next_morning_report(spark, sf):
    day = date(2026, 2, 10)
    frame = history.backfill_kpi_frame(spark, sf, day - timedelta(days=3), day + timedelta(days=3))
    assert rows(frame.where(F.col("cut_date") == day), KPI) == rows(
        reports.branch_kpi_yesterday(spark, sf, day + timedelta(days=1)), KPI
    )


money = st.decimals(min_value=Decimal("-50"), max_value=Decimal("500"), places=2, allow_nan=False, allow_infinity=False)
branch = st.sampled_from(["1", "2", "10", None])


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    cuts=st.lists(st.tuples(branch, st.integers(1, 9), st.one_of(st.none(), money)), min_size=1, max_size=30),
    bills=st.lists(st.tuples(branch, st.one_of(st.none(), money)), max_size=15),
    parts=st.integers(1, 7),
)
def test_total_adds_up_and_partitioning_is_irrelevant(spark, cuts, bills, parts):
    t0 = datetime(2024, 5, 1, 9)
    c = spark.createDataFrame(
        [(t0, b, 1, 1, Decimal(q), p, t0) for b, q, p in cuts], CUTS
    )
    b = spark.createDataFrame([(t0, br, a, t0) for br, a in bills], BILLING)
    kpi = kpi_for_range(daily_branch_totals(c, b))
    again = kpi_for_range(daily_branch_totals(c.repartition(parts), b.repartition(parts)))
    assert rows(kpi, KPI) == rows(again, KPI)
    got = {r["branch_id"]: r for r in kpi.collect()}
    branches = [r for k, r in got.items() if k != "TOTAL"]
    if branches:
        assert got["TOTAL"]["cut_value"] == sum(r["cut_value"] for r in branches)
        assert got["TOTAL"]["revenue"] == sum(r["revenue"] for r in branches)
    else:
        assert got["TOTAL"]["cut_value"] is None
