"""Plan shape: filters reach the scan, no cartesian products, rankings limit before the shuffle."""

from __future__ import annotations

import os

import pytest

from cutwatch.plans import breakdowns, history, reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_period_filter_pushed_to_scan(spark, sf):
    plan = plan_text(reports.branch_kpi_yesterday(spark, sf))
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts,2026-03-16T00:00)" in plan


def test_scan_reads_only_needed_columns(spark, sf):
    plan = plan_text(reports.branch_kpi_month(spark, sf))
    assert "ReadSchema: struct<ts:timestamp_ntz,branch_id:string,qty:decimal(14,3),unit_price:decimal(14,6)>" in plan


@pytest.mark.parametrize(
    "query",
    [
        reports.cut_detail_month,
        reports.top_products_month,
        history.report_kpi_all_dates,
        history.rolling_cut_rate_7d,
        breakdowns.cut_value_pareto_by_product,
    ],
)
def test_no_cartesian_product_or_python_udf(spark, sf, query):
    plan = plan_text(query(spark, sf))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_k_limits_before_shuffle(spark, sf):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_text(history.top_products_all_months(spark, sf))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in plan


def test_date_partitioned_table_is_pruned(spark, data_dir, tmp_path):
    from pyspark.sql import functions as F

    from cutwatch.sources.tables import read_table

    sf = os.path.join(data_dir, "sf0.001")
    base = str(tmp_path / "parted")
    for name in ["cuts", "billing"]:
        part = {"cuts": "cut_date", "billing": "bill_date"}[name]
        read_table(spark, sf, name).withColumn(part, F.to_date("ts")).write.partitionBy(part).parquet(
            os.path.join(base, f"{name}.parquet")
        )
    kpi = reports.branch_kpi_month(spark, base)
    plan = plan_text(kpi)
    assert "PartitionFilters: [isnotnull(cut_date" in plan and "PartitionFilters: [isnotnull(bill_date" in plan
    cols = ["branch_id", "cut_value", "revenue", "status"]
    got = sorted(tuple(r[c] for c in cols) for r in kpi.collect())
    want = sorted(tuple(r[c] for c in cols) for r in reports.branch_kpi_month(spark, sf).collect())
    assert got == want


def test_total_row_reuses_the_branch_aggregate(spark, sf):
    kpi = reports.branch_kpi_month(spark, sf)
    kpi.collect()
    final = kpi._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "ReusedExchange" in final
    assert final.count("FileScan parquet") == 2
