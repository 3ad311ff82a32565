"""Edge cases: ties at the ranking cut-off, very large rates, NULL prices."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from tables import d, ts, write_tables

from cutwatch.operators.display import kpi_display
from cutwatch.plans import reports

D = date(2024, 3, 15)
T = "2024-03-14 09:00:00"


def base_rows():
    return {
        "products": [(p, f"P{p}") for p in range(1, 9)],
        "stock": [(p, "1", d("10"), None, None) for p in range(1, 9)],
    }


def test_tie_at_rank_five_breaks_by_product(spark, tmp_path):
    rows = base_rows()
    # Made-up cuts: products 3..8 share the same value, so ranks 3-5 go to the smallest ids.
    values = {1: "90", 2: "80", 3: "10", 4: "10", 5: "10", 6: "10", 7: "10", 8: "10"}
    rows["cuts"] = [(ts(T), "1", p, 100 + p, d("1"), d(v), ts(T)) for p, v in values.items()]
    base = write_tables(spark, str(tmp_path), rows)
    top = sorted(reports.top_products_yesterday(spark, base, D).collect(), key=lambda r: r["rank"])
    assert [r["product_id"] for r in top] == [1, 2, 3, 4, 5]


def test_rate_of_thousands_percent_prints_in_full(spark, tmp_path):
    rows = base_rows()
    # Made-up: 123.45 cut against 10.00 billed is 1234.5 %.
    rows["cuts"] = [(ts(T), "1", 1, 1, d("1"), d("123.45"), ts(T))]
    rows["billing"] = [(ts(T), "1", d("10"), ts(T))]
    base = write_tables(spark, str(tmp_path), rows)
    kpi = reports.branch_kpi_yesterday(spark, base, D)
    labels = spark.createDataFrame([], "branch_id string, label string")
    shown = {r["branch_id"]: r for r in kpi_display(kpi, labels).collect()}
    assert shown["1"]["rate_text"] == "1234,50%" and shown["1"]["deviation_text"] == "+1234,47% ACIMA"
    assert shown["TOTAL"]["rate_text"] == "1234,50%"


def test_null_price_adds_nothing_and_shows_null_line_value(spark, tmp_path):
    rows = base_rows()
    rows["cuts"] = [
        (ts(T), "1", 1, 1, d("2"), None, ts(T)),
        (ts(T), "1", 1, 2, d("1"), d("5"), ts(T)),
    ]
    rows["billing"] = [(ts(T), "1", d("100"), ts(T))]
    base = write_tables(spark, str(tmp_path), rows)
    summary = reports.product_summary_yesterday(spark, base, D).collect()
    assert [(r["cut_qty"], r["cut_value"], r["order_count"]) for r in summary] == [(Decimal("3.000"), Decimal("5.00"), 2)]
    detail = reports.cut_detail_month(spark, base, D).collect()
    assert sorted((r["order_id"], r["cut_value"]) for r in detail) == [(1, None), (2, Decimal("5.00"))]
    kpi = {r["branch_id"]: r for r in reports.branch_kpi_yesterday(spark, base, D).collect()}
    assert kpi["1"]["cut_value"] == Decimal("5.00")
