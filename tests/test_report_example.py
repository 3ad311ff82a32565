"""The hand-worked report example: KPI, summary, ranking, detail and display text."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from tables import hand_worked, write_tables

from cutwatch.operators.display import kpi_display, top_products_display
from cutwatch.operators.kpi import sort_kpi
from cutwatch.plans import reports

D = date(2024, 3, 15)


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("example")), hand_worked())


def by_branch(df):
    return {r["branch_id"]: r for r in df.collect()}


def test_kpi_yesterday(spark, example):
    kpi = by_branch(reports.branch_kpi_yesterday(spark, example, D))
    assert set(kpi) == {"1", "10", "2", "3", "TOTAL"}
    assert kpi["1"]["cut_value"] == Decimal("31.00") and kpi["1"]["status"] == "ABOVE"
    assert kpi["10"]["cut_value"] == Decimal("0.00") and kpi["10"]["status"] == "BELOW"
    assert kpi["2"]["cut_value"] == Decimal("30.00") and kpi["2"]["status"] == "ON"
    assert kpi["3"]["revenue"] == Decimal("0.00") and kpi["3"]["rate_pct"] is None and kpi["3"]["status"] == "ON"
    assert kpi["TOTAL"]["cut_value"] == Decimal("66.00") and kpi["TOTAL"]["revenue"] == Decimal("210000.00")
    assert kpi["TOTAL"]["status"] == "ON"


def test_kpi_display_text(spark, example):
    kpi = reports.branch_kpi_yesterday(spark, example, D)
    labels = spark.createDataFrame([("1", "Matriz")], "branch_id string, label string")
    shown = by_branch(kpi_display(kpi, labels))
    assert (shown["1"]["rate_text"], shown["1"]["deviation_text"]) == ("0,03%", "+0,00% ACIMA")
    assert (shown["10"]["rate_text"], shown["10"]["deviation_text"]) == ("0,00%", "-0,03% ABAIXO")
    assert (shown["2"]["rate_text"], shown["2"]["deviation_text"]) == ("0,03%", "0% (NA META)")
    assert (shown["3"]["rate_text"], shown["3"]["deviation_text"]) == ("%", "0% (NA META)")
    assert (shown["TOTAL"]["rate_text"], shown["TOTAL"]["deviation_text"]) == ("0,03%", "0% (NA META)")
    assert shown["1"]["label"] == "Matriz" and shown["2"]["label"] == "2" and shown["TOTAL"]["label"] == "TOTAL"
    assert shown["1"]["revenue_money"] == "R$ 100.000,00" and shown["1"]["is_above_target"]
    assert shown["TOTAL"]["is_total"] and not shown["1"]["is_total"]


def test_kpi_order_puts_total_last(spark, example):
    order = [r["branch_id"] for r in sort_kpi(reports.branch_kpi_yesterday(spark, example, D)).collect()]
    assert order == ["1", "10", "2", "3", "TOTAL"]


def test_kpi_month(spark, example):
    kpi = by_branch(reports.branch_kpi_month(spark, example, D))
    assert kpi["1"]["cut_value"] == Decimal("81.00") and kpi["1"]["status"] == "ABOVE"
    assert kpi["TOTAL"]["cut_value"] == Decimal("116.00") and kpi["TOTAL"]["status"] == "ABOVE"
    labels = spark.createDataFrame([], "branch_id string, label string")
    shown = by_branch(kpi_display(reports.branch_kpi_month(spark, example, D), labels))
    assert (shown["1"]["rate_text"], shown["1"]["deviation_text"]) == ("0,08%", "+0,05% ACIMA")
    assert (shown["TOTAL"]["rate_text"], shown["TOTAL"]["deviation_text"]) == ("0,06%", "+0,03% ACIMA")


def test_summary_yesterday(spark, example):
    rows = reports.product_summary_yesterday(spark, example, D).collect()
    got = {(r["branch_id"], r["product_id"]): (r["cut_qty"], r["cut_value"], r["order_count"]) for r in rows}
    assert got == {
        ("2", 10): (Decimal("3.000"), Decimal("30.00"), 1),
        ("1", 20): (Decimal("2.000"), Decimal("20.00"), 1),
        ("3", 10): (Decimal("1.000"), Decimal("5.00"), 1),
        ("1", 30): (Decimal("1.000"), Decimal("3.00"), 1),
        ("1", 10): (Decimal("2.500"), Decimal("2.01"), 1),
    }
    stock = {r["available"] for r in rows}
    assert stock == {Decimal("94.000")}


def test_ranking_and_display(spark, example):
    top = reports.top_products_yesterday(spark, example, D)
    b1 = sorted((r for r in top.collect() if r["branch_id"] == "1"), key=lambda r: r["rank"])
    assert [r["product_id"] for r in b1] == [20, 10]
    labels = spark.createDataFrame([], "branch_id string, label string")
    shown = {r["product_id"]: r for r in top_products_display(top, labels).collect() if r["branch_id"] == "1"}
    assert shown[10]["units_shown"] == 2 and shown[10]["value_text"] == "R$ 2,01"


def test_detail_month(spark, example):
    rows = reports.cut_detail_month(spark, example, D).collect()
    assert len(rows) == 7
    o100 = [r for r in rows if r["order_id"] == 100]
    assert [r["cut_value"] for r in o100] == [Decimal("1.01"), Decimal("1.01")]
    assert {(r["supervisor"], r["rep"]) for r in o100} == {("7 - JOÃO", "70 - Ana")}
    o102 = next(r for r in rows if r["order_id"] == 102)
    assert (o102["supervisor"], o102["rep"], o102["status"]) == ("8 - ", "80 - ", "L")
    o101 = next(r for r in rows if r["order_id"] == 101)
    assert (o101["supervisor"], o101["rep"], o101["status"]) == (" - ", " - ", None)
    assert o101["date_text"] == "14/03/2024"


def test_empty_period_still_has_total(spark, example):
    kpi = reports.branch_kpi_yesterday(spark, example, date(2020, 1, 2)).collect()
    assert len(kpi) == 1 and kpi[0]["branch_id"] == "TOTAL" and kpi[0]["cut_value"] is None
