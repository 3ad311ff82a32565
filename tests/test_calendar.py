"""Report periods, the billing gate and report decisions over test-built calendars."""

from __future__ import annotations

from datetime import date

from tables import ts
from cutwatch.operators.periods import dates_frame, report_periods


def periods_of(spark, d):
    rows = report_periods(dates_frame(spark, [d])).collect()
    return {r["period"]: r for r in rows}


def test_month_period_mid_month(spark):
    p = periods_of(spark, date(2024, 3, 15))
    assert (p["month"]["start_day"], p["month"]["end_day"]) == (date(2024, 3, 1), date(2024, 3, 16))
    assert p["month"]["label"] == "Mês Atual - Março/2024" and not p["month"]["is_closing"]
    assert (p["yesterday"]["start_day"], p["yesterday"]["end_day"]) == (date(2024, 3, 14), date(2024, 3, 15))


def test_month_close_on_day_one(spark):
    p = periods_of(spark, date(2024, 3, 1))
    assert (p["month"]["start_day"], p["month"]["end_day"]) == (date(2024, 2, 1), date(2024, 3, 1))
    assert p["month"]["label"] == "Fechamento - Fevereiro/2024" and p["month"]["is_closing"]
    p = periods_of(spark, date(2024, 1, 1))
    assert (p["month"]["start_day"], p["month"]["end_day"]) == (date(2023, 12, 1), date(2024, 1, 1))
    assert p["month"]["label"] == "Fechamento - Dezembro/2023"


def test_report_title_and_export_name(spark):
    from cutwatch.functions.text import export_name, report_title

    df = spark.createDataFrame(
        [(ts("2024-03-01 08:00:00"), True), (ts("2024-03-15 08:05:00"), False)], "run_ts timestamp_ntz, closing boolean"
    )
    got = df.select(
        report_title("run_ts", "closing", "Cortes").alias("t"), export_name("run_ts", "closing", "Cortes").alias("n")
    ).collect()
    assert (got[0]["t"], got[0]["n"]) == ("Cortes · Fechamento - Fevereiro/2024", "Cortes Fechamento Fevereiro 2024 01032024")
    assert (got[1]["t"], got[1]["n"]) == ("Cortes - 15/03/2024 08:05", "Cortes 15032024")


def test_bound_query_binds_dates(spark):
    from datetime import datetime

    from cutwatch.sources.tables import bound_query

    row = bound_query(
        spark,
        "SELECT :d AS d, CAST(:t AS TIMESTAMP_NTZ) AS t",
        {"d": date(2024, 3, 14), "t": datetime(2024, 3, 14, 23, 59, 59)},
    ).first()
    assert row["d"] == date(2024, 3, 14) and row["t"] == datetime(2024, 3, 14, 23, 59, 59)
