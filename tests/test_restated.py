"""Stored figures kept current from arrivals end where a full rebuild does."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest
from tables import d, ts, write_tables

from cutwatch.plans import history, ingest, restated
from cutwatch.sources.tables import Tables

FIRST, LAST = date(2025, 1, 1), date(2025, 1, 7)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up rows of one week that arrive over ten days, some late, repeated, invalid or without a branch."""
    cuts, bills = [], []
    for k in range(120):
        when = ts("2025-01-01 00:00:00") + timedelta(hours=k * 7 % 168)
        arrived = when + timedelta(hours=(1, 5, 30, 60)[k % 4])
        row = (when, ("1", "2", None)[k % 3], k % 5, k % 11, d("2"), d("1.5") if k % 13 else None, arrived)
        cuts += [row, (*row[:-1], arrived + timedelta(days=1))] if k % 10 == 0 else [row]
        if when.day != 5:
            bills.append((when, ("1", "3", None)[k % 3], Decimal(k), arrived))
    return write_tables(spark, str(tmp_path_factory.mktemp("week")), {"cuts": cuts, "billing": bills})


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def load_dates(spark, folder):
    t = Tables(spark, folder)
    return sorted({row["loaded_at"].date() for df in (t.cuts, t.billing) for row in df.select("loaded_at").collect()})


def test_refreshing_every_load_date_equals_the_backfill(spark, folder, tmp_path):
    out = str(tmp_path / "kpi")
    for load_date in load_dates(spark, folder):
        refreshed = rows(restated.refresh_restated_days(spark, folder, load_date, out))
    assert rows(restated.refresh_restated_days(spark, folder, load_date, out)) == refreshed
    stored = spark.read.parquet(out).select("cut_date", *history.KPI_COLUMNS)
    assert rows(stored) == rows(history.backfill_branch_kpi(spark, folder, FIRST, LAST))
    assert restated.refresh_restated_days(spark, folder, date(2024, 1, 1), out).count() == 0


def test_nightly_loads_equal_one_ingest(spark, folder, tmp_path):
    out = str(tmp_path / "nightly")
    changed = set()
    for load_date in load_dates(spark, folder):
        changed |= {row["cut_date"] for row in restated.nightly_load_run(spark, folder, load_date, out).collect()}
    assert restated.nightly_load_run(spark, folder, load_date, out).count() == 0
    cuts, bills = ingest.ingest_cut_lines(spark, folder), ingest.ingest_billing(spark, folder)
    assert rows(spark.read.parquet(f"{out}/cuts/clean").select(cuts.columns)) == rows(cuts)
    assert rows(spark.read.parquet(f"{out}/billing/clean").select(bills.columns)) == rows(bills)
    stored = spark.read.parquet(f"{out}/kpi").select("cut_date", *history.KPI_COLUMNS)
    assert rows(stored) == rows(restated.kpi_of_days(cuts, bills, sorted(changed)))


def test_an_interrupted_load_finishes_its_days(spark, folder, tmp_path, monkeypatch):
    out, load_date = str(tmp_path / "nightly"), date(2025, 1, 4)
    whole = rows(restated.nightly_load_run(spark, folder, load_date, str(tmp_path / "whole")))

    def fail(*_):
        raise OSError("lost")

    with monkeypatch.context() as broken:
        broken.setattr(restated, "replace_kpi_days", fail)
        with pytest.raises(OSError):
            restated.nightly_load_run(spark, folder, load_date, out)
    assert rows(restated.nightly_load_run(spark, folder, load_date, out)) == whole != []
