"""Rules that only show at size or on a second run: ranks, replaced exports, pruned reads."""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import functions as F

from cutwatch.functions.money import money_text, number
from cutwatch.operators.cumulative import running_total
from cutwatch.plans import ingest, reports
from cutwatch.plans.ingest import CLEAN_CUT_COLUMNS, clean_cuts
from cutwatch.sources.tables import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_every_rank_once_in_a_large_group(spark):
    rows = spark.range(12_000).select(
        F.lit(0).alias("g"), "id", F.pmod(F.xxhash64("id"), F.lit(500)).alias("value"), F.repeat(F.lit("name"), 20).alias("other")
    )
    ranked = running_total(rows, ["g"], [F.desc("value"), F.asc("id")], "value", partitions=16).orderBy("position").collect()
    assert [row["position"] for row in ranked] == list(range(1, 12_001))
    total = 0
    for row, following in zip(ranked, [*ranked[1:], None]):
        total += row["value"]
        assert row["cum_value"] == total and (following is None or row["value"] >= following["value"])


def test_gate_reads_only_the_billing_of_its_dates(spark, data_dir):
    folder, day = os.path.join(data_dir, "sf0.001"), date(2026, 3, 17)
    for query in (reports.billing_gate, reports.due_reports, reports.report_titles):
        assert "GreaterThanOrEqual(ts,2026-03-16T00:00), LessThan(ts,2026-03-17T00:00)" in plan_text(query(spark, folder, day, day))


def test_ingest_reads_only_the_stored_days_of_its_feed(spark, data_dir, tmp_path):
    raw = read_table(spark, os.path.join(data_dir, "sf0.001"), "cuts")
    stored = ingest.ingest_cuts(spark, raw, str(tmp_path))
    before = sorted(map(str, stored.collect()))
    feed = raw.where(F.to_date("ts") == date(2026, 3, 17))
    plan = plan_text(ingest.stored_days(clean_cuts(feed)[0], os.path.join(tmp_path, "clean"), "cut_date"))
    assert "PartitionFilters: [isnotnull(cut_date" in plan and plan.count("2026-03-17") + plan.count("20529") >= 1
    again = ingest.ingest_cuts(spark, feed, str(tmp_path)).select(*CLEAN_CUT_COLUMNS)
    assert sorted(map(str, again.collect())) == before


def test_text_that_is_no_number(spark):
    rows = spark.createDataFrame([("12.5",), (" -3 ",), ("1,5",), ("n/d",), ("",), (None,), ("1e3",)], "t string")
    found = [(None if row[0] is None else float(row[0]), row[1]) for row in rows.select(number("t"), money_text("t")).collect()]
    assert found == [(12.5, "R$ 12,50"), (-3.0, "R$ -3,00"), *[(None, "R$ 0,00")] * 5]
