"""Figures on two time axes: when something happened, and when its row arrived.

Rows keep arriving for days that were reported long ago. The jobs here keep a
stored result current by rebuilding only what new arrivals touch, and tell what
a report showed on the day it was sent.
"""

from __future__ import annotations

import os
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cutwatch.functions.dates import day_of
from cutwatch.operators.kpi import KPI_COLUMNS, branch_rows, daily_branch_totals, fact_amounts, kpi_over_periods, total_rows
from cutwatch.operators.periods import MONTH, SKIP, YESTERDAY
from cutwatch.plans.history import replace_kpi_days
from cutwatch.plans.ingest import clean_billing, clean_cuts, ingest_bills, ingest_cuts
from cutwatch.plans.reports import DEFAULT_REPORT_DATE
from cutwatch.plans.runs import replay_daily_loop
from cutwatch.session import job_dir
from cutwatch.sources.files import exists
from cutwatch.sources.tables import Tables, in_range, on_days, ts_lit

ONE_DAY = timedelta(days=1)


def days_of(*rows: DataFrame) -> list[date]:
    """The calendar days of the rows' ``ts``, in order; no more than the calendar has."""
    found = {row["day"] for df in rows for row in df.select(day_of("ts").alias("day")).distinct().collect()}
    return sorted(day for day in found if day)


def kpi_of_days(cuts: DataFrame, billing: DataFrame, days: list[date]) -> DataFrame:
    """Branch KPI and TOTAL of each of ``days``, tagged with ``cut_date``."""
    spark = cuts.sparkSession
    listed = spark.createDataFrame([(day,) for day in days], "cut_date date")
    periods = listed.select("cut_date", F.col("cut_date").alias("start_day"), F.date_add("cut_date", 1).alias("end_day"))
    daily = daily_branch_totals(on_days(cuts, days), on_days(billing, days))
    return kpi_over_periods(daily, periods, ["cut_date"])


def stored_kpi(spark: SparkSession, path: str, frame: DataFrame, days: list[date]) -> DataFrame:
    """The rows that the daily KPI table in ``path`` holds for ``days``."""
    if not days:
        return frame.limit(0)
    return spark.read.schema(frame.schema).parquet(path).where(F.col("cut_date").isin(days)).select("cut_date", *KPI_COLUMNS)


def refresh_restated_days(
    spark: SparkSession, sf_dir: str, load_date: date = DEFAULT_REPORT_DATE, out_dir: str | None = None
) -> DataFrame:
    """Bring the stored daily branch KPI up to date after one day's arrivals.

    A day is rebuilt when a cut or billing row of it arrived on ``load_date``,
    from all of its rows loaded by the end of that date. Other stored days stay
    as they are. Returns the rebuilt days as stored. ``out_dir`` is the table
    that :func:`cutwatch.plans.history.backfill_branch_kpi` writes; refreshing
    every load date in order ends at the same rows as one backfill.
    """
    out = out_dir or job_dir(spark, "refresh_restated_days")
    t = Tables(spark, sf_dir)
    end = load_date + ONE_DAY
    days = days_of(*[in_range(rows, load_date, end, "loaded_at") for rows in (t.cuts, t.billing)])
    known = [rows.where(F.col("loaded_at") < ts_lit(end)) for rows in (t.cuts, t.billing)]
    frame = kpi_of_days(*known, days)
    if days:
        replace_kpi_days(frame, out)
    return stored_kpi(spark, out, frame, days)


def reports_as_sent(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Branch KPI of every report that the service sent, from the rows that had arrived at that moment.

    A month's reports are sent one after the other, each with all rows of the
    one before and those that have arrived since. So a row belongs to the first
    report that sees it, sums are made per first report, and totals run on from
    report to report. No row is copied for the reports that it appears in.

    Columns: report_date, sent_at, period (yesterday or month), and those of the
    branch KPI.
    """
    t = Tables(spark, sf_dir)
    path = os.path.join(job_dir(spark, "reports_as_sent"), "sent")
    sent = replay_daily_loop(spark, sf_dir).where(F.col("decision") != SKIP)
    sent.select("report_date", F.col("decided_at").alias("sent_at")).coalesce(1).write.parquet(path)
    # At most one row for each calendar day, whose file is small enough for Spark to broadcast.
    sent = spark.read.parquet(path)
    month_of_report = F.trunc(F.date_sub("report_date", 1), "MM").alias("month")  # day 1 reports the month before
    by_month = sent.groupBy(month_of_report).agg(F.array_sort(F.collect_list(F.struct("report_date", "sent_at"))).alias("reports"))
    next_day = sent.select(F.date_sub("report_date", 1).alias("day"), F.col("sent_at").alias("next_sent_at"))

    rows = fact_amounts(t.cuts, t.billing, "loaded_at").where(F.col("branch_id").isNotNull()).withColumn("month", F.trunc("day", "MM"))
    rows = rows.join(by_month, "month").join(next_day, "day", "left")
    seeing = F.filter("reports", lambda r: (r["sent_at"] >= F.col("loaded_at")) & (r["report_date"] >= F.col("day")))
    placed = rows.withColumn("first_report", F.get(seeing, F.lit(0))["report_date"])
    placed = placed.withColumn("next_morning", F.coalesce(F.col("loaded_at") <= F.col("next_sent_at"), F.lit(False)))
    sums = [F.sum("cut_amount").alias("cut_sum"), F.sum("bill_amount").alias("revenue_sum")]
    seen = placed.groupBy("month", "day", "branch_id", "first_report", "next_morning").agg(*sums)
    seen.write.parquet(os.path.join(os.path.dirname(path), "seen"))
    seen = spark.read.parquet(os.path.join(os.path.dirname(path), "seen"))

    totals = [F.sum("cut_sum").alias("cut_sum"), F.sum("revenue_sum").alias("revenue_sum")]
    yesterday = seen.where("next_morning").groupBy(F.date_add("day", 1).alias("report_date"), "branch_id").agg(*totals)
    # One row for each report and branch, from the branch's first row in the month on.
    new = seen.where(F.col("first_report").isNotNull()).groupBy("month", "branch_id", F.col("first_report").alias("report_date")).agg(*totals)
    grid = sent.select(month_of_report, "report_date").join(new.select("month", "branch_id").distinct(), "month")
    so_far = Window.partitionBy("month", "branch_id").orderBy("report_date")
    running = grid.join(new.withColumn("new", F.lit(1)), ["month", "branch_id", "report_date"], "left").select(
        "report_date",
        "branch_id",
        F.sum("cut_sum").over(so_far).alias("cut_sum"),
        F.sum("revenue_sum").over(so_far).alias("revenue_sum"),
        F.count("new").over(so_far).alias("rows"),
    )
    month = running.where("rows > 0").drop("rows")

    keys = ["report_date", "period"]
    both = yesterday.withColumn("period", F.lit(YESTERDAY)).unionByName(month.withColumn("period", F.lit(MONTH)))
    branches = branch_rows(both)
    periods = sent.select("report_date", F.explode(F.array(F.lit(YESTERDAY), F.lit(MONTH))).alias("period"))
    kpi = branches.select(*keys, *KPI_COLUMNS).unionByName(total_rows(branches, periods, keys).select(*keys, *KPI_COLUMNS))
    return kpi.join(sent, "report_date").select("report_date", "sent_at", "period", *KPI_COLUMNS)


def nightly_load_run(
    spark: SparkSession, sf_dir: str, load_date: date = DEFAULT_REPORT_DATE, out_dir: str | None = None
) -> DataFrame:
    """Load one day's arrivals into the clean tables and rebuild the branch KPI of the days they changed.

    ``out_dir`` holds the clean cut and billing tables with their quarantines,
    and the daily KPI table; a new one is first filled with all earlier rows. A
    day changes when the load adds a clean row to it: invalid rows and repeats
    of stored rows change nothing. The changed days are noted before the tables
    are touched, so a run that was cut off finishes its days when it is run
    again. Returns the rebuilt days; running a finished load again returns none.
    """
    out = out_dir or job_dir(spark, "nightly_load_run")
    t = Tables(spark, sf_dir)
    facts = {"cuts": (t.cuts, clean_cuts, ingest_cuts, "cut_date"), "billing": (t.billing, clean_billing, ingest_bills, "bill_date")}
    notes = os.path.join(out, "loads", f"load_date={load_date.isoformat()}")
    start, end = load_date, load_date + ONE_DAY
    clean, days = {}, set()
    for name, (rows, split, ingest, part) in facts.items():
        folder = os.path.join(out, name)
        if not exists(spark, os.path.join(folder, "clean")):
            ingest(spark, rows.where(F.col("loaded_at") < ts_lit(start)), folder)
        new, _ = split(in_range(rows, start, end, "loaded_at"))
        touched = days_of(new)
        clean[name] = spark.read.schema(new.schema).parquet(os.path.join(folder, "clean"))
        stored = clean[name].where(F.col(part).isin(touched)) if touched else clean[name].limit(0)
        line = [column for column in new.columns if column not in ("loaded_at", part, "line_value")]
        same = [new[column].eqNullSafe(stored[column]) for column in line]
        days |= set(days_of(new.join(stored, same, "left_anti")))
    if exists(spark, os.path.join(notes, "changed", "_SUCCESS")) and not exists(spark, os.path.join(notes, "done", "_SUCCESS")):
        days |= {row["day"] for row in spark.read.parquet(os.path.join(notes, "changed")).collect()}
    days = sorted(days)
    noted = spark.createDataFrame([(day,) for day in days], "day date")
    if days:
        noted.coalesce(1).write.mode("overwrite").parquet(os.path.join(notes, "changed"))
    for name, (rows, _, ingest, _) in facts.items():
        clean[name] = ingest(spark, in_range(rows, start, end, "loaded_at"), os.path.join(out, name))
    frame = kpi_of_days(clean["cuts"], clean["billing"], days)
    if days:
        replace_kpi_days(frame, os.path.join(out, "kpi"))
        noted.coalesce(1).write.mode("overwrite").parquet(os.path.join(notes, "done"))
    return stored_kpi(spark, os.path.join(out, "kpi"), frame, days)
