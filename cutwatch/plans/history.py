"""Report figures over whole calendars: every day, every month, rolling windows.

All of these read each fact table once. Cuts and billing are reduced to one
row per day and branch (:func:`cutwatch.operators.kpi.daily_branch_totals`),
and the calendar's periods, which may overlap (month to date, seven-day
windows, both report periods of every date), are answered from those rows by
an equi-join on the day. Only the scan and the first partial aggregate touch
the fact rows.
"""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cutwatch.functions.dates import day_of, month_key, report_close
from cutwatch.functions.money import line_value, round_money, sum_money
from cutwatch.functions.rates import ABOVE, BELOW, ON, rate_pct, rate_status, rounded_rate_status
from cutwatch.operators.gate import billing_gate, daily_net_billing
from cutwatch.operators.kpi import KPI_COLUMNS, TOTAL, daily_branch_totals, kpi_over_periods
from cutwatch.operators.periods import (
    calendar,
    month_bounds,
    month_periods,
    next_month_start,
    report_periods,
    yesterday_bounds,
)
from cutwatch.operators.products import summary_per_day, summary_per_month, top_products
from cutwatch.session import job_dir
from cutwatch.sources.schemas import MONEY, WIDE_MONEY
from cutwatch.sources.tables import Tables, date_lit, in_range

SPAN_FIRST = date(2025, 1, 1)
SPAN_LAST = date(2026, 6, 30)
FIRST_MONTH = date(2025, 1, 1)
LAST_MONTH = date(2026, 6, 1)

ONE_DAY = timedelta(days=1)


def daily_between(t: Tables, start: date, end: date) -> DataFrame:
    """Daily per-branch totals of the rows with ``ts`` in ``[start, end)``."""
    return daily_branch_totals(in_range(t.cuts, start, end), in_range(t.billing, start, end))


def report_kpi_all_dates(
    spark: SparkSession, sf_dir: str, first: date = date(2025, 1, 2), last: date = date(2026, 6, 30)
) -> DataFrame:
    """Both report periods' branch KPI (with TOTAL rows) for every report date of a range."""
    t = Tables(spark, sf_dir)
    lo = min(yesterday_bounds(first)[0], month_bounds(first)[0])
    daily = daily_between(t, lo, last + ONE_DAY)
    periods = report_periods(calendar(spark, first, last, "report_date"))
    return kpi_over_periods(daily, periods, ["report_date", "period"])


def day_periods(spark: SparkSession, first: date, last: date, name: str = "cut_date") -> DataFrame:
    """One single-day period per calendar day."""
    return calendar(spark, first, last, name).select(
        name, F.col(name).alias("start_day"), F.date_add(name, 1).alias("end_day")
    )


def backfill_kpi_frame(spark: SparkSession, sf_dir: str, first: date, last: date) -> DataFrame:
    """Branch KPI and TOTAL for every day of ``[first, last]`` as that day's next-morning report."""
    daily = daily_between(Tables(spark, sf_dir), first, last + ONE_DAY)
    return kpi_over_periods(daily, day_periods(spark, first, last), ["cut_date"])


def replace_kpi_days(frame: DataFrame, out_dir: str) -> None:
    """Put the days of ``frame`` in the place of those stored in ``out_dir``; other days stay."""
    # A day has one row per branch: spread by day, the folders are written by all tasks.
    tasks = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    writer = frame.repartition(tasks, "cut_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("cut_date").parquet(out_dir)


def backfill_branch_kpi(
    spark: SparkSession,
    sf_dir: str,
    first: date = SPAN_FIRST,
    last: date = SPAN_LAST,
    out_dir: str | None = None,
) -> DataFrame:
    """Daily branch KPI over a range, written partitioned by ``cut_date``.

    Only the partitions of the rebuilt days are replaced (dynamic partition
    overwrite), so backfilling a sub-range leaves other days untouched.
    Returns the written rows of the range, read back from the table.
    """
    out = out_dir or job_dir(spark, "backfill_branch_kpi")
    replace_kpi_days(backfill_kpi_frame(spark, sf_dir, first, last), out)
    written = spark.read.parquet(out)
    return written.where((F.col("cut_date") >= date_lit(first)) & (F.col("cut_date") <= date_lit(last))).select(
        "cut_date", *KPI_COLUMNS
    )


def monthly_branch_kpi(
    spark: SparkSession, sf_dir: str, first_month: date = FIRST_MONTH, last_month: date = LAST_MONTH
) -> DataFrame:
    """Branch KPI and TOTAL for every calendar month, as its month-close report gives it."""
    end = next_month_start(last_month)
    daily = daily_between(Tables(spark, sf_dir), first_month.replace(day=1), end)
    return kpi_over_periods(daily, month_periods(spark, first_month, last_month), ["month"])


def target_scenarios(
    spark: SparkSession,
    sf_dir: str,
    targets: tuple[Decimal, ...] = (Decimal("0.02"), Decimal("0.03"), Decimal("0.04"), Decimal("0.05")),
) -> DataFrame:
    """How every month's branch KPI would have stood against each of several targets, in percent.

    Per target and branch, TOTAL included: the months above, below and on the
    target, and the cut value beyond it in the months above.
    """
    cut, revenue = F.col("cut_value"), F.col("revenue")
    judged = [
        F.struct(
            F.lit(target).cast("decimal(5,2)").alias("target_pct"),
            F.when(F.col("branch_id") == TOTAL, rounded_rate_status(cut, revenue, target))
            .otherwise(rate_status(cut, revenue, target))
            .alias("judged"),
            (cut - revenue * F.lit(target) / 100).alias("excess"),
        )
        for target in targets
    ]
    rows = monthly_branch_kpi(spark, sf_dir).select("branch_id", F.inline(F.array(*judged)))

    def months(status: str) -> Column:
        return F.count(F.when(F.col("judged") == status, 1)).alias(f"{status.lower()}_months")

    return rows.groupBy("target_pct", "branch_id").agg(
        F.count(F.lit(1)).alias("months"),
        months(ABOVE),
        months(BELOW),
        months(ON),
        sum_money(F.when(F.col("judged") == ABOVE, F.col("excess")), WIDE_MONEY).alias("excess_value"),
    )


def month_to_date_kpi_by_day(
    spark: SparkSession, sf_dir: str, first: date = SPAN_FIRST, last: date = SPAN_LAST
) -> DataFrame:
    """For every day, each branch's month-to-date cut value, revenue, rate and status."""
    daily = daily_between(Tables(spark, sf_dir), first.replace(day=1), last + ONE_DAY)
    periods = calendar(spark, first, last, "day_key").select(
        "day_key", F.trunc("day_key", "MM").alias("start_day"), F.date_add("day_key", 1).alias("end_day")
    )
    kpi = kpi_over_periods(daily, periods, ["day_key"], with_total=False)
    return kpi.select(
        F.col("day_key").alias("day"),
        "branch_id",
        F.col("cut_value").alias("mtd_cut_value"),
        F.col("revenue").alias("mtd_revenue"),
        "rate_pct",
        "status",
    )


def rolling_cut_rate_7d(
    spark: SparkSession, sf_dir: str, first: date = date(2025, 1, 7), last: date = SPAN_LAST
) -> DataFrame:
    """Per branch and day, the cut rate over the trailing seven calendar days."""
    daily = daily_between(Tables(spark, sf_dir), first - 6 * ONE_DAY, last + ONE_DAY)
    periods = calendar(spark, first, last, "day_key").select(
        "day_key", F.date_sub("day_key", 6).alias("start_day"), F.date_add("day_key", 1).alias("end_day")
    )
    kpi = kpi_over_periods(daily, periods, ["day_key"], with_total=False)
    return kpi.select(
        F.col("day_key").alias("day"),
        "branch_id",
        F.col("cut_value").alias("cut_value_7d"),
        F.col("revenue").alias("revenue_7d"),
        F.col("rate_pct").alias("rate_pct_7d"),
    )


def unusual_cut_days(
    spark: SparkSession,
    sf_dir: str,
    first: date = SPAN_FIRST,
    last: date = SPAN_LAST,
    baseline_days: int = 28,
    least_rates: int = 14,
    deviations: float = 3.0,
) -> DataFrame:
    """Each branch's daily cut rate against its own level on the days before.

    The baseline of a day are the branch's daily rates of the ``baseline_days``
    calendar days before it; days with fewer than ``least_rates`` of them have
    no row. A rate more than ``deviations`` standard deviations above the
    baseline's mean is unusual.
    """
    rate = F.col("rate_pct")
    daily = backfill_kpi_frame(spark, sf_dir, first, last).where((F.col("branch_id") != TOTAL) & (F.col("revenue") > 0))
    before = Window.partitionBy("branch_id").orderBy(F.unix_date("cut_date")).rangeBetween(-baseline_days, -1)
    judged = daily.select(
        "cut_date",
        "branch_id",
        "rate_pct",
        F.count(rate).over(before).alias("baseline_days"),
        F.avg(rate).over(before).alias("baseline_mean"),
        F.stddev_samp(rate).over(before).alias("baseline_sd"),
    )
    limit = F.col("baseline_mean") + F.lit(deviations) * F.col("baseline_sd")
    return judged.where(F.col("baseline_days") >= least_rates).withColumn("is_unusual", rate > limit)


def above_target_days(spark: SparkSession, sf_dir: str, first: date = SPAN_FIRST, last: date = SPAN_LAST) -> DataFrame:
    """Per branch and month, days above, below and on target, and the worst day."""
    daily = backfill_kpi_frame(spark, sf_dir, first, last).where(F.col("branch_id") != TOTAL)
    rate = F.col("rate_pct")
    return daily.groupBy(month_key("cut_date").alias("month"), "branch_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.count(F.when(F.col("status") == ABOVE, 1)).alias("above_days"),
        F.count(F.when(F.col("status") == BELOW, 1)).alias("below_days"),
        F.count(F.when(F.col("status") == ON, 1)).alias("on_days"),
        F.count(F.when(F.col("revenue") == 0, 1)).alias("no_revenue_days"),
        F.min_by("cut_date", F.when(rate.isNotNull(), F.struct((-rate).alias("r"), F.col("cut_date")))).alias(
            "worst_day"
        ),
    )


def no_billing_days(
    spark: SparkSession, sf_dir: str, first: date = date(2025, 1, 2), last: date = date(2026, 7, 1)
) -> DataFrame:
    """Report dates skipped for lack of positive billing the day before, with the reason."""
    t = Tables(spark, sf_dir)
    billing = in_range(t.billing, first - ONE_DAY, last)
    dates = calendar(spark, first, last, "report_date")
    gate = billing_gate(billing, dates).where(~F.col("has_billing") & (F.dayofmonth("report_date") != 1))
    with_rows = daily_net_billing(billing).select(F.col("day"), F.lit(True).alias("has_rows"))
    cuts = (
        in_range(t.cuts, first - ONE_DAY, last)
        .groupBy(day_of("ts").alias("day"))
        .agg(sum_money(line_value()).alias("cut_value_missed"))
    )
    g = gate.withColumn("day", F.date_sub("report_date", 1))
    return (
        g.join(with_rows, "day", "left")
        .join(cuts, "day", "left")
        .select(
            "report_date",
            "net_revenue",
            F.when(F.col("has_rows").isNull(), F.lit("no_rows"))
            .when(F.col("net_revenue") < 0, F.lit("negative"))
            .otherwise(F.lit("zero"))
            .alias("reason"),
            F.date_format("day", "EEEE").alias("weekday"),
            F.coalesce(F.col("cut_value_missed"), F.lit(0).cast(MONEY)).alias("cut_value_missed"),
        )
    )


def cut_rate_by_weekday(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per branch and weekday (1 = Monday), total cut value, revenue, rate and active days."""
    t = Tables(spark, sf_dir)
    daily = daily_branch_totals(t.cuts, t.billing).where(F.col("branch_id").isNotNull())
    sums = daily.groupBy("branch_id", (F.weekday("day") + 1).alias("weekday")).agg(
        round_money(F.coalesce(F.sum("cut_sum"), F.lit(0)), WIDE_MONEY).alias("cut_value"),
        round_money(F.coalesce(F.sum("revenue_sum"), F.lit(0)), WIDE_MONEY).alias("revenue"),
        F.count(F.lit(1)).alias("days"),
    )
    return sums.select(
        "branch_id", "weekday", "cut_value", "revenue", rate_pct("cut_value", "revenue").alias("rate_pct"), "days"
    )


def daily_billing_net(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Net billed revenue per day and branch, with a daily all-branch TOTAL row."""
    b = Tables(spark, sf_dir).billing.where(F.col("branch_id").isNotNull())
    per_branch = b.groupBy(day_of("ts").alias("bill_date"), "branch_id").agg(
        sum_money("amount", WIDE_MONEY).alias("revenue"), F.count(F.lit(1)).alias("lines")
    )
    total = per_branch.groupBy("bill_date").agg(
        F.sum("revenue").cast(WIDE_MONEY).alias("revenue"), F.sum("lines").cast("long").alias("lines")
    )
    return per_branch.unionByName(total.select("bill_date", F.lit(TOTAL).alias("branch_id"), "revenue", "lines"))


def gate_vs_cut_activity(spark: SparkSession, sf_dir: str, first: date = SPAN_FIRST, last: date = SPAN_LAST) -> DataFrame:
    """Per day, whether the billing gate would skip the next report although cuts were recorded."""
    t = Tables(spark, sf_dir)
    days = calendar(spark, first, last, "day")
    cuts = (
        in_range(t.cuts, first, last + ONE_DAY)
        .groupBy(day_of("ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("cut_lines"), sum_money(line_value()).alias("cut_value"))
    )
    net = daily_net_billing(in_range(t.billing, first, last + ONE_DAY))
    out = (
        days.join(cuts, "day", "left")
        .join(net, "day", "left")
        .select(
            "day",
            F.coalesce(F.col("cut_lines"), F.lit(0)).cast("long").alias("cut_lines"),
            F.coalesce(F.col("cut_value"), F.lit(0).cast(MONEY)).alias("cut_value"),
            F.coalesce(F.col("net_revenue"), F.lit(0).cast(WIDE_MONEY)).alias("net_revenue"),
        )
        .withColumn("gate_open", F.col("net_revenue") > 0)
        .withColumn("month_close_next", F.dayofmonth(F.date_add("day", 1)) == 1)
    )
    return out.withColumn(
        "hidden", ~F.col("gate_open") & ~F.col("month_close_next") & (F.col("cut_lines") > 0)
    )


def gate_flips(spark: SparkSession, sf_dir: str, first: date = date(2025, 1, 2), last: date = date(2026, 7, 1)) -> DataFrame:
    """Report dates whose 08:00 gate (rows loaded by then) differs from the gate on final data."""
    t = Tables(spark, sf_dir)
    b = in_range(t.billing, first - ONE_DAY, last).where(F.col("branch_id").isNotNull())
    b = b.withColumn("day", day_of("ts")).withColumn("early", F.col("loaded_at") < report_close("day"))
    per_branch = b.groupBy("day", "branch_id").agg(
        round_money(F.coalesce(F.sum(F.when(F.col("early"), F.col("amount"))), F.lit(0))).alias("early_b"),
        round_money(F.coalesce(F.sum("amount"), F.lit(0))).alias("final_b"),
        F.count(F.when(~F.col("early"), 1)).alias("late_b"),
    )
    per_day = per_branch.groupBy("day").agg(
        F.sum("early_b").cast(WIDE_MONEY).alias("early_net"),
        F.sum("final_b").cast(WIDE_MONEY).alias("final_net"),
        F.sum("late_b").cast("long").alias("late_rows"),
    )
    dates = calendar(spark, first, last, "report_date").withColumn("day", F.date_sub("report_date", 1))
    zero = F.lit(0).cast(WIDE_MONEY)
    out = dates.join(per_day, "day", "left").select(
        "report_date",
        F.coalesce(F.col("early_net"), zero).alias("early_net"),
        F.coalesce(F.col("final_net"), zero).alias("final_net"),
        F.coalesce(F.col("late_rows"), F.lit(0)).cast("long").alias("late_rows"),
    )
    return out.where((F.col("early_net") > 0) != (F.col("final_net") > 0)).select(
        "report_date",
        "early_net",
        "final_net",
        ((F.col("early_net") <= 0) & (F.col("final_net") > 0)).alias("missed"),
        "late_rows",
    )


def kpi_restatement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per day and branch, the 08:00 next-morning figures against the final ones."""
    t = Tables(spark, sf_dir)
    c = t.cuts.select(
        day_of("ts").alias("day"), "branch_id", "loaded_at", line_value().alias("cv"), F.lit(None).alias("amt")
    )
    b = t.billing.select(
        day_of("ts").alias("day"), "branch_id", "loaded_at", F.lit(None).cast("decimal(29,9)").alias("cv"),
        F.col("amount").alias("amt"),
    )
    u = c.unionByName(b, allowMissingColumns=False).where(F.col("branch_id").isNotNull())
    early = F.col("loaded_at") < report_close("day")
    zero = F.lit(0)
    sums = u.groupBy(F.col("day").alias("cut_date"), "branch_id").agg(
        round_money(F.coalesce(F.sum(F.when(early, F.col("cv"))), zero)).alias("reported_cut_value"),
        round_money(F.coalesce(F.sum("cv"), zero)).alias("final_cut_value"),
        round_money(F.coalesce(F.sum(F.when(early, F.col("amt"))), zero)).alias("reported_revenue"),
        round_money(F.coalesce(F.sum("amt"), zero)).alias("final_revenue"),
    )
    return sums.select(
        "cut_date",
        "branch_id",
        "reported_cut_value",
        "final_cut_value",
        "reported_revenue",
        "final_revenue",
        rate_pct("reported_cut_value", "reported_revenue").alias("reported_rate_pct"),
        rate_pct("final_cut_value", "final_revenue").alias("final_rate_pct"),
        (
            rate_status("reported_cut_value", "reported_revenue") != rate_status("final_cut_value", "final_revenue")
        ).alias("status_changed"),
    )


def top_products_all_days(spark: SparkSession, sf_dir: str, first: date = SPAN_FIRST, last: date = SPAN_LAST) -> DataFrame:
    """For every day, each branch's five most cut products, as the next morning's report ranked them."""
    t = Tables(spark, sf_dir)
    summary = summary_per_day(in_range(t.cuts, first, last + ONE_DAY), t.products, t.stock, "cut_date")
    return top_products(summary, 5, ["cut_date"])


def top_products_all_months(
    spark: SparkSession, sf_dir: str, first_month: date = FIRST_MONTH, last_month: date = LAST_MONTH
) -> DataFrame:
    """For every month and branch, the five products with the highest cut value."""
    t = Tables(spark, sf_dir)
    end = next_month_start(last_month)
    summary = summary_per_month(in_range(t.cuts, first_month.replace(day=1), end), t.products, t.stock, "month")
    return top_products(summary, 5, ["month"])


def chronic_cut_products(spark: SparkSession, sf_dir: str, min_months: int = 3) -> DataFrame:
    """Products in a branch's monthly top five in at least ``min_months`` months, with their longest run."""
    top = top_products_all_months(spark, sf_dir).withColumn(
        "m_idx", F.year(F.to_date("month", "yyyy-MM")) * 12 + F.month(F.to_date("month", "yyyy-MM"))
    )
    # Consecutive months share (month index - position among the pair's months).
    w = Window.partitionBy("branch_id", "product_id").orderBy("m_idx")
    runs = top.withColumn("island", F.col("m_idx") - F.row_number().over(w))
    run_len = runs.groupBy("branch_id", "product_id", "island").agg(F.count(F.lit(1)).alias("run"))
    longest = run_len.groupBy("branch_id", "product_id").agg(F.max("run").cast("int").alias("longest_run"))
    stats = top.groupBy("branch_id", "product_id").agg(
        F.count(F.lit(1)).alias("months_in_top"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.min("rank").cast("int").alias("best_rank"),
        F.sum("value").cast(WIDE_MONEY).alias("total_value"),
    )
    return stats.where(F.col("months_in_top") >= min_months).join(longest, ["branch_id", "product_id"])


def product_cut_trend(
    spark: SparkSession, sf_dir: str, first_month: date = FIRST_MONTH, last_month: date = LAST_MONTH
) -> DataFrame:
    """Per branch and product, monthly cut value and its change from the previous calendar month."""
    t = Tables(spark, sf_dir)
    end = next_month_start(last_month)
    cuts = in_range(t.cuts, first_month.replace(day=1), end).where(F.col("branch_id").isNotNull())
    m_idx = F.year("ts") * 12 + F.month("ts")
    monthly = cuts.groupBy(m_idx.alias("m_idx"), "branch_id", "product_id").agg(
        sum_money(line_value()).alias("cut_value")
    )
    prev = monthly.select(
        (F.col("m_idx") + 1).alias("m_idx"), "branch_id", "product_id", F.col("cut_value").alias("prev_value")
    )
    joined = monthly.join(prev, ["m_idx", "branch_id", "product_id"], "left").withColumn(
        "prev_value", F.coalesce(F.col("prev_value"), F.lit(0).cast(MONEY))
    )
    month = F.format_string("%04d-%02d", F.floor((F.col("m_idx") - 1) / 12), (F.col("m_idx") - 1) % 12 + 1)
    change = (F.col("cut_value") - F.col("prev_value")).cast("decimal(19,2)")
    return joined.select(
        month.alias("month"),
        "branch_id",
        "product_id",
        "cut_value",
        "prev_value",
        change.alias("change"),
        F.when(F.col("prev_value") != 0, change.cast("double") * 100 / F.col("prev_value").cast("double")).alias(
            "change_pct"
        ),
    )
