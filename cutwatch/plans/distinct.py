"""Distinct orders and products over overlapping periods, where daily counts don't add up."""

from __future__ import annotations

import os
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cutwatch.functions.dates import day_of
from cutwatch.operators.kpi import TOTAL
from cutwatch.operators.periods import month_periods, period_days
from cutwatch.plans.history import LAST_MONTH, SPAN_FIRST, SPAN_LAST
from cutwatch.session import job_dir
from cutwatch.sources.tables import Tables, in_range

#: Binary logarithm of a sketch's size; its counts are off by less than 1 % as a rule.
SKETCH_SIZE = 14


def rolling_distinct_cut_orders(spark: SparkSession, sf_dir: str, first: date = SPAN_FIRST, last: date = SPAN_LAST) -> DataFrame:
    """Exact number of different orders cut in the trailing 7 and 30 days, per branch and overall, for every day.

    An order counts in a window through its latest day there. So every day on
    which it was cut begins to count on that day, and ends on the order's next
    day or when the window has passed, whichever comes first. Adding up these
    begins and ends gives all windows without copying a row for each of them.
    """
    weeks, month = 7, 30
    cuts = in_range(Tables(spark, sf_dir).cuts, first - timedelta(days=month - 1), last + timedelta(days=1))
    rows = cuts.where(F.col("branch_id").isNotNull()).select(day_of("ts").alias("day"), "branch_id", "order_id").distinct()
    rows = rows.unionByName(rows.withColumn("branch_id", F.lit(TOTAL)).distinct())
    active = rows.select("branch_id", "day").distinct()

    order = Window.partitionBy("branch_id", "order_id").orderBy("day")  # at most one row for each calendar day
    linked = rows.where(F.col("order_id").isNotNull()).withColumn("next", F.lead("day").over(order))

    def step(day, short: int, long: int):
        return F.struct(day.alias("day"), F.lit(short).alias("short"), F.lit(long).alias("long"))

    def end(days: int):
        return F.least("next", F.date_add("day", days))

    steps = F.array(step(F.col("day"), 1, 1), step(end(weeks), -1, 0), step(end(month), 0, -1))
    changes = linked.select("branch_id", F.inline(steps)).groupBy("branch_id", "day").agg(F.sum("short").alias("short"), F.sum("long").alias("long"))
    span = F.sequence(F.min("day"), F.lit(last))
    calendar = active.groupBy("branch_id").agg(span.alias("days")).select("branch_id", F.explode("days").alias("day"))
    grid = calendar.join(active.withColumn("cut", F.lit(1)), ["branch_id", "day"], "left").join(changes, ["branch_id", "day"], "left")
    so_far = Window.partitionBy("branch_id").orderBy("day")
    counted = grid.select(
        "day",
        "branch_id",
        F.coalesce(F.sum("short").over(so_far), F.lit(0)).alias("orders_7d"),
        F.coalesce(F.sum("long").over(so_far), F.lit(0)).alias("orders_30d"),
        F.count("cut").over(so_far.rowsBetween(1 - month, 0)).alias("active"),
    )
    return counted.where((F.col("active") > 0) & (F.col("day") >= F.lit(first))).drop("active")


def daily_sketches(cuts: DataFrame) -> DataFrame:
    """Per day and branch a sketch of the orders cut and one of the products: day, branch_id, orders, products.

    Sketches merge in any order, so a few kilobytes a day answer for any period.
    """
    rows = cuts.where(F.col("branch_id").isNotNull())
    return rows.groupBy(day_of("ts").alias("day"), "branch_id").agg(
        F.theta_sketch_agg("order_id", SKETCH_SIZE).alias("orders"), F.theta_sketch_agg("product_id", SKETCH_SIZE).alias("products")
    )


def merged_sketches(sketches: DataFrame, periods: DataFrame, keys: list[str]) -> DataFrame:
    """The sketches of each period (``keys``, start_day, end_day) and branch."""
    days = period_days(periods, keys).join(sketches, "day")
    merged = [F.theta_union_agg(name, SKETCH_SIZE).alias(name) for name in ("orders", "products")]
    return days.groupBy(*keys, "branch_id").agg(*merged)


def reusable_distinct_counts(
    spark: SparkSession, sf_dir: str, first_month: date = date(2025, 2, 1), last_month: date = LAST_MONTH, out_dir: str | None = None
) -> DataFrame:
    """Distinct orders and products cut in each month and the one before, and in both, estimated from daily summaries.

    The summaries are written to ``out_dir`` and only they are read for the
    answer. Columns: month, branch_id, measure (orders or products), est_now,
    est_before, est_both, est_either.
    """
    out = os.path.join(out_dir or job_dir(spark, "reusable_distinct_counts"), "daily_sketches")
    daily_sketches(Tables(spark, sf_dir).cuts).write.mode("overwrite").parquet(out)
    months = month_periods(spark, first_month, last_month)
    before = months.select("month", F.add_months("start_day", -1).alias("start_day"), F.col("start_day").alias("end_day"))
    stored = spark.read.parquet(out)
    now = merged_sketches(stored, months, ["month"])
    then = merged_sketches(stored, before, ["month"]).withColumnsRenamed({"orders": "orders_before", "products": "products_before"})
    none = F.lit(None).cast("bigint")
    empty = spark.range(1).select(F.theta_sketch_agg(none, SKETCH_SIZE).alias("empty")).first()["empty"]
    both = now.join(then, ["month", "branch_id"], "full")

    def measure(name: str):
        a, b = (F.coalesce(F.col(column), F.lit(empty)) for column in (name, f"{name}_before"))
        shown = {"now": a, "before": b, "both": F.theta_intersection(a, b), "either": F.theta_union(a, b, SKETCH_SIZE)}
        estimates = [F.theta_sketch_estimate(sketch).cast("double").alias(f"est_{k}") for k, sketch in shown.items()]
        return F.struct(F.lit(name).alias("measure"), *estimates)

    return both.select("month", "branch_id", F.inline(F.array(measure("orders"), measure("products"))))
