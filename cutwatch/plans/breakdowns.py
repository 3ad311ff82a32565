"""Breakdowns of the month's report: by supervisor, rep, order status and product.

They start from the report's own datasets (the month's cut detail or product
summary), so every figure reconciles with what the report shows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cutwatch.operators.cumulative import running_total
from cutwatch.plans.reports import DEFAULT_REPORT_DATE, cut_detail_month, product_summary_month
from cutwatch.sources.schemas import SUM_QTY, WIDE_MONEY

MATRIX_BRANCHES = ["1", "2", "3", "4", "5", "10"]


def _value_sum(c: str = "cut_value") -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(WIDE_MONEY)


def cut_value_by_supervisor(spark: SparkSession, sf_dir: str, report_date: date = DEFAULT_REPORT_DATE) -> DataFrame:
    """The month's detail lines totalled per branch and supervisor, with each one's share of the branch."""
    detail = cut_detail_month(spark, sf_dir, report_date)
    groups = detail.groupBy("branch_id", "supervisor").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("order_id").alias("orders"),
        F.sum("cut_qty").cast(SUM_QTY).alias("cut_qty"),
        _value_sum().alias("cut_value"),
    )
    totals = groups.groupBy("branch_id").agg(F.sum("cut_value").alias("_branch_total"))
    share = F.when(
        F.col("_branch_total") != 0, F.col("cut_value").cast("double") * 100 / F.col("_branch_total").cast("double")
    )
    return groups.join(totals, "branch_id").withColumn("share_pct", share).drop("_branch_total")


def cut_value_by_rep(spark: SparkSession, sf_dir: str, report_date: date = DEFAULT_REPORT_DATE) -> DataFrame:
    """The month's detail lines totalled per sales rep across branches, ranked by cut value."""
    detail = cut_detail_month(spark, sf_dir, report_date)
    groups = detail.groupBy("rep").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("order_id").alias("orders"),
        F.countDistinct("branch_id").alias("branches"),
        _value_sum().alias("cut_value"),
    )
    ranked = running_total(groups, [], [F.desc("cut_value"), F.asc("rep")], "lines", "_cum", "rank")
    return ranked.drop("_cum").withColumn("rank", F.col("rank").cast("int"))


def cut_value_by_order_status(spark: SparkSession, sf_dir: str, report_date: date = DEFAULT_REPORT_DATE) -> DataFrame:
    """The month's detail lines and value per branch and order status (NULL status its own group)."""
    detail = cut_detail_month(spark, sf_dir, report_date)
    return detail.groupBy("branch_id", "status").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("order_id").alias("orders"),
        _value_sum().alias("cut_value"),
    )


def cut_value_pareto_by_product(spark: SparkSession, sf_dir: str, report_date: date = DEFAULT_REPORT_DATE) -> DataFrame:
    """Per branch, products by cut value with cumulative share, marking the 80 % core."""
    summary = product_summary_month(spark, sf_dir, report_date).select("branch_id", "product_id", "cut_value")
    ranked = running_total(
        summary, ["branch_id"], [F.desc("cut_value"), F.asc("product_id")], "cut_value", "cum_value", "position"
    )
    totals = summary.groupBy("branch_id").agg(F.sum("cut_value").alias("_total"))
    total = F.col("_total").cast("double")
    share = F.when(F.col("_total") > 0, F.col("cum_value").cast("double") * 100 / total)
    prev_share = F.when(F.col("position") == 1, F.lit(0.0)).otherwise(
        F.when(F.col("_total") > 0, (F.col("cum_value") - F.col("cut_value")).cast("double") * 100 / total)
    )
    return ranked.join(totals, "branch_id").select(
        "branch_id",
        F.col("position").cast("int").alias("position"),
        "product_id",
        "cut_value",
        F.col("cum_value").cast(WIDE_MONEY).alias("cum_value"),
        share.alias("cum_share_pct"),
        F.coalesce(prev_share < 80, F.lit(False)).alias("in_core"),
    )


def branch_product_matrix_month(spark: SparkSession, sf_dir: str, report_date: date = DEFAULT_REPORT_DATE) -> DataFrame:
    """One row per product with its month cut value in each branch side by side."""
    summary = product_summary_month(spark, sf_dir, report_date)
    per_branch = [
        F.sum(F.when(F.col("branch_id") == b, F.col("cut_value"))).cast("decimal(18,2)").alias(f"value_b{b}")
        for b in MATRIX_BRANCHES
    ]
    return summary.groupBy("product_id").agg(
        *per_branch,
        F.sum("cut_value").cast(WIDE_MONEY).alias("total_value"),
        F.count(F.lit(1)).alias("branches"),
    )
