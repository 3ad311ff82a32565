"""Display columns for the KPI table and the product rankings.

Labels come from a branch label table joined on the branch code; unknown
codes and ``TOTAL`` show their code. The label table has one row per branch,
so Spark broadcasts it once its size is measured under the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutwatch.functions.money import money_text, whole_units
from cutwatch.functions.rates import ABOVE, deviation_text, percent_text, rate_decimal
from cutwatch.operators.kpi import TOTAL


def with_branch_label(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``label``: the branch's label, else its code."""
    lab = labels.select("branch_id", F.col("label").alias("_label"))
    return df.join(lab, "branch_id", "left").withColumn(
        "label", F.coalesce(F.col("_label"), F.col("branch_id"))
    ).drop("_label")


def kpi_display(kpi: DataFrame, labels: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Label, money and percent text, deviation text and flags for KPI rows."""
    keys = keys or []
    rate = rate_decimal("cut_value", "revenue")
    return with_branch_label(kpi, labels).select(
        *keys,
        "branch_id",
        "label",
        money_text("cut_value").alias("cut_money"),
        money_text("revenue").alias("revenue_money"),
        percent_text(rate).alias("rate_text"),
        deviation_text("status", rate).alias("deviation_text"),
        (F.col("status") == ABOVE).alias("is_above_target"),
        (F.col("branch_id") == TOTAL).alias("is_total"),
    )


def top_products_display(top: DataFrame, labels: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Label, whole-number counts (halves to even) and money text for ranking rows."""
    keys = keys or []
    return with_branch_label(top, labels).select(
        *keys,
        "branch_id",
        "label",
        "rank",
        "product_id",
        "description",
        whole_units("units").alias("units_shown"),
        whole_units("orders").alias("orders_shown"),
        money_text("value").alias("value_text"),
    )
