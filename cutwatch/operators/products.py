"""Per-product cut summaries and rankings.

Cuts are aggregated per (period, branch, product) *before* they meet the
product and stock tables, so the joins run on one row per group instead of
one per cut line. ``countDistinct`` is planned by Spark as a two-level
aggregate keyed first by the order number as well, which spreads a hot
product over many tasks. Rankings use ``row_number() <= n``, which Spark turns
into a partial ``WindowGroupLimit`` on each map task, so only ``n`` rows per
group and task are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cutwatch.functions.money import line_value, round_money
from cutwatch.sources.schemas import QTY, SUM_QTY

SUMMARY_COLUMNS = [
    "branch_id",
    "product_id",
    "description",
    "cut_qty",
    "cut_value",
    "order_count",
    "available",
    "on_hand",
    "blocked",
    "damaged",
]
TOP_COLUMNS = ["branch_id", "rank", "product_id", "description", "units", "orders", "value"]


def free_stock(stock: DataFrame | None = None) -> Column:
    """Stock free for sale: on hand minus blocked and damaged, NULL parts counting 0."""
    return F.col("on_hand") - F.coalesce(F.col("blocked"), F.lit(0)) - F.coalesce(F.col("damaged"), F.lit(0))


def available_stock(stock: DataFrame, available: Column | None = None) -> DataFrame:
    """Stock available for sale per product and branch, beside the stored quantities.

    ``available`` is the caller's formula over the stock columns; the default
    is :func:`free_stock`. Columns: ``product_id, branch_id, available,
    on_hand, blocked, damaged``.
    """
    formula = free_stock() if available is None else available
    return stock.select(
        "product_id",
        "branch_id",
        formula.cast(QTY).alias("available"),
        "on_hand",
        "blocked",
        "damaged",
    )


def product_cut_totals(cuts: DataFrame, keys: list[str] | None = None, with_orders_only: bool = False) -> DataFrame:
    """Quantity, value, lines and distinct orders per ``keys + [branch_id, product_id]``.

    NULL prices add nothing to the value (0 if all are NULL); the value is
    rounded to cents after summing. A NULL branch forms its own group.
    """
    keys = keys or []
    c = cuts.where(F.col("order_id").isNotNull()) if with_orders_only else cuts
    return c.groupBy(*keys, "branch_id", "product_id").agg(
        F.sum("qty").cast(SUM_QTY).alias("cut_qty"),
        round_money(F.coalesce(F.sum(line_value()), F.lit(0))).alias("cut_value"),
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("order_id").alias("order_count"),
    )


def product_summary(
    cuts: DataFrame,
    products: DataFrame,
    stock: DataFrame,
    keys: list[str] | None = None,
    available: Column | None = None,
) -> DataFrame:
    """Per branch and product cut in the period: quantity, value, distinct orders, stock.

    ``cuts`` is already cut to the period (or carries the period in ``keys``).
    Only lines with an order count; a group needs a products row and a stock
    row for its branch, otherwise it drops out.
    """
    keys = keys or []
    totals = product_cut_totals(cuts, keys, with_orders_only=True).drop("lines")
    return summary_from_totals(totals, products, stock, keys, available)


def summary_from_totals(
    totals: DataFrame,
    products: DataFrame,
    stock: DataFrame,
    keys: list[str] | None = None,
    available: Column | None = None,
) -> DataFrame:
    """Attach description and stock to per (keys, branch, product) totals; groups without either drop out."""
    keys = keys or []
    dims = available_stock(stock, available).join(products.select("product_id", "description"), "product_id")
    return totals.join(dims, ["product_id", "branch_id"]).select(*keys, *SUMMARY_COLUMNS)


def top_products(summary: DataFrame, n: int = 5, keys: list[str] | None = None) -> DataFrame:
    """The ``n`` products with the highest cut value per branch (and period keys).

    Rows with a NULL description drop out. Summary rows are unique per branch
    and product and the description depends on the product alone, so each row
    is already its (product, description) group. Ties rank by product id.
    """
    keys = keys or []
    w = Window.partitionBy(*keys, "branch_id").orderBy(F.desc("value"), F.asc("product_id"))
    return (
        summary.where(F.col("description").isNotNull())
        .select(
            *keys,
            "branch_id",
            "product_id",
            "description",
            F.col("cut_qty").alias("units"),
            F.col("order_count").alias("orders"),
            F.col("cut_value").alias("value"),
        )
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select(*keys, *TOP_COLUMNS)
    )


def summary_order() -> list[Column]:
    """Reading order of a summary: highest value first, then by description."""
    return [F.desc_nulls_first("cut_value"), *map(F.asc_nulls_last, ("description", "branch_id", "product_id"))]


def top_order() -> list[Column]:
    """Reading order of a ranking: branches in text order, ranks ascending."""
    return [F.asc("branch_id"), F.asc("rank")]


def summary_per_day(cuts: DataFrame, products: DataFrame, stock: DataFrame, day_col: str = "cut_date") -> DataFrame:
    """:func:`product_summary` for every calendar day at once, keyed by ``day_col``."""
    return product_summary(cuts.withColumn(day_col, F.to_date("ts")), products, stock, [day_col])


def summary_per_month(cuts: DataFrame, products: DataFrame, stock: DataFrame, month_col: str = "month") -> DataFrame:
    """:func:`product_summary` for every calendar month at once, keyed by ``month_col``."""
    return product_summary(cuts.withColumn(month_col, F.date_format("ts", "yyyy-MM")), products, stock, [month_col])



__all__ = [
    "available_stock",
    "free_stock",
    "product_cut_totals",
    "product_summary",
    "summary_from_totals",
    "summary_order",
    "top_order",
    "summary_per_day",
    "summary_per_month",
    "top_products",
]
