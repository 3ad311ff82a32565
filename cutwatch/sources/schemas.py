"""Declared schemas of the input tables.

Every table is read through these schemas (see :mod:`cutwatch.sources.tables`),
so that a source whose physical types drift (a wider decimal from a JDBC
driver, a zoned timestamp) is cast back to the types the operators rely on.
Money stays decimal end to end; timestamps are naive local time.
"""

from __future__ import annotations

from pyspark.sql import types as T

QTY = T.DecimalType(14, 3)
PRICE = T.DecimalType(14, 6)
AMOUNT = T.DecimalType(18, 6)
MONEY = T.DecimalType(18, 2)
WIDE_MONEY = T.DecimalType(20, 2)
SUM_QTY = T.DecimalType(24, 3)

CUTS = T.StructType(
    [
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("branch_id", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("qty", QTY),
        T.StructField("unit_price", PRICE),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

BILLING = T.StructType(
    [
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("branch_id", T.StringType()),
        T.StructField("amount", AMOUNT),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("description", T.StringType()),
    ]
)

STOCK = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("branch_id", T.StringType()),
        T.StructField("on_hand", QTY),
        T.StructField("blocked", QTY),
        T.StructField("damaged", QTY),
    ]
)

ORDER_HEADERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("branch_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("supervisor_id", T.LongType()),
        T.StructField("rep_id", T.LongType()),
    ]
)

SUPERVISORS = T.StructType(
    [
        T.StructField("supervisor_id", T.LongType()),
        T.StructField("name", T.StringType()),
    ]
)

REPS = T.StructType(
    [
        T.StructField("rep_id", T.LongType()),
        T.StructField("name", T.StringType()),
    ]
)

BRANCH_LABELS = T.StructType(
    [
        T.StructField("branch_id", T.StringType()),
        T.StructField("label", T.StringType()),
    ]
)

REPORT_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("mode", T.StringType()),
    ]
)

RUN_LEDGER = T.StructType(
    [
        T.StructField("report_date", T.DateType()),
        T.StructField("decision", T.StringType()),
        T.StructField("closing_key", T.StringType()),
    ]
)

TABLES: dict[str, T.StructType] = {
    "cuts": CUTS,
    "billing": BILLING,
    "products": PRODUCTS,
    "stock": STOCK,
    "order_headers": ORDER_HEADERS,
    "supervisors": SUPERVISORS,
    "reps": REPS,
    "branch_labels": BRANCH_LABELS,
    "report_requests": REPORT_REQUESTS,
    "run_ledger": RUN_LEDGER,
}
