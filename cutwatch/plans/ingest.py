"""Ingest raw cut and billing rows into clean typed tables.

A raw row is read with the declared schema (cast on read), checked, and
either quarantined with a reason or kept. Repeated deliveries of the same
line collapse to the copy loaded first. The clean table is partitioned by
calendar date and written with dynamic partition overwrite; each run
rebuilds the dates its input touches from the union of what is already
stored for those dates and the new rows, so a rerun, or the same rows fed
again, changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cutwatch.functions.dates import day_of
from cutwatch.functions.money import line_value, number, round_money, sum_money
from cutwatch.session import job_dir
from cutwatch.sources.files import exists, remove_own
from cutwatch.sources.schemas import BILLING, CUTS, WIDE_MONEY
from cutwatch.sources.tables import conform, table_path

CUT_KEY = ["ts", "branch_id", "product_id", "order_id", "qty", "unit_price"]
BILL_KEY = ["ts", "branch_id", "amount"]
CLEAN_CUT_COLUMNS = ["ts", "cut_date", "branch_id", "product_id", "order_id", "qty", "unit_price", "line_value", "loaded_at"]
CLEAN_BILL_COLUMNS = ["ts", "bill_date", "branch_id", "amount", "loaded_at"]


def _trimmed_branch() -> Column:
    return F.trim(F.col("branch_id"), F.lit(" \t\n\r\f\u000b"))


def cut_rejection() -> Column:
    """Reason a raw cut row is invalid, NULL when it is valid."""
    b = _trimmed_branch()
    return (
        F.when(F.col("branch_id").isNull(), F.lit("null_branch"))
        .when(b == "", F.lit("blank_branch"))
        .when(F.col("unit_price").isNull(), F.lit("null_price"))
    )


def bill_rejection() -> Column:
    """Reason a raw billing row is invalid, NULL when it is valid."""
    b = _trimmed_branch()
    return (
        F.when(F.col("branch_id").isNull(), F.lit("null_branch"))
        .when(b == "", F.lit("blank_branch"))
        .when(F.col("amount").isNull(), F.lit("null_amount"))
    )


def first_delivery(df: DataFrame, key: list[str]) -> DataFrame:
    """One row per ``key`` (NULLs equal), the one with the earliest ``loaded_at``.

    An aggregate, not a window: partial aggregation keeps one row per key and
    map task before the shuffle.
    """
    return df.groupBy(*key).agg(F.min("loaded_at").alias("loaded_at"))


def clean_cuts(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw cut rows into (clean lines, quarantined rows with ``reason``)."""
    typed = conform(raw, CUTS).withColumn("reason", cut_rejection())
    quarantine = typed.where(F.col("reason").isNotNull())
    valid = typed.where(F.col("reason").isNull()).withColumn("branch_id", _trimmed_branch()).drop("reason")
    return clean_cut_lines(valid), quarantine


def clean_cut_lines(valid: DataFrame) -> DataFrame:
    """Collapse repeated deliveries of valid cut rows and add ``cut_date`` and ``line_value``."""
    lines = first_delivery(valid, CUT_KEY)
    return lines.select(
        "ts",
        day_of("ts").alias("cut_date"),
        "branch_id",
        "product_id",
        "order_id",
        "qty",
        "unit_price",
        round_money(line_value()).alias("line_value"),
        "loaded_at",
    )


def clean_billing(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw billing rows into (clean deliveries, quarantined rows with ``reason``)."""
    typed = conform(raw, BILLING).withColumn("reason", bill_rejection())
    quarantine = typed.where(F.col("reason").isNotNull())
    valid = typed.where(F.col("reason").isNull()).withColumn("branch_id", _trimmed_branch()).drop("reason")
    lines = first_delivery(valid, BILL_KEY)
    return lines.select("ts", day_of("ts").alias("bill_date"), "branch_id", "amount", "loaded_at"), quarantine


def stored_days(new: DataFrame, path: str, part: str) -> DataFrame:
    """What ``path`` stores in the ``part`` partitions that ``new`` touches; no other partition is read."""
    touched = [row[part] for row in new.select(part).distinct().collect()]
    return new.sparkSession.read.schema(new.schema).parquet(path).where(F.col(part).isin(touched)).select(*new.columns)


def merge_partitions(spark: SparkSession, new: DataFrame, path: str, part: str, finish) -> None:
    """Rewrite the ``part`` partitions that ``new`` touches, merged with what ``path`` stores there.

    ``finish`` turns the union of stored and new rows into the final rows of
    those partitions (collapsing repeats). The union is written to a staging
    folder first, because a table cannot be overwritten while it is read.
    """
    if not exists(spark, path):
        # Nothing stored yet: write the table directly.
        finish(new).hint("rebalance", part).write.mode("error").partitionBy(part).parquet(path)
        return
    staged = os.path.join(path + "_staging", os.urandom(8).hex())
    old = stored_days(new, path, part)
    merged = finish(old.unionByName(new))
    merged.hint("rebalance", part).write.mode("error").partitionBy(part).parquet(staged)
    (
        spark.read.schema(merged.schema)
        .parquet(staged)
        .select(*merged.columns)
        .hint("rebalance", part)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(part)
        .parquet(path)
    )
    remove_own(spark, staged)


def append_quarantine(quarantine: DataFrame, path: str) -> None:
    """Store quarantined rows with their multiplicity; a rerun or a repeated feed adds nothing.

    Each distinct raw row is kept once with ``copies``, the number of times it
    occurred in one input; merging keeps the larger count, so feeding the
    same rows again leaves the table as it was, and the copies of all stored
    rows add up to the invalid input rows.
    """
    spark = quarantine.sparkSession
    cols = [*quarantine.columns, "load_date"]
    q = quarantine.withColumn("load_date", day_of("loaded_at")).groupBy(*cols).agg(
        F.count(F.lit(1)).alias("copies")
    )

    def finish(df: DataFrame) -> DataFrame:
        return df.groupBy(*cols).agg(F.max("copies").alias("copies"))

    merge_partitions(spark, q, path, "load_date", finish)


def ingest_cuts(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Ingest raw cut rows into ``out_dir/clean`` and ``out_dir/quarantine``; returns the clean table."""
    clean, quarantine = clean_cuts(raw)
    clean_path = os.path.join(out_dir, "clean")

    def finish(df: DataFrame) -> DataFrame:
        return clean_cut_lines(df.drop("cut_date", "line_value")).select(*CLEAN_CUT_COLUMNS)

    merge_partitions(spark, clean, clean_path, "cut_date", finish)
    append_quarantine(quarantine, os.path.join(out_dir, "quarantine"))
    return spark.read.schema(clean.schema).parquet(clean_path).select(*CLEAN_CUT_COLUMNS)


def ingest_bills(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Ingest raw billing rows into ``out_dir/clean`` and ``out_dir/quarantine``; returns the clean table."""
    clean, quarantine = clean_billing(raw)
    clean_path = os.path.join(out_dir, "clean")

    def finish(df: DataFrame) -> DataFrame:
        lines = first_delivery(df, BILL_KEY)
        return lines.select("ts", day_of("ts").alias("bill_date"), "branch_id", "amount", "loaded_at")

    merge_partitions(spark, clean, clean_path, "bill_date", finish)
    append_quarantine(quarantine, os.path.join(out_dir, "quarantine"))
    return spark.read.schema(clean.schema).parquet(clean_path).select(*CLEAN_BILL_COLUMNS)


def ingest_cut_lines(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate, de-duplicate and store the cut lines of ``sf_dir``; returns the clean table."""
    out = out_dir or job_dir(spark, "ingest_cut_lines")
    return ingest_cuts(spark, spark.read.parquet(table_path(sf_dir, "cuts")), out)


def ingest_billing(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate, de-duplicate and store the billing rows of ``sf_dir``; returns the clean table."""
    out = out_dir or job_dir(spark, "ingest_billing")
    return ingest_bills(spark, spark.read.parquet(table_path(sf_dir, "billing")), out)


def load_text_billing(raw: DataFrame, out_dir: str) -> DataFrame:
    """Daily billing from rows whose ``amount`` is text, so that a bad value never stops the gate.

    An amount that is no number counts as 0, and its row goes to
    ``out_dir/quarantine`` with the text as it came. Returns one row per day:
    bill_date, records, malformed, net_revenue (of rows with a branch) and
    has_billing, whether that is above 0.
    """
    typed = raw.withColumn("value", number("amount"))
    append_quarantine(typed.where("value is null").drop("value"), os.path.join(out_dir, "quarantine"))
    branches = typed.groupBy(day_of("ts").alias("bill_date"), "branch_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("malformed"),
        F.when(F.col("branch_id").isNotNull(), sum_money("value")).alias("net"),
    )
    days = branches.groupBy("bill_date").agg(
        F.sum("records").alias("records"),
        F.sum("malformed").alias("malformed"),
        F.coalesce(F.sum("net"), F.lit(0)).cast(WIDE_MONEY).alias("net_revenue"),
    )
    return days.withColumn("has_billing", F.col("net_revenue") > 0)
