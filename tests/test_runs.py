"""Report runs, the ledger and ingest are safe to repeat."""

from __future__ import annotations

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from cutwatch.plans import ingest
from cutwatch.sources.tables import read_table


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_ingest_rerun_adds_nothing_and_covers_input(spark, sf, tmp_path):
    out = str(tmp_path / "ing")
    first = ingest.ingest_cut_lines(spark, sf, out)
    n1 = first.count()
    second = ingest.ingest_cut_lines(spark, sf, out)
    assert second.count() == n1
    raw = read_table(spark, sf, "cuts")
    invalid = spark.read.parquet(os.path.join(out, "quarantine")).agg(F.sum("copies")).first()[0] or 0
    valid_rows = raw.count() - invalid
    distinct_valid = (
        raw.where(F.col("branch_id").isNotNull() & (F.trim("branch_id") != "") & F.col("unit_price").isNotNull())
        .select(*ingest.CUT_KEY)
        .distinct()
        .count()
    )
    assert n1 == distinct_valid and valid_rows >= n1


def test_ingest_billing_rerun_and_identity(spark, sf, tmp_path):
    out = str(tmp_path / "bill")
    n1 = ingest.ingest_billing(spark, sf, out).count()
    assert ingest.ingest_billing(spark, sf, out).count() == n1
    raw = read_table(spark, sf, "billing")
    valid = raw.where(F.col("branch_id").isNotNull() & (F.trim("branch_id") != "") & F.col("amount").isNotNull())
    assert n1 == valid.select("ts", F.trim("branch_id"), "amount").distinct().count()
