"""Intermediate tables in the cluster's shared folder.

Steps that several later steps read are written there once: a lost executor
then costs a reread, not a recomputation, and text is not scanned again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cutwatch.session import job_dir


class Store:
    """Tables of one run, in a folder of its own."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = job_dir(spark, job)

    def keep(self, table: DataFrame, name: str) -> DataFrame:
        """Write ``table`` under ``name`` and return it as read from there."""
        path = os.path.join(self.folder, name)
        table.write.parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)
