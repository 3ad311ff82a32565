"""Reading the input tables.

Tables are stored one folder or file per table under a base path
(``<base>/<name>.parquet``). :func:`read_table` reads one of them and casts
it to its declared schema; the casts are no-ops when the stored types already
match, so Catalyst removes them and filters still reach the Parquet scan.
"""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cutwatch.sources.schemas import TABLES


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base``."""
    return os.path.join(base, f"{name}.parquet")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns of ``schema`` from ``df``, cast to their types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


# Date partition columns the ingest jobs write; a reader keeps them when present so
# that period filters prune whole partitions.
DATE_PARTITIONS = {"cuts": "cut_date", "billing": "bill_date"}


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base`` with its declared schema.

    A table stored partitioned by its date column (as the ingest jobs write
    it) keeps that column, and :func:`in_range` then filters on it too.
    """
    raw = spark.read.parquet(table_path(base, name))
    typed = [F.col(f.name).cast(f.dataType).alias(f.name) for f in TABLES[name].fields]
    part = DATE_PARTITIONS.get(name)
    if part and part in raw.columns:
        typed.append(F.col(part).cast(T.DateType()).alias(part))
    return raw.select(*typed)


class Tables:
    """Lazy accessor for the input tables under one base path.

    ``Tables(spark, base).cuts`` reads the cuts table, and so on. Nothing is
    read until a query runs; each access builds a fresh scan so Catalyst can
    prune columns and push filters per use.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)


def ts_lit(value: date | datetime | str) -> Column:
    """A ``timestamp_ntz`` literal; dates mean their midnight.

    Comparing a ``timestamp_ntz`` column with this literal keeps the column
    uncast, so the comparison is pushed down to the Parquet reader.
    """
    if isinstance(value, datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = value
    return F.lit(text).cast(T.TimestampNTZType())


def date_lit(value: date | str) -> Column:
    """A ``date`` literal."""
    text = value.isoformat() if isinstance(value, date) else value
    return F.lit(text).cast(T.DateType())


def in_range(df: DataFrame, start: date | datetime, end: date | datetime, col: str = "ts") -> DataFrame:
    """Rows of ``df`` whose ``col`` lies in ``[start, end)``; pushed down to the scan.

    When the frame carries a date partition column of ``col``, the same range
    is applied to it as well, so only the partitions of the period are read.
    """
    out = df.where((F.col(col) >= ts_lit(start)) & (F.col(col) < ts_lit(end)))
    for part in DATE_PARTITIONS.values():
        if col == "ts" and part in df.columns:
            first = start.date() if isinstance(start, datetime) else start
            last_ts = end if isinstance(end, datetime) else datetime.combine(end, datetime.min.time())
            last = (last_ts - timedelta(microseconds=1)).date()
            out = out.where((F.col(part) >= date_lit(first)) & (F.col(part) <= date_lit(last)))
    return out


def on_days(df: DataFrame, days: list[date]) -> DataFrame:
    """Rows of ``df`` whose ``ts`` falls on one of ``days``; of a table partitioned by date, only those partitions are read."""
    if not days:
        return df.limit(0)
    out = in_range(df, min(days), max(days) + timedelta(days=1)).where(F.to_date("ts").isin(days))
    for part in DATE_PARTITIONS.values():
        if part in df.columns:
            out = out.where(F.col(part).isin(days))
    return out


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once and read it back, so later steps see fixed rows."""
    df.write.mode("error").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    name: str,
    column_map: dict[str, str],
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    partitions: int = 8,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read one relation of an operational database into the declared schema of table ``name``.

    ``column_map`` maps our column names to the source's (for example
    ``{"qty": "QTY_CUT"}``, in either case). With ``partition_column`` and ``bounds`` the
    read is split into ``partitions`` parallel range queries. Numbers are cast
    to the declared decimals on read, so later arithmetic keeps its scale.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column and bounds:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(bounds[0]))
            .option("upperBound", str(bounds[1]))
            .option("numPartitions", str(partitions))
        )
    raw = reader.load()
    raw = raw.toDF(*[name.strip().upper() for name in raw.columns])
    renamed = raw.select(*[F.col(src.upper()).alias(ours) for ours, src in column_map.items()])
    return conform(renamed, TABLES[name])


def bound_query(spark: SparkSession, sql: str, params: dict) -> DataFrame:
    """Run SQL with named parameters (``:name``).

    Dates bind as DATE literals. A Python ``datetime`` would bind as a zoned
    timestamp, so it is passed as ISO text for the SQL to cast with
    ``CAST(:name AS TIMESTAMP_NTZ)``.
    """
    args = {k: (v.isoformat(sep=" ") if isinstance(v, datetime) else v) for k, v in params.items()}
    return spark.sql(sql, args=args)
