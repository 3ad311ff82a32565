"""Running totals and positions over large ordered groups.

A window ``partitionBy(group).orderBy(...)`` puts a whole group in one task,
which does not scale when a group (a branch, or the whole table for a global
ranking) holds a large share of the rows. Here the rows are range-partitioned
on ``group + order`` instead, so one group may span many partitions; each
partition computes local running sums, a small table of per-partition totals
gives every partition its offset within its group, and the offsets are joined
back. The offset table has at most ``partitions + groups`` rows.

The partitioned rows are checkpointed, because Spark samples the split points
of a range partitioning anew for each use: offsets taken from a second
partitioning would not fit the first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cutwatch.session import shared_dir


def running_total(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    value: str,
    cum_col: str = "cum_value",
    pos_col: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``pos_col`` (1-based position) and ``cum_col`` (running sum of ``value``) per ``group``.

    ``order`` must make the order total within a group (end with a unique
    key). ``partitions`` defaults to the session's shuffle partitions.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group_cols = [F.col(g) for g in group]
    shared_dir(spark)
    ranged = df.repartitionByRange(n, *group_cols, *order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    local_w = Window.partitionBy("_pid", *group).orderBy(*order)
    local = ranged.withColumn("_lpos", F.row_number().over(local_w)).withColumn(
        "_lcum", F.sum(value).over(local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    per_part = ranged.groupBy("_pid", *group).agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_pid",
        *group,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_pos_off"),
        F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_cum_off"),
    )
    return (
        local.join(offsets, ["_pid", *group])
        .withColumn(pos_col, (F.col("_lpos") + F.col("_pos_off")).cast("long"))
        .withColumn(cum_col, F.col("_lcum") + F.col("_cum_off"))
        .drop("_pid", "_lpos", "_lcum", "_pos_off", "_cum_off")
    )
