"""Connected components of a graph in a table of links.

Two steps alternate until nothing changes: every node passes the smallest node
it knows to its larger neighbours, then to its smaller ones. Each keeps the
components as they are and brings the links closer to stars around each
component's smallest node, so few rounds are needed even for long chains. A
node with very many links only takes part in a minimum and a join that Spark
can split. Links are written to the shared folder after every round.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutwatch.llm.stored import Store


def components(store: Store, links: DataFrame, name: str = "links") -> DataFrame:
    """Rows (node, component) for every linked node; the component is its smallest node.

    ``links`` has two columns of nodes. Links of a node to itself and links
    with null are ignored; repeated ones do no harm.
    """
    a, b = links.columns
    high, low = F.greatest(a, b).alias("high"), F.least(a, b).alias("low")
    now = store.keep(links.where(F.col(a) != F.col(b)).select(high, low).distinct(), f"{name}-0")
    before = None
    for round_ in count(1):
        size = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if size == before:
            return now.select(F.col("high").alias("node"), F.col("low").alias("component")).union(now.select("low", "low").distinct())
        before = size
        both = now.union(now.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        larger = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))
        larger = larger.where("high > low").distinct()
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(least, "high").where("low > least").select("low", "least")
        now = store.keep(smaller.union(least).distinct().toDF("high", "low"), f"{name}-{round_}")
