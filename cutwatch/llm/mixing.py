"""Mixing sources to target weights by Pareto order sampling.

Every source gets a number of words by its weight, at most ``max_copies`` times
what it has. Within a source longer documents are somewhat likelier to repeat:
the expected number of copies grows with a power of the length. The whole part
of that number is certain. Its fraction is an inclusion probability: documents
are ranked by random odds divided by inclusion odds, and those of lowest rank
are taken until the source has its words.

The ranking never sorts a source: word counts by rank bin give the bin in which
the source fills up, and only that bin's documents are put in order. The random
number of a document comes from its id, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cutwatch.llm.stored import Store

RANK_BINS = 4096


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_out(parts: DataFrame, groups: Sequence[str], total: Column) -> DataFrame:
    """Divide ``total`` within each group by ``weight``, no part above its ``cap``; adds ``amount``.

    What a part can't take goes to the others by weight, until none is above
    its cap. Parts fill up in the order of cap per weight, so one ordered pass
    finds the common level at which the rest stand.
    """
    ordered = Window.partitionBy(*groups).orderBy(F.col("cap") / F.col("weight"), "part")
    before, group = ordered.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(*groups)
    left = total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weights = F.sum("weight").over(ordered.rowsBetween(0, Window.unboundedFollowing))
    levels = parts.withColumn("level", left / weights)
    full = F.col("level") * F.col("weight") >= F.col("cap")
    common = F.max(F.when(~full, F.col("level"))).over(group)
    return levels.withColumn("amount", F.when(full, F.col("cap")).otherwise(F.col("weight") * common)).drop("level")


def random_odds(doc_id: Column, seed: int) -> Column:
    """``u / (1 - u)`` for a random number u between 0 and 1 that depends on the id and the seed only."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 12)
    uniform = (bits + F.lit(0.5)) / F.lit(float(1 << 52))
    return uniform / (1 - uniform)


def length_class(size: Column) -> Column:
    """Documents of one class differ in length by less than a factor of two."""
    return F.when(size > 0, F.floor(F.log2(size.cast("double"))).cast("int"))


def _rank(size: Column, copies: Column, doc_id: Column, seed: int) -> Column:
    """Random odds by inclusion odds; null when nothing is left to chance."""
    expected = F.element_at(copies, length_class(size))
    share = expected - F.floor(expected)
    return F.when(share > 0, random_odds(doc_id, seed) * (1 - share) / share)


def _of_source(docs: DataFrame, sources: DataFrame) -> DataFrame:
    """``docs`` with the columns that ``sources`` has for their source; null is a source too."""
    own = sources.withColumnRenamed("source", "_source")
    return docs.join(own, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def mixing_plan(
    store: Store,
    sizes: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    total_share: float = 1.5,
    max_copies: int = 2,
    length_power: float = 0.25,
    seed: int = 17,
) -> DataFrame:
    """How to mix documents of the given ``sizes`` (doc_id, source, size): one row per source.

    Columns: source, source_size and target in words, the expected ``copies``
    by length class, and the last rank taken. Sources get ``weights`` in turn,
    by name and null last; all targets add up to ``total_share`` of all words.
    ``sizes`` is read several times.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    in_turn = F.element_at(F.lit(list(map(float, weights))), (F.pmod(place - 1, F.lit(len(weights))) + 1).cast("int"))
    sources = totals.select("source", "source_size", place.alias("part"), in_turn.alias("weight"))
    sources = sources.withColumn("cap", F.col("source_size") * float(max_copies)).withColumn("all", F.lit(0))
    total = F.sum("source_size").over(Window.partitionBy("all")) * float(total_share)
    targets = share_out(sources, ["all"], total).select("source", "source_size", F.col("amount").alias("target"), F.col("part").alias("no"))

    lengths = sizes.where("size > 0").groupBy("source", length_class(F.col("size")).alias("part")).agg(F.sum("size").alias("words"))
    parts = _of_source(lengths, targets).select(
        "no",
        "part",
        "words",
        "target",
        (F.col("words") * F.pow(F.lit(2.0), F.col("part") * length_power)).alias("weight"),
        (F.col("words") * float(max_copies)).alias("cap"),
    )
    # Rounded, as a whole number must not be left to chance for its last bits.
    copies = share_out(parts, ["no"], F.col("target")).withColumn("copies", F.round(F.col("amount") / F.col("words"), 9))
    by_length = copies.groupBy("no").agg(
        F.map_from_entries(F.collect_list(F.struct("part", "copies"))).alias("copies"),
        F.sum(F.floor("copies") * F.col("words")).alias("certain"),
    )
    plan = store.keep(targets.join(by_length, "no", "left"), "shares")

    rank = _rank(F.col("size"), F.col("copies"), F.col("doc_id"), seed)
    ranked = _of_source(sizes, plan.where(F.col("copies").isNotNull())).select("no", "doc_id", "size", rank.alias("rank"))
    ranked = ranked.where("rank is not null").withColumn("bin", F.floor(F.col("rank") / (1 + F.col("rank")) * RANK_BINS))
    so_far = Window.partitionBy("no").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = (
        ranked.groupBy("no", "bin")
        .agg(F.sum("size").alias("words"))
        .withColumn("before", F.coalesce(F.sum("words").over(so_far), F.lit(0)))
        .join(plan.select("no", (F.col("target") - F.col("certain")).alias("missing")), "no")
        .where("before < missing")
    )
    last = bins.groupBy("no").agg(F.max(F.struct("bin", "before", "missing")).alias("last")).select("no", "last.*")
    in_order = Window.partitionBy("no").orderBy("rank", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    # A document counts as taken while the source is nearer to its target with it than without.
    middle = F.col("before") + F.sum("size").over(in_order) - F.col("size") / 2
    inside = ranked.join(last, ["no", "bin"]).withColumn("fits", middle <= F.col("missing"))
    inside = inside.withColumn("taken", F.min("fits").over(in_order)).where("taken")
    ends = last.join(inside.groupBy("no").agg(F.max("rank").alias("last_rank")), "no", "left")
    bin_start = F.col("bin") / (RANK_BINS - F.col("bin"))
    ends = ends.select("no", F.coalesce("last_rank", bin_start).alias("last_rank"))
    return store.keep(plan.join(ends, "no", "left").drop("no", "certain"), "plan")


def mixed(docs: DataFrame, plan: DataFrame, seed: int = 17) -> DataFrame:
    """``docs`` (doc_id, source, size and others) with source_size, target and ``n_copies``, how often the mix has each."""
    rank = _rank(F.col("size"), F.col("copies"), F.col("doc_id"), seed)
    certain = F.floor(F.element_at("copies", length_class(F.col("size"))))
    n_copies = F.coalesce(certain, F.lit(0)) + F.coalesce((rank <= F.col("last_rank")).cast("long"), F.lit(0))
    return _of_source(docs, plan).withColumn("n_copies", n_copies).drop("copies", "last_rank")
