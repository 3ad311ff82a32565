"""Chat logs to training conversations.

A service that logs the whole conversation after every turn leaves a snapshot
for each length. Only the longest says anything new: each turn gets a rolling
hash of the conversation up to it, the last one stands for the whole
conversation, and a conversation whose hash occurs inside a longer one is
dropped by an anti-join. Of equal conversations the smallest id stays. What
remains is rendered as one text.

Everything is built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutwatch.llm.stored import Store

#: Written before and after each turn: role and text stand between.
TURN_START, ROLE_END, TURN_END = "<|im_start|>", "\n", "<|im_end|>\n"


def conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id and its turns in order, as structs of turn, role and text.

    Exact repeats of a row count once. Rows without a conv_id are no
    conversation's and go; turns without a number come first.
    """
    turn = F.struct("turn", "role", "text")
    return turns.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_set(turn)).alias("turns"))


def prefix_hashes(turns: Column) -> Column:
    """For each turn the digest of all turns up to it: of the digest before, the role and the text.

    The turn numbers don't count, and null differs from an empty text.
    """

    def step(done: Column, turn: Column) -> Column:
        own = F.to_json(F.struct(turn["role"].alias("role"), turn["text"].alias("text")))
        before = F.coalesce(F.get(done, F.size(done) - 1), F.lit(""))
        return F.concat(done, F.array(F.md5(F.concat(before, own))))

    return F.aggregate(turns, F.array().cast("array<string>"), step)


def maximal_conversations(store: Store, turns: DataFrame) -> DataFrame:
    """Conversations that are no beginning of a longer one: conv_id, turns, n_snapshots.

    ``turns`` has conv_id, turn, role and text. ``n_snapshots`` counts the
    logged conversations that equal this one or that it continues, itself
    included; a snapshot that several conversations continue counts for each.
    """
    logged = conversations(turns).withColumn("hashes", prefix_hashes(F.col("turns")))
    logged = store.keep(logged.withColumn("whole", F.element_at("hashes", -1)), "logged")
    wholes = logged.groupBy("whole").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("copies"))
    # Distinct, so that a beginning that very many conversations share is one row.
    unequal = logged.join(wholes.select("conv_id"), "conv_id", "left_semi")
    inner = unequal.select(F.explode(F.slice("hashes", 1, F.size("hashes") - 1)).alias("whole")).distinct()
    kept = store.keep(wholes.join(inner, "whole", "left_anti"), "kept")
    own = logged.join(kept.select("conv_id", "copies"), "conv_id")
    earlier = own.select("conv_id", F.explode(F.slice("hashes", 1, F.size("hashes") - 1)).alias("whole"))
    counted = earlier.join(wholes.select("whole", "copies"), "whole").groupBy("conv_id").agg(F.sum("copies").alias("earlier"))
    n_snapshots = F.col("copies") + F.coalesce("earlier", F.lit(0))
    return own.join(counted, "conv_id", "left").select("conv_id", "turns", n_snapshots.alias("n_snapshots"))


def rendered(turns: Column) -> Column:
    """One text with all turns; a null role reads as ``user`` and a null text as empty."""
    parts = F.transform(
        turns,
        lambda turn: F.concat(
            F.lit(TURN_START), F.coalesce(turn["role"], F.lit("user")), F.lit(ROLE_END), F.coalesce(turn["text"], F.lit("")), F.lit(TURN_END)
        ),
    )
    return F.array_join(parts, "")
