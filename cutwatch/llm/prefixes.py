"""The prefix tree of edited conversations, without building their texts.

An edit replaces the first turns of a conversation by the first turns of
another. What two edited conversations have in common decides how much of their
processing can be shared, and that is a tree: one node for every different
sequence of first turns.

A sequence has a fingerprint that can be composed. Turns have numbers e1, e2,
..., and a sequence of n turns has the pair (n, e1*B + e2*B**2 + ...) modulo a
prime. Two sequences in a row have the sum of their lengths, and the first
value plus the second times B**n; with an inverse power a head can be taken off
again. So the fingerprints of all prefixes of an edited conversation follow
from those of the two stored ones, and no text moves. The same rule lets the
turns of one very long conversation lie in many tasks.

Prefixes with one fingerprint form a node. A node is checked through references
to stored turns: its members must agree in their last turn and in their parent
node, which by induction makes the whole prefixes equal. Should two different
ones ever meet, all fingerprints are made again with other bases.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cutwatch.llm.stored import Store
from cutwatch.operators.cumulative import running_total

PRIME = 2**31 - 1
#: Values of a fingerprint; each has a base of its own.
VALUES = range(4)
DIGIT = 10

NODE = ["depth", "node"]


def powers(base: int, exponent: Column) -> Column:
    """``base ** exponent`` modulo the prime, for exponents below 2**30."""
    result = None
    for place in range(3):
        step = pow(base, 1 << (DIGIT * place), PRIME)
        listed = ",".join(str(pow(step, k, PRIME)) for k in range(1 << DIGIT))
        table = F.split(F.lit(listed), ",").cast("array<bigint>")
        digit = F.shiftright(exponent, DIGIT * place).bitwiseAND((1 << DIGIT) - 1).cast("int")
        factor = F.get(table, digit)
        result = factor if result is None else result * factor % PRIME
    return result


def bases(attempt: int) -> list[int]:
    """One base for each value of a fingerprint."""
    return np.random.default_rng(attempt).integers(1 << 20, PRIME - 1, len(VALUES)).tolist()


def ordered_turns(store: Store, turns: DataFrame) -> DataFrame:
    """Rows (conv_id, seq, turn, words); ``seq`` rises in a conversation, equal turns share a reference ``turn``."""
    role, text = F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    rows = turns.where("conv_id is not null").select("conv_id", F.col("turn").alias("place"), role, text)
    place = F.col("place").asc_nulls_first()
    # The start of the text is enough to divide a crowded place, and keeps long texts out of the sample of the range.
    tasks = int(store.spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(tasks, "conv_id", place, "role", F.substring("text", 1, 50))
    sorted_ = ranged.sortWithinPartitions("conv_id", place, "role", "text")
    content = F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256).alias("content")
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words")
    stored = store.keep(sorted_.select("conv_id", F.monotonically_increasing_id().alias("seq"), content, words), "turns")
    first = stored.groupBy("content").agg(F.min("seq").alias("turn"))
    return store.keep(stored.join(first, "content").drop("content"), "references")


def fingerprints(turns: DataFrame, attempt: int) -> DataFrame:
    """``turns`` with ``at``, counted from 1, and for each value k: ``own_k`` of the turn and ``f_k`` of the prefix that it ends."""
    base = bases(attempt)
    part = F.shiftrightunsigned("seq", 33)  # the task that stored the turn; a long conversation has several
    local = Window.partitionBy("conv_id", "part").orderBy("seq")
    rows = turns.withColumn("part", part).withColumn("at", F.row_number().over(local).cast("long"))
    element = [F.pmod(F.xxhash64(F.lit(attempt), F.lit(k), "turn"), F.lit(PRIME)) for k in VALUES]
    rows = rows.withColumns({f"own_{k}": element[k] * powers(base[k], F.col("at")) % PRIME for k in VALUES})
    parts = rows.groupBy("conv_id", "part").agg(F.count(F.lit(1)).alias("n"), *[(F.sum(f"own_{k}") % PRIME).alias(f"s_{k}") for k in VALUES])

    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("n", F.coalesce(F.sum("n").over(before), F.lit(0)))
    parts = parts.withColumns({f"s_{k}": F.col(f"s_{k}") * powers(base[k], F.col("n")) % PRIME for k in VALUES})
    parts = parts.withColumns({f"s_{k}": F.coalesce(F.sum(f"s_{k}").over(before), F.lit(0)) for k in VALUES})

    summed = rows.withColumns({f"f_{k}": F.sum(f"own_{k}").over(local) % PRIME for k in VALUES})
    placed = summed.join(parts, ["conv_id", "part"])
    shift = {k: powers(base[k], F.col("n")) for k in VALUES}
    composed = {f"f_{k}": (F.col(f"s_{k}") + F.col(f"f_{k}") * shift[k]) % PRIME for k in VALUES}
    composed |= {f"own_{k}": F.col(f"own_{k}") * shift[k] % PRIME for k in VALUES}
    return placed.withColumns(composed).withColumn("at", F.col("at") + F.col("n")).drop("part", "n", "seq", *[f"s_{k}" for k in VALUES])


def packed(values: list[Column]) -> Column:
    """The values of a fingerprint as a struct of two numbers."""
    pair = lambda a, b: F.shiftleft(F.pmod(a, F.lit(PRIME)), 31) + F.pmod(b, F.lit(PRIME))
    return F.struct(pair(values[0], values[1]).alias("a"), pair(values[2], values[3]).alias("b"))


def edited_prefixes(store: Store, turns: DataFrame, edits: DataFrame, attempt: int) -> DataFrame:
    """Rows (conv_id, depth, node, parent, turn, words, last) for every prefix of every edited conversation, the empty one too."""
    marks = [f"f_{k}" for k in VALUES]
    found = store.keep(fingerprints(turns, attempt), f"fingerprints-{attempt}")
    ends = found.select("conv_id", "at", F.struct(*marks).alias("mark"))
    heads = edits.join(found.withColumnRenamed("conv_id", "base_id"), "base_id").where("at <= head")
    # Where the head taken from the base ends, and where the own turns that it replaces do.
    taken = heads.groupBy("conv_id").agg(F.max("at").alias("taken"), F.max_by(F.struct(*marks), "at").alias("joint"))
    cut = edits.join(ends, "conv_id").where("at = head").select("conv_id", F.col("mark").alias("cut"))
    sizes = found.groupBy("conv_id").agg(F.max("at").alias("n"))
    plan = sizes.join(edits, "conv_id", "left").join(taken, "conv_id", "left").join(cut, "conv_id", "left")
    plan = plan.withColumns({"head": F.coalesce("head", F.lit(0)), "taken": F.coalesce("taken", F.lit(0))})
    plan = plan.withColumn("size", F.col("taken") + F.greatest(F.col("n") - F.col("head"), F.lit(0)))
    plan = store.keep(plan.select("conv_id", "head", "taken", "joint", "cut", "size"), f"plan-{attempt}")

    inverse = [powers(pow(base, -1, PRIME), F.col("head") - F.col("taken")) for base in bases(attempt)]
    zero = F.lit(0).cast("long")
    at_joint = [F.coalesce(F.col("joint")[mark], zero) for mark in marks]
    at_cut = [F.coalesce(F.col("cut")[mark], zero) for mark in marks]

    def moved(values: list[Column]) -> Column:
        return packed([at_joint[k] + F.pmod(values[k] - at_cut[k], F.lit(PRIME)) * inverse[k] % PRIME for k in VALUES])

    value, shorter = [F.col(mark) for mark in marks], [F.col(f"f_{k}") - F.col(f"own_{k}") for k in VALUES]
    root = packed([zero] * len(VALUES))
    empty = plan.select("conv_id", zero.alias("depth"), root.alias("node"), root.alias("parent"), F.lit(-1).cast("long").alias("turn"), zero.alias("words"))
    first = heads.select("conv_id", F.col("at").alias("depth"), packed(value).alias("node"), packed(shorter).alias("parent"), "turn", "words")
    depth = (F.col("at") - F.col("head") + F.col("taken")).alias("depth")
    own = found.join(plan, "conv_id").where("at > head")
    own = own.select("conv_id", depth, moved(value).alias("node"), moved(shorter).alias("parent"), "turn", "words")
    rows = empty.union(first).union(own).join(plan.select("conv_id", "size"), "conv_id")
    return store.keep(rows.withColumn("last", F.col("depth") == F.col("size")).drop("size"), f"prefixes-{attempt}")


def listed_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's conversations, comma-joined; the rows come sorted and are hashed as they stream by."""
    now, digest = None, None

    def row() -> pa.RecordBatch:
        depth, a, b = now
        node = pa.array([{"a": a, "b": b}], pa.struct([("a", pa.int64()), ("b", pa.int64())]))
        return pa.RecordBatch.from_arrays([pa.array([depth], pa.int64()), node, pa.array([digest.hexdigest()])], [*NODE, "ends_sha256"])

    for batch in batches:
        keys = np.stack([batch[name].to_numpy() for name in ("depth", "a", "b")])
        ids = batch["conv_id"].to_pylist()
        cuts = np.flatnonzero(np.any(keys[:, 1:] != keys[:, :-1], axis=0)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(ids)]):
            key = tuple(keys[:, start].tolist()) if len(ids) else now
            if key != now:
                if now is not None:
                    yield row()
                now, digest = key, hashlib.sha256()
                digest.update(str(ids[start]).encode())
                start += 1
            if start < end:
                digest.update(("," + ",".join(map(str, ids[start:end]))).encode())
    if now is not None:
        yield row()


def ends(prefixes: DataFrame) -> DataFrame:
    """Rows (depth, node, ends_sha256) of the nodes at which conversations end.

    A digest has to read its ids in order, so those of one node stream through
    one task, which holds a batch of them at a time.
    """
    rows = prefixes.where("last").select("depth", "node.a", "node.b", "conv_id")
    rows = rows.repartition("depth", "a", "b").sortWithinPartitions("depth", "a", "b", "conv_id")
    return rows.mapInArrow(listed_digests, "depth long, node struct<a: bigint, b: bigint>, ends_sha256 string")


def prefix_tree(store: Store, turns: DataFrame, edits: DataFrame) -> DataFrame:
    """The prefix tree of the conversations in ``turns`` (conv_id, turn, role, text) after ``edits``.

    An edit (conv_id, base_id, head), at most one for each conversation, puts
    the first ``head`` turns of conversation ``base_id`` (all if it has fewer,
    none if it does not exist) in the place of the first ``head`` turns.
    Turns go by number, null first, equal numbers by role and text. A null role
    or text is empty; rows without ``conv_id`` and other columns are ignored.

    One row for each node; all columns but the digest are long:

    * conv_id, the smallest conversation that begins with the node's turns, and depth;
    * parent_conv_id, that of the parent, null for the root;
    * n_convs, conversations that begin so, n_children, and n_leaves below or at the node;
    * saved_tokens, the words that need not be processed again if each node at or below this one is processed once;
    * ends_sha256, digest of the conversations that end here.
    """
    stored = ordered_turns(store, turns)
    for attempt in count():
        prefixes = edited_prefixes(store, stored, edits, attempt)
        nodes = prefixes.groupBy(*NODE).agg(
            F.min("conv_id").alias("conv_id"),
            F.count(F.lit(1)).alias("n_convs"),
            F.min("words").alias("words"),
            F.min("parent").alias("parent"),
            (F.min("turn") == F.max("turn")).alias("one_turn"),
            (F.min("parent") == F.max("parent")).alias("one_parent"),
        )
        nodes = store.keep(nodes, f"nodes-{attempt}")
        if nodes.where("not (one_turn and one_parent)").isEmpty():
            break

    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    below = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(above, ["depth", "parent"], "left").join(below, NODE, "left")
    nodes = store.keep(nodes.withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long"))), "tree")

    # A node counts once, at its smallest member, and so for every prefix of that member.
    leaf = (F.col("n_children") == 0).cast("long").alias("leaf")
    counted = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("words")).alias("saved"), leaf)
    valued = prefixes.select("conv_id", *NODE).join(counted, ["conv_id", "depth"], "left").fillna(0, ["saved", "leaf"])
    deepest_first = [F.col("depth").desc()]
    leaves = valued.where("leaf = 1").select("conv_id", "leaf")
    sums = running_total(valued.drop("leaf"), ["conv_id"], deepest_first, "saved").join(leaves, "conv_id", "left")
    sums = sums.groupBy(*NODE).agg(F.sum("cum_value").alias("saved_tokens"), F.coalesce(F.sum("leaf"), F.lit(0)).alias("n_leaves"))

    found = nodes.join(sums, NODE).join(ends(prefixes), NODE, "left")
    none = F.lit(hashlib.sha256().hexdigest())
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", none).alias("ends_sha256")
    )
