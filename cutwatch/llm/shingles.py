"""Near duplicates by word shingles: all links of a Jaccard similarity, as components.

The join treats small and large sets differently. Two small sets that link
share a subset of a size that depends only on their own sizes, so each
enumerates its subsets of that size and equal ones link without a check. The
number of subsets grows quickly with the size; the boundary is where they cost
more than scanning inverted lists, which the large sets do.

Before that, large sets without a partner go. A set that links has at most a
quarter of its shingles to itself, which shows in a hashed sample of about
``SAMPLED`` of them: it is put aside when so large a part of its sample is private
that a linked set would show it less than once in 10**18. What remains is near
copies for the most part. Their shingles are ordered from rare to frequent; two
linked sets share one among the first quarter, so the lists of these join sets
into families. Families are compared in blocks, and each block returns only as
many links as connect its sets. In a family of several blocks all sets first
meet a few central ones. Those that this connects need no comparison with each
other, so that only the others go on to meet the whole family. Equal sets count
as one throughout.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations
from math import comb, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutwatch.llm.batches import Words, by_piece, in_document, lower_ascii, mix, sum_by_document, text_bytes, windows
from cutwatch.llm.components import components
from cutwatch.llm.stored import Store

WORDS = 5
#: Sets link when 100 * intersection >= PERCENT * union.
PERCENT = 75
#: Times that a shingle is shuffled or sorted on the way through the inverted lists.
LIST_COST = 5
SAMPLED = 64
#: Most sets and shingles in one block of a family.
BLOCK_SETS, BLOCK_SHINGLES = 512, 1 << 20
LISTS_AT_ONCE = 4096
#: Expected number of central sets in a family of several blocks.
CENTRAL = 16
#: Most rows of ids that are broadcast.
BROADCAST_ROWS = 100_000


def least_overlap(a: int, b: int) -> int:
    """Shingles that sets of these sizes must share to link."""
    return -(-PERCENT * (a + b) // (100 + PERCENT))


def partners(size: int) -> range:
    """Sizes from ``size`` up that a set of that size can link to."""
    return range(size, 100 * size // PERCENT + 1)


@cache
def small_sizes() -> int:
    """The largest size at which enumerating subsets is cheaper than scanning lists."""

    def subsets(size: int) -> int:
        down = [comb(size, least_overlap(small, size)) for small in range(1, size) if size in partners(small)]
        return sum(down) + sum(comb(size, least_overlap(size, large)) for large in partners(size))

    size = 1
    while subsets(size + 1) <= LIST_COST * (size + 1):
        size += 1
    return size


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, in order of hash, and the offsets between texts.

    A-Z count as a-z. A text of one to four words is a single shingle.
    """
    buffer, bounds = text_bytes(texts)
    words = Words(lower_ascii()[buffer], bounds)
    hashes = words.hashes()
    found, start = windows(hashes, words.offsets, WORDS)
    sizes = np.diff(words.offsets)
    for n in range(1, WORDS):
        own = words.offsets[:-1][sizes == n]
        with np.errstate(over="ignore"):
            key = np.full(len(own), n, np.uint64)
            for k in range(n):
                key = mix(key * np.uint64(0x9E3779B97F4A7C15) + hashes[own + k])
        found, start = np.concatenate([found, key]), np.concatenate([start, own])
    _, first = np.unique(in_document(found, start, words.offsets), return_index=True)
    found, text = found[first], np.searchsorted(words.offsets, start[first], side="right") - 1
    order = np.lexsort((found, text))
    return found[order], np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(texts)))])


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.astype(np.int64)))


def described(texts: pa.Array, sample: bool) -> pa.Array:
    """Each text's set: its size, a hash, the size of its sample, and shingles.

    The shingles are all those of a small set, or with ``sample`` those of a large
    one that its own sample or that of a smaller linked set could hold.
    """
    found, offsets = shingle_sets(texts)
    sizes = np.diff(offsets)
    with np.errstate(over="ignore"):
        total = np.concatenate([[np.uint64(0)], np.cumsum(mix(found), dtype=np.uint64)])
        whole = mix(total[offsets[1:]] - total[offsets[:-1]] + sizes.astype(np.uint64))
    place = (found >> np.uint64(11)) / 2.0**53
    sampled = sum_by_document(place < np.repeat(SAMPLED / np.maximum(sizes, 1), sizes), offsets)
    if sample:
        # A linked set may be smaller by PERCENT, and so have a higher bound.
        bound = SAMPLED / np.maximum(sizes * PERCENT / 100, 1)
        taken = np.repeat(sizes > small_sizes(), sizes) & (place < np.repeat(bound, sizes))
    else:
        taken = np.repeat(sizes <= partners(small_sizes())[-1], sizes)
    kept = pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], np.cumsum(sum_by_document(taken, offsets))]), pa.int32()), pa.array(found[taken].astype(np.int64))
    )
    columns = [pa.array(sizes), pa.array(whole.astype(np.int64)), pa.array(sampled.astype(np.int64)), kept]
    return pa.StructArray.from_arrays(columns, ["n", "set", "sampled", "shingles"])


def set_column(text: Column, sample: bool) -> Column:
    """Struct of ``n``, ``set``, ``sampled`` and ``shingles`` for each text, see :func:`described`."""
    kind = pa.struct([("n", pa.int64()), ("set", pa.int64()), ("sampled", pa.int64()), ("shingles", pa.list_(pa.int64()))])

    @F.arrow_udf("struct<n: bigint, set: bigint, sampled: bigint, shingles: array<bigint>>")
    def sets(texts: pa.Array) -> pa.Array:
        return by_piece(lambda piece: described(piece, sample), texts, kind)

    # Otherwise a filter on the result would run the function a second time.
    return sets.asNondeterministic()(text)


def shingle_column(text: Column) -> Column:
    """``array<long>`` of all shingles of each text."""

    def lists(texts: pa.Array) -> pa.Array:
        found, offsets = shingle_sets(texts)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(found.astype(np.int64)))

    @F.arrow_udf("array<bigint>")
    def shingles(texts: pa.Array) -> pa.Array:
        return by_piece(lists, texts, pa.list_(pa.int64()))

    return shingles(text)


def lacks_partner(private: Column, sampled: Column, n: Column) -> Column:
    """Whether a set of ``n`` shingles with so many private ones in its sample cannot link.

    Of a linked set, at most a quarter is private. A sample that is the whole set
    settles it. Otherwise the Chernoff bound for draws without replacement says
    how seldom a linked set shows that many; 10**-18 is the limit.
    """
    most = (100 - PERCENT) / 100
    share, others = private / F.greatest(sampled, F.lit(1)), sampled - private
    rest = F.when(others > 0, others * F.log((1 - share) / (1 - most))).otherwise(0.0)
    seldom = (share > most) & (private * F.log(share / most) + rest >= log(1e18))
    return F.coalesce(F.when(n <= SAMPLED, 100 * private > (100 - PERCENT) * n).otherwise(seldom), F.lit(False))


def small_links(sets: DataFrame) -> DataFrame:
    """Links (a, b) of sets of which one is small: both have a subset of the size that they must share."""
    kind = pa.list_(pa.struct([("key", pa.int64()), ("one_size", pa.bool_())]))

    def subsets(shingles: list[int]) -> list[dict]:
        size, found = len(shingles), []
        for small in range(1, size + 1):
            for large in partners(small) if small == size else [size] if size in partners(small) else []:
                overlap = least_overlap(small, large)
                if small > small_sizes() or overlap == large:
                    continue  # both large, or only equal sets would do
                for subset in combinations(shingles, overlap):
                    found.append({"key": xxhash.xxh3_64_intdigest(repr((small, large, subset))) - (1 << 63), "one_size": small == large})
        return found

    @F.arrow_udf("array<struct<key: bigint, one_size: boolean>>")
    def keys(rows: pa.Array) -> pa.Array:
        return pa.array([subsets(sorted(row)) for row in rows.to_pylist()], kind)

    entries = sets.select("id", "n", F.inline(keys("shingles")))
    shared = entries.groupBy("key").agg(F.min("id").alias("a"), F.max("id").alias("z"), F.min("n").alias("low"), F.max("n").alias("high"))
    # Under a key for two sizes, each set of one size links to each of the other.
    shared = shared.where("a < z").drop("z")
    return entries.join(shared, "key").where("one_size or low < high").select("a", F.col("id").alias("b")).where("a < b").distinct()


def short(shingle: Column) -> Column:
    """The upper 40 bits of a hash, which take less room in a shuffle.

    Where two shingles become one, it only looks shared by more sets. That may keep a
    set or join families for the exact comparison, but never loses a link.
    """
    return shingle.bitwiseAND(F.lit(-(1 << 24)))


def private_shingles(sets: DataFrame) -> DataFrame:
    """Rows (set, private): how many shingles of a large set's sample no other set has."""
    shingle = F.explode("shingles").alias("shingle")
    place = F.shiftrightunsigned("shingle", 11) / F.lit(float(1 << 53))
    entries = sets.select("set", "n", shingle).select("set", short(F.col("shingle")).alias("shingle"), (place < F.lit(float(SAMPLED)) / F.col("n")).alias("own"))
    met = entries.groupBy("shingle").agg(F.min("set").alias("set"), F.max("set").alias("other"), F.max("own").alias("own"))
    return met.where("set = other and own").groupBy("set").agg(F.count(F.lit(1)).alias("private"))


def shared_entries(sets: DataFrame) -> DataFrame:
    """Rows (id, n, shingle, lists) of the shingles that several sets have; ``lists`` is the number of these sets."""
    entries = sets.select("id", "n", F.explode("shingles").alias("shingle"))
    # Counts combine before they move and a join can split a frequent shingle; a window would take all its sets to one task.
    shared = entries.groupBy("shingle").agg(F.count(F.lit(1)).alias("lists")).where("lists > 1")
    return entries.join(shared, "shingle")


def families(store: Store, sets: DataFrame) -> DataFrame:
    """Rows (node, component): sets that share one of the rare shingles that linked sets must share."""
    rare_first = F.array_sort(F.collect_list(F.struct("lists", "shingle")))
    ordered = shared_entries(sets.withColumn("shingles", F.transform("shingles", short))).groupBy("id", "n").agg(rare_first.alias("shared"))
    needed = F.ceil(F.col("n") * PERCENT / 100)
    # Of the n - needed + 1 rarest shingles, the private ones lead to no other set.
    first = ordered.withColumn("length", (F.size("shared") - needed + 1).cast("int")).where("length > 0")
    first = first.select("id", F.explode(F.slice("shared", 1, F.col("length"))["shingle"]).alias("shingle"))
    first = store.keep(first, "first")
    heads = first.groupBy("shingle").agg(F.min("id").alias("head"))
    return components(store, first.join(heads, "shingle").select("head", "id"), "families")


def block_links(sets: pa.Table) -> pa.Table:
    """Links (a, b) that connect the sets (id, n, shingles, open) of a block as all links of its open sets do."""
    ids, sizes = sets["id"].to_numpy(), sets["n"].to_numpy()
    open_ = np.flatnonzero(sets["open"].to_numpy())
    lists = sets["shingles"].combine_chunks()
    row = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy())
    values, column, lists_ = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
    number = np.cumsum(lists_ > 1) - 1
    in_lists = lists_[column] > 1
    row, column = row[in_lists], number[column[in_lists]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    overlap = np.zeros((len(open_), len(ids)))
    for start in range(0, number[-1] + 1 if len(number) else 0, LISTS_AT_ONCE):
        low, high = np.searchsorted(column, [start, start + LISTS_AT_ONCE])
        held = np.zeros((len(ids), LISTS_AT_ONCE), np.float32)
        held[row[low:high], column[low:high] - start] = 1
        overlap += held[open_] @ held.T
    linked = np.zeros((len(ids), len(ids)), bool)
    linked[open_] = (100 + PERCENT) * overlap >= PERCENT * (sizes[open_, None] + sizes[None, :])
    linked |= linked.T
    left, links = np.ones(len(ids), bool), []
    for root in range(len(ids)):
        reached = [root] if left[root] else []
        left[root] = False
        while reached:
            now = reached.pop()
            new = np.flatnonzero(linked[now] & left)
            left[new] = False
            links += [(ids[now], ids[other]) for other in new]
            reached += new.tolist()
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def large_links(store: Store, sets: DataFrame) -> DataFrame:
    """Links (a, b) that connect large sets (id, n, shingles) as all their links do."""
    members = families(store, sets).toDF("id", "family")
    sizes = sets.select("id", "n").join(members, "id").groupBy("family").agg(F.count(F.lit(1)).alias("sets"), F.sum("n").alias("shingles"))
    blocks = F.ceil(F.greatest(F.col("sets") / BLOCK_SETS, F.col("shingles") / BLOCK_SHINGLES)).cast("int")
    members = store.keep(members.join(sizes.select("family", "sets", blocks.alias("blocks")), "family"), "members")

    draw = F.pmod(F.xxhash64(F.lit("central"), "id"), F.lit(1 << 30)) / float(1 << 30)
    central = (F.col("blocks") > 1) & (draw < CENTRAL / F.col("sets"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    block = F.explode(F.when(central, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(own)))
    placed = sets.join(members, "id").select("id", "n", "shingles", "family", ((F.col("blocks") == 1) | central).alias("open"), block.alias("block"))
    links = store.keep(placed.groupBy("family", "block").applyInArrow(block_links, "a long, b long"), "first_links")

    left = unconnected(store, members.where("blocks > 1"), links)
    n = left.count()
    if not n:
        return links
    paired = sets.join(F.broadcast(left) if n <= BROADCAST_ROWS else left, "id").withColumn("other", F.explode("others"))
    paired = paired.select("id", "n", "shingles", "open", "family", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    return links.union(paired.groupBy("family", "i", "j").applyInArrow(block_links, "a long, b long"))


def unconnected(store: Store, members: DataFrame, links: DataFrame) -> DataFrame:
    """What is left to compare in families (id, family, sets, blocks) whose ``links`` to central sets are known.

    The largest connected part of a family is compared no further within
    itself; all other sets are open and meet every set of the family. Rows
    (id, family, open, own, others): the set's block and those it has to meet.
    """
    if members.isEmpty():
        return members.selectExpr("id", "family", "true as open", "0 as own", "array(0) as others")
    near = links.join(members.select(F.col("id").alias("a")), "a", "left_semi").select("a", "b")
    parts = members.join(components(store, near, "central").toDF("id", "part"), "id", "left").withColumn("part", F.coalesce("part", "id"))
    parts = store.keep(parts, "parts")
    largest = parts.groupBy("family", "part").agg(F.count(F.lit(1)).alias("held")).groupBy("family")
    largest = largest.agg(F.max(F.struct("held", "part")).alias("largest")).select("family", "largest.held", F.col("largest.part").alias("main"))
    rows = parts.join(largest, "family").where("held < sets")
    # Blocks of open sets come first.
    share = F.col("blocks") / F.col("sets")
    rows = rows.withColumn("open", F.col("part") != F.col("main"))
    rows = rows.withColumn("first", F.ceil((F.col("sets") - F.col("held")) * share).cast("int"))
    rows = rows.withColumn("rest", F.ceil(F.col("held") * share).cast("int"))
    draw = F.xxhash64("id")
    own = F.when(F.col("open"), F.pmod(draw, F.col("first"))).otherwise(F.col("first") + F.pmod(draw, F.col("rest"))).cast("int")
    met = F.when(F.col("open"), F.col("first") + F.col("rest")).otherwise(F.col("first"))
    return store.keep(rows.select("id", "family", "open", own.alias("own"), F.sequence(F.lit(0), met - 1).alias("others")), "left")


def near_duplicates(store: Store, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id_col, n_shingles, component_id) for all ``docs``.

    The component is the smallest id that links lead to, the document's own if
    none does. Null and texts without words have no shingles and no links.
    Rows that repeat an id count as one document. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    all_sets = store.keep(texts.select("id", set_column(F.col("text"), False).alias("own")).select("id", "own.*"), "sets")
    filled = all_sets.where("n > 0")
    first = store.keep(filled.groupBy("set", "n", "sampled").agg(F.min("id").alias("id")), "first_of_set")

    small = filled.where(F.col("n") <= partners(small_sizes())[-1]).join(first.select("id"), "id", "left_semi")
    drawn = texts.select(set_column(F.col("text"), True).alias("own")).select("own.*").where(F.col("n") > small_sizes())
    rest = first.where(F.col("n") > small_sizes()).join(private_shingles(drawn), "set", "left")
    rest = rest.where(~lacks_partner(F.col("private"), F.col("sampled"), F.col("n")))
    large = texts.join(rest.select("id", "n"), "id").select("id", "n", shingle_column(F.col("text")).alias("shingles"))
    links = small_links(small).union(large_links(store, store.keep(large, "large")))

    found = components(store, links).toDF("first", "component")
    named = first.select("set", F.col("id").alias("first")).join(found, "first", "left")
    return all_sets.join(named, "set", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "first", "id").alias("component_id")
    )
