"""Near duplicates among embeddings: all pairs of one label from a cosine on.

On the unit sphere a cosine is a distance, so trees of nested balls can prune.
The top level is spread over tasks: each vector of a label lives in the cell of
its nearest pivot. It also visits another cell if a vector that is nearer to
that cell's pivot could still link to it, which the plane halfway between both
pivots tells for each vector by itself. Residents of a cell are compared with
each other and with its guests, in blocks. A task builds a cover tree for each of its two blocks, with radii halving from
level to level, and descends both at once. A pair of nodes that is too far
apart holds no link, one that is close enough holds nothing else and is counted
whole, and only the rest is compared vector by vector. So a dense group costs
no list of its pairs. Equal vectors count as one, with a weight.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutwatch.llm.components import components
from cutwatch.llm.stored import Store

BLOCK_VECTORS = 2048
#: Guests of a cell that meet a block of its residents at once.
BLOCK_GUESTS = 4096
#: Vectors whose distances to all pivots are held at once.
PLACED_AT_ONCE = 1024
#: Most pivots of all labels together; they are broadcast.
MOST_PIVOTS = 4096
LEAF_VECTORS = 64
#: Balls with few vectors, one after the other, from which on the rest counts as scattered.
FRUITLESS_BALLS = 24
#: Allowance for rounding when whole nodes are judged by their distance.
SLACK = 1e-9


@dataclass
class Node:
    """A ball around ``center`` that holds the vectors ``members``, and the balls of half its size within."""

    members: np.ndarray
    center: np.ndarray
    radius: float
    inner: list[Node] = field(default_factory=list)


def cover_tree(vectors: np.ndarray, members: np.ndarray) -> Node:
    """Cover tree of the unit vectors at ``members``; each level's balls have half the radius of the one above.

    Vectors that lie scattered, with hardly another within half the radius,
    would make a ball each. They stay together in one flat node, which is
    compared as a matrix.
    """
    center = vectors[members[0]]
    away = np.linalg.norm(vectors[members] - center, axis=1)
    node = Node(members, center, float(away.max()))
    if len(members) <= LEAF_VECTORS or node.radius <= SLACK:
        return node
    scattered, tried = [], 0
    while len(members) and tried < FRUITLESS_BALLS:
        near = np.linalg.norm(vectors[members] - vectors[members[0]], axis=1) <= node.radius / 2
        if np.count_nonzero(near) >= LEAF_VECTORS / 4:
            node.inner.append(cover_tree(vectors, members[near]))
            tried = 0
        else:
            scattered.append(members[near])
            tried += 1
        members = members[~near]
    rest = np.concatenate([members, *scattered])
    if node.inner and len(rest):
        away = np.linalg.norm(vectors[rest] - center, axis=1)
        node.inner.append(Node(rest, center, float(away.max())))
    return node


class Linker:
    """Counts the links of two trees, and joins what they connect."""

    def __init__(self, vectors: np.ndarray, weights: np.ndarray, cosine: float):
        self.vectors, self.weights, self.cosine = vectors, weights, cosine
        self.reach = sqrt(2 - 2 * cosine)
        self.links = np.zeros(len(vectors), np.int64)
        self.heads = list(range(len(vectors)))

    def head(self, at: int) -> int:
        while self.heads[at] != at:
            self.heads[at] = at = self.heads[self.heads[at]]
        return at

    def join(self, members: np.ndarray) -> None:
        heads = {self.head(at) for at in members.tolist()}
        first = min(heads)
        for other in heads:
            self.heads[other] = first

    def descend(self, a: Node, b: Node) -> None:
        """Link the vectors of ``a`` to those of ``b``; a node given twice is linked within."""
        if a is not b:
            apart, size = float(np.linalg.norm(a.center - b.center)), a.radius + b.radius
        else:
            apart, size = 0.0, 2 * a.radius
        if apart > size + self.reach + SLACK:
            return
        if apart + size < self.reach - SLACK:
            self.links[a.members] += self.weights[b.members].sum()
            if a is not b:
                self.links[b.members] += self.weights[a.members].sum()
            self.join(np.concatenate([a.members, b.members]))
        elif not a.inner and not b.inner:
            rows, columns = np.nonzero(self.vectors[a.members] @ self.vectors[b.members].T >= self.cosine)
            self.links[a.members] += np.bincount(rows, self.weights[b.members[columns]], len(a.members)).astype(np.int64)
            if a is not b:
                self.links[b.members] += np.bincount(columns, self.weights[a.members[rows]], len(b.members)).astype(np.int64)
            cuts = np.flatnonzero(np.diff(rows)) + 1
            for row, found in zip(rows[np.append(0, cuts)] if len(rows) else (), np.split(columns, cuts)):
                if a is not b or len(found) > 1:
                    self.join(np.append(b.members[found], a.members[row]))
        elif a is b:
            for k, one in enumerate(a.inner):
                for other in a.inner[k:]:
                    self.descend(one, other)
        else:
            if not b.inner or a.inner and a.radius >= b.radius:
                a, b = b, a
            for inner in b.inner:
                self.descend(a, inner)


def unit_vectors(lists: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of norm 1, in double precision."""
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def block_links(rows: pa.Table, cosine: float) -> pa.Table:
    """For each vector of two blocks the weight it links to in the other block, and one vector it is connected to.

    Where both are the same block, the links within it.
    """
    vectors, second = unit_vectors(rows["vector"].combine_chunks()), rows["second"].to_numpy()
    ids = rows["id"].to_numpy()
    linker = Linker(vectors, rows["weight"].to_numpy(), cosine)
    sides = [np.flatnonzero(second == side) for side in (False, True)]
    trees = [cover_tree(vectors, side) for side in sides if len(side)]
    if rows["alone"][0].as_py():  # a block with itself
        linker.descend(trees[0], trees[0])
        linker.links -= linker.weights  # a vector is no link of its own
    elif len(trees) == 2:
        linker.descend(*trees)
    heads = ids[[linker.head(at) for at in range(len(ids))]]
    return pa.table({"id": ids, "links": linker.links, "head": heads})


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def cells_of(cosines: np.ndarray, apart: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest pivot, and whether it visits each pivot's cell.

    ``cosines`` are those of the vectors with the pivots, ``apart`` the distances
    between pivots. Where x lives with p and y with q, x is nearer to p than to q
    by a difference of cosines that is at most the distance from x to y times that
    from p to q. Of two cells, only one sends guests to the other, so that
    no pair meets twice.
    """
    home = cosines.argmax(axis=1)
    lead = cosines[np.arange(len(home)), home][:, None] - cosines
    other = np.arange(cosines.shape[1])[None, :]
    sends = (home[:, None] < other) == ((home[:, None] + other) % 2 == 0)
    return home, (lead <= reach * apart[home] + SLACK) & sends & (home[:, None] != other)


def placed(vectors: DataFrame, cosine: float) -> DataFrame:
    """Vectors (id, space, vector, weight) once for each cell they are in, with its number and whether they are guests."""
    sizes = vectors.groupBy("space").agg(F.count(F.lit(1)).alias("size"))
    total = max(vectors.count(), 1)
    share = F.least(F.lit(1 / BLOCK_VECTORS), F.lit(MOST_PIVOTS / total / 2))
    draw = F.pmod(F.xxhash64(F.lit("pivot"), "id"), F.lit(1 << 30)) / float(1 << 30)
    large = vectors.join(sizes.where(F.col("size") > BLOCK_VECTORS), "space")
    pivots = large.where(draw < share).select("space", "vector").limit(MOST_PIVOTS).toPandas()
    points = {space: np.stack(own.to_list()) for space, own in pivots.groupby("space")["vector"]}
    points = {space: own / np.linalg.norm(own, axis=1, keepdims=True) for space, own in points.items()}
    shared = vectors.sparkSession.sparkContext.broadcast(points)
    reach = sqrt(2 - 2 * cosine)

    @F.arrow_udf("array<int>")
    def cells(space: pa.Array, rows: pa.Array) -> pa.Array:
        names, found = np.array(space.to_pylist(), object), [[0]] * len(rows)
        for each in set(names.tolist()) & shared.value.keys():
            own, members = shared.value[each], np.flatnonzero(names == each)
            apart = np.sqrt(np.maximum(2 - 2 * own @ own.T, 0))
            for start in range(0, len(members), PLACED_AT_ONCE):
                at = members[start : start + PLACED_AT_ONCE]
                home, visits = cells_of(unit_vectors(rows.take(pa.array(at))) @ own.T, apart, reach)
                for k, first, others in zip(at.tolist(), home.tolist(), visits):
                    found[k] = [first, *np.flatnonzero(others).tolist()]
        return pa.array(found, pa.list_(pa.int32()))

    rows = vectors.select("*", F.posexplode(cells("space", "vector")).alias("guest", "cell"))
    return rows.withColumn("guest", F.col("guest") > 0)


def near_duplicates(
    store: Store,
    table: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    cosine: float = 0.98,
) -> DataFrame:
    """Rows (id_col, n_links, component_id) for all rows of ``table``.

    ``n_links`` counts the other vectors of the same label and length with at
    least this cosine; the component is the smallest id that links lead to.
    Vectors without a label or a direction (null, zero, or with a null or
    non-finite component) have no links. Ids must not repeat.
    """
    rows = table.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.col(label_col).alias("label"))
    space = F.when(F.col("label").isNotNull() & usable(F.col("vector")), F.concat_ws("/", F.size("vector"), F.col("label").cast("string")))
    rows = rows.withColumn("space", space)
    key = [F.xxhash64("space", "vector").alias("key"), F.hash("vector").alias("key2")]
    keyed = store.keep(rows.select("id", "space", *key), "ids")
    first = rows.where("space is not null").groupBy("space", *key)
    first = store.keep(first.agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("weight"), F.first("vector").alias("vector")), "distinct")

    members = store.keep(placed(first.drop("key", "key2"), cosine), "placed")
    guests = F.count_if("guest")
    cells = members.groupBy("space", "cell").agg(
        F.greatest(F.ceil((F.count(F.lit(1)) - guests) / BLOCK_VECTORS), F.lit(1)).cast("int").alias("blocks"),
        F.ceil(guests / BLOCK_GUESTS).cast("int").alias("guest_blocks"),
    )

    def link(blocks: pa.Table) -> pa.Table:
        return block_links(blocks, cosine)

    # Blocks of guests are numbered after those of residents, and meet only these.
    draw, every = F.xxhash64("id"), F.col("blocks") + F.col("guest_blocks")
    own = F.when(F.col("guest"), F.col("blocks") + F.pmod(draw, F.greatest("guest_blocks", F.lit(1)))).otherwise(F.pmod(draw, F.col("blocks")))
    met = F.sequence(F.lit(0), F.when(F.col("guest"), F.col("blocks")).otherwise(every) - 1)
    sent = members.join(cells, ["space", "cell"]).withColumn("own", own.cast("int")).withColumn("other", F.explode(met))
    sent = sent.select(
        "id",
        "vector",
        "weight",
        (F.col("own") > F.col("other")).alias("second"),
        (F.col("own") == F.col("other")).alias("alone"),
        "space",
        "cell",
        F.least("own", "other").alias("one"),
        F.greatest("own", "other").alias("two"),
    )
    found = sent.groupBy("space", "cell", "one", "two").applyInArrow(link, "id long, links long, head long")
    found = store.keep(found.where("links > 0"), "links")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    named = first.select("key", "key2", "weight", F.col("id").alias("first"))
    named = named.join(counts.withColumnRenamed("id", "first"), "first", "left")
    named = named.join(components(store, found.select("id", "head")).toDF("first", "component"), "first", "left")
    alone = F.col("space").isNull()
    return keyed.join(named, ["key", "key2"], "left").select(
        F.col("id").alias(id_col),
        F.when(alone, 0).otherwise(F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
        F.when(alone, F.col("id")).otherwise(F.coalesce("component", "first")).alias("component_id"),
    )
