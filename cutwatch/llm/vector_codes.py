"""Compression of vectors to a few code bytes, with codebooks fitted on all of them.

A vector is cut into parts, and each part is replaced by the number of its
nearest codebook entry. The codebooks come from rounds of assigning all parts
and averaging each entry's own.

The nearest entry is found by slices. For every dimension the entries are
sorted by coordinate, and each place in that order has a bit mask of the
entries before it. A radius within which an entry is known to lie gives a range
of places in every dimension; the masks at its two ends say which entries fall
in, and all dimensions' masks ANDed leave the only candidates. Components are
whole numbers, so all distances are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutwatch.llm.stored import Store

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
#: Scaled components are held to this size, so that squared distances of 4096 dimensions stay exact.
LARGEST = float(1 << 19)
ROWS_AT_ONCE = 4096


class Slices:
    """Codebook entries of one part, sorted and masked in every dimension."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries.astype(np.float64)
        size = len(entries)
        order = np.argsort(self.entries, axis=0, kind="stable")
        self.coordinates = np.take_along_axis(self.entries, order, axis=0)
        self.order = order
        bits = np.zeros((size, -(-size // 64)), np.uint64)
        bits[np.arange(size), np.arange(size) // 64] = np.uint64(1) << (np.arange(size) % 64).astype(np.uint64)
        # before[d, i]: the i entries with the smallest coordinates in dimension d.
        self.before = np.zeros((self.entries.shape[1], size + 1, bits.shape[1]), np.uint64)
        for dimension in range(self.entries.shape[1]):
            np.bitwise_or.accumulate(bits[order[:, dimension]], axis=0, out=self.before[dimension, 1:])

    def radius(self, rows: np.ndarray) -> np.ndarray:
        """Squared distance to the best of the entries that are next to each row in one dimension."""
        best = np.full(len(rows), np.inf)
        for dimension in range(rows.shape[1]):
            place = np.searchsorted(self.coordinates[:, dimension], rows[:, dimension]).clip(max=len(self.entries) - 1)
            near = self.entries[self.order[place, dimension]]
            np.minimum(best, np.square(rows - near).sum(axis=1), out=best)
        return best

    def candidates(self, rows: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """For each row which entries lie within ``radius`` in every dimension."""
        masks = np.full((len(rows), self.before.shape[2]), ~np.uint64(0))
        for dimension in range(rows.shape[1]):
            low = np.searchsorted(self.coordinates[:, dimension], rows[:, dimension] - radius, side="left")
            high = np.searchsorted(self.coordinates[:, dimension], rows[:, dimension] + radius, side="right")
            masks &= self.before[dimension, high] & ~self.before[dimension, low]
        return np.unpackbits(masks.astype("<u8").view(np.uint8), axis=1, bitorder="little")[:, : len(self.entries)].astype(bool)

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each row's nearest entry, the lowest of equally near ones, and the squared distance."""
        within = self.candidates(rows, np.ceil(np.sqrt(self.radius(rows))))
        used = np.flatnonzero(within.any(axis=0))
        entries = self.entries[used]
        apart = np.square(rows).sum(axis=1)[:, None] - 2 * rows @ entries.T + np.square(entries).sum(axis=1)
        apart[~within[:, used]] = np.inf
        best = apart.argmin(axis=1)
        return used[best], apart[np.arange(len(rows)), best].astype(np.int64)


def scaled(vectors: pa.Array, length: int) -> np.ndarray:
    """Vectors as rows of whole numbers, filled up with zeros to ``length``."""
    sizes = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = np.zeros((len(vectors), length))
    rows[np.arange(length) < sizes[:, None]] = np.clip(np.floor(values * SCALE), -LARGEST, LARGEST)
    return rows


def assigned(codebooks: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes (one column for each part) and total error of each row."""
    codes, error = np.zeros((len(rows), PARTS), np.int64), np.zeros(len(rows), np.int64)
    slices = [Slices(book) for book in codebooks]
    for start in range(0, len(rows), ROWS_AT_ONCE):
        now = slice(start, start + ROWS_AT_ONCE)
        for part, columns in enumerate(np.split(rows[now], PARTS, axis=1)):
            codes[now, part], lost = slices[part].nearest(columns)
            error[now] += lost
    return codes, error


def averaged(spark_vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks after one round over all vectors; each task sends only its sums for each entry."""
    parts, entries, width = codebooks.shape
    shared = spark_vectors.sparkSession.sparkContext.broadcast(codebooks)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            rows = scaled(batch["vector"], parts * width)
            codes, _ = assigned(shared.value, rows)
            for part, columns in enumerate(np.split(rows.astype(np.int64), parts, axis=1)):
                np.add.at(total[part], codes[:, part], np.column_stack([columns, np.ones(len(rows), np.int64)]))
        places = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(total.ravel()[places])], ["place", "total"])

    # At most one row for each number in the codebooks comes back.
    found = spark_vectors.mapInArrow(sums, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).toPandas()
    total = np.zeros(parts * entries * (width + 1), np.int64)
    total[found["place"].to_numpy(np.int64)] = found["total"].to_numpy(np.int64)
    total = total.reshape(parts, entries, width + 1)
    number = total[:, :, -1:]
    return np.where(number > 0, total[:, :, :-1] // np.maximum(number, 1), codebooks)


def digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers, comma-joined."""
    return hashlib.sha256(",".join(map(str, codebooks.astype(np.int64).ravel().tolist())).encode()).hexdigest()


def compressed(
    store: Store,
    table: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Rows (id_col, code, error, label_error, codebooks_sha256) of all finite vectors in ``table``.

    Components are multiplied by 1024 and rounded down. The codebooks start
    with the vectors of the smallest ids. ``code`` has two hexadecimal digits
    for each part, ``error`` is the squared distance to what the code stands
    for, and ``label_error`` its sum over all rows with the label, null being a
    label too. Vectors that are null or hold a null or non-finite component go.
    Shorter vectors are filled up with zeros to the length of the longest.
    """
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.where(F.coalesce(finite, F.lit(False))).select(F.col(id_col).alias("id"), vector.alias("vector"), F.col(label_col).alias("label"))
    longest = rows.agg(F.max(F.size("vector"))).first()[0]
    length = max(-(-(longest or 0) // PARTS), 1) * PARTS
    first = rows.orderBy(F.col("id").asc_nulls_last(), "vector").limit(ENTRIES).select("vector").toArrow()["vector"].combine_chunks()
    if len(first):
        codebooks = np.stack(np.split(scaled(first, length).astype(np.int64), PARTS, axis=1))
        for _ in range(ROUNDS):
            codebooks = averaged(rows.select("vector"), codebooks)
    else:
        codebooks = np.zeros((PARTS, 1, length // PARTS), np.int64)
    shared = store.spark.sparkContext.broadcast(codebooks)

    @F.arrow_udf("struct<code: string, error: bigint>")
    def coded(vectors: pa.Array) -> pa.Array:
        codes, error = assigned(shared.value, scaled(vectors, length))
        return pa.StructArray.from_arrays([pa.array([bytes(row).hex() for row in codes.astype(np.uint8)], pa.string()), pa.array(error)], ["code", "error"])

    found = store.keep(rows.select("id", "label", coded("vector").alias("own")).select("id", "label", "own.*"), "codes")
    by_label = found.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return found.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias(id_col), "code", "error", "label_error", F.lit(digest(codebooks)).alias("codebooks_sha256")
    )
