"""Vector codes against a plain version in whole numbers."""

from __future__ import annotations

import hashlib
import math
import random
from collections import defaultdict

import numpy as np

from cutwatch.llm.stored import Store
from cutwatch.llm.vector_codes import Slices, compressed


def expected_codes(rows):
    """Codes, errors and the codebooks' digest, one vector after the other."""
    kept = {vec: [math.floor(1024 * x) for x in v] for vec, v, _ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    width = len(next(iter(kept.values()))) // 4
    parts = {vec: [v[k * width : k * width + width] for k in range(4)] for vec, v in kept.items()}
    books = [[parts[vec][k] for vec in sorted(kept)[:256]] for k in range(4)]

    def nearest(k, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), at) for at, entry in enumerate(books[k]))

    for _ in range(4):
        for k in range(4):
            own = defaultdict(list)
            for vec in kept:
                own[nearest(k, parts[vec][k])[1]].append(parts[vec][k])
            for at, members in own.items():
                books[k][at] = [sum(column) // len(members) for column in zip(*members)]
    found = {vec: [nearest(k, parts[vec][k]) for k in range(4)] for vec in kept}
    labels = defaultdict(int)
    for vec, _, label in rows:
        if vec in found:
            labels[label] += sum(lost for lost, _ in found[vec])
    sha = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return {
        vec: ("".join(f"{at:02x}" for _, at in found[vec]), sum(lost for lost, _ in found[vec]), labels[label], sha)
        for vec, _, label in rows
        if vec in found
    }


def test_codes_equal_a_plain_version(spark):
    draw = random.Random(9)
    rows = [(k, [draw.choice([draw.gauss(0, 0.3), 0.0, 0.5]) for _ in range(12)], draw.choice([1, 2, None])) for k in range(700)]
    rows = [(vec, [float(np.float32(x)) for x in v], label) for vec, v, label in rows]
    rows += [(1000 + k, rows[5][1], 7) for k in range(50)]
    rows += [(-1, None, 1), (-2, [None] * 12, 1), (-3, [float("nan")] * 12, 1), (-4, [float("-inf")] * 12, None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(5)
    found = {row["vec_id"]: tuple(row)[1:] for row in compressed(Store(spark, "test"), table).collect()}
    assert found == expected_codes(rows)


def test_slices_leave_only_entries_within_the_radius():
    draw = np.random.default_rng(10)
    entries, rows = draw.integers(-50, 50, (200, 3)), draw.integers(-60, 60, (500, 3)).astype(float)
    slices = Slices(entries)
    within = slices.candidates(rows, np.full(len(rows), 10.0))
    assert np.array_equal(within, (np.abs(rows[:, None] - entries) <= 10).all(axis=2))
    assert 0 < within.mean() < 0.05
