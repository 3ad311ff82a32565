"""Near-duplicate vectors across several cells and blocks."""

from __future__ import annotations

import numpy as np
import pytest

from cutwatch.llm import embeddings
from cutwatch.llm.stored import Store
from tests.llm.test_tables import groups


def drawn(rng, n, groups_, noise):
    """Vectors in groups around random directions, and as many that lie scattered."""
    centers = rng.normal(size=(groups_, 8))
    near = centers[rng.integers(groups_, size=n)] + noise * rng.normal(size=(n, 8))
    return np.concatenate([near, rng.normal(size=(n, 8)), near[:20]])


@pytest.mark.parametrize("noise", [0.05, 0.15, 0.4])
def test_links_across_cells_equal_those_of_all_pairs(spark, monkeypatch, noise):
    monkeypatch.setattr(embeddings, "BLOCK_VECTORS", 40)
    monkeypatch.setattr(embeddings, "BLOCK_GUESTS", 50)
    vectors = drawn(np.random.default_rng(5), 400, 12, noise)
    labels = [k % 7 == 0 for k in range(len(vectors))]
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (units @ units.T >= 0.98) & np.equal.outer(labels, labels) & ~np.eye(len(units), dtype=bool)
    expected = groups([(int(a), int(b)) for a, b in zip(*np.nonzero(linked))], range(len(units)))
    rows = [(k, vector.tolist(), int(label)) for k, (vector, label) in enumerate(zip(vectors, labels))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(5)
    found = {row["vec_id"]: row for row in embeddings.near_duplicates(Store(spark, "test"), table).collect()}
    assert {k: row["component_id"] for k, row in found.items()} == expected
    assert [found[k]["n_links"] for k in range(len(units))] == linked.sum(axis=1).tolist()


def test_guests_are_few_where_vectors_gather_in_groups():
    rng, mean = np.random.default_rng(3), []
    for n in (4_000, 32_000):
        centers = rng.normal(size=(n // 100, 64))
        vectors = centers[rng.integers(len(centers), size=n)] + 0.05 * rng.normal(size=(n, 64))
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        own = vectors[:: 1000]
        _, visits = embeddings.cells_of(vectors[:4_000] @ own.T, np.sqrt(np.maximum(2 - 2 * own @ own.T, 0)), 0.2)
        mean.append(visits.sum(axis=1).mean() / len(own))
    assert mean[1] < mean[0] < 0.5
