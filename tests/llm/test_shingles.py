"""Shingles that many sets share."""

from __future__ import annotations

import random
from fractions import Fraction
from math import comb

import pytest
from pyspark.sql import functions as F

from cutwatch.llm import shingles
from cutwatch.llm.components import components
from cutwatch.llm.shingles import shared_entries
from cutwatch.llm.stored import Store
from tests.llm.test_tables import groups


def test_sets_of_a_frequent_shingle_are_counted_without_meeting_in_one_task(spark):
    rows = [(k, 2, [7, 100 + k // 2]) for k in range(9)]
    found = shared_entries(spark.createDataFrame(rows, "id long, n long, shingles array<long>"))
    expected = {(k, 7, 9) for k in range(9)} | {(k, 100 + k // 2, 2) for k in range(8)}
    assert {(row["id"], row["shingle"], row["lists"]) for row in found.collect()} == expected
    assert "Window" not in found._jdf.queryExecution().executedPlan().toString()


def test_hashes_that_agree_in_what_is_shuffled_count_as_shared(spark):
    one = 5 << 24
    rows = [(1, 2, [one, 6 << 24]), (2, 2, [one + 1, 7 << 24])]
    found = shingles.private_shingles(spark.createDataFrame(rows, "set long, n long, shingles array<long>"))
    assert {(row["set"], row["private"]) for row in found.collect()} == {(1, 1), (2, 1)}


@pytest.mark.parametrize(("central", "block"), [(3, 9), (0, 20)])
def test_large_families_are_connected_as_by_all_links(spark, monkeypatch, central, block):
    monkeypatch.setattr(shingles, "CENTRAL", central)
    monkeypatch.setattr(shingles, "BLOCK_SETS", block)
    draw, sets = random.Random(central), {}
    for family in range(3):
        base = list(range(1000 * family, 1000 * family + 40))
        for k in range(60):
            # Sets drift away from the first one, with a leap now and then, so that links form chains and several components.
            for _ in range(1 if k % 15 else 14):
                base[draw.randrange(40)] = 10_000 + 100 * family + draw.randrange(100)
            sets[100 * family + k] = set(base)
    linked = [(a, b) for a in sets for b in range(a) if b in sets and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    rows = [(k, len(own), sorted(own)) for k, own in sets.items()]
    store = Store(spark, "test")
    links = shingles.large_links(store, spark.createDataFrame(rows, "id long, n long, shingles array<long>"))
    found = {row["node"]: row["component"] for row in components(store, links, "all").collect()}
    expected = groups(linked, sets)
    assert {k: found.get(k, k) for k in sets} == expected and len(set(expected.values())) > 3


def test_sets_are_put_aside_only_where_a_link_is_all_but_impossible(spark):
    rows = [(private, sampled, 1000) for sampled in (0, 10, 40, 64, 90) for private in range(sampled + 1)]
    rows += [(private, n, n) for n in (12, 63, 64) for private in range(n + 1)] + [(None, 64, 1000), (None, 20, 20)]
    table = spark.createDataFrame(rows, "private long, sampled long, n long")
    found = table.select("*", shingles.lacks_partner(F.col("private"), F.col("sampled"), F.col("n")).alias("aside")).collect()
    for private, sampled, n, aside in found:
        if private is None:
            assert not aside
        elif n <= shingles.SAMPLED:
            assert aside == (private > n / 4)
        else:
            tail = sum(Fraction(comb(sampled, k) * 3 ** (sampled - k), 4**sampled) for k in range(private, sampled + 1))
            assert not aside or tail <= Fraction(1, 10**18)
    assert {row["private"] for row in found if row["aside"] and row["sampled"] == 64 and row["n"] == 1000} == set(range(51, 65))
