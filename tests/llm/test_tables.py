"""Operators over whole tables against brute force."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cutwatch.llm import credentials, mixing, shingles
from cutwatch.llm.components import components
from cutwatch.llm.stored import Store


def groups(pairs, nodes):
    """Smallest node that each node reaches."""
    head = {node: node for node in nodes}

    def find(node):
        while head[node] != node:
            node = head[node]
        return node

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        head[b] = a
    return {node: find(node) for node in nodes}


def test_components_of_chains_and_stars(spark):
    draw = random.Random(3)
    pairs = [(k, k + 1) for k in range(100, 140)] + [(7, k) for k in range(200, 260)] + [(5, 5), (3, None)]
    pairs += [(draw.randrange(300, 400), draw.randrange(300, 400)) for _ in range(60)]
    found = components(Store(spark, "test"), spark.createDataFrame(pairs, "a long, b long"))
    real = [(a, b) for a, b in pairs if b is not None and a != b]
    assert {row["node"]: row["component"] for row in found.collect()} == groups(real, {x for pair in real for x in pair})


def test_near_duplicates_of_all_sizes(spark):
    draw = random.Random(4)
    names = [f"w{k}" for k in range(60)]
    rows = []
    for size in (1, 3, 4, 5, 8, 9, 10, 11, 12, 13, 15, 20, 40, 90, 300):
        base = [draw.choice(names) for _ in range(size)]
        for _ in range(12):
            text = list(base)
            for _ in range(draw.choice([0, 0, 1, 1, 2, 4])):
                at = draw.randrange(len(text))
                text[at : at + draw.choice([0, 1, 1, 3])] = [draw.choice(names)] * draw.choice([0, 1, 1])
                text = text or ["w0"]
            rows.append(" ".join(text))
    rows = list(enumerate([*rows, None, "", " ", rows[5].upper()]))
    sets = {}
    for k, text in rows:
        words = (text or "").lower().split()
        sets[k] = {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
    linked = [
        (a, b) for a in sets for b in range(a) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    found = shingles.near_duplicates(Store(spark, "test"), spark.createDataFrame(rows, "doc_id long, text string"))
    found = {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in found.collect()}
    expected = groups(linked, sets)
    assert found == {k: (len(sets[k]), expected[k]) for k in sets}


@pytest.mark.parametrize("total", [0.0, 3.0, 17.0, 40.0])
def test_sharing_out_stops_at_the_caps(spark, total):
    parts = [(k, weight, cap) for k, (weight, cap) in enumerate([(5.0, 4.0), (2.0, 30.0), (1.0, 0.0), (1.0, 1.0), (2.0, 5.0)])]
    table = spark.createDataFrame([(0, *part) for part in parts], "g int, part int, weight double, cap double")
    found = {row["part"]: row["amount"] for row in mixing.share_out(table, ["g"], F.lit(total)).collect()}
    expected, free, left = {}, set(range(5)), total
    while free:
        level = left / sum(parts[k][1] for k in free)
        over = {k for k in free if level * parts[k][1] >= parts[k][2]}
        expected |= {k: parts[k][2] if over else level * parts[k][1] for k in over or free}
        left -= sum(expected[k] for k in over)
        free -= over or free
    assert found == pytest.approx(expected)


def test_mix_meets_targets_and_reruns_agree(spark):
    draw = random.Random(5)
    rows = [(k, draw.choice(["a", "b", "c", None]), draw.choice([0, 5, 50, 200])) for k in range(3000)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    one, two = (
        sorted(mixing.mixed(sizes, mixing.mixing_plan(Store(spark, "test"), sizes)).select("doc_id", "source", "size", "target", "n_copies").collect(), key=lambda r: r["doc_id"])
        for _ in range(2)
    )
    assert one == two and all(0 <= row["n_copies"] <= 2 for row in one)
    for source in ("a", "b", "c", None):
        own = [row for row in one if row["source"] == source]
        assert abs(sum(row["size"] * row["n_copies"] for row in own) - own[0]["target"]) <= 100


def test_secrets_by_rules_and_by_models(spark):
    draw = random.Random(6)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    verbs, nouns = ("get", "set", "find", "load", "make", "drop"), ("Customer", "Account", "Setting", "Number", "Stream", "Module", "Report")
    names = [verb + one + other for verb in verbs for one in nouns for other in nouns]
    # All keys and tokens here are random strings made up for the test.
    rows = []
    for k in range(300):
        secret = "".join(draw.choice(letters) for _ in range(32))
        rows.append((k, f"set api_key: '{secret}' in {names[k % 90]} or {names[k % 80]} é"))
    rows.append((900, "loose " + "".join(draw.choice(letters) for _ in range(40)) + " and loadCustomerSettingReportStream"))
    rows += [(901, "secret: token: abcdefgh AKIAABC"), (902, None), (903, "é AKIA" + "Q7" * 10 + " token=" + "0a" * 12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = credentials.find_secrets(docs, credentials.train(docs)).select(
        "doc_id", credentials.listed(F.col("secrets")).alias("spans"), credentials.masked(F.col("text"), F.col("secrets")).alias("masked")
    )
    found = {row["doc_id"]: row for row in found.collect()}
    assert found[0]["spans"] == "assign:4:46" and found[0]["masked"] == f"set [secret]' in {names[0]} or {names[0]} é"
    assert found[900]["spans"] == "random:6:46"
    assert found[901]["spans"] == "" and found[902]["spans"] == "" and found[902]["masked"] is None
    assert found[903]["spans"] == "access:2:26,assign:27:57,hex:33:57" and found[903]["masked"] == "é [secret] [secret]"
