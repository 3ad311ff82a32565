"""The prefix tree of edited conversations against one built from the texts."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from cutwatch.llm.prefixes import prefix_tree
from cutwatch.llm.stored import Store


def expected_tree(rows, edits):
    """All nodes, found by rebuilding every conversation."""
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    stored = {conv: [turn[2:] for turn in sorted(own)] for conv, own in turns.items()}
    members = defaultdict(list)
    rebuilt = {}
    for conv in sorted(stored):
        base, head = edits.get(conv, (None, 0))
        rebuilt[conv] = tuple(stored.get(base, [])[:head] + stored[conv][head:])
        for depth in range(len(rebuilt[conv]) + 1):
            members[rebuilt[conv][:depth]].append(conv)
    found = {}
    for prefix, convs in members.items():
        below = [other for other in members if other[: len(prefix)] == prefix]
        parents = {other[:-1] for other in members if other}
        ends = ",".join(str(conv) for conv in convs if rebuilt[conv] == prefix)
        found[convs[0], len(prefix)] = (
            members[prefix[:-1]][0] if prefix else None,
            len(convs),
            sum(len(other) == len(prefix) + 1 for other in below),
            sum(other not in parents for other in below),
            sum((len(members[other]) - 1) * len(other[-1][1].split()) for other in below if other),
            hashlib.sha256(ends.encode()).hexdigest(),
        )
    return found


def test_tree_equals_one_built_from_texts(spark):
    draw = random.Random(8)
    # Made-up turns; few different ones, so that conversations share many prefixes.
    texts = ["", "hello", "hello there", "what is it", None]
    rows = [
        (conv, draw.choice([None, *range(6)]), draw.choice(["user", "assistant", None]), draw.choice(texts))
        for conv in range(-3, 60)
        for _ in range(draw.choice([1, 2, 3, 5]))
        if conv % 9 != 2
    ]
    rows += [(100 + k, turn, "user", "again") for k in range(40) for turn in range(3)] + [(7, turn, "user", f"turn {turn}") for turn in range(300)]
    edits = {conv: (conv - conv % 5, conv % 4) for conv, *_ in rows if conv % 7}
    table = spark.createDataFrame([(*row, "x") for row in rows], "conv_id long, turn long, role string, text string, depth string")
    plan = spark.createDataFrame([(conv, *edit) for conv, edit in edits.items()], "conv_id long, base_id long, head int")
    found = {(row["conv_id"], row["depth"]): tuple(row)[2:] for row in prefix_tree(Store(spark, "test"), table, plan).collect()}
    assert found == expected_tree(rows, edits)
