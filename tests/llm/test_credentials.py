"""Secret spans against a plain version, and in long texts full of secrets."""

from __future__ import annotations

import hashlib
import random
import re
import time

from pyspark.sql import functions as F

from cutwatch.llm import credentials

# Ratios that take every pair of digits for random and every other pair for ordinary.
RATIOS = [1.0 if chr(a).isdigit() and chr(b).isdigit() else -1.0 for a in range(128) for b in range(128)]


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans (start, order, end) by the definition."""
    found = []
    for order, (_, pattern, group, least) in enumerate(credentials.RULES):
        found += [(m.start(), order, m.end()) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    for m in re.finditer(credentials.STRING, text):
        ratios = [RATIOS[128 * ord(a) + ord(b)] for a, b in zip(m[0], m[0][1:])]
        if sum(ratios) / len(ratios) > credentials.THRESHOLD and not any(s < m.end() and m.start() < e for s, o, e in found if o < 3):
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def plain_masked(text: str, spans: list[tuple[int, int, int]]) -> str:
    """``text`` with merged spans masked."""
    done, at = "", 0
    for start, _, end in spans:
        if start >= at:
            done += text[at:start] + "[secret]"
        at = max(at, end)
    return done + text[at:]


def test_spans_and_masks_equal_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(credentials, "PIECE", 16)
    monkeypatch.setattr(credentials, "CHUNK", 3)
    draw = random.Random(8)
    # Parts of made-up credentials.
    parts = ["token=", "api_key: '", "AKIA", "Q7" * 9, "0a" * 12, "12345 ", "7" * 21, " ", "\n", "é\U0001f600", "/", "secret", "x.y", "password = ab"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.choice([0, 1, 4, 12, 80]))) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = credentials.find_secrets(docs, RATIOS).withColumn("masked", credentials.masked(F.col("text"), F.col("secrets")))
    kinds = set()
    for row in found.collect():
        expected = plain_spans(row["text"])
        assert [(s["start"], s["order"], s["end"]) for s in row["secrets"]] == expected
        assert row["masked"] == plain_masked(row["text"], expected)
        kinds |= {order for _, order, _ in expected}
    assert kinds == {0, 1, 2, 3}


def test_time_grows_with_the_text_and_not_with_its_square(spark):
    def seconds(lines: int) -> float:
        # Made-up digests, one a line.
        text = "\n".join(hashlib.md5(str(k).encode()).hexdigest() for k in range(lines))
        docs = spark.createDataFrame([(text,)], "text string")
        begin = time.monotonic()
        found = credentials.find_secrets(docs, RATIOS)
        row = found.select(F.size("secrets").alias("n"), F.length(credentials.masked(F.col("text"), F.col("secrets"))).alias("left")).first()
        assert (row["n"], row["left"]) == (lines, 9 * lines - 1)
        return time.monotonic() - begin

    seconds(1000)
    short, long = seconds(10_000), seconds(100_000)
    assert long < 40 * max(short, 0.5)
