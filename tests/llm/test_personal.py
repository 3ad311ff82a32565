"""Personal data by the rules as plainly written, and by the classifier."""

from __future__ import annotations

import random
import re
import time

from pyspark.sql import functions as F

from cutwatch.llm import personal
from cutwatch.llm.stored import Store

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def plain_spans(text: str) -> list:
    """The rules as patterns, which take long on some texts."""
    found = []
    for kind, pattern in PLAIN.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            right = {
                "email": True,
                "ip": all(int(part) <= 255 for part in match[0].split(".")) if kind == "ip" else None,
                "card": 16 <= len(digits) <= 19 and luhn(digits),
                "phone": 8 <= len(digits) <= 15,
            }
            if right[kind]:
                found.append((kind, *match.span()))
    return found


def test_rules_equal_their_patterns():
    draw = random.Random(11)
    parts = ["a", "é", "@", ".", "-", " ", "+", "(", ")", "1", "25", "255", "300", "_", "x.y", "ab@c.de", "4111111111111111", "10.0.0.1", "+1 (555) 010-2030"]
    for _ in range(20_000):
        text = "".join(draw.choice(parts) for _ in range(draw.choice([2, 5, 12, 40])))
        assert personal.rule_spans(text) == plain_spans(text)


def test_long_texts_take_linear_time():
    start = time.process_time()
    for part in ("a", "1", "1.", "1 ", "a@", "+1", "a@b.c", "(at)"):
        personal.added_spans(part * 500_000, personal.rule_spans(part * 500_000), personal.np.zeros(personal.BUCKETS + 1))
    assert time.process_time() - start < 60


def card(draw: random.Random) -> str:
    """A made-up card number with a right checksum."""
    digits = "4" + "".join(draw.choice("0123456789") for _ in range(14))
    return next(digits + last for last in "0123456789" if luhn(digits + last))


def test_classifier_finds_what_numbers_in_a_row_hide(spark):
    draw = random.Random(12)
    # All names and numbers here are made up for the test.
    phone = lambda: f"+1 (555) {draw.randrange(100, 999)}-{draw.randrange(1000, 9999)}"
    other = lambda: next(n for n in iter(lambda: str(draw.randrange(7 * 10**15, 8 * 10**15)), "") if not luhn(n))
    rows = [f"call {phone()} or pay by {card(draw)} and {other()} now" for _ in range(400)]
    first, second = card(draw), card(draw)
    rows += [f"é {first} {second} end"] + ["write ana.li(at)mail.example(dot)com today"] * 30 + ["plain words, 12 of them, version 1.2", None, ""]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    odds = personal.train(Store(spark, "test"), docs)
    found = docs.select("doc_id", personal.listed(personal.find_personal_data(spark, odds, F.col("text"))).alias("spans"))
    spans = {row["doc_id"]: row["spans"] for row in found.collect()}
    assert spans[400] == "card:2:18,card:19:35"
    assert {spans[k] for k in range(401, 431)} == {"email:6:36"}
    assert [spans[k] for k in (431, 432, 433)] == ["", "", ""]
    assert all(spans[k] == "card:33:49,phone:5:22" for k in range(400))


def test_reliable_labelers_outvote_a_random_one():
    draw = random.Random(13)
    counts = personal.np.zeros(3**5)
    for _ in range(5000):
        real = draw.random() < 0.3
        right = [real if draw.random() < 0.9 else not real for _ in range(4)] + [draw.random() < 0.5]
        counts[personal.pattern_number("email", tuple(1 if vote else -1 for vote in right))] += 1
    chance = personal.chances(counts)
    assert chance[personal.pattern_number("email", (1, 1, 1, 1, -1))] > 0.95
    assert chance[personal.pattern_number("email", (-1, -1, -1, -1, 1))] < 0.05
