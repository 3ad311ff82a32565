"""Finding personal data: e-mail and network addresses, card and phone numbers.

Fixed rules find most of it. They take the longest match, so that two numbers
in a row can hide each other, and know no addresses written with ``(at)``. A
wider search therefore proposes further strings, which a classifier judges.

Nobody has labelled these strings. Instead several labelers vote on each, or
abstain: its form, its checksum or range, lists of known prefixes and endings,
the words before it, and what it touches. Expectation-maximisation finds from
their agreements how reliable each labeler is, and so how likely each pattern of
votes means personal data. With that as its target, a naive Bayes classifier
learns from every proposed string of every text: its votes, shape and
surroundings. Patterns are such that the work is linear in a text's length.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from itertools import product
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cutwatch.llm.stored import Store

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Digits before a run of digits were part of the same attempt, which failed.
QUAD = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
DIGITS = re.compile(r"[0-9]++(?:[\x20-][0-9]++)*+")
DIALLED = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Strings that the classifier judges where no rule has found them.
PROPOSED = {
    "ip": re.compile(r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9])"),
    "card": re.compile(r"(?<![0-9])(?:[0-9]{4}([\x20-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{4}([\x20-]?)[0-9]{6}\2[0-9]{5})(?![0-9])"),
    "phone": re.compile(r"(?<![0-9])(?:\+[0-9]{1,3}[\x20.-]?)?(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9])"),
}
AT = re.compile(r"\x20?[\[(]at[\])]\x20?", re.IGNORECASE)
LOCAL_BEFORE = re.compile(r"[A-Za-z0-9._%+-]{1,64}\Z")
HOST_AFTER = re.compile(r"[A-Za-z0-9-]{1,63}(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[A-Za-z0-9-]{1,63}){1,5}", re.IGNORECASE)

#: Endings of mail hosts, first digits of payment cards, calling codes, and first parts that no host on the net has.
ENDINGS = frozenset("com org net edu gov info biz io co us uk de fr es it nl pt br ca au jp cn in ru ch at be se no dk fi pl".split())
ISSUERS = ("34", "35", "37", "4", "51", "52", "53", "54", "55", "6011", "62", "65", "22", "23", "24", "25", "26", "27")
CALLING_CODES = frozenset("1 7 20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 54 55 56 57 61 62 64 65 81 82 86 90 91 351 353 358".split())
UNROUTED = frozenset({0, 127, *range(240, 256)})
#: Words before a string that speak for or against personal data.
FOR = {
    "email": frozenset("mail email e-mail contact write correo".split()),
    "ip": frozenset("ip host address server client login".split()),
    "card": frozenset("card visa credit debit mastercard amex tarjeta carte karte".split()),
    "phone": frozenset("phone tel call mobile fax cell telephone tlf teléfono".split()),
}
AGAINST = frozenset("version release build order invoice isbn issn serial section figure article hash commit id no nr".split())

LABELERS = ("form", "check", "list", "words", "touching")
#: Yes, no and abstained.
VOTES = (1, -1, 0)
#: Chance of each vote on personal data that a labeler is taken to have at first, and how many strings that is worth.
ASSUMED, ASSUMED_STRINGS = (0.6, 0.1, 0.3), 10.0
EM_ROUNDS = 100
BUCKETS = 1 << 14
#: Chance from which on a proposed string counts as personal data.
THRESHOLD = 0.9
WORD = re.compile(r"[^\W\d_][\w-]*")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the checksum of the others."""
    twice = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in twice)) % 10 == 0


def only_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def rule_spans(text: str) -> list[Span]:
    """Spans of the fixed rules: of each kind the leftmost matches that do not overlap, without those that fail the kind's check."""
    found, done = [], 0
    for host in HOST.finditer(text):
        start = host.start()
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < host.start():
            done = host.end()
            found.append(("email", start, done))
    found += [("ip", *m.span()) for m in QUAD.finditer(text) if all(len(part.lstrip("0")) < 4 and int(part) < 256 for part in m[0].split("."))]
    for match in DIGITS.finditer(text):
        if match.end() - match.start() >= 16:
            digits = only_digits(match[0])
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(("card", *match.span()))
    return found + [("phone", *m.span()) for m in DIALLED.finditer(text) if 8 <= len(only_digits(m[0])) <= 15]


def proposed_spans(text: str) -> Iterator[Span]:
    """Spans of the wider search."""
    for at in AT.finditer(text):
        local, host = LOCAL_BEFORE.search(text[max(at.start() - 64, 0) : at.start()]), HOST_AFTER.match(text, at.end())
        if local and host:
            yield "email", at.start() - len(local[0]), host.end()
    for kind, pattern in PROPOSED.items():
        for match in pattern.finditer(text):
            yield kind, *match.span()


def votes(kind: str, text: str, start: int, end: int) -> tuple[int, ...]:
    """Each labeler's vote on a span: 1 for personal data, -1 against it, 0 for neither."""
    found = text[start:end]
    digits = only_digits(found)
    before = [word.lower() for word in WORD.findall(text[max(start - 40, 0) : start])][-4:]
    if kind == "email":
        ending = re.split(r"[^A-Za-z0-9]+", found.rstrip(")]"))[-1].lower()
        form = 1 if ending.isalpha() else -1
        check = 1 if len(ending) >= 2 else -1
        known = 1 if ending in ENDINGS else 0
    elif kind == "ip":
        parts = found.split(".")
        form = -1 if any(len(part) > 1 and part[0] == "0" for part in parts) else 0
        check = 1 if all(len(part.lstrip("0")) < 4 and int(part) < 256 for part in parts) else -1
        known = -1 if len(parts[0]) > 3 or int(parts[0]) in UNROUTED else 0
    elif kind == "card":
        form = 1 if re.fullmatch(r"[0-9]{4}([\x20-])(?:[0-9]{4}\1){2}[0-9]{4}", found) else 0
        check = 1 if passes_luhn(digits) else -1
        known = 1 if digits.startswith(ISSUERS) else -1
    else:
        form = 1 if "(" in found or found[0] == "+" else 0
        check = 1 if 8 <= len(digits) <= 15 else 0
        code = re.match(r"\+([0-9]{1,3})", found)
        known = 0 if not code else 1 if any(code[1][:n] in CALLING_CODES for n in (1, 2, 3)) else -1
    words = 1 if FOR[kind].intersection(before) else -1 if AGAINST.intersection(before) else 0
    around = text[max(start - 1, 0) : start] + text[end : end + 1]
    touching = -1 if any(c.isalnum() or c in "_/=#" for c in around) else 1
    return form, check, known, words, touching


def pattern_number(kind: str, given: tuple[int, ...]) -> int:
    """Place of a pattern of votes among all patterns of all kinds."""
    number = KINDS.index(kind)
    for vote in given:
        number = number * len(VOTES) + VOTES.index(vote)
    return number


def features(kind: str, text: str, start: int, end: int, given: tuple[int, ...]) -> list[int]:
    """Buckets of what the classifier looks at."""
    shape = re.sub("[0-9]+", lambda m: f"<{len(m[0])}>", re.sub("[A-Za-z]+", "a", text[start:end]))
    before, after = WORD.findall(text[max(start - 30, 0) : start])[-1:], WORD.findall(text[end : end + 30])[:1]
    seen = [f"{name}={vote}" for name, vote in zip(LABELERS, given)]
    seen += [f"shape={shape}", f"left={text[max(start - 1, 0) : start]}", f"right={text[end : end + 1]}", f"before={before}", f"after={after}"]
    return [zlib.crc32(f"{kind} {each}".encode()) % BUCKETS for each in seen]


def judged_strings(text: Column) -> Column:
    """Votes and features of every string of ``text`` that the rules or the wider search find."""
    kind = pa.list_(pa.struct([("votes", pa.int32()), ("features", pa.list_(pa.int32()))]))

    def described(text: str) -> list[dict]:
        spans = sorted({*rule_spans(text), *proposed_spans(text)})
        given = [votes(*span[:1], text, *span[1:]) for span in spans]
        return [{"votes": pattern_number(s[0], v), "features": features(s[0], text, *s[1:], v)} for s, v in zip(spans, given)]

    @F.arrow_udf("array<struct<votes: int, features: array<int>>>")
    def strings(texts: pa.Array) -> pa.Array:
        return pa.array([described(text.as_py() or "") for text in texts], kind)

    # Otherwise a filter on the result would run the function a second time.
    return strings.asNondeterministic()(text)


def chances(counts: np.ndarray) -> np.ndarray:
    """For each pattern of votes on one kind the chance of personal data, by expectation-maximisation.

    ``counts`` has one number for each pattern. The labelers are taken to vote
    independently of each other once it is known what a string is.
    """
    patterns = np.array(list(product(range(len(VOTES)), repeat=len(LABELERS))))
    yes, no, none = ASSUMED
    prior = np.array([[yes, no, none], [no, yes, none]])  # given personal data, given other strings
    reliability = np.repeat(prior[:, None], len(LABELERS), axis=1)
    share = np.array([0.5, 0.5])
    for _ in range(EM_ROUNDS):
        joint = share * np.prod(reliability[:, np.arange(len(LABELERS)), patterns], axis=2).T
        posterior = joint / joint.sum(axis=1, keepdims=True)
        weight = posterior * counts[:, None]
        share = (weight.sum(axis=0) + ASSUMED_STRINGS / 2) / (counts.sum() + ASSUMED_STRINGS)
        for vote in range(len(VOTES)):
            cast = weight.T @ (patterns == vote)
            reliability[:, :, vote] = (cast + ASSUMED_STRINGS * prior[:, None, vote]) / (weight.sum(axis=0)[:, None] + ASSUMED_STRINGS)
    return posterior[:, 0]


def train(store: Store, docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """The classifier: log odds of every bucket, and at the end those of any string.

    It learns from all strings of all ``docs``. Without any, all odds are even.
    """
    found = docs.select(F.inline(judged_strings(F.col(text_col))))
    found = store.keep(found, "strings")
    size = len(VOTES) ** len(LABELERS)
    counts = np.zeros(len(KINDS) * size)
    for row in found.groupBy("votes").count().collect():  # at most one row for each pattern
        counts[row["votes"]] = row["count"]
    # Whole thousandths, so that sums do not depend on their order.
    sure = np.concatenate([chances(part) for part in counts.reshape(-1, size)])
    table = F.split(F.lit(",".join(str(round(1000 * chance)) for chance in sure)), ",").cast("array<bigint>")
    seen = found.select(F.get(table, F.col("votes")).alias("sure"), F.explode("features").alias("bucket"))
    sums = seen.groupBy("bucket").agg(F.sum("sure").alias("yes"), F.sum(1000 - F.col("sure")).alias("no")).toPandas()

    strings = np.array([counts @ sure, counts @ (1 - sure)]) + 1
    held = np.zeros((BUCKETS, 2))
    held[sums["bucket"].to_numpy(np.int64)] = sums[["yes", "no"]].to_numpy(np.float64) / 1000
    # A bucket leans on even odds as if by one string of either sort.
    odds = np.log((held[:, 0] + 1) / (strings[0] + 1)) - np.log((held[:, 1] + 1) / (strings[1] + 1))
    odds[held.sum(axis=1) == 0] = 0
    return np.append(odds, log(strings[0] / strings[1]))


def added_spans(text: str, ruled: list[Span], odds: np.ndarray) -> list[Span]:
    """Proposed spans that the classifier takes for personal data and that overlap neither a rule's span nor each other."""
    taken, edges = [], []
    for _, start, end in sorted(ruled, key=lambda span: span[1:]):
        if edges and start < edges[-1]:
            edges[-1] = max(edges[-1], end)
        else:
            edges += [start, end]
    last = 0
    for kind, start, end in sorted(proposed_spans(text), key=lambda span: span[1:]):
        place = bisect_left(edges, start + 1)
        free = place % 2 == 0 and (place == len(edges) or edges[place] >= end)
        if free and start >= last:
            seen = features(kind, text, start, end, votes(kind, text, start, end))
            if odds[seen].sum() + odds[-1] > log(THRESHOLD / (1 - THRESHOLD)):
                taken.append((kind, start, end))
                last = end
    return taken


def find_personal_data(spark: SparkSession, odds: np.ndarray, text: Column) -> Column:
    """All spans of a text, in code points, by kind in the order of ``KINDS``, then start.

    ``ruled`` tells those of the fixed rules from those that the classifier
    ``odds`` adds. A null text counts as empty and has none.
    """
    shared = spark.sparkContext.broadcast(odds)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("ruled", pa.bool_())]))

    def found(text: str) -> list[dict]:
        ruled = rule_spans(text)
        both = [(*span, True) for span in ruled] + [(*span, False) for span in added_spans(text, ruled, shared.value)]
        both.sort(key=lambda span: (KINDS.index(span[0]), span[1]))
        return [dict(zip(("kind", "start", "end", "ruled"), span)) for span in both]

    @F.arrow_udf("array<struct<kind: string, start: bigint, end: bigint, ruled: boolean>>")
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array([found(text.as_py() or "") for text in texts], kind)

    return spans(text)


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
