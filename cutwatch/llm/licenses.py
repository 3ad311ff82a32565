"""Finding licences in text.

One Aho-Corasick automaton finds notice phrases and licence tags in the words
of a text. The expression after a tag, such as ``(MIT OR Apache-2.0) AND
GPL-2.0-only WITH Classpath-exception-2.0``, is brought into postfix order by
the shunting-yard algorithm and evaluated: which licences it names, and whether
it can be met with permissive licences alone.
"""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Phrases that always count, with their labels.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Further notices.
NOTICES = {
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit",
    "mozilla public license": "mpl",
    "creative commons": "cc",
    "licensed under cc by": "cc",
    "released into the public domain": "public-domain",
    "all rights reserved": "reserved",
}
TAG = "spdx license identifier"
TAGGED = re.compile(r"spdx-license-identifier\s*:[ \t]*([^\r\n]*)", re.IGNORECASE)
#: Families by the start of a licence's identifier, and those that ask for little more than credit.
FAMILIES = ("mit", "apache", "bsd", "isc", "gpl", "lgpl", "agpl", "mpl", "cc", "unlicense")
PERMISSIVE = {"mit", "apache", "bsd", "isc", "unlicense"}

WORD_BYTES = {*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)}
TO_WORDS = bytes((byte + 32 if 65 <= byte <= 90 else byte) if byte in WORD_BYTES else 32 for byte in range(256))

RESULT = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_base", pa.int64()),
        ("first_word", pa.int64()),
        ("last_word", pa.int64()),
        ("base_labels", pa.list_(pa.string())),
        ("labels", pa.list_(pa.string())),
        ("permissive", pa.bool_()),
        ("score", pa.float64()),
    ]
)


@cache
def automaton() -> ahocorasick.Automaton:
    """Finds all phrases, each between blanks."""
    built = ahocorasick.Automaton()
    for phrase in (*BASE_PHRASES, *NOTICES, TAG):
        built.add_word(f" {phrase} ", phrase)
    built.make_automaton()
    return built


def postfix(expression: str) -> list[str]:
    """Licence names and operators of an expression in postfix order.

    ``with`` binds closer than ``and``, and that closer than ``or``. The
    expression ends where its grammar does; unbalanced parentheses are ignored.
    """
    binds = {"or": 1, "and": 2, "with": 3}
    out: list[str] = []
    waiting: list[str] = []
    operand_next = True
    for token in re.findall(r"[()]|[^\s()]+", expression.lower()):
        if token == "(" and operand_next:
            waiting.append(token)
        elif token == ")" and not operand_next:
            while waiting and waiting[-1] != "(":
                out.append(waiting.pop())
            if waiting:
                waiting.pop()
        elif token in binds and not operand_next:
            while waiting and binds.get(waiting[-1], 0) >= binds[token]:
                out.append(waiting.pop())
            waiting.append(token)
            operand_next = True
        elif operand_next and token not in binds and re.fullmatch(r"[a-z0-9][a-z0-9.+-]*", token):
            out.append(token)
            operand_next = False
        else:
            break
    if operand_next and waiting and waiting[-1] in binds:
        waiting.pop()
    return out + [token for token in reversed(waiting) if token != "("]


def family(licence: str) -> str:
    """The family of a licence identifier, or the identifier itself."""
    return next((name for name in FAMILIES if re.match(rf"{name}(?![a-z])", licence)), licence)


def evaluate(expression: str) -> tuple[set[str], bool] | None:
    """Licence families that an expression names, and whether permissive ones are enough; None if it names none."""
    values: list[tuple[set[str], bool]] = []
    for token in postfix(expression):
        if token in ("or", "and", "with"):
            (right, also), (left, one) = values.pop(), values.pop()
            # An exception only widens what its licence allows.
            values.append((left, one) if token == "with" else (left | right, one or also if token == "or" else one and also))
        else:
            values.append(({family(token)}, family(token) in PERMISSIVE))
    return values[-1] if values else None


def scan(text: str) -> dict:
    """What one text says about its licence."""
    words = text.encode().translate(TO_WORDS).split()
    line = f" {b' '.join(words).decode('latin-1')} "
    places, base, labels, allowed, tagged = [], set(), set(), [], False
    counted = blanks = 0  # blanks up to the last base phrase
    for end, phrase in automaton().iter(line):
        if phrase == TAG:
            tagged = True
            continue
        label = BASE_PHRASES.get(phrase)
        if label:
            start = end - len(phrase)
            blanks += line.count(" ", counted, start) if start >= counted else -line.count(" ", start, counted)
            counted = start
            places.append(blanks - 1)
            base.add(label)
        label = label or NOTICES[phrase]
        labels.add(label)
        allowed.append(label in PERMISSIVE)
    for found in map(evaluate, TAGGED.findall(text)) if tagged else ():
        if found:
            labels |= found[0]
            allowed.append(found[1])
    return {
        "n_words": len(words),
        "n_base": len(places),
        "first_word": min(places, default=None),
        "last_word": max(places, default=None),
        "base_labels": sorted(base),
        "labels": sorted(labels),
        "permissive": all(allowed) if allowed else None,
        "score": 1 - 0.5 ** len(allowed),
    }


def find_licences(text: Column) -> Column:
    """Struct of the licences that ``text`` names.

    Fields: n_words; n_base, the places where a base phrase stands, and the
    first and last of them, counted in words from 0; base_labels; labels, with
    those of further notices and of tags; permissive, whether all that was
    found allows use for little more than credit, null if nothing was found;
    score, which is 0 without a finding and nears 1 with their number. Null
    counts as an empty text.
    """

    @F.arrow_udf(
        "struct<n_words: bigint, n_base: bigint, first_word: bigint, last_word: bigint, base_labels: array<string>,"
        " labels: array<string>, permissive: boolean, score: double>"
    )
    def scanned(texts: pa.Array) -> pa.Array:
        return pa.array([scan(each.as_py() or "") for each in texts], RESULT)

    return scanned(text)
