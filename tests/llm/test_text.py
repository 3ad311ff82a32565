"""Text operators against plain versions of what they compute."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from cutwatch.llm import bpe, licenses, quality, toxicity
from cutwatch.llm.language import ORDERS, bucket_of, hashed_ngrams

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts(seed: int, n: int) -> list[str]:
    """Random texts of many scripts, with repeats, blanks and symbols."""
    draw = random.Random(seed)
    parts = ["ab", "aaa  ", "the rain ", "éü日本", "\n \t", "0123 ", "!?.<|", "\U0001f600", "a b c ", "\n\n"]
    return ["".join(draw.choice(parts) for _ in range(draw.choice([0, 1, 3, 10, 60, 400]))) for _ in range(n)]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.default_vocabulary()


def test_encoding_equals_tiktoken_and_decodes_back(vocabulary):
    reference = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    encoder = bpe.Encoder(vocabulary)
    rows = [*texts(1, 400), "a" * 30_000, "the" * 5000, " " * 1000]
    for text, ids in zip(rows, bpe.encoded(encoder, pa.array(rows))):
        assert ids.tolist() == reference.encode_ordinary(text)
        assert vocabulary.decode(ids).tobytes() == text.encode()


def test_forgotten_matches_are_encoded_again(vocabulary, monkeypatch):
    monkeypatch.setattr(bpe, "MATCHES_KEPT", 3)
    encoder = bpe.Encoder(vocabulary)
    first = encoder.encode(["one two three four five"])[0].tolist()
    assert encoder.encode(["one two three four five"])[0].tolist() == first


def test_quality_measures(spark):
    rows = [*texts(2, 300), "same line\n" * 3 + "other", "a b c d a b c"]
    judged = quality.judge_texts(pa.array(rows), quality.Likeness(np.zeros(0, np.int64), np.zeros(1)), 0.0).to_pylist()
    for text, found in zip(rows, judged):
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = list(zip(words, words[1:], words[2:]))
        counts = Counter(windows)
        repeated = {k + i for k, window in enumerate(windows) if counts[window] > 1 for i in range(3)}
        assert found["n_words"] == len(words)
        assert found["word_chars"] == sum(map(len, words))
        assert found["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert found["n_dup_lines"] == len(lines) - len(set(lines))
        assert found["n_repeat_words"] == len(repeated)
        assert found["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words))


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        ("MIT", ({"mit"}, True)),
        ("MIT OR GPL-3.0-only", ({"mit", "gpl"}, True)),
        ("MIT AND GPL-3.0-only", ({"mit", "gpl"}, False)),
        ("(MIT OR Apache-2.0) AND LGPL-2.1 OR BSD-3-Clause", ({"mit", "apache", "lgpl", "bsd"}, True)),
        ("GPL-2.0-only WITH Classpath-exception-2.0 OR MIT */", ({"gpl", "mit"}, True)),
        ("MIT OR", ({"mit"}, True)),
        ("((MIT", ({"mit"}, True)),
        (") or", None),
        ("", None),
    ],
)
def test_licence_expressions(expression, expected):
    assert licenses.evaluate(expression) == expected


def test_licence_places():
    found = licenses.scan("Mit-License, MIT LICENSE! summit license\nSPDX-License-Identifier: Apache-2.0 OR MPL-2.0\n")
    assert (found["n_base"], found["first_word"], found["last_word"]) == (2, 0, 2)
    assert (found["base_labels"], found["labels"], found["permissive"]) == (["mit"], ["apache", "mit", "mpl"], True)


def test_hidden_words_are_restored(spark):
    corpus = spark.createDataFrame([("the idiot said stupid things to a loser and other trash",)] * 5, "text string")
    model = toxicity.character_model(corpus)
    # Deliberately corrupted words, made up for the test.
    hidden = "An 1d10t, s t u p i d; l.o.s.e.r looooser tra5h! 12345 22.5"
    assert model.restored(hidden) == "an idiot stupid loser loser trash"


def test_one_bucket_for_arrays_and_single_ngrams():
    buckets, _, _ = hashed_ngrams(pa.array(["añ b"]))
    for n, found in zip(ORDERS, buckets):
        assert found[: 4 - n + 1].tolist() == [bucket_of("añ b"[k : k + n]) for k in range(4 - n + 1)]
