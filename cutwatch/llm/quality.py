"""Quality rules: shape of the text, and its likeness to trusted text.

Fixed rules reject texts that are short or repeat themselves. The others are
judged by an n-gram log-likelihood ratio between two multinomials, one of all
trusted documents and one of the whole corpus: its mean over all n-grams of a
text must reach a threshold. Every document of equal text gets the same verdict.

The multinomials have an entry for each n-gram from a fixed share of the corpus
on, and one for all rarer n-grams together. So the table is bounded, and what an
entry stands for does not change as the corpus grows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cutwatch.llm.batches import Words, by_piece, in_document, pieces, sum_by_document, text_bytes, windows
from cutwatch.llm.stored import Store

SYMBOLS = b"#*$%&|<>"
FEWEST_WORDS = 50
MOST_REPEATED_PERCENT = 50
#: Share of the corpus from which on an n-gram has an entry of its own.
FREQUENT = 2e-6
#: N-grams that are counted together in search of frequent ones, and the bytes of text that have about as many.
COUNTED_AT_ONCE, PART_BYTES = 1 << 22, 16 << 20
#: Occurrences as in the corpus that are added to what trusted text shows: a share of those expected, and a number.
PRIOR_SHARE, PRIOR_COUNT = 0.1, 5
#: Mean log-likelihood ratio that a text must reach.
THRESHOLD = -0.2

RESULT = pa.struct(
    [(name, pa.int64()) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [("base_failed", pa.bool_()), ("ratio", pa.float64()), ("kept", pa.bool_())]
)


@dataclass(frozen=True)
class Likeness:
    """``ratios`` of the sorted hashes ``ngrams``; the last one is that of all other n-grams."""

    ngrams: np.ndarray
    ratios: np.ndarray


def hashed_ngrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and pairs of words, and the word where each begins."""
    hashes = words.hashes()
    pairs, start = windows(hashes, words.offsets, 2)
    return np.concatenate([hashes, pairs]).view(np.int64), np.concatenate([np.arange(len(hashes)), start])


def entries(ngrams: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Place of each hash of ``found`` in the sorted ``ngrams``; their number for a hash that is not there."""
    if not len(ngrams):
        return np.zeros(len(found), np.int64)
    place = np.minimum(np.searchsorted(ngrams, found), len(ngrams) - 1)
    return np.where(ngrams[place] == found, place, len(ngrams))


def frequent_ngrams(store: Store, texts: DataFrame) -> np.ndarray:
    """Sorted hashes that include every n-gram with a share of ``FREQUENT`` of the single text column.

    Each part of the corpus reports the n-grams that reach half that share in
    it. What goes unreported is less than half the share in all, so a frequent
    n-gram has at least the other half in the reports, and at most
    ``2 / FREQUENT`` n-grams have that much.
    """

    def report(found: list[np.ndarray]) -> pa.RecordBatch:
        ngrams, counts = np.unique(np.concatenate(found), return_counts=True)
        total = int(counts.sum())
        often = counts >= ceil(total * FREQUENT / 2)
        return pa.RecordBatch.from_arrays(
            [pa.array([*ngrams[often].tolist(), None], pa.int64()), pa.array(np.append(counts[often], total))], ["ngram", "n"]
        )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for batch in batches:
            for piece in pieces(batch.column(0)):
                found.append(hashed_ngrams(Words(*text_bytes(piece)))[0])
                held += len(found[-1])
                if held >= 2 * COUNTED_AT_ONCE:
                    half = len(found) // 2 or 1
                    yield report(found[:half])
                    found = found[half:]
                    held = sum(map(len, found))
        if held:
            yield report(found)

    # In a small part every n-gram has a large share, so small partitions are read together.
    size = texts.agg(F.coalesce(F.sum(F.octet_length(texts.columns[0])), F.lit(0))).first()[0]
    parts = texts.coalesce(max(1, ceil(size / PART_BYTES)))
    # The row without an n-gram has the number of all.
    reports = store.keep(parts.mapInArrow(search, "ngram long, n long").groupBy("ngram").agg(F.sum("n").alias("n")), "ngrams")
    total = reports.where("ngram is null").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    often = reports.where(F.col("ngram").isNotNull() & (F.col("n") >= total * FREQUENT / 2)).select("ngram").toPandas()
    return np.sort(often["ngram"].to_numpy(np.int64))


def ngram_counts(texts: DataFrame, ngrams: np.ndarray) -> np.ndarray:
    """How often each of the sorted ``ngrams``, and last any other, occurs in the single text column of ``texts``."""
    shared = texts.sparkSession.sparkContext.broadcast(ngrams)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value) + 1, np.int64)
        for batch in batches:
            for piece in pieces(batch.column(0)):
                found = hashed_ngrams(Words(*text_bytes(piece)))[0]
                total += np.bincount(entries(shared.value, found), minlength=len(total))
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], ["entry", "n"])

    rows = texts.mapInArrow(count, "entry long, n long").groupBy("entry").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(len(ngrams) + 1)
    counts[rows["entry"]] = rows["n"]
    return counts


def train(store: Store, docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Likeness:
    """Log-likelihood ratio, trusted to corpus, of n-grams.

    ``trusted`` has the ids of trusted documents. All of them make the trusted
    multinomial, and every document the one of the corpus. Trusted counts are
    smoothed towards those expected from the corpus, so an n-gram that trusted
    text could have missed by chance has a ratio near 0, and no ratio is below
    a bound; without trusted text all ratios are 0.
    """
    texts = docs.select(text_col)
    ngrams = frequent_ngrams(store, texts)
    corpus = ngram_counts(texts, ngrams)
    own = corpus[:-1] >= FREQUENT * corpus.sum()
    ngrams, corpus = ngrams[own], np.append(corpus[:-1][own], corpus[-1] + corpus[:-1][~own].sum())
    # Hashing the ids spares sorting the texts.
    chosen = docs.join(trusted.select(id_col).hint("shuffle_hash"), id_col, "left_semi")
    target = ngram_counts(chosen.select(text_col), ngrams)
    expected = corpus * (target.sum() / max(corpus.sum(), 1))
    return Likeness(ngrams, np.log((target + PRIOR_SHARE * expected + PRIOR_COUNT) / ((1 + PRIOR_SHARE) * expected + PRIOR_COUNT)))


def judge_texts(texts: pa.Array, likeness: Likeness, threshold: float) -> pa.Array:
    """The measures and the verdict of each text."""
    buffer, bounds = text_bytes(texts)
    words = Words(buffer, bounds)
    n_words = np.diff(words.offsets)
    first_byte = (buffer & 0xC0) != 0x80
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True

    lines = Words(buffer, bounds, b"\n")
    written = np.add.reduceat(words.inside, lines.start, dtype=np.int64) > 0 if len(lines.start) else np.zeros(0, bool)
    start = np.flatnonzero(written)
    keys = in_document(lines.hashes()[start], start, lines.offsets)
    again = np.ones(len(keys), bool)
    again[np.unique(keys, return_index=True)[1]] = False
    line_offsets = np.searchsorted(start, lines.offsets)

    keys, start = windows(words.hashes(), words.offsets, 3)
    _, number, counts = np.unique(in_document(keys, start, words.offsets), return_inverse=True, return_counts=True)
    twice = start[counts[number] > 1]
    repeated = np.zeros(len(words.start), bool)
    for k in range(3):
        repeated[twice + k] = True
    n_repeated = sum_by_document(repeated, words.offsets)

    ngrams, start = hashed_ngrams(words)
    owner = np.searchsorted(words.offsets, start, side="right") - 1
    total = np.bincount(owner, likeness.ratios[entries(likeness.ngrams, ngrams)], len(texts))
    ratio = total / np.maximum(np.bincount(owner, minlength=len(texts)), 1)
    failed = (n_words < FEWEST_WORDS) | (100 * n_repeated > MOST_REPEATED_PERCENT * n_words)
    columns = [
        n_words,
        sum_by_document(first_byte & words.inside, bounds),
        sum_by_document(symbol[buffer], bounds),
        sum_by_document(again, line_offsets),
        n_repeated,
        failed,
        ratio,
        ~failed & (ratio >= threshold),
    ]
    return pa.StructArray.from_arrays([pa.array(column) for column in columns], fields=list(RESULT))


def judge(spark: SparkSession, likeness: Likeness, text: Column, threshold: float = THRESHOLD) -> Column:
    """Struct of measures and verdict of ``text``.

    Fields: n_words; word_chars, the characters in words; n_symbols;
    n_dup_lines, lines with a word that equal an earlier line; n_repeat_words,
    words in three-word windows that occur twice or more; base_failed, the
    verdict of the fixed rules; ratio, the mean log-likelihood ratio; kept.
    Null counts as an empty text, which has no words and fails.
    """
    shared = spark.sparkContext.broadcast(likeness)

    @F.arrow_udf(
        "struct<n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint, n_repeat_words: bigint,"
        " base_failed: boolean, ratio: double, kept: boolean>"
    )
    def judged(texts: pa.Array) -> pa.Array:
        return by_piece(lambda piece: judge_texts(piece, shared.value, threshold), texts, RESULT)

    return judged(text)
