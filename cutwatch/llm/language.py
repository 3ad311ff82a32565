"""Language identification with multinomial naive Bayes over hashed character n-grams.

Texts are lower-cased and every run of other characters than letters reads as
a blank. Counts of hashed 1-, 2- and 3-grams per language come from a bounded
random sample of labelled rows; the resulting log-probability matrix is a few
hundred kilobytes and travels to the tasks as a broadcast variable. Scoring
looks up every n-gram of a text in the matrix and adds up, in numpy.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cutwatch.llm.batches import by_piece, pieces, sum_by_document, text_bytes

UNDETERMINED = "und"
BUCKET_BITS = 15
ORDERS = (1, 2, 3)
RESULT = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])


@dataclass(frozen=True)
class LanguageModel:
    """``weights[language, bucket]`` are log-probabilities; the last bucket, for no n-gram, is 0."""

    languages: list[str]
    weights: np.ndarray


@cache
def _letters() -> np.ndarray:
    """For each code point whether it is a letter."""
    return np.fromiter((unicodedata.category(chr(c))[0] == "L" for c in range(0x110000)), bool, 0x110000)


def bucket_of(characters: str, bits: int = BUCKET_BITS) -> int:
    """Bucket of one n-gram of letters and blanks, the same as :func:`hashed_ngrams` gives it."""
    key = 0
    for character in characters:
        key = (key * 0x01000193 & 0xFFFFFFFF) ^ ord(character)
    return ((key ^ key >> 15) * 0x9E3779B1 + len(characters) * 0x2545F491 & 0xFFFFFFFF) >> 32 - bits


def hashed_ngrams(texts: pa.Array, bits: int = BUCKET_BITS) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Buckets of the n-grams starting at each character, one array per order;
    the documents' character offsets; whether each document has a letter."""
    buffer, bounds = text_bytes(texts)
    first = np.concatenate([[0], np.cumsum((buffer & 0xC0) != 0x80)])
    offsets = first[bounds]
    codes = np.frombuffer(buffer.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    letter = _letters()[codes]
    codes = np.where(letter, codes, np.uint32(32))
    grams = []
    with np.errstate(over="ignore"):
        key = np.zeros(len(codes), np.uint32)
        for n in range(1, max(ORDERS) + 1):
            key = key[: len(codes) - n + 1] * np.uint32(0x01000193) ^ codes[n - 1 :] if len(codes) >= n else key[:0]
            if n in ORDERS:
                spread = (key ^ (key >> np.uint32(15))) * np.uint32(0x9E3779B1) + np.uint32(n * 0x2545F491)
                bucket = np.full(len(codes), 1 << bits, np.uint32)
                bucket[: len(key)] = spread >> np.uint32(32 - bits)
                for back in range(1, n):  # n-grams that would run into the next document
                    bucket[offsets[1:][np.diff(offsets) >= back] - back] = 1 << bits
                grams.append(bucket)
    return grams, offsets, sum_by_document(letter, offsets) > 0


def training_sample(labelled: DataFrame, id_col: str, lang_col: str, rows_per_language: int) -> DataFrame:
    """About ``rows_per_language`` rows of each language, chosen by a hash of their id."""
    sizes = labelled.groupBy(lang_col).agg(F.count(F.lit(1)).alias("_rows"))
    share = F.pmod(F.xxhash64(F.lit("language sample"), id_col), F.lit(1 << 30)) / F.lit(float(1 << 30))
    # The model has a row for each language, so their number is small enough to broadcast too.
    return labelled.join(F.broadcast(sizes), lang_col).where(share * F.col("_rows") < rows_per_language)


def train(
    labelled: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    id_col: str = "doc_id",
    rows_per_language: int = 2000,
) -> LanguageModel:
    """Fit the model on rows with a language; rows without one are ignored.

    Parameters
    ----------
    rows_per_language:
        Bound of the random training sample of each language. The model's
        size depends only on the number of languages.
    """
    known = labelled.where(F.col(lang_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.lower(text_col).alias("text")
    )
    sample = training_sample(known, "id", "lang", rows_per_language).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang")
            for lang in langs.unique().to_pylist():
                total = np.zeros((1 << BUCKET_BITS) + 1, np.int64)
                for piece in pieces(batch.column("text").filter(pa.compute.equal(langs, lang))):
                    for bucket in hashed_ngrams(piece)[0]:
                        total += np.bincount(bucket, minlength=len(total))
                seen = np.flatnonzero(total[:-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(total[seen])], ["lang", "bucket", "n"]
                )

    counts = sample.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    found = counts.toPandas()
    languages = sorted(found["lang"].unique())
    table = np.full((1 << BUCKET_BITS, len(languages)), 0.5)
    for k, lang in enumerate(languages):
        own = found[found["lang"] == lang]
        table[own["bucket"], k] += own["n"]
    weights = np.log(table / table.sum(axis=0, keepdims=True))
    weights = np.vstack([weights, np.zeros((1, len(languages)))])
    return LanguageModel(languages, np.ascontiguousarray(weights.T, np.float32))


def score_texts(texts: pa.Array, model: LanguageModel) -> pa.Array:
    """Most likely language and its posterior probability for each (lower-case) text."""
    grams, offsets, lettered = hashed_ngrams(texts)
    total = np.empty((len(texts), len(model.languages)))
    for k, weights in enumerate(model.weights):
        total[:, k] = sum_by_document(sum(weights[bucket] for bucket in grams), offsets)
    best = total.argmax(axis=1)
    score = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
    names = np.array([*model.languages, UNDETERMINED], object)[np.where(lettered, best, len(model.languages))]
    return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.where(lettered, score, 0.0))], fields=list(RESULT))


def identify(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """Column ``struct<lang_pred string, score double>`` of the language of ``text``.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text when the model has learned no language. Ties go to the language that
    sorts first. The score of any other text is the posterior probability of
    its language.
    """
    if not model.languages:
        return F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def language(texts: pa.Array) -> pa.Array:
        return by_piece(lambda piece: score_texts(piece, shared.value), texts, RESULT)

    return language(F.lower(text))
