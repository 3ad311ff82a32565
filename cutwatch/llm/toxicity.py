"""Toxicity of text that may hide its words.

Words written with look-alike digits and symbols, with blanks or dots between
the letters, or with letters drawn out are restored first. Each such word is a
noisy channel's output: a lattice holds the letters that every character may
stand for, and the Viterbi path through it under a character trigram model of
the corpus is the restored word. A logistic model over the words and word
beginnings of the restored text gives the score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cutwatch.llm.batches import pieces
from cutwatch.llm.language import ORDERS, bucket_of, hashed_ngrams
from cutwatch.llm.stored import Store

#: Letters that a character may stand for.
LOOK_ALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "€": "e",
}
SEPARATORS = " .-_*"
SPACED = re.compile(r"(?<!\w)\w([ .\-_*])\w(?:\1\w)+(?!\w)")
DRAWN_OUT = re.compile(r"(\w)\1\1+")
AROUND = ".,;:!?\"'()[]{}<>|*_-/\\#%&="
#: Log-probabilities of writing another character, and of drawing a letter out.
SUBSTITUTED, DRAWN = math.log(0.1), math.log(0.1)

MODEL_BITS = 18
BEGINNING = 5
#: Standard deviations above expectation from which a word of toxic documents counts.
LEAST_EXCESS = 2.0


class CharacterModel:
    """Trigram model with hashed counts: ``counts[n - 1]`` holds those of the n-grams."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts
        self.log_probability = lru_cache(1 << 16)(self._log_probability)
        self.restore = lru_cache(1 << 17)(self._restore)

    def __reduce__(self):
        return CharacterModel, (self.counts,)

    def _count(self, characters: str) -> float:
        return float(self.counts[len(characters) - 1][bucket_of(characters, MODEL_BITS)])

    def _log_probability(self, before: str, character: str) -> float:
        """Of ``character`` after the two before it, backed off to shorter contexts."""
        total = self.counts[0].sum()
        chance = (self._count(character) + 0.1) / (total + 10)
        for context in (before[1:], before):
            chance = (self._count(context + character) + 2 * chance) / (self._count(context) + 2)
        return math.log(chance)

    def decode(self, noisy: str) -> str:
        """The most likely word behind ``noisy``: the Viterbi path through its lattice."""
        paths = {"  ": (0.0, "")}  # by the last two characters
        for match in re.finditer(r"(.)\1*", noisy, re.DOTALL):
            character, run = match[1], len(match[0])
            if character in SEPARATORS:
                continue
            letters = [(character, 0.0)] if character.isalpha() else [(x, SUBSTITUTED) for x in LOOK_ALIKES.get(character, "")]
            times = {min(run, 2): 0.0} if run < 3 else {1: DRAWN, 2: DRAWN}
            steps = [(letter * n, cost * n + drawn) for letter, cost in letters for n, drawn in times.items()]
            reached: dict[str, tuple[float, str]] = {}
            for last, (score, word) in paths.items():
                for added, cost in steps:
                    now, context = score + cost, last
                    for letter in added:
                        now += self.log_probability(context, letter)
                        context = context[1] + letter
                    if context not in reached or now > reached[context][0]:
                        reached[context] = (now, word + added)
            paths = reached or paths
        return max((score + self.log_probability(last, " "), word) for last, (score, word) in paths.items())[1]

    def _restore(self, token: str) -> str:
        """A token without the punctuation around it, decoded if it is noisy; empty if it has no letter."""
        plain = token.strip(AROUND)
        if plain.isalpha() and not DRAWN_OUT.search(plain):
            return plain
        if token.isdigit() or not any(map(str.isalpha, token)):
            return ""
        # A symbol at the start may be a letter; one at the end is punctuation.
        return self.decode(token.rstrip(AROUND).lstrip(AROUND.replace("!", "").replace("|", "")))

    def restored(self, text: str) -> str:
        """The lower-case words of ``text``, restored, with blanks between."""
        joined = SPACED.sub(lambda match: self.decode(match[0]), text.lower())
        return " ".join(filter(None, map(self.restore, joined.split())))


def features(restored: str) -> set[str]:
    """The words of a restored text, and their beginnings marked by a hyphen."""
    words = set(restored.split())
    return words | {word[:BEGINNING] + "-" for word in words if len(word) > BEGINNING}


@dataclass(frozen=True)
class ToxicityModel:
    characters: CharacterModel
    weights: dict[str, float] = field(default_factory=dict)
    bias: float = -3.0

    def score(self, text: str) -> float:
        total = self.bias + sum(self.weights[name] for name in self.weights.keys() & features(self.characters.restored(text)))
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, total))))


def character_model(texts: DataFrame) -> CharacterModel:
    """Count the letter n-grams of the single text column of ``texts``, every text whole."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(ORDERS), (1 << MODEL_BITS) + 1), np.int64)
        for batch in batches:
            for piece in pieces(batch.column(0)):
                for k, bucket in enumerate(hashed_ngrams(piece, MODEL_BITS)[0]):
                    total[k] += np.bincount(bucket, minlength=total.shape[1])
        order, bucket = np.nonzero(total[:, :-1])
        yield pa.RecordBatch.from_arrays([pa.array(order), pa.array(bucket), pa.array(total[order, bucket])], ["k", "bucket", "n"])

    lowered = texts.select(F.lower(texts.columns[0]))
    rows = lowered.mapInArrow(count, "k long, bucket long, n long").groupBy("k", "bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((len(ORDERS), 1 << MODEL_BITS), np.float32)
    counts[rows["k"], rows["bucket"]] = rows["n"]
    return CharacterModel(counts)


def fit_logistic(inputs: np.ndarray, labels: np.ndarray, penalty: float = 0.1, steps: int = 12) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic model with a normal prior on the weights, by Newton's method."""
    inputs = np.hstack([inputs, np.ones((len(inputs), 1), inputs.dtype)])
    prior = np.append(np.full(inputs.shape[1] - 1, penalty), 0.01)
    weights = np.zeros(inputs.shape[1])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (chance - labels) + prior * weights
        bend = (inputs.T * (chance * (1 - chance)).astype(inputs.dtype)) @ inputs + np.diag(prior)
        weights = weights - np.linalg.solve(bend, slope)
    return weights[:-1], float(weights[-1])


def train(
    store: Store,
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    training_rows: int = 10_000,
    n_features: int = 800,
) -> ToxicityModel:
    """Fit the character model on all ``docs`` and the classifier on labelled ones.

    Parameters
    ----------
    labels:
        The id and ``toxic``, 1 or 0, of training documents; null labels are
        ignored.
    training_rows:
        Bound of the sample of labelled documents, chosen by a hash of the id.
    n_features:
        Most words and word beginnings that the classifier looks at: those that
        toxic documents of the sample have furthest above expectation.
    """
    characters = character_model(docs.select(text_col))
    known = labels.where("toxic is not null").select(id_col, F.col("toxic").cast("int").alias("toxic"))
    share = F.pmod(F.xxhash64(F.lit("toxicity sample"), id_col), F.lit(1 << 30)) * (known.count() / (1 << 30))
    sample = docs.select(id_col, text_col).join(F.broadcast(known.where(share < training_rows)), id_col)
    shared = store.spark.sparkContext.broadcast(characters)

    @F.arrow_udf("array<string>")
    def features_of(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(features(shared.value.restored(text.as_py() or ""))) for text in texts], pa.list_(pa.string()))

    sample = store.keep(sample.select("toxic", features_of(text_col).alias("features")), "sample")
    rows, toxic = sample.agg(F.count("toxic"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < toxic < rows:
        return ToxicityModel(characters)
    seen = sample.select("toxic", F.explode("features").alias("name")).groupBy("name").agg(F.count("toxic").alias("n"), F.sum("toxic").alias("t"))
    expected = F.col("n") * (toxic / rows)
    excess = (F.col("t") - expected) / F.sqrt(expected + 1)
    best = seen.where((F.col("t") > 1) & (excess >= LEAST_EXCESS)).orderBy(excess.desc(), "name").limit(n_features).select("name").toPandas()["name"]
    number = {name: k for k, name in enumerate(best)}
    chosen = sample.select("toxic", F.array_intersect("features", F.lit(list(number) or [""])).alias("names")).collect()
    inputs = np.zeros((len(chosen), len(number)), np.float32)
    for row, (_, names) in enumerate(chosen):
        inputs[row, [number[name] for name in names if name in number]] = 1
    weights, bias = fit_logistic(inputs, np.array([row["toxic"] for row in chosen]))
    return ToxicityModel(characters, dict(zip(number, weights.tolist())), bias)


def toxicity(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """How likely ``text`` is toxic, between 0 and 1. Null counts as an empty text, which has the bias alone."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(each.as_py() or "") for each in texts], pa.float64())

    return scored(text)
