"""From raw documents to token ids for training.

Documents without a language go, one document of each group of near duplicates
stays, secrets are masked, sources are mixed to their target weights, and the
texts are encoded. Every stage takes ``(spark, docs, folder)`` and returns a
table; all but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cutwatch.llm import bpe, credentials, language, mixing, shingles
from cutwatch.llm.stored import Store
from cutwatch.sources.tables import table_path


def identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text has a language; texts that are null or without letters have none.

    Without any labelled document there are no languages to tell apart, and every text with a letter stays.
    """
    model = language.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language.identify(spark, model, F.col("text"))["lang_pred"] != language.UNDETERMINED)


def deduplicated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates the document with the smallest id."""
    groups = shingles.near_duplicates(Store(spark, "near_duplicates"), docs)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with every secret in their text masked."""
    found = credentials.find_secrets(docs.select(F.struct("*").alias("doc"), "text"), credentials.train(docs))
    masked = credentials.masked(F.col("text"), F.col("secrets"))
    changed = {"text": masked, "n_chars": F.length(masked).cast("long")}
    return found.select([changed.get(name, F.col("doc")[name]).alias(name) for name in docs.columns])


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them, which may be never."""
    store = Store(spark, "mixing")
    sized = docs.select(F.struct("*").alias("doc"), "doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    plan = mixing.mixing_plan(store, store.keep(sized.drop("doc"), "sizes"))
    taken = mixing.mixed(sized, plan).where("n_copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("n_copies").cast("int")))).select("doc.*")


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document: doc_id, source, lang, ids, n_tokens."""
    ids = bpe.encode_column(spark, bpe.default_vocabulary(), F.col("text"))
    return docs.select("doc_id", "source", "lang", ids.alias("ids")).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("language", identified),
    ("near_duplicates", deduplicated),
    ("secrets", without_secrets),
    ("mix", mixed),
    ("encode", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each is written to the shared folder and read again."""
    store = Store(spark, "corpus")
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = store.keep(stage(spark, docs, folder), name)
    return docs
