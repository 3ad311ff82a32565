"""The text operators applied to whole tables: functions of ``(spark, folder)``.

Tables are read from ``<folder>/<name>.parquet``: ``documents`` (doc_id, text,
lang, source, n_chars), ``labels`` (doc_id, quality, toxic), ``embeddings``
(vec_id, embedding, label) and ``conversations`` (conv_id, turn, role, text).
Parts of the labelled rows are held out of all training, so that accuracy can
be measured on them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cutwatch.llm import (
    bpe,
    chats,
    credentials,
    embeddings,
    language,
    licenses,
    mixing,
    personal,
    prefixes,
    quality,
    shingles,
    toxicity,
    vector_codes,
)
from cutwatch.llm.stored import Store
from cutwatch.sources.tables import table_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` as stored."""
    return spark.read.parquet(table_path(folder, name))


def fold(doc_id: Column, folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them.

    Columns: doc_id, held_out (not in the training part), lang_pred, score.
    """
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False))
    model = language.train(docs.where(~held_out))
    found = docs.select("doc_id", language.identify(spark, model, F.col("text")).alias("found"))
    return found.select("doc_id", held_out.alias("held_out"), "found.lang_pred", "found.score")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded with the default vocabulary and decoded again.

    Columns: doc_id, n_tokens, ids_sha256, decoded_sha256.
    """
    docs = table(spark, folder, "documents")
    coded = docs.select("doc_id", bpe.round_trip(spark, bpe.default_vocabulary(), F.col("text")).alias("coded"))
    return coded.select("doc_id", "coded.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of one and a half times the corpus takes.

    Columns: doc_id, size, source_size, target (of the document's source), taken.
    """
    store = Store(spark, "mixing")
    docs = table(spark, folder, "documents")
    sizes = store.keep(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")), "sizes")
    taken = (F.col("n_copies") * F.col("size")).alias("taken")
    return mixing.mixed(sizes, mixing.mixing_plan(store, sizes)).select("doc_id", "size", "source_size", "target", taken)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document has secrets.

    Columns: doc_id; n_assign, n_access and n_hex, the matches of each rule;
    base_sha256, the digest of the rules' spans; spans, those and the ones that
    the character models add, as ``kind:start:end``.
    """
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = credentials.find_secrets(docs, credentials.train(docs)).select("doc_id", "secrets")
    return found.select(
        "doc_id",
        *[credentials.count_of(kind).alias(f"n_{kind}") for kind, *_ in credentials.RULES],
        F.sha2(credentials.listed(F.filter("secrets", lambda s: s["kind"] != credentials.RANDOM)), 256).alias("base_sha256"),
        credentials.listed(F.col("secrets")).alias("spans"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document.

    Documents labelled as of good quality are the trusted text.
    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept.
    """
    docs = table(spark, folder, "documents").select("doc_id", "text")
    likeness = quality.train(Store(spark, "quality"), docs, table(spark, folder, "labels").where("quality = 1"))
    judged = docs.select("doc_id", quality.judge(spark, likeness, F.col("text")).alias("found"))
    return judged.select("doc_id", "found.*").drop("ratio")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document names.

    Columns: doc_id, n_words, n_base, first_word, last_word, base_labels,
    labels (both comma-joined), score.
    """
    docs = table(spark, folder, "documents")
    found = docs.select("doc_id", licenses.find_licences(F.col("text")).alias("found")).select("doc_id", "found.*")
    joined = {name: F.array_join(name, ",") for name in ("base_labels", "labels")}
    return found.withColumns(joined).drop("permissive")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones.

    Columns: doc_id, held_out (not in the training part), score, predicted
    (1 from a score of 0.7 on).
    """
    docs, labels = table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "labels")
    held_out = F.coalesce(fold(F.col("doc_id"), 3) == 1, F.lit(False))
    model = toxicity.train(Store(spark, "toxicity"), docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged conversation that no longer one continues, as one text.

    Columns: conv_id, n_turns, n_snapshots (logged conversations that it
    stands for), text.
    """
    store = Store(spark, "chats")
    kept = chats.maximal_conversations(store, table(spark, folder, "conversations"))
    return kept.select("conv_id", F.size("turns").cast("long").alias("n_turns"), "n_snapshots", chats.rendered(F.col("turns")).alias("text"))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of five-word shingles are similar by 0.75 or more.

    Columns: doc_id, n_shingles, component_id (smallest doc_id of the group).
    """
    return shingles.near_duplicates(Store(spark, "near_duplicates"), table(spark, folder, "documents"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.98 or more.

    Columns: vec_id, n_links, component_id (smallest vec_id of the group), kept
    (whether the row is that one).
    """
    found = embeddings.near_duplicates(Store(spark, "embeddings"), table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def conversation_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Prefix tree of all conversations after an edit of each.

    In every block of 20 ids, a conversation takes its first zero to three
    turns from the block's first one. Columns: conv_id, depth, parent_conv_id,
    n_convs, n_children, n_leaves, saved_tokens, ends_sha256.
    """
    turns = table(spark, folder, "conversations")
    own = F.col("conv_id")
    edits = turns.where(own.isNotNull()).select(own, (own - own % 20).alias("base_id"), fold(own, 4).alias("head")).distinct()
    return prefixes.prefix_tree(Store(spark, "prefixes"), turns, edits)


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every finite embedding as four code bytes, with what the code loses.

    Columns: vec_id, code (hexadecimal), error, label_error (of all rows with
    the label), codebooks_sha256.
    """
    return vector_codes.compressed(Store(spark, "vector_codes"), table(spark, folder, "embeddings"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document has e-mail and network addresses, card and phone numbers.

    Columns: doc_id; n_email, n_ip, n_card and n_phone, the matches of each
    rule; base_sha256, the digest of the rules' spans; spans, those and the ones
    that the classifier adds, as ``kind:start:end``.
    """
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = docs.select("doc_id", personal.find_personal_data(spark, personal.train(Store(spark, "personal"), docs), F.col("text")).alias("found"))
    base = F.filter("found", lambda span: span["ruled"])
    return found.select(
        "doc_id",
        *[F.size(F.filter(base, lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in personal.KINDS],
        F.sha2(personal.listed(base), 256).alias("base_sha256"),
        personal.listed(F.col("found")).alias("spans"),
    )
