"""Every text query on empty tables and on tables of odd rows: defined results, no crash."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cutwatch.llm import queries

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long, score double, size int",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int, links string",
    "conversations": "conv_id long, turn long, role string, text string, hashes string",
}
LONG = "word and another word " * 5000
# Made up for the test, the tokens and keys too.
ODD = {
    "documents": [
        (1, None, None, None, None, None, None),
        (2, "", "en", "a", 0, None, None),
        (3, " \n\t", None, "a", 3, None, None),
        (4, "12 34 !?", "en", None, 8, None, None),
        (5, LONG, "en", "b", len(LONG), None, None),
        (6, LONG, "en", "b", len(LONG), None, None),
        (7, "une phrase en français, écrite vite", "fr", "b", 35, None, None),
        (8, "one two three", "en", "c", 13, None, None),
        (9, "One  two\nthree", "en", "c", 14, None, None),
        (10, 'token = "abcdef123456" 日本語 \U0001f600', "en", "c", 30, None, None),
    ],
    "labels": [(5, 1, 1), (6, 1, 0), (7, None, None), (99, 1, 1)],
    "embeddings": [
        (1, None, 1, None),
        (2, [0.0, 0.0], 1, None),
        (3, [1.0, None], 1, None),
        (4, [float("nan"), 1.0], 1, None),
        (5, [1.0, 0.0], 1, None),
        (6, [1.0, 0.0], 1, None),
        (7, [2.0, 0.01], 1, None),
        (8, [1.0, 0.0], None, None),
        (9, [1.0, 0.0, 0.0], 1, None),
        (10, [], 1, None),
        (11, [1.0, 0.0], 2, None),
    ],
    "conversations": [
        (1, 0, "user", "hello", None),
        (1, 0, "user", "hello", None),
        (2, 0, "user", "hello", None),
        (2, 1, "assistant", None, None),
        (3, None, None, None, None),
        (None, 0, "user", "lost", None),
    ],
}
BY_DOCUMENT = [
    queries.document_languages,
    queries.document_tokens,
    queries.document_mix,
    queries.document_secrets,
    queries.document_quality,
    queries.document_licences,
    queries.document_toxicity,
    queries.document_duplicates,
    queries.document_personal_data,
]


def written(spark, folder, rows) -> str:
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return str(folder)


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    return written(spark, tmp_path_factory.mktemp("odd"), ODD)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return written(spark, tmp_path_factory.mktemp("empty"), {})


@pytest.mark.parametrize("query", [*BY_DOCUMENT, queries.embedding_duplicates, queries.chat_texts, queries.embedding_codes, queries.conversation_tree])
def test_empty_tables_give_empty_results(spark, empty, query):
    assert query(spark, empty).collect() == []


@pytest.mark.parametrize("query", BY_DOCUMENT)
def test_every_document_gets_one_row(spark, odd, query):
    rows = query(spark, odd).collect()
    assert sorted(row["doc_id"] for row in rows) == list(range(1, 11))


def test_embeddings_without_a_direction_link_with_nothing(spark, odd):
    rows = {row["vec_id"]: (row["n_links"], row["component_id"], row["kept"]) for row in queries.embedding_duplicates(spark, odd).collect()}
    alone = {k: (0, k, True) for k in (1, 2, 3, 4, 8, 9, 10, 11)}
    assert rows == alone | {5: (2, 5, True), 6: (2, 5, False), 7: (2, 5, False)}


def test_odd_vectors_are_coded_as_far_as_finite(spark, odd):
    rows = {row["vec_id"]: (row["code"], row["error"]) for row in queries.embedding_codes(spark, odd).collect()}
    assert sorted(rows) == [2, 5, 6, 7, 8, 9, 10, 11]
    assert rows[5] == rows[6] == rows[11] and rows[5][1] == 0


def test_tree_of_odd_conversations(spark, odd):
    rows = queries.conversation_tree(spark, odd).collect()
    assert {(row["conv_id"], row["depth"]) for row in rows if row["depth"] == 0} == {(1, 0)}
    assert max(row["n_convs"] for row in rows) == 3


def test_chats_keep_the_longest_snapshot(spark, odd):
    rows = {row["conv_id"]: (row["n_turns"], row["n_snapshots"], row["text"]) for row in queries.chat_texts(spark, odd).collect()}
    hello = "<|im_start|>user\nhello<|im_end|>\n"
    assert rows == {
        2: (2, 2, f"{hello}<|im_start|>assistant\n<|im_end|>\n"),
        3: (1, 1, "<|im_start|>user\n<|im_end|>\n"),
    }


def test_language_and_toxicity_hold_out(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    docs = queries.table(spark, folder, "documents").select("doc_id", "lang")
    found = queries.document_languages(spark, folder).where("held_out").join(docs, "doc_id")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    labels = queries.table(spark, folder, "labels").select("doc_id", "toxic")
    scored = queries.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id")
    right = {row["toxic"]: row["share"] for row in scored.groupBy("toxic").agg(F.avg("predicted").alias("share")).collect()}
    assert right[1] > 0.6 and right[0] < 0.01
