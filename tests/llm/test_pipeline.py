"""The corpus pipeline on documents that show what each stage does."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    prose = " ".join(f"word{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(80))
    rows = [(1, "12345 !!", "en", "a", 8), (2, prose, "en", "a", len(prose)), (3, prose + " end", "en", "a", len(prose) + 4)]
    # The password is made up for the test.
    rows += [(k, f"text number {k} of {'abcdefghij'[k % 10] * k} with password=hunter{k}22", "en", "b", 50) for k in range(4, 40)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        os.path.join(tmp_path, "documents.parquet")
    )
    docs = spark.read.parquet(os.path.join(tmp_path, "documents.parquet"))
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        kept[name] = {row["doc_id"]: row["text"] for row in out.collect()}
    assert 1 not in kept["language"] and {2, 3} <= set(kept["language"])
    assert set(kept["near_duplicates"]) == set(range(1, 40)) - {3}
    assert "hunter" not in "".join(kept["secrets"].values()) and kept["secrets"][2] == prose
    encoded = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert encoded and all(len(row["ids"]) == row["n_tokens"] > 0 for row in encoded)
    assert {1, 3}.isdisjoint(row["doc_id"] for row in encoded)


def test_documents_stay_when_none_has_a_language(spark, tmp_path):
    rows = [(1, "12345 !!"), (2, "some words"), (3, None), (4, "日本")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.identified(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and {row["doc_id"] for row in kept.collect()} == {2, 4}
