"""Verdicts of the quality rules on labelled documents that the training has not seen as trusted."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cutwatch.llm import quality
from cutwatch.llm.queries import fold, table
from cutwatch.llm.stored import Store


@pytest.mark.parametrize(("size", "least_rejected"), [("sf0.01", 0.8), ("sf0.1", 0.95)])
def test_verdicts_hold_at_every_size(spark, data_dir, size, least_rejected):
    folder = os.path.join(data_dir, size)
    docs, labels = table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "labels")
    held_out = fold(F.col("doc_id"), 3) == 1
    likeness = quality.train(Store(spark, "quality"), docs, labels.where((F.col("quality") == 1) & ~held_out))
    judged = docs.join(labels, "doc_id", "left").select("quality", held_out.alias("held_out"), quality.judge(spark, likeness, F.col("text")).alias("found"))
    judged = judged.where("not found.base_failed").select("quality", "held_out", "found.kept").toPandas()
    bad, good = judged[judged["quality"] == 0], judged[(judged["quality"] == 1) & judged["held_out"]]
    assert (~bad["kept"]).mean() >= least_rejected
    assert good["kept"].mean() >= 0.99
    assert judged[judged["quality"].isna()]["kept"].mean() >= 0.9
