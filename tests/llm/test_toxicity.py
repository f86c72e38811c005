from __future__ import annotations

import random

from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinemetry.llm.common import ROWS_AT_ONCE, with_text_columns
from cinemetry.llm.toxicity import score_toxicity, train_toxicity

from .conftest import ODD_TEXTS, made_up_text


def test_held_out_accuracy(frame):
    pick = random.Random(1)
    # Made-up insults mark the toxic texts.
    texts = [
        made_up_text(i, pick.randint(5, 200)) + (" " + pick.choice(["zonkhead", "zonkish", "blortface"]) + " ba" if i % 4 == 0 else "")
        for i in range(1600)
    ]
    rows = frame(texts).withColumn("toxic", F.when(F.col("doc_id") < 1500, (F.col("doc_id") % 4 == 0).cast("int")))
    model = train_toxicity(rows)
    scored = score_toxicity(rows.where("doc_id >= 1500"), model).collect()
    right = sum((r.score >= 0.5) == (r.doc_id % 4 == 0) for r in scored)
    assert right >= 97 and len(model.features) < 5000


def test_odd_texts_and_no_labels(frame):
    rows = frame(ODD_TEXTS)
    model = train_toxicity(rows.withColumn("toxic", F.lit(None).cast("int")))
    scored = score_toxicity(rows, model).collect()
    assert [r.score for r in scored] == [0.5] * len(ODD_TEXTS)
    assert score_toxicity(rows.where("false"), model).count() == 0


def test_texts_are_copied_in_small_parts(frame):
    rows = frame(["a"] * 5000).coalesce(1)
    made = with_text_columns(rows, "text", [T.StructField("n", T.IntegerType())], lambda texts: [[len(texts)] * len(texts)])
    assert made.agg(F.max("n"), F.count("*")).first() == (ROWS_AT_ONCE, 5000)
