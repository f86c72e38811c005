from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from cinemetry.llm.fingerprints import fingerprint_texts, likeness

from .conftest import ODD_TEXTS, made_up_words


def test_estimates_weighted_jaccard(spark):
    rows, exact = [], []
    for i in range(60):
        one = made_up_words(i, 400)
        other = one[: 6 * i] + made_up_words(1000 + i, 400 - 6 * i)
        a, b = Counter(one), Counter(other)
        exact.append((a & b).total() / (a | b).total())
        rows.append((i, " ".join(one), " ".join(other)))
    df = spark.createDataFrame(rows, "id long, one string, other string")
    prints = fingerprint_texts(df, ["id"], {"a": "one", "b": "other"}).withColumn("near", likeness(F.col("a"), F.col("b")))
    errors = [r.near - exact[r.id] for r in prints.collect()]
    assert abs(sum(errors)) / 60 < 0.03 and max(map(abs, errors)) < 0.25


def test_equal_and_odd_texts(frame):
    texts = [*ODD_TEXTS, "Some WORDS here", "some words, here"]
    df = frame(texts + texts)
    prints = {r.doc_id: r.p for r in fingerprint_texts(df, ["doc_id"], {"p": "text"}).collect()}
    n = len(texts)
    assert len(prints) == 2 * n and all(prints[i] == prints[i + n] for i in range(n))
    assert prints[0] == prints[1] == prints[2] == prints[3] == "" and prints[n - 1] == prints[n - 2] != ""
    assert fingerprint_texts(df.where("false"), ["doc_id"], {"p": "text"}).count() == 0
    assert "Python" not in fingerprint_texts(df, ["doc_id"], {"p": "text"})._jdf.queryExecution().executedPlan().toString()


def test_likeness_of_empty_ones(spark):
    a, b = F.col("a"), F.col("b")
    rows = spark.createDataFrame([("", ""), ("", "0" * 256), ("0" * 256, "0" * 256), ("0" * 256, "1" * 256)], "a string, b string")
    assert [r[0] for r in rows.select(likeness(a, b)).collect()] == [1.0, 0.0, 1.0, 0.0]
