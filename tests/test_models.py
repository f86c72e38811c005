"""Vocabularies, split, Naive Bayes and trees against brute-force versions."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinemetry.operators import models as M
from cinemetry.plans import metadata, training
from cinemetry.schemas import CATEGORICAL_FEATURES
from cinemetry.streaming import predictions as stream

ROWS = T.StructType(
    [T.StructField("movie_title", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in CATEGORICAL_FEATURES]
)


def _rows(spark):
    # made-up feature values for the test: a hot value, '' as a value, nulls, accents
    data = []
    for i in range(300):
        data.append(
            (
                f"t{i}",
                "Hot Director" if i % 3 else f"Director {i % 37}",
                f"Actor {i % 53}" if i % 11 else "",
                "English" if i % 4 else ("Français" if i % 8 else None),
                ["R", "PG", "Not Rated", " PG"][i % 4],
                f"Drama|{i % 7}",
            )
        )
    return spark.createDataFrame(data, ROWS)


def test_vocabulary_matches_sorted_distinct(spark):
    rows = _rows(spark)
    got = {(r["column_name"], r["value"]): r["index"] for r in M.vocabulary(rows, n_partitions=5).collect()}
    local = rows.collect()
    want = {}
    for c in CATEGORICAL_FEATURES:
        values = sorted({r[c] for r in local if r[c] is not None})
        for i, v in enumerate(values):
            want[(c, v)] = i
    assert got == want
    sizes = {r.column_name: r.n_values for r in M.vocabulary_sizes(rows).collect()}
    assert sizes == {c: len([k for k in want if k[0] == c]) for c in CATEGORICAL_FEATURES}


def test_encode_gives_unseen_and_null_the_size(spark):
    rows = _rows(spark)
    vocab = M.Vocabulary.fit(rows)
    other = spark.createDataFrame([("x", "nobody", None, None, "R", "Drama|1")], ROWS)
    coded = vocab.encode(other).collect()[0]
    assert coded["director_code"] == vocab.sizes["director_name"]
    assert coded["actor_1_code"] == vocab.sizes["actor_1_name"]
    assert coded["language_code"] == vocab.sizes["language"]


def test_split_rule(spark):
    titles = ["Avatar", "García", "", "A, comma", "Velvet\xa0"] + [f"t{i}" for i in range(200)]
    df = spark.createDataFrame([(t,) for t in titles], "movie_title string")
    got = {r.movie_title: r.v for r in df.select("movie_title", M.is_validation().alias("v")).collect()}
    for t in titles:
        want = int(hashlib.md5(("17:" + t).encode("utf-8")).hexdigest()[:8], 16) % 10 == 0
        assert got[t] == want


def test_majority_vote_ties_to_lower_class(spark):
    df = spark.createDataFrame(
        [(1.0, 2.0, 2.0, 1.0, 5.0, 0.0), (3.0, 3.0, 4.0, 4.0, 5.0, 5.0), (0.0, 0.0, 0.0, 1.0, 1.0, 1.0)],
        "a double, b double, c double, d double, e double, f double",
    )
    got = [r[0] for r in df.select(M.majority_vote(list("abcdef"))).collect()]
    assert got == [1, 3, 0]


def _nb_brute_force(train, valid, cols):
    classes = sorted({r["label"] for r in train})
    n = len(train)
    d = len(cols)
    preds = []
    stats = {}
    for c in classes:
        rows = [r for r in train if r["label"] == c]
        totals = [sum(r[j] for r in rows) for j in cols]
        stats[c] = (len(rows), totals, sum(totals))
    for r in valid:
        best, best_score = None, None
        for c in classes:
            n_c, totals, t_c = stats[c]
            s = math.log(n_c + 1) - math.log(n + len(classes))
            s += sum(r[j] * (math.log(totals[k] + 1) - math.log(t_c + d)) for k, j in enumerate(cols))
            if best_score is None or s > best_score:
                best, best_score = c, s
        preds.append(best)
    return preds


def test_naive_bayes_matches_formula(spark):
    cols = ["x1", "x2", "x3"]
    data = [(i % 3 + 2, (i * 7) % 5, (i * 3) % 4, i % 2) for i in range(60)]
    df = spark.createDataFrame(data, "label int, x1 int, x2 int, x3 int")
    got = [r.prediction for r in M.predict_naive_bayes(df, df, cols).collect()]
    local = [r.asDict() for r in df.collect()]
    assert got == _nb_brute_force(local, local, cols)


def _planted(spark):
    # the label is a function of two categorical codes, so a depth-8 tree can fit it
    data = []
    for i in range(400):
        g, s = i % 6, (i // 6) % 5
        label = 1 + (2 if g in (1, 4) else 0) + (1 if s == 0 else 0)
        data.append((f"t{i}", f"d{i % 13}", f"a{i % 17}", f"l{s}", f"c{i % 3}", f"g{g}", 1000 + i, 10 * i, label))
    return spark.createDataFrame(
        data,
        "movie_title string, director_name string, actor_1_name string, language string, content_rating string,"
        " genres string, budget long, cast_total_facebook_likes int, rating int",
    )


def test_trees_learn_a_planted_label(spark):
    df = _planted(spark)
    vocab = M.Vocabulary.fit(df)
    encoded = vocab.encode(df).withColumn("label", F.col("rating"))
    feats = M.with_features(encoded, vocab.sizes, set(CATEGORICAL_FEATURES))
    trained = M.train_trees(feats, vocab.sizes, set(CATEGORICAL_FEATURES))
    tree_acc = trained.predict_tree(feats).select(F.avg((F.col("prediction") == F.col("label")).cast("int"))).first()[0]
    forest_acc = trained.predict_forest(feats).select(F.avg((F.col("prediction") == F.col("label")).cast("int"))).first()[0]
    assert tree_acc == 1.0
    assert forest_acc >= 0.9


def test_training_pipeline_invariants(spark, sf001):
    rows = training.training_rows(spark, sf001)
    n = rows.count()
    assert n > 0
    assert rows.where(F.col("budget").isNull() | F.col("rating").isNull()).count() == 0
    report = {r.model: r for r in training.compare_models(spark, sf001).collect()}
    assert set(report) == {"decision_tree", "random_forest", "naive_bayes"}
    for r in report.values():
        assert 0 <= r.n_correct <= r.n_validation and r.accuracy == r.n_correct / r.n_validation
    preds = training.predict_ratings(spark, sf001)
    classes = Counter(r.rating for r in preds.collect())
    assert set(classes) <= set(range(6))
    assert preds.select("movie_title").distinct().count() == preds.count()
    # the scores are repeatable
    again = training.predict_ratings(spark, sf001)
    assert sorted(map(tuple, preds.collect())) == sorted(map(tuple, again.collect()))


def test_few_rows_are_padded_so_that_every_feature_stays_categorical(spark):
    rows = [(f"t{i}", f"d{i}", f"a{i}", "l", "c", f"g{i % 2}", 1000 + i, 10 * i, 1 + i % 2) for i in range(40)]
    names = "movie_title string, director_name string, actor_1_name string, language string, content_rating string,"
    df = spark.createDataFrame(rows, names + " genres string, budget long, cast_total_facebook_likes int, rating int")
    vocab = M.Vocabulary.fit(df)
    feats = M.with_features(vocab.encode(df).withColumn("label", F.col("rating")), vocab.sizes, set(CATEGORICAL_FEATURES))
    enough = M.enough_rows(feats, vocab.sizes, 40)
    assert enough.count() == 41 and enough.agg(F.sum("weight")).first()[0] == 40
    attributes = enough.schema["features"].metadata["ml_attr"]["attrs"]
    assert len(attributes["nominal"]) == 5
    tree = M.train_trees(enough, vocab.sizes, set(CATEGORICAL_FEATURES)).predict_tree(feats)
    assert tree.where("prediction <> label").count() == 0


def test_streamed_films_are_scored_by_the_stored_forest(spark, sf001, scratch_dir, monkeypatch):
    tables, state = f"{scratch_dir}/tables", f"{scratch_dir}/state"
    Path(tables).mkdir()
    for name in ("films", "film_ratings", "film_links", "film_metadata"):
        Path(f"{tables}/{name}.parquet").symlink_to(f"{sf001}/{name}.parquet")
    upcoming = spark.read.parquet(f"{sf001}/upcoming_films.parquet").dropDuplicates(["movie_title"])
    late = F.crc32(F.col("movie_title").cast("binary")) % 2 == 0
    upcoming.where(~late).write.parquet(f"{tables}/upcoming_films.parquet")
    first = stream.streaming_predictions(spark, tables, state).count()

    def fit_again(*_, **__):
        raise AssertionError("trained again")

    upcoming.where(late).write.mode("append").parquet(f"{tables}/upcoming_films.parquet")
    with monkeypatch.context() as patched:
        patched.setattr(stream, "fit_models", fit_again)
        got = {r.movie_title: r.rating for r in stream.streaming_predictions(spark, tables, state).collect()}
    assert 0 < first < len(got)
    assert got == {r.movie_title: r.rating for r in training.predict_ratings(spark, tables, show=False).collect()}


def test_each_row_is_predicted_once_by_a_forest_that_has_not_seen_it(spark, monkeypatch):
    df = _planted(spark)
    vocab = M.Vocabulary.fit(df)
    rows = vocab.encode(df.withColumn("movieid", F.monotonically_increasing_id())).withColumn("label", F.col("rating")).persist()
    learned, fit = [], training._fit_forests
    monkeypatch.setattr(training, "_fit_forests", lambda train, *rest: learned.append({r[0] for r in train.select("movie_title").collect()}) or fit(train, *rest))
    (n_flat, flat), (n_deep, deep) = training.tune_forest(rows, vocab, [(1, 1), (4, 8)])
    assert n_flat == n_deep == 400 and flat < deep and deep > 300
    folds = [{f"t{i}" for i in range(400) if int(hashlib.md5(f"23:t{i}".encode()).hexdigest()[:8], 16) % 3 == k} for k in range(3)]
    assert learned == [{f"t{i}" for i in range(400)} - held for held in folds]
