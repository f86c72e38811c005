"""Jobs that label, encode, split, train, compare and score.

The chain is: cleaned training metadata joined to the rated catalogue by
title-page id (training rows) -> vocabularies fitted on all training rows ->
codes -> hash split -> decision tree, random forest (majority vote) and Naive
Bayes -> validation accuracy, and the forest scores the films to come.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetry.functions import numeric_id_from_url
from cinemetry.operators import models as M
from cinemetry.operators import ratings as R
from cinemetry.plans.metadata import clean_training_metadata, clean_training_rows, clean_upcoming_metadata
from cinemetry.schemas import CATEGORICAL_FEATURES, CONTINUOUS_FEATURES, FEATURE_CODE_NAMES, INT, STRING, _struct
from cinemetry.session import checkpoint_root, run_folder
from cinemetry.sources import KeyedTable, Tables

PREDICTIONS = _struct(("movie_title", STRING), ("rating", INT))
CODE_COLUMNS = [FEATURE_CODE_NAMES[c] for c in CATEGORICAL_FEATURES]


def catalog_and_metadata(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The rated catalogue and the cleaned training metadata, as plans."""
    t = Tables(spark, tables_dir)
    return R.build_catalog(t.films, t.film_ratings, t.film_links), clean_training_metadata(t.film_metadata)


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled training rows: cleaned metadata joined to star classes, incomplete rows dropped."""
    catalog, meta = catalog_and_metadata(spark, tables_dir)
    return M.training_rows(meta, catalog)


def training_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the metadata can make each catalogue film a training example, and what is missing if not."""
    t = Tables(spark, tables_dir)
    return M.training_coverage(
        clean_training_rows(t.film_metadata), R.build_catalog(t.films, t.film_ratings, t.film_links)
    )


def feature_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each categorical feature's distinct values and their code positions."""
    return M.vocabulary(training_rows(spark, tables_dir))


def feature_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct values of each categorical feature."""
    return M.vocabulary_sizes(training_rows(spark, tables_dir))


def approx_vocabulary_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct values of each categorical feature."""
    return M.approx_vocabulary_sizes(training_rows(spark, tables_dir))


def validation_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which training rows fall on the validation side of the split."""
    return training_rows(spark, tables_dir).select("movie_title", "movieid", M.is_validation().alias("is_validation"))


@dataclass
class TrainingSet:
    """Training rows, their vocabulary and coded rows, fitted once per job.

    ``coded`` also has the rows that lack a feature; ``encoded`` are the others.
    """

    joined: DataFrame
    vocab: M.Vocabulary
    coded: DataFrame
    encoded: DataFrame

    @classmethod
    def from_parts(cls, meta: DataFrame, catalog: DataFrame) -> TrainingSet:
        joined = M.joined_training_rows(meta, catalog).where(F.col("rating").isNotNull()).persist()
        features = [*CATEGORICAL_FEATURES, *CONTINUOUS_FEATURES]
        vocab = M.Vocabulary.fit(joined.dropna(subset=features))
        coded = (
            vocab.encode(joined)
            .withColumn("is_validation", M.is_validation())
            .withColumn("label", F.col("rating").cast("int"))
            .persist()
        )
        return cls(joined, vocab, coded, coded.dropna(subset=features))

    @classmethod
    def build(cls, spark: SparkSession, tables_dir: str) -> TrainingSet:
        catalog, meta = catalog_and_metadata(spark, tables_dir)
        return cls.from_parts(meta, catalog)

    def release(self) -> None:
        self.coded.unpersist()
        self.joined.unpersist()

    def finish(self, result: DataFrame) -> DataFrame:
        """Store ``result`` and release what it was made from."""
        checkpoint_root(result.sparkSession)
        try:
            return result.checkpoint()
        finally:
            self.release()


def encoded_training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows with each categorical feature replaced by its code."""
    ts = TrainingSet.build(spark, tables_dir)
    return ts.finish(ts.encoded.select("movie_title", "movieid", *CODE_COLUMNS, *CONTINUOUS_FEATURES, "label"))


def _naive_bayes(ts: TrainingSet) -> DataFrame:
    train, valid = ts.coded.where(~F.col("is_validation")), ts.coded.where("is_validation")
    return M.predict_naive_bayes(train, valid, CODE_COLUMNS).select("movie_title", "movieid", "label", "prediction")


def naive_bayes_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Naive Bayes prediction for every validation row."""
    ts = TrainingSet.build(spark, tables_dir)
    return ts.finish(_naive_bayes(ts))


@dataclass
class FittedModels:
    trees: M.TrainedModels
    ts: TrainingSet


def _training_features(train: DataFrame, vocab: M.Vocabulary) -> tuple[DataFrame, dict[str, list[float]]]:
    """The rows as the trees learn from them, and the ranges of their numeric features."""
    n_train = train.count()
    if n_train == 0:
        raise ValueError("no training rows on the training side of the split")
    ranges = M.numeric_ranges(train)
    features = M.with_features(train, vocab.sizes, set(CATEGORICAL_FEATURES), ranges=ranges)
    return M.enough_rows(M.in_fixed_order(features, n_train), vocab.sizes, n_train), ranges


def fit_models(ts: TrainingSet, only_forest: bool = False) -> FittedModels:
    """Train the tree and the forest (or it alone) on the training side of the split."""
    categorical = set(CATEGORICAL_FEATURES)
    features, ranges = _training_features(ts.encoded.where(~F.col("is_validation")), ts.vocab)
    features.persist()
    try:
        trees = M.train_trees(features, ts.vocab.sizes, categorical, only_forest=only_forest)
        trees.ranges = ranges
    finally:
        features.unpersist()
    return FittedModels(trees, ts)


def _validation_predictions(fm: FittedModels) -> DataFrame:
    valid = fm.trees.features(fm.ts.encoded.where(F.col("is_validation")))
    keep = ["movie_title", "movieid", F.col("label").cast("int").alias("label"), "prediction"]
    tree = fm.trees.predict_tree(valid).select(F.lit("decision_tree").alias("model"), *keep)
    forest = fm.trees.predict_forest(valid).select(F.lit("random_forest").alias("model"), *keep)
    nb = _naive_bayes(fm.ts).select(
        F.lit("naive_bayes").alias("model"), "movie_title", "movieid", "label", "prediction"
    )
    return tree.unionByName(forest).unionByName(nb).withColumn("correct", F.col("prediction") == F.col("label"))


def validation_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each model's predicted class next to the true class for every validation row."""
    ts = TrainingSet.build(spark, tables_dir)
    return ts.finish(_validation_predictions(fit_models(ts)))


def accuracy_report(predictions: DataFrame) -> DataFrame:
    """Validation rows, correct predictions and accuracy per model, in one aggregation."""
    return predictions.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_validation"),
        F.count(F.when(F.col("correct"), F.lit(1))).alias("n_correct"),
    ).withColumn("accuracy", F.col("n_correct") / F.col("n_validation"))


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the three classifiers and report each one's validation accuracy."""
    ts = TrainingSet.build(spark, tables_dir)
    return ts.finish(accuracy_report(_validation_predictions(fit_models(ts))))


def _fit_forests(train: DataFrame, vocab: M.Vocabulary, settings: Sequence[tuple[int, int]]) -> list[M.TrainedModels]:
    """One forest per (number of trees, depth), all from the same rows."""
    sizes, categorical = vocab.sizes, set(CATEGORICAL_FEATURES)
    features, ranges = _training_features(train, vocab)
    features.persist()
    try:
        forests = [M.train_forest(features, sizes, categorical, n_trees=n, depth=depth) for n, depth in settings]
    finally:
        features.unpersist()
    return [M.TrainedModels(None, forest, sizes, categorical, ranges) for forest in forests]


def tune_forest(train: DataFrame, vocab: M.Vocabulary, settings: Sequence[tuple[int, int]], folds: int = 3) -> list[tuple[int, int]]:
    """For each (number of trees, depth), the rows and the correct predictions when each fold is predicted from the others."""
    rows = train.withColumn("fold", M.fold(folds=folds))
    totals = [(0, 0)] * len(settings)
    for held in range(folds):
        for i, fitted in enumerate(_fit_forests(rows.where(F.col("fold") != held), vocab, settings)):
            scored = fitted.predict_forest(fitted.features(rows.where(F.col("fold") == held)))
            n, correct = scored.agg(F.count(F.lit(1)), F.count_if(F.col("prediction") == F.col("label"))).first()
            totals[i] = (totals[i][0] + n, totals[i][1] + correct)
    return totals


def forest_tuning(
    spark: SparkSession, tables_dir: str, trees: Sequence[int] = (6, 20), depths: Sequence[int] = (4, 8), target: str | None = None
) -> DataFrame:
    """How well forests of each size and depth predict, by cross-validation on the training side.

    The best setting (of equal ones the one with fewer trees, then with less depth) is trained
    on the whole training side and stored with its vocabularies under ``target``.
    """
    settings = sorted((n, depth) for n in set(trees) for depth in set(depths))
    ts = TrainingSet.build(spark, tables_dir)
    try:
        train = ts.encoded.where(~F.col("is_validation"))
        totals = tune_forest(train, ts.vocab, settings)
        best = max(range(len(settings)), key=lambda i: totals[i][1])
        M.save_forest(_fit_forests(train, ts.vocab, [settings[best]])[0], ts.vocab, target or run_folder(spark, "tuned_forest"))
    finally:
        ts.release()
    rows = [(*setting, n, correct, correct / n, i == best) for i, (setting, (n, correct)) in enumerate(zip(settings, totals))]
    return spark.createDataFrame(rows, "n_trees int, max_depth int, n_rows long, n_correct long, accuracy double, chosen boolean")


def upcoming_feature_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films to score with their features coded by the training vocabularies."""
    t = Tables(spark, tables_dir)
    catalog, meta = catalog_and_metadata(spark, tables_dir)
    rows = M.training_rows(meta, catalog)
    vocab = M.Vocabulary.fit(rows)
    return vocab.encode(clean_upcoming_metadata(t.upcoming_films)).select(
        "movie_title", *CODE_COLUMNS, *CONTINUOUS_FEATURES
    )


def score_upcoming(trees: M.TrainedModels, vocab: M.Vocabulary, upcoming_clean: DataFrame) -> DataFrame:
    """Forest predictions for the films to score: (movie_title, rating)."""
    coded = vocab.encode(upcoming_clean).dropna(subset=CONTINUOUS_FEATURES)
    return trees.predict_forest(trees.features(coded, label=None)).select("movie_title", F.col("prediction").alias("rating"))


def preview(predictions: DataFrame, n: int = 20) -> DataFrame:
    """The n predictions with the smallest titles in code-point order (a top-n, no full sort)."""
    return predictions.orderBy("movie_title").limit(n)


def predict_from(
    spark: SparkSession,
    ts: TrainingSet,
    upcoming_clean: DataFrame,
    target: str | None = None,
    mode: str = "error",
    show: bool = False,
) -> DataFrame:
    """Fit the forest, score the films to come with it and store the classes."""
    scored = score_upcoming(fit_models(ts, only_forest=True).trees, ts.vocab, upcoming_clean)
    store = KeyedTable(spark, target or run_folder(spark, "predictions"), ["movie_title"], PREDICTIONS)
    stored = store.write(scored, mode=mode, unique=True)
    if show:
        preview(stored).show(20, truncate=False)
    return stored


def predict_ratings(
    spark: SparkSession, tables_dir: str, target: str | None = None, mode: str = "error", show: bool = True
) -> DataFrame:
    """Score every film to come with the forest, store the classes keyed by title
    and show the first 20 stored rows in title order."""
    t = Tables(spark, tables_dir)
    ts = TrainingSet.build(spark, tables_dir)
    try:
        return predict_from(spark, ts, clean_upcoming_metadata(t.upcoming_films), target, mode, show)
    finally:
        ts.release()


def prediction_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 20 stored predictions in title order."""
    return preview(predict_ratings(spark, tables_dir, show=False))


def prediction_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forest's class for each film to come next to the star class users have since given it.

    Only films that the rated catalogue holds by now are listed. The catalogue
    is built once, for training and for the comparison.
    """
    t = Tables(spark, tables_dir)
    checkpoint_root(spark)
    catalog = R.build_catalog(t.films, t.film_ratings, t.film_links).checkpoint()
    upcoming = clean_upcoming_metadata(t.upcoming_films)
    ts = TrainingSet.from_parts(clean_training_metadata(t.film_metadata), catalog)
    try:
        predicted = predict_from(spark, ts, upcoming)
    finally:
        ts.release()
    pages = upcoming.select("movie_title", numeric_id_from_url("movie_imdb_link").alias("page_id"))
    rated = catalog.where(F.col("rating").isNotNull()).select(
        "movieid", F.col("imdbid").try_cast("long").alias("page_id"), F.col("rating").alias("actual")
    )
    return (
        predicted.join(pages, "movie_title")
        .join(rated, "page_id")
        .select("movie_title", "movieid", F.col("rating").alias("predicted"), "actual")
        .withColumn("correct", F.col("predicted") == F.col("actual"))
    )
