"""Training rows, category vocabularies, encoding, the split and the three classifiers.

Design notes for large inputs:

* Vocabularies are ranked without gathering a column's values in one task:
  distinct values are range-partitioned and sorted, each row gets its
  position within its partition, and a small table of per-partition counts
  (bounded by partitions x columns) turns positions into global indexes.
* Only bounded things reach the driver: vocabulary sizes, Naive Bayes class
  totals (classes x features) and the fitted trees.
* Encoding joins each column to its vocabulary; a vocabulary is broadcast
  only when its (already counted) size is under ``BROADCAST_MAX_VALUES``,
  otherwise the join shuffles and adaptive execution splits skewed values.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import DecisionTreeClassifier, NaiveBayes, RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinemetry.functions import numeric_id_from_url
from cinemetry.operators.joins import lookup_join
from cinemetry.schemas import CATEGORICAL_FEATURES, CONTINUOUS_FEATURES, FEATURE_CODE_NAMES, N_CLASSES
from cinemetry.session import checkpoint_root

BROADCAST_MAX_VALUES = 2_000_000
SPLIT_SEED = "17"
FOLD_SEED = "23"
FOREST_SEED = 17
TREE_DEPTH = 8
N_TREES = 6
#: Ranges that the values of a numeric feature are dealt to before the trees see them.
NUMERIC_RANGES = 64
# Memory for the split statistics of one pass over the data. The number of
# bins grows with the largest vocabulary (directors, actors), so a larger
# budget lets each pass split more tree nodes at once.
TREE_MEMORY_MB = 512

TRAINING_COLUMNS = [
    "movie_title",
    "movieid",
    *CATEGORICAL_FEATURES,
    *CONTINUOUS_FEATURES,
    "rating",
]


# -- training rows ----------------------------------------------------------------


def joined_training_rows(cleaned_metadata: DataFrame, catalog: DataFrame) -> DataFrame:
    """Cleaned metadata joined to catalogue star classes by title-page id.

    The metadata id is parsed from its link; the catalogue's imdbid is read as an integer. A link without a readable id
    matches nothing; an id shared by several catalogue films gives a row each.
    """
    meta = cleaned_metadata.withColumn("_page_id", numeric_id_from_url("movie_imdb_link")).where(
        F.col("_page_id").isNotNull()
    )
    cat = catalog.select(
        "movieid", F.col("imdbid").try_cast("long").alias("_page_id"), "rating"
    ).where(F.col("_page_id").isNotNull())
    return meta.join(cat, "_page_id").select(*TRAINING_COLUMNS)


def training_rows(cleaned_metadata: DataFrame, catalog: DataFrame) -> DataFrame:
    """Joined rows with a value in every feature and the label ('' counts as a value)."""
    return joined_training_rows(cleaned_metadata, catalog).dropna(
        subset=[*CATEGORICAL_FEATURES, *CONTINUOUS_FEATURES, "rating"]
    )


def training_coverage(cleaned_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """For each catalogue film, how many metadata rows name it and how many of them could train a model.

    ``cleaned_rows`` still holds every metadata row. They are counted per page
    id before the join, so a film named by very many rows costs no more.
    """
    usable = F.lit(True)
    for c in [*CATEGORICAL_FEATURES, *CONTINUOUS_FEATURES]:
        usable = usable & F.col(c).isNotNull()
    counts = (
        cleaned_rows.groupBy(numeric_id_from_url("movie_imdb_link").alias("_page_id"))
        .agg(F.count(F.lit(1)).alias("_rows"), F.count_if(usable).alias("_usable"))
        .where(F.col("_page_id").isNotNull())
    )
    films = catalog.select("movieid", F.col("imdbid").try_cast("long").alias("_page_id"), "rating")
    n_usable = F.when(F.col("rating").isNotNull(), F.coalesce("_usable", F.lit(0))).otherwise(0)
    status = F.when(F.col("n_metadata") == 0, "no_metadata").when(F.col("n_usable") == 0, "incomplete").otherwise("usable")
    return (
        films.join(counts, "_page_id", "left")
        .select("movieid", F.coalesce("_rows", F.lit(0)).alias("n_metadata"), n_usable.alias("n_usable"))
        .withColumn("status", status)
    )


# -- vocabularies ---------------------------------------------------------------------


def _value_pairs(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    return rows.select(F.explode(pairs).alias("p")).select("p.column_name", "p.value").where(
        F.col("value").isNotNull()
    )


def vocabulary(
    rows: DataFrame, columns: Sequence[str] = CATEGORICAL_FEATURES, n_partitions: int | None = None
) -> DataFrame:
    """Distinct values of each column with their 0-based code-point-order index.

    Columns: column_name, value, index. The ranking is distributed: values
    are range-partitioned by (column, value), numbered within partitions, and
    offset by the counts of earlier partitions. The numbered table is
    checkpointed to the shared folder so positions stay fixed if a task is
    re-run.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    n = n_partitions or spark.sparkContext.defaultParallelism
    distinct = _value_pairs(rows, columns).distinct()
    numbered = (
        distinct.repartitionByRange(n, "column_name", "value")
        .sortWithinPartitions("column_name", "value")
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    per_part = numbered.groupBy("column_name", "_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    earlier = Window.partitionBy("column_name").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    # one row per (column, partition): bounded by the partition count
    offsets = F.broadcast(offsets.select("column_name", "_part", "_first", "_offset"))
    return numbered.join(offsets, ["column_name", "_part"]).select(
        "column_name",
        "value",
        (F.col("_offset") + F.col("_pos") - F.col("_first")).cast("int").alias("index"),
    )


def vocabulary_sizes(rows: DataFrame, columns: Sequence[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """Exact number of distinct non-null values per column: (column_name, n_values)."""
    return _value_pairs(rows, columns).distinct().groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_values")
    )


def approx_vocabulary_sizes(
    rows: DataFrame, columns: Sequence[str] = CATEGORICAL_FEATURES, lg_config_k: int = 12
) -> DataFrame:
    """Estimated distinct counts per column from HLL sketches, one aggregation pass."""
    est = rows.agg(
        *[F.round(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), lg_config_k)), 0).alias(c) for c in columns]
    )
    stacked = ", ".join(f"'{c}', cast(`{c}` as double)" for c in columns)
    return est.selectExpr(f"stack({len(columns)}, {stacked}) as (column_name, n_values_approx)")


@dataclass
class Vocabulary:
    """A fitted vocabulary: its (column_name, value, index) table and sizes per column."""

    table: DataFrame
    sizes: dict[str, int]

    @classmethod
    def fit(cls, rows: DataFrame, columns: Sequence[str] = CATEGORICAL_FEATURES) -> Vocabulary:
        """Rank the values and keep the finished table in the shared checkpoint folder.

        Encoding joins read the stored table instead of re-running the
        ranking, and only the per-column sizes reach the driver.
        """
        return cls.of(vocabulary(rows, columns).checkpoint(eager=True), columns)

    @classmethod
    def of(cls, table: DataFrame, columns: Sequence[str] = CATEGORICAL_FEATURES) -> Vocabulary:
        """The vocabulary that a finished table holds."""
        counted = {
            r["column_name"]: int(r["n_values"])
            for r in table.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_values")).collect()
        }
        return cls(table, {c: counted.get(c, 0) for c in columns})

    def encode(
        self, df: DataFrame, columns: Sequence[str] = CATEGORICAL_FEATURES, names=FEATURE_CODE_NAMES
    ) -> DataFrame:
        """Add a code column per feature; unseen or null values get the vocabulary size.

        A column's vocabulary is broadcast only when its counted size is under
        the bound; otherwise it joins by shuffle with hot values split off
        (see ``cinemetry.operators.joins``).
        """
        out = df
        for c in columns:
            code = names[c]
            if self.sizes.get(c, 0) <= BROADCAST_MAX_VALUES:
                lookup = F.broadcast(
                    self.table.where(F.col("column_name") == c).select(
                        F.col("value").alias(f"_v_{c}"), F.col("index").alias(f"_i_{c}")
                    )
                )
                out = out.join(lookup, out[c] == lookup[f"_v_{c}"], "left").drop(f"_v_{c}")
            else:
                # a large vocabulary is joined by shuffle, with values that
                # cover a large share of the rows (one language, say) split off
                lookup = self.table.where(F.col("column_name") == c).select(
                    F.col("value").alias(c), F.col("index").alias(f"_i_{c}")
                )
                # the split join reads its input several times: fix it first
                checkpoint_root(out.sparkSession)
                out = lookup_join(out.checkpoint(eager=True), lookup, [c], "left")
            out = out.withColumn(code, F.coalesce(F.col(f"_i_{c}"), F.lit(self.sizes.get(c, 0))).cast("int")).drop(
                f"_i_{c}"
            )
        return out


# -- split ------------------------------------------------------------------------------


def is_validation(title: str | Column = "movie_title", seed: str = SPLIT_SEED) -> Column:
    """True for about a tenth of titles: md5('<seed>:' + title), first 8 hex digits, mod 10 == 0."""
    t = F.col(title) if isinstance(title, str) else title
    head = F.substring(F.md5(F.concat(F.lit(seed + ":"), t)), 1, 8)
    return (F.conv(head, 16, 10).cast("long") % 10) == 0


def fold(title: str | Column = "movie_title", folds: int = 3, seed: str = FOLD_SEED) -> Column:
    """A title's fold, from 0: md5('<seed>:' + title), first 8 hex digits, mod ``folds``."""
    t = F.col(title) if isinstance(title, str) else title
    return (F.conv(F.substring(F.md5(F.concat(F.lit(seed + ":"), t)), 1, 8), 16, 10).cast("long") % folds).cast("int")


# -- features ---------------------------------------------------------------------------


def _code_columns() -> list[str]:
    return [FEATURE_CODE_NAMES[c] for c in CATEGORICAL_FEATURES]


def numeric_ranges(rows: DataFrame, columns: Sequence[str] = CONTINUOUS_FEATURES, ranges: int = NUMERIC_RANGES) -> dict[str, list[float]]:
    """Upper bounds of ranges that hold about equally many of each column's values."""
    shares = [i / ranges for i in range(1, ranges)]
    bounds = rows.agg(*[F.percentile_approx(F.col(c).cast("double"), shares).alias(c) for c in columns]).first()
    return {c: sorted(set(bounds[c] or [])) for c in columns}


def _range_number(value: Column, bounds: Sequence[float]) -> Column:
    """How many of the bounds a value exceeds."""
    return F.size(F.filter(F.array(*map(F.lit, bounds)).cast("array<double>"), lambda b: b < value)).cast("double")


def with_features(
    encoded: DataFrame,
    sizes: dict[str, int],
    categorical: set[str] | None = None,
    label: str | None = "label",
    ranges: dict[str, list[float]] | None = None,
) -> DataFrame:
    """Assemble the 7-feature vector (5 codes, budget, likes) with categorical metadata.

    A code column is declared categorical with arity size + 1 (the extra
    value is the unseen code); ``categorical`` limits which are declared.
    The label is declared nominal with six classes. With ``ranges`` the two
    numeric features are the numbers of their ranges: the trees' bins follow the
    largest vocabulary, and numeric features would otherwise use as many.
    """
    codes = _code_columns()
    declared = set(CATEGORICAL_FEATURES) if categorical is None else categorical
    cols = []
    for c in CATEGORICAL_FEATURES:
        name = FEATURE_CODE_NAMES[c]
        col = F.col(name).cast("double")
        if c in declared:
            meta = {"ml_attr": {"type": "nominal", "num_vals": sizes[c] + 1, "name": name}}
            col = col.alias(f"_f_{name}", metadata=meta)
        else:
            col = col.alias(f"_f_{name}", metadata={"ml_attr": {"type": "numeric", "name": name}})
        cols.append(col)
    for c in CONTINUOUS_FEATURES:
        value = F.col(c).cast("double")
        cols.append((_range_number(value, ranges[c]) if ranges else value).alias(f"_f_{c}"))
    extra = [c for c in encoded.columns if c not in {f"_f_{x}" for x in codes + CONTINUOUS_FEATURES}]
    if label is not None:
        label_meta = {"ml_attr": {"type": "nominal", "num_vals": N_CLASSES, "name": "label"}}
        extra = [c for c in extra if c != "label"]
        cols.append(F.col(label).cast("double").alias("label", metadata=label_meta))
    prepared = encoded.select(*extra, *cols)
    assembler = VectorAssembler(
        inputCols=[f"_f_{c}" for c in codes + CONTINUOUS_FEATURES], outputCol="features", handleInvalid="error"
    )
    return assembler.transform(prepared)


def max_bins(sizes: dict[str, int], categorical: set[str]) -> int:
    """Bins for the trees: at least 32 and at least the largest declared arity."""
    largest = max([sizes[c] + 1 for c in categorical] or [0])
    return max(32, largest)


def enough_rows(train_features: DataFrame, sizes: dict[str, int], n_training_rows: int) -> DataFrame:
    """Training rows with a ``weight`` of 1, and as many of weight 0 as the largest arity needs.

    Spark's trees take no categorical feature with more values than rows. Rows
    without weight change no count, no split and no sample of the others.
    """
    missing = max_bins(sizes, set(CATEGORICAL_FEATURES)) - n_training_rows
    weighted = train_features.withColumn("weight", F.lit(1.0))
    if missing <= 0:
        return weighted
    empty = weighted.limit(1).withColumn("weight", F.lit(0.0))
    return weighted.unionByName(empty.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(missing)))).drop("_copy"))


def in_fixed_order(rows: DataFrame, n_rows: int) -> DataFrame:
    """The rows in partitions and an order that depend on the rows alone, since a forest samples them by place."""
    parts = max(8, n_rows // 100_000)
    return rows.repartition(parts, "movie_title", "movieid").sortWithinPartitions("movie_title", "movieid")


# -- forest vote ------------------------------------------------------------------------


def _is_class(k: int):
    return lambda vote: vote == k


def majority_vote(prediction_cols: Sequence[str], n_classes: int = N_CLASSES) -> Column:
    """Class with the most votes; ties go to the lower class."""
    votes = F.array(*[F.col(p).cast("int") for p in prediction_cols])
    tallies = [F.struct(F.size(F.filter(votes, _is_class(k))).alias("n"), F.lit(-k).alias("k")) for k in range(n_classes)]
    return (-F.greatest(*tallies)["k"]).cast("int")


@dataclass
class TrainedModels:
    """The fitted models; ``tree`` is None where only the forest was asked for."""

    tree: object
    forest: object
    sizes: dict[str, int]
    categorical: set[str]
    ranges: dict[str, list[float]] | None = None

    def features(self, coded: DataFrame, label: str | None = "label") -> DataFrame:
        """Coded rows with the features that the models were trained on."""
        return with_features(coded, self.sizes, self.categorical, label, self.ranges)

    def predict_tree(self, features: DataFrame) -> DataFrame:
        return (
            self.tree.setPredictionCol("_pred").setRawPredictionCol("_raw").setProbabilityCol("_prob")
            .transform(features)
            .withColumn("prediction", F.col("_pred").cast("int"))
            .drop("_pred", "_raw", "_prob")
        )

    def predict_forest(self, features: DataFrame) -> DataFrame:
        """Each tree predicts, then a majority vote (not averaged probabilities)."""
        out = features
        names = []
        for i, tree in enumerate(self.forest.trees):
            name = f"_t{i}"
            out = tree.setPredictionCol(name).setRawPredictionCol(f"_r{i}").setProbabilityCol(f"_q{i}").transform(out)
            out = out.drop(f"_r{i}", f"_q{i}")
            names.append(name)
        return out.withColumn("prediction", majority_vote(names)).drop(*names)


def _weighted(train_features: DataFrame) -> DataFrame:
    return train_features if "weight" in train_features.columns else train_features.withColumn("weight", F.lit(1.0))


def train_tree(train_features: DataFrame, sizes: dict[str, int], categorical: set[str], seed: int = FOREST_SEED):
    """One Gini decision tree of depth 8 over the assembled features."""
    return DecisionTreeClassifier(
        featuresCol="features",
        labelCol="label",
        weightCol="weight",
        impurity="gini",
        maxDepth=TREE_DEPTH,
        maxBins=max_bins(sizes, categorical),
        maxMemoryInMB=TREE_MEMORY_MB,
        seed=seed,
    ).fit(_weighted(train_features))


def train_forest(
    train_features: DataFrame,
    sizes: dict[str, int],
    categorical: set[str],
    seed: int = FOREST_SEED,
    n_trees: int = N_TREES,
    depth: int = TREE_DEPTH,
):
    """By default six such trees, on bootstrap samples, each split on a random feature subset."""
    return RandomForestClassifier(
        featuresCol="features",
        labelCol="label",
        weightCol="weight",
        impurity="gini",
        maxDepth=depth,
        maxBins=max_bins(sizes, categorical),
        numTrees=n_trees,
        featureSubsetStrategy="auto",
        maxMemoryInMB=TREE_MEMORY_MB,
        seed=seed,
    ).fit(_weighted(train_features))


def save_forest(models: TrainedModels, vocab: Vocabulary, folder: str) -> None:
    """Store the forest with the vocabularies and ranges that code its features, in a new folder."""
    models.forest.write().save(f"{folder}/forest")
    ranges = [(c, bounds) for c, bounds in (models.ranges or {}).items()]
    vocab.table.sparkSession.createDataFrame(ranges, "column_name string, bounds array<double>").coalesce(1).write.parquet(f"{folder}/ranges")
    vocab.table.write.parquet(f"{folder}/vocabulary")


def load_forest(spark: SparkSession, folder: str) -> tuple[TrainedModels, Vocabulary]:
    """The forest and vocabularies that ``save_forest`` stored."""
    vocab = Vocabulary.of(spark.read.parquet(f"{folder}/vocabulary"))
    forest = RandomForestClassificationModel.load(f"{folder}/forest")
    ranges = {r.column_name: r.bounds for r in spark.read.parquet(f"{folder}/ranges").collect()}
    return TrainedModels(None, forest, vocab.sizes, set(CATEGORICAL_FEATURES), ranges or None), vocab


def train_trees(
    train_features: DataFrame,
    sizes: dict[str, int],
    categorical: set[str],
    seed: int = FOREST_SEED,
    only_forest: bool = False,
) -> TrainedModels:
    """Fit the decision tree (unless ``only_forest``) and the random forest on the same features."""
    return TrainedModels(
        None if only_forest else train_tree(train_features, sizes, categorical, seed),
        train_forest(train_features, sizes, categorical, seed),
        sizes,
        categorical,
    )


# -- naive bayes --------------------------------------------------------------------------


def predict_naive_bayes(train: DataFrame, rows: DataFrame, code_cols: Sequence[str], label: str = "label") -> DataFrame:
    """``rows`` with the ``prediction`` of a multinomial Naive Bayes (smoothing 1) fitted to ``train``.

    Without training rows every prediction is null.
    """
    classes = sorted(r[0] for r in train.select(F.col(label).cast("int")).distinct().collect())
    if not classes:
        return rows.withColumn("prediction", F.lit(None).cast("int"))
    known = F.array(*[F.lit(c) for c in classes])
    codes = VectorAssembler(inputCols=list(code_cols), outputCol="_codes")
    numbered = train.withColumn("_class", (F.array_position(known, F.col(label).cast("int")) - 1).cast("double"))
    learner = NaiveBayes(featuresCol="_codes", labelCol="_class", predictionCol="_place", rawPredictionCol="_raw", probabilityCol="_prob", smoothing=1.0)
    scored = learner.fit(codes.transform(numbered)).transform(codes.transform(rows))
    return scored.withColumn("prediction", F.element_at(known, F.col("_place").cast("int") + 1)).drop("_codes", "_place", "_raw", "_prob")
