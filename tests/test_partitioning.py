"""Results do not depend on how the input is partitioned or ordered."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cinemetry.operators import cleaning as C
from cinemetry.operators import models as M
from cinemetry.operators import ratings as R
from cinemetry.plans.metadata import clean_training_metadata
from cinemetry.schemas import FILM_METADATA, FILM_RATINGS, FILMS, FILM_LINKS


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("layout", ["one", "many", "shuffled"])
def test_catalogue_and_reports_ignore_layout(spark, odd, layout):
    ratings = spark.read.schema(FILM_RATINGS).parquet(f"{odd}/film_ratings.parquet")
    films = spark.read.schema(FILMS).parquet(f"{odd}/films.parquet")
    links = spark.read.schema(FILM_LINKS).parquet(f"{odd}/film_links.parquet")
    meta = spark.read.schema(FILM_METADATA).parquet(f"{odd}/film_metadata.parquet")
    base = (
        _sorted(R.build_catalog(films, ratings, links).drop("imdb_id")),
        _sorted(R.ratings_by_genres(films, ratings)),
        _sorted(C.title_collisions(meta)),
        _sorted(clean_training_metadata(meta)),
    )
    if layout == "one":
        ratings, meta = ratings.coalesce(1), meta.coalesce(1)
    elif layout == "many":
        ratings, meta = ratings.repartition(13), meta.repartition(7)
    else:
        ratings = ratings.orderBy(F.rand(3)).repartition(5)
        meta = meta.orderBy(F.rand(4))
    again = (
        _sorted(R.build_catalog(films, ratings, links).drop("imdb_id")),
        _sorted(R.ratings_by_genres(films, ratings)),
        _sorted(C.title_collisions(meta)),
        _sorted(clean_training_metadata(meta)),
    )
    assert again[0] == base[0]
    assert again[2] == base[2]
    assert again[3] == base[3]
    for g, b in zip(again[1], base[1]):
        assert g[:3] == b[:3] and (g[3] is None) == (b[3] is None)
        assert g[3] is None or abs(g[3] - b[3]) < 1e-9


def test_vocabulary_ignores_layout(spark, odd):
    meta = clean_training_metadata(spark.read.schema(FILM_METADATA).parquet(f"{odd}/film_metadata.parquet"))
    one = _sorted(M.vocabulary(meta.coalesce(1), n_partitions=1))
    many = _sorted(M.vocabulary(meta.repartition(9), n_partitions=6))
    assert one == many
