"""Streams and the monthly refresh: a stop and restart neither loses nor repeats rows."""

from __future__ import annotations

import datetime as dt
from pathlib import Path
from pyspark.sql import functions as F
from cinemetry.schemas import FILM_LINKS, FILM_RATINGS, FILMS
from cinemetry.streaming.ratings import film_totals_stream


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_rating_stream_restart(spark, sf001, scratch_dir):
    source = f"{scratch_dir}/arriving"
    ratings = spark.read.schema(FILM_RATINGS).parquet(f"{sf001}/film_ratings.parquet")
    ratings.repartition(4).write.parquet(source)
    state = f"{scratch_dir}/state"
    film_totals_stream(spark, source, state, max_batches=2)
    store = film_totals_stream(spark, source, state)
    store = film_totals_stream(spark, source, state)
    want = ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("rating").alias("n_ratings"), F.sum("rating").alias("rating_sum")
    )
    got = store.read()
    assert _sorted(got.select("movie_id", "n_rows", "n_ratings")) == _sorted(want.select("movie_id", "n_rows", "n_ratings"))


def _small_tables(spark, folder):
    # made-up films, links and ratings spread over three months, with a late row
    utc = dt.timezone.utc
    films = [(1, "Alpha (2001)", "Drama"), (2, "Beta", "Comedy"), (3, "Gamma", "(no genres listed)")]
    links = [(1, 1000001, None), (2, 1000002, 5)]
    ratings = [
        (10, 1, 4.0, dt.datetime(2020, 1, 3, tzinfo=utc)),
        (11, 1, 2.0, dt.datetime(2020, 2, 28, 23, 59, tzinfo=utc)),
        (12, 2, None, dt.datetime(2020, 2, 1, tzinfo=utc)),
        (12, 2, 3.5, dt.datetime(2020, 3, 1, tzinfo=utc)),
        (13, 1, 3.0, dt.datetime(2020, 1, 31, 23, 59, 59, tzinfo=utc)),
        (14, 3, 5.0, dt.datetime(2020, 3, 2, tzinfo=utc)),
        (10, 1, 4.0, dt.datetime(2020, 1, 3, tzinfo=utc)),
    ]
    spark.createDataFrame(films, FILMS).write.parquet(f"{folder}/films.parquet")
    spark.createDataFrame(links, FILM_LINKS).write.parquet(f"{folder}/film_links.parquet")
    spark.createDataFrame(ratings, FILM_RATINGS).write.parquet(f"{folder}/film_ratings.parquet")
