"""Rating aggregates and the rated catalogue.

Ratings are always reduced to one row per film before any join: the
per-film sums and counts are algebraic, so Spark combines them map-side and a
film holding a large share of all rating rows costs one partial row per
input partition in the shuffle, not its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetry.functions import rating_class, title_url


def film_rating_sums(ratings: DataFrame) -> DataFrame:
    """Per film: all rows, non-null ratings and their sum.

    Columns: movie_id, n_rows, n_ratings, rating_sum. These three are the
    mergeable state behind every mean in the catalogue.
    """
    return ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("rating").alias("n_ratings"),
        F.sum("rating").alias("rating_sum"),
    )


def mean_from_sums(n_ratings: str = "n_ratings", rating_sum: str = "rating_sum"):
    """Mean of the non-null ratings from their count and sum; null when there are none."""
    return F.when(F.col(n_ratings) > 0, F.col(rating_sum) / F.col(n_ratings))


def film_mean_rating(ratings: DataFrame) -> DataFrame:
    """Mean rating per film, unrounded. Columns: movieid, rating, n_ratings."""
    sums = film_rating_sums(ratings)
    return sums.select(
        F.col("movie_id").alias("movieid"),
        mean_from_sums().alias("rating"),
        F.col("n_ratings"),
    )


def catalog_from_sums(films: DataFrame, links: DataFrame, sums: DataFrame) -> DataFrame:
    """Join per-film sums to the film list and its links.

    Inner joins on movie_id: a film needs a list entry, a link and at least
    one rating row. Keeps ``imdb_id`` as a number for the URL list.
    Columns: movieid, title, genres, imdbid, rating, imdb_id.
    """
    return (
        films.select("movie_id", "title", "genres")
        .join(links.select("movie_id", "imdb_id"), "movie_id")
        .join(sums.select("movie_id", "n_ratings", "rating_sum"), "movie_id")
        .select(
            F.col("movie_id").alias("movieid"),
            "title",
            "genres",
            F.col("imdb_id").cast("string").alias("imdbid"),
            rating_class(mean_from_sums()).alias("rating"),
            "imdb_id",
        )
    )


def build_catalog(films: DataFrame, ratings: DataFrame, links: DataFrame) -> DataFrame:
    """Rated catalogue: every linked, rated film with its star class.

    Columns: movieid, title, genres, imdbid, rating (and imdb_id for URLs).
    """
    return catalog_from_sums(films, links, film_rating_sums(ratings))


def catalog_urls(catalog: DataFrame) -> DataFrame:
    """Page-URL list: one URL per catalogue film, in the crawler's field ``imdbid``."""
    ids = F.col("imdb_id") if "imdb_id" in catalog.columns else F.col("imdbid").cast("long")
    return catalog.select(title_url(ids).alias("imdbid"))


def rating_class_distribution(catalog: DataFrame) -> DataFrame:
    """Number of catalogue films per star class (null is its own class)."""
    return catalog.groupBy("rating").agg(F.count(F.lit(1)).alias("n_films"))


def ratings_by_genres(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rating counts and mean per genre string of the film list.

    Ratings are first reduced per film, then joined to the film list (an
    inner join drops ratings of unlisted films), then summed per genre
    string, so no raw rating row is shuffled by genre.
    """
    sums = film_rating_sums(ratings)
    per_genre = (
        sums.join(films.select("movie_id", "genres"), "movie_id")
        .groupBy("genres")
        .agg(
            F.count(F.lit(1)).alias("n_films"),
            F.sum("n_ratings").alias("n_ratings"),
            F.sum("rating_sum").alias("rating_sum"),
        )
    )
    return per_genre.select(
        "genres",
        "n_films",
        F.col("n_ratings").cast("long").alias("n_ratings"),
        mean_from_sums().alias("mean_rating"),
    )


def approx_distinct_raters(ratings: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct users per film from a mergeable HLL sketch.

    The sketch stays exact-coupon (sparse) for small films, so counts below
    a few hundred come out exact after rounding; large films get about 1.6%
    standard error at ``lg_config_k=12``. Sketches merge map-side, so a hot
    film ships one sketch per partition.
    """
    return ratings.groupBy("movie_id").agg(
        F.round(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)), 0)
        .cast("double")
        .alias("n_raters")
    ).withColumnRenamed("movie_id", "movieid")


def approx_rating_median(ratings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median of each film's non-null ratings.

    ``percentile_approx`` returns an actual rating value whose rank is within
    n/accuracy of the middle; its summary merges map-side.
    """
    return (
        ratings.where(F.col("rating").isNotNull())
        .groupBy("movie_id")
        .agg(F.percentile_approx("rating", 0.5, accuracy).alias("median_rating"))
        .withColumnRenamed("movie_id", "movieid")
    )
