"""Jobs that look at each rating or page with what was known at its time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetry.functions import person_id, title_id
from cinemetry.operators import history as H
from cinemetry.operators import pages as P
from cinemetry.session import checkpoint_root
from cinemetry.sources import Tables


def rating_before(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rating next to the film's and the user's mean just before it: training features that don't look ahead."""
    ratings = Tables(spark, tables_dir).film_ratings
    of_film = H.with_totals_before(ratings, "movie_id", "rating", "rated_at", ["film_n_before", "film_mean_before"])
    both = H.with_totals_before(of_film, "user_id", "rating", "rated_at", ["user_n_before", "user_mean_before"], source=ratings)
    return both.select(*ratings.columns, "film_n_before", "film_mean_before", "user_n_before", "user_mean_before")


def rating_sittings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's ratings grouped into sittings, which half an hour without a rating ends."""
    return H.sittings(Tables(spark, tables_dir).film_ratings)


def likes_when_fetched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The like counts of each title page's film, director and cast as they stood when the page was fetched."""
    t = Tables(spark, tables_dir)
    checkpoint_root(spark)
    person, film = F.lit("person_name_id"), F.lit("movie_title_id")
    members = F.transform("cast", lambda m: F.struct(F.lit("cast").alias("role"), person.alias("entity_type"), person_id(m["actor_link"]).alias("entity_id")))
    director = F.struct(F.lit("director").alias("role"), person.alias("entity_type"), person_id("director.director_link").alias("entity_id"))
    own = F.struct(F.lit("film").alias("role"), film.alias("entity_type"), title_id("url").alias("entity_id"))
    named = F.concat(F.array(own, director), F.coalesce(members, F.array())).alias("named")
    pages = P.page_fields(P.title_page_matches(t.title_pages)).select("page_id", "fetched_at", named).checkpoint()

    asked = pages.select("page_id", "fetched_at", F.inline("named")).where("entity_id is not null")
    likes = P.widget_like_counts(t.like_widgets).select("entity_type", "entity_id", "fetched_at", "likes").where("entity_id is not null").checkpoint()
    found = H.latest_before(asked, likes, ["entity_type", "entity_id"], "fetched_at", "likes")
    by_role = {role: F.when(F.col("role") == role, F.col("likes")) for role in ("film", "director", "cast")}
    found = found.groupBy("page_id").agg(
        F.max(by_role["film"]).alias("movie_likes"), F.max(by_role["director"]).alias("director_likes"), F.sum(by_role["cast"]).alias("total")
    )
    total = F.coalesce("total", F.lit(0)).cast("long").alias("cast_total_likes")
    return pages.select("page_id").join(found, "page_id", "left").select("page_id", "movie_likes", "director_likes", total)
