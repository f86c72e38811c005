"""Jobs over scraped nested film records: field parsers and flattening."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetry.functions import join_sorted_list, parse_aspect_ratio, parse_likes
from cinemetry.operators import records as RC
from cinemetry.schemas import SCRAPED_FILMS
from cinemetry.session import run_folder
from cinemetry.sources import Tables, read_json_lines, write_json_lines
from cinemetry.sources.files import read_json_array, write_json_arrays


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).scraped_films


def fx_rates_last_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One dollar rate per currency code; a code listed twice keeps its later line."""
    return RC.fx_last_wins(Tables(spark, tables_dir).fx_rates)


def parsed_prices_usd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Budget and gross texts as whole dollars, converting known currency codes."""
    t = Tables(spark, tables_dir)
    priced = RC.with_prices_usd(t.scraped_films.select("movie_imdb_link", "budget", "gross"), t.fx_rates)
    return priced.select("movie_imdb_link", F.col("budget_usd").alias("budget"), F.col("gross_usd").alias("gross"))


def parsed_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running-time texts as minutes."""
    return _records(spark, tables_dir).select("movie_imdb_link", RC.duration_minutes().alias("duration"))


def parsed_aspect_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aspect-ratio texts as numbers."""
    return _records(spark, tables_dir).select(
        "movie_imdb_link", parse_aspect_ratio("aspect_ratio").alias("aspect_ratio")
    )


def genre_keyword_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre and keyword lists as pipe-joined strings (sorted, then stripped)."""
    return _records(spark, tables_dir).select(
        "movie_imdb_link",
        join_sorted_list("genres").alias("genres"),
        join_sorted_list("plot_keywords").alias("plot_keywords"),
    )


def parsed_first_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single values picked from the scraped lists and texts."""
    return _records(spark, tables_dir).select("movie_imdb_link", *RC.first_item_columns())


def movie_like_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each film's like-count text as an integer."""
    return _records(spark, tables_dir).select(
        "movie_imdb_link", parse_likes("num_facebook_like").alias("movie_facebook_likes")
    )


def cast_total_likes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of parsed like counts over each film's cast."""
    return _records(spark, tables_dir).select(
        "movie_imdb_link", RC.cast_total_likes("cast_info").alias("cast_total_facebook_likes")
    )


def top_three_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each film's three most-liked cast members with their like counts."""
    return _records(spark, tables_dir).select("movie_imdb_link", *RC.top_cast_columns("cast_info", 3))


def director_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each film's director name and parsed like count."""
    return _records(spark, tables_dir).select("movie_imdb_link", *RC.director_columns("director_info"))


def cast_entity_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person ids of cast and director links with their credit counts."""
    return RC.cast_entity_ids(_records(spark, tables_dir))


def normalize_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scraped records to 27 flat metadata columns with prices in dollars."""
    t = Tables(spark, tables_dir)
    return RC.normalize_records(t.scraped_films, t.fx_rates)


def normalize_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scraped records that cannot be flattened, with the first reason."""
    return RC.normalize_rejects(_records(spark, tables_dir))


def json_array_scan(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The scraped records saved as the crawler does, in files of one JSON array each, and loaded again."""
    path = path or run_folder(spark, "scraped_arrays")
    records = _records(spark, tables_dir)
    write_json_arrays(records, path)
    return read_json_array(spark, path, records.schema)


def nested_json_round_trip(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Save the scraped records as JSON lines and read them back with the declared nested schema."""
    path = path or run_folder(spark, "scraped_json")
    write_json_lines(_records(spark, tables_dir), path)
    return read_json_lines(spark, path, SCRAPED_FILMS)
