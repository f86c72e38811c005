"""Jobs over the flat film metadata: cleaning, storing and quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetry.operators import cleaning as C
from cinemetry.schemas import (
    FILM_METADATA,
    TEXT_COLUMNS_TRAINING,
    TEXT_COLUMNS_UPCOMING,
    TRAINING_FILL,
    UPCOMING_FILL,
    UPCOMING_FILMS,
)
from cinemetry.session import run_folder
from cinemetry.sources import KeyedTable, Tables, read_csv, write_csv


def clean_training_rows(metadata: DataFrame) -> DataFrame:
    """Training metadata stripped and filled, every row kept."""
    return C.clean_columns(metadata, FILM_METADATA, TEXT_COLUMNS_TRAINING, TRAINING_FILL)


def clean_training_metadata(metadata: DataFrame) -> DataFrame:
    """Training metadata stripped, filled and one row per title (budget stays null)."""
    return C.clean_metadata(metadata, FILM_METADATA, TEXT_COLUMNS_TRAINING, TRAINING_FILL)


def clean_upcoming_metadata(upcoming: DataFrame) -> DataFrame:
    """Films to score stripped, filled (budget too) and one row per title."""
    return C.clean_metadata(upcoming, UPCOMING_FILMS, TEXT_COLUMNS_UPCOMING, UPCOMING_FILL)


def store_training_metadata(spark: SparkSession, metadata: DataFrame, target: str | None = None, mode: str = "error") -> DataFrame:
    """Clean flat metadata of any origin and store it keyed by title; returns the stored table."""
    store = KeyedTable(spark, target or run_folder(spark, "film_metadata"), ["movie_title"], FILM_METADATA)
    return store.write(clean_training_metadata(metadata), mode=mode, unique=True)


def load_training_metadata(
    spark: SparkSession, tables_dir: str, target: str | None = None, mode: str = "error"
) -> DataFrame:
    """Clean the training metadata and store it keyed by title; returns the stored table."""
    return store_training_metadata(spark, Tables(spark, tables_dir).film_metadata, target, mode)


def load_upcoming_metadata(
    spark: SparkSession, tables_dir: str, target: str | None = None, mode: str = "error"
) -> DataFrame:
    """Clean the films to score and store them keyed by title; returns the stored table."""
    cleaned = clean_upcoming_metadata(Tables(spark, tables_dir).upcoming_films)
    store = KeyedTable(spark, target or run_folder(spark, "upcoming_films"), ["movie_title"], UPCOMING_FILMS)
    return store.write(cleaned, mode=mode, unique=True)


def director_mean_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Film count and mean score per stripped director over distinct metadata rows."""
    return C.director_mean_score(Tables(spark, tables_dir).film_metadata)


def metadata_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Film counts and mean scores by country, language and year, with all subtotals (null: every value)."""
    distinct = Tables(spark, tables_dir).film_metadata.distinct()
    return clean_training_rows(distinct).cube("country", "language", "title_year").agg(
        F.count("*").alias("n_films"), F.avg("imdb_score").alias("mean_imdb_score")
    )


def metadata_imdb_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title-page id parsed from each training metadata link."""
    return C.metadata_imdb_ids(Tables(spark, tables_dir).film_metadata)


def ascii_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Film titles with every non-ASCII character removed."""
    return C.ascii_titles(Tables(spark, tables_dir).films)


def metadata_blank_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null, blank and padded values per text column of the training metadata."""
    return C.blank_counts(Tables(spark, tables_dir).film_metadata, TEXT_COLUMNS_TRAINING)


def title_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stripped titles shared by several metadata rows, with their distinct-row counts."""
    return C.title_collisions(Tables(spark, tables_dir).film_metadata)


def metadata_csv_round_trip(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the cleaned training metadata as headered CSV and read it back by header name."""
    path = path or run_folder(spark, "metadata_csv")
    write_csv(clean_training_metadata(Tables(spark, tables_dir).film_metadata), path)
    return read_csv(spark, path, FILM_METADATA)
