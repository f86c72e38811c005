"""Jobs over the catalogue's original file formats.

The same operators as the table jobs, fed from files: headered CSVs of films,
ratings and links (camel-case ``movieId``/``imdbId`` headers), a JSON array
(or JSON lines) of scraped records with a headerless ``code,rate`` currency
file, and headered metadata CSVs in any column order. Every file is read
with declared types, matched by header name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cinemetry.operators import ratings as R
from cinemetry.operators import records as RC
from cinemetry.plans.catalog import new_url_folder
from cinemetry.plans.metadata import clean_training_metadata, clean_upcoming_metadata
from cinemetry.schemas import CATALOG, FILM_METADATA, SCRAPED_FILMS, UPCOMING_FILMS
from cinemetry.session import run_folder
from cinemetry.sources import (
    KeyedTable,
    read_csv,
    read_json_array,
    read_json_lines,
    read_rates_csv,
    write_csv,
    write_json_lines,
)

MOVIES_CSV = T.StructType(
    [
        T.StructField("movieId", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]
)
RATINGS_CSV = T.StructType([T.StructField("movieId", T.LongType()), T.StructField("rating", T.DoubleType())])
LINKS_CSV = T.StructType([T.StructField("movieId", T.LongType()), T.StructField("imdbId", T.LongType())])


def build_catalog_from_files(
    spark: SparkSession,
    movies_csv: str,
    ratings_csv: str,
    links_csv: str,
    target: str | None = None,
    mode: str = "error",
    url_list_path: str | None = None,
    single_url_file: bool = False,
) -> DataFrame:
    """Rated catalogue from the three headered CSV files, stored keyed by movieid.

    The ratings file is by far the largest; it is split across tasks (no
    quoted line breaks, so no whole-file read) and reduced per film before
    the joins. Also writes the page-URL list as JSON lines.
    """
    movies = read_csv(spark, movies_csv, MOVIES_CSV).withColumnRenamed("movieId", "movie_id")
    ratings = read_csv(spark, ratings_csv, RATINGS_CSV, multiline=False).withColumnRenamed("movieId", "movie_id")
    links = (
        read_csv(spark, links_csv, LINKS_CSV, multiline=False)
        .withColumnRenamed("movieId", "movie_id")
        .withColumnRenamed("imdbId", "imdb_id")
    )
    target = target or run_folder(spark, "catalog")
    store = KeyedTable(spark, target, ["movieid"], CATALOG)
    stored = store.write(R.build_catalog(movies, ratings, links), mode=mode, unique=True)
    write_json_lines(R.catalog_urls(stored), url_list_path or new_url_folder(target), single_file=single_url_file)
    return stored


def read_scraped_records(spark: SparkSession, path: str, json_array: bool = True) -> DataFrame:
    """Scraped records from one JSON array file or from JSON lines, with the nested schema."""
    if json_array:
        return read_json_array(spark, path, SCRAPED_FILMS)
    return read_json_lines(spark, path, SCRAPED_FILMS)


def normalize_record_file(
    spark: SparkSession, records_path: str, rates_csv: str, out_csv: str, json_array: bool = True
) -> DataFrame:
    """Flatten a scraped-record file into a headered metadata CSV and read it back.

    A currency code listed twice in the rates file keeps its later line.
    Records that cannot be flattened are left out (see ``normalize_rejects``).
    """
    records = read_scraped_records(spark, records_path, json_array)
    flat = RC.normalize_records(records, read_rates_csv(spark, rates_csv), fx_order="line_pos")
    write_csv(flat, out_csv)
    return read_csv(spark, out_csv, FILM_METADATA, blank_text=False)


def load_metadata_file(
    spark: SparkSession, csv_path: str, target: str | None = None, upcoming: bool = False, mode: str = "error"
) -> DataFrame:
    """Clean a metadata CSV (training or films to score) and store it keyed by title."""
    schema = UPCOMING_FILMS if upcoming else FILM_METADATA
    others = [name for name in schema.fieldNames() if name != "movie_title"]
    raw = read_csv(spark, csv_path, schema, blank_text=False, optional=others)
    cleaned = clean_upcoming_metadata(raw) if upcoming else clean_training_metadata(raw)
    store = KeyedTable(spark, target or run_folder(spark, "metadata_file"), ["movie_title"], schema)
    return store.write(cleaned, mode=mode, unique=True)
