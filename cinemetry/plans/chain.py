"""The whole chain in one job: pages to stored predictions.

Crawled title pages and like widgets become nested records, records become
flat metadata (prices in dollars, top cast), the metadata is cleaned and
joined to the rated catalogue built from the ratings, the models are fitted
and the forest's predictions for the films to come are stored keyed by title.
The cleaned metadata is stored keyed by title too, so that other jobs can use it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetry.operators import ratings as R
from cinemetry.operators import records as RC
from cinemetry.plans.metadata import clean_upcoming_metadata, store_training_metadata
from cinemetry.plans.scraping import title_records_from
from cinemetry.plans.training import TrainingSet, predict_from
from cinemetry.schemas import SCRAPED_FILMS
from cinemetry.sources import Tables


def metadata_from_pages(pages: DataFrame, requests: DataFrame, widgets: DataFrame, fx: DataFrame) -> DataFrame:
    """Title pages to the 27 flat metadata columns; a film's link is the URL that its page was requested by."""
    records = title_records_from(pages, widgets).join(requests.select("page_id", "request_url"), "page_id", "left")
    records = records.withColumn("movie_imdb_link", F.col("request_url"))
    return RC.normalize_records(records.select(*SCRAPED_FILMS.fieldNames()), fx)


def pages_to_predictions(
    spark: SparkSession,
    tables_dir: str,
    target: str | None = None,
    mode: str = "error",
    show: bool = False,
    metadata_target: str | None = None,
) -> DataFrame:
    """Pages -> records -> metadata -> stored clean table -> models -> stored predictions."""
    t = Tables(spark, tables_dir)
    metadata = metadata_from_pages(t.title_pages, t.page_requests, t.like_widgets, t.fx_rates)
    metadata = store_training_metadata(spark, metadata, metadata_target, mode)
    catalog = R.build_catalog(t.films, t.film_ratings, t.film_links)
    ts = TrainingSet.from_parts(metadata, catalog)
    try:
        return predict_from(spark, ts, clean_upcoming_metadata(t.upcoming_films), target, mode, show)
    finally:
        ts.release()
