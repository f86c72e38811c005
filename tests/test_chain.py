"""The job from crawled pages to stored predictions."""

from __future__ import annotations

from cinemetry.plans import chain
from cinemetry.schemas import FILM_METADATA
from cinemetry.sources import KeyedTable


def test_pages_to_predictions(spark, sf001, scratch_dir):
    stored = f"{scratch_dir}/metadata"
    predicted = chain.pages_to_predictions(spark, sf001, metadata_target=stored).collect()
    upcoming = spark.read.parquet(f"{sf001}/upcoming_films.parquet").select("movie_title").collect()
    assert sorted(r.movie_title for r in predicted) == sorted({r.movie_title.strip() for r in upcoming})
    assert {r.rating for r in predicted} <= set(range(6))

    metadata = KeyedTable(spark, stored, ["movie_title"], FILM_METADATA).read().collect()
    requested = {r.request_url for r in spark.read.parquet(f"{sf001}/page_requests.parquet").collect()}
    titles = [r.movie_title for r in metadata]
    assert len(titles) == len(set(titles)) > 50
    assert all(r.movie_imdb_link in requested and r.movie_title == r.movie_title.strip() for r in metadata)
