"""Record assembly, like lookups, cleaning rules and round trips, checked by brute force."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cinemetry.operators import pages as P
from cinemetry.plans import metadata, scraping
from cinemetry.schemas import FILM_METADATA, LIKE_WIDGETS, TEXT_COLUMNS_TRAINING, TITLE_PAGES, TRAINING_FILL
from cinemetry.streaming.pages import streaming_title_records


def _widget(text):
    return f"<html><body><div class='pluginSkin'><div id='u_0_2'><span>{text} people like this.</span></div></div></body></html>"


def _page(cast, director):
    # a made-up title page for the test
    rows = "".join(
        f"<tr class='{'odd' if i % 2 == 0 else 'even'}'><td class='itemprop'><a href='/name/{pid}/?ref'>"
        f"<span class='itemprop'>{name}</span></a></td></tr>"
        for i, (name, pid) in enumerate(cast)
    )
    d = f"<span itemprop='director'><a href='/name/{director}/'><span>The Director</span></a></span>" if director else ""
    return (
        "<div class='title_wrapper'><h1>Film&nbsp;</h1></div><span itemprop='ratingValue'>7.1</span>"
        f"<span itemprop='ratingCount'>1,234</span>{d}<table class='cast_list'>{rows}</table>"
    )


def test_records_carry_latest_like_counts(spark):
    utc = dt.timezone.utc
    old, new = dt.datetime(2020, 1, 1, tzinfo=utc), dt.datetime(2021, 1, 1, tzinfo=utc)
    pages = spark.createDataFrame(
        [
            (1, "http://www.filmvault.example/title/tt1000001/", 200, new,
             _page([("A", "nm0000001"), ("B", "nm0000002"), ("C", "nm0000003")], "nm0000009")),
            (2, "http://www.filmvault.example/title/tt1000002/", 200, new, _page([], None)),
        ],
        TITLE_PAGES,
    )
    widgets = spark.createDataFrame(
        [
            ("person_name_id", "nm0000001", old, _widget("1K")),
            ("person_name_id", "nm0000001", new, _widget("2K")),
            ("person_name_id", "nm0000003", new, _widget("8.5K")),
            ("person_name_id", "nm0000009", new, _widget("77")),
            ("movie_title_id", "tt1000001", new, _widget("5K")),
        ],
        LIKE_WIDGETS,
    )
    records = {r.page_id: r for r in scraping.title_records_from(pages, widgets).collect()}
    first = records[1]
    # page rows A (odd), B (even), C (odd): odd rows first
    assert [(m.actor_name, m.actor_facebook_likes) for m in first.cast_info] == [("A", "2K"), ("C", "8.5K"), ("B", None)]
    assert first.director_info.director_facebook_likes == "77"
    assert first.num_facebook_like == "5K"
    assert first.num_voted_users == 1234
    second = records[2]
    assert second.cast_info == [] and second.director_info is None and second.num_facebook_like is None


def test_entity_like_counts_brute_force(spark, sf001):
    counts = P.widget_like_counts(spark.read.parquet(f"{sf001}/like_widgets.parquet"))
    rows = counts.collect()
    latest, fetches = {}, {}
    for r in rows:
        k = (r.entity_type, r.entity_id)
        fetches[k] = fetches.get(k, 0) + 1
        if k not in latest or r.fetched_at > latest[k][0]:
            latest[k] = (r.fetched_at, set())
        if r.fetched_at == latest[k][0]:
            latest[k][1].add((r.like_text, r.likes))
    got = P.entity_like_counts(counts).collect()
    assert len(got) == len(latest)
    for r in got:
        k = (r.entity_type, r.entity_id)
        assert (r.like_text, r.likes) in latest[k][1]
        assert r.n_fetches == fetches[k]


def test_stream_extraction_equals_batch(spark, sf001, scratch_dir):
    streamed = streaming_title_records(spark, sf001, state_dir=f"{scratch_dir}/s")
    batch = scraping.extract_title_records(spark, sf001)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0


def _strip(v):
    return None if v is None else v.strip()


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_training_metadata_cleaning_rules(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    raw = spark.read.parquet(f"{tables_dir}/film_metadata.parquet").collect()
    cleaned = {r.movie_title: r for r in metadata.clean_training_metadata(
        spark.read.schema(FILM_METADATA).parquet(f"{tables_dir}/film_metadata.parquet")).collect()}
    candidates = {}
    for r in raw:
        row = r.asDict()
        for c in TEXT_COLUMNS_TRAINING:
            row[c] = _strip(row[c]) or ""
        for c, v in TRAINING_FILL.items():
            if row[c] is None:
                row[c] = v
        candidates.setdefault(row["movie_title"], []).append(row)
    assert set(cleaned) == set(candidates)
    for title, row in cleaned.items():
        assert row.asDict() in candidates[title]
        assert row.budget is None or isinstance(row.budget, int)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_csv_round_trip_equals_cleaned_rows(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    back = metadata.metadata_csv_round_trip(spark, tables_dir)
    source = metadata.clean_training_metadata(spark.read.schema(FILM_METADATA).parquet(f"{tables_dir}/film_metadata.parquet"))
    assert back.count() == source.count()
    assert back.exceptAll(source).count() == 0


def test_normalized_records_keep_valid_rows(spark, sf001):
    from cinemetry.plans import records

    flat = records.normalize_records(spark, sf001)
    rejects = records.normalize_rejects(spark, sf001)
    total = spark.read.parquet(f"{sf001}/scraped_films.parquet").count()
    assert flat.count() + rejects.count() == total
    assert flat.where(F.col("movie_title").isNull() | F.col("imdb_score").isNull()).count() == 0
