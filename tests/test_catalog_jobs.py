"""Catalogue jobs over small made-up tables with written-out answers."""

from __future__ import annotations

import datetime as dt

import pytest

from cinemetry.plans import records
from cinemetry.schemas import TABLE_SCHEMAS
from cinemetry.sources import Tables
from cinemetry.sources.files import read_json_array


@pytest.fixture
def tables(spark, scratch_dir):
    day = [dt.datetime(2020, 1, d) for d in range(1, 10)]
    rows = {
        "films": [(1, "One", "Drama"), (2, "Two", "Drama"), (3, "Three", "War"), (4, "Four", "War")],
        "film_links": [(1, 11, None), (2, 22, None), (4, 44, None)],
        "film_ratings": [
            (7, 1, 4.0, day[1]),
            (7, 1, 2.0, day[3]),
            (7, 1, None, day[3]),
            (7, 1, 3.0, day[3]),
            (7, 1, 5.0, day[2]),
            (8, 2, 4.0, day[0]),
            (8, 2, None, day[5]),
            (9, 3, 1.0, day[0]),
            (9, 3, 1.0, day[0]),
        ],
        "title_pages": [
            (1, "http://x.example/title/tt0000011/", 200, day[0], "<p>"),
            (2, "http://x.example/title/tt0000022/", 404, day[0], "<p>"),
            (3, "http://x.example/about", 200, day[0], "<p>"),
        ],
    }
    for name, values in rows.items():
        spark.createDataFrame(values, TABLE_SCHEMAS[name]).write.parquet(f"{scratch_dir}/{name}.parquet")
    return scratch_dir


def test_json_array_files(spark, odd, scratch_dir):
    want = Tables(spark, odd).scraped_films
    got = records.json_array_scan(spark, odd)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
    broken = f"{scratch_dir}/broken.json"
    with open(broken, "w") as f:
        f.write('[{"movie_title": "a"}, {"movie_ti')
    with pytest.raises(Exception):
        read_json_array(spark, broken, want.schema).collect()
