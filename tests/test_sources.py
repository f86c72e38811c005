"""Keyed tables, CSV and JSON round trips."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from cinemetry.schemas import FILM_METADATA, SCRAPED_FILMS
from cinemetry.sources import KeyedTable, NonEmptyTableError, read_csv, read_json_lines, write_csv, write_json_lines

SCHEMA = T.StructType(
    [T.StructField("k", T.LongType()), T.StructField("v", T.StringType()), T.StructField("n", T.IntegerType())]
)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_keyed_modes(spark, scratch_dir):
    store = KeyedTable(spark, f"{scratch_dir}/t", ["k"], SCHEMA)
    first = spark.createDataFrame([(1, "a", 1), (2, "b", 1), (None, "nokey", 1)], SCHEMA)
    assert _rows(store.write(first)) == [(1, "a", 1), (2, "b", 1)]
    with pytest.raises(NonEmptyTableError):
        store.write(first)
    incoming = spark.createDataFrame([(2, "B", 2), (3, "c", 2)], SCHEMA)
    assert _rows(store.write(incoming, mode="upsert")) == [(1, "a", 1), (2, "B", 2), (3, "c", 2)]
    assert _rows(store.write(incoming, mode="overwrite")) == [(2, "B", 2), (3, "c", 2)]
    assert len(store.versions()) == 3


def test_keyed_collapse_keeps_latest(spark, scratch_dir):
    store = KeyedTable(spark, f"{scratch_dir}/t", ["k"], SCHEMA)
    rows = spark.createDataFrame([(1, "old", 1), (1, "new", 5), (1, "mid", 3), (2, "x", 1)], SCHEMA)
    assert _rows(store.write(rows, order_by=["n"])) == [(1, "new", 5), (2, "x", 1)]


def test_unfinished_versions_are_not_read(spark, scratch_dir):
    store = KeyedTable(spark, f"{scratch_dir}/t", ["k"], SCHEMA)
    store.write(spark.createDataFrame([(1, "a", 1)], SCHEMA))
    # a folder without a commit marker, as a crashed writer leaves it
    spark.createDataFrame([(9, "half", 1)], SCHEMA).write.parquet(f"{scratch_dir}/t/v=000002")
    import os

    os.remove(f"{scratch_dir}/t/v=000002/_SUCCESS")
    assert _rows(store.read()) == [(1, "a", 1)]
    assert _rows(store.write(spark.createDataFrame([(2, "b", 1)], SCHEMA), mode="upsert")) == [(1, "a", 1), (2, "b", 1)]


def _meta_row(**values):
    row = {f.name: None for f in FILM_METADATA.fields}
    row.update(values)
    return tuple(row[f.name] for f in FILM_METADATA.fields)


def test_csv_round_trip_keeps_everything(spark, scratch_dir):
    # made-up metadata rows with awkward text for the test
    rows = [
        _meta_row(movie_title="Avatar\xa0", color="", director_name="García", gross=3_000_000_000, imdb_score=7.9),
        _meta_row(movie_title='Quote "inside", comma', plot_keywords="a|b", budget=None, aspect_ratio=2.35),
        _meta_row(movie_title="Line\nbreak", language=" lead", country="trail ", duration=0, imdb_score=0.1),
        _meta_row(movie_title="", movie_imdb_link="http://x/title/tt1/", title_year=None),
    ]
    df = spark.createDataFrame(rows, FILM_METADATA).fillna("", subset=[f.name for f in FILM_METADATA.fields
                                                                       if isinstance(f.dataType, T.StringType)])
    write_csv(df, f"{scratch_dir}/csv")
    back = read_csv(spark, f"{scratch_dir}/csv", FILM_METADATA)
    assert _rows(back) == _rows(df)


def test_csv_matches_columns_by_header(spark, scratch_dir):
    schema = T.StructType([T.StructField("b", T.IntegerType()), T.StructField("a", T.StringType())])
    spark.createDataFrame([("x", 1)], "a string, b int").write.option("header", "true").csv(f"{scratch_dir}/c")
    assert [tuple(r) for r in read_csv(spark, f"{scratch_dir}/c", schema).collect()] == [(1, "x")]
    capitals = T.StructType([T.StructField("B", T.IntegerType()), T.StructField("A", T.StringType())])
    assert [tuple(r) for r in read_csv(spark, f"{scratch_dir}/c", capitals).collect()] == [(1, "x")]
    more = T.StructType([*schema, T.StructField("z", T.StringType())])
    with pytest.raises(ValueError, match="has no column z"):
        read_csv(spark, f"{scratch_dir}/c", more)
    assert read_csv(spark, f"{scratch_dir}/c", more, optional=["z"], blank_text=False).first().z is None


def test_json_round_trip_nested(spark, scratch_dir, sf001):
    df = spark.read.schema(SCRAPED_FILMS).parquet(f"{sf001}/scraped_films.parquet")
    write_json_lines(df, f"{scratch_dir}/json")
    back = read_json_lines(spark, f"{scratch_dir}/json", SCRAPED_FILMS)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_rates_file_keeps_the_later_line(spark, scratch_dir):
    from cinemetry.operators.records import fx_last_wins
    from cinemetry.sources import read_rates_csv

    path = f"{scratch_dir}/ccy.csv"
    with open(path, "w", newline="") as f:
        # made-up rates for the test; BGN is listed twice
        f.write("GBP,1.25834\r\nBGN,0.5\r\nJPY,0.00874\r\nBGN,0.542\r\n")
    got = {r.code: r.rate for r in fx_last_wins(read_rates_csv(spark, path), "line_pos").collect()}
    assert got == {"GBP": 1.25834, "JPY": 0.00874, "BGN": 0.542}


def test_json_array_file(spark, scratch_dir):
    from cinemetry.sources import read_json_array

    path = f"{scratch_dir}/records.json"
    with open(path, "w") as f:
        f.write('[{"movie_imdb_link": "a", "genres": ["x", " y"], "cast_info": []},\n'
                ' {"movie_imdb_link": "b", "genres": [], "director_info": null}]')
    df = read_json_array(spark, path, SCRAPED_FILMS)
    got = sorted((r.movie_imdb_link, r.genres, r.cast_info) for r in df.collect())
    assert got == [("a", ["x", " y"], []), ("b", [], None)]


def test_sql_over_registered_views(spark, sf001):
    from cinemetry.sources import register_views

    register_views(spark, sf001, ["films", "film_links"])
    n = spark.sql("SELECT count(*) FROM films f JOIN film_links l ON f.movie_id = l.movie_id").first()[0]
    assert n == spark.read.parquet(f"{sf001}/film_links.parquet").count()


def test_keyed_delta_versions_and_compaction(spark, scratch_dir):
    store = KeyedTable(spark, f"{scratch_dir}/t", ["k"], SCHEMA)
    store.write(spark.createDataFrame([(1, "a", 1), (2, "b", 1)], SCHEMA))
    store.write(spark.createDataFrame([(2, "B", 2), (3, "c", 2)], SCHEMA), mode="upsert", delta=True)
    store.write(spark.createDataFrame([(3, "C", 3)], SCHEMA), mode="upsert", delta=True)
    want = [(1, "a", 1), (2, "B", 2), (3, "C", 3)]
    assert _rows(store.read()) == want
    # replaying a delta changes nothing
    store.write(spark.createDataFrame([(3, "C", 3)], SCHEMA), mode="upsert", delta=True)
    assert _rows(store.read()) == want
    assert _rows(store.compact()) == want
    assert _rows(store.write(spark.createDataFrame([(4, "d", 4)], SCHEMA), mode="upsert")) == want + [(4, "d", 4)]


def test_keyed_reads_old_versions(spark, scratch_dir):
    store = KeyedTable(spark, f"{scratch_dir}/t", ["k"], SCHEMA)
    store.write(spark.createDataFrame([(1, "a", 1)], SCHEMA))
    store.write(spark.createDataFrame([(1, "b", 2)], SCHEMA), mode="upsert", delta=True)
    store.write(spark.createDataFrame([(2, "c", 3)], SCHEMA), mode="upsert")
    v1, v2, v3 = store.versions()
    assert _rows(store.read(v1)) == [(1, "a", 1)]
    assert _rows(store.read(v2)) == [(1, "b", 2)]
    assert _rows(store.read(v3)) == _rows(store.read()) == [(1, "b", 2), (2, "c", 3)]
