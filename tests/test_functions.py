"""Column expressions against worked examples and a Python model of each rule."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinemetry.functions import (
    first_non_blank,
    grouped_count,
    join_sorted_list,
    numeric_id_from_url,
    parse_aspect_ratio,
    parse_duration,
    parse_likes,
    person_id,
    rating_class,
    strip_non_ascii,
    strip_ws,
    title_id,
    title_url,
)
from cinemetry.operators.records import cast_total_likes, director_columns, top_cast_columns


def _eval(spark, fn, values, dtype):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], T.StructType(
        [T.StructField("i", T.IntegerType()), T.StructField("v", dtype)]
    ))
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_rating_class_rounds_halves_away_from_zero(spark):
    assert _eval(spark, rating_class, [0.5, 2.5, 3.49, 4.5, None], T.DoubleType()) == [1, 3, 3, 5, None]


def test_title_url_pads_but_never_truncates(spark):
    got = _eval(spark, title_url, [42, 12345678, None], T.LongType())
    assert got[0] == "http://www.filmvault.example/title/tt0000042/?ref_=fn_tt_tt_1"
    assert "/tt12345678/" in got[1]
    assert got[2] is None


def test_numeric_id_from_url(spark):
    got = _eval(
        spark,
        numeric_id_from_url,
        ["http://h/title/tt0068646/?r=1", "http://h/title/tt1000003/", "http://h/title/ttab/x", None, "no id"],
        T.StringType(),
    )
    assert got == [68646, None, None, None, None]


def test_person_and_title_ids(spark):
    links = ["/name/nm0000338/?r", None, "/name/x/", "/name/nm12345678/", "/title/tt12345678/"]
    assert _eval(spark, person_id, links, T.StringType()) == ["nm0000338", None, None, "nm12345678", None]
    assert _eval(spark, title_id, links, T.StringType())[4] == "tt12345678"


def _likes_model(s):
    if not s:
        return 0
    if s.endswith("K") and re.fullmatch(r"[0-9]+", s[:-1]):
        return int(s[:-1]) * 1000
    if re.fullmatch(r"[0-9]+", s):
        return int(s)
    return 0


def test_parse_likes_vectors(spark):
    values = ["43K", "812", "8.5K", "1,234", "2M", "K", "", None, " 5", "0K"]
    assert _eval(spark, parse_likes, values, T.StringType()) == [_likes_model(v) for v in values]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="0123456789K.,M ", max_size=6), min_size=1, max_size=20))
def test_parse_likes_matches_model(spark, values):
    assert _eval(spark, parse_likes, values, T.StringType()) == [_likes_model(v) for v in values]


def test_parse_duration_vectors(spark):
    values = ["2h 49min", "169 min", "1,234 min", "2h", "", "90", None, "1h", "x min", "2h xh 5min", "1h 5"]
    assert _eval(spark, parse_duration, values, T.StringType()) == [169, 169, 1234, 120, 0, None, None, 60, None, None, 60]


def test_parse_aspect_ratio_vectors(spark):
    values = ["2.35 : 1", "16:9", "1.85 wide", "1,85", "wide", "", None]
    assert _eval(spark, parse_aspect_ratio, values, T.StringType()) == [2.35, 16.0, 1.85, None, None, None, None]


def test_join_sorted_list_sorts_before_stripping(spark):
    got = _eval(spark, join_sorted_list, [[" b", "a", " Z"], [], None], T.ArrayType(T.StringType()))
    assert got == ["Z|b|a", None, None]


def test_first_non_blank(spark):
    got = _eval(spark, first_non_blank, [["\n", " 2.35 : 1 "], [], ["\xa0", ""]], T.ArrayType(T.StringType()))
    assert got == ["2.35 : 1", "", ""]


def test_grouped_count(spark):
    assert _eval(spark, lambda c: grouped_count(c, first_word=True), ["2,238 user", "234 critics", "Review", None],
                 T.StringType()) == [2238, 234, None, None]
    assert _eval(spark, grouped_count, ["170,094", "12", "1.5"], T.StringType()) == [170094, 12, None]


def test_strip_removes_unicode_white_space(spark):
    values = ["\tSing\xa0", " a b ", "\u2003x\n", "", None, "\xa0\xa0"]
    assert _eval(spark, strip_ws, values, T.StringType()) == [
        None if v is None else v.strip() for v in values
    ]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=" \t\n\xa0\u2003\u3000abé", max_size=8), min_size=1, max_size=20))
def test_strip_matches_python(spark, values):
    assert _eval(spark, strip_ws, values, T.StringType()) == [v.strip() for v in values]


def test_strip_non_ascii(spark):
    assert _eval(spark, strip_non_ascii, ["Avatar\xa0", "García", "a\U0001f600b", None], T.StringType()) == [
        "Avatar",
        "Garca",
        "ab",
        None,
    ]


CAST = T.ArrayType(
    T.StructType(
        [
            T.StructField("actor_name", T.StringType()),
            T.StructField("actor_link", T.StringType()),
            T.StructField("actor_facebook_likes", T.StringType()),
        ]
    )
)


def test_cast_total_and_top_three(spark):
    # made-up cast lists for the test
    rows = [
        (1, [("A", "l", "5"), ("B", "l", "2K"), ("C", "l", "5"), ("D", "l", None)]),
        (2, []),
        (3, None),
    ]
    df = spark.createDataFrame(rows, T.StructType([T.StructField("i", T.IntegerType()), T.StructField("c", CAST)]))
    out = df.orderBy("i").select(cast_total_likes("c").alias("total"), *top_cast_columns("c")).collect()
    assert tuple(out[0]) == (2010, "B", 2000, "A", 5, "C", 5)
    assert tuple(out[1]) == (0, None, None, None, None, None, None)
    assert tuple(out[2]) == (None, None, None, None, None, None, None)


def test_director_columns(spark):
    d = T.StructType(
        [
            T.StructField("director_name", T.StringType()),
            T.StructField("director_link", T.StringType()),
            T.StructField("director_facebook_likes", T.StringType()),
        ]
    )
    df = spark.createDataFrame(
        [(1, None), (2, ("N", "l", None)), (3, ("M", "l", "3K"))],
        T.StructType([T.StructField("i", T.IntegerType()), T.StructField("d", d)]),
    )
    assert [tuple(r) for r in df.orderBy("i").select(*director_columns("d")).collect()] == [
        (None, None),
        ("N", 0),
        ("M", 3000),
    ]


@pytest.mark.parametrize("value", ["$237,000,000", "€5,000", "$1.5", "", "n/a"])
def test_price_amounts(spark, value):
    from cinemetry.functions import price_parts

    expected = {"$237,000,000": 237000000, "€5,000": 5000, "$1.5": 15, "": 0, "n/a": None}[value]
    got = _eval(spark, lambda c: price_parts(c)[1], [value], T.StringType())[0]
    assert got == expected


def test_line_breaks_and_numbers_beyond_an_int(spark):
    from pyspark.sql import functions as F

    from cinemetry.functions.parse import parse_duration, parse_likes
    from cinemetry.operators.records import cast_total_likes

    likes = spark.createDataFrame([("812\n",), ("43K\n",), ("43K",)], "s string").select(parse_likes("s")).collect()
    assert [r[0] for r in likes] == [0, 0, 43000]
    times = spark.createDataFrame([("99999999h",), ("99999999h 1min",), ("2h 5min",)], "s string").select(parse_duration("s")).collect()
    assert [r[0] for r in times] == [None, None, 125]
    cast = spark.range(1).select(F.expr("array(named_struct('actor_facebook_likes', '2000000K'), named_struct('actor_facebook_likes', '2000000K'))").alias("c"))
    assert cast.select(cast_total_likes("c")).first()[0] is None
