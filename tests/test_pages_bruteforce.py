"""Page queries against an independent regular-expression reading of the same pages.

The stored pages are regular enough that each field can also be cut out with
a pattern; the Spark jobs (tree parse + selectors) must agree on every page.
"""

from __future__ import annotations

import html as H
import re

import pyarrow.parquet as pq
import pytest

from cinemetry.functions import SITE_ROOT
from cinemetry.plans import scraping


def _texts(segment):
    return [H.unescape(x) for x in re.split(r"<[^>]+>", segment) if x != ""]


def _all(pattern, text, flags=0):
    return [H.unescape(x) for x in re.findall(pattern, text, flags)]


def _expected(page_html):
    b = re.sub(r"<script>.*?</script>", "", page_html, flags=re.S)
    title = re.search(r'<div class="title_wrapper"><h1[^>]*>([^<]*)', b)
    details = re.search(r'<div id="titleDetails"[^>]*>(.*)', b, flags=re.S)
    details = details.group(1) if details else ""
    genre_block = re.search(r'<div [^>]*itemprop="genre"[^>]*>(.*?)</div>', b, flags=re.S)
    votes = _all(r'<span itemprop="ratingCount">([^<]*)</span>', b)[:1]
    aspect = [x.strip() for s in re.findall(r"<h4[^>]*>Aspect Ratio:</h4>(.*?)</div>", b, flags=re.S) for x in _texts(s)]
    names = {}
    for cls in ("odd", "even"):
        cells = re.findall(
            rf'<tr class="{cls}">.*?<td class="itemprop"[^>]*><a href="([^"]*)"[^>]*><span class="itemprop"[^>]*>([^<]*)</span>', b
        )
        names[cls] = [(H.unescape(n), SITE_ROOT + H.unescape(href)) for href, n in cells]
    director = re.search(r'<span itemprop="director"[^>]*><a href="([^"]*)"[^>]*><span[^>]*>([^<]*)</span>', b)
    return {
        "movie_title": H.unescape(title.group(1)) if title and title.group(1) else None,
        "title_year": (_all(r'<span id="titleYear">\(<a [^>]*>([^<]*)</a>', b) or [None])[0],
        "imdb_score": [x for x in _all(r'<span itemprop="ratingValue">([^<]*)</span>', b) if x],
        "num_voted_users": int(votes[0].replace(",", "")) if votes and re.fullmatch(r"\s*[0-9,]+\s*", votes[0]) else None,
        "duration": [x for x in _all(r'<time itemprop="duration"[^>]*>([^<]*)</time>', b) if x],
        "plot_keywords": _all(r'<a [^>]*><span itemprop="keywords">([^<]*)</span>', b),
        "genres": _all(r"<a [^>]*>([^<]*)</a>", genre_block.group(1)) if genre_block else [],
        "country": _all(r'<a href="[^"]*country[^"]*"[^>]*>([^<]*)</a>', details),
        "language": _all(r'<a href="[^"]*language[^"]*"[^>]*>([^<]*)</a>', details),
        "color": _all(r'<a href="[^"]*colors=[^"]*"[^>]*>([^<]*)</a>', b),
        "budget": [x for s in re.findall(r"<h4[^>]*>Budget:</h4>(.*?)</div>", b, flags=re.S) for x in _texts(s)],
        "gross": [x for s in re.findall(r"<h4[^>]*>Gross:</h4>(.*?)</div>", b, flags=re.S) for x in _texts(s)],
        "aspect_ratio": next((x for x in aspect if x), ""),
        "cast": names["odd"] + names["even"],
        "director": (H.unescape(director.group(2)), SITE_ROOT + H.unescape(director.group(1))) if director else (None, None),
    }


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_page_queries_match_pattern_reading(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    pages = pq.read_table(f"{tables_dir}/title_pages.parquet", columns=["page_id", "html"]).to_pylist()
    expected = {p["page_id"]: _expected(p["html"]) for p in pages}

    def by_page(df):
        return {r["page_id"]: r for r in df.collect()}

    ty = by_page(scraping.page_title_year(spark, tables_dir))
    sv = by_page(scraping.page_score_votes(spark, tables_dir))
    du = by_page(scraping.page_durations(spark, tables_dir))
    gk = by_page(scraping.page_genres_keywords(spark, tables_dir))
    clc = by_page(scraping.page_country_language_color(spark, tables_dir))
    lv = by_page(scraping.page_labelled_values(spark, tables_dir))
    di = by_page(scraping.page_director(spark, tables_dir))
    cast = {}
    for r in scraping.page_cast(spark, tables_dir).collect():
        cast.setdefault(r["page_id"], []).append((r["position"], r["actor_name"], r["actor_link"]))

    assert set(ty) == set(expected)
    for pid, e in expected.items():
        assert ty[pid]["movie_title"] == e["movie_title"], pid
        assert ty[pid]["title_year"] == e["title_year"], pid
        assert sv[pid]["imdb_score"] == e["imdb_score"], pid
        assert sv[pid]["num_voted_users"] == e["num_voted_users"], pid
        assert du[pid]["duration"] == e["duration"], pid
        assert gk[pid]["genres"] == e["genres"] and gk[pid]["plot_keywords"] == e["plot_keywords"], pid
        assert (clc[pid]["country"], clc[pid]["language"], clc[pid]["color"]) == (e["country"], e["language"], e["color"])
        assert (lv[pid]["budget"], lv[pid]["gross"], lv[pid]["aspect_ratio"]) == (e["budget"], e["gross"], e["aspect_ratio"])
        assert (di[pid]["director_name"], di[pid]["director_link"]) == e["director"], pid
        got_cast = [(n, link) for _, n, link in sorted(cast.get(pid, []))]
        assert got_cast == e["cast"], pid
