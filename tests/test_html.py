"""HTML parsing, selectors and page fields on pages built by the test."""

from __future__ import annotations

import gc

import pyarrow as pa
from pyspark.sql import functions as F

from cinemetry.operators.html import (
    Element,
    Selector,
    anywhere,
    child,
    evaluate,
    evaluate_all,
    parse_html,
    select_html,
)
from cinemetry.operators.pages import (
    WIDGET_SELECTORS,
    cast_members,
    page_fields,
    title_page_matches,
    widget_like_counts,
)


def _texts(html, *steps, take="text", attr=None):
    return evaluate(parse_html(html), Selector(tuple(steps), take, attr))


def test_script_bodies_are_raw_text():
    html = "<div id='a'><script>var s='<p>x</p>'; if (a<b) {s+='</div>';}</script><b>in</b></div><b>out</b>"
    assert _texts(html, anywhere("div", id="a"), child("b")) == ["in"]


def test_unclosed_paragraph_is_closed_by_a_block():
    html = "<div><p>one<div class='x'>two</div></div>"
    doc = parse_html(html)
    x = evaluate(doc, Selector((anywhere("div", class_="x"),)))
    assert x == ["two"]
    # the inner div is a sibling of the p, not its child
    assert _texts(html, anywhere("p"), child("div")) == []


def test_void_elements_and_entities():
    html = "<div><meta itemprop='m' content='x'>after&nbsp;&amp;&#8212;<br>tail</div>"
    got = _texts(html, anywhere("meta", itemprop="m"), take="following_text")
    assert got == ["after\xa0&—", "tail"]


def test_attribute_tests_compare_whole_values():
    html = "<span class='itemprop x'>no</span><span class='itemprop'>yes</span>"
    assert _texts(html, anywhere("span", class_="itemprop")) == ["yes"]


def test_first_text_contains_test_and_following_siblings():
    html = (
        "<div><h4>Budget:</h4>$1,000\n<span>(estimated)</span></div>"
        "<div><h4>Gross:</h4> $5</div>"
    )
    assert _texts(html, anywhere("h4", text_contains="Budget:"), take="following_text") == ["$1,000\n", "(estimated)"]


def _page(cast_rows, director=True, title="Velvet\xa0", votes="170,094"):
    # a made-up title page for the test
    rows = "".join(
        f"<tr class='{cls}'><td class='primary_photo'><img src='p.gif'></td>"
        f"<td class='itemprop'><a href='/name/nm{i:07d}/'><span class='itemprop'>Actor {i}</span></a></td></tr>"
        for i, cls in cast_rows
    )
    director_html = (
        "<span itemprop='director'><a href='/name/nm0500023/'><span>Dee Rector</span></a></span>" if director else ""
    )
    title_html = f"<div class='title_wrapper'><h1>{title}<span id='titleYear'>(<a href='/y'>2009</a>)</span></h1></div>"
    return (
        "<html><head><script>var s = '</div><p>';</script></head><body>"
        f"{title_html}"
        "<span itemprop='ratingValue'>6.3</span>"
        f"<span itemprop='ratingCount'>{votes}</span>"
        "<div><span><a href='reviews?x'>40 user</a></span><span><a href='externalreviews?x'>22 critic</a></span></div>"
        f"{director_html}"
        f"<table class='cast_list'>{rows}</table>"
        "<div class='see-more' itemprop='genre'><a href='/g'>Drama</a><a href='/g'>War</a></div>"
        "<div id='titleDetails'><div><a href='/s?country=c'>Canada</a></div>"
        "<div><a href='/s?primary_language=l'>English</a></div>"
        "<div><h4>Aspect Ratio:</h4>\n 1.85 : 1 </div></div>"
        "<time itemprop='duration'>\n  2h 49min\n</time>"
        "<p>an unclosed paragraph"
        "</body></html>"
    )


def test_page_fields_from_a_built_page(spark):
    pages = spark.createDataFrame(
        [
            (1, "http://x/title/tt1000001/", 200, _page([(1, "odd"), (2, "even"), (3, "odd"), (4, "even")])),
            (2, "http://x/title/tt1000002/", 404, _page([], director=False, votes="n/a")),
        ],
        "page_id long, url string, status int, html string",
    ).withColumn("fetched_at", F.current_timestamp())
    fields = page_fields(title_page_matches(pages)).orderBy("page_id").collect()
    first = fields[0]
    assert first["movie_title"] == "Velvet\xa0"
    assert first["title_year"] == "2009"
    assert first["num_voted_users"] == 170094
    assert first["num_user_for_reviews"] == 40
    assert first["num_critic_for_reviews"] == 22
    assert first["genres"] == ["Drama", "War"]
    assert first["country"] == ["Canada"]
    assert first["language"] == ["English"]
    assert first["aspect_ratio"] == "1.85 : 1"
    assert first["duration"] == ["\n  2h 49min\n"]
    assert first["director"]["director_name"] == "Dee Rector"
    assert first["director"]["director_link"] == "http://www.filmvault.example/name/nm0500023/"
    assert first["reject_reason"] is None
    second = fields[1]
    assert second["director"] is None
    assert second["reject_reason"] == "no_votes"

    members = cast_members(page_fields(title_page_matches(pages))).where("page_id = 1").orderBy("position").collect()
    # page rows 1, 2, 3, 4 come out odd rows first: 1, 3, 2, 4
    assert [m["actor_name"] for m in members] == ["Actor 1", "Actor 3", "Actor 2", "Actor 4"]
    assert [m["position"] for m in members] == [1, 2, 3, 4]


def test_widget_like_text(spark):
    # made-up like widgets for the test
    widgets = [
        ("person_name_id", "nm0000001", "<div id='u_0_2'><span>43K people like this.</span> <span>x</span></div>"),
        ("person_name_id", "nm0000002", "<div class='error'>Content not available</div>"),
        ("person_name_id", "nm0000003", "<div id='u_0_2'></div>"),
        ("person_name_id", "nm0000004", "<div id='u_0_2'><span> people like this</span></div>"),
        ("movie_title_id", "tt0000005", "<div id='u_0_2'><span>8.5K <b>people</b></span></div>"),
        ("movie_title_id", "tt0000006", "<div id='u_0_2'><p><span>812 people</span></p></div>"),
    ]
    df = spark.createDataFrame(widgets, "entity_type string, entity_id string, html string").withColumn(
        "fetched_at", F.current_timestamp()
    )
    got = {r["entity_id"]: (r["like_text"], r["likes"]) for r in widget_like_counts(df).collect()}
    assert got == {
        "nm0000001": ("43K", 43000),
        "nm0000002": (None, 0),
        "nm0000003": (None, 0),
        "nm0000004": ("", 0),
        "tt0000005": (None, 0),
        "tt0000006": ("812", 812),
    }
    assert list(WIDGET_SELECTORS) == ["like_sentence"]


def test_pages_plan_has_one_python_stage(spark, sf001):
    from cinemetry.plans.scraping import extract_title_records

    plan = extract_title_records(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan
    # pages and widgets are each parsed once, into checkpoints the plan reads
    assert plan.count("MapInArrow") == 0


def test_select_html_with_caller_selectors(spark):
    from cinemetry.operators.html import select_html

    # made-up pages for the test, including a missing and an empty one
    pages = spark.createDataFrame(
        [
            (1, "<ul><li><a href='/a'>A</a><li><a href='/b'>B &amp; C</a></ul>"),
            (2, None),
            (3, ""),
            (4, "<div id='x'><p>one<p>two</div><a href='/c'>C</a>"),
        ],
        "page_id long, html string",
    )
    selectors = {
        "links": Selector((anywhere("a"),), "attr", "href"),
        "link_texts": Selector((anywhere("li"), child("a"))),
        "paragraphs": Selector((anywhere("*", id="x"), child("p"))),
    }
    got = {r["page_id"]: r for r in select_html(pages, selectors, keep=("page_id",), min_partitions=3).collect()}
    assert got[1]["links"] == ["/a", "/b"] and got[1]["link_texts"] == ["A", "B & C"]
    assert got[2]["links"] == [] and got[3]["paragraphs"] == []
    assert got[4]["paragraphs"] == ["one", "two"] and got[4]["links"] == ["/c"]


def test_unknown_sections_comments_and_bare_less_than():
    page = "<![foo[x]]><h1>Less < More</h1><p><!-- note -->one</p>"
    assert _texts(page, anywhere("h1")) == ["Less < More"]
    assert _texts(page, anywhere("p"), take="string") == []
    assert _texts(page, anywhere("p"), anywhere()) == []


def test_parsed_pages_are_freed_at_once():
    gc.collect()
    gc.disable()
    try:
        found = evaluate_all("<div id=a><p>x<!-- y --></p><ul><li>z</ul></div>", {"p": Selector((anywhere("p"),))})
        assert found == {"p": ["x"]} and not any(isinstance(o, Element) for o in gc.get_objects())
    finally:
        gc.enable()


def test_matches_are_handed_on_every_few_pages(spark, monkeypatch):
    pages = spark.createDataFrame([(0, "<p>0</p>")], "page_id long, html string")
    given = []
    monkeypatch.setattr(type(pages), "mapInArrow", lambda self, run, schema: given.append(run))
    select_html(pages, {"p": Selector((anywhere("p"),))}, keep=("page_id",), min_partitions=1)
    batch = pa.RecordBatch.from_pydict({"page_id": list(range(250)), "html": [f"<p>{i}</p>" for i in range(250)]})
    found = list(given[0]([batch]))
    assert [b.num_rows for b in found] == [100, 100, 50]
    assert [r for b in found for r in b.to_pylist()] == [{"page_id": i, "p": [str(i)]} for i in range(250)]
