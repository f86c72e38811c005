"""Totals, latest values and sittings against versions that look at every earlier row."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from cinemetry.functions import person_id, title_id
from cinemetry.operators import history as H
from cinemetry.plans import history, scraping


def test_latest_value_up_to_a_moment(spark):
    pick = random.Random(4)
    day = datetime(2020, 1, 30)
    facts = [(pick.choice("ab"), day + timedelta(days=pick.randrange(90)), pick.randrange(50)) for _ in range(60)]
    asked = [(i, pick.choice("abc"), day + timedelta(days=pick.randrange(-5, 200))) for i in range(300)]
    found = H.latest_before(
        spark.createDataFrame(asked, "n int, k string, at timestamp"), spark.createDataFrame(facts, "k string, at timestamp, v int"), ["k"], "at", "v"
    )
    want = {n: max(((t, v) for key, t, v in facts if key == k and t <= at), default=(None, None))[1] for n, k, at in asked}
    assert {r.n: r.v for r in found.collect()} == want


def test_sittings_pass_from_month_to_month(spark):
    at = datetime(2020, 1, 31, 23, 0)
    # One user rates every 30 minutes for five weeks, pauses 31 minutes and rates twice more.
    times = [at + timedelta(minutes=30 * i) for i in range(48 * 35)]
    times += [times[-1] + timedelta(minutes=31), times[-1] + timedelta(minutes=40)]
    rows = [(1, i % 7, None if i % 2 else 4.0, t) for i, t in enumerate(times)] + [(2, 1, None, at)]
    found = H.sittings(spark.createDataFrame(rows, "user_id long, movie_id long, rating double, rated_at timestamp")).orderBy("user_id", "started_at")
    assert [tuple(r) for r in found.collect()] == [
        (1, times[0], times[-3], len(times) - 2, 7, 4.0), (1, times[-2], times[-1], 2, 2, 4.0), (2, at, at, 1, 1, None)
    ]


def test_likes_when_fetched(spark, sf001):
    likes = scraping.widget_like_counts(spark, sf001).collect()

    def count(kind, entity, at):
        return max(((w.fetched_at, w.likes) for w in likes if (w.entity_type, w.entity_id) == (kind, entity) and w.fetched_at <= at), default=(None, None))[1]

    pages = {r.page_id: r for r in spark.read.parquet(f"{sf001}/title_pages.parquet").select("page_id", "fetched_at", title_id("url").alias("film")).collect()}
    directors = {r[0]: r[1] for r in scraping.page_director(spark, sf001).select("page_id", person_id("director_link")).collect()}
    totals = dict.fromkeys(pages, 0)
    for page, person in scraping.page_cast(spark, sf001).select("page_id", person_id("actor_link")).collect():
        totals[page] += count("person_name_id", person, pages[page].fetched_at) or 0
    want = {i: (count("movie_title_id", p.film, p.fetched_at), count("person_name_id", directors.get(i), p.fetched_at), totals[i]) for i, p in pages.items()}
    found = history.likes_when_fetched(spark, sf001).collect()
    assert len(found) == len(pages) and {r.page_id: tuple(r)[1:] for r in found} == want
    assert any(w[0] for w in want.values()) and any(w[2] for w in want.values())


def test_sittings_take_more_tasks_for_more_ratings(spark, monkeypatch):
    monkeypatch.setattr(H, "ROWS_PER_TASK", 10)
    rows = [(i % 50, i, 3.0, datetime(2020, 1, 1) + timedelta(hours=i)) for i in range(400)]
    found = H.sittings(spark.createDataFrame(rows, "user_id long, movie_id long, rating double, rated_at timestamp"))
    assert found.rdd.getNumPartitions() == 40 and found.count() == 400


def test_rating_before_makes_each_total_once(spark, sf001):
    plan = history.rating_before(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join Inner") == 2
