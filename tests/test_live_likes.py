"""Pages and like counts that arrive file by file, against a join of the whole tables."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

from cinemetry.streaming.likes import live_page_likes

DAY = datetime(2020, 3, 1)


def _page(i: int, film: str, day: float) -> tuple:
    return i, f"http://films.example/title/{film}/", 200, DAY + timedelta(days=day), "<html>"


def _widget(film: str, day: float, likes: str, kind: str = "movie_title_id") -> tuple:
    return kind, film, DAY + timedelta(days=day), f'<div id="u_0_2"><span>{likes} people like this.</span></div>'


def test_either_side_first_late_rows_and_a_restart(spark, scratch_dir):
    # Made-up crawl in three deliveries; the later ones also bring older rows.
    pages = [
        [_page(1, "tt0000001", 0), _page(2, "tt0000002", 10)],
        [_page(3, "tt0000001", 200), _page(4, "tt0000009", 200)],
        [_page(5, "tt0000002", -150), _page(6, "nothing", 0), _page(1, "tt0000001", 0)],
    ]
    widgets = [
        [_widget("tt0000001", 90, "12"), _widget("tt0000001", 90.00001, "13")],
        [_widget("tt0000002", -80, "2K"), _widget("tt0000002", 0, "7", "person_name_id"), _widget("tt0000001", 230, "40")],
        [_widget("tt0000001", 1, "11"), _widget("tt0000001", 1, "11"), _widget("tt00000010", 1, "5")],
    ]
    page_type = "page_id long, url string, status int, fetched_at timestamp, html string"
    widget_type = "entity_type string, entity_id string, fetched_at timestamp, html string"
    for some_pages, some_widgets in zip(pages, widgets):
        spark.createDataFrame(some_pages, page_type).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/title_pages.parquet")
        spark.createDataFrame(some_widgets, widget_type).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/like_widgets.parquet")
        found = live_page_likes(spark, scratch_dir, state_dir=f"{scratch_dir}/state")
    likes = {"12": 12, "13": 13, "2K": 2000, "40": 40, "11": 11, "5": 5}
    want = Counter(
        (p[0], p[3], w[2], likes[w[3].split("<span>")[1].split()[0]])
        for p in sum(pages, []) for w in sum(widgets, [])
        if w[0] == "movie_title_id" and w[1] in p[1].split("/") and abs(w[2] - p[3]) <= timedelta(days=90)
    )
    assert want.total() == 9 and Counter(tuple(r) for r in found.collect()) == want
    again = live_page_likes(spark, scratch_dir, state_dir=f"{scratch_dir}/state")
    assert Counter(tuple(r) for r in again.collect()) == want
