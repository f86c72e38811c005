"""Field extraction from crawled title pages and like widgets.

``TITLE_PAGE_SELECTORS`` describes where each film field sits in a title
page; one ``select_html`` pass evaluates all of them, and the functions here
turn the matched texts into typed columns with native expressions. Like
counts are attached to cast members, directors and films by one join with
the latest widget per entity, with list positions carried through the
shuffle so cast order survives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinemetry.functions import (
    SITE_ROOT,
    first_item,
    first_non_blank,
    grouped_count,
    parse_likes,
    person_id,
    title_id,
)
from cinemetry.operators.html import Selector, anywhere, child, select_html
from cinemetry.operators.joins import lookup_join
from cinemetry.session import checkpoint_root


def _cast_cells(row_class: str) -> tuple:
    return (
        anywhere("table", class_="cast_list"),
        child("tr", class_=row_class),
        child("td", class_="itemprop"),
        child("a"),
    )


def _labelled(label: str) -> Selector:
    return Selector((anywhere("h4", text_contains=label),), "following_text")


# Where each film field sits on a title page.
TITLE_PAGE_SELECTORS: dict[str, Selector] = {
    "title": Selector((anywhere("div", class_="title_wrapper"), child("h1"))),
    "year": Selector((anywhere("*", id="titleYear"), child("a"))),
    "genres": Selector((anywhere("div", itemprop="genre"), anywhere("a"))),
    "plot_keywords": Selector((anywhere("a"), child("span", itemprop="keywords"))),
    "country": Selector(
        (anywhere("div", id="titleDetails"), child("div"), child("a", contains={"href": "country"}))
    ),
    "language": Selector(
        (anywhere("div", id="titleDetails"), child("div"), child("a", contains={"href": "language"}))
    ),
    "color": Selector((anywhere("a", contains={"href": "colors="}),)),
    "budget": _labelled("Budget:"),
    "gross": _labelled("Gross:"),
    "aspect_ratio": _labelled("Aspect Ratio:"),
    "content_rating": Selector((anywhere("meta", itemprop="contentRating"),), "following_text"),
    "imdb_score": Selector((anywhere("span", itemprop="ratingValue"),)),
    "rating_count": Selector((anywhere("span", itemprop="ratingCount", first=True),)),
    "duration": Selector((anywhere("time", itemprop="duration"),)),
    "user_reviews": Selector((anywhere("span"), child("a", first=True, contains={"href": "reviews"}))),
    "critic_reviews": Selector((anywhere("span"), child("a", first=True, contains={"href": "externalreviews"}))),
    "odd_names": Selector(_cast_cells("odd") + (child("span", class_="itemprop"),)),
    "odd_links": Selector(_cast_cells("odd"), "attr", "href"),
    "even_names": Selector(_cast_cells("even") + (child("span", class_="itemprop"),)),
    "even_links": Selector(_cast_cells("even"), "attr", "href"),
    "director_name": Selector((anywhere("span", itemprop="director"), child("a"), child("span"))),
    "director_link": Selector((anywhere("span", itemprop="director"), child("a")), "attr", "href"),
}

# The like count of a widget: the single string of the first span inside the
# first element with id u_0_2 ("43K people like this.").
WIDGET_SELECTORS: dict[str, Selector] = {
    "like_sentence": Selector((anywhere("*", id="u_0_2", first=True), anywhere("span", first=True)), "string"),
}

PAGE_KEYS = ("page_id", "url", "status", "fetched_at")


def title_page_matches(pages: DataFrame, keep=PAGE_KEYS) -> DataFrame:
    """One row per page: the keys plus every selector's matched texts."""
    return select_html(pages, TITLE_PAGE_SELECTORS, keep=keep)


def _paired(names: str, links: str) -> Column:
    n, lk = F.col(names), F.col(links)
    pairs = F.arrays_zip(n.alias("actor_name"), lk.alias("href"))
    return F.slice(pairs, 1, F.least(F.size(n), F.size(lk)))


def cast_list() -> Column:
    """Cast members (name, absolute link), odd rows first, names paired with links by position."""
    both = F.concat(_paired("odd_names", "odd_links"), _paired("even_names", "even_links"))
    return F.transform(
        both,
        lambda p: F.struct(
            p["actor_name"].alias("actor_name"), F.concat(F.lit(SITE_ROOT), p["href"]).alias("actor_link")
        ),
    )


def director_struct() -> Column:
    """Director name and absolute link of the first director link; null if either is missing."""
    name = first_item("director_name")
    href = first_item("director_link")
    return F.when(
        name.isNotNull() & href.isNotNull(),
        F.struct(name.alias("director_name"), F.concat(F.lit(SITE_ROOT), href).alias("director_link")),
    )


def votes() -> Column:
    """Vote count: first rating-count text without commas, as an integer."""
    return grouped_count(first_item("rating_count"))


def page_reject_reason() -> Column:
    """First reason a page yields no film record, else null."""
    return (
        F.when(first_item("title").isNull(), F.lit("no_title"))
        .when(F.size("imdb_score") == 0, F.lit("no_score"))
        .when(votes().isNull(), F.lit("no_votes"))
    )


def page_fields(m: DataFrame) -> DataFrame:
    """Typed per-page fields from the selector matches (no like counts yet)."""
    return m.select(
        *[c for c in PAGE_KEYS if c in m.columns],
        first_item("title").alias("movie_title"),
        first_item("year").alias("title_year"),
        "genres",
        "plot_keywords",
        "country",
        "language",
        "color",
        "budget",
        "gross",
        first_non_blank("aspect_ratio").alias("aspect_ratio"),
        "content_rating",
        "imdb_score",
        votes().alias("num_voted_users"),
        "duration",
        grouped_count(first_item("user_reviews"), first_word=True).alias("num_user_for_reviews"),
        grouped_count(first_item("critic_reviews"), first_word=True).alias("num_critic_for_reviews"),
        cast_list().alias("cast"),
        director_struct().alias("director"),
        page_reject_reason().alias("reject_reason"),
    )


# -- like widgets ----------------------------------------------------------------


def widget_like_counts(widgets: DataFrame) -> DataFrame:
    """Like-count text (first word of the widget sentence) and parsed count per widget row."""
    m = select_html(widgets, WIDGET_SELECTORS, keep=("entity_type", "entity_id", "fetched_at"))
    like_text = F.substring_index(first_item("like_sentence"), " ", 1)
    return m.select(
        "entity_type", "entity_id", "fetched_at", like_text.alias("like_text")
    ).withColumn("likes", parse_likes("like_text"))


def entity_like_counts(widget_counts: DataFrame) -> DataFrame:
    """Latest like count per (entity_type, entity_id) and how many fetches it had.

    A max-by aggregate, combined map-side: an entity fetched many times costs
    one partial row per partition.
    """
    latest = F.max_by(F.struct("like_text", "likes"), "fetched_at")
    return (
        widget_counts.groupBy("entity_type", "entity_id")
        .agg(latest.alias("_l"), F.count(F.lit(1)).alias("n_fetches"))
        .select("entity_type", "entity_id", "_l.like_text", "_l.likes", "n_fetches")
    )


def _lookup(entity_likes: DataFrame, entity_type: str, id_name: str, text_name: str) -> DataFrame:
    return entity_likes.where(F.col("entity_type") == entity_type).select(
        F.col("entity_id").alias(id_name), F.col("like_text").alias(text_name)
    )


def cast_members(fields: DataFrame) -> DataFrame:
    """One row per cast member: page_id, position (from 1), actor_name, actor_link."""
    return fields.select("page_id", F.posexplode("cast").alias("pos0", "m")).select(
        "page_id", (F.col("pos0") + 1).alias("position"), "m.actor_name", "m.actor_link"
    )


def cast_with_likes(members: DataFrame, entity_likes: DataFrame) -> DataFrame:
    """Attach the latest like text of each member's person id (null when none).

    The members are checkpointed (they come from the page parse) and joined
    with hot person ids split off the shuffle.
    """
    checkpoint_root(members.sparkSession)
    people = _lookup(entity_likes, "person_name_id", "person_id", "like_text").checkpoint(eager=True)
    with_ids = members.withColumn("person_id", person_id("actor_link")).checkpoint(eager=True)
    return (
        lookup_join(with_ids, people, ["person_id"], "left")
        .select("page_id", "position", "actor_name", "actor_link", "person_id", "like_text")
        .withColumn("likes", parse_likes("like_text"))
    )


def title_records(fields: DataFrame, entity_likes: DataFrame) -> DataFrame:
    """Nested 20-field film records for pages that pass the record checks.

    The parsed fields are checkpointed once (the parse is the costly step and
    two branches read them). Every like lookup of a page (each cast member
    with its position, the director, the film) becomes one row of a single
    join against the entity table; the rows are regrouped per page, cast in
    position order, and joined back to the page's fields. ``entity_likes`` is
    read twice, so it should be stored or checkpointed.
    """
    checkpoint_root(fields.sparkSession)
    good = fields.where(F.col("reject_reason").isNull()).checkpoint(eager=True)
    person, film = F.lit("person_name_id"), F.lit("movie_title_id")
    cast = good.select("page_id", F.posexplode("cast").alias("pos0", "m")).select(
        "page_id",
        F.lit("cast").alias("kind"),
        (F.col("pos0") + 1).alias("position"),
        person.alias("entity_type"),
        person_id(F.col("m.actor_link")).alias("entity_id"),
        F.col("m.actor_name").alias("actor_name"),
        F.col("m.actor_link").alias("actor_link"),
    )
    directors = good.where(F.col("director").isNotNull()).select(
        "page_id",
        F.lit("director").alias("kind"),
        F.lit(0).alias("position"),
        person.alias("entity_type"),
        person_id(F.col("director.director_link")).alias("entity_id"),
        F.lit(None).cast("string").alias("actor_name"),
        F.lit(None).cast("string").alias("actor_link"),
    )
    films = good.select(
        "page_id",
        F.lit("film").alias("kind"),
        F.lit(0).alias("position"),
        film.alias("entity_type"),
        title_id("url").alias("entity_id"),
        F.lit(None).cast("string").alias("actor_name"),
        F.lit(None).cast("string").alias("actor_link"),
    )
    lookups = cast.unionByName(directors).unionByName(films)
    likes = entity_likes.select("entity_type", "entity_id", "like_text")
    # one person can appear in a large share of all casts: split such keys off
    looked_up = lookup_join(lookups, likes, ["entity_type", "entity_id"], "left")
    kind = F.col("kind")
    per_page = looked_up.groupBy("page_id").agg(
        F.array_sort(
            F.collect_list(
                F.when(
                    kind == "cast",
                    F.struct(
                        F.col("position"),
                        F.col("actor_name"),
                        F.col("actor_link"),
                        F.col("like_text").alias("actor_facebook_likes"),
                    ),
                )
            )
        ).alias("_cast"),
        F.max(F.when(kind == "director", F.col("like_text"))).alias("_director_likes"),
        F.max(F.when(kind == "film", F.col("like_text"))).alias("_film_likes"),
    )
    joined = good.join(per_page, "page_id", "left")
    cast_info = F.transform(
        F.coalesce(F.col("_cast"), F.array()),
        lambda m: F.struct(
            m["actor_name"].alias("actor_name"),
            m["actor_link"].alias("actor_link"),
            m["actor_facebook_likes"].alias("actor_facebook_likes"),
        ),
    )
    director_info = F.when(
        F.col("director").isNotNull(),
        F.struct(
            F.col("director.director_name").alias("director_name"),
            F.col("director.director_link").alias("director_link"),
            F.col("_director_likes").alias("director_facebook_likes"),
        ),
    )
    return joined.select(
        F.col("page_id"),
        F.col("url").alias("movie_imdb_link"),
        "imdb_score",
        "movie_title",
        "title_year",
        "num_voted_users",
        "genres",
        "budget",
        "color",
        "gross",
        "duration",
        "country",
        "language",
        "plot_keywords",
        "aspect_ratio",
        "content_rating",
        "num_user_for_reviews",
        "num_critic_for_reviews",
        cast_info.alias("cast_info"),
        director_info.alias("director_info"),
        F.col("_film_likes").alias("num_facebook_like"),
    )
