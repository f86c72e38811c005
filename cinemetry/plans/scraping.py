"""Jobs over crawled title pages and stored like widgets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetry.operators import pages as P
from cinemetry.operators.html import Selector, anywhere, select_html
from cinemetry.schemas import SCRAPED_FILMS
from cinemetry.session import checkpoint_root
from cinemetry.sources import Tables


def _fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.page_fields(P.title_page_matches(Tables(spark, tables_dir).title_pages))


def page_title_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Film title and year text of each stored title page."""
    return _fields(spark, tables_dir).select("page_id", "movie_title", "title_year")


def page_genres_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre and plot-keyword lists of each stored title page."""
    return _fields(spark, tables_dir).select("page_id", "genres", "plot_keywords")


def page_country_language_color(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country, language and colour link texts of each stored title page."""
    return _fields(spark, tables_dir).select("page_id", "country", "language", "color")


def page_labelled_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Budget, gross, aspect-ratio and content-rating texts of each stored title page."""
    return _fields(spark, tables_dir).select("page_id", "budget", "gross", "aspect_ratio", "content_rating")


def page_score_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score texts and vote count of each stored title page."""
    return _fields(spark, tables_dir).select("page_id", "imdb_score", "num_voted_users")


def page_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running-time texts of each stored title page."""
    return _fields(spark, tables_dir).select("page_id", "duration")


def page_review_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User and critic review counts of each stored title page."""
    return _fields(spark, tables_dir).select("page_id", "num_user_for_reviews", "num_critic_for_reviews")


def page_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cast members of each stored title page, odd rows first, with absolute links."""
    return P.cast_members(_fields(spark, tables_dir))


def page_director(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Director name and absolute link of each stored title page."""
    return _fields(spark, tables_dir).select(
        "page_id",
        F.col("director.director_name").alias("director_name"),
        F.col("director.director_link").alias("director_link"),
    )


def scrape_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title pages that yield no film record, with the first failing check."""
    return (
        _fields(spark, tables_dir)
        .where(F.col("reject_reason").isNotNull())
        .select("page_id", "url", F.col("reject_reason").alias("reason"))
    )


def widget_like_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Like-count text and parsed count of each stored like widget."""
    return P.widget_like_counts(Tables(spark, tables_dir).like_widgets)


def entity_like_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest like count per person or film, with its number of fetches."""
    return P.entity_like_counts(P.widget_like_counts(Tables(spark, tables_dir).like_widgets))


def cast_with_likes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page cast member with the latest like count of its person id."""
    t = Tables(spark, tables_dir)
    members = P.cast_members(P.page_fields(P.title_page_matches(t.title_pages)))
    likes = P.entity_like_counts(P.widget_like_counts(t.like_widgets))
    return P.cast_with_likes(members, likes).select(
        "page_id", "position", "actor_name", "person_id", "like_text", "likes"
    )


def title_records_from(pages: DataFrame, widgets: DataFrame) -> DataFrame:
    """Pages and widgets to nested film records (the page key stays as ``page_id``)."""
    fields = P.page_fields(P.title_page_matches(pages))
    checkpoint_root(pages.sparkSession)
    likes = P.entity_like_counts(P.widget_like_counts(widgets)).checkpoint(eager=True)
    return P.title_records(fields, likes)


def extract_title_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every crawled title page that passes the record checks as a 20-field nested record.

    The records have the scraped-record schema, so they feed the flattening
    job directly.
    """
    t = Tables(spark, tables_dir)
    return title_records_from(t.title_pages, t.like_widgets).select(*SCRAPED_FILMS.fieldNames())


# A general-purpose selector set for ad-hoc inspection of stored pages: the
# page heading, every link target and every h4 label.
INSPECTION_SELECTORS: dict[str, Selector] = {
    "headings": Selector((anywhere("h1"),)),
    "link_targets": Selector((anywhere("a"),), "attr", "href"),
    "labels": Selector((anywhere("h4"),)),
}


def html_select(
    spark: SparkSession,
    tables_dir: str,
    selectors: dict[str, Selector] | None = None,
) -> DataFrame:
    """Evaluate named selectors on every stored title page and like widget.

    Returns one row per (source, record, selector) with the matched values in
    document order: ``source`` is ``title_page`` or ``like_widget``,
    ``record_key`` the page id or ``entity_type:entity_id``.
    """
    sels = selectors or INSPECTION_SELECTORS
    t = Tables(spark, tables_dir)
    pages = select_html(t.title_pages, sels, keep=("page_id",)).select(
        F.lit("title_page").alias("source"),
        F.col("page_id").cast("string").alias("record_key"),
        *sels,
    )
    widgets = select_html(t.like_widgets, sels, keep=("entity_type", "entity_id")).select(
        F.lit("like_widget").alias("source"),
        F.concat_ws(":", "entity_type", "entity_id").alias("record_key"),
        *sels,
    )
    both = pages.unionByName(widgets)
    stacked = ", ".join(f"'{n}', `{n}`" for n in sels)
    return both.selectExpr("source", "record_key", f"stack({len(sels)}, {stacked}) as (selector, matches)")

