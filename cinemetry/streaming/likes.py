"""Title pages matched with their films' like counts while both arrive.

Spark keeps the rows of either stream until no row still to come can match
them, so the state holds some 500 days of a crawl and not all of it. Pairs go to
a Parquet folder whose log names the files of each committed batch: a
restart neither loses nor repeats any.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetry.functions import title_id
from cinemetry.operators import pages as P
from cinemetry.schemas import LIKE_WIDGETS, TITLE_PAGES
from cinemetry.session import run_folder
from cinemetry.sources import table_path
from cinemetry.streaming.ratings import _run, parquet_stream

#: A like count tells about a page if they were fetched at most this many days apart.
MATCH_DAYS = 90
#: Rows may be this many days older than the newest one seen.
LATE_DAYS = 400

PAGE_LIKES = "page_id long, page_fetched_at timestamp, likes_fetched_at timestamp, likes int"


def match_page_likes(pages: DataFrame, widgets: DataFrame) -> DataFrame:
    """Each page with each like count of its film that was fetched within ``MATCH_DAYS`` of it, from streams or tables."""
    asked = pages.select("page_id", F.col("fetched_at").alias("page_fetched_at"), title_id("url").alias("film"))
    asked = asked.where("film is not null").withWatermark("page_fetched_at", f"{LATE_DAYS} days")
    counts = P.widget_like_counts(widgets.where("entity_type = 'movie_title_id'"))
    counts = counts.select("entity_id", F.col("fetched_at").alias("likes_fetched_at"), "likes").withWatermark("likes_fetched_at", f"{LATE_DAYS} days")
    # The bound in days tells Spark how long to keep rows. Days can have 23 or 25 hours, so it has one more, and the exact bound follows.
    kept = f"likes_fetched_at between page_fetched_at - interval {MATCH_DAYS + 1} days and page_fetched_at + interval {MATCH_DAYS + 1} days"
    exact = f"abs(unix_micros(likes_fetched_at) - unix_micros(page_fetched_at)) <= {MATCH_DAYS * 86_400_000_000}"
    matched = asked.join(counts, F.expr(f"film = entity_id and {kept} and {exact}"))
    return matched.select("page_id", "page_fetched_at", "likes_fetched_at", "likes")


def live_page_likes(
    spark: SparkSession,
    tables_dir: str,
    state_dir: str | None = None,
    max_batches: int | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Title pages and their films' like counts, matched as both arrive; goes on where an earlier run stopped."""
    state_dir = (state_dir or run_folder(spark, "stream_page_likes")).rstrip("/")
    pages = parquet_stream(spark, table_path(tables_dir, "title_pages"), TITLE_PAGES, files_per_trigger)
    widgets = parquet_stream(spark, table_path(tables_dir, "like_widgets"), LIKE_WIDGETS, files_per_trigger)
    found = match_page_likes(pages, widgets).writeStream.format("parquet").outputMode("append").option("path", f"{state_dir}/matches")
    _run(found, f"{state_dir}/checkpoint", max_batches=max_batches)
    return spark.read.schema(PAGE_LIKES).parquet(f"{state_dir}/matches")
