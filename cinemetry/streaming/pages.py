"""Extracting film records from title pages that arrive as a stream.

The stored widgets are parsed once, before the stream starts, into the
latest-like table. Each micro-batch runs the batch extraction (one parse per
page, one like join) through ``foreachBatch`` and writes its
records into a fresh folder, then a commit marker named by the batch id. A
batch replayed after a restart writes a new folder and finds its marker
already present, so it is never counted twice; readers see only committed
batches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cinemetry.operators import pages as P
from cinemetry.schemas import SCRAPED_FILMS, TITLE_PAGES
from cinemetry.session import checkpoint_root, run_folder
from cinemetry.sources import Tables, table_path
from cinemetry.sources.markers import list_markers, read_marker, write_marker
from cinemetry.streaming.ratings import _run, parquet_stream


def page_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Title pages arriving as Parquet files under ``path``, as a stream."""
    return parquet_stream(spark, path, TITLE_PAGES, files_per_trigger)


def streaming_title_records(
    spark: SparkSession,
    tables_dir: str,
    state_dir: str | None = None,
    max_batches: int | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Nested film records extracted from a title-page stream, with stored like counts."""
    state_dir = (state_dir or run_folder(spark, "stream_title_records")).rstrip("/")
    checkpoint_root(spark)
    # the stored widgets are static: parse them once into the latest-like table
    likes = P.entity_like_counts(P.widget_like_counts(Tables(spark, tables_dir).like_widgets)).checkpoint(eager=True)
    commits = f"{state_dir}/commits"

    def extract(batch: DataFrame, batch_id: int) -> None:
        marker = f"{commits}/{batch_id:012d}"
        if read_marker(spark, marker) is not None:
            return
        folder = f"{state_dir}/records/batch={batch_id:012d}/{uuid.uuid4().hex[:12]}"
        fields = P.page_fields(P.title_page_matches(batch))
        P.title_records(fields, likes).select(*SCRAPED_FILMS.fieldNames()).write.parquet(folder)
        write_marker(spark, marker, folder)

    stream = page_stream(spark, table_path(tables_dir, "title_pages"), files_per_trigger)
    builder = stream.writeStream.foreachBatch(extract)
    _run(builder, f"{state_dir}/checkpoint", max_batches=max_batches)
    folders = sorted(list_markers(spark, commits).values())
    if not folders:
        return spark.createDataFrame([], SCRAPED_FILMS)
    return spark.read.schema(SCRAPED_FILMS).parquet(*folders)
