"""Structured Streaming jobs over arriving ratings.

The running per-film sums live in Spark's checkpointed state store (a
streaming aggregation with a map-side partial step, so a hot film costs one
partial row per partition per micro-batch). In update mode each micro-batch
emits the changed films' full totals, and ``foreachBatch`` upserts them into a
keyed table as a delta version (the cost of a batch is its change, not the
table), compacted now and then. Upserting totals is idempotent, so a
micro-batch replayed after a restart changes nothing, and the checkpoint
ensures no input file is read twice or skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetry.functions import rating_class
from cinemetry.operators import ratings as R
from cinemetry.schemas import CATALOG, DOUBLE, FILM_RATINGS, LONG, _struct
from cinemetry.session import run_folder
from cinemetry.sources import KeyedTable, Tables, table_path
from cinemetry.sources.keyed import _fs

# Micro-batches write only their changed keys; every this many batches the
# deltas are folded into a full version so reads stay one folder deep.
COMPACT_EVERY = 20

FILM_TOTALS = _struct(("movie_id", LONG), ("n_rows", LONG), ("n_ratings", LONG), ("rating_sum", DOUBLE))


def parquet_stream(spark: SparkSession, path: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving under ``path`` as a stream, oldest first.

    ``path`` is normally a folder that new files land in; a single file is
    streamed through its folder, filtered to that file's name. A batch takes
    all files that wait, or ``files_per_trigger`` at most.
    """
    fs, p = _fs(spark, path)
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)


def rating_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Ratings arriving as Parquet files under ``path``, in file order."""
    return parquet_stream(spark, path, FILM_RATINGS, files_per_trigger)


def _running_totals(stream: DataFrame) -> DataFrame:
    return stream.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("rating").alias("n_ratings"),
        F.sum("rating").alias("rating_sum"),
    )


def _run(query_builder, checkpoint: str, available_now: bool = True, max_batches: int | None = None):
    writer = query_builder.option("checkpointLocation", checkpoint)
    if max_batches is None and available_now:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
    else:
        q = writer.trigger(processingTime="0 seconds").start()
        try:
            while q.isActive and (q.lastProgress is None or len(q.recentProgress) < max_batches):
                q.awaitTermination(0.2)
        finally:
            q.stop()
    if q.exception() is not None:
        raise q.exception()


def film_totals_stream(
    spark: SparkSession,
    source_path: str,
    state_dir: str,
    files_per_trigger: int | None = None,
    max_batches: int | None = None,
) -> KeyedTable:
    """Run the stream into a keyed table of per-film totals under ``state_dir``."""
    store = KeyedTable(spark, f"{state_dir}/film_totals", ["movie_id"], FILM_TOTALS)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        store.write(batch, mode="upsert", unique=True, delta=True)
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            store.compact()

    builder = (
        _running_totals(rating_stream(spark, source_path, files_per_trigger))
        .writeStream.outputMode("update")
        .foreachBatch(upsert)
    )
    _run(builder, f"{state_dir}/checkpoint_totals", max_batches=max_batches)
    return store


def streaming_film_ratings(
    spark: SparkSession,
    tables_dir: str,
    state_dir: str | None = None,
    max_batches: int | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Per-film counts, mean and star class maintained over a rating stream."""
    state_dir = state_dir or run_folder(spark, "stream_film_ratings")
    store = film_totals_stream(
        spark, table_path(tables_dir, "film_ratings"), state_dir, files_per_trigger, max_batches=max_batches
    )
    totals = store.read()
    mean = R.mean_from_sums()
    return totals.select(
        F.col("movie_id").alias("movieid"),
        "n_rows",
        "n_ratings",
        mean.alias("mean_rating"),
        rating_class(mean).alias("rating"),
    )


def streaming_catalog_upsert(
    spark: SparkSession,
    tables_dir: str,
    state_dir: str | None = None,
    max_batches: int | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Upsert the rated catalogue from a rating stream; films and links are static.

    Each micro-batch joins the changed films' totals to the film list and
    links and upserts the resulting catalogue rows keyed by movieid.
    """
    state_dir = state_dir or run_folder(spark, "stream_catalog")
    t = Tables(spark, tables_dir)
    films, links = t.films, t.film_links
    catalog = KeyedTable(spark, f"{state_dir}/catalog", ["movieid"], CATALOG)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = R.catalog_from_sums(films, links, batch).select(*CATALOG.fieldNames())
        catalog.write(rows, mode="upsert", unique=True, delta=True)
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            catalog.compact()

    builder = (
        _running_totals(rating_stream(spark, table_path(tables_dir, "film_ratings"), files_per_trigger))
        .writeStream.outputMode("update")
        .foreachBatch(upsert)
    )
    _run(builder, f"{state_dir}/checkpoint_catalog", max_batches=max_batches)
    return catalog.read()
