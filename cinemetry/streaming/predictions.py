"""Scoring films that arrive as a stream with a forest trained once.

The forest is stored with its vocabularies in a folder of its own, then a
marker names that folder. Every run scores with the model as loaded from
there; only the first one trains. Predictions are upserted by title, so a
micro-batch replayed after a restart changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cinemetry.operators import models as M
from cinemetry.plans.metadata import clean_upcoming_metadata
from cinemetry.plans.training import PREDICTIONS, TrainingSet, fit_models, score_upcoming
from cinemetry.schemas import UPCOMING_FILMS
from cinemetry.session import run_folder
from cinemetry.sources import KeyedTable, table_path
from cinemetry.sources.markers import read_marker, write_marker
from cinemetry.streaming.ratings import COMPACT_EVERY, _run, parquet_stream


def stored_forest(spark: SparkSession, tables_dir: str, state_dir: str) -> tuple[M.TrainedModels, M.Vocabulary]:
    """The forest stored under ``state_dir``, trained first if there is none."""
    marker = f"{state_dir}/model"
    if read_marker(spark, marker) is None:
        folder = f"{state_dir}/models/{uuid.uuid4().hex[:12]}"
        ts = TrainingSet.build(spark, tables_dir)
        try:
            M.save_forest(fit_models(ts, only_forest=True).trees, ts.vocab, folder)
        finally:
            ts.release()
        write_marker(spark, marker, folder)
    return M.load_forest(spark, read_marker(spark, marker))


def streaming_predictions(
    spark: SparkSession,
    tables_dir: str,
    state_dir: str | None = None,
    max_batches: int | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Predicted star class of every film to come, scored as the films arrive."""
    state_dir = (state_dir or run_folder(spark, "stream_predictions")).rstrip("/")
    trees, vocab = stored_forest(spark, tables_dir, state_dir)
    store = KeyedTable(spark, f"{state_dir}/predictions", ["movie_title"], PREDICTIONS)

    def score(batch: DataFrame, batch_id: int) -> None:
        scored = score_upcoming(trees, vocab, clean_upcoming_metadata(batch))
        store.write(scored, mode="upsert", unique=True, delta=True)
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            store.compact()

    stream = parquet_stream(spark, table_path(tables_dir, "upcoming_films"), UPCOMING_FILMS, files_per_trigger)
    _run(stream.writeStream.foreachBatch(score), f"{state_dir}/checkpoint", max_batches=max_batches)
    return store.read()
