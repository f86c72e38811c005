"""Turns raw documents into packed training sequences, one stored stage after the other.

Each stage takes (spark, docs, tables_dir) and works on what the stage before
it kept. All but the last return the columns of the documents they got.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetry.llm import jobs
from cinemetry.llm.common import stored
from cinemetry.llm.decontamination import find_benchmark_passages
from cinemetry.llm.near_duplicates import drop_near_duplicates
from cinemetry.llm.repeats import remove_repeats
from cinemetry.llm.toxicity import score_toxicity
from cinemetry.sources.tables import table_path


#: Shorter benchmark items are everyday phrases; finding one does not tell a leak.
LEAK_WORDS = 5


def _whole_rows(docs: DataFrame) -> DataFrame:
    """``text`` beside the whole row, whose columns no stage's own can then replace."""
    return docs.select(F.struct("*").alias("row"), "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones, does not call toxic."""
    model = jobs.toxicity_model(spark, tables_dir, docs)
    return score_toxicity(_whole_rows(docs), model, keep=["row"]).where("score < 0.5").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: those whose 5-word shingles are 80 % alike."""
    return drop_near_duplicates(docs, shingle_words=5, similarity=Fraction(4, 5))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that occur elsewhere too; their length follows."""
    cut = remove_repeats(docs, replace=True)
    return cut.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in cut.columns else cut


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark; items of under LEAK_WORDS words don't count."""
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    benchmark = benchmark.where(F.size(F.regexp_extract_all("text", F.lit(r"\S+"), F.lit(0))) >= LEAK_WORDS)
    found = find_benchmark_passages(_whole_rows(docs), benchmark, keep=["row"])
    return found.where(F.size("hit_spans") == 0).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document's pieces, placed in training sequences."""
    return jobs.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table, each stored before the next one reads it."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"stage-{name.replace(' ', '-')}")
    return docs
