"""The text operators applied to stored tables.

Each job takes (spark, tables_dir) and returns one row per document (or page,
or piece of a document).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetry.llm.alignment import align_tokenizers
from cinemetry.llm.decontamination import find_benchmark_passages
from cinemetry.llm.extraction import extract_main_text
from cinemetry.llm.licenses import find_licenses
from cinemetry.llm.near_duplicates import near_duplicate_groups
from cinemetry.llm.packing import pack_pieces, token_pieces
from cinemetry.llm.recompression import drop_earlier_passages
from cinemetry.llm.repeats import remove_repeats
from cinemetry.llm.sharding import assign_shards
from cinemetry.llm.token_counts import count_tokens
from cinemetry.llm.toxicity import score_toxicity, train_toxicity
from cinemetry.llm.whitening import whiten
from cinemetry.sources.tables import table_path

SHARDS = 16
LONG_DOCUMENT_TOKENS = 2048


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _utf8_bytes(text: str = "text"):
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    found = find_licenses(_read(spark, tables_dir, "documents"), keep=["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrase_places").cast("long").alias("n_base"),
        F.try_element_at("phrase_places", F.lit(1)).alias("first_word"),
        F.try_element_at("phrase_places", F.lit(-1)).alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every crawled page."""
    pages = extract_main_text(_read(spark, tables_dir, "pages"), keep=["page_id", "url"])
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats passages of the benchmark."""
    found = find_benchmark_passages(
        _read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"), keep=["doc_id"]
    )
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a long document's."""
    documents = _read(spark, tables_dir, "documents").select("doc_id", "text", _utf8_bytes().alias("n_bytes"))
    counted = count_tokens(documents, _tokenizer("word_bpe_49k.json"), keep=["doc_id", "n_bytes"])
    return counted.withColumn("over_limit", F.col("n_tokens") > LONG_DOCUMENT_TOKENS)


def pack_documents(documents: DataFrame) -> DataFrame:
    """The documents' tokens, cut into pieces and placed in training sequences."""
    return pack_pieces(token_pieces(documents, _tokenizer("byte_bpe_50k.json")))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens placed in training sequences."""
    return pack_documents(_read(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard; shards hold nearly equal numbers of bytes."""
    documents = _read(spark, tables_dir, "documents").select(
        "doc_id",
        "text",
        (_utf8_bytes() + 1).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    dealt = assign_shards(documents, SHARDS, F.col("size"), keep=["doc_id", "size", "text_crc32"])
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def held_out(doc_id: str = "doc_id"):
    """A fifth of the documents, by a hash of their ids, that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_model(spark: SparkSession, tables_dir: str, documents: DataFrame | None = None):
    """The model trained on the labelled documents that are not held out."""
    documents = _read(spark, tables_dir, "documents") if documents is None else documents
    labels = _read(spark, tables_dir, "labels").where(~held_out()).select("doc_id", "toxic")
    return train_toxicity(documents.select("doc_id", "text").join(labels, "doc_id"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document."""
    model = toxicity_model(spark, tables_dir)
    documents = _read(spark, tables_dir, "documents").select("doc_id", "text", held_out().alias("held_out"))
    scored = score_toxicity(documents, model, keep=["doc_id", "held_out"])
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near duplicates."""
    return near_duplicate_groups(_read(spark, tables_dir, "documents"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once passages that repeat elsewhere are gone."""
    return remove_repeats(_read(spark, tables_dir, "documents"), keep=["doc_id"])


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leading whitened components of every embedding."""
    return whiten(_read(spark, tables_dir, "embeddings"), keep=["vec_id"])


def documents_without_earlier_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once word passages that came earlier are gone."""
    cut = drop_earlier_passages(_read(spark, tables_dir, "documents"), keep=["doc_id"])
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def aligned_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece tokenizer line up in every document."""
    documents = _read(spark, tables_dir, "documents")
    return align_tokenizers(documents, _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"), keep=["doc_id"])
