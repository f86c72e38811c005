"""Each stage of the corpus pipeline on small made-up documents with columns named like the stages' own."""

from __future__ import annotations

import pytest

import corpus_pipeline

from .conftest import made_up_text, made_up_words

PASSAGE = made_up_text(900, 70)
ITEM = made_up_text(901, 15)
COPIED = made_up_words(902, 120)
# Made-up insults mark the toxic texts.
TEXTS = {
    **{i: made_up_text(i, 60) + (" zonkhead blortface" if i % 4 == 0 else "") for i in range(400)},
    1000: " ".join(COPIED),
    1001: " ".join(COPIED[:60] + ["new"] + COPIED[60:]),
    1002: made_up_text(1, 40) + " " + PASSAGE + " " + made_up_text(2, 40),
    1003: made_up_text(3, 40) + " " + PASSAGE + " " + made_up_text(4, 40),
    1004: made_up_text(5, 50) + " " + ITEM + " " + made_up_text(6, 50),
    1005: None,
    1006: "",
}
TOXIC = {i for i in range(400) if i % 4 == 0}
SCHEMA = "doc_id long, text string, Score int, n_words string, Hit_Spans int, `extra.column` string, n_chars long"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, -i, f"own {i}", i, "kept", len(t or "")) for i, t in TEXTS.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, "ba"), (3, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(i, 1, int(i in TOXIC)) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def kept(spark, tables, stage):
    """Ids and texts that a stage keeps; the other columns must be as they were."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    out = stage(spark, docs, tables)
    assert out.columns == docs.columns
    rows = out.collect()
    assert all(tuple(r)[2:6] == (-r.doc_id, f"own {r.doc_id}", r.doc_id, "kept") for r in rows)
    assert stage(spark, docs.where("false"), tables).count() == 0
    return {r.doc_id: r.text for r in rows}


def test_toxic_documents_go(spark, tables):
    left = kept(spark, tables, corpus_pipeline.drop_toxic)
    assert len(TOXIC & set(left)) <= 3 and len(set(TEXTS) - TOXIC - set(left)) <= 3


def test_one_of_near_copies_stays(spark, tables):
    assert set(kept(spark, tables, corpus_pipeline.drop_near_copies)) == set(TEXTS) - {1001}


def test_repeated_passages_are_cut(spark, tables):
    left = kept(spark, tables, corpus_pipeline.cut_repeated_passages)
    assert set(left) == set(TEXTS) and left[1005] is None and left[7] == TEXTS[7]
    assert all(PASSAGE not in left[i] and len(left[i]) < len(TEXTS[i]) - len(PASSAGE) + 3 for i in (1002, 1003))


def test_documents_with_benchmark_passages_go(spark, tables):
    assert set(kept(spark, tables, corpus_pipeline.drop_benchmark_leaks)) == set(TEXTS) - {1004}


def test_all_stages(spark, tables):
    packed = corpus_pipeline.run(spark, tables).collect()
    assert {1000, 1002, 1005, 1006} <= {r.doc_id for r in packed} and not {1001, 1004} & {r.doc_id for r in packed}
    assert max(r.offset + r.length for r in packed) <= 2048
