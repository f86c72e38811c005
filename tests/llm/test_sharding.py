from __future__ import annotations

from pyspark.sql import functions as F

from cinemetry.llm import sharding
from cinemetry.llm.sharding import assign_shards, least_loaded

from .conftest import ODD_TEXTS, made_up_text


def test_largest_go_first_to_the_least_loaded():
    assert dict(least_loaded([(1, 5), (2, 4), (3, 3), (4, 3), (5, 3)], 2)) == {1: 0, 2: 1, 3: 1, 4: 0, 5: 1}


def test_shards_are_even_and_keep_equal_texts_together(frame, monkeypatch):
    monkeypatch.setattr(sharding, "NUMBERED_ROWS", 40)
    texts = ODD_TEXTS + [made_up_text(i % 300, 20 + i % 70) for i in range(600)]
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    rows = assign_shards(frame(texts), 4, size).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    shard_of, loads, slots = {}, [0] * 4, {}
    for r in rows:
        assert shard_of.setdefault(r.text or "", r.shard) == r.shard
        loads[r.shard] += len((r.text or "").encode()) + 1
        slots.setdefault(r.shard, []).append(r.slot)
    assert max(loads) - min(loads) < 0.02 * sum(loads) / 4
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_one_text_and_no_text(frame):
    size = F.lit(1)
    assert {r.shard for r in assign_shards(frame(["same"] * 50), 4, size).collect()} == {0}
    assert assign_shards(frame(["a"]).where("false"), 4, size).count() == 0
