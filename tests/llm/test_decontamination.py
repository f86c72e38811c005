from __future__ import annotations

import pytest

from cinemetry.llm.common import split_words
from cinemetry.llm.decontamination import find_benchmark_passages

from .conftest import ODD_TEXTS, made_up_text

ITEMS = [made_up_text(100 + i, n) for i, n in enumerate([40, 12, 10, 9, 3, 1])] + ["the " * 30, "", None, "a b a b a b a b a b a b"]
LONG = made_up_text(7, 400)
TEXTS = [
    LONG + " " + ITEMS[0].upper() + ", " + LONG,
    LONG + " " + " ".join(ITEMS[0].split()[5:20]) + " " + ITEMS[1],
    ITEMS[2],
    " ".join(ITEMS[0].split()[:9]) + " and",
    "so " + ITEMS[3] + " " + ITEMS[4],
    ITEMS[5],
    "the " * 45,
    "b a b a b a b a b a b a b a b",
    LONG,
    *ODD_TEXTS,
]


def expected(text):
    words, hit, items = split_words((text or "").encode()), set(), set()
    for item, passage in enumerate(ITEMS):
        own = split_words((passage or "").encode())
        size = min(10, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit.update(range(i, i + size))
                items.add(str(item))
    return len(words), hit, sorted(items)


@pytest.mark.parametrize("pass_bytes", [1 << 20, 300])
def test_matches_direct_comparison(spark, frame, pass_bytes):
    benchmark = spark.createDataFrame(list(enumerate(ITEMS)), "item_id long, text string")
    rows = find_benchmark_passages(frame(TEXTS), benchmark, pass_bytes=pass_bytes).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        hit = {i for span in r.hit_spans for i in range(span.start, span.end)}
        assert (r.n_words, hit, r.hit_items) == expected(TEXTS[r.doc_id]), r.doc_id
        assert r.text == TEXTS[r.doc_id] and r["extra.column"] == "kept"


def test_empty_benchmark(spark, frame):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert all(not r.hit_spans for r in find_benchmark_passages(frame(TEXTS), benchmark).collect())
