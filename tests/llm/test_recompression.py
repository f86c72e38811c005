from __future__ import annotations

import random

import numpy as np
import pytest

from cinemetry.llm.recompression import drop_earlier_passages, stable_symbols, text_parts

from .conftest import ODD_TEXTS, made_up_text, made_up_words

PASSAGE = made_up_text(1, 60)
LONG = made_up_words(2, 400)


def few_words(seed, n):
    pick = random.Random(seed)
    return " ".join(pick.choices("a b".split(), k=n))


TEXTS = [
    *ODD_TEXTS,
    *[made_up_text(10 + i, 40) + " " + PASSAGE + "\n" + made_up_text(30 + i, 40) for i in range(10)],
    *[" ".join(LONG[: 40 * i] + [f"edit{i}"] + LONG[40 * i :]) for i in range(1, 9)],
    *[made_up_text(60, 50)] * 3,
    made_up_text(61, 30) + " again " + made_up_text(61, 30),
    made_up_text(62, 19),
    made_up_text(62, 19),
    " ".join(LONG[100:119]) + " x",
    " ".join(LONG[100:120]) + " x",
    *[few_words(i, 150) for i in range(6)],
    "b a " * 300,
    " ".join(made_up_words(3, 90_000)),
    " ".join(made_up_words(3, 90_000)[70_000:]) + " end",
]


def expected(texts, size=20):
    """Each window by the places it starts at, in order."""
    seen, out = {}, []
    for number, text in enumerate(texts):
        words = (text or "").translate(str.maketrans("\t\n\v\f\r", "     ")).split(" ")
        words = [w for w in words if w]
        gone = bytearray(len(words))
        for at in range(len(words) - size + 1):
            if seen.setdefault(tuple(words[at : at + size]), (number, at)) != (number, at):
                gone[at : at + size] = b"\1" * size
        out.append((len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)))
    return out


def test_matches_every_window(frame):
    found = drop_earlier_passages(frame(TEXTS))
    assert found.columns == ["doc_id", "text", "score", "extra.column", "n_words", "n_removed", "kept_text"]
    rows = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found.collect()}
    wanted = expected(TEXTS)
    assert [i for i in range(len(TEXTS)) if rows[i] != wanted[i]] == []


@pytest.mark.parametrize("kinds", [2, 3, 1000])
def test_symbols_depend_on_the_window_alone(kinds):
    words = np.random.default_rng(kinds).integers(1, kinds + 1, 3000).astype(np.uint64)
    names, places = stable_symbols(words, 20)
    for at in range(0, 2900, 13):
        alone = stable_symbols(words[at : at + 20], 20)
        assert (alone[0][0], alone[1][0]) == (names[at], places[at] - at)


def test_repeated_and_missing_ids_and_empty_table(spark, frame):
    rows = [(None, PASSAGE), (None, PASSAGE), (5, PASSAGE + " x"), (5, PASSAGE), (5, PASSAGE), (6, PASSAGE)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.doc_id or 99, r.n_removed) for r in drop_earlier_passages(df).collect())
    assert found == [(5, 0), (5, 0), (5, 0), (6, 60), (99, 60), (99, 60)]
    assert drop_earlier_passages(frame(["a"]).where("false")).count() == 0


def test_text_parts_end_between_words():
    text = made_up_text(7, 500).encode()
    parts = list(text_parts(text, 100))
    assert b"".join(parts) == text and b" ".join(parts).split() == text.split() and len(parts) > 10
