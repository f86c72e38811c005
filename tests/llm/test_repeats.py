from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from cinemetry.llm import repeats
from cinemetry.llm.repeats import remove_repeats

from .conftest import ODD_TEXTS, made_up_text

PASSAGE = made_up_text(50, 90)
LONG = made_up_text(51, 900)
TEXTS = [
    *ODD_TEXTS,
    *[made_up_text(i, 30) + PASSAGE[i * 7 :] + made_up_text(90 + i, 60) for i in range(12)],
    made_up_text(30, 60) + PASSAGE[40:239] + made_up_text(31, 60),
    made_up_text(32, 60) + PASSAGE[40:240] + "é" + made_up_text(33, 60),
    *[LONG[: 400 * i] + f"edit{i}" + LONG[400 * i + 5 :] for i in range(1, 9)],
    *[made_up_text(60, 200)] * 3,
    made_up_text(61, 80) + " again " + made_up_text(61, 80),
    made_up_text(62, 20),
    made_up_text(62, 20),
    "é" * 300,
    "ab" * 99 + "c",
    "x" * 199,
    "q" * 200,
    made_up_text(63, 30_000),
    made_up_text(63, 30_000)[150_000:] + "end",
]


def expected(texts, size=200):
    """Every string of every text, by its places."""
    places = defaultdict(list)
    texts = [(t or "").encode() for t in texts]
    for number, text in enumerate(texts):
        for at in range(len(text) - size + 1):
            places[hashlib.blake2b(text[at : at + size], digest_size=12).digest()].append((number, at))
    removed = [bytearray(len(t)) for t in texts]
    for own in places.values():
        if len(own) > 1:
            for number, at in own:
                removed[number][at : at + size] = b"\1" * size
    out = []
    for text, gone in zip(texts, removed):
        left = bytes(c for c, g in zip(text, gone) if not g)
        out.append((len(text), sum(gone), len([s for s in bytes(gone).split(b"\0") if s]), hashlib.sha256(left).hexdigest()))
    return out


@pytest.mark.parametrize("compared", [10_000, 2])
def test_matches_every_string(frame, monkeypatch, compared):
    monkeypatch.setattr(repeats, "COMPARED_RUNS", compared)
    rows = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in remove_repeats(frame(TEXTS)).collect()}
    wanted = expected(TEXTS)
    assert [i for i in range(len(TEXTS)) if rows[i] != wanted[i]] == []


def test_replaced_texts_and_empty_table(frame):
    rows = {r.doc_id: r for r in remove_repeats(frame(TEXTS), replace=True).collect()}
    assert rows[0].text is None and rows[4].text == "a" and rows[0]["extra.column"] == "kept"
    for i, (_, _, _, left) in enumerate(expected(TEXTS)):
        if TEXTS[i] and TEXTS[i].isascii():
            assert hashlib.sha256(rows[i].text.encode()).hexdigest() == left
    assert remove_repeats(frame(["a"]).where("false")).count() == 0
