from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from cinemetry.llm import packing
from cinemetry.llm.packing import best_fit_decreasing, least_sequences, pack_pieces, token_pieces
from cinemetry.llm.token_counts import count_tokens, split_at_white_space, split_before_spaces, tokenizer_version

from .conftest import ODD_TEXTS, made_up_text

TEXTS = [
    *ODD_TEXTS,
    "It's  two   or \n \n more\t blanks  ",
    "def f(x):\n    return x\n\n\n    # 12 345",
    "a<|endoftext|> b <|ENDOFTEXT|> <|startoftext|>",
    "é ́ a  b \x1d,\x1c, \0 nul",
    made_up_text(1, 4000),
    made_up_text(1, 4000).replace(" ", "\n "),
]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name,split", [("word_bpe_49k.json", split_at_white_space), ("byte_bpe_50k.json", split_before_spaces)])
def test_pieces_encode_as_the_whole(name, split):
    model = Tokenizer.from_file(tokenizer(name))
    pick = random.Random(3)
    parts = [" ", "  ", "\n", "\t", "a", "Bc", "'s", "9", ".", " ", "é", "\x1c", "<|endoftext|>"]
    for text in [t or "" for t in TEXTS] + ["".join(pick.choices(parts, k=9)) for _ in range(3000)]:
        whole = model.encode(text, add_special_tokens=False).ids
        assert sum((model.encode(p, add_special_tokens=False).ids for p in split(text)), []) == whole, repr(text)


def test_counts_and_cache(spark, frame, scratch_dir):
    path = tokenizer("word_bpe_49k.json")
    model = Tokenizer.from_file(path)
    cache = f"{scratch_dir}/cache"
    for texts in (TEXTS, TEXTS + ["one more", "one  more"]):
        rows = count_tokens(frame(texts), path, cache=cache).collect()
        assert len(rows) == len(texts)
        for r in rows:
            assert r.n_tokens == len(model.encode(texts[r.doc_id] or "", add_special_tokens=False).ids)
    kept = spark.read.parquet(cache)
    assert kept.select("digest").distinct().count() == kept.count()
    assert {r.tokenizer for r in kept.collect()} == {tokenizer_version(path)}


def test_packing_round_trip(frame, monkeypatch):
    model = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    pieces = token_pieces(frame(TEXTS), tokenizer("byte_bpe_50k.json"), limit=512)
    rows = pack_pieces(pieces, limit=512, partition_pieces=7).collect()
    by_document, by_sequence = {}, {}
    for r in rows:
        by_document.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for i, text in enumerate(TEXTS):
        ids = np.array(model.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        at = 0
        for number, r in enumerate(sorted(by_document[i], key=lambda r: r.piece)):
            assert (r.piece, r.start) == (number, at)
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            assert r.length == 512 or number == 0
            at += r.length
        assert at == len(ids)
    for own in by_sequence.values():
        at = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 512


def test_bound_and_best_fit():
    pick = np.random.default_rng(5)
    assert least_sequences(np.array([], np.int64), 10) == 0
    assert least_sequences(np.array([6, 6, 6]), 10) == 3
    for _ in range(200):
        lengths = pick.integers(1, 41, pick.integers(1, 60))
        number, offset = best_fit_decreasing(lengths, 40)
        filled = np.bincount(number, lengths)
        assert filled.max() <= 40 and -(-lengths.sum() // 40) <= least_sequences(lengths, 40) <= len(filled)


def test_exchanges_save_sequences(spark):
    pick = random.Random(9)
    lengths = [pick.choice([300, 500, 700, 900, 1100, 1500]) + pick.randint(0, 90) for _ in range(4000)]
    pieces = spark.createDataFrame(list(enumerate(lengths)), "doc_id long, length long")
    apart = pack_pieces(pieces, partition_pieces=20, exchanges=0)
    exchanged = pack_pieces(pieces, partition_pieces=20)
    assert exchanged.count() == apart.count() == 4000
    assert exchanged.select("sequence_id").distinct().count() < apart.select("sequence_id").distinct().count()
    assert packing.pack_pieces(pieces.where("false")).count() == 0
