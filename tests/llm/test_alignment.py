from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest

from cinemetry.llm.alignment import align_tokenizers
from cinemetry.llm.vocabularies import ByteLevelVocabulary, byte_of_letter

from .conftest import ODD_TEXTS, made_up_text

A, B = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
TEXTS = [
    *ODD_TEXTS,
    "The quick brown fox can't jump over 1234 lazy dogs.",
    "  two  blanks \n\n and lines\t",
    "▁ is changed",
    "<|endoftext|> and <s> are text",
    *[made_up_text(i % 5, 50) for i in range(12)],
]


def expected(texts):
    import sentencepiece
    from tokenizers import Tokenizer

    one, other = Tokenizer.from_file(A), sentencepiece.SentencePieceProcessor(model_file=B)
    one.encode_special_tokens = True
    letters = byte_of_letter()
    links, out = [], []
    for text in texts:
        whole = " " + (text or "")
        a, b = one.encode(whole, add_special_tokens=False).ids, other.encode(text or "")
        ends = []
        for ids, token in ((a, lambda i: bytes(letters[c] for c in one.id_to_token(i))), (b, piece(other))):
            joined, own = b"", {}
            for place, i in enumerate(ids):
                joined += token(i)
                own[len(joined)] = place
            ends.append(own if text and joined == whole.encode() else {})
        groups, from_a, from_b = [], 0, 0
        own = []
        for end in sorted(set(ends[0]) & set(ends[1])):
            to_a, to_b = ends[0][end] + 1, ends[1][end] + 1
            groups.append(",".join(map(str, a[from_a:to_a])) + "|" + ",".join(map(str, b[from_b:to_b])))
            own.append((a[to_a - 1], b[to_b - 1]))
            from_a, from_b = to_a, to_b
        links.append(own)
        out.append([len(a) if groups else 0, len(b) if groups else 0, len(groups), len(own), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""])
    counts = Counter(pair for own in links for pair in own)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return [tuple(row[:4] + [sum(counts[p] == highest[p[1]] for p in own), sum(counts[p] for p in own), row[4]]) for row, own in zip(out, links)]


def piece(model):
    return lambda i: bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()


def test_matches_token_by_token(frame):
    found = align_tokenizers(frame(TEXTS), A, B)
    assert found.columns == ["doc_id", "text", "score", "extra.column", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    rows = {r.doc_id: tuple(r[4:]) for r in found.collect()}
    wanted = expected(TEXTS)
    assert [i for i in range(len(TEXTS)) if rows[i] != wanted[i]] == []
    assert wanted[TEXTS.index("▁ is changed")][0] == 0 and sum(w[0] > 0 for w in wanted) > 15


def test_common_text_and_empty_table(frame):
    rows = align_tokenizers(frame(["the same"] * 3000 + [made_up_text(i, 3) for i in range(500)]), A, B, keep=["doc_id"]).collect()
    assert len(rows) == 3500 and len({tuple(r[1:]) for r in rows if r.doc_id < 3000}) == 1
    assert align_tokenizers(frame(["a"]).where("false"), A, B).count() == 0


@pytest.mark.parametrize("special", [False, True])
def test_ids_are_those_of_the_tokenizer_file(special):
    from tokenizers import Tokenizer

    exact, own, pick = Tokenizer.from_file(A), ByteLevelVocabulary(A, special=special), random.Random(1)
    exact.encode_special_tokens = not special
    # Made-up mixtures of letters, blanks, marks and special strings.
    parts = ["a", "the", " ", "  ", "\n", "\t", " ", "　", "é", "中", "́", "<|endoftext|>", "'s", "'S", "1", "²", "\x1c", "!", "😀", "\0"]
    for _ in range(3000):
        text = "".join(pick.choices(parts, k=pick.randint(0, 12)))
        assert own.encode(text).tolist() == exact.encode(text, add_special_tokens=False).ids, repr(text)
    assert own.encode(" " * 1_500_000).tolist() == exact.encode(" " * 1_500_000, add_special_tokens=False).ids
