from __future__ import annotations

import random
import re
from fractions import Fraction

import numpy as np
import pytest

from cinemetry.llm import near_duplicates
from cinemetry.llm.near_duplicates import near_duplicate_groups

from .conftest import ODD_TEXTS, made_up_text, made_up_words


def edited(words: list[str], changes: int, seed: int) -> str:
    pick, words = random.Random(seed), list(words)
    for _ in range(changes):
        words[pick.randrange(len(words))] = f"new{pick.randrange(10**6)}"
    return " ".join(words)


def expected(texts, size=3, percent=90):
    """All pairs compared."""
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


@pytest.mark.parametrize("compared", [2000, 15])
def test_matches_all_pairs(frame, monkeypatch, compared):
    monkeypatch.setattr(near_duplicates, "COMPARED_TEXTS", compared)
    texts = ODD_TEXTS + ["", "A b", "a  B", "a b c", "a b c d e f g h i j k l", "a b c d e f g h i j k l m"]
    for size in (9, 12, 20, 60, 200, 700):
        base = made_up_words(size, size)
        # A chain: each text is near the one before it, not near the first.
        chain = list(base)
        for step in range(6):
            texts.append(" ".join(chain))
            chain[(step * 31) % size : (step * 31) % size + max(1, size // 70)] = [f"z{step}"] * max(1, size // 70)
        texts += [edited(base, size * k // 100, k) for k in range(0, 8)] * 2
        texts.append(" ".join(base[: size * 9 // 10]))
    texts += [made_up_text(1000 + i, 50) for i in range(30)]
    rows = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(frame(texts)).collect()}
    assert [rows[i] for i in range(len(texts))] == expected(texts)


def test_other_shingles_and_similarity(frame):
    texts = ODD_TEXTS + ["a b c", "A  b c", "a b c d e f g h", "a b c d e f g h i"]
    for size in (12, 20, 30, 45, 70, 110, 200, 450, 1500):
        for copy in range(4):
            base = made_up_words(10 * size + copy, size)
            # Text appended: just similar enough, and just not.
            alike = (size - 4) * 5 // 4 + 4
            more = made_up_words(10 * size + copy + 5, alike + 1 - size)
            texts += [" ".join(base), " ".join(base + more[: alike - size])] if copy else [" ".join(base), " ".join(base + more)]
    groups = near_duplicate_groups(frame(texts), shingle_words=5, similarity=Fraction(4, 5))
    rows = {r.doc_id: (r.n_shingles, r.component_id) for r in groups.collect()}
    wanted = expected(texts, 5, 80)
    assert [rows[i] for i in range(len(texts))] == wanted
    assert sum(group != i for i, (_, group) in enumerate(wanted)) >= 27


def test_nothing_to_compare(frame):
    assert near_duplicate_groups(frame(["a"]).where("false")).count() == 0
    assert near_duplicate_groups(frame([None, ""])).select("component_id").distinct().count() == 2


def test_long_unrelated_sets_share_no_block():
    pick = np.random.default_rng(5)
    keys = [near_duplicates.block_keys(np.unique(pick.integers(0, 2**64, 100_000, np.uint64)), Fraction(9, 10), 1.2) for _ in range(30)]
    assert len(np.unique(np.concatenate([np.unique(k) for k in keys]))) == sum(len(np.unique(k)) for k in keys)
