"""Made-up documents for the text operators' tests, odd ones included."""

from __future__ import annotations

import random

import pytest

SYLLABLES = "ba ce di fo gu ha ki lo mu ne pa ri so tu ve wa".split()


def made_up_words(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices(SYLLABLES, k=pick.randint(1, 3))) for _ in range(n)]


def made_up_text(seed: int, n: int) -> str:
    return " ".join(made_up_words(seed, n))


ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "!!! ...",
    "a",
    "É ß İ Σς \x1c 中文 \U0001f600",
    "word " * 3000,
    "x" * 5000,
]


@pytest.fixture(scope="session")
def frame(spark):
    """Builds a documents table of (doc_id, text) with columns that clash with the operators' own."""

    def build(texts, first_id=0):
        rows = [(first_id + i, t, i, "kept") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, score int, `extra.column` string").repartition(3)

    return build
