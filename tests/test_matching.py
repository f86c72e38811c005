"""Title matches against a comparison of all pairs, on made-up titles with typing errors."""

from __future__ import annotations

import random
import re
import unicodedata

from cinemetry.operators.matching import title_matches


def _name(title: str) -> str:
    moved = re.sub(r"^(.*), (the|an|a)$", r"\2 \1", title.strip(), flags=re.I | re.S)
    return "".join(c for c in moved.lower() if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd")


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def _misspelled(pick: random.Random, title: str) -> str:
    for _ in range(pick.choice([0, 0, 1, 2, 3, len(title) // 5, len(title) // 4])):
        at = pick.randrange(len(title) + 1)
        title = title[:at] + pick.choice(["", "a", "b", "ab"]) + title[at + pick.randrange(2) :]
    return title


def test_matches_equal_a_comparison_of_all_pairs(spark):
    pick = random.Random(3)
    titles = ["".join(pick.choices("abc é", k=pick.choice([1, 3, 4, 5, 8, 9, 12, 20, 41, 70]))) for _ in range(70)]
    titles += ["Ship", "Red Ship, The", "The Red Ship", "", "!!", "A"]
    films = [(i, t + pick.choice(["", " (1999)", " (2001) ", "(2001)", " (20x1)"])) for i, t in enumerate(titles)]
    asked = [(_misspelled(pick, pick.choice(titles)) + " ", pick.choice([None, 1999, 2001])) for _ in range(220)]
    asked += [("red ship, THE", 1999), ("the red ship", None), ("", None), ("?", 1999), asked[0]]

    known = []
    for i, title in films:
        found = re.fullmatch(r"(.*)\(([0-9]{4})\)", title.strip(), flags=re.S)
        known.append((i, _name(found[1] if found else title), int(found[2]) if found else None))
    want = set()
    for title, year in asked:
        name, fits = _name(title), []
        for i, film, film_year in known:
            if name and film and (year is None or film_year is None or year == film_year):
                distance = _edits(name, film)
                if 5 * distance <= max(len(name), len(film)):
                    fits.append((distance, i))
        want.update((title.strip(), year, i, d) for d, i in fits if d == min(fits)[0])
    assert {d for *_, d in want} >= {0, 1, 2, 3, 5}

    metadata = spark.createDataFrame(asked, "movie_title string, title_year int")
    catalogue = spark.createDataFrame(films, "movie_id long, title string")
    got = [tuple(r) for r in title_matches(metadata, catalogue).collect()]
    assert len(got) == len(set(got)) and set(got) == want
    assert title_matches(metadata, catalogue.where("false")).count() == 0
    assert title_matches(metadata.where("false"), catalogue).count() == 0
