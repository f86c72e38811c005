"""License notices in documents, found by an exact set-similarity join.

Templates are word sets. Words are ordered by how often the whole collection
has them, rarest first, and a block of text can only hold enough of a template
if it has one of the template's first words in that order. Those few words
select the blocks; length and position bounds drop most of the rest, and the
remaining pairs are counted exactly. Notices of different licenses often differ
in a word or two, so those words must be there too, close to the others.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinemetry.llm.common import column, ship_package, split_words, utf8, with_text_columns

#: Share of a notice's words that a block of text must hold.
CONTAINMENT = 0.8

#: Phrases that name a license wherever their words stand one after the other.
LICENSE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

#: Opening words of common notices, with the label each gives.
LICENSE_NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "released under the mit license": "mit",
    "licensed under the apache license version 2 0": "apache",
    "you may not use this file except in compliance with the license": "apache",
    "licensed under the gnu general public license version": "gpl",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "licensed under cc by 4 0": "cc-by",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "licensed under cc by nd 4 0": "cc-by-nd",
    "licensed under cc by nc sa 4 0": "cc-by-nc-sa",
    "licensed under cc by nc nd 4 0": "cc-by-nc-nd",
    "licensed under a creative commons attribution license": "cc-by",
    "licensed under a creative commons attribution noncommercial license": "cc-by-nc",
    "licensed under a creative commons attribution sharealike license": "cc-by-sa",
    "licensed under a creative commons attribution noderivatives license": "cc-by-nd",
    "licensed under a creative commons attribution noncommercial sharealike license": "cc-by-nc-sa",
    "licensed under a creative commons attribution noncommercial noderivatives license": "cc-by-nc-nd",
    "all rights reserved": "all-rights-reserved",
}

#: Words that tell notices of different licenses apart; a notice that has some is only found with all of them.
TELLING_WORDS = frozenset(
    "apache attribution by cc commons gnu mit mozilla nc nd noncommercial noderivatives purpose sa sharealike".split()
)


@dataclass(frozen=True)
class Template:
    """A word sequence to find: as a phrase its words must stand together, else ``needed`` of them in one block.

    Those in ``telling`` must be among them, with at most one more word between
    them than in the template, and then all must stand close together.
    """

    words: tuple[bytes, ...]
    label: str
    phrase: bool
    needed: int
    telling: frozenset[bytes] = frozenset()

    def spans(self, words: Sequence[bytes], block: range) -> Iterator[tuple[int, int]]:
        """First and last word of the places in a block where enough words stand within one and a half times the length."""
        last: dict[bytes, int] = {}
        own = [i for i, word in enumerate(self.words) if word in self.telling]
        for end in block:
            if words[end] not in self.words:
                continue
            last[words[end]] = end
            if len(last) >= self.needed and self.telling <= last.keys():
                told = [last[w] for w in self.telling]
                start = min([sorted(last.values())[-self.needed], *told])
                if end - start <= len(self.words) * 3 // 2 and max(told) - min(told) <= own[-1] - own[0] + 1:
                    yield start, end


def make_templates(
    phrases: Mapping[str, str], notices: Mapping[str, str], containment: float, telling: Collection[str] = TELLING_WORDS
) -> list[Template]:
    out = []
    for texts, phrase in ((phrases, True), (notices, False)):
        for text, label in texts.items():
            words = tuple(split_words(text.encode()))
            size = len(set(words))
            own = frozenset() if phrase else frozenset(w.encode() for w in telling).intersection(words)
            out.append(Template(words, label, phrase, size if phrase else -int(-containment * size // 1), own))
    return out


class BlockJoin:
    """Joins a text's blocks with the templates.

    Blocks have twice as many words as the longest template and start every
    half block, so whatever is no longer than a template lies whole in one.
    """

    def __init__(self, templates: Sequence[Template], frequency: Mapping[bytes, int]):
        self.templates = templates
        vocabulary = {w for t in templates for w in t.words}
        self.rank = {w: i for i, w in enumerate(sorted(vocabulary, key=lambda w: (frequency.get(w, 0), w)))}
        self.step = max(len(t.words) for t in templates)
        self.sets = [sorted({self.rank[w] for w in t.words}) for t in templates]
        self.first: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        words = list(self.rank)
        for number, (template, ranks) in enumerate(zip(templates, self.sets)):
            for place in range(len(ranks) - template.needed + 1):
                self.first[words[ranks[place]]].append((number, place))

    def matches(self, words: list[bytes]) -> list[tuple[int, float, range]]:
        """Template number, share of its words and word range for every block that holds enough of it."""
        if self.first.keys().isdisjoint(words):
            return []
        found, tried, blocks = [], set(), {}
        for at, word in enumerate(words):
            for number, place in self.first.get(word, ()):
                for block in range(max(0, at // self.step - 1), at // self.step + 1):
                    if (number, block) in tried:
                        continue
                    own = range(block * self.step, min(len(words), (block + 2) * self.step))
                    if block not in blocks:
                        blocks[block] = sorted({self.rank[w] for w in words[own.start : own.stop] if w in self.rank})
                    here, wanted, needed = blocks[block], self.sets[number], self.templates[number].needed
                    if len(here) < needed:
                        continue
                    # This word is common to both; no more can be than remain after it on either side,
                    # unless an earlier common word brings the pair here too.
                    if 1 + min(len(wanted) - place, len(here) - here.index(wanted[place])) - 1 + place < needed:
                        continue
                    tried.add((number, block))
                    common = len(set(wanted).intersection(here))
                    if common >= needed:
                        found.append((number, common / len(wanted), own))
        return found


def without_shorter(found: Mapping[Template, set[tuple[int, int]]]) -> list[Template]:
    """The notices found somewhere outside the places of longer ones that hold all their words."""
    out = []
    for notice, spans in found.items():
        longer = [s for other, theirs in found.items() if set(notice.words) < set(other.words) for s in theirs]
        if any(not any(start <= first and last <= end for start, end in longer) for first, last in spans):
            out.append(notice)
    return out


def find_licenses(
    documents: DataFrame,
    text: str = "text",
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    notices: Mapping[str, str] = LICENSE_NOTICES,
    containment: float = CONTAINMENT,
    keep: Sequence[str] | None = None,
    telling: Collection[str] = TELLING_WORDS,
) -> DataFrame:
    """Add what each whole text says about its license.

    ``n_words``; ``phrase_places`` (first word of every place where a phrase
    stands); ``phrase_labels`` and ``labels`` (of phrases; of phrases and
    notices; distinct and sorted); ``score`` (largest share of a template that
    one block holds, 0 without a match). They replace columns of the same name.
    Missing and empty texts have no words and no labels. A notice needs all its
    words that are in ``telling``, and gives way to a longer one around it.
    """
    ship_package()
    templates = make_templates(phrases, notices, containment, telling)
    vocabulary = frozenset(w for t in templates for w in t.words)

    def count(batches):
        import pyarrow as pa

        counts: Counter = Counter()
        for batch in batches:
            for value in batch.column(0).to_pylist():
                counts.update(vocabulary.intersection(split_words(value)))
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

    # One row per template word at most.
    frequency = documents.select(utf8(column(text))).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    join = BlockJoin(templates, {bytes(r.word): r.n for r in frequency.collect()})

    def scan(texts):
        out = [[], [], [], [], []]
        for value in texts:
            words = split_words(value)
            places, phrase_labels, labels, score = set(), set(), set(), 0.0
            told, shares = defaultdict(set), defaultdict(float)
            for number, share, block in join.matches(words):
                template = templates[number]
                if template.phrase:
                    wanted, size = list(template.words), len(template.words)
                    at = [i for i in range(block.start, block.stop - size + 1) if words[i : i + size] == wanted]
                    if not at:
                        continue
                    places.update((i, template.label) for i in at)
                    phrase_labels.add(template.label)
                elif template.telling:
                    spans = set(template.spans(words, block))
                    if spans:
                        told[template] |= spans
                        shares[template] = max(shares[template], share)
                    continue
                labels.add(template.label)
                score = max(score, share)
            for template in without_shorter(told):
                labels.add(template.label)
                score = max(score, shares[template])
            row = (len(words), sorted(i for i, _ in places), sorted(phrase_labels), sorted(labels), score)
            for values, v in zip(out, row):
                values.append(v)
        return out

    strings = T.ArrayType(T.StringType())
    fields = [
        T.StructField("n_words", T.LongType()),
        T.StructField("phrase_places", T.ArrayType(T.LongType())),
        T.StructField("phrase_labels", strings),
        T.StructField("labels", strings),
        T.StructField("score", T.DoubleType()),
    ]
    return with_text_columns(documents, text, fields, scan, keep=keep)
