"""Document fingerprints by consistent weighted sampling, in native Spark functions.

A text is a set of words weighted by how often it has them. Each word draws
gamma-distributed numbers from its own hash, so any two texts draw the same for
a word they share. The word with the least draw is the sample: two texts keep
the same one as often as the generalised Jaccard similarity of their weights
(shared weight over joint weight) says. Words are dealt to as many samples as
the fingerprint has, so a text's words are drawn once, not once per sample.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinemetry.llm.common import column

SAMPLES = 64
#: Hexadecimal digits that stand for one sample.
DIGITS = 4
EMPTY = "-" * DIGITS
#: Most occurrences of a word that count as one term; further ones are further terms.
TERM_WEIGHT = 3


def _uniform(word: Column, draw: int) -> Column:
    """A number between 0 and 1 from a word's hash, another one for each draw."""
    return (F.shiftrightunsigned(F.xxhash64(word, F.lit(draw)), 11) + F.lit(0.5)) * F.lit(2.0**-53)


def _sample(word: Column, weight: Column) -> Column:
    """The word's draw for its weight, ordered by size, with a mark of word and weight level in its low 16 bits.

    With r and c gamma-distributed (shape 2) and b uniform, the weight falls on
    level t = floor(ln(weight) / r + b), and the draw is c / exp(r (t - b + 1)).
    """
    r = -F.log(_uniform(word, 1) * _uniform(word, 2))
    c = -F.log(_uniform(word, 3) * _uniform(word, 4))
    b = _uniform(word, 5)
    level = F.floor(F.log(weight) / r + b)
    draw = F.log(c) - r * (level - b + 1)
    mark = F.xxhash64(word, level).bitwiseAND(F.lit(0xFFFF))
    # Draws lie far within +-2^15, so 47 bits hold them to about 2^-31.
    return F.shiftleft((draw * F.lit(2.0**31)).cast("long"), 16).bitwiseOR(mark)


def fingerprint_texts(documents: DataFrame, key: Sequence[str], texts: Mapping[str, str]) -> DataFrame:
    """The ``key`` columns and, for each (new name: text column), its fingerprint string.

    ``key`` tells documents apart; rows equal in it are one document. Words are
    runs of letters and digits in any case. Equal texts have equal
    fingerprints. Missing texts and those without words have an empty one,
    which ``likeness`` takes as equal to each other and unlike any other.
    """
    names = list(texts)
    keys = [f"key_{i}" for i in range(len(key))]
    words = [
        F.struct(F.lit(i).alias("text"), F.split(F.lower(F.coalesce(column(texts[n]), F.lit(""))), r"[^\p{L}\p{N}]+").alias("words"))
        for i, n in enumerate(names)
    ]
    documents = documents.select(*[column(k).alias(a) for k, a in zip(key, keys)], F.explode(F.array(*words)).alias("of"))
    each = documents.select(*keys, "of.text", F.explode("of.words").alias("word"))
    # An empty word keeps the documents without any.
    weighted = each.select(*keys, "text", F.when(F.col("word") != "", F.xxhash64("word")).alias("word")).groupBy(*keys, "text", "word").count()
    # A frequent word is several terms, so that its weight does not rule one sample.
    part = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("count") - 1) / TERM_WEIGHT))).alias("part")
    terms = weighted.select(*keys, "text", "word", "count", part)
    word = F.when(F.col("word").isNotNull(), F.xxhash64("word", "part"))
    weight = F.least(F.lit(TERM_WEIGHT), F.col("count") - TERM_WEIGHT * F.col("part"))
    terms = terms.select(*keys, "text", word.alias("word"), weight.alias("weight"))
    word = F.col("word")
    drawn = terms.select(*keys, "text", F.pmod(word, F.lit(SAMPLES)).alias("place"), _sample(word, F.col("weight")).alias("sample"))
    least = drawn.groupBy(*keys, "text", "place").agg(F.min("sample").alias("sample"))
    mark = F.lpad(F.lower(F.hex(F.col("sample").bitwiseAND(F.lit(0xFFFF)))), DIGITS, "0")
    joined = least.groupBy(*keys).agg(
        *[
            F.map_from_entries(F.collect_list(F.when((F.col("text") == i) & F.col("place").isNotNull(), F.struct("place", mark)))).alias(n)
            for i, n in enumerate(names)
        ]
    )
    return joined.select(*[F.col(a).alias(k) for k, a in zip(key, keys)], *[_join_marks(column(n)).alias(n) for n in names])


def _join_marks(marks: Column) -> Column:
    """The marks of all places as one string, with EMPTY for a place that no word came to."""
    places = F.sequence(F.lit(0).cast("long"), F.lit(SAMPLES - 1).cast("long"))
    every = F.transform(places, lambda place: F.coalesce(F.try_element_at(marks, place), F.lit(EMPTY)))
    return F.when(F.size(marks) > 0, F.array_join(every, "")).otherwise("")


def likeness(one: Column, other: Column) -> Column:
    """Share of equal samples among those that either fingerprint has: an estimate of the texts' similarity, 0 to 1."""
    step = F.sequence(F.lit(1), F.lit(SAMPLES * DIGITS), F.lit(DIGITS))
    pairs = F.transform(step, lambda at: F.struct(F.substr(one, at, F.lit(DIGITS)).alias("a"), F.substr(other, at, F.lit(DIGITS)).alias("b")))
    either = F.filter(pairs, lambda p: (p["a"] != EMPTY) | (p["b"] != EMPTY))
    equal = F.filter(either, lambda p: p["a"] == p["b"])
    return (
        F.when((one == "") & (other == ""), 1.0).when((one == "") | (other == ""), 0.0).otherwise(F.size(equal) / F.size(either))
    )
