"""Lines up the tokens that two tokenizers make of the same texts.

Equal texts are brought together first, so each distinct one is tokenised and
aligned once; what it adds to the corpus-wide counts of linked tokens is
multiplied by its number of copies. Linked tokens end together, so one of them
is the end of the other: the vocabularies alone bound the pairs that can occur,
and their counts fit every worker.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinemetry.llm.common import chunks_of, column, columns_besides, join_measures, ship_package, stored, text_key, with_text_columns
from cinemetry.llm.vocabularies import ByteLevelVocabulary, PieceVocabulary, worker_vocabulary

_COUNTS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
#: Version 2 of the Parquet writer stores sorted numbers as differences.
_SORTED_NUMBERS = {"parquet.writer.version": "v2"}


class Aligner:
    """Both vocabularies with the pairs of tokens, numbered in order, that can end together."""

    def __init__(self, a: ByteLevelVocabulary, b: PieceVocabulary):
        self.a, self.b = a, b
        self.pairs = possible_pairs(a.tokens, b.tokens)
        self.size_a, self.size_b = (np.array([len(t) for t in v.tokens]) for v in (a, b))
        # A token's number with the mark that follows it in a written group.
        self.written = [f"{i}{mark}".encode() for tokens, last in ((a.tokens, "|"), (b.tokens, ";")) for i in range(len(tokens)) for mark in (",", last)]

    def align(self, texts: Sequence[str]) -> list[tuple[int, int, int, bytes, np.ndarray]]:
        """Tokens of A and of B, groups, the written groups and the linked pairs of each text.

        A text has no tokens if it is empty or if one of the tokenizers does not give it back.
        """
        found = []
        for text, ids in zip(texts, self.b.encode_all(texts)):
            whole = f" {text}"
            a, b = self.a.encode(whole).astype(np.int64), np.array(ids, np.int64)
            given_back = text and all(
                b"".join(map(v.tokens.__getitem__, own)) == whole.encode() for v, own in ((self.a, a.tolist()), (self.b, ids))
            )
            found.append(self._groups(a, b) if given_back else (0, 0, 0, b"", np.zeros(0, np.int64)))
        return found

    def _groups(self, a: np.ndarray, b: np.ndarray) -> tuple[int, int, int, bytes, np.ndarray]:
        end_a, end_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        ends = np.zeros(end_a[-1] + 1, np.int8)
        ends[end_a] = 1
        ends[end_b] += 1
        last_a, last_b = ends[end_a] == 2, ends[end_b] == 2
        # Each group's tokens of A come before its tokens of B.
        place_a = np.arange(len(a)) + np.concatenate([[0], np.flatnonzero(last_b) + 1])[np.cumsum(last_a) - last_a]
        place_b = np.arange(len(b)) + (np.flatnonzero(last_a) + 1)[np.cumsum(last_b) - last_b]
        order = np.zeros(len(a) + len(b), np.int64)
        order[place_a], order[place_b] = 2 * a + last_a, 2 * (len(self.size_a) + b) + last_b
        written = b"".join(map(self.written.__getitem__, order.tolist()))[:-1]
        links = np.searchsorted(self.pairs, a[last_a] << 32 | b[last_b])
        return len(a), len(b), int(last_a.sum()), written, np.sort(links)


def possible_pairs(a: Sequence[bytes], b: Sequence[bytes]) -> np.ndarray:
    """All (token of A << 32 | token of B), sorted, of which one token is the end of the other."""
    numbers: tuple[dict, dict] = ({}, {})
    for known, tokens in zip(numbers, (a, b)):
        for i, token in enumerate(tokens):
            if token:
                known.setdefault(token, []).append(i)
    pairs = {i << 32 | j for token, own in numbers[0].items() for at in range(len(token)) for j in numbers[1].get(token[at:], ()) for i in own}
    pairs |= {i << 32 | j for token, own in numbers[1].items() for at in range(len(token)) for i in numbers[0].get(token[at:], ()) for j in own}
    return np.array(sorted(pairs), np.int64)


def _aligner(a: str, b: str) -> Aligner:
    first, second = worker_vocabulary(ByteLevelVocabulary, a), worker_vocabulary(PieceVocabulary, b)
    if not hasattr(first, "aligner") or first.aligner.b is not second:
        first.aligner = Aligner(first, second)
    return first.aligner


def pair_counts(links: DataFrame, pairs: int) -> np.ndarray:
    """Times that each of ``pairs`` possible pairs is linked, copies of a text included."""

    def count(batches):
        totals = np.zeros(pairs, np.int64)
        for batch in batches:
            linked = batch.column("links")
            np.add.at(totals, linked.flatten().to_numpy(), np.repeat(batch.column("copies").to_numpy(), linked.value_lengths().to_numpy()))
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], names=["pair", "n"])

    totals = np.zeros(pairs, np.int64)
    for row in links.select("links", "copies").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        totals[row.pair] = row.n
    return totals


def align_tokenizers(documents: DataFrame, byte_level: str, pieces: str, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Measure how the tokens of two tokenizers line up in each whole text.

    ``byte_level`` (A) and ``pieces`` (B) are paths of tokenizer files on every
    machine. Both see the text after one space. Where a token of A and one of B
    end at the same byte, the two are linked and a group ends. To the columns in
    ``keep`` (default: all) come ``n_a``, ``n_b`` (tokens), ``n_groups``,
    ``n_links``, ``n_best`` (links to the token of A that the one of B is linked
    with most often in all documents), ``count_sum`` (over the links, how often
    their pair is linked in all documents) and ``groups_sha256`` (of groups
    written as ``a1,a2|b1;a3|b2``). They replace columns of those names. Missing and empty
    texts, and those that a tokenizer changes, have no tokens: zeros and ''.
    """
    ship_package()
    new = [*_COUNTS, "groups_sha256"]
    keys = ["__key1", "__key2"]
    content = F.coalesce(column(text), F.lit(""))
    counted = documents.groupBy(content.alias("text")).agg(F.count("*").alias("copies"))
    counted = counted.select("text", "copies", *(k.alias(name) for k, name in zip(text_key(F.col("text")), keys)))

    def align(texts):
        out = [[] for _ in range(5)]
        for first, last in chunks_of(texts):
            for made in _aligner(byte_level, pieces).align([t.decode() for t in texts[first:last]]):
                for values, value in zip(out, (*made[:3], hashlib.sha256(made[3]).hexdigest() if made[0] else "", made[4])):
                    values.append(value)
        return out

    fields = [T.StructField(c, T.LongType()) for c in _COUNTS[:3]]
    fields += [T.StructField("groups_sha256", T.StringType()), T.StructField("links", T.ArrayType(T.IntegerType()))]
    aligned = stored(with_text_columns(counted, "text", fields, align, keep=[*keys, "copies"]), "aligned-texts", _SORTED_NUMBERS)

    pairs = possible_pairs(ByteLevelVocabulary(byte_level).tokens, PieceVocabulary(pieces).tokens)
    totals = pair_counts(aligned, len(pairs))
    highest = np.zeros(1 + int((pairs & 0xFFFFFFFF).max(initial=0)), np.int64)
    np.maximum.at(highest, pairs & 0xFFFFFFFF, totals)
    best = totals == highest[pairs & 0xFFFFFFFF]

    def measure(batches):
        for batch in batches:
            links = batch.column("links")
            edges = [0, *accumulate(links.value_lengths().to_pylist())]
            linked = links.flatten().to_numpy()
            sums = [np.concatenate([[0], np.cumsum(v[linked], dtype=np.int64)])[edges] for v in (best, totals)]
            made = [links.value_lengths().cast(pa.int64()), *(pa.array(np.diff(s)) for s in sums)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *made], names=names)

    told = [*keys, "copies", "n_a", "n_b", "n_groups", "groups_sha256"]
    names = [*told, "n_links", "n_best", "count_sum"]
    schema = T.StructType([*aligned.select(*told).schema, *(T.StructField(c, T.LongType()) for c in names[-3:])])
    measures = stored(aligned.select(*told, "links").mapInArrow(measure, schema), "text-measures")

    kept = F.struct(F.lit(0).alias("row"), *map(column, columns_besides(documents, new, keep))).alias("kept")
    rows = documents.select(kept, *(k.alias(name) for k, name in zip(text_key(column(text)), keys)))
    total = measures.agg(F.sum("copies")).first()[0] or 0
    return join_measures(rows, measures, keys, total).select("kept.*", *new).drop("row")
