"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Shingles are XOR-hashed into the blocks of a parity sketch, so two sketches
differ in at most as many places as the shingle sets differ in members.
Similar documents of one size band differ in few members only: of one block
more than that, at least one agrees. For a lower similarity such blocks would
hold too few shingles to tell texts apart; shingles are then dealt to larger
blocks, often enough that similar documents agree in one. Documents that share
a block are candidates. Among those, the number of bits in which their sketches differ
rules most pairs out, and the shingle sets of the others are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinemetry.llm.common import (
    BLANK_BYTES,
    chunks_of,
    column,
    hash_words,
    mix_bits,
    ship_package,
    stored,
    text_key,
    utf8,
    with_text_columns,
)
from cinemetry.llm.components import connected_components

SHINGLE_WORDS = 3
SIMILARITY = Fraction(9, 10)
#: Sizes of sets in one band differ by at most this factor over 1 / similarity.
BAND_MARGIN = Fraction(27, 25)
#: Ways to deal shingles to blocks that are tried while one leaves a block empty.
DEALS = 6
#: Of so many blocks one more is used, which may stay empty.
BLOCKS_PER_SPARE = 500
#: Shingles that a block holds on average at least, beyond the smallest sets.
BLOCK_SHINGLES = 5
#: Shingles without which a block of a planned deal does not count.
FEWEST_SHINGLES = 3
#: Chance that the planned deals miss a pair just at the similarity.
MISSED = 1e-9
#: 64-bit words of the sketch that candidates are compared by.
SKETCH_WORDS = 32
#: Candidates compared with each other in one task.
COMPARED_TEXTS = 2_000


def shingle_sets(texts: Sequence[bytes], words: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted 64-bit hashes of each text's distinct shingles; a shorter text is one shingle."""
    out: list[np.ndarray] = []
    for first, last in chunks_of(texts):
        owner, (hashes,) = hash_words(texts[first:last], BLANK_BYTES)
        ends = np.searchsorted(owner, np.arange(last - first + 1))
        count = max(0, len(hashes) - words + 1)
        rolling = hashes[:count].copy()
        for i in range(1, words):
            rolling = mix_bits(rolling) + hashes[i : count + i]
        for start, end in zip(ends[:-1].tolist(), ends[1:].tolist()):
            if end - start >= words:
                own = np.sort(rolling[start : end - words + 1])
                out.append(own[np.diff(own, prepend=own[0] + np.uint64(1)) != 0])
            else:
                short = np.array([end - start], np.uint64)
                for value in hashes[start:end]:
                    short = mix_bits(short) + value
                out.append(short if end > start else hashes[:0])
    return out


def block_count(band: int, similarity: Fraction, growth: float) -> int:
    """One more than the members in which a similar pair can differ whose smaller set is in ``band``."""
    largest = math.floor(growth ** (band + 1)) + 1
    return math.floor((1 / similarity - 1) * largest) + 1


def agreement(size: float, similarity: Fraction, blocks: int) -> float:
    """Chance that a block holds enough common shingles and no other, for a pair just at the similarity."""
    s, chances = float(similarity), []
    # The larger set holds the smaller one, or both are of one size.
    for common, differing in ((size, (1 / s - 1) * size), (2 * s / (1 + s) * size, 2 * (1 - s) / (1 + s) * size)):
        common = math.floor(common)
        few = sum(math.comb(common, k) * (1 / blocks) ** k * (1 - 1 / blocks) ** (common - k) for k in range(min(common + 1, FEWEST_SHINGLES)))
        chances.append((1 - 1 / blocks) ** differing * (1 - few))
    return min(chances)


@lru_cache(maxsize=None)
def planned_deals(band: int, similarity: Fraction, growth: float) -> tuple[int, int] | None:
    """Blocks and deals for pairs whose smaller set is in ``band``; None where one block more than can differ will do."""
    sure = block_count(band, similarity, growth)
    if sure <= 6 or (1 / similarity - 1) * BLOCK_SHINGLES <= 1:
        return None
    smallest, largest = growth**band, growth ** (band + 1)
    deals = 1
    while True:
        for blocks in range(2, max(2, int(smallest) // BLOCK_SHINGLES) + 1):
            agreeing = min(agreement(size, similarity, blocks) for size in (smallest, largest))
            if (1 - agreeing) ** (blocks * deals) <= MISSED:
                return blocks, deals
        deals += 1


def block_keys(shingles: np.ndarray, similarity: Fraction, growth: float) -> np.ndarray:
    """A 64-bit key for each sketch block, for pairs with larger sets and for pairs with smaller ones.

    Two empty blocks agree without meaning anything. When a deal leaves more of them than
    are spare, a further deal is added: a pair that agrees only there gets that one as well.
    """
    if not len(shingles):
        return shingles
    band = math.floor(math.log(len(shingles)) / math.log(growth) + 1e-9)
    keys = []
    for low in (band - 1, band):
        plan = planned_deals(low, similarity, growth)
        if plan:
            blocks, deals = plan
            dealt = mix_bits(shingles + np.arange(1, deals + 1, dtype=np.uint64)[:, None])
            block = ((dealt >> np.uint64(20)) % np.uint64(blocks)).astype(np.int64) + np.arange(0, blocks * deals, blocks)[:, None]
            sketch = np.zeros(blocks * deals, np.uint64)
            np.bitwise_xor.at(sketch, block.ravel(), np.tile(shingles, deals))
            place = np.arange(blocks * deals, dtype=np.uint64) * np.uint64(1024) + np.uint64(low + 1)
            counted = np.bincount(block.ravel(), minlength=blocks * deals) >= FEWEST_SHINGLES
            keys.append(mix_bits(mix_bits(sketch) + place)[counted])
            continue
        blocks = block_count(low, similarity, growth)
        spare = blocks // BLOCKS_PER_SPARE
        blocks += spare
        for deal in range(DEALS):
            dealt = mix_bits(shingles + np.uint64(deal)) if deal else shingles
            block = ((dealt >> np.uint64(20)) % np.uint64(blocks)).astype(np.int64)
            sketch = np.zeros(blocks, np.uint64)
            np.bitwise_xor.at(sketch, block, shingles)
            filled = np.bincount(block, minlength=blocks) > 0
            place = (np.arange(blocks, dtype=np.uint64) * np.uint64(DEALS) + np.uint64(deal)) * np.uint64(1024) + np.uint64(low + 1)
            key = mix_bits(mix_bits(sketch) + place)
            keys.append(key[filled])
            # Similar sets agree in more blocks than are spare, so in a filled one if no more are empty.
            if (~filled).sum() <= spare:
                break
        else:
            keys.append(key[~filled])
    return np.concatenate(keys)


def similar_links(sets: Sequence[np.ndarray], similarity: Fraction = SIMILARITY) -> Iterator[tuple[int, int]]:
    """Pairs of similar sets that connect all sets which similar pairs connect.

    A set already reached is compared only with those not reached yet, so a
    tight group of any size takes about one comparison each.
    """
    top, bottom = similarity.numerator, similarity.denominator
    sizes = np.array([len(s) for s in sets], np.int64)
    sketches = np.zeros((len(sets), SKETCH_WORDS), np.uint64)
    for row, own in zip(sketches, sets):
        np.bitwise_xor.at(row, ((own >> np.uint64(6)) % np.uint64(SKETCH_WORDS)).astype(np.int64), np.uint64(1) << (own & np.uint64(63)))
    left = np.flatnonzero(sizes)
    waiting: list[int] = []
    while len(left):
        if not waiting:
            waiting.append(int(left[0]))
            left = left[1:]
        at = waiting.pop()
        size = sizes[at]
        near = left[(sizes[left] * bottom >= size * top) & (sizes[left] * top <= size * bottom)]
        differing = np.bitwise_count(sketches[near] ^ sketches[at]).sum(axis=1, dtype=np.int64)
        # similarity <= (a + b - difference) / (a + b + difference)
        near = near[differing * (bottom + top) <= (sizes[near] + size) * (bottom - top)]
        reached = []
        for other in near.tolist():
            common = len(np.intersect1d(sets[at], sets[other], assume_unique=True))
            if common * bottom >= (size + sizes[other] - common) * top:
                reached.append(other)
                yield at, other
        waiting += reached
        left = np.setdiff1d(left, reached, assume_unique=True)


def _block_links(sorted_blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links each text of a block to the block's first one; blocks come sorted."""
    last = np.zeros((2, 0), np.int64)
    for batch in sorted_blocks:
        block, text = (np.concatenate([kept, batch.column(i).to_numpy()]) for i, kept in enumerate(last))
        if not len(block):
            continue
        new = np.diff(block, prepend=block[0]) != 0
        first = text[np.maximum.accumulate(np.where(new, np.arange(len(block)), 0))]
        last = np.array([[block[-1]], [first[-1]]])
        links = np.unique(np.stack([text, first])[:, text != first], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(links[0]), pa.array(links[1])], names=["a", "b"])


def _compare(table: pa.Table, shingle_words: int, similarity: Fraction) -> pa.Table:
    """Links between the similar texts of one cell."""
    text = table.column("text").to_numpy()
    sets = shingle_sets(table.column("whole").to_pylist(), shingle_words)
    links = [(text[a], text[b]) for a, b in similar_links(sets, similarity)]
    return pa.table({c: pa.array([x[i] for x in links], pa.int64()) for i, c in enumerate("ab")})


def near_duplicate_groups(
    documents: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    similarity: Fraction = SIMILARITY,
) -> DataFrame:
    """(id, n_shingles, component_id) for each document.

    Two documents are linked if their sets of distinct shingles, of
    ``shingle_words`` words each, have a Jaccard similarity of ``similarity`` or
    more; ``component_id`` is the smallest id that links lead to, its own
    included. A text of fewer words is one shingle. A missing text, or one without words, has none and is linked with nothing.

    Equal texts are handled once, under a 64-bit hash. Candidates are gathered
    in cells of a bounded size; a larger group of candidates is cut into parts,
    and each two parts share a cell.
    """
    ship_package()
    growth = float(BAND_MARGIN / similarity)
    rows = documents.select(column(id).alias("id"), text_key(column(text))[0].alias("text"), utf8(column(text)).alias("whole"))

    def sketch(texts, keys):
        seen, counts, blocks = set(), [], []
        for key, own in zip(keys, shingle_sets(texts, shingle_words)):
            counts.append(len(own))
            # Copies share their blocks; one of them per batch is enough.
            blocks.append(None if key in seen else block_keys(own, similarity, growth).view(np.int64))
            seen.add(key)
        return counts, blocks

    fields = [T.StructField("n_shingles", T.LongType()), T.StructField("blocks", T.ArrayType(T.LongType()))]
    sketched = stored(with_text_columns(rows, "whole", fields, sketch, keep=["id", "text"], also=["text"]), "sketches")

    blocks = sketched.where("blocks is not null").select(F.explode("blocks").alias("block"), "text")
    sharing = blocks.repartition("block").sortWithinPartitions("block", "text").mapInArrow(_block_links, "a long, b long")
    candidates = connected_components(sharing)

    sizes = candidates.groupBy("component").count()
    total = candidates.count()
    cells = -(-total // COMPARED_TEXTS) or 1
    parts = F.ceil(F.col("count") / COMPARED_TEXTS)
    part = F.pmod(F.xxhash64("node"), parts)
    other = F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("other")
    placed = candidates.join(sizes, "component").select("node", "component", parts.alias("parts"), part.alias("part"), other)
    # Small groups share cells; a part of a large one meets each other part in a cell of their own.
    cell = F.when(F.col("parts") == 1, F.pmod(F.xxhash64("component"), F.lit(cells))).otherwise(
        F.xxhash64("component", F.least("part", "other"), F.greatest("part", "other"))
    )
    whole = rows.groupBy("text").agg(F.first("whole").alias("whole"))
    gathered = whole.join(placed.select(F.col("node").alias("text"), cell.alias("cell")), "text")
    links = gathered.groupBy("cell").applyInArrow(lambda cell: _compare(cell, shingle_words, similarity), "a long, b long")
    groups = connected_components(links)

    grouped = sketched.select("id", "text", "n_shingles").join(groups, F.col("text") == F.col("node"), "left")
    grouped = grouped.select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "text")).alias("group"))
    smallest = grouped.where("group is not null").groupBy("group").agg(F.min("id").alias("smallest"))
    return grouped.join(smallest, "group", "left").select(
        F.col("id").alias(id), "n_shingles", F.coalesce("smallest", "id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    similarity: Fraction = SIMILARITY,
) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Rows that repeat both id and text are one document. Documents without
    words, and groups without any id, are kept.
    """
    groups = near_duplicate_groups(documents, id, text, shingle_words, similarity)
    staying = groups.where(column(id).eqNullSafe(F.col("component_id"))).select(column(id).alias("__staying")).distinct()
    kept = documents.join(staying, column(id).eqNullSafe(F.col("__staying")), "left_semi")
    keyed = kept.withColumns(dict(zip(("__key1", "__key2"), text_key(column(text)))))
    return keyed.dropDuplicates([id, "__key1", "__key2"]).drop("__key1", "__key2")
