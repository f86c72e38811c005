"""Documents packed into token sequences of a fixed length, as few as possible.

Documents are dealt to partitions, each packed by best-fit decreasing. Lower
bounds from dual-feasible functions tell for each partition whether fewer
sequences are possible at all. Partitions without that certificate exchange
the documents of their unfilled sequences and pack those again.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinemetry.llm.common import column, ship_package, stored, with_text_columns
from cinemetry.llm.vocabularies import ByteLevelVocabulary, worker_vocabulary

SEQUENCE_TOKENS = 2048
END_ID = 0
#: Pieces packed together in one task.
PARTITION_PIECES = 20_000
EXCHANGES = 4

_PIECE = T.StructType(
    [
        T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids_crc32", T.LongType()),
    ]
)


def cut_lengths(total: int, limit: int) -> list[int]:
    """Lengths of a document's pieces: all full but the first."""
    full = (total - 1) // limit
    return [total - full * limit] + [limit] * full


def token_pieces(
    documents: DataFrame, tokenizer: str, text: str = "text", keep: Sequence[str] = ("doc_id",), limit: int = SEQUENCE_TOKENS
) -> DataFrame:
    """One row per piece of at most ``limit`` tokens: its number, first token, length and checksum.

    Every document ends in the end id, so an empty or missing text is one piece of one token.
    """

    def cut(texts):
        vocabulary = worker_vocabulary(ByteLevelVocabulary, tokenizer, special=True)
        out = []
        for text in texts:
            ids = np.append(vocabulary.encode(text.decode()), END_ID).astype("<u4")
            pieces, start = [], 0
            for number, length in enumerate(cut_lengths(len(ids), limit)):
                crc = zlib.crc32(ids[start : start + length].tobytes())
                pieces.append({"piece": number, "start": start, "length": length, "ids_crc32": crc})
                start += length
            out.append(pieces)
        return [out]

    made = with_text_columns(documents, text, [T.StructField("__pieces", T.ArrayType(_PIECE))], cut, keep=keep)
    return made.select(*[column(c) for c in keep if c not in _PIECE.names], F.inline("__pieces"))


def least_sequences(lengths: np.ndarray, limit: int) -> int:
    """A number of sequences that no packing can go below.

    For each threshold up to half the limit, pieces above (limit - threshold)
    count as whole sequences and those below the threshold as nothing. That map
    is dual feasible: pieces that fit one sequence never add up to more.
    """
    counts = np.bincount(lengths, minlength=limit + 1).astype(np.int64)
    number, weight = np.cumsum(counts), np.cumsum(counts * np.arange(limit + 1))
    least = np.arange(1, limit // 2 + 1)
    whole = number[-1] - number[limit - least]
    rest = weight[limit - least] - weight[least - 1]
    return int((whole + -(-rest // limit)).max()) if len(lengths) else 0


def best_fit_decreasing(lengths: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece: longest first, each where the least room stays."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_by_room: list[list[int]] = [[] for _ in range(limit + 1)]
    rooms = 0  # bit r is set while a sequence with room for r tokens is open
    opened = 0
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            number = open_by_room[room].pop()
            if not open_by_room[room]:
                rooms ^= 1 << room
        else:
            room, number, opened = limit, opened, opened + 1
        sequence[i], offset[i] = number, limit - room
        if room > length:
            if not open_by_room[room - length]:
                rooms |= 1 << (room - length)
            open_by_room[room - length].append(number)
    return sequence, offset


def pack_pieces(pieces: DataFrame, limit: int = SEQUENCE_TOKENS, partition_pieces: int = PARTITION_PIECES, exchanges: int = EXCHANGES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``limit`` tokens (column ``length``).

    Every piece is placed once; sequences are filled from 0 without gaps.
    An exchange is kept only if it saves sequences, and the exchanges end when
    one saves none or every partition is certified.
    """
    ship_package()
    pieces = pieces.drop("sequence_id", "offset")
    whole = F.struct(*[column(c) for c in pieces.columns]).alias("piece")
    pieces = stored(pieces.select(whole, column("length"), F.monotonically_increasing_id().alias("row")), "pieces")
    # A full piece is a sequence of its own; those numbers are negative.
    done = [pieces.where(F.col("length") >= limit).select("*", (-1 - F.col("row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))]
    loose = pieces.where(F.col("length") < limit)
    schema = T.StructType(
        loose.schema.fields
        + [T.StructField(c, T.LongType()) for c in ("sequence_id", "offset", "filled", "saving")]
    )

    def pack(key, table):
        lengths = table.column("length").to_numpy().astype(np.int64)
        number, offset = best_fit_decreasing(lengths, limit)
        filled = np.bincount(number, lengths).astype(np.int64)
        gap = len(filled) - least_sequences(lengths, limit)
        made = (key[0].as_py() + number, offset, filled[number], np.full(len(number), gap))
        for name, values in zip(schema.names[-4:], made):
            table = table.append_column(name, pa.array(values))
        return table.drop_columns("part")

    unfilled, unfilled_count = None, 0
    for turn in range(exchanges + 1):
        count = loose.count()
        if not count:
            break
        parts = -(-count // partition_pieces)
        # Sequence numbers start at a multiple of 2^24 for each partition and exchange.
        part = (F.pmod(F.xxhash64("row", F.lit(turn)), F.lit(parts)) * F.lit(exchanges + 1) + turn) * F.lit(1 << 24)
        packed = stored(loose.withColumn("part", part).groupBy("part").applyInArrow(pack, schema), "packed")
        if unfilled is not None and packed.where("offset = 0").count() >= unfilled_count:
            break
        final = (F.col("saving") <= 0) | (F.col("filled") == limit)
        done.append(packed.where(final).drop("filled", "saving"))
        unfilled = packed.where(~final).drop("filled", "saving")
        unfilled_count = unfilled.where("offset = 0").count()
        loose = unfilled.drop("sequence_id", "offset")
        if parts == 1:
            break
    if unfilled is not None:
        done.append(unfilled)
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    return result.select("piece.*", "sequence_id", "offset")
