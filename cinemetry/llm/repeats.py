"""Long passages that repeat anywhere in a text collection, removed byte by byte.

Every string of 200 bytes holds an anchor: the start of its 40-byte piece with
the lowest hash. Equal strings have equal anchors, so it is enough to index the
suffixes that start at anchors. The index is a family of suffix arrays. A new
batch of texts gets an array of its own, which is merge-scanned against the
existing ones for suffixes with an equal beginning; arrays of equal size merge,
so a growing index has few of them. Suffixes are sorted by the hash of their
beginning: any order will do that puts equal beginnings side by side.

The strings around an anchor form a run. Runs that are equal as a whole repeat
as a whole; where runs share an anchor and differ, their strings are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinemetry.llm.common import column, mix_bits, ship_package, stored, text_key, utf8, with_text_columns

REPEAT_BYTES = 200
ANCHOR_BYTES = 40
#: Batches that a whole collection is indexed in.
BATCHES = 3
#: Different runs around one anchor whose strings are compared in one task.
COMPARED_RUNS = 10_000
#: Version 2 of the Parquet writer stores sorted numbers as differences, which take less space.
SORTED_NUMBERS = {"parquet.writer.version": "v2"}

_LETTERS = mix_bits(np.arange(1, 257, dtype=np.uint64))
_STEP = 0x9E3779B97F4A7C15
#: Texts are hashed this many bytes at a time.
_PART = 1 << 16
_PLACE = np.uint64((1 << 17) - 1)


def _powers(base: int, count: int) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(count, base, np.uint64))])


_UP, _DOWN = _powers(_STEP, _PART + 2 * REPEAT_BYTES), _powers(pow(_STEP, -1, 1 << 64), _PART + 2 * REPEAT_BYTES)


def _sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which the hash of any stretch of ``data`` follows."""
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(_LETTERS[data] * _UP[: len(data)])])


def _hashes(sums: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    return mix_bits((sums[ends] - sums[starts]) * _DOWN[: len(sums)][starts])


def anchor_runs(text: bytes, repeat: int = REPEAT_BYTES, anchor: int = ANCHOR_BYTES) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of string starts with the same anchor: (anchor hash, run hash, first start, number of starts)."""
    data = np.frombuffer(text, np.uint8)
    window = repeat - anchor + 1
    for first in range(0, len(data) - repeat + 1, _PART):
        part = data[first : first + _PART + repeat - 1]
        starts = len(part) - repeat + 1
        sums = _sums(part)
        pieces = _hashes(sums, slice(0, len(part) - anchor + 1), slice(anchor, None))
        # With its position in the low bits, the first of equal hashes is the lowest.
        tagged = pieces & ~_PLACE | np.arange(len(pieces), dtype=np.uint64)
        # The lowest of each window, from the lowest up to and from each block border.
        blocks = np.concatenate([tagged, np.full(-len(pieces) % window, 2**64 - 1, np.uint64)]).reshape(-1, window)
        to_here = np.minimum.accumulate(blocks, axis=1).ravel()
        from_here = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        lowest = np.minimum(from_here[:starts], to_here[window - 1 : window - 1 + starts])
        begin = np.flatnonzero(np.concatenate([[True], lowest[1:] != lowest[:-1]]))
        end = np.append(begin[1:], starts)
        yield pieces[(lowest[begin] & _PLACE).astype(np.int64)], _hashes(sums, begin, end + repeat - 1), begin + first, end - begin


class SuffixArrays:
    """A family of suffix arrays whose sizes grow geometrically.

    Each array has one row per distinct suffix beginning, its hash.
    """

    def __init__(self):
        self.levels: list[tuple[int, DataFrame]] = []
        self.repeated: list[DataFrame] = []

    def add(self, suffixes: DataFrame) -> None:
        """Index a batch (columns ``suffix`` and ``place``), noting the suffixes that now occur at two places."""
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (size, one), (_, other) = self.levels.pop(), self.levels.pop()
            merged = one.unionByName(other).distinct().sortWithinPartitions("suffix")
            self.levels.append((size + 1, stored(merged, "suffix-array", SORTED_NUMBERS)))
        array = suffixes.groupBy("suffix").agg((F.min("place") != F.max("place")).alias("twice"))
        array = stored(array.sortWithinPartitions("suffix"), "suffix-array", SORTED_NUMBERS)
        self.repeated.append(array.where("twice").select("suffix"))
        array = array.select("suffix")
        for _, level in self.levels:
            self.repeated.append(array.join(level, "suffix"))
        self.levels.append((0, array))

    def repeated_suffixes(self) -> DataFrame:
        """The suffixes noted so far; some come more than once."""
        found = self.repeated[0]
        for more in self.repeated[1:]:
            found = found.unionByName(more)
        return found


def _repeated_strings(repeat: int):
    """Finds, among runs sorted by group, the strings that occur at two places of a group."""

    def flush(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        group, string, text, at, wanted = (np.concatenate(x) for x in zip(*held))
        # A place that came twice, with a copy of its text, counts once.
        order = np.lexsort((at, text, string, group))
        group, string, text, at, wanted = (x[order] for x in (group, string, text, at, wanted))
        same = (group[1:] == group[:-1]) & (string[1:] == string[:-1])
        moved = (text[1:] != text[:-1]) | (at[1:] != at[:-1])
        bounds = np.concatenate([[True], ~same])
        number = np.cumsum(bounds) - 1
        places = np.bincount(number, np.concatenate([[True], ~same | moved]))
        use = (places[number] > 1) & wanted
        text, at = text[use], at[use]
        order = np.lexsort((at, text))
        text, at = text[order], at[order]
        new = np.concatenate([[True], (text[1:] != text[:-1]) | (at[1:] > at[:-1] + 1)]) if len(at) else np.zeros(0, bool)
        begin = np.flatnonzero(new)
        last = np.append(begin[1:], len(at))[: len(begin)] - 1
        return pa.RecordBatch.from_arrays(
            [pa.array(text[begin]), pa.array(at[begin]), pa.array(at[last] + repeat)], names=["text", "start", "end"]
        )

    def compare(batches):
        held, size = [], 0
        for batch in batches:
            columns = {name: batch.column(name).to_pylist() for name in batch.schema.names}
            for group, part, parts, text, start, wanted, run in zip(*(columns[c] for c in ("group", "part", "parts", "text", "start", "wanted", "run"))):
                if size > 1_000_000 and held[-1][0][0] != group:
                    yield flush(held)
                    held, size = [], 0
                sums = _sums(np.frombuffer(run, np.uint8))
                strings = _hashes(sums, slice(0, len(run) - repeat + 1), slice(repeat, None))
                here = np.flatnonzero(strings % np.uint64(parts) == part)
                if len(here):
                    full = np.full(len(here), group), strings[here], np.full(len(here), text), start + here, np.full(len(here), wanted)
                    held.append(full)
                    size += len(here)
        if held:
            yield flush(held)

    return compare


def repeated_spans(documents: DataFrame, repeat: int = REPEAT_BYTES, batches: int = BATCHES) -> DataFrame:
    """(text, spans) for each text with bytes in strings that occur elsewhere too.

    ``documents`` has the columns ``text`` (a 64-bit hash of the whole text),
    ``whole`` (its UTF-8 bytes) and others. Equal texts are handled once.
    """
    ship_package()
    copies = documents.groupBy("text").agg(F.count("*").alias("copies"), F.max(F.octet_length("whole")).alias("size"))
    copied = copies.where((F.col("copies") > 1) & (F.col("size") >= repeat))
    copied = stored(copied.select("text", F.lit(0).cast("long").alias("start"), F.col("size").cast("long").alias("end")), "copied")

    def index(texts, keys):
        seen, out = set(), []
        for key, whole in zip(keys, texts):
            runs = [] if key in seen or len(whole) < repeat else list(anchor_runs(whole, repeat))
            seen.add(key)
            columns = [np.concatenate(c) for c in zip(*runs)] or [np.zeros(0, np.int64)] * 4
            columns = [c.view(np.int64) if c.dtype == np.uint64 else c for c in columns]
            out.append([dict(zip(("suffix", "run", "start", "count"), row)) for row in zip(*(c.tolist() for c in columns))])
        return [out]

    run_type = T.StructType([T.StructField(c, T.LongType()) for c in ("suffix", "run", "start", "count")])
    found = with_text_columns(documents, "whole", [T.StructField("runs", T.ArrayType(run_type))], index, keep=["text"], also=["text"])
    runs = stored(found.select("text", F.inline("runs")), "runs")
    place = F.xxhash64("text", "start").alias("place")

    arrays = SuffixArrays()
    for batch in range(batches):
        arrays.add(runs.where(F.pmod("text", F.lit(batches)) == batch).select("suffix", place))
    # A semi join needs no distinct suffixes, so a suffix that very many texts share can be split.
    shared = stored(runs.join(arrays.repeated_suffixes(), "suffix", "left_semi"), "shared-runs").select("*", place)

    whole_runs = shared.groupBy("suffix", "run").agg(
        F.min("place").alias("place"), (F.min("place") != F.max("place")).alias("repeats")
    )
    several = whole_runs.groupBy("suffix").agg(F.count("*").alias("different"))
    whole_runs = stored(whole_runs.join(several, "suffix"), "whole-runs")
    equal = shared.join(whole_runs.where("repeats").select("suffix", "run"), ["suffix", "run"], "left_semi")
    equal = equal.select("text", "start", (F.col("start") + F.col("count") + repeat - 1).alias("end"))

    # Of equal runs one is enough to compare the others with.
    differing = whole_runs.where("different > 1").select("suffix", "run", "place", "repeats", "different")
    differing = shared.join(differing, ["suffix", "run", "place"])
    asked = differing.groupBy("text").agg(
        F.collect_set(
            F.struct(F.col("suffix").alias("group"), "start", "count", (~F.col("repeats")).alias("wanted"), F.ceil(F.col("different") / COMPARED_RUNS).alias("parts"))
        ).alias("asked")
    )
    distinct = documents.groupBy("text").agg(F.first("whole").alias("whole"))
    wanted = distinct.join(asked, "text").select("text", "whole", F.explode("asked").alias("of")).select(
        "text", "of.*", F.expr(f"substring(whole, cast(of.start + 1 as int), cast(of.count + {repeat - 1} as int))").alias("run")
    )
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")
    wanted = wanted.select("group", "parts", parts, "text", "start", "wanted", "run").repartition("group", "part")
    strings = wanted.sortWithinPartitions("group", "part").mapInArrow(_repeated_strings(repeat), "text long, start long, end long")
    strings = stored(strings, "repeated-strings")  # what it shuffled can go before texts move again

    return copied.unionByName(equal).unionByName(strings).groupBy("text").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def _merged(spans: Sequence[dict]) -> list[tuple[int, int]]:
    out: list[list[int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [(a, b) for a, b in out]


def kept_bytes(whole: bytes, spans: Sequence[tuple[int, int]]) -> bytes:
    """``whole`` without the given spans."""
    edges = [0, *(edge for span in spans for edge in span), len(whole)]
    return b"".join(whole[a:b] for a, b in zip(edges[::2], edges[1::2]))


def remove_repeats(documents: DataFrame, text: str = "text", keep: Sequence[str] | None = None, repeat: int = REPEAT_BYTES, replace: bool = False) -> DataFrame:
    """Take out every byte that lies in a ``repeat``-byte string occurring anywhere else in the collection.

    Strings are judged on the texts as they come, overlaps and the same text
    included; they never reach from one text into another. Missing texts are
    empty, and texts under ``repeat`` bytes stay whole. Adds ``n_bytes``,
    ``n_removed``, ``n_spans`` (removed stretches) and ``kept_sha256`` (of the
    remaining bytes) to the columns in ``keep`` (default: all), replacing
    columns of the same name. With ``replace`` the text column itself is cut
    instead; a character that loses some of its bytes goes, and a missing text
    stays missing.
    """
    own = documents.select("*", text_key(column(text))[0].alias("__key"))
    slim = own.select(F.col("__key").alias("text"), utf8(column(text)).alias("whole"))
    spans = repeated_spans(slim, repeat).select(F.col("text").alias("__key"), F.col("spans").alias("__spans"))
    kept = [c for c in (documents.columns if keep is None else keep)]
    joined = own.select(*[column(c) for c in dict.fromkeys([*kept, text])], "__key").join(spans, "__key", "left")

    def measure(texts, spans):
        out = [[], [], [], []]
        for whole, own in zip(texts, spans):
            cut = _merged(own)
            left = kept_bytes(whole, cut)
            for values, v in zip(out, (len(whole), len(whole) - len(left), len(cut), hashlib.sha256(left).hexdigest())):
                values.append(v)
        return out

    def cut_text(texts, spans, before):
        return [[None if b is None else kept_bytes(t, _merged(s)).decode(errors="ignore") for t, s, b in zip(texts, spans, before)]]

    if replace:
        cut = with_text_columns(joined, text, [T.StructField(text, T.StringType())], cut_text, keep=kept, also=["__spans", text])
        return cut.select(*[column(c) for c in kept])
    fields = [T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")] + [T.StructField("kept_sha256", T.StringType())]
    return with_text_columns(joined, text, fields, measure, keep=kept, also=["__spans"])
