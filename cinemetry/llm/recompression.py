"""Word passages that occur earlier in a text collection, found by recompression.

Texts are rewritten in rounds: runs of one symbol, and then pairs of neighbours,
each become one symbol whose name is a hash of what it stands for. Equal
passages so get equal names everywhere, but for the symbols at their ends, which
may join what lies outside. Each window of words is represented by the longest
symbol that no surroundings can change. Neighbouring windows mostly share it and
form a stretch; only stretches whose symbol also occurs in another text can hold
a repeat. Spark brings those together, and hashes of whole stretches, or of
single windows where stretches differ, confirm what repeats.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from cinemetry.llm.common import chunks_of, column, columns_besides, hash_words, mix_bits, ship_package, stored, utf8, with_text_columns

WINDOW_WORDS = 20
#: A round that names runs is followed by this many that name pairs.
PAIR_ROUNDS = 6
#: Words end at white space only and keep their case.
_WORD_BYTES = bytes(32 if 9 <= c <= 13 else c for c in range(256))
_WHITE = re.compile(rb"[ \t-\r]")
#: Bytes of a text, and windows, that are handled at a time.
_TEXT_PART = 1 << 20
_PART = 1 << 16
_STEP = 0x9E3779B97F4A7C15


def text_parts(text: bytes, size: int = _TEXT_PART) -> Iterator[bytes]:
    """``text`` cut at white space into parts of about ``size`` bytes."""
    start = 0
    while start < len(text):
        cut = _WHITE.search(text, start + size)
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end


def word_hashes(texts: Sequence[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text number and hash of every word, for groups of texts."""
    for first, last in chunks_of(texts):
        parts = [texts[first:last]] if last - first > 1 else [[part] for part in text_parts(texts[first])]
        owners, hashes = zip(*((owner, own) for owner, (own,) in (hash_words(part, _WORD_BYTES) for part in parts))) if parts else ((), ())
        if parts:
            yield first + np.concatenate(owners), np.concatenate(hashes)


def stretch_hashes(words: np.ndarray, starts: np.ndarray, counts: np.ndarray | int) -> np.ndarray:
    """Hashes of the stretches of ``counts`` words that begin at ``starts``."""
    up = np.cumprod(np.full(len(words) + 1, _STEP, np.uint64))
    down = np.cumprod(np.full(len(words) + 1, pow(_STEP, -1, 1 << 64), np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up[:-1])])
    return mix_bits((sums[starts + counts] - sums[starts]) * down[starts])


def stable_symbols(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window, the name and first word of its longest symbol that depends on the window alone.

    ``low`` and ``high`` bound the symbols of a window that no neighbour outside
    can change. A round compares those at the ends that one could change from
    then on, and renames the others.
    """
    count, bits = len(words) - window + 1, np.uint64(window.bit_length())
    best, names, places = np.zeros(count, np.uint64), np.zeros(count, np.uint64), np.zeros(count, np.int64)
    symbols, at = words, np.arange(len(words) + 1)
    open_ = low = np.arange(count)
    high = low + window

    def compare(windows: np.ndarray, ends: np.ndarray) -> None:
        """Longer symbols count more, then those of a higher name, then earlier ones."""
        size = (at[ends + 1] - at[ends]).astype(np.uint64)
        rank = size << (np.uint64(64) - bits) | symbols[ends] >> bits
        held = best[windows]
        better = (rank > held) | ((rank == held) & (at[ends] < places[windows]))
        windows, ends = windows[better], ends[better]
        best[windows], names[windows], places[windows] = rank[better], symbols[ends], at[ends]

    turn = 0
    while len(open_):
        if turn % (PAIR_ROUNDS + 1) == 0:
            starts = np.concatenate([[True], symbols[1:] != symbols[:-1]])
            first = np.flatnonzero(starts)
            repeats = np.diff(first, append=len(symbols)).astype(np.uint64)
            named = np.where(repeats > 1, mix_bits(symbols[first] + repeats * np.uint64(_STEP)), symbols[first])
            # A run at an end may go on outside.
            compare(open_, low)
            compare(open_, high - 1)
            number = np.cumsum(starts) - 1
            low, high = number[low] + 1, number[high - 1]
        else:
            # Half of all symbols may only end a pair, the others only begin one.
            ending = mix_bits(symbols + np.uint64(turn)) >> np.uint64(63) == 1
            starts = np.concatenate([[True], ~ending[1:] | ending[:-1]])
            first = np.flatnonzero(starts)
            paired = np.append(~starts[1:], False)[first]
            named = symbols[first]
            named[paired] = mix_bits(mix_bits(named[paired]) + symbols[first[paired] + 1])
            cut_low, cut_high = ending[low], ~ending[high - 1]
            compare(open_[cut_low], low[cut_low])
            compare(open_[cut_high], high[cut_high] - 1)
            number = np.append(np.cumsum(starts) - 1, len(first))
            low, high = number[low + cut_low], number[high - 1 - cut_high] + 1
        inside = low < high
        open_, low, high = open_[inside], low[inside], high[inside]
        symbols, at = named, np.append(at[first], len(words))
        turn += 1
    return names, places


def first_windows(owner: np.ndarray, words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each place, whether a window of one text begins there, and whether the same text has it earlier."""
    count = max(0, len(words) - window + 1)
    whole = owner[:count] == owner[window - 1 :]
    keys = mix_bits(stretch_hashes(words, np.arange(count), window) + owner[:count].astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    again = np.zeros(count, bool)
    again[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    return whole, whole & again


def stretches(owner: np.ndarray, words: np.ndarray, window: int) -> dict[str, np.ndarray]:
    """Stretches of windows that share a stable symbol; windows that their own text has earlier are left out."""
    whole, again = first_windows(owner, words, window)
    found = []
    for begin in range(0, len(whole), _PART):
        part = words[begin : begin + _PART + window - 1]
        names, places = stable_symbols(part, window)
        use = np.flatnonzero((whole & ~again)[begin : begin + _PART])
        if not len(use):
            continue
        new = (np.diff(use) != 1) | (np.diff(places[use]) != 0) | (names[use[1:]] != names[use[:-1]])
        first = np.flatnonzero(np.concatenate([[True], new]))
        counts, starts = np.diff(first, append=len(use)), use[first]
        found.append((owner[begin + starts], names[starts], stretch_hashes(part, starts, counts + window - 1), begin + starts, counts))
    columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64)] * 5
    made = dict(zip(("owner", "name", "stretch", "start", "count"), columns))
    # Word numbers count from the beginning of the text.
    made["start"] = made["start"] - np.searchsorted(owner, made["owner"])
    return made


def _shared_in(made: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Marks the names that several texts of a batch share, and the first place of every name."""
    name, owner = made["name"], made["owner"]
    order = np.argsort(name, kind="stable")
    new = np.concatenate([[True], name[order[1:]] != name[order[:-1]]])[: len(name)]
    first = np.flatnonzero(new)
    several = owner[order[np.append(first[1:], len(name))[: len(first)] - 1]] != owner[order[first]]
    made["known"], made["lead"] = np.zeros(len(name), bool), np.zeros(len(name), bool)
    made["known"][order] = several[np.cumsum(new) - 1]
    made["lead"][order[first]] = True
    return made


_ROW = ["id", "version"]


def _from_texts(rows: DataFrame, make, schema: str) -> DataFrame:
    """Rows that ``make`` finds in a group of texts, each after its text's id and version.

    ``make`` gets a batch and yields dicts of arrays, of which ``owner`` tells the text.
    """
    ship_package()
    result = T.StructType([rows.schema["id"], rows.schema["version"], *T.StructType.fromDDL(schema)])
    types = {f.name: f.type for f in to_arrow_schema(result)}

    def run(batches):
        for batch in batches:
            for made in make(batch):
                of = pa.array(made["owner"])
                made = {c: v.view(np.int64) if v.dtype == np.uint64 else v for c, v in made.items()}
                arrays = [batch.column(c).take(of) if c in _ROW else pa.array(made[c]).cast(types[c]) for c in types]
                yield pa.RecordBatch.from_arrays(arrays, names=list(types))

    return rows.mapInArrow(run, result)


def _same_row(one: DataFrame, other: DataFrame) -> Column:
    return one["id"].eqNullSafe(other["id"]) & (one["version"] == other["version"])


def _is_later(first: str = "first") -> Column:
    """Whether a row comes after the smallest id; rows without an id come last."""
    return F.col(first).isNotNull() & F.coalesce(F.col("id") > F.col(first), F.lit(True))


def earlier_spans(rows: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(id, version, start, end) of word passages whose windows all occur in a text with a smaller id.

    ``rows`` has ``id``, ``version`` (tells texts of one id apart) and ``whole``, the UTF-8 text.
    """

    def index(batch):
        groups = [stretches(*group, window) for group in word_hashes(batch.column("whole").to_pylist())]
        if groups:
            yield _shared_in({c: np.concatenate([g[c] for g in groups]) for c in groups[0]})

    found = _from_texts(rows, index, "name long, stretch long, start int, count int, known boolean, lead boolean")
    # A name that texts of one batch share is known to be shared: one of its places stands for
    # them where names meet, and the others are spread out, so very common names crowd no task.
    apart = F.when(F.col("known") & ~F.col("lead"), F.xxhash64("id", "start")).alias("apart")
    found = found.select(*_ROW, "name", "stretch", "start", "count", "known", apart)
    met = found.withColumn("known", F.col("known") | (F.count("*").over(Window.partitionBy("name", "apart")) > 1))
    shared = stored(met.where("known").drop("known", "apart"), "shared-stretches")

    # Of equal stretches all but the first repeat as a whole.
    whole = shared.groupBy("name", "stretch").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    differing = whole.groupBy("name").agg((F.count("*") > 1).alias("differs"))
    whole = stored(whole.join(differing, "name").where("copies > 1 or differs"), "whole-stretches")
    placed = shared.join(whole, ["name", "stretch"]).select(*_ROW, "name", "start", "count", "differs", _is_later().alias("later"))
    placed = stored(placed, "placed-stretches")
    equal = placed.where("later").select(*_ROW, "start", (F.col("start") + F.col("count") + (window - 1)).alias("end"))

    # The windows of first ones are compared with those of other stretches around the same symbol.
    asked = placed.where("differs and not later").groupBy(*_ROW).agg(F.collect_list(F.struct("name", "start", "count")).alias("asked"))
    texts = rows.join(asked, _same_row(rows, asked)).select(rows["id"], rows["version"], "whole", "asked")

    def compare(batch):
        texts, asked = batch.column("whole").to_pylist(), batch.column("asked")
        for owner, words in word_hashes(texts):
            first, last = int(owner[0]), int(owner[-1]) + 1
            own = asked.slice(first, last - first)
            runs = own.flatten()
            names, starts, counts = (runs.field(c).to_numpy() for c in ("name", "start", "count"))
            text = np.repeat(np.arange(first, last), own.value_lengths().to_numpy())
            number = np.repeat(np.arange(len(runs)), counts)
            start = starts[number] + np.arange(len(number)) - np.repeat(np.cumsum(counts) - counts, counts)
            text = text[number]
            hashes = stretch_hashes(words, np.searchsorted(owner, text) + start, window)
            yield {"owner": text, "name": names[number], "passage": hashes, "start": start}

    windows = stored(_from_texts(texts, compare, "name long, passage long, start int"), "windows")
    first = windows.groupBy("name", "passage").agg(F.min("id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    single = windows.join(first, ["name", "passage"]).where(_is_later()).select(*_ROW, "start", (F.col("start") + window).alias("end"))
    return equal.unionByName(single)


def drop_earlier_passages(
    documents: DataFrame, id: str = "doc_id", text: str = "text", keep: Sequence[str] | None = None, window: int = WINDOW_WORDS
) -> DataFrame:
    """Take out every word in a passage of ``window`` words that also starts earlier in the collection.

    Earlier means in a text with a smaller ``id``, or further up in the same
    text. Passages are judged on the texts as they come; they never reach from
    one text into another. Words end at white space. Adds ``n_words``,
    ``n_removed`` and ``kept_text``, the other words joined by one space, to the
    columns in ``keep`` (default: all), replacing columns of those names. A
    missing text has no words. Rows without an id come last; among those, and
    among rows that share an id, none is earlier than another.
    """
    version = F.hash(F.coalesce(column(text), F.lit(""))).alias("version")
    rows = documents.select(column(id).alias("id"), version, utf8(column(text)).alias("whole"))
    spans = earlier_spans(rows, window).groupBy(*_ROW).agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    new = ["n_words", "n_removed", "kept_text"]
    kept = columns_besides(documents, new, keep)
    own = documents.select(F.struct(F.lit(0).alias("row"), *map(column, kept)).alias("kept"), column(id).alias("id"), version, column(text).alias("text"))
    joined = own.join(spans, _same_row(own, spans), "left").select("kept", "text", "spans")

    def cut(texts, spans):
        edges = [np.zeros(1, np.int64)] * len(texts)
        for owner, words in word_hashes(texts):
            again = np.flatnonzero(first_windows(owner, words, window)[1])
            for number in np.unique(owner).tolist():
                begin, end = np.searchsorted(owner, [number, number + 1])
                inside = again[(again >= begin) & (again < end)] - begin
                edge = np.bincount(inside, minlength=end - begin + 1) - np.bincount(inside + window, minlength=end - begin + 1)
                for span in spans[number] or ():
                    edge[span["start"]] += 1
                    edge[span["end"]] -= 1
                edges[number] = edge
        out = [[], [], []]
        for whole, edge in zip(texts, edges):
            stays = np.cumsum(edge)[:-1] == 0
            left, at = [], 0
            for part in text_parts(whole):
                words = part.translate(_WORD_BYTES).split(b" ")
                words = [w for w in words if w]
                left += [b" ".join(compress(words, stays[at : at + len(words)].tolist()))]
                at += len(words)
            for values, value in zip(out, (len(stays), len(stays) - int(stays.sum()), b" ".join(filter(None, left)))):
                values.append(value)
        return out

    fields = [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("kept_text", T.StringType())]
    return with_text_columns(joined, "text", fields, cut, keep=["kept"], also=["spans"]).select("kept.*", *new).drop("row")
