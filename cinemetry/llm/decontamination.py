"""Benchmark passages in documents, found by Wu-Manber search over words.

A benchmark item is cut into windows of consecutive words. The search looks at
the last two words under the window: a shift table tells how far it can jump
when they end no window, and buckets by those two words (and the window's
first two) name the few windows to compare directly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinemetry.llm.common import column, split_words, stored, with_text_columns

WINDOW_WORDS = 10
BLOCK_WORDS = 2
#: UTF-8 bytes of benchmark text searched for in one pass over the documents.
PASS_BYTES = 2_000_000

_SPANS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))


class WindowSearch:
    """Shift and bucket tables for windows of one length."""

    def __init__(self, length: int):
        self.length = length
        self.block = min(BLOCK_WORDS, length)
        self.jump = length - self.block + 1
        self.shift: dict[tuple, int] = {}
        self.buckets: dict[tuple, dict[tuple, list]] = defaultdict(lambda: defaultdict(list))

    def add(self, words: tuple, at: int, item: str) -> None:
        end, size = at + self.length, self.block
        for stop in range(at + size, end + 1):
            block = words[stop - size : stop]
            self.shift[block] = min(self.shift.get(block, self.jump), end - stop)
        self.buckets[words[end - size : end]][words[at : at + size]].append((words, at, item))

    def find(self, text: tuple) -> Iterator[tuple[int, str]]:
        """Start and item of every occurrence in ``text``."""
        size, length, jump, shift = self.block, self.length, self.jump, self.shift
        end, last = length, len(text)
        while end <= last:
            block = text[end - size : end]
            step = shift.get(block, jump)
            if step:
                end += step
                continue
            start = end - length
            under = text[start:end]
            for words, at, item in self.buckets[block].get(under[:size], ()):
                if words[at : at + length] == under:
                    yield start, item
            end += 1


def build_searches(items: Iterable[tuple[str, bytes]], window_words: int = WINDOW_WORDS) -> list[WindowSearch]:
    """Tables for (item, text) pairs; an item shorter than a window is one window of its own length."""
    searches: dict[int, WindowSearch] = {}
    seen = set()
    for item, text in items:
        words = tuple(split_words(text))
        length = min(window_words, len(words))
        for at in range(len(words) - length + 1 if length else 0):
            if (window := (item, words[at : at + length])) not in seen:
                seen.add(window)
                searches.setdefault(length, WindowSearch(length)).add(words, at, item)
    for search in searches.values():
        search.buckets = {k: dict(v) for k, v in search.buckets.items()}
    return list(searches.values())


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans joined where they overlap or touch, in order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    window_words: int = WINDOW_WORDS,
    keep: list[str] | None = None,
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """Mark the words of each document that lie in a benchmark window.

    Adds ``n_words``, ``hit_spans`` (word ranges, end excluded, merged) and
    ``hit_items`` (ids of the items with occurring windows, sorted as strings)
    to the columns in ``keep`` (default: all), replacing columns of the same
    name. Missing or empty texts have no words and no hits; a benchmark row
    without an id counts under the empty id; an empty benchmark hits nothing.

    The benchmark is searched in passes of at most about ``pass_bytes``, each
    sent to the executors whole; a benchmark that needs several passes has the
    documents stored between them, so memory does not grow with it.
    """
    rows = benchmark.select(F.coalesce(column(item).cast("string"), F.lit("")).alias("item"), column("text").cast("binary").alias("text")).where("octet_length(text) > 0")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // pass_bytes) or 1
    fields = [
        T.StructField("n_words", T.LongType()),
        T.StructField("hit_spans", _SPANS),
        T.StructField("hit_items", T.ArrayType(T.StringType())),
    ]
    kept = [c for c in (documents.columns if keep is None else keep) if c not in {f.name for f in fields}]
    found = documents.select(
        *[column(c) for c in dict.fromkeys([*kept, text])],
        F.lit(None).cast(_SPANS).alias("hit_spans"),
        F.lit(None).cast("array<string>").alias("hit_items"),
    )
    for k in range(passes):
        own = rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k)
        searches = build_searches([(r.item, bytes(r.text)) for r in own.collect()], window_words)

        def search(texts, spans_before, items_before, searches=searches):
            counts, spans, items = [], [], []
            for value, old_spans, old_items in zip(texts, spans_before, items_before):
                words = tuple(split_words(value))
                hits = [(s["start"], s["end"]) for s in old_spans or ()]
                names = set(old_items or ())
                for table in searches:
                    for start, name in table.find(words):
                        hits.append((start, start + table.length))
                        names.add(name)
                counts.append(len(words))
                spans.append([{"start": a, "end": b} for a, b in merge_spans(hits)])
                items.append(sorted(names))
            return counts, spans, items

        last = k == passes - 1
        found = with_text_columns(
            found, text, fields, search, keep=kept if last else [*dict.fromkeys([*kept, text])], also=["hit_spans", "hit_items"]
        )
        if not last:
            found = stored(found, "benchmark-pass")
    return found
