"""Token counts kept in a digest cache.

A count is stored under the digest of the text and the digest of the tokenizer
file. Counting joins texts to the stored counts by digest, encodes each text
that is missing once, and appends the new counts to the cache.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinemetry.llm.common import column, with_text_columns, worker_memory
from cinemetry.session import run_folder

#: Pieces of text whose encoding a Python worker remembers.
REMEMBERED_PIECES = 800_000

_SEPARATORS = re.compile("[\x1c-\x1f]")
_LONG_BLANKS = re.compile(r"\s \s|\s \Z")
_CUT = re.compile(r"(?<=\S)(?= )")

CACHE_SCHEMA = T.StructType(
    [T.StructField(c, t) for c, t in (("tokenizer", T.StringType()), ("digest", T.BinaryType()), ("n_tokens", T.LongType()))]
)


def tokenizer_version(path: str) -> str:
    """Digest of a tokenizer file; a changed file has other counts."""
    return hashlib.sha256(Path(path).read_bytes()).hexdigest()


class PieceEncoder:
    """Encodes texts piece by piece and remembers each piece's value.

    ``split`` cuts a text where the tokenizer never joins characters, so the
    pieces' encodings make up that of the text. ``value`` turns a piece's ids
    into what is kept of them; values of two pieces add up to that of both.
    """

    def __init__(self, path: str, split: Callable[[str], list[str]], value: Callable[[list[int]], object]):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks already use every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.split, self.value = split, value
        self.known: dict[str, object] = {}

    def encode(self, texts: Iterable[str]) -> Iterator[list]:
        """The values of each text's pieces, in order."""
        texts = iter(texts)
        while group := [self.split(text) for text in itertools.islice(texts, 64)]:
            if len(self.known) > REMEMBERED_PIECES:
                self.known.clear()
            self._learn(set().union(*group).difference(self.known))
            for pieces in group:
                yield list(map(self.known.__getitem__, pieces))

    def _learn(self, new: set[str]) -> None:
        """Encode new pieces. Full stops and commas after a letter are tokens of their own, whatever comes before."""
        known, joined, alone = self.known, [], set()
        for piece in new:
            word = piece.rstrip(".,")
            if word != piece and word[-1:].isalpha():
                joined.append((piece, word, piece[len(word) :]))
                alone.update(joined[-1][1:])
            else:
                alone.add(piece)
        alone = list(alone.difference(known))
        for piece, code in zip(alone, self.tokenizer.encode_batch_fast(alone, add_special_tokens=False)):
            known[piece] = self.value(code.ids)
        for piece, word, end in joined:
            known[piece] = known[word] + known[end]


def worker_encoder(path: str, split: Callable, value: Callable) -> PieceEncoder:
    """The Python worker's encoder for a tokenizer file, made by its first task."""
    encoders = worker_memory("encoders")
    key = (path, os.path.getmtime(path), value.__name__)
    if key not in encoders:
        encoders[key] = PieceEncoder(path, split, value)
    return encoders[key]


def split_at_white_space(text: str) -> list[str]:
    """Pieces for tokenizers that drop white space.

    ``str.split`` also cuts at four control characters that tokenizers take as
    text, so a text with one of those stays whole.
    """
    return [text] if _SEPARATORS.search(text) else text.split()


def split_before_spaces(text: str) -> list[str]:
    """Pieces for tokenizers that join one space to the word after it.

    Such tokenizers never join a character to white space after it, so every
    cut lies between a character and a space.
    """
    if "\0" in text or _LONG_BLANKS.search(text):
        return _CUT.split(text)
    return text.replace(" ", "\0 ").split("\0")


def collapse_white_space(text: Column) -> Column:
    """Content that a tokenizer which drops white space counts alike: runs of ASCII white space made one space."""
    return F.regexp_replace(text, "[ \\t\\n\\r]+", " ")


def count_tokens(
    documents: DataFrame,
    tokenizer: str,
    cache: str | None = None,
    text: str = "text",
    keep: Sequence[str] | None = None,
    normalise: Callable[[Column], Column] = collapse_white_space,
    split: Callable[[str], list[str]] = split_at_white_space,
) -> DataFrame:
    """Add ``n_tokens``, the tokens of each whole text, without added special tokens.

    ``tokenizer`` is the path of a tokenizer file on every machine. ``cache``
    is a folder that holds counts of earlier runs and takes this run's; without
    one, a fresh folder under the checkpoint folder serves this run.
    ``normalise`` must change nothing that the tokenizer sees. The result has
    the columns in ``keep`` (default: all) and ``n_tokens``, which replaces a
    column of that name. Missing texts are empty and have no tokens; texts that
    are equal once normalised are encoded once.
    """
    spark = documents.sparkSession
    cache = cache or run_folder(spark, "token-counts")
    version = tokenizer_version(tokenizer)
    content = normalise(F.coalesce(column(text), F.lit("")))
    digest = F.unhex(F.md5(content.cast("binary")))
    # An empty append makes a new folder readable.
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)

    def known() -> DataFrame:
        return spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)

    misses = (
        documents.select(digest.alias("digest"), content.alias("content"))
        .join(known().select("digest"), "digest", "left_anti")
        .groupBy("digest")
        .agg(F.first("content").alias("content"))
    )

    def count(texts):
        encoder = worker_encoder(tokenizer, split, len)
        return [[sum(sizes) for sizes in encoder.encode(t.decode() for t in texts)]]

    counted = with_text_columns(misses, "content", [T.StructField("n_tokens", T.LongType())], count, keep=["digest"])
    counted.select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache)

    kept = [column(c) for c in (documents.columns if keep is None else keep) if c != "n_tokens"]
    counts = known().groupBy(F.col("digest").alias("__digest")).agg(F.max("n_tokens").alias("n_tokens"))
    return documents.select(*kept, digest.alias("__digest")).join(counts, "__digest", "left").drop("__digest")
