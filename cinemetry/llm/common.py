"""What the text operators share: reading whole texts in Python stages, keys, stored steps."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from cinemetry.session import run_folder

# Maps A-Z to a-z and every other ASCII character that is no digit or letter to a space.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


#: Rows whose texts a Python stage copies out of an Arrow batch at a time.
ROWS_AT_ONCE = 2_000


def ship_package() -> None:
    """Send this package's code with each task, so executors need no installed copy."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])


# The same for words that end only at white space.
BLANK_BYTES = bytes(c + 32 if 65 <= c <= 90 else 32 if 9 <= c <= 13 else c for c in range(256))


def split_words(text: bytes) -> list[bytes]:
    """Lower-case words of UTF-8 ``text``: runs of digits, letters and non-ASCII characters."""
    return text.translate(WORD_BYTES).split()


def mix_bits(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits, one to one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chunks_of(texts: Sequence[bytes], size: int = 100_000) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about ``size`` bytes each; a longer text is alone."""
    start = total = 0
    for i, text in enumerate(texts):
        if total and total + len(text) > size:
            yield start, i
            start, total = i, 0
        total += len(text)
    if start < len(texts):
        yield start, len(texts)


def hash_words(texts: Sequence[bytes], table: bytes, prefixes: Sequence[int] = ()) -> tuple[np.ndarray, list[np.ndarray]]:
    """Text number and 64-bit hash of every word, in order.

    ``table`` maps each byte to itself, another byte or a space; words are what
    lies between spaces. For each length in ``prefixes`` a further array holds
    the hashes of the words cut to that many bytes.
    """
    joined = np.frombuffer(b" ".join(texts).translate(table) + b" ", np.uint8)
    inside = joined != 32
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    owner = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, side="right")
    if not len(starts):
        return owner, [np.zeros(0, np.uint64) for _ in range(1 + len(prefixes))]
    place = np.arange(len(joined))
    place[starts[0] :] -= np.repeat(starts, np.diff(starts, append=len(joined)))
    letters = mix_bits(np.arange(1, 257, dtype=np.uint64))
    powers = np.cumprod(np.full(int((ends - starts).max()) + 1, 0x9E3779B97F4A7C15, np.uint64))
    values = np.zeros(len(joined) + 1, np.uint64)
    here = np.flatnonzero(inside)
    values[here + 1] = letters[joined[here]] * powers[place[here]]
    sums = np.cumsum(values)
    hashes = [mix_bits(sums[ends] - sums[starts])]
    for length in prefixes:
        hashes.append(mix_bits(sums[np.minimum(ends, starts + length)] - sums[starts]))
    return owner, hashes


def worker_memory(name: str) -> dict:
    """A dict that lives as long as the Python worker, so later tasks find what earlier ones put there."""
    holder = sys.modules.setdefault(f"_worker_memory_{name}", types.ModuleType(name))
    return holder.__dict__.setdefault("kept", {})


def utf8(text: Column) -> Column:
    """UTF-8 bytes of a text column; a missing text is empty."""
    return F.coalesce(text.cast("binary"), F.lit(b"").cast("binary"))


def text_key(text: Column) -> list[Column]:
    """Two 64-bit hashes that stand for a whole text, named key1 and key2 (a missing text is empty)."""
    whole = F.coalesce(text, F.lit(""))
    return [F.xxhash64(whole).alias("key1"), F.xxhash64(F.lit("2"), whole).alias("key2")]


def column(name: str) -> Column:
    """The column called ``name``, whatever characters its name holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def columns_besides(df: DataFrame, new: Sequence[str], keep: Sequence[str] | None = None) -> list[str]:
    """The columns in ``keep`` (default: all) that no ``new`` one replaces; letter case does not tell names apart."""
    replaced = {name.lower() for name in new}
    return [c for c in (df.columns if keep is None else keep) if c.lower() not in replaced]


def with_text_columns(
    df: DataFrame,
    text: str,
    fields: Sequence[T.StructField],
    compute: Callable[[list[bytes]], Sequence[Sequence]],
    keep: Sequence[str] | None = None,
    also: Sequence[str] = (),
) -> DataFrame:
    """Add columns that Python computes from whole texts.

    ``compute`` gets the UTF-8 texts of up to ROWS_AT_ONCE rows (and, after them, the
    values of each column in ``also``) and returns one list per field. The
    result has the columns in ``keep`` (default: all) and then the new ones,
    which replace columns of the same name in any letter case.
    """
    ship_package()
    new = [f.name for f in fields]
    kept = columns_besides(df, new, keep)
    # Python stages take plain names only, so columns are numbered on the way.
    before = [T.StructField(f"kept_{i}", df.schema[c].dataType) for i, c in enumerate(kept)]
    schema = T.StructType(before + [T.StructField(f"new_{i}", f.dataType) for i, f in enumerate(fields)])
    arrow = to_arrow_schema(schema)
    source = df.select(
        *[column(c).alias(f.name) for c, f in zip(kept, before)],
        *[column(c).alias(f"also_{i}") for i, c in enumerate(also)],
        utf8(column(text)).alias("text"),
    )

    def run(batches):
        for batch in (whole.slice(first, ROWS_AT_ONCE) for whole in batches for first in range(0, whole.num_rows, ROWS_AT_ONCE)):
            inputs = [batch.column(i).to_pylist() for i in range(len(kept), batch.num_columns)]
            made = compute(inputs[-1], *inputs[:-1])
            arrays = [pa.array(values, type=arrow.field(len(kept) + i).type) for i, values in enumerate(made)]
            yield pa.RecordBatch.from_arrays(batch.columns[: len(kept)] + arrays, names=arrow.names)

    made = source.mapInArrow(run, schema)
    return made.select(*[F.col(f.name).alias(name) for f, name in zip(schema, kept + new)])


def stored(df: DataFrame, name: str, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write ``df`` to a fresh folder in the shared checkpoint folder and read it back.

    Later steps then start from files that every executor reaches, and a lost
    executor never makes an earlier step run again. ``options`` go to the
    Parquet writer.
    """
    path = run_folder(df.sparkSession, name)
    df.write.options(**(options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_measures(rows: DataFrame, measures: DataFrame, keys: Sequence[str], total: int) -> DataFrame:
    """Give every row the measures of its text, where very many rows may share one.

    ``measures`` has one row per distinct ``keys`` and counts its rows in
    ``copies``, which add up to ``total``. So at most 1,000 texts have more than a
    thousandth of the rows each; those are broadcast, and only rows of other texts are shuffled.
    """
    common = F.col("copies") * 1000 > total
    few, others = F.broadcast(measures.where(common).drop("copies")), measures.where(~common).drop("copies")
    on = list(keys)
    return rows.join(few, on).unionByName(rows.join(few.select(*on), on, "left_anti").join(others, on))
