"""Keyed tables on plain Parquet folders: one row per key, atomic versions.

A keyed table lives in a folder of numbered versions: full versions
(``v=000001``, ...) and delta versions (``delta=000002``, ...). Every write
adds a new version next to the old ones; a version counts only once Spark's
job commit has written its ``_SUCCESS`` marker, so readers never see a
half-written table, a job may read the current version while writing the
next one, and any committed version can be read again later.

Writes enforce the key: rows with a null key are rejected and several rows
for one key collapse to one (the greatest ``order_by`` value wins when given,
otherwise a deterministic choice). The collapse is a partial aggregation, so a
key holding a large share of the rows is combined map-side before the
shuffle.

Modes: ``error`` refuses a non-empty table, ``overwrite`` replaces it and
``upsert`` replaces rows whose key is incoming, adds new keys and keeps the
others. An upsert can also be written as a delta version holding only the
incoming rows (``delta=True``): it costs the size of the change, not of the
table, and readers take the newest row per key over the last full version
and the deltas after it. ``compact`` folds deltas into a new full version. A
single writer per table is assumed.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VERSION = re.compile(r"^(v|delta)=(\d+)$")


class NonEmptyTableError(RuntimeError):
    """Raised when mode ``error`` meets a table that already holds rows."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name and cast them to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def one_row_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str | Column] | None = None
) -> DataFrame:
    """Collapse rows sharing a key into one whole row.

    With ``order_by`` the row with the greatest ordering value wins;
    otherwise the smallest whole row is kept, which is deterministic. Both are
    aggregates with a map-side combine, so hot keys never gather in one task.
    """
    others = [c for c in df.columns if c not in key]
    if not others:
        return df.dropDuplicates(list(key))
    row = F.struct(*[F.col(c) for c in others])
    if order_by:
        order = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order_by])
        picked = F.max_by(row, order)
    else:
        picked = F.min(row)
    collapsed = df.groupBy(*key).agg(picked.alias("_row"))
    return collapsed.select(*key, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)


class KeyedTable:
    """A Parquet table that keeps one row per key and writes atomic versions."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str], schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)
        self.schema = schema

    # -- versions -----------------------------------------------------------
    def _written(self) -> list[tuple[int, str]]:
        """Versions as (number, kind), newest first, finished or not; kind is 'v' (full) or 'delta'."""
        fs, p = _fs(self.spark, self.path)
        if not fs.exists(p):
            return []
        names = [_VERSION.match(status.getPath().getName()) for status in fs.listStatus(p)]
        return sorted(((int(m.group(2)), m.group(1)) for m in names if m), reverse=True)

    def _folder(self, n: int, kind: str) -> str:
        return f"{self.path}/{kind}={n:06d}"

    def _is_committed(self, n: int, kind: str) -> bool:
        fs, p = _fs(self.spark, f"{self._folder(n, kind)}/_SUCCESS")
        return fs.exists(p)

    def versions(self) -> list[int]:
        """Committed version numbers (full and delta), oldest first."""
        return [n for n, kind in reversed(self._written()) if self._is_committed(n, kind)]

    def _live(self, version: int | None = None) -> tuple[str | None, list[tuple[int, str]]]:
        """The latest full version's folder and the delta folders after it (up to ``version``).

        Versions before that full one are not looked at, so a long history costs nothing.
        """
        deltas: list[tuple[int, str]] = []
        for n, kind in self._written():
            if (version is not None and n > version) or not self._is_committed(n, kind):
                continue
            if kind == "v":
                return self._folder(n, kind), deltas[::-1]
            deltas.append((n, self._folder(n, kind)))
        return None, deltas[::-1]

    def current_path(self) -> str | None:
        full, deltas = self._live()
        return deltas[-1][1] if deltas else full

    def _next_path(self, kind: str = "v") -> str:
        written = self._written()
        return self._folder(written[0][0] + 1 if written else 1, kind)

    # -- reads --------------------------------------------------------------
    def exists(self) -> bool:
        return self.current_path() is not None

    def read(self, version: int | None = None) -> DataFrame:
        """The table as of its latest committed version, or as of ``version``."""
        full, deltas = self._live(version)
        if full is None and not deltas:
            return self.spark.createDataFrame([], self.schema)
        parts = []
        if full is not None:
            parts.append(self.spark.read.schema(self.schema).parquet(full).withColumn("_seq", F.lit(0)))
        if not deltas:
            return parts[0].drop("_seq")
        for n, folder in deltas:
            parts.append(self.spark.read.schema(self.schema).parquet(folder).withColumn("_seq", F.lit(n)))
        union = parts[0]
        for part in parts[1:]:
            union = union.unionByName(part)
        return one_row_per_key(union, self.key, ["_seq"]).select(*self.schema.fieldNames())

    def compact(self) -> DataFrame:
        """Fold the deltas into a new full version (readers then read one folder)."""
        _, deltas = self._live()
        if not deltas:
            return self.read()
        self.read().write.mode("error").parquet(self._next_path("v"))
        return self.read()

    def is_empty(self) -> bool:
        current = self.current_path()
        return current is None or self.read().limit(1).count() == 0

    # -- writes -------------------------------------------------------------
    def write(
        self,
        df: DataFrame,
        mode: str = "error",
        order_by: Sequence[str | Column] | None = None,
        unique: bool = False,
        delta: bool = False,
    ) -> DataFrame:
        """Store ``df`` as a new version and return the stored table.

        ``unique=True`` tells the writer the rows already have distinct keys,
        which skips the collapsing aggregation. ``delta=True`` (upsert only)
        writes just the incoming rows as a delta version.
        """
        if mode not in ("error", "overwrite", "upsert"):
            raise ValueError(f"unknown mode {mode!r}")
        if mode == "error" and not self.is_empty():
            raise NonEmptyTableError(f"{self.path} already holds rows; ask for upsert or overwrite")
        extra = [c for c in (order_by or []) if isinstance(c, str) and c not in self.schema.fieldNames()]
        incoming = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields], *extra)
        key_present = F.lit(True)
        for k in self.key:
            key_present = key_present & F.col(k).isNotNull()
        incoming = incoming.where(key_present)
        if not unique:
            incoming = one_row_per_key(incoming, self.key, order_by)
        incoming = incoming.select(*self.schema.fieldNames())
        if mode == "upsert" and delta and self.exists():
            incoming.write.mode("error").parquet(self._next_path("delta"))
            return self.read()
        if mode == "upsert" and self.exists():
            kept = self.read().join(incoming.select(*self.key), self.key, "left_anti")
            result = kept.unionByName(incoming)
        else:
            result = incoming
        target = self._next_path()
        result.write.mode("error").parquet(target)
        return self.read()
