"""Whitened principal components of embeddings, from exact integer covariances.

Entries become whole numbers. Every partition packs the bits of each dimension
across its rows into 64-bit words, one plane per bit; the ones that two planes
share, weighted by the planes' values, add up to the exact cross-products. Only
those sums, whose number depends on the dimensions alone, reach the driver.
They are centred as integers before the eigenvectors are taken.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from cinemetry.llm.common import column, columns_besides, ship_package

#: Whole numbers that an entry of 1.0 is made of.
STEPS = 256
COMPONENTS = 4
#: Sums travel in parts of this many bits, so that Spark can add them up as long values.
_LIMB_BITS = 40
_LIMBS = 5

_WHITENED = T.StructType(
    [
        T.StructField("component", T.IntegerType()),
        T.StructField("n", T.LongType()),
        T.StructField("deviation", T.LongType()),
        T.StructField("whitened", T.DoubleType()),
        T.StructField("explained", T.DoubleType()),
        T.StructField("identity_error", T.DoubleType()),
    ]
)


def cross_products(rows: np.ndarray) -> np.ndarray:
    """Exact sums of x_i * x_j over the rows of a long matrix, as Python integers."""
    least = rows.min(axis=0)
    # Unsigned differences from the least value of a dimension cannot overflow.
    shifted = rows.view(np.uint64) - least.view(np.uint64)
    dimensions, bits = rows.shape[1], int(shifted.max()).bit_length()
    padded = np.zeros((dimensions, -(-len(rows) // 64) * 64), np.uint64)
    padded[:, : len(rows)] = shifted.T
    planes = [np.packbits(((padded >> np.uint64(b)) & np.uint64(1)).astype(np.uint8), axis=1).view(np.uint64) for b in range(bits)]
    total = np.zeros((dimensions, dimensions), object)
    for low, one in enumerate(planes):
        for high in range(low, bits):
            common = np.stack([np.bitwise_count(row & planes[high]).sum(axis=1, dtype=np.int64) for row in one])
            both = common if low == high else common + common.T
            total += both.astype(object) << (low + high)
    # Undo the shift: x_i * x_j = (u_i + m_i) * (u_j + m_j).
    m = least.astype(object)
    sums = shifted.astype(object).sum(axis=0)
    return total + np.outer(m, sums) + np.outer(sums, m) + len(rows) * np.outer(m, m)


def _limbs(value: int) -> list[int]:
    """``value`` in parts of a fixed number of bits, the last one signed."""
    mask = (1 << _LIMB_BITS) - 1
    return [(value >> (_LIMB_BITS * i)) & mask for i in range(_LIMBS - 1)] + [value >> (_LIMB_BITS * (_LIMBS - 1))]


@dataclass(frozen=True)
class Whitening:
    """Count and sums of the vectors it was fitted to, and their leading components."""

    count: int
    sums: list[int]
    axes: np.ndarray  # one column per component
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    @classmethod
    def of(cls, count: int, sums: list[int], products: np.ndarray, components: int) -> Whitening:
        """Components of the covariance that sums and cross-products give."""
        total = np.array(sums, object)
        centred = count * products - np.outer(total, total)
        covariance = (centred / (count * count)).astype(float)
        values, vectors = np.linalg.eigh(covariance)
        order = np.argsort(-values, kind="stable")[:components]
        values, vectors = np.maximum(values[order], 0), vectors[:, order]
        trace = int(np.trace(centred)) / (count * count)
        used = values > trace * 1e-13  # anything less is rounding
        scaled = vectors[:, used] / np.sqrt(values[used])
        errors = np.abs(scaled.T @ covariance @ scaled - np.eye(used.sum()))
        return cls(count, sums, vectors, np.where(used, values, 0), values / trace if trace else values, float(errors.max(initial=0)))

    def deviations(self, rows: np.ndarray) -> list[int | None]:
        """Sum of (count * x - sum)^2 of each row, exactly; None where it is no long value."""
        largest = max(abs(int(rows.min())), abs(int(rows.max()))) * self.count + max(map(abs, self.sums))
        exact = np.int64 if rows.shape[1] * largest**2 < 1 << 63 else object
        apart = rows.astype(exact) * self.count - np.array(self.sums, exact)
        return [v if v < 1 << 63 else None for v in (apart * apart).sum(axis=1).tolist()]

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Each row's whitened components; NaN for those without variance."""
        mean = np.array([s / self.count for s in self.sums])
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(self.variances > 0, (rows - mean) @ self.axes / np.sqrt(self.variances), np.nan)


def is_whole(vector: Column) -> Column:
    """True for vectors whose entries are all there and finite."""
    return F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))


def in_steps(vector: Column, steps: int = STEPS) -> Column:
    """Entries as whole numbers of 1/steps, rounded down."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * steps))


def _matrix(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    return batch.column("entries").flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def fit_whitening(entries: DataFrame, dimensions: int, components: int = COMPONENTS) -> Whitening | None:
    """Components of the distinct vectors in ``entries`` (arrays of ``dimensions`` long values); None without any."""
    ship_package()

    def add_up(batches):
        count, sums, products = 0, 0, 0
        for batch in batches:
            if batch.num_rows:
                rows = _matrix(batch, dimensions)
                count += len(rows)
                sums = sums + rows.astype(object).sum(axis=0)
                products = products + cross_products(rows)
        if count:
            places = [(-1, -1, count)] + [(i, -1, v) for i, v in enumerate(sums)]
            places += [(i, j, products[i, j]) for i in range(dimensions) for j in range(i + 1)]
            columns = zip(*((i, j, *_limbs(int(v))) for i, j, v in places))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    limbs = [f"limb{i}" for i in range(_LIMBS)]
    names = ["i", "j", *limbs]
    partial = entries.distinct().mapInArrow(add_up, ", ".join(f"{c} long" for c in names))
    rows = partial.groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in limbs]).collect()
    values = {(r.i, r.j): sum(r[c] << (_LIMB_BITS * k) for k, c in enumerate(limbs)) for r in rows}
    if not values:
        return None
    products = np.array([[values[max(i, j), min(i, j)] for j in range(dimensions)] for i in range(dimensions)], object)
    return Whitening.of(values[-1, -1], [values[i, -1] for i in range(dimensions)], products, components)


def whiten(vectors: DataFrame, vector: str = "embedding", keep: Sequence[str] | None = None, components: int = COMPONENTS) -> DataFrame:
    """One row per vector and leading component, with its whitened coordinate.

    Vectors that are missing, or hold a missing or infinite entry or a NaN, are left out;
    of equal ones the fit counts one. Where lengths differ, zeros follow the
    shorter vectors. Besides the columns in ``keep`` (default: all) there are
    ``component`` (from 1), ``n`` (vectors in the fit), ``deviation`` (summed
    squares of n times the distance from the mean in steps; null beyond a long
    value), ``whitened`` (null for a component without variance), ``explained``
    (share of the variance) and ``identity_error`` (how far the covariance of
    the whitened vectors is from the identity). They replace columns of those names.
    Without vectors, or with empty ones only, the result is empty.
    """
    kept = F.struct(F.lit(0).alias("row"), *[column(c) for c in columns_besides(vectors, _WHITENED.names, keep)]).alias("kept")
    whole = vectors.where(is_whole(column(vector)))
    dimensions = whole.agg(F.max(F.size(column(vector)))).first()[0] or 0
    zeros = F.array_repeat(F.lit(0).cast("long"), dimensions)
    rows = whole.select(kept, F.slice(F.concat(in_steps(column(vector)), zeros), 1, dimensions).alias("entries"))
    fitted = fit_whitening(rows.select("entries"), dimensions, components) if dimensions else None
    schema = T.StructType([rows.schema["kept"], T.StructField("made", T.ArrayType(_WHITENED))])
    made_type = to_arrow_schema(schema).field("made").type

    def score(batches):
        for batch in batches:
            if not batch.num_rows or fitted is None:
                continue
            matrix = _matrix(batch, dimensions)
            scores, deviations = fitted.scores(matrix), fitted.deviations(matrix)
            count, number = scores.shape
            flat = [
                pa.array(np.tile(np.arange(1, number + 1, dtype=np.int32), count)),
                pa.array(np.full(count * number, fitted.count)),
                pa.array(deviations, pa.int64()).take(pa.array(np.repeat(np.arange(count), number))),
                pa.array(scores.ravel(), mask=np.isnan(scores.ravel())),
                pa.array(np.tile(fitted.explained, count)),
                pa.array(np.full(count * number, fitted.identity_error)),
            ]
            made = pa.StructArray.from_arrays(flat, fields=list(made_type.value_type))
            made = pa.ListArray.from_arrays(pa.array(np.arange(count + 1, dtype=np.int32) * number), made)
            yield pa.RecordBatch.from_arrays([batch.column("kept"), made.cast(made_type)], names=["kept", "made"])

    return rows.mapInArrow(score, schema).select("kept.*", F.inline("made")).drop("row")
