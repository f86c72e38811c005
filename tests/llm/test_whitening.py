from __future__ import annotations

import random

import numpy as np
import pytest

from cinemetry.llm.whitening import cross_products, whiten


def test_cross_products_are_exact():
    pick = random.Random(1)
    for size in (1, 63, 64, 130):
        rows = [[pick.choice([0, 1, -7, 2**40, -(2**63), 2**63 - 1, pick.randrange(-500, 500)]) for _ in range(5)] for _ in range(size)]
        exact = [[sum(r[i] * r[j] for r in rows) for j in range(5)] for i in range(5)]
        assert cross_products(np.array(rows, np.int64)).tolist() == exact


@pytest.fixture(scope="module")
def vectors():
    pick = np.random.default_rng(2)
    mixed = pick.normal(size=(400, 8)) @ pick.normal(size=(8, 8)) / 4
    return mixed.astype(np.float32).tolist()


def build(spark, rows):
    """Vectors with columns that clash with the result's own."""
    rows = [(i, v, i * 2, "kept") for i, v in enumerate(rows)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, Component int, `extra.column` string").repartition(3)


def test_matches_numpy(spark, vectors):
    odd = [None, [None] + [0.0] * 7, [float("nan")] * 8, [float("inf")] * 8, vectors[0], vectors[0]]
    out = whiten(build(spark, vectors + odd))
    assert out.columns == ["vec_id", "embedding", "extra.column", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    rows = out.collect()
    assert {r.vec_id for r in rows} == {*range(400), 404, 405} and len(rows) == 402 * 4

    x = np.floor(np.array(vectors, np.float32).astype(float) * 256)
    fit = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    whitened = np.zeros((406, 4))
    for r in rows:
        whitened[r.vec_id, r.component - 1] = r.whitened
        own = x[r.vec_id if r.vec_id < 400 else 0]
        assert r.n == len(fit) and r.deviation == ((len(fit) * own - fit.sum(axis=0)) ** 2).sum()
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9) and r.identity_error < 1e-9
    for k in range(4):
        expected = (x - fit.mean(axis=0)) @ axes[:, -1 - k] / np.sqrt(values[-1 - k])
        assert np.allclose(np.abs(whitened[:400, k]), np.abs(expected), atol=1e-9)
    assert (whitened[404] == whitened[0]).all()


def test_vectors_without_variance_and_empty_tables(spark):
    same = whiten(build(spark, [[1.0, 2.0]] * 3)).collect()
    assert [(r.n, r.deviation, r.whitened, r.explained) for r in same] == [(1, 0, None, 0.0)] * 6
    short = whiten(build(spark, [[1.0], [0.0, 1.0], []])).collect()
    assert len(short) == 6 and {r.n for r in short} == {3}
    assert whiten(build(spark, [[], None])).count() == 0 and whiten(build(spark, [])).count() == 0
    huge = whiten(build(spark, [[1e30, 0.0], [-1e30, 1.0], [0.0, 0.0]])).collect()
    assert all(r.deviation is None or r.deviation >= 0 for r in huge) and len(huge) == 6
