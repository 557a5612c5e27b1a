"""Whitened vectors against a full eigenvalue decomposition of the covariance."""

import numpy as np
import pytest

from orderlens.llm import whitening

VECTORS = "vec_id long, embedding array<float>, component string, n int"


def frame(spark, rows):
    return spark.createDataFrame([(i, v, "x", 1) for i, v in rows], VECTORS).repartition(3)


def expected(vectors, k):
    """Whitened vectors (their signs undecided), exact deviations and shares of the variance, all at once in memory."""
    x = np.floor(np.array(vectors, np.float32).astype(float) * 64).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    values, turn = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, turn = values[::-1][:k], turn[:, ::-1][:, :k]
    off = len(fit) * x.astype(object) - fit.sum(0).astype(object)
    return np.abs((x - fit.mean(0)) @ turn / np.sqrt(values)), (off ** 2).sum(1), values / np.trace(np.cov(fit.T, bias=True)), len(fit)


def test_components_equal_a_full_decomposition(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(900, 40)) * np.linspace(3, 0.5, 40) + 2).astype(np.float32)
    vectors[100:400] = vectors[100]
    odd = [(2000, None), (2001, [None] * 40), (2002, [float("nan")] * 40), (2003, [float("inf")] * 40), (2004, []), (2005, [1.0, 2.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    want, deviation, explained, n = expected(vectors, 6)
    found = whitening.whitened(frame(spark, rows), k=6).orderBy("vec_id", "component").collect()
    assert [(r.vec_id, r.component) for r in found] == [(i, c) for i in range(900) for c in range(1, 7)]
    assert np.abs([r.whitened for r in found]) == pytest.approx(want.ravel(), abs=1e-8)
    assert [r.deviation for r in found[::6]] == deviation.tolist() and {r.n for r in found} == {n}
    assert [r.explained for r in found[:6]] == pytest.approx(explained.tolist())
    assert {r.identity_error for r in found} == {found[0].identity_error} and found[0].identity_error < 1e-9


def test_vectors_without_variance_have_no_components(spark):
    same = frame(spark, [(i, [1.0, 2.0, 3.0]) for i in range(5)])
    assert whitening.whitened(same).count() == 0 == whitening.whitened(same.limit(0)).count()
    line = frame(spark, [(i, [float(i), 2.0 * i, 5.0]) for i in range(5)] + [(None, [0.0, 0.0, 5.0])])
    found = whitening.whitened(line).collect()
    assert len(found) == 6 and {r.component for r in found} == {1} and found[0].explained == pytest.approx(1)


def test_sums_pass_through_tasks_when_partitions_are_many(spark, monkeypatch):
    monkeypatch.setattr(whitening, "DIRECT", 2)
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 10)
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(300, 5)).astype(np.float32)
    found = whitening.whitened(frame(spark, [(i, v.tolist()) for i, v in enumerate(vectors)]), k=2).orderBy("vec_id", "component").collect()
    assert np.abs([r.whitened for r in found]) == pytest.approx(expected(vectors, 2)[0].ravel(), abs=1e-8)


def test_deviation_that_fits_no_long_is_null():
    model = whitening.Whitening(10 ** 10, np.array([10 ** 16]), *[np.zeros(0)] * 3, 0.0)
    assert model.deviation(np.array([[1_000_000], [1_000_001]])).to_pylist() == [0, None]
