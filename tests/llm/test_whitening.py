from __future__ import annotations

import math

import numpy as np
import pytest

from tarmac.llm.whitening import principal_directions, whiten_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, x string, row string"


def make_vectors(spark, vectors):
    return spark.createDataFrame([(i, v, 1, "a", "b") for i, v in enumerate(vectors)], SCHEMA)


def check(rows, count):
    """The results of a table against eigenvectors of its covariance."""
    x = {tuple(math.floor(64 * c) + 1_000_000 for c in r.row.embedding) for r in rows}
    fit = np.array(sorted(x), float)
    centered = fit - fit.mean(0)
    variances, vectors = np.linalg.eigh(centered.T @ centered / len(fit))
    variances, vectors = variances[::-1][:count], vectors[:, ::-1][:, :count]
    sums = [sum(v[i] for v in x) for i in range(fit.shape[1])]
    for r in rows:
        own = [math.floor(64 * c) + 1_000_000 for c in r.row.embedding]
        assert r.n == len(x)
        assert r.deviation == sum((len(x) * a - s) ** 2 for a, s in zip(own, sums))
        want = (np.array(own) - fit.mean(0)) @ vectors / np.sqrt(variances)
        assert np.abs(r.whitened) == pytest.approx(np.abs(want), abs=1e-7)
        assert r.explained == pytest.approx(variances / np.trace(centered.T @ centered / len(fit)))
        assert r.identity_error < 1e-9


def test_components_match_the_covariance(spark):
    draw = np.random.default_rng(3)
    vectors = (draw.normal(size=(400, 20)) @ draw.normal(size=(20, 20))).tolist()
    odd = [None, [], [1.0] * 19 + [None], [math.nan] * 20, [1.0] * 19 + [-math.inf], [1.0] * 7]
    rows = whiten_vectors(make_vectors(spark, vectors + vectors[:90] * 3 + odd).repartition(70)).collect()
    assert len(rows) == 670
    check(rows, 16)


def test_small_tables(spark):
    # fewer vectors than dimensions leave fewer components
    rows = whiten_vectors(make_vectors(spark, np.random.default_rng(1).normal(size=(4, 9)).tolist())).collect()
    assert {len(r.whitened) for r in rows} == {3}
    check(rows, 3)
    rows = whiten_vectors(make_vectors(spark, [[1.0, 2.0]] * 3)).collect()
    assert [(r.n, r.deviation, r.whitened) for r in rows] == [(1, 0, [])] * 3
    for vectors in ([], [None]):
        assert whiten_vectors(make_vectors(spark, vectors)).count() == 0


@pytest.mark.parametrize("values", [
    np.ones(12), np.repeat([5.0, 2.0], 6), 1 + 1e-9 * np.arange(12), np.logspace(0, -12, 12), np.append(np.ones(3), np.zeros(9))])
def test_close_and_tiny_singular_values(values):
    draw = np.random.default_rng(5)
    left, right = (np.linalg.qr(draw.normal(size=(12, 12)))[0] for _ in range(2))
    matrix = left * values @ right
    squares, vectors, total = principal_directions(np.linalg.qr(matrix, mode="r"), 12)
    kept = np.sort(values)[::-1][:len(squares)]
    assert len(kept) >= (values > 1e-9 * values.max()).sum()
    assert np.sqrt(squares) == pytest.approx(kept, rel=1e-5) and total == pytest.approx((values**2).sum())
    assert np.abs(vectors.T @ vectors - np.eye(len(kept))).max() < 1e-10
    # each direction is stretched by its value
    assert np.linalg.norm(matrix.T @ (matrix @ vectors) - vectors * squares, axis=0).max() < 1e-9
