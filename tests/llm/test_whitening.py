"""Whitening against numpy on all rows, and eigenvectors of difficult matrices."""

from __future__ import annotations

import math

import numpy as np
import pytest

from spillway.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, grid string, n int"


@pytest.mark.parametrize("values", [
    np.linspace(1, 100, 40), np.ones(20), [5.0] * 8 + [5 + 1e-9, 1, 1, 0.5], np.geomspace(1e-12, 1, 30), 1 + 2e-7 * np.arange(40),
    np.append(5 + 1e-7 * np.arange(20), np.zeros(20)), [0.0] * 4, [3.0]])
def test_refined_eigenvectors_are_right_to_double_precision(values):
    turn, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values), len(values))))
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.eigenvectors(matrix)
    scale = max(values)
    assert (np.diff(found) <= 0).all() and np.abs(found - sorted(values, reverse=True)).max() <= 1e-14 * scale
    assert np.abs(vectors.T @ vectors - np.eye(len(found))).max() < 1e-14
    assert np.abs(matrix @ vectors - vectors * found).max() <= 1e-14 * scale


def expected(vectors, components):
    """Exact deviations, whitened coordinates and shares of variance by numpy."""
    grid = {i: tuple(math.floor(256 * c) for c in v) for i, v in vectors.items()}
    fit = np.array(sorted(set(grid.values())), dtype=float)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    n, sums = len(fit), [int(s) for s in fit.sum(axis=0)]
    return n, {i: sum((n * c - s) ** 2 for c, s in zip(x, sums)) for i, x in grid.items()}, {
        i: (np.array(x) - np.array(sums) / n) @ axes / np.sqrt(values) for i, x in grid.items()}, values


def test_whitening_matches_numpy(spark):
    draw = np.random.default_rng(2)
    vectors = {i: (draw.normal(size=6) * [3, 2, 1, 0.6, 0.3, 0.1] + 5).tolist() for i in range(400)}
    vectors |= {i: vectors[7] for i in range(400, 900)}
    odd = {1000: None, 1001: [], 1002: [1.0], 1003: [None] * 6, 1004: [math.nan] * 6, 1005: [math.inf] * 6, 1006: [1e300] * 6}
    df = spark.createDataFrame([(i, v, "x", 1) for i, v in (vectors | odd).items()], SCHEMA).repartition(5)
    found = {r.vec_id: r for r in whitening.whiten(df).collect()}
    n, deviations, white, values = expected(vectors, 4)
    assert found.keys() == vectors.keys()
    signs = np.sign(np.array(found[0].whitened) * white[0])
    for i, r in found.items():
        assert (r.n, r.deviation) == (n, deviations[i]) and r.identity_error < 1e-10
        assert r.whitened == pytest.approx((white[i] * signs).tolist(), abs=1e-9)
    assert np.diff(found[0].explained).max() < 0 and found[0].explained[0] / found[0].explained[1] == pytest.approx(values[0] / values[1])


def test_deviations_beyond_a_long_are_null():
    model = whitening.Whitening(2 ** 31, np.zeros(2, dtype=np.int64), np.ones(2), np.eye(2))
    assert model.deviations(np.array([[1, 1], [1, 0], [2, 0]])) == [None, 2 ** 62, None]


def test_vectors_without_variance_and_empty_tables(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0], "x", 1), (1, [1.0, 2.0], "x", 1), (None, [1.0, 2.0], "x", 1)], SCHEMA)
    assert [(r.n, r.deviation, r.whitened, r.explained) for r in whitening.whiten(df).collect()] == [(1, 0, [None] * 2, [0.0] * 2)] * 3
    assert whitening.whiten(df.limit(0)).collect() == []
