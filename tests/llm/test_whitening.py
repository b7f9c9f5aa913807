"""Whitening against a dense eigenvalue solver, on vectors made up for these tests."""

from __future__ import annotations

import numpy as np
import pytest

from geosnap.llm.whitening import count_above, fit_whitening, largest_components, whitened

SCHEMA = "vec_id long, vector array<double>, whitened string"


def symmetric(values: list[float]) -> np.ndarray:
    turn, _ = np.linalg.qr(np.random.default_rng(5).standard_normal((len(values), len(values))))
    return (turn * np.array(values)) @ turn.T


@pytest.mark.parametrize(
    "values",
    [
        [5, 4, 3, 2, 1], [2.5], [0, 0, 0], [1] * 12 + [0] * 8, [1e9, 1, 0.1], list(np.linspace(1, 2, 70)),
        [1 + 1e-12 * k for k in range(30)], [3, 2, 1, 0],
    ],
)
def test_components_match_a_dense_solver(values):
    matrix = symmetric(values)
    wanted = sorted((v for v in values if v > 1e-12 * max(values)), reverse=True)[:16]
    found, vectors = largest_components(matrix)
    assert np.allclose(found, wanted, rtol=1e-12, atol=1e-13 * max(values))
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-11 * max(values))
    assert np.allclose(vectors.T @ vectors, np.eye(len(wanted)), atol=1e-12)
    for bound in np.array(sorted(values)[1:]) / 2 + np.array(sorted(values)[:-1]) / 2:
        if np.abs(np.array(values) - bound).min() > 1e-9 * max(values):
            assert count_above(matrix, bound) == sum(v > bound for v in values)


def test_whitened_vectors_have_unit_covariance(spark):
    rng = np.random.default_rng(8)
    vectors = np.round(rng.standard_normal((400, 20)) @ np.diag(np.arange(1, 21.0))) + 1e6
    rows = [(i, v.tolist(), "own") for i, v in enumerate(vectors)]
    rows += [(1000 + i, vectors[0].tolist(), "own") for i in range(300)]  # copies don't count again
    rows += [(2000, None, "own"), (2001, [], "own"), (2002, [1.0, 2.0], "own")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(6)
    fitted = fit_whitening(table)
    distinct = np.unique(vectors, axis=0)
    values = np.linalg.eigvalsh(np.cov(distinct.T, bias=True))[::-1]
    assert fitted.n == len(distinct) and [int(s) for s in fitted.sums] == distinct.sum(axis=0).astype(int).tolist()
    assert np.allclose(fitted.values, values[:16]) and np.allclose(fitted.explained, values[:16] / values.sum())
    assert fitted.identity_error < 1e-9
    got = {r.vec_id: r.whitened for r in whitened(table, fitted).collect()}
    assert sorted(got) == [i for i, v, _ in rows if v and len(v) == 20]
    assert got[1000] == got[0]
    assert np.allclose(np.cov(np.array([got[i] for i in range(400)]).T, bias=True), np.eye(16), atol=1e-9)


def test_too_few_vectors_have_no_components(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")], SCHEMA)
    fitted = fit_whitening(table)
    assert fitted.n == 1 and not len(fitted.values)
    assert [r.whitened for r in whitened(table, fitted).collect()] == [[], []]
    assert fit_whitening(table.where("false")) is None
