"""Whitening against NumPy's eigenvectors, and its exact parts against known polynomials; all vectors are made up."""

from decimal import Decimal
from math import prod

import numpy as np
import pytest

from strata.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string, component string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "x", "y") for i, v in enumerate(vectors)], SCHEMA)


def test_polynomial_roots_and_null_vectors_of_repeated_and_close_eigenvalues(spark):
    values = [10**9, 10**9, 10**9 - 1, 7, 0]
    rotation = [[1, 1, 1, 1, 1], [1, -1, 0, 0, 0], [1, 1, -2, 0, 0], [1, 1, 1, -3, 0], [1, 1, 1, 1, -4]]
    scale = prod(sum(x * x for x in row) for row in rotation)
    matrix = [[sum(v * r[i] * r[j] * scale // sum(x * x for x in r) for v, r in zip(values, rotation)) for j in range(5)] for i in range(5)]
    poly = whitening.characteristic_polynomial(spark, matrix)
    expected = [1]
    for v in values:
        expected = [a - v * scale * b for a, b in zip([0, *expected], [*expected, 0])]
    assert poly == expected
    roots = whitening.largest_roots(poly, 5)
    assert len(roots) == 4 and all(abs(r - v * scale) < Decimal("1e-15") for r, v in zip(roots, values))
    vectors = whitening.null_vectors(matrix, roots)
    assert np.allclose(vectors @ vectors.T, np.eye(4), atol=1e-15)
    assert np.allclose(np.array(matrix, float) @ vectors.T, vectors.T * np.array(roots, float), rtol=1e-12, atol=scale * 1e-5)


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(300, 6)) * [3, 2, 1.5, 1, 0.5, 0.1]).astype(np.float32).tolist()
    vectors += [vectors[5]] * 40 + [None, [], [1.0] * 5, [float("nan")] * 6, [1.0, None] * 3, [float("-inf")] * 6]
    rows = whitening.whitened(table(spark, vectors)).collect()
    assert len(rows) == 340 * 4
    x = np.floor(256 * np.array(vectors[:340], float)).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums, cov = len(fit), fit.sum(axis=0), np.cov(fit.T, bias=True)
    values, components = np.linalg.eigh(cov)
    for k in range(1, 5):
        own = sorted((r for r in rows if r["component"] == k), key=lambda r: r["vec_id"])
        expected = (x - sums / n) @ components[:, -k] / np.sqrt(values[-k])
        got = np.array([r["whitened"] for r in own])
        assert np.allclose(got * np.sign(got @ expected), expected, atol=1e-9)
        assert [r["deviation"] for r in own] == [sum(int(d) ** 2 for d in n * row - sums) for row in x]
        assert {r["n"] for r in own} == {n} and own[0]["explained"] == pytest.approx(values[-k] / values.sum())
        assert own[0]["identity_error"] < 1e-9


def test_odd_tables(spark):
    assert whitening.whitened(table(spark, [])).count() == 0
    assert whitening.whitened(table(spark, [[1.0, 2.0]] * 3)).count() == 0
    rows = whitening.whitened(table(spark, [[1e30, 0.0], [-1e30, 0.0], [0.0, 0.0]])).orderBy("vec_id").collect()
    assert [(r["component"], r["deviation"]) for r in rows[:2]] == [(1, None)] * 2
    assert [r["whitened"] for r in rows] == pytest.approx([r["whitened"] for r in rows[:1]] + [-rows[0]["whitened"], 0], abs=1e-9)
