"""Whitened embeddings against numpy and against exact arithmetic."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from shoplens.llm.exact_eigen import coefficient_bound, components, joined, polynomial_modulo, primes_beyond
from shoplens.llm.whitening import whiten


def covariance_times_n2(x):
    x = np.asarray(x).astype(object)
    return (len(x) * (x.T @ x) - np.outer(x.sum(0), x.sum(0))).tolist()


def characteristic_polynomial(matrix):
    primes = primes_beyond(2 * coefficient_bound(sum(row[k] for k, row in enumerate(matrix)), len(matrix)))
    return joined(primes, polynomial_modulo(matrix, np.array(primes)).tolist())


def determinant(matrix):
    rows, value = [[Fraction(v) for v in row] for row in matrix], Fraction(1)
    for k in range(len(rows)):
        pivot = next((r for r in range(k, len(rows)) if rows[r][k]), None)
        if pivot is None:
            return 0
        if pivot != k:
            rows[k], rows[pivot], value = rows[pivot], rows[k], -value
        value *= rows[k][k]
        for r in range(k + 1, len(rows)):
            factor = rows[r][k] / rows[k][k]
            rows[r] = [a - factor * b for a, b in zip(rows[r], rows[k])]
    return value


@pytest.mark.parametrize("size", [1, 2, 3, 7])
def test_polynomial_is_the_determinant(size):
    rng = np.random.default_rng(size)
    for top in (1, 2, 10**6):
        matrix = covariance_times_n2(rng.integers(-top, top + 1, (size + 3, size)))
        found = characteristic_polynomial(matrix)
        for x in (-3, 0, 1, 10**9):
            assert sum(c * x**k for k, c in enumerate(found)) == determinant([[x * (i == j) - v for j, v in enumerate(row)] for i, row in enumerate(matrix)])


def test_components_of_equal_and_close_variances():
    rng = np.random.default_rng(1)
    cases = [np.eye(4, dtype=int), np.eye(4, dtype=int)[:2], np.repeat(rng.integers(-9, 9, (50, 3)), 3, axis=1), rng.integers(-30, 30, (200, 12))]
    cases.append(np.diag([10**9, 10**9 + 1, 10**9 + 2]))
    for x in cases:
        matrix = covariance_times_n2(x)
        found = list(components(matrix, characteristic_polynomial(matrix), range(1, len(matrix) + 1)))
        assert [number for number, _, _ in found] == list(range(1, np.linalg.matrix_rank(np.array(matrix, float)) + 1))
        vectors, exact = np.array([v for _, _, v in found]), np.array(matrix, float)
        assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-14)
        for _, value, vector in found:
            assert np.linalg.norm(exact @ vector - float(value) * vector) < 1e-14 * np.trace(exact)


def test_whitened_rows(spark):
    rng = np.random.default_rng(2)
    data = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 5).astype(np.float32)
    rows = [(k, row) for k, row in enumerate(data.tolist())]
    odd = [None, [], [None] * 6, [1.0] * 5, [1.0, 2.0, 3.0, 4.0, 5.0, float("nan")], [1.0, 2.0, 3.0, 4.0, 5.0, float("inf")], [1e30] * 6]
    copies = [(None, rows[7][1])] + [(7, rows[7][1])] * 50
    table = spark.createDataFrame(rows + copies + [(900 + k, v) for k, v in enumerate(odd)], "vec_id long, embedding array<float>").selectExpr("*", "1 as x", "2 as n")
    found = whiten(table.repartition(4), most=4).collect()
    assert len(found) == 4 * 351 and {r.vec_id for r in found} == {None, *range(300)}

    x = np.floor(64 * data.astype(float)).astype(np.int64) + 1000000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    whitened = np.zeros((300, 4))
    for r in found:
        if r.vec_id is not None:
            whitened[r.vec_id, r.component - 1] = r.whitened
            assert (r.n, r.deviation) == (n, sum((n * int(v) - int(s)) ** 2 for v, s in zip(x[r.vec_id], sums)))
            assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9)
            assert r.identity_error < 1e-9
    expected = (x - sums / n) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.allclose(whitened, expected * np.sign((whitened * expected).sum(axis=0)), atol=1e-6)
    assert np.allclose(np.cov(whitened[np.unique(x, axis=0, return_index=True)[1]].T, bias=True), np.eye(4), atol=1e-9)


def test_nothing_to_whiten(spark):
    schema = "vec_id long, embedding array<double>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0])] * 3, schema)).count() == 0
    far = whiten(spark.createDataFrame([(1, [1e9, 0.0]), (2, [-1e9, 0.0]), (3, [1e10, 0.0])], schema)).collect()
    assert [(r.component, r.deviation) for r in far] == [(1, None)] * 3
