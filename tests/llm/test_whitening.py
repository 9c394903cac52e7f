"""Whitening against numpy, and the eigenvalue search on awkward matrices."""

from __future__ import annotations

import math

import numpy as np
import pytest

from parkcast.llm import queries, whitening
from tests.conftest import SF001


def test_counts_equal_known_eigenvalues():
    rng = np.random.default_rng(0)
    for _ in range(200):
        half = rng.integers(-3, 4, (size := int(rng.integers(1, 9)), size)).astype(float)
        matrix = half + half.T
        for shift in rng.uniform(-5, 5, 3):
            assert whitening.eigenvalues_above(matrix, shift) == (np.linalg.eigvalsh(matrix) > shift).sum()


@pytest.mark.parametrize("values", [[3, 3, 3, 2, 2, 1, 1, 0], [5, 4 + 1e-9, 4, 3, 3 - 1e-12, 1, 1, 1, 1, 1], [0, 0, 0], [7], [1e12, 1, 1e-3]])
def test_components_of_equal_and_close_eigenvalues(values):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values), len(values))))[0]
    matrix = turn @ np.diag(np.array(values, float)) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.leading_components(matrix, 8)
    scale = max(map(abs, values)) or 1
    assert np.allclose(found, sorted(values, reverse=True)[:8], atol=1e-11 * scale, rtol=0)
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-11 * scale)


def test_query_equals_numpy(spark):
    vectors = {r.vec_id: r.embedding for r in queries.table(spark, SF001, "embeddings").collect()}
    steps = {i: [math.floor(1024 * c) + 100_000 for c in v] for i, v in vectors.items() if v and all(c is not None and math.isfinite(c) for c in v)}
    x = np.array(list(steps.values()), float)
    covariance = np.cov(x.T, bias=True)
    values, components = np.linalg.eigh(covariance)
    rows = queries.whiten_embeddings(spark, SF001).collect()
    assert len(rows) == 8 * len(steps)
    assert {r.vec_id for r in rows} == set(steps)
    sums = [sum(column) for column in zip(*steps.values())]
    signs = {}
    for r in rows:
        own = steps[r.vec_id]
        assert r.n == len(steps) and r.deviation == sum((r.n * a - s) ** 2 for a, s in zip(own, sums))
        e, vector = values[-r.component], components[:, -r.component]
        expected = float((np.array(own) - x.mean(0)) @ vector / math.sqrt(e))
        signs.setdefault(r.component, 1 if expected * r.whitened > 0 else -1)
        assert math.isclose(r.whitened, signs[r.component] * expected, rel_tol=1e-6, abs_tol=1e-8)
        assert math.isclose(r.explained, e / np.trace(covariance), rel_tol=1e-9) and r.identity_error < 1e-9


def test_odd_vectors(spark):
    nan, schema = float("nan"), "vec_id long, embedding array<float>, vector string, key string"
    rows = [(1, None), (2, [1.0, None]), (3, [nan, 1.0]), (4, [float("inf"), 1.0]), (5, []), (6, [1.0, 2.0, 3.0]), (7, [0.5, 1.0]), (7, [0.5, 1.0]), (None, [2.5, 3.0]), (8, [4.5, 5.0])]
    table = spark.createDataFrame([(*r, "x", None) for r in rows], schema)
    model = whitening.fit(table)
    assert model.count == 4 and len(model.variances) == 1  # on one line, so there is no second component
    found = whitening.whiten(table, model)
    assert sorted((r.vec_id is not None, r.vec_id) for r in found.collect()) == [(False, None), (True, 7), (True, 7), (True, 8)]
    assert whitening.identity_error(found, model) < 1e-9
    assert whitening.fit(table.limit(0)) is None and whitening.fit(table.where("vec_id < 6")) is None
    alike = table.where("vec_id = 7")
    model = whitening.fit(alike)
    assert len(model.variances) == 0 and [r.whitened for r in whitening.whiten(alike, model).collect()] == [[], []]


def test_large_deviations_stay_exact(spark):
    table = spark.createDataFrame([(1, [3e9]), (2, [-3e9])], "vec_id long, embedding array<double>")
    found = whitening.whiten(table, whitening.fit(table)).collect()
    assert [r.deviation for r in found] == [None, None]  # beyond a long
    table = spark.createDataFrame([(1, [1e6]), (2, [-1e6])], "vec_id long, embedding array<double>")
    assert [r.deviation for r in whitening.whiten(table, whitening.fit(table)).collect()] == [(2 * 1024 * 10**6) ** 2] * 2
