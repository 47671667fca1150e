"""Whitened embeddings against numpy's eigenvectors."""

from __future__ import annotations

import numpy as np
import pytest

from clicklens.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, n int, component string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 0, "x") for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def check(spark, vectors, valid, expected_components):
    got = whiten(table(spark, vectors)).collect()
    x = np.floor(1024 * np.array([np.float32(vectors[i]).astype(float) for i in valid])) + 100_000
    n, centred = len(x), x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1]
    assert len(got) == n * expected_components
    out = np.full((len(vectors), expected_components), np.nan)
    for r in got:
        out[r.vec_id, r.component - 1] = r.whitened
        assert r.n == n and r.identity_error < 1e-8 and r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-8)
        at = valid.index(r.vec_id)
        assert r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[at], x.sum(axis=0)))
    want = centred @ directions[:, :expected_components] / np.sqrt(values[:expected_components])
    sign = np.sign((want * out[valid]).sum(axis=0))
    assert np.allclose(out[valid] * sign, want, atol=1e-6)


def test_components_match_eigenvectors(spark):
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(200, 20)) * np.linspace(3, 0.5, 20) + 5).tolist()
    odd = [None, [], [1.0] * 19 + [None], [float("nan")] * 20, [float("inf")] * 20, [1.0] * 3, vectors[0]]
    check(spark, vectors + odd, [*range(200), 206], 8)


def test_flat_directions_give_no_component(spark):
    rng = np.random.default_rng(1)
    plane = rng.integers(-5, 5, (60, 2)) @ rng.integers(-3, 4, (2, 6))
    check(spark, plane.astype(float).tolist(), list(range(60)), 2)
    assert whiten(table(spark, [[1.0, 2.0]] * 3)).count() == 0
    assert whiten(table(spark, [None])).count() == 0
