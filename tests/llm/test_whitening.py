"""Whitened vectors against numpy's own decomposition. All vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest

from collision_analytics.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, vector string"
ODD = [None, [], [1.0, None, 2.0], [1.0, float("nan"), 2.0], [float("inf"), 0.0, 1.0], [1.0, 2.0]]


def test_rows_are_projected_as_numpy_would(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 64)
    random = np.random.default_rng(3)
    points = random.standard_normal((500, 3)) @ np.diag([5.0, 2.0, 0.5]) @ random.standard_normal((3, 3)) + 1e4
    points[7] = points[8]
    rows = [(k, p.tolist(), "own") for k, p in enumerate(points)] + [(1000 + k, v, None) for k, v in enumerate(ODD)]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(5), 2)
    assert found.rows.columns == ["vec_id", "embedding", "vector", "whitened"]
    centred = points - points.mean(axis=0)
    variances, directions = np.linalg.eigh(centred.T @ centred / 500)
    plain = centred @ directions[:, :0:-1] / np.sqrt(variances[:0:-1])
    got = {r.vec_id: r.whitened for r in found.rows.collect()}
    assert set(got) == set(range(500)) and found.count == 500
    got = np.array([got[k] for k in range(500)])
    assert np.allclose(np.abs(got), np.abs(plain), atol=1e-8)
    assert np.allclose(found.variances, variances[:0:-1]) and found.total_variance == pytest.approx(variances.sum())
    assert found.rows.agg(whitening.identity_error(2)).first()[0] < 1e-9


@pytest.mark.parametrize("vectors", [[], ODD[:5], [[1.0, 2.0]] * 3], ids=["none", "unusable", "all equal"])
def test_without_variance_there_are_no_components(spark, vectors):
    rows = spark.createDataFrame([(k, v, None) for k, v in enumerate(vectors)], SCHEMA)
    found = whitening.whiten(rows, 4)
    assert len(found.variances) == 0
    assert [r.whitened for r in found.rows.collect()] == [[]] * found.count
