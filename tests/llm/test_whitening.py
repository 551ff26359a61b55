"""Whitening against numpy's eigenvectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from wintally.llm.whitening import fit_whitening, principal_components, whiten


@pytest.mark.parametrize("values", [[5.0], [2, 2, 2], [3, 3, 2, 1, 1, 0], [1e9, 1, 1e-9], [0, 0], list(range(40))])
def test_components_of_known_eigenvalues(values):
    turn, _ = np.linalg.qr(np.random.default_rng(3).standard_normal((len(values), len(values))))
    matrix = turn @ np.diag(values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found = principal_components(matrix, len(values))
    scale = max(map(abs, values)) or 1
    assert np.abs(found @ found.T - np.eye(len(values))).max() < 1e-12
    assert np.abs(found @ matrix @ found.T - np.diag(sorted(values, reverse=True))).max() < 1e-12 * scale


@pytest.mark.parametrize("kind", ["float", "double", "long"])
def test_whitened_vectors(spark, kind):
    rng = np.random.default_rng(5)
    x = rng.standard_normal((400, 7)) @ np.diag([9, 7, 5, 4, 3, 2, 1]) + 1000
    x[:, 6] = 3  # no variance
    x = x.round().astype(int) if kind == "long" else x.astype(np.float32).astype(float)
    odd = [None, [], [1] * 6, [None] + [1] * 6] + ([] if kind == "long" else [[float("nan")] * 7, [float("inf")] + [0.0] * 6])
    odd = [v if v is None or kind == "long" else [None if c is None else float(c) for c in v] for v in odd]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(None, v) for v in odd]
    vectors = spark.createDataFrame(rows, f"vec_id long, embedding array<{kind}>").repartition(6)
    model = fit_whitening(vectors)
    assert model.n == 400 and len(model.components) == 6
    if kind == "long":
        assert model.sums == x.sum(0).tolist()
    variances, directions = np.linalg.eigh(np.cov(x.T, ddof=0))
    want = ((x - x.mean(0)) @ directions / np.sqrt(np.maximum(variances, 1e-9)))[:, :0:-1]
    result = whiten(vectors.withColumn("whitened", F.lit("old")), model).collect()
    assert len(result) == len(rows)
    assert all(r["whitened"] is None for r in result if r["vec_id"] is None)
    got = np.array([r["whitened"] for r in sorted((r for r in result if r["vec_id"] is not None), key=lambda r: r["vec_id"])])
    assert np.abs(np.abs(got) - np.abs(want)).max() < 1e-9
    assert np.abs(got.T @ got / 400 - np.eye(6)).max() < 1e-9


def test_without_vectors(spark):
    assert fit_whitening(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")) is None
    one = spark.createDataFrame([(1, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert whiten(one, fit_whitening(one)).first()["whitened"] == []
