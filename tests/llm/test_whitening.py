"""Whitening against numpy's own decomposition, with clusters, missing ranks and odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from eventlens.llm import whitening


@pytest.mark.parametrize("size", [1, 2, 3, 16, 64, 150])
def test_components_of_hard_matrices(size):
    random = np.random.default_rng(size)
    turned = np.linalg.qr(random.standard_normal((size, size)))[0]
    spread = random.standard_normal((3 * size, size)) * np.arange(1, size + 1)
    half = np.where(np.arange(size) < size / 2, 3.0, 1e-3)
    cases = {
        "spread": spread.T @ spread, "identity": np.eye(size), "one value": np.ones((size, size)), "nothing": np.zeros((size, size)),
        "clusters": turned @ np.diag(half) @ turned.T, "steep": turned @ np.diag(10.0 ** -np.arange(size)) @ turned.T,
        "large": 1e150 * spread.T @ spread,
    }
    for name, matrix in cases.items():
        matrix = (matrix + matrix.T) / 2
        vectors, values = whitening.leading_components(matrix, 16)
        expected = np.linalg.eigvalsh(matrix)[::-1][:16]
        expected = expected[expected > 1e-12 * expected[0]] if expected[0] > 0 else expected[:0]
        assert abs(len(values) - len(expected)) <= (name == "steep"), name
        if len(values):
            np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-11, err_msg=name)
            assert np.abs(matrix @ vectors - vectors * values).max() <= 1e-12 * expected[0], name


def test_whitening_by_length(spark):
    random = np.random.default_rng(2)
    long = (random.standard_normal((300, 5)) @ random.standard_normal((5, 5)) + 1e4).tolist()
    short = random.standard_normal((40, 2)).tolist()
    odd = [None, [], [1.0, None], [float("nan"), 1.0], [float("inf"), 0.0], [3.0, 4.0, 5.0]]
    table = spark.createDataFrame([(i, v, 0) for i, v in enumerate([*long, *long[:9], *short, *odd])], "id long, vector array<double>, component int")
    models = whitening.fit(table)
    assert {s: m.vectors for s, m in models.items()} == {5: 300, 2: 40, 3: 1}
    rows = whitening.whiten(table, models, "id").toPandas()
    assert rows.groupby("id").size().to_dict() == {i: 5 if i < 309 else 2 for i in range(349)}
    for ids, size, vectors in ((range(300), 5, long), (range(309, 349), 2, short)):
        white = rows[rows.id.isin(ids)].pivot(index="id", columns="component", values="whitened").to_numpy()
        np.testing.assert_allclose(np.cov(white.T, bias=True), np.eye(size), atol=1e-8)
        np.testing.assert_allclose(white.mean(axis=0), 0, atol=1e-8)
        assert models[size].identity_error < 1e-8
        assert models[size].total_variance == pytest.approx(np.var(vectors, axis=0).sum())
    assert rows[(rows.id == 300)].whitened.tolist() == rows[(rows.id == 0)].whitened.tolist()
    assert whitening.fit(table.limit(0)) == {}
    assert whitening.whiten(table.limit(0), models, "id").count() == 0
