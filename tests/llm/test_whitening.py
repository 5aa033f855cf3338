"""Whitening against numpy's own eigenvalues and whole-number sums."""

from __future__ import annotations

import numpy as np
import pytest

from tickflow.llm import whitening

RANDOM = np.random.default_rng(4)


def test_count_above_equals_the_eigenvalues():
    for size in (1, 2, 5, 30):
        half = RANDOM.standard_normal((size, size))
        for matrix in (half + half.T, np.zeros((size, size)), np.ones((size, size)) - np.eye(size), half[:, :1] @ half[:, :1].T):
            values = np.linalg.eigvalsh(matrix)
            for shift in [*(values + 0.01), *(values - 0.01), 0.3]:
                assert whitening.count_above(matrix, shift) == (values > shift).sum()


@pytest.mark.parametrize("spectrum", [[9, 4, 2, 1, 0.5, 0], [5, 5, 5, 1, 1, 0], [1, 1 - 1e-13, 1e-3, 1e-9, 0, 0], [0] * 6, [3] * 6])
def test_leading_eigenpairs(spectrum):
    axes = np.linalg.qr(RANDOM.standard_normal((6, 6)))[0]
    matrix = axes @ np.diag(spectrum) @ axes.T
    values, vectors = whitening.leading_eigenpairs((matrix + matrix.T) / 2, 5)
    assert np.allclose(values, spectrum[:5], atol=1e-13 * max(1, max(spectrum)))
    assert np.allclose(vectors @ vectors.T, np.eye(5), atol=1e-9)
    assert np.allclose(vectors @ matrix, values[:, None] * vectors, atol=1e-12 * max(1, max(spectrum)))


def saved(spark, folder, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, vector string").repartition(3).write.parquet(
        str(folder / "embeddings.parquet")
    )
    return whitening.embedding_components(spark, str(folder)).collect()


def test_components_equal_numpy(spark, tmp_path):
    vectors = (RANDOM.standard_normal((500, 40)) * np.linspace(0.1, 3, 40)).astype(np.float32)
    vectors[7] = vectors[8]
    nan, far = vectors[0].copy(), vectors[0].copy()
    nan[3], far[5] = np.nan, np.inf
    odd = [None, [], [1.0, None], [1.0] * 39, nan.tolist(), far.tolist(), [None, *vectors[0, 1:].tolist()]]
    found = saved(spark, tmp_path, [(i, v, 1, "x") for i, v in enumerate(vectors.tolist() + odd)])
    x = np.floor(64 * vectors.astype(float)).astype(int) + 1_000_000
    apart, sums = x - x.mean(axis=0), x.sum(axis=0)
    values, axes = np.linalg.eigh(apart.T @ apart / 500)
    assert len(found) == 500 * 32 and {r.n for r in found} == {500}
    assert max(r.identity_error for r in found) < 1e-9
    mine = np.zeros((500, 32))
    for r in found:
        mine[r.vec_id, r.component - 1] = r.whitened
        assert r.deviation == int(((500 * x[r.vec_id] - sums) ** 2).sum())
        assert np.isclose(r.explained, values[-r.component] / values.sum(), rtol=1e-9)
    theirs = apart @ axes[:, ::-1][:, :32] / np.sqrt(values[::-1][:32])
    assert np.allclose(mine * np.sign((mine * theirs).sum(axis=0)), theirs, atol=1e-7)


def test_vectors_without_variance(spark, tmp_path):
    found = saved(spark, tmp_path, [(1, [0.5, 1.0], 1, "x"), (1, [0.5, 2.0], 1, "x"), (2, None, 1, "x")])
    assert sorted((r.vec_id, r.component, r.whitened, r.deviation) for r in found if r.component == 1) == [(1, 1, -1.0, 4096), (1, 1, 1.0, 4096)]
    assert all(r.whitened is None and r.explained < 1e-15 for r in found if r.component == 2)


def test_no_vectors(spark, tmp_path):
    assert saved(spark, tmp_path, [(1, None, 1, "x")]) == []
