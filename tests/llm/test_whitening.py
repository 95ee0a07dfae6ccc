import math

import numpy as np
import pytest

from quotecraft.llm import whitening
from quotecraft.llm.whitening import bidiagonal, right_singular_vectors, squared_singular_values, whiten


def _matrices():
    r = np.random.default_rng(0)
    turn = np.linalg.qr(r.normal(size=(12, 12)))[0]
    left = np.linalg.qr(r.normal(size=(40, 12)))[0]
    yield "spread", r.normal(size=(300, 64)) @ np.diag(np.linspace(1, 20, 64))
    yield "graded", r.normal(size=(90, 20)) @ np.diag(10.0 ** -np.arange(20))
    yield "repeated values", left @ np.diag([5, 5, 5, 5, 3, 3, 3, 2, 2, 1, 1, 1.0]) @ turn
    yield "nearly equal values", left @ np.diag(7 + 1e-9 * np.arange(12)) @ turn
    yield "axes", np.vstack([np.eye(12), -np.eye(12)])
    yield "low rank", r.normal(size=(40, 5)) @ r.normal(size=(5, 12))
    yield "fewer rows than columns", r.normal(size=(5, 12))
    yield "one column", r.normal(size=(9, 1))


@pytest.mark.parametrize("rows", [m for _, m in _matrices()], ids=[n for n, _ in _matrices()])
def test_singular_values_and_vectors_equal_a_direct_decomposition(rows):
    triangle = np.linalg.qr(rows, mode="r")
    triangle = np.pad(triangle, ((0, rows.shape[1] - len(triangle)), (0, 0)))
    diagonal, above, right = bidiagonal(triangle)
    squares = squared_singular_values(diagonal, above)
    want = np.linalg.svd(rows, compute_uv=False)
    real = want > 1e-12 * want[0]
    assert np.allclose(np.sqrt(squares[: len(want)][real]), want[real], rtol=1e-10)
    taken = min(8, int(real.sum()))
    v = right @ right_singular_vectors(diagonal, above, squares[:taken])
    assert np.abs(v.T @ v - np.eye(taken)).max() < 1e-10
    assert np.abs(rows.T @ rows @ v - v * squares[:taken]).max() < 1e-10 * squares[0]


def _made_up_vectors(n=300, width=16):
    r = np.random.default_rng(3)
    return (r.normal(size=(n, width)) @ r.normal(size=(width, width)) * 0.1).astype(np.float32)


def test_components_equal_the_covariance_matrix(spark, monkeypatch):
    monkeypatch.setattr(whitening, "TRIANGLES", 2)  # several rounds of merging
    vectors = _made_up_vectors()
    rows = [(i, v.tolist(), 7, 1.5) for i, v in enumerate(vectors)]
    bad = [None, [], [0.1] * 3, [None] * 16, [math.nan] + [0.0] * 15, [math.inf] + [0.0] * 15]
    rows += [(1000 + i, v, 7, 1.5) for i, v in enumerate(bad)] + [rows[0]]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int, whitened double").repartition(9)
    got = whiten(df).collect()

    x = np.floor(1024 * np.vstack([vectors, vectors[:1]]).astype(float)).astype(np.int64)
    n, total = len(x), x.sum(0)
    values, directions = np.linalg.eigh(np.cov(x.T.astype(float), bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    want = (x - total / n) @ directions[:, :8] / np.sqrt(values[:8])
    assert len(got) == 8 * n and {r.vec_id for r in got} == set(range(300))
    signs = {}
    for r in got:
        w = want[r.vec_id, r.component - 1]
        signs.setdefault(r.component, np.sign(w * r.whitened))
        assert math.isclose(r.whitened, signs[r.component] * w, abs_tol=1e-9)
        assert r.n == n and r.deviation == sum(int(d) ** 2 for d in n * x[r.vec_id] - total)
        assert math.isclose(r.explained, values[r.component - 1] / values.sum(), rel_tol=1e-9)
        assert r.identity_error < 1e-9


def test_tables_without_components(spark):
    schema = "vec_id long, embedding array<float>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, None), (2, [])], schema)).count() == 0
    assert whiten(spark.createDataFrame([(i, [0.5, 0.25]) for i in range(5)], schema)).count() == 0
    two = whiten(spark.createDataFrame([(i, [0.1 * i, 0.5]) for i in range(5)], schema)).collect()
    assert {r.component for r in two} == {1} and len(two) == 5


def test_sums_beyond_64_bits_are_null():
    big = np.array([[2**32, 1], [3, -4], [2**31, 2**31]], np.int64)
    assert whitening._squares(big).to_pylist() == [None, 25, None]
