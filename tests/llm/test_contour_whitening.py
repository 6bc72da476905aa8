import numpy as np
import pytest
from pyspark.sql import functions as F

from heliotrope.llm import contour_whitening as cw


@pytest.mark.parametrize("values", [
    np.r_[np.arange(1, 41.0)], np.r_[np.full(12, 7.0), np.full(12, 7.0 + 1e-9), np.arange(16) / 5], np.r_[1e6, 1e3, np.ones(10), np.zeros(28)]])
def test_intervals_hold_all_eigenpairs(values):
    size = len(values)
    turn, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((size, size)))
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = [], []
    for low, high, count in cw.cut_spectrum(matrix, 20):
        some, columns = cw.eigenpairs(matrix, low, high, count)
        found += list(some)
        vectors.append(columns)
    vectors = np.hstack(vectors)
    right = np.sort(values)[::-1][:len(found)]
    assert len(found) >= min(20, (values > 1e-9).sum()) and np.allclose(found, right, rtol=1e-12, atol=1e-12 * values.max())
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12 * values.max()


def table(spark, vectors, extra=()):
    rows = [(i, v, "w") for i, v in enumerate([*vectors, *extra])]
    return spark.createDataFrame(rows, "vec_id long, x array<double>, vector string")


def test_whitened_values_equal_a_dense_solution(spark):
    r = np.random.default_rng(2)
    data = r.standard_normal((400, 12)) @ r.standard_normal((12, 12)) + 1e5
    data[:50] = data[0]  # repeated rows
    extra = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] * 12]
    out, fit = cw.whiten(table(spark, data.tolist(), extra), "x", 5)
    assert out.columns == ["vec_id", "x", "vector", "whitened"]
    rows = sorted(out.collect(), key=lambda row: row.vec_id)
    assert [row.vec_id for row in rows] == list(range(400)) and fit["n"] == 400
    centred = data - data.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 400)
    right = (centred @ vectors / np.sqrt(values))[:, ::-1][:, :5]
    found = np.array([row.whitened for row in rows])
    found *= np.sign((found * right).sum(0))
    assert np.allclose(found, right, atol=1e-6) and fit["identity_error"] < 1e-8
    assert np.allclose(fit["eigenvalues"], values[::-1][:5], rtol=1e-9)


def test_few_directions(spark):
    out, fit = cw.whiten(table(spark, [[1.0, 2.0, 3.0], [1.0, 4.0, 3.0]]), "x", 3)
    assert [len(row.whitened) for row in out.collect()] == [1, 1] and fit["identity_error"] < 1e-9
    out, fit = cw.whiten(table(spark, [[1.0, 2.0]] * 3), "x", 3)
    assert [row.whitened for row in out.collect()] == [[], [], []]


def test_empty_table(spark):
    out, fit = cw.whiten(table(spark, []), "x", 3)
    assert out.count() == 0 and fit["n"] == 0


def test_vectors_of_two_lengths_fail(spark):
    with pytest.raises(ValueError):
        cw.whiten(table(spark, [[1.0], [1.0, 2.0]]), "x", 3)
