"""The eigensolver and the whitened coordinates against a direct solution."""

from __future__ import annotations

import numpy as np
import pytest

from marquee.llm.whitening import leading_eigenvectors, whiten


@pytest.mark.parametrize("width, count, values", [
    (40, 6, 1 / np.arange(1.0, 41)), (60, 20, np.linspace(1, 2, 60)), (30, 4, np.ones(30)), (3, 32, np.array([3.0, 2, 1])),
    (80, 5, np.r_[2 + 1e-9 * np.arange(5), np.linspace(0, 1, 75)]), (50, 10, np.r_[np.arange(1.0, 7), np.zeros(44)])])
def test_eigenvectors_to_double_precision(width, count, values):
    turn, _ = np.linalg.qr(np.random.default_rng(2).standard_normal((width, width)))
    matrix = (turn * values) @ turn.T
    found, vectors = leading_eigenvectors(lambda x: matrix @ x, width, count, values.sum())
    assert np.abs(found - np.sort(values)[::-1][:count]).max() < 1e-13 * width
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-13 * width
    assert np.abs(vectors.T @ vectors - np.eye(len(found))).max() < 1e-13


def test_whitened_coordinates(spark):
    x = np.random.default_rng(4).standard_normal((500, 12)) * np.arange(1, 13)
    rows = [(i, [float(v) for v in np.float32(r)], "x") for i, r in enumerate(x)]
    odd = [(900, None, "x"), (901, [None] + [1.0] * 11, "x"), (902, [float("nan")] * 12, "x"), (903, [float("inf")] * 12, "x"),
           (904, [1.0], "x"), (905, [], "x"), (None, rows[0][1], "x"), (3, rows[3][1], "x")]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, component string")
    got = whiten(table, 5).toPandas()

    numbers = np.floor(np.array([r[1] for r in rows + odd[-2:]]) * 64).astype(np.int64) + 1_000_000
    n = len(numbers)
    apart = n * numbers - numbers.sum(axis=0)
    values, vectors = np.linalg.eigh((apart / n).T @ (apart / n) / n)
    want = (apart / n) @ vectors[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    assert len(got) == 5 * n and set(got["n"]) == {n} and got["identity_error"].max() < 1e-12
    for k in range(5):
        one = got[got["component"] == k + 1].set_index("vec_id")
        assert one.loc[7, "deviation"] == (apart[7] ** 2).sum() and len(one.loc[3]) == 2
        ours = one.loc[range(4, 500), "whitened"].to_numpy()
        assert min(np.abs(ours - want[4:500, k]).max(), np.abs(ours + want[4:500, k]).max()) < 1e-10
        assert abs(one["explained"].iloc[0] - values[::-1][k] / values.sum()) < 1e-12


def test_without_variance_or_rows(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id bigint, embedding array<double>")
    assert whiten(table).count() == 0
    assert whiten(table.limit(0)).count() == 0
    line = spark.createDataFrame([(1, [1.0, 2.0]), (2, [2.0, 4.0])], "vec_id bigint, embedding array<double>")
    assert sorted(round(r["whitened"], 12) for r in whiten(line).collect()) == [-1.0, 1.0]     # one component only
