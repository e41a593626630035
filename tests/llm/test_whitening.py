"""Whitening against a full eigendecomposition. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from adpulse.llm import whitening

COLUMNS = "vec_id long, embedding array<float>, component string"


@pytest.mark.parametrize("values", [
    np.arange(1, 31.0), [5.0] * 20, [9.0] * 3 + [1.0] * 30, [1e6, 1e3, 1, 1e-3, 1e-4, 1e-5, 0, 0], [7.0], [3.0, 3 + 1e-9, 1.0],
    1 + 1e-6 * np.arange(40),
])
def test_contour_finds_the_strongest(values):
    rng = np.random.default_rng(3)
    turn = np.linalg.qr(rng.standard_normal((len(values), len(values))))[0]
    matrix = (turn * np.asarray(values)) @ turn.T
    matrix = (matrix + matrix.T) / 2
    want = np.sort(np.linalg.eigvalsh(matrix))[::-1]
    found, vectors = whitening.strongest(matrix, 8)
    assert len(found) == min(8, (want > 1e-10).sum())
    assert np.allclose(found, want[: len(found)], rtol=1e-9, atol=1e-14 * want[0] * len(want))
    assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-10)
    assert np.allclose(matrix @ vectors.T, vectors.T * found, atol=1e-12 * want[0] * len(want))


def test_counts_by_pivots():
    matrix = np.diag([1.0, 2, 2, 5])
    at = whitening.tridiagonal(matrix)
    assert [whitening.count_above(*at, x) for x in (0, 1.5, 3, 6)] == [4, 3, 1, 0]


def test_whitened_vectors(spark):
    rng = np.random.default_rng(5)
    data = (rng.standard_normal((300, 12)) @ rng.standard_normal((12, 12)) * 0.3 + 0.5).astype("f4")
    rows = [(i, v.tolist(), "clashes") for i, v in enumerate(data)]
    rows += [(7, rows[7][1], None), (None, rows[8][1], None)]
    odd = [(900, None, ""), (901, [], ""), (902, [None] * 12, ""), (903, [float("nan")] * 12, ""), (904, [float("inf")] * 12, ""), (905, [1.0], "")]
    got = whitening.whitened_components(spark.createDataFrame(rows + odd, COLUMNS)).collect()
    x = np.floor(np.array([r[1] for r in rows], dtype="f8") * 1024) + 100000
    n, sums = len(x), x.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(got) == n * 8 and {r["n"] for r in got} == {n}
    assert got[0]["identity_error"] < 1e-9
    by_id = {(r["vec_id"], r["component"]): r for r in got}
    for i in (0, 7, 299, None):
        row = 8 if i is None else i
        assert int(by_id[i, 1]["deviation"]) == sum(int(n * a - s) ** 2 for a, s in zip(x[row], sums))
        for c in range(1, 9):
            want = (x[row] - sums / n) @ vectors[:, -c] / np.sqrt(values[-c])
            assert abs(by_id[i, c]["whitened"]) == pytest.approx(abs(want), abs=1e-8)
            assert by_id[i, c]["explained"] == pytest.approx(values[-c] / values.sum(), rel=1e-9)


def test_vectors_without_variance(spark):
    same = [(i, [0.5, -2.0], "") for i in range(4)]
    assert whitening.whitened_components(spark.createDataFrame(same, COLUMNS)).collect() == []
    assert whitening.whitened_components(spark.createDataFrame([], COLUMNS)).collect() == []
    line = [(i, [i / 4, -2.0], "") for i in range(4)]
    assert {r["component"] for r in whitening.whitened_components(spark.createDataFrame(line, COLUMNS)).collect()} == {1}


def test_large_entries_stay_exact(spark):
    rows = [(i, [3e9 * i, 1.0], "") for i in range(3)]
    got = whitening.whitened_components(spark.createDataFrame(rows, COLUMNS)).collect()
    x = [int(np.float32(3e9 * i)) * 1024 + 100000 for i in range(3)]
    assert {int(r["deviation"]) for r in got} == {(3 * v - sum(x)) ** 2 for v in x}
