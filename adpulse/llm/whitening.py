"""Whitening embeddings along their strongest components, found by contour integration."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.store import stored

#: Entries are rounded down to so many steps a unit, then shifted, so sums are exact.
STEPS, SHIFT = 1024, 100_000
_EXACT = pa.decimal128(38, 0)


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues (Householder)."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        if size:
            v /= size
            a[k + 1 :] -= 2 * np.outer(v, v @ a[k + 1 :])
            a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_above(diagonal: np.ndarray, beside: np.ndarray, at: float) -> int:
    """How many eigenvalues are larger than ``at``: the positive pivots of the shifted matrix."""
    tiny = np.finfo("f8").eps * (np.abs(diagonal).max() + np.abs(beside).max(initial=0)) + np.finfo("f8").tiny
    above, pivot = 0, 1.0
    for entry, off in zip(diagonal - at, [0.0, *beside]):
        pivot = entry - off * off / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        above += pivot > 0
    return above


def contour(matrix: np.ndarray, low: float, high: float, expected: int, nodes: int = 16, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """All eigenvalues between ``low`` and ``high``, largest first, and their unit eigenvectors as rows.

    A subspace is filtered by quadrature of shifted solves along a circle
    through both ends, which leaves only the wanted eigenvectors; Rayleigh-Ritz
    takes them out. Repeats until there are ``expected`` exact ones.
    """
    n = len(matrix)
    points, weights = np.polynomial.legendre.leggauss(nodes)
    turns = np.exp(0.5j * np.pi * (points + 1))
    middle, radius = (low + high) / 2, (high - low) / 2
    space = np.random.default_rng(1).standard_normal((n, min(n, expected + expected // 2 + 4)))
    scale = np.abs(matrix).max() * n
    for _ in range(rounds):
        solved = [np.linalg.solve((middle + radius * turn) * np.eye(n) - matrix, space.astype(complex)) * turn for turn in turns]
        filtered = sum(w * s.real for w, s in zip(weights, solved)) * radius / 2
        left, sizes, _ = np.linalg.svd(filtered, full_matrices=False)
        basis = left[:, sizes > sizes[0] * 1e-14]
        values, inner = np.linalg.eigh(basis.T @ matrix @ basis)
        space = basis @ inner
        inside = (values > low) & (values < high)
        found, vectors = values[inside][::-1], space[:, inside][:, ::-1]
        if len(found) == expected and np.abs(matrix @ vectors - vectors * found).max(initial=0) <= 1e-14 * scale:
            break
    if len(found) != expected:
        raise ArithmeticError(f"{expected} eigenvalues lie between {low} and {high}, but {len(found)} were found")
    return found, vectors.T


def strongest(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues above rounding error, and their unit eigenvectors as rows.

    Bisection by pivot signs finds a gap below them. The pivots also tell how
    many eigenvalues lie above the gap, so none can be missed.
    """
    diagonal, beside = tridiagonal(matrix)
    top = np.abs(matrix).sum(axis=1).max()
    noise = top * len(matrix) * np.finfo("f8").eps * 4
    rank = count_above(diagonal, beside, noise) if top else 0
    if not rank:
        return np.zeros(0), np.zeros((0, len(matrix)))
    wanted = min(wanted, rank)

    def value(nth: int) -> float:
        """The nth largest eigenvalue, to a thousandth."""
        low, high = noise, top * 1.01
        while high - low > 1e-3 * high:
            half = (low + high) / 2
            low, high = (half, high) if count_above(diagonal, beside, half) >= nth else (low, half)
        return (low + high) / 2

    last = min(2 * wanted, rank)
    values = [value(i) for i in range(wanted, last + 1)] + ([value(last + 1)] if last < rank else [noise])
    gaps = [(a - b) / a for a, b in zip(values, values[1:])]
    at = int(np.argmax(gaps))
    # Without a clear gap the circle takes in all of them.
    low = (values[at] + values[at + 1]) / 2 if gaps[at] > 5e-3 else noise
    found, vectors = contour(matrix, low, top * 1.01, count_above(diagonal, beside, low))
    return found[:wanted], vectors[:wanted]


class Whitening(NamedTuple):
    """What ``whiten`` needs of the vectors it was fitted on."""

    n: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    trace: float


def steps(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``steps``, the entries as whole numbers, of all usable vectors.

    Left out are vectors that are null, empty or hold null or non-finite
    entries, and those whose length is not the most common one.
    """
    usable = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.select("vec_id", "embedding").where(F.col("embedding").isNotNull() & (F.size("embedding") > 0)).where(usable)
    sizes = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    rows = rows.where(F.size("embedding") == (sizes["size"] if sizes else 0))
    return rows.select("vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS) + SHIFT).alias("steps"))


def _grid(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _fits(*bounds: int) -> type:
    """64-bit numbers where all values up to these bounds fit, else Python's own."""
    return np.int64 if max(bounds) < 2**63 else object


def fit(rows: DataFrame, components: int = 8) -> Whitening:
    """Fit on all ``rows`` of ``steps``; only sums and one matrix of their products reach the driver."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _grid(batch.column(0))
                total = x.astype(_fits(int(np.abs(x).max()) * len(x))).sum(axis=0)
                yield pa.record_batch([np.arange(len(total)), pa.array(total.tolist(), _EXACT), np.full(len(total), len(x))], ["at", "total", "n"])

    found = rows.select("steps").mapInArrow(sums, "at long, total decimal(38,0), n long").groupBy("at").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    found = found.orderBy("at").collect()
    if not found:
        return Whitening(0, [], np.zeros(0), np.zeros((0, 0)), 0.0)
    n, totals = found[0]["n"], [int(r["total"]) for r in found]
    centre = np.array([round(t / n) for t in totals])
    above = np.array([(t - int(c) * n) / n for t, c in zip(totals, centre)])
    row, column = np.triu_indices(len(centre))

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centre), len(centre)))
        for batch in batches:
            if batch.num_rows:
                x = (_grid(batch.column(0)) - centre).astype("f8")
                total += x.T @ x
        yield pa.record_batch([np.arange(len(row)), total[row, column]], ["cell", "total"])

    cells = rows.select("steps").mapInArrow(products, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total")).orderBy("cell").collect()
    covariance = np.zeros((len(centre), len(centre)))
    covariance[row, column] = covariance[column, row] = [r["total"] / n for r in cells]
    covariance -= np.outer(above, above)
    values, vectors = strongest(covariance, components)
    return Whitening(n, totals, values, vectors, float(np.trace(covariance)))


def whiten(rows: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id``, ``deviation`` and ``whitened`` (one entry per component) of ``rows`` of ``steps``.

    ``deviation`` is the exact squared distance of n times the vector from the sums.
    """
    n, totals = model.n, model.sums
    centre = np.array([round(t / n) for t in totals]) if n else np.zeros(0)
    rest = [t - int(c) * n for t, c in zip(totals, centre)]
    scaled = (model.vectors / np.sqrt(model.values)[:, None]).T

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _grid(batch.column(1)) - centre
            kind = _fits(x.shape[1] * (int(np.abs(x).max()) * n + n) ** 2)
            deviation = ((x.astype(kind) * n - np.array(rest, dtype=kind)) ** 2).sum(axis=1)
            whitened = (x.astype("f8") - np.array(rest, dtype="f8") / n) @ scaled
            yield pa.record_batch([
                batch.column(0), pa.array(deviation.tolist(), _EXACT),
                pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype="i4") * scaled.shape[1], whitened.reshape(-1)),
            ], ["vec_id", "deviation", "whitened"])

    return rows.select(F.col("vec_id").cast("long"), "steps").mapInArrow(project, "vec_id long, deviation decimal(38,0), whitened array<double>")


def whitened_components(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Whiten ``vectors`` (``vec_id``, ``embedding``) along their strongest components.

    Returns one row per usable vector and component: ``vec_id``, ``component``
    (from 1, by falling variance), ``n`` (vectors fitted on: all usable ones),
    ``deviation``, ``whitened``, ``explained`` (the component's share of all
    variance) and ``identity_error``, how far the covariance of all whitened
    values is from the identity at most.

    Unusable vectors (see ``steps``) have no rows. Components without variance
    are left out, so vectors that are all equal, or an empty table, give no
    rows. Rows with null or repeated ids are vectors of their own.
    """
    rows = stored(steps(vectors), "vector-steps")
    model = fit(rows, components)
    found = stored(whiten(rows, model), "whitened-vectors")
    k = len(model.values)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    spread = found.agg(*[F.covar_pop(F.get("whitened", F.lit(i)), F.get("whitened", F.lit(j))).alias(f"c{i}_{j}") for i, j in pairs] or [F.lit(0.0)]).first()
    error = max((abs(c - (i == j)) for (i, j), c in zip(pairs, spread)), default=0.0)
    explained = F.array(*[F.lit(float(v / model.trace)) for v in model.values]).cast("array<double>")
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(float(error)).alias("identity_error"),
    )
