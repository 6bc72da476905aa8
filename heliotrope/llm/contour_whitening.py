"""Whitening of vectors by the leading eigenvectors of their covariance, found with contour integrals.

The covariance is added up over all vectors; its size depends on their length alone.
Inertia counts, how many eigenvalues lie above a number, cut the upper end of the
spectrum into intervals with a few eigenvalues each.  For each interval, a task
integrates the resolvent of the covariance around it: solves with complex shifts
filter a random subspace down to the interval's eigenvectors, and the Rayleigh-Ritz
method extracts them.  The inertia counts tell whether any is missing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliotrope.session import run_dir, write_table

MOST_LENGTH = 4096  # of a vector; a covariance of that length takes 128 MB
EIGENVALUES = 8  # in an interval, about
QUADRATURE = 8  # points on the upper half of a contour
MAX_ROUNDS = 60
_SHIFTS = 64
_MOST_RATIO = 16  # of eigenvalues in an interval


def _matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return np.asarray(batch[column].flatten()).reshape(batch.num_rows, -1)


def _products(center: np.ndarray, column: str):
    """Sums over a partition of centred products, a row for each dimension."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(center), len(center)))
        for batch in batches:
            for lo in range(0, batch.num_rows, 4096):
                x = (_matrix(batch.slice(lo, 4096), column) - center).astype(np.float64)
                total += x.T @ x
        at = np.repeat(np.arange(len(center)), len(center))
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(np.tile(np.arange(len(center)), len(center))), pa.array(total.ravel())],
                                         names=["i", "j", "v"])
    return run


def covariance(vectors: DataFrame, column: str, n: int, sums: list) -> np.ndarray:
    """Covariance with divisor ``n`` of the arrays in ``column``, whose sums by dimension are ``sums``.

    Values are centred before they are multiplied, by the whole number next to their mean, so products of whole
    numbers add up without rounding in any order; what is left of the mean is then taken off."""
    near = np.array([round(s / n) for s in sums])
    rest = np.array([float(s - int(c) * n) / n for s, c in zip(sums, near)])
    parts = vectors.select(column).mapInArrow(_products(near, column), "i long, j long, v double").groupBy("i", "j").agg(F.sum("v").alias("v"))
    out = np.zeros((len(near), len(near)))
    for batch in parts.toArrow().to_batches():
        out[batch["i"].to_numpy(), batch["j"].to_numpy()] = batch["v"].to_numpy()
    return out / n - np.outer(rest, rest)


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and side diagonal of a tridiagonal matrix with the same eigenvalues, by Householder reflections."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        length = np.linalg.norm(v)
        if length == 0:
            continue
        v[0] += np.copysign(length, v[0])
        v /= np.linalg.norm(v)
        a[k + 1:, :] -= 2 * np.outer(v, v @ a[k + 1:, :])
        a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_above(diagonal: np.ndarray, side: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """For each shift, how many eigenvalues lie above it: the positive pivots of the matrix minus the shift."""
    tiny = np.finfo(float).eps * (np.abs(diagonal).max() + 1e-300)
    pivot = diagonal[0] - shifts
    above = (pivot > 0).astype(int)
    for d, s in zip(diagonal[1:], side):
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        pivot = d - shifts - s * s / pivot
        above += pivot > 0
    return above


def cut_spectrum(matrix: np.ndarray, wanted: int, each: int = EIGENVALUES) -> list[tuple[float, float, int]]:
    """Intervals (low, high, eigenvalues in it) from the top that hold the ``wanted`` greatest eigenvalues above rounding errors.

    Ends lie in gaps of the spectrum.  Eigenvalues that can't be told apart stay in one interval."""
    diagonal, side = tridiagonal(matrix)
    reach = np.abs(np.r_[side, 0]) + np.abs(np.r_[0, side])
    top = float((diagonal + reach).max())
    floor = top * len(matrix) * 4 * np.finfo(float).eps
    if top <= 0:
        return []
    wanted = min(wanted, int(count_above(diagonal, side, np.array([floor]))[0]))

    def locate(rank: int) -> tuple[float, float]:
        """Bounds of the rank-th greatest eigenvalue."""
        low, high = 0.0, top * 1.01
        for _ in range(10):
            shifts = np.linspace(low, high, _SHIFTS)
            under = int((count_above(diagonal, side, shifts) >= rank).sum())
            low, high = shifts[max(0, under - 1)], shifts[min(_SHIFTS - 1, under)]
        return low, high

    intervals, edge, held = [], top * 1.01, 0
    while held < wanted:
        first = locate(held + 1)
        # Contours tell eigenvalues apart only if these are of similar size.
        similar = int(count_above(diagonal, side, np.array([first[0] / _MOST_RATIO]))[0])
        last = max(held + 1, min(held + each, wanted, similar))
        above, below = locate(last)[0], locate(last + 1)[1]
        cut = max((above + below) / 2, above / 2) if below < above else above * (1 - 1e-9) - floor
        count = int(count_above(diagonal, side, np.array([cut]))[0])
        intervals.append((float(cut), float(min(edge, first[1] * 1.5)), count - held))
        edge, held = cut, count
    return intervals


def eigenpairs(matrix: np.ndarray, low: float, high: float, count: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues of ``matrix`` from ``low`` to ``high``, falling, and their vectors as columns.

    Fails if the filtered subspace doesn't come to hold exactly that many."""
    size = len(matrix)
    basis = np.random.default_rng(seed).standard_normal((size, min(size, 2 * count + 4)))
    nodes, weights = np.polynomial.legendre.leggauss(QUADRATURE)
    angles = np.pi / 2 * (1 - nodes)
    middle, radius = (low + high) / 2, (high - low) / 2
    scale, best = np.abs(matrix).sum(1).max(), np.inf
    for _ in range(MAX_ROUNDS):
        filtered = np.zeros_like(basis)
        for angle, weight in zip(angles, weights):
            turn = np.exp(1j * angle)
            solved = np.linalg.solve((middle + radius * turn) * np.eye(size) - matrix, basis)
            filtered += weight / 2 * radius * (turn * solved).real
        basis, _ = np.linalg.qr(filtered)
        values, inner = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ inner
        inside = (values > low) & (values < high)
        error = np.linalg.norm(matrix @ basis[:, inside] - basis[:, inside] * values[inside], axis=0).max(initial=0)
        if inside.sum() == count and (error < 4 * np.finfo(float).eps * scale or best / 2 < error < 1e-12 * scale):
            return values[inside][::-1], basis[:, inside][:, ::-1]
        best = min(best, error) if inside.sum() == count else np.inf
    raise ArithmeticError(f"{int(inside.sum())} of {count} eigenvalues found between {low} and {high}")


def leading_components(spark: SparkSession, matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` greatest eigenvalues above rounding errors, falling, and unit eigenvectors as columns; a task for each interval."""
    intervals = cut_spectrum(matrix, most)
    if not intervals:
        return np.zeros(0), np.zeros((len(matrix), 0))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one in batch.to_pylist():
                values, vectors = eigenpairs(matrix, one["low"], one["high"], one["count"])
                yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(list(vectors.T), pa.list_(pa.float64()))], names=["value", "vector"])

    rows = spark.createDataFrame(intervals, "low double, high double, count long").repartition(len(intervals), "low")
    found = sorted(rows.mapInArrow(solve, "value double, vector array<double>").collect(), key=lambda r: -r.value)[:most]
    return np.array([r.value for r in found]), np.array([r.vector for r in found]).T


def _whitened(column: str, n: int, sums: list, factors: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near = np.array([round(s / n) for s in sums])
        rest = np.array([float(s - int(c) * n) / n for s, c in zip(sums, near)])
        for batch in batches:
            x = _matrix(batch, column)
            out = ((x - near).astype(np.float64) - rest) @ factors
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(list(out), pa.list_(pa.float64()))], names=["row", "whitened"])
    return run


def whiten(rows: DataFrame, column: str, components: int) -> tuple[DataFrame, dict]:
    """``rows`` with ``whitened``, the values of their leading ``components``, each of variance 1 and free of the others.

    ``column`` is an array of whole numbers (long) or doubles, all of one length.  Rows in which it is null or empty or
    has a null, NaN or infinite entry are left out.  There are fewer components where the vectors vary in fewer
    directions.  Repeated rows count as often as they occur, a column ``whitened`` is replaced, and an empty table
    gives an empty one.

    Also returns the fit: ``n``, ``sums`` by dimension, ``eigenvalues``, ``vectors``, ``trace`` of the covariance and
    ``identity_error``, the greatest difference between the covariance of the whitened values and the identity.
    """
    spark, folder = rows.sparkSession, run_dir(rows.sparkSession, "whitening")
    names = [c for c in rows.columns if c != "whitened"]
    vector = F.col(f"`{column}`")
    whole = dict(rows.dtypes)[column] == "array<bigint>"
    sound = (F.size(vector) > 0) & ~F.exists(vector, lambda x: x.isNull() | (F.lit(False) if whole else F.isnan(x) | (F.abs(x) == float("inf"))))
    kept = write_table(rows.filter(vector.isNotNull()).filter(sound).select(
        F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), vector.alias("vector")), f"{folder}/vectors")
    length, longest, n = kept.agg(F.min(F.size("vector")), F.max(F.size("vector")), F.count("*")).first()
    if length != longest or (length or 0) > MOST_LENGTH:
        raise ValueError(f"vectors must have one length of at most {MOST_LENGTH}, not {length} to {longest}")
    total = "decimal(38,0)" if whole else "double"
    sums = [r.s for r in kept.select(F.posexplode("vector").alias("i", "x")).groupBy("i").agg(
        F.sum(F.col("x").cast(total)).alias("s")).orderBy("i").collect()]
    sums = [int(s) for s in sums] if whole else sums
    fit = {"n": n, "sums": sums, "eigenvalues": np.zeros(0), "vectors": np.zeros((len(sums), 0)), "trace": 0.0, "identity_error": 0.0}
    factors = fit["vectors"]
    if n:
        matrix = covariance(kept, "vector", n, sums)
        values, vectors = leading_components(spark, matrix, components)
        fit |= {"eigenvalues": values, "vectors": vectors, "trace": float(np.trace(matrix))}
        factors = vectors / np.sqrt(values)
    shape = kept.select("row", F.array().cast("array<double>").alias("whitened")).schema
    white = write_table(kept.mapInArrow(_whitened("vector", n, sums, factors), shape), f"{folder}/whitened")
    if len(fit["eigenvalues"]):
        means = white.select(F.posexplode("whitened").alias("i", "x")).groupBy("i").agg(F.sum("x").alias("s")).orderBy("i").collect()
        spread = covariance(white, "whitened", n, [r.s for r in means])
        fit["identity_error"] = float(np.abs(spread - np.eye(len(spread))).max())
    return white.select(*[F.col("row")[c].alias(c) for c in names], "whitened"), fit
