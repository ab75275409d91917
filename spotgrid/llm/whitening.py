"""Whitening of embeddings: projected on their leading principal components, each with variance 1.

The vectors are read in two passes, first for their sums and then for the centred covariance. A task
adds up its vectors into one small matrix, and the rows of these matrices are added up by key. Only
the covariance of a few thousand dimensions at most reaches the driver. There its leading eigenvectors are found
without computing the others: Householder reflections make the matrix tridiagonal, bisection on Sturm
counts encloses the leading eigenvalues, and inverse iteration gives their vectors, which are made
orthogonal among eigenvalues that lie close together. The components then go to all tasks, which
project the vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.scratch import stored
from .vectors import finite_vectors, matrix, of_length

#: Components are whole numbers: ``SCALE`` times the component, rounded down, plus ``SHIFT``.
SCALE, SHIFT = 1024, 100_000

_EPS = np.finfo(float).eps


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and reflectors of a tridiagonal matrix similar to the symmetric ``a``."""
    a = a.copy()
    reflectors = []
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length > 0:
            v /= length
            rest = a[k + 1 :, k + 1 :]
            p = rest @ v
            p -= (v @ p) * v
            rest -= 2 * (np.outer(v, p) + np.outer(p, v))
            a[k + 1, k] -= 2 * v[0] * (v @ a[k + 1 :, k])
        reflectors.append(v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflectors


def larger_eigenvalues(diagonal: np.ndarray, off: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix exceed each value of ``at``, by the signs of a Sturm sequence."""
    tiny = _EPS * max(np.abs(diagonal).max(), np.abs(off).max(initial=0), np.finfo(float).tiny / _EPS)
    count, q = np.zeros(len(at), int), np.ones(len(at))
    for d, e in zip(diagonal, np.concatenate([[0.0], off]), strict=True):
        q = d - at - e * e / q
        q = np.where(np.abs(q) < tiny, -tiny, q)
        count += q > 0
    return count


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues, falling, by bisection of all of them at once."""
    reach = np.abs(np.concatenate([[0.0], off])) + np.abs(np.concatenate([off, [0.0]]))
    low, high = np.full(k, (diagonal - reach).min()), np.full(k, (diagonal + reach).max())
    rank = np.arange(1, k + 1)
    for _ in range(200):
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            break
        above = larger_eigenvalues(diagonal, off, middle) >= rank
        low, high = np.where(above, middle, low), np.where(above, high, middle)
    return (low + high) / 2


def _solve(diagonal: np.ndarray, off: np.ndarray, value: float, right: np.ndarray, tiny: float) -> np.ndarray:
    """Solves the tridiagonal system shifted by ``value``, by elimination with row exchanges."""
    n = len(diagonal)
    main, upper, second = diagonal - value, np.append(off, 0.0), np.zeros(n)
    x = right.copy()
    for i in range(n - 1):
        below = off[i]
        if abs(below) > abs(main[i]):
            factor = main[i] / below
            main[i], upper[i], second[i], main[i + 1], upper[i + 1] = (
                below, main[i + 1], upper[i + 1], upper[i] - factor * main[i + 1], -factor * upper[i + 1],
            )
            x[i], x[i + 1] = x[i + 1], x[i] - factor * x[i + 1]
        else:
            main[i] = main[i] if abs(main[i]) > tiny else tiny
            factor = below / main[i]
            main[i + 1] -= factor * upper[i]
            x[i + 1] -= factor * x[i]
    main[-1] = main[-1] if abs(main[-1]) > tiny else tiny
    for i in range(n - 1, -1, -1):
        if i + 1 < n:
            x[i] -= upper[i] * x[i + 1]
        if i + 2 < n:
            x[i] -= second[i] * x[i + 2]
        x[i] /= main[i]
    return x


def leading_eigenvectors(a: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as rows."""
    diagonal, off, reflectors = tridiagonal(a)
    values = leading_eigenvalues(diagonal, off, k)
    norm = max(np.abs(diagonal).max(), np.abs(off).max(initial=0))
    draw = np.random.default_rng(5)
    vectors = np.zeros((k, len(a)))
    first = 0  # of the eigenvalues close to the present one
    for i, value in enumerate(values):
        if i and values[i - 1] - value > 1e-3 * norm:
            first = i
        x = draw.standard_normal(len(a))
        for _ in range(5):
            # Equal eigenvalues are moved apart a little, so that the systems differ.
            x = _solve(diagonal, off, value - (i - first) * 4 * _EPS * norm, x / np.linalg.norm(x), _EPS * norm)
            x /= np.abs(x).max()
            for _ in range(2):
                x -= vectors[first:i].T @ (vectors[first:i] @ x)
        vectors[i] = x / np.linalg.norm(x)
    for at in range(len(reflectors) - 1, -1, -1):
        v = reflectors[at]
        vectors[:, at + 1 :] -= 2 * np.outer(vectors[:, at + 1 :] @ v, v)
    return values, vectors


def _summed(rows: DataFrame, of_batch: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray | None:
    """The sum of the matrices that ``of_batch`` makes of all batches of ``rows``; none without rows."""

    def by_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = of_batch(batch)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"line": pa.array(range(len(total)), pa.int32()), "sums": list(total)})

    def by_line(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for line, sums in zip(batch.column("line").to_pylist(), matrix(batch.column("sums")), strict=True):
                total[line] = total[line] + sums if line in total else sums
        yield pa.RecordBatch.from_pydict({"line": pa.array(total.keys(), pa.int32()), "sums": pa.array(total.values(), pa.list_(pa.float64()))})

    lines = rows.mapInArrow(by_task, "line int, sums array<double>").repartition("line").mapInArrow(by_line, "line int, sums array<double>")
    found = [row.sums for row in sorted(lines.collect())]  # as many rows as the matrix has
    return np.array(found) if found else None


class Whitening(NamedTuple):
    """``n`` vectors were fitted, with these sums; component ``i`` has ``values[i]`` of the variance ``trace``."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    components: np.ndarray
    trace: float


def _whole(vectors: pa.Array) -> np.ndarray:
    return np.floor(SCALE * matrix(vectors)) + SHIFT


def fit(embeddings: DataFrame, k: int = 8) -> Whitening | None:
    """The ``k`` leading principal components of finite vectors of one length.

    There are fewer if the vectors lie in a smaller space, and none if all are equal. Without
    vectors there is nothing to fit.
    """
    vectors = embeddings.select("embedding")

    def count_and_sums(batch: pa.RecordBatch) -> np.ndarray:
        return np.append(_whole(batch.column(0)).sum(axis=0), batch.num_rows)[None, :]

    total = _summed(vectors, count_and_sums)
    if total is None:
        return None
    n, sums = int(total[0, -1]), total[0, :-1]

    def scatter(batch: pa.RecordBatch) -> np.ndarray:
        centred = _whole(batch.column(0)) - sums / n
        return centred.T @ centred

    covariance = _summed(vectors, scatter) / n
    if not covariance.any():
        return Whitening(n, sums, np.zeros(0), np.zeros((0, len(sums))), 0.0)
    values, components = leading_eigenvectors(covariance, min(k, len(covariance)))
    real = values > len(covariance) * _EPS * max(values[0], SHIFT * _EPS)
    return Whitening(n, sums, values[real], components[real], float(np.trace(covariance)))


def whiten(embeddings: DataFrame, fitted: Whitening) -> DataFrame:
    """``vec_id``, ``deviation`` and ``whitened``, an array with one number for each component.

    ``deviation`` is the exact squared distance of ``n`` times the vector from the sums, or null if it
    exceeds 64 bits.
    """
    n, sums = fitted.n, fitted.sums
    weights = fitted.components.T / np.sqrt(fitted.values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _whole(batch.column("embedding"))
            apart = n * x.astype(np.int64) - sums.astype(np.int64)
            fits = ((n * x - sums) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            yield pa.RecordBatch.from_pydict(
                {
                    "vec_id": batch.column("vec_id"),
                    "deviation": pa.array((apart * apart).sum(axis=1), mask=~fits),  # exact modulo 2^64
                    "whitened": pa.array(list((x - sums / n) @ weights), pa.list_(pa.float64())),
                }
            )

    rows = embeddings.select(F.col("vec_id").cast("long"), "embedding")
    return rows.mapInArrow(project, "vec_id long, deviation long, whitened array<double>")


def identity_error(whitened: DataFrame) -> float:
    """The largest absolute entry of the covariance of ``whitened`` minus the identity."""
    rows = whitened.select("whitened")
    total = _summed(rows, lambda batch: np.append(matrix(batch.column(0)).sum(axis=0), batch.num_rows)[None, :])
    n, sums = total[0, -1], total[0, :-1]

    def scatter(batch: pa.RecordBatch) -> np.ndarray:
        centred = matrix(batch.column(0)) - sums / n
        return centred.T @ centred

    return float(np.abs(_summed(rows, scatter) / n - np.eye(len(sums))).max())


RESULT = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)


def whitened_components(embeddings: DataFrame, k: int = 8) -> DataFrame:
    """One row for each usable vector and each of ``k`` components, with how well the whitening fits.

    Null, empty and non-finite vectors are left out, and vectors of another length than most (the
    longest of equally frequent ones). Rows that repeat an id stay. If all vectors are equal, no
    component has a variance and the result is empty, as it is without vectors.
    """
    spark = embeddings.sparkSession
    usable = finite_vectors(embeddings.select("vec_id", "embedding"))
    length = usable.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    fitted = fit(of_length(usable, length["length"]), k) if length else None
    if fitted is None or not len(fitted.values):
        return spark.createDataFrame([], RESULT)
    projected = stored(whiten(of_length(usable, length["length"]), fitted), "whitened")
    error = identity_error(projected)
    explained = F.lit((fitted.values / fitted.trace).tolist())
    return projected.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(fitted.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The embeddings on their eight leading components, each with variance 1."""
    return whitened_components(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
