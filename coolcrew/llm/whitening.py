"""Whitening of vectors along their principal components.

Spark sums the vectors and their centred products; the covariance is as wide as a vector, however many
rows there are.  Its leading eigenvalues come from a tridiagonal form by bisection on the number of
eigenvalues below a value, their vectors from inverse iteration.  Every row is then projected on them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coolcrew.llm import tokens
from coolcrew.llm.vectors import finite_vectors, matrix
from coolcrew.session import checkpointed

COMPONENTS = 16
CLUSTER = 1e-3  # eigenvalues closer than this share of the largest have nearly parallel iterates
MERGING_TASKS = 32
LEAST = 1e-12  # share of the largest eigenvalue from which on a component counts


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and orthogonal q, so that q.T @ a @ q has only these, by Householder reflections."""
    a, q = a.copy(), np.eye(len(a))
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        if size == 0:
            continue
        v /= size
        a[k + 1 :] -= 2 * np.outer(v, v @ a[k + 1 :])
        a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ v, v)
        q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), q


def count_below(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie below each of ``values``: the negative pivots of its Sturm sequence."""
    tiny = np.finfo(float).tiny
    pivot = diagonal[0] - values
    below = (pivot < 0).astype(int)
    for d, b in zip(diagonal[1:], off, strict=True):
        pivot = d - values - b * b / np.where(np.abs(pivot) < tiny, -tiny, pivot) if b else d - values
        below += pivot < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues of a tridiagonal matrix, falling, each halved in to the last bit."""
    radius = np.abs(np.r_[off, 0]) + np.abs(np.r_[0, off])
    low, high = (np.full(k, v) for v in ((diagonal - radius).min(), (diagonal + radius).max()))
    high = high + np.abs(high) * 1e-12
    rank = len(diagonal) - 1 - np.arange(k)  # eigenvalues below the wanted one
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        above = count_below(diagonal, off, middle) <= rank
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def eigenvectors(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors (columns) of a tridiagonal matrix for falling eigenvalues, by inverse iteration.

    In a cluster of close eigenvalues, each vector is kept orthogonal to those found before.
    """
    whole = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    scale = np.abs(values).max()
    found = np.zeros((len(diagonal), len(values)))
    random = np.random.default_rng(0)
    first = 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > CLUSTER * scale:
            first = k
        near = found[:, first:k]
        # Slightly off the eigenvalue, so that the system has a solution.
        shifted = whole - (value + 2 * np.finfo(float).eps * scale * (k - first + 1)) * np.eye(len(whole))
        x = random.normal(size=len(whole))
        for _ in range(4):
            x = np.linalg.solve(shifted, x / np.linalg.norm(x))
            for _ in range(2):  # a second time for what rounding left
                x /= np.linalg.norm(x)
                x -= near @ (near.T @ x)
        found[:, k] = x / np.linalg.norm(x)
    return found


def principal_components(covariance: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``k`` leading eigenvalues above 0, and their unit eigenvectors as columns."""
    diagonal, off, q = tridiagonal(covariance)
    values = leading_eigenvalues(diagonal, off, min(k, len(diagonal)))
    values = values[values > LEAST * max(values[0], 0)]
    return values, q @ eigenvectors(diagonal, off, values) if len(values) else np.zeros((len(diagonal), 0))


def _total(rows: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``measure(vectors)`` over all rows, which each task adds up for its own ones first."""
    def added(measured: Callable[[np.ndarray], np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                if len(batch):
                    part = measured(matrix(batch.column(0))).ravel()
                    total = part if total is None else total + part
            if total is not None:
                yield pa.RecordBatch.from_arrays([pa.array([total])], names=["total"])

        return run

    found = rows.select("vector").mapInArrow(added(measure), "total array<double>")
    for tasks in (MERGING_TASKS, 1):
        found = found.repartition(tasks).mapInArrow(added(lambda totals: totals.sum(0)), "total array<double>")
    total = found.first()
    return np.array(total["total"] if total else [])


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each row's coordinates along the leading principal components, scaled to variance 1.

    ``vectors``: vec_id, embedding, of whole numbers (quantised embeddings); sums are then exact and don't
    depend on how Spark deals the rows, as long as they stay below 2^53.  Mean and covariance are those of
    the different vectors, each counted once.

    Returns for each row and component (from 1, by falling variance) vec_id, component, n (different
    vectors), deviation (the sum of (n * x - sum of x)^2 over all dimensions, null beyond 64 bits), whitened,
    explained (the component's share of the variance), and identity_error (how far the covariance of the
    whitened vectors is from the identity).  There are fewer components if the vectors span fewer
    dimensions, and none if all are equal.  Rows that :func:`finite_vectors` leaves out take no part; rows
    without an id or with a repeated one are rows like others.
    """
    rows = finite_vectors(vectors, ["vec_id"])
    fit = checkpointed(rows.select("vector").distinct())
    sums = _total(fit, lambda x: np.r_[len(x), x.sum(0)])
    n, sums = int(sums[0]) if len(sums) else 0, sums[1:]
    # Centred at whole numbers near the mean, products and their sums stay exact.
    center = np.rint(sums / max(n, 1))
    products = _total(fit, lambda x: (x - center).T @ (x - center)).reshape(len(sums), len(sums))
    rest = (sums - n * center) / max(n, 1)
    covariance = products / max(n, 1) - np.outer(rest, rest)
    values, axes = principal_components(covariance, components) if n > 1 else (np.zeros(0), np.zeros((len(sums), 0)))
    axes = axes / np.sqrt(values)
    whole = sums.astype(np.int64)

    def project(x: np.ndarray) -> np.ndarray:
        return (n * x.astype(np.int64) - whole) / n @ axes

    k = len(values)
    moments = _total(fit, lambda x: np.vstack([project(x).sum(0), project(x).T @ project(x)])).reshape(-1, k) / n if k else np.zeros((1, 0))
    error = float(np.abs(moments[1:] - np.outer(moments[0], moments[0]) - np.eye(k)).max(initial=0))

    def score(batch: pa.RecordBatch) -> list[pa.Array]:
        x = matrix(batch.column("vector")) if len(batch) else np.zeros((0, len(whole)))
        apart = n * x.astype(np.int64) - whole
        fits = (apart.astype(float) ** 2).sum(1) < 2.0**62
        ends = pa.array(np.arange(0, len(x) * k + 1, k, dtype=np.int32) if k else np.zeros(len(x) + 1, np.int32))
        return [pa.array((apart * apart).sum(1), mask=~fits), pa.ListArray.from_arrays(ends, pa.array(project(x).ravel()))]

    fields = [T.StructField("deviation", T.LongType()), T.StructField("all", T.ArrayType(T.DoubleType()))]
    found = tokens.mapped(rows, ["vec_id"], fields, ["vector"], score).select("vec_id", "deviation", F.posexplode("all").alias("at", "whitened"))
    shares = F.array(*[F.lit(float(v)) for v in values / np.trace(covariance)] if k else [F.lit(0.0)])
    return found.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))
