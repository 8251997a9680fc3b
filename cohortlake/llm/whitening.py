"""Whiten embeddings: uncorrelated components of equal variance, strongest first.

Vectors hold whole numbers (see ``quantise``), so their sums are exact at any
size. Three scans of the vectors give the sums, the centred covariance and,
as a check, the covariance of the whitened result. Tasks add up their own
vectors; only matrices of one number per pair of dimensions are merged.

The leading eigenvectors come from the covariance in three steps: Householder
reflections make it tridiagonal, bisection on counts of sign changes finds the
eigenvalues, and inverse iteration finds a vector for each, kept orthogonal to
those of nearly equal eigenvalues.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.llm.staging import without

STEPS, SHIFT = 1024, 100_000
# Entries beyond this are no exact whole numbers as doubles.
LARGEST = 2.0**52
# Eigenvalues closer than this share of the matrix norm count as one cluster.
CLUSTER = 1e-3
EPS = np.finfo(float).eps


def quantise(vector: Column, steps: int = STEPS, shift: int = SHIFT) -> Column:
    """Each entry c as the whole number floor(steps * c) + shift.

    NULL for vectors that are null or hold null, non-finite or, after scaling,
    inexact entries.
    """
    scaled = F.transform(vector, lambda c: c.cast("double") * steps)
    usable = F.forall(scaled, lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)) & ~F.isnan(c))
    return F.when(usable, F.transform(scaled, lambda c: F.floor(c) + F.lit(shift).cast("long")))


@dataclass(frozen=True)
class Whitener:
    """Number and sums of the fitted vectors, components as rows, and their eigenvalues."""

    n: int
    sums: tuple[int, ...]
    components: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray
    identity_error: float | None = None

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Whole-number vectors less the mean, without rounding the large part."""
        near = np.array([(2 * s + self.n) // (2 * self.n) for s in self.sums])
        rest = np.array([(s - int(m) * self.n) / self.n for s, m in zip(self.sums, near)])
        return (x - near) - rest

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components.T / np.sqrt(self.eigenvalues)

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Exact sums of (n*x - S)^2, None where they leave 64 bits."""
        size = ((self.centred(x) * self.n)**2).sum(axis=1)
        fits = size < 2.0**62
        near = np.array([(2 * s + self.n) // (2 * self.n) for s in self.sums])
        rest = np.array([s - int(m) * self.n for s, m in zip(self.sums, near)])
        apart = np.where(fits[:, None], x - near, 0) * self.n - rest
        return [v if ok else None for v, ok in zip((apart**2).sum(axis=1).tolist(), fits.tolist())]


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and reflections that turn a symmetric matrix tridiagonal."""
    a, reflections = a.copy(), []
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        length = np.sqrt(v @ v)
        v[0] += np.copysign(length, v[0])
        size = np.sqrt(v @ v)
        v = v / size if size else v
        reflections.append(v)
        p = a[k + 1:, k + 1:] @ v
        w = p - (v @ p) * v
        a[k + 1:, k + 1:] -= 2 * (np.outer(v, w) + np.outer(w, v))
        a[k + 1, k] -= 2 * v[0] * (v @ a[k + 1:, k])
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflections


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues of a tridiagonal matrix, largest first.

    The signs in the Sturm sequence at a point tell how many eigenvalues lie
    below it; halving intervals by that count narrows all ``k`` at once.
    """
    n = len(diagonal)
    radius = np.abs(np.append(off, 0)) + np.abs(np.append(0, off))
    low = np.full(k, (diagonal - radius).min())
    high = np.full(k, (diagonal + radius).max())
    scale = max(abs(low[0]), abs(high[0]), np.finfo(float).tiny)
    wanted = n - 1 - np.arange(k)
    tiny = max(EPS**2 * scale, np.finfo(float).tiny)
    for _ in range(120):
        middle = (low + high) / 2
        q, below = np.full(k, np.inf), np.zeros(k, int)
        for d, e in zip(diagonal, np.append(0, off)):
            q = d - middle - e * e / q
            q = np.where(np.abs(q) < tiny, -tiny, q)
            below += q < 0
        up = below <= wanted
        low, high = np.where(up, middle, low), np.where(up, high, middle)
        if (high - low <= 2 * EPS * np.maximum(np.abs(low), np.abs(high))).all():
            break
    return (low + high) / 2


def leading_components(covariance: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues and their unit eigenvectors as rows."""
    diagonal, off, reflections = tridiagonal(covariance)
    values = leading_eigenvalues(diagonal, off, k)
    matrix = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    norm = max(np.abs(matrix).sum(axis=1).max(), np.finfo(float).tiny)
    start = np.random.default_rng(0)
    vectors: list[np.ndarray] = []
    for at, value in enumerate(values):
        cluster = at
        while cluster and values[cluster - 1] - values[cluster] < CLUSTER * norm:
            cluster -= 1
        shifted = matrix - (value + (at - cluster + 1) * 2 * EPS * norm) * np.eye(len(matrix))
        vector = start.normal(size=len(matrix))
        for _ in range(5):
            vector = np.linalg.solve(shifted, vector / np.linalg.norm(vector))
            for _ in range(2):
                for other in vectors[cluster:at]:
                    vector = vector - (other @ vector) * other
            vector = vector / np.linalg.norm(vector)
        vectors.append(vector)
    rows = np.array(vectors)
    for k, v in reversed(list(enumerate(reflections))):
        rows[:, k + 1:] -= 2 * np.outer(rows[:, k + 1:] @ v, v)
    return values, rows


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        if len(batch):
            part = _matrix(batch.column(0)).sum(axis=0)
            total = part if total is None else total + part
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], ["i", "s"])


def _products(shared, whitened: bool):
    """Sums of products of centred (or whitened) entries, one row of the matrix at a time."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, total = shared.value, 0.0
        for batch in batches:
            if len(batch):
                x = _matrix(batch.column(0))
                y = model.whiten(x) if whitened else model.centred(x)
                total = total + y.T @ y
        if isinstance(total, np.ndarray):
            yield _rows(dict(enumerate(total)))
    return run


def _rows(rows: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(rows), pa.int32()), pa.array([r.tobytes() for r in rows.values()])],
                                      ["i", "row"])


def _add_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for i, row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            total[i] = total.get(i, 0.0) + np.frombuffer(row)
    if total:
        yield _rows(total)


def _covariance(x: DataFrame, model: Whitener, whitened: bool = False) -> np.ndarray:
    shared = x.sparkSession.sparkContext.broadcast(model)
    parts = x.mapInArrow(_products(shared, whitened), "i int, row binary")
    rows = parts.repartition("i").mapInArrow(_add_rows, "i int, row binary").collect()
    return np.array([np.frombuffer(r.row) for r in sorted(rows, key=lambda r: r.i)]) / model.n


def fit(vectors: DataFrame, vector_col: str = "x", k: int = 8) -> Whitener | None:
    """Learn the ``k`` leading components of all whole-number vectors; None without any.

    All non-null vectors must have one length. Directions without variance
    are no components, so there may be fewer than ``k``. The driver holds one
    matrix of one number per pair of dimensions.
    """
    x = vectors.select(F.col(vector_col).alias("x")).where(F.size("x") > 0)
    n = x.count()
    if not n:
        return None
    sums = x.mapInArrow(_sums, "i int, s long").groupBy("i").agg(F.sum("s").alias("s")).orderBy("i").collect()
    model = Whitener(n, tuple(r.s for r in sums), np.zeros((0, len(sums))), np.zeros(0), np.zeros(0))
    covariance = _covariance(x, model)
    covariance = (covariance + covariance.T) / 2
    trace = float(np.trace(covariance))
    values, rows = leading_components(covariance, min(k, len(sums)))
    real = values > max(trace, 0) * len(sums) * EPS
    model = replace(model, components=rows[real], eigenvalues=values[real], explained=values[real] / (trace or 1.0))
    if not real.any():
        return replace(model, identity_error=0.0)
    error = np.abs(_covariance(x, model, whitened=True) - np.eye(real.sum())).max()
    return replace(model, identity_error=float(error))


def _project(shared):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            if len(batch):
                x = _matrix(batch.column(1))
                done = model.whiten(x)
                ends = np.arange(len(x) + 1, dtype=np.int32) * done.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(model.deviations(x), pa.int64()),
                     pa.ListArray.from_arrays(ends, done.reshape(-1))], ["row", "deviation", "whitened"])
    return run


def whiten(vectors: DataFrame, vector_col: str = "embedding", k: int = 8) -> tuple[DataFrame, Whitener | None]:
    """``vectors`` with deviation and whitened in place of the vector, and the fitted model.

    whitened holds one number per component. deviation is the exact sum over
    dimensions of (n*x - S)^2, with S the sum of all n vectors: a vector's
    squared distance from the mean, times n^2; NULL beyond 64 bits. Rows with
    unusable vectors (see ``quantise``), or of another length than most rows
    have (of equally common ones the longest), are left out. Repeated rows
    each count. An empty table gives an empty result and no model. Columns
    named deviation or whitened in the input are replaced.
    """
    keep = without(vectors, vector_col, "deviation", "whitened")
    packed = vectors.select(F.struct(F.lit(0).alias("_"), *keep).alias("row"), quantise(F.col(vector_col)).alias("x"))
    lengths = packed.where(F.size("x") > 0).groupBy(F.size("x").alias("length")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    usable = packed.where(F.size("x") == (common.length if common else -1))
    model = fit(usable, "x", k)
    shared = vectors.sparkSession.sparkContext.broadcast(model)
    row_type = packed.schema["row"].dataType.simpleString()
    done = usable.mapInArrow(_project(shared), f"row {row_type}, deviation long, whitened array<double>")
    return done.select(*[F.col("row")[c].alias(c) for c in keep], "deviation", "whitened"), model
