"""Whitening of embeddings: uncorrelated components of variance one.

Components are levelled by a step: an entry c counts as floor(c / step) steps,
so sums and distances are exact whole numbers however the rows are dealt out.
Rows are centred before anything is multiplied.

The tasks reduce their rows to one centred scatter matrix each. That of all rows
is as large as the dimensions squared and is factored in one place: a pivoted
Cholesky decomposition gives a triangular factor, whose columns a one-sided
Jacobi method turns until they are orthogonal. Their squared norms are the
eigenvalues, their directions the components.

Vectors that are NULL or have NULL or non-finite entries take no part, nor do
empty ones. All others need the same dimensions. Repeated rows count as often as
they occur. There are as many components as the rows span, none if all are alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEP = 1 / 1024
SWEEPS = 60  # a Jacobi method needs about ten
TINY = np.finfo(float).eps


def _finite(vector: Column) -> Column:
    return (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor L with ``L @ L.T == matrix``, triangular but for the order of its rows, with as many columns as the rank."""
    rest = np.diag(matrix).copy()
    least = len(rest) * TINY * max(rest.max(initial=0), 0)
    columns: list[np.ndarray] = []
    while len(columns) < len(rest) and rest.max() > least:
        pivot = int(rest.argmax())
        done = np.array(columns).reshape(-1, len(rest))
        column = (matrix[:, pivot] - done[:, pivot] @ done) / np.sqrt(rest[pivot])
        column[rest == -np.inf] = 0  # rows that were pivots are complete
        columns.append(column)
        rest = rest - column ** 2
        rest[pivot] = -np.inf
    return np.array(columns).reshape(-1, len(rest)).T


def jacobi(factor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of ``factor @ factor.T``, falling, and its unit eigenvectors as columns.

    Each step turns disjoint pairs of columns together, and a sweep meets all pairs.
    """
    a = factor.copy()
    if a.shape[1] % 2:
        a = np.column_stack([a, np.zeros(len(a))])
    half = a.shape[1] // 2
    order = np.arange(a.shape[1])
    for _ in range(SWEEPS if half else 0):
        turned = False
        for _ in range(a.shape[1] - 1):
            i, j = order[:half], order[half:][::-1]
            x, y = a[:, i], a[:, j]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            far = np.abs(xy) > 4 * TINY * np.sqrt(xx * yy)
            if far.any():
                turned = True
                ratio = (yy - xx) / np.where(far, 2 * xy, 1)
                tangent = np.where(far, np.where(ratio < 0, -1, 1) / (np.abs(ratio) + np.hypot(1, ratio)), 0)
                cosine = 1 / np.hypot(1, tangent)
                a[:, i], a[:, j] = cosine * (x - tangent * y), cosine * (tangent * x + y)
            order = np.concatenate([order[:1], np.roll(order[1:], 1)])
        if not turned:
            break
    norms = np.linalg.norm(a, axis=0)
    falling = np.argsort(-norms, kind="stable")[:factor.shape[1]]
    return norms[falling] ** 2, a[:, falling] / norms[falling]


@dataclass(frozen=True)
class Whitening:
    """Whole-number sums of ``n`` rows and the components of their covariance."""
    n: int
    sums: np.ndarray
    eigenvalues: np.ndarray
    components: np.ndarray  # as columns
    total: float  # variance of all dimensions
    identity_error: float  # how far the whitened rows' covariance is from the identity, at most


def _steps(column: pa.Array, step: float) -> np.ndarray:
    """Vectors of one batch in whole steps."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat / step).astype(np.int64).reshape(len(column), len(flat) // max(len(column), 1))


def _centred(steps: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    return n * steps - sums


def fit(vectors: DataFrame, components: int, vector_col: str = "embedding", step: float = STEP) -> Whitening | None:
    """Learns from all usable rows; None if there are none."""
    used = vectors.where(_finite(F.col(vector_col))).select(F.col(vector_col).alias("v"))
    least, most = used.agg(F.min(F.size("v")), F.max(F.size("v"))).first()
    if least is None:
        return None
    if least != most:
        raise ValueError(f"{vector_col} has vectors of {least} and of {most} dimensions")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, sums = 0, np.zeros(most, np.int64)
        for batch in batches:
            rows, sums = rows + batch.num_rows, sums + _steps(batch.column(0), step).sum(axis=0)
        yield pa.RecordBatch.from_pydict({"i": pa.array(range(-1, most), pa.int32()), "s": pa.array([rows, *sums.tolist()], pa.int64())})

    added = dict(used.mapInArrow(add, "i int, s bigint").groupBy("i").agg(F.sum("s")).collect())
    n, sums = added[-1], np.array([added[i] for i in range(most)], np.int64)

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((most, most))
        for batch in batches:
            centred = _centred(_steps(batch.column(0), step), n, sums) / n
            held += centred.T @ centred
        places = np.arange(most * most, dtype=np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(held.ravel())], ["at", "s"])

    summed = used.mapInArrow(scatter, "at int, s double").groupBy("at").agg(F.sum("s").alias("s")).toArrow()
    covariance = np.empty(most * most)
    covariance[summed["at"].to_numpy()] = summed["s"].to_numpy() / n
    covariance = covariance.reshape(most, most)
    values, directions = jacobi(pivoted_cholesky(covariance))
    kept = directions[:, :components]
    scaled = kept / np.sqrt(values[:components])
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(kept.shape[1])).max(initial=0)
    return Whitening(n, sums, values[:components], kept, float(np.trace(covariance)), float(error))


def whiten(vectors: DataFrame, components: int = 8, id_col: str = "vec_id", vector_col: str = "embedding", step: float = STEP) -> DataFrame:
    """For each usable row and component: the row's value, and how the fit did.

    Returns the id, ``component`` from 1 by falling variance, ``n`` rows learnt
    from, ``deviation`` (the squared distance from the mean in steps, times n
    squared; NULL beyond 64 bits), ``whitened``, ``explained`` (the component's
    share of all variance) and ``identity_error``.
    """
    kind = vectors.schema[id_col].dataType.simpleString()
    result = f"id {kind}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    used = vectors.where(_finite(F.col(vector_col))).select(F.col(id_col).alias("id"), F.col(vector_col).alias("v"))
    found = fit(vectors, components, vector_col, step)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = len(found.eigenvalues)
        for batch in batches:
            centred = _centred(_steps(batch.column(1), step), found.n, found.sums)
            whitened = (centred / found.n) @ found.components / np.sqrt(found.eigenvalues)
            if float(np.abs(centred).max(initial=0)) ** 2 * centred.shape[1] < 2 ** 62:
                deviation = (centred * centred).sum(axis=1).tolist()
            else:  # whole numbers of any size
                deviation = [x if x < 2 ** 63 else None for x in (sum(c * c for c in row) for row in centred.tolist())]
            each = np.repeat(np.arange(batch.num_rows), m)
            same = lambda x: np.full(len(each), x)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, m + 1, dtype=np.int32), batch.num_rows)), pa.array(same(found.n)),
                pa.array(deviation, pa.int64()).take(pa.array(each)), pa.array(whitened.ravel()),
                pa.array(np.tile(found.eigenvalues / found.total, batch.num_rows)), pa.array(same(found.identity_error))],
                ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    if found is None or not len(found.eigenvalues):
        return vectors.sparkSession.createDataFrame([], result).withColumnRenamed("id", id_col)
    return used.mapInArrow(rows, result).withColumnRenamed("id", id_col)
