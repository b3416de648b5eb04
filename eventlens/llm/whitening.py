"""Whitening of vectors: projections on the leading components, each with variance 1.

The covariance is summed up by Spark, centred first. Its eigenvectors are found
on the driver: Householder reflections make the matrix tridiagonal, Sturm counts
enclose its largest eigenvalues by bisection, and inverse iteration finds the
components, kept at right angles where eigenvalues lie close together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.tables import written

COMPONENTS = 16
#: Eigenvalues below this part of the largest count as 0.
SMALLEST = 1e-12
#: Neighbouring eigenvalues closer than this part of the largest form a cluster.
CLUSTER_GAP = 1e-3
SEED = 11


@dataclass(frozen=True)
class Whitening:
    """What :func:`fit` learned from vectors of one length.

    ``sums`` are exact for whole numbers, ``components`` are columns, and
    ``identity_error`` is the largest entry by which the covariance of the
    whitened vectors differs from the identity, measured on all of them.
    """

    vectors: int
    sums: tuple
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = float("nan")

    def apply(self, rows: np.ndarray) -> np.ndarray:
        mean = np.array([total / self.vectors for total in self.sums])
        return (rows - mean) @ self.components / np.sqrt(self.variances)


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and side diagonal of a symmetric matrix after Householder reflections, and the reflections."""
    a, mirrors = matrix.copy(), []
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        v = v / length if length else v
        mirrors.append(v)
        block = a[k + 1 :, k + 1 :]
        w = 2 * (block @ v)
        w -= (v @ w) * v
        block -= np.outer(v, w) + np.outer(w, v)
        a[k + 1, k] -= 2 * v[0] * (v @ a[k + 1 :, k])
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def count_below(diagonal: np.ndarray, side: np.ndarray, points: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie below each point: the negative pivots (Sturm's count)."""
    tiny = np.finfo(float).tiny ** 0.5
    below, pivot = np.zeros(len(points), dtype=int), np.ones(len(points))
    for d, e in zip(diagonal, np.insert(side, 0, 0), strict=True):
        pivot = d - points - e * e / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)  # a pivot of 0 counts as negative
        below += pivot < 0
    return below


def largest_eigenvalues(diagonal: np.ndarray, side: np.ndarray, most: int) -> np.ndarray:
    """The ``most`` largest eigenvalues of a tridiagonal matrix, falling, by bisection of all at once."""
    reach = np.abs(np.append(side, 0)) + np.abs(np.insert(side, 0, 0))
    count = min(most, len(diagonal))
    low, high = np.full(count, (diagonal - reach).min()), np.full(count, (diagonal + reach).max())
    wanted = len(diagonal) - 1 - np.arange(count)  # so many eigenvalues lie below each
    for _ in range(110):
        middle = (low + high) / 2
        above = count_below(diagonal, side, middle) <= wanted
        low, high = np.where(above, middle, low), np.where(above, high, middle)
    return (low + high) / 2


def solve_shifted(diagonal: np.ndarray, side: np.ndarray, shift: float, right: np.ndarray) -> np.ndarray:
    """Solve (T - shift) x = right for a tridiagonal T, exchanging rows for the larger pivot."""
    n = len(diagonal)
    tiny = np.finfo(float).eps * max(np.abs(diagonal).max(), np.abs(side).max(initial=0), np.finfo(float).tiny)
    main, upper, second = (diagonal - shift).tolist(), [*side.tolist(), 0.0], [0.0] * n
    x, lower = right.tolist(), side.tolist()
    for i in range(n - 1):
        if abs(lower[i]) > abs(main[i]):
            main[i], upper[i], second[i], row = lower[i], main[i + 1], upper[i + 1], (main[i], upper[i])
            x[i], x[i + 1] = x[i + 1], x[i]
            factor = row[0] / main[i]
            main[i + 1], upper[i + 1] = row[1] - factor * upper[i], -factor * second[i]
        else:
            factor = lower[i] / (main[i] or tiny)
            main[i + 1] -= factor * upper[i]
        x[i + 1] -= factor * x[i]
    for i in range(n - 1, -1, -1):
        known = (upper[i] * x[i + 1] if i + 1 < n else 0.0) + (second[i] * x[i + 2] if i + 2 < n else 0.0)
        x[i] = (x[i] - known) / (main[i] if abs(main[i]) > tiny else tiny)
    return np.array(x)


def leading_components(covariance: np.ndarray, most: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """Unit eigenvectors as columns and their eigenvalues, falling; those of eigenvalue 0 are left out."""
    scale = np.abs(covariance).max(initial=0)
    if not scale:
        return np.empty((len(covariance), 0)), np.empty(0)
    diagonal, side, mirrors = tridiagonal(covariance / scale)
    values = largest_eigenvalues(diagonal, side, most)
    values = values[values > SMALLEST * values[0]]
    random, found = np.random.default_rng(SEED), np.empty((len(diagonal), 0))
    start = 0
    for i, value in enumerate(values):
        if i and values[i - 1] - value > CLUSTER_GAP * values[0]:
            start = i
        vector = random.standard_normal(len(diagonal))
        for _ in range(5):
            vector = solve_shifted(diagonal, side, value, vector / np.linalg.norm(vector))
            for _ in range(2):  # once more, as the first pass leaves rounding errors
                vector -= found[:, start:] @ (found[:, start:].T @ vector)
        found = np.column_stack([found, vector / np.linalg.norm(vector)])
    for k in range(len(mirrors) - 1, -1, -1):
        found[k + 1 :] -= 2 * np.outer(mirrors[k], mirrors[k] @ found[k + 1 :])
    found /= np.linalg.norm(found, axis=0)
    return found, np.einsum("ij,ij->j", found, covariance @ found)


def matrices(batch: pa.RecordBatch, column: str) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The vectors of a batch by length: the length, their places in the batch, and a matrix of them."""
    vectors = batch.column(column)
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    for size in np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == size)
        yield size, rows, vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def summed(vectors: DataFrame, width: int | None, kind: str, measure) -> dict[int, tuple[int, np.ndarray]]:
    """Number of vectors and the sum of ``measure(size, matrix)``, a matrix of its own, for each length of vectors.

    Every task adds up its own part first, and Spark adds the parts row by
    row. Only the sums come to the driver.
    """

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, list] = {}
        for batch in batches:
            for size, _, rows in matrices(batch, "vector"):
                total = totals.setdefault(size, [0, 0])
                total[0] += len(rows)
                total[1] = total[1] + measure(size, rows)
        for size, (count, total) in totals.items():
            places = np.arange(total.size)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(total.size, size)), pa.array(places), pa.array(np.full(total.size, count)), pa.array(total.ravel())],
                ["size", "place", "vectors", "total"],
            )

    found = vectors.mapInArrow(parts, f"size long, place long, vectors long, total {kind}")
    added = found.groupBy("size", "place").agg(F.sum("vectors").alias("vectors"), F.sum("total").alias("total")).toArrow()
    out = {}
    for size in set(added["size"].to_pylist()):
        rows = added.filter(pc.equal(added["size"], size)).sort_by("place")
        out[size] = (rows["vectors"][0].as_py(), rows["total"].to_numpy().reshape(-1, width or size))
    return out


def fit(vectors: DataFrame, vector: str = "vector", most: int = COMPONENTS) -> dict[int, Whitening]:
    """Learn a whitening for each length of vectors in the column, from each distinct vector once.

    Vectors hold whole numbers or doubles. Null and empty ones, and those with
    null or non-finite entries, are left out. A length whose vectors are all
    equal has no component. Memory on the driver and in a task grows with the
    square of a vector's length, not with their number.
    """
    whole = dict(vectors.dtypes)[vector] in ("array<bigint>", "array<int>")
    kind = "bigint" if whole else "double"
    rows = vectors.select(F.col(vector).cast(f"array<{kind}>").alias("vector")).where(usable("vector"))
    rows = written(rows.distinct(), "distinct-vectors")
    sums = summed(rows, None, kind, lambda size, x: x.sum(axis=0, keepdims=True))
    means = {size: np.array([t / n for t in total[0].tolist()]) for size, (n, total) in sums.items()}

    def products(size: int, x: np.ndarray) -> np.ndarray:
        centred = x - means[size]
        return centred.T @ centred

    models = {}
    for size, (n, total) in summed(rows, None, "double", products).items():
        covariance = total / n
        models[size] = Whitening(n, tuple(sums[size][1][0].tolist()), *leading_components(covariance, most), float(np.trace(covariance)))

    def whitened_products(size: int, x: np.ndarray) -> np.ndarray:
        made = np.zeros((most, most))
        white = models[size].apply(x)
        made[: white.shape[1], : white.shape[1]] = white.T @ white
        return made

    for size, (n, total) in summed(rows, most, "double", whitened_products).items():
        kept = len(models[size].variances)
        error = np.abs(total[:kept, :kept] / n - np.eye(kept)).max(initial=0)
        models[size] = Whitening(**(vars(models[size]) | {"identity_error": float(error)}))
    return models


def usable(vector: str) -> F.Column:
    """Whether a vector is there and all its entries are finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))  # NaN is above infinity
    return F.coalesce(finite, F.lit(False))


def whiten(vectors: DataFrame, models: dict[int, Whitening], key: str, vector: str = "vector") -> DataFrame:
    """``key``, ``component`` (from 1, by falling variance), ``whitened`` and ``explained`` for every vector and component.

    ``explained`` is the component's part of the whole variance. Vectors that
    :func:`fit` leaves out, or of a length without a model, give no rows.
    Equal vectors and repeated keys each give rows of their own. The models go
    to every task; they are as large as a few vectors.
    """

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, rows, x in matrices(batch, "vector"):
                model = models.get(size)
                kept = len(model.variances) if model else 0
                if kept:
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column("key").take(pa.array(np.repeat(rows, kept))),
                            pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(rows))),
                            pa.array(model.apply(x).ravel()),
                            pa.array(np.tile(model.variances / model.total_variance, len(rows))),
                        ],
                        ["key", "component", "whitened", "explained"],
                    )

    rows = vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector")).where(usable("vector"))
    schema = f"key {dict(rows.dtypes)['key']}, component int, whitened double, explained double"
    return rows.mapInArrow(project, schema).withColumnRenamed("key", key)
