"""Whitening of embeddings: projections on the leading principal components, scaled to unit variance.

The covariance's leading eigenvalues are isolated by spectrum slicing: the signs
of an LDL^T factorization of V - sI tell how many eigenvalues exceed s. Rayleigh
quotient iteration then converges to each eigenpair, and counts on both sides of
the result certify its number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.storage import stored

COMPONENTS = 16
SCALE, OFFSET = 64, 1_000_000
# Pivot choice of Bunch and Parlett: a single pivot has to reach this share of the largest entry.
_PIVOT_SHARE = (1 + 17 ** 0.5) / 8
_EPS = np.finfo(float).eps


# ---- eigenpairs ---------------------------------------------------------------------

def count_above(v: np.ndarray, shift: float) -> int:
    """How many eigenvalues of the symmetric matrix `v` exceed `shift`.

    By Sylvester's law they are as many as positive pivots in the LDL^T
    factorization of v - shift I, here with pivots of order one and two.
    """
    a = v - shift * np.eye(len(v))
    positive = 0
    while len(a):
        size = np.abs(a)
        i, j = divmod(int(size.argmax()), len(a))
        d = int(size.diagonal().argmax())
        if size[i, j] == 0:
            break
        pivot = [d] if size[d, d] >= _PIVOT_SHARE * size[i, j] else [i, j]
        # A pivot block of order two has one eigenvalue of each sign.
        positive += int(a[d, d] > 0) if len(pivot) == 1 else 1
        side = a[:, pivot]
        a -= side @ np.linalg.solve(a[np.ix_(pivot, pivot)], side.T) if len(pivot) > 1 else side * (side.T / a[d, d])
        for p in sorted(pivot, reverse=True):      # the last row takes the place of a pivot's
            a[p], a[:, p] = a[-1], a[:, -1]
            a = a[:-1, :-1]
    return positive


def _isolate(above: Callable[[float], int], k: int, high: float, width: float) -> tuple[float, float, int]:
    """An interval that holds eigenvalue `k` from the top, and the number of the last eigenvalue in it.

    It holds no other eigenvalue, nor does the space of its own length on either
    side, unless some lie closer together than `width`. `above` counts eigenvalues.
    """
    low, last, first = 0.0, above(0.0), 1 + above(high)
    while high - low > width:
        if last == first and above(2 * low - high) == last and above(2 * high - low) == first - 1:
            break
        middle = (low + high) / 2
        number = above(middle)
        if number >= k:
            low, last = middle, number
        else:
            high, first = middle, number + 1
    return low, high, last


def _solve(v: np.ndarray, shift: float, b: np.ndarray, noise: float) -> np.ndarray:
    try:
        return np.linalg.solve(v - shift * np.eye(len(v)), b)
    except np.linalg.LinAlgError:             # the shift is an eigenvalue to the last bit
        return np.linalg.solve(v - (shift + noise) * np.eye(len(v)), b)


def _eigenvectors(v: np.ndarray, low: float, high: float, size: int, found: np.ndarray, noise: float) -> np.ndarray:
    """Orthonormal eigenvectors of the `size` eigenvalues between `low` and `high`, orthogonal to those found.

    Inverse iteration from the middle leads to the eigenvalue inside, as all
    others are farther away. Once the residual is below half the interval's
    length, no other eigenvalue can be meant, and the Rayleigh quotient becomes
    the shift.
    """
    x = np.random.default_rng(len(found)).standard_normal((len(v), size))
    shift = (low + high) / 2
    for step in range(100):
        x = _solve(v, shift, x, noise)
        x, _ = np.linalg.qr(x / np.abs(x).max())
        x, _ = np.linalg.qr(x - found.T @ (found @ x))
        quotient = np.einsum("ij,ik,kj->j", x, v, x)
        residual = np.linalg.norm(v @ x - x * quotient)
        if size == 1 and low <= quotient[0] <= high and residual <= (high - low) / 2:
            shift = float(quotient[0])
        if step >= 3 and residual <= noise:
            break
    return x.T


def leading_eigenpairs(v: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance, falling, and their unit eigenvectors as rows.

    Eigenvalues that are zero to working precision are left out. Equal ones get
    any orthonormal vectors of their space.
    """
    norm = float(np.abs(v).sum(axis=1).max(initial=0.0))
    noise = max(len(v), 8) * _EPS * norm
    count = min(count, count_above(v, len(v) * noise)) if norm else 0
    vectors = np.empty((0, len(v)))
    above = cache(lambda shift: count_above(v, shift))          # neighbours share most of their first halvings
    while len(vectors) < count:
        low, high, last = _isolate(above, len(vectors) + 1, 2 * norm, noise)
        size = last - len(vectors)
        vectors = np.vstack([vectors, _eigenvectors(v, low, high, size, vectors, noise)])
    values = np.einsum("ij,jk,ik->i", vectors, v, vectors)
    order = np.argsort(-values, kind="stable")[:count]
    for number, value in enumerate(values[order]):
        slack = len(v) * noise
        if not count_above(v, value + slack) <= number < count_above(v, value - slack):
            raise ArithmeticError(f"eigenvalue {number + 1} could not be certified")
    return values[order], vectors[order]


# ---- statistics over the table --------------------------------------------------------

@dataclass(frozen=True)
class Whitening:
    """What projects a vector: number and per-dimension sums of the distinct vectors, and the components."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float


def integer_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, x): floor(64 c) + 1000000 of each entry c, as the bytes of 64-bit integers.

    Vectors that are NULL, empty or hold NULL or non-finite entries are dropped,
    as are those not of the most frequent length (the longest, if there are several).
    """
    bad = F.exists("embedding", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    kept = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).filter(
        F.col("embedding").isNotNull() & (F.size("embedding") > 0) & ~bad)
    sizes = kept.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("embedding").flatten().to_numpy().reshape(batch.num_rows, -1)
            x = np.floor(SCALE * values).astype(np.int64) + OFFSET
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array([r.tobytes() for r in x], pa.binary())],
                                             names=["vec_id", "x"])

    id_type = embeddings.schema["vec_id"].dataType.simpleString()
    return kept.filter(F.size("embedding") == (sizes["size"] if sizes else 0)).mapInArrow(run, f"vec_id {id_type}, x binary")


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int64).reshape(len(column), -1)


def _summed(fit: DataFrame, part, kind: str) -> np.ndarray:
    """The sum over all rows of `part(x)`, an array per batch; its entries are added up by Spark."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                value = part(_matrix(batch.column("x")))
                total = value if total is None else total + value
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())],
                                             names=["place", "value"])

    rows = fit.mapInArrow(run, f"place int, value {kind}").groupBy("place").agg(F.sum("value")).orderBy("place").collect()
    return np.array([r[1] for r in rows])


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on each distinct vector once; None without vectors.

    The statistics collected have one entry for each pair of dimensions,
    whatever the number of rows.
    """
    fit = stored(vectors.select("x").distinct(), "distinct-vectors")
    # The count rides along as one more sum.
    sums = _summed(fit, lambda x: np.append(x.sum(axis=0), len(x)), "long")
    if not sums.size:
        return None
    n, sums = int(sums[-1]), sums[:-1].astype(np.int64)
    mean = sums / n

    def scatter(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return centred.T @ centred

    v = _summed(fit, scatter, "double").reshape(len(sums), -1) / n
    v = (v + v.T) / 2
    values, vectors_of = leading_eigenpairs(v, components)
    axes = vectors_of / np.sqrt(values)[:, None]
    error = np.abs(axes @ v @ axes.T - np.eye(len(values))).max(initial=0.0)
    return Whitening(n, sums, axes, values / np.trace(v) if len(values) else values, float(error))


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each vector's whitened value on each leading component.

    Returns (vec_id, component, n, deviation, whitened, explained,
    identity_error). Vectors that `integer_vectors` drops have no rows. A table
    whose vectors are all equal has no components, and so no rows. Repeated
    vectors count once in the fit and each get their rows. Other columns are
    ignored.
    """
    id_type = embeddings.schema["vec_id"].dataType.simpleString()
    schema = (f"vec_id {id_type}, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    vectors = integer_vectors(embeddings)
    model = fit_whitening(vectors, components)
    if model is None:
        return embeddings.sparkSession.createDataFrame([], schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(model.axes)
        for batch in batches:
            x = _matrix(batch.column("x")) if batch.num_rows else np.empty((0, len(model.sums)), np.int64)
            rows = len(x)
            deviation = ((model.n * x - model.sums) ** 2).sum(axis=1)
            whitened = (x - model.sums / model.n) @ model.axes.T
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(np.repeat(np.arange(rows), k))),
                 pa.array(np.tile(np.arange(1, k + 1), rows), pa.int32()), pa.array(np.full(rows * k, model.n), pa.int64()),
                 pa.array(np.repeat(deviation, k), pa.int64()), pa.array(whitened.ravel(), pa.float64()),
                 pa.array(np.tile(model.explained, rows), pa.float64()),
                 pa.array(np.full(rows * k, model.identity_error), pa.float64())],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(run, schema)
