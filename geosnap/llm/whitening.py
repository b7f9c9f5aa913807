"""Whiten vectors: project them on the main directions of their spread, each scaled to one.

The covariance is summed up by Spark and is small: its size depends on the length of the
vectors alone. Its largest eigenvalues are found interval by interval. A contour integral
around an interval, as a sum of complex shifted solves, filters out the directions of all
other eigenvalues; a small eigenproblem then gives those inside. The signs of pivots tell how
many there must be, so none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geosnap.sources.tables import materialize

COMPONENTS = 16
#: Points of the half circle at which shifted systems are solved.
NODES = 8
#: Eigenvalues that an interval holds at most, unless they lie too close to be parted.
TOGETHER = 8
#: Numbers that a task works on at once.
BLOCK = 2_000_000


def count_above(matrix: np.ndarray, bound: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``bound``, from the signs of its pivots.

    The largest entry left is taken as the pivot. Off the diagonal it stands for two by two
    entries, which have one positive and one negative eigenvalue.
    """
    left = matrix - bound * np.eye(len(matrix))
    above = 0
    while len(left):
        size = np.abs(left)
        i, at = int(size.diagonal().argmax()), int(size.argmax())
        pair = [i] if size[i, i] >= 0.64 * size.flat[at] else list(divmod(at, len(left)))
        if not size.flat[at]:
            break
        above += 1 if len(pair) == 2 else int(left[i, i] > 0)
        rest = np.delete(np.arange(len(left)), pair)
        across = left[np.ix_(rest, pair)]
        left = left[np.ix_(rest, rest)] - across @ np.linalg.solve(left[np.ix_(pair, pair)], across.T)
        left = (left + left.T) / 2
    return above


def inside(matrix: np.ndarray, low: float, high: float, n: int) -> np.ndarray:
    """The ``n`` eigenvectors whose eigenvalues lie between ``low`` and ``high``, as columns."""
    size, scale = len(matrix), np.abs(matrix).sum(axis=1).max()
    middle, radius = (low + high) / 2, (high - low) / 2
    points, weights = np.polynomial.legendre.leggauss(NODES)
    turns = np.exp(0.5j * np.pi * (1 + points))
    width = min(size, 2 * n + 6)
    basis = np.random.default_rng(1).standard_normal((size, width))
    for attempt in range(1, 1000):
        if width < size:
            shifted = [(middle + radius * t) * np.eye(size) - matrix for t in turns]
            basis = sum((w / 2 * radius * t * np.linalg.solve(s, basis)).real for w, t, s in zip(weights, turns, shifted))
        basis, _ = np.linalg.qr(basis)
        values, small = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ small
        error = np.linalg.norm(matrix @ basis - basis * values, axis=0)
        own = (values > low) & (values <= high)
        if width == size or (own.sum() == n and error[own].max(initial=0) <= 1e-14 * size * scale):
            # A full basis holds all eigenvectors; rounding can't move one out of the interval.
            return basis[:, own] if own.sum() == n else basis[:, np.argsort(np.abs(values - middle))[:n]]
        if attempt % 10 == 0:  # too many others lie close by: take more of them along
            width = min(size, 2 * width)
            basis = np.random.default_rng(attempt).standard_normal((size, width))
    raise ArithmeticError("the eigenvectors of an interval were not found")


def largest_components(matrix: np.ndarray, most: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance, falling, and their unit eigenvectors as columns.

    Those that are zero but for rounding are left out, so there may be fewer than ``most``.
    """
    top = float(np.abs(matrix).sum(axis=1).max(initial=0)) * 1.001
    low = top * len(matrix) * np.finfo(float).eps
    if not low:
        return np.zeros(0), np.zeros((len(matrix), 0))
    wanted = min(most, count_above(matrix, low))
    spans, found = [(low, top, count_above(matrix, low), 0)], []
    while spans:  # from the highest interval down
        low, high, n_low, n_high = spans.pop()
        n = n_low - n_high
        if n_high >= wanted or not n:
            continue
        if n > TOGETHER and high - low > 1e-9 * top:
            half = (low + high) / 2
            n_half = count_above(matrix, half)
            spans += [(low, half, n_low, n_half), (half, high, n_half, n_high)]
        else:
            found.append(inside(matrix, low, high, n))
    if not found:
        return np.zeros(0), np.zeros((len(matrix), 0))
    basis, _ = np.linalg.qr(np.hstack(found))  # also makes those of different intervals orthogonal
    values, small = np.linalg.eigh(basis.T @ matrix @ basis)
    order = np.argsort(-values)[:wanted]
    return values[order], basis @ small[:, order]


class Whitening(NamedTuple):
    """What whitening needs to know of the distinct vectors, and how well it works on them."""

    n: int
    sums: list[Fraction]
    values: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray
    identity_error: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors less their mean. Whole numbers are taken off first, which loses no digits."""
        whole = [round(s / self.n) for s in self.sums]
        part = [float(s / self.n - w) for s, w in zip(self.sums, whole)]
        return vectors - np.array(whole, np.float64) - np.array(part)

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """The whitened components of each vector."""
        return self.centred(vectors) @ (self.vectors / np.sqrt(self.values))


def _blocks(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches of bounded size, each with its vectors as a matrix."""
    rows = max(1, BLOCK // length)
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            yield part, part.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)


def _sums(vectors: DataFrame, length: int) -> tuple[int, list[Fraction]]:
    """The number of vectors and the sum of each entry, exact for whole numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros(length)
        for _, matrix in _blocks(batches, length):
            n, total = n + len(matrix), total + matrix.sum(axis=0)
        arrays = [pa.array(np.arange(length), pa.int32()), pa.array([n] * length, pa.int64()), pa.array(total)]
        yield pa.RecordBatch.from_arrays(arrays, ["entry", "n", "total"])

    # As decimals of whole and remaining parts, totals of many tasks keep all their digits.
    parts = vectors.mapInArrow(run, "entry int, n long, total double").withColumn("whole", F.floor("total"))
    whole = F.sum(F.col("whole").cast("decimal(38,0)")).alias("whole")
    rows = parts.groupBy("entry").agg(F.sum("n").alias("n"), whole, F.sum(F.col("total") - F.col("whole")).alias("rest"))
    found = sorted(rows.collect())
    return found[0].n, [Fraction(int(r.whole)) + Fraction(r.rest) for r in found]


def _covariance(vectors: DataFrame, length: int, size: int, centred) -> np.ndarray:
    """The mean of products of all pairs of entries, after ``centred`` has changed the vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros((size, size))
        for _, matrix in _blocks(batches, length):
            matrix = centred(matrix)
            n, total = n + len(matrix), total + matrix.T @ matrix
        arrays = [pa.array(range(size), pa.int32()), pa.array([n] * size, pa.int64()), pa.array(list(total), pa.list_(pa.float64()))]
        yield pa.RecordBatch.from_arrays(arrays, ["entry", "n", "products"])

    def merge(group: pa.Table) -> pa.Table:
        total = group["products"].combine_chunks().flatten().to_numpy().reshape(-1, size).sum(axis=0)
        columns = {"entry": group["entry"][:1], "n": [sum(group["n"].to_pylist())]}
        return pa.table(columns | {"products": pa.array([total], pa.list_(pa.float64()))})

    kind = "entry int, n long, products array<double>"
    rows = sorted(vectors.mapInArrow(run, kind).groupBy("entry").applyInArrow(merge, kind).collect())
    return np.array([r.products for r in rows]).reshape(size, size) / max(1, rows[0].n if rows else 1)


def fit_whitening(vectors: DataFrame, most: int = COMPONENTS) -> Whitening | None:
    """Learn from ``vectors(vector)``, in which each distinct vector counts once.

    Vectors of another length than most are left out, and null ones; entries must be finite
    numbers. Returns None without vectors. Equal vectors all over leave no component.
    """
    distinct = materialize(vectors.where("size(vector) > 0").select("vector").distinct(), "vectors")
    lengths = distinct.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if lengths is None:
        return None
    length = lengths.length
    distinct = distinct.where(F.size("vector") == length)
    n, sums = _sums(distinct, length)
    plain = Whitening(n, sums, np.zeros(0), np.zeros((length, 0)), np.zeros(0), 0.0)
    covariance = _covariance(distinct, length, length, plain.centred)
    values, components = largest_components(covariance, most)
    if not len(values):
        return plain
    fitted = plain._replace(values=values, vectors=components, explained=values / np.trace(covariance))
    left = _covariance(distinct, length, len(values), fitted.apply) - np.eye(len(values))
    return fitted._replace(identity_error=float(np.abs(left).max()))


def whitened(rows: DataFrame, whitening: Whitening) -> DataFrame:
    """Add ``whitened``, the components of each row's ``vector``, to ``vec_id`` and ``vector``.

    Rows whose vector is null or of another length than the learned ones are left out.
    """
    length = len(whitening.sums)
    shared = rows.sparkSession.sparkContext.broadcast(whitening)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, matrix in _blocks(batches, length):
            out = pa.array(list(shared.value.apply(matrix)), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, out], ["vec_id", "vector", "whitened"])

    kinds = [f"{c} {rows.schema[c].dataType.simpleString()}" for c in ("vec_id", "vector")]
    fitting = rows.where(F.size("vector") == length).select("vec_id", "vector")
    return fitting.mapInArrow(run, ", ".join([*kinds, "whitened array<double>"]))
