"""Whitens vectors: uncorrelated components of variance one, by falling share of the variance.

The covariance is summed exactly in two passes. Its eigenvectors come from
spectral divide and conquer: the orthogonal polar factor of the covariance minus
a shift is +1 on the eigenvectors above the shift and -1 on the others. It gives
the projector onto either side, and both sides are divided further by themselves
until one eigenvalue is left. Polar factors come from dynamically weighted Halley
steps, six at most. The resulting map is shipped to the tasks, which apply it.

The driver holds a matrix of dimension times dimension and no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.vectors import summed, unpacked, whole_vectors

COMPONENTS, SCALE = 32, 64
LARGEST = 1 << 20
EXACT = 1 << 53  # doubles hold whole numbers up to here
LEAST_SHARE = 1e-12  # of the variance; a smaller component is rounding


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix: its eigenvalues become their signs."""
    x, low = a / np.linalg.norm(a), 1e-15
    one = np.eye(len(a))
    for _ in range(12):
        d = np.cbrt(4 * (1 - low ** 2) / low ** 4)
        r = np.sqrt(1 + d)
        p = r + np.sqrt(8 - 4 * d + 8 * (2 - low ** 2) / (low ** 2 * r)) / 2
        q = (p - 1) ** 2 / 4
        w = p + q - 1
        if w > 100:
            both = np.linalg.qr(np.vstack([np.sqrt(w) * x, one]))[0]
            new = q / w * x + (p - q / w) / np.sqrt(w) * both[:len(a)] @ both[len(a):].T
        else:
            new = q / w * x + (p - q / w) * np.linalg.solve(one + w * x.T @ x, x.T).T
        low = min(1.0, low * (p + q * low ** 2) / (1 + w * low ** 2))
        new = (new + new.T) / 2
        done = np.linalg.norm(new - x) < 1e-10 * np.sqrt(len(a)) and low > 1 - 1e-12
        x = new
        if done:
            break
    return x


def _halves(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal bases of the eigenvectors above and below a shift inside the spectrum."""
    middle, mean = np.median(np.diag(a)), np.trace(a) / len(a)
    draw = np.random.default_rng(1)
    for shift in [middle, mean, *(mean + draw.normal(size=20) * np.linalg.norm(a - mean * np.eye(len(a))) / len(a))]:
        moved = a - shift * np.eye(len(a))
        if not moved.any():
            continue
        projector = (polar_factor(moved) + np.eye(len(a))) / 2
        rank = round(np.trace(projector))
        # A shift that is an eigenvalue has no sign, and one outside the spectrum divides nothing.
        if 0 < rank < len(a) and np.linalg.norm(projector @ projector - projector) < 1e-8:
            basis = np.linalg.qr(projector @ draw.normal(size=(len(a), rank)))[0]
            basis = np.linalg.qr(projector @ basis, mode="complete")[0]
            return basis[:, :rank], basis[:, rank:]
    raise ArithmeticError("no shift divides the spectrum")


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix from the largest, and their unit eigenvectors as columns."""
    found, open_parts = [], [np.eye(len(a))]
    while open_parts:
        basis = open_parts.pop()
        inner = basis.T @ a @ basis
        inner = (inner + inner.T) / 2
        spread = np.linalg.norm(inner - np.trace(inner) / len(inner) * np.eye(len(inner)))
        if spread <= 1e-15 * len(a) * np.linalg.norm(a):  # one eigenvalue, however often
            found.append(basis)
        else:
            open_parts += [basis @ half for half in _halves(inner)]
    vectors = np.hstack(found)
    values = np.einsum("ij,ij->j", vectors, a @ vectors)
    order = np.argsort(-values, kind="stable")
    vectors = vectors[:, order]
    return values[order], vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(a))])


def _products(y: np.ndarray) -> np.ndarray:
    """y'y in whole numbers, by products of doubles that are small enough to be exact."""
    total = np.zeros((y.shape[1], y.shape[1]), np.int64)
    step = max(1, EXACT // (int(np.abs(y).max(initial=0)) ** 2 + 1))
    for lo in range(0, len(y), step):
        part = y[lo:lo + step].astype(float)
        total += (part.T @ part).astype(np.int64)
    return total


def _deviation(off: np.ndarray) -> list[int | None]:
    """Sum of squares per row, null if it doesn't fit in 64 bits."""
    if int(np.abs(off).max(initial=0)) ** 2 * off.shape[1] < 2 ** 63:
        return (off ** 2).sum(axis=1).tolist()
    return [d if d < 2 ** 63 else None for d in (off.astype(object) ** 2).sum(axis=1)]


def whitened(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """(id, component, n, deviation, whitened, explained, identity_error) for every usable
    row of ``vectors`` (id, vector) and each of the first ``components`` components.

    Vectors go in as x = floor(``scale`` * component). Null vectors, those with null
    or non-finite components or one beyond LARGEST / ``scale``, and those of another
    length than the commonest take no part. ``n`` counts the others, repeated rows
    each. ``deviation`` is the sum of (n * x - sum of all x)^2, null if it doesn't fit
    in 64 bits. ``explained`` is the component's share of all variance, and
    ``identity_error`` is measured on the whitened values: how far their covariance
    is from the identity at most. Directions without variance have no component, so
    equal vectors give no rows.
    """
    spark = vectors.sparkSession
    schema = "id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    nothing = spark.createDataFrame([], schema)
    lengths = vectors.where("size(vector) > 0").groupBy(F.size("vector").alias("size")).count()
    common = lengths.orderBy(F.desc("count"), "size").first()
    if common is None:
        return nothing
    size = common["size"]
    packed = whole_vectors(vectors, size, scale, LARGEST)
    n = packed.count()
    if not n:
        return nothing
    sums = summed(packed, lambda x: x.sum(axis=0), size)
    centre = np.array([s // n for s in sums], np.int64)
    left = np.array([s - n * int(c) for s, c in zip(sums, centre)], np.int64)  # sum of what is left after centring
    products = summed(packed, lambda x: _products(x - centre), size).reshape(size, size)
    rest = left.astype(object)
    covariance = ((n * products - np.outer(rest, rest)) / (n * n)).astype(float)
    values, directions = eigenvectors(covariance) if covariance.any() else (np.zeros(0), np.zeros((size, 0)))
    taken = np.flatnonzero(values > LEAST_SHARE * np.trace(covariance))[:components]
    if not len(taken):
        return nothing
    share = values[taken] / np.trace(covariance)
    shipped = spark.sparkContext.broadcast((directions[:, taken] / np.sqrt(values[taken]), centre, left))

    def white(x: np.ndarray) -> np.ndarray:
        to, centre, left = shipped.value
        return (x - centre - left / n) @ to

    moments = summed(packed, lambda x: white(x).T @ white(x), size, "double").reshape(len(taken), -1)
    error = float(np.abs(moments / n - np.eye(len(taken))).max())

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, k = unpacked(batch.column(1), size), len(share)
            _, centre, left = shipped.value
            row = np.repeat(np.arange(len(x)), k)
            each = pa.array(_deviation(n * (x - centre) - left), pa.int64())
            yield pa.record_batch({
                "id": batch.column(0).take(pa.array(row)), "component": pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                "n": pa.array(np.full(len(row), n)), "deviation": each.take(pa.array(row)), "whitened": pa.array(white(x).ravel()),
                "explained": pa.array(np.tile(share, len(x))), "identity_error": pa.array(np.full(len(row), error))})

    return packed.mapInArrow(work, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 32 whitened components of every embedding."""
    vectors = spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet").selectExpr("vec_id AS id", "embedding AS vector")
    return whitened(vectors).withColumnRenamed("id", "vec_id")
