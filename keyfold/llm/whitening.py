"""Whiten embeddings: project them on their principal components, each scaled to variance 1.

Components come from spectral divide and conquer. The polar factor of a symmetric matrix, less a shift, has
eigenvalue 1 where the matrix's own lies above the shift and -1 where it lies below, so it gives the projector
on the upper part of the spectrum. Both parts are split in the same way until they hold one eigenvalue each.
Polar factors are found by dynamically weighted Halley steps, which need nothing but QR decompositions.

Spark adds up sums and products of all vectors; the driver only sees a matrix whose size is that of one
vector, squared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.session import written

SCALE, SHIFT = 1024, 100_000  # components are counted in whole steps of 1 / SCALE
LARGEST = 2.0**40  # of a component, so that its steps fit into a long


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a square matrix."""
    n = len(matrix)
    x = matrix / np.linalg.norm(matrix)
    low = 1e-16  # a bound below the smallest singular value; each step lifts it towards 1
    while True:
        d = np.cbrt(4 * (1 - low**2) / low**4)
        a = np.sqrt(1 + d) + 0.5 * np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d)))
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(n)]))
        new = b / c * x + (a - b / c) / np.sqrt(c) * q[:n] @ q[n:].T
        low = min(low * (a + b * low**2) / (1 + c * low**2), 1.0)
        moved, x = np.linalg.norm(new - x), new
        if 1 - low < 1e-15 and moved < 1e-8:
            return x


def spectrum(matrix: np.ndarray, whole: float | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix and its unit eigenvectors (columns), in no order.

    Eigenvalues that differ by rounding only count as equal; any basis of their space will do."""
    n = len(matrix)
    whole = np.linalg.norm(matrix) if whole is None else whole
    # The mean of the eigenvalues lies between the largest and the smallest one.
    shift = np.trace(matrix) / n if n else 0.0
    off = np.linalg.norm(matrix - shift * np.eye(n))
    if n < 2 or off <= 1e-15 * n * whole:
        return np.diag(matrix).copy(), np.eye(n)
    for attempt in range(8):
        projector = (polar_factor(matrix - shift * np.eye(n)) + np.eye(n)) / 2
        above = round(np.trace(projector))
        if 0 < above < n and np.linalg.norm(projector @ projector - projector) < 1e-10:
            break
        shift += off / n * 1e-3 * (-2) ** attempt  # an eigenvalue sits on the shift
    else:
        return np.diag(matrix).copy(), np.eye(n)
    basis = np.random.default_rng(n).normal(size=(n, above))
    for _ in range(3):
        basis = np.linalg.qr(projector @ basis)[0]
    basis = np.linalg.qr(basis, mode="complete")[0]
    values, vectors = [], []
    for part in (basis[:, :above], basis[:, above:]):
        inner = part.T @ matrix @ part
        own, directions = spectrum((inner + inner.T) / 2, whole)
        values.append(own)
        vectors.append(part @ directions)
    return np.concatenate(values), np.hstack(vectors)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _summed(rows: DataFrame, size: int, kind: type, terms) -> np.ndarray:
    """The sum over all rows of ``terms``, which makes an array of ``size`` numbers of a matrix of vectors."""
    name = "long" if kind is np.int64 else "double"

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, kind)
        for batch in batches:
            if batch.num_rows:
                total += terms(_matrix(batch.column(0)))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["cell", "value"])

    total = np.zeros(size, kind)
    cells = rows.select("steps").mapInArrow(add, f"cell long, value {name}")
    for cell, value in cells.groupBy("cell").agg(F.sum("value")).collect():
        total[cell] = value
    return total


def _exact_squares(apart: np.ndarray) -> list[int | None]:
    """The sum of squares of each row of whole numbers; None where it does not fit into a long."""
    fits = (apart.astype(float) ** 2).sum(1) < 2.0**62
    sums = (np.where(fits[:, None], apart, 0) ** 2).sum(1).tolist()
    for i in np.flatnonzero(~fits).tolist():
        exact = sum(int(v) ** 2 for v in apart[i])
        sums[i] = exact if exact < 1 << 63 else None
    return sums


def whiten(vectors: DataFrame, components: int = 8, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """One row per vector and component (from 1, by falling variance): ``vec_id``, ``component``, ``n`` (vectors in
    all), ``deviation`` (the vector's squared distance from the mean, in steps and times ``n`` squared), ``whitened``,
    ``explained`` (the component's share of all variance) and ``identity_error`` (by how much the covariance of
    the whitened vectors differs from the identity, at most).

    Vectors count in whole steps of 1 / 1024. Those that are NULL or empty or hold a component that is NULL, not finite or
    beyond 2^40 are left out, as are those whose length is not the most frequent one. Rows with equal or NULL ids are
    rows of their own. ``whitened`` is NULL for components without variance, ``explained`` if no component has any, and
    ``deviation`` where it does not fit into a long."""
    vector = F.col(vector_column).cast("array<double>")
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), vector.alias("vector"))
    fine = F.forall("vector", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) <= LARGEST))
    steps = F.transform("vector", lambda c: F.floor(SCALE * c) + SHIFT)
    rows = rows.where((F.size("vector") > 0) & fine).select("vec_id", steps.alias("steps"))
    schema = (
        "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    usual = rows.groupBy(F.size("steps").alias("size")).agg(F.count(F.lit(1)).alias("n"))
    usual = usual.orderBy(F.desc("n"), F.desc("size")).first()
    if usual is None:
        return vectors.sparkSession.createDataFrame([], schema)
    size, n = usual
    rows = written(rows.where(F.size("steps") == size), "vectors")

    sums = _summed(rows, size, np.int64, lambda x: x.sum(0))
    mean = sums / n

    def products(x: np.ndarray) -> np.ndarray:
        return ((x - mean).T @ (x - mean)).ravel()

    covariance = _summed(rows, size * size, np.float64, products).reshape(size, size) / n
    values, directions = spectrum((covariance + covariance.T) / 2)
    order = np.argsort(-values, kind="stable")[:components]
    trace, values, directions = np.trace(covariance), values[order], directions[:, order]
    flat = values <= 1e-12 * max(values[0], 0)
    project = directions / np.sqrt(np.where(flat, 1, values))
    kept = np.flatnonzero(~flat)

    def whitened_products(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ project[:, kept]
        return (white.T @ white).ravel()

    error = None
    if len(kept):
        squared = _summed(rows, len(kept) ** 2, np.float64, whitened_products).reshape(len(kept), -1) / n
        error = float(np.abs(squared - np.eye(len(kept))).max())
    shares = [float(v / trace) if trace > 0 else None for v in values]

    def project_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column(1))
            white, each = (x - mean) @ project, len(values)
            total = len(x) * each
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(np.repeat(np.arange(len(x)), each))),
                    pa.array(np.tile(np.arange(1, each + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(total, n, np.int64)),
                    pa.array(_exact_squares(n * x - sums), pa.int64()).take(pa.array(np.repeat(np.arange(len(x)), each))),
                    pa.array(white.ravel(), mask=np.tile(flat, len(x))),
                    pa.array(shares * len(x), pa.float64()),
                    pa.array([error] * total, pa.float64()),
                ],
                [f.split(" ")[0] for f in schema.split(", ")],
            )

    return rows.mapInArrow(project_all, schema)
