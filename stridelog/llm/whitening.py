"""Whitening of embeddings along their main directions.

The covariance matrix is never built.  The vectors are centred and multiplied
where they lie, a few directions at a time, and only the products, whose size
depends on the vectors' length and not on their number, come back.

From such products the Jacobi-Davidson method finds the eigenvectors.  The best
estimates within a small basis are taken (Rayleigh-Ritz).  For every estimate
that is not exact yet, the equation for its error is solved roughly by a few
steps of MINRES, away from the estimates themselves, and the answers extend the
basis.  Exact ones are locked: they stay in the basis and cost no more steps.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ..session import stage

# Entries are rounded down to whole steps and shifted, so that sums over any number of rows are exact.
STEPS_PER_UNIT = 64
SHIFT = 1_000_000
# Entries of this size or more count as unreadable.
LIMIT = 2.0 ** 30
EPSILON = float(np.finfo(float).eps)

Product = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Whitening:
    """What ``whiten`` needs: the number of vectors, their sums per dimension,
    the unit eigenvectors (columns), the eigenvalues and the matrix's trace."""

    count: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float


def minres(apply: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of apply(x) = right, one for each column.  Each step
    applies the symmetric operator once, to all columns together."""
    norm = lambda v: np.linalg.norm(v, axis=0)
    safe = lambda v: np.where(v > 0, v, 1.0)
    x, before, w, w_before = (np.zeros_like(right) for _ in range(4))
    beta = rest = norm(right)
    v = right / safe(beta)
    cos, cos_before, sin, sin_before = np.ones_like(beta), np.ones_like(beta), np.zeros_like(beta), np.zeros_like(beta)
    for _ in range(steps):
        u = apply(v)
        alpha = (u * v).sum(axis=0)
        u = u - alpha * v - beta * before
        after = norm(u)
        diagonal = cos * alpha - cos_before * sin * beta
        length = safe(np.hypot(diagonal, after))
        w_before, w = w, (v - sin_before * beta * w_before - (sin * alpha + cos_before * cos * beta) * w) / length
        cos_before, sin_before, cos, sin = cos, sin, diagonal / length, after / length
        x += cos * rest * w
        rest = -sin * rest
        before, v, beta = v, u / safe(after), after
    return x


def _new_directions(found: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Unit vectors for what ``found`` adds to the space of ``basis``."""
    found = found / np.maximum(np.linalg.norm(found, axis=0), np.finfo(float).tiny)
    for _ in range(2):
        found = found - basis @ (basis.T @ found)
        left, sizes, _ = np.linalg.svd(found, full_matrices=False)
        found = left[:, sizes > 1e-8]
    return found[:, :basis.shape[0] - basis.shape[1]]


def largest_eigenpairs(product: Product, size: int, number: int, inner_steps: int = 5, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """The ``number`` largest eigenvalues of a symmetric matrix with ``size`` rows,
    falling, and their unit eigenvectors as columns.  ``product`` multiplies the matrix with columns."""
    number = min(number, size)
    random = np.random.default_rng(0)
    basis = np.linalg.qr(random.standard_normal((size, min(size, number + 4))))[0]
    images = product(basis)
    for _ in range(rounds):
        values, turn = np.linalg.eigh(basis.T @ images)
        values, turn = values[::-1], turn[:, ::-1]
        basis, images = basis @ turn, images @ turn
        best, theta = basis[:, :number], values[:number]
        residuals = images[:, :number] - best * theta
        # What rounding alone leaves in the products.
        exact = np.linalg.norm(residuals, axis=0) <= 8 * size * EPSILON * max(abs(values[0]), np.finfo(float).tiny)
        if exact.all():
            return theta, best
        if basis.shape[1] > 3 * number + 8:
            basis, images = basis[:, :2 * number], images[:, :2 * number]
        away = lambda v: v - best @ (best.T @ v)
        shifts = theta[~exact]
        found = minres(lambda v: away(product(away(v)) - shifts * away(v)), -away(residuals[:, ~exact]), inner_steps)
        fresh = _new_directions(found, basis)
        if not fresh.shape[1]:
            fresh = _new_directions(random.standard_normal((size, number)), basis)
        if not fresh.shape[1]:  # the basis spans the whole space
            return theta, best
        basis, images = np.hstack([basis, fresh]), np.hstack([images, product(fresh)])
    raise RuntimeError(f"{np.count_nonzero(~exact)} of {number} eigenvectors are not exact after {rounds} rounds")


def _matrix(column: pa.Array) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(vectors: DataFrame, size: int, of: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """``of`` summed over all batches of vectors; it returns ``size`` numbers for each."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(of(_matrix(batch.column(0))) for batch in batches if batch.num_rows)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["at", "value"])
    rows = vectors.select("steps").mapInArrow(partial, f"at long, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
    out = np.zeros(size, np.int64 if kind == "long" else float)
    for at, value in rows.collect():
        out[at] = value
    return out


def as_steps(vector: Column) -> Column:
    """Entries as whole numbers of steps."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS_PER_UNIT).cast("long") + SHIFT)


def _readable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, steps) of the rows whose vectors can be used."""
    whole = F.forall(vector_col, lambda c: F.coalesce(F.abs(c.cast("double")) < LIMIT, F.lit(False)))
    return vectors.filter(F.col(vector_col).isNotNull() & (F.size(vector_col) > 0) & whole).select(
        F.col(id_col).alias("id"), as_steps(F.col(vector_col)).alias("steps"))


def _fit(rows: DataFrame, size: int, components: int) -> Whitening | None:
    count = rows.count()
    if not count:
        return None
    sums = _summed(rows, size, lambda x: x.sum(axis=0), "long")
    centred = lambda x: (count * x - sums) / count

    def product(columns: np.ndarray) -> np.ndarray:
        def of(x: np.ndarray) -> np.ndarray:
            c = centred(x)
            return (c.T @ (c @ columns)).ravel()
        return _summed(rows, columns.size, of, "double").reshape(columns.shape) / count
    values, directions = largest_eigenpairs(product, size, components)
    # Directions in which the vectors do not vary cannot be scaled to unit variance.
    varied = values > 64 * size * EPSILON * max(values[0], np.finfo(float).tiny)
    values, directions = values[varied], directions[:, varied]
    total = float(_summed(rows, 1, lambda x: np.array([(centred(x) ** 2).sum()]), "double")[0]) / count
    error = 0.0
    if len(values):
        scaled = directions / np.sqrt(values)
        error = float(np.abs(scaled.T @ product(scaled) - np.eye(len(values))).max())
    return Whitening(count, sums, directions, values, total, error)


def whiten(vectors: DataFrame, components: int = 32, id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, Whitening | None]:
    """``vectors`` whitened, and what they were whitened with.

    The rows are (``id_col``, deviation, whitened): the exact squared distance
    from the mean in steps times the number of vectors (null beyond the range of
    a long), and the values along the main directions, which have unit variance
    and no correlation.

    Vectors that are null or empty, or hold a null, non-finite or huge entry, are
    left out, and so are those of another length than most.  Repeated rows count
    each time.  Where the vectors vary in fewer directions than ``components``,
    there are as many values as such directions.  Without any vector the result
    has no rows, and the second value is None."""
    rows = _readable(vectors, id_col, vector_col)
    length = rows.groupBy(F.size("steps").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = length["size"] if length else 0
    rows = stage(rows.filter(F.size("steps") == size))
    fit = _fit(rows, size, components)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            scaled = fit.directions / np.sqrt(fit.variances)
            far = fit.count * _matrix(batch.column(1)) - fit.sums
            values = np.ascontiguousarray((far / fit.count) @ scaled)
            offsets = np.arange(len(far) + 1, dtype=np.int32) * values.shape[1]
            too_far = (far.astype(float) ** 2).sum(axis=1) > 2.0 ** 62
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array((far ** 2).sum(axis=1), mask=too_far), pa.ListArray.from_arrays(offsets, values.ravel())],
                [id_col, "deviation", "whitened"])
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(project, f"`{id_col}` {kind}, deviation long, whitened array<double>"), fit
