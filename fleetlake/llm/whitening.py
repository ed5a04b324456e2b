"""Whitening of embeddings along their leading principal components.

The components are eigenvectors of the covariance matrix, which is never formed:
Spark multiplies it with a few vectors at a time, one pass over the distinct
embeddings each, and adds the parts up by coordinate. The eigenvectors come from a
block Jacobi-Davidson iteration. Each round takes the best approximations that its
subspace holds, locks those whose residuals are as small as doubles allow, and widens
the subspace by approximate solutions of the others' correction equations, for which
some steps of MINRES share their passes. Only vectors of one embedding's length
ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from .texts import written

#: Embeddings are fitted and projected on a grid of this many steps per unit.
GRID = 256
#: A residual this small beside the largest eigenvalue is as good as doubles give.
PRECISION = 1e-13

Multiply = Callable[[np.ndarray], np.ndarray]


def _on_grid(vectors: pa.ListArray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors are whole (not null, all entries finite), and those as whole numbers of grid steps."""
    row = pc.list_parent_indices(vectors).to_numpy()
    entries = pc.list_flatten(vectors).cast(pa.float64()).to_numpy(zero_copy_only=False)  # a null becomes NaN
    sizes = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy()
    place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    steps = np.zeros((len(vectors), length))
    steps[row, place] = np.floor(GRID * entries)
    whole = np.isfinite(steps).all(1) & vectors.is_valid().to_numpy(zero_copy_only=False)
    with np.errstate(invalid="ignore"):
        numbers = np.where(steps[whole] >= 2.0**63, np.iinfo(np.int64).max, np.maximum(steps[whole], -(2.0**63)).astype(np.int64))
    return whole, numbers


def _matrix(column: pa.Array, length: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int64).reshape(-1, length)


def distinct_vectors(vectors: DataFrame, length: int, vector_col: str) -> DataFrame:
    """``x``: each distinct vector of grid steps once, as little-endian 64-bit numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = _on_grid(batch.column(0), length)[1]
            yield pa.RecordBatch.from_arrays([pa.array([v.tobytes() for v in numbers], pa.binary())], ["x"])

    return vectors.select(vector_col).mapInArrow(run, "x binary").distinct()


def _column_sums(x: DataFrame, length: int) -> tuple[int, list[int]]:
    """The number of vectors and the exact sum of each coordinate."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = _matrix(batch.column(0), length)
            high, low = (numbers >> 32).sum(0), (numbers & 0xFFFFFFFF).sum(0)
            rows = np.full(length, len(numbers))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (np.arange(length), high, low, rows)], ["at", "high", "low", "n"])

    exact = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("high", "low", "n")]
    parts = x.mapInArrow(run, "at long, high long, low long, n long").groupBy("at").agg(*exact).orderBy("at").collect()
    return (int(parts[0].n) if parts else 0), [(int(p.high) << 32) + int(p.low) for p in parts]


def covariance_product(x: DataFrame, n: int, mean: np.ndarray) -> tuple[Multiply, float]:
    """Multiplication of the covariance matrix of ``x`` with the columns of a matrix, and the matrix's trace.

    Vectors are centred before they are multiplied. Each task sends one number for each
    coordinate and column, so what is gathered does not grow with the rows.
    """
    length = len(mean)

    def summed(part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                found = part(_matrix(batch.column(0), length) - mean)
                total = found if total is None else total + found
            if total is not None:
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "value"])

        sums = x.mapInArrow(run, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).collect()
        return np.array([r.value for r in sorted(sums)]) / n

    def multiply(columns: np.ndarray) -> np.ndarray:
        return summed(lambda centred: (centred.T @ (centred @ columns)).ravel()).reshape(columns.shape)

    return multiply, float(summed(lambda centred: np.square(centred).sum(0)).sum())


def _minres(multiply: Multiply, residuals: np.ndarray, values: np.ndarray, found: list[np.ndarray], steps: int) -> np.ndarray:
    """Approximate solutions of the correction equations, one for each column of ``residuals``.

    Column ``i`` solves ``(A - values[i]) t = -residual`` orthogonally to ``found[i]``. The columns'
    bases grow side by side, so each step costs one multiplication for all.
    """

    def outside(vectors: np.ndarray) -> np.ndarray:
        for _ in range(2):
            vectors = np.column_stack([v - q @ (q.T @ v) for v, q in zip(vectors.T, found)])
        return vectors

    start = outside(-residuals)
    sizes = np.linalg.norm(start, axis=0)
    basis = [start / np.maximum(sizes, 1e-300)]
    small = np.zeros((residuals.shape[1], steps + 1, steps))
    for step in range(steps):
        new = outside(multiply(basis[-1]) - basis[-1] * values)
        for _ in range(2):
            for i, old in enumerate(basis):
                along = (old * new).sum(0)
                small[:, i, step] += along
                new = new - old * along
        small[:, step + 1, step] = np.linalg.norm(new, axis=0)
        basis.append(new / np.maximum(small[:, step + 1, step], 1e-300))
    solved = []
    for i, size in enumerate(sizes):
        weights = np.linalg.lstsq(small[i], np.eye(steps + 1)[0] * size)[0]
        solved.append(sum(b[:, i] * w for b, w in zip(basis, weights)))
    return np.column_stack(solved)


def _orthogonal(new: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``new`` adds to ``basis``."""
    for _ in range(2):
        new = new - basis @ (basis.T @ new)
        norms = np.linalg.norm(new, axis=0)
        new = new[:, norms > 1e-300] / norms[norms > 1e-300]
        left, strength, _ = np.linalg.svd(new, full_matrices=False)
        new = left[:, strength > 1e-8]
    return new


def leading_eigenvectors(
    multiply: Multiply, length: int, wanted: int, block: int = 16, steps: int = 2, most_dims: int = 64, most_rounds: int = 200
) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns.

    ``block`` approximations are improved together: those after the wanted ones keep near
    eigenvalues from slowing these. Beyond ``most_dims`` the subspace is cut to its best directions.
    """
    wanted, block = min(wanted, length), min(max(block, wanted), length)
    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((length, block)))[0]
    product = multiply(basis)
    for _ in range(most_rounds):
        small = basis.T @ product
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        vectors, product = basis @ turn, product @ turn
        residuals = product[:, :block] - vectors[:, :block] * values[:block]
        locked = np.linalg.norm(residuals, axis=0) <= PRECISION * max(values[0], 1e-300)
        if locked[:wanted].all():
            return values[:wanted], vectors[:, :wanted]
        if vectors.shape[1] + block > max(most_dims, 3 * block):
            vectors, product = vectors[:, : 2 * block], product[:, : 2 * block]
        open_ = np.flatnonzero(~locked)
        found = [np.column_stack([vectors[:, :block][:, locked], vectors[:, i]]) for i in open_]
        new = _orthogonal(_minres(multiply, residuals[:, open_], values[open_], found, steps), vectors)
        if not new.shape[1]:
            return values[:wanted], vectors[:, :wanted]  # the subspace holds all that the residuals can add
        basis, product = np.column_stack([vectors, new]), np.column_stack([product, multiply(new)])
    raise RuntimeError(f"the eigenvectors did not settle in {most_rounds} rounds")


@dataclass(frozen=True)
class Whitening:
    """What a fit needs to project vectors. ``sums`` are exact; ``explained`` are shares of the whole variance."""

    n: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray
    identity_error: float


def fit_whitening(vectors: DataFrame, components: int = 4, vector_col: str = "embedding") -> Whitening:
    """The leading principal components of the distinct vectors, each counted once.

    Components without variance are left out, so equal vectors or none give a fit without components.
    """
    length = vectors.agg(F.max(F.size(vector_col))).first()[0] or 0
    if length <= 0:
        return Whitening(0, [], np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    x = written(distinct_vectors(vectors, length, vector_col), "vectors")
    n, sums = _column_sums(x, length)
    if not n:
        return Whitening(0, [0] * length, np.zeros(0), np.zeros((length, 0)), np.zeros(0), 0.0)
    multiply, trace = covariance_product(x, n, np.array([s / n for s in sums]))
    values, found = leading_eigenvectors(multiply, length, components)
    varied = values > PRECISION * max(trace, 1e-300)
    values, found = values[varied], found[:, varied]
    # One more pass measures the covariance of what the fit gives.
    scaled = found / np.sqrt(values)
    error = np.abs(scaled.T @ multiply(scaled) - np.eye(len(values))).max() if len(values) else 0.0
    return Whitening(n, sums, values, found, values / trace if trace else values, float(error))


def whiten(vectors: DataFrame, fit: Whitening, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Every vector along each component: ``id_col, component, n, deviation, whitened, explained, identity_error``.

    Vectors that are null or hold a null, infinite or NaN entry have no rows; repeated ones have theirs
    each. Entries go down to the grid, those too large for it to its end, and a vector shorter than
    the others ends in zeros. ``n`` is the number of distinct vectors, ``deviation`` the squared distance from
    their mean times ``n`` squared, exact, and null where it exceeds a long. ``identity_error`` is the
    largest difference between the covariance of the whitened vectors and the identity.
    """
    length, count = len(fit.sums), len(fit.values)
    sums = np.array([(s + 2**63) % 2**64 - 2**63 for s in fit.sums], np.int64)
    mean = np.array([s / fit.n for s in fit.sums]) if fit.n else np.zeros(length)
    scaled = fit.vectors / np.sqrt(fit.values)
    columns = {"component": "int", "n": "long", "deviation": "long", "whitened": "double", "explained": "double", "identity_error": "double"}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole, x = _on_grid(batch.column(1), length)
            centred = x - mean
            # Whole numbers wrap around at 64 bits, so a sum that fits comes out right whatever lies between.
            away = x * np.int64(fit.n) - sums
            deviation = (away * away).sum(1)
            too_large = (np.square(centred).sum(1) * float(fit.n) ** 2 > 2.0**63) | (deviation < 0)
            rows, each = len(x), lambda values: pa.array(np.tile(values, len(x)))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).filter(pa.array(whole)).take(pa.array(np.repeat(np.arange(rows), count))),
                    each(np.arange(1, count + 1, dtype=np.int32)),
                    pa.array(np.full(rows * count, fit.n)),
                    pa.array(np.repeat(deviation, count), mask=np.repeat(too_large, count)),
                    pa.array((centred @ scaled).ravel()),
                    each(fit.explained),
                    pa.array(np.full(rows * count, fit.identity_error)),
                ],
                [id_col, *columns],
            )

    schema = StructType([vectors.schema[id_col], *(StructField(c, _parse_datatype_string(t)) for c, t in columns.items())])
    rows = vectors.select(id_col, vector_col)
    return (rows if count else rows.limit(0)).mapInArrow(run, schema)
