"""Whitened embeddings: uncorrelated components of equal spread, the widest first.

Spark sums the vectors and their centred products; only those sums, whose size is
the square of the vectors' dimension, reach the driver. There the covariance is
taken apart by spectral divide and conquer: the polar factor of the covariance minus
a shift tells eigenvalues above the shift from those below, its projector gives a
basis of either side, and each side is split again until single components remain.
The components go to every task, which projects its own rows.

Entries are first put on a grid of whole numbers, so that sums and each vector's
distance from the mean are exact. Vectors that are missing, hold missing or
non-finite entries, or aren't of the table's commonest length are left out, and so
are entries too large for exact sums (beyond 2**31 steps). Repeated rows
and repeated or missing ids count and return like any others. Directions in which
all vectors are equal can't be scaled and give no component; a table without usable
vectors, or with a single distinct one, gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

STEPS = 64  # grid steps to a unit
FARTHEST = 2.0 ** 31  # in steps; sums of such entries stay exact


@dataclass(frozen=True)
class Components:
    """What a table's vectors have in common: their number, sums, and components (one a column)."""

    n: int
    sums: np.ndarray
    basis: np.ndarray
    eigenvalues: np.ndarray
    trace: float

    @property
    def scaled(self) -> np.ndarray:
        """The matrix that turns centred vectors into whitened ones."""
        return self.basis / np.sqrt(self.eigenvalues)


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix: its eigenvectors, with the eigenvalues' signs as eigenvalues.

    Dynamically weighted Halley steps by QR: `low` bounds the smallest singular value
    from below, and each step's weights are the best ones for that bound.
    """
    x = a / np.linalg.norm(a)
    low, eye = np.finfo(float).eps / 4, np.eye(len(a))
    for _ in range(30):
        square = low * low
        d = np.cbrt(4 * (1 - square) / (square * square))
        p = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * np.sqrt(1 + d))) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        upper, lower = np.split(np.linalg.qr(np.vstack([np.sqrt(r) * x, eye]))[0], 2)
        new = q / r * x + (p - q / r) / np.sqrt(r) * upper @ lower.T
        new = (new + new.T) / 2
        low = min(low * (p + q * square) / (1 + r * square), 1.0)
        moved, x = np.linalg.norm(new - x), new
        if moved < 1e-9 and 1 - low < 1e-12:  # steps converge cubically
            break
    return x


def split(a: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray] | None:
    """Bases of the invariant subspaces above and below the shift, None if one of them is empty."""
    projector = (polar_factor(a - shift * np.eye(len(a))) + np.eye(len(a))) / 2
    above = round(float(np.trace(projector)))
    if not 0 < above < len(a):
        return None
    start = np.random.default_rng(0).standard_normal((len(a), above))
    basis = np.linalg.qr(projector @ np.linalg.qr(projector @ start)[0], mode="complete")[0]
    return basis[:, :above], basis[:, above:]


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors of a symmetric matrix by splitting its spectrum again and again."""
    size, found, waiting = np.linalg.norm(a), [], [np.eye(len(a))]
    while waiting:
        basis = waiting.pop()
        part = basis.T @ a @ basis
        part = (part + part.T) / 2
        mean = float(np.trace(part)) / len(part)
        # Where all eigenvalues are equal, any basis consists of eigenvectors.
        halves = None
        if np.linalg.norm(part - mean * np.eye(len(part))) > np.finfo(float).eps * size:
            # The median halves the work; the mean always lies between the eigenvalues.
            halves = split(part, float(np.median(np.diag(part)))) or split(part, mean)
        if halves is None:
            found += [(float(v @ a @ v), v) for v in basis.T]
        else:
            waiting += [basis @ half for half in halves]
    found.sort(key=lambda pair: -pair[0])
    return np.array([e for e, _ in found]), np.array([v for _, v in found]).T


def grid(vectors: pa.Array, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors are usable, and those on the grid, without the offset: whole numbers as doubles."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    usable = pc.fill_null(pc.equal(pc.list_value_length(vectors), dim), False).to_numpy(zero_copy_only=False)
    values = vectors.filter(pa.array(usable)).flatten().to_numpy(zero_copy_only=False)  # a missing entry is NaN here
    steps = np.floor(values.astype(float).reshape(-1, dim) * STEPS)
    exact = (np.abs(steps) < FARTHEST).all(axis=1)  # false for NaN
    usable[usable] = exact
    return usable, steps[exact]


def _summed(vectors: DataFrame, dim: int, width: int, of: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of `of(rows)`, a vector of `width` numbers, over all rows; each task adds up its own first."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total = total + of(grid(batch.column(0), dim)[1])
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(total)], ["i", "v"])

    rows = vectors.mapInArrow(partial, f"i long, v {kind}").groupBy("i").agg(F.sum("v").alias("v")).collect()
    total = np.zeros(width, dtype=np.int64 if kind == "long" else float)
    for i, v in rows:
        total[i] = v
    return total


def _covariance(vectors: DataFrame, dim: int, width: int, n: int, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Covariance, divisor n, of the vectors that `of` makes of the grid's; their mean is zero but for rounding."""
    def products(steps: np.ndarray) -> np.ndarray:
        rows = of(steps)
        return np.concatenate([rows.sum(axis=0), (rows.T @ rows).ravel()])

    total = _summed(vectors, dim, width + width * width, products, "double") / n
    return total[width:].reshape(width, width) - np.outer(total[:width], total[:width])


def fit(vectors: DataFrame, most: int = 32) -> Components | None:
    """The up to `most` widest components of a one-column table of vectors, None if there are none."""
    name = vectors.columns[0]
    common = vectors.filter(F.size(name) > 0).groupBy(F.size(name).alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    if common is None:
        return None
    dim = common["d"]
    sums = _summed(vectors, dim, dim + 1, lambda s: np.append(s.sum(axis=0), len(s)).astype(np.int64), "long")
    n, sums = int(sums[-1]), sums[:-1]
    if n == 0:
        return None
    mean = sums / n
    covariance = _covariance(vectors, dim, dim, n, lambda s: s - mean)
    trace = float(np.trace(covariance))
    if trace <= 0:
        return None
    values, basis = eigenvectors(covariance)
    real = np.flatnonzero(values > dim * np.finfo(float).eps * values[0])[:most]
    return Components(n, sums, basis[:, real], values[real], trace)


def identity_error(vectors: DataFrame, c: Components) -> float:
    """The largest entry by which the whitened vectors' covariance differs from the identity, measured on all rows."""
    mean, scaled = c.sums / c.n, c.scaled
    k = scaled.shape[1]
    return float(np.abs(_covariance(vectors, len(mean), k, c.n, lambda s: (s - mean) @ scaled) - np.eye(k)).max())


def deviations(steps: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Per row, the exact sum over dimensions of (n * value - sum)**2, None where it needs more than 64 bits."""
    near = sums // n  # the mean's whole part; what is left over is below n
    gap, rest = steps.astype(np.int64) - near, sums - n * near
    if np.abs(gap).max(initial=0) * float(max(n, np.abs(gap).max(initial=0))) * len(near) > 2 ** 62:
        gap, rest = gap.astype(object), rest.astype(object)  # Python's whole numbers have no limit
    squares, mixed = ((gap * other).sum(axis=1).astype(object) for other in (gap, rest))
    total = n * n * squares - 2 * n * mixed + sum(int(r) ** 2 for r in rest)
    return [t if t < 2 ** 63 else None for t in total]


def whitened(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", most: int = 32) -> DataFrame:
    """One row per usable vector and component, numbered from 1 by falling share of the variance.

    `deviation` is the vector's exact squared distance from the mean, times n**2; it is
    NULL where 64 bits can't hold it. `explained` is the component's share of the
    variance, `identity_error` how far the whitened vectors are from uncorrelated.
    """
    vectors = table.select(vector_column)
    schema = T.StructType([T.StructField(id_column, table.schema[id_column].dataType)]).add("component", "integer").add("n", "long").add(
        "deviation", "long").add("whitened", "double").add("explained", "double").add("identity_error", "double")
    c = fit(vectors, most)
    if c is None:
        return table.sparkSession.createDataFrame([], schema)
    error, mean, scaled, (dim, k) = identity_error(vectors, c), c.sums / c.n, c.scaled, c.basis.shape
    n, sums, shares = c.n, c.sums, c.eigenvalues / c.trace

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, steps = grid(batch.column(1), dim)
            rows = len(steps)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).filter(pa.array(usable)).take(pa.array(np.repeat(np.arange(rows), k))),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)),
                pa.array(np.full(rows * k, n)),
                pa.array(deviations(steps, n, sums), pa.int64()).take(pa.array(np.repeat(np.arange(rows), k))),
                pa.array(((steps - mean) @ scaled).ravel()),
                pa.array(np.tile(shares, rows)),
                pa.array(np.full(rows * k, error))], schema.names)

    return table.select(id_column, vector_column).mapInArrow(project, schema)
