"""Whitening of embeddings by spectral divide and conquer.

1. Spark adds up the vectors, then the products of their centred entries.
2. The covariance is split again and again.  The polar factor of the covariance less a
   shift has the eigenvalues 1 and -1, above and below the shift; it gives the
   projectors onto the two invariant subspaces, and each is split further until it
   has one dimension.  The polar factor comes from the QDWH iteration.
3. The components, one small matrix, go to all tasks, which project the vectors.

Only tables as large as the number of dimensions, or its square, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_DIMENSIONS = 8192
BLOCK_NUMBERS = 4_000_000  # vector entries that a task holds as doubles at once
EPS = np.finfo(float).eps


@dataclass(frozen=True)
class Whitening:
    """What :func:`fit_whitening` learns."""

    n: int  # vectors that took part
    sums: list  # of each dimension; exact for vectors of whole numbers
    variances: np.ndarray  # of the components, falling
    components: np.ndarray  # unit vectors, a row each
    total_variance: float


def usable(vector: Column, dimensions: int | None = None) -> Column:
    """Whether a vector has entries, all finite, and as many as asked for."""
    finite = lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))
    right_size = F.size(vector) > 0 if dimensions is None else F.size(vector) == dimensions
    return F.coalesce(right_size & F.forall(vector, finite), F.lit(False))


def _blocks(column: pa.Array) -> Iterator[np.ndarray]:
    """The vectors of a column as matrices of bounded size."""
    dimensions = len(column[0]) if len(column) else 1
    step = max(1, BLOCK_NUMBERS // dimensions)
    for i in range(0, len(column), step):
        part = column.slice(i, step)
        yield part.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(part), dimensions)


def covariance(vectors: DataFrame, column: str, mean: np.ndarray, n: int) -> np.ndarray:
    """Covariance of ``n`` vectors, all of them usable, with divisor n."""
    size = len(mean)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            for x in _blocks(batch.column(0)):
                x = x - mean
                total += x.T @ x
        rows = pa.array(list(total), pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), rows], ["i", "row"])

    sums = vectors.select(column).mapInArrow(scan, "i int, row array<double>").select("i", F.posexplode("row").alias("j", "x"))
    found = sums.groupBy("i", "j").agg(F.sum("x").alias("x")).toArrow()
    result = np.zeros((size, size))
    result[found["i"].to_numpy(), found["j"].to_numpy()] = found["x"].to_numpy()
    return (result + result.T) / (2 * n)


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Orthogonal polar factor of a symmetric matrix, by the dynamically weighted
    Halley iteration on QR decompositions."""
    size = len(matrix)
    x, low = matrix / np.linalg.norm(matrix), EPS
    for _ in range(30):
        square = low * low
        d = np.cbrt(4 * (1 - square) / square**2)
        root = np.sqrt(1 + d)
        a = root + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root)) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))
        new = b / c * x + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        new = (new + new.T) / 2
        low = min(1 - EPS, low * (a + b * square) / (1 + c * square))
        moved = np.linalg.norm(new - x)
        x = new
        if moved <= np.cbrt(EPS) * np.linalg.norm(x) and 1 - low < 1e-8:
            break
    return x


def principal_components(matrix: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` unit eigenvectors of a symmetric matrix, as rows, by falling
    eigenvalue."""
    scale, random = np.linalg.norm(matrix), np.random.default_rng(11)

    def split(part: np.ndarray, basis: np.ndarray, most: int) -> list[np.ndarray]:
        size = len(part)
        level = np.trace(part) / size
        # With one dimension, or eigenvalues that are equal to the last digits, any basis serves.
        if size == 1 or np.linalg.norm(part - level * np.eye(size)) <= size * EPS * scale:
            return list(basis.T[:most])
        diagonal = np.sort(np.diag(part))
        middle = [level, np.median(diagonal), (diagonal[0] + diagonal[-1]) / 2]
        spread = np.linalg.norm(part - level * np.eye(size))
        for shift in [*middle, *(level + spread * random.uniform(-1, 1, 60))]:
            upper = (polar_factor(part - shift * np.eye(size)) + np.eye(size)) / 2
            rank = round(np.trace(upper))
            if not 0 < rank < size or np.linalg.norm(upper @ upper - upper) > 1e-10 * size:
                continue  # the shift is outside of the eigenvalues, or is one
            start, _ = np.linalg.qr(upper @ random.standard_normal((size, rank)))
            both, _ = np.linalg.qr(upper @ start, mode="complete")
            turned = both.T @ part @ both
            if np.linalg.norm(turned[rank:, :rank]) <= 100 * size * EPS * scale:
                break
        else:
            return list(basis.T[:most])  # the eigenvalues can't be told apart in double precision
        turned = (turned + turned.T) / 2
        found = split(turned[:rank, :rank], basis @ both[:, :rank], most)
        if len(found) < most:
            found += split(turned[rank:, rank:], basis @ both[:, rank:], most - len(found))
        return found

    return np.array(split(matrix, np.eye(len(matrix)), most))


def fit_whitening(vectors: DataFrame, column: str = "embedding", most_components: int | None = None) -> Whitening | None:
    """Learn the components of the vectors in a column, all or only the first ones.

    Vectors that are null or empty, or hold null or non-finite entries, take no part.
    Where vectors differ in length, the commonest length counts (of equally common
    ones the greatest).  Repeated vectors count as often as they occur.  Components
    without variance are left out.  Without vectors the result is null.
    """
    entries = vectors.where(usable(F.col(column))).select(F.size(column).alias("size"), F.posexplode(column).alias("i", "x"))
    if dict(vectors.select(F.get(column, F.lit(0)).alias("x")).dtypes)["x"] in ("float", "double"):
        entries = entries.withColumn("x", F.col("x").cast("double"))
    totals = entries.groupBy("size", "i").agg(F.count("*").alias("n"), F.sum("x").alias("sum"))
    commonest = totals.where("i = 0").orderBy(F.desc("n"), F.desc("size")).first()
    if commonest is None:
        return None
    size, n = commonest["size"], commonest["n"]
    if size > MOST_DIMENSIONS:
        raise ValueError(f"vectors of {size} numbers are too long: the covariance of at most {MOST_DIMENSIONS} fits the driver")
    sums = [r["sum"] for r in totals.where(F.col("size") == size).orderBy("i").collect()]
    mean = np.array([float(s) / n for s in sums])
    matrix = covariance(vectors.where(usable(F.col(column), size)), column, mean, n)
    components = principal_components(matrix, most_components or size)
    variances = np.einsum("ki,ij,kj->k", components, matrix, components)
    order = [k for k in np.argsort(-variances, kind="stable") if variances[k] > size * EPS * np.trace(matrix)]
    return Whitening(n, sums, variances[order], components[order], float(np.trace(matrix)))


def whiten(vectors: DataFrame, model: Whitening, column: str = "embedding", out: str = "whitened") -> DataFrame:
    """Add the coordinates of each vector on the model's components, scaled to a
    variance of one.  A column that has the name of the new one is replaced.

    Vectors that could take no part in the fit get null.
    """
    size = len(model.sums)
    mean = np.array([float(s) / model.n for s in model.sums])
    weights = model.components.T / np.sqrt(model.variances)

    @F.arrow_udf("array<double>")
    def project(column: pa.Array) -> pa.Array:
        good = column.drop_null()
        flat = np.concatenate([((x - mean) @ weights).ravel() for x in _blocks(good)] or [np.zeros(0)])
        missing = column.is_null().to_numpy(zero_copy_only=False)
        lengths = np.where(missing, 0, weights.shape[1])
        offsets = pa.array(np.append(0, np.cumsum(lengths)), pa.int32(), mask=np.append(missing, False))
        return pa.ListArray.from_arrays(offsets, pa.array(flat))

    return vectors.withColumn(out, project(F.when(usable(F.col(column), size), F.col(column))))
