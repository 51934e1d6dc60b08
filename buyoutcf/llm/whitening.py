"""Whitening of embeddings: uncorrelated components of equal variance.

The covariance is exact. Vectors are integers; each dimension's distance from its
least value is cut into bit planes, packed across rows into 64-bit words. The
number of rows in which two planes are both set is a population count of their AND;
these counts, weighted by the powers of two of their planes, add up to the products
of two dimensions over all rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyoutcf.llm.common import stored
from buyoutcf.llm.vectors import integer_vectors, matrix, read_embeddings

#: Entries are multiplied by SCALE and shifted by SHIFT to become integers.
SCALE, SHIFT = 64, 1_000_000
COMPONENTS = 16
#: Rows whose planes are packed and counted together.
BLOCK = 8_192
#: Planes weighted at a time: products of so many bits, summed over a block, are exact in a double.
DIGIT = 18
#: Components with a smaller share of the greatest variance have none but rounding errors.
NO_VARIANCE = 1e-10
WORD_BITS = 64


def bit_planes(x: np.ndarray) -> np.ndarray:
    """Words of the bit planes of non-negative integers: plane by column by word, rows side by side."""
    padded = np.zeros((-(-len(x) // WORD_BITS) * WORD_BITS, x.shape[1]), np.int64)
    padded[: len(x)] = x
    planes = [np.packbits((padded >> bit & 1).astype(np.uint8), axis=0).T for bit in range(int(x.max()).bit_length())]
    return np.ascontiguousarray(np.stack(planes)).view(np.uint64) if planes else np.zeros((0, x.shape[1], 1), np.uint64)


def cross_products(x: np.ndarray) -> np.ndarray:
    """Sum over rows of the product of each two columns, as integers of any size."""
    least = x.min(axis=0)
    planes = bit_planes(x - least)
    width, dims = planes.shape[:2]
    words = planes.reshape(width * dims, planes.shape[2])
    both = np.zeros((len(words), len(words)))
    for i, word in enumerate(words):
        both[i, i:] = both[i:, i] = np.bitwise_count(words[i:] & word).sum(axis=1)
    both = both.reshape(width, dims, width, dims)
    total = np.zeros((dims, dims), object)
    for i in range(0, width, DIGIT):
        for j in range(0, width, DIGIT):
            part = both[i : i + DIGIT, :, j : j + DIGIT]
            weighted = np.tensordot(2.0 ** np.arange(part.shape[2]), np.tensordot(2.0 ** np.arange(len(part)), part, 1), (0, 1))
            total += weighted.astype(np.int64).astype(object) * 2 ** (i + j)
    above, least = (x - least).sum(axis=0).astype(object), least.astype(object)
    return total + np.outer(least, above) + np.outer(above, least) + len(x) * np.outer(least, least)


def _upper(total: np.ndarray, kind: pa.DataType) -> pa.RecordBatch:
    """The upper half of a symmetric matrix, one entry a row."""
    i, j = np.triu_indices(len(total))
    return pa.record_batch({"i": pa.array(i, pa.int32()), "j": pa.array(j, pa.int32()), "total": pa.array(total[i, j].tolist(), kind)})


def _summed(partial: DataFrame, size: int) -> np.ndarray:
    """The symmetric matrix whose entries, summed per partition, are in ``partial``."""
    total = np.zeros((size, size), object)
    for i, j, value in partial.groupBy("i", "j").agg(F.sum("total")).collect():  # as many rows as pairs of dimensions
        total[i, j] = total[j, i] = value
    return total


def moments(fit: DataFrame, length: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of vectors, their sum and the sums of products of their dimensions, all exact."""
    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((length + 1, length + 1), object)
        for batch in batches:
            x = matrix(batch, length)
            for block in (x[i : i + BLOCK] for i in range(0, len(x), BLOCK)):
                # products with a column of ones are the sums and the number of rows
                total += cross_products(np.column_stack([block, np.ones(len(block), np.int64)]))
        yield _upper(total, pa.decimal128(38, 0))

    total = _summed(fit.mapInArrow(scatter, "i int, j int, total decimal(38, 0)"), length + 1)
    total = np.array([[int(value) for value in row] for row in total], object)
    return total[-1, -1], total[-1, :-1], total[:-1, :-1]


class Whitening:
    """Projection of integer vectors on the components with the greatest variance, each scaled to variance 1."""

    def __init__(self, n: int, sums: np.ndarray, products: np.ndarray, components: int) -> None:
        """Learn from ``moments``. Components without variance are left out."""
        centred = (n * products - np.outer(sums, sums)) / (n * n)  # of integers, rounded once
        values, vectors = np.linalg.eigh(centred.astype(float))
        order = np.argsort(-values, kind="stable")[:components]
        order = order[values[order] > NO_VARIANCE * values.max()]
        self.n, self.length = n, len(sums)
        self.whole, self.rest = (sums // n).astype(np.int64), (sums % n).astype(np.int64)
        self.explained = (values[order] / sum(centred.diagonal())).tolist()
        self.axes = vectors[:, order] / np.sqrt(values[order])

    def project(self, x: np.ndarray) -> np.ndarray:
        return ((x - self.whole) - self.rest / self.n) @ self.axes

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Squared distance of n * x from the sum of all vectors, exact; None beyond 64 bits."""
        apart = x - self.whole
        size = (np.square(apart - self.rest / self.n) * float(self.n) ** 2).sum(axis=1)
        if size.max(initial=0) < 2.0**62:
            return np.square(apart * self.n - self.rest).sum(axis=1).tolist()
        exact = (None if s > 2.0**64 else sum((a * self.n - r) ** 2 for a, r in zip(row, self.rest.tolist(), strict=True)) for s, row in zip(size, apart.tolist(), strict=True))
        return [d if d is not None and d < 2**63 else None for d in exact]


def identity_error(fit: DataFrame, whitening: Whitening) -> float:
    """Largest difference between the covariance of whitened vectors and the identity."""
    def covariance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(whitening.explained),) * 2)
        for batch in batches:
            whitened = whitening.project(matrix(batch, whitening.length))
            total += whitened.T @ whitened
        yield _upper(total, pa.float64())

    total = _summed(fit.mapInArrow(covariance, "i int, j int, total double"), len(whitening.explained)).astype(float)
    return float(np.abs(total / whitening.n - np.eye(len(total))).max())


def _projected(whitening: Whitening) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch, whitening.length)
            whitened = pa.FixedSizeListArray.from_arrays(whitening.project(x).ravel(), len(whitening.explained)).cast(pa.list_(pa.float64()))
            yield pa.record_batch({"vec_id": batch.column("vec_id"), "deviation": pa.array(whitening.deviations(x), pa.int64()), "whitened": whitened})

    return project


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per vector (``vec_id``, ``embedding``) and component, greatest variance first.

    ``integer_vectors`` says which vectors are left out. Every distinct integer vector
    counts once towards mean and covariance, so no copy outweighs others. Rows with
    equal or null ids each get their own result. Components without variance are left
    out; a table without two different vectors gives no rows. ``deviation`` is null
    where it exceeds 64 bits.
    """
    rows, length = integer_vectors(vectors.select("vec_id", "embedding"), "embedding", SCALE, SHIFT)
    result = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    fit = stored(rows.select("x").distinct())
    n, sums, products = moments(fit, length) if length else (0, None, None)
    whitening = Whitening(n, sums, products, components) if n > 1 else None
    if whitening is None or not whitening.explained:
        return vectors.sparkSession.createDataFrame([], result)
    error = identity_error(fit, whitening)
    projected = rows.mapInArrow(_projected(whitening), "vec_id bigint, deviation bigint, whitened array<double>")
    explained = F.array(*map(F.lit, whitening.explained))
    return projected.select("vec_id", "deviation", F.posexplode("whitened").alias("_place", "whitened")).select(
        "vec_id", (F.col("_place") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
        explained[F.col("_place")].alias("explained"), F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened components of all embeddings, for comparing them by plain distance."""
    return whiten(read_embeddings(spark, folder))
