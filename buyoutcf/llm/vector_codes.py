"""Short codes for vectors: each part of a vector is named by the nearest entry of a codebook.

The nearest entry is found by equal-average search. Entries lie in the order of the
sum of their components. Two parts whose sums differ by g are at least g**2 / dimension
apart, so a search that starts at a part's own sum ends once this bound exceeds the
best distance found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyoutcf.llm.common import stored
from buyoutcf.llm.vectors import integer_vectors, matrix, read_embeddings
from buyoutcf.operators.broadcast import bounded_broadcast

SCALE = 1_024
PARTS, ENTRIES, ROUNDS = 4, 256, 4
#: Parts with neighbouring sums searched together, and entries they are compared with at a time.
TILE, STEP = 512, 32

Assign = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def _nearest_in_tile(parts: np.ndarray, entries: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``nearest`` for a few parts; entries lie in the order of their sums and have ``numbers``."""
    size, sums, own = parts.shape[1], entries.sum(axis=1), parts.sum(axis=1)
    best, index = np.full(len(parts), np.inf, parts.dtype), np.full(len(parts), len(entries))
    low = high = int(np.searchsorted(sums, own[len(own) // 2]))
    norms, own_norms = (entries * entries).sum(axis=1), (parts * parts).sum(axis=1)
    while True:
        blocks = []
        # parts on the other side of the next sum may still find their own further on, so their gap is 0
        if low > 0 and (np.maximum(own - sums[low - 1], 0) ** 2 <= size * best).any():
            blocks.append(slice(max(0, low - STEP), low))
            low = blocks[-1].start
        if high < len(entries) and (np.maximum(sums[high] - own, 0) ** 2 <= size * best).any():
            blocks.append(slice(high, min(len(entries), high + STEP)))
            high = blocks[-1].stop
        if not blocks:
            return index, best
        for block in blocks:
            distance = own_norms[:, None] - 2 * (parts @ entries[block].T) + norms[block]
            least = distance.min(axis=1)
            first = np.where(distance == least[:, None], numbers[block], len(entries)).min(axis=1)
            better = (least < best) | ((least == best) & (first < index))
            best, index = np.where(better, least, best), np.where(better, first, index)


def nearest(parts: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry of each part (of equally near ones the lowest), and its squared distance."""
    largest = max(int(np.abs(a).max(initial=0)) for a in (parts, codebook))
    # doubles hold these integers exactly; integers of any size replace them where they would not
    kind = float if (2 * largest * parts.shape[1]) ** 2 < 2**53 else object
    by_sum = np.argsort(codebook.sum(axis=1), kind="stable")
    entries = codebook[by_sum].astype(kind)
    index, distance = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64 if kind is float else object)
    rows = np.argsort(parts.sum(axis=1), kind="stable")
    for tile in (rows[i : i + TILE] for i in range(0, len(rows), TILE)):
        index[tile], distance[tile] = _nearest_in_tile(parts[tile].astype(kind), entries, by_sum)
    return index, distance


def _cuts(length: int) -> list[slice]:
    """Equal consecutive parts; where the length does not allow it, they differ by one."""
    ends = [length * i // PARTS for i in range(PARTS + 1)]
    return [slice(a, b) for a, b in zip(ends, ends[1:])]


def _refined(vectors: DataFrame, length: int, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """Every entry replaced by the mean (rounded down) of the parts nearest to it; unused ones stay."""
    cuts = _cuts(length)

    def partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # of each entry's parts, the sum of every component and, last, the number
        totals = [np.zeros((len(book), book.shape[1] + 1), np.int64) for book in codebooks]
        for batch in batches:
            x = matrix(batch, length)
            for cut, book, total in zip(cuts, codebooks, totals, strict=True):
                index, _ = nearest(x[:, cut], book)
                order = np.argsort(index, kind="stable")
                used, starts = np.unique(index[order], return_index=True)
                if len(used):
                    total[used] += np.add.reduceat(np.column_stack([x[:, cut], np.ones(len(x), np.int64)])[order], starts)
        for part, total in enumerate(totals):
            used = np.flatnonzero(total[:, -1])
            yield pa.record_batch({
                "part": pa.array(np.full(len(used), part), pa.int32()), "entry": pa.array(used, pa.int32()),
                "n": pa.array(total[used, -1], pa.int64()), "sums": pa.array(total[used, :-1].tolist(), pa.list_(pa.int64())),
            })

    partial = vectors.mapInArrow(partial_sums, "part int, entry int, n bigint, sums array<bigint>")
    sums = [F.sum(F.get("sums", F.lit(i))) for i in range(max(cut.stop - cut.start for cut in cuts))]
    refined = [book.copy() for book in codebooks]
    for part, entry, n, *total in partial.groupBy("part", "entry").agg(F.sum("n"), *sums).collect():  # a row an entry
        refined[part][entry] = [s // n for s in total[: refined[part].shape[1]]]
    return refined


def learn_codebooks(vectors: DataFrame, length: int, rounds: int = ROUNDS) -> list[np.ndarray]:
    """A codebook for each part of the integer vectors, from the first ``ENTRIES`` vectors by id and all others."""
    first = vectors.select("x", "vec_id").orderBy(F.col("vec_id").asc_nulls_last(), "x").limit(ENTRIES).collect()
    start = np.array([row["x"] for row in first], np.int64).reshape(len(first), length)
    codebooks = [start[:, cut] for cut in _cuts(length)]
    for _ in range(rounds if len(start) else 0):
        codebooks = _refined(vectors, length, codebooks)
    return codebooks


def encode(vectors: DataFrame, length: int, codebooks: list[np.ndarray]) -> DataFrame:
    """Code of every vector (two hexadecimal digits a part) and its squared distance from what the code stands for."""
    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch, length)
            found = [nearest(x[:, cut], book) for cut, book in zip(_cuts(length), codebooks, strict=True)]
            digits = np.column_stack([index for index, _ in found]).astype(np.uint8).tobytes().hex()
            width = 2 * len(codebooks)
            errors = sum(distance for _, distance in found).tolist()
            yield pa.record_batch({
                "vec_id": batch.column("vec_id"), "label": batch.column("label"),
                "code": pa.array([digits[i : i + width] for i in range(0, len(digits), width)], pa.string()),
                "error": pa.array([e if e < 2**63 else None for e in errors], pa.int64()),
            })

    label = vectors.schema["label"].dataType.simpleString()
    return vectors.select("vec_id", "label", "x").mapInArrow(codes, f"vec_id bigint, label {label}, code string, error bigint")


def compress(vectors: DataFrame) -> DataFrame:
    """Code and error of every vector (``vec_id``, ``embedding``, ``label``), with the error of all vectors of its label.

    ``integer_vectors`` says which vectors are left out. Rows with equal or null ids
    each get their own result. Fewer than ``ENTRIES`` vectors make smaller codebooks.
    ``codebooks_sha256`` is the hash of all entries' components, comma-separated. Errors
    beyond 64 bits are null.
    """
    rows, length = integer_vectors(vectors.select("vec_id", "embedding", "label"), "embedding", SCALE)
    codebooks = learn_codebooks(rows, length)
    text = ",".join(str(value) for book in codebooks for value in book.ravel().tolist())
    coded = stored(encode(rows, length, codebooks))
    per_label = bounded_broadcast(coded.groupBy(F.col("label").alias("_label")).agg(F.try_sum("error").alias("label_error")))
    return coded.join(per_label, coded["label"].eqNullSafe(per_label["_label"])).select(
        "vec_id", "code", "error", "label_error", F.lit(hashlib.sha256(text.encode()).hexdigest()).alias("codebooks_sha256"),
    )


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Four-byte codes of all embeddings, for keeping and searching them in little memory."""
    return compress(read_embeddings(spark, folder))
