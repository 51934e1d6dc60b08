"""Pack tokenised documents into training sequences by hierarchical best fit.

Every task packs its own documents best-fit, longest first, and lets go of
sequences that are nearly full. The pieces of all others rise through a tree: the
underfull sequences of neighbouring tasks are opened and packed again together,
until one group is left. A group with more pieces than a task should hold is split by
hash, so that each part has the same mixture of lengths; none is left behind.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyoutcf.llm.common import read_documents, stored
from buyoutcf.llm.token_ids import vocabulary_path, word_ids

#: Tokens of a sequence.
CAPACITY = 2048
#: Free tokens from which a sequence is worth packing again.
LOOSE = 8
#: Groups that merge into one.
FAN_IN = 8
#: Pieces that a task packs at a time.
PACKED_TOGETHER = 200_000

_PIECE = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
#: A piece with its place: the task or group that packed it, a sequence there, the offset in it and what that leaves free.
_PLACED = f"{_PIECE}, home bigint, sequence bigint, offset bigint, free int"
_ARROW = pa.schema([
    ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
    ("home", pa.int64()), ("sequence", pa.int64()), ("offset", pa.int64()), ("free", pa.int32()),
])
#: Parts of a group, and sequences of a part, at most: powers of two for numbering them.
_PARTS, _SEQUENCES = 1 << 18, 1 << 18


def best_fit(lengths: list[int], capacity: int = CAPACITY) -> list[list[int]]:
    """Positions of items per bin: longest item first, into the fullest bin that takes it."""
    bins: list[list[int]] = []
    by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_sizes = 0  # bit f is set if a bin has f free
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        size = lengths[item]
        fits = open_sizes >> size
        if fits:
            free = size + (fits & -fits).bit_length() - 1
            place = by_free[free].pop()
            if not by_free[free]:
                open_sizes ^= 1 << free
        else:
            free, place = capacity, len(bins)
            bins.append([])
        bins[place].append(item)
        if free > size:
            by_free[free - size].append(place)
            open_sizes |= 1 << (free - size)
    return bins


def place(lengths: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of each item's sequence, its offset there, and the tokens that the sequence leaves free."""
    sequence, offset, free = (np.zeros(len(lengths), np.int64) for _ in range(3))
    for number, items in enumerate(best_fit(lengths)):
        at = 0
        for item in items:
            sequence[item], offset[item] = number, at
            at += lengths[item]
        free[items] = CAPACITY - at
    return sequence, offset, free


def _pack_texts(path: str, end: int):
    """Arrow task that encodes texts, cuts long ones and packs the pieces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, home, packed = word_ids(path), TaskContext.get().partitionId(), 0
        pieces: list[tuple[int | None, int, int, int, int]] = []

        def close() -> pa.RecordBatch:
            columns = list(zip(*pieces, strict=True))
            sequence, offset, free = place(columns[3])
            return pa.RecordBatch.from_arrays([
                pa.array(values, field.type) for values, field in
                zip([*columns, np.full(len(pieces), home), sequence + packed * _SEQUENCES, offset, free], _ARROW, strict=True)
            ], schema=_ARROW)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                data = ids.text(text, end)
                for piece, at in enumerate(range(0, len(data), 4 * CAPACITY)):
                    part = data[at : at + 4 * CAPACITY]
                    pieces.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
                    if len(pieces) == PACKED_TOGETHER:
                        yield close()
                        pieces, packed = [], packed + 1
        if pieces:
            yield close()

    return run


def _pack_again(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    """Pack the pieces of one part of a group anew."""
    # in an order of their own, so that a task that runs again packs alike
    rows = rows.sort_by([(name, "ascending") for name in ("doc_id", "piece", "ids_crc32")])
    home, part = (k.as_py() for k in key)
    sequence, offset, free = place(rows["length"].to_pylist())
    places = {"home": np.full(len(rows), home), "sequence": sequence + part * _SEQUENCES, "offset": offset, "free": free}
    columns = [pa.array(places[f.name], f.type) if f.name in places else rows[f.name] for f in _ARROW]
    return pa.Table.from_arrays(columns, schema=_ARROW)


def place_pieces(docs: DataFrame, vocabulary: str | None = None, end: int = 0) -> DataFrame:
    """Every piece of every document with its place in sequences of at most CAPACITY tokens.

    docs: doc_id, text; other columns are ignored. A document is the ids of its
    whole text and the end id; null counts as empty. Documents longer than a
    sequence are cut into full pieces and a rest, others stay whole. Returns doc_id,
    piece (from 0), start, length, ids_crc32, sequence_id and offset. Repeated rows
    are packed each; an empty table gives no sequence.
    """
    packed = stored(docs.select("doc_id", "text").mapInArrow(_pack_texts(vocabulary or vocabulary_path(), end), _PLACED))
    groups, level, done = (packed.agg(F.max("home")).first()[0] or 0) + 1, 0, []
    while True:
        number = ((F.lit(level) * F.lit(1 << 20) + F.col("home")) * _PARTS * _SEQUENCES + F.col("sequence")).alias("sequence_id")
        columns = ["doc_id", "piece", "start", "length", "ids_crc32", number, "offset"]
        if groups == 1:
            done.append(packed.select(columns))
            break
        done.append(packed.where(F.col("free") < LOOSE).select(columns))
        loose = packed.where(F.col("free") >= LOOSE).withColumn("home", F.floor(F.col("home") / FAN_IN))
        parts = loose.groupBy("home").agg(F.ceil(F.count("*") / PACKED_TOGETHER).alias("parts"))
        part = F.pmod(F.xxhash64("sequence", "offset", "doc_id"), F.col("parts"))
        again = loose.join(parts, "home").withColumn("part", part).drop("parts")
        packed = stored(again.groupBy("home", "part").applyInArrow(_pack_again, _PLACED))
        groups, level = -(-groups // FAN_IN), level + 1
    out = done[0]
    for more in done[1:]:
        out = out.unionAll(more)
    return out


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    return place_pieces(read_documents(spark, folder))
