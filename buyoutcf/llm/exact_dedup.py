"""Exact copies by an extendible-hash index kept in shared files.

The index has one entry per distinct text. Its directory starts with a single
bucket and doubles wherever a bucket holds too many hashes, so bucket sizes stay
even whatever the data looks like. Each bucket is owned by one task, which
chains texts that share a hash and tells them apart by their bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buyoutcf.llm.common import ascii_lower, read_documents, stored

#: Most distinct hashes in a bucket, unless they all share the bits that the directory looks at.
BUCKET_ENTRIES = 5_000
#: Most bits of a hash that the directory looks at. Owners read their buckets in a stream, however large.
DEPTH = 16
#: Spare bits of the histogram below the depth that evenly spread hashes need.
SPARE_BITS = 4
#: Bytes of different texts that a task holds while it adds up copies.
HELD_BYTES = 8_000_000

_COPIES = pa.schema([("hash", pa.int64()), ("text", pa.binary()), ("doc_id", pa.int64()), ("copies", pa.int64())])
_ENTRIES = pa.schema([
    ("bucket", pa.int32()), ("hash", pa.int64()), ("chain", pa.int32()),
    ("keep_id", pa.int64()), ("group_size", pa.int64()), ("text_sha256", pa.string()),
])


def split_buckets(counts: dict[int, int], depth: int, most: int = BUCKET_ENTRIES) -> list[tuple[int, int]]:
    """Directory as (first slot, local depth) per bucket.

    counts: hashes per slot, slots being the first ``depth`` bits. A bucket over
    ``most`` is split by its next bit until it fits or has no bits left.
    """
    upto = [0]
    for slot in range(2**depth):
        upto.append(upto[-1] + counts.get(slot, 0))
    todo, done = [(0, 0)], []
    while todo:
        first, local = todo.pop()
        width = 2 ** (depth - local)
        if local < depth and upto[first + width] - upto[first] > most:
            todo += [(first + width // 2, local + 1), (first, local + 1)]
        else:
            done.append((first, local))
    return done


def _slot(depth: int) -> Column:
    """The first ``depth`` bits of a hash."""
    return F.shiftrightunsigned("hash", 64 - depth) if depth else F.lit(0).cast("long")


def _chain(chain: list[list], text: bytes, doc_id: int | None, copies: int) -> int:
    """Add copies of a text to the chain of its hash, comparing bytes; returns the bytes it newly holds.

    Links are [text, largest doc_id, copies].
    """
    for link in chain:
        if link[0] == text:
            link[1] = doc_id if link[1] is None else link[1] if doc_id is None else max(link[1], doc_id)
            link[2] += copies
            return 0
    chain.append([text, doc_id, copies])
    return len(text)


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Copies within a task as one row each, before texts move."""
    chains: dict[int, list[list]] = {}
    held = 0

    def rows() -> pa.RecordBatch:
        links = [(hash_, *link) for hash_, chain in chains.items() for link in chain]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*links, strict=True), _COPIES, strict=True)], schema=_COPIES)

    for batch in batches:
        for hash_, text, doc_id in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            held += _chain(chains.setdefault(hash_, []), text, doc_id, 1)
            if held > HELD_BYTES:
                yield rows()
                chains, held = {}, 0
    if chains:
        yield rows()


def _own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index entries of the buckets of a task, whose rows come hash by hash."""
    last, chain = None, []

    def entries() -> list[tuple]:
        return [(*last, place, doc_id, copies, hashlib.sha256(text).hexdigest()) for place, (text, doc_id, copies) in enumerate(chain)]

    def written(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([row[i] for row in found], f.type) for i, f in enumerate(_ENTRIES)], schema=_ENTRIES)

    for batch in batches:
        found = []
        for bucket, hash_, text, doc_id, copies in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if last != (bucket, hash_):
                found += entries()
                last, chain = (bucket, hash_), []
            _chain(chain, text, doc_id, copies)
        yield written(found)
    yield written(entries())


def build_index(docs: DataFrame, entries: DataFrame) -> DataFrame:
    """Index of distinct texts: bucket, hash, chain, keep_id, group_size, text_sha256.

    The task that owns a bucket chains the different texts of each hash, tells them
    apart by their bytes and finds the row that stays; chain is the place in it. A
    task first adds up its own copies, so a text that a third of all rows share moves
    once a task.
    """
    n = entries.agg(F.approx_count_distinct("hash")).first()[0]
    depth = min(DEPTH, max(0, n // BUCKET_ENTRIES).bit_length() + SPARE_BITS)
    slots = entries.select("hash").distinct().groupBy(_slot(depth).alias("slot")).count()
    directory = split_buckets({r["slot"]: r["count"] for r in slots.collect()}, depth)  # 2**DEPTH slots at most
    slots = docs.sparkSession.createDataFrame(
        [(slot, number) for number, (first, local) in enumerate(directory) for slot in range(first, first + 2 ** (depth - local))],
        "slot long, bucket int",
    )
    norm = ascii_lower(F.coalesce("text", F.lit("")))
    texts = docs.select(F.xxhash64(norm).alias("hash"), norm.cast("binary").alias("text"), F.col("doc_id").cast("bigint").alias("doc_id"))
    copies = texts.mapInArrow(_add_up, "hash bigint, text binary, doc_id bigint, copies bigint").withColumn("slot", _slot(depth))
    owned = copies.join(F.broadcast(slots), "slot").select("bucket", "hash", "text", "doc_id", "copies")
    owned = owned.repartition("bucket").sortWithinPartitions("bucket", "hash")
    return stored(owned.mapInArrow(_own, "bucket int, hash bigint, chain int, keep_id bigint, group_size bigint, text_sha256 string"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Which row stays of each group of equal texts.

    docs: doc_id, text; other columns are ignored. Texts are equal if the same
    after lower-casing A-Z; null counts as empty. Returns per row: doc_id,
    keep_id (the largest doc_id of the group; nulls lose to any), group_size,
    kept, text_sha256 of the lower-cased text. Repeated rows of the doc_id that
    stays are all marked kept, as nothing tells them apart.
    """
    norm = ascii_lower(F.coalesce("text", F.lit("")))
    entries = docs.select("doc_id", F.xxhash64(norm).alias("hash"), F.sha2(norm, 256).alias("text_sha256"))
    entries = stored(entries)
    index = build_index(docs, entries)
    found = entries.join(index, ["hash", "text_sha256"])
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return found.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with the same text, letter case aside, and the one that stays."""
    return exact_duplicates(read_documents(spark, folder))
