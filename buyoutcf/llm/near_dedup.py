"""Near duplicates by MinHash with tensored banding, confirmed on full shingle sets.

Each document gets two small collections of keys, every key made of a few minimum
hashes. A table key is a pair, one from each collection, so some forty keys serve
four hundred tables. Documents that meet in a table form candidate clusters; their
whole texts then decide which of them are linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buyoutcf.llm.common import read_documents, stored
from buyoutcf.llm.components import connected_components
from buyoutcf.llm.shingles import Shingler, mix

#: Keys of each collection and minimum hashes of a key. Two documents at the
#: threshold meet in a table with a probability of 0.999, at 0.8 of 0.9999.
KEYS, HASHES = 20, 4
#: Documents are linked from this percentage of shared shingles.
PERCENT = 75
#: Shingles of a block. A task compares one or two blocks; larger clusters have more.
BLOCK_SHINGLES = 2_000_000

_RANDOM = np.random.default_rng(11).integers(0, 2**32, (2, 2 * KEYS * HASHES, 1), dtype=np.uint32)
_XOR, _ODD = _RANDOM[0], _RANDOM[1] | np.uint32(1)
_JOIN = np.random.default_rng(12).integers(0, 2**63, HASHES, dtype=np.uint64) | np.uint64(1)


def keys(shingles: np.ndarray) -> np.ndarray:
    """Keys of both collections of a set that is not empty."""
    least = np.full(2 * KEYS * HASHES, 2**32 - 1, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 4096):
        np.minimum(least, ((short[at : at + 4096] ^ _XOR) * _ODD).min(axis=1), out=least)
    return mix((least.reshape(-1, HASHES) * _JOIN).sum(axis=1, dtype=np.uint64)).view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shingler = Shingler()
    for batch in batches:
        sets = shingler.sets(batch.column(1).to_pylist())
        both = [keys(s) if len(s) else None for s in sets]
        spread = [mix(s + np.uint64(1)) for s in sets]
        yield pa.RecordBatch.from_arrays([
            batch.column(0).cast(pa.int64()),
            pa.array([len(s) for s in sets], pa.int64()),
            pa.array([int(s.sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
            pa.array([int(np.bitwise_xor.reduce(mix(s)).view(np.int64)) if len(s) else 0 for s in spread], pa.int64()),
            pa.array([None if k is None else k[:KEYS] for k in both], pa.list_(pa.int64())),
            pa.array([None if k is None else k[KEYS:] for k in both], pa.list_(pa.int64())),
        ], ["doc_id", "n_shingles", "set_sum", "set_xor", "left", "right"])


def similar(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the position of the first one it is linked with, directly or through others.

    A set can only be linked with one that holds some of its rarest shingles, as
    many as may be missing and one more; only then it is counted in full. Sets
    already reached are never compared again.
    """
    n = len(sets)
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), size)
    _, code, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    ends = np.cumsum(size)
    found, free = np.arange(n), np.ones(n, bool)
    by_code = np.argsort(code, kind="stable")
    places, first = owner[by_code], np.concatenate(([0], np.cumsum(count)))
    waste = 0

    def holders(codes: np.ndarray) -> np.ndarray:
        lengths = first[codes + 1] - first[codes]
        at = np.repeat(first[codes] - np.concatenate(([0], np.cumsum(lengths)[:-1])), lengths)
        return places[at + np.arange(lengths.sum())]

    for root in range(n):
        if not free[root]:
            continue
        free[root], todo = False, [root]
        while todo and free.any():
            one = todo.pop()
            own = code[ends[one] - size[one] : ends[one]]
            own = own[count[own] > 1]
            missing = size[one] - -(-PERCENT * size[one] // 100)
            rare = missing + 1 - (size[one] - len(own))  # shingles that no other set has are the rarest
            if rare <= 0 or not len(own):
                continue
            probe = own[np.argsort(count[own], kind="stable")[:rare]]
            if not free[holders(probe)].any():
                continue
            who = holders(own)
            waste += len(who)
            shared = np.bincount(who[free[who]], minlength=n)
            linked = np.flatnonzero((100 * shared >= PERCENT * (size + size[one] - shared)) & free)
            found[linked], free[linked] = root, False
            todo += linked.tolist()
            if waste > 4 * len(places):  # forget sets already reached
                keep = free[places]
                left = np.bincount(np.repeat(np.arange(len(first) - 1), np.diff(first))[keep], minlength=len(first) - 1)
                places, first, waste = places[keep], np.concatenate(([0], np.cumsum(left))), 0
    return found


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each run of rows of one cluster and pair of blocks."""
    shingler = Shingler()
    now, ids, sets = None, [], []

    def links() -> pa.RecordBatch:
        order = np.argsort(ids, kind="stable")
        found = similar([sets[i] for i in order]) if len(ids) > 1 else np.zeros(len(ids), int)
        sorted_ids = np.array(ids, np.int64)[order]
        return pa.RecordBatch.from_arrays([pa.array(sorted_ids[found]), pa.array(sorted_ids)], ["a", "b"])

    for batch in batches:
        groups = list(zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True))
        doc_ids, texts = batch.column(3).to_pylist(), batch.column(4).to_pylist()
        for group, doc_id, shingles in zip(groups, doc_ids, shingler.sets(texts), strict=True):
            if group != now and ids:
                yield links()
                ids, sets = [], []
            now = group
            ids.append(doc_id)
            sets.append(shingles)
    if ids:
        yield links()


def _candidates(signed: DataFrame) -> DataFrame:
    """Links (a, b) of documents that meet in a table, through the smallest one there."""
    entry = F.posexplode("left").alias("i", "key")
    met = signed.select("doc_id", entry)
    shared = met.groupBy("i", "key").agg(F.count("*").alias("n")).where("n > 1").select("i", "key")
    # Only documents whose key of the first collection is shared enter the tables.
    met = met.join(shared, ["i", "key"]).join(signed.select("doc_id", "right"), "doc_id")
    tables = met.select("doc_id", "i", "key", F.posexplode("right").alias("j", "other"))
    tables = stored(tables.select("doc_id", F.xxhash64("i", "key", "j", "other").alias("table")))
    heads = tables.groupBy("table").agg(F.min("doc_id").alias("a"), F.count("*").alias("n")).where("n > 1")
    return tables.join(heads, "table").select("a", F.col("doc_id").alias("b")).where("a != b")


def _links(text: DataFrame, members: DataFrame, block_shingles: int) -> DataFrame:
    """Links (a, b) of every document marked as hub with all others of its cluster.

    members: component, doc_id, n_shingles, hub. Hubs and the others are cut into
    blocks apart; each block of hubs meets every other block once. Documents that
    meet the same block are compared with each other, too.
    """
    def blocks(rows: Column) -> Column:
        return F.ceil(F.coalesce(F.sum(F.when(rows, F.col("n_shingles"))), F.lit(0)) / block_shingles)

    def block(n: str) -> Column:
        return F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.greatest(F.col(n), F.lit(1)))

    sizes = members.groupBy("component").agg(blocks(F.col("hub")).alias("hubs"), blocks(~F.col("hub")).alias("others"))
    members = members.join(sizes, "component").withColumn("x", F.when(F.col("hub"), block("hubs")).otherwise(F.col("hubs") + block("others")))
    every = F.sequence(F.lit(0).cast("long"), F.col("hubs") + F.col("others") - 1)
    partners = F.filter(every, lambda y: ((y != F.col("x")) & (F.col("hub") | (y < F.col("hubs")))) | (F.size(every) == 1))
    members = members.select("doc_id", "component", "x", F.explode(partners).alias("y"))
    members = members.select("doc_id", "component", F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y"))
    group = ["component", "x", "y"]
    compared = text.join(members.hint("shuffle_hash"), "doc_id").select(*group, "doc_id", "text")
    return compared.repartition(*group).sortWithinPartitions(*group).mapInArrow(_compare, "a long, b long")


def _confirmed(text: DataFrame, members: DataFrame, block_shingles: int) -> DataFrame:
    """node, component of documents linked on their full sets. members: component, doc_id, n_shingles.

    Small clusters are compared at once. In a large one, a block of documents first
    meets all the rest, which joins most copies of a text. Two documents joined
    already need no comparison, so then only those outside the largest group meet
    the others: the work does not grow with the square of the copies.
    """
    blocks = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / block_shingles).alias("blocks"))
    members = stored(members.join(blocks, "component"))
    linked = connected_components(_links(text, members.withColumn("hub", F.pmod(F.xxhash64("doc_id"), "blocks") == 0), block_shingles))
    large = members.where("blocks > 1")
    if large.isEmpty():
        return linked
    large = large.join(linked.select(F.col("node").alias("doc_id"), F.col("component").alias("group")), "doc_id", "left")
    large = large.withColumn("group", F.coalesce("group", "doc_id"))
    groups = large.groupBy("component", "group").agg(F.sum("n_shingles").alias("size"))
    groups = groups.groupBy("component").agg(F.max(F.struct("size", "group"))["group"].alias("largest"))
    rest = large.join(groups, "component").withColumn("hub", F.col("group") != F.col("largest"))
    return connected_components(_links(text, rest, block_shingles).unionAll(linked.select("component", "node")))


def near_duplicates(docs: DataFrame, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Groups of documents whose word shingles agree to three quarters.

    docs: doc_id, text; other columns are ignored. A document's set holds its
    distinct shingles of five words, A-Z in lower case; shorter texts count as one
    shingle, null and blank ones as none and are linked with nothing. Returns per
    row: doc_id, n_shingles, component_id (the smallest doc_id it is linked with,
    directly or through others), kept (it is that document). Repeated rows get the
    same result; rows without doc_id are not compared and get no component unless
    another row has the same set. ``block_shingles`` bounds what a task compares and
    has no effect on the result.
    """
    text = docs.select("doc_id", "text")
    signed = stored(text.mapInArrow(_sign, "doc_id long, n_shingles long, set_sum long, set_xor long, left array<bigint>, right array<bigint>"))
    # Equal sets are one document from here on.
    same = ["set_sum", "set_xor", "n_shingles"]
    distinct = signed.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(F.min(F.struct("doc_id", "left", "right")).alias("d"))
    distinct = stored(distinct.select(*same, "d.*"))
    clusters = connected_components(_candidates(distinct))
    members = clusters.select(F.col("node").alias("doc_id"), "component").join(distinct.select("doc_id", "n_shingles"), "doc_id")
    linked = _confirmed(text, members, block_shingles)
    first = distinct.select(*same, F.col("doc_id").alias("node")).join(linked, "node", "left")
    first = first.select(*same, F.coalesce("component", "node").alias("component_id"))
    found = signed.select("doc_id", *same).join(first, same, "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of nearly equal documents and the one that stays of each."""
    return near_duplicates(read_documents(spark, folder))
