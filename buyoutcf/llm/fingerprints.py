"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed as a dictionary compressor does: each phrase is the shortest
piece not seen before in the document. Texts that would compress well together
share many phrases; a minimum hash per bin of phrases estimates how many, as the
Jaccard similarity of the two phrase sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from buyoutcf.llm.common import one_text_each, read_documents, repeated_ids, stored

#: Bins of a fingerprint; each is one byte, two hexadecimal digits.
BINS = 128


def phrases(text: str, known: set[str] | None = None, piece: str = "") -> tuple[set[str], str]:
    """Phrases of a text, and the piece still open at its end.

    Given both of what came before, the parse goes on from there.
    """
    known = set() if known is None else known
    add = known.add
    for character in text:
        piece += character
        if piece not in known:
            add(piece)
            piece = ""
    return known, piece


def fingerprint(known: set[str]) -> str:
    """Smallest hash of each bin of phrases; bins without one borrow from the next."""
    if not known:
        return ""
    hashes = np.fromiter(map(xxh3_64_intdigest, known), np.uint64, len(known))
    bins = np.full(BINS, 2**64 - 1, np.uint64)
    np.minimum.at(bins, (hashes % np.uint64(BINS)).astype(np.int64), hashes // np.uint64(BINS))
    full = np.flatnonzero(bins != 2**64 - 1)
    lender = np.searchsorted(full, np.arange(BINS)) % len(full)
    away = (full[lender] - np.arange(BINS)) % BINS
    # The distance goes into a borrowed value, so two sparse texts do not agree on it by chance.
    mixed = (bins[full[lender]] + away.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed >> np.uint64(56)).astype(np.uint8).tobytes().hex()


def likeness(one: pd.Series, other: pd.Series) -> pd.Series:
    """Estimated share of phrases in common, 0 to 1; texts without phrases are like each other only."""
    def compare(a: str, b: str) -> float:
        if not a or not b:
            return float(a == b)
        same = np.count_nonzero(np.frombuffer(bytes.fromhex(a), np.uint8) == np.frombuffer(bytes.fromhex(b), np.uint8)) / BINS
        return max(0.0, (same - 1 / 256) / (1 - 1 / 256))  # bytes agree by chance once in 256

    return pd.Series([compare(a, b) for a, b in zip(one, other, strict=True)], dtype="float64")


def like(one: Column, other: Column) -> Column:
    """Likeness of two columns of fingerprints."""
    return F.pandas_udf(likeness, "double")(one, other)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint of each whole text and of a version of it with another ending.

    docs: doc_id, text, ending (characters that replace as many at the end; may
    be longer or shorter than ``drop``, the number that goes); other columns are
    ignored. Null texts count as empty, a null ending or drop as nothing. Returns
    per row: doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint.
    """
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, ending, drop in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                text, ending, kept = text or "", ending or "", len(text or "") - (drop or 0)
                known, piece = phrases(text[:kept])
                edited, _ = phrases(ending, set(known), piece)
                phrases(text[kept:], known, piece)
                digest = hashlib.sha256((text[:kept] + ending).encode()).hexdigest()
                out.append((doc_id, len(text), digest, fingerprint(known), fingerprint(edited)))
            columns = list(zip(*out, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()), strict=True)],
                ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint"],
            )

    return docs.select("doc_id", "text", "ending", "drop").mapInArrow(run, schema)


def following(ids: DataFrame) -> DataFrame:
    """Add next_id, the doc_id that follows; the first follows the last.

    ids has unique doc_ids. They are ordered range by range; only the first of
    each range is looked at in one place.
    """
    ordered = stored(ids.repartitionByRange("doc_id").withColumn("range", F.spark_partition_id()))
    firsts = ordered.groupBy("range").agg(F.min("doc_id").alias("first"))
    lowest = F.min("first").over(Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    firsts = firsts.select("range", F.coalesce(F.lead("first").over(Window.orderBy("range")), lowest).alias("after"))
    next_id = F.lead("doc_id").over(Window.partitionBy("range").orderBy("doc_id"))
    joined = ordered.withColumn("next_id", next_id).join(firsts, "range")
    return joined.withColumn("next_id", F.coalesce("next_id", "after")).drop("range", "after")


def compare_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint of each text against an edited copy and against the next document.

    docs: doc_id, text; other columns are ignored. The edited copy ends in the
    beginning of the next document instead of its own last quarter; null texts count
    as empty. Rows that share a doc_id, or have none, are one document with the
    greatest of their texts, and each gets its result; a null doc_id comes first. A
    single document is its own next one.
    """
    rows = None
    if repeated_ids(docs):
        first = F.lit(-(2**63))
        rows = docs.select(F.coalesce("doc_id", first).alias("doc_id"))
        docs = stored(one_text_each(docs.select(F.coalesce("doc_id", first).alias("doc_id"), "text")))
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    order = following(docs.select("doc_id", F.floor(F.length("text") / 4).cast("int").alias("drop")))
    order = stored(order)
    asked = docs.join(order.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("asker"), "drop").hint("shuffle_hash"), "doc_id")
    endings = asked.select(F.col("asker").alias("doc_id"), F.expr("substring(text, 1, drop)").alias("ending"), "drop")
    marked = stored(fingerprint_documents(docs.join(endings.hint("shuffle_hash"), "doc_id")))
    after = marked.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next_fingerprint"))
    found = marked.join(order.select("doc_id", "next_id"), "doc_id").join(after, "next_id")
    if rows is not None:
        found = rows.join(found, "doc_id").withColumn("doc_id", F.nullif("doc_id", first))
    return found.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        like(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        like(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )


def edited_copies(spark: SparkSession, folder: str) -> DataFrame:
    """How well fingerprints tell an edited copy from another document."""
    return compare_edited(read_documents(spark, folder))
