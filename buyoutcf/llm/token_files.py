"""Token ids of whole texts in compact files, in order of document id.

Files are Parquet; each row is a segment: whole documents in a row, with their
ids and lengths beside the range-coded blocks. Segments know their place by the
part they belong to and their number in it, so readers find how many ids come
before any document from the segment heads alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from buyoutcf.llm import range_coder
from buyoutcf.llm.common import read_documents, stored
from buyoutcf.llm.token_ids import vocabulary_path, word_ids

#: Ids from which a segment is closed; a longer document still stays whole.
SEGMENT_IDS = 3_000_000
#: Words kept per Python worker, which holds little besides.
CACHED_WORDS = 1_000_000

_SEGMENT = "part int, segment int, n_ids long, doc_ids array<bigint>, lengths array<bigint>, blocks binary"
_SEGMENT_ARROW = pa.schema({
    "part": pa.int32(), "segment": pa.int32(), "n_ids": pa.int64(),
    "doc_ids": pa.list_(pa.int64()), "lengths": pa.list_(pa.int64()), "blocks": pa.binary(),
})
_DOCUMENT = "part int, segment int, doc_id long, at long, n_tokens long, ids_crc32 long"


def _write(path: str, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, part, segment = word_ids(path, CACHED_WORDS), TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        texts: list[bytes] = []
        size = 0

        def close() -> pa.RecordBatch:
            blocks = range_coder.encode(np.frombuffer(b"".join(texts), "<u4"))
            row = {"part": part, "segment": segment, "n_ids": size, "doc_ids": doc_ids, "lengths": [len(t) // 4 for t in texts], "blocks": blocks}
            return pa.RecordBatch.from_pylist([row], _SEGMENT_ARROW)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                doc_ids.append(doc_id)
                texts.append(ids.text(text, end))
                size += len(texts[-1]) // 4
                if size >= SEGMENT_IDS:
                    yield close()
                    doc_ids, texts, size, segment = [], [], 0, segment + 1
        if texts:
            yield close()

    return run


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = range_coder.decode(row["blocks"])
            ends = np.cumsum(row["lengths"])
            starts = ends - row["lengths"]
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([row["part"]] * len(ends), pa.int32()),
                "segment": pa.array([row["segment"]] * len(ends), pa.int32()),
                "doc_id": pa.array(row["doc_ids"], pa.int64()),
                "at": pa.array(starts, pa.int64()),
                "n_tokens": pa.array(row["lengths"], pa.int64()),
                "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, ends, strict=True)], pa.int64()),
            })


def encode_documents(docs: DataFrame, vocabulary: str, end: int = 2) -> DataFrame:
    """Segments of the ids of all documents in order of doc_id, ready to be written.

    docs: doc_id, text; other columns are ignored. A document is the ids of its
    whole text and the end id; a null or empty text is the end id alone. Null
    doc_ids come first; repeated rows follow each other.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(_write(vocabulary, end), _SEGMENT)


def read_lengths(segments: DataFrame) -> DataFrame:
    """Decode segments: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""
    heads = segments.select("part", "segment", "n_ids")
    parts = heads.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    ahead = F.sum("ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", F.coalesce(ahead, F.lit(0)).alias("before_part"))
    ahead = F.sum("n_ids").over(Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1))
    heads = heads.withColumn("before", F.coalesce(ahead, F.lit(0))).join(parts, "part")
    found = segments.select("part", "segment", "doc_ids", "lengths", "blocks").mapInArrow(_read, _DOCUMENT)
    found = found.join(heads, ["part", "segment"])
    return found.select("doc_id", (F.col("before_part") + F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token ids and report each one's place, read back from the files."""
    return read_lengths(stored(encode_documents(read_documents(spark, folder), vocabulary_path())))
