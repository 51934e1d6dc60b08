"""Remove passages that occur earlier in the corpus, by sorting suffixes.

A passage counts from LENGTH bytes. Every window of that length picks an anchor
by its content alone, so equal windows pick the same one, and only suffixes that
start at an anchor are sorted: about one byte in forty. Those whose first bytes
occur nowhere else are left out. The others are dealt to ranges by splitters from
a sample; each range sorts its suffixes, and what precedes them, and compares
neighbours. Suffixes that share their first ANCHOR bytes always fall in one range,
so no comparison is lost at a boundary. Where so many share them that they would
overfill a task, as behind a very common line, their windows are dealt out one by one
by a hash of all their bytes instead.
"""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from buyoutcf.llm.common import one_text_each, read_documents, repeated_ids, stored
from buyoutcf.llm.shingles import hash_runs

#: Bytes of a passage, and of the piece that anchors it.
LENGTH, ANCHOR = 100, 24
#: Anchor positions a window chooses from.
CHOICES = LENGTH - ANCHOR + 1
#: Documents sampled for splitters, about.
SAMPLED = 2_000
#: Times that the sample must hold a beginning before it can count as common.
SEEN_OFTEN = 10
#: Bytes of text whose anchors are compared before they are dealt out.
TOGETHER = 64_000_000


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor positions of a text, hashes of their first bytes, and the first and
    last window start that picks each."""
    windows = len(text) - LENGTH + 1
    if windows <= 0:
        none = np.zeros(0, np.int64)
        return none, none, none, none
    hashes = hash_runs(np.frombuffer(text, np.uint8), ANCHOR)
    best, span = np.arange(len(hashes)), 1
    while 2 * span <= CHOICES:
        left, right = best[:-span], best[span:]
        best, span = np.where(hashes[left] <= hashes[right], left, right), 2 * span
    left, right = best[:windows], best[CHOICES - span :][:windows]
    best = np.where(hashes[left] <= hashes[right], left, right)
    first = np.flatnonzero(np.concatenate(([True], best[1:] != best[:-1])))
    at = best[first]
    return at, hashes[at].view(np.int64), first, np.concatenate((first[1:], [windows])) - 1


def _probe(buckets: int):
    """Anchors of all texts, packed by hash bucket; texts keep only one per hash and batch
    where several have the same, as these are known to repeat."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(parts: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
            doc = np.concatenate([np.full(len(at), d) for d, at, _ in parts])
            at, hashes = np.concatenate([p[1] for p in parts]), np.concatenate([p[2] for p in parts])
            order = np.argsort(hashes, kind="stable")
            new = np.concatenate(([True], hashes[order][1:] != hashes[order][:-1]))
            again = np.zeros(len(order), bool)
            again[order] = ~new | np.concatenate((~new[1:], [False]))
            # A witness without position stands for all that repeat here.
            witness = hashes[order][new & again[order]]
            out = []
            known = again.nonzero()[0]
            for bucket, who in _split(doc[known] % buckets, buckets):
                out.append((bucket, b"", doc[known[who]].tobytes(), at[known[who]].tobytes()))
            single = (~again).nonzero()[0]
            hashes = np.concatenate((hashes[single], witness))
            doc = np.concatenate((doc[single], np.zeros(len(witness), np.int64)))
            at = np.concatenate((at[single], np.full(len(witness), -1)))
            for bucket, who in _split((hashes.view(np.uint64) >> np.uint64(32)) % np.uint64(buckets), buckets):
                out.append((bucket, hashes[who].tobytes(), doc[who].tobytes(), at[who].tobytes()))
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out, strict=True), (pa.int32(), *[pa.binary()] * 3), strict=True)],
                ["bucket", "hashes", "docs", "places"],
            )

        parts, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if text and doc_id is not None:
                    at, hashes, _, _ = anchors(data := text.encode())
                    if len(at):
                        parts.append((doc_id, at, hashes))
                        size += len(data)
                if size >= TOGETHER:
                    yield rows(parts)
                    parts, size = [], 0
        if parts:
            yield rows(parts)

    return run


def _split(bucket: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Positions of each bucket that has any."""
    order = np.argsort(bucket, kind="stable")
    ends = np.searchsorted(bucket[order], np.arange(buckets + 1).astype(bucket.dtype))
    for b in range(buckets):
        if ends[b + 1] > ends[b]:
            yield b, order[ends[b] : ends[b + 1]]


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents and places of anchors whose hash occurs more than once in a task's buckets."""
    hashes, docs, places = [], [], []

    def rows(doc: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(doc, pa.int64()), pa.array(at, pa.int64())], ["doc_id", "at"])

    for batch in batches:
        for one, doc, at in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3)), strict=True):
            doc, at = np.frombuffer(doc, np.int64), np.frombuffer(at, np.int64)
            if not one:
                yield rows(doc, at)
                continue
            hashes.append(np.frombuffer(one, np.int64))
            docs.append(doc)
            places.append(at)
    if hashes:
        every, doc, at = map(np.concatenate, (hashes, docs, places))
        order = np.argsort(every, kind="stable")
        same = every[order][1:] == every[order][:-1]
        twice = order[np.concatenate(([False], same)) | np.concatenate((same, [False]))]
        twice = twice[at[twice] >= 0]
        yield rows(doc[twice], at[twice])


def splits(sample: list[bytes], tasks: int, ranges: int) -> tuple[list[bytes], frozenset[bytes]]:
    """Where ranges of suffixes begin, and beginnings too common for a range: those
    of more suffixes than a task has on average, so fewer than there are tasks."""
    often = max(SEEN_OFTEN, len(sample) / tasks)
    common = frozenset(start for start, n in Counter(sample).items() if n > often)
    rest = sorted(start for start in sample if start not in common)
    return sorted({rest[len(rest) * i // ranges] for i in range(1, ranges)}) if rest else [], common


def spans_of(doc: np.ndarray, start: np.ndarray) -> list[tuple[int, int, int]]:
    """Spans (doc, start, end) that windows cover; those that start one after another share one."""
    if not len(doc):
        return []
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    new = np.concatenate(([True], (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + 1)))
    a = np.flatnonzero(new)
    z = np.concatenate((a[1:], [len(doc)])) - 1
    return list(zip(doc[a].tolist(), start[a].tolist(), (start[z] + LENGTH).tolist(), strict=True))


def first_windows(windows: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """The earliest of equal windows, and the spans of the others.

    windows: rows of two halves of a hash, doc and start.
    """
    windows = windows[np.lexsort(windows.T[::-1])]
    new = np.ones(len(windows), bool)
    new[1:] = (windows[1:, :2] != windows[:-1, :2]).any(axis=1)
    return windows[new], spans_of(windows[~new, 2], windows[~new, 3])


def _windows(context: bytes, doc: int, start: int) -> np.ndarray:
    """All windows of a stretch of text that starts at ``start``."""
    n = len(context) - LENGTH + 1
    out = np.empty((n, 4), np.int64)
    out[:, :2] = np.frombuffer(b"".join(xxh3_128_digest(context[i : i + LENGTH]) for i in range(n)), np.int64).reshape(n, 2)
    out[:, 2], out[:, 3] = doc, np.arange(start, start + n)
    return out


def _suffixes(splitters: list[bytes], common: frozenset[bytes], ranges: int):
    """Suffixes at marked anchors with what precedes them, by range. Of equal ones in a
    batch the earliest is sorted; the others are known to be removed. Suffixes with a
    common beginning give their windows instead, many packed in ``left``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.array(splitters, f"S{ANCHOR}")
        for batch in batches:
            rows, known = {}, []
            order = np.argsort(batch.column(0).to_numpy(), kind="stable")
            ids, texts, marks = (batch.column(i).to_pylist() for i in range(3))
            for i in order.tolist():
                data = texts[i].encode()
                at, _, first, last = anchors(data)
                marked = np.isin(at, np.array(marks[i], np.int64))
                spans = []
                for a, lo, hi in zip(at[marked].tolist(), first[marked].tolist(), last[marked].tolist(), strict=True):
                    right, left = data[a : hi + LENGTH], data[lo:a][::-1]
                    key = (right, left, a - lo, a - hi)
                    if key in rows:
                        if spans and spans[-1][1] >= lo:
                            spans[-1][1] = hi + LENGTH
                        else:
                            spans.append([lo, hi + LENGTH])
                    else:
                        rows[key] = (ids[i], a)
                known += [(ids[i], a, b) for a, b in spans]
            keys, crowd = [], []
            for key, (doc, a) in rows.items():
                right, left, most, _ = key
                if right[:ANCHOR] in common:
                    crowd.append(_windows(left[::-1] + right, doc, a - most))
                else:
                    keys.append(key)
            # numpy drops trailing zero bytes when it compares, on both sides alike
            place = np.searchsorted(edges, np.array([k[0][:ANCHOR] for k in keys], f"S{ANCHOR}"), side="right") if keys else []
            out = [(int(p), r, lft, most, least, *rows[k]) for p, k, (r, lft, most, least) in zip(place, keys, keys, strict=True)]
            if crowd:
                windows, again = first_windows(np.concatenate(crowd))
                known += again
                for p, who in _split(windows[:, 0] % ranges, ranges):
                    out.append((p, None, windows[who].tobytes(), 0, 0, 0, 0))
            out += [(d % ranges, None, None, b, 0, d, a) for d, a, b in known]
            types = (pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(list(zip(*out, strict=True)) or [[]] * 7, types, strict=True)],
                ["range", "right", "left", "most", "least", "doc_id", "at"],
            )

    return run


def _classes(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted order of byte strings, and how many first bytes each shares with the one before."""
    table = np.frombuffer(b"".join(t.ljust(width, b"\0") for t in texts), np.uint8).reshape(-1, width)
    order = np.argsort(np.frombuffer(table.tobytes(), f"S{width}"), kind="stable")
    shared = np.zeros(len(texts), np.int64)
    for at in range(1, len(texts), 50_000):
        now = order[at : at + 50_000]
        differ = table[now] != table[order[at - 1 : at - 1 + len(now)]]
        shared[at : at + len(now)] = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    return order, shared


def repeats(right: list[bytes], left: list[bytes], most: np.ndarray, least: np.ndarray, doc: np.ndarray, at: np.ndarray) -> list[tuple[int, int, int]]:
    """Spans (doc, start, end) covered by windows that an earlier row also has.

    Row i stands for the windows that start ``least`` to ``most`` bytes before its
    anchor. Two rows share a window with b bytes before the anchor if they agree in b
    bytes to the left and the rest of the window to the right.
    """
    n = len(right)
    rank = np.lexsort((at, doc))
    by_right, right_shared = _classes(right, LENGTH)
    by_left, left_shared = _classes(left, CHOICES)
    spans = []
    group_right, group_left = np.zeros(n, np.int64), np.zeros(n, np.int64)
    for before in range(CHOICES):
        rows = rank[(least[rank] <= before) & (before <= most[rank])]
        if len(rows) < 2:
            continue
        group_right[by_right] = np.cumsum(right_shared < LENGTH - before)
        group_left[by_left] = np.cumsum(left_shared < before)
        _, first = np.unique(group_right[rows] * (n + 1) + group_left[rows], return_index=True)
        later = np.ones(len(rows), bool)
        later[first] = False
        spans.append((rows[later], np.full(later.sum(), before)))
    if not spans:
        return []
    rows, before = (np.concatenate(c) for c in zip(*spans, strict=True))
    return spans_of(doc[rows], at[rows] - before)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans to remove from the rows of each range, which come one after another."""
    now, rows, windows = None, [], []

    def batch_of(spans: list[tuple[int, int, int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (list(zip(*spans, strict=True)) or [[]] * 3)], ["doc_id", "first", "end"])

    def found() -> pa.RecordBatch:
        spans = []
        if rows:
            right, left, *numbers = zip(*rows, strict=True)
            spans = repeats(list(right), list(left), *(np.array(c, np.int64) for c in numbers))
        if windows:
            spans += first_windows(np.concatenate(windows))[1]
        return batch_of(spans)

    for batch in batches:
        known = []
        for place, right, left, *numbers in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if right is None and left is None:
                known.append((numbers[2], numbers[3], numbers[0]))
                continue
            if place != now and (rows or windows):
                yield found()
                rows, windows = [], []
            now = place
            if right is None:
                windows.append(np.frombuffer(left, np.int64).reshape(-1, 4))
            else:
                rows.append((right, left, *numbers))
        yield batch_of(known)
    if rows or windows:
        yield found()


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the spans of each text and leave them out."""
    for batch in batches:
        out = []
        for doc_id, text, spans in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            data, merged, kept, at = text.encode(), [], [], 0
            for span in sorted(spans, key=lambda s: s["first"]):
                if merged and merged[-1]["end"] >= span["first"]:
                    merged[-1]["end"] = max(merged[-1]["end"], span["end"])
                else:
                    merged.append(dict(span))
            for span in merged:
                kept.append(data[at : span["first"]])
                at = span["end"]
            left = b"".join([*kept, data[at:]])
            out.append({"doc_id": doc_id, "spans": merged, "n_removed": len(data) - len(left), "kept": left})
        yield pa.RecordBatch.from_pylist(out, pa.schema({
            "doc_id": pa.int64(), "spans": pa.list_(pa.struct({"first": pa.int64(), "end": pa.int64()})),
            "n_removed": pa.int64(), "kept": pa.binary(),
        }))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Texts with repeated passages, and what is left of them.

    docs: doc_id (unique), text; other columns are ignored. A byte goes if a window
    of LENGTH bytes over it also starts earlier: in a smaller doc_id, or before in
    the same text. Windows are judged on the input and never cross texts. Returns one
    row per text that loses bytes: doc_id, spans (first, end; in bytes, apart from
    each other), n_removed, kept (bytes left). Null, empty and short texts, and rows
    without doc_id, lose nothing; of repeated rows each loses what its doc_id does.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    text = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    probes = text.mapInArrow(_probe(buckets), "bucket int, hashes binary, docs binary, places binary")
    marks = probes.repartition(buckets, "bucket").mapInArrow(_repeated, "doc_id long, at long")
    marks = marks.groupBy("doc_id").agg(F.collect_list("at").alias("marks"))
    marked = stored(text.join(marks.hint("shuffle_hash"), "doc_id").select("doc_id", "text", "marks"))
    share, ranges = min(1.0, SAMPLED / max(1, marked.count())), 4 * buckets

    def starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, marks = ([t.encode() for t in batch.column(0).to_pylist()], batch.column(1).to_pylist())
            # Another eighth of the anchors in each text, so that none is always passed over.
            found = [text[a : a + ANCHOR] for text, at in zip(texts, marks, strict=True) for a in sorted(at)[zlib.crc32(text) % 8 :: 8]]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["start"])

    sample = [bytes(r[0]) for r in marked.select("text", "marks").sample(share, seed=3).mapInArrow(starts, "start binary").collect()]
    suffixes = marked.mapInArrow(_suffixes(*splits(sample, buckets, ranges), ranges), "range int, right binary, left binary, most long, least long, doc_id long, at long")
    spans = suffixes.repartition(buckets, "range").sortWithinPartitions("range").mapInArrow(_compare, "doc_id long, first long, end long")
    spans = spans.groupBy("doc_id").agg(F.collect_list(F.struct("first", "end")).alias("spans"))
    cut = marked.select("doc_id", "text").join(spans, "doc_id")
    return cut.mapInArrow(_cut, "doc_id long, spans array<struct<first: bigint, end: bigint>>, n_removed long, kept binary")


def remove_passages(docs: DataFrame) -> DataFrame:
    """How much of each text repeats earlier ones, and a digest of the rest.

    docs: doc_id, text; other columns are ignored. Returns per row: doc_id, n_bytes,
    n_removed, n_spans, kept_sha256. ``repeated_passages`` says what goes. Rows that
    share a doc_id are one document with the greatest of their texts: those with this
    text lose what it does, others nothing, as do rows without doc_id.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    whole = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("whole"))
    keys = ["doc_id"]
    if repeated_ids(docs):
        docs = stored(one_text_each(docs.where("doc_id is not null")))
        keys.append("whole")
    cut = repeated_passages(docs).select("doc_id", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
    cut = stored(cut)
    if len(keys) > 1:
        cut = cut.join(docs.select("doc_id", F.sha2(text, 256).alias("whole")), "doc_id")
    found = whole.join(cut, keys, "left")
    return found.select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("kept_sha256", "whole").alias("kept_sha256"),
    )


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of the rest."""
    return remove_passages(read_documents(spark, folder))
