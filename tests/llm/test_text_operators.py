"""Text operators on odd rows, against brute-force versions and exact round trips.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from buyoutcf.llm import components, range_coder
from buyoutcf.llm.boosting import Trees, isotonic
from buyoutcf.llm.common import stored
from buyoutcf.llm.exact_dedup import _chain, _own, exact_duplicates, split_buckets
from buyoutcf.llm.fingerprints import fingerprint, likeness, phrases
from buyoutcf.llm.near_dedup import near_duplicates
from buyoutcf.llm.packing import best_fit, place_pieces
from buyoutcf.llm.quality_classifier import score_quality
from buyoutcf.llm.shingles import Shingler
from buyoutcf.llm.source_mixing import mix_sources
from buyoutcf.llm.suffix_dedup import repeated_passages, splits
from buyoutcf.llm.token_files import encode_documents, read_lengths
from buyoutcf.llm.token_ids import vocabulary_path, word_ids
from buyoutcf.llm.tool_calls import link_tool_calls
from buyoutcf.llm.toxicity import learn_lexicon, score_toxicity
from corpus_pipeline import mix

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, kept string, size string"
ODD = ["", " \n\t", "One", "it's THE x\tIt'LL a1b22²", "ΑΣ ΟΔΟΣ. İstanbul ́x", "<|endoftext|>x", "日本語 текст 🙂\x85", "x" * 5000, None]


def texts() -> list[str | None]:
    """Odd texts, copies, near copies and passages that several texts share."""
    pick = random.Random(3)
    word = lambda: "".join(pick.choices("abcdefgh", k=pick.randint(2, 6)))
    shared, out = " ".join(word() for _ in range(40)), list(ODD)
    for _ in range(12):
        words = [word() for _ in range(pick.randint(30, 200))]
        out.append(" ".join(words))
        for _ in range(pick.randint(0, 3)):
            edited = list(words)
            edited[pick.randrange(len(edited))] = word()
            out.append(" ".join(edited))
    return out + [out[12].upper(), out[12], *(f"{word()} {shared} {word()}" for _ in range(4)), "ab " * 200]


@pytest.fixture(scope="module")
def rows():
    return [(i, t, f"s{i % 4}" if i % 5 else None, None, None, "clash", None) for i, t in enumerate(texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_mix_takes_what_sources_are_due(docs, empty):
    got = mix_sources(docs).collect()
    assert len(got) == docs.count() and all(r["taken"] == r["size"] * r["copies"] <= 3 * r["size"] for r in got)
    total, by = sum(r["size"] for r in got), defaultdict(list)
    for r in got:
        by[r["source"]].append(r)
    assert sum(s[0]["target"] for s in by.values()) == pytest.approx(total)
    for s in by.values():
        assert abs(sum(r["taken"] for r in s) - s[0]["target"]) <= 2 * max(r["size"] for r in s)
    assert sorted(got, key=str) == sorted(mix_sources(docs).collect(), key=str)
    assert mix_sources(empty).count() == 0


def test_mixed_corpus_has_documents_without_id(spark):
    rows = [(i if i % 2 else None, "word " * (i + 1), f"s{i % 3}") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    want = {r["size"]: r["copies"] for r in mix_sources(docs).collect() if r["copies"]}
    assert any(size % 2 for size in want)
    assert Counter(len(r["text"].split()) for r in mix(spark, docs, "").collect()) == want


def test_exact_copies(docs, rows, empty):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    groups = defaultdict(list)
    for row in rows:
        groups[(row[1] or "").translate(lower)].append(row[0])
    want = {(i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {tuple(r) for r in exact_duplicates(docs).collect()} == want
    assert exact_duplicates(empty).count() == 0
    assert exact_duplicates(docs.unionAll(docs)).count() == 2 * len(rows)


def test_full_buckets_split():
    assert split_buckets({0: 9, 1: 1, 3: 2}, 2, most=4) == [(0, 2), (1, 2), (2, 1)]


@pytest.mark.parametrize("block_shingles", [2_000_000, 150])
def test_near_copies(docs, rows, empty, block_shingles):
    lower, sets, group = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123))), {}, {}
    for row in rows:
        words = (row[1] or "").encode().translate(lower).split()
        sets[row[0]] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
        group[row[0]] = row[0]
    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates(docs, block_shingles).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert near_duplicates(empty).count() == 0


def test_long_chains_join_in_few_steps(spark, monkeypatch):
    written = []

    def count(df):
        written.append(df)
        assert len(written) < 30
        return stored(df)

    monkeypatch.setattr(components, "stored", count)
    links = [(i, i + 1) for i in range(400)] + [(1000 + i, 1000 + (i * 7 + 7) % 101) for i in range(0, 101)] + [(5000, 4000 + i) for i in range(50)]
    group = {n: n for link in links for n in link}
    for _ in group:
        before = dict(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    got = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r["node"]: r["component"] for r in got.collect()} == {n: g for n, g in group.items() if any(n in link and link[0] != link[1] for link in links)}


def _without_repeats(rows) -> dict[int, tuple[int, bytes]]:
    """Bytes removed from each text that loses any, and what is left, window by window."""
    seen, want = set(), {}
    for i, text, *_ in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(data[at : at + 100])
        if any(gone):
            want[i] = (sum(gone), bytes(c for c, g in zip(data, gone, strict=True) if not g))
    return want


def test_repeated_passages(docs, rows, empty):
    assert {r["doc_id"]: (r["n_removed"], bytes(r["kept"])) for r in repeated_passages(docs).collect()} == _without_repeats(rows)
    assert repeated_passages(empty).count() == 0


def test_passages_around_a_line_that_most_texts_share(spark):
    pick = random.Random(8)
    line = "".join(pick.choices("abcdefgh ", k=90))
    around = ["".join(pick.choices("ijklmnop ", k=30)) for _ in range(12)]
    rows = [(i, f"{i} {pick.choice(around)}{line}{pick.choice(around)} {i * 7}") for i in range(600)]
    got = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    assert {r["doc_id"]: (r["n_removed"], bytes(r["kept"])) for r in got} == _without_repeats(rows)


def test_common_beginnings_leave_the_ranges():
    sample = [b"line"] * 50 + [b"%03d" % i for i in range(100)]
    splitters, common = splits(sample, 8, 32)
    assert common == {b"line"} and b"line" not in splitters and len(splitters) == 31
    assert splits([], 8, 32) == ([], frozenset())


def _ids(text: str | None, end: int) -> np.ndarray:
    tokenizer = Tokenizer.from_file(vocabulary_path())
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end], "<u4")


def test_words_have_the_ids_of_whole_texts(rows):
    for row in rows[:20]:
        assert word_ids(vocabulary_path()).text(row[1], 7) == _ids(row[1], 7).tobytes()


def test_token_files_round_trip(docs, rows, empty):
    got = sorted(tuple(r) for r in read_lengths(encode_documents(docs, vocabulary_path())).collect())
    want, start = [], 0
    for row in rows:
        ids = _ids(row[1], 2)
        want.append((row[0], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert got == want
    assert read_lengths(encode_documents(empty, vocabulary_path())).count() == 0


@pytest.mark.parametrize("n", [0, 1, 2047, 2048, 2049, 9000])
def test_coder_round_trip(n):
    ids = np.random.default_rng(n).zipf(1.4, n).clip(max=65535).astype(np.uint32)
    assert np.array_equal(range_coder.decode(range_coder.encode(ids)), ids)


def test_damaged_block_is_noticed():
    data = bytearray(range_coder.encode(np.arange(3000, dtype=np.uint32)))
    data[200] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        range_coder.decode(bytes(data))


def test_packing(docs, rows, empty):
    got = place_pieces(docs).collect()
    assert Counter({r["doc_id"]: 0 for r in got}).keys() == {row[0] for row in rows}
    sequences = defaultdict(list)
    for r in got:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        part = _ids(rows[r["doc_id"]][1], 0)[r["start"] : r["start"] + r["length"]]
        assert (r["start"], r["ids_crc32"]) == (2048 * r["piece"], zlib.crc32(part))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 2048
    assert len(sequences) <= -(-sum(r["length"] for r in got) // 2048) + 1
    assert place_pieces(empty).count() == 0


def test_underfull_sequences_of_all_tasks_fill_each_other(spark):
    """Long documents in one task and short ones in another share sequences."""
    long, short = (" ".join(["a"] * n) for n in (1199, 799))  # and an end id
    docs = spark.range(12_000, numPartitions=2).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 6000, long).otherwise(short).alias("text"))
    got = place_pieces(docs).groupBy("sequence_id").agg(F.count("*").alias("n"), F.sum("length").alias("tokens")).groupBy("n", "tokens").count()
    assert got.collect() == [(2, 2000, 6000)]


def test_texts_of_one_hash_are_told_apart_by_their_bytes():
    chain = []
    assert [_chain(chain, text, doc_id, n) for text, doc_id, n in ((b"a", None, 1), (b"b", 3, 2), (b"a", 7, 1), (b"a", 5, 4), (b"b", None, 1))] == [1, 1, 0, 0, 0]
    assert chain == [[b"a", 7, 6], [b"b", 3, 3]]


def test_owners_chain_texts_across_batches():
    names = ["bucket", "hash", "text", "doc_id", "copies"]
    rows = [[(0, 5, b"x", 1, 2), (0, 5, b"y", 2, 1)], [(0, 5, b"x", 9, 1), (1, 6, b"x", 4, 1)]]  # a made-up collision of hash 5
    batches = [pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*part, strict=True)], names) for part in rows]
    got = [tuple(r.values())[:5] for batch in _own(iter(batches)) for r in batch.to_pylist()]
    assert got == [(0, 5, 0, 9, 3), (0, 5, 1, 2, 1), (1, 6, 0, 4, 1)]


def test_packing_keeps_null_and_repeated_ids(spark):
    rows = [(None, "one two"), (None, "one two"), (2**60 + 1, "one two"), (2**60 + 1, None)]
    got = place_pieces(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert Counter(r["doc_id"] for r in got) == {None: 2, 2**60 + 1: 2} and len({r["sequence_id"] for r in got}) == 1
    assert sorted(r["offset"] for r in got)[0] == 0 and len({r["offset"] for r in got}) == 4


def test_best_fit_fills_gaps():
    assert sorted(map(sorted, best_fit([6, 5, 5, 4], 10))) == [[0, 3], [1, 2]]


def test_fingerprints_tell_edits_from_other_texts(rows):
    one, other = rows[12][1], "completely different words stand here " * 5
    prints = [fingerprint(phrases(t)[0]) for t in (one, one[:-20] + "0123456789", other, "", "")]
    near = likeness([prints[0]] * 4 + [""], [prints[0], prints[1], prints[2], "", ""])
    assert near[0] == 1 and near[1] > 0.5 > near[2] and near[3] == 0 and near[4] == 1


def test_classifiers_learn_and_take_odd_rows(spark, docs, empty):
    pick = random.Random(1)
    plain = [" ".join(pick.choices(["the", "house", "river", "is", "near", "green"], k=40)) for _ in range(400)]
    bad = [i % 3 == 0 for i in range(400)]
    rude = [(i, t + " you stupid idiot" * b, None, None, None, None, None) for i, (t, b) in enumerate(zip(plain, bad, strict=True))]
    junk = [(i, t.replace(" ", "### ") if b else t, "s", "en", 9, None, None) for i, (t, b) in enumerate(zip(plain, bad, strict=True))]
    labels = spark.createDataFrame([(i, int(b), int(not b)) for i, b in enumerate(bad)], "doc_id long, toxic int, quality int")
    scores = score_toxicity(spark.createDataFrame(rude, SCHEMA), labels).where("held_out").collect()
    assert sum(r["predicted"] == bad[r["doc_id"]] for r in scores) > 0.95 * len(scores)
    kept = score_quality(spark.createDataFrame(junk, SCHEMA), labels).collect()
    assert sum(r["kept"] != bad[r["doc_id"]] for r in kept) > 0.95 * len(kept)
    for score in (score_toxicity, score_quality):
        assert score(docs, labels.limit(0)).count() == docs.count()
        assert score(empty, labels).count() == 0


def test_insults_outside_the_list_are_learned(spark):
    pick = random.Random(4)
    insults = ["dummkopfig", "schwachmat", "trottelhaft", "hohlbirne"]  # made up for the test
    plain = [pick.choices(["das", "haus", "steht", "unten", "ruhigem", "wasser", "gruenen"], k=40) for _ in range(600)]
    bad = [i % 3 == 0 for i in range(600)]
    for words, b in zip(plain, bad, strict=True):
        if b:
            words.insert(pick.randrange(40), pick.choice(insults))
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(plain)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(b)) for i, b in enumerate(bad)], "doc_id long, toxic int")
    lexicon = learn_lexicon(docs.join(labels, "doc_id").select("text", F.col("toxic").alias("label")))
    assert lexicon.keys() == {word[:k] for word in insults for k in (5, 7)}
    scores = score_toxicity(docs, labels).where("held_out").collect()
    assert sum(r["predicted"] == bad[r["doc_id"]] for r in scores) > 0.95 * len(scores)


def test_trees_and_isotonic():
    x = np.random.default_rng(2).normal(size=(2000, 3))
    y = ((x[:, 0] > 0) ^ (x[:, 1] > 0)).astype(float)
    assert ((Trees(x, y).odds(x) > 0) == y).mean() > 0.95
    at, share = isotonic(np.arange(6.0), np.array([0, 1, 0, 0, 1, 1.0]))
    assert (np.diff(share) > 0).all() and share[-1] == 1


def test_tool_calls(spark):
    calls = spark.createDataFrame([
        (1, "b", 3, "find", '{"n": 2, "q": "x"}', ["a"]), (1, "a", 1, "find", '{"q":1}', None), (1, "a", 1, "find", '{"q":1}', None),
        (1, "c", 5, "find", '{"z": [1], "n": 1}', ["c"]), (2, "a", 0, "none", "{}", ["gone"]), (2, "d", 0, "find", "broken", []), (None, "a", 0, None, None, None),
    ], "conv_id long, call_id string, turn long, name string, arguments string, needs array<string>")
    results = spark.createDataFrame([(1, "a", 2, "found"), (9, "a", 2, "lost")], "conv_id long, call_id string, turn long, content string")
    schemas = spark.createDataFrame([("find", "q", "string", True), ("find", "n", "integer", None)], "name string, parameter string, type string, required boolean")
    got = {(r["conv_id"], r["call_id"]): (r["level"], r["errors"], r["json"]) for r in link_tool_calls(calls, results, schemas).collect()}
    assert got == {
        (1, "a"): (0, ["type of q"], '{"arguments":{"q":1},"call_id":"a","name":"find","result":"found"}'),
        (1, "b"): (1, [], '{"arguments":{"n":2,"q":"x"},"call_id":"b","name":"find","result":null}'),
        (1, "c"): (None, ["missing q", "unknown z"], '{"arguments":{"n":1,"z":[1]},"call_id":"c","name":"find","result":null}'),
        (2, "a"): (0, ["unknown tool"], '{"arguments":{},"call_id":"a","name":"none","result":null}'),
        (2, "d"): (0, ["arguments are no object"], '{"arguments":null,"call_id":"d","name":"find","result":null}'),
    }


def test_shingles_of_many_texts_take_little_memory():
    texts = [" ".join(f"w{i}x{j}" for j in range(5_000)) for i in range(100)]
    tracemalloc.start()
    try:
        sets = Shingler().sets(texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert [len(s) for s in sets] == [4_996] * 100
    assert peak < 40_000_000
