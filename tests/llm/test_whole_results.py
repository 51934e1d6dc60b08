"""Text operators and corpus stages against brute-force versions, with repeated and null ids and very long texts.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from buyoutcf.llm.common import discard_stored
from buyoutcf.llm.exact_dedup import exact_duplicates
from buyoutcf.llm.fingerprints import compare_edited, fingerprint, likeness, phrases
from buyoutcf.llm.language_id import identify_languages
from buyoutcf.llm.near_dedup import near_duplicates
from buyoutcf.llm.packing import place_pieces
from buyoutcf.llm.source_mixing import mix_sources
from buyoutcf.llm.suffix_dedup import remove_passages
from buyoutcf.llm.tool_calls import link_tool_calls

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _words(pick, n):
    return " ".join("".join(pick.choices("abcdefghij", k=pick.randint(2, 7))) for _ in range(n))


def _docs(spark, rows):
    return spark.createDataFrame([(i, text, "en", source, len(text or "")) for i, text, source in rows], DOCS).repartition(3)


def _plain_removal(texts: dict[int, str], size: int = 100) -> dict[int, tuple]:
    seen, out = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        gone = [False] * len(data)
        for at in range(len(data) - size + 1):
            window = data[at : at + size]
            if window in seen:
                gone[at : at + size] = [True] * size
            seen.add(window)
        spans = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        out[doc_id] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def test_removed_passages_and_repeated_rows(spark):
    pick = random.Random(8)
    shared = [_words(pick, 30) for _ in range(3)]
    texts = {i: " ".join([_words(pick, 20), pick.choice(shared), _words(pick, 15), pick.choice(shared)]) for i in range(25)} | {25: None, 26: "", 27: "é" * 300}
    want = _plain_removal(texts)
    got = {r[0]: tuple(r)[1:] for r in remove_passages(_docs(spark, [(i, t, "s") for i, t in texts.items()])).collect()}
    assert got == want
    rows = [(i, t, "s") for i, t in texts.items()]
    again = remove_passages(_docs(spark, rows + [rows[9], (None, texts[9], "s"), (9, "another text", "s")])).collect()
    assert len(again) == len(texts) + 3
    assert Counter(tuple(r) for r in again) >= Counter((i, *w) for i, w in want.items() if i != 9)
    one = max(texts[9], "another text")
    assert {r["n_removed"] for r in again if r["doc_id"] is None} == {0} and sum(r["doc_id"] == 9 for r in again) == 3
    assert sum(tuple(r) == (9, *want[9]) for r in again) == (2 if one == texts[9] else 0)


def test_edited_copies_equal_plain_edits(spark):
    pick = random.Random(2)
    texts = {i * 3: _words(pick, pick.randint(1, 60)) for i in range(20)} | {70: None, 71: "", 72: "日本語🙂 текст"}
    ids = sorted(texts)
    got = {r["doc_id"]: r for r in compare_edited(_docs(spark, [(i, t, "s") for i, t in texts.items()])).collect()}
    assert sorted(got) == ids
    for i, following in zip(ids, ids[1:] + ids[:1], strict=True):
        text, after = texts[i] or "", texts[following] or ""
        drop = len(text) // 4
        edited = text[: len(text) - drop] + after[:drop]
        prints = [fingerprint(phrases(t)[0]) for t in (text, edited, after)]
        assert (got[i]["n_chars"], got[i]["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (got[i]["fingerprint"], got[i]["edited_fingerprint"]) == tuple(prints[:2])
        assert [got[i]["near_edited"], got[i]["near_next"]] == pytest.approx(likeness([prints[0]] * 2, prints[1:]).tolist())


def test_edited_copies_of_repeated_and_null_ids(spark):
    rows = [(1, "one text", "s"), (1, "one text", "s"), (None, "first of all", "s"), (None, None, "s"), (5, "last text", "s")]
    got = Counter((r["doc_id"], r["n_chars"]) for r in compare_edited(_docs(spark, rows)).collect())
    assert got == {(1, 8): 2, (None, 12): 2, (5, 9): 1}


def test_sources_get_tokens_by_weight(spark):
    """The first source by name is due 5 parts, the second 2, the third 1, the fourth 5 again; none beyond 3 times its size."""
    sizes = {"a": 100, "b": 100, "c": 100, "d": 300}
    rows = [(i * 10 + k, "w " * (n // 10), s) for i, (s, n) in enumerate(sizes.items()) for k in range(10)]
    target = {r["source"]: r["target"] for r in mix_sources(_docs(spark, rows)).collect()}
    assert target == pytest.approx({"a": 600 * 5 / 13, "b": 600 * 2 / 13, "c": 600 / 13, "d": 600 * 5 / 13})
    small = mix_sources(_docs(spark, [(1, "w " * 10, "a"), (2, "w " * 1000, "b"), (3, "w " * 500, "c")])).collect()
    assert {r["source"]: r["target"] for r in small} == pytest.approx({"a": 30, "b": 1480 * 2 / 3, "c": 1480 / 3})


@pytest.mark.parametrize("number, whole", [("2", True), ("2.0", True), ("12345678901234567890", True), ("1e2", True), ("2.5", False), ("1.5e0", False), ('"2"', False)])
def test_whole_numbers_are_integers(spark, number, whole):
    calls = spark.createDataFrame([(1, "a", 1, "f", f'{{"n":{number}}}', None)], "conv_id long, call_id string, turn long, name string, arguments string, needs array<string>")
    results = spark.createDataFrame([], "conv_id long, call_id string, turn long, content string")
    schemas = spark.createDataFrame([("f", "n", "integer", True)], "name string, parameter string, type string, required boolean")
    assert link_tool_calls(calls, results, schemas).first()["errors"] == ([] if whole else ["type of n"])


def test_a_text_of_a_million_characters(spark):
    long = _words(random.Random(5), 180_000)
    assert len(long) > 900_000
    docs = _docs(spark, [(1, long, "s"), (2, long + " end", "s"), (3, "short text", "s")])
    assert {r["doc_id"]: r["kept"] for r in near_duplicates(docs).collect()} == {1: True, 2: False, 3: True}
    assert all(r["kept"] for r in exact_duplicates(docs).collect())
    removed = {r["doc_id"]: r["n_bytes"] - r["n_removed"] for r in remove_passages(docs).collect()}
    assert removed[1] == len(long) and removed[2] < 100 and removed[3] == 10
    pieces = place_pieces(docs).groupBy("doc_id").agg(F.count("*"), F.sum("length"), F.max("start")).collect()
    assert all(start == 2048 * (n - 1) and start < length for _, n, length, start in pieces)
    assert identify_languages(docs).count() == compare_edited(docs).count() == 3


def test_stages_drop_what_they_decide_against(spark, tmp_path):
    pick = random.Random(6)
    plain = [_words(pick, 60) for _ in range(300)]
    bad = [i % 4 == 0 for i in range(300)]
    rows = [(i, t.replace(" ", "### ") if b else t, f"s{i % 3}") for i, (t, b) in enumerate(zip(plain, bad, strict=True))]
    copies = [(1000, plain[1].upper(), "s0"), (1001, plain[2] + " more", "s0"), (1001, plain[2] + " more", "s0"), (1002, "", "s1"), (1003, None, None), (None, plain[3], "s1")]
    docs = _docs(spark, rows + copies)
    spark.createDataFrame([(i, int(not b), 0) for i, b in enumerate(bad)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    def ids(df):
        assert df.columns == docs.columns
        return Counter(r["doc_id"] for r in df.select("doc_id").collect())

    good = ids(corpus_pipeline.keep_good_documents(spark, docs, str(tmp_path)))
    assert sum(good[i] == (not b) for i, b in enumerate(bad)) > 290 and not good[1002] and not good[1003] and good[None] == 1
    exact = ids(corpus_pipeline.drop_exact_copies(spark, docs, ""))
    assert exact[1] == 0 and exact[1000] == exact[1001] == exact[2] == 1  # of equal texts the largest id stays, of repeated rows one
    near = ids(corpus_pipeline.drop_near_copies(spark, docs, ""))
    assert near[2] == 1 and near[1001] == 0 and all(near[i] for i in range(5, 300))
    packed = corpus_pipeline.pack(spark, docs, "")
    assert Counter(r["doc_id"] for r in packed.collect()) == ids(docs)
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, str(tmp_path)).count() == 0


def test_stored_steps_can_be_discarded(spark, tmp_path):
    discard_stored(spark)
    result = exact_duplicates(_docs(spark, [(1, "a", "s"), (2, "a", "s")]))
    result.write.parquet(f"{tmp_path}/result")
    assert discard_stored(spark) == 2 and discard_stored(spark) == 0
    assert spark.read.parquet(f"{tmp_path}/result").count() == 2
    with pytest.raises(Exception, match="PATH_NOT_FOUND|FILE_NOT_EXIST|does not exist"):
        result.collect()
