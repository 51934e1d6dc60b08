"""Language identification, on held-out documents and made-up odd texts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from buyoutcf.llm.common import read_documents
from buyoutcf.llm.language_id import WINDOW, ByteNetwork, identify_languages, text_likelihoods

SCHEMA = "doc_id bigint, text string, lang string, source string, window int, draw string"  # the last two clash with columns made inside
#: Made-up texts in two invented languages.
ONE, TWO = "bala bolo mala kolo ", "tsch krent schtun pfle "


def _table(spark, rows):
    return spark.createDataFrame([(i, text, lang, "web", 1, "x") for i, text, lang in rows], SCHEMA)


def test_held_out_documents(spark, sf001):
    docs = read_documents(spark, sf001)
    got = identify_languages(docs).join(docs.select("doc_id", "lang"), "doc_id")
    right, low, high = got.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double")), F.min("score"), F.max("score")).first()
    assert right > 0.97 and 0 <= low <= high <= 1 and got.count() == docs.count()


def test_odd_texts(spark):
    rows = [(i, (ONE, TWO)[i % 2] * (1 + i % 7), ("one", "two")[i % 2]) for i in range(200)]
    odd = [(1000, None, "one"), (1001, "", "one"), (1002, "12 + 34!", None), (1003, TWO.upper() * 50_000, None), (1004, "x", None),
           (1005, ONE, None), (1005, ONE, None), (None, ONE, None)]
    got = {}
    for r in identify_languages(_table(spark, rows + odd)).where("doc_id >= 1000 or doc_id is null").collect():
        got.setdefault(r.doc_id, []).append((r.lang_pred, r.score))
    assert got[1000] == got[1001] == got[1002] == [("und", 0.0)]
    assert got[1003][0][0] == "two" and got[1004][0][0] in ("one", "two")
    assert len(got[1005]) == 2 and got[1005][0] == got[1005][1] == got[None][0] and got[None][0][0] == "one"


def test_no_known_language(spark):
    assert identify_languages(_table(spark, [])).collect() == []
    got = identify_languages(_table(spark, [(1, "some text", None)])).collect()
    assert [(r.lang_pred, r.score) for r in got] == [("und", 0.0)]


def test_windows_cover_whole_texts():
    """Each window's likelihoods equal those of its filters tried one by one."""
    network = ByteNetwork(3)
    texts = [b"", b"ab", bytes(range(32, 127)) * 4]
    got = text_likelihoods(texts, network, network.pairs())
    for text, found in zip(texts, got, strict=True):
        total = np.zeros(3)
        for start in range(0, max(1, len(text)), WINDOW):
            padded = text[start:].ljust(WINDOW + 3)
            strongest = np.max([sum(network.filters[k, padded[i + k]] for k in range(4)) for i in range(WINDOW)], axis=0)
            odds = np.exp(np.maximum(strongest, 0) @ network.weights + network.offsets)
            total += odds / odds.sum() * min(WINDOW, max(1, len(text) - start))
        assert np.allclose(found, total / max(1, len(text)), atol=1e-4)
