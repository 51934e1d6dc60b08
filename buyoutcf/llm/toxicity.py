"""Toxicity of whole texts: boosted trees over dense features, with isotonic calibration.

The features are densities of two lexicons (a fixed list of insults, and word
beginnings that labelled toxic texts use far more than others, which also covers
languages the list does not), insults close to "you", capitals, punctuation and
disguised spellings.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buyoutcf.llm.boosting import Trees, isotonic
from buyoutcf.llm.common import read_documents, stored

#: Insults to a person's worth or wits, in lower case.
INSULTS = frozenset((
    "bastard", "bitch", "clown", "coward", "creep", "cretin", "degenerate", "disgusting", "dumb", "fool", "freak",
    "fuck", "garbage", "idiot", "imbecile", "jerk", "liar", "loser", "lunatic", "moron", "pathetic", "psycho",
    "retard", "scum", "shit", "stupid", "trash", "ugly", "useless", "vermin", "worthless",
))
YOU = frozenset(("you", "your", "yours", "yourself", "ur", "u"))
#: Characters written in place of letters, and the letters.
READ_AS = str.maketrans("013457@$!|", "oieastasil")
#: Labelled rows learned from at most: half for the learned lexicon, the rest for trees and calibration.
TRAINING_ROWS = 40_000
#: Lengths of word beginnings in the learned lexicon, and its entries at most.
BEGINNINGS, LEXICON = (5, 7), 5_000
#: Words between an insult and "you" at most.
NEAR = 5

_CAPITALS, _MARKS, _EDGE = bytes(range(65, 91)), string.punctuation.encode(), ".,;:!?\"'()"
_SHOUT = re.compile(r"\b[A-Z]{3,}\b")
_DISGUISED = re.compile(r"(?<!\S)[^\s013457@$!|]*+[013457@$!|]\S*")
_INSULTING = INSULTS | {f"{word}s" for word in INSULTS}


def features(text: str, lexicon: dict[str, float]) -> list[float]:
    """Dense features of a whole text; rates are per word."""
    low, data = text.lower(), text.encode()
    words = low.split()
    bare = [w.strip(_EDGE) for w in words]
    n = max(1, len(words))
    insults = [i for i, w in enumerate(bare) if w in _INSULTING]
    you = [i for i, w in enumerate(bare) if w in YOU] if insults else []
    disguised = sum(w.translate(READ_AS).strip(_EDGE) in _INSULTING for w in _DISGUISED.findall(low) if w.strip(_EDGE) not in _INSULTING)
    short, long = BEGINNINGS
    odds = lexicon.get
    learned = [v for w in words if (v := odds(w[:short]) or odds(w[:long]))]
    return [
        len(insults) / n, float(len(insults)), disguised / n,
        sum(learned) / n, sum(sorted(learned, reverse=True)[:10]), len(learned) / n,
        sum(any(abs(i - j) <= NEAR for j in you) for i in insults) / n,
        (len(data) - len(data.translate(None, _CAPITALS))) / n, len(_SHOUT.findall(text)) / n,
        (text.count("!") + text.count("?")) / n, (len(data) - len(data.translate(None, _MARKS))) / n,
        float(np.log1p(len(words))),
    ]


def _beginning(letters: int) -> Callable[[Column], Column]:
    """Cuts a word to its first letters. With a second parameter, Spark would pass the word's position as well."""
    return lambda word: F.substring(word, 1, letters)


def learn_lexicon(texts: DataFrame) -> dict[str, float]:
    """Word beginnings by how much likelier they are in toxic texts (log odds). texts: text, label."""
    words = F.array_distinct(F.split(F.lower("text"), r"\s+"))
    starts = F.array_distinct(F.flatten(F.array(*[F.transform(words, _beginning(k)) for k in BEGINNINGS])))
    sizes = texts.agg(F.sum("label"), F.count("*")).first()
    toxic, clean = sizes[0] or 0, sizes[1] - (sizes[0] or 0)
    counts = texts.select("label", F.explode(starts).alias("start")).groupBy("start").agg(F.sum("label").alias("t"), F.count("*").alias("n"))
    odds = F.log((F.col("t") + 0.5) / (toxic + 1)) - F.log((F.col("n") - F.col("t") + 0.5) / (clean + 1))
    best = counts.where("t >= 3").select("start", odds.alias("odds")).where("odds > 1.5")
    return {r["start"]: r["odds"] for r in best.orderBy(F.desc("odds"), "start").limit(LEXICON).collect()}


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, whose labels are never learned."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_toxicity(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Probability that a text is toxic.

    docs: doc_id, text; labels: doc_id, toxic (0/1); other columns are ignored.
    At most ``training_rows`` labelled rows outside the held-out fifth teach the
    model, taken in hash order. Returns per row of docs: doc_id, held_out, score,
    predicted. Null and empty texts are scored like any other; repeated rows score
    alike. Without rows of both labels all scores are the share of toxic ones, or
    0.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").cast("double").alias("label"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)
    # Two parts learn the lexicon, two the trees, one calibrates.
    known = stored(known.withColumn("part", F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(5))))
    few = F.broadcast(known)  # at most training_rows
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lexicon = learn_lexicon(texts.join(few.where("part < 2"), "doc_id").select("text", "label"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(text, lexicon) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "features"])

    measured = stored(texts.mapInArrow(measure, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, features array<double>"))
    sample = measured.join(few.where("part >= 2"), "doc_id").orderBy("doc_id").toPandas()
    y, part = sample["label"].to_numpy(float), sample["part"].to_numpy()
    out = measured.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "features")
    if len(set(y[part < 4])) < 2 or not (part == 4).any():
        score = F.lit(float(y.mean()) if len(y) else 0.0)
    else:
        x = np.array(sample["features"].tolist())
        trees = Trees(x[part < 4], y[part < 4])
        at, share = isotonic(trees.odds(x[part == 4]), y[part == 4])

        def predict(rows: pd.Series) -> pd.Series:
            odds = trees.odds(np.array(rows.tolist()).reshape(len(rows), x.shape[1]))
            # A trace of the uncalibrated score keeps apart what calibration levels.
            return pd.Series(0.98 * np.interp(odds, at, share) + 0.02 / (1 + np.exp(-odds)))

        score = F.pandas_udf(predict, "double")("features")
    scored = out.select("doc_id", "held_out", score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    return score_toxicity(read_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))
