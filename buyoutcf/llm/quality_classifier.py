"""Quality of documents by co-training two classifiers.

One sees only the text: its words, and rates such as symbols a character. The other
sees only what is known about the page. In every round each labels the documents it is
surest of, among all that have no label, and the other learns from them; then both are
calibrated and their odds are multiplied. Whatever is learned from documents is a sum
over all of them, added up where they are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buyoutcf.llm.common import WORD, read_documents, small_batches, stored

#: Labelled rows that the classifiers learn from at most.
TRAINING_ROWS = 20_000
#: Rounds of exchanging labels, and the share of unlabelled rows that each adds to those labelled.
ROUNDS, GIVEN = 3, 0.05
#: Log odds from which a classifier is sure enough to label a row for the other.
SURE = 2.0
#: Hash buckets of a word, a source and a language.
WORDS, SOURCES, LANGUAGES = 4_096, 32, 8
#: Newton steps of a fit.
STEPS = 5

#: Fifths of all rows, by hash: two teach the odds of words, two the weights, one calibrates.
_WORD_PARTS, _WEIGHT_PARTS, _CHECK_PART = (0, 1), (2, 3), 4


def _rates(text: Column) -> list[Column]:
    def count(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)).cast("double")

    words, characters = count(WORD), F.length(text).cast("double")

    def per(n: Column, of: Column) -> Column:
        return n / F.greatest(of, F.lit(1.0))

    return [
        F.log1p(words),
        per(characters, words),
        per(count(r"[^\p{L}\p{N}\s.,;:'\"!?()-]"), characters),  # symbols
        per(count(r"([^\p{L}\p{N}\s])\1"), words),  # repeated symbols
        per(count(r"(?<!\S)(\S++)(?=\s\1(?!\S))"), words),  # repeated words
        per(count(r"\p{N}"), characters),
        per(count(r"[.!?](?:\s|$)"), words),  # ends of sentences
        per(count(r"\n"), words),
        per(count(r"(?<!\S)\p{L}{1,3}(?!\S)"), words),  # short words
    ]


def _bucket(value: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(buckets)).cast("short")


def read_views(docs: DataFrame) -> DataFrame:
    """What the classifiers see of each document: rates and words of the text; language, source and size of the page."""
    text = F.coalesce("text", F.lit(""))
    words = F.array_distinct(F.transform(F.split(F.lower(text), r"\s+"), lambda word: _bucket(word, WORDS)))
    return docs.select(
        "doc_id", (F.trim(text) == "").alias("blank"), F.array(*_rates(text)).alias("rates"), words.alias("words"),
        _bucket(F.coalesce("lang", F.lit("")), LANGUAGES).alias("lang"), _bucket(F.coalesce("source", F.lit("")), SOURCES).alias("source"),
        F.log1p(F.greatest(F.coalesce("n_chars", F.lit(0)), F.lit(0)).cast("double")).alias("size"),
        F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(5)).cast("int").alias("part"),
    )


class Rows:
    """Some documents as arrays. ``label`` is -1 where there is none."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        def column(name: str) -> np.ndarray:
            return batch.column(name).to_numpy(zero_copy_only=False)

        self.n, words = batch.num_rows, batch.column("words")
        self.label, self.part = column("label"), column("part")
        self.rates = batch.column("rates").flatten().to_numpy().reshape(self.n, -1)
        self.words, self.counts = words.flatten().to_numpy(), words.value_lengths().to_numpy()
        self.row_of_word = np.repeat(np.arange(self.n), self.counts)
        page = np.zeros((self.n, LANGUAGES + SOURCES))
        page[np.arange(self.n), column("lang")] = 1
        page[np.arange(self.n), LANGUAGES + column("source")] = 1
        self.page = np.column_stack([column("size"), column("size") ** 2, page])


@dataclass
class View:
    """A classifier on one view: logistic regression on standardised features.

    With ``words``, the log odds of word buckets, it reads the text, else the page.
    """

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    words: np.ndarray | None = None

    def features(self, rows: Rows) -> np.ndarray:
        x = rows.page
        if self.words is not None:
            total = np.bincount(rows.row_of_word, self.words[rows.words], rows.n)
            x = np.column_stack([rows.rates, total / np.sqrt(np.maximum(rows.counts, 1))])
        return np.column_stack([(x - self.mean) / self.scale, np.ones(rows.n)])

    def odds(self, rows: Rows) -> np.ndarray:
        """Log odds of label 1."""
        return np.clip(self.features(rows) @ self.weights, -15, 15)


@dataclass
class Lesson:
    """Labels for one view: those given, and those that the other view is sure of."""

    teacher: View | None = None
    low: float = -np.inf
    high: float = np.inf
    #: Weight of a label from the teacher; all of them together weigh no more than those given.
    trust: float = 0.0

    def labels(self, rows: Rows) -> tuple[np.ndarray, np.ndarray]:
        """Label and weight of each row."""
        label, weight = np.maximum(rows.label, 0), (rows.label >= 0).astype(float)
        if self.teacher is not None:
            odds = self.teacher.odds(rows)
            taught = (rows.label < 0) & ((odds <= self.low) | (odds >= self.high))
            label, weight = np.where(taught, odds > 0, label), np.where(taught, self.trust, weight)
        return label, weight


def _sums(rows: DataFrame, measure: Callable[[Rows], np.ndarray], size: int) -> np.ndarray:
    """Sum of a vector of numbers over all rows; ``measure`` gives that of some."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            total += measure(Rows(batch))
        used = np.flatnonzero(total)
        yield pa.record_batch({"i": pa.array(used, pa.int32()), "total": pa.array(total[used])})

    out = np.zeros(size)
    with small_batches(rows.sparkSession):
        totals = rows.mapInArrow(run, "i int, total double").groupBy("i").agg(F.sum("total")).collect()  # size rows at most
    for i, total in totals:
        out[i] = total
    return out


def _learn_words(rows: DataFrame, lesson: Lesson, parts: tuple[int, ...]) -> np.ndarray:
    """Log odds of word buckets, from the documents that hold them."""
    def count(some: Rows) -> np.ndarray:
        label, weight = lesson.labels(some)
        weight = weight * np.isin(some.part, parts)
        ones = np.bincount(some.words, (weight * label)[some.row_of_word], WORDS)
        return np.concatenate([ones, np.bincount(some.words, weight[some.row_of_word], WORDS), [(weight * label).sum(), weight.sum()]])

    total = _sums(rows, count, 2 * WORDS + 2)
    ones, both = total[:WORDS], total[WORDS : 2 * WORDS]
    good, everything = total[-2:]
    return np.log((ones + 1) / (good + 2)) - np.log((both - ones + 1) / (everything - good + 2))


def _standardised(rows: DataFrame, words: np.ndarray) -> list[View]:
    """Both views with the mean and spread of their features, and no weights yet."""
    width = len(_rates(F.lit(""))) + 1, 2 + LANGUAGES + SOURCES
    views = [View(np.zeros(n), np.ones(n), np.zeros(n + 1), w) for n, w in zip(width, (words, None), strict=True)]

    def moments(some: Rows) -> np.ndarray:
        return np.concatenate([part for view in views for x in [view.features(some)] for part in (x.sum(axis=0), (x * x).sum(axis=0))])

    total = _sums(rows, moments, 2 * sum(n + 1 for n in width))
    for view, n in zip(views, width, strict=True):
        mean, square = np.split(total[: 2 * n + 2] / total[n], 2)
        spread = np.sqrt(np.maximum(square - mean**2, 0))[:-1]
        view.mean, view.scale = mean[:-1], np.where(spread > 1e-9, spread, 1.0)
        total = total[2 * n + 2 :]
    return views


def _fit(rows: DataFrame, views: list[View], lessons: list[Lesson], parts: tuple[int, ...]) -> None:
    """Learn the weights of both views anew, by Newton's method."""
    def slopes(some: Rows) -> np.ndarray:
        out = []
        for view, lesson in zip(views, lessons, strict=True):
            (label, weight), x = lesson.labels(some), view.features(some)
            weight, p = weight * np.isin(some.part, parts), 1 / (1 + np.exp(-np.clip(x @ view.weights, -30, 30)))
            out += [((x.T * (weight * p * (1 - p))) @ x).ravel(), x.T @ (weight * (p - label))]
        return np.concatenate(out)

    for view in views:
        view.weights = np.zeros_like(view.weights)
    for _ in range(STEPS):
        total = _sums(rows, slopes, sum(len(v.weights) * (len(v.weights) + 1) for v in views))
        for view in views:
            n = len(view.weights)
            keep = np.r_[np.ones(n - 1), 1e-3]  # small weights are likelier; the base rate is free
            view.weights = view.weights - np.linalg.solve(total[: n * n].reshape(n, n) + np.diag(keep), total[n * n : n * n + n] + keep * view.weights)
            total = total[n * n + n :]


def _odds(views: list[View], names: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Arrow task: the named columns, and the odds of both views."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = Rows(batch)
            yield pa.record_batch({name: batch.column(name) for name in names} | {k: pa.array(v.odds(rows)) for k, v in zip(("text_odds", "page_odds"), views, strict=True)})

    return run


def co_train(rows: DataFrame, given: int, prior: float, words: tuple[int, ...], weights: tuple[int, ...], rounds: int = ROUNDS) -> list[View]:
    """The text view and the page view, taught by the labels given and by each other.

    rows: output of ``read_views`` with label. given: number of labels; prior: share of 1
    among them. words, weights: parts of the rows that teach each.
    """
    lessons = [Lesson(), Lesson()]
    views = _standardised(rows, _learn_words(rows, lessons[0], words))
    _fit(rows, views, lessons, weights)
    unlabelled = rows.where("label < 0")
    for turn in range(1, rounds + 1):
        share = min(1.0, turn * GIVEN)
        odds = unlabelled.mapInArrow(_odds(views, []), "text_odds double, page_odds double")
        ends = F.array(F.lit(share * (1 - prior)), F.lit(1 - share * prior))
        with small_batches(rows.sparkSession):
            limits = odds.agg(*[F.percentile_approx(c, ends, F.lit(10_000)) for c in odds.columns], F.count("*")).first()
        if not limits[2]:
            break
        taught = max(1.0, share * limits[2])
        teachers = [View(v.mean, v.scale, v.weights, v.words) for v in views]
        # each learns from the other
        lessons = [Lesson(teachers[i], min(limits[i][0], -SURE), max(limits[i][1], SURE), min(1.0, given / taught)) for i in (1, 0)]
        views[0].words = _learn_words(rows, lessons[0], words)
        _fit(rows, views, lessons, weights)
    return views


def _calibration(odds: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn odds into those observed, by Newton's method."""
    x, line, keep = np.column_stack([odds, np.ones(len(odds))]), np.zeros(2), np.array([1.0, 1e-3])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        line -= np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(keep), x.T @ (p - label) + keep * line)
    return float(line[0]), float(line[1])


def score_quality(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Probability that a document is worth keeping.

    docs: doc_id, text, lang, source, n_chars; labels: doc_id, quality (0/1);
    other columns are ignored. At most ``training_rows`` labelled rows, in hash
    order, teach the classifiers; labels are exchanged over all others, and every row
    is scored. Returns per row: doc_id, text_odds, page_odds (calibrated log odds),
    score and kept (score of 0.5 or more). Null and blank texts are never kept;
    repeated rows score alike. Without rows of both labels all texts score 1.
    """
    known = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").cast("double").alias("label"))
    known = F.broadcast(stored(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)))
    # a blank text teaches nothing
    rows = stored(read_views(docs).join(known, "doc_id", "left").withColumn("label", F.when(F.col("blank"), -1.0).otherwise(F.coalesce("label", F.lit(-1.0)))))
    sizes = {(r["part"], r["label"]): r["count"] for r in rows.where("label >= 0").groupBy("part", "label").count().collect()}
    given, good = sum(sizes.values()), sum(n for (_, label), n in sizes.items() if label)
    if not 0 < good < given:
        score = F.when(F.col("blank"), 0.0).otherwise(1.0)
        out = rows.select("doc_id", F.lit(0.0).alias("text_odds"), F.lit(0.0).alias("page_odds"), score.alias("score"))
        return out.withColumn("kept", F.col("score") >= 0.5)
    roles = [_WORD_PARTS, _WEIGHT_PARTS, (_CHECK_PART,)]
    if any(not any(sizes.get((part, label)) for part in role) for role in roles for label in (0.0, 1.0)):
        roles = [tuple(range(5))] * 3  # too few labels to part them
    views = co_train(rows.where("not blank"), given, good / given, *roles[:2])
    scored = stored(rows.mapInArrow(_odds(views, ["doc_id", "blank", "label", "part"]), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, blank boolean, label double, part int, text_odds double, page_odds double"))
    check = scored.where((F.col("label") >= 0) & F.col("part").isin(*roles[2])).select("label", "text_odds", "page_odds").toPandas()  # training_rows at most
    lines = [_calibration(check[c].to_numpy(), check["label"].to_numpy()) for c in ("text_odds", "page_odds")]
    text_odds, page_odds = (F.col(c) * slope + offset for c, (slope, offset) in zip(("text_odds", "page_odds"), lines, strict=True))
    out = scored.select("doc_id", "blank", text_odds.alias("text_odds"), page_odds.alias("page_odds"))
    # Both views start from the same base rate, which counts once.
    prior = float(np.log(good / (given - good)))
    score = 1 / (1 + F.exp(-(F.col("text_odds") + F.col("page_odds") - prior)))
    out = out.withColumn("score", F.when(F.col("blank"), 0.0).otherwise(score)).drop("blank")
    return out.withColumn("kept", F.col("score") >= 0.5)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document and whether it is worth keeping."""
    return score_quality(read_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))
