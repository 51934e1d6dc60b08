"""Language of texts, by a convolutional network over their bytes.

Filters of several widths slide over windows of a text; the strongest response of
each filter in a window goes to a softmax over the languages. Windows cover the whole
text, and its language is the likeliest on average over them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buyoutcf.llm.common import read_documents, stored

#: Widths of the filters in bytes, and filters of each width.
WIDTHS, FILTERS = (2, 3, 4), 16
#: Places a filter is tried at in a window; windows follow each other at this distance.
WINDOW = 128
#: Texts learned from per language, about; windows taken from each; languages learned at most, the most frequent ones.
TEXTS, WINDOWS_A_TEXT, LANGUAGES = 2_000, 2, 200
EPOCHS, BATCH, RATE = 6, 128, 0.01
#: Windows that a network sees at a time.
TOGETHER = 256

UNDETERMINED = "und"
_REACH, _BLANK = max(WIDTHS) - 1, 32


class ByteNetwork:
    """Filters over bytes, the maximum of each over a window, and a softmax. Windows: rows of ``WINDOW`` + 3 bytes."""

    def __init__(self, classes: int, seed: int = 7) -> None:
        draw = np.random.default_rng(seed)
        widths = np.repeat(WIDTHS, FILTERS)
        #: Response of a filter to a byte at each of its places; filters end at their width.
        self.inside = (np.arange(_REACH + 1)[:, None] < widths)[:, None, :].astype(np.float32)
        self.filters = draw.normal(0, 0.3, (_REACH + 1, 256, len(widths))).astype(np.float32) * self.inside
        self.weights = draw.normal(0, 0.1, (len(widths), classes)).astype(np.float32)
        self.offsets = np.zeros(classes, np.float32)

    def _softmax(self, strongest: np.ndarray) -> np.ndarray:
        odds = np.maximum(strongest, 0) @ self.weights + self.offsets
        likelihood = np.exp(odds - odds.max(axis=1, keepdims=True))
        return likelihood / likelihood.sum(axis=1, keepdims=True)

    def fit(self, windows: np.ndarray, labels: np.ndarray, seed: int = 7) -> ByteNetwork:
        """Learn by gradient steps with momentum and a scale of its own for every weight."""
        draw, step = np.random.default_rng(seed), 0
        learned = [self.filters, self.weights, self.offsets]
        momenta, scales = [np.zeros_like(w) for w in learned], [np.zeros_like(w) for w in learned]
        column = np.arange(self.filters.shape[2])
        for _ in range(EPOCHS):
            order = draw.permutation(len(windows))
            for at in (order[i : i + BATCH] for i in range(0, len(order), BATCH)):
                x = windows[at]
                response = sum(self.filters[k][x[:, k : k + WINDOW]] for k in range(_REACH + 1))
                place = response.argmax(axis=1)
                strongest = np.take_along_axis(response, place[:, None, :], 1)[:, 0]
                wrong = self._softmax(strongest)
                wrong[np.arange(len(at)), labels[at]] -= 1
                wrong /= len(at)
                back = (wrong @ self.weights.T) * (strongest > 0)
                slopes = [np.zeros_like(self.filters), np.maximum(strongest, 0).T @ wrong, wrong.sum(axis=0)]
                for k in range(_REACH + 1):  # only the byte a maximum came from changes it
                    np.add.at(slopes[0][k], (np.take_along_axis(x, place + k, 1), column), back)
                slopes[0] *= self.inside
                step += 1
                for weight, slope, momentum, scale in zip(learned, slopes, momenta, scales, strict=True):
                    momentum += 0.1 * (slope - momentum)
                    scale += 0.001 * (slope * slope - scale)
                    weight -= RATE * (momentum / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.999**step)) + 1e-8)
        return self

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Responses to all pairs of bytes at the first two and the last two places of the filters."""
        return tuple((self.filters[k][:, None] + self.filters[k + 1]).reshape(65_536, -1) for k in (0, 2))

    def likelihoods(self, windows: np.ndarray, pairs: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Probability of each language for each window."""
        both = windows[:, :-1].astype(np.int32) * 256 + windows[:, 1:]
        response = pairs[0].take(both[:, :WINDOW], axis=0)
        response += pairs[1].take(both[:, 2:], axis=0)
        return self._softmax(response.max(axis=1))


def text_likelihoods(texts: list[bytes], network: ByteNetwork, pairs: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Probability of each language for whole texts: the mean over their windows, weighted by their bytes."""
    lengths = np.array([len(text) for text in texts])
    ends = lengths.cumsum()
    data = np.frombuffer(b"".join(texts) + bytes(1), np.uint8)
    windows = np.maximum(1, -(-lengths // WINDOW))
    first = windows.cumsum() - windows
    text = np.repeat(np.arange(len(texts)), windows)
    starts = (ends - lengths)[text] + WINDOW * (np.arange(len(text)) - first[text])
    found = []
    for i in range(0, len(text), TOGETHER):
        at = starts[i : i + TOGETHER, None] + np.arange(WINDOW + _REACH)
        x = np.where(at < ends[text[i : i + TOGETHER], None], data[np.minimum(at, len(data) - 1)], _BLANK)
        found.append(network.likelihoods(x, pairs))
    weights = np.clip(ends[text] - starts, 1, WINDOW)
    total = np.add.reduceat(np.concatenate(found) * weights[:, None], first)
    return total / np.maximum(lengths, 1)[:, None]


def held_out(doc_id: Column) -> Column:
    """A quarter of all ids, whose languages are never learned."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def training_windows(docs: DataFrame, texts: int = TEXTS) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, windows of text and the number of each window's language.

    About ``texts`` texts of every language, chosen by hash, give ``WINDOWS_A_TEXT``
    windows each, at places anywhere in the text that also follow from a hash.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & ~held_out(F.col("doc_id")))
    counts = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(LANGUAGES).collect()
    if not counts:
        return [], np.zeros((0, WINDOW + _REACH), np.uint8), np.zeros(0, np.int64)
    languages = sorted(row["lang"] for row in counts)
    share = F.create_map(*[F.lit(v) for row in counts for v in (row["lang"], min(1.0, texts / row["count"]))])
    draw = F.xxhash64("doc_id", "text")
    chosen = known.where(F.pmod(draw, F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    places = [
        F.substring(F.lower("text"), (F.pmod(F.xxhash64(F.lit(i), draw), F.greatest(F.length("text") - WINDOW, F.lit(1))) + 1).cast("int"), F.lit(WINDOW + _REACH))
        for i in range(WINDOWS_A_TEXT)
    ]
    sample = stored(chosen.select("lang", draw.alias("draw"), F.explode(F.array(*places)).alias("window")))
    rows = sample.limit(2 * texts * WINDOWS_A_TEXT * len(languages)).collect()  # a bound that only repeated rows reach
    rows.sort(key=lambda row: (row["draw"], row["window"]))
    size = WINDOW + _REACH
    windows = b"".join(row["window"].encode()[:size].ljust(size) for row in rows)
    return languages, np.frombuffer(windows, np.uint8).reshape(-1, size), np.array([languages.index(row["lang"]) for row in rows], np.int64)


def identify_languages(docs: DataFrame, texts: int = TEXTS) -> DataFrame:
    """Language of every whole text and its probability.

    docs: doc_id, text, lang; other columns are ignored. Languages are learned from
    rows outside the held-out quarter that have one. Returns per row of docs: doc_id,
    held_out, lang_pred, score. Texts that are null or have no letter, and all texts
    where no language is known, are ``und`` with score 0. Repeated rows score alike.
    """
    languages, windows, labels = training_windows(docs, texts)
    network = ByteNetwork(len(languages)).fit(windows, labels) if languages else None

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = network.pairs() if network else None
        for batch in batches:
            text = batch.column("text").to_pylist()
            lettered = [i for i, t in enumerate(text) if t is not None] if network else []
            found, score = [UNDETERMINED] * len(text), np.zeros(len(text))
            if lettered:
                likelihoods = text_likelihoods([text[i] for i in lettered], network, pairs)
                score[lettered] = np.clip(likelihoods.max(axis=1), 0, 1)
                for i, best in zip(lettered, likelihoods.argmax(axis=1).tolist(), strict=True):
                    found[i] = languages[best]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "lang_pred": pa.array(found, pa.string()), "score": pa.array(score)})

    letters = docs.select("doc_id", F.when(F.col("text").rlike(r"\p{L}"), F.lower("text").cast("binary")).alias("text"))
    predicted = stored(letters.mapInArrow(predict, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double"))
    return predicted.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, also where the source names none."""
    return identify_languages(read_documents(spark, folder))
