"""A quality classifier: naive-Bayes-weighted n-gram indicators under a linear SVM.

Low quality shows in how text is built and in what it says.  For the first, the n-grams are runs
of four character kinds (lower case, capital, digit, space, bar, symbol and so on).  A word that
stands there for the third time in a row counts as a kind of its own.  For the second, they are
words and pairs of neighbouring words without case and punctuation, hashed to 262,144 slots.  Each
n-gram is present in a document or not; presence is scaled by the log ratio of the n-gram's
frequency in good and in bad documents, and a hinge-loss model is fitted on top by dual
coordinate descent.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterhours.llm.bytetext import WHITESPACE, Texts, as_texts, byte_set
from afterhours.llm.linear import fit_probability, held_out, labelled_sample, train_svm
from afterhours.llm.tables import SMALL_BATCH, map_text, read

#: Training uses at most this many labelled documents of each class.
SAMPLE = 5_000
_KIND_GRAMS = 1 << 16
_WORD_BITS = 18
_GRAMS = _KIND_GRAMS + (1 << _WORD_BITS)
_REPEATED = 15
_KINDS = np.zeros(256, dtype=np.uint16)
for _kind, _bytes in enumerate(("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\t\n\v\f\r", ".",
                                ",;:", "!?", "|", "#*$%&", "<>", "'\"()[]{}", "-_/\\@=+~^`"), 1):
    _KINDS[list(_bytes.encode())] = _kind
_KINDS[0x80:] = 1
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_BETWEEN_WORDS = ~byte_set((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))


def _word_grams(texts: Texts) -> list[np.ndarray]:
    """The distinct slots of the words and word pairs of each text, in order."""
    words = Texts(_LOWER[texts.data], texts.offsets).words(_BETWEEN_WORDS)
    at, pairs = words.windows(2)
    slots = (np.concatenate([words.hashes, pairs]) >> np.uint64(64 - _WORD_BITS)).astype(np.int64)
    found = np.unique(np.concatenate([words.text, words.text[at]]) << _WORD_BITS | slots)
    edges = np.searchsorted(found, np.arange(len(texts) + 1) << _WORD_BITS)
    found &= (1 << _WORD_BITS) - 1
    return [found[start:end] for start, end in pairwise(edges)]


def _grams(column: pa.Array) -> list[np.ndarray]:
    """The distinct n-grams of each text, in order."""
    texts = as_texts(column)
    words = texts.words(WHITESPACE)
    kinds = _KINDS[texts.data]
    again = (words.hashes[1:] == words.hashes[:-1]) & (words.text[1:] == words.text[:-1])
    third = np.flatnonzero(again[1:] & again[:-1]) + 2
    inside = np.zeros(len(kinds) + 1, dtype=np.int8)
    inside[words.starts[third]] += 1
    inside[words.ends[third]] -= 1
    kinds[np.cumsum(inside[:-1], dtype=np.int8) > 0] = _REPEATED
    codes = kinds.copy()
    for step in (1, 2, 3):
        codes[:len(codes) - step] |= kinds[step:] << np.uint16(4 * step)
    seen, found = np.zeros(_KIND_GRAMS, dtype=bool), []
    for start, end, spoken in zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist(), _word_grams(texts), strict=True):
        seen[codes[start:max(start, end - 3)]] = True
        present = np.flatnonzero(seen)
        seen[present] = False
        found.append(np.concatenate([present, _KIND_GRAMS + spoken]))
    return found


class Model:
    """Weights per n-gram and the scale that turns margins into probabilities."""

    def __init__(self, grams: list[np.ndarray], labels: np.ndarray, sizes: dict[int, int]) -> None:
        # Both classes start from the same chance, so an n-gram that training lacks tells nothing.
        counts = np.bincount(labels, minlength=2) + 1.0
        seen = np.ones((2, _GRAMS)) * (2 * counts / counts.sum())[:, None]
        for present, label in zip(grams, labels, strict=True):
            seen[label, present] += 1
        chance = seen / counts[:, None]
        self.ratio = np.log(chance[1] / chance[0])
        # Margins of documents that the weights were not fitted on give the probabilities.
        fold = np.arange(len(labels)) % 2
        scores = np.zeros(len(labels))
        for part in (0, 1):
            self.weights = self._train([g for g, f in zip(grams, fold, strict=True) if f != part], labels[fold != part])
            scores[fold == part] = self.margins([g for g, f in zip(grams, fold, strict=True) if f == part])
        self.scale = fit_probability(scores, labels, sizes)
        self.weights = self._train(grams, labels)

    def _values(self, present: np.ndarray) -> np.ndarray:
        """The n-grams' values; each sort has its own norm, so that many words do not drown the characters."""
        values = self.ratio[present]
        for part in np.split(values, [np.searchsorted(present, _KIND_GRAMS)]):
            part /= np.sqrt(1 + part @ part)
        return values

    def _train(self, grams: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
        rows = [(np.append(present, _GRAMS), np.append(self._values(present), 1.0)) for present in grams]
        return train_svm(rows, 2 * labels - 1, _GRAMS + 1)

    def margins(self, grams: list[np.ndarray]) -> np.ndarray:
        return np.array([self.weights[g] @ self._values(g) + self.weights[-1] for g in grams])

    def scores(self, column: pa.Array) -> np.ndarray:
        slope, start = self.scale
        return 1 / (1 + np.exp(-np.clip(slope * self.margins(_grams(column)) + start, -500, 500)))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit a model on documents whose ``labels.quality`` is known and that are not held out.

    At most ``sample`` documents of each class are used.  Without any label every text scores
    one half; with labels of one class only, every text scores as that class.
    """
    chosen, sizes = labelled_sample(labels, "quality", sample)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        grams = [g.astype(np.int32).tobytes() for g in _grams(batch.column("text"))]
        return pa.RecordBatch.from_arrays([batch.column("label"), pa.array(grams, pa.binary())], ["label", "grams"])

    got = sorted((r.label, bytes(r.grams)) for r in map_text(texts, rows, "label int, grams binary", size=SMALL_BATCH).collect())
    order = np.random.default_rng(0).permutation(len(got))
    return Model([np.frombuffer(got[i][1], dtype=np.int32) for i in order],
                 np.array([got[i][0] for i in order], dtype=np.int64), sizes)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``score``, the probability of good quality, to every row; a null text scores as an empty one."""
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.append_column("score", pa.array(shared.value.scores(batch.column("text"))))

    return map_text(docs, rows, docs.withColumn("score", F.lit(0.0)).schema, size=SMALL_BATCH)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality probability of every document, from a model trained on the labels outside one fold."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    scored = score(docs, train(docs, read(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
