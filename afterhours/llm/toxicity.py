"""Toxicity by a subsequence string kernel with Nyström landmarks under a linear SVM.

Two words are alike to the kernel as far as they share subsequences of four characters, where
one foreign character may stand between neighbours at a discount.  An insult with inserted
characters, gaps between its letters or another ending thus stays close to the insult.

Labels say which documents are toxic, not which words make them so.  Training looks for a
witness in every toxic document, the word that the current model finds worst, and sets the
witnesses against the worst words of clean documents; each round starts from the model before.
Words that many toxic and hardly any clean documents hold are witnesses too, and every witness
is also shown in disguise, with one letter put in or left out.  Gaps between letters are closed
before words are compared.
Words are compared with a few hundred landmark words only (the Nyström approximation).

The kernel is an inner product over subsequences, so the trained sum over landmarks collapses
into one weight per subsequence.  Scoring a text then is a look-up per character position.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterhours.llm.bytetext import WHITESPACE, Texts, as_texts
from afterhours.llm.linear import fit_probability, held_out, labelled_sample, train_svm
from afterhours.llm.tables import map_text, read

#: Training uses at most this many labelled documents of each class.
SAMPLE = 3_000
LANDMARKS = 512
_DISCOUNT = 0.8
_CODES = 1 << 20
#: Steps between the four characters of a subsequence: the next one, or the one after it.
_STEPS = tuple(product((1, 2), repeat=3))
#: Letters count without case; 0 is white space, 27 digits, 28 punctuation, 29 to 31 other alphabets.
_LETTERS = np.full(256, 28, dtype=np.int32)
_LETTERS[WHITESPACE] = 0
_LETTERS[0x30:0x3A] = 27
_LETTERS[0x41:0x5B] = _LETTERS[0x61:0x7B] = np.arange(1, 27)
_LETTERS[0x80:] = 29 + np.arange(128) % 3


def _close_gaps(texts: Texts) -> Texts:
    """Texts without what is put between the letters of a word to hide it, and with space around each.

    That is single punctuation marks and digits between two letters, and the spaces of a word
    that is spelled letter by letter.
    """
    n, lengths = len(texts), np.diff(texts.offsets)
    data = np.full(len(texts.data) + 2 * n, 0x20, dtype=np.uint8)
    data[np.arange(len(texts.data)) + np.repeat(2 * np.arange(n) + 1, lengths)] = texts.data
    offsets = texts.offsets + 2 * np.arange(n + 1)
    kind = _LETTERS[data]
    letter, space = ((kind > 0) & (kind < 27)) | (kind > 28), kind == 0
    gone = np.zeros(len(data), dtype=bool)
    gone[1:-1] = ~letter[1:-1] & ~space[1:-1] & letter[:-2] & letter[2:]
    gone[2:-2] |= space[2:-2] & letter[1:-3] & letter[3:-1] & space[:-4] & space[4:]
    kept = np.concatenate([[0], np.cumsum(~gone)])
    return Texts(data[~gone], kept[offsets])


class _Units:
    """Words of a batch, each with the white space before it."""

    def __init__(self, texts: Texts) -> None:
        texts = _close_gaps(texts)
        starts, self.stops, self.text = texts.runs(~WHITESPACE[texts.data])
        self.starts = starts - 1
        self.letters = np.append(_LETTERS[texts.data], np.zeros(8, dtype=np.int32))
        sizes = self.stops - self.starts
        self.unit = np.full(len(self.letters), -1, dtype=np.int32)
        at = np.repeat(self.starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        self.unit[at] = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)

    def subsequences(self):
        """For each pattern of steps: positions it starts at, codes there and its discount."""
        n = len(self.letters) - 6
        near = {1: self.letters[:-1] << 5 | self.letters[1:], 2: self.letters[:-2] << 5 | self.letters[2:]}
        within = {span: (self.unit[:n] == self.unit[span:n + span]) & (self.unit[:n] >= 0) for span in range(3, 7)}
        for a, b, c in _STEPS:
            code = near[a][:n] << 10 | near[c][a + b:n + a + b]
            yield within[a + b + c], code, _DISCOUNT ** (a + b + c - 3)

    def norms(self) -> np.ndarray:
        """A word's own kernel value but for repeated subsequences; it follows from the length."""
        sizes = self.stops - self.starts
        return np.sqrt(sum(np.maximum(sizes - sum(s), 0) * _DISCOUNT ** (2 * (sum(s) - 3)) for s in _STEPS) + 1.0)

    def values(self, weights: np.ndarray) -> np.ndarray:
        """The weighted sum of each word's subsequences over its norm."""
        total = np.zeros(len(self.letters), dtype=np.float32)
        for within, code, discount in self.subsequences():
            total[:len(code)] += np.where(within, weights[code], np.float32(0)) * np.float32(discount)
        if not len(self.starts):
            return np.zeros(0)
        edges = np.stack([self.starts, self.stops], axis=1).reshape(-1)
        return np.add.reduceat(total, edges)[::2] / self.norms()


def _units(words: list[str]) -> _Units:
    return _Units(as_texts(pa.array(words, pa.string())))


def _kernel(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Kernel values of each word with each landmark."""
    marks = _units(landmarks)
    column = np.full(_CODES, -1, dtype=np.int64)
    entries = [(marks.unit[:len(code)][within], code[within], discount) for within, code, discount in marks.subsequences()]
    known = np.unique(np.concatenate([code for _, code, _ in entries]))
    column[known] = np.arange(len(known))
    table = np.zeros((len(known), len(landmarks)))
    for unit, code, discount in entries:
        np.add.at(table, (column[code], marks.text[unit]), discount / marks.norms()[unit])
    own = _units(words)
    result, norms = np.zeros((len(words), len(landmarks))), own.norms()
    for within, code, discount in own.subsequences():
        hit = np.flatnonzero(within & (column[code] >= 0))
        for some in np.array_split(hit, len(hit) // 4096 + 1):  # each hit takes a row as long as the landmarks
            unit = own.unit[some]
            np.add.at(result, own.text[unit], table[column[code[some]]] * (discount / norms[unit])[:, None])
    return result


def _collapse(landmarks: list[str], shares: np.ndarray) -> np.ndarray:
    """One weight per subsequence that stands for the whole sum over landmarks."""
    marks, weights = _units(landmarks), np.zeros(_CODES)
    for within, code, discount in marks.subsequences():
        unit = marks.unit[:len(code)][within]
        np.add.at(weights, code[within], shares[marks.text[unit]] * discount / marks.norms()[unit])
    return weights.astype(np.float32)


def _disguises(word: str) -> list[str]:
    """Forms in which a word gets past word lists."""
    middle = len(word) // 2
    return [f"{word[:middle]}x{word[middle:]}", f"{word[:middle]}{word[middle + 1:]}"]


class Model:
    """A weight per subsequence and the scale that turns the worst word into a probability."""

    def __init__(self, words: list[str], own: list[np.ndarray], labels: np.ndarray, sizes: dict[int, int], rounds: int = 6) -> None:
        """``own`` lists the distinct ``words`` of each document by number."""
        self.weights = np.zeros(_CODES, dtype=np.float32)
        self.scale = fit_probability(np.zeros(len(labels)), labels, sizes)
        if not labels.any() or labels.all():
            return
        seen = np.zeros((2, len(words)))
        for at, label in zip(own, labels, strict=True):
            seen[label, at] += 1
        counts = np.bincount(labels)
        # First guess: words frequent in toxic documents beyond what chance would give clean ones.
        value = (seen[1] / counts[1] - seen[0] / counts[0]) / np.sqrt((seen.sum(axis=0) + 1) / len(labels))
        share = seen / counts[:, None]
        telling = np.flatnonzero((share[1] > 0.02) & (share[0] < 0.05 * share[1]) & (seen[1] > 2))
        units, hard, peak = _units(words), np.zeros(0, dtype=np.int64), np.zeros(len(words))
        for turn in range(rounds):
            worst = np.array([at[np.argmax(value[at])] if len(at) else -1 for at in own])
            bad, hits = np.unique(worst[(labels == 1) & (worst >= 0)], return_counts=True)
            if turn == 0:
                bad, hits = bad[hits > 1], hits[hits > 1]
            bad = np.union1d(bad[share[0, bad] < 0.2 * share[1, bad]], telling)
            common = np.argsort(-seen[0], kind="stable")[:1000]
            hard = np.union1d(hard, worst[(labels == 0) & (worst >= 0)])
            clean = np.setdiff1d(np.union1d(hard, common), bad)
            clean = clean[seen[0, clean] > 0]
            if not len(bad) or not len(clean):
                return
            bad, clean = bad[np.argsort(-seen[1, bad], kind="stable")], clean[np.argsort(-peak[clean], kind="stable")]
            self._fit([words[i] for i in bad], [words[i] for i in clean])
            value = units.values(self.weights)
            peak = np.maximum(peak, value)
        # Disguised words belong on the toxic side of the scale as well.
        hidden = _units([d for i in bad for d in _disguises(words[i])]).values(self.weights)
        seen_worst = np.array([value[at].max() if len(at) else 0.0 for at in own])
        self.scale = fit_probability(np.append(seen_worst, hidden), np.append(labels, np.ones(len(hidden), dtype=np.int64)), sizes)

    def _fit(self, bad: list[str], clean: list[str]) -> None:
        """Train on words of either side, each given with its most telling words first."""
        marks = bad[:LANDMARKS // 2]
        landmarks = marks + clean[:LANDMARKS // 2]
        size, turn = np.linalg.eigh(_kernel(landmarks, landmarks))
        whiten = turn[:, size > 1e-6] / np.sqrt(size[size > 1e-6])
        bad = [*bad, *(d for word in marks for d in _disguises(word))]
        rows = _kernel([*bad, *clean], landmarks) @ whiten
        rows = np.concatenate([rows, np.full((len(rows), 1), 0.3)], axis=1)
        target = np.concatenate([np.ones(len(bad)), -np.ones(len(clean))])
        weights = train_svm([(slice(None), row) for row in rows], target, rows.shape[1], cost=10.0, rounds=40)
        self.weights = _collapse(landmarks, whiten @ weights[:-1])

    def scores(self, column: pa.Array) -> np.ndarray:
        """The probability for each text, from its worst word."""
        units = _Units(as_texts(column))
        worst = np.full(len(column), -np.inf)
        np.maximum.at(worst, units.text, units.values(self.weights))
        slope, start = self.scale
        return 1 / (1 + np.exp(-np.clip(slope * np.where(np.isinf(worst), 0.0, worst) + start, -500, 500)))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit a model on documents whose ``labels.toxic`` is known and that are not held out.

    At most ``sample`` documents of each class are used.  Without any label every text scores
    one half; with labels of one class only, every text scores as that class.
    """
    chosen, sizes = labelled_sample(labels, "toxic", sample)
    words = F.array_remove(F.array_distinct(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[ \t-\r]+")), "")
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", words.alias("words"))
    rows = found.toArrow().combine_chunks()
    column = rows.column("words").combine_chunks()
    words = column.flatten().dictionary_encode()
    # In alphabetical order, so that the model does not depend on the order of the rows.
    order = pc.sort_indices(words.dictionary).to_numpy()
    numbers = np.argsort(order)[words.indices.to_numpy()] if len(words) else np.zeros(0, dtype=np.int64)
    ends = np.cumsum(pc.list_value_length(column).to_numpy(zero_copy_only=False)).astype(np.int64)
    docs = sorted({(label, np.sort(part).astype(np.int32).tobytes())
                   for label, part in zip(rows.column("label").to_pylist(), np.split(numbers, ends[:-1]), strict=False)})
    return Model(words.dictionary.take(pa.array(order)).to_pylist(), [np.frombuffer(part, dtype=np.int32) for _, part in docs],
                 np.array([label for label, _ in docs], dtype=np.int64), sizes)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``score``, the probability of being toxic, to every row; a null text scores as an empty one."""
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.append_column("score", pa.array(shared.value.scores(batch.column("text"))))

    return map_text(docs, rows, docs.withColumn("score", F.lit(0.0)).schema)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity probability of every document, from a model trained on the labels outside one fold."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    scored = score(docs, train(docs, read(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
