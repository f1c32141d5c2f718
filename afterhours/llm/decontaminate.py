"""Finding and removing benchmark passages in training text with a suffix automaton.

All test items go into one generalised suffix automaton over word numbers.  Training text
streams through it: after each word the automaton knows the longest run of words ending
there that occurs in some item.  Wherever that run is as long as a window, the window's words
are hits, and the automaton's state tells which items hold it.

Most text cannot match, and is ruled out in numpy before the automaton sees it: only runs of
words whose neighbours also stand side by side in some item are streamed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterhours.llm.bytetext import Texts, Words, as_texts, byte_set, mix
from afterhours.llm.tables import map_text, read, saved

#: What separates words: every ASCII character but digits and lower-case letters.
_SEPARATORS = byte_set((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
#: Words of test items in one automaton, which then takes about 200 MB; a larger benchmark is matched in
#: several passes over the texts.
PASS_WORDS = 300_000


def _normalised(column: pa.Array) -> tuple[Texts, Words]:
    texts = as_texts(column)
    texts = Texts(_LOWER[texts.data], texts.offsets)
    return texts, texts.words(_SEPARATORS)


class Automaton:
    """Generalised suffix automaton of word sequences that knows which items hold each window."""

    def __init__(self, items: list[tuple[str | None, list[int]]], window: int) -> None:
        self.step: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        self.holders: dict[tuple[int, int], set[str]] = defaultdict(set)
        for name, words in items:
            size = min(window, len(words))
            for end, state, length in self.stream(words):
                if size and length >= size and end >= size:
                    self.holders[size, self.at_length(state, size)].update([] if name is None else [name])
        self.sizes = sorted({size for size, _ in self.holders})

    def _state(self, length: int, step: dict[int, int], link: int) -> int:
        self.length.append(length)
        self.step.append(step)
        self.link.append(link)
        return len(self.link) - 1

    def _redirect(self, state: int, word: int, old: int) -> int:
        """Split off from ``old`` the state of the shorter run that ``state`` and ``word`` make."""
        split = self._state(self.length[state] + 1, dict(self.step[old]), self.link[old])
        self.link[old] = split
        while state >= 0 and self.step[state].get(word) == old:
            self.step[state][word] = split
            state = self.link[state]
        return split

    def _extend(self, last: int, word: int) -> int:
        known = self.step[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._redirect(last, word, known)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.step[last]:
            self.step[last][word] = new
            last = self.link[last]
        if last >= 0:
            known = self.step[last][word]
            direct = self.length[known] == self.length[last] + 1
            self.link[new] = known if direct else self._redirect(last, word, known)
        return new

    def stream(self, words: list[int]):
        """After each word: its end, the state, and the longest run ending there that an item has."""
        state = length = 0
        for end, word in enumerate(words, 1):
            while state and word not in self.step[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.step[state]:
                state = self.step[state][word]
                length += 1
            yield end, state, length

    def at_length(self, state: int, size: int) -> int:
        """The state of the last ``size`` words of the run that ``state`` stands for."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def hits(self, words: list[int]):
        """(start, end, holders) of every window of an item in ``words``."""
        for end, state, length in self.stream(words):
            for size in self.sizes:
                if length < size:
                    break
                held = self.holders.get((size, self.at_length(state, size)))
                if held is not None:
                    yield end - size, end, held


class Matcher:
    """An automaton with the vocabulary and word pairs of its items, for batches of hashed words."""

    def __init__(self, names: list[str | None], words: Words, window: int) -> None:
        self.vocabulary, numbers = np.unique(words.hashes, return_inverse=True)
        firsts = words.firsts()
        self.automaton = Automaton(
            [(name, numbers[a:b].tolist()) for name, a, b in zip(names, firsts[:-1], firsts[1:], strict=True)], window)
        self.least = min(self.automaton.sizes, default=0)
        self.seen = np.zeros(1 << 20, dtype=bool)
        self.seen[self.vocabulary >> np.uint64(44)] = True
        beside = words.text[1:] == words.text[:-1]
        self.pairs = np.zeros(1 << 22, dtype=bool)
        self.pairs[self._pair(words.hashes)[beside]] = True

    @staticmethod
    def _pair(hashes: np.ndarray) -> np.ndarray:
        return mix(hashes[:-1] + np.uint64(3) * hashes[1:]) >> np.uint64(42)

    def hits(self, words: Words):
        """(first word, end, holders) of every window in a batch, in word numbers of the batch."""
        if not self.least or not len(words.hashes):
            return
        known = self.seen[words.hashes >> np.uint64(44)]
        goes_on = np.zeros(len(known) + 1, dtype=bool)
        goes_on[1:-1] = known[1:] & known[:-1] & (words.text[1:] == words.text[:-1]) & self.pairs[self._pair(words.hashes)]
        starts = np.flatnonzero(known & ~goes_on[:-1])
        ends = np.flatnonzero(known & ~goes_on[1:]) + 1
        long = ends - starts >= self.least
        for start, end in zip(starts[long].tolist(), ends[long].tolist(), strict=True):
            run = words.hashes[start:end]
            numbers = np.minimum(np.searchsorted(self.vocabulary, run), len(self.vocabulary) - 1)
            numbers[self.vocabulary[numbers] != run] = -1
            for a, b, held in self.automaton.hits(numbers.tolist()):
                yield start + a, start + b, held


def _matchers(items: DataFrame, window: int, pass_words: int) -> Iterator[Matcher]:
    """One matcher after another, each for about ``pass_words`` words of the items."""
    made, names, texts, size = 0, [], [], 0
    for row in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        names.append(row[0])
        texts.append(row[1])
        size += len(_normalised(pa.array([row[1]], pa.string()))[1].starts)
        if size >= pass_words:
            yield Matcher(names, _normalised(pa.array(texts, pa.string()))[1], window)
            made, names, texts, size = made + 1, [], [], 0
    if names or not made:
        yield Matcher(names, _normalised(pa.array(texts, pa.string()))[1], window)


def find_leaks(docs: DataFrame, items: DataFrame, window: int = 10, pass_words: int = PASS_WORDS) -> DataFrame:
    """Mark the words of ``docs`` that lie in a window of ``items``.

    ``docs`` has ``text``; ``items`` has ``item_id`` and ``text``.  Texts are lower-cased (A-Z)
    and words are runs of digits, letters a-z and non-ASCII characters.  A window is ``window``
    consecutive words of an item; an item of fewer words is one window.  Adds to each row
    ``n_words``, ``leaks`` (non-overlapping byte ranges of the text that are hit, as an array of
    start and end), ``n_hit`` (words inside them) and ``leaked_items`` (ids, sorted as strings);
    columns of these names are replaced.

    Null and empty texts have no words, and an empty benchmark hits nothing.  Items that repeat
    an id count once, and an item without an id hits words but is not listed.  A benchmark of more
    than ``pass_words`` words takes several passes over the texts, with one automaton at a time.
    """
    docs = docs.drop("n_words", "n_hit", "leaks", "leaked_items")
    docs = docs.withColumn("leaks", F.array().cast("array<long>")).withColumn("leaked_items", F.array().cast("array<string>"))
    for count, matcher in enumerate(_matchers(items, window, pass_words)):
        docs = _mark(saved(docs, "leaks") if count else docs.withColumn("n_words", F.lit(0).cast("long"))
                     .withColumn("n_hit", F.lit(0).cast("long")), matcher)
    return docs


def _mark(docs: DataFrame, matcher: Matcher) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(matcher)

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, words = _normalised(batch.column("text"))
        hit = np.zeros(len(words.starts) + 1, dtype=np.int64)
        held: dict[int, set[str]] = defaultdict(set)
        for start, end, names in shared.value.hits(words):
            hit[start] += 1
            hit[end] -= 1
            held[int(words.text[start])] |= names
        inside = np.cumsum(hit[:-1]) > 0
        before = batch.column("leaks").to_pylist() if pc.any(pc.greater(pc.list_value_length(batch.column("leaks")), 0)).as_py() else {}
        for row, spans in enumerate(before):  # what earlier passes found
            for a, b in zip(spans[::2], spans[1::2], strict=True):
                inside |= (words.text == row) & (words.starts >= a + texts.offsets[row]) & (words.ends <= b + texts.offsets[row])
        if before:
            for row, names in enumerate(batch.column("leaked_items").to_pylist()):
                if names:
                    held[row].update(names)
        edges = np.concatenate([[True], words.text[1:] != words.text[:-1]]) if len(inside) else inside
        starts = np.flatnonzero(inside & (edges | ~np.concatenate([[False], inside[:-1]]))) if len(inside) else np.zeros(0, int)
        ends = np.flatnonzero(inside & np.concatenate([edges[1:] | ~inside[1:], [True]])) if len(inside) else starts
        owner = words.text[starts]
        flat = np.stack([words.starts[starts], words.ends[ends]], axis=1) - texts.offsets[owner][:, None]
        offsets = np.concatenate([[0], 2 * np.cumsum(np.bincount(owner, minlength=len(texts)))]).astype(np.int32)
        new = {
            "leaks": pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.reshape(-1).astype(np.int64))),
            "leaked_items": pa.array([sorted(held[i]) if i in held else [] for i in range(len(texts))], pa.list_(pa.string())),
            "n_words": pa.array(words.counts()),
            "n_hit": pa.array(np.bincount(words.text[inside], minlength=len(texts))),
        }
        return pa.RecordBatch.from_arrays([new.get(c, batch.column(i)) for i, c in enumerate(batch.schema.names)], batch.schema.names)

    return map_text(docs, rows, docs.schema)


def remove_leaks(docs: DataFrame, items: DataFrame, window: int = 10, coverage: float = 0.5) -> DataFrame:
    """Cut benchmark windows from the texts and drop documents that mostly consist of them.

    A document goes as a whole if more than ``coverage`` of its words are hit.  From the others
    the hit passages are cut, each leaving one space.  Documents without a hit are unchanged,
    and so are all columns but ``text``; a null or empty text stays, as it has no words.
    """
    columns = docs.columns
    found = find_leaks(docs.select(F.struct("*").alias("__row"), "text"), items, window)
    found = found.where(F.col("n_hit") <= coverage * F.col("n_words"))

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        leaky = np.flatnonzero(pc.fill_null(pc.list_value_length(batch.column("leaks")), 0).to_numpy(zero_copy_only=False))
        if not len(leaky):
            return batch
        texts = batch.column("text").to_pylist()
        for row in leaky.tolist():
            spans = batch.column("leaks")[row].as_py()
            raw, at, parts = texts[row].encode(), 0, []
            for a, b in zip(spans[::2], spans[1::2], strict=True):
                parts.append(raw[at:a])
                at = b
            texts[row] = b" ".join([*parts, raw[at:]]).decode()
        return batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))

    found = found.select("__row", "text", "leaks")
    return map_text(found, cut, found.schema).select(
        *[F.col("text") if c == "text" else F.col("__row")[c].alias(c) for c in columns])


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many of its words stand in a ten-word benchmark window, and from which items."""
    found = find_leaks(read(spark, data_dir, "documents").select("doc_id", "text"), read(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("leaked_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leaked_items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
