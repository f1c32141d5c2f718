"""Removal of word sequences that an earlier document already has.

The work goes level by level, each level with windows twice as long as the one before, and
only windows that were repeated at one level are looked at on the next:

1. Half-length windows.  Of the half-length windows inside each full window, only the one
   with the smallest hash is compared (the choice depends on the words alone, so equal full
   windows choose alike).  That is about one window in thirteen for the default size.
2. Full-length windows around a half-length window that several documents have.

Longer repeats need no further level: they are unions of repeated full windows.

Documents that are copies of an earlier one as a whole are found by their text's hash first
and take no part in either level.  Nothing is capped: a passage in a third of all documents
only makes its rows salted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterhours.llm.bytetext import WHITESPACE, Words, as_texts, list_entries
from afterhours.llm.tables import HOT_SHARE, SMALL_BATCH, document_key, hot_rows, look_up, map_text, read, saved

_WHOLE = -1
_SALTS = 64
_TOP = np.uint64(0xFFFFFFFFFFFFFFFF)


def _sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) of each run of ``size`` values."""
    reach = 1
    while 2 * reach <= size:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    rest = size - reach
    return pick(values[:-rest], values[rest:]) if rest else values


class _Level:
    """Half-length hashes of a batch and, for each full window, the smallest inside it."""

    def __init__(self, words: Words, window: int) -> None:
        self.half, self.window = window // 2, window
        self.inside = window - self.half + 1
        self.at, self.full = words.windows(window)
        # Hashes by first word; where a half window would cross texts no full window reaches it.
        self.hashes = np.full(len(words.starts), _TOP, dtype=np.uint64)
        at, hashes = words.windows(self.half)
        self.hashes[at] = hashes
        self.least = _sliding(self.hashes, self.inside, np.minimum)[self.at] if len(self.at) else self.full

    def anchors(self) -> np.ndarray:
        """First words of the half windows that are the smallest of some full window."""
        if not len(self.at):
            return self.at
        n = len(self.hashes)
        least = np.zeros(n + self.inside - 1, dtype=np.uint64)
        least[self.at + self.inside - 1] = self.least
        return np.flatnonzero((_sliding(least, self.inside, np.maximum) == self.hashes) & (self.hashes != _TOP))

    def around(self, anchors: np.ndarray) -> np.ndarray:
        """Which full windows have one of ``anchors`` as their smallest half window."""
        chosen = np.full(len(self.hashes), _TOP, dtype=np.uint64)
        chosen[anchors] = self.hashes[anchors]
        return _sliding(chosen, self.inside, np.minimum)[self.at] == self.least if len(self.at) else self.at == -1


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _anchor_rows(docs: DataFrame, window: int) -> DataFrame:
    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = as_texts(batch.column("text")).words(WHITESPACE)
        level = _Level(words, window)
        at = level.anchors()
        text = words.text[at]
        return pa.RecordBatch.from_arrays(
            [_signed(level.hashes[at]), batch.column("doc_id").take(pa.array(text)),
             batch.column("__key").take(pa.array(text)), pa.array((at - words.firsts()[text]).astype(np.int32))],
            ["hash", "doc_id", "__key", "at"])

    return map_text(docs, rows, "hash long, doc_id long, __key long, at int", size=SMALL_BATCH)


def _window_rows(marked: DataFrame, window: int) -> DataFrame:
    """Full windows around the marked half windows, with a salt where the passage is hot."""

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = as_texts(batch.column("text")).words(WHITESPACE)
        level, firsts = _Level(words, window), words.firsts()
        text, flat = list_entries(batch.column("__marks"))
        whole = np.zeros(batch.num_rows, dtype=bool)
        whole[text[flat == _WHOLE]] = True
        keep = ~whole[text]
        places, hot = firsts[text[keep]] + (flat[keep] >> 1), (flat[keep] & 1).astype(bool)
        near = level.around(places)
        busy = level.around(places[hot])[near]
        at = level.at[near]
        owner = words.text[at]
        key = batch.column("__key").take(pa.array(owner))
        salt = np.where(busy, 1 + key.to_numpy() % _SALTS, 0).astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [_signed(level.full[near]), batch.column("doc_id").take(pa.array(owner)), key,
             pa.array((at - firsts[owner]).astype(np.int32)), pa.array(salt)],
            ["hash", "doc_id", "__key", "at", "salt"])

    return map_text(marked, rows, "hash long, doc_id long, __key long, at int, salt int", size=SMALL_BATCH)


def _whole_copies(keyed: DataFrame) -> DataFrame:
    """Keys of documents whose whole text a document with a smaller id has."""
    texts = keyed.where(F.col("text").isNotNull()).select(
        "doc_id", "__key", F.xxhash64("text").alias("one"), F.xxhash64(F.lit(1), "text").alias("two"))
    texts = saved(texts.withColumn("both", F.concat_ws("/", "one", "two")).drop("one", "two"), "texts")
    groups = texts.groupBy("both").agg(F.min("doc_id").alias("least"), F.count("*").alias("n")).where("n > 1")
    groups = saved(groups, "copies")
    found = look_up(texts, groups, "both", hot_rows(groups), F.col("__key").cast("string"))
    return found.where("doc_id > least").select("__key")


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Cut from each text the words that lie in a window an earlier document has.

    ``docs`` needs ``doc_id`` (long) and ``text``; a word is a run of characters other than
    ASCII white space.  A window of ``window`` consecutive words is repeated if its words
    also occur in a document with a smaller ``doc_id``; windows are judged on the given
    texts, not on what is left of them.  Returns the rows with all their columns, ``text``
    without the repeated words (and the white space behind them), and ``n_words`` and
    ``n_removed``, which replace columns of these names.

    A null text has no words and stays null; texts of fewer than ``window`` words and rows
    without an id stay as they are; rows that repeat an id are compared with other ids only.
    An empty table gives an empty one.  Windows are compared by 64-bit hashes.
    """
    keyed = docs.drop("n_words", "n_removed").withColumn("__key", document_key())
    narrow = keyed.select("doc_id", "text", "__key")
    copies = _whole_copies(narrow).select("__key", F.lit(_WHOLE).alias("mark"))

    anchors = _anchor_rows(narrow, window)
    shared = anchors.groupBy("hash").agg(
        F.min("doc_id").alias("least"), F.max("doc_id").alias("most"), F.count("*").alias("n"))
    shared = saved(shared.where("least < most").select("hash", "n"), "anchors")
    total = shared.agg(F.sum("n")).first()[0] or 0
    hot = F.col("n") > total * HOT_SHARE
    marks = look_up(anchors.select("hash", "__key", "at"), shared, "hash", shared.where(hot), F.col("__key") + F.col("at"))
    marks = marks.where("n is not null").select(
        "__key", (F.col("at") * 2 + hot.cast("int")).cast("int").alias("mark"))
    marks = marks.unionByName(copies).groupBy("__key").agg(F.collect_set("mark").alias("__marks"))

    # The same columns as in the last join below, so that Spark shuffles the texts once for both.
    windows = _window_rows(keyed.join(marks, "__key"), window)
    first = windows.groupBy("hash").agg(
        F.min("doc_id").alias("least"), F.max("doc_id").alias("most"), F.max("salt").alias("salted"))
    first = first.where("least < most").select(
        F.col("hash").alias("__hash"), "least",
        F.explode(F.when(F.col("salted") > 0, F.sequence(F.lit(0), F.lit(_SALTS))).otherwise(F.array(F.lit(0)))).alias("__salt"))
    repeats = windows.join(first, (F.col("hash") == F.col("__hash")) & (F.col("salt") == F.col("__salt")))
    repeats = repeats.where("doc_id > least").select("__key", F.col("at").alias("mark")).unionByName(copies)
    repeats = repeats.groupBy("__key").agg(F.collect_set("mark").alias("__repeats"))
    return _without(keyed.join(repeats, "__key", "left").drop("__key"), window)


def _without(docs: DataFrame, window: int) -> DataFrame:
    columns = [c for c in docs.columns if c != "__repeats"]
    schema = docs.select(*columns, F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed")).schema

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        column = batch.column("text")
        texts = as_texts(column)
        words = texts.words(WHITESPACE)
        counts, firsts = words.counts(), words.firsts()
        text, flat = list_entries(batch.column("__repeats"))
        change = np.zeros(len(words.starts) + 1, dtype=np.int64)
        whole = text[(flat == _WHOLE)]
        whole = whole[counts[whole] >= window]
        np.add.at(change, firsts[whole], 1)
        np.add.at(change, firsts[whole + 1], -1)
        places = (firsts[text] + flat)[flat != _WHOLE]
        np.add.at(change, places, 1)
        np.add.at(change, places + window, -1)
        removed = np.cumsum(change[:-1]) > 0
        gone = np.bincount(words.text[removed], minlength=batch.num_rows)
        column = texts.without_words(words, removed, column)
        arrays = [column if c == "text" else batch.column(c) for c in columns]
        return pa.RecordBatch.from_arrays([*arrays, pa.array(counts), pa.array(gone)], [*columns, "n_words", "n_removed"])

    return map_text(docs, cut, schema, size=SMALL_BATCH)


def kept_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many an earlier document has in a 50-word window, and a digest of the rest."""
    left = remove_repeats(read(spark, data_dir, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
