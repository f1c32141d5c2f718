"""Quality filtering by rules that vote, weighted by what the whole corpus says about them.

Each rule looks at one property of a document and votes "good", "bad" or abstains.  No labels
are needed: expectation-maximisation over all documents estimates how often each rule casts
each vote on good and on bad documents, and a document is kept if its votes make it more
probably good than bad.  A single weak sign then does not remove a document, while one strong
sign can.

The corpus enters as the number of documents per combination of votes, at most
``3 ** len(RULES)`` rows however many documents there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterhours.llm.bytetext import WHITESPACE, Texts, Words, as_texts, byte_set, mix
from afterhours.llm.tables import map_text, read, saved

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))
_MARKS = np.isin(np.arange(256), np.frombuffer(b"!?", dtype=np.uint8))
_UPPER = byte_set((0x41, 0x5A))
_DIGITS = byte_set((0x30, 0x39))
_LETTERS = byte_set((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
#: Continuation bytes do not start a character.
_FIRST_BYTES = ~byte_set((0x80, 0xBF))

#: Each kind of junk shows to two rules at least: symbols in the text, in its words
#: and in place of letters, repetition in windows and in single words, shouting in capitals and exclamations.  Each rule: when it votes "bad" and when "good"; otherwise it abstains.
RULES = {
    "symbols": ("n_symbols > 0.05 * word_chars", "n_symbols < 0.005 * word_chars"),
    "marked words": ("n_marked > 0.2 * n_words", "n_marked < 0.1 * n_words"),
    "letters": ("n_letters < 0.85 * word_chars", "n_letters > 0.92 * word_chars"),
    "few words": ("n_again > 0.7 * n_words", "n_again < 0.5 * n_words"),
    "repeated words": ("n_repeat_words > 0.3 * n_words", "n_repeat_words < 0.1 * n_words"),
    "repeated lines": ("n_dup_lines > 0.3 * n_lines", "n_dup_lines < 0.1 * n_lines"),
    "capitals": ("n_upper > 0.3 * word_chars", "n_upper < 0.1 * word_chars"),
    "exclamations": ("n_marks > 0.05 * word_chars", "n_marks < 0.01 * word_chars"),
    "digits": ("n_digits > 0.3 * word_chars", "n_digits < 0.1 * word_chars"),
    "word length": ("word_chars > 15 * n_words or word_chars < 2 * n_words", "word_chars between 3 * n_words and 10 * n_words"),
}
_GOOD, _BAD, _ABSTAIN = 0, 1, 2
#: What is assumed before looking at the documents: how many of the good and of the bad ones a rule
#: votes "bad" on, with the weight of ``PRIOR_SHARE`` of all documents.  More than that are followed.
ALARMS = (0.01, 0.3)
PRIOR_SHARE = 0.03
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_marks", "n_digits", "n_marked", "n_again", "n_letters")


def _seen_before(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries equal an earlier one of their text, and which equal any other one."""
    keys = hashes + mix(text.astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, any_other = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    later[order[1:][same]] = True
    any_other[order[1:][same]] = True
    any_other[order[:-1][same]] = True
    return later, any_other


def _repeated_lines(texts: Texts, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word in each text, and those of them that equal an earlier line."""
    starts, ends, text = texts.runs(texts.data != ord("\n"))
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends, text = starts[filled], ends[filled], text[filled]
    later, _ = _seen_before(text, texts.run_hashes(starts, ends))
    return np.bincount(text, minlength=len(texts)), np.bincount(text[later], minlength=len(texts))


def _repeated_words(words: Words, size: int = 3) -> np.ndarray:
    """Words of each text inside a window of ``size`` words that the text has twice or more."""
    at, hashes = words.windows(size)
    _, repeated = _seen_before(words.text[at], hashes)
    change = np.zeros(len(words.starts) + 1, dtype=np.int64)
    np.add.at(change, at[repeated], 1)
    np.add.at(change, at[repeated] + size, -1)
    return np.bincount(words.text[np.cumsum(change[:-1]) > 0], minlength=words.n_texts)


def _marked_words(texts: Texts, words: Words) -> np.ndarray:
    """Words of each text with a symbol in them."""
    sums = np.concatenate([[0], np.cumsum(_SYMBOLS[texts.data])])
    return np.bincount(words.text[sums[words.ends] > sums[words.starts]], minlength=len(texts))


def measure(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id`` and the counts that the rules compare (all zero for a null text)."""

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = as_texts(batch.column("text"))
        words = texts.words(WHITESPACE)
        lines, repeated_lines = _repeated_lines(texts, words)
        counts = {
            "n_words": words.counts(),
            "word_chars": texts.per_text(~WHITESPACE[texts.data] & _FIRST_BYTES[texts.data]),
            "n_symbols": texts.per_text(_SYMBOLS[texts.data]),
            "n_dup_lines": repeated_lines,
            "n_repeat_words": _repeated_words(words),
            "n_lines": lines,
            "n_upper": texts.per_text(_UPPER[texts.data]),
            "n_marks": texts.per_text(_MARKS[texts.data]),
            "n_digits": texts.per_text(_DIGITS[texts.data]),
            "n_marked": _marked_words(texts, words),
            "n_letters": texts.per_text(_LETTERS[texts.data] & _FIRST_BYTES[texts.data]),
            "n_again": np.bincount(words.text[_seen_before(words.text, words.hashes)[0]], minlength=len(texts)),
        }
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(counts[c]) for c in _COUNTS)], ["doc_id", *_COUNTS])

    return map_text(docs.select("doc_id", "text"), rows, "doc_id long, " + ", ".join(f"{c} long" for c in _COUNTS))


def fit(votes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """The probability that documents with each row of ``votes`` are good.

    ``votes`` has a row per combination and a column per rule, ``counts`` the documents with
    it.  Expectation-maximisation starts from rules that are mostly right and from mostly good
    documents, and from there follows the data; ``ALARMS`` only holds where a rule has little to say.
    """
    # How probable a "bad" vote is on good and on bad documents, for each rule that does vote.
    alarm = np.array(ALARMS)[:, None] * np.ones(votes.shape[1])
    cast = [(votes == vote).astype(float) for vote in (_GOOD, _BAD)]
    assumed = PRIOR_SHARE * counts.sum() + 1
    good = 0.8
    for _ in range(rounds):
        odds = np.log(good / (1 - good)) + cast[_GOOD] @ np.log((1 - alarm[0]) / (1 - alarm[1])) + cast[_BAD] @ np.log(alarm[0] / alarm[1])
        posterior = 1 / (1 + np.exp(-odds))
        for side, weight in enumerate((posterior * counts, (1 - posterior) * counts)):
            alarm[side] = (weight @ cast[_BAD] + assumed * ALARMS[side]) / (weight @ (cast[_GOOD] + cast[_BAD]) + assumed)
        good = float(np.clip(posterior @ counts / max(counts.sum(), 1), 0.01, 0.99))
    return posterior


def judge(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, its counts and ``good``, the probability that it is good.

    A null or empty text has no words; its counts are zero and its votes all abstentions.
    An empty table gives an empty one.
    """
    votes = [F.when(F.col("n_words") == 0, _ABSTAIN).when(F.expr(bad), _BAD).when(F.expr(fine), _GOOD).otherwise(_ABSTAIN)
             for bad, fine in RULES.values()]
    code = sum((vote * 3 ** i for i, vote in enumerate(votes)), F.lit(0))
    measured = saved(measure(docs).withColumn("votes", code), "measured")
    seen = [(r.votes, r.n) for r in measured.groupBy("votes").agg(F.count("*").alias("n")).collect()]
    codes, counts = np.array([v for v, _ in seen], dtype=np.int64), np.array([n for _, n in seen], dtype=float)
    posterior = fit(codes[:, None] // 3 ** np.arange(len(RULES)) % 3, counts)
    table = docs.sparkSession.createDataFrame(list(zip(codes.tolist(), posterior.tolist(), strict=True)), "votes int, good double")
    return measured.join(F.broadcast(table), "votes").drop("votes")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the base counts, whether it fails the base limits, and whether it is kept."""
    judged = judge(read(spark, data_dir, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & (F.col("good") >= 0.5)).alias("kept"), "good")
