"""Periodic runs of words: stretches that repeat the same few words over and over.

A run is a maximal stretch of a text whose words equal those one period later.  Periods are
searched scale by scale, each scale covering periods from ``p`` to ``2p``.  A run of three
periods holds a whole block of a grid with step ``p`` and that block's copy one period on.
Such copies are found by convolution: the sum of squared differences between the block and
every place in the windows behind it is zero exactly where the words agree.  The sums are
taken modulo a prime with number-theoretic transforms, so that nothing is rounded; words
enter as pseudo-random residues.  Each distance found is a seed, which is extended to both
sides as far as the words agree and checked word by word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterhours.llm.bytetext import WHITESPACE, RunHashes, as_texts, mix
from afterhours.llm.tables import map_text

RUNS = "array<struct<start:long,length:long,period:long>>"
#: Modulus of the transforms.  Sums of 64 products of residues stay below 2**53, so matrix
#: products of doubles are exact; 2**13 divides it less one, so transforms of 64 exist.
PRIME = 8380417
#: Blocks have at most so many words; longer periods are found by the same blocks, further apart.
BLOCK = 32
_FIRST = 8
_CHUNK = 1 << 13


def _reduced(values: np.ndarray) -> np.ndarray:
    """Non-negative whole doubles below 2**53 modulo the prime."""
    values -= np.floor(values * (1.0 / PRIME)) * PRIME
    values[values < 0] += PRIME
    values[values >= PRIME] -= PRIME
    return values


class _Transform:
    """Number-theoretic transform of ``size`` points, as a product with its matrix."""

    def __init__(self, size: int) -> None:
        root = next(r for g in range(2, 100) if pow(r := pow(g, (PRIME - 1) // size, PRIME), size // 2, PRIME) == PRIME - 1)
        powers = np.array([pow(root, i, PRIME) for i in range(size)], dtype=np.int64)
        grid = np.outer(np.arange(size), np.arange(size)) % size
        self.forward = powers[grid].astype(np.float64)
        self.backward = (powers[-grid % size] * pow(size, -1, PRIME) % PRIME).astype(np.float64)

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        return _reduced(rows @ self.forward)

    def inverse(self, rows: np.ndarray) -> np.ndarray:
        return _reduced(rows @ self.backward)


_TRANSFORMS = {size: _Transform(2 * size) for size in (8, 16, BLOCK)}


def _copies(residues: np.ndarray, squares: np.ndarray, blocks: np.ndarray, size: int, first: int) -> tuple[np.ndarray, np.ndarray]:
    """Block starts and distances in ``first .. first + size - 1`` where the block's words come again.

    ``squares`` are running sums of squared residues; both arrays are padded behind the last word.
    """
    transform = _TRANSFORMS[size]
    places = blocks[:, None] + np.arange(size)
    block = np.zeros((len(blocks), 2 * size))
    block[:, -np.arange(size) % (2 * size)] = residues[places]
    window = residues[blocks[:, None] + first + np.arange(2 * size)]
    products = transform.inverse(_reduced(transform(block) * transform(window)))[:, :size]
    own = squares[blocks + size] - squares[blocks]
    there = places + first
    sums = (own[:, None] + squares[there + size] - squares[there]) % PRIME
    row, lag = np.nonzero((sums - 2 * products.astype(np.int64)) % PRIME == 0)
    return blocks[row], first + lag


class _Agreement:
    """How far the words around two places agree."""

    def __init__(self, words: np.ndarray) -> None:
        self.words, self.hashes = words, RunHashes(words)

    def _reach(self, left: np.ndarray, right: np.ndarray, room: np.ndarray, back: bool) -> np.ndarray:
        """The largest ``n <= room`` with equal words in ``n`` places from each pair of places on."""
        low, high = np.zeros(len(left), dtype=np.int64), room.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            behind, ahead = (middle, 0) if back else (0, middle)
            same = self.hashes(left - behind, left + ahead) == self.hashes(right - behind, right + ahead)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def stretches(self, at: np.ndarray, distance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of the longest stretch with period ``distance`` around each place."""
        ahead = self._reach(at, at + distance, len(self.words) - at - distance, back=False)
        return at - self._reach(at, at + distance, at, back=True), at + distance + ahead

    def checked(self, start: int, end: int, period: int) -> tuple[int, int]:
        """The stretch as it is word by word, should equal hashes have made it too long."""
        differ = np.flatnonzero(self.words[start:end - period] != self.words[start + period:end])
        if not len(differ):
            return start, end
        edges = np.concatenate([[-1], differ, [end - period - start]])
        widest = int(np.argmax(np.diff(edges)))
        return start + int(edges[widest]) + 1, start + int(edges[widest + 1]) + period


def find_runs(words: np.ndarray, offsets: np.ndarray, least: int = 24, periods: int = 3) -> np.ndarray:
    """Runs among word values as rows (start, end, period), by start and period.

    ``offsets`` says where texts start; the last value of each is one that occurs nowhere else,
    so no run reaches across it.  A run has at least ``least`` words and ``periods`` times its
    smallest period (at least 24 and 3).
    """
    n = len(words)
    agreement = _Agreement(words)
    residues = np.zeros(n + 2 * BLOCK, dtype=np.int64)
    residues[:n] = (words % np.uint64(PRIME)).astype(np.int64)
    squares = np.concatenate([[0], np.cumsum(residues * residues % PRIME)])
    residues = residues.astype(np.float64)
    lengths = np.diff(offsets)
    longest = int(lengths.max(initial=0))
    found: dict[tuple[int, int], int] = {}
    # For each word, the end and period of a run found around it.
    known_end, known_period = np.zeros(n, dtype=np.int64), np.ones(n, dtype=np.int64)
    scale = _FIRST
    while longest > least and (scale == _FIRST or periods * scale < longest):
        size = min(scale, BLOCK)
        grid = np.arange(0, n, scale)
        text = np.searchsorted(offsets, grid, side="right") - 1
        roomy = lengths[text] > max(least, periods * scale if scale > _FIRST else 0)
        grid, until = grid[roomy], offsets[text + 1][roomy]
        # The first scale also covers the periods below it.
        for first in range(0 if scale == _FIRST else scale, 2 * scale, size):
            blocks = grid[grid + first + size < until]
            for part in range(0, len(blocks), _CHUNK):
                at, distance = _copies(residues, squares, blocks[part:part + _CHUNK], size, first)
                # What lies in a known run, at a multiple of its period, leads to that run again.
                known = (at + distance + size <= known_end[at]) & (distance % known_period[at] == 0)
                seed = (distance > 0) & (at + distance < n) & ~known
                at, distance = at[seed], distance[seed]
                if not len(at):
                    continue
                start, end = agreement.stretches(at, distance)
                long = end - start >= np.maximum(least, periods * distance)
                for s, e, p in np.unique(np.stack([start[long], end[long], distance[long]], axis=1), axis=0).tolist():
                    s, e = agreement.checked(s, e, p)
                    if (s, e) not in found and e - s >= max(least, periods * p):
                        found[s, e] = p
                        known_end[s:e], known_period[s:e] = e, p
        scale *= 2
    runs = np.array([(s, e, p) for (s, e), p in found.items()], dtype=np.int64).reshape(-1, 3)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_runs(docs: DataFrame, least: int = 24, periods: int = 3) -> DataFrame:
    """List the periodic runs of each text and cut them down to one period.

    ``docs`` needs ``text``; a word is a run of characters other than ASCII white space.  A run
    is a stretch of words with smallest period ``q`` that no neighbouring word extends and that
    has at least ``least`` words and ``periods`` times ``q``.  Returns the rows with all their
    columns, ``text`` without the words that lie in a run behind its first ``q`` words (and
    without the white space behind them), and ``n_words`` and ``runs``, which replace columns
    of these names.  ``runs`` holds start (counted in words from 0), length and period, by start
    and period.

    A null text has no words and stays null; a text without runs stays as it is; an empty table
    gives an empty one.  Each text is searched whole, within one task.
    """
    if least < 24 or periods < 3:
        raise ValueError("runs need at least 24 words and three periods")
    rows = docs.drop("n_words", "runs")
    columns = rows.columns
    schema = rows.select("*", F.lit(0).cast("long").alias("n_words"), F.lit(None).cast(RUNS).alias("runs")).schema

    def collapse(batch: pa.RecordBatch) -> pa.RecordBatch:
        column = batch.column("text")
        texts = as_texts(column)
        words = texts.words(WHITESPACE)
        counts, firsts = words.counts(), words.firsts()
        # A value of its own between texts keeps runs from crossing them.
        place = np.arange(len(words.hashes)) + words.text
        values = mix(np.arange(len(words.hashes) + len(texts), dtype=np.uint64) ^ np.uint64(0xA5A5A5A5A5A5A5A5))
        values[place] = words.hashes
        offsets = firsts + np.arange(len(firsts))
        runs = find_runs(values, offsets, least, periods)
        text = np.searchsorted(offsets, runs[:, 0], side="right") - 1
        start = runs[:, 0] - text
        length = runs[:, 1] - runs[:, 0]
        change = np.zeros(len(words.hashes) + 1, dtype=np.int64)
        np.add.at(change, start + runs[:, 2], 1)
        np.add.at(change, start + length, -1)
        column = texts.without_words(words, np.cumsum(change[:-1]) > 0, column)
        listed = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)),
            pa.StructArray.from_arrays([pa.array(start - firsts[text]), pa.array(length), pa.array(runs[:, 2])], ["start", "length", "period"]))
        arrays = [column if c == "text" else batch.column(c) for c in columns]
        return pa.RecordBatch.from_arrays([*arrays, pa.array(counts), listed], [*columns, "n_words", "runs"])

    return map_text(rows, collapse, schema)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: how many periodic runs it has, the one with most repetitions, and digests of all runs and of the rest."""
    found = collapse_runs(docs.select("doc_id", "text"))
    best = F.expr("""aggregate(runs, cast(null as struct<start:long,length:long,period:long>), (best, run) ->
        case when best is null or cast(run.length as decimal(19, 0)) * best.period > cast(best.length as decimal(19, 0)) * run.period
        then run else best end)""")
    lines = F.concat_ws("", F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2(words, 256).alias("collapsed_sha256"))
