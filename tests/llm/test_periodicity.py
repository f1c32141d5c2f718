import random
import re

import numpy as np

from afterhours.llm.bytetext import mix
from afterhours.llm.periodicity import collapse_runs, find_runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(words, least=24, periods=3):
    """All runs as (start, length, period), by trying every period on every stretch."""
    found = {}
    for period in range(1, len(words) // periods + 1):
        start = 0
        for at in range(len(words) - period + 1):
            if at == len(words) - period or words[at] != words[at + period]:
                length = at + period - start
                if length >= max(least, periods * period):
                    found.setdefault((start, length), period)
                start = at + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def collapsed(words, runs):
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return [w for i, w in enumerate(words) if i not in gone]


def made_up(rng):
    """Words with repeats of all kinds: long and short periods, nested, touching, broken by one word."""
    words = []
    for _ in range(rng.randrange(1, 7)):
        kind = rng.random()
        period = [rng.choice("abc") + str(rng.randrange(rng.choice([1, 2, 40]))) for _ in range(rng.choice([1, 2, 3, 5, 7, 8, 9, 15, 16, 17, 31, 33, 64, 70]))]
        if kind < 0.3:
            period = period * rng.randrange(3, 6) + ["x"]
        stretch = period * rng.randrange(1, 9)
        stretch = stretch[:rng.randrange(len(stretch)) + 1]
        if rng.random() < 0.3:
            stretch[rng.randrange(len(stretch))] = "odd"
        words += stretch
    return words


def test_runs_and_rest_match_brute_force(spark, documents):
    rng = random.Random(8)
    texts = [made_up(rng) for _ in range(400)]
    rows = [(i, rng.choice([" ", "\n", "\t "]).join(words)) for i, words in enumerate(texts)]
    got = {r.doc_id: r for r in collapse_runs(documents(rows)).collect()}
    assert sum(len(r.runs) for r in got.values()) > 300
    for i, words in enumerate(texts):
        runs = brute_force(words)
        assert [tuple(run) for run in got[i].runs] == runs
        assert WORD.findall(got[i].text) == collapsed(words, runs)
        assert got[i].n_words == len(words)


def test_long_periods_and_single_words_repeated_without_end():
    rng = random.Random(2)
    period = [rng.randrange(1 << 60) for _ in range(5000)]
    words = [1] * 100000 + period * 3 + [2, 3] * 70000
    values = mix(np.array([*words, (1 << 62) + 1], dtype=np.uint64))
    runs = find_runs(values, np.array([0, len(values)])).tolist()
    assert runs == [[0, 100000, 1], [100000, 115000, 5000], [115000, 255000, 2]]


def test_odd_rows_and_clashing_columns(spark):
    again = "to be or not " * 10
    df = spark.createDataFrame(
        [(1, again, "a", 1, "s"), (1, again, "a", 1, "s"), (None, "é " * 30, "b", 2, None), (2, None, None, None, None), (3, " \n", "c", 3, "t")],
        "doc_id long, text string, runs string, n_words int, start string")
    rows = collapse_runs(df).collect()
    assert sorted((r.doc_id or 0, r.n_words, len(r.runs), r.text) for r in rows if r.text is not None) == [
        (0, 30, 1, "é "), (1, 40, 1, "to be or not "), (1, 40, 1, "to be or not "), (3, 0, 0, " \n")]
    assert [(r.n_words, r.runs) for r in rows if r.text is None] == [(0, [])]
    assert {r.start for r in rows} == {"s", "t", None}
    assert collapse_runs(df.limit(0)).count() == 0
