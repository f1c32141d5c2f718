import random
import re
from collections import Counter

import numpy as np
import pytest

from afterhours.llm.rules import RULES, fit, judge, measure

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def slow_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_counts_match_the_plain_definitions(spark, documents):
    rng = random.Random(3)
    parts = ["a", "bé", "日本", "#x", "c|", " ", "  ", "\n", "\n\n", "\t", "\r\n", "<b>", "A B C\n"]
    rows = [(i, "".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randrange(120)))) for i in range(200)]
    rows += [(900, None), (901, ""), (902, "\n \n"), (902, "\n \n")]
    got = sorted((r.doc_id, (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)) for r in measure(documents(rows)).collect())
    assert got == sorted((i, slow_counts(t)) for i, t in rows)


def test_votes_separate_junk_from_prose_without_labels(spark, documents):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("etaoinshrdlu") for _ in range(rng.randrange(2, 9)))
    prose = lambda: " ".join(word() for _ in range(100)) + "."
    junk = [lambda: prose().upper().replace(" ", "!! "), lambda: prose().replace(" ", "*** "), lambda: (word() + " ") * 99]
    rows = [(i, rng.choice(junk)() if i % 5 == 0 else prose()) for i in range(600)]
    for r in judge(documents(rows)).collect():
        assert (r.good >= 0.5) == (r.doc_id % 5 != 0)
    assert judge(documents([])).count() == 0


@pytest.mark.parametrize("share", [0.1, 0.3, 0.5])
@pytest.mark.parametrize("rule", RULES)
def test_a_large_clean_source_that_trips_one_rule_is_kept(rule, share):
    """Votes made up for this test: prose, three kinds of junk that two or more rules see, and the source."""
    kinds = {"prose": [], "symbols": ["symbols", "marked words", "letters"], "echo": ["few words", "repeated words"],
             "shouting": ["letters", "capitals", "exclamations"], "source": [rule]}
    counts = np.array([(1 - share) * 0.9, (1 - share) * 0.05, (1 - share) * 0.03, (1 - share) * 0.02, share]) * 1e6
    votes = np.array([[int(name in tripped) for name in RULES] for tripped in kinds.values()])
    good = dict(zip(kinds, fit(votes, counts) >= 0.5))
    assert good["prose"] and good["source"]
    assert not good["symbols"] and not good["shouting"]
    # Where a whole source repeats its words, repetition says little about junk.
    assert not good["echo"] or rule in kinds["echo"]
