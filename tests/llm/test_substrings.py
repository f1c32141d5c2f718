import random
import re

from afterhours.llm.substrings import remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows, window):
    words = {i: WORD.findall(text or "") for i, text in rows}
    first = {}
    for i in sorted(words):
        for at in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][at:at + window]), i)
    kept = {}
    for i, own in words.items():
        gone = set()
        for at in range(len(own) - window + 1):
            if first[tuple(own[at:at + window])] < i:
                gone.update(range(at, at + window))
        kept[i] = (len(own), len(gone), [w for at, w in enumerate(own) if at not in gone])
    return kept


def check(spark, documents, rows, window):
    got = {r.doc_id: (r.n_words, r.n_removed, WORD.findall(r.text or "")) for r in remove_repeats(documents(rows), window).collect()}
    assert got == brute_force(rows, window)


def test_matches_brute_force_on_shared_passages(spark, documents):
    rng = random.Random(4)
    passages = [" ".join(rng.choice("abcdefgh") + str(rng.randrange(9)) for _ in range(rng.randrange(8, 40))) for _ in range(12)]
    rows = []
    for i in range(80):
        parts = [rng.choice(passages) if rng.random() < 0.6 else " ".join(str(rng.randrange(30)) for _ in range(15))
                 for _ in range(rng.randrange(1, 5))]
        rows.append((i * 3, rng.choice([" ", "\n", "\t "]).join(parts)))
    rows += [(500, None), (501, ""), (502, "  "), (503, "short"), (504, rows[3][1]), (505, rows[3][1]), (506, "x " * 60)]
    check(spark, documents, rows, 10)
    check(spark, documents, rows, 7)


def test_a_passage_in_most_documents_is_kept_once(spark, documents):
    passage = " ".join(f"w{i}é" for i in range(55))
    rows = [(i, f"start{i} {passage} end{i}") for i in range(400)]
    left = {r.doc_id: r.text for r in remove_repeats(documents(rows)).collect()}
    assert left[0] == rows[0][1]
    assert all(left[i] == f"start{i} end{i}" for i in range(1, 400))


def test_odd_rows_and_clashing_columns(spark):
    long = " ".join(str(i) for i in range(80))
    df = spark.createDataFrame(
        [(1, long, "a", 7), (1, long, "a", 7), (None, long, "b", 7), (2, long, None, None), (None, None, None, None)],
        "doc_id long, text string, hash string, n_words int")
    rows = remove_repeats(df).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in rows) == [(0, 0, 0), (0, 80, 0), (1, 80, 0), (1, 80, 0), (2, 80, 80)]
    assert {r.hash for r in rows} == {"a", "b", None}
    assert remove_repeats(df.limit(0)).count() == 0


def test_repeated_rows_and_a_column_named_like_an_inner_one(spark):
    rng = random.Random(6)
    long = " ".join(str(rng.randrange(10 ** 6)) for _ in range(300))
    df = spark.createDataFrame([(7, long, "m")] * 300 + [(3, long + " end", "n"), (9, "x " + long, None)], "doc_id long, text string, marks string")
    got = sorted((r.doc_id, r.n_removed, r.marks or "") for r in remove_repeats(df).collect())
    assert got == [(3, 0, "n")] + [(7, 300, "m")] * 300 + [(9, 300, "")]
