import hashlib
import random
import re

from afterhours.llm.decontaminate import find_leaks, remove_leaks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, window=10):
    words, hit, held = words_of(text), set(), set()
    for name, item in items:
        own = words_of(item)
        size = min(window, len(own))
        if not size:
            continue
        windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)}
        for at in range(len(words) - size + 1):
            if tuple(words[at:at + size]) in windows:
                hit.update(range(at, at + size))
                held.add(str(name))
    return len(words), len(hit), sorted(held)


def random_case(seed):
    rng = random.Random(seed)
    word = lambda: rng.choice(["The", "of", "a", "b", "É", "x9"]) + rng.choice(["", "", "q", "zz"])
    text = lambda n: "".join(word() + rng.choice([" ", ", ", "\n", "-"]) for _ in range(n))
    items = [(i % 17, text(rng.choice([1, 3, 9, 10, 11, 25, 40]))) for i in range(20)] + [(90, None), (91, "!"), (None, text(12))]
    docs = []
    for i in range(60):
        parts = [text(rng.randrange(30)) for _ in range(3)]
        for _ in range(rng.randrange(3)):
            own = (rng.choice(items)[1] or "").upper()
            parts.insert(1, own[rng.randrange(9):])
        docs.append((i, " ".join(parts)))
    return items, docs + [(100, None), (101, ""), (102, "...")]


def tables(spark, items, docs):
    return spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")


def check(spark, seed, **options):
    items, docs = random_case(seed)
    got = {r.doc_id: (r.n_words, r.n_hit, r.leaked_items) for r in find_leaks(*tables(spark, items, docs), **options).collect()}
    for i, text in docs:
        n, hit, held = brute_force(text, items)
        assert got[i] == (n, hit, [x for x in held if x != "None"])


def test_hits_match_brute_force(spark):
    check(spark, 1)


def test_a_large_benchmark_is_matched_in_several_passes(spark):
    check(spark, 2, pass_words=60)


def test_clashing_columns_stay(spark):
    item = " ".join(f"word{i}" for i in range(12))
    docs = spark.createDataFrame([(1, f"so {item} it is said by all of them in the end and so on and on and on", "a", 5), (2, None, None, None)],
                                 "doc_id long, text string, leaks string, __row int")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    left = remove_leaks(docs, items)
    assert left.columns == docs.columns
    assert [(r.doc_id, r.leaks, r["__row"]) for r in left.orderBy("doc_id").collect()] == [(1, "a", 5), (2, None, None)]


def test_removal_cuts_passages_and_drops_mostly_leaked_documents(spark):
    item = " ".join(f"word{i}" for i in range(12))
    plain = " ".join(f"other{i}" for i in range(30))
    docs, items = tables(spark, [(1, item)], [(1, plain), (2, f"{plain} {item.upper()}, {plain}"), (3, f"well {item}"), (4, None)])
    left = {r.doc_id: r.text for r in remove_leaks(docs, items).collect()}
    assert left == {1: plain, 2: f"{plain}  , {plain}", 4: None}
    assert remove_leaks(docs.limit(0), items).count() == 0
    assert {r.n_hit for r in find_leaks(docs, items.limit(0)).collect()} == {0}
