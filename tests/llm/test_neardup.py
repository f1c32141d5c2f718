import random

import numpy as np
import pytest
import xxhash

from afterhours.llm.neardup import _close, close_links, components, fingerprint, keep_first, near_duplicates


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(4, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + size]), 42) for i in range(len(words) - size + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reachable(prints, distance=4):
    """Smallest index reachable from each, over pairs compared one by one."""
    group = list(range(len(prints)))
    def top(i):
        while group[i] != i:
            i = group[i]
        return i
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= distance:
                a, b = sorted((top(i), top(j)))
                group[b] = a
    return [top(i) for i in range(len(prints))]


def clustered(rng, n):
    centres = [rng.getrandbits(64) for _ in range(5)]
    made = []
    for _ in range(n):
        value = rng.choice(centres) if rng.random() < 0.8 else rng.getrandbits(64)
        for _ in range(rng.randrange(9)):
            value ^= 1 << rng.randrange(64)
        made.append(value)
    return made


def test_fingerprint_matches_the_plain_definition():
    rng = random.Random(1)
    for n in (0, 1, 3, 4, 5, 300, 900):
        text = " ".join(rng.choice(["Ab", "cÉd", "e", "Fgh\tx"]) + str(rng.randrange(50)) for _ in range(n))
        assert fingerprint(text.encode()) == slow_fingerprint(text)


def test_tree_links_connect_what_pairwise_comparison_connects():
    rng = random.Random(2)
    prints = sorted(set(clustered(rng, 1500)))
    group = {p: p for p in prints}
    def top(p):
        while group[p] != p:
            p = group[p]
        return p
    for one, other in _close(np.zeros(len(prints), np.int64), np.array(prints, dtype=np.uint64), 4):
        for a, b in zip(one.tolist(), other.tolist()):
            x, y = sorted((top(a), top(b)))
            group[y] = x
    expected = reachable(prints)
    assert [top(p) for p in prints] == [prints[i] for i in expected]


@pytest.mark.parametrize("crowded", [1 << 16, 20])
def test_shards_miss_no_link(spark, crowded):
    prints = sorted(set(clustered(random.Random(3), 900)))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    order = sorted(signed)
    by_value = [x & ((1 << 64) - 1) for x in order]
    found = {r.node: r.least for r in components(close_links(spark.createDataFrame([(x,) for x in signed], "print long"), 4, crowded)).collect()}
    expected = reachable(by_value)
    assert [found.get(x, x) for x in order] == [order[i] for i in expected]


def test_groups_of_documents_with_odd_rows(spark):
    rng = random.Random(5)
    base = [" ".join(rng.choice("abcdefghij") * 3 + str(rng.randrange(99)) for _ in range(200)) for _ in range(6)]
    rows = [(i + 10, rng.choice(base) + rng.choice(["", " tail", " other end"]), "x") for i in range(60)]
    rows += [(3, None, "x"), (4, "", None), (5, base[0].upper(), "x"), (5, base[0].upper(), "x"), (None, base[0], "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, print string")
    got = near_duplicates(df).collect()
    assert len(got) == len(rows)
    prints = {i: slow_fingerprint(t) for i, t, _ in rows if i is not None}
    ids = sorted(prints)
    expected = dict(zip(ids, [ids[i] for i in reachable([prints[i] for i in ids])]))
    for r in got:
        if r.doc_id is not None:
            assert r.fingerprint == f"{prints[r.doc_id]:016x}"
        assert r.component_id == (5 if r.doc_id is None else expected[r.doc_id])
    kept = keep_first(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))
    assert near_duplicates(df.limit(0)).count() == 0
