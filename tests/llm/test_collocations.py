import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from afterhours.llm.bytetext import mix, unmix
from afterhours.llm.collocations import _shards, mine_collocations
from afterhours.llm.quotients import merge, pack, unpack


def brute_force(rows, least, share, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3, 4):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = Counter()
        for p, a in phrases.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    covered[p[i:i + size]] = max(covered[p[i:i + size]], a)
        kept = []
        for p, a in phrases.items():
            if 100 * covered[p] >= share * a:
                continue
            score, _, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, k) for k in range(1, len(p)))
            kept.append((score, a, " ".join(p), f[p[:k]], f[p[k:]]))
        kept.sort(key=lambda x: (-x[0], -x[1], x[2].encode()))
        found += [(lang, i + 1, p, a, left, right, totals[lang], score) for i, (score, a, p, left, right) in enumerate(kept[:top])]
    return sorted(found)


@pytest.mark.parametrize("size", [1 << 20, 300])
def test_matches_brute_force(spark, size):
    rng = random.Random(5)
    words = ["Of", "the", "a", "é", "Zürich", "x-1", "in", "new", "york", "city", "'s"] + [f"w{i}" for i in range(12)]
    fixed = ["new york city", "in the new york", "x-1 é", "a a a"]
    rows = []
    for _ in range(700):
        parts = [rng.choice(fixed) if rng.random() < 0.3 else rng.choice(words[:4]) if rng.random() < 0.5 else rng.choice(words) for _ in range(rng.randrange(25))]
        rows.append(("".join(p + rng.choice([" ", " ", " ", "\t ", ", ", ".", "\n"]) for p in parts), rng.choice(["en", "en", "de", None])))
    rows += [(None, "en"), ("", "fr"), (" .. ", None), ("the of " * 3000, "en"), ("only once", "it")]
    df = spark.createDataFrame(rows, "text string, lang string").repartition(5)
    for least, share, top in ((30, 80, 2000), (5, 50, 40)):
        got = sorted(tuple(r) for r in mine_collocations(df, least, share, top, size).collect())
        assert got == brute_force(rows, least, share, top)
        assert len(got) > 40


def test_odd_tables(spark):
    df = spark.createDataFrame([("a b c " * 40, "en", 1, 2), (None, None, None, None)], "text string, lang string, n int, slice int")
    got = [tuple(r) for r in mine_collocations(df).collect()]
    assert sorted(got) == brute_force([(r.text, r.lang) for r in df.collect()], 30, 80, 2000) and len(got) == 3
    assert mine_collocations(df.limit(0)).count() == 0
    assert mine_collocations(df.where("text is null")).count() == 0


def test_words_that_name_languages_stay_apart(spark):
    rows = [("es ist es und", "de")] * 40 + [("de la und de", "es")] * 50 + [("de es und x", None)] * 35 + [("und de es es", "und")] * 30
    got = sorted(tuple(r) for r in mine_collocations(spark.createDataFrame(rows, "text string, lang string")).collect())
    assert got == brute_force(rows, 30, 80, 2000) and len(got) > 3


def test_files_hold_few_shards(spark):
    docs = spark.createDataFrame([("a b c d", "en")] * 40, "text string, lang string").coalesce(1)
    # Each text fills a batch of its own, and so a shard.
    with_shards = _shards(docs.withColumn("text", F.repeat("text", 1 << 17)), 1)
    per_file = with_shards.groupBy(F.input_file_name()).count().agg(F.sum("count"), F.max("count")).first()
    assert per_file[0] == 40 and per_file[1] <= 4


def test_filters_lose_nothing():
    rng = np.random.default_rng(1)
    for range_bits, key_range in ((0, 0), (3, 5), (17, 99)):
        filters = []
        for n in (1, 2, 1000, 70000):
            keys = np.unique(rng.integers(0, 1 << 62, n, dtype=np.uint64) >> np.uint64(range_bits)) | np.uint64(key_range << (64 - range_bits) if range_bits else 0)
            counts = rng.choice([1, 2, 254, 255, 256, 1 << 40], len(keys))
            got = unpack(pack(keys, counts, range_bits), range_bits, key_range)
            assert (got[0] == keys).all() and (got[1] == counts).all()
            filters.append((keys, counts))
        keys, sums, place = merge([*filters, filters[2]])
        assert (keys[place] == np.concatenate([k for k, _ in [*filters, filters[2]]])).all()
        assert sums.sum() == sum(c.sum() for _, c in filters) + filters[2][1].sum()
    values = rng.integers(0, 1 << 63, 1000, dtype=np.uint64)
    assert (unmix(mix(values)) == values).all()
