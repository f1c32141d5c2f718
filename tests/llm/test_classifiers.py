import random

import pytest
from pyspark.sql import functions as F

from afterhours.llm import quality, toxicity
from afterhours.llm.linear import held_out

LABELS = "doc_id long, quality int, toxic int"


def prose(rng, n=60):
    word = lambda: "".join(rng.choice(["th", "er", "on", "an", "re", "he", "in", "ed", "nd", "ha"]) for _ in range(rng.randrange(1, 4)))
    return " ".join(word() for _ in range(n)).capitalize() + "."


def outcome(spark, module, docs, labels, target):
    df, known = spark.createDataFrame(docs, "doc_id long, text string, score string"), spark.createDataFrame(labels, LABELS)
    scored = module.score(df, module.train(df, known)).withColumn("held", held_out())
    rows = scored.join(known, "doc_id").where("held").select("score", target).collect()
    return sum((r.score >= 0.5) == (r[target] == 1) for r in rows) / len(rows), scored


def test_quality_on_held_out_documents(spark):
    rng = random.Random(1)
    junk = [lambda t: t.upper().replace(" ", "!! "), lambda t: t.replace(" ", "### "), lambda t: t.replace(" ", " | "), lambda t: (t.split()[1] + " ") * 50]
    labels = [(i, int(i % 4 > 0), 0) for i in range(600)]
    docs = [(i, prose(rng) if good else prose(rng) + rng.choice(junk)(prose(rng)), None) for i, good, _ in labels]
    docs += [(900, None, None), (901, "", None), (None, "x", None), (5, docs[5][1], None)]
    right, scored = outcome(spark, quality, docs, labels + [(5, None, None), (7, 0, 0)], "quality")
    assert right > 0.97
    assert scored.count() == len(docs) and scored.where("score between 0 and 1").count() == len(docs)


def test_quality_by_what_a_text_says(spark):
    rng = random.Random(4)
    # Made-up advertising in ordinary letters: only its words differ from the other texts.
    offers = ["order", "cheap", "offer", "prize", "winner", "bonus"]
    labels = [(i, int(i % 4 > 0), 0) for i in range(600)]
    docs = []
    for i, good, _ in labels:
        words = prose(rng).split()
        for _ in range(5):
            word = rng.choice(offers)
            words.insert(rng.randrange(1, len(words)), "".join(rng.sample(word, len(word))) if good else word)
        docs.append((i, " ".join(words), None))
    right, _ = outcome(spark, quality, docs, labels, "quality")
    assert right > 0.95


def test_toxicity_on_held_out_documents_and_disguised_insults(spark):
    rng = random.Random(2)
    insults = ["blockhead", "wretch", "buffoon", "imbecile"]
    labels = [(i, 1, int(i % 4 == 0)) for i in range(800)]
    docs = []
    for i, _, bad in labels:
        words = prose(rng).split()
        for _ in range(2 * bad):
            words.insert(rng.randrange(len(words)), rng.choice(insults))
        docs.append((i, " ".join(words), None))
    docs += [(1001, "Then he in blo-ckhead and.", None), (1002, "Then he w r e t c h and.", None), (1003, "Then buffxoon and.", None),
             (2001, None, None), (2002, "", None), (2003, "Then he and on in.", None)]
    right, scored = outcome(spark, toxicity, docs, labels, "toxic")
    assert right > 0.97
    found = {r.doc_id: r.score >= 0.5 for r in scored.where("doc_id > 1000").collect()}
    assert found == {1001: True, 1002: True, 1003: True, 2001: False, 2002: False, 2003: False}


@pytest.mark.parametrize("module", [quality, toxicity])
def test_missing_labels_and_empty_tables(spark, module):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], LABELS)
    assert {r.score for r in module.score(docs, module.train(docs, none)).collect()} == {0.5}
    one = spark.createDataFrame([(i, 1, 1) for i in range(9)], LABELS)
    assert module.score(docs, module.train(docs, one)).where("score < 0.9").count() == 0
    assert module.score(docs.limit(0), module.train(docs.limit(0), one)).count() == 0


def test_a_fifth_of_the_ids_is_held_out(spark):
    share = spark.range(5000).select(F.avg(held_out("id").cast("int"))).first()[0]
    assert 0.17 < share < 0.23
