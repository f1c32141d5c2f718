import os

from corpus_pipeline import STAGES, run
from afterhours.llm.decontaminate import find_leaks
from afterhours.llm.neardup import near_duplicates
from afterhours.llm.substrings import remove_repeats
from afterhours.llm.tables import read, saved


def test_each_stage_does_its_work(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    docs = read(spark, data, "documents")
    labels = {r.doc_id: r.quality for r in read(spark, data, "labels").collect()}
    left = {}
    for name, stage in STAGES[:-1]:
        after = saved(stage(spark, docs, data), "stage")
        assert after.columns == docs.columns and after.dtypes == docs.dtypes, name
        left[name], docs = {r.doc_id: r.text for r in after.collect()}, after
        if name == "near duplicates":
            groups = [r.component_id for r in near_duplicates(after).collect()]
            assert len(groups) == len(set(groups))
        if name == "repeated passages":
            assert remove_repeats(after.select("doc_id", "text")).where("n_removed > 0").count() == 0
    assert find_leaks(docs, read(spark, data, "benchmark")).where("n_hit > 0.05 * n_words").count() == 0

    before = {r.doc_id for r in read(spark, data, "documents").collect()}
    filtered = left["quality classifier"]
    assert sum(labels.get(i) == 0 for i in filtered) < sum(labels.get(i) == 0 for i in before) / 2
    assert sum(labels.get(i) == 1 for i in filtered) > 0.9 * sum(labels.get(i) == 1 for i in before)
    final = run(spark, data)
    assert final.count() == len(left["benchmark leaks"]) < len(before)
