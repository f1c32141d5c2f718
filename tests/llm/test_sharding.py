from collections import Counter

import pytest
from pyspark.sql import functions as F

from afterhours.llm.sharding import place, slot_table

NAMES = [f"s{i}" for i in range(20)]


def test_slots_are_even_and_mostly_stay_when_a_shard_leaves():
    table = slot_table(NAMES, 10_007)
    sizes = Counter(table).values()
    assert max(sizes) - min(sizes) <= 1
    left = slot_table(NAMES[:-1], 10_007)
    moved = sum(a != b for a, b in zip(table, left) if a != 19)
    assert moved < 0.1 * len(table)
    with pytest.raises(ValueError):
        slot_table(["a", "a"], 101)


def test_every_row_is_placed_once_and_equal_keys_together(spark):
    df = spark.range(5000).select((F.col("id") % 1000).alias("doc_id"), F.col("id").alias("slot"), F.col("id").alias("x"))
    placed = place(df, "doc_id", NAMES)
    assert placed.columns == ["doc_id", "x", "slot", "shard"] and placed.count() == 5000
    assert placed.groupBy("doc_id").agg(F.countDistinct("shard").alias("n")).where("n != 1").count() == 0
    unnamed = place(spark.range(2000).select(F.lit(None).cast("long").alias("doc_id"), "id"), "doc_id", NAMES)
    assert unnamed.select("shard").distinct().count() == len(NAMES)
    assert place(df.limit(0), "doc_id", NAMES).count() == 0


def test_placement_runs_without_python(spark):
    plan = place(spark.range(10), "id", NAMES)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "BroadcastHashJoin" in plan
