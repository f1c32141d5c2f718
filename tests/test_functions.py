"""Edge cases of the column functions and missing-value rules, on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from afterhours.functions import geometry as G
from afterhours.functions import missing as M
from afterhours.functions import temporal as tm


def test_week_of_year_counts_seven_day_blocks(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 1),), (dt.date(2021, 1, 7),), (dt.date(2021, 1, 8),),
                                (dt.date(2021, 12, 31),)], "d date")
    assert [r.w for r in df.select(tm.week_of_year("d").alias("w")).collect()] == [1, 1, 2, 53]


def test_weekday_label_and_missing_date(spark):
    df = spark.createDataFrame([("2024-01-07",), ("2024-01-06",), ("",), (None,), ("2024-13-01",)], "s string")
    got = [r.l for r in df.select(tm.weekday_label(tm.parse_date("s")).alias("l")).collect()]
    assert got == ["Sun", "Sat", None, None, None]


def test_clock_hour_and_day_part(spark):
    df = spark.createDataFrame([("06:59:00",), ("07:00:00",), ("17:30:00",), ("18:00:00",), (None,), ("",)],
                               "t string")
    rows = df.select(tm.clock_hour("t").alias("h"), tm.day_part(tm.clock_hour("t")).alias("p")).collect()
    assert [r.h for r in rows] == [6, 7, 17, 18, None, None]
    assert [r.p for r in rows] == ["6PM - 6AM", "6AM - 6PM", "6AM - 6PM", "6PM - 6AM", None, None]


def test_trip_time_parsing_and_buckets(spark):
    df = spark.createDataFrame([("10/15/2021 20:59",), ("2/30/2021 1:00",), ("",), ("1/2/2021 3:44",)], "s string")
    ts = tm.parse_month_day_year_time("s")
    rows = df.select(ts.alias("ts"), tm.floor_minutes(ts, 15).alias("q"), tm.floor_hour(ts).alias("h"),
                     tm.month_label(ts).alias("m")).collect()
    assert rows[0].ts == dt.datetime(2021, 10, 15, 20, 59)
    assert rows[0].q == dt.datetime(2021, 10, 15, 20, 45)
    assert rows[0].h == dt.datetime(2021, 10, 15, 20, 0)
    assert rows[0].m == "10-2021"
    assert rows[1].ts is None and rows[2].ts is None
    assert rows[3].q == dt.datetime(2021, 1, 2, 3, 30)


def test_strict_aggregates_are_missing_when_any_input_is(spark):
    df = spark.createDataFrame([(1, 1.0), (1, None), (1, 3.0), (2, 2.0), (2, 4.0)], "k int, v double")
    out = {r.k: r for r in df.groupBy("k").agg(
        M.strict_sum("v").alias("s"), M.strict_avg("v").alias("a"), M.strict_median("v").alias("m"),
        F.count(F.lit(1)).alias("n")).collect()}
    assert (out[1].s, out[1].a, out[1].m, out[1].n) == (None, None, None, 3)
    assert (out[2].s, out[2].a, out[2].m) == (6.0, 3.0, 3.0)


def test_if_else_and_membership_rules(spark):
    df = spark.createDataFrame([(None,), ("a",), ("b",)], "x string")
    rows = df.select(M.if_else(F.col("x") == "a", "yes", "no").alias("c"),
                     M.in_list("x", ["a"]).alias("m")).collect()
    assert [r.c for r in rows] == [None, "yes", "no"]
    assert [r.m for r in rows] == [False, True, False]


def test_percent_change_is_missing_on_zero_base(spark):
    df = spark.createDataFrame([(1.0, 0.0), (3.0, 2.0)], "a double, b double")
    assert [r.p for r in df.select(M.percent_change("a", "b").alias("p")).collect()] == [None, 50.0]


def test_projection_matches_worked_examples(spark):
    snyder = G.LambertConic.from_parameters(6378206.4, 294.978698213898, 33, 45, 23, -96, 0)
    x, y = snyder.forward(F.lit(-75.0), F.lit(35.0))
    r = spark.range(1).select(x.alias("x"), y.alias("y")).first()
    assert r.x == pytest.approx(1894410.9, abs=0.1)
    assert r.y == pytest.approx(1564649.5, abs=0.1)
    p = spark.createDataFrame([(-77.75, 39 + 20 / 60), (-75.1635, 39.9526), (None, 40.0)], "lon double, lat double")
    rows = p.select(G.project_point("lon", "lat").alias("p")).collect()
    assert rows[0].p.x == pytest.approx(1968500.0, abs=1e-6) and rows[0].p.y == pytest.approx(0.0, abs=1e-6)
    assert rows[1].p.x == pytest.approx(2693536.62, abs=0.01)
    assert rows[1].p.y == pytest.approx(236208.87, abs=0.01)
    assert rows[2].p is None


POLY = "g struct<kind:string,parts:array<array<array<struct<x:double,y:double>>>>>"


def _ring(*pts):
    return [{"x": float(a), "y": float(b)} for a, b in pts]


def test_area_and_centroid_with_hole(spark):
    square = _ring((0, 0), (10, 0), (10, 10), (0, 10), (0, 0))
    hole = _ring((1, 1), (3, 1), (3, 3), (1, 3), (1, 1))
    df = spark.createDataFrame([({"kind": "Polygon", "parts": [[square, hole]]},), (None,)], POLY)
    rows = df.select(G.polygon_area("g").alias("a"), G.polygon_centroid("g").alias("c")).collect()
    assert rows[0].a == pytest.approx(96.0)
    assert rows[0].c.x == pytest.approx(5.125) and rows[0].c.y == pytest.approx(5.125)
    assert rows[1].a == 0.0 and rows[1].c is None


def test_ring_repair_closes_drops_and_flags(spark):
    unclosed = _ring((0, 0), (4, 0), (4, 0), (4, 4), (0, 4))
    degenerate = _ring((1, 1), (2, 2), (1, 1))
    clean = _ring((0, 0), (1, 0), (1, 1), (0, 0))
    df = spark.createDataFrame([
        ({"kind": "Polygon", "parts": [[unclosed, degenerate]]},),
        ({"kind": "Polygon", "parts": [[clean]]},),
        ({"kind": "MultiPolygon", "parts": [[degenerate], [clean]]},),
        (None,),
    ], POLY)
    fixed = df.withColumn("r", G.repair_polygon("g"))
    rows = fixed.select("r", G.repaired_flag("g", "r").alias("f")).collect()
    shell = [(p.x, p.y) for p in rows[0].r.parts[0][0]]
    assert shell == [(0, 0), (4, 0), (4, 4), (0, 4), (0, 0)]
    assert len(rows[0].r.parts[0]) == 1 and rows[0].f is True
    assert rows[1].f is False
    assert len(rows[2].r.parts) == 1 and rows[2].f is True
    assert rows[3].r is None and rows[3].f is False


def test_covers_point_edges_holes_and_parts(spark):
    square = _ring((0, 0), (10, 0), (10, 10), (0, 10), (0, 0))
    hole = _ring((4, 4), (6, 4), (6, 6), (4, 6), (4, 4))
    poly = {"kind": "Polygon", "parts": [[square, hole]]}
    pts = [(5.0, 5.0), (2.0, 2.0), (10.0, 5.0), (0.0, 0.0), (11.0, 5.0), (4.0, 5.0), (None, None)]
    df = spark.createDataFrame([(poly, None if x is None else {"x": x, "y": y}) for x, y in pts],
                               POLY + ", p struct<x:double,y:double>")
    got = [r.c for r in df.select(G.covers_point("g", "p").alias("c")).collect()]
    # in hole, inside, on shell edge, on vertex, outside, on hole edge, missing point
    assert got == [False, True, True, True, False, True, False]


@pytest.mark.parametrize("values", [
    [5.0],
    [3.0, 1.0],
    [2.0, 2.0, 2.0, 9.0],
    [0.0, -1.5, 1e12, 7.25, 7.25, 3.0, -1e-9],
])
def test_exact_median_matches_sorting(spark, values):
    from afterhours.operators.ranks import exact_median

    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v double")
    s = sorted(values)
    n = len(s)
    assert exact_median(df, "v") == pytest.approx((s[(n - 1) // 2] + s[n // 2]) / 2)


def test_rank_narrowing_over_many_rounds_matches_sorting(spark):
    """Tiny fetch size and few buckets force several narrowing rounds, ties and a hot value included."""
    import random

    from afterhours.operators.ranks import values_at_ranks

    rng = random.Random(7)
    values = [rng.choice([rng.uniform(-1e6, 1e6), 42.0, 42.0, round(rng.gauss(0, 3), 2)]) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(5)
    ranks = [0, 1, 999, 1500, 1501, 2999]
    got = values_at_ranks(df, "v", ranks, buckets=4)
    s = sorted(values)
    assert got == {r: s[r] for r in ranks}
