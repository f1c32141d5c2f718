"""Grid-indexed spatial joins against brute force, on both physical strategies."""

import math
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from afterhours.functions.geometry import covers_point
from afterhours.operators import nearest
from afterhours.operators.spatial import (
    _on_grid, point_in_polygon_join, polygon_cells, prepare_polygons, proximity_flag, within_distance_join,
)

POINTS = "id long, x double, y double"
SITES = "sid long, x double, y double"


def _brute_pairs(points, sites, r):
    out = set()
    for pid, px, py in points:
        for sid, sx, sy in sites:
            if px is not None and (px - sx) ** 2 + (py - sy) ** 2 <= r * r:
                out.add((pid, sid))
    return out


def test_copied_sites_are_not_broadcast(spark):
    # Spark takes such ranges for small, and their copies too.
    pts = spark.range(100).selectExpr("id", "id * 10.0d as x_ft", "0.0d as y_ft")
    near = [within_distance_join(pts, pts, 20.0, how=how, broadcast_limit_bytes=0) for how in ("left", "inner", "left_anti")]
    for joined in [*near, proximity_flag(pts, pts, 20.0, broadcast_limit_bytes=0)]:
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_nearest_site_starts_close_among_dense_sites(spark, monkeypatch):
    searches, join = [], nearest.within_distance_join
    monkeypatch.setattr(nearest, "within_distance_join", lambda points, sites, radius, **options: (
        searches.append(radius), join(points, sites, radius, **options))[1])
    grid = spark.range(2500).selectExpr("id as objectid", "id % 50 * 10.0d as x_ft", "id div 50 * 10.0d as y_ft")
    points = spark.createDataFrame([(12.0, 31.0), (3000.0, 490.0)], "x_ft double, y_ft double")
    found = nearest.nearest_site(points, grid, 1000.0, F.lit(True), ["objectid"]).collect()
    assert sorted((r.x_ft, r.site_objectid, r.distance_ft) for r in found) == [(12.0, 151, math.sqrt(5)), (3000.0, 2499, 2510.0)]
    assert searches[0] < 100


@pytest.mark.parametrize("limit", [None, 0])
def test_distance_join_boundaries(spark, limit):
    pts = spark.createDataFrame([(1, 0.0, 0.0), (2, 1000.0, 1000.0), (3, None, None)], POINTS)
    sites = spark.createDataFrame([(10, 199.0, 0.0), (11, 0.0, 200.0), (12, 0.0, -201.0)], SITES)
    pairs = within_distance_join(pts, sites, 200.0, how="left", point_x="x", point_y="y", site_x="x",
                                 site_y="y", site_columns=["sid"], broadcast_limit_bytes=limit)
    got = sorted((r.id, r.site_sid) for r in pairs.collect())
    assert got == [(1, 10), (1, 11), (2, None), (3, None)]
    flags = proximity_flag(pts, sites, 200.0, point_x="x", point_y="y", site_x="x", site_y="y",
                           broadcast_limit_bytes=limit)
    assert sorted((r.id, r.near) for r in flags.collect()) == [(1, True), (2, False), (3, False)]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seed=st.integers(0, 10_000), radius=st.sampled_from([1.0, 3.5, 10.0]))
def test_distance_join_equals_brute_force(spark, seed, radius):
    rnd = random.Random(seed)
    points = [(i, rnd.uniform(0, 40), rnd.uniform(0, 40)) for i in range(60)]
    # A hot spot: many points at one position, to exercise cell salting.
    points += [(100 + i, 20.0, 20.0) for i in range(40)]
    sites = [(i, rnd.uniform(0, 40), rnd.uniform(0, 40)) for i in range(25)]
    pts = spark.createDataFrame(points, POINTS)
    sts = spark.createDataFrame(sites, SITES)
    expected = _brute_pairs(points, sites, radius)
    for limit in (None, 0):
        pairs = within_distance_join(pts, sts, radius, how="inner", point_x="x", point_y="y", site_x="x",
                                     site_y="y", site_columns=["sid"], broadcast_limit_bytes=limit)
        got = [(r.id, r.site_sid) for r in pairs.collect()]
        assert len(got) == len(set(got))
        assert set(got) == expected
        flags = proximity_flag(pts, sts, radius, point_x="x", point_y="y", site_x="x", site_y="y",
                               broadcast_limit_bytes=limit)
        got_flags = [(r.id, r.near) for r in flags.collect()]
        assert sorted(got_flags) == sorted((i, i in {a for a, _ in expected}) for i, _, _ in points)


def _square(x0, y0, w):
    ring = [{"x": x0, "y": y0}, {"x": x0 + w, "y": y0}, {"x": x0 + w, "y": y0 + w}, {"x": x0, "y": y0 + w},
            {"x": x0, "y": y0}]
    return {"kind": "Polygon", "parts": [[ring]]}


POLYS = "pid long, geometry struct<kind:string,parts:array<array<array<struct<x:double,y:double>>>>>"


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seed=st.integers(0, 10_000), cell=st.sampled_from([0.7, 3.0, 25.0]))
def test_point_in_polygon_equals_brute_force(spark, seed, cell):
    rnd = random.Random(seed)
    polys = [(i, _square(rnd.uniform(0, 30), rnd.uniform(0, 30), rnd.uniform(1, 12))) for i in range(12)]
    points = [(i, {"x": float(rnd.randint(0, 40)), "y": float(rnd.randint(0, 40))}) for i in range(150)]
    points.append((999, None))
    pdf = spark.createDataFrame(points, "id long, point struct<x:double,y:double>")
    gdf = spark.createDataFrame(polys, POLYS)
    brute = pdf.crossJoin(gdf).where(covers_point("geometry", "point")).select("id", "pid")
    expected = {(r.id, r.pid) for r in brute.collect()}
    for limit in (None, 0):
        out = point_in_polygon_join(pdf, gdf, how="left", polygon_columns=["pid"], polygon_prefix="z_",
                                    cell_size=cell, broadcast_limit_bytes=limit)
        rows = [(r.id, r.z_pid) for r in out.collect()]
        matched = {(a, b) for a, b in rows if b is not None}
        assert matched == expected
        assert len(rows) == len(set(rows))
        unmatched = {a for a, b in rows if b is None}
        assert unmatched == {i for i, _ in points} - {a for a, _ in expected}


def test_huge_polygons_make_few_copies_and_match_brute_force(spark):
    """A polygon with a stray vertex and one 10,000 times the usual size, among small ones."""
    stray = {"kind": "Polygon", "parts": [[[{"x": x, "y": y} for x, y in
                                            ((5.0, 5.0), (8.0, 5.0), (-90000.0, -70000.0), (5.0, 8.0), (5.0, 5.0))]]]}
    polys = [(i, _square(2.0 * i, 3.0, 1.0)) for i in range(10)] + [(50, stray), (51, _square(-10.0, -10.0, 10_000.0))]
    gdf = spark.createDataFrame(polys, POLYS)
    copies = {r.pid: r["count"] for r in polygon_cells(_on_grid(prepare_polygons(gdf, ["pid"]), 1.0)).groupBy("pid").count().collect()}
    assert set(copies) == {i for i, _ in polys} and max(copies.values()) <= 16
    points = [(i, {"x": i % 25 - 2.0, "y": i // 25 - 2.0}) for i in range(300)]
    points += [(900, {"x": -50.0, "y": 50.0}), (901, {"x": 9000.0, "y": 9000.0}), (902, None)]
    pdf = spark.createDataFrame(points, "id long, point struct<x:double,y:double>")
    brute = pdf.crossJoin(gdf).where(covers_point("geometry", "point")).select("id", "pid")
    expected = {(r.id, r.pid) for r in brute.collect()}
    expected |= {(i, None) for i, _ in points if i not in {a for a, _ in expected}}
    assert (900, None) in expected and (901, 51) in expected
    for limit in (None, 0):
        for how in ("left", "inner"):
            out = point_in_polygon_join(pdf, gdf, how=how, polygon_columns=["pid"], broadcast_limit_bytes=limit)
            assert out.columns == ["id", "point", "poly_pid"]
            rows = [(r.id, r.poly_pid) for r in out.collect()]
            assert len(rows) == len(set(rows))
            assert set(rows) == {(a, b) for a, b in expected if how == "left" or b is not None}


def test_spatial_plans_have_no_nested_loops_or_python(spark, sf001):
    from afterhours.plans import incidents, zoning

    for df in (incidents.near_venue_vs_citywide(spark, sf001), incidents.incident_license_pairs(spark, sf001),
               incidents.serious_by_proximity(spark, sf001), zoning.licenses_by_zone_class(spark, sf001)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
            assert bad not in plan


def test_near_venue_plan_shuffles_incidents_once(spark, sf001):
    """Deduplication is the only shuffle of incident rows; the per-incident choice reuses its partitioning."""
    from afterhours.plans import incidents

    plan = incidents.near_venue_vs_citywide(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    # One shuffle for deduplication, one for the small yearly totals.
    assert plan.count("Exchange hashpartitioning") == 2, plan


def test_incident_scan_prunes_columns_and_pushes_filters(spark, sf001):
    from afterhours.plans import incidents

    plan = incidents.firearm_by_day_part(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(text_general_code" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "location_block" not in scan and "psa" not in scan


def test_distance_is_exact(spark):
    pts = spark.createDataFrame([(1, 0.0, 0.0)], POINTS)
    sites = spark.createDataFrame([(7, 3.0, 4.0)], SITES)
    r = within_distance_join(pts, sites, 5.0, point_x="x", point_y="y", site_x="x", site_y="y",
                             site_columns=["sid"]).first()
    assert math.isclose(r.distance_ft, 5.0)
