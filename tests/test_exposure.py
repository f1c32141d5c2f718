"""Nearest licensed venues and incident rates near venues, against plain versions."""

import datetime as dt
import math
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from afterhours.functions.geometry import project_polygon, repair_polygon_sql
from afterhours.operators.coverage import area_near_sites
from afterhours.operators.spatial import point_in_polygon_join
from afterhours.plans import exposure, incidents
from afterhours.sources.tables import Tables

POLYGON = "struct<kind:string,parts:array<array<array<struct<x:double,y:double>>>>>"


def box(x0, y0, x1, y1):
    return [(float(x), float(y)) for x, y in ((x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0))]


def near_areas(spark, polygons, sites):
    layer = spark.createDataFrame([(i, ("MultiPolygon", parts)) for i, parts in enumerate(polygons)], f"id int, geometry {POLYGON}")
    points = spark.createDataFrame(sites, "x_ft double, y_ft double")
    return {r.id: r.near_area for r in area_near_sites(layer, points, 200.0, "id").collect()}


def test_area_near_sites_of_known_shapes(spark):
    disc, square = math.pi * 200 ** 2, [box(-5000, -5000, 5000, 5000)]
    lens = 2 * 200 ** 2 * math.acos(0.5) - 100 * math.sqrt(4 * 200 ** 2 - 200 ** 2)
    close = lambda got, wanted: math.isclose(got, wanted, rel_tol=0.002)
    # One disc, also when its site is listed twice or others have no place.
    assert close(near_areas(spark, [[square]], [(3.0, 4.0), (3.0, 4.0), (None, 1.0)])[0], disc)
    # Two discs that overlap count their common part once; a third one lies apart, across a cut of its lines.
    assert close(near_areas(spark, [[square]], [(0.0, 0.0), (200.0, 0.0), (4000.0, 0.0)])[0], 3 * disc - lens)
    # Half a disc inside, a hole around the site, two parts, and a polygon that is out of reach.
    halves = [[[box(0, -900, 900, 900)]], [[box(-900, -900, 900, 900), box(-100, -100, 100, 100)]],
              [[box(-900, -900, -50, 900)], [box(50, -900, 900, 900)]], [[box(1000, 1000, 1100, 1100)]]]
    found = near_areas(spark, halves, [(0.0, 0.0)])
    strip = 2 * (50 * math.sqrt(200 ** 2 - 50 ** 2) + 200 ** 2 * math.asin(50 / 200))
    assert close(found[0], disc / 2) and close(found[1], disc - 200 ** 2) and close(found[2], disc - strip) and 3 not in found
    assert near_areas(spark, halves, []) == {}


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01"])
def test_exposure_splits_each_district(spark, data_root, name):
    folder = os.path.join(data_root, name)
    t = Tables(spark, folder)
    venues = [(r.x_ft, r.y_ft) for r in incidents.select_night_licenses(t.licenses).where("licensestatus = 'Active' and x_ft is not null").collect()]
    districts = t.districts.select("district", project_polygon(repair_polygon_sql("geometry")).alias("geometry"))
    points = incidents.night_firearm_points(t.incidents).where("x_ft is not null").withColumn("point", F.struct(F.col("x_ft").alias("x"), F.col("y_ft").alias("y")))
    expected = Counter()
    for r in point_in_polygon_join(points, districts, how="inner", polygon_columns=["district"], polygon_prefix="").collect():
        expected[r.district, any((r.x_ft - x) ** 2 + (r.y_ft - y) ** 2 <= 200 ** 2 for x, y in venues)] += 1
    rows = exposure.venue_exposure(spark, folder).collect()
    assert sorted(r.district for r in rows) == sorted(r.district for r in t.districts.collect())
    for r in rows:
        assert (r.n_near, r.n_far) == (expected[r.district, True], expected[r.district, False])
        assert r.near_rate == (r.n_near / r.near_sqmi if r.near_sqmi else None)
        assert r.far_rate == r.n_far / r.far_sqmi
        assert r.rate_ratio == (r.near_rate / r.far_rate if r.near_rate is not None and r.far_rate else None)
    assert sum(expected.values())


def nearest(incident, venues):
    if incident.x_ft is None or incident.dispatch_date is None:
        return None, None, None
    at = dt.datetime.combine(incident.dispatch_date, dt.time())
    valid = [v for v in venues if v.initialissuedate and v.expirationdate and v.initialissuedate < at < v.expirationdate]
    found = [(math.sqrt((incident.x_ft - v.x_ft) ** 2 + (incident.y_ft - v.y_ft) ** 2), v.objectid, v.legalname) for v in valid]
    distance, venue, name = min(found, key=lambda f: f[:2], default=(None, None, None))
    return venue, name, distance


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01"])
def test_nearest_venue_is_the_closest_of_all_valid_ones(spark, data_root, name):
    folder = os.path.join(data_root, name)
    t = Tables(spark, folder)
    venues = incidents.select_night_licenses(t.licenses).where("x_ft is not null and y_ft is not null").collect()
    expected = {r.objectid: (r.dispatch_date, *nearest(r, venues)) for r in incidents.night_firearm_points(t.incidents).collect()}
    rows = exposure.incident_nearest_venue(spark, folder).collect()
    assert len(rows) == len(expected)
    for r in rows:
        date, venue, legalname, distance = expected[r.objectid]
        assert (r.dispatch_date, r.license_objectid, r.legalname) == (date, venue, legalname)
        assert (r.distance_ft is None) == (distance is None) and (distance is None or math.isclose(r.distance_ft, distance))
    assert any(r.distance_ft and r.distance_ft > 2000 for r in rows)


def test_licensed_days_are_those_inside_a_validity(spark):
    rng = random.Random(4)
    start = dt.datetime(2020, 1, 1)
    spans = [(a, a + dt.timedelta(hours=rng.choice([5, 24, 30, 48, 200]))) for a in (
        start + dt.timedelta(hours=12 * rng.randrange(400)) for _ in range(12))]
    issued, expires = F.col("issued"), F.col("expires")
    venues = spark.createDataFrame(spans, "issued timestamp_ntz, expires timestamp_ntz").select(
        exposure._first_day(issued).alias("first"), exposure._end_day(expires).alias("end")).where("first < end")
    days = [start.date() + dt.timedelta(i) for i in range(0, 220)]
    got = exposure.licensed_days(spark.createDataFrame([(d,) for d in days], "dispatch_date date"), venues).collect()
    midnight = lambda d: dt.datetime.combine(d, dt.time())
    assert sorted(r.dispatch_date for r in got) == [d for d in days if any(a < midnight(d) < b for a, b in spans)]
