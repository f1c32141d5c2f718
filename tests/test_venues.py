"""Licence survival, bike visitors, recovered incident positions and report figures, worked out again row by row."""

import datetime as dt
import math
import os
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from afterhours.functions.geometry import project_polygon, repair_polygon_sql
from afterhours.operators.spatial import point_in_polygon_join
from afterhours.plans import incidents, report, tax, zoning
from afterhours.sources.tables import Tables


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def close(a, b):
    return a == b or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9))


def test_survival_is_the_product_of_yearly_shares(spark, folder):
    t, now = Tables(spark, folder), dt.datetime(2024, 6, 1)
    classes = defaultdict(set)
    for r in zoning.match_zones(zoning.active_assembly(t.licenses, status=None), t.zones).collect():
        classes[r.objectid].add(r.zone_assembly_allowed)
    ages = defaultdict(list)
    for r in t.licenses.where("licensetype = 'Special Assembly Occupancy'").collect():
        active = r.licensestatus == "Active"
        if r.initialissuedate >= now or not active and (r.expirationdate is None or r.expirationdate < r.initialissuedate):
            continue
        ended = not active and r.expirationdate < now
        for c in classes[r.objectid]:
            ages[c].append((((r.expirationdate if ended else now) - r.initialissuedate).days // 365, ended))
    expected = {}
    for c, rows in ages.items():
        share = 1.0
        for k in range(max(age for age, _ in rows) + 1):
            at_risk, closed = sum(age >= k for age, _ in rows), sum(age == k and ended for age, ended in rows)
            share *= 1 - closed / at_risk
            expected[c, k] = (at_risk, closed, share)
    got = {(r.assembly_allowed, r.age): (r.at_risk, r.closed, r.survival) for r in zoning.venue_survival(spark, folder).collect()}
    assert got.keys() == expected.keys() and len(got) > 20
    assert all(got[k][:2] == expected[k][:2] and math.isclose(got[k][2], expected[k][2], abs_tol=1e-12) for k in got)


def test_recovered_positions_are_block_medians(spark, folder):
    rows = {tuple(r) for r in Tables(spark, folder).incidents.select("objectid", "location_block", "point_x", "point_y", "lng", "lat").collect()}
    usable = lambda r: None not in r[2:] and r[3] > 1 and -76 < r[2] < -73 and r[5] > 1 and -76 < r[4] < -73
    blocks = defaultdict(list)
    for r in rows:
        if usable(r):
            blocks[r[1]].append(r)
    expected = []
    for r in rows:
        own = blocks.get(r[1], [])
        at = r[4:] if usable(r) else tuple(statistics.median(o[i] for o in own) for i in (4, 5)) if own else (None, None)
        expected.append((*r[:2], *at, "given" if usable(r) else "block" if own else None, len(own)))
    assert sorted(map(str, map(tuple, incidents.incident_locations(spark, folder).collect()))) == sorted(map(str, expected))


def test_positions_are_recovered_from_one_read_and_shuffle_of_the_incidents(spark, tmp_path):
    # Incidents made up for this test: no block, equal longitudes, repeated rows, and ids that come again or are missing.
    at = [(1, "A", -75.1, 40.1), (2, "A", -75.1, 40.3), (3, "A", -75.1, 40.2), (3, "A", -75.1, 40.2), (3, "A", -75.2, 40.2), (4, "A", None, 40.0),
          (5, None, -75.3, 40.4), (6, None, None, None), (7, "", -75.5, 40.5), (8, "", 0.0, 0.0), (None, "B", 0.0, 40.0), (None, "B", 0.0, 40.0)]
    rows = spark.createDataFrame(at, "objectid long, location_block string, lng double, lat double").withColumns({"point_x": F.col("lng"), "point_y": F.col("lat")})
    rows.write.parquet(str(tmp_path / "incidents.parquet"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = incidents.incident_locations(spark, str(tmp_path))
        plan = found._jdf.queryExecution().executedPlan().toString()
        got = Counter(map(tuple, found.collect()))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert got == Counter([
        (1, "A", -75.1, 40.1, "given", 4), (2, "A", -75.1, 40.3, "given", 4), (3, "A", -75.1, 40.2, "given", 4), (3, "A", -75.2, 40.2, "given", 4),
        (4, "A", -75.1, 40.2, "block", 4), (5, None, -75.3, 40.4, "given", 0), (6, None, None, None, None, 0),
        (7, "", -75.5, 40.5, "given", 1), (8, "", -75.5, 40.5, "block", 1), (None, "B", None, None, None, 0)])
    assert plan.count("FileScan") == 1


def test_visitors_match_single_trips(spark, folder):
    t = Tables(spark, folder)
    hour = F.regexp_extract("end_time", r" (\d+):", 1).cast("int")
    trips = t.bike_trips.where((F.trim("end_time") != "") & ((hour >= 21) | (hour < 4))).withColumn("trip", F.monotonically_increasing_id())
    trips = spark.createDataFrame(trips.collect(), trips.schema)
    ends = incidents.corridor_matches(incidents.with_feet(trips, "end_lon", "end_lat"), t.corridors, how="inner").collect()
    starts = incidents.with_feet(trips, "start_lon", "start_lat").withColumn("p", F.when(F.col("x_ft").isNotNull(), F.struct(F.col("x_ft").alias("x"), F.col("y_ft").alias("y"))))
    districts = t.districts.select("district", project_polygon(repair_polygon_sql("geometry")).alias("geometry"))
    origin, start = defaultdict(list), {}
    for r in point_in_polygon_join(starts, districts, point="p", polygon_columns=["district"]).collect():
        origin[r.trip].append(r.poly_district)
        start[r.trip] = r.p
    visits, miles, origins = Counter(), defaultdict(list), defaultdict(Counter)
    for r in ends:
        visits[r.corridor_objectid] += 1
        origins[r.corridor_objectid].update(origin[r.trip])
        if start[r.trip]:
            miles[r.corridor_objectid].append(math.dist((r.x_ft, r.y_ft), start[r.trip]) / 5280)
    rows = incidents.corridor_visitors(spark, folder).collect()
    assert len(rows) == t.corridors.count() and sum(visits.values()) > 0
    for r in rows:
        far, own = miles[r.objectid], origins[r.objectid]
        assert r.visits == visits[r.objectid] and close(r.mean_miles, sum(far) / len(far) if far else None)
        assert close(r.pct_of_average, 100 * r.visits * len(rows) / sum(visits.values()))
        assert [tuple(o) for o in r.origins] == sorted(own.items(), key=lambda o: (o[0] is None, o[0] or 0))


def test_figures_repeat_what_the_analyses_say(spark, folder):
    got = {r.figure: r.value for r in report.report_figures(spark, folder).collect()}
    assert tuple(got) == report.FIGURES
    overlap = zoning.assembly_amusement_overlap(spark, folder).collect()
    by_right = {r.objectid for r in zoning.license_zone_status(spark, folder).collect() if r.assembly_allowed == "By-Right"}
    areas = {r.assembly_allowed: r.sum_area for r in zoning.zone_area_share(spark, folder).collect()}
    night = sum(r.n for r in incidents.firearm_by_day_part(spark, folder).collect() if r.after_six == "6PM - 6AM")
    near = sum(r.near_license for r in incidents.near_venue_vs_citywide(spark, folder).collect())
    losses = [r.loss for r in tax.amusement_shortfall(spark, folder).collect() if str(r.date) >= "2020-03-01" and r.loss is not None]
    change = next(r.pct_change for r in tax.period_comparison(spark, folder).collect() if r.sector == "total")
    expected = (len(overlap), sum(bool(r.also_amusement) for r in overlap), len(by_right), 100 * len(by_right) / len(overlap),
                100 * areas.get("By-Right", 0) / sum(areas.values()), change, sum(losses) / 1e6, night, near, 100 * near / night)
    assert all(close(value, want) for value, want in zip(got.values(), expected)), (got, expected)
