"""Clusters, corridor profiles, licence phases and zoning changes, each worked out again row by row."""

import datetime as dt
import math
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from afterhours.operators.components import connected_components
from afterhours.operators.density import dense_groups
from afterhours.plans import bikes, incidents, ingest, tax, zoning
from afterhours.sources.tables import Tables


def clusters(points, radius, least):
    """Dense points by (x, y) with the lowest id of their group, by looking at all pairs."""
    near = lambda p, q: (p[1] - q[1]) ** 2 + (p[2] - q[2]) ** 2 <= radius ** 2
    dense = [p for p in points if sum(near(p, q) for q in points) >= least]
    group, left = {}, sorted(dense)
    while left:
        first, *left = left
        reached = [first]
        for p in reached:
            more = [q for q in left if near(p, q)]
            reached += more
            left = [q for q in left if not near(p, q)]
        for p in reached:
            group[p[1:]] = first[0]
    return group


@pytest.mark.parametrize("seed, spread, least", [(1, 12, 5), (2, 30, 3), (3, 6, 9)])
def test_dense_groups_match_all_pairs(spark, seed, spread, least):
    rng = random.Random(seed)
    points = [(i, rng.choice([0.0, 5.25]) if rng.random() < 0.1 else round(rng.random() * spread, 2), 2.5 * rng.randrange(spread) / 2)
              for i in range(400)]
    # A long chain, a busy address, and a point exactly one radius away.
    points += [(1000 + i, 100.0 + 0.9 * (i // 2), -7.0) for i in range(120)] + [(2000 + i, -50.0, -50.0) for i in range(60)] + [(3000, -49.0, -50.0)]
    rng.shuffle(points)
    df = spark.createDataFrame([*points, (-1, None, 1.0)], "objectid long, x_ft double, y_ft double")
    got = {(r.x_ft, r.y_ft): r.group for r in dense_groups(df, 1.0, least).collect()}
    assert got == clusters(points, 1.0, least)


def test_components_of_long_chains_and_stars(spark):
    rng = random.Random(4)
    chain = list(range(300))
    rng.shuffle(chain)
    links = list(zip(chain, chain[1:])) + [(1000, i) for i in range(1001, 1200)] + [(5000, 5000), (1, 1)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in rows} == {**{i: 0 for i in range(300)}, **{i: 1000 for i in range(1000, 1200)}, 5000: 5000}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def close(a, b):
    return a == b or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9))


def test_hot_spots_count_their_incidents(spark, folder):
    points = incidents.night_firearm_points(Tables(spark, folder).incidents).where("x_ft is not null").collect()
    groups = clusters([(r.objectid, r.x_ft, r.y_ft) for r in points], 200, 5)
    held = defaultdict(list)
    for r in points:
        if (r.x_ft, r.y_ft) in groups:
            held[groups[r.x_ft, r.y_ft]].append(r)
    rows = incidents.incident_hot_spots(spark, folder).collect()
    assert {r.hot_spot: r.n for r in rows} == {spot: len(own) for spot, own in held.items()} and rows
    for r in rows:
        own, dates = held[r.hot_spot], [p.dispatch_date for p in held[r.hot_spot] if p.dispatch_date]
        assert close(r.x_ft, sum(p.x_ft for p in own) / r.n) and close(r.y_ft, sum(p.y_ft for p in own) / r.n)
        assert (r.first_date, r.last_date) == (min(dates), max(dates))


def test_corridor_profile_adds_up_single_matches(spark, folder):
    t = Tables(spark, folder)
    layers = {
        "incidents": incidents.night_firearm_points(t.incidents),
        "venues": incidents.select_night_licenses(t.licenses).where("licensestatus = 'Active'"),
        "trips": incidents.with_feet(bikes.night_trips(t.bike_trips), "start_lon", "start_lat"),
    }
    counts = {name: Counter(r.corridor_objectid for r in incidents.corridor_matches(
        df.select("x_ft", "y_ft"), t.corridors, how="inner").collect()) for name, df in layers.items()}
    rows = incidents.corridor_profile(spark, folder).collect()
    assert len(rows) == t.corridors.count()
    for r in rows:
        assert (r.incidents, r.venues, r.trips) == tuple(counts[name][r.objectid] for name in ("incidents", "venues", "trips"))
        assert r.area_sqmi > 0 and close(r.incidents_per_sqmi, r.incidents / r.area_sqmi)
    assert sum(counts["incidents"].values()) and sum(counts["trips"].values())


def test_phases_match_a_count_of_all_pairs(spark, folder):
    t = Tables(spark, folder)
    dates = [r.d for r in t.incidents.select(F.try_to_date("dispatch_date", "yyyy-MM-dd").alias("d")).collect() if r.d]
    span = [min(dates) + dt.timedelta(i) for i in range((max(dates) - min(dates)).days + 1)]
    points = [r for r in incidents.night_firearm_points(t.incidents).collect() if r.x_ft is not None and r.dispatch_date]
    expected = {}

    def phase(day, venue):
        at = dt.datetime.combine(day, dt.time())
        return "Before" if at <= venue.initialissuedate else "During" if at < venue.expirationdate else "After"

    for v in incidents.select_night_licenses(t.licenses).collect():
        if v.x_ft is not None and v.initialissuedate and v.expirationdate and v.expirationdate > v.initialissuedate:
            n = Counter(phase(p.dispatch_date, v) for p in points if (p.x_ft - v.x_ft) ** 2 + (p.y_ft - v.y_ft) ** 2 <= 200 ** 2)
            days = Counter(phase(day, v) for day in span)
            for p in ("Before", "During", "After"):
                expected[v.objectid, p] = (v.legalname, n[p], days[p])
    rows = incidents.venue_incident_phases(spark, folder).collect()
    assert {(r.license_objectid, r.phase): (r.legalname, r.n, r.days) for r in rows} == expected and len(rows) == len(expected)
    assert all(close(r.per_year, 365 * r.n / r.days if r.days else None) for r in rows)


def test_expansion_counts_each_licence_once_per_code(spark, folder):
    areas, of_code = defaultdict(float), Counter()
    for r in zoning.zone_polygon_areas(spark, folder).collect():
        areas[r.long_code] += r.area_sqft
        of_code[r.long_code] += 1
    classes = {r.long_code: r.assembly_allowed for r in zoning.zone_classify(spark, folder).collect()}
    codes = defaultdict(set)
    for r in zoning.license_zone_status(spark, folder, matched_only=True).collect():
        codes[r.objectid].add(r.long_code)
    by_right = {c for c, k in classes.items() if k == "By-Right"}
    added = Counter(c for own in codes.values() if not own & by_right for c in own)
    rows = zoning.by_right_expansion(spark, folder).collect()
    assert {r.long_code: (r.assembly_allowed, r.parcels, r.licenses) for r in rows} == {
        c: (k, of_code[c], added[c]) for c, k in classes.items() if c is not None and c not in by_right}
    for r in rows:
        assert close(r.area_sqft, areas[r.long_code])
        assert close(r.parcels_pct, 100 * r.parcels / sum(of_code[c] for c in by_right))
        assert close(r.area_pct, 100 * areas[r.long_code] / sum(areas[c] for c in by_right))


def test_overlap_matches_holders_by_name(spark, folder):
    holder = lambda r: " ".join(r.legalname.lower().replace("\t", " ").replace("\n", " ").split(" ")).strip() if r.legalname else None
    plain = lambda r: " ".join(w for w in (holder(r) or "").split(" ") if w) or None
    active = [r for r in Tables(spark, folder).licenses.collect() if r.licensestatus == "Active"]
    held = Counter(plain(r) for r in active if r.licensetype == "Amusement")
    expected = sorted((r.objectid, r.legalname, held[plain(r)] if plain(r) else None, held[plain(r)] > 0 if plain(r) else None)
                      for r in active if r.licensetype == "Special Assembly Occupancy")
    assert sorted(tuple(r) for r in zoning.assembly_amusement_overlap(spark, folder).collect()) == expected


def test_overlap_of_names_in_other_case_and_spacing(spark, tmp_path):
    # Licences made up for this test.
    names = [("Special Assembly Occupancy", " Blue  Door\tLLC"), ("Special Assembly Occupancy", "Blue Door L.L.C."), ("Special Assembly Occupancy", None),
             ("Special Assembly Occupancy", " \n"), ("Amusement", "BLUE DOOR llc "), ("Amusement", "blue door\nLLC"), ("Amusement", None), ("Amusement", " ")]
    rows = [(i, kind, "Active", name) for i, (kind, name) in enumerate(names)]
    spark.createDataFrame(rows, "objectid long, licensetype string, licensestatus string, legalname string").write.parquet(f"{tmp_path}/licenses.parquet")
    got = {r.objectid: (r.amusement_licenses, r.also_amusement) for r in zoning.assembly_amusement_overlap(spark, str(tmp_path)).collect()}
    assert got == {0: (2, True), 1: (0, False), 2: (None, None), 3: (None, None)}


def test_period_change_adds_up_to_its_slices(spark, folder, tmp_path):
    slices = (("2019-06-01", "2021-06-01"), ("2021-01-01", "2021-12-31"))
    rows = {tuple(r) for r in Tables(spark, folder).incidents.collect()}
    counts = [Counter((r[2], r[6].strip(" ")) for r in rows if dt.datetime.fromisoformat(lo) <= r[7] < dt.datetime.fromisoformat(hi)) for lo, hi in slices]
    expected = {key: (counts[0][key], counts[1][key]) for key in counts[0] | counts[1]}
    for _ in range(2):
        got = ingest.incident_period_change(spark, folder, *slices, out_dir=str(tmp_path)).collect()
        assert {(r.dc_dist, r.offence): (r.n_before, r.n_after) for r in got} == expected
    assert all(r.change == r.n_after - r.n_before and close(r.pct_change, 100 * r.change / r.n_before if r.n_before else None) for r in got)
    assert len([f for f in os.listdir(tmp_path) if f.startswith("run-")]) == 1


def test_recovery_is_the_last_unbroken_run(spark, folder):
    losses = defaultdict(list)
    for r in tax.wage_shortfall(spark, folder).collect():
        losses["wage", r.sector].append((str(r.date)[:10], r.loss))
    for r in tax.amusement_shortfall(spark, folder).collect():
        losses["amusement", "amusement"].append((str(r.date)[:10], r.loss))
    expected = {}
    for key, rows in losses.items():
        rows = sorted((d, v) for d, v in rows if v is not None and d >= "2020-03-01")
        good = [d for d, v in rows if v >= 0]
        since = None
        for d, v in reversed(rows):
            if v < 0:
                break
            since = d
        if rows:
            expected[key] = (len(rows), len(good), good[0] if good else None, since)
    text = lambda d: None if d is None else str(d)
    got = {(r.tax, r.series): (r.periods, r.recovered, text(r.first_recovered), text(r.recovered_since)) for r in tax.recovery_timeline(spark, folder).collect()}
    assert got == expected


def test_sector_columns_may_hold_dots(spark, tmp_path):
    # Receipts made up for this test.
    rows = [(dt.date(2019, 5, 1), 2e6, 5e6), (dt.date(2020, 5, 1), 1e6, 4e6)]
    spark.createDataFrame(rows, "date date, `Arts.etc` double, total double").write.parquet(f"{tmp_path}/wage_wide.parquet")
    assert {(r.sector, r.millions) for r in tax.wide_tax_series(spark, str(tmp_path)).collect()} == {("Arts.etc", 2.0), ("Arts.etc", 1.0)}
    assert {r.sector: r.pct_change for r in tax.period_comparison(spark, str(tmp_path)).collect()} == {"Arts.etc": -50.0, "total": -20.0}
    assert {r["Arts.etc"] for r in tax.wide_tax_by_year(spark, str(tmp_path)).collect()} == {2.0, 1.0}


def test_fit_statistics_leave_out_a_tax_without_earlier_years(spark, data_root, tmp_path):
    t = Tables(spark, os.path.join(data_root, "sf0.1"))
    t.wage_tax.write.parquet(f"{tmp_path}/wage_tax.parquet")
    t.tax_collections.where("date >= '2020-01-01'").write.parquet(f"{tmp_path}/tax_collections.parquet")
    assert [r.model for r in tax.trend_fit_statistics(spark, str(tmp_path)).collect()] == ["wage"]
