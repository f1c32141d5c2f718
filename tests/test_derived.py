"""Queries without a SQL statement, checked against independent recomputation."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from afterhours.plans import incidents, reference_sql as R, tax, zoning

from .compare import duckdb_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    d = os.path.join(data_root, request.param)
    if not os.path.isdir(d):
        pytest.skip("no odd tables")
    return d


def _scored(spark, data_dir):
    return tax.wage_scored(spark, data_dir).toPandas()


def _strict_sum(s):
    return s.sum() if s.notna().all() else None


def test_wage_outputs_follow_from_scored_rows(spark, data_dir):
    sc = _scored(spark, data_dir)
    g = sc[sc.year >= 2020].groupby(["date", "sector"])
    exp = {k: (_strict_sum(v.total), v.pred.sum()) for k, v in g}
    got = {(r.date, r.sector): r for r in tax.wage_shortfall_pct(spark, data_dir).collect()}
    assert set(got) == set(exp)
    for k, (actual, trend) in exp.items():
        r = got[k]
        assert r.trend == pytest.approx(trend, rel=1e-9)
        if actual is None:
            assert r.actual is None and r.pct_diff is None
        else:
            assert r.actual == pytest.approx(actual, rel=1e-9)
            assert r.pct_diff == pytest.approx(100 * (actual - trend) / trend, rel=1e-7)
    losses = {}
    for (date, sector), v in sc.groupby(["date", "sector"]):
        y, m = int(date[:4]), int(date[5:7])
        if (y == 2020 and m >= 3) or y > 2020:
            a = _strict_sum(v.total)
            losses.setdefault(sector, []).append(None if a is None else a - v.pred.sum())
    total = {r.sector: r.loss_millions for r in tax.wage_total_loss(spark, data_dir).collect()}
    assert set(total) == set(losses)
    for sector, ls in losses.items():
        expected = None if any(x is None for x in ls) else round(sum(ls) / 1e6, 2)
        assert total[sector] == (pytest.approx(expected, abs=0.0051) if expected is not None else None)


def test_wage_vs_trend_long_form(spark, data_dir):
    sc = _scored(spark, data_dir)
    got = tax.wage_vs_trend(spark, data_dir).toPandas()
    assert set(got.variable) == {"Actual", "Pre.Pandemic.Trend"}
    assert len(got) == 2 * sc[sc.year >= 2018].groupby(["date", "sector"]).ngroups
    trend = got[got.variable == "Pre.Pandemic.Trend"].set_index(["date", "sector"]).value
    exp = sc[sc.year >= 2018].groupby(["date", "sector"]).pred.sum()
    np.testing.assert_allclose(trend.sort_index().values, exp.sort_index().values, rtol=1e-9)


def test_amusement_model_matches_numpy(spark, data_dir):
    prep = tax.amusement_prepare(spark, data_dir).toPandas()
    train = prep[(prep.year < 2020) & prep.total.notna()]
    months = sorted(train.month.unique())
    x = np.column_stack([np.ones(len(train))] + [(train.month == m).values for m in months[1:]]
                        + [train.year.values]).astype(float)
    beta, *_ = np.linalg.lstsq(x, train.total.values, rcond=None)
    est = {r.term: r.estimate for r in tax.amusement_trend_model(spark, data_dir).collect()}
    names = ["(Intercept)"] + [f"month={m}" for m in months[1:]] + ["year"]
    for n, b in zip(names, beta):
        assert est[n] == pytest.approx(b, rel=1e-6, abs=1e-2)
    one = tax.amusement_total_loss(spark, data_dir).collect()
    assert len(one) == 1


def test_corridor_layer_matrix_and_series_agree_with_counts(spark, data_dir):
    cols, rows = duckdb_rows(data_dir, R.CORRIDOR_YEAR_COUNTS)
    counts = pd.DataFrame(rows, columns=cols)
    corr = spark.read.parquet(os.path.join(data_dir, "corridors.parquet")).select("objectid", "name").toPandas()
    layer = incidents.corridor_year_layer(spark, data_dir).drop("geometry").toPandas()
    exp_layer = corr.merge(counts, on="name")
    assert len(layer) == len(exp_layer)
    assert sorted(layer.n.tolist()) == sorted(exp_layer.n.tolist())
    matrix = incidents.corridor_year_matrix(spark, data_dir).drop("geometry").toPandas()
    _, mrows = duckdb_rows(data_dir, R.CORRIDOR_YEAR_MATRIX_COUNTS)
    assert sorted(tuple(r) for r in matrix.itertuples(index=False)) == sorted(tuple(r) for r in mrows)
    series = {r.name: [(s.year, s.n) for s in r.series]
              for r in incidents.corridor_series_nested(spark, data_dir).collect()}
    kept = counts[counts.year.notna()]
    for name, grp in kept.groupby("name"):
        assert series[name] == sorted((int(y), int(n)) for y, n in zip(grp.year, grp.n))


def _shoelace(ring):
    xs, ys = np.array([p[0] for p in ring]), np.array([p[1] for p in ring])
    return 0.5 * abs(np.dot(xs[:-1], ys[1:]) - np.dot(xs[1:], ys[:-1]))


def _lcc(lon, lat):
    # Independent numpy evaluation of the same published projection.
    a = 6378137.0 / (1200 / 3937)
    f = 1 / 298.257222101
    e = math.sqrt(2 * f - f * f)
    p1, p2, p0 = math.radians(40 + 58 / 60), math.radians(39 + 56 / 60), math.radians(39 + 20 / 60)
    lam0 = math.radians(-(77 + 45 / 60))

    def m(p):
        return math.cos(p) / math.sqrt(1 - (e * math.sin(p)) ** 2)

    def t(p):
        return math.tan(math.pi / 4 - p / 2) / ((1 - e * math.sin(p)) / (1 + e * math.sin(p))) ** (e / 2)

    n = (math.log(m(p1)) - math.log(m(p2))) / (math.log(t(p1)) - math.log(t(p2)))
    big_f = m(p1) / (n * t(p1) ** n)
    rho = a * big_f * t(math.radians(lat)) ** n
    rho0 = a * big_f * t(p0) ** n
    th = n * (math.radians(lon) - lam0)
    return 600000 / (1200 / 3937) + rho * math.sin(th), rho0 - rho * math.cos(th)


def test_zone_areas_against_numpy(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    zones = spark.read.parquet(os.path.join(d, "zones.parquet")).collect()
    got = {r.objectid: r.area_sqft for r in zoning.zone_polygon_areas(spark, d).collect()}
    for z in zones:
        if z.geometry is None:
            assert got[z.objectid] == 0.0
            continue
        total = 0.0
        for part in z.geometry.parts:
            rings = []
            for ring in part:
                pts = [(p.x, p.y) for p in ring]
                pts = [p for i, p in enumerate(pts) if i == 0 or p != pts[i - 1]]
                if pts and pts[-1] != pts[0]:
                    pts.append(pts[0])
                rings.append(pts if len(set(pts)) >= 3 else None)
            if not rings or rings[0] is None:
                continue
            feet = [[_lcc(x, y) for x, y in r] for r in rings if r is not None]
            total += _shoelace(feet[0]) - sum(_shoelace(r) for r in feet[1:])
        assert got[z.objectid] == pytest.approx(total, rel=1e-9, abs=1e-3)


def test_by_right_share_and_district_counts(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    _, status = duckdb_rows(d, R.LICENSE_ZONE_STATUS)
    assert len(status) == zoning.license_zone_status(spark, d).count()
    share = zoning.by_right_share_by_year(spark, d).collect()
    for r in share:
        assert 0 < r.n_licenses and r.pct == pytest.approx(100.0 * r.n_licenses / r.total_licenses)
    districts = zoning.license_districts(spark, d).collect()
    active = spark.read.parquet(os.path.join(d, "licenses.parquet")).where(
        "licensetype = 'Special Assembly Occupancy' and licensestatus = 'Active' and geometry is not null").count()
    assert sum(r.n for r in districts) >= active


def _repaired_parts(geometry):
    """Ring repair by hand: drop consecutive repeats, close, drop rings under three distinct vertices."""
    if geometry is None:
        return None
    parts = []
    for part in geometry["parts"]:
        rings = []
        for ring in part:
            pts = []
            for v in ring:
                p = (v["x"], v["y"])
                if not pts or pts[-1] != p:
                    pts.append(p)
            if pts and pts[0] != pts[-1]:
                pts.append(pts[0])
            rings.append(pts if len(set(pts)) >= 3 else None)
        if rings and rings[0] is not None:
            parts.append([r for r in rings if r is not None])
    return parts


def test_zoning_ingest_against_hand_repair(spark, data_dir, tmp_path):
    from afterhours.plans import ingest

    raw = pd.read_parquet(os.path.join(data_dir, "zones.parquet"))
    expected = {}
    for row in raw.itertuples(index=False):
        g = row.geometry
        parts = _repaired_parts(g)
        original = None if g is None else [[[(v["x"], v["y"]) for v in r] for r in p] for p in g["parts"]]
        expected[row.objectid] = (row.long_code, parts, g is not None and parts != original)
    got = ingest.zoning_ingest(spark, data_dir, out_dir=str(tmp_path / "zones")).collect()
    assert len(got) == len(raw)
    for r in got:
        code, parts, repaired = expected[r.objectid]
        assert r.long_code == code
        assert r.repaired == repaired, r.objectid
        if parts is None:
            assert r.geometry is None
        else:
            assert [[[(v.x, v.y) for v in ring] for ring in part] for part in r.geometry.parts] == parts


def _ring_moments(ring):
    """Signed area and first moments of a closed ring (shoelace)."""
    a = mx = my = 0.0
    for (x0, y0), (x1, y1) in zip(ring[:-1], ring[1:]):
        cross = x0 * y1 - x1 * y0
        a += cross / 2
        mx += (x0 + x1) * cross / 6
        my += (y0 + y1) * cross / 6
    return a, mx, my


def test_district_centroids_against_hand_moments(spark, data_dir):
    raw = pd.read_parquet(os.path.join(data_dir, "districts.parquet"))
    got = {r.district: r for r in zoning.district_centroids(spark, data_dir).collect()}
    assert len(got) == len(raw)
    for row in raw.itertuples(index=False):
        area = mx = my = 0.0
        for part in _repaired_parts(row.geometry):
            for i, ring in enumerate(part):
                a, x, y = _ring_moments(ring)
                # |shell| adds, |hole| subtracts, whatever the ring orientation.
                s = (1.0 if a >= 0 else -1.0) * (1.0 if i == 0 else -1.0)
                area += s * a
                mx += s * x
                my += s * y
        r = got[row.district]
        assert r.name == row.name
        assert r.cx == pytest.approx(mx / area, rel=1e-9)
        assert r.cy == pytest.approx(my / area, rel=1e-9)


def test_zone_area_share_against_hand_areas(spark, data_dir):
    raw = pd.read_parquet(os.path.join(data_dir, "zones.parquet"))
    by_right, special = {"CMX-4", "CMX-5", "CA-2", "ICMX"}, {"CMX-2", "CMX-2.5", "CMX-3", "IRMX"}
    sums = {}
    for row in raw.itertuples(index=False):
        if "Commercial" not in row.zoninggroup:
            continue
        cls = "By-Right" if row.long_code in by_right else (
            "Special Exception" if row.long_code in special else "Not Permitted")
        area = 0.0
        for part in _repaired_parts(row.geometry) or []:
            feet = [[_lcc(x, y) for x, y in ring] for ring in part]
            area += _shoelace(feet[0]) - sum(_shoelace(r) for r in feet[1:])
        sums[cls] = sums.get(cls, 0.0) + area
    total = sum(sums.values())
    got = {r.assembly_allowed: r for r in zoning.zone_area_share(spark, data_dir).collect()}
    assert set(got) == set(sums)
    for cls, area in sums.items():
        assert got[cls].sum_area == pytest.approx(area, rel=1e-9)
        assert got[cls].pct == pytest.approx(round(100 * area / total, 2), abs=1e-9)
