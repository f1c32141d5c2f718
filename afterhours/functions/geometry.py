"""Geometry as Spark columns.

Points are ``struct<x double, y double>``; polygons are
``struct<kind string, parts array<array<array<point>>>>`` nested as parts, rings
and vertices, where ring 0 of a part is its shell and later rings are holes.
Every function here returns a native Spark expression (arithmetic and array
higher-order functions), so geometry work stays inside the JVM and is
distributed with the rows that carry it.

Polygon functions take a SQL expression naming the geometry (a column name
such as ``"geometry"``, or the text returned by another ``*_sql`` builder) and
are written as Spark SQL text: one parse instead of hundreds of small
expression-building calls, and lambda variables bind each intermediate value
once.  The ``*_sql`` builders nest, e.g.
``polygon_area(project_polygon_sql(repair_polygon_sql("geometry")))``.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------------------
# Projection: Lambert conformal conic with two standard parallels (ellipsoid)
# ---------------------------------------------------------------------------

US_SURVEY_FOOT_M = 1200.0 / 3937.0


@dataclass(frozen=True)
class LambertConic:
    """Constants of a two-parallel Lambert conformal conic projection.

    Built from the projection's defining parameters with the ellipsoidal
    formulas of Snyder, *Map Projections: A Working Manual* (USGS 1987), ch. 15.
    Output units are those of ``semi_major`` and ``false_easting``.
    """

    e: float
    n: float
    a_f: float
    rho0: float
    lon0: float
    false_easting: float
    false_northing: float

    @classmethod
    def from_parameters(cls, semi_major: float, inv_flattening: float, lat1: float, lat2: float,
                        lat0: float, lon0: float, false_easting: float, false_northing: float = 0.0):
        f = 1.0 / inv_flattening
        e = math.sqrt(2 * f - f * f)

        def m(phi):
            return math.cos(phi) / math.sqrt(1 - (e * math.sin(phi)) ** 2)

        def t(phi):
            es = e * math.sin(phi)
            return math.tan(math.pi / 4 - phi / 2) / ((1 - es) / (1 + es)) ** (e / 2)

        p1, p2, p0 = (math.radians(v) for v in (lat1, lat2, lat0))
        n = (math.log(m(p1)) - math.log(m(p2))) / (math.log(t(p1)) - math.log(t(p2)))
        big_f = m(p1) / (n * t(p1) ** n)
        a_f = semi_major * big_f
        return cls(e, n, a_f, a_f * t(p0) ** n, math.radians(lon0), false_easting, false_northing)

    def forward_sql(self, lon: str, lat: str) -> tuple[str, str]:
        """The projection as Spark SQL text over two SQL expressions (degrees)."""
        phi = f"radians({lat})"
        es = f"({self.e!r}D * sin({phi}))"
        t = f"(tan({math.pi / 4!r}D - {phi} / 2) / pow((1D - {es}) / (1D + {es}), {self.e / 2!r}D))"
        rho = f"({self.a_f!r}D * pow({t}, {self.n!r}D))"
        theta = f"({self.n!r}D * (radians({lon}) - ({self.lon0!r}D)))"
        x = f"({self.false_easting!r}D + {rho} * sin({theta}))"
        y = f"({self.false_northing + self.rho0!r}D - {rho} * cos({theta}))"
        return x, y

    def forward(self, lon, lat) -> tuple[Column, Column]:
        """Project longitude and latitude columns (degrees) to (x, y) columns."""
        phi = F.radians(_col(lat))
        lam = F.radians(_col(lon))
        es = F.lit(self.e) * F.sin(phi)
        t = F.tan(F.lit(math.pi / 4) - phi / 2) / F.pow((F.lit(1.0) - es) / (F.lit(1.0) + es), F.lit(self.e / 2))
        rho = F.lit(self.a_f) * F.pow(t, F.lit(self.n))
        theta = F.lit(self.n) * (lam - F.lit(self.lon0))
        x = F.lit(self.false_easting) + rho * F.sin(theta)
        y = F.lit(self.false_northing + self.rho0) - rho * F.cos(theta)
        return x, y


# Pennsylvania State Plane South, US survey feet (NAD83; GRS80 ellipsoid).
# Defining parameters: standard parallels 40 deg 58' and 39 deg 56' N, origin
# 39 deg 20' N 77 deg 45' W, false easting 600 000 m.
PA_SOUTH_FEET = LambertConic.from_parameters(
    semi_major=6378137.0 / US_SURVEY_FOOT_M,
    inv_flattening=298.257222101,
    lat1=40 + 58 / 60,
    lat2=39 + 56 / 60,
    lat0=39 + 20 / 60,
    lon0=-(77 + 45 / 60),
    false_easting=600000.0 / US_SURVEY_FOOT_M,
)


def project_point(lon, lat, proj: LambertConic = PA_SOUTH_FEET) -> Column:
    """Point struct ``(x, y)`` in the projection; NULL when either input is NULL."""
    x, y = proj.forward(lon, lat)
    lon, lat = _col(lon), _col(lat)
    return F.when(lon.isNotNull() & lat.isNotNull(), F.struct(x.alias("x"), y.alias("y")))


_names = itertools.count()


def _fresh(stem: str) -> str:
    """A lambda variable name no other expression uses, so nested texts never capture each other."""
    return f"{stem}_{next(_names)}"


def _let(value: str, body) -> str:
    """Bind ``value`` to a fresh lambda variable and evaluate ``body(variable)`` once per row."""
    v = _fresh("v")
    return f"try_element_at(transform(array({value}), {v} -> {body(v)}), 1)"


def _edges(ring: str, body) -> str:
    """``zip_with`` over the edges (vertex i, vertex i+1) of a ring: ``body(a, b)`` per edge."""
    a, b = _fresh("a"), _fresh("b")
    n = f"greatest(size({ring}) - 1, 0)"
    return f"zip_with(slice({ring}, 1, {n}), slice({ring}, 2, {n}), ({a}, {b}) -> {body(a, b)})"


def _sum(array_text: str, zero: str = "0D") -> str:
    acc, v = _fresh("acc"), _fresh("x")
    return f"aggregate({array_text}, {zero}, ({acc}, {v}) -> {acc} + {v})"


# ---------------------------------------------------------------------------
# Builders of SQL text
# ---------------------------------------------------------------------------


def project_polygon_sql(geom: str, proj: LambertConic = PA_SOUTH_FEET) -> str:
    def body(g):
        part, ring, p = _fresh("part"), _fresh("ring"), _fresh("p")
        x, y = proj.forward_sql(f"{p}.x", f"{p}.y")
        parts = (f"transform({g}.parts, {part} -> transform({part}, {ring} -> "
                 f"transform({ring}, {p} -> named_struct('x', {x}, 'y', {y}))))")
        return f"CASE WHEN {g} IS NULL THEN NULL ELSE named_struct('kind', {g}.kind, 'parts', {parts}) END"

    return _let(geom, body)


def _ring_ok(ring: str) -> str:
    return f"size(array_distinct({ring})) >= 3"


def _repair_ring(ring: str) -> str:
    p, i = _fresh("p"), _fresh("i")
    deduped = f"filter({ring}, ({p}, {i}) -> {i} = 0 OR {p} != try_element_at({ring}, {i}))"

    def close(d):
        return (f"CASE WHEN size({d}) > 0 AND try_element_at({d}, -1) != try_element_at({d}, 1) "
                f"THEN concat({d}, array(try_element_at({d}, 1))) ELSE {d} END")

    return _let(deduped, close)


def repair_polygon_sql(geom: str) -> str:
    def body(g):
        part, ring, r, q = _fresh("part"), _fresh("ring"), _fresh("r"), _fresh("q")
        fixed = f"transform({g}.parts, {part} -> transform({part}, {ring} -> {_repair_ring(ring)}))"
        kept = (f"filter(transform({fixed}, {q} -> CASE WHEN size({q}) > 0 AND "
                f"{_ring_ok(f'try_element_at({q}, 1)')} THEN filter({q}, {r} -> {_ring_ok(r)}) END), "
                f"{q} -> {q} IS NOT NULL)")
        return f"CASE WHEN {g} IS NULL THEN NULL ELSE named_struct('kind', {g}.kind, 'parts', {kept}) END"

    return _let(geom, body)


def _origin_struct(g: str) -> str:
    first = f"try_element_at(try_element_at(try_element_at({g}.parts, 1), 1), 1)"
    return f"named_struct('x', {first}.x, 'y', {first}.y)"


def _signed_area2(ring: str, o: str) -> str:
    """Twice the shoelace signed area of a closed ring, relative to origin ``o``."""
    return _sum(_edges(ring, lambda a, b: (
        f"(({a}.x - {o}.x) * ({b}.y - {o}.y) - ({b}.x - {o}.x) * ({a}.y - {o}.y))")))


def polygon_area_sql(geom: str) -> str:
    def body(g):
        def with_origin(o):
            part, acc, h, r = _fresh("part"), _fresh("acc"), _fresh("h"), _fresh("r")
            holes = (f"aggregate(slice({part}, 2, greatest(size({part}) - 1, 0)), 0D, "
                     f"({h}, {r}) -> {h} + abs({_signed_area2(r, o)}) / 2)")
            shell = f"abs({_signed_area2(f'try_element_at({part}, 1)', o)}) / 2"
            return (f"CASE WHEN size({g}.parts) > 0 THEN aggregate({g}.parts, 0D, "
                    f"({acc}, {part}) -> {acc} + {shell} - {holes}) END")

        return _let(_origin_struct(g), with_origin)

    return f"coalesce({_let(geom, body)}, 0D)"


def polygon_centroid_sql(geom: str) -> str:
    def body(g):
        def with_origin(o):
            part, ring, i, m, acc = _fresh("part"), _fresh("ring"), _fresh("i"), _fresh("m"), _fresh("acc")

            def cross(a, b):
                return f"(({a}.x - {o}.x) * ({b}.y - {o}.y) - ({b}.x - {o}.x) * ({a}.y - {o}.y))"

            rings = (f"flatten(transform({g}.parts, {part} -> transform({part}, ({ring}, {i}) -> "
                     f"named_struct('sign', CASE WHEN {i} = 0 THEN 1D ELSE -1D END, 'ring', {ring}))))")
            r = _fresh("r")
            moments = (
                f"transform({rings}, {r} -> named_struct('sign', {r}.sign, "
                f"'a2', {_sum(_edges(f'{r}.ring', cross))}, "
                f"'mx', {_sum(_edges(f'{r}.ring', lambda a, b: f'(({a}.x - {o}.x) + ({b}.x - {o}.x)) * {cross(a, b)}'))}, "
                f"'my', {_sum(_edges(f'{r}.ring', lambda a, b: f'(({a}.y - {o}.y) + ({b}.y - {o}.y)) * {cross(a, b)}'))}))"
            )

            def totals(ms):
                def agg(expr):
                    return f"aggregate({ms}, 0D, ({acc}, {m}) -> {acc} + {expr})"

                return (f"named_struct('w', {agg(f'{m}.sign * abs({m}.a2) / 2')}, "
                        f"'mx', {agg(f'{m}.sign * {m}.mx * signum({m}.a2) / 6')}, "
                        f"'my', {agg(f'{m}.sign * {m}.my * signum({m}.a2) / 6')})")

            def result(t):
                return (f"CASE WHEN {t}.w != 0 THEN named_struct('x', {t}.mx / {t}.w + {o}.x, "
                        f"'y', {t}.my / {t}.w + {o}.y) END")

            return _let(_let(moments, totals), result)

        return _let(_origin_struct(g), with_origin)

    return _let(geom, body)


def polygon_bbox_sql(geom: str) -> str:
    def body(vs):
        p = _fresh("p")
        xs, ys = f"transform({vs}, {p} -> {p}.x)", f"transform({vs}, {p} -> {p}.y)"
        return (f"CASE WHEN size({vs}) > 0 THEN named_struct('xmin', array_min({xs}), 'ymin', array_min({ys}), "
                f"'xmax', array_max({xs}), 'ymax', array_max({ys})) END")

    return _let(f"flatten(flatten(({geom}).parts))", body)


def covers_point_sql(geom: str, point: str) -> str:
    """Contains-or-touches test as SQL text (see :func:`covers_point`)."""
    def body(g):
        def with_point(pt):
            part, ring, acc, e = _fresh("part"), _fresh("ring"), _fresh("acc"), _fresh("e")

            def cross(a, b):
                return f"(({b}.x - {a}.x) * ({pt}.y - {a}.y) - ({pt}.x - {a}.x) * ({b}.y - {a}.y))"

            def crossing(a, b):
                straddles = f"(({a}.y > {pt}.y) != ({b}.y > {pt}.y))"
                right = f"(CASE WHEN {b}.y > {a}.y THEN {cross(a, b)} > 0 ELSE {cross(a, b)} < 0 END)"
                return f"CASE WHEN {straddles} AND {right} THEN 1 ELSE 0 END"

            def on_segment(a, b):
                return (f"({cross(a, b)} = 0 AND {pt}.x >= least({a}.x, {b}.x) AND {pt}.x <= greatest({a}.x, {b}.x)"
                        f" AND {pt}.y >= least({a}.y, {b}.y) AND {pt}.y <= greatest({a}.y, {b}.y))")

            crossings = f"aggregate({part}, 0, ({acc}, {ring}) -> {acc} + {_sum(_edges(ring, crossing), '0')})"
            touches = f"exists({part}, {ring} -> exists({_edges(ring, on_segment)}, {e} -> {e}))"
            return f"exists({g}.parts, {part} -> pmod({crossings}, 2) = 1 OR {touches})"

        return _let(point, with_point)

    return f"coalesce({_let(geom, body)}, false)"


def polygon_edges_sql(geom: str) -> str:
    """All edges of each part (``array<array<struct<ax, ay, bx, by>>>``), to test many points against."""
    part, ring = _fresh("part"), _fresh("ring")
    edges = _edges(ring, lambda a, b: f"named_struct('ax', {a}.x, 'ay', {a}.y, 'bx', {b}.x, 'by', {b}.y)")
    return f"transform(({geom}).parts, {part} -> flatten(transform({part}, {ring} -> {edges})))"


def edges_cover_point_sql(edges: str, point: str) -> str:
    """:func:`covers_point_sql` for a polygon given by its edges."""
    def body(pt):
        part, e = _fresh("part"), _fresh("e")
        cross = f"(({e}.bx - {e}.ax) * ({pt}.y - {e}.ay) - ({pt}.x - {e}.ax) * ({e}.by - {e}.ay))"
        crossed = (f"({e}.ay > {pt}.y) != ({e}.by > {pt}.y) AND "
                   f"(CASE WHEN {e}.by > {e}.ay THEN {cross} > 0 ELSE {cross} < 0 END)")
        touched = (f"{pt}.y BETWEEN least({e}.ay, {e}.by) AND greatest({e}.ay, {e}.by) AND "
                   f"{pt}.x BETWEEN least({e}.ax, {e}.bx) AND greatest({e}.ax, {e}.bx) AND {cross} = 0")
        return (f"exists({edges}, {part} -> size(filter({part}, {e} -> {crossed})) % 2 = 1"
                f" OR exists({part}, {e} -> {touched}))")

    return f"coalesce({_let(point, body)}, false)"


# ---------------------------------------------------------------------------
# Column functions
# ---------------------------------------------------------------------------


def project_polygon(geom: str, proj: LambertConic = PA_SOUTH_FEET) -> Column:
    """Project every vertex of a polygon; keeps ``kind``.  NULL stays NULL."""
    return F.expr(project_polygon_sql(geom, proj))


def repair_polygon(geom: str) -> Column:
    """Close rings, drop consecutive repeated vertices and rings with under three distinct vertices.

    A part whose shell is dropped is dropped.  Self-crossing rings are kept and
    read by the even-odd rule.  NULL stays NULL.
    """
    return F.expr(repair_polygon_sql(geom))


def polygon_area(geom: str) -> Column:
    """Planar area: per part, |shell| minus |holes|; parts added.  NULL or empty gives 0.

    Coordinates are taken relative to the first vertex so large projected
    coordinates do not lose precision in the shoelace sums.
    """
    return F.expr(polygon_area_sql(geom))


def polygon_centroid(geom: str) -> Column:
    """Area-weighted centroid ``struct<x, y>`` with holes subtracted and parts weighted by area."""
    return F.expr(polygon_centroid_sql(geom))


def polygon_bbox(geom: str) -> Column:
    """``struct<xmin, ymin, xmax, ymax>`` over all vertices; NULL for NULL or empty geometry."""
    return F.expr(polygon_bbox_sql(geom))


def covers_point(geom: str, point: str) -> Column:
    """True when the polygon contains or touches the point (boundaries match, holes do not).

    A part holds the point when a ray from it crosses the part's rings (shell
    and holes together) an odd number of times, tested without division; a
    point on any ring edge always matches.  NULL geometry or point gives false.
    """
    return F.expr(covers_point_sql(geom, point))


def repaired_flag(geom: str, repaired: str) -> Column:
    """True when repair changed a non-NULL geometry (both arguments are column names)."""
    g, r = F.col(geom), F.col(repaired)
    return F.when(g.isNull(), F.lit(False)).otherwise(~(g["parts"] == r["parts"]))
