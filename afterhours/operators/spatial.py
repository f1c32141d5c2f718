"""Distributed spatial joins built from equi-joins on a square grid.

A bare spatial predicate in a join condition gives Spark no equi-join key, so
it plans a nested-loop join.  These operators give every row one or more grid
cells and join on the cell, then apply the exact test as the join residual:

* :func:`within_distance_join` gives each point the cell it lies in and each
  site every cell its radius box touches (cell side = twice the radius, so at
  most 2x2 cells), so every pair within the radius meets in exactly one cell
  and appears once.
* :func:`point_in_polygon_join` copies each polygon into the cells its
  bounding box covers and tests "contains or touches" exactly.  Polygons far
  larger than the rest use coarser grids, so none has more than a few copies.
* :func:`proximity_flag` answers "is any site within r?" with one existence
  join (an EXISTS subquery), so each point appears exactly once without a group-by.

Physical strategy.  The cell-side table (sites or polygon cells) is measured
first; when its estimated size is under a limit it is broadcast and the big
point table is never shuffled.  Otherwise both sides are shuffled on the
cell, and the points of every cell are spread over ``SALTS`` parts with the small
cell side copied to each, because one street address can hold a tenth of all
incidents.  The points are read once either way.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterhours.functions.geometry import edges_cover_point_sql, polygon_bbox, polygon_edges_sql
from afterhours.session import run_dir

# Parts that the points of one cell are spread over when both sides are shuffled.
SALTS = 16

_LX, _LY = "__cell_x", "__cell_y"
_RX, _RY = "__site_cell_x", "__site_cell_y"

# A polygon lies on the finest grid where it spans at most GRID_SPAN cells a side;
# each grid's cells are GRID_STEP times as wide as those of the next finer one.
GRID_SPAN, GRID_STEP = 4, 16
_LG, _RG = "__grid", "__site_grid"


def _broadcast_limit(spark, limit: int | None) -> int:
    if limit is not None:
        return limit
    return size_in_bytes(spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760"))


def size_in_bytes(text: str) -> int:
    """A size as Spark settings spell it: a number with an optional k, m, g, t or p, with or without a b."""
    number, unit = re.fullmatch(r"\s*(-?\d+)\s*([kmgtp]?)b?\s*", text.lower()).groups()
    return int(number) << 10 * " kmgtp".index(unit or " ")


ROW_OVERHEAD_BYTES = 64


def _row_bytes(df: DataFrame, edges: str | None = None) -> Column:
    """Approximate in-memory size of a row: fixed overhead, string lengths and polygon edges."""
    size = F.lit(ROW_OVERHEAD_BYTES)
    for f in df.schema.fields:
        if f.dataType.simpleString() == "string":
            size = size + F.coalesce(F.length(F.col(f.name)), F.lit(0))
        else:
            size = size + F.lit(8)
    if edges is not None:
        size = size + F.coalesce(F.size(F.flatten(edges)), F.lit(0)) * 32
    return size


def _measured_bytes(df: DataFrame, copies: Column) -> int:
    """One aggregate over the (small) cell side before it is exploded: total bytes after exploding."""
    row = df.agg(F.coalesce(F.sum(_row_bytes(df) * copies), F.lit(0)).alias("b")).first()
    return int(row["b"])


def cell_join(left: DataFrame, right: DataFrame, residual: Column, how: str,
              right_bytes: int, broadcast_limit_bytes: int | None = None, salts: int = SALTS) -> DataFrame:
    """Join ``left`` (cell columns ``__cell_x/y``) to ``right`` (``__site_cell_x/y``) on the cell.

    ``residual`` is the exact predicate.  ``how`` is any of inner, left,
    left_semi or left_anti.  ``right_bytes`` is the measured size of the
    right side; it is broadcast only when that is within the limit.  The cell
    columns are dropped from the result.
    """
    spark = left.sparkSession
    limit = _broadcast_limit(spark, broadcast_limit_bytes)
    on = (F.col(_LX) == F.col(_RX)) & (F.col(_LY) == F.col(_RY)) & residual
    if limit > 0 and right_bytes <= limit:
        out = left.join(F.broadcast(right), on, how)
    else:
        out = _salted_cell_join(left, right, residual, how, salts)
    return out.drop(_LX, _LY, _RX, _RY, "__salt", "__site_salt")


def _salted_cell_join(left: DataFrame, right: DataFrame, residual: Column, how: str, salts: int) -> DataFrame:
    salted_left, salted_right = _salted_sides(left, right, salts)
    on = (
        (F.col(_LX) == F.col(_RX)) & (F.col(_LY) == F.col(_RY))
        & (F.col("__salt") == F.col("__site_salt")) & residual
    )
    return salted_left.join(salted_right, on, how)


def _salted_sides(left: DataFrame, right: DataFrame, salts: int = SALTS) -> tuple[DataFrame, DataFrame]:
    """Spread the points of every cell over ``salts`` values and copy the cell-side rows to each.

    Points without a cell match nothing and get a salt of their own, so that they
    spread over all tasks.  The salt is a hash of the row itself, not of its
    position, so a task that is run again after a lost executor sends every row to
    the same salt as before.

    Spark estimates the cell side by its table, before the copies, and would broadcast
    many times what it takes for small; the merge hint keeps the join a shuffled one.
    """
    own = F.xxhash64(*[F.col(c) for c in left.columns])
    placed = F.col(_LX).isNotNull() & F.col(_LY).isNotNull()
    return (
        left.withColumn("__salt", F.when(placed, F.pmod(own, F.lit(salts))).otherwise(own)),
        right.withColumn("__site_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long")))).hint("merge"),
    )


def _cell(c: Column, size: float | Column) -> Column:
    return F.floor(c / (size if isinstance(size, Column) else F.lit(float(size)))).cast("long")


def _distance_sides(points: DataFrame, sites: DataFrame, radius: float, point_x: str, point_y: str,
                    site_x: str, site_y: str, site_columns: list[str], site_prefix: str):
    """Cell-keyed point and site sides of a distance join, the exact residual and the site-side size."""
    r = float(radius)
    sx, sy = "__site_x", "__site_y"
    placed_sites = (
        sites.where(F.col(site_x).isNotNull() & F.col(site_y).isNotNull())
        .select(
            *[F.col(c).alias(site_prefix + c) for c in site_columns],
            F.col(site_x).alias(sx), F.col(site_y).alias(sy),
        )
    )
    # Cells of side 2r: a site's box [x - r, x + r] x [y - r, y + r] touches at
    # most 2 x 2 of them (4 copies per site instead of the 9 of side-r cells), at
    # the price of about twice as many candidate pairs for the cheap exact test.
    size = 2.0 * r if r > 0 else 1.0
    lo_x, hi_x = _cell(F.col(sx) - F.lit(r), size), _cell(F.col(sx) + F.lit(r), size)
    lo_y, hi_y = _cell(F.col(sy) - F.lit(r), size), _cell(F.col(sy) + F.lit(r), size)
    right_bytes = _measured_bytes(placed_sites, (hi_x - lo_x + 1) * (hi_y - lo_y + 1))
    right = (
        placed_sites
        .withColumn(_RX, F.explode(F.sequence(lo_x, hi_x)))
        .withColumn(_RY, F.explode(F.sequence(lo_y, hi_y)))
    )
    left = points.withColumn(_LX, _cell(F.col(point_x), size)).withColumn(_LY, _cell(F.col(point_y), size))
    dx = F.col(point_x) - F.col(sx)
    dy = F.col(point_y) - F.col(sy)
    residual = (dx * dx + dy * dy) <= F.lit(r * r)
    return left, right, residual, right_bytes


def within_distance_join(points: DataFrame, sites: DataFrame, radius: float, how: str = "left",
                         point_x: str = "x_ft", point_y: str = "y_ft",
                         site_x: str = "x_ft", site_y: str = "y_ft",
                         site_columns: list[str] | None = None, site_prefix: str = "site_",
                         distance_col: str | None = "distance_ft",
                         condition: Column | None = None,
                         broadcast_limit_bytes: int | None = None, salts: int = SALTS) -> DataFrame:
    """Pair each point with every site at planar distance <= ``radius`` (inclusive).

    Site columns are carried with ``site_prefix``.  For ``how='left'`` a point
    with no site keeps one row with NULL site fields; points with a NULL
    coordinate never match.  ``left_semi`` / ``left_anti`` return point rows only.
    ``condition`` is an extra pair predicate (it may use point columns and the
    prefixed site columns); pairs failing it are not pairs.  Where no cell can hold
    very many points, fewer ``salts`` spare copies of the sites.
    """
    site_columns = site_columns if site_columns is not None else list(sites.columns)
    left, right, residual, right_bytes = _distance_sides(
        points, sites, radius, point_x, point_y, site_x, site_y, site_columns, site_prefix)
    if condition is not None:
        residual = residual & condition
    out = cell_join(left, right, residual, how, right_bytes, broadcast_limit_bytes, salts)
    if how in ("left_semi", "left_anti"):
        return out
    sx, sy = "__site_x", "__site_y"
    if distance_col:
        out = out.withColumn(
            distance_col,
            F.when(F.col(sx).isNotNull(), F.sqrt(
                (F.col(point_x) - F.col(sx)) ** 2 + (F.col(point_y) - F.col(sy)) ** 2)),
        )
    return out.drop(sx, sy)


def proximity_flag(points: DataFrame, sites: DataFrame, radius: float, flag: str = "near",
                   point_x: str = "x_ft", point_y: str = "y_ft", site_x: str = "x_ft", site_y: str = "y_ft",
                   broadcast_limit_bytes: int | None = None) -> DataFrame:
    """Each point once, with ``flag`` true when any site lies within ``radius``.

    Points with a NULL coordinate are never near.  The sites, keyed by the
    cells their radius boxes touch, form an EXISTS subquery correlated with
    the point's cell and the exact distance test; Spark plans it as one
    existence join (hash or sort-merge on the cell) that emits every point row
    once with the flag, so there is no group-by, no deduplication and a single
    pass over the points.  The site side is broadcast only under the measured
    size limit; otherwise both sides are shuffled on the salted cell.
    """
    left, right, _, right_bytes = _distance_sides(
        points, sites, radius, point_x, point_y, site_x, site_y, [], "site_")
    # Outer references get names found nowhere in the site side's lineage: a
    # subquery resolves a name against its own plan (dropped columns included)
    # before looking outside, so a shared name like ``x`` would bind to the site.
    left = left.withColumn("__probe_x", F.col(point_x)).withColumn("__probe_y", F.col(point_y))
    dx = F.col("__site_x") - F.col("__probe_x").outer()
    dy = F.col("__site_y") - F.col("__probe_y").outer()
    near = (
        (F.col(_RX) == F.col(_LX).outer()) & (F.col(_RY) == F.col(_LY).outer())
        & ((dx * dx + dy * dy) <= F.lit(float(radius) ** 2))
    )
    limit = _broadcast_limit(left.sparkSession, broadcast_limit_bytes)
    if limit > 0 and right_bytes <= limit:
        probe, candidates = left, F.broadcast(right)
    else:
        probe, candidates = _salted_sides(left, right)
        near = near & (F.col("__site_salt") == F.col("__salt").outer())
    flagged = probe.select("*", candidates.where(near).exists().alias(flag))
    return flagged.drop(_LX, _LY, "__salt", "__probe_x", "__probe_y")


def prepare_polygons(polygons: DataFrame, columns: list[str], prefix: str = "", geom: str = "geometry") -> DataFrame:
    """Polygons with the prefixed ``columns``, their bounding box ``__bbox`` and their edges ``__edges``.

    A null or empty polygon holds no point and is left out.
    """
    named = polygons.select(*[F.col(c).alias(prefix + c) for c in columns], F.col(geom).alias("__geom"))
    boxed = named.withColumn("__bbox", polygon_bbox("__geom")).where(F.col("__bbox").isNotNull())
    return boxed.withColumn("__edges", F.expr(polygon_edges_sql("__geom"))).drop("__geom")


def _side() -> Column:
    bb = F.col("__bbox")
    return F.greatest(bb["xmax"] - bb["xmin"], bb["ymax"] - bb["ymin"])


def _on_grid(prepared: DataFrame, cell_size: float) -> DataFrame:
    """Each polygon with the number of its grid and the range of cells that its bounding box covers there."""
    bb = F.col("__bbox")
    steps = F.ceil(F.log(_side() / F.lit(cell_size * (GRID_SPAN - 1))) / F.lit(math.log(GRID_STEP)))
    size = F.lit(cell_size) * F.pow(F.lit(float(GRID_STEP)), F.col(_RG))
    return prepared.withColumn(_RG, F.greatest(steps, F.lit(0)).cast("int")).withColumn(
        "__cells", F.struct(*[_cell(bb[c], size).alias(c) for c in ("xmin", "xmax", "ymin", "ymax")]))


def polygon_cells(placed: DataFrame) -> DataFrame:
    """Copy each polygon into every cell its bounding box covers on its grid (``__site_grid``, ``__site_cell_x/y``)."""
    cells = F.col("__cells")
    return (
        placed.withColumn(_RX, F.explode(F.sequence(cells["xmin"], cells["xmax"])))
        .withColumn(_RY, F.explode(F.sequence(cells["ymin"], cells["ymax"])))
        .drop("__cells")
    )


def _flag_covered(points: DataFrame, cells: DataFrame, inside: str, fits: bool, flag: str) -> DataFrame:
    """Each point once, with ``flag`` true when a polygon of ``cells`` holds it (one existence join)."""
    same = f"{_RX} = {_LX} AND {_RY} = {_LY}"
    if fits:
        cells = F.broadcast(cells)
    else:
        points, cells = _salted_sides(points, cells)
        same += " AND __site_salt = __salt"
    flagged = points.sparkSession.sql(
        f"SELECT *, EXISTS (SELECT 1 FROM {{cells}} WHERE {same} AND {inside}) AS {flag} FROM {{points}}",
        cells=cells, points=points)
    return flagged.drop(_LX, _LY, "__salt")


def default_cell_size(prepared: DataFrame) -> float:
    """A grid cell about the size of a typical polygon: the approximate median bounding-box side."""
    size = prepared.agg(F.percentile_approx(_side(), 0.5, 1000)).first()[0]
    return float(size) if size and size > 0 else 1.0


def point_in_polygon_join(points: DataFrame, polygons: DataFrame, how: str = "left",
                          point: str = "point", geom: str = "geometry",
                          polygon_columns: list[str] | None = None, polygon_prefix: str = "poly_",
                          cell_size: float | None = None,
                          broadcast_limit_bytes: int | None = None) -> DataFrame:
    """Match each point to every polygon that contains or touches it (planar edges).

    Polygon columns are carried with ``polygon_prefix``; the polygon geometry
    itself is not carried unless listed.  For ``how='left'`` unmatched points
    (and NULL points) keep one row with NULL polygon fields; a point in two
    polygons gives two rows.

    Points are looked up on the finest grid.  Only where a polygon of a coarser
    grid holds a point, which an existence join finds out first, does the point
    get a further copy for that grid.
    """
    if how not in ("left", "inner"):
        raise ValueError("how must be left or inner")
    polygon_columns = polygon_columns if polygon_columns is not None else [
        c for c in polygons.columns if c != geom]
    g, prepared = "__edges", prepare_polygons(polygons, polygon_columns, polygon_prefix, geom)
    if cell_size is None:
        # A layer of unknown size is prepared once, measured from its written boxes and then joined.
        layer = run_dir(points.sparkSession, "polygons")
        prepared.write.parquet(layer)
        prepared = points.sparkSession.read.schema(prepared.schema).parquet(layer)
        cell_size = default_cell_size(prepared)
    size = float(cell_size)
    placed = _on_grid(prepared, size)
    cells = F.col("__cells")
    copies = (cells["xmax"] - cells["xmin"] + 1) * (cells["ymax"] - cells["ymin"] + 1)
    measured = placed.groupBy(_RG).agg(F.sum(_row_bytes(placed, g) * copies).alias("b")).collect()
    right_bytes = {row[_RG]: int(row["b"]) for row in measured}
    right = polygon_cells(placed)
    inside = (
        f"`{point}`.x BETWEEN __bbox.xmin AND __bbox.xmax AND `{point}`.y BETWEEN __bbox.ymin AND __bbox.ymax"
        f" AND {edges_cover_point_sql(g, f'`{point}`')}"
    )
    x, y = F.col(point)["x"], F.col(point)["y"]
    limit = _broadcast_limit(points.sparkSession, broadcast_limit_bytes)
    coarse = {grid: f"__on_grid_{grid}" for grid in sorted(right_bytes) if grid > 0}
    left = points
    for grid, flag in coarse.items():
        width = size * GRID_STEP ** grid
        left = _flag_covered(
            left.withColumn(_LX, _cell(x, width)).withColumn(_LY, _cell(y, width)),
            right.where(F.col(_RG) == grid).select(_RX, _RY, "__bbox", g), inside, 0 < right_bytes[grid] <= limit, flag)
    if coarse:
        grids = F.array(F.lit(0), *[F.when(F.col(flag), F.lit(grid)) for grid, flag in coarse.items()])
        left = left.withColumn(_LG, F.explode(F.array_compact(grids)))
    else:
        left = left.withColumn(_LG, F.lit(0))
    width = F.lit(size) * F.pow(F.lit(float(GRID_STEP)), F.col(_LG)) if coarse else size
    left = left.withColumn(_LX, _cell(x, width)).withColumn(_LY, _cell(y, width))
    out = cell_join(left, right, (F.col(_LG) == F.col(_RG)) & F.expr(inside), how, sum(right_bytes.values()),
                    broadcast_limit_bytes)
    if coarse:
        # A miss on the finest grid is no miss when a coarser one has a match.
        elsewhere = F.greatest(*[F.col(flag) for flag in coarse.values()], F.lit(False))
        out = out.where(F.col("__bbox").isNotNull() | ~elsewhere)
    return out.drop(g, "__bbox", _LG, _RG, *coarse.values())
