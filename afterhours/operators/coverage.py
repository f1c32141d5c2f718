"""How much of a polygon lies near any of many sites, overlaps counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from afterhours.functions.geometry import polygon_edges_sql

# Scan lines per radius: a disc's area is then right to about one part in ten thousand.
LINES = 100
# Scan lines are cut into pieces of this many radii, so that a line across a whole city is no single group.
PIECE = 20


def _line(y, step: float):
    """The number of the first scan line at or above ``y``; line i lies at (i + 0.5) * step."""
    return F.ceil(y / step - 0.5)


def _lines(low, high):
    return F.explode(F.when(low <= high, F.sequence(low, high)))


def _near_pieces(sites: DataFrame, radius: float, step: float) -> DataFrame:
    """What the sites' discs cover of every scan line, as pieces that do not overlap."""
    places = sites.where(F.col("x_ft").isNotNull() & F.col("y_ft").isNotNull()).select("x_ft", "y_ft").distinct()
    y = (F.col("line") + 0.5) * step
    half = F.sqrt(F.greatest(F.lit(0.0), radius ** 2 - F.pow(y - F.col("y_ft"), 2)))
    width = PIECE * radius
    chords = places.select("x_ft", "y_ft", _lines(_line(F.col("y_ft") - radius, step), _line(F.col("y_ft") + radius, step) - 1).alias("line"))
    chords = chords.select("line", (F.col("x_ft") - half).alias("start"), (F.col("x_ft") + half).alias("end"))
    chords = chords.select("*", _lines(F.floor(F.col("start") / width), F.floor(F.col("end") / width)).alias("piece"))
    chords = chords.select("line", "piece", F.greatest("start", F.col("piece") * width).alias("start"),
                           F.least("end", (F.col("piece") + 1) * width).alias("end"))
    # In order of their starts, each chord adds what lies beyond the furthest end so far.
    before = Window.partitionBy("line", "piece").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    return chords.withColumn("start", F.greatest("start", F.max("end").over(before))).where("start < end").drop("piece")


def _polygon_pieces(polygons: DataFrame, key: str, step: float) -> DataFrame:
    """Where each scan line runs inside each polygon: between its odd and even crossings with the edges."""
    edges = polygons.select(key, F.explode(F.flatten(F.expr(polygon_edges_sql("geometry")))).alias("e")).select(key, "e.*")
    low, high = F.least("ay", "by"), F.greatest("ay", "by")
    crossed = edges.select("*", _lines(_line(low, step), _line(high, step) - 1).alias("line"))
    y = (F.col("line") + 0.5) * step
    x = F.col("ax") + (y - F.col("ay")) * (F.col("bx") - F.col("ax")) / (F.col("by") - F.col("ay"))
    order = Window.partitionBy(key, "line").orderBy("x")
    crossings = crossed.select(key, "line", x.alias("x")).select(
        key, "line", F.col("x").alias("left"), F.lead("x").over(order).alias("right"), F.row_number().over(order).alias("i"))
    return crossings.where("i % 2 = 1").select(key, F.col("line").alias("__line"), "left", "right")


def area_near_sites(polygons: DataFrame, sites: DataFrame, radius: float, key: str) -> DataFrame:
    """``key`` and ``near_area`` of every polygon that has a part within ``radius`` of a site.

    ``polygons`` has closed rings in ``geometry`` and one row per ``key``; ``sites`` has ``x_ft`` and
    ``y_ft``.  The area is summed from the covered lengths of parallel lines, ``LINES`` per radius.
    """
    step = radius / LINES
    joined = _near_pieces(sites, radius, step).join(_polygon_pieces(polygons, key, step), F.col("line") == F.col("__line"))
    shared = F.least("end", "right") - F.greatest("start", "left")
    return joined.where(shared > 0).groupBy(key).agg((F.sum(shared) * step).alias("near_area"))
