"""Density clustering of points: connected groups of points with many others near them."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterhours.operators.components import connected_components
from afterhours.session import checkpoint_root

#: Steps to the cells whose points can be within the radius of a cell's points.
_AROUND = [(i, j) for i in range(-2, 3) for j in range(-2, 3)]


def _shifted(cells: DataFrame, shifts) -> DataFrame:
    """Each row once per cell around its own, with that cell as ``to_x``, ``to_y``."""
    steps = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in shifts])
    moved = cells.withColumn("__step", F.explode(steps))
    return moved.withColumn("to_x", F.col("cx") + F.col("__step.i")).withColumn("to_y", F.col("cy") + F.col("__step.j")).drop("__step")


def dense_groups(points: DataFrame, radius: float, least: int, x: str = "x_ft", y: str = "y_ft", id_column: str = "objectid") -> DataFrame:
    """The points of each place with at least ``least`` points within ``radius``, and the group it belongs to.

    A point counts itself and its equals.  Dense places within ``radius`` of each other are in one
    group, and so are those joined by a chain of them, however long.  Returns ``x``, ``y`` and
    ``group``, the lowest ``id_column`` in the group; places that aren't dense have no row, and
    points without coordinates are left out.

    Points at one place are one row from the start, so a busy address is no burden.  Cells of the
    grid are so small that all points in one are neighbours: a cell with ``least`` points is dense
    as a whole and is one node of the graph of cells; only places in emptier cells, of which a
    cell has fewer than ``least``, look at their surroundings.
    """
    checkpoint_root(points.sparkSession)
    side = radius / math.sqrt(2) * (1 - 1e-9) if radius > 0 else 1.0
    places = points.where(F.col(x).isNotNull() & F.col(y).isNotNull()).groupBy(F.col(x).alias("x"), F.col(y).alias("y")).agg(
        F.count(F.lit(1)).alias("n"), F.min(id_column).alias("id"))
    places = places.withColumn("cx", F.floor(F.col("x") / side)).withColumn("cy", F.floor(F.col("y") / side)).checkpoint()
    cells = places.groupBy("cx", "cy").agg(F.sum("n").alias("held")).withColumnsRenamed({"cx": "hx", "cy": "hy"})
    with_cell = places.join(cells, (F.col("cx") == F.col("hx")) & (F.col("cy") == F.col("hy"))).drop("hx", "hy")

    near = F.expr(f"(x - ox) * (x - ox) + (y - oy) * (y - oy) <= {float(radius) ** 2!r}D")
    others = places.select(F.col("x").alias("ox"), F.col("y").alias("oy"), F.col("n").alias("others"), F.col("cx").alias("to_x"), F.col("cy").alias("to_y"))
    sparse = _shifted(with_cell.where(F.col("held") < least), _AROUND).join(others, ["to_x", "to_y"]).where(near)
    sparse = sparse.groupBy("x", "y", "id", "cx", "cy").agg(F.sum("others").alias("around")).where(F.col("around") >= least)
    columns = ["x", "y", "id", "cx", "cy"]
    dense = with_cell.where(F.col("held") >= least).select(*columns).unionByName(sparse.select(*columns)).checkpoint()

    # Each pair of cells once: a cell looks at those behind it.
    ahead = [(i, j) for i, j in _AROUND if (i, j) > (0, 0)]
    others = dense.select(F.col("x").alias("ox"), F.col("y").alias("oy"), F.col("cx").alias("at_x"), F.col("cy").alias("at_y"))
    reach = _shifted(dense, ahead).join(others, (F.col("to_x") == F.col("at_x")) & (F.col("to_y") == F.col("at_y")) & near, "left_semi")
    names = dense.groupBy("cx", "cy").agg(F.min("id").alias("cell")).checkpoint()
    a = names.withColumnsRenamed({"cell": "a"})
    b = names.select(F.col("cx").alias("to_x"), F.col("cy").alias("to_y"), F.col("cell").alias("b"))
    links = reach.select("cx", "cy", "to_x", "to_y").distinct().join(a, ["cx", "cy"]).join(b, ["to_x", "to_y"]).select("a", "b")
    own = names.select(F.col("cell").alias("a"), F.col("cell").alias("b"))
    groups = connected_components(links.unionByName(own))
    return dense.join(names, ["cx", "cy"]).join(groups, F.col("cell") == F.col("node")).select(
        F.col("x").alias(x), F.col("y").alias(y), F.col("component").alias("group"))
