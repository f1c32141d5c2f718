"""The nearest site of each point, however far away, without comparing every point with every site."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterhours.operators.spatial import within_distance_join
from afterhours.session import run_dir


def _extent(points: DataFrame, sites: DataFrame) -> tuple[float, int]:
    """A distance that no point and site exceed, and the number of sites."""
    both = points.select("x_ft", "y_ft", F.lit(0).alias("site")).unionByName(sites.select("x_ft", "y_ft", F.lit(1).alias("site")))
    low_x, high_x, low_y, high_y, n = both.agg(F.min("x_ft"), F.max("x_ft"), F.min("y_ft"), F.max("y_ft"), F.sum("site")).first()
    return (0.0, 0) if low_x is None else ((high_x - low_x) + (high_y - low_y), n)


def nearest_site(points: DataFrame, sites: DataFrame, radius: float, condition: Column, site_columns: list[str],
                 site: str = "objectid", site_prefix: str = "site_") -> DataFrame:
    """Each distinct row of ``points`` with its nearest allowed site and ``distance_ft``.

    Both sides have ``x_ft`` and ``y_ft``; rows without them are left out.  ``condition`` says which
    pairs are allowed, from the point's columns and the prefixed ``site_columns``.  Of several sites
    at the same distance, the one with the lowest ``site`` is taken; a point without any allowed
    site has nulls.

    Points look within ``radius`` first, or less where sites lie so close that a point would meet
    ever more of them; the result is the same.  Those that find nothing look again within twice the
    distance, until none is left or the whole extent was searched.  So a point only meets the
    sites that are less than about twice as far away as its nearest one.
    """
    spark = points.sparkSession
    placed = F.col("x_ft").isNotNull() & F.col("y_ft").isNotNull()
    sites = sites.where(placed)
    left = points.where(placed).distinct()
    columns, found = left.columns, []
    extent, n_sites = _extent(left, sites)
    if extent and n_sites:
        radius = min(radius, extent / math.sqrt(n_sites))
    nearest = F.struct("distance_ft", F.col(site_prefix + site))
    while True:
        # Points are distinct, so no address crowds a cell.
        pairs = within_distance_join(left, sites, radius, how="left", site_columns=site_columns, site_prefix=site_prefix,
                                     condition=condition, salts=1)
        best = pairs.groupBy(*columns).agg(F.min(F.when(F.col("distance_ft").isNotNull(), nearest)).alias("__nearest"))
        # Written, so that no later search repeats this one.
        folder = run_dir(spark, "nearest-site")
        best.write.parquet(folder)
        best = spark.read.schema(best.schema).parquet(folder)
        left = best.where("__nearest is null").select(*columns)
        if radius >= extent or left.isEmpty():
            found.append(best)
            break
        found.append(best.where("__nearest is not null"))
        radius *= 2
    return reduce(DataFrame.unionByName, found).select(*columns, "__nearest.*")
