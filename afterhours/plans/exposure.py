"""Incidents against the venues around them: the nearest licensed venue, and risk near venues and away from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from afterhours import presets
from afterhours.functions.geometry import polygon_area, project_polygon, repair_polygon_sql
from afterhours.operators.coverage import area_near_sites
from afterhours.operators.nearest import nearest_site
from afterhours.operators.spatial import point_in_polygon_join, proximity_flag
from afterhours.plans.incidents import (CORRIDOR_CELL_FEET, SQUARE_FEET_PER_SQUARE_MILE, night_firearm_points,
                                        select_night_licenses, valid_on)
from afterhours.sources.tables import Tables


def _first_day(issued: Column) -> Column:
    """The first day whose midnight comes after the issue."""
    return F.date_add(F.to_date(issued), 1)


def _end_day(expires: Column) -> Column:
    """The first day whose midnight does not come before the expiry."""
    day = F.to_date(expires)
    return F.when(expires == F.date_trunc("day", expires), day).otherwise(F.date_add(day, 1))


def licensed_days(days: DataFrame, venues: DataFrame) -> DataFrame:
    """Those of the distinct ``dispatch_date`` in ``days`` on which at least one of ``venues`` has a valid licence.

    The running count goes over one row per calendar day, however many venues there are.
    """
    changes = F.array(F.struct(F.col("first").alias("day"), F.lit(1).alias("n")), F.struct(F.col("end").alias("day"), F.lit(-1).alias("n")))
    opened = venues.select(F.inline(changes)).unionByName(days.select(F.col("dispatch_date").alias("day"), F.lit(0).alias("n")))
    daily = opened.groupBy("day").agg(F.sum("n").alias("n"), F.max(F.col("n") == 0).alias("asked"))
    valid = F.sum("n").over(Window.partitionBy(F.lit(0)).orderBy("day"))
    return daily.withColumn("valid", valid).where("asked and valid > 0").select(F.col("day").alias("dispatch_date"))


def incident_nearest_venue(spark: SparkSession, data_dir: str, first_radius: float = 1000.0) -> DataFrame:
    """Each night firearm incident with the nearest night venue licensed that day, and its distance.

    Incidents without a position or date, or on a day without any licensed venue, stay with nulls.
    Incidents at one place on one day share a search.
    """
    t = Tables(spark, data_dir)
    incidents = night_firearm_points(t.incidents).select("objectid", "dispatch_date", "x_ft", "y_ft")
    issued, expires = F.col("initialissuedate"), F.col("expirationdate")
    venues = select_night_licenses(t.licenses).where(F.col("x_ft").isNotNull() & F.col("y_ft").isNotNull())
    venues = venues.withColumn("first", _first_day(issued)).withColumn("end", _end_day(expires)).where("first < end")
    place = ["x_ft", "y_ft", "dispatch_date"]
    asked = incidents.dropna(subset=place).select(*place).distinct()
    days = asked.select("dispatch_date").distinct()
    asked = asked.join(licensed_days(days, venues), "dispatch_date", "left_semi").withColumn("year", F.year("dispatch_date"))

    # One row per year of validity: the year is a join key beside the place, which spares long-closed venues.
    from_year, to_year = days.agg(F.min(F.year("dispatch_date")), F.max(F.year("dispatch_date"))).first()
    years = F.sequence(F.greatest(F.year("first"), F.lit(from_year)), F.least(F.year("end"), F.lit(to_year)))
    overlap = (F.year("first") <= F.lit(to_year)) & (F.year("end") >= F.lit(from_year))
    yearly = venues.where(overlap).select("objectid", "initialissuedate", "expirationdate", "x_ft", "y_ft", F.explode(years).alias("year"))
    valid = valid_on(F.col("dispatch_date"), F.col("license_initialissuedate"), F.col("license_expirationdate"))
    nearest = nearest_site(asked, yearly, first_radius, (F.col("year") == F.col("license_year")) & valid,
                           ["objectid", "initialissuedate", "expirationdate", "year"], site_prefix="license_")
    names = venues.select(F.col("objectid").alias("license_objectid"), "legalname").dropDuplicates(["license_objectid"])
    named = nearest.join(names, "license_objectid").select(*place, "license_objectid", "legalname", "distance_ft")
    return incidents.join(named, place, "left").select("objectid", "dispatch_date", "license_objectid", "legalname", "distance_ft")


def venue_exposure(spark: SparkSession, data_dir: str, radius: float = presets.NEAR_VENUE_FEET) -> DataFrame:
    """Night firearm incidents per square mile near active night venues and away from them, per council district.

    ``rate_ratio`` above 1 means that the ground near venues sees more incidents than the rest of the
    district.  Ground near several venues counts once.
    """
    t = Tables(spark, data_dir)
    venues = select_night_licenses(t.licenses).where("licensestatus = 'Active'")
    districts = t.districts.select("district", project_polygon(repair_polygon_sql("geometry")).alias("geometry"))
    areas = districts.select("district", polygon_area("geometry").alias("area"))
    near = area_near_sites(districts, venues, radius, "district")

    places = night_firearm_points(t.incidents).dropna(subset=["x_ft", "y_ft"]).groupBy("x_ft", "y_ft").agg(F.count(F.lit(1)).alias("n"))
    flagged = proximity_flag(places, venues, radius).withColumn("point", F.struct(F.col("x_ft").alias("x"), F.col("y_ft").alias("y")))
    matched = point_in_polygon_join(flagged, districts, how="inner", polygon_columns=["district"], polygon_prefix="",
                                    cell_size=4 * CORRIDOR_CELL_FEET)
    counts = matched.groupBy("district").agg(
        *[F.sum(F.when(F.col("near") == side, F.col("n")).otherwise(0)).alias(name) for name, side in (("n_near", True), ("n_far", False))])

    rows = areas.join(near, "district", "left").join(counts, "district", "left")
    near_area = F.coalesce("near_area", F.lit(0.0))
    rows = rows.select(
        "district", (near_area / SQUARE_FEET_PER_SQUARE_MILE).alias("near_sqmi"),
        (F.greatest(F.col("area") - near_area, F.lit(0.0)) / SQUARE_FEET_PER_SQUARE_MILE).alias("far_sqmi"),
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.coalesce("n_far", F.lit(0)).alias("n_far"))
    rows = rows.withColumn("near_rate", F.try_divide("n_near", "near_sqmi")).withColumn("far_rate", F.try_divide("n_far", "far_sqmi"))
    return rows.withColumn("rate_ratio", F.try_divide("near_rate", "far_rate"))
