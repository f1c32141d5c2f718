"""Zoning and business licence analyses: assembly-use classes, licences per zone, openings,
closures and the running stock of active licences.

Licences are matched to zoning polygons in degrees with planar edges, after
the ring repair of :func:`repair_zones`; a licence in two polygons counts in
both, and an unmatched licence keeps one row with no zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from afterhours import presets
from afterhours.functions.geometry import (polygon_area, polygon_bbox, polygon_centroid, project_point,
                                           project_polygon_sql, repair_polygon, repair_polygon_sql, repaired_flag)
from afterhours.operators.relational import null_safe_join, running_sum, share_of_total
from afterhours.operators.spatial import point_in_polygon_join
from afterhours.sources.tables import Tables

BY_RIGHT, SPECIAL_EXCEPTION, NOT_PERMITTED = "By-Right", "Special Exception", "Not Permitted"


def assembly_class(code: Column, by_right=presets.BY_RIGHT_CODES,
                   special=presets.SPECIAL_EXCEPTION_CODES) -> Column:
    """Assembly-use class of a zoning code (exact match); a missing code is Not Permitted."""
    return (
        F.when(code.isin(list(by_right)), F.lit(BY_RIGHT))
        .when(code.isin(list(special)), F.lit(SPECIAL_EXCEPTION))
        .otherwise(F.lit(NOT_PERMITTED))
    )


def classify_zones(zones: DataFrame) -> DataFrame:
    return zones.withColumn("assembly_allowed", assembly_class(F.col("long_code")))


def repair_zones(zones: DataFrame) -> DataFrame:
    """Zones with repaired rings and a ``repaired`` flag."""
    fixed = zones.withColumn("__fixed", repair_polygon("geometry"))
    return fixed.select(
        "objectid", "long_code", "zoninggroup", F.col("__fixed").alias("geometry"),
        repaired_flag("geometry", "__fixed").alias("repaired"),
    )


def _points(licenses: DataFrame) -> DataFrame:
    g = F.col("geometry")
    return licenses.withColumn("__pt", F.when(g["x"].isNotNull() & g["y"].isNotNull(), g))


def active_assembly(licenses: DataFrame, status: str | None = "Active") -> DataFrame:
    rows = licenses.where(F.col("licensetype") == presets.ASSEMBLY_LICENSE)
    if status is not None:
        rows = rows.where(F.col("licensestatus") == status)
    return rows


def match_zones(licenses: DataFrame, zones: DataFrame, how: str = "left",
                cell_size: float | None = None) -> DataFrame:
    """Each licence with every repaired zone polygon containing or touching its point."""
    z = classify_zones(repair_zones(zones)).select("objectid", "long_code", "assembly_allowed", "geometry")
    out = point_in_polygon_join(
        _points(licenses), z, how=how, point="__pt",
        polygon_columns=["objectid", "long_code", "assembly_allowed"], polygon_prefix="zone_",
        cell_size=cell_size,
    )
    return out.drop("__pt")


def zone_status_rows(t: Tables, matched_only: bool = False, zone_class: str | None = None) -> DataFrame:
    matched = match_zones(active_assembly(t.licenses), t.zones)
    if matched_only:
        matched = matched.where(F.col("zone_objectid").isNotNull())
    if zone_class is not None:
        matched = matched.where(F.col("zone_assembly_allowed") == zone_class)
    return matched


# ---------------------------------------------------------------------------
# Zoning layer
# ---------------------------------------------------------------------------


def zone_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assembly-use class of each zoning polygon."""
    z = Tables(spark, data_dir).zones
    return classify_zones(z).select("objectid", "long_code", "zoninggroup", "assembly_allowed")


def zone_parcel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zoning polygons per eligible code and class."""
    z = classify_zones(Tables(spark, data_dir).zones)
    eligible = list(presets.BY_RIGHT_CODES) + list(presets.SPECIAL_EXCEPTION_CODES)
    return z.where(F.col("long_code").isin(eligible)).groupBy("assembly_allowed", "long_code").agg(
        F.count(F.lit(1)).alias("parcels"))


def zone_area_share(spark: SparkSession, data_dir: str, group_word: str = "Commercial") -> DataFrame:
    """Commercial zoning area (state-plane square feet) per class and its share of the total."""
    z = classify_zones(Tables(spark, data_dir).zones).where(F.col("zoninggroup").contains(group_word))
    area = polygon_area(project_polygon_sql(repair_polygon_sql("geometry")))
    sums = z.groupBy("assembly_allowed").agg(F.sum(area).alias("sum_area"))
    return share_of_total(sums, "sum_area", "pct", digits=2)


def zone_eligible_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """By-right and special-exception polygons with a map label."""
    z = classify_zones(Tables(spark, data_dir).zones)
    label = (
        F.when(F.col("assembly_allowed") == BY_RIGHT, F.concat(F.lit("By-Right "), F.col("long_code")))
        .when(F.col("assembly_allowed") == SPECIAL_EXCEPTION, F.concat(F.lit("Spec Execpt "), F.col("long_code")))
    )
    return z.where(F.col("assembly_allowed").isin(BY_RIGHT, SPECIAL_EXCEPTION)).select(
        "objectid", label.alias("label"), "assembly_allowed", "geometry")


def zone_polygon_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planar area of each repaired zoning polygon in state-plane square feet."""
    z = Tables(spark, data_dir).zones
    area = polygon_area(project_polygon_sql(repair_polygon_sql("geometry")))
    return z.select("objectid", "long_code", area.alias("area_sqft"))


def district_centroids(spark: SparkSession, data_dir: str, districts: Sequence[int] | None = None) -> DataFrame:
    """Area-weighted centre of each council district polygon, in degrees."""
    d = Tables(spark, data_dir).districts
    if districts is not None:
        d = d.where(F.col("district").isin(list(districts)))
    c = polygon_centroid(repair_polygon_sql("geometry"))
    return d.select("district", "name", c["x"].alias("cx"), c["y"].alias("cy"))


METRES_PER_DEGREE = 111320.0


def layer_extent(spark: SparkSession, data_dir: str, layer: str = "districts", margin_m: float = 0.0) -> DataFrame:
    """Bounding box of a polygon layer, grown on each side by ``margin_m`` metres."""
    df = getattr(Tables(spark, data_dir), layer)
    bb = polygon_bbox("geometry")
    box = df.select(bb.alias("b")).agg(
        F.min("b.xmin").alias("xmin"), F.min("b.ymin").alias("ymin"),
        F.max("b.xmax").alias("xmax"), F.max("b.ymax").alias("ymax"))
    mid = (F.col("ymin") + F.col("ymax")) / 2
    dy = F.lit(margin_m / METRES_PER_DEGREE)
    dx = F.lit(margin_m) / (F.lit(METRES_PER_DEGREE) * F.cos(F.radians(mid)))
    return box.select(
        (F.col("xmin") - dx).alias("xmin"), (F.col("ymin") - dy).alias("ymin"),
        (F.col("xmax") + dx).alias("xmax"), (F.col("ymax") + dy).alias("ymax"))


# ---------------------------------------------------------------------------
# Licences in zones
# ---------------------------------------------------------------------------


def license_zone_status(spark: SparkSession, data_dir: str, matched_only: bool = False,
                        zone_class: str | None = None) -> DataFrame:
    """Active assembly licences with the class of each zone polygon they lie in."""
    m = zone_status_rows(Tables(spark, data_dir), matched_only, zone_class)
    return m.select(
        "objectid", "licensenum", "zone_objectid", F.col("zone_long_code").alias("long_code"),
        F.col("zone_assembly_allowed").alias("assembly_allowed"),
        F.col("geometry")["x"].alias("lng"), F.col("geometry")["y"].alias("lat"),
    )


def licenses_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched active assembly licences per zoning class and the licence's council district."""
    m = zone_status_rows(Tables(spark, data_dir), matched_only=True)
    return m.groupBy(F.col("zone_assembly_allowed").alias("assembly_allowed"), "council_district").agg(
        F.count(F.lit(1)).alias("n"))


def licenses_by_zone_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active assembly licences per zoning class and code, with share of all rows."""
    m = zone_status_rows(Tables(spark, data_dir))
    counts = m.groupBy(
        F.col("zone_assembly_allowed").alias("assembly_allowed"), F.col("zone_long_code").alias("long_code"),
    ).agg(F.count(F.lit(1)).alias("n_licenses"))
    return share_of_total(counts, "n_licenses", "pct", digits=2)


def licenses_by_zone_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active assembly licences per zoning class (NULL for no zone), with share of all rows."""
    m = zone_status_rows(Tables(spark, data_dir))
    counts = m.groupBy(F.col("zone_assembly_allowed").alias("assembly_allowed")).agg(
        F.count(F.lit(1)).alias("n_licenses"))
    return share_of_total(counts, "n_licenses", "pct", digits=2)


def by_right_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of assembly licences issued each year that lie in by-right zones (unrounded)."""
    t = Tables(spark, data_dir)
    saol = active_assembly(t.licenses, status=None).withColumn("year_issued", F.year("initialissuedate"))
    totals = saol.groupBy("year_issued").agg(F.count(F.lit(1)).alias("total_licenses"))
    by_right = (
        match_zones(saol, t.zones, how="inner").where(F.col("zone_assembly_allowed") == BY_RIGHT)
        .groupBy("year_issued").agg(F.count(F.lit(1)).alias("n_licenses"))
    )
    joined = null_safe_join(by_right, totals, ["year_issued"], "inner")
    return joined.select(
        F.col("year_issued").cast("int").alias("year_issued"), "n_licenses", "total_licenses",
        (F.lit(100.0) * F.col("n_licenses") / F.col("total_licenses")).alias("pct"))


def by_right_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """What opening each further zoning code to assembly by right would add: polygons, area and active assembly licences.

    A licence counts for a code if it lies in a polygon of the code and in none that is by right
    already.  Percentages compare with what is by right today.
    """
    t = Tables(spark, data_dir)
    area = polygon_area(project_polygon_sql(repair_polygon_sql("geometry")))
    codes = classify_zones(t.zones).groupBy("long_code", "assembly_allowed").agg(
        F.count(F.lit(1)).alias("parcels"), F.sum(area).alias("area_sqft"))
    today = codes.where(F.col("assembly_allowed") == BY_RIGHT).agg(F.sum("parcels").alias("__parcels"), F.sum("area_sqft").alias("__area"))
    matched = match_zones(active_assembly(t.licenses), t.zones, how="inner")
    per_license = matched.groupBy("objectid").agg(
        F.max(F.col("zone_assembly_allowed") == BY_RIGHT).alias("by_right"), F.collect_set("zone_long_code").alias("codes"))
    added = per_license.where(~F.col("by_right")).select(F.explode("codes").alias("__code")).groupBy("__code").agg(
        F.count(F.lit(1)).alias("licenses"))
    further = codes.where((F.col("assembly_allowed") != BY_RIGHT) & F.col("long_code").isNotNull())
    rows = further.join(added, F.col("long_code") == F.col("__code"), "left").join(F.broadcast(today))
    return rows.select(
        "long_code", "assembly_allowed", "parcels", "area_sqft", F.coalesce("licenses", F.lit(0)).alias("licenses"),
        F.try_divide(F.lit(100.0) * F.col("parcels"), "__parcels").alias("parcels_pct"),
        F.try_divide(F.lit(100.0) * F.col("area_sqft"), "__area").alias("area_pct"))


def venue_survival(spark: SparkSession, data_dir: str, as_of: str = "2024-06-01") -> DataFrame:
    """The share of assembly licences still open after each year since issue, by zoning class.

    A licence that isn't active ended at its expiry date; active ones, and those that end at or
    after ``as_of``, are open and count up to that day.  ``survival`` is the product of the yearly
    shares that stayed open among those still at risk.
    """
    t = Tables(spark, data_dir)
    now, issued, expires = F.lit(as_of).cast("timestamp_ntz"), F.col("initialissuedate"), F.col("expirationdate")
    active = F.coalesce(F.col("licensestatus") == "Active", F.lit(False))
    rows = active_assembly(t.licenses, status=None).where((issued < now) & (active | (expires >= issued)))
    rows = rows.withColumn("ended", ~active & (expires < now))
    years = F.expr(f"cast(extract(day from if(ended, expirationdate, timestamp_ntz'{as_of}') - initialissuedate) div 365 as int)")
    matched = match_zones(rows.withColumn("age", years), t.zones).select(
        "objectid", F.col("zone_assembly_allowed").alias("assembly_allowed"), "age", "ended").distinct()
    # From here on there is one row per class and year of age.
    ages = matched.groupBy("assembly_allowed", "age").agg(F.count(F.lit(1)).alias("n"), F.count_if("ended").alias("closed"))
    classes = ages.groupBy("assembly_allowed").agg(F.max("age").alias("oldest"))
    every = classes.select("assembly_allowed", F.explode(F.sequence(F.lit(0), "oldest")).alias("age"))
    filled = null_safe_join(every, ages, ["assembly_allowed", "age"], "left").fillna(0, ["n", "closed"])
    per_class = Window.partitionBy("assembly_allowed")
    left = filled.withColumn("at_risk", F.sum("n").over(per_class.orderBy(F.desc("age"))))
    survival = F.product(1 - F.col("closed") / F.col("at_risk")).over(per_class.orderBy("age"))
    return left.select("assembly_allowed", "age", "at_risk", "closed", survival.alias("survival"))


def assembly_amusement_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active assembly licences, each with the number of active amusement licences that its holder also has.

    Holders are compared by legal name, whatever its case and white space.  A licence without a
    name has an unknown holder: it matches nobody and its counts are missing.
    """
    licenses = Tables(spark, data_dir).licenses.where(F.col("licensestatus") == "Active")
    name = F.lower(F.trim(F.regexp_replace("legalname", r"[ \t\r\n]+", " ")))
    holder = F.when(name != "", name)
    amusement = licenses.where(F.col("licensetype") == presets.AMUSEMENT_LICENSE).where(holder.isNotNull()).groupBy(
        holder.alias("__name")).agg(F.count(F.lit(1)).alias("__n"))
    assembly = licenses.where(F.col("licensetype") == presets.ASSEMBLY_LICENSE).select("objectid", "legalname", holder.alias("__holder"))
    n = F.when(F.col("__holder").isNotNull(), F.coalesce("__n", F.lit(0)))
    return assembly.join(amusement, F.col("__holder") == F.col("__name"), "left").select(
        "objectid", "legalname", n.alias("amusement_licenses"), (n > 0).alias("also_amusement"))


def license_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active assembly licences per council district polygon they fall in (NULL for none)."""
    t = Tables(spark, data_dir)
    lic = active_assembly(t.licenses).where(F.col("geometry").isNotNull())
    d = t.districts.select("district", repair_polygon("geometry").alias("geometry"))
    m = point_in_polygon_join(_points(lic), d, how="left", point="__pt", polygon_columns=["district"],
                              polygon_prefix="d_")
    return m.groupBy(F.col("d_district").alias("district")).agg(F.count(F.lit(1)).alias("n"))


# ---------------------------------------------------------------------------
# Openings, closures and stock
# ---------------------------------------------------------------------------


def openings(licenses: DataFrame, licensetype: str) -> DataFrame:
    return licenses.where(F.col("licensetype") == licensetype).groupBy(
        F.year("initialissuedate").alias("year_opened")).agg(F.count(F.lit(1)).alias("n"))


def closures(licenses: DataFrame, licensetype: str, active: str = "Active") -> DataFrame:
    rows = licenses.where((F.col("licensetype") == licensetype) & (F.col("licensestatus") != active))
    return rows.groupBy(F.year("expirationdate").alias("year_closed")).agg(F.count(F.lit(1)).alias("n"))


def license_openings(spark: SparkSession, data_dir: str, licensetype: str = presets.ASSEMBLY_LICENSE) -> DataFrame:
    """Licences of one type issued per calendar year."""
    return openings(Tables(spark, data_dir).licenses, licensetype)


def license_closures(spark: SparkSession, data_dir: str, before_year: int | None = None) -> DataFrame:
    """Non-active assembly licences per expiry year, optionally only years before ``before_year``."""
    out = closures(Tables(spark, data_dir).licenses, presets.ASSEMBLY_LICENSE)
    if before_year is not None:
        out = out.where(F.col("year_closed") < before_year)
    return out


def license_flows(spark: SparkSession, data_dir: str, first_year: int = 2007, last_year: int = 2021) -> DataFrame:
    """Assembly licence openings and closures per year, stacked as Activated and Expired."""
    lic = Tables(spark, data_dir).licenses
    opened = openings(lic, presets.ASSEMBLY_LICENSE).select(
        F.col("year_opened").alias("year"), F.lit("Activated").alias("action"), "n")
    closed = closures(lic, presets.ASSEMBLY_LICENSE).select(
        F.col("year_closed").alias("year"), F.lit("Expired").alias("action"), "n")
    both = opened.unionByName(closed)
    return both.where((F.col("year") >= first_year) & (F.col("year") <= last_year)).select(
        F.col("year").cast("int").alias("year"), "action", "n")


def stock_from(licenses: DataFrame, licensetypes: Sequence[str], first_year: int | None, last_year: int | None,
               fill_openings: bool = False) -> DataFrame:
    frames = []
    for lt in licensetypes:
        act = openings(licenses, lt).select(F.col("year_opened").alias("year"), F.col("n").alias("activated"))
        inact = closures(licenses, lt).select(F.col("year_closed").alias("year"), F.col("n").alias("inactivated"))
        frames.append(null_safe_join(inact, act, ["year"], "full").withColumn("licensetype", F.lit(lt)))
    flows = frames[0]
    for f in frames[1:]:
        flows = flows.unionByName(f)
    flows = flows.withColumn("inactivated", F.coalesce(F.col("inactivated"), F.lit(0)).cast("long"))
    if fill_openings:
        flows = flows.withColumn("activated", F.coalesce(F.col("activated"), F.lit(0)).cast("long"))
    flows = flows.withColumn("yearly_net", F.col("activated") - F.col("inactivated"))
    stock = running_sum(flows, "yearly_net", [F.col("year").asc_nulls_last()], "active_licenses",
                        partition=["licensetype"])
    if first_year is not None:
        stock = stock.where(F.col("year") >= first_year)
    if last_year is not None:
        stock = stock.where(F.col("year") <= last_year)
    return stock.select("licensetype", F.col("year").cast("int").alias("year"), "inactivated", "activated",
                        "yearly_net", F.col("active_licenses").cast("long").alias("active_licenses"))


def license_stock(spark: SparkSession, data_dir: str, licensetype: str | Sequence[str] = presets.ASSEMBLY_LICENSE,
                  first_year: int | None = 2010, last_year: int | None = 2022,
                  fill_openings: bool = False) -> DataFrame:
    """Running count of active licences per year (openings minus closures), per licence type."""
    types = [licensetype] if isinstance(licensetype, str) else list(licensetype)
    return stock_from(Tables(spark, data_dir).licenses, types, first_year, last_year, fill_openings)


def license_closures_2024(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-active assembly licences per expiry year, years before 2025 only (the later report's chart)."""
    return license_closures(spark, data_dir, before_year=2025)


def license_flows_2024(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assembly licence openings and closures per year for 2007-2024 (the later report's range)."""
    return license_flows(spark, data_dir, first_year=2007, last_year=2024)


def license_stock_2024(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of active assembly licences for 2010-2024 (the later report's range)."""
    return license_stock(spark, data_dir, first_year=2010, last_year=2024)


def amusement_stock(spark: SparkSession, data_dir: str, first_year: int | None = 2008) -> DataFrame:
    """Running count of active amusement licences per year, from ``first_year`` on."""
    return license_stock(spark, data_dir, presets.AMUSEMENT_LICENSE, first_year, None)


def restaurant_stock(spark: SparkSession, data_dir: str, first_year: int | None = 2008) -> DataFrame:
    """Running count of active permanent restaurant licences per year, from ``first_year`` on."""
    return license_stock(spark, data_dir, presets.RESTAURANT_LICENSE, first_year, None)


def restaurant_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Permanent restaurant licences issued per calendar year."""
    return openings(Tables(spark, data_dir).licenses, presets.RESTAURANT_LICENSE)


def with_license_points(licenses: DataFrame) -> DataFrame:
    """Licence rows with lng, lat and state-plane feet taken from the point geometry."""
    g = F.col("geometry")
    p = project_point(g["x"], g["y"])
    return licenses.withColumn("lng", g["x"]).withColumn("lat", g["y"]).withColumn(
        "x_ft", p["x"]).withColumn("y_ft", p["y"])
