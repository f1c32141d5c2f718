"""Police incident analyses: time profiles, nearness to night venues and commercial corridors.

Incident extracts overlap, so exact repeated rows are counted once.  Rows
with the same ``objectid`` (the record id) are copies, so deduplicating the
columns an analysis needs (always including ``objectid``) is the same as
deduplicating whole rows, and it keeps the scan and the shuffle narrow.  It
runs as a hash aggregate whose map-side step collapses copies before the
shuffle, so even one huge group of copies never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from afterhours import presets
from afterhours.functions import temporal as tm
from afterhours.functions.geometry import (polygon_area, project_point, project_polygon, project_polygon_sql,
                                           repair_polygon_sql)
from afterhours.functions.missing import if_else
from afterhours.operators.density import dense_groups
from afterhours.operators.spatial import point_in_polygon_join, proximity_flag, within_distance_join
from afterhours.plans.bikes import night_trips
from afterhours.sources.tables import Tables

PREPARED_COLUMNS = [
    "objectid", "dc_key", "text_general_code", "dispatch_date", "year", "month", "week", "dotw",
    "hour", "after_six", "point_x", "point_y", "lng", "lat",
]
POINT_COLUMNS = [
    "objectid", "text_general_code", "dispatch_date", "year", "month", "dotw", "hour", "after_six",
    "lng", "lat", "x_ft", "y_ft",
]
NIGHT_LICENSE_COLUMNS = [
    "objectid", "licensenum", "licensetype", "licensestatus", "legalname", "initialissuedate",
    "expirationdate", "x_ft", "y_ft",
]

# Corridor polygons are a few thousand feet across; cells of this side keep the
# per-cell copies of each polygon few.
CORRIDOR_CELL_FEET = 2000.0


# ---------------------------------------------------------------------------
# Building blocks
# ---------------------------------------------------------------------------


def merged_label(c: Column, merges=presets.OFFENCE_LABEL_MERGES) -> Column:
    out = c
    for variant, canonical in merges:
        out = F.when(c == F.lit(variant), F.lit(canonical)).otherwise(out)
    return out


def _raw_labels(keep: Sequence[str] | None, offences: Sequence[str], merges) -> list[str]:
    """Raw labels to scan for: the offence filter, narrowed to those whose merged label is kept."""
    if keep is None:
        return list(offences)
    canon = dict(merges)
    return [o for o in offences if canon.get(o, o) in set(keep)]


ALL_CARRIED = ("dc_key", "point_x", "point_y", "lng", "lat")
COORDINATES = ("point_x", "point_y", "lng", "lat")


# Raw fields that, with the id and the carried columns, identify a deduplicated row.
ROW_KEY = ("objectid", "__row_label", "__row_date", "__row_time")


def prepare_incidents(incidents: DataFrame, keep: Sequence[str] | None = None, night_only: bool = False,
                      offences: Sequence[str] = presets.VIOLENT_OFFENCES,
                      merges=presets.OFFENCE_LABEL_MERGES, carry: Sequence[str] = ALL_CARRIED,
                      keep_row_key: bool = False) -> DataFrame:
    """Violent incidents, counted once, with merged labels and calendar and day-part fields.

    ``keep`` further restricts to merged labels (the firearm set, say) and
    ``night_only`` to night hours; both are applied before deduplication, which
    is sound because repeats are identical rows.  ``carry`` names the raw
    columns kept besides the id, label and dispatch fields: deduplication
    groups on every carried column, so counting jobs carry none and the
    shuffle moves only what they use.  ``keep_row_key`` also returns the raw
    label, date and time as ``ROW_KEY`` columns: grouping later on ``ROW_KEY``
    plus the carried columns matches the partitioning of the deduplication, so
    Spark needs no second shuffle for it.
    """
    hour = tm.clock_hour(F.col("dispatch_time"))
    rows = incidents.where(F.col("text_general_code").isin(_raw_labels(keep, offences, merges)))
    if night_only:
        rows = rows.where(tm.is_night_hour(hour))
    rows = rows.select("objectid", "text_general_code", "dispatch_date", "dispatch_time", *carry).distinct()
    hour = tm.clock_hour(F.col("dispatch_time"))
    d = tm.parse_date(F.col("dispatch_date"))
    return rows.select(
        "objectid", *(["dc_key"] if "dc_key" in carry else []),
        merged_label(F.col("text_general_code"), merges).alias("text_general_code"),
        d.alias("dispatch_date"),
        F.year(d).alias("year"), F.month(d).alias("month"), tm.week_of_year(d).alias("week"),
        tm.weekday_label(d).alias("dotw"), hour.alias("hour"), tm.day_part(hour).alias("after_six"),
        *[c for c in COORDINATES if c in carry],
        *([F.col("text_general_code").alias("__row_label"), F.col("dispatch_date").alias("__row_date"),
           F.col("dispatch_time").alias("__row_time")] if keep_row_key else []),
    )


def usable_coordinates(df: DataFrame) -> Column:
    """The reports' coordinate check: point_y > 1 and -76 < point_x < -73 (NULL fails)."""
    return F.coalesce(
        (F.col("point_y") > 1) & (F.col("point_x") > -76) & (F.col("point_x") < -73), F.lit(False)
    )


def with_feet(df: DataFrame, lon: str = "lng", lat: str = "lat") -> DataFrame:
    """Add ``x_ft``, ``y_ft``: the point projected to state-plane feet (NULL if lon or lat is NULL)."""
    p = project_point(F.col(lon), F.col(lat))
    return df.withColumn("x_ft", p["x"]).withColumn("y_ft", p["y"])


def place_incidents(prepared: DataFrame) -> DataFrame:
    """Prepared incidents that pass the coordinate check, with state-plane feet."""
    return with_feet(prepared.where(usable_coordinates(prepared)))


def select_night_licenses(licenses: DataFrame, types: Sequence[str] = presets.NIGHT_LICENSE_TYPES,
                          substring: str = presets.NIGHT_LICENSE_SUBSTRING) -> DataFrame:
    """Night venue licences of any status, with state-plane feet (NULL geometry kept)."""
    t = F.col("licensetype")
    kept = licenses.where(t.isin(list(types)) | t.contains(substring))
    p = project_point(F.col("geometry")["x"], F.col("geometry")["y"])
    return kept.select(
        *NIGHT_LICENSE_COLUMNS[:-2], p["x"].alias("x_ft"), p["y"].alias("y_ft"),
    )


def corridors_in_feet(corridors: DataFrame) -> DataFrame:
    """Corridor polygons with closed rings, projected to state-plane feet."""
    return corridors.select("objectid", "name", project_polygon(repair_polygon_sql("geometry")).alias("geometry"))


def since(incidents: DataFrame, year: int | None) -> DataFrame:
    """Leave out dispatch dates that, as text, sort before the year after ``year``.

    The exact test on the parsed year stays with the caller; this bound is one that the
    Parquet scan can use to skip files and row groups.
    """
    return incidents if year is None else incidents.where(F.col("dispatch_date") >= str(year + 1))


def valid_on(date_col: Column, issued: Column, expires: Column) -> Column:
    """Licence valid on a date: issued < date at midnight < expires; NULL dates give NULL."""
    d = tm.timestamp_at_midnight(date_col)
    return (issued < d) & (d < expires)


def by_proximity(points: DataFrame, licenses: DataFrame, radius: float = presets.NEAR_VENUE_FEET,
                 active_status: str = "Active") -> DataFrame:
    """Each placed incident once, labelled by nearness to a currently active night licence."""
    lic = select_night_licenses(licenses).where(F.col("licensestatus") == active_status)
    flagged = proximity_flag(points, lic, radius, flag="__near")
    return flagged.withColumn(
        "proximity",
        F.when(F.col("__near"), F.lit(f"Within {radius:g} ft")).otherwise(F.lit(f"Over {radius:g} ft Away")),
    ).drop("__near")


def corridor_matches(points: DataFrame, corridors: DataFrame, how: str = "left") -> DataFrame:
    """Each placed incident matched to every corridor that contains or touches it (state-plane feet)."""
    pts = points.withColumn("__pt", F.when(F.col("x_ft").isNotNull(), F.struct(
        F.col("x_ft").alias("x"), F.col("y_ft").alias("y"))))
    out = point_in_polygon_join(
        pts, corridors_in_feet(corridors), how=how, point="__pt",
        polygon_columns=["objectid", "name"], polygon_prefix="corridor_", cell_size=CORRIDOR_CELL_FEET,
    )
    return out.drop("__pt")


def resolve_near_venues(incidents: DataFrame, licenses: DataFrame, corridors: DataFrame,
                        night_only: bool = True, radius: float = presets.NEAR_VENUE_FEET) -> DataFrame:
    """Per firearm incident: is it in a corridor and near a licence valid that day?

    Among the incident's pairs (night licence within ``radius`` and valid on the
    dispatch date) x (corridor containing the incident), the pair with the lowest
    licence id, then lowest corridor id, is chosen; the incident is near when that
    licence has a legal name.  Every prepared incident is returned once, with
    ``near`` (boolean) and ``corridor_objectid`` of the chosen pair.
    """
    prepared = prepare_incidents(incidents, keep=presets.FIREARM_OFFENCES, night_only=night_only, carry=COORDINATES,
                                 keep_row_key=True)
    placed = usable_coordinates(prepared)
    p = project_point(F.col("lng"), F.col("lat"))
    pts = prepared.withColumn("x_ft", F.when(placed, p["x"])).withColumn("y_ft", F.when(placed, p["y"]))
    # Every corridor holding the incident pairs with every valid licence, so the
    # chosen corridor is simply the lowest one holding it: collapse the corridor
    # matches first and probe for licences once per incident, not per corridor.
    # Grouping on the deduplicated row's own key keeps the rows where the
    # deduplication put them (no shuffle), here and in the choice below.
    row = [*ROW_KEY, *COORDINATES, "year", "dotw", "hour", "dispatch_date", "x_ft", "y_ft"]
    in_corridor = corridor_matches(pts, corridors, how="left").groupBy(*row).agg(
        F.min("corridor_objectid").alias("corridor_objectid"))
    # Incidents outside every corridor cannot be near; give them no coordinates
    # so the distance join does not probe for them.
    probe = (
        in_corridor
        .withColumn("__x", F.when(F.col("corridor_objectid").isNotNull(), F.col("x_ft")))
        .withColumn("__y", F.when(F.col("corridor_objectid").isNotNull(), F.col("y_ft")))
    )
    lic = select_night_licenses(licenses).select(
        "objectid", "legalname", "initialissuedate", "expirationdate", "x_ft", "y_ft")
    valid = valid_on(F.col("dispatch_date"), F.col("license_initialissuedate"), F.col("license_expirationdate"))
    pairs = within_distance_join(
        probe, lic, radius, how="left", point_x="__x", point_y="__y",
        site_columns=["objectid", "legalname", "initialissuedate", "expirationdate"],
        site_prefix="license_", distance_col=None, condition=F.coalesce(valid, F.lit(False)),
    )
    # Fixed-width aggregates (hash aggregation, no sort): the chosen licence is
    # the lowest valid licence id, the chosen corridor the lowest corridor id.
    pair = F.col("license_objectid").isNotNull() & F.col("corridor_objectid").isNotNull()
    per_incident = pairs.groupBy(*row).agg(
        F.min_by(F.col("license_legalname").isNotNull(), F.when(pair, F.col("license_objectid"))).alias("__named"),
        F.min(F.when(pair, F.col("corridor_objectid"))).alias("corridor_objectid"),
    )
    return per_incident.select(
        "objectid", "year", "dotw", "hour",
        F.coalesce(F.col("__named"), F.lit(False)).alias("near"), "corridor_objectid",
    )


def night_firearm_in_corridors(incidents: DataFrame, corridors: DataFrame) -> DataFrame:
    """One row per (night firearm incident, corridor containing it): the incident's fields and ``corridor_name``."""
    pts = place_incidents(prepare_incidents(incidents, keep=presets.FIREARM_OFFENCES, night_only=True,
                                            carry=COORDINATES))
    return corridor_matches(pts, corridors, how="inner")


def corridor_year_counts(incidents: DataFrame, corridors: DataFrame) -> DataFrame:
    """Night firearm incidents per (corridor name, year), counting each corridor an incident lies in."""
    matched = night_firearm_in_corridors(incidents, corridors)
    return matched.groupBy(F.col("corridor_name").alias("name"), "year").agg(F.count(F.lit(1)).alias("n"))


# ---------------------------------------------------------------------------
# Queries
# ---------------------------------------------------------------------------


def incident_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violent incidents counted once, labels merged, with calendar and day-part fields."""
    return prepare_incidents(Tables(spark, data_dir).incidents).select(*PREPARED_COLUMNS)


def incident_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared violent incidents with usable coordinates, in state-plane feet."""
    inc = prepare_incidents(Tables(spark, data_dir).incidents, carry=COORDINATES)
    return place_incidents(inc).select(*POINT_COLUMNS)


def night_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Night venue licences of any status, as state-plane points."""
    return select_night_licenses(Tables(spark, data_dir).licenses)


def violent_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violent incidents per year, month and day part."""
    inc = prepare_incidents(Tables(spark, data_dir).incidents, carry=())
    return inc.groupBy("year", "month", "after_six").agg(F.count(F.lit(1)).alias("n"))


def firearm_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly firearm incidents per offence label."""
    inc = prepare_incidents(Tables(spark, data_dir).incidents, keep=presets.FIREARM_OFFENCES, carry=())
    return inc.groupBy("text_general_code", tm.month_start("dispatch_date").alias("date")).agg(
        F.count(F.lit(1)).alias("n"))


def firearm_by_day_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly firearm incidents by day part."""
    inc = prepare_incidents(Tables(spark, data_dir).incidents, keep=presets.FIREARM_OFFENCES, carry=())
    return inc.groupBy("after_six", tm.month_start("dispatch_date").alias("date")).agg(
        F.count(F.lit(1)).alias("n"))


def firearm_by_hour(spark: SparkSession, data_dir: str, min_year: int | None = 2020) -> DataFrame:
    """Firearm incidents by hour and weekday, for years after ``min_year`` (all years if None)."""
    incidents = since(Tables(spark, data_dir).incidents, min_year)
    inc = prepare_incidents(incidents, keep=presets.FIREARM_OFFENCES, carry=())
    if min_year is not None:
        inc = inc.where(F.col("year") > min_year)
    return inc.groupBy("hour", "dotw").agg(F.count(F.lit(1)).alias("n"))


def firearm_by_hour_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Firearm incidents by hour and weekday over every year of the table."""
    return firearm_by_hour(spark, data_dir, min_year=None)


def _proximity_profile(spark, data_dir, labels, min_year, night_only, keys):
    t = Tables(spark, data_dir)
    inc = prepare_incidents(since(t.incidents, min_year), keep=labels, night_only=night_only, carry=COORDINATES)
    if min_year is not None:
        inc = inc.where(F.col("year") > min_year)
    flagged = by_proximity(place_incidents(inc), t.licenses)
    return flagged.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def serious_by_proximity(spark: SparkSession, data_dir: str, min_year: int = 2020) -> DataFrame:
    """Serious incidents after ``min_year`` by nearness to an active night venue, weekday and hour."""
    return _proximity_profile(spark, data_dir, presets.SERIOUS_OFFENCES, min_year, False,
                              ["proximity", "dotw", "hour"])


def firearm_by_proximity(spark: SparkSession, data_dir: str, min_year: int = 2020) -> DataFrame:
    """Firearm incidents after ``min_year`` by nearness to an active night venue, weekday and hour."""
    return _proximity_profile(spark, data_dir, presets.FIREARM_OFFENCES, min_year, False,
                              ["proximity", "dotw", "hour"])


def proximity_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly night firearm incidents by nearness to an active night venue, all years."""
    t = Tables(spark, data_dir)
    inc = prepare_incidents(t.incidents, keep=presets.FIREARM_OFFENCES, night_only=True, carry=COORDINATES)
    flagged = by_proximity(place_incidents(inc), t.licenses)
    return flagged.groupBy("proximity", tm.month_start("dispatch_date").alias("date")).agg(
        F.count(F.lit(1)).alias("n"))


def corridor_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly night firearm incidents inside and outside commercial corridors."""
    t = Tables(spark, data_dir)
    pts = place_incidents(prepare_incidents(t.incidents, keep=presets.FIREARM_OFFENCES, night_only=True,
                                            carry=COORDINATES))
    matched = corridor_matches(pts, t.corridors, how="left")
    label = F.when(F.col("corridor_objectid").isNotNull(), F.lit("Inside Corridor")).otherwise(
        F.lit("Outside Corridor"))
    return matched.groupBy(label.alias("in_corridor"), tm.month_start("dispatch_date").alias("date")).agg(
        F.count(F.lit(1)).alias("n"))


def named_corridors_by_year(spark: SparkSession, data_dir: str, word: str = "South") -> DataFrame:
    """Yearly night firearm incidents in corridors whose name contains ``word``."""
    t = Tables(spark, data_dir)
    counts = corridor_year_counts(t.incidents, t.corridors.where(F.col("name").contains(word)))
    return counts.select("name", "year", "n")


def _layer(t: Tables) -> DataFrame:
    counts = corridor_year_counts(t.incidents, t.corridors)
    polys = t.corridors.select("objectid", "name", "geometry")
    # Both sides are small after aggregation; the corridor table is fixed-size.
    return polys.join(counts.where(F.col("n") > 0), "name", "inner")


def corridor_year_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly night firearm incidents per corridor polygon, with the polygon, for mapping."""
    return _layer(Tables(spark, data_dir)).select("objectid", "name", "year", "n", "geometry")


MATRIX_YEARS = tuple(range(2017, 2025))


def corridor_matrix_from(incidents: DataFrame, corridors: DataFrame,
                         years: Sequence[int] = MATRIX_YEARS) -> DataFrame:
    # One aggregate straight from the matched rows: a counter per year column.
    matched = night_firearm_in_corridors(incidents, corridors)
    wide = matched.groupBy(F.col("corridor_name").alias("name")).agg(*[
        F.count_if(F.col("year") == y).cast("long").alias(f"y{y}") for y in years
    ])
    wide = wide.withColumn("total", sum((F.col(f"y{y}") for y in years), F.lit(0)).cast("long"))
    wide = wide.where(F.col("total") > 0)
    polys = corridors.select("objectid", "name", "geometry")
    return polys.join(wide, "name", "inner").select(
        "objectid", "name", *[f"y{y}" for y in years], "total", "geometry")


def corridor_year_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Night firearm incidents per corridor polygon, one column per year, a total and the polygon."""
    t = Tables(spark, data_dir)
    return corridor_matrix_from(t.incidents, t.corridors)


def corridor_ranking(spark: SparkSession, data_dir: str, year: int = 2023) -> DataFrame:
    """Corridor names ranked by night firearm incidents in ``year``, most first.

    The ranking window runs over one row per corridor name (a fixed-size table).
    """
    t = Tables(spark, data_dir)
    counts = corridor_year_counts(since(t.incidents, year - 1), t.corridors).where(F.col("year") == year)
    w = Window.orderBy(F.col("n").desc(), F.col("name").asc())
    return counts.select(F.row_number().over(w).cast("int").alias("position"), "name", "year", "n")


def corridor_series_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per corridor name with its (year, n) series, ascending by year."""
    t = Tables(spark, data_dir)
    counts = corridor_year_counts(t.incidents, t.corridors).where(
        F.col("year").isNotNull() & (F.col("n") > 0))
    return counts.groupBy("name").agg(
        F.array_sort(F.collect_list(F.struct(F.col("year").cast("int").alias("year"), F.col("n").alias("n"))))
        .alias("series"))


def near_venue_by_corridor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly night firearm incidents in a corridor and within 200 ft of a licence valid that day."""
    t = Tables(spark, data_dir)
    near = resolve_near_venues(t.incidents, t.licenses, t.corridors).where(F.col("near"))
    counts = near.groupBy("corridor_objectid", "year").agg(F.count(F.lit(1)).alias("n"))
    named = counts.join(t.corridors.select(F.col("objectid").alias("corridor_objectid"), "name"), "corridor_objectid")
    return named.groupBy("name", "year").agg(F.sum("n").cast("long").alias("buffer_200ft"))


def near_venue_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Firearm incidents (any hour) in corridors near a licence valid that day, by weekday and hour."""
    t = Tables(spark, data_dir)
    near = resolve_near_venues(t.incidents, t.licenses, t.corridors, night_only=False).where(F.col("near"))
    return near.groupBy("dotw", "hour").agg(F.count(F.lit(1)).alias("n"))


def near_venue_vs_citywide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly night firearm incidents near valid venues in corridors, beside the citywide count.

    One pass: every night firearm incident (bad coordinates included) flows
    through the corridor and venue joins, then one aggregate per year counts
    all of them (``n``) and the near ones (``near_license``).
    """
    t = Tables(spark, data_dir)
    resolved = resolve_near_venues(t.incidents, t.licenses, t.corridors)
    yearly = resolved.groupBy("year").agg(
        F.count_if(F.col("near")).alias("near_license"), F.count(F.lit(1)).alias("n"))
    return yearly.where(F.col("near_license") > 0).select(
        F.col("year").cast("int").alias("year"), "near_license", "n")


def incident_license_pairs(spark: SparkSession, data_dir: str,
                           radius: float = presets.NEAR_VENUE_FEET) -> DataFrame:
    """Every placed violent incident with each night licence within ``radius`` ft, flagged by validity."""
    t = Tables(spark, data_dir)
    pts = place_incidents(prepare_incidents(t.incidents, carry=COORDINATES))
    lic = select_night_licenses(t.licenses).where(F.col("x_ft").isNotNull())
    pairs = within_distance_join(
        pts, lic, radius, how="left",
        site_columns=["objectid", "legalname", "initialissuedate", "expirationdate"], site_prefix="license_",
    )
    valid = valid_on(F.col("dispatch_date"), F.col("license_initialissuedate"), F.col("license_expirationdate"))
    dated = (F.col("dispatch_date").isNotNull() & F.col("license_initialissuedate").isNotNull()
             & F.col("license_expirationdate").isNotNull())
    active = F.when(F.col("license_objectid").isNotNull() & dated, if_else(valid, "Active", "Inactive"))
    return pairs.select(
        "objectid", "license_objectid", F.col("license_legalname").alias("legalname"), "distance_ft",
        active.alias("active_license"),
    )


def incident_corridor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every placed violent incident matched to each corridor containing or touching it."""
    t = Tables(spark, data_dir)
    pts = place_incidents(prepare_incidents(t.incidents, carry=COORDINATES))
    matched = corridor_matches(pts, t.corridors, how="left")
    return matched.select("objectid", "year", "corridor_objectid", F.col("corridor_name").alias("name"))


def night_firearm_points(incidents: DataFrame) -> DataFrame:
    """Night firearm incidents of all years, counted once, with usable coordinates in state-plane feet."""
    return place_incidents(prepare_incidents(incidents, keep=presets.FIREARM_OFFENCES, night_only=True, carry=COORDINATES))


def incident_hot_spots(spark: SparkSession, data_dir: str, radius: float = presets.NEAR_VENUE_FEET,
                       min_incidents: int = 5) -> DataFrame:
    """Places where night firearm incidents cluster: connected groups of densely surrounded incidents.

    An incident is dense with ``min_incidents`` within ``radius`` feet, itself included; dense incidents
    within that distance share a hot spot.
    """
    pts = night_firearm_points(Tables(spark, data_dir).incidents)
    groups = dense_groups(pts, radius, min_incidents)
    places = pts.groupBy("x_ft", "y_ft").agg(
        F.count(F.lit(1)).alias("n"), F.min("dispatch_date").alias("first"), F.max("dispatch_date").alias("last"))
    n = F.sum("n")
    return places.join(groups, ["x_ft", "y_ft"]).groupBy(F.col("group").alias("hot_spot")).agg(
        n.alias("n"), (F.sum(F.col("x_ft") * F.col("n")) / n).alias("x_ft"), (F.sum(F.col("y_ft") * F.col("n")) / n).alias("y_ft"),
        F.min("first").alias("first_date"), F.max("last").alias("last_date"))


SQUARE_FEET_PER_SQUARE_MILE = 5280 ** 2


def corridor_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each commercial corridor with its area, active night venues, night bike departures and night firearm incidents.

    The three kinds of points are matched with the corridors in one join.
    """
    t = Tables(spark, data_dir)
    trips = with_feet(night_trips(t.bike_trips).select("start_lon", "start_lat"), "start_lon", "start_lat")
    venues = select_night_licenses(t.licenses).where(F.col("licensestatus") == "Active")
    layers = {"venues": venues, "trips": trips, "incidents": night_firearm_points(t.incidents)}
    points = reduce(DataFrame.unionByName, [
        layer.where(F.col("x_ft").isNotNull() & F.col("y_ft").isNotNull()).select("x_ft", "y_ft", F.lit(name).alias("layer"))
        for name, layer in layers.items()])
    # Many points share a place, a dock or a block: count them before they are matched.
    points = points.groupBy("layer", "x_ft", "y_ft").agg(F.count(F.lit(1)).alias("n"))
    counts = corridor_matches(points, t.corridors, how="inner").groupBy("corridor_objectid").agg(
        *[F.sum(F.when(F.col("layer") == name, F.col("n")).otherwise(0)).alias(name) for name in layers])
    area = polygon_area(project_polygon_sql(repair_polygon_sql("geometry"))) / SQUARE_FEET_PER_SQUARE_MILE
    corridors = t.corridors.select("objectid", "name", area.alias("area_sqmi"))
    joined = corridors.join(counts, F.col("objectid") == F.col("corridor_objectid"), "left")
    return joined.select("objectid", "name", "area_sqmi", *[F.coalesce(name, F.lit(0)).alias(name) for name in layers],
                         F.try_divide(F.coalesce("incidents", F.lit(0)).cast("double"), "area_sqmi").alias("incidents_per_sqmi"))


PHASES = ("Before", "During", "After")


def venue_incident_phases(spark: SparkSession, data_dir: str, radius: float = presets.NEAR_VENUE_FEET) -> DataFrame:
    """Yearly rate of night firearm incidents near each night venue before, during and after its licence.

    Dates are compared at midnight: up to the issue date counts as before, from the expiry date on
    as after.  Phases without incidents have zero, and rates are per 365 days of the phase within the
    span of the incident table.
    """
    t = Tables(spark, data_dir)
    issued, expires = F.col("initialissuedate"), F.col("expirationdate")
    venues = select_night_licenses(t.licenses).where(F.col("x_ft").isNotNull() & F.col("y_ft").isNotNull() & (expires > issued))
    # Incidents of one place and day are alike here, so a busy address makes few pairs.
    incidents = night_firearm_points(t.incidents).where(F.col("dispatch_date").isNotNull()).groupBy("x_ft", "y_ft", "dispatch_date").agg(
        F.count(F.lit(1)).alias("__n"))
    pairs = within_distance_join(incidents, venues, radius, how="inner", site_prefix="v_", distance_col=None,
                                 site_columns=["objectid", "initialissuedate", "expirationdate"])
    day = tm.timestamp_at_midnight(F.col("dispatch_date"))
    phase = F.when(day <= F.col("v_initialissuedate"), "Before").when(day < F.col("v_expirationdate"), "During").otherwise("After")
    counts = pairs.groupBy(F.col("v_objectid").alias("__venue")).agg(
        *[F.sum(F.when(phase == p, F.col("__n")).otherwise(0)).alias(f"n_{p}") for p in PHASES])

    dates = tm.parse_date(F.col("dispatch_date"))
    span = t.incidents.agg(F.min(dates).alias("__from"), F.max(dates).alias("__to"))
    total = F.coalesce(F.datediff("__to", "__from") + 1, F.lit(0))

    def within(days: Column) -> Column:
        return F.greatest(F.lit(0), F.least(days, total))

    until_issue = within(F.datediff(F.to_date(issued), "__from") + 1)
    first_after = F.when(expires == F.date_trunc("day", expires), F.to_date(expires)).otherwise(F.date_add(F.to_date(expires), 1))
    from_expiry = within(F.datediff("__to", first_after) + 1)
    phases = F.array(*[F.struct(F.lit(p).alias("phase"), F.coalesce(f"n_{p}", F.lit(0)).alias("n"), days.cast("long").alias("days")) for p, days in zip(
        PHASES, (until_issue, total - until_issue - from_expiry, from_expiry))])
    rows = venues.join(F.broadcast(span)).join(counts, F.col("objectid") == F.col("__venue"), "left")
    rows = rows.select(F.col("objectid").alias("license_objectid"), "legalname", F.explode(phases).alias("p"))
    return rows.select("license_objectid", "legalname", "p.*", F.try_divide(365.0 * F.col("p.n"), F.col("p.days")).alias("per_year"))


def corridor_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Night visitors of each commercial corridor by bike: how many, from how far, and from which districts.

    Trips between the same two places are counted before they are matched, as all trips run
    between a few hundred docks.
    """
    t = Tables(spark, data_dir)
    hour = F.hour(tm.parse_month_day_year_time(F.col("end_time")))
    places = t.bike_trips.where((hour >= 21) | (hour < 4)).groupBy("start_lon", "start_lat", "end_lon", "end_lat").agg(
        F.count(F.lit(1)).alias("n"))
    start = project_point(F.col("start_lon"), F.col("start_lat"))
    visits = corridor_matches(with_feet(places, "end_lon", "end_lat").withColumn("__start", start), t.corridors, how="inner")
    miles = F.sqrt(F.pow(F.col("x_ft") - F.col("__start")["x"], 2) + F.pow(F.col("y_ft") - F.col("__start")["y"], 2)) / 5280
    known = F.sum(F.when(F.col("__start").isNotNull(), F.col("n")))
    totals = visits.groupBy("corridor_objectid").agg(
        F.sum("n").alias("visits"), F.try_divide(F.sum(miles * F.col("n")), known).alias("mean_miles"))

    districts = t.districts.select("district", project_polygon(repair_polygon_sql("geometry")).alias("geometry"))
    from_where = point_in_polygon_join(visits.select("corridor_objectid", "n", "__start"), districts, how="left", point="__start",
                                       polygon_columns=["district"], polygon_prefix="", cell_size=4 * CORRIDOR_CELL_FEET)
    origin = F.struct(F.col("district").isNull().alias("unknown"), "district", "n")
    # At most one entry per district and corridor.
    origins = from_where.groupBy("corridor_objectid", "district").agg(F.sum("n").alias("n")).groupBy(
        F.col("corridor_objectid").alias("__corridor")).agg(F.sort_array(F.collect_list(origin)).alias("origins"))

    rows = t.corridors.select("objectid", "name").join(totals, F.col("objectid") == F.col("corridor_objectid"), "left").join(
        origins, F.col("objectid") == F.col("__corridor"), "left")
    visited = F.coalesce("visits", F.lit(0))
    average = F.avg(visited).over(Window.partitionBy(F.lit(0)))
    return rows.select(
        "objectid", "name", visited.alias("visits"), F.try_divide(F.lit(100.0) * visited, average).alias("pct_of_average"), "mean_miles",
        F.coalesce(F.transform("origins", lambda o: F.struct(o["district"].alias("district"), o["n"].alias("n"))),
                   F.array().cast("array<struct<district:int,n:bigint>>")).alias("origins"))


def _block_centres(rows: DataFrame) -> DataFrame:
    """Per block, its incidents that are ``__usable`` and their median longitude and latitude.

    Equal positions are counted first, so a block with very many incidents at a few places is
    small; the middle ones are then found from running counts, without gathering a block's rows.
    """
    counted = F.count_if(F.col("__usable") & F.col("location_block").isNotNull())
    ranked = rows.groupBy("location_block", "lng", "lat").agg(counted.alias("n")).where("n > 0")
    block = Window.partitionBy("location_block")
    for axis in ("lng", "lat"):
        # Row by row, as a longitude can come again with another latitude.
        running = block.orderBy(axis).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ranked = ranked.withColumn(f"{axis}_upto", F.sum("n").over(running))
    ranked = ranked.withColumn("size", F.sum("n").over(block))
    low, high = F.expr("(size + 1) div 2"), F.expr("size div 2 + 1")

    def median(axis: str) -> Column:
        upto = F.col(f"{axis}_upto")
        at = [F.max(F.when((upto - F.col("n") < rank) & (upto >= rank), F.col(axis))) for rank in (low, high)]
        return ((at[0] + at[1]) / 2).alias(f"{axis}_block")

    return ranked.groupBy(F.col("location_block").alias("__block")).agg(F.first("size").alias("size"), median("lng"), median("lat"))


def incident_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every incident with a position: its own, or the centre of its block where its own is unusable."""
    rows = Tables(spark, data_dir).incidents.select("objectid", "location_block", *COORDINATES).distinct()
    usable = usable_coordinates(rows) & F.coalesce((F.col("lat") > 1) & (F.col("lng") > -76) & (F.col("lng") < -73), F.lit(False))
    rows = rows.withColumn("__usable", usable)
    # No centre has a null block, so null blocks match nothing.  A plain equality would make Spark filter the rows
    # to be counted as it reads them, and so read and shuffle all incidents a second time.
    found = rows.join(_block_centres(rows), F.col("location_block").eqNullSafe(F.col("__block")), "left")
    own = F.col("__usable")
    return found.select(
        "objectid", "location_block", *[F.when(own, F.col(c)).otherwise(F.col(f"{c}_block")).alias(c) for c in ("lng", "lat")],
        F.when(own, "given").when(F.col("size").isNotNull(), "block").alias("source"),
        F.coalesce("size", F.lit(0)).alias("block_incidents"))
