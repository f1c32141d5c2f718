"""Landing jobs: turn raw extracts into clean tables in shared storage.

Each job reads its input with a declared schema, writes its tables into a
new run folder below the shared checkpoint folder (or below ``out_dir``) and
returns the written table.  Nothing is ever replaced or deleted: a rerun after
a failure writes the same tables again in a folder of its own, and a half
written folder from a stopped run is simply left behind without a success
marker.  Rows with unusable coordinates are never dropped; they are listed in a
quarantine table beside the main one.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from afterhours.plans.bikes import TRIP_COLUMNS, prepare_trips
from afterhours.plans.incidents import corridor_matrix_from, near_venue_vs_citywide
from afterhours.plans.zoning import repair_zones, with_license_points
from afterhours.session import shared_dir
from afterhours.sources.runs import last_change, newest_run, run_folder
from afterhours.sources.scans import geojson_scan, in_ranges, time_range_scan
from afterhours.sources.sinks import feature_text, geojson_sink, table_sink
from afterhours.sources.tables import SCHEMAS, Tables, table_path

DEFAULT_INCIDENT_RANGES = (("2017-01-01", "2024-06-01"),)

# Bumped whenever the layout of a landed table or stream output changes, so a
# rerun never resumes a checkpoint or appends to a table written in an older layout.
OUTPUT_LAYOUT = "3"


def default_output(spark: SparkSession, data_dir: str, name: str) -> str:
    """Stable output folder for a table landed from ``data_dir``, below the shared checkpoint folder."""
    place = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    tag = hashlib.sha1(place.encode()).hexdigest()[:10]
    return shared_dir(spark, "landed", f"layout{OUTPUT_LAYOUT}", tag, name)


# ---------------------------------------------------------------------------
# Incidents
# ---------------------------------------------------------------------------


def coordinate_problem(df: DataFrame):
    """Why a row's coordinates are unusable, or NULL when they are fine."""
    x, y, lng, lat = (F.col(c) for c in ("point_x", "point_y", "lng", "lat"))
    return (
        F.when(x.isNull() | y.isNull(), F.lit("missing point_x/point_y"))
        .when(lng.isNull() | lat.isNull(), F.lit("missing lng/lat"))
        .when((x == 0) | (y == 0), F.lit("zero coordinates"))
        .when(~((y > 1) & (x > -76) & (x < -73)), F.lit("out of range"))
    )


def land_incidents(raw: DataFrame, ranges: Sequence[tuple[str, str]] = DEFAULT_INCIDENT_RANGES) -> DataFrame:
    """Distinct incident rows inside the ranges, with their calendar year.

    Overlapping ranges are a single OR predicate, so a row is read once.  The rows are shuffled
    once, into ranges of year and ``objectid``: exact repeats across extracts meet in one task and
    collapse there, and a task's rows belong to few years.
    """
    kept = raw.where(in_ranges(F.col("dispatch_date_time"), ranges)).withColumn("year", F.year("dispatch_date_time"))
    return kept.repartitionByRange("year", "objectid").dropDuplicates()


def incident_ingest(spark: SparkSession, data_dir: str,
                    ranges: Sequence[tuple[str, str]] = DEFAULT_INCIDENT_RANGES,
                    out_dir: str | None = None) -> DataFrame:
    """Land the incident extract for the given half-open time ranges as a year-partitioned table."""
    run = run_folder(out_dir or default_output(spark, data_dir, _landing_name(ranges)))
    raw = Tables(spark, data_dir).incidents
    table_sink(land_incidents(raw, ranges), os.path.join(run, "incidents"), partition_by=["year"])
    table = spark.read.parquet(os.path.join(run, "incidents"))
    quarantine = table.where(coordinate_problem(table).isNotNull()).select(
        "objectid", "dc_key", "year", coordinate_problem(table).alias("problem"))
    table_sink(quarantine, os.path.join(run, "quarantine"))
    cols = [f.name for f in SCHEMAS["incidents"].fields] + ["year"]
    return table.select(*cols)


def _landing_name(ranges: Sequence[tuple[str, str]]) -> str:
    """Tables landed with different ranges lie in different folders."""
    if tuple(map(tuple, ranges)) == DEFAULT_INCIDENT_RANGES:
        return "incidents"
    return "incidents-" + "-".join(f"{lo}-{hi}" for lo, hi in ranges).translate({ord(c): "_" for c in " :/"})


def landed_incidents(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The landed incident table: the newest finished one, or a new one if the extract has changed since."""
    base = out_dir or default_output(spark, data_dir, "incidents")
    changed = last_change(spark, table_path(data_dir, "incidents"))
    landed = newest_run(spark, base, "incidents", since=changed)
    return incident_ingest(spark, data_dir, out_dir=out_dir) if landed is None else spark.read.parquet(landed)


def landed_incident_slice(spark: SparkSession, data_dir: str,
                          ranges: Sequence[tuple[str, str]] = (("2019-07-01", "2021-07-01"),),
                          out_dir: str | None = None) -> DataFrame:
    """Incidents per police district and month in the given time ranges of the landed incident table.

    The table is partitioned by year, and years outside the ranges are not read.
    """
    rows = time_range_scan(landed_incidents(spark, data_dir, out_dir), "dispatch_date_time", ranges, partition_year="year")
    month = F.trunc("dispatch_date_time", "month").alias("month")
    return rows.groupBy("dc_dist", month).agg(F.count(F.lit(1)).alias("n"))


def incident_period_change(spark: SparkSession, data_dir: str,
                           before: tuple[str, str] = ("2022-06-01", "2023-06-01"),
                           after: tuple[str, str] = ("2023-06-01", "2024-06-01"),
                           out_dir: str | None = None) -> DataFrame:
    """Incidents per police district and offence in two half-open time slices, and the change between them.

    Reads the landed table once, and only the years that a slice touches; an incident that lies in
    both slices counts in both.
    """
    rows = time_range_scan(landed_incidents(spark, data_dir, out_dir), "dispatch_date_time", [before, after], partition_year="year")
    at = F.col("dispatch_date_time")
    counts = rows.groupBy("dc_dist", F.trim("text_general_code").alias("offence")).agg(
        F.count_if(in_ranges(at, [before])).alias("n_before"), F.count_if(in_ranges(at, [after])).alias("n_after"))
    change = F.col("n_after") - F.col("n_before")
    return counts.select("*", change.alias("change"), F.try_divide(F.lit(100.0) * change, F.col("n_before")).alias("pct_change"))


# ---------------------------------------------------------------------------
# Licences and zoning
# ---------------------------------------------------------------------------

LICENSE_COLUMNS = [
    "objectid", "licensenum", "licensetype", "licensestatus", "legalname", "business_name", "address",
    "council_district", "initialissuedate", "expirationdate", "lng", "lat", "x_ft", "y_ft",
]


def license_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the licence layer with point coordinates; licences without geometry are listed apart."""
    run = run_folder(out_dir or default_output(spark, data_dir, "licenses"))
    lic = with_license_points(Tables(spark, data_dir).licenses).select(*LICENSE_COLUMNS)
    table_sink(lic, os.path.join(run, "licenses"))
    table = spark.read.parquet(os.path.join(run, "licenses"))
    unplaced = table.where(F.col("lng").isNull() | F.col("lat").isNull()).select("objectid", "licensenum")
    table_sink(unplaced, os.path.join(run, "unplaced"))
    return table


def zoning_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land zoning polygons with repaired rings and a ``repaired`` flag."""
    out = os.path.join(run_folder(out_dir or default_output(spark, data_dir, "zones")), "zones")
    table_sink(repair_zones(Tables(spark, data_dir).zones), out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------------------
# Bike trips
# ---------------------------------------------------------------------------


def trip_prepare(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land every trip row (repeats kept) with its time buckets."""
    out = os.path.join(run_folder(out_dir or default_output(spark, data_dir, "trips")), "trips")
    table_sink(prepare_trips(Tables(spark, data_dir).bike_trips), out)
    return spark.read.parquet(out).select(*TRIP_COLUMNS)


# ---------------------------------------------------------------------------
# Corridor layer export
# ---------------------------------------------------------------------------


def corridor_feature_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the corridor yearly-count layer as line-delimited GeoJSON, one feature per polygon.

    The run folder holds ``table`` (object id and feature text, Parquet) and
    ``features`` (the GeoJSON lines); the returned DataFrame reads ``table``.
    """
    run = _write_corridor_features(spark, data_dir, out_dir)
    return spark.read.parquet(os.path.join(run, "table"))


def corridor_feature_import(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Corridor names, incident totals and polygons as another program reads them from the exported GeoJSON."""
    run = _write_corridor_features(spark, data_dir, out_dir)
    properties = T.StructType([T.StructField("name", T.StringType()), T.StructField("total", T.LongType())])
    layer = geojson_scan(spark, os.path.join(run, "features"), properties)
    return layer.select("name", "total", F.col("polygon").alias("geometry"))


def _write_corridor_features(spark: SparkSession, data_dir: str, out_dir: str | None) -> str:
    t = Tables(spark, data_dir)
    matrix = corridor_matrix_from(t.incidents, t.corridors)
    props = ["name"] + [c for c in matrix.columns if c.startswith("y")] + ["total"]
    features = matrix.select("objectid", feature_text(props, F.col("geometry")).alias("feature"))
    run = run_folder(out_dir or default_output(spark, data_dir, "corridor_features"))
    table_sink(features, os.path.join(run, "table"))
    written = spark.read.parquet(os.path.join(run, "table"))
    geojson_sink(written, os.path.join(run, "features"))
    return run


def near_venue_comparison(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the yearly counts near valid venues beside the citywide ones, and return the written table."""
    out = os.path.join(run_folder(out_dir or default_output(spark, data_dir, "near_venue")), "comparison")
    table_sink(near_venue_vs_citywide(spark, data_dir), out)
    return spark.read.parquet(out)
