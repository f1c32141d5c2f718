"""Declared schemas of the input tables and a reader for a folder of them.

Each input table is one Parquet dataset named ``<table>.parquet`` in a data
folder.  Reading with a declared schema keeps the job independent of schema
inference and lets Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
RING = T.ArrayType(POINT)
POLYGON = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("parts", T.ArrayType(T.ArrayType(RING))),
    ]
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampNTZType()

SCHEMAS: dict[str, T.StructType] = {
    "incidents": _schema(
        ("objectid", L), ("dc_key", S), ("dc_dist", S), ("psa", S), ("location_block", S),
        ("ucr_general", I), ("text_general_code", S), ("dispatch_date_time", TS),
        ("dispatch_date", S), ("dispatch_time", S), ("point_x", D), ("point_y", D),
        ("lat", D), ("lng", D),
    ),
    "licenses": _schema(
        ("objectid", L), ("licensenum", S), ("licensetype", S), ("licensestatus", S),
        ("legalname", S), ("business_name", S), ("address", S), ("council_district", S),
        ("opa_account_num", S), ("initialissuedate", TS), ("expirationdate", TS),
        ("inactivedate", TS), ("geometry", POINT),
    ),
    "zones": _schema(("objectid", L), ("long_code", S), ("zoninggroup", S), ("geometry", POLYGON)),
    "corridors": _schema(("objectid", L), ("name", S), ("corridor_type", S), ("geometry", POLYGON)),
    "districts": _schema(("district", I), ("name", S), ("geometry", POLYGON)),
    "wage_tax": _schema(
        ("rowid", L), ("date", S), ("fiscal_year", I), ("fiscal_quarter", I), ("sector", S), ("total", D),
    ),
    "tax_collections": _schema(("rowid", L), ("name", S), ("date", S), ("fiscal_year", I), ("total", D)),
    "grants": _schema(
        ("x", L), ("svog_grantee", S), ("account_venue", S), ("city", S), ("state", S),
        ("address_full", S), ("svog_amount", D), ("lon", D), ("lat", D),
    ),
    "bike_trips": _schema(
        ("trip_id", L), ("duration", I), ("start_time", S), ("end_time", S), ("start_station", L),
        ("start_lat", D), ("start_lon", D), ("end_station", L), ("end_lat", D), ("end_lon", D),
        ("bike_id", S), ("bike_type", S), ("plan_duration", I), ("trip_route_category", S),
        ("passholder_type", S),
    ),
}


WIDE_TABLE = "wage_wide"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema.

    The wide tax workbook has one column per sector, whichever sectors it covers, so its
    columns come from the file.
    """
    if name == WIDE_TABLE:
        wide = spark.read.parquet(table_path(data_dir, name))
        return wide.select(*[F.col(f"`{c}`").cast("date" if c == "date" else "double").alias(c) for c in wide.columns])
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor for the input tables of one data folder: ``Tables(spark, d).incidents``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS or name == WIDE_TABLE:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
