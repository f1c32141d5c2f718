"""Bike-share trip profiles: weekly counts, hourly profiles and night departures by station."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterhours.functions import temporal as tm
from afterhours.sources.tables import Tables

TRIP_COLUMNS = [
    "trip_id", "start_ts", "interval60", "interval15", "week", "dotw", "hour", "month", "year",
    "start_station", "start_lon", "start_lat",
]


def prepare_trips(trips: DataFrame) -> DataFrame:
    """Trips with the parsed start time and its hour, quarter-hour, week and weekday buckets."""
    ts = tm.parse_month_day_year_time(F.col("start_time"))
    return trips.withColumn("start_ts", ts).select(
        "trip_id", "start_ts",
        tm.floor_hour("start_ts").alias("interval60"), tm.floor_minutes("start_ts", 15).alias("interval15"),
        tm.week_of_year("start_ts").alias("week"), tm.weekday_label("start_ts").alias("dotw"),
        F.hour("start_ts").alias("hour"), F.month("start_ts").alias("month"), F.year("start_ts").alias("year"),
        "start_station", "start_lon", "start_lat",
    )


def trips_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per week of the year (repeated rows kept, as in the source files)."""
    t = prepare_trips(Tables(spark, data_dir).bike_trips)
    return t.groupBy("week").agg(F.count(F.lit(1)).alias("n"))


def trips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly trip profile per month label and day type, with empty hours as zero."""
    t = prepare_trips(Tables(spark, data_dir).bike_trips).where(F.col("start_ts").isNotNull())
    # One aggregate with a counter per hour, then one row per hour: empty hours
    # come out as zero without a second pass to find the groups or a join.
    per_group = t.groupBy(
        tm.month_label("start_ts").alias("month"), tm.day_type("start_ts").alias("day_type"),
    ).agg(*[F.count_if(F.col("hour") == h).alias(f"__h{h}") for h in range(24)])
    hours = per_group.select("month", "day_type", F.posexplode(F.array(*[F.col(f"__h{h}") for h in range(24)])))
    return hours.select("month", "day_type", F.col("pos").alias("hour"), F.col("col").cast("long").alias("n"))


def night_trips(trips: DataFrame, night_from: int = 21, night_to: int = 3) -> DataFrame:
    """Prepared trips that start at night, from 21:00 to 03:59 by default."""
    return prepare_trips(trips).where((F.col("hour") >= night_from) | (F.col("hour") <= night_to))


def night_trips_by_station(spark: SparkSession, data_dir: str, night_from: int = 21, night_to: int = 3) -> DataFrame:
    """Night departures (21:00 to 03:59 by default) per start station and month label."""
    night = night_trips(Tables(spark, data_dir).bike_trips, night_from, night_to)
    return night.groupBy(
        "start_station", "start_lon", "start_lat", tm.month_label("start_ts").alias("month"),
    ).agg(F.count(F.lit(1)).alias("n"))
