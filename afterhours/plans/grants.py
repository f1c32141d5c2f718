"""Venue relief grants in one city: map points, a summary and a searchable listing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from afterhours import presets
from afterhours.functions.missing import all_present, strict_avg, strict_sum
from afterhours.operators.ranks import exact_median
from afterhours.sources.tables import Tables


def in_city(grants: DataFrame, city: str = "Philadelphia", state: str = "PA") -> DataFrame:
    """Grants whose city and state match exactly (case and blanks matter)."""
    return grants.where((F.col("city") == city) & (F.col("state") == state))


def plain_number(c: Column) -> Column:
    """A number as plain decimal text: no exponent, no trailing zeros, whole numbers without '.0'."""
    text = c.cast("decimal(38,10)").cast("string")
    # Zero has a text of its own: a decimal zero may print with an exponent.
    return F.when(c == 0, F.lit("0")).otherwise(F.regexp_replace(text, r"\.?0+$", ""))


def grant_label(grantee: Column, amount: Column) -> Column:
    """``<grantee>  | Grant $ <amount>``; a missing part prints as NA."""
    return F.concat(
        F.coalesce(grantee, F.lit("NA")), F.lit("  | Grant $ "), F.coalesce(plain_number(amount), F.lit("NA")))


def grant_points(spark: SparkSession, data_dir: str, city: str = "Philadelphia", state: str = "PA",
                 categories: Sequence[str] = presets.GRANT_CATEGORIES) -> DataFrame:
    """One city's grants in the map categories, as labelled points."""
    g = in_city(Tables(spark, data_dir).grants, city, state).where(F.col("account_venue").isin(list(categories)))
    return g.select("x", F.col("account_venue").alias("category"), "lon", "lat",
                    grant_label(F.col("svog_grantee"), F.col("svog_amount")).alias("label"))


def grant_summary(spark: SparkSession, data_dir: str, city: str = "Philadelphia", state: str = "PA") -> DataFrame:
    """Count, total, mean and median of one city's grants (missing if any amount is missing).

    The whole selection is one group, so the exact median is found by distributed
    rank narrowing (:func:`afterhours.operators.ranks.exact_median`) rather than by
    an aggregate that would hold every amount in one buffer.
    """
    g = in_city(Tables(spark, data_dir).grants, city, state).select("svog_amount")
    stats = g.agg(all_present("svog_amount").alias("ok"), F.count("svog_amount").alias("present")).first()
    median = exact_median(g, "svog_amount", count=stats["present"]) if stats["ok"] else None
    return g.agg(
        F.count(F.lit(1)).alias("n"), strict_sum("svog_amount").alias("total"),
        strict_avg("svog_amount").alias("mean"), F.lit(median).cast("double").alias("median"))


def grant_directory(spark: SparkSession, data_dir: str, search: str | None = None,
                    city: str = "Philadelphia", state: str = "PA") -> DataFrame:
    """Listing of one city's grants without coordinates, optionally filtered by a search text."""
    g = in_city(Tables(spark, data_dir).grants, city, state).select(
        F.col("svog_grantee").alias("grantee"), F.col("account_venue").alias("category"), "city", "state",
        F.col("svog_amount").alias("grant"))
    if search:
        needle = search.lower()
        hit = None
        for c in ("grantee", "category", "city", "state"):
            term = F.coalesce(F.lower(F.col(c)).contains(needle), F.lit(False))
            hit = term if hit is None else hit | term
        g = g.where(hit)
    return g


def grant_map_centre(spark: SparkSession, data_dir: str, city: str = "Philadelphia", state: str = "PA") -> DataFrame:
    """Centre of the grant map: the mean longitude and latitude, each over the grants that have it."""
    return in_city(Tables(spark, data_dir).grants, city, state).agg(F.avg("lon").alias("lng"), F.avg("lat").alias("lat"))
