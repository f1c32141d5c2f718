"""The headline figures of the night-time economy report, worked out from the tables in one go."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from afterhours import presets
from afterhours.plans import incidents, tax, zoning

FIGURES = ("assembly", "with_amusement", "by_right", "by_right_pct", "commercial_by_right_pct", "wage_change_pct",
           "amusement_loss_m", "night_incidents", "near_venue", "near_venue_pct")


def report_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per figure that the report's text quotes, so that no stale number is carried over.

    Counts and areas without rows are zero; a percentage of nothing is missing.
    """

    def part(rows: DataFrame, **values: Column) -> DataFrame:
        cells = F.array(*[F.struct(F.lit(name).alias("part"), value.cast("double").alias("value")) for name, value in values.items()])
        return rows.agg(cells.alias("cells")).select(F.explode("cells").alias("c")).select("c.*")

    by_right = F.col("assembly_allowed") == zoning.BY_RIGHT
    loss = tax.amusement_shortfall(spark, data_dir).where(F.to_date("date") >= F.lit("2020-03-01").cast("date"))
    parts = [
        part(zoning.assembly_amusement_overlap(spark, data_dir), assembly=F.count(F.lit(1)), with_amusement=F.count_if("also_amusement")),
        part(zoning.license_zone_status(spark, data_dir, zone_class=zoning.BY_RIGHT).select("objectid").distinct(), by_right=F.count(F.lit(1))),
        part(zoning.zone_area_share(spark, data_dir), by_right_area=F.sum(F.when(by_right, F.col("sum_area"))), area=F.sum("sum_area")),
        part(tax.period_comparison(spark, data_dir).where("sector = 'total'"), wage_change_pct=F.max("pct_change")),
        part(loss, amusement_loss_m=F.sum("loss") / 1e6),
        part(incidents.firearm_by_day_part(spark, data_dir).where(F.col("after_six") == presets.NIGHT_LABEL), night_incidents=F.sum("n")),
        part(incidents.near_venue_vs_citywide(spark, data_dir), near_venue=F.sum("near_license")),
    ]
    value = {name: F.max(F.when(F.col("part") == name, F.col("value"))) for name in (*FIGURES, "by_right_area", "area")}
    for name in ("assembly", "with_amusement", "by_right", "night_incidents", "near_venue", "by_right_area", "area"):
        value[name] = F.coalesce(value[name], F.lit(0.0))
    for name, some, all_ in (("by_right_pct", "by_right", "assembly"), ("commercial_by_right_pct", "by_right_area", "area"),
                             ("near_venue_pct", "near_venue", "night_incidents")):
        value[name] = F.try_divide(100 * value[some], value[all_])
    row = reduce(DataFrame.unionByName, parts).agg(
        F.array(*[F.struct(F.lit(name).alias("figure"), value[name].alias("value")) for name in FIGURES]).alias("rows"))
    return row.select(F.explode("rows").alias("r")).select("r.*")
