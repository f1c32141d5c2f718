"""A current register of incidents, kept up to date from one extract after another.

The city reissues incidents: a record can come again in a later extract, and an incident number
can get a newer record with another offence label.  The register has one row per incident
number.  Beside it lies a list of the records it was made from, each once, so that merging an extract
again, or extracts in another order, gives the same register.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from afterhours.sources.runs import finished_runs, newest_run, run_folder
from afterhours.sources.sinks import table_sink
from afterhours.sources.tables import SCHEMAS

RECORD_COLUMNS = [f.name for f in SCHEMAS["incidents"].fields]
LISTED_COLUMNS = ["objectid", "dc_key", "text_general_code"]
REGISTER_COLUMNS = ["dc_key", *[c for c in RECORD_COLUMNS if c != "dc_key"], "first_code", "records", "reclassified"]
#: Written beside the register's columns, so that a later merge need not go through all earlier records again:
#: the lowest ``objectid`` where it is not the row's own, and the first and last of its labels by the alphabet.
KEPT_COLUMNS = ["first_id", "least_label", "most_label"]


def newest_row() -> Column:
    """An incident row's columns as one value, to stand beside its number."""
    return F.struct(*[c for c in RECORD_COLUMNS if c != "dc_key"]).alias("row")


def summary(first_id: Column, first_code: Column, records: Column, least_label: Column, most_label: Column) -> Column:
    """What the register has to know of some records of an incident; summaries of different records add up."""
    first = F.when(first_id.isNotNull(), F.struct(first_id.alias("id"), first_code.alias("code")))
    return F.struct(first.alias("first"), records.cast("long").alias("records"), least_label.alias("least_label"),
                    most_label.alias("most_label")).alias("summary")


def register_of(parts: DataFrame) -> DataFrame:
    """One row per incident number, from its rows (``row``), which may repeat, and summaries that hold each record once.

    The incident's columns come from its row with the highest ``objectid``; ``first_code`` is the
    label of the lowest, ``records`` the number of records, and ``reclassified`` tells whether two of
    its labels differ in more than surrounding spaces.  Every column is a fixed-size aggregate
    that is taken up before the shuffle, so an incident with very many records is no burden.
    """
    grouped = parts.groupBy("dc_key").agg(
        F.max_by("row", "row.objectid").alias("newest"), F.min("summary.first").alias("first"), F.sum("summary.records").alias("records"),
        F.min("summary.least_label").alias("least_label"), F.max("summary.most_label").alias("most_label"))
    reclassified = F.coalesce(F.col("least_label") != F.col("most_label"), F.lit(False))
    return grouped.where("records > 0").select(
        "dc_key", "newest.*", F.col("first.code").alias("first_code"), "records", reclassified.alias("reclassified"),
        F.nullif("first.id", "newest.objectid").alias("first_id"), "least_label", "most_label").select(*REGISTER_COLUMNS, *KEPT_COLUMNS)


def _written_register(spark: SparkSession, folder: str) -> DataFrame | None:
    run = newest_run(spark, os.path.join(folder, "register"))
    return None if run is None else spark.read.parquet(run)


def current_register(spark: SparkSession, folder: str) -> DataFrame | None:
    """The register as the last finished merge left it; None before the first."""
    written = _written_register(spark, folder)
    return None if written is None else written.select(*REGISTER_COLUMNS)


def merge_extract(extract: DataFrame, folder: str) -> DataFrame:
    """Merge an extract into the register in ``folder`` and return the new register.

    Records not seen before are listed in ``folder``/records, and the new register is worked out
    from the old one, the extract and the new records.  An extract without new records leaves the
    register as it is.  Every register is written to a folder of its own, so readers of the old one
    are not disturbed.  The records of a merge that was cut off do not count as seen, so running it
    again repairs it.  One merge at a time may write to a folder.
    """
    spark = extract.sparkSession
    base = os.path.join(folder, "register")
    before = _written_register(spark, folder)
    run = run_folder(base)
    lists = [os.path.join(folder, "records", name) for name in [*finished_runs(spark, base), os.path.basename(run)]]
    fresh = extract.select(*LISTED_COLUMNS).dropDuplicates(["objectid"])
    parts = extract.select("dc_key", newest_row())
    if before is not None:
        seen = spark.read.parquet(*lists[:-1]).select(F.col("objectid").alias("seen"))
        fresh = fresh.join(seen, F.col("objectid").eqNullSafe(F.col("seen")), "left_anti")
        known = []
        # A register written without these columns takes its summaries from the lists of all its records, once.
        if set(KEPT_COLUMNS) <= set(before.columns):
            known, lists = [summary(F.coalesce("first_id", "objectid"), *map(F.col, ("first_code", "records", "least_label", "most_label")))], lists[-1:]
        parts = parts.unionByName(before.select("dc_key", newest_row(), *known), allowMissingColumns=True)
    table_sink(fresh, lists[-1])
    if before is not None and spark.read.parquet(lists[-1]).isEmpty():
        return before.select(*REGISTER_COLUMNS)
    label = F.trim("text_general_code")
    listed = spark.read.parquet(*lists).select("dc_key", summary(F.col("objectid"), F.col("text_general_code"), F.lit(1), label, label))
    table_sink(register_of(parts.unionByName(listed, allowMissingColumns=True)), run)
    return spark.read.parquet(run).select(*REGISTER_COLUMNS)
