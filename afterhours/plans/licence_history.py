"""The licence register with its past: snapshots of the licence layer merged into periods of unchanged status."""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterhours.sources.runs import newest_run, run_folder
from afterhours.sources.sinks import table_sink

HISTORY_SCHEMA = "objectid long, licensetype string, licensestatus string, valid_from date, valid_to date"
HISTORY_COLUMNS = ["objectid", "licensetype", "licensestatus", "valid_from", "valid_to"]


def current_history(spark: SparkSession, folder: str) -> tuple[DataFrame, list[date]]:
    """The history as the last finished merge left it, and the days of its snapshots in order."""
    run = newest_run(spark, folder, "history")
    if run is None:
        return spark.createDataFrame([], HISTORY_SCHEMA), []
    days = spark.read.parquet(os.path.join(os.path.dirname(run), "days"))
    return spark.read.schema(HISTORY_SCHEMA).parquet(run), sorted(row.day for row in days.collect())


def merge_snapshot(snapshot: DataFrame, day: date, folder: str) -> DataFrame:
    """Merge the licence layer as it was on ``day`` into the history in ``folder``; return the new history.

    The history has one row per licence and unbroken run of snapshots in which its type and status
    stay the same.  ``valid_to`` is the first snapshot day after the run, null while it lasts.
    Snapshots may come in any order.  One that comes again changes nothing, and a corrected one
    replaces the earlier one of its day.

    Only the periods that reach the snapshots before and after ``day`` are worked out again, at
    most three per licence; all others are carried over.  Every merge writes a new folder, so a
    merge that was cut off is repaired by running it again.  One merge at a time may write.
    """
    spark = snapshot.sparkSession
    history, days = current_history(spark, folder)
    before = F.lit(max((d for d in days if d < day), default=None)).cast("date")
    after = F.lit(min((d for d in days if d > day), default=None)).cast("date")
    today = F.lit(day)

    def reaches(when):
        return F.coalesce((F.col("valid_from") <= when) & (F.col("valid_to").isNull() | (F.col("valid_to") > when)), F.lit(False))

    touched = reaches(before) | reaches(today) | reaches(after)
    status = F.struct("licensetype", "licensestatus")
    old = history.where(touched).select(
        "objectid", F.when(reaches(before), F.struct(status.alias("status"), "valid_from")).alias("past"),
        F.when(reaches(after), F.struct(status.alias("status"), "valid_to")).alias("future"), F.lit(None).cast(
            "struct<licensetype:string,licensestatus:string>").alias("now"))
    new = snapshot.select("objectid", F.lit(None).cast(old.schema["past"].dataType).alias("past"),
                          F.lit(None).cast(old.schema["future"].dataType).alias("future"), status.alias("now"))
    # At most one period of a licence holds each of the three days.
    around = old.unionByName(new).groupBy("objectid").agg(*[F.max(c).alias(c) for c in ("past", "future", "now")])
    here = F.col("now").isNotNull()
    goes_on = here & F.col("past").isNotNull() & F.col("past.status").eqNullSafe(F.col("now"))
    stays = here & F.col("future").isNotNull() & F.col("future.status").eqNullSafe(F.col("now"))
    until = F.when(stays, F.col("future.valid_to")).otherwise(after)

    def period(wanted, status, start, end):
        return F.when(wanted, F.struct(F.col(f"{status}.licensetype").alias("licensetype"), F.col(f"{status}.licensestatus").alias("licensestatus"),
                                       start.alias("valid_from"), end.alias("valid_to")))

    periods = F.array(
        period(F.col("past").isNotNull(), "past.status", F.col("past.valid_from"), F.when(goes_on, until).otherwise(today)),
        period(here & ~goes_on, "now", today, until),
        period(F.col("future").isNotNull() & ~stays, "future.status", after, F.col("future.valid_to")))
    changed = around.select("objectid", F.inline(F.array_compact(periods)))

    run = run_folder(folder)
    known = spark.createDataFrame([(d,) for d in sorted({*days, day})], "day date")
    table_sink(known.coalesce(1), os.path.join(run, "days"))
    # Written last: a run counts once its history is complete.
    table_sink(history.where(~touched).unionByName(changed).select(*HISTORY_COLUMNS), os.path.join(run, "history"))
    return current_history(spark, folder)[0]
