"""Streaming counts over incident and trip records.

Each job reads its table folder as a file stream and keeps its running state
in a checkpoint below the shared checkpoint folder, so a restarted job
resumes where it stopped and never counts a file twice.  Output is in update
mode: every micro-batch appends only the groups whose counts changed, tagged
with the batch id, to a result table partitioned by batch.  A batch retried
after a failure recomputes the same rows from the same input and state and
appends them again to its own partition; since readers take one value per group
from the latest batch, a repeated copy changes nothing, and nothing is ever
deleted or rewritten.  The current counts are the
latest value per group (:func:`latest_counts`).  Every ``SNAPSHOT_EVERY`` batches
they are also written as a snapshot to a folder of its own, so that readers and
the next snapshot start from the last one and read only the batches after it.

No watermark is set: late reports (an incident filed months after it happened)
still count in their own month.  Repeated incident records are recognised by their record id
across batches through streaming deduplication state.

For large deployments set ``spark.sql.streaming.stateStore.providerClass`` to
the RocksDB provider, which keeps deduplication state on local disk instead of
the executor heap; the jobs pick it when the session still has the default.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterhours import presets
from afterhours.functions import temporal as tm
from afterhours.plans.ingest import default_output
from afterhours.plans.incidents import _raw_labels
from afterhours.sources.tables import SCHEMAS, table_path

# Batches between two snapshots of all current counts.
SNAPSHOT_EVERY = 50

_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_HDFS = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, asked of the path's own (local, HDFS or object-store) filesystem."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def _stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None) -> DataFrame:
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        # A single-file table: watch its folder, restricted to that file name.
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def _prefer_rocksdb(spark: SparkSession) -> None:
    if spark.conf.get(_PROVIDER_KEY, _HDFS) == _HDFS:
        spark.conf.set(_PROVIDER_KEY, _ROCKSDB)


def _run_to_table(counts: DataFrame, out: str, checkpoint: str, query_name: str, keys: list[str],
                  snapshot_every: int = SNAPSHOT_EVERY) -> None:
    def append_changes(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(os.path.join(out, f"batch_id={batch_id}"))
        if (batch_id + 1) % snapshot_every == 0:
            current = changes_to_read(batch.sparkSession, out, before=batch_id)
            latest = current.groupBy(*keys).agg(F.max_by("n", "batch_id").alias("n"))
            latest.write.mode("append").parquet(os.path.join(_snapshots(out), f"batch_id={batch_id}"))

    query = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .queryName(query_name)
        .foreachBatch(append_changes)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _snapshots(out: str) -> str:
    return out + "_snapshots"


def _last_snapshot(spark: SparkSession, out: str, before: int | None) -> int | None:
    """The last batch with a completely written snapshot, of those before batch ``before`` if given."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(_snapshots(out), "batch_id=*", "_SUCCESS"))
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    batches = [int(f.getPath().getParent().getName().split("=")[1]) for f in found]
    return max((b for b in batches if before is None or b < before), default=None)


def changes_to_read(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """Rows that hold every group's latest count: the last snapshot and the changes of later batches.

    A batch that is run again passes its own number as ``before``: it must not start from a
    snapshot that its first attempt wrote.
    """
    changes = spark.read.parquet(out)
    last = _last_snapshot(spark, out, before)
    if last is None:
        return changes
    snapshot = spark.read.schema(changes.drop("batch_id").schema).parquet(
        os.path.join(_snapshots(out), f"batch_id={last}"))
    return changes.where(F.col("batch_id") > last).unionByName(
        snapshot.withColumn("batch_id", F.lit(last).cast(changes.schema["batch_id"].dataType)))


def latest_counts(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """Current count per group: the value written by the latest batch that changed it."""
    return changes_to_read(spark, out).groupBy(*keys).agg(F.max_by("n", "batch_id").alias("n"))


def night_firearm_counts(stream: DataFrame) -> DataFrame:
    """Running count of distinct night firearm incidents per month of dispatch date."""
    hour = tm.clock_hour(F.col("dispatch_time"))
    labels = _raw_labels(presets.FIREARM_OFFENCES, presets.VIOLENT_OFFENCES, presets.OFFENCE_LABEL_MERGES)
    rows = stream.where(F.col("text_general_code").isin(labels) & tm.is_night_hour(hour))
    rows = rows.select("objectid", "dispatch_date").dropDuplicates(["objectid"])
    date = tm.month_start(tm.parse_date(F.col("dispatch_date")))
    return rows.groupBy(date.alias("date")).agg(F.count(F.lit(1)).alias("n"))


def trip_hour_counts(stream: DataFrame) -> DataFrame:
    """Running count of trips per start hour and start station (repeated rows each count)."""
    ts = tm.parse_month_day_year_time(F.col("start_time"))
    rows = stream.select(ts.alias("start_ts"), "start_station").where(F.col("start_ts").isNotNull())
    return rows.groupBy(tm.floor_hour("start_ts").alias("interval60"), "start_station").agg(
        F.count(F.lit(1)).alias("n"))


def night_firearm_stream_by_month(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                  max_files_per_trigger: int | None = None,
                                  snapshot_every: int = SNAPSHOT_EVERY) -> DataFrame:
    """Process all incident files that have arrived; return the monthly night firearm counts."""
    _prefer_rocksdb(spark)
    out = out_dir or default_output(spark, data_dir, "night_firearm_by_month")
    counts = night_firearm_counts(_stream_table(spark, data_dir, "incidents", max_files_per_trigger))
    keys = ["date"]
    _run_to_table(counts, out, out + "_checkpoint", "night_firearm_by_month", keys, snapshot_every)
    return latest_counts(spark, out, keys)


def trip_stream_by_hour(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        max_files_per_trigger: int | None = None,
                        snapshot_every: int = SNAPSHOT_EVERY) -> DataFrame:
    """Process all trip files that have arrived; return departures per hour and start station."""
    _prefer_rocksdb(spark)
    out = out_dir or default_output(spark, data_dir, "trips_by_hour_station")
    counts = trip_hour_counts(_stream_table(spark, data_dir, "bike_trips", max_files_per_trigger))
    keys = ["interval60", "start_station"]
    _run_to_table(counts, out, out + "_checkpoint", "trips_by_hour_station", keys, snapshot_every)
    return latest_counts(spark, out, keys)
