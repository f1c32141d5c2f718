"""Sources, sinks, landing jobs and streams: round trips in fresh temporary folders."""

import io
import json
import os
import re
import tempfile
import zipfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from afterhours.plans import incidents, ingest
from afterhours.sources import sinks
from afterhours.sources.tables import SCHEMAS
from afterhours.streaming import counts as streams


def _partition_filters(df):
    """What decides which partition folders are read, without the numbers of the columns."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    found = re.findall(r"PartitionFilters: \[(.*?)\], PushedFilters", plan)
    return {re.sub(r"#\d+", "#N", f) for part in found for f in part.split(", ")}


def test_landing_removes_copies_and_groups_years_in_one_shuffle(spark, sf001):
    raw = spark.read.schema(SCHEMAS["incidents"]).parquet(os.path.join(sf001, "incidents.parquet"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        landed = ingest.land_incidents(raw.unionAll(raw))
        plan = landed._jdf.queryExecution().executedPlan().toString()
        rows = landed.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert len(re.findall(r"\bExchange\b", plan)) == 1
    expected = {tuple(r) for r in raw.collect() if "2017" <= str(r.dispatch_date_time) < "2024-06-01"}
    assert len(rows) == len(expected) and {tuple(r)[:-2] for r in rows} == expected
    tasks, years = {r.task for r in rows}, {r.year for r in rows}
    assert len(tasks) > 1 and len({(r.task, r.year) for r in rows}) < len(tasks) + len(years)


def test_feature_export_round_trip(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="features-"), "corridors")
    written = ingest.corridor_feature_export(spark, sf001, out_dir=out)
    matrix = {r.objectid: r for r in incidents.corridor_year_matrix(spark, sf001).collect()}
    (run,) = os.listdir(out)
    lines = spark.read.text(os.path.join(out, run, "features")).collect()
    assert len(lines) == len(matrix) == written.count()
    for r in written.collect():
        feat = json.loads(r.feature)
        m = matrix[r.objectid]
        assert feat["properties"]["name"] == m.name and feat["properties"]["total"] == m.total
        assert feat["geometry"]["coordinates"][0][0] == [m.geometry.parts[0][0][0].x, m.geometry.parts[0][0][0].y]


def test_feature_import_gives_back_the_exported_layer(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="features-"), "corridors")
    back = ingest.corridor_feature_import(spark, sf001, out_dir=out)
    layer = incidents.corridor_year_matrix(spark, sf001).select("name", "total", "geometry")
    assert sorted(map(repr, back.collect())) == sorted(map(repr, layer.collect()))


def test_landed_incident_slice_reads_only_its_years(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="slice-"), "incidents")
    ranges = [("2019-07-01", "2020-02-01")]
    got = ingest.landed_incident_slice(spark, sf001, ranges=ranges, out_dir=out)
    assert _partition_filters(got) >= {"(year#N >= 2019)", "(year#N <= 2020)"}
    raw = spark.read.parquet(os.path.join(sf001, "incidents.parquet")).distinct().toPandas()
    raw = raw[(raw.dispatch_date_time >= "2019-07-01") & (raw.dispatch_date_time < "2020-02-01")]
    expected = raw.groupby(["dc_dist", raw.dispatch_date_time.dt.strftime("%Y-%m-01")], dropna=False).size()
    assert {(r.dc_dist, str(r.month)): r.n for r in got.collect()} == expected.to_dict()


def test_sink_writes_partitioned_table(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="sink-"), "t")
    df = spark.createDataFrame([(1, 2020), (2, 2021)], "id int, year int")
    sinks.table_sink(df, out, partition_by=["year"])
    assert {"year=2020", "year=2021"} <= set(os.listdir(out))
    assert spark.read.parquet(out).count() == 2


def test_streams_equal_batch_and_resume(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="stream-"), "night")
    streamed = streams.night_firearm_stream_by_month(spark, sf001, out_dir=out)
    batch = incidents.firearm_by_day_part(spark, sf001).where("after_six = '6PM - 6AM'").select("date", "n")
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    resumed = streams.night_firearm_stream_by_month(spark, sf001, out_dir=out)
    assert resumed.exceptAll(batch).count() == 0 and batch.exceptAll(resumed).count() == 0


def test_trip_stream_counts_every_row(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="stream-"), "trips")
    streamed = streams.trip_stream_by_hour(spark, sf001, out_dir=out)
    raw = spark.read.schema(SCHEMAS["bike_trips"]).parquet(os.path.join(sf001, "bike_trips.parquet"))
    parsed = raw.where(F.try_to_timestamp(F.col("start_time"), F.lit("M/d/yyyy H:mm")).isNotNull())
    assert streamed.agg(F.sum("n")).first()[0] == parsed.count()


def test_stream_dedups_across_batches(spark, sf001):
    # The incident table re-landed as three files whose rows overlap, read one file per batch.
    folder = tempfile.mkdtemp(prefix="stream-input-")
    src = spark.read.schema(SCHEMAS["incidents"]).parquet(os.path.join(sf001, "incidents.parquet"))
    table = os.path.join(folder, "incidents.parquet")
    parts = [src.where(F.col("objectid") % 3 == k) for k in range(3)]
    overlap = src.where(F.col("objectid") % 5 == 0)
    for i, part in enumerate(parts):
        (part.unionByName(overlap) if i else part).coalesce(1).write.mode("append").parquet(table)
    out = os.path.join(tempfile.mkdtemp(prefix="stream-"), "night")
    streamed = streams.night_firearm_stream_by_month(spark, folder, out_dir=out, max_files_per_trigger=1)
    batch = incidents.firearm_by_day_part(spark, sf001).where("after_six = '6PM - 6AM'").select("date", "n")
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_stream_snapshots_replace_older_batches(spark, sf001):
    folder = tempfile.mkdtemp(prefix="stream-input-")
    src = spark.read.schema(SCHEMAS["incidents"]).parquet(os.path.join(sf001, "incidents.parquet"))
    for k in range(5):
        src.where(F.col("objectid") % 5 == k).coalesce(1).write.mode("append").parquet(
            os.path.join(folder, "incidents.parquet"))
    out = os.path.join(tempfile.mkdtemp(prefix="stream-"), "night")
    streamed = streams.night_firearm_stream_by_month(spark, folder, out_dir=out, max_files_per_trigger=1,
                                                     snapshot_every=2)
    batch = incidents.firearm_by_day_part(spark, sf001).where("after_six = '6PM - 6AM'").select("date", "n")
    assert sorted(map(repr, streamed.collect())) == sorted(map(repr, batch.collect()))
    assert "(batch_id#N > 3)" in _partition_filters(streamed)
    assert sorted(os.listdir(out + "_snapshots")) == ["batch_id=1", "batch_id=3"]


class _StubContext:
    """A SparkContext stand-in whose checkpoint setting is absent."""

    def __init__(self, master):
        self.master = master
        self.folder = None

    def getConf(self):
        return {}

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = os.path.join(folder, "ctx")


class _StubSession:
    def __init__(self, master):
        self.sparkContext = _StubContext(master)
        self.conf = {}


def test_checkpoint_root_without_setting_local_picks_one_folder_and_keeps_it():
    from afterhours.session import checkpoint_root

    s = _StubSession("local[2]")
    first = checkpoint_root(s)
    assert first and first == s.sparkContext.folder
    assert checkpoint_root(s) == first


def test_checkpoint_root_without_setting_on_a_cluster_is_an_error():
    import pytest

    from afterhours.session import checkpoint_root

    with pytest.raises(ValueError):
        checkpoint_root(_StubSession("yarn"))
