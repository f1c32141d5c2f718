"""Hand-computed cases for rules that reference SQL shares with the code it checks."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from afterhours.operators.spatial import SALTS, _salted_sides, size_in_bytes
from afterhours.plans import grants, incidents, ingest, tax


@pytest.mark.parametrize("text,size", [("10m", 10 << 20), ("1g", 1 << 30), ("512k", 512 << 10), ("-1", -1), ("10MB", 10 << 20), ("7b", 7)])
def test_sizes_as_spark_spells_them(text, size):
    assert size_in_bytes(text) == size


def test_a_remote_input_has_one_output_folder(spark, tmp_path, monkeypatch):
    first = ingest.default_output(spark, "s3a://bucket/data", "x")
    monkeypatch.chdir(tmp_path)
    assert ingest.default_output(spark, "s3a://bucket/data", "x") == first


def test_every_sector_column_of_the_wide_workbook_counts(spark, tmp_path):
    rows = [(dt.date(2019, 5, 1), 1e6, 2e6, 3e6), (dt.date(2020, 5, 1), 2e6, 1e6, 3e6)]
    spark.createDataFrame(rows, "date date, hotels double, casinos double, total double").write.parquet(str(tmp_path / "wage_wide.parquet"))
    assert {r.sector for r in tax.wide_tax_series(spark, str(tmp_path)).collect()} == {"hotels", "casinos"}
    assert {r.sector: r.pct_change for r in tax.period_comparison(spark, str(tmp_path)).collect()} == {"hotels": 100, "casinos": -50, "total": 0}


def test_points_without_a_cell_spread_over_many_salts(spark):
    left = spark.range(500).select("id", F.lit(None).cast("long").alias("__cell_x"), F.lit(None).cast("long").alias("__cell_y"))
    right = spark.createDataFrame([(1, 1)], "__site_cell_x long, __site_cell_y long")
    salted, copied = _salted_sides(left, right)
    assert salted.select("__salt").distinct().count() > 400
    assert copied.count() == SALTS


def test_pairs_with_a_missing_date_have_no_validity(spark, sf001):
    licences = {r.objectid: None in (r.initialissuedate, r.expirationdate) for r in incidents.night_licenses(spark, sf001).collect()}
    pairs = incidents.incident_license_pairs(spark, sf001).where("license_objectid is not null").collect()
    assert any(licences[r.license_objectid] for r in pairs)
    assert all(r.active_license is None for r in pairs if licences[r.license_objectid])


def test_the_comparison_table_is_written(spark, sf001, tmp_path):
    returned = ingest.near_venue_comparison(spark, sf001, str(tmp_path)).collect()
    assert returned and sorted(spark.read.parquet(str(next(tmp_path.glob("run-*/comparison")))).collect()) == sorted(returned)


def test_year_bounds_reach_the_scan(spark, sf001):
    plan = incidents.firearm_by_hour(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(dispatch_date,2021)" in plan


def test_zero_grant_prints_plainly(spark):
    df = spark.createDataFrame([(0.0,), (100.0,), (2.5,), (None,)], "a double")
    assert [r[0] for r in df.select(grants.plain_number(F.col("a"))).collect()] == ["0", "100", "2.5", None]


def test_a_sector_without_training_rows_fails_every_wage_job(spark, sf001, tmp_path):
    wage = spark.read.parquet(os.path.join(sf001, "wage_tax.parquet"))
    new = wage.limit(1).withColumn("sector", F.lit("Moon mining")).withColumn("date", F.lit("2022-01-31")).withColumn("fiscal_year", F.lit(2022))
    wage.unionByName(new).write.parquet(str(tmp_path / "wage_tax.parquet"))
    with pytest.raises(ValueError, match="Moon mining"):
        tax.sector_comparison(spark, str(tmp_path))


def test_fit_statistics_match_least_squares(spark, data_root):
    import numpy as np

    data = os.path.join(data_root, "sf0.1")
    got = {r.model: r for r in tax.trend_fit_statistics(spark, data).collect()}["amusement"]
    rows = tax.prepare_amusement(spark.read.parquet(os.path.join(data, "tax_collections.parquet"))).where("year < 2020 and total is not null").collect()
    y = np.array([r.total for r in rows])
    x = np.array([[1.0, r.year - 2017, *(float(r.month == m) for m in range(2, 13))] for r in rows])
    rest = y - x @ np.linalg.lstsq(x, y, rcond=None)[0]
    rss, tss, terms, left = rest @ rest, ((y - y.mean()) ** 2).sum(), x.shape[1] - 1, len(y) - x.shape[1]
    assert (got.n, got.df_model, got.df_residual) == (len(y), terms, left)
    assert np.allclose([got.r_squared, got.residual_error, got.f_statistic], [1 - rss / tss, (rss / left) ** 0.5, (tss - rss) / terms / (rss / left)])
