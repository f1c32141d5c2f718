"""Analyses checked on small rows built here, for the rules the reports rely on."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from afterhours.operators import relational
from afterhours.operators.relational import null_safe_join, running_sum
from afterhours.plans import grants, tax, zoning


def test_wage_prepare_keeps_latest_row_and_adjusts(spark):
    # Made-up receipts: three monthly rows of one quarter arriving out of order.
    rows = [(3, "2016-02-01", 2016, 3, "Hotels", 100.0), (1, "2016-03-01", 2016, 3, "Hotels", 200.0),
            (2, "2016-01-01", 2016, 3, "Hotels", 300.0), (4, "2022-01-01", 2022, 3, "Hotels", 100.0),
            (5, "2030-01-01", 2030, 3, "Hotels", 100.0)]
    df = spark.createDataFrame(rows, "rowid long, date string, fiscal_year int, fiscal_quarter int, "
                                     "sector string, total double")
    out = {r.fiscal_year: r for r in tax.prepare_wage(df).collect()}
    assert out[2016].date == "2016-03-01" and out[2016].total == pytest.approx(254.0)
    assert out[2022].total == pytest.approx(103.0)
    assert out[2030].total is None


def test_stock_null_rule_and_fill_option(spark):
    # Made-up licences: openings 2, none, 5 in 2010-2012 and one closure in 2011.
    def lic(i, issued, status, expires):
        return (i, "Special Assembly Occupancy", status, dt.datetime(issued, 6, 1), dt.datetime(expires, 6, 1))

    rows = [lic(1, 2010, "Active", 2030), lic(2, 2010, "Active", 2030), lic(3, 2009, "Expired", 2011)]
    rows += [lic(10 + i, 2012, "Active", 2030) for i in range(5)]
    df = spark.createDataFrame(rows, "objectid long, licensetype string, licensestatus string, "
                                     "initialissuedate timestamp_ntz, expirationdate timestamp_ntz")
    plain = {r.year: r.active_licenses for r in zoning.stock_from(
        df, ["Special Assembly Occupancy"], 2010, 2012).collect()}
    filled = {r.year: r.active_licenses for r in zoning.stock_from(
        df, ["Special Assembly Occupancy"], 2010, 2012, fill_openings=True).collect()}
    assert plain == {2010: 3, 2011: None, 2012: None}
    assert filled == {2010: 3, 2011: 2, 2012: 7}


def test_null_keys_match_in_full_join(spark):
    a = spark.createDataFrame([(None, 1), (2020, 2)], "year int, a int")
    b = spark.createDataFrame([(None, 5)], "year int, b int")
    rows = null_safe_join(a, b, ["year"], "full").collect()
    assert sorted((r.year is None, r.a, r.b) for r in rows) == [(False, 2, None), (True, 1, 5)]


def test_running_sum_missing_from_first_missing(spark):
    df = spark.createDataFrame([(1, 1), (2, None), (3, 4)], "o int, v int")
    out = running_sum(df, "v", [F.col("o")], "r").orderBy("o").collect()
    assert [r.r for r in out] == [1, None, None]


def test_grant_label_prints_plain_numbers(spark):
    df = spark.createDataFrame([("A", 10000000.0), (None, 985482.5), ("C", None), ("D", 0.1 + 0.2)],
                               "g string, a double")
    got = [r.l for r in df.select(grants.grant_label(F.col("g"), F.col("a")).alias("l")).collect()]
    assert got == ["A  | Grant $ 10000000", "NA  | Grant $ 985482.5", "C  | Grant $ NA", "D  | Grant $ 0.3"]


def test_zone_class_rules(spark):
    df = spark.createDataFrame([("CMX-4",), ("CMX-2.5",), ("cmx-4",), (None,)], "long_code string")
    got = [r.c for r in df.select(zoning.assembly_class(F.col("long_code")).alias("c")).collect()]
    assert got == ["By-Right", "Special Exception", "Not Permitted", "Not Permitted"]


def test_grant_directory_search(spark, sf001):
    everything = grants.grant_directory(spark, sf001)
    some = grants.grant_directory(spark, sf001, search="LIVE VENUE")
    assert 0 < some.count() <= everything.count()
    assert all("live venue" in (r.category or "").lower() or "live venue" in (r.grantee or "").lower()
               for r in some.collect())


def test_complete_bins_fills_missing_bins_of_each_group(spark):
    counts = spark.createDataFrame([("a", 1, 3), ("a", 3, 1), (None, 2, 5)], "g string, b int, n long")
    got = sorted(((r.g or ""), r.b, r.n) for r in relational.complete_bins(counts, ["g"], "b", 1, 3).collect())
    assert got == [("", 1, 0), ("", 2, 5), ("", 3, 0), ("a", 1, 3), ("a", 2, 0), ("a", 3, 1)]
