"""Properties: results do not depend on how the input is partitioned, and reshaping round-trips."""

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from afterhours.operators.ranks import exact_median
from afterhours.plans import incidents, tax, zoning
from afterhours.sources.tables import Tables

SETTINGS = settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
PARTS = st.integers(1, 9)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


@SETTINGS
@given(parts=PARTS)
def test_wage_preparation_ignores_partitioning(spark, sf001, parts):
    wage = Tables(spark, sf001).wage_tax
    assert _rows(tax.prepare_wage(wage.repartition(parts))) == _rows(tax.prepare_wage(wage.coalesce(1)))


@SETTINGS
@given(parts=PARTS)
def test_near_venue_choice_ignores_partitioning(spark, sf001, parts):
    t = Tables(spark, sf001)
    one = incidents.resolve_near_venues(t.incidents.coalesce(1), t.licenses.coalesce(1), t.corridors)
    many = incidents.resolve_near_venues(t.incidents.repartition(parts), t.licenses.repartition(parts), t.corridors)
    assert _rows(many) == _rows(one)


@SETTINGS
@given(parts=PARTS)
def test_licence_stock_and_median_ignore_partitioning(spark, sf001, parts):
    t = Tables(spark, sf001)
    types = ["Special Assembly Occupancy", "Amusement"]
    one = zoning.stock_from(t.licenses.coalesce(1), types, None, None)
    many = zoning.stock_from(t.licenses.repartition(parts), types, None, None)
    assert _rows(many) == _rows(one)
    g = t.grants.select("svog_amount")
    assert exact_median(g.repartition(parts), "svog_amount") == exact_median(g.coalesce(1), "svog_amount")


def test_pivot_undoes_unpivot(spark, sf001):
    wide = spark.read.parquet(os.path.join(sf001, "wage_wide.parquet"))
    values = [c for c in wide.columns if c != "date"]
    long = wide.unpivot(["date"], values, "sector", "value")
    back = long.groupBy("date").pivot("sector", values).agg(F.first("value")).select(*wide.columns)
    assert _rows(back) == _rows(wide)
