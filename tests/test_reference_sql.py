"""Every analysis with a SQL statement of what it returns, checked on the sf0.01 and odd tables."""

import os

import pytest

from afterhours.plans import bikes, grants, incidents, ingest, reference_sql as R, tax, zoning

from afterhours.streaming import counts as streams
from afterhours.streaming import reference_sql as SR

from .compare import assert_same

CASES = {
    "incident_prepare": (incidents.incident_prepare, R.INCIDENT_PREPARE),
    "incident_points": (incidents.incident_points, R.INCIDENT_POINTS),
    "night_licenses": (incidents.night_licenses, R.NIGHT_LICENSES),
    "violent_by_month": (incidents.violent_by_month, R.VIOLENT_BY_MONTH),
    "firearm_by_type": (incidents.firearm_by_type, R.FIREARM_BY_TYPE),
    "firearm_by_day_part": (incidents.firearm_by_day_part, R.FIREARM_BY_DAY_PART),
    "firearm_by_hour": (incidents.firearm_by_hour, R.FIREARM_BY_HOUR),
    "firearm_by_hour_all_years": (incidents.firearm_by_hour_all_years, R.FIREARM_BY_HOUR_ALL_YEARS),
    "serious_by_proximity": (incidents.serious_by_proximity, R.SERIOUS_BY_PROXIMITY),
    "firearm_by_proximity": (incidents.firearm_by_proximity, R.FIREARM_BY_PROXIMITY),
    "proximity_by_month": (incidents.proximity_by_month, R.PROXIMITY_BY_MONTH),
    "corridor_by_month": (incidents.corridor_by_month, R.CORRIDOR_BY_MONTH),
    "named_corridors_by_year": (incidents.named_corridors_by_year, R.NAMED_CORRIDORS_BY_YEAR),
    "corridor_ranking": (incidents.corridor_ranking, R.CORRIDOR_RANKING),
    "near_venue_by_corridor": (incidents.near_venue_by_corridor, R.NEAR_VENUE_BY_CORRIDOR),
    "near_venue_by_hour": (incidents.near_venue_by_hour, R.NEAR_VENUE_BY_HOUR),
    "near_venue_vs_citywide": (incidents.near_venue_vs_citywide, R.NEAR_VENUE_VS_CITYWIDE),
    "incident_license_pairs": (incidents.incident_license_pairs, R.INCIDENT_LICENSE_PAIRS),
    "incident_corridor_pairs": (incidents.incident_corridor_pairs, R.INCIDENT_CORRIDOR_PAIRS),
    "zone_classify": (zoning.zone_classify, R.ZONE_CLASSIFY),
    "zone_parcel_counts": (zoning.zone_parcel_counts, R.ZONE_PARCEL_COUNTS),
    "license_zone_status": (zoning.license_zone_status, R.LICENSE_ZONE_STATUS),
    "licenses_by_district": (zoning.licenses_by_district, R.LICENSES_BY_DISTRICT),
    "licenses_by_zone_code": (zoning.licenses_by_zone_code, R.LICENSES_BY_ZONE_CODE),
    "licenses_by_zone_class": (zoning.licenses_by_zone_class, R.LICENSES_BY_ZONE_CLASS),
    "license_openings": (zoning.license_openings, R.LICENSE_OPENINGS),
    "license_closures": (zoning.license_closures, R.LICENSE_CLOSURES),
    "license_flows": (zoning.license_flows, R.LICENSE_FLOWS),
    "license_stock": (zoning.license_stock, R.LICENSE_STOCK),
    "license_closures_2024": (zoning.license_closures_2024, R.LICENSE_CLOSURES_2024),
    "license_flows_2024": (zoning.license_flows_2024, R.LICENSE_FLOWS_2024),
    "license_stock_2024": (zoning.license_stock_2024, R.LICENSE_STOCK_2024),
    "amusement_stock": (zoning.amusement_stock, R.AMUSEMENT_STOCK),
    "restaurant_stock": (zoning.restaurant_stock, R.RESTAURANT_STOCK),
    "restaurant_openings": (zoning.restaurant_openings, R.RESTAURANT_OPENINGS),
    "wage_prepare": (tax.wage_prepare, R.WAGE_PREPARED),
    "wage_series": (tax.wage_series, R.WAGE_SERIES),
    "wage_series_2021_dollars": (tax.wage_series_2021_dollars, R.WAGE_SERIES_2021_DOLLARS),
    "wage_by_year": (tax.wage_by_year, R.WAGE_BY_YEAR),
    "amusement_prepare": (tax.amusement_prepare, R.AMUSEMENT_PREPARED),
    "amusement_series": (tax.amusement_series, R.AMUSEMENT_SERIES),
    "amusement_by_year": (tax.amusement_by_year, R.AMUSEMENT_BY_YEAR),
    "amusement_series_2021_dollars": (tax.amusement_series_2021_dollars, R.AMUSEMENT_SERIES_2021_DOLLARS),
    "amusement_by_year_2021_dollars": (tax.amusement_by_year_2021_dollars, R.AMUSEMENT_BY_YEAR_2021_DOLLARS),
    "wide_tax_series": (tax.wide_tax_series, R.WIDE_TAX_SERIES),
    "wide_tax_by_year": (tax.wide_tax_by_year, R.WIDE_TAX_BY_YEAR),
    "period_comparison": (tax.period_comparison, R.PERIOD_COMPARISON),
    "grant_points": (grants.grant_points, R.GRANT_POINTS),
    "grant_summary": (grants.grant_summary, R.GRANT_SUMMARY),
    "grant_directory": (grants.grant_directory, R.GRANT_DIRECTORY),
    "trips_by_week": (bikes.trips_by_week, R.TRIPS_BY_WEEK),
    "incident_ingest": (ingest.incident_ingest, R.INCIDENT_INGEST),
    "license_ingest": (ingest.license_ingest, R.LICENSE_INGEST),
    "trip_prepare": (ingest.trip_prepare, R.TRIP_PREPARE),
    "by_right_share_by_year": (zoning.by_right_share_by_year, R.BY_RIGHT_SHARE_BY_YEAR),
    "license_districts": (zoning.license_districts, R.LICENSE_DISTRICTS),
    "layer_extent": (zoning.layer_extent, R.LAYER_EXTENT),
    "corridor_series_nested": (incidents.corridor_series_nested, R.CORRIDOR_SERIES_NESTED),
    "night_firearm_stream_by_month": (streams.night_firearm_stream_by_month, SR.NIGHT_FIREARM_STREAM_BY_MONTH),
    "trip_stream_by_hour": (streams.trip_stream_by_hour, SR.TRIP_STREAM_BY_HOUR),
    "zone_eligible_layer": (zoning.zone_eligible_layer, R.ZONE_ELIGIBLE_LAYER),
    "corridor_year_layer": (incidents.corridor_year_layer, R.CORRIDOR_YEAR_LAYER),
    "corridor_year_matrix": (incidents.corridor_year_matrix, R.CORRIDOR_YEAR_MATRIX),
    "trips_by_hour": (bikes.trips_by_hour, R.TRIPS_BY_HOUR),
    "night_trips_by_station": (bikes.night_trips_by_station, R.NIGHT_TRIPS_BY_STATION),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables in the test data folder")
    fn, sql = CASES[name]
    assert_same(fn(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("name", ["incident_prepare", "near_venue_vs_citywide", "trips_by_hour",
                                  "license_stock", "wage_prepare"])
def test_results_do_not_depend_on_session_time_zone_or_ansi(spark, data_root, name):
    data_dir = os.path.join(data_root, "sf0.01")
    before = {k: spark.conf.get(k) for k in ("spark.sql.session.timeZone", "spark.sql.ansi.enabled")}
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        spark.conf.set("spark.sql.ansi.enabled", "false")
        fn, sql = CASES[name]
        assert_same(fn(spark, data_dir), data_dir, sql)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


@pytest.mark.parametrize("name", ["near_venue_vs_citywide", "serious_by_proximity", "corridor_by_month",
                                  "license_zone_status", "incident_license_pairs", "license_districts"])
def test_spatial_queries_on_the_salted_shuffle_path(spark, data_root, name):
    """Broadcasting disabled: every join takes the salted shuffle path."""
    data_dir = os.path.join(data_root, "sf0.01")
    keys = ("spark.sql.autoBroadcastJoinThreshold",)
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        fn, sql = CASES[name]
        assert_same(fn(spark, data_dir), data_dir, sql)
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
