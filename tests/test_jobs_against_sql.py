"""Compare each SQL-expressible job with its reference query, on the smallest test tables plus edge-case rows."""

import pytest

from kerbline.plans import (
    forecasting,
    forecasting_sql,
    loading,
    loading_sql,
    preparation,
    preparation_sql,
    quality,
    quality_sql,
    rejections,
    rejections_sql,
    routes,
    routes_sql,
    streets,
    streets_sql,
    traces,
    traces_sql,
    travel,
    travel_sql,
    weather,
    weather_sql,
    zone_routes,
    zone_routes_sql,
)
from tests.support import assert_tables_equal, run_sql

SQL_BY_JOB = {
    quality.profile_trips: quality_sql.TRIP_PROFILE,
    quality.undefined_speed_trips: quality_sql.UNDEFINED_SPEEDS,
    quality.monthly_vendor_quality: quality_sql.FAILED_CHECKS_PER_MONTH_AND_VENDOR,
    quality.charge_value_counts: quality_sql.CHARGE_VALUE_COUNTS,
    quality.negative_fare_matches: quality_sql.NEGATIVE_FARE_MATCHES,
    quality.repeated_trip_records: quality_sql.DUPLICATE_RECORDS,
    quality.route_duration_outliers: quality_sql.ROUTE_DURATION_OUTLIERS,
    quality.alias_coverage: quality_sql.ALIAS_COVERAGE,
    weather.validate_weather_payloads: weather_sql.PAYLOAD_STATUSES,
    weather.flatten_weather_payloads: weather_sql.HOURLY_READINGS,
    weather.export_city_weather: weather_sql.CITY_WEATHER,
    weather.weather_source_differences: weather_sql.SOURCE_DIFFERENCES,
    weather.weather_gaps: weather_sql.WEATHER_GAPS,
    weather.upsert_weather_hours: weather_sql.LATEST_READINGS,
    loading.load_months_incrementally: loading_sql.TRIPS_PER_DELIVERY_AND_DAY,
    preparation.attach_zones_and_weather: preparation_sql.TRIPS_WITH_ZONES_AND_WEATHER,
    preparation.attach_places: preparation_sql.TRIPS_WITH_PLACES,
    preparation.drop_hour_wraparound: preparation_sql.TRIPS_WITHOUT_WRAPAROUND,
    preparation.enrich_trips: preparation_sql.ENRICHED_TRIPS,
    preparation.build_features_full: preparation_sql.FULL_FEATURES,
    preparation.build_features_basic: preparation_sql.BASIC_FEATURES,
    preparation.assign_row_ids: preparation_sql.NUMBERED_TRIPS,
    preparation.assemble_feature_matrix: preparation_sql.FEATURE_MATRIX,
    rejections.cleaning_funnel: rejections_sql.CLEANING_FUNNEL,
    rejections.quarantine_trips: rejections_sql.REJECTED_TRIPS,
    rejections.missing_after_joins: rejections_sql.MISSING_AFTER_JOINS,
    travel.borough_pair_summary: travel_sql.BOROUGH_PAIRS,
    travel.route_counts: travel_sql.ROUTE_COUNTS,
    travel.top_routes: travel_sql.TOP_ROUTES,
    travel.top_routes_by_borough: travel_sql.TOP_ROUTES_BY_BOROUGH,
    travel.route_travel_times: travel_sql.ROUTE_TRAVEL_TIMES,
    travel.weather_effect_on_speed: travel_sql.SPEED_BY_WEATHER,
    travel.hourly_zone_demand: travel_sql.HOURLY_ZONE_DEMAND,
    travel.feature_statistics: travel_sql.FEATURE_STATISTICS,
    streets.load_drive_network: streets_sql.DRIVE_NETWORK,
    streets.geocode_requests: streets_sql.LOCATED_REQUEST_ENDS,
    streets.unlocated_place_names: streets_sql.UNLOCATED_NAMES,
    streets.nearest_nodes: streets_sql.NEAREST_NODES,
    streets.road_components: streets_sql.WEAK_COMPONENTS,
    streets.road_strong_components: streets_sql.STRONG_COMPONENTS,
    routes.route_request_outcomes: routes_sql.REQUEST_OUTCOMES,
    routes.distances_from_busiest_origin: routes_sql.DISTANCES_FROM_BUSIEST_ORIGIN,
    zone_routes.zone_distance_matrix: zone_routes_sql.ZONE_DISTANCES,
    zone_routes.trip_detours: zone_routes_sql.TRIP_DETOURS,
    traces.learn_street_speeds: traces_sql.STREET_SPEEDS,
    traces.backtest_street_speeds: traces_sql.HELD_OUT_DRIVING_TIMES,
    forecasting.route_mean_baseline: forecasting_sql.ROUTE_MEAN_ERRORS,
}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, odd_dir, job):
    expected = run_sql(odd_dir, SQL_BY_JOB[job])
    assert expected.num_rows > 0
    assert_tables_equal(job(spark, odd_dir), expected)
