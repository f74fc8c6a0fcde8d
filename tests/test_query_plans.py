"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest

from kerbline.operators.features import basic_features, enrich
from kerbline.plans import (
    preparation,
    quality,
    rejections,
    routes,
    travel,
    weather,
    zone_routes,
)
from kerbline.plans.inputs import read_cleaned_trips, read_trip_inputs
from kerbline.plans.preparation_sql import ENRICHED_TRIPS
from tests.support import assert_tables_equal, get_final_plan, run_sql


@pytest.mark.parametrize("build", [enrich, basic_features])
def test_features_are_built_without_python_udfs_or_shuffle(spark, data_dir, build):
    plan = get_final_plan(build(*read_trip_inputs(spark, data_dir)))
    assert plan.count("BroadcastHashJoin") == 3 and "LeftOuter" not in plan
    assert not re.search("ShuffleQueryStage|Python|Arrow", plan)
    assert re.search(r"PushedFilters: \[IsNotNull", plan)


def test_cleaning_applies_bounds_without_extra_scan_or_join(spark, data_dir):
    plan = get_final_plan(read_cleaned_trips(spark, data_dir))
    assert len(re.findall(r"FileScan parquet \[trip_id", plan)) == 1
    assert not re.search("ShuffleQueryStage|NestedLoop|Cartesian", plan)


def test_cleaning_codegen_stays_under_jit_method_size_limit(spark, data_dir, capsys):
    cleaned_df = read_cleaned_trips(spark, data_dir)
    get_final_plan(cleaned_df)
    cleaned_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000


def test_weather_coordinate_filter_is_pushed_down(spark, data_dir):
    plan = get_final_plan(weather.weather_source_differences(spark, data_dir))
    assert "EqualTo(lat,40.7128), EqualTo(lon,-74.006)" in plan


def test_lookups_above_broadcast_threshold_use_shuffle_join(spark, odd_dir, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    assert "Broadcast" not in get_final_plan(
        preparation.attach_zones_and_weather(spark, odd_dir)
    )
    assert_tables_equal(
        preparation.enrich_trips(spark, odd_dir), run_sql(odd_dir, ENRICHED_TRIPS)
    )


def test_top_routes_prunes_columns_and_avoids_global_sort(spark, data_dir):
    plan = get_final_plan(travel.top_routes(spark, data_dir))
    assert "ReadSchema: struct<pickup_zone_id:bigint,dropoff_zone_id:bigint>" in plan
    assert "TakeOrderedAndProject" in plan and "partial_count" in plan


def test_top_routes_by_borough_uses_partial_window_group_limit(spark, data_dir):
    plan = get_final_plan(travel.top_routes_by_borough(spark, data_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_route_duration_outliers_does_not_shuffle_trips(spark, odd_dir):
    plan = get_final_plan(quality.route_duration_outliers(spark, odd_dir))
    assert not re.search("ShuffleQueryStage|Window", plan)


def test_negative_and_positive_fare_filters_are_pushed_down(spark, data_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_final_plan(quality.negative_fare_matches(spark, data_dir))
    assert (
        "LessThan(fare_amount,0.0)" in plan and "GreaterThan(fare_amount,0.0)" in plan
    )


def test_feature_statistics_aggregates_before_unpivoting(spark, data_dir):
    plan = get_final_plan(travel.feature_statistics(spark, data_dir))
    assert "Expand" not in plan and plan.index("Generate") < plan.index("Aggregate")


def test_rejected_trips_are_read_with_partition_pruning(spark, data_dir):
    plan = get_final_plan(rejections.quarantine_trips(spark, data_dir))
    assert (
        re.search(r"PartitionFilters: \[.*outcome#\d+ = rejected", plan)
        and "Join" not in plan
    )


def test_waypoints_are_exploded_after_all_joins(spark, data_dir):
    plan = get_final_plan(routes.route_waypoints(spark, data_dir))
    assert plan.index("Generate inline(waypoints") < plan.index("Join")


def test_zone_distance_matrix_pushes_targets_into_search(spark, data_dir):
    plan = get_final_plan(zone_routes.zone_distance_matrix(spark, data_dir))
    assert "targets" in plan.partition("MapInArrow")[2] and "LeftSemi" not in plan
