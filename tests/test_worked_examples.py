"""Test report jobs on small datasets against manually calculated results."""

import statistics
from math import nan, sqrt

import pytest

from kerbline.plans import (
    forecasting,
    quality,
    rejections,
    streets,
    travel,
    weather,
    zone_routes,
)
from kerbline.sources.schemas import TRIPS
from tests.records import (
    make_weather_response,
    parse_datetime,
    make_edge,
    make_lookup_tables,
    make_node,
    make_payload,
    make_place,
    make_request,
    make_trip,
    make_weather_hour,
    make_zone,
)
from tests.support import assert_rows_equal, collect_rows, write_tables


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes the given input tables and runs a job on them."""
    return lambda job, **tables: job(spark, write_tables(tmp_path, **tables))


INVALID_TRIPS = [
    make_trip(1, seconds=100, fare_amount=-5.0, congestion_surcharge=-2.5),
    make_trip(
        2, "2024-12-31 23:59", seconds=-100, extra=nan, congestion_surcharge=2.501
    ),
    make_trip(3, seconds=0, extra=-1.0, dropoff_zone_id=1),
    make_trip(
        4,
        dropoff_ts=None,
        vendor_id=None,
        congestion_surcharge=nan,
        pickup_zone_id=None,
    ),
]


def test_profile_trips_reports_expected_metrics(run):
    missing_value_columns = {
        "dropoff_ts",
        "vendor_id",
        "congestion_surcharge",
        "pickup_zone_id",
        "extra",
    }
    checks = ("negative_fare", "negative_duration", "missing_extra", "negative_extra")
    assert_rows_equal(
        run(quality.profile_trips, trips=INVALID_TRIPS),
        [
            ("shape", "rows", 4.0),
            ("shape", "columns", 22.0),
            *(
                ("missing", name, float(name in missing_value_columns))
                for name in TRIPS.names
            ),
            *(("check_true", name, 1.0) for name in checks),
            *(("check_false", name, 3.0) for name in checks),
            ("duration", "mean_s", 0.0),
            ("duration", "stddev_s", 100.0),
            ("congestion_surcharge", "-2.50", 1.0),
            ("congestion_surcharge", "2.50", 2.0),
            ("top_route", "1 - 2", 2.0),
            ("top_route", "1 - 1", 1.0),
        ],
    )


def test_counts_quality_issues_by_file_month_and_vendor(run):
    assert_rows_equal(
        run(quality.monthly_vendor_quality, trips=INVALID_TRIPS),
        [
            ("2025-01", 1, 3, 1, 1, 1, 0, 1, 1, 1),
            ("2025-01", None, 1, 0, 0, 0, 1, 0, 0, 0),
        ],
    )


def test_ranks_charges_by_frequency_then_value(run):
    trips = [
        make_trip(trip_id, extra=extra)
        for trip_id, extra in enumerate([0.0, -0.0, 1.0, -1.0, nan, None])
    ]
    assert_rows_equal(
        run(quality.charge_value_counts, trips=trips).filter("column_name = 'extra'"),
        [
            ("extra", 0.0, 2, 0.5, 1),
            ("extra", -1.0, 1, 0.25, 2),
            ("extra", 1.0, 1, 0.25, 3),
        ],
    )


def test_matches_refunds_to_original_trips(run):
    paid_trips = [
        make_trip(7),
        make_trip(5, file_month="2025-02"),
        make_trip(1, vendor_id=None),
        make_trip(2, seconds=1),
    ]
    refunds = [
        make_trip(10, fare_amount=-12.0),
        make_trip(11, fare_amount=-12.0, vendor_id=None),
    ]
    trips = [
        *paid_trips,
        *refunds,
        make_trip(12, fare_amount=-3.0),
        make_trip(13, fare_amount=nan),
    ]
    assert_rows_equal(
        run(quality.negative_fare_matches, trips=trips),
        [(10, -12.0, 2, 5), (11, -12.0, 0, None), (12, -3.0, 0, None)],
    )


def test_duplicates_reference_lowest_trip_id(run):
    trips = [
        make_trip(3, extra=None),
        make_trip(8, extra=nan, file_month="2025-02"),
        make_trip(1),
    ]
    assert_rows_equal(
        run(quality.repeated_trip_records, trips=trips), [(8, "2025-02", 3, 2)]
    )


def test_alias_coverage_counts_zone_to_place_matches(run):
    aliases = [
        *[("Dock", "Pier")] * 2,
        ("Dock", "Lost"),
        ("Dock", None),
        ("dock", "Pier"),
    ]
    coverage_df = run(
        quality.alias_coverage,
        trips=[
            make_trip(trip_id, pickup_zone_id=zone_id)
            for trip_id, zone_id in enumerate([1, 2, 3, 4])
        ],
        zones=[
            make_zone(zone_id, "North", name)
            for zone_id, name in enumerate(["Dock", "Dock", "Hill", "N/A"], 1)
        ],
        zone_aliases=[{"zone_name": name, "place": place} for name, place in aliases],
        gazetteer=[
            make_place(1, "pier ", 40.0, -74.0),
            make_place(2, "Lost", None, None),
        ],
    )
    expected = [
        ("Dock", 2, 4, 2, 1, 2),
        ("dock", 0, 1, 1, 1, 0),
        ("Hill", 1, 0, 0, 0, 1),
    ]
    assert_rows_equal(coverage_df, expected)


def test_weather_gap_ends_at_hour_with_weather_or_no_trips(run):
    pickup_times = ["07:50", "08:30", "09:00", "10:00", "11:00", "13:00"]
    gaps_df = run(
        weather.weather_gaps,
        trips=[
            make_trip(trip_id, f"2025-01-10 {time}")
            for trip_id, time in enumerate(pickup_times)
        ],
        weather=[
            make_weather_hour("2025-01-10 09:00", rain=nan),
            make_weather_hour("2025-01-10 10:00"),
        ],
    )
    hour_08, hour_09, hour_11, hour_13 = (
        parse_datetime(f"2025-01-10 {hour:02}:00") for hour in (8, 9, 11, 13)
    )
    assert_rows_equal(
        gaps_df,
        [
            (hour_08, hour_09, 2, 1, 3),
            (hour_11, hour_11, 1, 1, 1),
            (hour_13, hour_13, 1, 1, 1),
        ],
    )


def test_compares_hourly_weather_with_latest_payload(run):
    hours = [f"2025-01-05T{hour}:00" for hour in (10, 11, 12)]
    differences_df = run(
        weather.weather_source_differences,
        weather=[
            make_weather_hour(hours[0], temperature=1.5),
            make_weather_hour(hours[1], temperature=4.5),
        ],
        weather_payloads=[
            make_payload(2, make_weather_response(*hours)),
            make_payload(1, make_weather_response(*hours, value=99)),
        ],
    )
    assert_rows_equal(
        differences_df.filter("measure IN ('temperature', 'visibility')"),
        [("temperature", 2, 1, 1.5, 3.0, 1), ("visibility", 0, 0, None, None, 3)],
    )


def test_each_cleaning_stage_removes_one_invalid_trip(run):
    durations_h = [*[0.25] * 20, 0.25, -0.25, 50.0, 0.5, 1.0]
    invalid_fields = {
        20: {"congestion_surcharge": -1.0},
        23: {"fare_amount": -1.0},
        24: {"extra": None},
    }
    trips = [
        make_trip(trip_id, seconds=3600 * hours, **invalid_fields.get(trip_id, {}))
        for trip_id, hours in enumerate(durations_h)
    ]
    expected = []
    for removed_count, stage in enumerate(
        ("raw", "complete", "fare", "outliers", "duration", "surcharge")
    ):
        remaining_durations = durations_h[: 25 - removed_count]
        duration_stats = statistics.mean(remaining_durations), statistics.stdev(
            remaining_durations
        )
        expected.append(
            (
                removed_count + 1,
                stage,
                len(remaining_durations),
                min(removed_count, 1),
                *duration_stats,
            )
        )
    assert_rows_equal(
        run(rejections.cleaning_funnel, trips=trips, **make_lookup_tables()), expected
    )


def test_counts_pickups_and_dropoffs_in_their_respective_hours(run):
    trips = [
        make_trip(1, "2025-01-10 10:30"),
        make_trip(2, pickup_zone_id=None, dropoff_zone_id=1),
    ]
    assert_rows_equal(
        run(travel.hourly_zone_demand, trips=trips, **make_lookup_tables()),
        [
            (1, parse_datetime("2025-01-10 10"), 1, 1, 4.0, 0.0),
            (2, parse_datetime("2025-01-10 11"), 0, 1, None, None),
        ],
    )


def test_counts_unlocated_place_names_once_per_request(run):
    first_request = make_request(1, "Old Mill, Tarnmark, Ovrenia", "Pier")
    later_request = make_request(
        2, " OLD MILL", "old mill", requested_at=parse_datetime("2025-02-01")
    )
    unlocated_df = run(
        streets.unlocated_place_names,
        route_requests=[
            first_request,
            first_request,
            later_request,
            make_request(3, None, ""),
        ],
        gazetteer=[make_place(1, "Pier", 40.0, -74.0)],
    )
    assert_rows_equal(unlocated_df, [("old mill", 2, 1, parse_datetime("2025-02-01"))])


def test_baseline_falls_back_to_global_mean_for_unseen_route(run):
    def make_route_trip(trip_id, hours, pickup_zone_id, dropoff_zone_id, month):
        zone_ids = {
            "pickup_zone_id": pickup_zone_id,
            "dropoff_zone_id": dropoff_zone_id,
        }
        return make_trip(
            trip_id, seconds=3600 * hours, file_month=f"2025-0{month}", **zone_ids
        )

    train_trips = [
        make_route_trip(1, 1, 1, 2, 1),
        make_route_trip(2, 3, 1, 2, 1),
        make_route_trip(3, 5, 2, 1, 1),
    ]
    trips = [
        *train_trips,
        make_route_trip(4, 4, 1, 2, 2),
        make_route_trip(5, 2, 1, 1, 2),
    ]
    assert_rows_equal(
        run(forecasting.route_mean_baseline, trips=trips, **make_lookup_tables()),
        [
            ("train", 3, 3.0, 2.0, sqrt(2 / 3), 2 / 3, sqrt(8 / 3), 4 / 3),
            ("test", 2, 3.0, sqrt(2), sqrt(5 / 2), 1.5, 1.0, 1.0),
        ],
    )


def test_detours_include_only_trips_with_path_between_zones(run):
    detours_df = run(
        zone_routes.trip_detours,
        trips=[
            make_trip(1),
            make_trip(2, pickup_zone_id=2, dropoff_zone_id=1),
            make_trip(3, dropoff_zone_id=1),
        ],
        zones=[make_zone(1, "North", "West"), make_zone(2, "South", "East")],
        weather=make_lookup_tables()["weather"],
        zone_aliases=[{"zone_name": name, "place": name} for name in ("West", "East")],
        gazetteer=[make_place(1, "West", 40.0, 0.0), make_place(2, "East", 40.0, 1.0)],
        road_nodes=[
            make_node(node_id, 40.0, node_id / 100, zone_routes.CITY)
            for node_id in (1, 2, 3)
        ],
        road_edges=[
            make_edge(1, 2, 1000.0),
            make_edge(2, 3, 609.344),
            make_edge(1, 3, 2000.0),
        ],
    )
    assert_rows_equal(detours_df, [(1, 1, 2, 4828.032, 1609.344, 3.0)])


def test_projects_central_meridian_nodes_to_known_utm_coordinates(run):
    nodes = [
        make_node(1, 45.0, 9.0, "North"),
        make_node(2, -45.0, -75.0, "South"),
        make_node(3, 0.0, 0.0, None),
    ]
    north_row, south_row = sorted(
        collect_rows(run(streets.project_nodes, road_nodes=nodes))
    )
    # The meridian arc from the equator to 45 degrees is 4,984,944.378 m; UTM scales central meridians by 0.9996.
    scaled_arc_m = 0.9996 * 4_984_944.378
    assert north_row == pytest.approx(
        (1, "North", 32, "N", 500_000, scaled_arc_m), abs=0.01
    )
    assert south_row == pytest.approx(
        (2, "South", 18, "S", 500_000, 10_000_000 - scaled_arc_m), abs=0.01
    )
