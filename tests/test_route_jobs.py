"""Tests for route ranking jobs (checked against brute force) and travel time estimation jobs."""

import json
import statistics
from collections import Counter
from itertools import pairwise

import pytest

from kerbline.plans import routes, zone_routes
from kerbline.plans.preparation_sql import FULL_FEATURES
from kerbline.plans.routes_sql import REQUEST_OUTCOMES
from kerbline.plans.streets_sql import DRIVE_NETWORK
from kerbline.plans.travel_sql import ROUTE_COUNTS
from kerbline.plans.zone_routes_sql import ZONE_DISTANCES
from tests.brute_force import top_k_paths, path_cost, build_graph
from tests.records import (
    parse_datetime,
    make_edge,
    make_node,
    make_place,
    make_request,
    make_trip,
    make_weather_hour,
    make_zone,
)
from tests.support import assert_rows_equal, collect_rows, run_sql, write_tables


def format_path(nodes):
    return "-".join(map(str, nodes))


@pytest.fixture(scope="module")
def graph(odd_dir):
    return build_graph(run_sql(odd_dir, DRIVE_NETWORK).to_pylist())


@pytest.fixture(scope="module")
def planned(odd_dir, graph):
    """Return the expected node sequence of each route, keyed by (request_id, rank)."""
    return {
        (request_id, rank): nodes
        for request_id, _, origin, destination, _ in collect_rows(
            run_sql(odd_dir, REQUEST_OUTCOMES)
        )
        if origin is not None and destination is not None
        for rank, (_, nodes) in enumerate(top_k_paths(graph, origin, destination, 3), 1)
    }


def test_plan_routes(spark, odd_dir, graph, planned):
    assert_rows_equal(
        routes.plan_routes(spark, odd_dir),
        (
            (
                *route_key,
                nodes[0],
                nodes[-1],
                path_cost(graph, nodes) / 1000,
                format_path(nodes),
            )
            for route_key, nodes in planned.items()
        ),
    )


def test_route_waypoints(spark, odd_dir, graph, planned):
    coords_by_node = {
        n: coords for n, *coords, _ in collect_rows(run_sql(odd_dir, "FROM road_nodes"))
    }
    drive_edges_sql = (
        f"SELECT src, dst, street_name FROM road_edges NATURAL JOIN ({DRIVE_NETWORK})"
    )
    street_names = {
        (src, dst): name
        for src, dst, name in collect_rows(run_sql(odd_dir, drive_edges_sql))
    }
    expected = []
    for route_key, nodes in planned.items():
        for step, (prev_node, node) in enumerate(pairwise((None, *nodes))):
            street = street_names.get((prev_node, node))
            cumulative_m = path_cost(graph, nodes[: step + 1]) / 1000
            expected.append(
                (*route_key, step, node, *coords_by_node[node], street, cumulative_m)
            )
    assert_rows_equal(routes.route_waypoints(spark, odd_dir), expected)


def test_route_geometries(spark, odd_dir, planned):
    coords_by_node = {
        n: [lon, lat]
        for n, lat, lon, _ in collect_rows(run_sql(odd_dir, "FROM road_nodes"))
    }
    geometry_rows = collect_rows(routes.route_geometries(spark, odd_dir))
    assert sorted(row[:2] for row in geometry_rows) == sorted(planned)
    for request_id, rank, _, geometry in geometry_rows:
        line = [coords_by_node[n] for n in planned[request_id, rank]]
        geometry_type, coordinates = (
            ("LineString", line) if len(line) > 1 else ("Point", line[0])
        )
        assert json.loads(geometry) == {
            "type": geometry_type,
            "coordinates": coordinates,
        }


def test_route_alternative_overlap(spark, odd_dir, graph, planned):
    expected = []
    for (request_id, rank), nodes in planned.items():
        best_path, length = planned[request_id, 1], path_cost(graph, nodes)
        shared_costs = [
            graph[a][b] for a, b in set(pairwise(nodes)) & set(pairwise(best_path))
        ]
        metrics = length / 1000, (length - path_cost(graph, best_path)) / 1000
        if rank > 1:
            expected.append(
                (
                    request_id,
                    rank,
                    *metrics,
                    len(shared_costs),
                    sum(shared_costs) / 1000,
                )
            )
    assert_rows_equal(routes.route_alternative_overlap(spark, odd_dir), expected)


def test_street_segment_load(spark, odd_dir, planned):
    best_paths = [nodes for (_, rank), nodes in planned.items() if rank == 1]
    request_counts = Counter(edge for nodes in best_paths for edge in pairwise(nodes))
    od_pair_counts = Counter(
        edge for nodes in set(best_paths) for edge in pairwise(nodes)
    )
    load_df = routes.street_segment_load(spark, odd_dir).drop("area")
    assert_rows_equal(
        load_df,
        (
            (*edge, request_counts[edge], od_pair_counts[edge])
            for edge in request_counts
        ),
    )


def test_busiest_route_alternatives(spark, odd_dir, graph):
    busiest_routes_sql = f"""
        SELECT pickup_zone_id, dropoff_zone_id, trips, origin_node, destination_node
        FROM (FROM ({ROUTE_COUNTS}) WHERE pickup_zone_id <> dropoff_zone_id ORDER BY rank LIMIT 10)
        NATURAL JOIN ({ZONE_DISTANCES})"""
    assert_rows_equal(
        zone_routes.busiest_route_alternatives(spark, odd_dir),
        (
            (*route_fields, rank, cost / 1000, format_path(nodes))
            for *route_fields, origin, destination in collect_rows(
                run_sql(odd_dir, busiest_routes_sql)
            )
            for rank, (cost, nodes) in enumerate(
                top_k_paths(graph, origin, destination, 3), 1
            )
        ),
    )


def test_travel_time_estimates_imply_plausible_speeds(spark, odd_dir, graph, planned):
    estimates = zone_routes.route_travel_time_estimates(spark, odd_dir).collect()
    ((median_speed,),) = collect_rows(
        run_sql(odd_dir, f"SELECT median(avg_speed) FROM ({FULL_FEATURES})")
    )
    timestamped_requests = (
        "SELECT request_id FROM route_requests WHERE requested_at IS NOT NULL"
    )
    timestamped_requests = {
        request_id
        for (request_id,) in collect_rows(run_sql(odd_dir, timestamped_requests))
    }
    assert {row[:2] for row in estimates} == {
        route_key for route_key in planned if route_key[0] in timestamped_requests
    }
    for row in estimates:
        assert row.distance_mi * 1_609_344 == pytest.approx(
            path_cost(graph, planned[row[:2]])
        )
        assert (row.predicted_h > 0) == (row.distance_mi > 0)
        assert (
            row.distance_mi < 1
            or median_speed / 3 < row.distance_mi / row.predicted_h < median_speed * 3
        )
    durations = [
        row.predicted_h for row in sorted(estimates, key=lambda row: row.distance_mi)
    ]
    assert statistics.mean(durations[-len(durations) // 10 :]) > statistics.mean(
        durations[: len(durations) // 2]
    )


def test_fastest_route_avoids_street_only_during_congestion(spark, tmp_path):
    # The direct street from West to East is shorter than the bypass, but congested at 08:00.
    names = {1: "West", 2: "East", 3: "Bypass"}
    lengths = {(1, 2): 1000.0, (1, 3): 700.0, (3, 2): 700.0}
    trip_specs = [(hour, *endpoints) for hour in (8, 14) for endpoints in lengths] * 200
    data_dir = write_tables(
        tmp_path,
        trips=(
            make_trip(
                n,
                f"2025-01-10 {hour:02}:10",
                2700 if (hour, a, b) == (8, 1, 2) else 600,
            )
            | {"pickup_zone_id": a, "dropoff_zone_id": b}
            for n, (hour, a, b) in enumerate(trip_specs)
        ),
        weather=[
            make_weather_hour("2025-01-10 08:00"),
            make_weather_hour("2025-01-10 14:00"),
        ],
        zones=(make_zone(n, "Town", name) for n, name in names.items()),
        zone_aliases=({"zone_name": name, "place": name} for name in names.values()),
        gazetteer=(make_place(n, name, 40.0, n / 100) for n, name in names.items()),
        road_nodes=(make_node(n, 40.0, n / 100) for n in names),
        road_edges=(
            make_edge(*endpoints, length) for endpoints, length in lengths.items()
        ),
        route_requests=[
            make_request(
                1, "West", "East", requested_at=parse_datetime("2025-01-10 08:15")
            ),
            make_request(
                2, "West", "East", requested_at=parse_datetime("2025-01-10 14:15")
            ),
            make_request(3, "Bypass", "East", requested_at=None),
            make_request(4, "East", "East"),
            make_request(5, "East", "West"),
        ],
    )
    actual = sorted(
        collect_rows(
            zone_routes.fastest_routes_by_learned_speed(spark, data_dir, "Town")
        )
    )
    hours_per_km = 1000 / 1609.344 / 18
    assert actual == [
        (1, 8, "dry", 1400.0, pytest.approx(1.4 * hours_per_km, rel=0.1), "1-3-2"),
        (2, 14, "dry", 1000.0, pytest.approx(hours_per_km, rel=0.1), "1-2"),
        (3, None, None, 700.0, pytest.approx(0.7 * hours_per_km, rel=0.1), "3-2"),
        (4, 8, "dry", 0.0, 0.0, "2"),
    ]
