"""Check graph operators against brute force, using tiles and blocks small enough to split areas."""

import random

import pytest
from pyspark.sql.functions import get_json_object

from kerbline.routing.components import connected_components
from kerbline.routing.distances import distances_from
from kerbline.routing.nearest import BLOCK_NODES, NodeIndex
from kerbline.routing.network import project_to_utm, street_segments
from kerbline.routing.paths import k_shortest_paths
from kerbline.routing.tiles import MAX_TILE_EDGES, partition_into_tiles, layer_name
from kerbline.storage import materialize
from tests.brute_force import (
    top_k_paths,
    build_graph,
    great_circle_m,
    make_grid_network,
    shortest_paths,
)
from tests.records import make_edge, make_node, make_place
from tests.support import assert_rows_equal, make_input_df, collect_rows

SMALL_TILE_SIZE = 35
TOWN = make_grid_network(7, seed=3)
HAMLET = make_grid_network(3, seed=5, area="Hamlet", first_id=100)
NODES = [
    *TOWN[0],
    *HAMLET[0],
    make_node(70, 40.1, -74.0),
    make_node(71, 39.9, -74.0),
    make_node(72, 40.0, -74.1),
]
EDGES = [
    *TOWN[1],
    *HAMLET[1],
    make_edge(70, 71, 5.0),
    make_edge(71, 70, 5.0),
    make_edge(72, 72, 5.0),
]
GRAPH = build_graph(EDGES)
AREA_BY_NODE = {row["node_id"]: row["area"] for row in NODES}


@pytest.fixture(
    scope="module",
    params=[MAX_TILE_EDGES, SMALL_TILE_SIZE],
    ids=["one tile", "many tiles"],
)
def graph(request, spark):
    nodes_df = make_input_df(spark, "road_nodes", NODES)
    edges_df = make_input_df(spark, "road_edges", EDGES)
    tiled_graph = partition_into_tiles(
        materialize(street_segments(nodes_df, edges_df)), tile_edges=request.param
    )
    tile_sizes = [
        size
        for *_, size in collect_rows(tiled_graph.edges.groupBy("area", "tile").count())
    ]
    assert sum(tile_sizes) == len(EDGES) and max(tile_sizes) <= request.param
    assert tiled_graph.has_gates == (request.param == SMALL_TILE_SIZE)
    return tiled_graph


def test_k_shortest_paths_match_brute_force_including_ties(spark, graph):
    pairs = [(a, b) for a in GRAPH for b in GRAPH if AREA_BY_NODE[a] == AREA_BY_NODE[b]]
    queries = [
        (AREA_BY_NODE[a], a, b)
        for a, b in [*random.Random(1).sample(pairs, 400), (72, 72)]
    ]
    invalid_queries = [
        ("Nowhere", 1, 2),
        ("Town", 999, 1),
        ("Town", 1, 999),
        ("Town", None, 1),
    ]
    od_pairs_df = spark.createDataFrame(
        queries * 2 + invalid_queries,
        "area string, origin_node bigint, destination_node bigint",
    )
    assert_rows_equal(
        k_shortest_paths(graph, od_pairs_df, 3).drop("costs"),
        (
            (area, origin, destination, rank, list(nodes), float(cost))
            for area, origin, destination in set(queries)
            for rank, (cost, nodes) in enumerate(
                top_k_paths(GRAPH, origin, destination, 3), 1
            )
        ),
    )


def test_search_uses_per_layer_edge_costs(spark, graph):
    rng = random.Random(4)
    overrides = []
    graph_by_hour = {}
    for hour, n_changed in enumerate((0, 40, len(EDGES))):
        graph_by_hour[hour] = build_graph(EDGES)
        for src, dst in rng.sample(
            [(row["src"], row["dst"]) for row in EDGES], n_changed
        ):
            graph_by_hour[hour][src][dst] = cost = round(
                GRAPH[src][dst] * rng.uniform(0.3, 3)
            )
            overrides.append((AREA_BY_NODE[src], hour, src, dst, float(cost)))
    overrides = spark.createDataFrame(overrides, ["area", "hour", "src", "dst", "cost"])
    layered_graph = graph.with_layers(
        materialize(overrides.withColumn("layer", layer_name("hour")))
    )
    assert (
        layered_graph.edges is graph.edges
        and layered_graph.changes.edges.count() == 40 + len(EDGES)
    )

    pairs = rng.sample(
        [(a, b) for a in GRAPH for b in GRAPH if AREA_BY_NODE[a] == AREA_BY_NODE[b]], 60
    )
    queries = [
        (AREA_BY_NODE[a], hour, a, b) for a, b in pairs for hour in graph_by_hour
    ]
    columns = ["area", "hour", "origin_node", "destination_node"]
    od_pairs_df = spark.createDataFrame(
        [*queries, ("Nowhere", 1, 1, 2), (None, 1, 1, 2)], columns
    )
    paths_df = k_shortest_paths(
        layered_graph, od_pairs_df.withColumn("area", layer_name("hour")), 1
    )
    hour_col = get_json_object("area", "$.hour").cast("int")
    assert_rows_equal(
        paths_df.select(hour_col, "nodes", "cost"),
        (
            (hour, list(nodes), float(cost))
            for _, hour, origin, destination in queries
            for cost, nodes in top_k_paths(graph_by_hour[hour], origin, destination, 1)
        ),
    )


def test_all_pairs_distances_match_brute_force(spark, graph):
    sources_df = spark.createDataFrame(
        [(AREA_BY_NODE[n], n) for n in GRAPH], "area string, source bigint"
    )
    assert_rows_equal(
        distances_from(graph, sources_df),
        (
            (AREA_BY_NODE[source], source, target, float(cost))
            for source in GRAPH
            for target, (cost, _) in shortest_paths(GRAPH, (source,)).items()
        ),
    )


def test_distances_to_selected_targets_match_brute_force(spark, graph):
    endpoints = [*list(GRAPH)[::5], 70]
    endpoints_df = spark.createDataFrame(
        [(AREA_BY_NODE[n], n) for n in set(endpoints)], "area string, node bigint"
    )
    assert_rows_equal(
        distances_from(graph, endpoints_df.toDF("area", "source"), endpoints_df),
        (
            (AREA_BY_NODE[source], source, target, float(cost))
            for source in set(endpoints)
            for target, (cost, _) in shortest_paths(GRAPH, (source,)).items()
            if target in endpoints
        ),
    )


@pytest.mark.parametrize("directed", [False, True])
def test_connected_components_match_brute_force(graph, directed):
    reversed_edges = (
        [] if directed else [make_edge(row["dst"], row["src"], 1.0) for row in EDGES]
    )
    reachable = {
        n: shortest_paths(build_graph(EDGES + reversed_edges), (n,)).keys()
        for n in GRAPH
    }
    members = {
        n: [other for other in reachable[n] if n in reachable[other]] for n in GRAPH
    }
    sort_keys = {n: (-len(members[n]), min(members[n])) for n in GRAPH}
    largest_by_area = {
        a: min(sort_keys[n] for n in GRAPH if AREA_BY_NODE[n] == a)
        for a in ("Town", "Hamlet")
    }
    assert_rows_equal(
        connected_components(graph, directed),
        (
            (
                n,
                AREA_BY_NODE[n],
                min(members[n]),
                len(members[n]),
                sort_keys[n] == largest_by_area[AREA_BY_NODE[n]],
            )
            for n in GRAPH
        ),
    )


@pytest.mark.parametrize(
    "block_nodes", [BLOCK_NODES, 96], ids=["one block", "three levels"]
)
@pytest.mark.parametrize("within", [None, "place"])
def test_snap_finds_nearest_node_at_any_distance(spark, block_nodes, within):
    rng = random.Random(2)

    def generate_coords(count):
        clustered = [
            (40 + rng.random() / 1e3, -74 + rng.random() / 1e3) for _ in range(count)
        ]
        return clustered + [
            (rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(count)
        ]

    duplicate_coords = [(5.0, 5.0)] * 200
    edge_case_coords = [(0.0, 0.25), (0.0, -0.25), (-17.0, -179.99)]
    nodes = [
        make_node(n, *coords, "AB"[n % 2])
        for n, coords in enumerate(
            generate_coords(300) + duplicate_coords + edge_case_coords
        )
    ]
    query_coords = [
        *generate_coords(100),
        (5.0, 5.0),
        (0.0, 0.0),
        (-17.0, 179.99),
        (90.0, 0.0),
    ]
    points = [
        make_place(n, "ABC"[n % 3], *coords) for n, coords in enumerate(query_coords)
    ]
    expected = []
    for point in points:
        candidates = [
            row for row in nodes if within is None or row["area"] == point["place"]
        ]
        if candidates:
            distance, node_id = min(
                (great_circle_m(point, row), row["node_id"]) for row in candidates
            )
            expected.append(
                (point["place_id"], node_id, pytest.approx(distance, abs=1e-6))
            )

    nodes_df = make_input_df(spark, "road_nodes", nodes).withColumnRenamed(
        "area", "place"
    )
    gazetteer_df = make_input_df(
        spark, "gazetteer", [*points, make_place(-1, "A", None, 3.0)]
    )
    snapped_df = NodeIndex(nodes_df, within, block_nodes).snap(gazetteer_df)
    assert (
        sorted(collect_rows(snapped_df.select("place_id", "node_id", "distance_m")))
        == expected
    )


def test_snap_deduplicates_points_and_drops_missing_coordinates(spark):
    duplicates = [make_place(1, "A", 5.0, 5.0)] * 2
    missing_coords = [
        make_place(2, "B", None, 5.0),
        make_place(3, "C", 5.0, float("nan")),
    ]
    points_df = make_input_df(
        spark,
        "gazetteer",
        [*duplicates, *missing_coords, make_place(None, None, 6.0, 6.0)],
    )
    nodes = [
        make_node(8, 5.0, 5.0),
        make_node(7, 5.0, 5.0),
        make_node(9, 6.0, 6.0, None),
        make_node(1, None, 5.0),
    ]
    snapped_df = NodeIndex(make_input_df(spark, "road_nodes", nodes)).snap(points_df)
    assert_rows_equal(
        snapped_df.select("place_id", "node_id", "distance_m"),
        [(1, 7, 0.0), (None, 9, 0.0)],
    )
    assert NodeIndex(make_input_df(spark, "road_nodes", [])).snap(points_df).isEmpty()


def test_street_segments_filters_by_network_type_and_area(spark):
    nodes = [
        make_node(1, 0.0, 0.0),
        make_node(2, 0.0, 0.1),
        make_node(3, 1.0, 1.0, "Far"),
    ]
    edges = [
        make_edge(1, 2, 7.0),
        *(make_edge(a, b, 9.0, network_type="bike") for a, b in [(2, 1), (3, 3)]),
    ]
    tables = make_input_df(spark, "road_nodes", nodes), make_input_df(
        spark, "road_edges", edges
    )
    assert_rows_equal(
        street_segments(*tables, "bike", "Town").select("src", "dst"), [(2, 1)]
    )


def test_project_to_utm_uses_one_zone_per_area(spark):
    nodes = [make_node(1, 0.0, 9.0), make_node(2, -1.0, 12.5)]
    nodes += [make_node(3, 0.0, 9.0, "Up"), make_node(4, 0.0, 0.0, None)]
    projected = sorted(
        collect_rows(project_to_utm(make_input_df(spark, "road_nodes", nodes)))
    )
    assert len(projected) == 3
    assert projected[0] == (1, "Town", 32, "S", 500_000, 10_000_000)
    assert projected[1][:4] == (2, "Town", 32, "S")
    assert projected[2] == (3, "Up", 32, "N", 500_000, 0)
