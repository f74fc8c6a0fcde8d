"""Tests for graph search within a single tile. No Spark session is required."""

import subprocess
import sys
from itertools import product
from math import inf

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from kerbline.routing.search import SearchSpec, Tile, paths_by_rank
from tests.brute_force import all_paths, top_k_paths, path_cost, build_graph
from tests.records import make_edge

NODE_IDS = st.sampled_from([-5, 2, 9, 10, 11, 2**62, 2**62 + 1])
# Use few distinct lengths to produce many ties. The smallest rounds to a zero-cost edge.
LENGTHS = st.sampled_from([0.0001, 1.0, 2.0, 3.0])
GRAPHS = st.dictionaries(
    st.tuples(NODE_IDS, NODE_IDS), LENGTHS, min_size=1, max_size=30
).map(
    lambda lengths: build_graph(
        [make_edge(*endpoints, length) for endpoints, length in lengths.items()]
    )
)


def make_tile(graph):
    edges = [
        {
            "src": src,
            "dst": dst,
            "cost": float(cost),
            "src_is_gate": False,
            "dst_is_gate": False,
        }
        for src, neighbors in graph.items()
        for dst, cost in neighbors.items()
    ]
    return Tile(pa.Table.from_pylist(edges))


@given(GRAPHS)
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
def test_paths_by_rank_matches_brute_force_order(graph):
    tile = make_tile(graph)
    od_pairs = list(product(graph, graph))
    searches = [
        SearchSpec({destination: 0.0}, goals=[origin])
        for origin, destination in od_pairs
    ]
    cost_maps = tile.least_costs(searches, backwards=True)
    for (origin, destination), cost_to_go in zip(od_pairs, cost_maps, strict=True):
        expected = all_paths(graph, origin, destination)
        actual = list(paths_by_rank(tile.streets, origin, destination, cost_to_go))
        assert [(costs[-1], nodes) for nodes, costs in actual] == expected
        assert cost_to_go[origin] == (expected[0][0] if expected else inf)
        assert top_k_paths(graph, origin, destination, 3) == expected[:3]
        for nodes, costs in actual:
            assert list(costs) == [
                path_cost(graph, nodes[: n + 1]) for n in range(len(nodes))
            ]


def test_search_code_unpickles_without_importing_package(tmp_path):
    worker_script = "import pickle, sys; pickle.load(sys.stdin.buffer); exit('kerbline' in sys.modules)"
    payload = cloudpickle.dumps((Tile, paths_by_rank))
    subprocess.run(
        [sys.executable, "-c", worker_script], input=payload, cwd=tmp_path, check=True
    )


def test_search_supports_multiple_sources_and_cost_limit():
    graph = {1: {2: 10}, 2: {3: 10}, 3: {}, 4: {1: 10}}
    searches = [SearchSpec({1: 0.0, 3: 5.0, 99: 0.0}), SearchSpec({1: 0.0}, limit=15)]
    unbounded_costs, bounded_costs = make_tile(graph).least_costs(searches)
    assert [unbounded_costs[node] for node in graph] == [0, 10, 5, inf]
    assert [bounded_costs[node] for node in graph] == [0, 10, 15, 15]
