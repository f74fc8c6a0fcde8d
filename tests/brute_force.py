"""Slow, simple reference implementations for validating the distributed graph searches."""

import heapq
import math
import random
from collections.abc import Iterator

from tests.records import make_edge, make_node

# Adjacency map: source node -> neighbour -> edge cost.
Graph = dict[int, dict[int, int]]
Path = tuple[int, tuple[int, ...]]


def build_graph(edges: list[dict]) -> Graph:
    """Build an adjacency map with costs in integer millimetres. Parallel edges are not supported."""
    graph = {node: {} for edge in edges for node in (edge["src"], edge["dst"])}
    for edge in edges:
        graph[edge["src"]][edge["dst"]] = round(edge["length_m"] * 1000)
    return graph


def path_cost(graph: Graph, nodes: tuple[int, ...]) -> int:
    return sum(graph[src][dst] for src, dst in zip(nodes, nodes[1:], strict=False))


def all_paths(graph: Graph, origin: int, destination: int) -> list[Path]:
    """Return all simple paths from origin to destination, sorted by cost and then node ids."""

    def extend_path(nodes: tuple[int, ...]) -> Iterator[tuple[int, ...]]:
        if nodes[-1] == destination:
            yield nodes
        else:
            for neighbour in graph[nodes[-1]].keys() - set(nodes):
                yield from extend_path((*nodes, neighbour))

    return sorted((path_cost(graph, nodes), nodes) for nodes in extend_path((origin,)))


def shortest_paths(graph: Graph, prefix: tuple[int, ...]) -> dict[int, Path]:
    """Return the shortest simple path starting with ``prefix`` to each reachable node, using Dijkstra."""
    settled = {}
    heap = [(path_cost(graph, prefix), prefix)]
    while heap:
        cost, nodes = heapq.heappop(heap)
        if nodes[-1] not in settled:
            settled[nodes[-1]] = cost, nodes
            for neighbour, edge_cost in graph[nodes[-1]].items():
                if neighbour not in settled and neighbour not in prefix:
                    heapq.heappush(heap, (cost + edge_cost, (*nodes, neighbour)))
    return settled


def top_k_paths(graph: Graph, origin: int, destination: int, count: int) -> list[Path]:
    """Return the first ``count`` results of :func:`all_paths`, with a full search per path deviation."""
    ranked, prefixes, candidates = [], [(origin,)], set()
    while len(ranked) < count:
        candidates |= {
            shortest_paths(graph, prefix).get(destination) for prefix in prefixes
        }
        if not (remaining := candidates - {None, *ranked}):
            break
        ranked.append(min(remaining))
        nodes = ranked[-1][1]
        prefixes = [
            (*nodes[:root_len], neighbour)
            for root_len in range(1, len(nodes))
            for neighbour in graph[nodes[root_len - 1]].keys()
            - set(nodes[: root_len + 1])
        ]
    return ranked


def great_circle_m(point_a: dict, point_b: dict) -> float:
    lat_a = math.radians(point_a["lat"])
    lat_b = math.radians(point_b["lat"])
    hav_lat = math.sin((lat_b - lat_a) / 2) ** 2
    hav_lon = math.sin(math.radians(point_b["lon"] - point_a["lon"]) / 2) ** 2
    return (
        2
        * 6_371_009
        * math.asin(math.sqrt(hav_lat + math.cos(lat_a) * math.cos(lat_b) * hav_lon))
    )


def make_grid_network(
    side_length: int, seed: int, area: str = "Town", first_id: int = 1
) -> tuple[list, list]:
    """Generate the nodes and edges of a grid network with one-way streets and many equal-cost routes."""
    rng = random.Random(seed)
    cells = [
        (row, column) for row in range(side_length) for column in range(side_length)
    ]
    ids = dict(
        zip(
            cells,
            rng.sample(range(first_id, first_id + side_length**2), side_length**2),
            strict=True,
        )
    )
    nodes = [
        make_node(ids[r, c], 40 + r / 1000, -74 + c / 1000, area) for r, c in cells
    ]
    edges = [
        make_edge(ids[r, c], ids[neighbour], rng.choice([100.0, 100.0, 150.0, 200.0]))
        for r, c in cells
        for neighbour in ((r + 1, c), (r - 1, c), (r, c + 1), (r, c - 1))
        if neighbour in ids and rng.random() < 0.7
    ]
    return nodes, edges
