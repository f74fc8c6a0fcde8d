"""Connected and strongly connected components.

Each task contracts its tile into *local components* (the ``piece`` column), which are final for a
single-tile area. In a larger area they form a much smaller graph, linked at the boundary nodes
(``is_gate``), which Spark resolves by min-id label propagation.
"""

from collections.abc import Iterable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, min_by, struct

from kerbline.operators.balancing import skew_safe_join
from kerbline.routing.search import AdjacencyList, Tile
from kerbline.routing.tiles import TiledGraph
from kerbline.storage import materialize

_SCHEMA = "area string, tile bigint, node_id bigint, piece bigint, is_gate boolean"


def connected_components(graph: TiledGraph, directed: bool) -> DataFrame:
    """Return each node's ``component_id``, ``component_size`` and ``is_largest``.

    ``component_id`` is the minimum node id in the component. If ``directed``, two nodes share a
    component only if each is reachable from the other. ``is_largest`` marks one component per
    area, with ties broken by the lowest id.
    """

    def find_tile_components(edges: pa.Table) -> pa.Table:
        return _find_local_components(edges, directed)

    nodes = materialize(
        graph.edges.groupBy("area", "tile").applyInArrow(find_tile_components, _SCHEMA)
    )
    if graph.has_gates:
        links = _boundary_links(nodes)
        if directed:
            merged = _strong_components(
                links.union(_edges_between_local_components(graph, nodes))
            )
        else:
            merged = _propagate_min_id(materialize(links))
        nodes = nodes.join(merged.toDF("piece", "merged"), "piece", "left")
        component_id = coalesce("merged", "piece").alias("piece")
        nodes = materialize(nodes.select("area", "node_id", component_id).distinct())

    sizes = nodes.groupBy("area", "piece").agg(count("*").alias("component_size"))
    largest = sizes.groupBy("area").agg(
        min_by("piece", struct(-col("component_size"), "piece")).alias("largest")
    )
    return nodes.join(
        materialize(skew_safe_join(sizes, largest, "area")), ["area", "piece"]
    ).select(
        "node_id",
        "area",
        col("piece").alias("component_id"),
        "component_size",
        (col("piece") == col("largest")).alias("is_largest"),
    )


def _boundary_links(nodes: DataFrame) -> DataFrame:
    """Link local components that share a boundary node to the lowest-id one, in both directions."""
    boundary_nodes = nodes.filter("is_gate")
    min_ids = boundary_nodes.groupBy("node_id").agg(F.min("piece").alias("lowest"))
    pairs = skew_safe_join(boundary_nodes, min_ids, "node_id").filter(
        col("piece") != col("lowest")
    )
    pairs = pairs.select("piece", "lowest").distinct()
    return pairs.union(pairs.select("lowest", "piece")).toDF("src", "dst")


def _edges_between_local_components(graph: TiledGraph, nodes: DataFrame) -> DataFrame:
    edges = graph.edges
    node_components = nodes.select("area", "tile", "node_id", "piece")
    for endpoint in ("src", "dst"):
        edges = edges.join(
            node_components.toDF("area", "tile", endpoint, f"{endpoint}_piece"),
            ["area", "tile", endpoint],
        )
    links = edges.select("src_piece", "dst_piece").toDF("src", "dst")
    return links.filter(col("src") != col("dst")).distinct()


def _strong_components(links: DataFrame) -> DataFrame:
    """Map vertices to the minimum id in their strongly connected component (SCC).

    Singleton components may be omitted. All vertices in an SCC share the same minimum upstream id
    and minimum downstream id; when the two are equal, the SCC is resolved. Links between vertices
    with different labels cannot be part of a cycle, so they are removed before the next iteration
    on the unresolved vertices.
    """
    resolved = [links.limit(0)]
    links = materialize(links)
    while not links.isEmpty():
        upstream = _propagate_min_id(links).toDF("vertex", "upstream")
        downstream = _propagate_min_id(links.toDF("dst", "src")).toDF(
            "vertex", "downstream"
        )
        labels = upstream.join(downstream, "vertex")
        is_resolved = col("upstream") == col("downstream")
        resolved.append(labels.filter(is_resolved).select("vertex", "upstream"))
        unresolved = labels.filter(~is_resolved)
        for endpoint in ("src", "dst"):
            join_keys = [
                name
                for name in (endpoint, "upstream", "downstream")
                if name in links.columns
            ]
            links = links.join(
                unresolved.withColumnRenamed("vertex", endpoint), join_keys
            )
        links = materialize(links.select("src", "dst"))
    return reduce(DataFrame.union, resolved)


def _propagate_min_id(links: DataFrame) -> DataFrame:
    """Label each vertex with the minimum id that can reach it, including its own.

    Labels propagate along the links and also directly from the vertex named by the current label
    (pointer jumping). These shortcuts get longer with each iteration.
    """
    vertices = links.select(explode(array("src", "dst")).alias("vertex")).distinct()
    labels = vertices.selectExpr("vertex", "vertex AS lowest", "true AS fresh")
    while not (changed := labels.filter("fresh")).isEmpty():
        links_with_shortcuts = links.unionByName(
            labels.selectExpr("lowest AS src", "vertex AS dst")
        )
        messages = links_with_shortcuts.join(
            changed.selectExpr("vertex AS src", "lowest"), "src"
        )
        min_id = F.min("lowest")
        labels = materialize(
            labels.selectExpr("vertex", "lowest", "lowest AS earlier")
            .unionByName(
                messages.selectExpr("dst AS vertex", "lowest", "NULL AS earlier")
            )
            .groupBy("vertex")
            .agg(min_id.alias("lowest"), (min_id < F.min("earlier")).alias("fresh")),
            replaces=labels,
        )
    return labels.drop("fresh")


def _find_local_components(edges: pa.Table, directed: bool) -> pa.Table:
    """Find a tile's components with Kosaraju's algorithm, skipping the first pass if undirected."""
    tile = Tile(edges)
    nodes = tile.nodes.tolist()
    src, dst, cost = (edges[name].to_numpy() for name in ("src", "dst", "cost"))
    if directed:
        roots = _dfs_postorder(tile.streets, nodes, set())
        reverse_adjacency = AdjacencyList(dst, src, cost)
    else:
        roots = nodes
        reverse_adjacency = AdjacencyList(
            np.r_[src, dst], np.r_[dst, src], np.r_[cost, cost]
        )
    component_by_node, visited = {}, set()
    for root in reversed(roots):
        if members := _dfs_postorder(reverse_adjacency, [root], visited):
            component_by_node.update(dict.fromkeys(members, min(members)))
    return pa.table(
        {
            "area": pa.repeat(edges["area"][0], len(tile.nodes)),
            "tile": pa.repeat(edges["tile"][0], len(tile.nodes)),
            "node_id": tile.nodes,
            "piece": [component_by_node[node] for node in nodes],
            "is_gate": tile.is_gate,
        }
    )


def _dfs_postorder(
    adjacency: AdjacencyList, roots: Iterable[int], visited: set[int]
) -> list[int]:
    """Return unvisited nodes reachable from ``roots`` in DFS postorder, updating ``visited``."""
    postorder = []
    stack = [(root, False) for root in roots]
    while stack:
        node, is_expanded = stack.pop()
        if is_expanded:
            postorder.append(node)
        elif node not in visited:
            visited.add(node)
            stack.append((node, True))
            stack.extend(
                (neighbour, False)
                for neighbour, _ in adjacency[node]
                if neighbour not in visited
            )
    return postorder
