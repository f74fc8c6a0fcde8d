"""Multi-source shortest-path distances on a tiled graph.

Each task runs its searches within one tile. Spark then propagates improved boundary node (gate)
distances between tiles until convergence. The number of iterations therefore depends on the tiles
a path crosses rather than its edges, and only boundary nodes are materialized between iterations.
"""

from functools import partial
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    create_map,
    lit,
    map_from_entries,
    struct,
)

from kerbline.routing.search import SearchSpec, Tile
from kerbline.routing.tiles import TiledGraph
from kerbline.storage import materialize

SEARCHES_PER_CALL = 32

_SEARCH_KEY = ("area", "source", "goal")
_SCHEMA = "area string, source bigint, goal bigint, node bigint, cost double"


def distances_from(
    graph: TiledGraph, sources: DataFrame, targets: DataFrame | None = None
) -> DataFrame:
    """Return the minimum ``cost`` to each reachable ``node`` per distinct ``area`` and ``source``.

    If ``targets`` (``area``, ``node``) is given, tasks search for and return only those nodes.
    """
    searches = sources.select("area", "source", lit(None).cast("long").alias("goal"))

    def search_within_tiles(work: DataFrame) -> DataFrame:
        if targets is not None:
            per_tile = graph.address(targets, "node").groupBy("area", "tile")
            work = work.join(
                per_tile.agg(collect_set("node").alias("targets")), ["area", "tile"]
            )
        return _propagate_costs(graph, work, to_gates=False)

    def search_from_sources(df: DataFrame) -> DataFrame:
        seeded = df.withColumn("seeds", create_map("source", lit(0.0)))
        return search_within_tiles(graph.address(seeded, "source"))

    if not graph.has_gates:
        return search_from_sources(searches).drop("goal")
    multi_tile_areas = graph.node_tiles.select("area").distinct()
    boundary_costs = boundary_distances(
        graph, searches.join(multi_tile_areas, "area", "left_semi")
    )
    interior_costs = search_within_tiles(
        group_costs_by_tile(graph, boundary_costs)
    ).filter(col("node") != col("source"))
    if targets is not None:
        boundary_costs = boundary_costs.join(targets, ["area", "node"], "left_semi")
    single_tile_costs = search_from_sources(
        searches.join(multi_tile_areas, "area", "left_anti")
    )
    return (
        single_tile_costs.unionByName(boundary_costs)
        .unionByName(interior_costs)
        .drop("goal")
    )


def boundary_distances(graph: TiledGraph, searches: DataFrame) -> DataFrame:
    """Return the ``cost`` from each ``source`` to itself, the boundary nodes and its ``goal``.

    A search with a non-null goal is bounded by the cost of that goal. Costs up to the bound are
    exact, while more distant boundary nodes are missing or overestimated.
    """
    labels = searches.selectExpr(
        *_SEARCH_KEY, "source AS node", "0d AS cost", "true AS fresh"
    )
    while not (frontier := labels.filter("fresh")).isEmpty():
        goal_labels = labels.filter(col("node") == col("goal"))
        limits = goal_labels.select(*_SEARCH_KEY, col("cost").alias("limit"))
        work = group_costs_by_tile(graph, frontier).join(
            limits, list(_SEARCH_KEY), "left"
        )
        new_labels = _propagate_costs(graph, work.fillna({"limit": inf}), to_gates=True)
        previous_labels = labels.drop("fresh").withColumn("earlier", col("cost"))
        labels = materialize(
            previous_labels.unionByName(new_labels.withColumn("earlier", lit(inf)))
            .groupBy(*_SEARCH_KEY, "node")
            .agg(
                F.min("cost").alias("cost"),
                (F.min("cost") < F.min("earlier")).alias("fresh"),
            ),
            replaces=labels,
        )
    return labels.drop("fresh")


def group_costs_by_tile(graph: TiledGraph, costs: DataFrame) -> DataFrame:
    """Aggregate costs into a node-to-cost map, ``seeds``, per search and ``tile``."""
    seeds = map_from_entries(collect_list(struct("node", "cost"))).alias("seeds")
    return graph.address(costs, "node").groupBy(*_SEARCH_KEY, "tile").agg(seeds)


def _propagate_costs(graph: TiledGraph, work: DataFrame, to_gates: bool) -> DataFrame:
    solver = partial(_propagate_costs_in_tile, to_gates=to_gates)
    return graph.solve(work, solver, _SCHEMA, _SEARCH_KEY, SEARCHES_PER_CALL)


def _propagate_costs_in_tile(work: pa.Table, tile: Tile, *, to_gates: bool) -> pa.Table:
    """Return costs to boundary nodes and the goal if ``to_gates``, else to interior targets."""
    rows = work.to_pylist()
    searches = [
        SearchSpec(
            dict(row["seeds"]), row.get("targets", [row["goal"]]), row.get("limit", inf)
        )
        for row in rows
    ]
    nodes, costs = [], []
    for row, min_costs in zip(rows, tile.least_costs(searches), strict=True):
        is_target = (
            tile.is_gate | (tile.nodes == row["goal"]) if to_gates else ~tile.is_gate
        )
        if "targets" in row:
            is_target &= np.isin(tile.nodes, row["targets"])
        is_reached = (
            is_target & (min_costs.found <= min_costs.limit) & (min_costs.found < inf)
        )
        nodes.append(tile.nodes[is_reached])
        costs.append(min_costs.found[is_reached])
    keys = work.select(_SEARCH_KEY).take(
        np.repeat(np.arange(len(rows)), [len(n) for n in nodes])
    )
    result = keys.append_column("node", [np.concatenate(nodes)])
    return result.append_column("cost", [np.concatenate(costs)])
