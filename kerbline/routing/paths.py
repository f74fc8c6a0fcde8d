"""Computes the k shortest loopless paths for a DataFrame of journeys."""

from functools import partial
from itertools import islice
from math import inf

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_size,
    arrays_zip,
    col,
    concat,
    element_at,
    first,
    floor,
    inline,
    lit,
    posexplode,
    row_number,
    zip_with,
)

from kerbline.routing.crossing import find_cross_tile_paths
from kerbline.routing.network import JOURNEY_KEY
from kerbline.routing.search import (
    PATH_FIELDS,
    SearchSpec,
    Tile,
    group_rows,
    paths_by_rank,
)
from kerbline.routing.tiles import TiledGraph
from kerbline.storage import materialize

ROUTES_PER_JOURNEY = 3

_JOURNEYS_PER_CALL = 256
_SCHEMA = (
    "area string, origin_node bigint, destination_node bigint, rank int,"
    " nodes array<bigint>, costs array<double>"
)


def k_shortest_paths(
    graph: TiledGraph, journeys: DataFrame, k: int = ROUTES_PER_JOURNEY
) -> DataFrame:
    """Return up to ``k`` paths per distinct ``area``, ``origin_node`` and ``destination_node``.

    Each row has the path's 1-based ``rank``, its ``nodes``, the cumulative ``costs`` at each node
    and the total ``cost``. Ties are broken by comparing node ids lexicographically.

    Each journey is first searched within its origin tile. It falls back to the cross-tile search
    only if a path through other tiles could be at least as good.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    work = graph.address(
        journeys.select(*JOURNEY_KEY).dropna().distinct(), "origin_node", False
    )
    # Journeys to one destination share a backward search, but hot destinations are split into
    # batches to limit skew. Each window partition is bounded by the tile's node count.
    destination_window = Window.partitionBy("area", "tile", "destination_node").orderBy(
        "origin_node"
    )
    work = work.withColumn(
        "party", floor(row_number().over(destination_window) / _JOURNEYS_PER_CALL)
    )
    solver = partial(_find_paths_in_tile, k=k)
    paths = graph.solve(
        work, solver, _SCHEMA, ["destination_node", "party"], _JOURNEYS_PER_CALL
    )
    if graph.has_gates:
        paths = materialize(paths)
        unresolved = paths.filter(col("rank").isNull()).select(*JOURNEY_KEY)
        if not unresolved.isEmpty():
            resolved = paths.filter(col("rank").isNotNull())
            paths = resolved.unionByName(find_cross_tile_paths(graph, unresolved, k))
    return paths.withColumn("cost", element_at("costs", -1))


def _all_but_last(array_col: str) -> Column:
    return F.slice(array_col, 1, array_size(array_col) - 1)


def _all_but_first(array_col: str) -> Column:
    return F.slice(array_col, 2, array_size(array_col) - 1)


def _zip_edges(*extra_cols: Column) -> Column:
    src_nodes = _all_but_last("nodes")
    dst_nodes = _all_but_first("nodes")
    return arrays_zip(src_nodes.alias("src"), dst_nodes.alias("dst"), *extra_cols)


def explode_path_steps(paths: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode paths into one row per node.

    Rows have ``keep_cols``, ``step``, ``previous``, ``node_id`` and ``cost``. At step 0 the
    previous node is the origin itself.
    """
    step_structs = arrays_zip(
        concat(F.slice("nodes", 1, 1), _all_but_last("nodes")).alias("previous"),
        col("nodes").alias("node_id"),
        col("costs").alias("cost"),
    )
    steps = paths.select(*keep_cols, posexplode(step_structs).alias("step", "stop"))
    return steps.select(*keep_cols, "step", "stop.*")


def explode_path_edges(paths: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode paths into one row per edge, with ``keep_cols``, ``src`` and ``dst``."""
    return paths.select(*keep_cols, inline(_zip_edges()))


def compare_with_best(paths: DataFrame) -> DataFrame:
    """Add ``extra_cost``, ``shared_edges`` and ``shared_cost`` against the journey's best path."""
    edge_costs = zip_with(
        _all_but_first("costs"), _all_but_last("costs"), lambda curr, prev: curr - prev
    )
    journey_window = Window.partitionBy(*JOURNEY_KEY).orderBy("rank")
    compared = paths.withColumn(
        "legs", _zip_edges(edge_costs.alias("cost"))
    ).withColumn("shared", array_intersect("legs", first("legs").over(journey_window)))
    shared_cost = aggregate("shared.cost", lit(0.0), lambda total, cost: total + cost)
    return compared.select(
        *paths.columns,
        (col("cost") - first("cost").over(journey_window)).alias("extra_cost"),
        array_size("shared").alias("shared_edges"),
        shared_cost.alias("shared_cost"),
    )


def _find_paths_in_tile(work: pa.Table, tile: Tile, *, k: int) -> pa.Table:
    """Rank each journey's paths, or emit one null-rank row if it needs a cross-tile search."""
    cost_to_boundary, cost_from_boundary = tile.gate_costs
    journeys = work.select(JOURNEY_KEY)
    journeys_in_tile = (
        row for row in journeys.to_pylist() if row["origin_node"] in tile
    )
    groups = group_rows(journeys_in_tile, ["destination_node"])
    destinations = [group[0]["destination_node"] for group in groups]
    searches = [
        SearchSpec(
            {destination: 0.0}, goals=[journey["origin_node"] for journey in group]
        )
        for group, destination in zip(groups, destinations, strict=True)
    ]
    heuristics = tile.least_costs(searches, backwards=True)
    rows = []
    for group, destination, cost_to_go in zip(
        groups, destinations, heuristics, strict=True
    ):
        reentry_cost = cost_from_boundary[destination] if destination in tile else 0.0
        for journey in group:
            origin = journey["origin_node"]
            paths = list(
                islice(paths_by_rank(tile.streets, origin, destination, cost_to_go), k)
            )
            kth_cost = paths[-1][1][-1] if len(paths) == k else inf
            cross_tile_lower_bound = cost_to_boundary[origin] + reentry_cost
            if (
                origin == destination
                or cross_tile_lower_bound == inf
                or kth_cost < cross_tile_lower_bound
            ):
                for rank, (nodes, costs) in enumerate(paths, 1):
                    rows.append(
                        {**journey, "rank": rank, "nodes": nodes, "costs": costs}
                    )
            else:
                rows.append(journey)
    schema = pa.schema([*journeys.schema, ("rank", pa.int32()), *PATH_FIELDS])
    return pa.Table.from_pylist(rows, schema)
