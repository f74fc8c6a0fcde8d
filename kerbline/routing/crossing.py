"""K shortest paths for cross-tile journeys, using Yen's algorithm implemented as Spark joins.

A *branch* represents all paths of a journey that share a given prefix. Its *labels* are the best
paths found so far to boundary nodes and to the destination. Tasks extend labels through one tile,
and Spark keeps the improved labels and propagates them. On convergence, the cheapest complete path
is the journey's next result. It becomes the *parent path*, and each deviation from it starts a new
branch.

Two optimisations limit the search. A backward search from the destination provides the A*
heuristic, and a branch that rejoins the parent path gets an upper ``bound`` on its cost, above
which paths are pruned.
"""

from bisect import insort
from collections.abc import Iterator
from functools import partial, reduce
from math import inf

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    element_at,
    explode,
    least,
    lit,
    nth_value,
    row_number,
    struct,
)

from kerbline.routing.distances import (
    SEARCHES_PER_CALL,
    group_costs_by_tile,
    boundary_distances,
)
from kerbline.routing.network import JOURNEY_KEY
from kerbline.routing.search import (
    PATH_FIELDS,
    NodeCosts,
    SearchSpec,
    Tile,
    a_star_search,
    group_rows,
    iter_deviations,
)
from kerbline.routing.tiles import TiledGraph
from kerbline.storage import materialize

# A branch deviates from the path ranked "parent". Its prefix has "fixed" nodes and ends at "turn".
_BRANCH_KEY = ("parent", "fixed", "turn")
_LABEL_FIELDS = (
    ("parent", pa.int32()),
    ("fixed", pa.int32()),
    ("turn", pa.int64()),
    ("bound", pa.float64()),
    *PATH_FIELDS,
)
_SCHEMA = (
    "area string, origin_node bigint, destination_node bigint, parent int, fixed int, turn bigint,"
    " bound double, nodes array<bigint>, costs array<double>"
)


def find_cross_tile_paths(graph: TiledGraph, journeys: DataFrame, k: int) -> DataFrame:
    """Return the ``rank``, ``nodes`` and ``costs`` of up to ``k`` paths per distinct journey."""
    shortest_costs, boundary_costs = _search_backwards(graph, journeys)
    root_branches = shortest_costs.selectExpr(
        "*", "0 AS parent", "1 AS fixed", "array(0d) AS costs"
    )
    labels = root_branches.selectExpr(
        "* EXCEPT (shortest)",
        "origin_node AS turn",
        "shortest AS bound",
        "array(origin_node) AS nodes",
        "true AS fresh",
    )
    parent_paths = root_branches.selectExpr(
        "* EXCEPT (shortest)", "array(destination_node) AS nodes"
    )
    visits = _build_tile_visits(graph, labels, k)
    ranked_paths = []
    for rank in range(1, k + 1):
        wanted = k - rank + 1
        extend = partial(_extend_through_tile, wanted=wanted)
        converged_batches = []
        while True:
            work = visits.join(
                parent_paths.join(shortest_costs, list(JOURNEY_KEY)), list(JOURNEY_KEY)
            )
            work = work.join(boundary_costs, [*JOURNEY_KEY, "tile"], "left")
            new_labels = graph.solve(
                work, extend, _SCHEMA, JOURNEY_KEY, SEARCHES_PER_CALL
            )
            labels, converged = _merge_best_labels(labels, new_labels)
            converged_batches.append(converged)
            if labels.isEmpty():
                break
            visits = _build_tile_visits(graph, labels, wanted)

        labels = reduce(DataFrame.unionByName, converged_batches)
        cost_rank = row_number().over(
            Window.partitionBy(*JOURNEY_KEY).orderBy(_last("costs"), "nodes")
        )
        candidates = materialize(
            labels.filter(_is_at_destination()).withColumn("place", cost_rank)
        )
        labels = candidates.filter(col("place").between(2, wanted)).drop("place")
        best_paths = candidates.filter(col("place") == 1)
        ranked_paths.append(
            best_paths.select(*JOURNEY_KEY, lit(rank).alias("rank"), "nodes", "costs")
        )
        parent_paths = best_paths.select(
            *JOURNEY_KEY, lit(rank).alias("parent"), "fixed", "nodes", "costs"
        )
        path_nodes = best_paths.select(*JOURNEY_KEY, explode("nodes").alias("node"))
        visits = graph.address(path_nodes, "node").drop("node").distinct()
    return reduce(DataFrame.unionByName, ranked_paths)


def _last(array_col: str) -> Column:
    return element_at(array_col, -1)


def _is_at_destination() -> Column:
    return _last("nodes") == col("destination_node")


def _frontier(labels: DataFrame) -> DataFrame:
    return labels.filter(col("fresh") & ~_is_at_destination())


def _search_backwards(
    graph: TiledGraph, journeys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each routable journey's minimum cost and, per tile, its boundary nodes' cost-to-go."""
    searches = journeys.select(*JOURNEY_KEY).toDF("area", "goal", "source")
    cost_to_go = boundary_distances(graph.reversed, searches)
    shortest_costs = cost_to_go.filter(col("node") == col("goal")).drop("node")
    column_renames = {
        "goal": "origin_node",
        "source": "destination_node",
        "cost": "shortest",
    }
    return tuple(
        materialize(df.withColumnsRenamed(column_renames))
        for df in (shortest_costs, group_costs_by_tile(graph, cost_to_go))
    )


def _build_tile_visits(graph: TiledGraph, labels: DataFrame, wanted: int) -> DataFrame:
    """Group the frontier ``labels`` by journey and by the tile in which to extend them.

    Each label gets a pruning threshold, ``ceiling``: above that cost, either its own branch or
    ``wanted`` other branches already have a better path.
    """
    branch_cols = [*JOURNEY_KEY, *_BRANCH_KEY]
    full_frame = Window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    nth_best_bound = nth_value("bound", wanted).over(
        full_frame.partitionBy(*JOURNEY_KEY).orderBy("bound")
    )
    bounds = labels.groupBy(branch_cols).agg(F.min("bound").alias("bound"))
    ceilings = bounds.select(
        *branch_cols, least("bound", nth_best_bound).alias("ceiling")
    )
    return (
        graph.address(_frontier(labels).withColumn("node", _last("nodes")), "node")
        .join(ceilings, branch_cols)
        .groupBy(*JOURNEY_KEY, "tile")
        .agg(
            collect_list(struct(*_BRANCH_KEY, "ceiling", "nodes", "costs")).alias(
                "labels"
            )
        )
    )


def _merge_best_labels(
    labels: DataFrame, new_labels: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Keep the best label per branch and end node, marking new or improved ones as ``fresh``.

    Returns two DataFrames: the labels of journeys that are still active, and the complete paths of
    journeys that have converged, which later iterations do not need to read.
    """
    # On a tie the existing label sorts first, so it is not propagated again.
    best_label = F.min(struct(_last("costs").alias("cost"), "nodes", "fresh", "costs"))
    is_active = F.max(col("fresh") & ~_is_at_destination()).over(
        Window.partitionBy(*JOURNEY_KEY)
    )
    merged = materialize(
        labels.withColumn("fresh", lit(False))
        .unionByName(new_labels.withColumn("fresh", lit(True)))
        .repartition(*JOURNEY_KEY)
        .groupBy(*JOURNEY_KEY, *_BRANCH_KEY, _last("nodes"))
        .agg(F.min("bound").alias("bound"), best_label.alias("best"))
        .select(
            *JOURNEY_KEY,
            *_BRANCH_KEY,
            "bound",
            "best.nodes",
            "best.costs",
            "best.fresh"
        )
        .withColumn("goes_on", is_active)
        .filter(col("goes_on") | _is_at_destination())
    )
    return merged.filter("goes_on").drop("goes_on"), merged.filter("NOT goes_on").drop(
        "goes_on"
    )


def _extend_through_tile(work: pa.Table, tile: Tile, *, wanted: int) -> pa.Table:
    visits = work.to_pylist()
    searches = [
        SearchSpec(dict(visit["seeds"] or ()), limit=visit["shortest"])
        for visit in visits
    ]
    rows = [
        {**visit, **label}
        for visit, cost_to_go in zip(
            visits, tile.least_costs(searches, backwards=True), strict=True
        )
        for label in _extend_labels(tile, visit, cost_to_go, wanted)
    ]
    return pa.Table.from_pylist(
        rows, pa.schema([*work.select(JOURNEY_KEY).schema, *_LABEL_FIELDS])
    )


def _extend_labels(
    tile: Tile, visit: dict, cost_to_go: NodeCosts, wanted: int
) -> list[dict]:
    """Extend one journey's branches through the tile and return the labels that survive pruning."""
    parent_path = zip(visit["nodes"], visit["costs"], strict=True)
    parent_cost_to_go = {node: visit["costs"][-1] - cost for node, cost in parent_path}
    needs_branches = "labels" not in visit
    branches = (
        _generate_spur_branches(tile, visit, cost_to_go)
        if needs_branches
        else group_rows(visit["labels"], _BRANCH_KEY)
    )
    bounds, new_labels = [inf] * wanted, []
    for branch in branches:
        start_paths = [
            (tuple(label["nodes"]), tuple(label["costs"])) for label in branch
        ]
        bound, extended_paths = inf, []
        for estimate, (nodes, costs) in a_star_search(
            tile.streets, start_paths, cost_to_go
        ):
            if estimate > min(bound, branch[0]["ceiling"], bounds[wanted - 1]):
                break
            bound = min(bound, costs[-1] + parent_cost_to_go.get(nodes[-1], inf))
            if nodes[-1] in tile.gates or nodes[-1] == visit["destination_node"]:
                extended_paths.append(
                    {"nodes": nodes, "costs": costs, "estimate": estimate}
                )
        insort(bounds, bound)
        new_labels += [{**branch[0], **path, "bound": bound} for path in extended_paths]
    return [label for label in new_labels if label["estimate"] <= bounds[wanted - 1]]


def _generate_spur_branches(
    tile: Tile, parent_path: dict, cost_to_go: NodeCosts
) -> Iterator[list[dict]]:
    """Yield a branch per tile edge that leaves the parent path, lowest estimated cost first."""
    nodes = parent_path["nodes"]
    costs = parent_path["costs"]
    deviations = iter_deviations(
        tile.streets, (nodes, costs), parent_path["fixed"], cost_to_go
    )
    for _, root_len, next_node, cost in sorted(deviations):
        branch = {
            "parent": parent_path["parent"],
            "fixed": root_len + 1,
            "turn": next_node,
            "ceiling": inf,
        }
        yield [
            {
                **branch,
                "nodes": [*nodes[:root_len], next_node],
                "costs": [*costs[:root_len], cost],
            }
        ]
