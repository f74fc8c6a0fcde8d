"""Exact nearest-neighbour search without a search radius or a cross join.

Nodes are sorted along a space-filling curve and packed into a hierarchy of fixed-size blocks,
regardless of density. Query points traverse the hierarchy top-down. At each level, blocks are
pruned if their bounding boxes are farther away than a node already seen for that point.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, cos, expr, lit, min_by, radians, sin, struct
from pyspark.sql.types import DataType, StructType

from kerbline.functions.geo import haversine_distance_m, z_order_key
from kerbline.functions.numbers import is_finite
from kerbline.operators.balancing import BlockSolver, pack_blocks, apply_by_block
from kerbline.operators.ordering import max_group_size, add_row_numbers
from kerbline.sources.schemas import DOUBLE, LONG, build_schema
from kerbline.storage import materialize

BLOCK_NODES = 32_768

_BOXES_PER_BLOCK = 32
_POINTS_PER_CALL = 32_768
_MAX_PAIRS_PER_BATCH = 50_000
# Exceeds the rounding error of a unit-sphere distance, so the true nearest node is never pruned.
_DISTANCE_TOLERANCE = 1e-13
_UNIT_SPHERE_DIAMETER = 2.0


class NodeIndex:
    """A reusable spatial index of nodes with a ``node_id``, ``lat`` and ``lon``.

    If ``within`` names a string column, a point only matches nodes with the same value in it.
    """

    def __init__(
        self,
        nodes: DataFrame,
        within: str | None = None,
        block_nodes: int = BLOCK_NODES,
    ):
        self._scope = lit("") if within is None else col(within)
        # Deduplicate nodes with identical coordinates, since ties always go to the lowest id.
        unique_nodes = self._located(nodes).groupBy("scope", "lat", "lon")
        unique_nodes = materialize(unique_nodes.agg(F.min("node_id").alias("node_id")))

        max_scope_size = max_group_size(unique_nodes, ["scope"])
        block_sizes, block_size = [], block_nodes
        while block_size < max_scope_size:
            block_sizes.insert(0, block_size)
            block_size *= max(block_nodes // _BOXES_PER_BLOCK, 2)
        if block_sizes:
            unique_nodes = unique_nodes.withColumn("curve", z_order_key("lat", "lon"))
            unique_nodes = add_row_numbers(
                unique_nodes, ["scope", "curve", "node_id"], "slot"
            )

        self._levels = []
        block = _root_block()
        for block_size in block_sizes:
            self._levels.append(_build_bounding_boxes(unique_nodes, block, block_size))
            block = expr(f"slot div {block_size}")
        self._spots = unique_nodes.select(
            "scope", block.alias("block"), "node_id", "lat", "lon"
        )

    def snap(self, points: DataFrame) -> DataFrame:
        """Add the ``node_id`` nearest to each point's ``lat`` and ``lon``, and its ``distance_m``.

        Uses great-circle distance and breaks ties by lowest node id. Points with no coordinates
        or no candidate node are dropped, and identical rows are deduplicated.
        """
        nearest = F.min("candidate").alias("nearest")
        snapped = self.candidates(points).groupBy(points.columns).agg(nearest)
        return snapped.select(*points.columns, "nearest.node_id", "nearest.distance_m")

    def candidates(self, points: DataFrame) -> DataFrame:
        """Return one or a few ``candidate`` rows per point; the minimum is the nearest node.

        A candidate is a struct of ``distance_m`` and ``node_id``. ``points`` is read twice.
        """
        queries = self._located(points).withColumn("block", _root_block())
        for boxes in self._levels:
            queries = materialize(_descend(queries, boxes, _find_candidate_blocks))
        matches = _descend(
            queries,
            self._spots,
            _find_closest_nodes,
            node_id=LONG,
            node_lat=DOUBLE,
            node_lon=DOUBLE,
        )
        distance = haversine_distance_m("lat", "lon", "node_lat", "node_lon").alias(
            "distance_m"
        )
        return matches.select(
            *points.columns, struct(distance, "node_id").alias("candidate")
        )

    def _located(self, df: DataFrame) -> DataFrame:
        return df.filter(is_finite("lat") & is_finite("lon")).withColumn(
            "scope", self._scope
        )


def _root_block() -> Column:
    return lit(0).cast("long")


def _descend(
    points: DataFrame,
    level_df: DataFrame,
    solver: BlockSolver,
    **extra_fields: DataType,
) -> DataFrame:
    return apply_by_block(
        points,
        pack_blocks(level_df, ["scope", "block"]),
        ["scope", "block"],
        solver,
        StructType([*points.schema, *build_schema(**extra_fields)]),
        together=points.columns,
        rows_per_call=_POINTS_PER_CALL,
    )


def _build_bounding_boxes(
    nodes: DataFrame, block: Column, child_size: int
) -> DataFrame:
    """Build bounding boxes, with one sample node each, per ``child`` of ``child_size`` nodes."""
    lat, lon = radians("lat"), radians("lon")
    axes = {"x": cos(lat) * cos(lon), "y": cos(lat) * sin(lon), "z": sin(lat)}
    child, box = (
        expr(f"slot div {size}")
        for size in (child_size, max(child_size // _BOXES_PER_BLOCK, 1))
    )
    return nodes.groupBy(
        "scope", block.alias("block"), child.alias("child"), box.alias("box")
    ).agg(
        *(F.min(value).alias(f"low_{axis}") for axis, value in axes.items()),
        *(F.max(value).alias(f"high_{axis}") for axis, value in axes.items()),
        *(min_by(name, "node_id").alias(name) for name in ("lat", "lon")),
    )


def _unit_vectors(coords: pa.Table) -> np.ndarray:
    """Convert ``lat`` and ``lon`` to Cartesian unit vectors of shape (3, n)."""
    lat = np.radians(coords["lat"].to_numpy())
    lon = np.radians(coords["lon"].to_numpy())
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])


def _vector_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->j", vectors, vectors))


def _find_nearest_pairs(points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return a (2, n) array of point and nearest-node indices, including near ties.

    The points are repeatedly bisected, and each half prunes the nodes that cannot be nearest.
    """
    pairs = []
    stack = [(np.arange(points.shape[1]), np.arange(nodes.shape[1]))]
    while stack:
        point_idx, node_idx = stack.pop()
        centroid = points.take(point_idx, axis=1).mean(axis=1, keepdims=True)
        point_offsets = points.take(point_idx, axis=1) - centroid
        node_offsets = nodes.take(node_idx, axis=1) - centroid
        distances = _vector_norms(node_offsets)
        radius = (
            distances.min(initial=_UNIT_SPHERE_DIAMETER)
            + 2 * _vector_norms(point_offsets).max()
            + _DISTANCE_TOLERANCE
        )
        candidates = np.flatnonzero(distances <= radius)
        if (len(point_idx) - 1) * len(candidates) > _MAX_PAIRS_PER_BATCH:
            sorted_idx = point_idx[
                np.argsort(point_offsets[np.ptp(point_offsets, axis=1).argmax()])
            ]
            stack += [
                (half, node_idx[candidates]) for half in np.array_split(sorted_idx, 2)
            ]
        else:
            scores = distances[candidates] ** 2 - (
                2 * point_offsets.T
            ) @ node_offsets.take(candidates, axis=1)
            min_scores = scores.min(axis=1, initial=np.inf, keepdims=True)
            row, column = np.divmod(
                np.flatnonzero(scores <= min_scores + radius * _DISTANCE_TOLERANCE),
                len(candidates),
            )
            pairs.append((point_idx[row], node_idx[candidates[column]]))
    return np.concatenate(pairs, axis=1)


def _distance_to_box(
    vectors: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    return _vector_norms(vectors - vectors.clip(low[:, None], high[:, None]))


def _find_candidate_blocks(points: pa.Table, boxes: pa.Table) -> pa.Table:
    vectors = _unit_vectors(points)
    samples = _unit_vectors(boxes)
    point_idx, sample_idx = _find_nearest_pairs(vectors, samples)
    radii = np.zeros(len(points))
    radii[point_idx] = (
        _vector_norms(vectors[:, point_idx] - samples[:, sample_idx])
        + _DISTANCE_TOLERANCE
    )
    lows, highs = (
        np.column_stack([boxes[f"{side}_{axis}"].to_numpy() for axis in "xyz"])
        for side in ("low", "high")
    )
    children, child_of_box = np.unique(boxes["child"].to_numpy(), return_inverse=True)
    is_candidate = np.zeros((len(children), len(points)), bool)
    for child_idx, mask in enumerate(is_candidate):
        low = lows[child_of_box == child_idx]
        high = highs[child_of_box == child_idx]
        rows = np.flatnonzero(
            _distance_to_box(vectors, low.min(axis=0), high.max(axis=0)) <= radii
        )
        box_distances = map(
            partial(_distance_to_box, vectors.take(rows, axis=1)), low, high
        )
        mask[rows] = reduce(np.minimum, box_distances) <= radii[rows]
    child_idx, point_idx = np.nonzero(is_candidate)
    return (
        points.take(point_idx)
        .drop_columns("block")
        .append_column("block", [children[child_idx]])
    )


def _find_closest_nodes(points: pa.Table, nodes: pa.Table) -> pa.Table:
    point_idx, node_idx = _find_nearest_pairs(
        _unit_vectors(points), _unit_vectors(nodes)
    )
    matches = points.take(point_idx)
    for output_col, source_col in (
        ("node_id", "node_id"),
        ("node_lat", "lat"),
        ("node_lon", "lon"),
    ):
        matches = matches.append_column(output_col, nodes[source_col].take(node_idx))
    return matches
