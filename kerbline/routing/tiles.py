"""Partitions street graphs into tiles that are small enough for one task."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    get_json_object,
    lit,
    struct,
    to_json,
)

from kerbline.functions import ColumnOrName
from kerbline.functions.geo import z_order_key
from kerbline.operators.balancing import BlockSolver, pack_blocks, apply_by_block
from kerbline.operators.ordering import add_row_numbers
from kerbline.routing.network import length_mm
from kerbline.routing.search import Tile
from kerbline.storage import materialize, outside_scratch_scope

# Uses a few hundred MB in a Python worker, and fits nearly every city in a single tile.
MAX_TILE_EDGES = 1_000_000

_EDGE_COLUMNS = ("area", "tile", "src", "dst", "cost", "src_is_gate", "dst_is_gate")


@dataclass(frozen=True)
class TiledGraph:
    """The graphs of many areas, with every edge in exactly one tile of bounded size.

    An area within the size limit is a single tile. A larger one is partitioned along a
    space-filling curve. Nodes shared by several tiles are boundary nodes, or *gates*: the only
    nodes at which a path can cross from one tile to another.

    ``edges`` has ``area``, ``tile``, ``src``, ``dst``, ``cost``, ``src_is_gate`` and
    ``dst_is_gate``. ``node_tiles`` lists the ``tiles`` of each ``node`` in multi-tile areas,
    and is ``None`` if there are no such areas.
    """

    edges: DataFrame
    node_tiles: DataFrame | None

    @property
    def has_gates(self) -> bool:
        """Whether any area spans several tiles."""
        return self.node_tiles is not None

    @cached_property
    def reversed(self) -> "TiledGraph":
        """The same tiles with every edge reversed."""
        return TiledGraph(_reverse_edges(self.edges), self.node_tiles)

    @cached_property
    def _packed(self) -> DataFrame:
        """One row of arrays per tile, materialized once for all searches, passes and batches."""
        with outside_scratch_scope():
            return materialize(pack_blocks(self.edges, ["area", "tile"]))

    def address(
        self, df: DataFrame, node_col: str, all_tiles: bool = True
    ) -> DataFrame:
        """Add the ``tile`` of the node in ``node_col``.

        A boundary node gets one row per tile if ``all_tiles`` is set, else only its lowest tile.
        """
        default_tile = lit(0).cast("long")
        if not self.has_gates:
            return df.withColumn("tile", default_tile)
        joined_df = df.join(
            self.node_tiles.withColumnRenamed("node", node_col),
            ["area", node_col],
            "left",
        )
        tiles = coalesce("tiles", array(default_tile))
        tile = explode(tiles) if all_tiles else array_min(tiles)
        return joined_df.select(*df.columns, tile.alias("tile"))

    def solve(
        self,
        work: DataFrame,
        solver: BlockSolver,
        schema: str,
        group_keys: Sequence[ColumnOrName],
        rows_per_call: int,
    ) -> DataFrame:
        """Call ``solver(rows, tile)`` on tile-assigned work, splitting hot tiles across tasks."""
        work = materialize(work)
        return apply_by_block(
            work,
            self._blocks_for(work),
            ["area", "tile"],
            solver,
            schema,
            together=group_keys,
            rows_per_call=rows_per_call,
            index=self._index,
        )

    def with_layers(self, overrides: DataFrame) -> "LayeredGraph":
        """Override the ``cost`` of edges (``area``, ``src``, ``dst``) per ``layer``."""
        override_edges = overrides.join(self.edges.drop("cost"), ["area", "src", "dst"])
        override_edges = override_edges.withColumn("area", col("layer")).select(
            *_EDGE_COLUMNS
        )
        return LayeredGraph(
            self.edges, self.node_tiles, TiledGraph(override_edges, None)
        )

    def _blocks_for(self, work: DataFrame) -> DataFrame:
        return self._packed

    @staticmethod
    def _index(edges: pa.Table) -> Tile:
        return Tile(edges)


@dataclass(frozen=True)
class LayeredGraph(TiledGraph):
    """Variants of a graph, such as one per hour, that share its tiles and differ only in costs.

    A search selects a layer by using its :func:`layer_name` as the area. ``changes`` holds only
    the edge cost overrides, keyed by that name. They are applied in the tasks searching the layer.
    """

    changes: TiledGraph

    @cached_property
    def reversed(self) -> "LayeredGraph":
        """The same tiles and layers with every edge reversed."""
        return LayeredGraph(
            _reverse_edges(self.edges), self.node_tiles, self.changes.reversed
        )

    def address(
        self, df: DataFrame, node_col: str, all_tiles: bool = True
    ) -> DataFrame:
        """Add the ``tile`` of the node in ``node_col``, which is the same in all layers."""
        tiled_df = super().address(_unpack_layer_area(df), node_col, all_tiles)
        return tiled_df.withColumn("area", col("_layer")).drop("_layer")

    def _blocks_for(self, work: DataFrame) -> DataFrame:
        """Return the base edges followed by the overrides for each layer and tile in ``work``."""
        required_tiles = _unpack_layer_area(work.select("area", "tile").distinct())
        overrides = self.changes._packed.selectExpr(
            "area AS _layer", "tile", "_block AS _changes"
        )
        arrays = (
            concat(f"_block.{name}", coalesce(f"_changes.{name}", array())).alias(name)
            for name in _EDGE_COLUMNS[2:]
        )
        return (
            required_tiles.join(overrides, ["_layer", "tile"], "left")
            .join(self._packed, ["area", "tile"])
            .withColumns({"area": col("_layer"), "_block": struct(*arrays)})
            .drop("_layer", "_changes")
        )

    @staticmethod
    def _index(edges: pa.Table) -> Tile:
        by_edge = edges.group_by(
            edges.drop_columns("cost").column_names, use_threads=False
        )
        return Tile(
            by_edge.aggregate([("cost", "last")]).rename_columns({"cost_last": "cost"})
        )


def layer_name(*keys: ColumnOrName) -> Column:
    """Build a JSON layer identifier from a row's ``area`` and the given keys."""
    return to_json(struct("area", *keys))


def _unpack_layer_area(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"_layer": col("area"), "area": get_json_object("area", "$.area")}
    )


def _reverse_edges(edges: DataFrame) -> DataFrame:
    swapped_cols = ("area", "tile", "dst", "src", "cost", "dst_is_gate", "src_is_gate")
    return edges.select(*swapped_cols).toDF(*_EDGE_COLUMNS)


def partition_into_tiles(
    segments: DataFrame, cost: Column | None = None, tile_edges: int = MAX_TILE_EDGES
) -> TiledGraph:
    """Partition materialized street segments into tiles.

    ``cost`` must be a whole number and defaults to the length in millimetres.
    """
    cost = length_mm() if cost is None else cost
    edges = segments.withColumn("cost", cost.cast("double"))
    single_tile_edges = edges.withColumns(
        {
            "tile": lit(0).cast("long"),
            "src_is_gate": lit(False),
            "dst_is_gate": lit(False),
        }
    ).select(*_EDGE_COLUMNS)
    large_areas = edges.groupBy("area").count().filter(col("count") > tile_edges)
    if large_areas.isEmpty():
        return TiledGraph(single_tile_edges, None)

    large_areas = materialize(large_areas)
    edges_to_split = edges.join(large_areas, "area", "left_semi").select(
        "area", z_order_key("src_lat", "src_lon").alias("curve"), "src", "dst", "cost"
    )
    split_edges = add_row_numbers(
        edges_to_split, ["area", "curve", "src", "dst"], "number"
    )
    split_edges = split_edges.withColumn("tile", expr(f"number div {tile_edges}"))
    node_tiles = materialize(
        split_edges.select("area", "tile", explode(array("src", "dst")).alias("node"))
        .groupBy("area", "node")
        .agg(collect_set("tile").alias("tiles"))
    )
    boundary_nodes = node_tiles.filter(array_size("tiles") > 1).select(
        "area", "node", lit(True)
    )
    for endpoint in ("src", "dst"):
        split_edges = split_edges.join(
            boundary_nodes.toDF("area", endpoint, f"{endpoint}_is_gate"),
            ["area", endpoint],
            "left",
        )
    split_edges = split_edges.fillna(False).select(*_EDGE_COLUMNS)
    tiled_edges = single_tile_edges.join(large_areas, "area", "left_anti").unionByName(
        split_edges
    )
    return TiledGraph(materialize(tiled_edges), node_tiles)
