"""Builds the routable street graph of each area from raw node and edge tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_distinct,
    floor,
    inline,
    min_by,
    struct,
    when,
)

from kerbline.functions.geo import utm_coordinates, utm_zone
from kerbline.functions.numbers import is_finite
from kerbline.operators.cleaning import drop_incomplete
from kerbline.storage import materialize

DRIVE = "drive"
MM_PER_METRE = 1000

# The columns of street_segments() required for routing.
GRAPH_COLUMNS = (
    "area",
    "src",
    "dst",
    "length_m",
    "src_lat",
    "src_lon",
    "dst_lat",
    "dst_lon",
)
# The composite key of a journey between two junctions.
JOURNEY_KEY = ("area", "origin_node", "destination_node")


def street_segments(
    nodes: DataFrame,
    edges: DataFrame,
    network_type: str = DRIVE,
    area: str | None = None,
) -> DataFrame:
    """Return one row per directed junction pair joined by a ``network_type`` edge within an area.

    Edges without a finite, positive length are dropped. Parallel edges are counted in
    ``parallel_edges`` and deduplicated: the shortest supplies ``length_m``, ``edge_key`` and
    ``street_name``, with ties broken by lowest key. Rows include both endpoints' coordinates.
    """
    area_nodes = nodes.filter(
        col("area").isNotNull() if area is None else col("area") == area
    )
    valid_edges = edges.filter(
        (col("network_type") == network_type)
        & is_finite("length_m")
        & (col("length_m") > 0)
    )

    def select_endpoint(endpoint: str) -> DataFrame:
        node_coords = area_nodes.select("area", "node_id", "lat", "lon")
        return node_coords.toDF("area", endpoint, f"{endpoint}_lat", f"{endpoint}_lon")

    sort_key = struct("length_m", "edge_key")
    segments = valid_edges.groupBy("src", "dst").agg(
        min_by("edge_key", sort_key).alias("edge_key"),
        F.min("length_m").alias("length_m"),
        count_distinct("edge_key").alias("parallel_edges"),
        min_by("street_name", sort_key).alias("street_name"),
    )
    return segments.join(select_endpoint("dst"), "dst").join(
        select_endpoint("src"), ["area", "src"]
    )


def length_mm() -> Column:
    """Return the segment length in whole millimetres, so that sums and tie checks are exact."""
    return floor(col("length_m") * MM_PER_METRE + 0.5).cast("double")


def junctions(segments: DataFrame) -> DataFrame:
    """Return ``area``, ``node_id``, ``lat`` and ``lon`` per segment endpoint, with duplicates."""
    endpoints = (
        struct(
            col(endpoint).alias("node_id"),
            col(f"{endpoint}_lat").alias("lat"),
            col(f"{endpoint}_lon").alias("lon"),
        )
        for endpoint in ("src", "dst")
    )
    return segments.select("area", inline(array(*endpoints)))


def project_to_utm(nodes: DataFrame) -> DataFrame:
    """Project nodes to metres, using the UTM zone and hemisphere of their area's mean position."""
    area_nodes = drop_incomplete(nodes, ["area"])
    utm_zones = area_nodes.groupBy("area").agg(
        utm_zone(avg("lon")).alias("utm_zone"),
        when(avg("lat") < 0, "S").otherwise("N").alias("hemisphere"),
    )
    easting, northing = utm_coordinates(
        "lat", "lon", "utm_zone", col("hemisphere") == "S"
    )
    return area_nodes.join(materialize(utm_zones), "area").select(
        "node_id",
        "area",
        "utm_zone",
        "hemisphere",
        easting.alias("easting_m"),
        northing.alias("northing_m"),
    )
