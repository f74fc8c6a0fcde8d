"""Street network and geocoding jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from kerbline.functions.text import normalize_place_name
from kerbline.routing.components import connected_components
from kerbline.routing.geocoding import REGION_SUFFIX, Geocoder
from kerbline.routing.nearest import NodeIndex
from kerbline.routing.network import (
    DRIVE,
    GRAPH_COLUMNS,
    project_to_utm,
    street_segments,
)
from kerbline.routing.street_map import ROLES, explode_request_endpoints
from kerbline.routing.tiles import TiledGraph, partition_into_tiles
from kerbline.sources.tables import read_table, read_tables
from kerbline.storage import materialize


def _read_roads(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "road_nodes", "road_edges")


def _read_graph(spark: SparkSession, data_dir: str, network_type: str) -> TiledGraph:
    segments = street_segments(*_read_roads(spark, data_dir), network_type)
    return partition_into_tiles(materialize(segments.select(*GRAPH_COLUMNS)))


def load_drive_network(
    spark: SparkSession,
    data_dir: str,
    network_type: str = DRIVE,
    area: str | None = None,
) -> DataFrame:
    """Build each area's graph from the raw tables, with one row per directed node pair.

    Edges must have the given network type, a positive length and both endpoints in the same area.
    Parallel edges are deduplicated by keeping the shortest.
    """
    segments = street_segments(*_read_roads(spark, data_dir), network_type, area)
    return segments.select(
        "area", "src", "dst", "edge_key", "length_m", "parallel_edges"
    )


def project_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each area's nodes from degrees to metres in that area's UTM zone."""
    return project_to_utm(read_table(spark, data_dir, "road_nodes"))


def geocode_requests(
    spark: SparkSession, data_dir: str, suffix: str = REGION_SUFFIX
) -> DataFrame:
    """Geocode the free-text origin and destination of every route request.

    Matching ignores case, surrounding spaces and a trailing ``suffix``, but is not fuzzy. Each
    request yields one row per ``role``, with nulls if that endpoint is unmatched.
    """
    requests, gazetteer = read_tables(spark, data_dir, "route_requests", "gazetteer")
    geocoded = Geocoder(gazetteer, suffix).locate(
        explode_request_endpoints(requests), "text"
    )
    return geocoded.select("request_id", "role", "place_id", "lat", "lon")


def unlocated_place_names(
    spark: SparkSession, data_dir: str, suffix: str = REGION_SUFFIX
) -> DataFrame:
    """Count the occurrences of each place name that fails geocoding, to prioritize fixes."""
    requests, gazetteer = read_tables(spark, data_dir, "route_requests", "gazetteer")
    geocoded = Geocoder(gazetteer, suffix).locate(
        explode_request_endpoints(requests), "text"
    )
    unmatched = geocoded.filter(col("place_id").isNull()).withColumn(
        "name", normalize_place_name("text", suffix)
    )
    return (
        unmatched.filter(col("name") != "")
        .groupBy("name")
        .agg(
            *(count_if(col("role") == role).alias(f"as_{role}") for role in ROLES),
            F.max("requested_at").alias("last_requested_at"),
        )
    )


def nearest_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snap every place with coordinates to its nearest road node, with no distance limit.

    Uses great-circle distance and breaks ties by the lowest node id.
    """
    gazetteer, nodes = read_tables(spark, data_dir, "gazetteer", "road_nodes")
    snapped = NodeIndex(nodes).snap(gazetteer.select("place_id", "lat", "lon"))
    return snapped.select("place_id", "node_id", "distance_m")


def road_components(
    spark: SparkSession, data_dir: str, network_type: str = DRIVE
) -> DataFrame:
    """Find the weakly connected components of each area's graph, and flag the largest.

    Edge direction is ignored. No route exists between nodes with different ``component_id``.
    """
    return connected_components(
        _read_graph(spark, data_dir, network_type), directed=False
    )


def road_strong_components(
    spark: SparkSession, data_dir: str, network_type: str = DRIVE
) -> DataFrame:
    """Find the strongly connected components of each area's graph, to detect one-way dead ends.

    A node outside its area's largest component is unreachable from it, or has no route back to it.
    """
    return connected_components(
        _read_graph(spark, data_dir, network_type), directed=True
    )
