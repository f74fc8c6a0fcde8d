"""Route planning jobs and reports for user route requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    inline,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)

from kerbline.functions.geo import to_geojson_geometry
from kerbline.operators.balancing import skew_safe_join
from kerbline.operators.cleaning import drop_incomplete
from kerbline.operators.skew import salted_join
from kerbline.plans.inputs import read_snapped_requests
from kerbline.routing.distances import distances_from
from kerbline.routing.network import JOURNEY_KEY, MM_PER_METRE
from kerbline.routing.paths import (
    ROUTES_PER_JOURNEY,
    compare_with_best,
    explode_path_edges,
    explode_path_steps,
)
from kerbline.routing.street_map import DEFAULT_MAP_OPTIONS, MapOptions
from kerbline.sources.tables import read_table
from kerbline.storage import materialize

_INCOMING_EDGE_KEY = ("previous", "node_id")


def plan_routes(
    spark: SparkSession,
    data_dir: str,
    k: int = ROUTES_PER_JOURNEY,
    options: MapOptions = DEFAULT_MAP_OPTIONS,
) -> DataFrame:
    """Compute the ``k`` shortest loopless routes between each request's origin and destination.

    Routes use the edges of ``options.network_type``. A request yields no rows if an endpoint is
    unknown, its area has no such edges or the destination is unreachable.
    """
    street_map, requests = read_snapped_requests(spark, data_dir, options)
    return street_map.with_routes(requests, k).select(
        "request_id", "rank", "origin_node", "destination_node", "length_m", "path"
    )


def route_request_outcomes(
    spark: SparkSession, data_dir: str, options: MapOptions = DEFAULT_MAP_OPTIONS
) -> DataFrame:
    """Return each route request's shortest distance, or the reason it cannot be routed.

    ``outcome`` is the first match among ``no_network``, ``unknown_origin``,
    ``unknown_destination``, ``same_node``, ``unreachable`` and ``routed``.
    """
    street_map, requests = read_snapped_requests(spark, data_dir, options)
    mapped_areas = street_map.segments.select(
        "area", lit(True).alias("is_mapped")
    ).distinct()
    shortest_routes = street_map.routes(requests, k=1).select(*JOURNEY_KEY, "length_m")
    joined = skew_safe_join(requests, mapped_areas, "area").join(
        shortest_routes, list(JOURNEY_KEY), "left"
    )
    outcome = (
        when(col("is_mapped").isNull(), "no_network")
        .when(col("origin_node").isNull(), "unknown_origin")
        .when(col("destination_node").isNull(), "unknown_destination")
        .when(col("origin_node") == col("destination_node"), "same_node")
        .when(col("length_m").isNull(), "unreachable")
        .otherwise("routed")
    )
    return joined.select(
        "request_id",
        outcome.alias("outcome"),
        "origin_node",
        "destination_node",
        col("length_m").alias("shortest_m"),
    )


def route_waypoints(
    spark: SparkSession,
    data_dir: str,
    k: int = ROUTES_PER_JOURNEY,
    options: MapOptions = DEFAULT_MAP_OPTIONS,
) -> DataFrame:
    """Expand every planned route into one waypoint per node, for rendering or navigation.

    Each ``step`` has the name of the incoming street and the cumulative distance in metres.
    Waypoints are computed once per origin-destination pair, however many requests share it.
    """
    street_map, requests = read_snapped_requests(
        spark, data_dir, options, carry=["street_name"]
    )
    incoming_edges = street_map.segments.filter(col("src") != col("dst")).selectExpr(
        "src AS previous",
        "dst AS node_id",
        "dst_lat AS lat",
        "dst_lon AS lon",
        "street_name",
    )
    start_nodes = read_table(spark, data_dir, "road_nodes").selectExpr(
        "node_id AS previous", "node_id", "lat", "lon"
    )
    step_lookup = incoming_edges.unionByName(start_nodes, allowMissingColumns=True)
    paths = materialize(
        street_map.routes(requests, k).select(*JOURNEY_KEY, "rank", "nodes", "costs")
    )
    steps = salted_join(
        explode_path_steps(paths, *JOURNEY_KEY, "rank"),
        step_lookup,
        _INCOMING_EDGE_KEY,
        JOURNEY_KEY,
    )
    travelled_m = (col("cost") / MM_PER_METRE).alias("travelled_m")
    waypoint = struct("step", "node_id", "lat", "lon", "street_name", travelled_m)
    waypoints_by_route = steps.groupBy(*JOURNEY_KEY, "rank").agg(
        collect_list(waypoint).alias("waypoints")
    )
    request_waypoints = salted_join(
        requests, waypoints_by_route, JOURNEY_KEY, ["request_id"]
    )
    return request_waypoints.select("request_id", "rank", inline("waypoints"))


def route_geometries(
    spark: SparkSession,
    data_dir: str,
    k: int = ROUTES_PER_JOURNEY,
    options: MapOptions = DEFAULT_MAP_OPTIONS,
) -> DataFrame:
    """Return every planned route as a GeoJSON LineString, or as a Point if its length is zero."""
    street_map, requests = read_snapped_requests(spark, data_dir, options)
    route_cols = (*JOURNEY_KEY, "rank", "length_m")
    node_coords = read_table(spark, data_dir, "road_nodes").drop("area")
    step_coords = collect_list(struct("step", array("lon", "lat").alias("spot")))
    geometries = (
        explode_path_steps(street_map.routes(requests, k), *route_cols)
        .join(node_coords, "node_id")
        .groupBy(*route_cols)
        .agg(to_geojson_geometry(sort_array(step_coords)["spot"]).alias("geometry"))
    )
    routes = skew_safe_join(requests, geometries, JOURNEY_KEY, "inner")
    return routes.select("request_id", "rank", "length_m", "geometry")


def route_alternative_overlap(
    spark: SparkSession,
    data_dir: str,
    k: int = ROUTES_PER_JOURNEY,
    options: MapOptions = DEFAULT_MAP_OPTIONS,
) -> DataFrame:
    """Report each alternative route's extra length and its overlap with the shortest route.

    A segment counts as shared only if the shortest route uses it in the same direction.
    """
    street_map, requests = read_snapped_requests(spark, data_dir, options)
    overlaps = compare_with_best(street_map.routes(requests, k)).filter(col("rank") > 1)
    return skew_safe_join(requests, overlaps, JOURNEY_KEY, "inner").select(
        "request_id",
        "rank",
        "length_m",
        (col("extra_cost") / MM_PER_METRE).alias("extra_m"),
        "shared_edges",
        (col("shared_cost") / MM_PER_METRE).alias("shared_m"),
    )


def street_segment_load(
    spark: SparkSession, data_dir: str, options: MapOptions = DEFAULT_MAP_OPTIONS
) -> DataFrame:
    """Count the requests and journeys whose shortest route uses each street segment.

    ``requests`` counts every request, and ``journeys`` counts their distinct origin-destination
    pairs.
    """
    street_map, requests = read_snapped_requests(spark, data_dir, options)
    request_counts = requests.groupBy(*JOURNEY_KEY).count()
    routes = street_map.routes(requests, k=1).join(request_counts, list(JOURNEY_KEY))
    by_segment = explode_path_edges(routes, "area", "count").groupBy(
        "area", "src", "dst"
    )
    return by_segment.agg(
        F.sum("count").alias("requests"), count("*").alias("journeys")
    )


def distances_from_busiest_origin(
    spark: SparkSession, data_dir: str, options: MapOptions = DEFAULT_MAP_OPTIONS
) -> DataFrame:
    """Compute the driving distance from each area's most requested origin to all reachable nodes."""
    street_map, requests = read_snapped_requests(spark, data_dir, options)
    origin_counts = (
        drop_incomplete(requests, ["origin_node"])
        .groupBy("area", "origin_node")
        .count()
    )
    sources = origin_counts.groupBy("area").agg(
        min_by("origin_node", struct(-col("count"), "origin_node")).alias("source")
    )
    return distances_from(street_map.graph, sources).select(
        "area",
        col("source").alias("source_node"),
        col("node").alias("node_id"),
        (col("cost") / MM_PER_METRE).alias("distance_m"),
    )
