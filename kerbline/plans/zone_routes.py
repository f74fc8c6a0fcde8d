"""Jobs that route taxi trips over the city's street network."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from kerbline.functions.clock import hour_of_day, minutes_after_midnight
from kerbline.functions.numbers import METRES_PER_MILE
from kerbline.functions.text import format_path
from kerbline.learning.street_speeds import (
    CONTEXT_KEYS,
    find_fastest_routes,
    fit_street_speeds,
)
from kerbline.learning.travel_time import estimate_travel_time, fit_travel_time
from kerbline.operators.cleaning import drop_incomplete, is_complete
from kerbline.operators.enrichment import join_weather
from kerbline.operators.features import pickup_hour_of_day, weather_condition
from kerbline.operators.profiling import ROUTE, TOP_ROUTES, busiest_routes, count_routes
from kerbline.plans.inputs import (
    read_cleaned_trips,
    read_snapped_requests,
    read_snapped_zones,
)
from kerbline.routing.distances import distances_from
from kerbline.routing.network import JOURNEY_KEY, MM_PER_METRE
from kerbline.routing.paths import ROUTES_PER_JOURNEY
from kerbline.routing.street_map import DEFAULT_MAP_OPTIONS, MapOptions
from kerbline.session import run_concurrently
from kerbline.sources.tables import read_table, read_tables
from kerbline.storage import materialize

# The area in the street tables that contains the taxi zones.
CITY = "Quillhaven"


def _as_origins(zone_nodes: DataFrame) -> DataFrame:
    return zone_nodes.toDF("pickup_zone_id", "area", "origin_node")


def _as_destinations(zone_nodes: DataFrame) -> DataFrame:
    return zone_nodes.toDF("dropoff_zone_id", "area", "destination_node")


def _join_journey_nodes(trips: DataFrame, zone_nodes: DataFrame) -> DataFrame:
    """Add the area and the origin and destination nodes, dropping rows with an unmatched zone."""
    with_origin = trips.join(_as_origins(zone_nodes), "pickup_zone_id")
    return with_origin.join(
        _as_destinations(zone_nodes).drop("area"), "dropoff_zone_id"
    )


def zone_distance_matrix(
    spark: SparkSession,
    data_dir: str,
    city: str = CITY,
    options: MapOptions = DEFAULT_MAP_OPTIONS,
) -> DataFrame:
    """Compute the shortest driving distance between all geocoded zones, or null if unreachable.

    The output size is bounded by the zone lookup table. Runs one search per zone, not per pair.
    """
    street_map, zone_nodes = read_snapped_zones(spark, data_dir, options, city)
    endpoints = zone_nodes.select("area", "node_id").distinct()
    sources = endpoints.toDF("area", "source")
    targets = endpoints.toDF("area", "node")
    distances = distances_from(street_map.graph, sources, targets).toDF(
        *JOURNEY_KEY, "cost"
    )
    zone_pairs = _as_origins(zone_nodes).join(_as_destinations(zone_nodes), "area")
    return zone_pairs.join(distances, list(JOURNEY_KEY), "left").select(
        *ROUTE,
        "origin_node",
        "destination_node",
        (col("cost") / MM_PER_METRE).alias("road_m"),
    )


def trip_detours(
    spark: SparkSession,
    data_dir: str,
    city: str = CITY,
    options: MapOptions = DEFAULT_MAP_OPTIONS,
) -> DataFrame:
    """Compare each cleaned trip's metered distance with the shortest route between its zones.

    Trips are excluded if their zones are not on the map, snap to the same junction or have no
    path between them.
    """
    distance_matrix, trips = run_concurrently(
        spark,
        lambda: materialize(zone_distance_matrix(spark, data_dir, city, options)),
        lambda: read_cleaned_trips(spark, data_dir),
    )
    metered_m = col("distance_mi") * METRES_PER_MILE
    ratio = metered_m / col("road_m")
    return trips.join(distance_matrix.filter(col("road_m") > 0), list(ROUTE)).select(
        "trip_id",
        *ROUTE,
        metered_m.alias("metered_m"),
        "road_m",
        ratio.alias("detour_ratio"),
    )


def busiest_route_alternatives(
    spark: SparkSession,
    data_dir: str,
    count: int = TOP_ROUTES,
    k: int = ROUTES_PER_JOURNEY,
    city: str = CITY,
    options: MapOptions = DEFAULT_MAP_OPTIONS,
) -> DataFrame:
    """Find the ``k`` shortest street routes for the busiest journeys between different zones."""
    trips = read_table(spark, data_dir, "trips")
    inter_zone_trips = trips.filter(col("pickup_zone_id") != col("dropoff_zone_id"))
    busiest = busiest_routes(count_routes(inter_zone_trips), count).drop("rank")
    street_map, zone_nodes = read_snapped_zones(spark, data_dir, options, city)
    journeys = materialize(_join_journey_nodes(busiest, zone_nodes))
    routes = street_map.with_routes(journeys, k)
    return routes.select(*ROUTE, "trips", "rank", "length_m", "path")


def route_travel_time_estimates(
    spark: SparkSession,
    data_dir: str,
    k: int = ROUTES_PER_JOURNEY,
    options: MapOptions = DEFAULT_MAP_OPTIONS,
) -> DataFrame:
    """Estimate the driving time of every planned route from its length and the time of day.

    The model is trained on all cleaned trips. Requests with a null ``requested_at`` are dropped.
    """
    model, (street_map, requests) = run_concurrently(
        spark,
        lambda: fit_travel_time(read_cleaned_trips(spark, data_dir)),
        lambda: read_snapped_requests(spark, data_dir, options),
    )
    routes = street_map.with_routes(drop_incomplete(requests, ["requested_at"]), k)
    features = routes.select(
        "request_id",
        "rank",
        (col("length_m") / METRES_PER_MILE).alias("distance_mi"),
        minutes_after_midnight("requested_at").alias("minutes_after_midnight"),
    )
    return estimate_travel_time(model, features)


def fastest_routes_by_learned_speed(
    spark: SparkSession,
    data_dir: str,
    city: str = CITY,
    options: MapOptions = DEFAULT_MAP_OPTIONS,
) -> DataFrame:
    """Route each request by predicted time, with street speeds learned from the city's trips.

    Speeds depend on the request's hour and weather condition. An unknown hour or condition is null
    in the result, and routing falls back to the baseline speeds.
    """
    (street_map, requests), trips = run_concurrently(
        spark,
        lambda: read_snapped_requests(spark, data_dir, options),
        lambda: read_cleaned_trips(spark, data_dir),
    )
    trips = trips.withColumns(
        {"hour_of_day": pickup_hour_of_day(), "condition": weather_condition()}
    )
    zone_nodes = street_map.snap_zones(
        *read_tables(spark, data_dir, "zones", "zone_aliases"), city
    )
    speeds = fit_street_speeds(street_map, _join_journey_nodes(trips, zone_nodes))

    condition = when(is_complete(["snowfall", "precipitation"]), weather_condition())
    enriched_requests = join_weather(
        requests, read_table(spark, data_dir, "weather"), "requested_at"
    ).select(
        "request_id",
        *JOURNEY_KEY,
        hour_of_day("requested_at").alias("hour_of_day"),
        condition.alias("condition"),
    )
    return find_fastest_routes(street_map, speeds, enriched_requests).select(
        "request_id",
        *CONTEXT_KEYS,
        "length_m",
        "predicted_h",
        format_path("nodes").alias("path"),
    )
