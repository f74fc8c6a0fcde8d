"""Street speeds by hour and weather, learned from trips with only origin and destination zones.

Each trip is assumed to follow the shortest path between its zones. Its log speed is modelled as a
sum of effects, each fitted to the residuals of the previous ones: the hour, the context (hour and
weather), each street on the path, and that street in that context. Effects supported by few trips
are shrunk towards zero, so a street with no trips falls back to the baseline speed of the context.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, lit, log, rint, when, zeroifnull

from kerbline.errors import InputError
from kerbline.functions.numbers import METRES_PER_MILE
from kerbline.operators.balancing import skew_safe_join
from kerbline.operators.skew import salted_join
from kerbline.routing.network import GRAPH_COLUMNS, JOURNEY_KEY, MM_PER_METRE, length_mm
from kerbline.routing.paths import k_shortest_paths, explode_path_edges
from kerbline.routing.street_map import StreetMap
from kerbline.routing.tiles import partition_into_tiles, layer_name
from kerbline.storage import materialize

CONTEXT_KEYS = ("hour_of_day", "condition")

_SEGMENT_KEYS = ("area", "src", "dst")
# Shrinkage strength: an effect supported by this many trips is shrunk by half.
_PRIOR_TRIPS = 20


@dataclass(frozen=True)
class StreetSpeedModel:
    """The ``overall`` log speed in miles per hour, and tables with an additive ``effect``."""

    overall: float
    by_hour: DataFrame
    by_moment: DataFrame
    by_street: DataFrame
    by_street_moment: DataFrame


def _fit_group_effect(totals: DataFrame, effect_col: str, *keys: str) -> DataFrame:
    """Add each group's shrunk mean residual as ``effect_col``, and remove it from ``unexplained``.

    A group has at most one row for each hour and weather condition.
    """
    window = Window.partitionBy(*keys)
    effect = F.sum("unexplained").over(window) / (
        F.sum("trips").over(window) + _PRIOR_TRIPS
    )
    residual = col("unexplained") - col(effect_col) * col("trips")
    return totals.withColumn(effect_col, effect).withColumn("unexplained", residual)


def _select_effects(df: DataFrame, effect_col: str, *keys: str) -> DataFrame:
    return df.select(*keys, col(effect_col).alias("effect"))


def _sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("trips", "unexplained")]


def fit_street_speeds(street_map: StreetMap, trips: DataFrame) -> StreetSpeedModel:
    """Fit the model to trips that have journey keys, context keys and an ``avg_speed``."""
    journeys = materialize(
        trips.filter(col("avg_speed") > 0)
        .groupBy(*JOURNEY_KEY, *CONTEXT_KEYS)
        .agg(count("*").alias("trips"), F.sum(log("avg_speed")).alias("unexplained"))
    )
    trip_count, log_speed_sum = journeys.agg(*_sums()).first()
    if not trip_count:
        raise InputError("there are no trips to learn speeds from")
    mean_log_speed = log_speed_sum / trip_count
    journeys = journeys.withColumn(
        "unexplained", col("unexplained") - mean_log_speed * col("trips")
    )

    contexts = journeys.groupBy(*CONTEXT_KEYS).agg(*_sums())
    contexts = materialize(
        _fit_group_effect(
            _fit_group_effect(contexts, "hour", "hour_of_day"), "moment", *CONTEXT_KEYS
        )
    )
    baseline = contexts.select(
        *CONTEXT_KEYS, (col("hour") + col("moment")).alias("general")
    )
    journeys = journeys.join(baseline, list(CONTEXT_KEYS)).withColumn(
        "unexplained", col("unexplained") - col("general") * col("trips")
    )

    with_paths = journeys.join(
        k_shortest_paths(street_map.graph, journeys, 1), list(JOURNEY_KEY)
    )
    legs = explode_path_edges(with_paths, "area", *CONTEXT_KEYS, "trips", "unexplained")
    streets = legs.groupBy(*_SEGMENT_KEYS, *CONTEXT_KEYS).agg(*_sums())
    streets = _fit_group_effect(
        _fit_group_effect(streets, "street", *_SEGMENT_KEYS),
        "both",
        *_SEGMENT_KEYS,
        *CONTEXT_KEYS
    )
    streets = materialize(streets)
    return StreetSpeedModel(
        mean_log_speed,
        _select_effects(contexts, "hour", "hour_of_day").distinct(),
        _select_effects(contexts, "moment", *CONTEXT_KEYS),
        _select_effects(streets, "street", *_SEGMENT_KEYS).distinct(),
        _select_effects(streets, "both", *_SEGMENT_KEYS, *CONTEXT_KEYS),
    )


def find_fastest_routes(
    street_map: StreetMap, model: StreetSpeedModel, requests: DataFrame
) -> DataFrame:
    """Add the ``nodes``, ``length_m`` and ``predicted_h`` of the fastest path for each request.

    ``requests`` holds journey and context keys. Requests without a path are dropped.
    """
    # Edge cost is the distance in mm that would take equally long at the context's baseline speed.
    cost = rint(length_mm() / exp("effects"))
    base_edges = _with_total_effect(street_map.segments, model.by_street)
    base_edges = materialize(base_edges.select(*GRAPH_COLUMNS, "effects"))
    cost_overrides = (
        base_edges.join(model.by_street_moment, list(_SEGMENT_KEYS))
        .withColumn("effects", col("effects") + col("effect"))
        .select(
            *_SEGMENT_KEYS, layer_name(*CONTEXT_KEYS).alias("layer"), cost.alias("cost")
        )
    )
    graph = partition_into_tiles(
        base_edges, cost, street_map.options.tile_edges
    ).with_layers(cost_overrides)

    # In areas without street-level effects, the fastest path is the same in every context.
    observed_areas = (
        model.by_street.select("area").distinct().withColumn("observed", lit(True))
    )
    layer = layer_name(
        *(when(col("observed"), col(name)).alias(name) for name in CONTEXT_KEYS)
    )
    queries = skew_safe_join(requests, observed_areas, "area")
    queries = materialize(
        queries.withColumns({"asked_area": col("area"), "area": layer})
    )

    paths = materialize(
        k_shortest_paths(graph, queries, 1).select(*JOURNEY_KEY, "nodes", "cost")
    )
    edge_lengths = base_edges.select("src", "dst", "length_m")
    legs = salted_join(
        explode_path_edges(paths, *JOURNEY_KEY),
        edge_lengths,
        ["src", "dst"],
        JOURNEY_KEY,
    )
    path_lengths = legs.groupBy(*JOURNEY_KEY).agg(
        (F.sum(length_mm()) / MM_PER_METRE).alias("length_m")
    )
    routes = paths.join(path_lengths, list(JOURNEY_KEY), "left").fillna(
        {"length_m": 0.0}
    )

    routed = skew_safe_join(queries, routes, JOURNEY_KEY, "inner")
    with_effects = _with_total_effect(routed, model.by_hour, model.by_moment)
    miles = col("cost") / MM_PER_METRE / METRES_PER_MILE
    hours = miles / exp(col("effects") + model.overall)
    return with_effects.withColumn("area", col("asked_area")).select(
        *requests.columns, "nodes", "length_m", hours.alias("predicted_h")
    )


def _with_total_effect(df: DataFrame, *effect_tables: DataFrame) -> DataFrame:
    """Add ``effects``, the sum of each row's matching effects. Missing effects count as zero."""
    df = df.withColumn("effects", lit(0.0))
    for table in effect_tables:
        df = df.join(table, table.drop("effect").columns, "left")
        df = df.withColumn("effects", col("effects") + zeroifnull("effect")).drop(
            "effect"
        )
    return df
