"""Driving speeds measured from traces, which record when a trip passed each junction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    lit,
    map_from_entries,
    struct,
    when,
)

from kerbline.functions.clock import hour_of_day, hours_between
from kerbline.learning.street_speeds import CONTEXT_KEYS
from kerbline.operators.cleaning import is_complete, build_outlier_condition
from kerbline.operators.enrichment import join_weather
from kerbline.operators.features import weather_condition
from kerbline.operators.skew import count_join_keys, salted_join
from kerbline.storage import materialize, materialize_with_metric

EDGE_KEYS = ("src", "dst")
METRES_PER_KM = 1000

_TRAVERSAL_KEYS = ("trace_id", "entered_at")


def extract_traversals(
    traces: DataFrame, segments: DataFrame, weather: DataFrame
) -> DataFrame:
    """Return one row per pair of consecutive steps that matches a segment with a positive duration.

    Each traversal has ``trace_id``, ``entered_at``, the edge keys, ``area``, ``length_m``,
    ``hours``, and the ``hour_of_day`` and weather ``condition`` at entry. The condition is
    ``unknown`` if no usable weather data exists.
    """
    # Every row starts one leg and ends another. Grouping by leg pairs consecutive steps and
    # deduplicates them in a single shuffle, regardless of trace length.
    is_start = col("back") == 0
    legs = materialize(
        traces.withColumn("back", explode(lit([0, 1])))
        .groupBy("trace_id", col("step").cast("long") - col("back"))
        .agg(
            F.max(when(is_start, col("node_id"))).alias("src"),
            F.max(when(~is_start, col("node_id"))).alias("dst"),
            F.max(when(is_start, col("passed_at"))).alias("entered_at"),
            F.max(when(~is_start, col("passed_at"))).alias("left_at"),
        )
        .filter(is_complete(EDGE_KEYS) & (col("left_at") > col("entered_at")))
        .select(
            *_TRAVERSAL_KEYS,
            *EDGE_KEYS,
            hours_between("entered_at", "left_at").alias("hours"),
        )
    )
    edges = segments.select(*EDGE_KEYS, "area", "length_m")
    traversals = salted_join(
        legs, edges, EDGE_KEYS, _TRAVERSAL_KEYS, counts=count_join_keys(legs, EDGE_KEYS)
    )
    condition = when(is_complete(["snowfall", "precipitation"]), weather_condition())
    return join_weather(traversals, weather, "entered_at").select(
        *traversals.columns,
        hour_of_day("entered_at").alias("hour_of_day"),
        condition.otherwise("unknown").alias("condition"),
    )


def aggregate_traversals(traversals: DataFrame) -> DataFrame:
    """Aggregate ``passages``, ``km`` and ``hours`` per edge and context (hour and weather).

    Traversals whose time per metre is over three standard deviations from the mean are dropped as
    outliers. The input is scanned twice.
    """
    with_pace = traversals.withColumn("pace", col("hours") / col("length_m"))
    inliers = with_pace.filter(
        ~coalesce(build_outlier_condition(with_pace, "pace"), lit(False))
    )
    return inliers.groupBy("area", *EDGE_KEYS, *CONTEXT_KEYS).agg(
        count("*").alias("passages"),
        (F.sum("length_m") / METRES_PER_KM).alias("km"),
        F.sum("hours").alias("hours"),
    )


def predict_traversal_hours(traversals: DataFrame, totals: DataFrame) -> DataFrame:
    """Add ``predicted_h`` and ``length_only_h`` using the output of :func:`aggregate_traversals`.

    ``predicted_h`` uses the edge's speed in the traversal's context, falling back to the edge's
    average speed and then to the overall speed. ``length_only_h`` always uses the overall speed.
    """
    totals, overall_kmh = materialize_with_metric(totals, F.sum("km") / F.sum("hours"))
    overall_speed = lit(overall_kmh).cast("double")
    context_key = concat_ws(" ", *CONTEXT_KEYS)
    context_speeds = collect_list(struct(context_key, col("km") / col("hours")))
    speeds = totals.groupBy(*EDGE_KEYS).agg(
        map_from_entries(context_speeds).alias("by_moment"),
        (F.sum("km") / F.sum("hours")).alias("of_edge"),
    )

    def estimate_hours(*speeds_kmh: Column) -> Column:
        return col("length_m") / METRES_PER_KM / coalesce(*speeds_kmh)

    key_counts = count_join_keys(traversals, EDGE_KEYS)
    return salted_join(
        traversals, speeds, EDGE_KEYS, _TRAVERSAL_KEYS, "left", counts=key_counts
    ).select(
        *traversals.columns,
        estimate_hours(
            col("by_moment")[context_key], col("of_edge"), overall_speed
        ).alias("predicted_h"),
        estimate_hours(overall_speed).alias("length_only_h"),
    )
