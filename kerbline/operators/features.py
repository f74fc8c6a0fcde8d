"""Feature sets for the training tables and the data quality rules that filter their trips."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, floor, when

from kerbline.functions.clock import calendar_parts, hour_of_day
from kerbline.operators.cleaning import (
    drop_incomplete,
    drop_where,
    is_complete,
    build_outlier_condition,
)
from kerbline.operators.enrichment import with_context
from kerbline.sources.schemas import WEATHER_MEASURES

LABEL_COL = "duration_h"

# Visibility is excluded: it is null for most hours, so requiring it would drop their trips.
WEATHER_FEATURES = tuple(name for name in WEATHER_MEASURES if name != "visibility")
FARE_FEATURES = (
    "fare_amount",
    "extra",
    "tolls_amount",
    "airport_fee",
    "cbd_congestion_fee",
)
PICKUP_CALENDAR_FEATURES = (
    "pickup_month",
    "pickup_day",
    "pickup_minutes_after_midnight",
)
DROPOFF_CALENDAR_FEATURES = (
    "dropoff_month",
    "dropoff_day",
    "dropoff_minutes_after_midnight",
)
_LOCATION_FEATURES = (
    "pickup_zone_id",
    "pickup_borough",
    "dropoff_zone_id",
    "dropoff_borough",
)
_SHARED_FEATURES = (
    "distance_mi",
    "rate_code",
    "congestion_surcharge",
    *_LOCATION_FEATURES,
    "avg_speed",
    *WEATHER_FEATURES,
)

BASIC_FEATURES = (*_SHARED_FEATURES, "pickup_hour", "dropoff_hour")
FULL_FEATURES = (
    *_SHARED_FEATURES,
    *FARE_FEATURES,
    *PICKUP_CALENDAR_FEATURES,
    *DROPOFF_CALENDAR_FEATURES,
)
# Features available at pickup time. Actual distance is a proxy for planned distance.
PRE_TRIP_FEATURES = (
    "distance_mi",
    "rate_code",
    *_LOCATION_FEATURES,
    *PICKUP_CALENDAR_FEATURES,
    *WEATHER_FEATURES,
)
# Features that leak the label: speed and fare are computed from the duration.
LEAKY_FEATURES = ("avg_speed", "fare_amount", *DROPOFF_CALENDAR_FEATURES)

ENRICHED_COLUMNS = (
    LABEL_COL,
    *_SHARED_FEATURES,
    *FARE_FEATURES,
    "pickup_ts",
    "dropoff_ts",
)
# Raw trip columns that the training tables are built from.
METER_COLUMNS = (
    "pickup_ts",
    "dropoff_ts",
    "distance_mi",
    "rate_code",
    "congestion_surcharge",
    "pickup_zone_id",
    "dropoff_zone_id",
    *FARE_FEATURES,
)


def enrich(
    trips: DataFrame, zones: DataFrame, weather: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Enrich trips, dropping those with null ``ENRICHED_COLUMNS``; pass through ``carry`` columns."""
    complete_trips = drop_incomplete(
        with_context(trips, zones, weather), ENRICHED_COLUMNS
    )
    return complete_trips.select("trip_id", *ENRICHED_COLUMNS, *carry)


def completeness_rules() -> dict[str, Column]:
    """Map each reason :func:`enrich` drops a trip to a condition on the ``with_context`` output."""
    return {
        "missing_value": ~is_complete(METER_COLUMNS),
        "undefined_speed": ~is_complete(["avg_speed"]),
        "no_borough": ~is_complete(["pickup_borough", "dropoff_borough"]),
        "no_weather": ~is_complete(WEATHER_FEATURES),
    }


def value_rules(enriched: DataFrame) -> dict[str, Column]:
    """Return the conditions that exclude a complete trip from training, in evaluation order.

    Order matters: the outlier bounds are computed once, after dropping negative fares but before
    dropping negative durations and surcharges.
    """
    negative_fare = col("fare_amount") < 0
    return {
        "negative_fare": negative_fare,
        "duration_outlier": build_outlier_condition(
            drop_where(enriched, negative_fare), LABEL_COL
        ),
        "negative_duration": col(LABEL_COL) < 0,
        "negative_surcharge": col("congestion_surcharge") < 0,
    }


def add_rejection_reason(
    trips: DataFrame, zones: DataFrame, weather: DataFrame
) -> DataFrame:
    """Apply ``with_context`` and add ``reason``, the first rule each trip violates, or null."""
    rules = completeness_rules() | value_rules(enrich(trips, zones, weather))
    reason = coalesce(*(when(is_violated, name) for name, is_violated in rules.items()))
    return with_context(trips, zones, weather).withColumn("reason", reason)


def add_calendar_features(enriched: DataFrame) -> DataFrame:
    """Replace the pickup and dropoff timestamps with their month, day and minute of the day."""
    calendar_cols = calendar_parts("pickup_ts", "pickup") | calendar_parts(
        "dropoff_ts", "dropoff"
    )
    return enriched.withColumns(calendar_cols).drop("pickup_ts", "dropoff_ts")


def full_features(enriched: DataFrame) -> DataFrame:
    """Return the label and ``FULL_FEATURES`` for enriched trips that pass :func:`value_rules`."""
    return add_calendar_features(
        reduce(drop_where, value_rules(enriched).values(), enriched)
    )


def basic_features(trips: DataFrame, zones: DataFrame, weather: DataFrame) -> DataFrame:
    """Return the label and ``BASIC_FEATURES`` where all are non-null, without applying value rules.

    ``pickup_hour`` is the rounded hour used for the weather join; ``dropoff_hour`` is not rounded.
    """
    trips_with_hours = with_context(trips, zones, weather).withColumns(
        {
            "pickup_hour": hour_of_day("weather_hour"),
            "dropoff_hour": hour_of_day("dropoff_ts"),
        }
    )
    # A non-null duration implies both hours are non-null, so they need no separate null check.
    complete_trips = drop_incomplete(trips_with_hours, [LABEL_COL, *_SHARED_FEATURES])
    return complete_trips.select("trip_id", LABEL_COL, *BASIC_FEATURES)


def weather_condition() -> Column:
    """Return ``snow`` for any snowfall, ``rain`` for other precipitation, and ``dry`` otherwise."""
    precipitation_type = when(col("snowfall") > 0, "snow").when(
        col("precipitation") > 0, "rain"
    )
    return precipitation_type.otherwise("dry")


def pickup_hour_of_day() -> Column:
    """Return the unrounded pickup hour (0 to 23) for a row of :func:`full_features`."""
    return floor(col("pickup_minutes_after_midnight") / 60).cast("int")
