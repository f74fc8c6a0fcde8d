"""Enrich trips with zones, places, weather and derived per-trip metrics.

The lookup tables have no broadcast hint. Spark broadcasts them while they are below its size
threshold, which avoids shuffling trips, and otherwise falls back to a join with skew handling.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kerbline.functions.clock import hours_between, round_to_hour
from kerbline.functions.numbers import average_speed
from kerbline.functions.text import null_if_not_available
from kerbline.sources.schemas import WEATHER_MEASURES

TRIP_ENDPOINTS = ("pickup", "dropoff")
ZONE_ATTRIBUTES = ("borough", "zone_name", "service_zone")


def with_duration(trips: DataFrame) -> DataFrame:
    """Add ``duration_h``, the signed wall-clock hours from pickup to dropoff."""
    return trips.withColumn("duration_h", hours_between("pickup_ts", "dropoff_ts"))


def with_duration_and_speed(trips: DataFrame) -> DataFrame:
    """Add ``duration_h`` and ``avg_speed`` (miles per hour; null if zero or undefined)."""
    return with_duration(trips).withColumn(
        "avg_speed", average_speed("distance_mi", "duration_h")
    )


def join_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the pickup and dropoff borough, zone name and service zone, or null where unknown."""
    for endpoint in TRIP_ENDPOINTS:
        zone_lookup = zones.select(
            col("zone_id").alias(f"{endpoint}_zone_id"),
            *(
                null_if_not_available(name).alias(f"{endpoint}_{name}")
                for name in ZONE_ATTRIBUTES
            ),
        )
        trips = trips.join(zone_lookup, f"{endpoint}_zone_id", "left")
    return trips


def join_weather(
    df: DataFrame, weather: DataFrame, timestamp_col: str = "pickup_ts"
) -> DataFrame:
    """Add ``weather_hour`` (``timestamp_col`` rounded to the nearest hour) and that hour's measures.

    Hours without weather data get nulls; they are not filled from neighbouring hours.
    """
    hourly_weather = weather.select(
        col("weather_ts").alias("weather_hour"), *WEATHER_MEASURES
    )
    df_with_hour = df.withColumn("weather_hour", round_to_hour(timestamp_col))
    return df_with_hour.join(hourly_weather, "weather_hour", "left")


def with_context(trips: DataFrame, zones: DataFrame, weather: DataFrame) -> DataFrame:
    """Add zones, weather, duration and speed to every trip without dropping any rows."""
    return with_duration_and_speed(join_weather(join_zones(trips, zones), weather))


def clean_zone_aliases(aliases: DataFrame) -> DataFrame:
    """Drop aliases without a zone name and normalize missing places to null."""
    cleaned = aliases.select(
        *(null_if_not_available(name).alias(name) for name in ("zone_name", "place"))
    )
    return cleaned.filter(col("zone_name").isNotNull())


def build_zone_places(zones: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return one row per zone and distinct place, joining aliases on the exact zone name."""
    places = clean_zone_aliases(aliases).filter(col("place").isNotNull()).distinct()
    return zones.join(places, "zone_name").select("zone_id", "zone_name", "place")


def join_zone_places(
    trips: DataFrame, places: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the pickup and dropoff zone name and place from :func:`build_zone_places`.

    The join fans out: a zone with two places duplicates its trips. Trips with an endpoint that has
    no place are dropped unless ``how`` is ``left``.
    """
    for endpoint in TRIP_ENDPOINTS:
        endpoint_places = places.toDF(
            *(f"{endpoint}_{name}" for name in places.columns)
        )
        trips = trips.join(endpoint_places, f"{endpoint}_zone_id", how)
    return trips
