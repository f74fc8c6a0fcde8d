"""Data preparation jobs that build training tables from raw trips."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col

from kerbline.learning.boosting import fit_encoder
from kerbline.operators.cleaning import without_hour_wraparound
from kerbline.operators.enrichment import (
    TRIP_ENDPOINTS,
    ZONE_ATTRIBUTES,
    join_zone_places,
    with_context,
    build_zone_places,
)
from kerbline.operators.features import (
    BASIC_FEATURES,
    LABEL_COL,
    basic_features,
    enrich,
    full_features,
)
from kerbline.operators.ordering import (
    DEFAULT_SEED,
    TRAIN_FRACTION,
    add_row_numbers,
    shuffle_rows,
    split_rows,
)
from kerbline.plans.inputs import read_cleaned_trips, read_trip_inputs
from kerbline.sources.schemas import WEATHER_MEASURES
from kerbline.sources.tables import read_table, read_tables
from kerbline.storage import materialize, resolve_output_folder, save


def attach_zones_and_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join raw trips with their zone attributes and the weather for their pickup hour.

    Unmatched lookups produce nulls, which show the trips that :func:`enrich_trips` will drop.
    """
    zone_cols = (
        f"{endpoint}_{name}" for endpoint in TRIP_ENDPOINTS for name in ZONE_ATTRIBUTES
    )
    joined_df = with_context(*read_trip_inputs(spark, data_dir))
    return joined_df.select("trip_id", *zone_cols, "weather_hour", *WEATHER_MEASURES)


def attach_places(
    spark: SparkSession, data_dir: str, how: Literal["inner", "left"] = "inner"
) -> DataFrame:
    """Map each trip's pickup and dropoff zones to place names that can be geocoded.

    The join fans out: a zone with two places yields two rows per trip. A ``left`` join keeps trips
    with no matching place.
    """
    trips, zones, aliases = read_tables(
        spark, data_dir, "trips", "zones", "zone_aliases"
    )
    joined_df = join_zone_places(
        trips, materialize(build_zone_places(zones, aliases)), how
    )
    place_cols = (
        f"{endpoint}_{name}"
        for endpoint in TRIP_ENDPOINTS
        for name in ("zone_name", "place")
    )
    return joined_df.select("trip_id", *place_cols)


def drop_hour_wraparound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the trips whose rounded pickup hour of day is not later than their dropoff hour.

    This optional filter ignores dates, so it also drops valid trips that cross midnight. Trips
    with a null timestamp are kept.
    """
    filtered_df = without_hour_wraparound(read_table(spark, data_dir, "trips"))
    return filtered_df.select("trip_id", "pickup_hour", "dropoff_hour")


def enrich_trips(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add boroughs, weather, duration and speed, and save the complete trips as ``enriched``.

    Trips with a null in any output column are dropped, for example due to an unknown zone, missing
    weather or a speed of zero. Out-of-range values are kept, since cleaning happens downstream.
    """
    enriched_df = enrich(*read_trip_inputs(spark, data_dir))
    return save(enriched_df, f"{resolve_output_folder(spark, out_dir)}/enriched")


def build_features_full(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save ``enriched``, then ``features_full``: the duration and 25 features of cleaned trips.

    Cleaning drops negative fares, then durations more than three standard deviations from the mean
    of the remaining trips, then negative durations and congestion surcharges. Existing output is
    overwritten.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    return save(
        full_features(enrich_trips(spark, data_dir, out_dir)),
        f"{out_dir}/features_full",
    )


def build_features_basic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save ``features_basic``: the duration and 16 features, without fares or value filters.

    It keeps more trips than the full table, including those with day-long or negative durations.
    """
    features_df = basic_features(*read_trip_inputs(spark, data_dir))
    return save(features_df, f"{resolve_output_folder(spark, out_dir)}/features_basic")


def assign_row_ids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign zero-based row IDs in pickup order and save the sorted trips as ``numbered_trips``.

    Null pickup times sort last, and ``trip_id`` breaks ties.
    """
    trips = read_table(spark, data_dir, "trips")
    numbered_df = add_row_numbers(trips, [asc_nulls_last("pickup_ts"), "trip_id"])
    saved_df = save(
        numbered_df, f"{resolve_output_folder(spark, out_dir)}/numbered_trips"
    )
    return saved_df.select("trip_id", "row_id", "pickup_ts")


def shuffle_trips(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each trip a ``position`` in a reproducible random order."""
    trips = read_table(spark, data_dir, "trips").select("trip_id", "pickup_ts")
    return shuffle_rows(trips, seed=seed).select("trip_id", "position", "pickup_ts")


def split_train_test(
    spark: SparkSession,
    data_dir: str,
    train_fraction: float = TRAIN_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly split the cleaned trips into train and test sets with an exact train fraction.

    The split depends only on ``seed`` and the trip IDs, not on input partitioning or row order.
    """
    trips = materialize(
        read_cleaned_trips(spark, data_dir).select(
            "trip_id", "pickup_borough", LABEL_COL
        )
    )
    split_df = split_rows(trips, train_share=train_fraction, seed=seed)
    return split_df.select("trip_id", "split", "pickup_borough", LABEL_COL)


def assemble_feature_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the label and basic features as doubles, with boroughs encoded as category indices.

    The feature order and encoding are saved as the MLlib pipeline ``encoder`` for later scoring.
    """
    features_df = basic_features(*read_trip_inputs(spark, data_dir))
    encoder = fit_encoder(features_df, BASIC_FEATURES)
    encoder.write().overwrite().save(f"{resolve_output_folder(spark, out_dir)}/encoder")
    encoded_df = encoder.transform(features_df)
    feature_cols = (
        (
            f"{name}_code"
            if f"{name}_code" in encoded_df.columns
            else col(name).cast("double")
        )
        for name in BASIC_FEATURES
    )
    return encoded_df.select("trip_id", col(LABEL_COL).alias("label"), *feature_cols)
