"""Data quality reports on missing, invalid and inconsistent values in trips and lookup tables."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from kerbline.functions.clock import micros_between
from kerbline.functions.numbers import is_finite
from kerbline.functions.text import null_if_not_available
from kerbline.operators.balancing import skew_safe_join
from kerbline.operators.cleaning import (
    OUTLIER_SIGMAS,
    drop_incomplete,
    exceeds_sigma_threshold,
    mean_stddev_aggs,
)
from kerbline.operators.enrichment import (
    clean_zone_aliases,
    with_duration,
    with_duration_and_speed,
)
from kerbline.operators.ordering import (
    KeyRankIndex,
    get_rows_at_positions,
    add_running_total,
)
from kerbline.operators.profiling import (
    ROUTE,
    failed_check_counts,
    describe_columns,
    profile,
    value_counts,
)
from kerbline.routing.geocoding import Geocoder
from kerbline.sources.schemas import TABLES
from kerbline.sources.tables import read_table, read_tables
from kerbline.storage import materialize

log = logging.getLogger(__name__)

CHARGE_COLUMNS = (
    "congestion_surcharge",
    "extra",
    "tolls_amount",
    "airport_fee",
    "cbd_congestion_fee",
)

_SPREAD_QUANTILES = {"p01": 0.01, "p50": 0.5, "p95": 0.95, "p99": 0.99}
# Maximum rank error of an approximate quantile, as a fraction of the group's row count.
_RANK_ERROR = 0.001


def profile_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw trips: size, null counts, invalid values, duration statistics and top routes.

    Each metric is a row of ``section``, ``item`` and ``value``. The schema is logged.
    """
    trips = read_table(spark, data_dir, "trips")
    log.info("trips has the columns %s", ", ".join(map(" ".join, trips.dtypes)))
    return profile(trips)


def describe_tables(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = tuple(TABLES)
) -> DataFrame:
    """List every input table column with its type, table row count and missing value count."""
    table_summaries = (
        describe_columns(read_table(spark, data_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in tables
    )
    return reduce(DataFrame.unionByName, table_summaries)


def inspect_trips(
    spark: SparkSession,
    data_dir: str,
    first: int = 5,
    positions: Sequence[int] = (1_815_856, 2_658_036),
) -> DataFrame:
    """Return the first raw trips and those at the given zero-based positions in ``trip_id`` order.

    A position beyond the end of the table wraps around to its start.
    """
    trips = read_table(spark, data_dir, "trips")
    rank_index = KeyRankIndex(trips, "trip_id")
    row_positions = [
        *range(first),
        *(position % max(rank_index.count, 1) for position in positions),
    ]
    return get_rows_at_positions(
        trips, "trip_id", rank_index.keys_at(row_positions)
    ).select(
        "position",
        "trip_id",
        "pickup_ts",
        "dropoff_ts",
        *ROUTE,
        "distance_mi",
        "fare_amount",
    )


def undefined_speed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trips whose speed is zero, infinite or cannot be computed, with the reason.

    Cleaning drops all of them. ``reason`` is the first match among ``missing_input``,
    ``zero_duration``, ``zero_distance`` and ``rounds_to_zero``.
    """
    trips = with_duration_and_speed(read_table(spark, data_dir, "trips"))
    reason = (
        when(col("duration_h").isNull() | ~is_finite("distance_mi"), "missing_input")
        .when(col("duration_h") == 0, "zero_duration")
        .when(col("distance_mi") == 0, "zero_distance")
        .otherwise("rounds_to_zero")
    )
    return trips.filter(col("avg_speed").isNull()).select(
        "trip_id",
        "distance_mi",
        micros_between("pickup_ts", "dropoff_ts").alias("duration_us"),
        reason.alias("reason"),
    )


def monthly_vendor_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that fail each data quality check, per monthly file and vendor.

    A record can fail several checks, and a missing value never counts as invalid.
    ``outside_month`` counts the pickups that fall outside their ``file_month``.
    """
    failure_counts = failed_check_counts(
        negative_fares="negative_fare",
        negative_extras="negative_extra",
        negative_surcharges="negative_surcharge",
        missing_surcharges="missing_surcharge",
        negative_durations="negative_duration",
        zero_durations="zero_duration",
        outside_month="outside_month",
    )
    trips = read_table(spark, data_dir, "trips", needing=["vendor_id"])
    return trips.groupBy("file_month", "vendor_id").agg(
        count("*").alias("trips"), *failure_counts
    )


def charge_value_counts(
    spark: SparkSession, data_dir: str, charges: Sequence[str] = CHARGE_COLUMNS
) -> DataFrame:
    """Rank the values of each surcharge and fee by frequency, to expose anomalous amounts.

    Values are compared unrounded. Missing values are excluded from the output and from ``share``.
    Ties rank the lower value first.
    """
    counts = materialize(value_counts(read_table(spark, data_dir, "trips"), charges))
    totals = counts.groupBy("column_name").agg(F.sum("count").alias("records"))
    ranked = add_running_total(
        counts, lit(1), ["column_name"], [desc("count"), "value"]
    )
    # The totals have one row per charge column, so they are safe to broadcast.
    return ranked.join(broadcast(totals), "column_name").select(
        "column_name",
        "value",
        col("count").alias("trips"),
        (col("count") / col("records")).alias("share"),
        col("running").cast("int").alias("rank"),
    )


def negative_fare_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each negative fare to the trips it could refund: same trip details, opposite fare.

    ``candidates`` counts the trips with the same vendor, timestamps and zones in any monthly file,
    and ``original_trip_id`` is their lowest id. Unmatched refunds should be investigated.
    """

    def read_trips_by_fare(fare_filter: Column) -> DataFrame:
        trips = read_table(spark, data_dir, "trips", ["vendor_id"], where=fare_filter)
        return trips.withColumn("amount", F.abs("fare_amount"))

    join_keys = ["vendor_id", "pickup_ts", "dropoff_ts", *ROUTE, "amount"]
    refunds = read_trips_by_fare(col("fare_amount") < 0).select(
        "trip_id", "fare_amount", *join_keys
    )
    # Refunds are rare, so a semi join on their key hashes drops most trips before the aggregation.
    refund_hashes = materialize(
        refunds.select(xxhash64(*join_keys).alias("refunded")).distinct()
    )
    originals = (
        read_trips_by_fare(col("fare_amount") > 0)
        .join(refund_hashes, xxhash64(*join_keys) == col("refunded"), "left_semi")
        .groupBy(join_keys)
        .agg(count("*").alias("candidates"), F.min("trip_id").alias("original_trip_id"))
    )
    return skew_safe_join(refunds, originals, join_keys).select(
        "trip_id",
        "fare_amount",
        zeroifnull("candidates").alias("candidates"),
        "original_trip_id",
    )


def repeated_trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records that duplicate one with a lower id, ignoring ``trip_id`` and ``file_month``.

    Duplicates inflate every count and can leak across a random train/test split.
    """
    trips = read_table(spark, data_dir, "trips")
    record = struct(*trips.drop("trip_id", "file_month").columns)
    records = trips.select("trip_id", "file_month", record.alias("record"))
    # Duplicates are rare, so count hashes first and shuffle full rows only for the candidates.
    hash_counts = records.groupBy(xxhash64("record").alias("hash")).count()
    duplicate_hashes = materialize(hash_counts.filter(col("count") > 1).select("hash"))
    candidates = materialize(
        records.join(duplicate_hashes, xxhash64("record") == col("hash"), "semi")
    )
    groups = candidates.groupBy("record").agg(
        F.min("trip_id").alias("first_trip_id"), count("*").alias("copies")
    )
    joined = skew_safe_join(candidates, groups, "record", "inner")
    return joined.filter(col("trip_id") > col("first_trip_id")).drop("record")


def route_duration_outliers(
    spark: SparkSession, data_dir: str, sigmas: float = OUTLIER_SIGMAS
) -> DataFrame:
    """List per-route duration outliers, which a global threshold would miss.

    A trip is an outlier if its duration is more than ``sigmas`` sample standard deviations from the
    mean of all raw trips with the same pickup and dropoff zones.
    """
    complete_trips = drop_incomplete(
        read_table(spark, data_dir, "trips"), ["pickup_ts", "dropoff_ts", *ROUTE]
    )
    trips = with_duration(complete_trips)
    route_stats = materialize(
        trips.groupBy(*ROUTE).agg(*mean_stddev_aggs("duration_h"))
    )
    is_outlier = exceeds_sigma_threshold(
        "duration_h", col("mean"), col("stddev"), sigmas
    )
    return (
        trips.join(route_stats, list(ROUTE))
        .filter(is_outlier)
        .select("trip_id", *ROUTE, "duration_h", "mean", "stddev")
        .withColumnsRenamed({"mean": "route_mean_h", "stddev": "route_stddev_h"})
    )


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of duration, distance and fare per pickup zone.

    Unlike the standard deviation, quantiles are robust to a few extreme values. ``n`` is exact, and
    the rank error of each quantile is at most 0.1% of the zone's value count.
    """
    measures = ("distance_mi", "fare_amount", "duration_h")
    probabilities = list(_SPREAD_QUANTILES.values())
    trips = with_duration(
        drop_incomplete(read_table(spark, data_dir, "trips"), ["pickup_zone_id"])
    )
    zone_quantiles = trips.groupBy("pickup_zone_id").agg(
        *(
            struct(
                count(name).alias("n"),
                percentile_approx(name, probabilities, round(1 / _RANK_ERROR)).alias(
                    "estimates"
                ),
            ).alias(name)
            for name in measures
        )
    )
    unpivoted = zone_quantiles.unpivot(
        "pickup_zone_id", list(measures), "measure", "spread"
    )
    return unpivoted.filter(col("spread.n") > 0).select(
        "pickup_zone_id",
        "measure",
        "spread.n",
        *(
            col("spread.estimates")[i].alias(name)
            for i, name in enumerate(_SPREAD_QUANTILES)
        ),
    )


def alias_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the mapping from zone names through aliases to geocoded places, with pickup counts.

    Returns one row per zone name in the zones or aliases table. A zero in ``zones``,
    ``alias_rows``, ``places`` or ``located_places`` shows which lookup fails.
    """
    trips, zones, aliases, gazetteer = read_tables(
        spark, data_dir, "trips", "zones", "zone_aliases", "gazetteer"
    )
    pickup_counts = trips.groupBy(col("pickup_zone_id").alias("zone_id")).count()
    named_zones = zones.select(
        "zone_id", null_if_not_available("zone_name").alias("zone_name")
    )
    zone_stats = (
        drop_incomplete(named_zones)
        .join(pickup_counts, "zone_id", "left")
        .groupBy("zone_name")
        .agg(count("*").alias("zones"), F.sum("count").alias("pickups"))
    )
    places = clean_zone_aliases(aliases).groupBy("zone_name", "place").count()
    alias_stats = (
        Geocoder(gazetteer, only=aliases)
        .locate(places, "place")
        .groupBy("zone_name")
        .agg(
            F.sum("count").alias("alias_rows"),
            count("place").alias("places"),
            count("place_id").alias("located_places"),
        )
    )
    coverage = zone_stats.join(alias_stats, "zone_name", "full").fillna(0)
    return coverage.select(
        "zone_name", "zones", "alias_rows", "places", "located_places", "pickups"
    )
