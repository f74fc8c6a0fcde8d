"""Trip reports on routes, demand, travel times and speeds."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    explode,
    inline,
    lit,
    row_number,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    when,
    xxhash64,
)

from kerbline.functions.clock import format_date, format_month, round_to_hour
from kerbline.functions.text import format_route
from kerbline.operators.cleaning import drop_incomplete
from kerbline.operators.enrichment import TRIP_ENDPOINTS, join_zones
from kerbline.operators.features import LABEL_COL, pickup_hour_of_day, weather_condition
from kerbline.operators.ordering import add_row_numbers
from kerbline.operators.profiling import (
    ROUTE,
    TOP_ROUTES,
    busiest_route_order,
    busiest_routes,
    column_statistics,
    count_routes,
)
from kerbline.operators.quantiles import summarize_groups
from kerbline.plans.inputs import read_cleaned_trips
from kerbline.sources.tables import read_table, read_tables
from kerbline.storage import materialize

# A sketch is exact up to 2^14 distinct routes and has a standard error of 0.8% beyond that.
_SKETCH_BITS = 14


def borough_pair_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned trips between each pair of boroughs, with mean duration and speed."""
    by_borough_pair = read_cleaned_trips(spark, data_dir).groupBy(
        "pickup_borough", "dropoff_borough"
    )
    return by_borough_pair.agg(
        F.count("*").alias("trips"),
        avg(LABEL_COL).alias("mean_duration_h"),
        avg("avg_speed").alias("mean_speed"),
    )


def route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank the raw trips between every ordered pair of zones.

    Trips with a null zone id are excluded. Ties are broken by ascending zone ids.
    """
    counts = count_routes(read_table(spark, data_dir, "trips"))
    ranked = add_row_numbers(counts, busiest_route_order(), "rank", start=1)
    return ranked.select(*ROUTE, format_route(*ROUTE).alias("route"), "trips", "rank")


def top_routes(
    spark: SparkSession, data_dir: str, count: int = TOP_ROUTES
) -> DataFrame:
    """Return the ``count`` busiest zone pairs across all raw trips."""
    return busiest_routes(count_routes(read_table(spark, data_dir, "trips")), count)


def top_routes_by_borough(
    spark: SparkSession, data_dir: str, count: int = TOP_ROUTES
) -> DataFrame:
    """Return the busiest routes per file month and pickup borough, with their share of trips."""
    trips, zones = read_tables(spark, data_dir, "trips", "zones")
    group_cols = ["file_month", "pickup_borough"]
    counts = materialize(count_routes(trips, "file_month"))
    routes = drop_incomplete(join_zones(counts, zones), group_cols)
    totals = routes.groupBy(group_cols).agg(F.sum("trips").alias("total"))
    # Filtering on the rank immediately lets each task keep only its top rows before the shuffle.
    rank = row_number().over(
        Window.partitionBy(group_cols).orderBy(busiest_route_order())
    )
    busiest = routes.withColumn("rank", rank).filter(col("rank") <= count)
    return busiest.join(totals, group_cols).select(
        *group_cols,
        "rank",
        *ROUTE,
        "pickup_zone_name",
        "dropoff_zone_name",
        "trips",
        (col("trips") / col("total")).alias("share"),
    )


def route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and 90th-percentile duration per zone pair and hour of day.

    Uses the cleaned trips. The quantiles are exact, and the hour is taken from the unrounded
    pickup time.
    """
    trips = read_cleaned_trips(spark, data_dir).withColumn(
        "hour_of_day", pickup_hour_of_day()
    )
    duration_stats = summarize_groups(
        trips,
        [*ROUTE, "hour_of_day"],
        LABEL_COL,
        {"median_h": 0.5, "p90_h": 0.9},
        {"mean_h": LABEL_COL},
    )
    return duration_stats.withColumnRenamed("rows", "trips")


def weather_effect_on_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare trip speed and duration in snow, rain and dry weather for each borough.

    ``speed_vs_dry`` is the exact median speed of the cleaned trips divided by the dry-weather
    median for the same pickup borough.
    """
    trips = read_cleaned_trips(spark, data_dir).withColumn(
        "condition", weather_condition()
    )
    speeds = summarize_groups(
        trips,
        ["pickup_borough", "condition"],
        "avg_speed",
        {"median_speed": 0.5},
        {"mean_duration_h": LABEL_COL},
    )
    dry_speed = F.max(when(col("condition") == "dry", col("median_speed")))
    ratio = try_divide(
        "median_speed", dry_speed.over(Window.partitionBy("pickup_borough"))
    )
    return speeds.withColumnRenamed("rows", "trips").withColumn("speed_vs_dry", ratio)


def hourly_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups and dropoffs per zone and nearest hour, joined with that hour's weather.

    Each endpoint of a raw trip is counted independently, provided it has a zone and a timestamp.
    """
    trips, weather = read_tables(spark, data_dir, "trips", "weather")
    endpoint_structs = (
        struct(
            col(f"{endpoint}_zone_id").alias("zone_id"),
            round_to_hour(f"{endpoint}_ts").alias("weather_hour"),
            lit(endpoint == "pickup").alias("is_pickup"),
        )
        for endpoint in TRIP_ENDPOINTS
    )
    demand = (
        drop_incomplete(trips.select(inline(array(*endpoint_structs))))
        .groupBy("zone_id", "weather_hour")
        .agg(
            count_if("is_pickup").alias("pickups"),
            count_if(~col("is_pickup")).alias("dropoffs"),
        )
    )
    joined = demand.join(weather, col("weather_hour") == col("weather_ts"), "left")
    return joined.select(*demand.columns, "temperature", "precipitation")


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and label correlation for every numeric training column.

    A correlation near 1 suggests label leakage. The correlation is null for constant columns.
    """
    features = read_cleaned_trips(spark, data_dir).drop("trip_id")
    numeric_cols = [name for name, dtype in features.dtypes if dtype != "string"]
    return column_statistics(features, numeric_cols, LABEL_COL)


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct routes per day, per month and overall.

    One sketch is built per day, and the daily sketches are merged for the longer periods. Theta
    sketches keep the smallest hashes, so row order and duplicates do not affect the estimate.
    """
    trips = drop_incomplete(read_table(spark, data_dir, "trips"), ["pickup_ts", *ROUTE])
    daily_sketches = trips.groupBy(col("pickup_ts").cast("date").alias("day")).agg(
        F.count("*").alias("trips"),
        theta_sketch_agg(xxhash64(*ROUTE), _SKETCH_BITS).alias("sketch"),
    )
    period = explode(array(format_date("day"), format_month("day"), lit("all")))
    return (
        daily_sketches.withColumn("period", period)
        .groupBy("period")
        .agg(
            F.sum("trips").alias("trips"),
            theta_sketch_estimate(theta_union_agg("sketch", _SKETCH_BITS)).alias(
                "routes"
            ),
        )
    )


def approx_frequent_routes(
    spark: SparkSession, data_dir: str, one_in: int = 1000
) -> DataFrame:
    """Find the routes that account for at least ``1 / one_in`` of all trips.

    Zone pairs have low enough cardinality for each task to count them all, so a sketch would save
    nothing and ``estimated_trips`` is the exact count.
    """
    routes = materialize(count_routes(read_table(spark, data_dir, "trips")))
    total_trips = routes.agg(F.sum("trips")).first()[0] or 0
    return routes.filter(col("trips") * one_in >= total_trips).select(
        *ROUTE,
        col("trips").alias("estimated_trips"),
        lit(total_trips).cast("long").alias("total_trips"),
    )
