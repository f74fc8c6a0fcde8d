"""Streaming queries that enrich, score and aggregate trips."""

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, stddev_samp, try_divide, when

from kerbline.functions.clock import floor_to_hour, format_month, seconds_between
from kerbline.learning.boosting import PREDICTION_COL, predict
from kerbline.learning.evaluation import with_errors
from kerbline.operators.cleaning import drop_incomplete
from kerbline.operators.enrichment import with_duration
from kerbline.operators.features import LABEL_COL, enrich, add_calendar_features
from kerbline.operators.profiling import (
    TOP_ROUTES,
    busiest_routes,
    failed_check_counts,
    count_routes,
)
from kerbline.sources.stored_table import StoredTable
from kerbline.streaming.feeds import AVAILABLE_NOW, TriggerOptions
from kerbline.streaming.sinks import (
    RunningStream,
    append_to_files,
    start_foreach_batch,
    publish_aggregates,
)

_ZONE_HOUR_KEY = ("pickup_zone_id", "hour_start")


def start_enrichment(
    trips: DataFrame,
    zones: DataFrame,
    weather: DataFrame,
    out_dir: str,
    trigger: TriggerOptions = AVAILABLE_NOW,
) -> RunningStream:
    """Enrich each complete trip with boroughs, weather, duration and speed, and append it to a table."""
    return append_to_files(enrich(trips, zones, weather), out_dir, trigger)


def start_scoring(
    trips: DataFrame,
    zones: DataFrame,
    weather: DataFrame,
    model: PipelineModel,
    out_dir: str,
    trigger: TriggerOptions = AVAILABLE_NOW,
) -> RunningStream:
    """Append each complete trip's predicted duration and residual to a table."""
    features = add_calendar_features(
        enrich(trips, zones, weather, carry=["file_month"])
    )
    scored = with_errors(predict(model, features))
    columns = ("trip_id", "file_month", LABEL_COL, PREDICTION_COL, "residual_h")
    return append_to_files(scored.select(*columns), out_dir, trigger)


def start_quality_counters(
    trips: DataFrame, out_dir: str, trigger: TriggerOptions = AVAILABLE_NOW
) -> RunningStream:
    """Maintain running counts of failed data quality checks and duration statistics per ``file_month``."""
    duration_s = seconds_between("pickup_ts", "dropoff_ts")
    metrics = trips.groupBy("file_month").agg(
        F.count("*").alias("trips"),
        *failed_check_counts(
            negative_fares="negative_fare",
            negative_extras="negative_extra",
            missing_extras="missing_extra",
            negative_durations="negative_duration",
        ),
        avg(duration_s).alias("mean_duration_s"),
        stddev_samp(duration_s).alias("stddev_duration_s"),
    )
    return publish_aggregates(metrics, out_dir, trigger)


def start_top_routes(
    trips: DataFrame,
    out_dir: str,
    trigger: TriggerOptions = AVAILABLE_NOW,
    count: int = TOP_ROUTES,
) -> RunningStream:
    """Maintain the top routes by trip count. All routes are counted, so later entrants have exact counts."""
    return publish_aggregates(
        count_routes(trips), out_dir, trigger, partial(busiest_routes, count=count)
    )


def start_hourly_zone_counts(
    trips: DataFrame, out_dir: str, trigger: TriggerOptions = AVAILABLE_NOW
) -> RunningStream:
    """Maintain pickup counts and mean durations per zone and hour, including arbitrarily late data.

    The table stores sums, so each micro-batch is merged additively into the affected month partitions.
    """
    has_valid_duration = col("dropoff_ts") > col("pickup_ts")
    increments = with_duration(
        drop_incomplete(trips, ["pickup_zone_id", "pickup_ts"])
    ).select(
        "pickup_zone_id",
        floor_to_hour("pickup_ts").alias("hour_start"),
        lit(1).cast("long").alias("trips"),
        when(has_valid_duration, 1).otherwise(0).cast("long").alias("timed_trips"),
        when(has_valid_duration, col(LABEL_COL)).alias("timed_hours"),
    )
    table = StoredTable.create(
        trips.sparkSession, f"{out_dir}/table", increments.schema
    )

    def sum_by_zone_hour(df: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name) for name in ("trips", "timed_trips", "timed_hours")
        )
        return df.groupBy(*_ZONE_HOUR_KEY).agg(*sums)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(batch_df, format_month("hour_start"), sum_by_zone_hour, batch_id)

    def read_output() -> DataFrame:
        mean_duration = try_divide("timed_hours", "timed_trips")
        return (
            table.read()
            .withColumn("mean_duration_h", mean_duration)
            .drop("timed_hours")
        )

    query = start_foreach_batch(
        increments, merge_batch, out_dir, trigger, prepare=sum_by_zone_hour
    )
    return RunningStream(query, read_output)
