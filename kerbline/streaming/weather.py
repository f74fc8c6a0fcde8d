"""Streaming queries that upsert weather API responses and join hourly weather to trips."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from kerbline.functions.clock import format_month, round_to_hour
from kerbline.operators.balancing import ensure_min_partitions
from kerbline.operators.cleaning import drop_incomplete
from kerbline.operators.features import WEATHER_FEATURES
from kerbline.operators.weather import (
    parse_payloads,
    filter_unusable_payloads,
    clear_parsed_bodies,
)
from kerbline.sources.stored_table import StoredTable
from kerbline.sources.weather_table import merge_payloads, open_weather_hours
from kerbline.storage import materialize
from kerbline.streaming.feeds import AVAILABLE_NOW, TriggerOptions
from kerbline.streaming.sinks import RunningStream, start_foreach_batch

_MATCHED = "matched"


def start_weather_upsert(
    payloads: DataFrame, out_dir: str, trigger: TriggerOptions = AVAILABLE_NOW
) -> RunningStream:
    """Upsert the latest reading per location and hour; write invalid payloads to ``<out_dir>/quarantine``."""
    spark = payloads.sparkSession
    table = open_weather_hours(spark, f"{out_dir}/table")

    def parse_batch(batch_df: DataFrame) -> DataFrame:
        return clear_parsed_bodies(parse_payloads(ensure_min_partitions(batch_df)))

    def merge_batch(parsed_df: DataFrame, batch_id: int) -> None:
        invalid_df = filter_unusable_payloads(parsed_df)
        quarantine = StoredTable.create(
            spark, f"{out_dir}/quarantine", invalid_df.schema
        )
        quarantine.append(invalid_df, batch_id)
        merge_payloads(table, parsed_df, batch_id)

    query = start_foreach_batch(
        payloads, merge_batch, out_dir, trigger, prepare=parse_batch
    )
    return RunningStream(query, lambda: table.read().drop("fetched_at", "position"))


def start_weather_matching(
    trips: DataFrame,
    weather: DataFrame,
    out_dir: str,
    trigger: TriggerOptions = AVAILABLE_NOW,
) -> RunningStream:
    """Join each trip to the weather for its pickup hour and append it once both have arrived.

    A native stream-stream join would keep every trip in state indefinitely. Each weather hour
    arrives only once, so matched trips can be evicted. Alongside the output partitions, the table
    has one state partition per month, holding only the weather received and the unmatched trips.
    Each micro-batch updates output and state atomically, so a restart cannot lose or duplicate a match.
    """
    pickups = drop_incomplete(trips, ["pickup_ts"]).select(
        "trip_id", "pickup_ts", round_to_hour("pickup_ts").alias("weather_ts")
    )
    hourly_weather = weather.select(
        "weather_ts", *WEATHER_FEATURES, lit(True).alias("has_weather")
    )
    events = pickups.unionByName(hourly_weather, allowMissingColumns=True)
    table = StoredTable.create(trips.sparkSession, f"{out_dir}/table", events.schema)
    is_trip = col("pickup_ts").isNotNull()

    def join_weather(df: DataFrame) -> DataFrame:
        weather_df = materialize(df.filter(~is_trip).select(hourly_weather.columns))
        joined_df = (
            df.filter(is_trip)
            .select(pickups.columns)
            .join(weather_df, "weather_ts", "left")
        )
        return joined_df.unionByName(weather_df, allowMissingColumns=True)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        matched_partition = when(is_trip & col("has_weather"), f"{_MATCHED}-{batch_id}")
        table.merge(
            batch_df,
            matched_partition.otherwise(format_month("weather_ts")),
            join_weather,
            batch_id,
        )
        table.compact(_MATCHED)

    def read_output() -> DataFrame:
        matched_df = table.read(
            partition for partition in table.parts() if partition.startswith(_MATCHED)
        )
        return matched_df.drop("has_weather")

    return RunningStream(
        start_foreach_batch(events, merge_batch, out_dir, trigger), read_output
    )
