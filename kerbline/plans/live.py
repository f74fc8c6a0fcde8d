"""Entry points for the file-based streaming jobs.

New Parquet files for a table arrive in ``<inbox>/<table name>``; static tables are in
``data_dir``. A job processes the files added since its last run with the same ``out_dir`` and
returns its output. If ``pace`` sets a trigger interval, the job keeps running instead.
"""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from kerbline.plans.inputs import read_street_map
from kerbline.routing.paths import ROUTES_PER_JOURNEY
from kerbline.routing.street_map import DEFAULT_MAP_OPTIONS, MapOptions
from kerbline.sources.tables import read_tables
from kerbline.streaming.feeds import AVAILABLE_NOW, TriggerOptions, stream_table
from kerbline.streaming.requests import start_routing
from kerbline.streaming.trips import (
    start_enrichment,
    start_hourly_zone_counts,
    start_quality_counters,
    start_scoring,
    start_top_routes,
)
from kerbline.streaming.weather import start_weather_matching, start_weather_upsert


def stream_enrich_trips(
    spark: SparkSession,
    inbox: str,
    data_dir: str,
    out_dir: str,
    pace: TriggerOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Enrich incoming trips with boroughs, weather, duration and speed, dropping incomplete rows."""
    zones, weather = read_tables(spark, data_dir, "zones", "weather")
    trips = stream_table(spark, inbox, "trips", pace)
    return start_enrichment(trips, zones, weather, out_dir, pace).finish()


def stream_score_trips(
    spark: SparkSession,
    inbox: str,
    data_dir: str,
    model_dir: str,
    out_dir: str,
    pace: TriggerOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Predict the duration of incoming trips with a saved model, and record each residual."""
    zones, weather = read_tables(spark, data_dir, "zones", "weather")
    trips = stream_table(spark, inbox, "trips", pace)
    model = PipelineModel.load(model_dir)
    return start_scoring(trips, zones, weather, model, out_dir, pace).finish()


def stream_quality_counters(
    spark: SparkSession, inbox: str, out_dir: str, pace: TriggerOptions = AVAILABLE_NOW
) -> DataFrame:
    """Maintain running data-quality counts and duration statistics for each monthly batch."""
    trips = stream_table(spark, inbox, "trips", pace)
    return start_quality_counters(trips, out_dir, pace).finish()


def stream_top_routes(
    spark: SparkSession, inbox: str, out_dir: str, pace: TriggerOptions = AVAILABLE_NOW
) -> DataFrame:
    """Maintain a running list of the top ten routes by trip count."""
    trips = stream_table(spark, inbox, "trips", pace)
    return start_top_routes(trips, out_dir, pace).finish()


def stream_hourly_zone_counts(
    spark: SparkSession, inbox: str, out_dir: str, pace: TriggerOptions = AVAILABLE_NOW
) -> DataFrame:
    """Maintain hourly pickup counts and durations per zone, including late-arriving trips."""
    trips = stream_table(spark, inbox, "trips", pace)
    return start_hourly_zone_counts(trips, out_dir, pace).finish()


def stream_trips_with_weather(
    spark: SparkSession, inbox: str, out_dir: str, pace: TriggerOptions = AVAILABLE_NOW
) -> DataFrame:
    """Join the trip stream with the hourly weather stream, regardless of arrival order."""
    trips, weather = (
        stream_table(spark, inbox, name, pace) for name in ("trips", "weather")
    )
    return start_weather_matching(trips, weather, out_dir, pace).finish()


def stream_weather_upsert(
    spark: SparkSession, inbox: str, out_dir: str, pace: TriggerOptions = AVAILABLE_NOW
) -> DataFrame:
    """Upsert hourly weather from API responses that may be overlapping, revised or malformed."""
    payloads = stream_table(spark, inbox, "weather_payloads", pace)
    return start_weather_upsert(payloads, out_dir, pace).finish()


def stream_route_requests(
    spark: SparkSession,
    inbox: str,
    data_dir: str,
    out_dir: str,
    pace: TriggerOptions = AVAILABLE_NOW,
    k: int = ROUTES_PER_JOURNEY,
    options: MapOptions = DEFAULT_MAP_OPTIONS,
) -> DataFrame:
    """Deduplicate incoming route requests and compute the ``k`` shortest routes for each."""
    requests = stream_table(spark, inbox, "route_requests", pace)
    street_map = read_street_map(spark, data_dir, options)
    return start_routing(requests, street_map, out_dir, pace, k).finish()
