"""Jobs that process raw weather API payloads and the hourly weather table."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, avg, col, count, count_if, lit

from kerbline.operators.balancing import ensure_min_partitions
from kerbline.operators.weather import (
    POINT_HOUR_KEY,
    STATUS_OK,
    explode_hourly_readings,
    newest_readings,
    parse_payloads,
    find_coverage_gaps,
    filter_unusable_payloads,
    clear_parsed_bodies,
)
from kerbline.sources.csv_files import read_weather_csv, write_weather_csv
from kerbline.sources.schemas import WEATHER_MEASURES
from kerbline.sources.tables import read_table, read_tables
from kerbline.sources.weather_table import upsert_payloads
from kerbline.storage import materialize, resolve_output_folder, save

log = logging.getLogger(__name__)

# The reference point for city-wide weather, and the default date range to export.
CITY_LAT, CITY_LON = 40.7128, -74.0060
FIRST_DAY, LAST_DAY = "2025-01-01", "2025-01-31"


def _parse_all_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_payloads(
        ensure_min_partitions(read_table(spark, data_dir, "weather_payloads"))
    )


def _parse_point_payloads(
    spark: SparkSession, data_dir: str, lat: float, lon: float
) -> DataFrame:
    point_filter = (col("lat") == lat) & (col("lon") == lon)
    payloads = read_table(spark, data_dir, "weather_payloads", where=point_filter)
    return parse_payloads(ensure_min_partitions(payloads))


def validate_weather_payloads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate each weather payload and quarantine the invalid ones in ``unusable_payloads``.

    ``status`` is ``ok`` or the first failed check: ``unreadable``, ``no_hourly``,
    ``missing_array``, ``uneven`` or ``bad_value``. ``readings`` is the number of hours in a valid
    payload.
    """
    parsed = clear_parsed_bodies(_parse_all_payloads(spark, data_dir))
    validated = materialize(
        parsed.withColumn("readings", array_size("hourly.time")).drop("hourly")
    )
    quarantine_path = f"{resolve_output_folder(spark, out_dir)}/unusable_payloads"
    save(filter_unusable_payloads(validated).drop("readings"), quarantine_path)
    return validated.select("payload_id", "status", "readings")


def flatten_weather_payloads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Explode every valid weather payload into one row per hour, saved as ``weather_readings``.

    Unusable payloads are counted in the same pass, and the count is logged.
    """
    observation = Observation()
    parsed = _parse_all_payloads(spark, data_dir).observe(
        observation,
        count_if(col("status") != STATUS_OK).alias("unusable"),
        count("*").alias("all"),
    )
    columns = ("payload_id", "position", *POINT_HOUR_KEY, *WEATHER_MEASURES)
    readings = explode_hourly_readings(parsed).select(*columns)
    saved = save(readings, f"{resolve_output_folder(spark, out_dir)}/weather_readings")
    log.info("%(unusable)d of %(all)d weather payloads are unusable", observation.get)
    return saved


def export_city_weather(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lat: float = CITY_LAT,
    lon: float = CITY_LON,
    first_day: str = FIRST_DAY,
    last_day: str = LAST_DAY,
) -> DataFrame:
    """Write the latest reading per hour for one point and date range to ``weather_csv``.

    The point's invalid payloads are quarantined in ``unusable_city_payloads``. Returns the rows
    read back from the CSV.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    parsed = materialize(
        clear_parsed_bodies(_parse_point_payloads(spark, data_dir, lat, lon))
    )
    unusable = save(
        filter_unusable_payloads(parsed), f"{out_dir}/unusable_city_payloads"
    )
    log.info("%d weather payloads for %s / %s are unusable", unusable.count(), lat, lon)

    start_date, end_date = (lit(day).cast("date") for day in (first_day, last_day))
    readings = explode_hourly_readings(parsed).filter(
        col("weather_ts").cast("date").between(start_date, end_date)
    )
    write_weather_csv(newest_readings(readings), f"{out_dir}/weather_csv")
    return read_weather_csv(spark, f"{out_dir}/weather_csv")


def upsert_weather_hours(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert payloads into ``weather_hours``, keeping the latest reading per point and hour.

    Run it on each new batch of payloads with the same ``out_dir``. An older payload never
    overwrites a newer one, and an interrupted run leaves the existing table unchanged.
    """
    payloads = read_table(spark, data_dir, "weather_payloads")
    return upsert_payloads(
        payloads, f"{resolve_output_folder(spark, out_dir)}/weather_hours"
    )


def weather_source_differences(
    spark: SparkSession, data_dir: str, lat: float = CITY_LAT, lon: float = CITY_LON
) -> DataFrame:
    """Reconcile the hourly table with the latest payload readings for its point, per measure.

    Differences cover the hours with a value in both sources. ``fillable_hours`` counts those with
    a value only in the payloads, which can be backfilled without refetching.
    """
    latest_readings = newest_readings(
        explode_hourly_readings(_parse_point_payloads(spark, data_dir, lat, lon))
    )
    payload_values, table_values = (
        df.unpivot("weather_ts", list(WEATHER_MEASURES), "measure", value_col)
        for value_col, df in (
            ("served", latest_readings),
            ("kept", read_table(spark, data_dir, "weather")),
        )
    )
    difference = F.abs(col("served") - col("kept"))
    return (
        payload_values.join(table_values, ["weather_ts", "measure"], "left")
        .groupBy("measure")
        .agg(
            count(difference).alias("compared_hours"),
            count_if(difference > 0).alias("differing_hours"),
            avg(difference).alias("mean_difference"),
            F.max(difference).alias("max_difference"),
            (count("served") - count(difference)).alias("fillable_hours"),
        )
    )


def weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive hours in which trips lack usable weather, for backfilling.

    An hour is included if a pickup rounds to it and its weather row is missing or has a null
    measure other than visibility. ``absent_hours`` counts the hours with no row.
    """
    return find_coverage_gaps(*read_tables(spark, data_dir, "trips", "weather"))
