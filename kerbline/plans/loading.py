"""Ingestion jobs for raw files: monthly trip batches, saved weather API responses and CSV tables."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, avg, col, count

from kerbline.operators.features import LABEL_COL, METER_COLUMNS, enrich
from kerbline.operators.weather import parse_payloads
from kerbline.plans.inputs import read_trip_inputs
from kerbline.sources.csv_files import (
    read_aliases_csv,
    read_weather_csv,
    read_zones_csv,
)
from kerbline.sources.deliveries import find_deliveries, read_deliveries
from kerbline.sources.stored_table import StoredTable, count_rows_per_partition
from kerbline.sources.tables import read_table
from kerbline.sources.weather_files import read_weather_files
from kerbline.storage import resolve_output_folder, save

log = logging.getLogger(__name__)


def load_zone_lookup(
    spark: SparkSession, csv_path: str, out_dir: str | None = None
) -> DataFrame:
    """Load the zone lookup from its quoted, comma-separated file into ``zones.parquet``."""
    return save(
        read_zones_csv(spark, csv_path),
        f"{resolve_output_folder(spark, out_dir)}/zones.parquet",
    )


def load_zone_aliases(
    spark: SparkSession, csv_path: str, out_dir: str | None = None
) -> DataFrame:
    """Load the semicolon-separated zone-to-place mapping into ``zone_aliases.parquet``."""
    aliases = read_aliases_csv(spark, csv_path)
    return save(
        aliases, f"{resolve_output_folder(spark, out_dir)}/zone_aliases.parquet"
    )


def load_weather_csv(
    spark: SparkSession, csv_path: str, out_dir: str | None = None
) -> DataFrame:
    """Load hourly weather, with wall-clock times, from its CSV file into ``weather.parquet``."""
    return save(
        read_weather_csv(spark, csv_path),
        f"{resolve_output_folder(spark, out_dir)}/weather.parquet",
    )


def ingest_weather_files(
    spark: SparkSession,
    responses_dir: str,
    out_dir: str | None = None,
    lat: float | None = None,
    lon: float | None = None,
    first_day: str | None = None,
    last_day: str | None = None,
) -> DataFrame:
    """Load a directory of saved weather API responses, overwriting ``weather_payloads.parquet``.

    Files are named ``<lat>,<lon>/<payload_id>_<fetched_at>_<start_date>_<end_date>.json``, with
    timestamps like ``20250131T235959.000000``. They can be filtered by location, or by a date range
    that a response must overlap. Malformed responses are kept: every row has a ``status``, and
    valid rows also have a ``readings`` count.
    """
    parsed_df = parse_payloads(
        read_weather_files(spark, responses_dir, lat, lon, first_day, last_day)
    )
    payloads_df = parsed_df.withColumn("readings", array_size("hourly.time")).drop(
        "hourly"
    )
    return save(
        payloads_df, f"{resolve_output_folder(spark, out_dir)}/weather_payloads.parquet"
    )


def ingest_trip_files(
    spark: SparkSession,
    deliveries_dir: str,
    out_dir: str | None = None,
    columns: Sequence[str] = METER_COLUMNS,
) -> DataFrame:
    """Load a directory of monthly trip files into ``trips.parquet``, partitioned by month.

    By default only the columns that the feature jobs need are kept. Reloading a month overwrites
    its partition; partitions for months absent from the input are left unchanged.
    """
    trips = read_deliveries(spark, find_deliveries(spark, deliveries_dir), columns)
    table_path = f"{resolve_output_folder(spark, out_dir)}/trips.parquet"
    writer = trips.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(table_path, mode="overwrite", partitionBy="file_month")
    return spark.read.schema(trips.schema).parquet(table_path).select(trips.columns)


def load_months_incrementally(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    reload: Sequence[str] = (),
) -> DataFrame:
    """Enrich the months missing from ``enriched_by_month`` or listed in ``reload``, in order.

    Each month is written as one partition, so the table itself tracks load progress and an
    interrupted run resumes at the first unfinished month. Returns the count and mean duration of
    the stored trips per ``file_month`` and pickup date.
    """
    enriched_df = enrich(*read_trip_inputs(spark, data_dir), carry=["file_month"])
    table_path = f"{resolve_output_folder(spark, out_dir)}/enriched_by_month"
    table = StoredTable.create(spark, table_path, enriched_df.schema)
    counts_by_month = count_rows_per_partition(
        read_table(spark, data_dir, "trips"), col("file_month")
    )
    up_to_date_months = set(table.parts()) - set(reload)
    for month in sorted(set(counts_by_month) - up_to_date_months):
        table.put(month, enriched_df.filter(col("file_month") == month))
        log.info("loaded the delivery of %s", month)
    trips_by_day = table.read().groupBy(
        "file_month", col("pickup_ts").cast("date").alias("pickup_date")
    )
    return trips_by_day.agg(
        count("*").alias("trips"), avg(LABEL_COL).alias("mean_duration_h")
    )
