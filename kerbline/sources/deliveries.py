"""Readers for monthly trip deliveries: Parquet files or directories with ``yyyy-MM`` in the name."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from kerbline.errors import InputError
from kerbline.sources.schemas import (
    TRIPS,
    check_schema,
    conform_to_schema,
    build_schema,
)
from kerbline.storage import list_names, materialize, create_small_dataframe

# Maps canonical trip column names to source names. Unlisted columns have the same name in both.
SOURCE_COLUMN_NAMES = {
    "vendor_id": "VendorID",
    "pickup_ts": "tpep_pickup_datetime",
    "dropoff_ts": "tpep_dropoff_datetime",
    "distance_mi": "trip_distance",
    "rate_code": "RatecodeID",
    "pickup_zone_id": "PULocationID",
    "dropoff_zone_id": "DOLocationID",
    "airport_fee": "Airport_fee",
}

_MONTH_PATTERN = r"(?<!\d)(\d{4}-(?:0[1-9]|1[0-2]))(?!\d)"
_IDS_PER_MONTH = 9 * 10**12


def find_deliveries(spark: SparkSession, folder: str) -> dict[str, str]:
    """Return a mapping from month to delivery path for the deliveries in ``folder``."""
    deliveries = {}
    for name in list_names(spark, folder):
        month_match = re.search(_MONTH_PATTERN, name)
        if month_match is None:
            raise InputError(f"{folder}/{name}: the name holds no month (yyyy-MM)")
        if month_match[1] in deliveries:
            raise InputError(f"{folder}: more than one delivery for {month_match[1]}")
        deliveries[month_match[1]] = f"{folder}/{name}"
    return deliveries


def _delivery_schema(columns: Sequence[str]) -> StructType:
    return build_schema(
        **{
            SOURCE_COLUMN_NAMES.get(name, name): TRIPS[name].dataType
            for name in columns
        }
    )


def _add_positional_ids(df: DataFrame, month: str) -> DataFrame:
    """Generate a surrogate ``trip_id`` from the month and the row's position in the source files.

    Generated IDs are negative so they never clash with source-provided IDs in other deliveries.
    Unlike hashes, they stay collision-free as the row count grows.
    """
    indexed_df = df.select("*", "_metadata.file_path", "_metadata.row_index")
    file_counts = indexed_df.groupBy("file_path").count()
    file_offset = F.sum("count").over(Window.orderBy("file_path")) - col("count")
    offsets = materialize(file_counts.select("file_path", file_offset.alias("before")))
    base_id = int(month.replace("-", "")) * _IDS_PER_MONTH
    trip_id = -(base_id + col("before") + col("row_index"))
    return indexed_df.join(offsets, "file_path").select(
        trip_id.alias("trip_id"), *df.columns
    )


def read_delivery(
    spark: SparkSession, path: str, month: str, columns: Sequence[str]
) -> DataFrame:
    """Read ``trip_id``, ``file_month`` and ``columns`` from one delivery, using canonical names.

    The delivery is rejected if any of ``columns`` is missing or has an incompatible type.
    """
    actual_schema = spark.read.parquet(path, mergeSchema=True).schema
    has_ids = "trip_id" in actual_schema.names
    expected_schema = _delivery_schema(["trip_id", *columns] if has_ids else columns)
    check_schema(actual_schema, expected_schema, path)
    source_df = spark.read.schema(expected_schema).parquet(path)
    if not has_ids:
        source_df = _add_positional_ids(source_df, month)
    trips = conform_to_schema(source_df, expected_schema, path).toDF(
        "trip_id", *columns
    )
    return trips.select("trip_id", lit(month).alias("file_month"), *columns)


def read_deliveries(
    spark: SparkSession, deliveries: Mapping[str, str], columns: Sequence[str]
) -> DataFrame:
    """Union the deliveries from :func:`find_deliveries`, validating every schema up front."""
    schema = StructType([TRIPS[name] for name in ("trip_id", "file_month", *columns)])
    trips = create_small_dataframe(spark, [], schema)
    for month, path in deliveries.items():
        trips = trips.unionByName(read_delivery(spark, path, month, columns))
    return trips
