"""CSV I/O for the zone lookup, the zone-to-place aliases and hourly weather."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, StructType

from kerbline.errors import InputError
from kerbline.functions.clock import format_local_timestamp, parse_local_timestamp
from kerbline.functions.numbers import nan_to_null, null_if_in
from kerbline.functions.text import NOT_AVAILABLE
from kerbline.sources.schemas import (
    DOUBLE,
    TEXT,
    WEATHER,
    WEATHER_MEASURES,
    ZONE_ALIASES,
    ZONES,
    conform_to_schema,
    build_schema,
)

# Expected CSV headers. Field order matches the column order of the corresponding schema.
ZONES_HEADER = ("LocationID", "Borough", "Zone", "service_zone")
ALIASES_HEADER = ("NTA", "OpenStreetMap")
WEATHER_HEADER = (
    "Time",
    "Temperature",
    "Snowfall",
    "Showers",
    "Rain",
    "Visibility",
    "Precipitation",
    "Wind_speed_10m",
)

# Quotes are escaped by doubling. Every file's header is validated, and malformed rows fail fast.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "enforceSchema": False,
    "mode": "FAILFAST",
}


def _read_csv(
    spark: SparkSession,
    path: str,
    header: Sequence[str],
    types: Sequence[DataType],
    **options,
) -> DataFrame:
    actual_header = spark.read.csv(path, **_CSV_OPTIONS, **options).columns
    if actual_header != list(header):
        raise InputError(
            f"{path}: expected the header {list(header)}, found {actual_header}"
        )
    schema = build_schema(**dict(zip(header, types, strict=True)))
    return spark.read.csv(path, schema, **_CSV_OPTIONS, **options)


def _read_lookup(
    spark: SparkSession,
    path: str,
    header: Sequence[str],
    schema: StructType,
    separator: str,
) -> DataFrame:
    # Without an explicit line separator, the parser normalizes line breaks inside quoted fields.
    first_line = spark.read.text(path, lineSep="\n").first()
    line_sep = "\r\n" if first_line and first_line.value.endswith("\r") else "\n"
    types = [field.dataType for field in schema]
    raw_df = _read_csv(
        spark, path, header, types, sep=separator, multiLine=True, lineSep=line_sep
    )
    renamed_df = raw_df.toDF(*schema.names)
    string_cols = (field.name for field in schema if field.dataType == TEXT)
    return renamed_df.withColumns(
        {name: null_if_in(name, "", NOT_AVAILABLE) for name in string_cols}
    )


def read_zones_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the comma-separated zone lookup. Empty and ``N/A`` fields become null.

    Null or duplicate zone IDs are rejected, since joining on them would drop or duplicate trips.
    """
    zones = _read_lookup(spark, path, ZONES_HEADER, ZONES, ",")
    id_counts = zones.groupBy("zone_id").count()
    invalid_row = id_counts.filter(col("zone_id").isNull() | (col("count") > 1)).first()
    if invalid_row is not None:
        reason = (
            "a zone has no id"
            if invalid_row.zone_id is None
            else f"zone id {invalid_row.zone_id} repeats"
        )
        raise InputError(f"{path}: {reason}")
    return zones


def read_aliases_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the semicolon-separated zone-to-place aliases. Empty and ``N/A`` fields become null."""
    return _read_lookup(spark, path, ALIASES_HEADER, ZONE_ALIASES, ";")


def read_weather_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read hourly weather. Empty measures become null, and an invalid timestamp fails the job."""
    types = [TEXT] + [DOUBLE] * len(WEATHER_MEASURES)
    raw_df = _read_csv(spark, path, WEATHER_HEADER, types).toDF(*WEATHER.names)
    return conform_to_schema(
        raw_df.withColumn("weather_ts", parse_local_timestamp("weather_ts")),
        WEATHER,
        path,
    )


def write_weather_csv(weather: DataFrame, path: str) -> None:
    """Write hourly weather sorted by timestamp, overwriting the directory ``path``."""
    output_cols = [
        format_local_timestamp("weather_ts"),
        *map(nan_to_null, WEATHER_MEASURES),
    ]
    output_df = weather.orderBy("weather_ts").select(output_cols).toDF(*WEATHER_HEADER)
    output_df.write.csv(path, mode="overwrite", header=True)
