"""Stored table holding the latest weather reading per location and hour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, pmod, xxhash64

from kerbline.functions.clock import format_month
from kerbline.operators.balancing import ensure_min_partitions
from kerbline.operators.weather import (
    POINT_HOUR_KEY,
    explode_hourly_readings,
    max_versions_upper_bound,
    newest_readings,
    parse_payloads,
)
from kerbline.sources.schemas import (
    DOUBLE,
    INT,
    LONG,
    WALL_CLOCK,
    WEATHER_MEASURES,
    build_schema,
)
from kerbline.sources.stored_table import StoredTable
from kerbline.storage import materialize

_POINT_BUCKETS = 8
# If one location and hour may have more readings than this, pre-aggregate before the shuffle.
_VERSIONS_PER_TASK = 50_000

WEATHER_HOURS = build_schema(
    lat=DOUBLE,
    lon=DOUBLE,
    weather_ts=WALL_CLOCK,
    payload_id=LONG,
    fetched_at=WALL_CLOCK,
    position=INT,
    versions=LONG,
    **dict.fromkeys(WEATHER_MEASURES, DOUBLE),
)


def open_weather_hours(spark: SparkSession, path: str) -> StoredTable:
    """Open the hourly weather table at ``path``, creating an empty one if it does not exist."""
    return StoredTable.create(spark, path, WEATHER_HOURS)


def merge_payloads(
    table: StoredTable, parsed_payloads: DataFrame, batch_id: int | None = None
) -> None:
    """Upsert the hourly readings from parsed payloads into ``table``.

    The latest reading is kept regardless of arrival order, so batches may be out of order or
    replayed. The table is partitioned by month and location bucket, and only partitions with new
    readings are rewritten. ``parsed_payloads`` is scanned several times, so materialize it first.
    """
    bucket = pmod(xxhash64("lat", "lon"), _POINT_BUCKETS)
    partition_expr = concat_ws("-points-", format_month("weather_ts"), bucket)
    merge_key = (
        POINT_HOUR_KEY
        if max_versions_upper_bound(parsed_payloads) <= _VERSIONS_PER_TASK
        else ()
    )
    table.merge(
        explode_hourly_readings(parsed_payloads),
        partition_expr,
        newest_readings,
        batch_id,
        merge_key,
    )


def upsert_payloads(payloads: DataFrame, path: str) -> DataFrame:
    """Upsert a batch of raw payloads into the table at ``path`` and return the updated table."""
    table = open_weather_hours(payloads.sparkSession, path)
    merge_payloads(
        table, materialize(parse_payloads(ensure_min_partitions(payloads)).drop("body"))
    )
    return table.read().drop("position", "versions")
