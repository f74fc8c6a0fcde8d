"""Shared readers that load and prepare job inputs from a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from kerbline.operators.features import enrich, full_features
from kerbline.routing.street_map import DEFAULT_MAP_OPTIONS, MapOptions, StreetMap
from kerbline.sources.tables import read_tables

_MAP_TABLES = ("road_nodes", "road_edges", "gazetteer")


def read_trip_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the trips, zones and weather tables."""
    return read_tables(spark, data_dir, "trips", "zones", "weather")


def read_cleaned_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and full feature set of the cleaned trips.

    The result is not materialized, so each report reads only the data it needs.
    """
    return full_features(enrich(*read_trip_inputs(spark, data_dir)))


def split_by_delivery(
    spark: SparkSession, data_dir: str, carry: Sequence[str] = ()
) -> DataFrame:
    """Return cleaned trips with ``split``: ``test`` for the latest ``file_month``, else ``train``."""
    trips, zones, weather = read_trip_inputs(spark, data_dir)
    (latest_month,) = trips.agg(F.max("file_month")).first()
    split_col = when(col("file_month") == latest_month, "test").otherwise("train")
    cleaned_df = full_features(enrich(trips, zones, weather, ["file_month", *carry]))
    return cleaned_df.withColumn("split", split_col)


def read_street_map(
    spark: SparkSession, data_dir: str, options: MapOptions = DEFAULT_MAP_OPTIONS
) -> StreetMap:
    """Build a street map for routing from the full road network and gazetteer."""
    return StreetMap(*read_tables(spark, data_dir, *_MAP_TABLES), options)


def read_snapped_requests(
    spark: SparkSession, data_dir: str, options: MapOptions, carry: Sequence[str] = ()
) -> tuple[StreetMap, DataFrame]:
    """Return the street map and the route requests with their endpoints snapped to junctions."""
    *map_tables, requests = read_tables(spark, data_dir, *_MAP_TABLES, "route_requests")
    street_map = StreetMap(*map_tables, options, carry=carry)
    return street_map, street_map.snap_requests(requests)


def read_snapped_zones(
    spark: SparkSession, data_dir: str, options: MapOptions, city: str
) -> tuple[StreetMap, DataFrame]:
    """Return the street map for the area ``city`` and its taxi zones snapped to junctions."""
    table_names = (*_MAP_TABLES, "zones", "zone_aliases")
    *map_tables, zones, aliases = read_tables(spark, data_dir, *table_names)
    street_map = StreetMap(*map_tables, options, area=city, only=aliases)
    return street_map, street_map.snap_zones(zones, aliases, city)
