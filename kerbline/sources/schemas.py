"""Input table schemas and schema validation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from kerbline.errors import InputError
from kerbline.functions.numbers import nan_to_null

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
WALL_CLOCK = TimestampNTZType()

# Narrower types accepted in place of each expected type, because they can be upcast losslessly.
_NARROWER_TYPES = {
    INT: (ByteType(), ShortType()),
    LONG: (ByteType(), ShortType(), INT),
    DOUBLE: (FloatType(),),
}

WEATHER_MEASURES = (
    "temperature",
    "snowfall",
    "showers",
    "rain",
    "visibility",
    "precipitation",
    "wind_speed_10m",
)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TRIPS = build_schema(
    trip_id=LONG,
    vendor_id=LONG,
    pickup_ts=WALL_CLOCK,
    dropoff_ts=WALL_CLOCK,
    passenger_count=LONG,
    distance_mi=DOUBLE,
    rate_code=LONG,
    store_and_fwd_flag=TEXT,
    pickup_zone_id=LONG,
    dropoff_zone_id=LONG,
    payment_type=LONG,
    fare_amount=DOUBLE,
    extra=DOUBLE,
    mta_tax=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=DOUBLE,
    improvement_surcharge=DOUBLE,
    total_amount=DOUBLE,
    congestion_surcharge=DOUBLE,
    airport_fee=DOUBLE,
    cbd_congestion_fee=DOUBLE,
    file_month=TEXT,
)
# No feature depends on these columns, so a trip table may omit them.
OPTIONAL_TRIP_COLUMNS = (
    "vendor_id",
    "passenger_count",
    "store_and_fwd_flag",
    "payment_type",
    "mta_tax",
    "tip_amount",
    "improvement_surcharge",
    "total_amount",
)
ZONES = build_schema(zone_id=LONG, borough=TEXT, zone_name=TEXT, service_zone=TEXT)
ZONE_ALIASES = build_schema(zone_name=TEXT, place=TEXT)
WEATHER = build_schema(weather_ts=WALL_CLOCK, **dict.fromkeys(WEATHER_MEASURES, DOUBLE))
WEATHER_PAYLOADS = build_schema(
    payload_id=LONG,
    fetched_at=WALL_CLOCK,
    lat=DOUBLE,
    lon=DOUBLE,
    start_date=DATE,
    end_date=DATE,
    body=TEXT,
)
ROAD_NODES = build_schema(node_id=LONG, lat=DOUBLE, lon=DOUBLE, area=TEXT)
ROAD_EDGES = build_schema(
    src=LONG,
    dst=LONG,
    edge_key=INT,
    length_m=DOUBLE,
    network_type=TEXT,
    street_name=TEXT,
)
GAZETTEER = build_schema(place_id=LONG, place=TEXT, lat=DOUBLE, lon=DOUBLE)
ROUTE_REQUESTS = build_schema(
    request_id=LONG, requested_at=WALL_CLOCK, area=TEXT, origin=TEXT, destination=TEXT
)
TRIP_TRACES = build_schema(trace_id=LONG, step=INT, node_id=LONG, passed_at=WALL_CLOCK)

TABLES = {
    "trips": TRIPS,
    "zones": ZONES,
    "zone_aliases": ZONE_ALIASES,
    "weather": WEATHER,
    "weather_payloads": WEATHER_PAYLOADS,
    "road_nodes": ROAD_NODES,
    "road_edges": ROAD_EDGES,
    "gazetteer": GAZETTEER,
    "route_requests": ROUTE_REQUESTS,
    "trip_traces": TRIP_TRACES,
}


def check_schema(
    actual_schema: StructType, expected_schema: StructType, source_name: str
) -> None:
    """Raise :class:`InputError` listing any columns that are missing or wrongly typed."""
    actual_types = {field.name: field.dataType for field in actual_schema}
    errors = []
    for field in expected_schema:
        actual_type = actual_types.get(field.name)
        expected_type = field.dataType
        if actual_type is None:
            errors.append(f"{field.name} is missing")
        elif actual_type != expected_type and actual_type not in _NARROWER_TYPES.get(
            expected_type, ()
        ):
            errors.append(
                f"{field.name} is {actual_type.simpleString()}, not {expected_type.simpleString()}"
            )
    if errors:
        raise InputError(f"{source_name}: {'; '.join(errors)}")


def conform_to_schema(
    df: DataFrame, expected_schema: StructType, source_name: str
) -> DataFrame:
    """Validate ``df`` against a schema, upcast narrower numeric types and convert NaN to null.

    Operators expect input in this form, with missing numbers always represented as null.
    Extra columns pass through unchanged.
    """
    actual_schema = df.schema
    check_schema(actual_schema, expected_schema, source_name)
    upcast_exprs = {
        field.name: col(field.name).cast(field.dataType)
        for field in expected_schema
        if field.dataType != actual_schema[field.name].dataType
    }
    double_cols = (field.name for field in expected_schema if field.dataType == DOUBLE)
    nan_to_null_exprs = {
        name: nan_to_null(upcast_exprs.get(name, name)) for name in double_cols
    }
    return df.withColumns(upcast_exprs | nan_to_null_exprs)
