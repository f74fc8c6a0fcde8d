"""Parse stored JSON responses from a weather API into hourly readings, entirely in the JVM."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    forall,
    from_json,
    get,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    struct,
    transform,
    when,
    xxhash64,
)

from kerbline.functions.clock import add_hours, is_iso_minute, round_to_hour
from kerbline.operators.cleaning import drop_incomplete, is_complete
from kerbline.operators.features import WEATHER_FEATURES
from kerbline.operators.ordering import add_row_numbers
from kerbline.sources.schemas import WEATHER_MEASURES

STATUS_OK = "ok"
POINT_HOUR_KEY = ("lat", "lon", "weather_ts")

# Maps each array parallel to "time" in a response's "hourly" object to its measure column.
_MEASURE_ARRAYS = {
    "temperature_2m": "temperature",
    "snowfall": "snowfall",
    "showers": "showers",
    "rain": "rain",
    "visibility": "visibility",
    "precipitation": "precipitation",
    "wind_speed_10m": "wind_speed_10m",
}
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# Among readings for the same hour, the one that sorts highest by these columns is the latest.
_RECENCY_COLUMNS = ("fetched_at", "payload_id", "position")


def _hourly_type(measure_type: str) -> str:
    measure_fields = ", ".join(
        f"{name}: array<{measure_type}>" for name in _MEASURE_ARRAYS
    )
    return f"struct<time: array<string>, {measure_fields}>"


def _parse_body(hourly_type: str) -> Column:
    """Parse the body as a struct; null unless it is one JSON object whose ``hourly`` fits the type.

    Spark's parser ignores anything after the first JSON value. To detect trailing content, the body
    is wrapped in an array and followed by a sentinel. The sentinel holds the body's own hash, so
    the body cannot forge it.
    """
    sentinel = xxhash64("body").cast("string")
    envelope = concat(
        lit('{"answers":['), "body", lit(',{"_end":"'), sentinel, lit('"}]}')
    )
    schema = (
        f"answers array<struct<hourly: {hourly_type}, _end: string>>, corrupt string"
    )

    def extract_response(parsed: Column) -> Column:
        responses = parsed["answers"]
        is_single_object = (array_size(responses) == 2) & (
            get(responses, 1)["_end"] == sentinel
        )
        return when(parsed["corrupt"].isNull() & is_single_object, get(responses, 0))

    # Binding the result to a lambda argument parses the JSON once, however often it is referenced.
    return get(
        transform(
            array(from_json(envelope, schema, _STRICT_JSON_OPTIONS)), extract_response
        ),
        0,
    )


def _array_error(hourly: Column) -> Column:
    """Return an error status for the eight arrays, or null if all are present and of equal length."""
    lengths = [array_size(hourly[name]) for name in ("time", *_MEASURE_ARRAYS)]
    has_length_mismatch = least(*lengths) != greatest(*lengths)
    return when(sum(lengths).isNull(), "missing_array").when(
        has_length_mismatch, "uneven"
    )


def _add_column_without_inlining(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column via a generator so that Spark cannot inline ``value`` into downstream filters."""
    return df.withColumn(name, explode(array(value)))


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Add each payload's ``status`` and, if that is ``ok``, its typed ``hourly`` arrays.

    The error statuses are ``unreadable``, ``no_hourly``, ``missing_array``, ``uneven`` and
    ``bad_value``; the first that applies is reported. Valid bodies are parsed once. Only invalid
    ones are reparsed with looser schemas, to distinguish structural errors from bad values. For
    duplicate JSON keys, the last value is used.
    """
    df = _add_column_without_inlining(
        payloads, "_typed", _parse_body(_hourly_type("double"))["hourly"]
    )
    is_valid = _array_error(col("_typed")).isNull() & forall(
        "_typed.time", is_iso_minute
    )
    df = _add_column_without_inlining(df, "hourly", when(is_valid, col("_typed")))
    untyped_hourly = when(
        col("hourly").isNull(), _parse_body(_hourly_type("string"))["hourly"]
    )
    status = (
        when(col("hourly").isNotNull(), STATUS_OK)
        .when(_parse_body("string").isNull(), "unreadable")
        .when(_parse_body("struct<time: string>")["hourly"].isNull(), "no_hourly")
        .otherwise(coalesce(_array_error(col("_untyped")), lit("bad_value")))
    )
    df = _add_column_without_inlining(df, "_untyped", untyped_hourly)
    return df.select(*payloads.drop("status").columns, status.alias("status"), "hourly")


def filter_unusable_payloads(parsed: DataFrame) -> DataFrame:
    """Return the payloads that failed parsing or validation, with their status and body."""
    return parsed.filter(col("status") != STATUS_OK).drop("hourly")


def clear_parsed_bodies(parsed: DataFrame) -> DataFrame:
    """Set ``body`` to null for successfully parsed payloads to avoid storing it again."""
    return parsed.withColumn("body", when(col("status") != STATUS_OK, col("body")))


def explode_hourly_readings(parsed: DataFrame) -> DataFrame:
    """Explode valid payloads into one row per array ``position``, with ``versions`` set to 1."""
    metadata_cols = ("payload_id", "fetched_at", "lat", "lon")
    arrays = (col("hourly")[name].alias(name) for name in ("time", *_MEASURE_ARRAYS))
    exploded = parsed.select(
        *metadata_cols, posexplode(arrays_zip(*arrays)).alias("position", "hour")
    )
    return exploded.select(
        *metadata_cols,
        "position",
        lit(1).cast("long").alias("versions"),
        col("hour.time").cast("timestamp_ntz").alias("weather_ts"),
        *(
            col("hour")[field].alias(measure)
            for field, measure in _MEASURE_ARRAYS.items()
        ),
    )


def newest_readings(readings: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Deduplicate to the latest whole reading per point and hour, counting the ``versions`` seen.

    Recency is determined by fetch time, then payload id, then array position. Results can be
    unioned and deduplicated again, which is how a batch is upserted into a stored table.

    If all readings for each point and hour are already in one partition, pass the partitioning
    columns as ``within``. They are kept in the output, and no shuffle is needed.
    """
    if within:
        return _get_latest_readings_within(readings, within)
    latest = F.max(struct(*_RECENCY_COLUMNS, *WEATHER_MEASURES)).alias("newest")
    deduplicated = readings.groupBy(*POINT_HOUR_KEY).agg(
        F.sum("versions").alias("versions"), latest
    )
    return deduplicated.select(*POINT_HOUR_KEY, "versions", "newest.*")


def _get_latest_readings_within(
    readings: DataFrame, within: Sequence[str]
) -> DataFrame:
    # A window needs one sort, whereas grouping by double columns would need two in the same task.
    latest_first = map(desc, (*_RECENCY_COLUMNS, *WEATHER_MEASURES))
    window = Window.partitionBy(*within, *POINT_HOUR_KEY).orderBy(*latest_first)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = readings.withColumns(
        {
            "versions": F.sum("versions").over(unbounded_window),
            "_rank": row_number().over(window),
        }
    )
    # Adding zero normalizes -0.0 to 0.0, matching groupBy.
    normalized_coords = {name: col(name) + 0.0 for name in ("lat", "lon")}
    return ranked.filter(col("_rank") == 1).drop("_rank").withColumns(normalized_coords)


def max_versions_upper_bound(parsed: DataFrame) -> int:
    """Return an upper bound on the number of readings for any one point and hour in ``parsed``."""
    duplicate_count = array_size("hourly.time") - array_size(
        array_distinct("hourly.time")
    )
    versions_per_point = parsed.groupBy("lat", "lon").agg(
        F.sum(1 + duplicate_count).alias("versions")
    )
    return versions_per_point.agg(F.max("versions")).first()[0] or 0


def find_coverage_gaps(
    trips: DataFrame, weather: DataFrame, measures: Sequence[str] = WEATHER_FEATURES
) -> DataFrame:
    """Find runs of consecutive hours that have pickups but lack weather or any of ``measures``."""
    trips_per_hour = (
        drop_incomplete(trips, ["pickup_ts"])
        .groupBy(round_to_hour("pickup_ts").alias("hour"))
        .agg(count("*").alias("trips"))
    )
    joined = trips_per_hour.join(weather, col("hour") == col("weather_ts"), "left")
    uncovered_hours = joined.filter(~is_complete(measures)).select(
        "hour", "trips", "weather_ts"
    )
    # Gaps and islands: the hour minus its row number is constant within a consecutive run.
    run_id = add_hours("hour", -col("number")).alias("run")
    runs = add_row_numbers(uncovered_hours, ["hour"], "number").groupBy(run_id)
    return runs.agg(
        F.min("hour").alias("first_hour"),
        F.max("hour").alias("last_hour"),
        count("*").alias("hours"),
        count_if(col("weather_ts").isNull()).alias("absent_hours"),
        F.sum("trips").alias("trips"),
    ).drop("run")
