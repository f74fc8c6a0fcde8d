"""Reader for saved weather API responses: one JSON file per response, with metadata in its path.

Files are named ``<lat>,<lon>/<payload_id>_<fetched_at>_<start_date>_<end_date>.json``. Request
parameters and fetch time are parsed from the path, since a malformed response does not have them.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    left,
    lit,
    raise_error,
    regexp_extract,
    rpad,
    to_timestamp_ntz,
    translate,
    when,
)

_FETCH_TIME_FORMAT = "yyyyMMdd'T'HHmmss.SSSSSS"
_PATH_PATTERN = r"/([^/,]+),([^/,]+)/([^/_]+)_([^/_]+)_([^/_]+)_([^/_]+)\.json$"


def payload_path() -> Column:
    """Build the file path of a ``weather_payloads`` row, relative to the payload root directory."""
    compact_ts = translate(col("fetched_at").cast("string"), " -:.", "T")
    formatted_ts = concat_ws(
        ".", left(compact_ts, lit(15)), rpad(compact_ts.substr(16, 6), 6, "0")
    )
    file_stem = concat_ws("_", "payload_id", formatted_ts, "start_date", "end_date")
    return concat(concat_ws(",", "lat", "lon"), lit("/"), file_stem, lit(".json"))


def read_weather_files(
    spark: SparkSession,
    folder: str,
    lat: float | None = None,
    lon: float | None = None,
    start_date: str | None = None,
    end_date: str | None = None,
) -> DataFrame:
    """Read the ``.json`` files under ``folder`` as ``weather_payloads`` rows with raw bodies.

    Only files that match the given coordinates and overlap the inclusive date range are opened. A
    file name that does not match the expected pattern raises an error.
    """
    path = col("_metadata.file_path")
    invalid_path_error = raise_error(
        concat(path, lit(" is not named like a saved answer"))
    )

    def extract_path_field(group: int) -> Column:
        return when(
            path.rlike(_PATH_PATTERN), regexp_extract(path, _PATH_PATTERN, group)
        ).otherwise(invalid_path_error)

    reader = spark.read.format("binaryFile").options(recursiveFileLookup=True)
    payloads = reader.load(folder, pathGlobFilter="*.json").select(
        extract_path_field(3).cast("long").alias("payload_id"),
        to_timestamp_ntz(extract_path_field(4), lit(_FETCH_TIME_FORMAT)).alias(
            "fetched_at"
        ),
        extract_path_field(1).cast("double").alias("lat"),
        extract_path_field(2).cast("double").alias("lon"),
        extract_path_field(5).cast("date").alias("start_date"),
        extract_path_field(6).cast("date").alias("end_date"),
        col("content").cast("string").alias("body"),
    )
    for col_name, filter_value in (("lat", lat), ("lon", lon)):
        if filter_value is not None:
            payloads = payloads.filter(col(col_name) == filter_value)
    if start_date:
        payloads = payloads.filter(col("end_date") >= lit(start_date).cast("date"))
    if end_date:
        payloads = payloads.filter(col("start_date") <= lit(end_date).cast("date"))
    return payloads
