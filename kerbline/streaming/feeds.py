"""File-based streaming sources for the input tables, and their trigger options."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit, raise_error, when
from pyspark.sql.types import StructField, StructType

from kerbline.sources.schemas import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    TABLES,
    TEXT,
    WALL_CLOCK,
    conform_to_schema,
)

_BATCH_BYTES_PER_CORE = 256 * 2**20
# SQL literals that never occur in real data. Spark returns them when a file is missing a column.
_MISSING_COLUMN_SENTINELS = {
    INT: "-2147483641",
    LONG: "-9223372036854775801L",
    DOUBLE: "-1.0000000000000007E-300D",
    TEXT: r"'\u0000absent column'",
    DATE: "DATE'1583-01-07'",
    WALL_CLOCK: "TIMESTAMP_NTZ'1583-01-07 00:00:00.000007'",
}


@dataclass(frozen=True)
class TriggerOptions:
    """Trigger interval and micro-batch size limit for a stream.

    If ``every`` is set (e.g. ``"1 minute"``), the stream polls for new files at that interval until
    stopped. Otherwise it processes all available files and terminates. A micro-batch is capped at
    ``files_per_batch`` files if set, or else at a byte limit based on the cluster's core count.
    """

    every: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = TriggerOptions()


def stream_table(
    spark: SparkSession,
    input_dir: str,
    name: str,
    trigger_options: TriggerOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Stream the Parquet files under ``<input_dir>/<name>`` recursively, using that table's schema.

    Files may omit columns that the job does not use. If a used column is missing, the micro-batch
    fails before committing and reports the file and column. Replace the file and restart the job.
    """
    if trigger_options.files_per_batch:
        rate_limit = {"maxFilesPerTrigger": trigger_options.files_per_batch}
    else:
        rate_limit = {
            "maxBytesPerTrigger": _BATCH_BYTES_PER_CORE
            * spark.sparkContext.defaultParallelism
        }
    expected_schema = TABLES[name]
    reader = spark.readStream.schema(
        StructType([_with_sentinel_default(field) for field in expected_schema])
    )
    stream_df = reader.options(**rate_limit, recursiveFileLookup=True).parquet(
        f"{input_dir}/{name}"
    )
    return conform_to_schema(
        stream_df.select(*map(_require_column, expected_schema)), expected_schema, name
    )


def _with_sentinel_default(field: StructField) -> StructField:
    metadata = {"EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[field.dataType]}
    return StructField(field.name, field.dataType, metadata=metadata)


def _require_column(field: StructField) -> Column:
    error_message = concat("_metadata.file_path", lit(f": {field.name} is missing"))
    is_missing = col(field.name) == expr(_MISSING_COLUMN_SENTINELS[field.dataType])
    return (
        when(is_missing, raise_error(error_message))
        .otherwise(col(field.name))
        .alias(field.name)
    )
