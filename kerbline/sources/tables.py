"""Readers for the Parquet input tables in a data directory."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbline.session import run_concurrently
from kerbline.sources.schemas import OPTIONAL_TRIP_COLUMNS, TABLES, conform_to_schema


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    needing: Sequence[str] = (),
    where: Column | None = None,
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) and validate its schema.

    Optional trip columns may be missing unless listed in ``needing``. ``where`` is applied before
    NaN is converted to null, so predicate pushdown can skip row groups on double columns.
    """
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    if where is not None:
        df = df.filter(where)
    skipped_cols = set(OPTIONAL_TRIP_COLUMNS) - {*df.columns, *needing}
    return conform_to_schema(
        df, StructType([f for f in TABLES[name] if f.name not in skipped_cols]), name
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from ``data_dir`` concurrently and return them in the given order."""
    return run_concurrently(
        spark, *(partial(read_table, spark, data_dir, name) for name in names)
    )
