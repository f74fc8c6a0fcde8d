"""Hadoop file system helpers and shared storage for intermediate results.

All intermediate data is written under ``spark.checkpoint.dir``, which every executor can access,
so it survives executor loss.
"""

import json
import tempfile
import threading
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbline.errors import ConfigurationError

_SETUP_LOCK = threading.Lock()
# Scratch directories created by materialize().
_SCOPED_PATHS: ContextVar[list[str] | None] = ContextVar("scoped_paths", default=None)
_PATH_BY_DATAFRAME: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def folder_size_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``, recursively."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def write_json_record(spark: SparkSession, path: str, record: dict[str, Any]) -> None:
    """Atomically write a small JSON file. ``path`` must not already exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    )
    stream = file_system.create(temp_path)
    try:
        stream.write(json.dumps(record).encode())
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise ConfigurationError(
            f"cannot write {path}: is another job writing to the same folder?"
        )


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a small file as bytes."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_json_record(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a file written by :func:`write_json_record`."""
    return json.loads(read_bytes(spark, path))


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's shared storage directory, setting the checkpoint dir if needed.

    ``spark.checkpoint.dir`` is required except in local mode, which falls back to a temp directory.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _SETUP_LOCK:
        if context.getCheckpointDir() is None:
            if not configured_dir and context.master.partition("[")[0] != "local":
                raise ConfigurationError(
                    "set spark.checkpoint.dir to a folder that all executors reach"
                )
            context.setCheckpointDir(
                configured_dir or tempfile.mkdtemp(prefix="kerbline-")
            )
    root = configured_dir or context.getCheckpointDir()
    return f"{root.rstrip('/')}/kerbline-{context.applicationId}"


def resolve_output_folder(spark: SparkSession, out_dir: str | None = None) -> str:
    """Return ``out_dir`` if given, otherwise a unique output path on shared storage."""
    return out_dir or f"{get_shared_folder(spark)}/output/{uuid.uuid4().hex}"


def save(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet, overwriting ``path``, and return the written table."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(
    rows: DataFrame,
    target_session: SparkSession | None = None,
    replaces: DataFrame | None = None,
) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, using ``target_session`` if given.

    Besides truncating the lineage, this gives Spark accurate size statistics. A later join then
    broadcasts the result only if it is below the broadcast threshold, and otherwise shuffles both
    sides, where adaptive query execution (AQE) handles skewed keys.

    The table is deleted when the application or the enclosing :func:`scratch_scope` ends, or when
    a later call, such as the next iteration of a loop, passes it as ``replaces``.
    """
    spark = target_session or rows.sparkSession
    path = f"{get_shared_folder(spark)}/scratch/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    if (scoped_paths := _SCOPED_PATHS.get()) is not None:
        scoped_paths.append(path)
    else:
        file_system, hadoop_path = _resolve_hadoop_path(spark, path)
        file_system.deleteOnExit(hadoop_path)
    if replaces in _PATH_BY_DATAFRAME:
        remove_temp_folder(spark, _PATH_BY_DATAFRAME.pop(replaces))
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _PATH_BY_DATAFRAME[materialized_df] = path
    return materialized_df


def materialize_with_metric(
    rows: DataFrame, metric_expr: Column
) -> tuple[DataFrame, Any]:
    """Return the result of :func:`materialize` and an aggregate metric observed during the write."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, metric_expr.alias("value")))
    return materialized_df, observation.get["value"]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so long-running streams do not accumulate them."""
    scoped_paths: list[str] = []
    token = _SCOPED_PATHS.set(scoped_paths)
    try:
        yield
    finally:
        _SCOPED_PATHS.reset(token)
        for path in scoped_paths:
            remove_temp_folder(spark, path)


@contextmanager
def outside_scratch_scope() -> Iterator[None]:
    """Exclude the block's scratch tables from cleanup by any enclosing :func:`scratch_scope`."""
    token = _SCOPED_PATHS.set(None)
    try:
        yield
    finally:
        _SCOPED_PATHS.reset(token)


def remove_temp_folder(spark: SparkSession, temp_dir: str) -> None:
    """Recursively delete a randomly named directory that the caller created during this run."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
    file_system.delete(hadoop_path, True)


def freeze(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage, preserving partitions and the row order in each."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def create_small_dataframe(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame (e.g. run metrics) via Arrow, so reads need no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_table = pa.Table.from_pylist(list(records), to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema)
