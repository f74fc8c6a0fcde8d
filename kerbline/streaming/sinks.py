"""Streaming sinks and helpers for starting streaming queries."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kerbline.sources.stored_table import StoredTable
from kerbline.storage import materialize, scratch_scope, create_small_dataframe
from kerbline.streaming.feeds import TriggerOptions

Transform = Callable[[DataFrame], DataFrame]

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_NUM_STATE_STORES = 4
_SETTING_LOCK = threading.Lock()


class RunningStream(NamedTuple):
    """A started streaming ``query`` and a function that reads its current ``output``."""

    query: StreamingQuery
    output: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its output."""
        self.query.awaitTermination()
        return self.output()


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def _start(
    writer: DataStreamWriter, out_dir: str, trigger_options: TriggerOptions
) -> StreamingQuery:
    trigger_kwargs = (
        {"processingTime": trigger_options.every}
        if trigger_options.every
        else {"availableNow": True}
    )
    return (
        writer.trigger(**trigger_kwargs)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .start()
    )


def append_to_files(
    rows: DataFrame, out_dir: str, trigger_options: TriggerOptions
) -> RunningStream:
    """Append a stream to the Parquet table ``<out_dir>/table``."""
    path = f"{out_dir}/table"
    query = _start(
        rows.writeStream.format("parquet").option("path", path),
        out_dir,
        trigger_options,
    )
    return RunningStream(
        query, lambda: rows.sparkSession.read.schema(rows.schema).parquet(path)
    )


def start_foreach_batch(
    rows: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    out_dir: str,
    trigger_options: TriggerOptions,
    prepare: Transform = _identity,
) -> StreamingQuery:
    """Start a query that calls ``batch_handler(prepare(batch_df), batch_id)`` per micro-batch.

    The handler must be idempotent, since a batch may be replayed. The prepared batch is
    materialized in the caller's session, so it can be read repeatedly. Scratch tables are deleted
    after each batch.
    """
    spark = rows.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            batch_handler(materialize(prepare(batch_df), spark), batch_id)

    return _start(
        rows.writeStream.foreachBatch(process_batch), out_dir, trigger_options
    )


def publish_aggregates(
    aggregates: DataFrame,
    out_dir: str,
    trigger_options: TriggerOptions,
    transform: Transform = _identity,
) -> RunningStream:
    """Overwrite ``<out_dir>/table`` with ``transform(aggregates)`` after each micro-batch.

    Intended for aggregations with low-cardinality keys.
    """
    spark = aggregates.sparkSession
    schema = transform(create_small_dataframe(spark, [], aggregates.schema)).schema
    table = StoredTable.create(spark, f"{out_dir}/table", schema)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        table.put("current", transform(batch_df))

    writer = aggregates.writeStream.outputMode("complete").foreachBatch(process_batch)
    with _limit_state_stores(spark):
        return RunningStream(_start(writer, out_dir, trigger_options), table.read)


@contextmanager
def _limit_state_stores(spark: SparkSession) -> Iterator[None]:
    """Limit the number of state stores for streams started inside this block.

    The number comes from the session's shuffle partitions. Each store writes files in every
    micro-batch, and a typical cluster setting is far too high for a low-cardinality aggregation.
    """
    with _SETTING_LOCK:
        previous_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, _NUM_STATE_STORES)
        try:
            yield
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS_KEY, previous_partitions)
