"""Helpers that balance work across tasks when keys are skewed."""

import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from kerbline.functions import ColumnOrName
from kerbline.storage import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BlockSolver = Callable[[pa.Table, Any], pa.Table]

# Hash partitioning is uneven, which matters less when there are more tasks than calls or cores.
_HEADROOM_FACTOR = 3
# Replicating a block is only worthwhile with about one work row per this many block rows.
_BLOCK_ROWS_PER_WORK_ROW = 250


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    An input that already has at least one partition per core is returned unchanged, so large
    inputs are never shuffled.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores) if rows.rdd.getNumPartitions() < num_cores else rows
    )


def skew_safe_join(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a table just aggregated on the join key, keeping skew handling enabled.

    Adaptive query execution only splits a skewed partition if both sides of the join come directly
    from a shuffle. The aggregate would reuse its existing partitioning, so it is rebalanced first.
    """
    return rows.join(
        table.hint("rebalance"), on if isinstance(on, str) else list(on), how
    )


def pack_blocks(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect each block into one row, with non-key columns as arrays. Block size must be bounded."""
    value_cols = rows.drop(*keys).columns
    blocks = rows.groupBy(*keys).agg(collect_list(struct(*value_cols)).alias("_rows"))
    arrays = struct(*(col("_rows")[name].alias(name) for name in value_cols))
    return blocks.select(*keys, size("_rows").alias("_size"), arrays.alias("_block"))


def apply_by_block(
    work: DataFrame,
    blocks: DataFrame,
    keys: Sequence[str],
    solver: BlockSolver,
    schema: StructType | str,
    *,
    together: Sequence[ColumnOrName],
    rows_per_call: int,
    index: Callable[[pa.Table], Any] = pa.table,
) -> DataFrame:
    """Match ``work`` to blocks on ``keys`` and call ``solver(work rows, index(block rows))``.

    ``blocks`` comes from :func:`pack_blocks`; a missing block is treated as empty. Any number of
    work rows may match one block. They are salted, with fewer salts for a large block and never
    more salts than tasks. Each salt gets one replica of the block, indexes it once, and processes
    its work in batches of ``rows_per_call`` rows. Rows with equal ``together`` values are adjacent.
    ``work`` is read twice, so materialize it first if it is expensive to compute.
    """
    spark, keys = work.sparkSession, list(keys)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    max_tasks = max(
        _HEADROOM_FACTOR * spark.sparkContext.defaultParallelism, shuffle_partitions
    )
    rows_per_salt = greatest(
        lit(rows_per_call), col("_size") / _BLOCK_ROWS_PER_WORK_ROW
    )
    num_salts = least(ceil(col("count") / rows_per_salt), lit(max_tasks))
    work_counts = work.groupBy(keys).count().join(blocks.drop("_block"), keys, "left")
    salt_counts = materialize(work_counts.select(*keys, num_salts.alias("_shares")))
    # Small partitions can be compute-heavy here, so fix the count to stop Spark coalescing them.
    num_tasks = min(
        _HEADROOM_FACTOR * (salt_counts.agg(F.sum("_shares")).first()[0] or 1),
        max_tasks,
    )

    group_hash = xxhash64(*together)
    salted_work = work.join(salt_counts, keys).select(
        *keys,
        pmod(group_hash, "_shares").alias("_share"),
        group_hash.alias("_party"),
        struct(*work.columns).alias("_work"),
    )
    all_salts = explode(sequence(lit(0), col("_shares") - 1))
    replicas = salt_counts.join(blocks, keys, "left").select(
        *keys, all_salts.alias("_share"), "_block"
    )
    # Give work rows empty block arrays rather than nulls. Spark computes the Arrow batch size after
    # every row, each time scanning back over all null arrays since the last non-null one.
    empty_block = struct(
        *(array().alias(name) for name in blocks.select("_block.*").columns)
    )
    # Block rows have a null group hash (`_party`), so each sorts directly before its work rows.
    return (
        salted_work.unionByName(replicas, allowMissingColumns=True)
        .repartition(num_tasks, *keys, "_share")
        .sortWithinPartitions(*keys, "_share", "_party")
        .select("_work", coalesce("_block", empty_block).alias("_block"))
        .mapInArrow(
            lambda rows: _solve_in_turn(rows, index, solver, rows_per_call), schema
        )
    )


def _solve_in_turn(
    batches: Iterator[pa.RecordBatch],
    index: Callable[[pa.Table], Any],
    solver: BlockSolver,
    rows_per_call: int,
) -> Iterator[pa.RecordBatch]:
    indexed_block = None
    for batch in batches:
        work, blocks = batch["_work"], batch["_block"]
        block_offsets = pc.indices_nonzero(work.is_null()).to_pylist()
        for offset, end in pairwise([-1, *block_offsets, len(work)]):
            if offset >= 0:
                arrays = [
                    list_array.flatten()
                    for list_array in blocks[offset : offset + 1].flatten()
                ]
                indexed_block = index(
                    pa.table(arrays, [field.name for field in blocks.type])
                )
            for start in range(offset + 1, end, rows_per_call):
                chunk = pa.Table.from_struct_array(
                    work[start : min(start + rows_per_call, end)]
                )
                yield from solver(chunk, indexed_block).to_batches()
