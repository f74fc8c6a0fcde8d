"""Row numbering, ranking and random splits that never sort a large table or group in one task."""

import math
from collections.abc import Iterable, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    create_map,
    desc,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from kerbline.functions import ColumnOrName
from kerbline.storage import freeze, create_small_dataframe

DEFAULT_SEED = 123
TRAIN_FRACTION = 0.8
# Maximum size of a group that is processed in a single task.
ROWS_PER_TASK = 1_000_000

_HISTOGRAM_BITS = 12


def add_row_numbers(
    rows: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_col: str = "row_id",
    start: int = 0,
) -> DataFrame:
    """Add consecutive row numbers beginning at ``start``. ``order_by`` must have no ties.

    Rows are sorted with a single range shuffle. Each partition numbers its own rows, offset by the
    sizes of the preceding partitions. The result stays in that order, so writing it needs no sort.
    """
    partitioned = freeze(
        rows.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_slot": monotonically_increasing_id()}
        )
    )
    # One row per shuffle partition regardless of table size, so safe to collect and broadcast.
    partition_stats = (
        partitioned.groupBy("_range").agg(F.min("_slot"), F.count("*")).collect()
    )
    offsets, next_number = [], start
    for partition_id, first_id, size in sorted(partition_stats):
        offsets.append({"_range": partition_id, "_shift": next_number - first_id})
        next_number += size
    offsets = create_small_dataframe(
        rows.sparkSession, offsets, "_range int, _shift bigint"
    )
    with_offsets = partitioned.join(broadcast(offsets), "_range")
    return with_offsets.select(
        *rows.columns, (col("_slot") + col("_shift")).alias(output_col)
    )


def max_group_size(rows: DataFrame, group_by: Sequence[str]) -> int:
    """Return the row count of the largest group, or 0 if the input is empty."""
    largest_group = rows.groupBy(*group_by).count().orderBy(desc("count")).first()
    return largest_group["count"] if largest_group else 0


def add_running_total(
    rows: DataFrame,
    weight: ColumnOrName,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add ``running``, the cumulative sum of ``weight`` within each group, and the group ``total``.

    A window processes each group in one task, so it is used on its own only if all groups are
    small enough. Otherwise the rows are range partitioned, and each partition is summed separately
    and offset by the group's sum over the preceding partitions. ``rows`` is read twice.
    """

    def cumulative_sum(*partition_cols: str) -> Column:
        frame = Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return F.sum(weight).over(frame.partitionBy(*partition_cols).orderBy(*order_by))

    if max_group_size(rows, group_by) <= rows_per_task:
        total = F.sum(weight).over(Window.partitionBy(*group_by))
        return rows.withColumns({"running": cumulative_sum(*group_by), "total": total})

    partitioned = freeze(
        rows.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    ).withColumn("_group", struct(*group_by))
    group_window = Window.partitionBy("_group")
    offsets = (
        partitioned.groupBy("_group", "_range")
        .agg(F.sum(weight).alias("part"))
        .select(
            "_group",
            "_range",
            (F.sum("part").over(group_window.orderBy("_range")) - col("part")).alias(
                "_before"
            ),
            F.sum("part").over(group_window).alias("total"),
        )
    )
    running_total = col("_before") + cumulative_sum("_group", "_range")
    with_offsets = partitioned.join(offsets, ["_group", "_range"])
    return with_offsets.select(*rows.columns, running_total.alias("running"), "total")


class _KeyRange(NamedTuple):
    """An inclusive key range, with the number of rows in it and the number with a smaller key."""

    low: int
    high: int
    rows: int = 0
    rows_before: int = 0


class KeyRankIndex:
    """Find the key at any position in the sort order of a bigint column, without sorting.

    Each pass builds a fixed-size histogram of every key range that contains a requested position,
    then narrows the search to the bin containing it. Only bin counts are shuffled; 10^12 uniformly
    distributed keys take four passes over the key column. Null keys are ignored.
    """

    def __init__(self, rows: DataFrame, key: ColumnOrName):
        self._keys = rows.select(key).toDF("key")
        self._bins = self._split([_KeyRange(-(2**63), 2**63 - 1)])
        self.count = sum(key_range.rows for key_range in self._bins)

    def keys_at(self, positions: Iterable[int]) -> dict[int, int]:
        """Return the key at each zero-based position, omitting positions that are out of range."""
        positions = {position for position in positions if 0 <= position < self.count}
        bins = self._bins
        while True:
            bin_by_position = {
                pos: max(b for b in bins if b.rows_before <= pos) for pos in positions
            }
            unresolved = {b for b in bin_by_position.values() if b.low < b.high}
            if not unresolved:
                return {pos: b.low for pos, b in bin_by_position.items()}
            bins = [
                *(set(bin_by_position.values()) - unresolved),
                *self._split(sorted(unresolved)),
            ]

    def _split(self, key_ranges: list[_KeyRange]) -> list[_KeyRange]:
        def assign_bin(index: int, key_range: _KeyRange) -> Column:
            shift = max(
                (key_range.high - key_range.low).bit_length() - _HISTOGRAM_BITS, 0
            )
            bin_id = struct(
                lit(index).alias("stretch"), shiftright("key", shift).alias("bin")
            )
            return when(col("key").between(key_range.low, key_range.high), bin_id)

        bin_id = coalesce(
            *(
                assign_bin(index, key_range)
                for index, key_range in enumerate(key_ranges)
            )
        )
        histogram = (
            self._keys.withColumn("place", bin_id)
            .filter(col("place").isNotNull())
            .groupBy("place.stretch", "place.bin")
            .agg(F.min("key"), F.max("key"), F.count("*"))
        )
        bins = []
        offsets = [key_range.rows_before for key_range in key_ranges]
        for index, _, low, high, size in sorted(histogram.collect()):
            bins.append(_KeyRange(low, high, size, offsets[index]))
            offsets[index] += size
        return bins


def get_rows_at_positions(
    rows: DataFrame, key: str, keys_by_position: dict[int, int]
) -> DataFrame:
    """Return the rows for the keys from :meth:`KeyRankIndex.keys_at`, adding their ``position``."""
    map_entries = [
        lit(n).cast("long")
        for pos, value in keys_by_position.items()
        for n in (value, pos)
    ]
    position_by_key = create_map(*map_entries).cast("map<bigint,bigint>")
    matched = rows.filter(col(key).isin(list(keys_by_position.values())))
    return matched.withColumn("position", position_by_key[col(key)])


def seeded_hash(key: str, seed: int) -> Column:
    """Return a pseudorandom bigint that depends only on the row's key and the seed.

    XXH64 is a bijection on 64-bit values, so distinct bigint keys never collide.
    """
    return xxhash64(lit(seed), key)


def shuffle_rows(
    rows: DataFrame, key: str = "trip_id", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``position``, each row's index in a random order that is reproducible for a given seed."""
    return add_row_numbers(rows, [seeded_hash(key, seed), key], "position")


def split_rows(
    rows: DataFrame,
    key: str = "trip_id",
    train_share: float = TRAIN_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``split``: ``train`` for exactly ``floor(train_share * n)`` random rows, else ``test``.

    The rows are not shuffled: each row's hash is compared with the hash at the split boundary.
    Finding that threshold scans the key column a few times.
    """
    if not 0 <= train_share <= 1:
        raise ValueError(f"train_share must be between 0 and 1, not {train_share}")
    row_hash = seeded_hash(key, seed)
    rank_index = KeyRankIndex(rows, row_hash)
    train_count = math.floor(Fraction(str(train_share)) * rank_index.count)
    test_threshold = rank_index.keys_at([train_count]).get(train_count)
    return rows.withColumn(
        "split", when(row_hash >= test_threshold, "test").otherwise("train")
    )


def top_n_ranked(
    rows: DataFrame, order_by: Sequence[ColumnOrName], count: int
) -> DataFrame:
    """Return the top ``count`` rows with a 1-based ``rank``. Each task emits only its own top rows."""
    top_rows = rows.orderBy(*order_by).limit(count)
    return top_rows.select(
        row_number().over(Window.orderBy(*order_by)).alias("rank"), "*"
    )
