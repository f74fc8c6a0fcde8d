"""Salted joins for skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from kerbline.operators.cleaning import is_complete

_MIN_ROWS_PER_SALT = 256
_MAX_HOT_KEYS = 1 << 16


def count_per_key(df: DataFrame, keys: Sequence[str], *extra_aggs: Column) -> DataFrame:
    """Return one row per key with its row count as ``n_rows``, plus any ``extra_aggs``."""
    return df.groupBy(*keys).agg(count("*").alias("n_rows"), *extra_aggs)


def count_join_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``counts`` for :func:`salted_join` that take only one scan of ``df`` to compute.

    The join reads the counts twice, and Spark filters null keys from only one of the two scans.
    Filtering them up front makes both plans identical, so they reuse one scan and one shuffle.
    """
    return count_per_key(df.filter(is_complete(keys)), keys)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left join, salting the hot keys of ``left`` to spread them over many tasks.

    Rows of a hot key are salted by a hash of ``salt_cols``, and the key's rows in ``right`` are
    replicated for each salt. The target size per salt is at least 1/65,536 of the frequent keys'
    rows, so there are at most 65,536 hot keys and they are safe to broadcast. Pass ``counts`` to
    reuse an existing result of :func:`count_per_key`.
    """
    counts = count_per_key(left, keys) if counts is None else counts
    frequent_keys = counts.filter(col("n_rows") > _MIN_ROWS_PER_SALT)
    rows_per_salt = frequent_keys.agg(
        greatest(F.sum("n_rows") / _MAX_HOT_KEYS, lit(_MIN_ROWS_PER_SALT))
    )
    hot_keys = frequent_keys.select(
        *keys, ceil(col("n_rows") / rows_per_salt.scalar()).alias("_shares")
    )
    hot_keys = broadcast(hot_keys.filter(col("_shares") > 1))
    num_salts = coalesce("_shares", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys, list(keys), "left")
            .withColumn("_share", salt)
            .drop("_shares")
        )

    # Null keys never match, so their rows can go to any partition.
    row_hash = xxhash64(*salt_cols)
    salted_left = add_salt(
        left, when(is_complete(keys), pmod(row_hash, num_salts)).otherwise(row_hash)
    )
    salted_right = add_salt(right, explode(sequence(lit(0), num_salts - 1)))
    return salted_left.join(salted_right, [*keys, "_share"], how).drop("_share")
