import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import asc_nulls_last, col, desc, spark_partition_id, when

from kerbline.operators.ordering import (
    KeyRankIndex,
    add_row_numbers,
    shuffle_rows,
    split_rows,
    top_n_ranked,
)
from kerbline.operators.quantiles import summarize_groups
from tests.support import assert_rows_equal, collect_rows


def make_trip_ids_df(spark, count, partitions=3):
    return spark.range(0, 7 * count, 7, partitions).toDF("trip_id")


def test_row_numbers_are_global_and_partitions_balanced_with_skewed_key(
    spark, unmerged_partitions
):
    df = make_trip_ids_df(spark, 900).withColumn(
        "key", when(col("trip_id") % 3 > 0, col("trip_id") % 2)
    )
    numbered_df = add_row_numbers(df, [asc_nulls_last("key"), "trip_id"], start=1)
    sorted_rows = sorted(
        collect_rows(df), key=lambda row: (row[1] is None, row[1], row[0])
    )
    assert collect_rows(numbered_df) == [
        (*row, number) for number, row in enumerate(sorted_rows, 1)
    ]
    partition_sizes_df = numbered_df.groupBy(spark_partition_id()).count()
    assert max(size for _, size in collect_rows(partition_sizes_df)) < 250


def test_add_row_numbers_handles_empty_input(spark):
    assert add_row_numbers(make_trip_ids_df(spark, 0), ["trip_id"]).count() == 0


def test_key_lookup_by_position_handles_skewed_distribution(spark):
    keys = sorted(
        [-(2**63), -1, 5, 5, 5, *range(10**12, 10**12 + 9000, 3), 2**62, 2**63 - 1]
    )
    df = spark.createDataFrame(
        [(key,) for key in [None, *reversed(keys)]], "key bigint"
    )
    index = KeyRankIndex(df, "key")
    positions = [0, 1, 3, 5, 1234, len(keys) - 2, len(keys) - 1]
    assert index.count == len(keys)
    assert index.keys_at([*positions, -1, len(keys)]) == {
        pos: keys[pos] for pos in positions
    }


def test_shuffle_rows_depends_on_seed_but_not_partitioning(spark):
    baseline, repartitioned, reseeded = (
        dict(
            collect_rows(
                shuffle_rows(make_trip_ids_df(spark, 2000, partitions), seed=seed)
            )
        )
        for partitions, seed in [(1, 123), (7, 123), (1, 124)]
    )
    assert sorted(baseline.values()) == list(range(2000))
    assert baseline == repartitioned != reseeded
    assert abs(
        np.corrcoef(list(baseline), list(baseline.values()))[0, 1]
    ) < 5 / math.sqrt(2000)


@pytest.mark.parametrize(
    ("count", "share", "train"), [(0, 0.8, 0), (1, 0.8, 0), (100, 0.29, 29), (9, 1, 9)]
)
def test_train_share_is_exact(spark, count, share, train):
    split_df = split_rows(make_trip_ids_df(spark, count), train_share=share)
    assert_rows_equal(
        split_df.select("split"), [("train",)] * train + [("test",)] * (count - train)
    )


def test_split_is_uniform_and_independent_of_partitioning(spark):
    baseline, repartitioned = (
        sorted(collect_rows(split_rows(make_trip_ids_df(spark, 20_001, partitions))))
        for partitions in (1, 7)
    )
    is_train = np.array([split == "train" for _, split in baseline])
    assert baseline == repartitioned
    assert is_train.sum() == 16_000
    assert all(
        abs(decile.mean() - 0.8) < 0.04 for decile in np.array_split(is_train, 10)
    )


def test_split_rejects_out_of_range_train_share(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        split_rows(make_trip_ids_df(spark, 3), train_share=80)


def test_top_n_ranks_start_at_one(spark):
    assert collect_rows(
        top_n_ranked(make_trip_ids_df(spark, 9), [desc("trip_id")], 2)
    ) == [(1, 56), (2, 49)]


@pytest.mark.parametrize(
    "rows_per_task", [10, 10_000], ids=["split groups", "whole groups"]
)
def test_quantiles_are_exact(spark, unmerged_partitions, rows_per_task):
    rng = random.Random(1)
    groups = {
        "hot": [round(rng.gauss(0, 1), 2) for _ in range(3000)],
        "pair": [1.0, 4.0],
        "single": [7.0],
        None: [2.0, 2.0, 2.0, 9.0],
    }
    records = [
        (group, value) for group, values in groups.items() for value in [None, *values]
    ]
    df = spark.createDataFrame(records, "g string, x double")
    summary_df = summarize_groups(
        df, ["g"], "x", {"a": 0.5, "b": 0.9}, {"mean": "x"}, rows_per_task
    )
    assert_rows_equal(
        summary_df,
        [
            (g, len(x), np.mean(x), *np.quantile(x, [0.5, 0.9]))
            for g, x in groups.items()
        ],
    )
