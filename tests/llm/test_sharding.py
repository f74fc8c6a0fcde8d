import re
from collections import defaultdict

import numpy as np
import pytest

from kerbline.errors import InputError
from kerbline.llm.sharding import (
    assign_shards,
    sample_communication_matrix,
    write_shards,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_df,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_final_plan, collect_rows


def slots_by_shard(sharded_df):
    slots = defaultdict(list)
    for shard, slot in sorted(collect_rows(sharded_df.select("shard", "slot"))):
        slots[shard].append(slot)
    return slots


@pytest.mark.parametrize("sizes", [[0, 0], [1], [7, 0, 93, 2], [3 * 10**10, 10**9, 5]])
def test_communication_matrix_assigns_all_rows_and_balances_shards(sizes):
    matrix = sample_communication_matrix(sizes, 40, seed=1)
    assert matrix.min() >= 0 and matrix.sum(axis=1).tolist() == sizes
    assert np.ptp(matrix.sum(axis=0)) <= 1


def test_communication_matrix_entry_is_hypergeometric():
    samples = [
        sample_communication_matrix([3, 3], 2, seed)[0, 0] for seed in range(4000)
    ]
    assert np.bincount(samples) / 4000 == pytest.approx(
        np.array([1, 9, 9, 1]) / 20, abs=0.025
    )


def test_shuffle_is_exact_uniform_and_independent_of_partitioning(spark):
    df = spark.range(0, 20_003, numPartitions=3).toDF("doc_id")
    sharded_df = assign_shards(df, 4)
    assert slots_by_shard(sharded_df) == {
        n: list(range(5000 + (n < 3))) for n in range(4)
    }
    correlations = np.corrcoef(np.array(collect_rows(sharded_df)).T)
    assert np.abs(correlations - np.eye(3)).max() < 0.03
    assert_rows_equal(assign_shards(df.repartition(7), 4), collect_rows(sharded_df))
    assert not re.search(
        "Python|Arrow|Pandas|SinglePartition|ExistingRDD", get_final_plan(sharded_df)
    )


def test_duplicate_and_null_keys_get_unique_slots_and_are_written(spark, tmp_path):
    records = [
        *[(1, "same")] * 20,
        (None, None),
        (None, ""),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    df = with_conflicting_columns(
        make_df(spark, "doc_id long, text string", records), "Shard", "draw"
    )
    written_df = write_shards(assign_shards(df, 40), str(tmp_path / "shards"))
    assert slots_by_shard(written_df) == {shard: [0] for shard in range(len(records))}
    assert_rows_equal(
        written_df.select("doc_id", "text", "draw"), ((*row, "mine") for row in records)
    )
    assert len(list((tmp_path / "shards").glob("shard=*"))) == len(records)


def test_accepts_empty_input_but_rejects_zero_shards(spark):
    assert_rows_equal(assign_shards(make_documents_df(spark, []), 3), [])
    with pytest.raises(InputError, match="number of shards"):
        assign_shards(make_documents_df(spark, []), 0)
