import uuid

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    expr,
    lit,
    spark_partition_id,
    xxhash64,
)

from kerbline.operators import balancing
from kerbline.operators.balancing import (
    skew_safe_join,
    pack_blocks,
    apply_by_block,
    ensure_min_partitions,
)
from kerbline.operators.skew import salted_join
from tests.support import assert_tables_equal, get_final_plan, collect_rows


def test_repartitions_only_inputs_with_too_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(0, 100, numPartitions=parallelism + 1)
    assert ensure_min_partitions(partitioned_df) is partitioned_df
    assert (
        ensure_min_partitions(
            spark.range(0, 100, numPartitions=1)
        ).rdd.getNumPartitions()
        == parallelism
    )


def test_skew_safe_join_splits_hot_key(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    skewed_df = spark.range(50_000).withColumn(
        "key", expr("if(id % 20 = 0, id % 1000, 0)")
    )
    joined_df = skew_safe_join(skewed_df, skewed_df.groupBy("key").count(), "key")
    assert "skew=true" in get_final_plan(joined_df)


@pytest.mark.parametrize("share", [25, 100])
def test_hot_block_work_is_split_across_calls_that_each_get_the_full_block(
    spark, share
):
    work_df = spark.range(1000).withColumn("block", expr("if(id < 990, 0, id % 2 + 1)"))
    blocks_df = spark.range(30).withColumn(
        "block", expr("array(0, 1, 7)[id % 3]").cast("long")
    )
    blocks_df = pack_blocks(blocks_df, ["block"])

    def count_input_rows(rows: pa.Table, block: pa.Table) -> pa.Table:
        return pa.table(
            {"block": rows["block"][:1], "work": [len(rows)], "seen": [len(block)]}
        )

    schema = "block bigint, work bigint, seen bigint"
    calls = collect_rows(
        apply_by_block(
            work_df,
            blocks_df,
            ["block"],
            count_input_rows,
            schema,
            together=["id"],
            rows_per_call=share,
        )
    )
    assert sum(n_rows for _, n_rows, _ in calls) == 1000
    assert max(n_rows for _, n_rows, _ in calls) < share + 5 * share**0.5
    assert {(block, block_size) for block, _, block_size in calls} == {
        (0, 10),
        (1, 10),
        (2, 0),
    }


def test_block_replication_does_not_grow_with_tenfold_input(spark):
    blocks_df = pack_blocks(spark.range(500).withColumn("block", lit(0)), ["block"])

    def count_replicas(n_rows: int) -> int:
        calls_df = apply_by_block(
            spark.range(n_rows).withColumn("block", lit(0)),
            blocks_df,
            ["block"],
            lambda rows, replica_id: pa.table({"copy": [replica_id]}),
            "copy string",
            together=["id"],
            rows_per_call=100,
            index=lambda block: uuid.uuid4().hex,
        )
        return calls_df.distinct().count()

    base_row_count = 1000 * spark.sparkContext.defaultParallelism
    assert 1 < count_replicas(base_row_count) == count_replicas(10 * base_row_count)


def test_no_null_arrays_are_sent_to_python_workers(spark, monkeypatch):
    def count_nulls(batches, *_):
        for batch in batches:
            null_count = sum(arrays.null_count for arrays in batch["_block"].flatten())
            yield pa.record_batch({"rows": [len(batch)], "nulls": [null_count]})

    monkeypatch.setattr(balancing, "_solve_in_turn", count_nulls)
    work_df = spark.range(100).withColumn("block", col("id") % 2)
    blocks_df = pack_blocks(
        spark.range(5).selectExpr("0L AS block", "id", "id / 2 AS x"), ["block"]
    )
    schema = "rows bigint, nulls bigint"
    counts_df = apply_by_block(
        work_df, blocks_df, ["block"], None, schema, together=["id"], rows_per_call=50
    )
    # 100 work rows, plus one row for the existing block and one for the missing block.
    assert collect_rows(counts_df.agg(F.sum("rows"), F.sum("nulls"))) == [(102, 0)]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_balances_hot_and_null_keys(
    spark, configure, unmerged_partitions, how
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    left_df = spark.range(90_000).withColumn("key", expr("array(0, null, id)[id % 3]"))
    right_df = spark.range(30_000).selectExpr("id % 29000 AS key", "id AS value")
    joined_df = salted_join(left_df, right_df, ["key"], ["id"], how)
    checksum_aggs = count("*"), bit_xor(xxhash64("key", "id", "value"))
    assert_tables_equal(
        joined_df.agg(*checksum_aggs),
        left_df.join(right_df, "key", how).agg(*checksum_aggs),
    )
    partition_sizes = [
        size
        for _, size in collect_rows(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert (
        len(partition_sizes) == 8
        and max(partition_sizes) < 2 * sum(partition_sizes) / 8
    )
