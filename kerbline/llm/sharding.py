"""Uniform random shuffle into exactly sized shards, using a hypergeometric communication matrix.

Implements Gustedt, "Randomized permutations in a coarse grained parallel environment" (2003).
Rows are grouped into logical partitions, and the matrix specifies how many rows each partition
sends to each shard. Each partition is permuted and split according to its matrix row, the splits
are exchanged, and each shard is permuted again.

Partitions and permutations are derived from key hashes rather than physical row placement, so the
result is deterministic across task retries and clusters. The first permutation sorts only the keys
to find the split points; full rows are shuffled only once.
"""

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_distinct,
    explode,
    from_json,
    lead,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftright,
    xxhash64,
)

from kerbline.errors import InputError
from kerbline.llm.frames import quoted_col, pack_row
from kerbline.storage import materialize

MAX_SHARDS = 1 << 14
# Caps partitions x shards and buckets x shards, which bounds every broadcast in this module.
_MAX_MATRIX_CELLS = 1 << 20
_MIN_GROUPS = 512
_KEYS_PER_PARTITION = 1 << 22
_ROWS_PER_BUCKET = 1 << 15
_MAX_SHUFFLE_KEY = (1 << 63) - 1


def assign_shards(
    df: DataFrame, n_shards: int, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the row's contiguous zero-based index in its shard.

    Shard sizes differ by at most one, with larger shards first; if there are fewer rows than
    shards, the trailing shards are empty. Every row gets a unique slot, even with null or duplicate
    keys. In that case rows are assigned surrogate IDs and materialized first, so the order depends
    on the physical layout of the input.
    """
    if not 1 <= n_shards <= MAX_SHARDS:
        raise InputError(f"the number of shards must be between 1 and {MAX_SHARDS}")
    n_rows = df.count()
    n_partitions = min(
        max(_MIN_GROUPS, n_rows // _KEYS_PER_PARTITION), _MAX_MATRIX_CELLS // n_shards
    )
    n_buckets = -(
        -min(max(_MIN_GROUPS, n_rows // _ROWS_PER_BUCKET), _MAX_MATRIX_CELLS)
        // n_shards
    )

    def with_shuffle_key(row_id: Column) -> DataFrame:
        shuffle_key = xxhash64(lit(seed), row_id).alias("draw")
        partition = pmod(xxhash64(lit("partition"), "draw"), n_partitions).cast("int")
        return df.select(pack_row(df, "shard", "slot"), shuffle_key).withColumn(
            "partition", partition
        )

    keyed_df = with_shuffle_key(quoted_col(key))
    sizes = _count_distinct_shuffle_keys(keyed_df, n_partitions)
    if sum(sizes) < n_rows:
        keyed_df = materialize(with_shuffle_key(monotonically_increasing_id()))
        sizes = _count_distinct_shuffle_keys(keyed_df, n_partitions)
    matrix = sample_communication_matrix(sizes, n_shards, seed)
    return _with_slots(_with_shards(keyed_df, matrix), n_buckets).select(
        "row.*", "shard", "slot"
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write the output of :func:`assign_shards` to a new directory, partitioned by ``shard``."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def sample_communication_matrix(
    sizes: Sequence[int], n_shards: int, seed: int
) -> np.ndarray:
    """Sample the number of rows each partition sends to each shard under a uniform shuffle."""
    rng = np.random.default_rng(seed % (1 << 64))
    remaining = np.array(sizes, np.int64)
    matrix = np.zeros((len(remaining), n_shards), np.int64)
    for shard in range(n_shards):
        matrix[:, shard] = _sample_hypergeometric(
            rng, remaining, -(-remaining.sum() // (n_shards - shard))
        )
        remaining -= matrix[:, shard]
    return matrix


def _sample_hypergeometric(
    rng: np.random.Generator, population: np.ndarray, wanted: int
) -> np.ndarray:
    """Sample ``wanted`` items without replacement and return the count per category.

    NumPy's multivariate hypergeometric sampler is limited to a billion items. This one adds or
    removes items with equal probability until the sample has the requested size. All items are
    treated symmetrically, so the distribution is exact for any population size.
    """
    sampled = np.zeros_like(population)
    while deficit := wanted - sampled.sum():
        pool = population - sampled if deficit > 0 else sampled
        sampled = sampled + np.sign(deficit) * rng.binomial(
            pool, abs(deficit) / pool.sum()
        )
    return sampled


def _count_distinct_shuffle_keys(keyed_df: DataFrame, n_partitions: int) -> list[int]:
    counts = dict(keyed_df.groupBy("partition").agg(count_distinct("draw")).collect())
    return [counts.get(partition, 0) for partition in range(n_partitions)]


def _with_shards(keyed_df: DataFrame, matrix: np.ndarray) -> DataFrame:
    """Assign shards by splitting each partition into shuffle key ranges sized by the matrix."""
    matrix_col = from_json(lit(json.dumps(matrix.tolist())), "array<array<bigint>>")
    shard_window = Window.partitionBy("partition").orderBy("shard")
    splits_df = (
        keyed_df.sparkSession.range(1, numPartitions=1)
        .select(posexplode(matrix_col).alias("partition", "counts"))
        .select("partition", posexplode("counts").alias("shard", "sent"))
        .filter("sent > 0")
        .withColumn("rank", F.sum("sent").over(shard_window) - col("sent") + 1)
    )
    rank = (
        row_number().over(Window.partitionBy("partition").orderBy("draw")).cast("long")
    )
    ranked_df = keyed_df.select("partition", "draw", rank.alias("rank"))
    ranges_df = ranked_df.join(broadcast(splits_df), ["partition", "rank"]).select(
        "partition",
        "shard",
        col("draw").alias("low"),
        coalesce(lead("draw").over(shard_window) - 1, lit(_MAX_SHUFFLE_KEY)).alias(
            "high"
        ),
    )

    # Binned range join: each bin overlaps one or two key ranges, so a row matches in constant time.
    def to_bin(col_name: str) -> Column:
        return shiftright(col_name, 64 - matrix.shape[1].bit_length())

    bins = explode(sequence(to_bin("low"), to_bin("high")))
    return (
        keyed_df.withColumn("stripe", to_bin("draw"))
        .join(
            broadcast(materialize(ranges_df).withColumn("stripe", bins)),
            ["partition", "stripe"],
        )
        .filter(col("draw").between(col("low"), col("high")))
        .select("row", "shard", "draw")
    )


def _with_slots(sharded_df: DataFrame, n_buckets: int) -> DataFrame:
    """Assign slots by permuting each shard, bucketed so that no task holds an entire shard."""
    slot_key = xxhash64(lit("slot"), "draw")
    sharded_df = sharded_df.withColumns(
        {"draw": slot_key, "bucket": pmod(slot_key, n_buckets)}
    )
    running_total = F.sum("count").over(Window.partitionBy("shard").orderBy("bucket"))
    offsets_df = (
        sharded_df.groupBy("shard", "bucket")
        .count()
        .withColumn("start", running_total - col("count"))
    )
    rank = row_number().over(Window.partitionBy("shard", "bucket").orderBy("draw"))
    return sharded_df.join(broadcast(offsets_df), ["shard", "bucket"]).withColumn(
        "slot", col("start") + rank - 1
    )
