"""Quantile binning of numeric features, using the same split candidates as MLlib's trees."""

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, pmod, xxhash64

_MAX_FEATURE_VALUE = 1e300
_MIN_SAMPLE_ROWS = 10_000
_MIN_ROWS_PER_TASK = 30_000
_MAX_ROWS_PER_TASK = 1_000_000
_TARGET_TASKS = 256
# Up to this many partitions, Spark's bypass-merge shuffle writes rows directly to their files.
_MAX_UNBUFFERED_TASKS = 200


def compute_bin_edges(
    rows: DataFrame, count: int, features: Sequence[str], key: str, bins: int, seed: int
) -> dict[str, np.ndarray]:
    """Compute the edges of at most ``bins`` approximately equal-frequency bins per feature.

    Edges are estimated from a sample of about ``max(bins**2, 10_000)`` of the ``count`` rows.
    """
    if not features:
        return {}
    fraction = min(max(bins**2, _MIN_SAMPLE_ROWS) / count, 1.0)
    if fraction < 1:
        sample = _sample_rows(rows, count, features, key, fraction, seed)
    else:
        sample = _collect_features(rows, features)
    return {
        name: _edges_from_sample(sample[name].to_numpy(), fraction * count, bins)
        for name in features
    }


def _collect_features(rows: DataFrame, features: Sequence[str]) -> pa.Table:
    return rows.select(*(col(name).cast("double") for name in features)).toArrow()


def _sample_rows(
    rows: DataFrame,
    count: int,
    features: Sequence[str],
    key: str,
    fraction: float,
    seed: int,
) -> pa.Table:
    """Sample rows deterministically, regardless of file layout and cluster size.

    Samples by key, falling back to a hash of the features if a sampled key is null or duplicated.
    """
    spark = rows.sparkSession
    keys = _sample_keys(rows.select(key), count, fraction, seed).toArrow()
    if len(keys[key].drop_null().unique()) == len(keys):
        matched_df = rows.join(broadcast(spark.createDataFrame(keys)), key, "left_semi")
        if len(
            sample := _collect_features(matched_df.limit(len(keys) + 1), features)
        ) == len(keys):
            return sample
    digest = xxhash64(*features).alias("_digest")
    sampled_df = _sample_keys(rows.select(key, digest), count, fraction, seed)
    digests_df = broadcast(
        spark.createDataFrame(sampled_df.select("_digest").toArrow())
    )
    matched_df = rows.select(*features, digest).join(digests_df, "_digest", "left_semi")
    return _collect_features(
        matched_df.dropDuplicates(["_digest"]).join(digests_df, "_digest"), features
    )


def _sample_keys(
    keys_df: DataFrame, count: int, fraction: float, seed: int
) -> DataFrame:
    """Sample keys after a deterministic repartition and sort, since Spark samples per partition.

    Large partition counts are split across two shuffles so tasks need not buffer all their input.
    """
    spark = keys_df.sparkSession
    key = keys_df.columns[0]
    max_tasks = math.ceil(count / _MIN_ROWS_PER_TASK)
    min_tasks = math.ceil(count / _MAX_ROWS_PER_TASK)
    num_tasks = max(min(_TARGET_TASKS, max_tasks), min_tasks)
    if num_tasks <= _MAX_UNBUFFERED_TASKS:
        partitioned_dfs = [keys_df.repartition(num_tasks, key)]
    else:
        partition_id = pmod(F.hash(key), num_tasks)
        half = num_tasks // 2
        partitioned_dfs = [
            keys_df.filter(partition_id.between(start, end - 1)).repartitionById(
                end - start, partition_id - start
            )
            for start, end in ((0, half), (half, num_tasks))
        ]
    sorted_rdds = (
        df.sortWithinPartitions(*keys_df.columns)._jdf.javaRDD()
        for df in partitioned_dfs
    )
    combined_rdd = reduce(lambda acc, rdd: acc.union(rdd), sorted_rdds)
    # Use the same sampler and seed as MLlib, which DataFrame.sample does not expose.
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sampled_rdd = combined_rdd.sample(False, fraction, sample_seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, keys_df._jdf.schema()), spark
    )


def _edges_from_sample(
    sample: np.ndarray, expected_rows: float, bins: int
) -> np.ndarray:
    """Pick edges among midpoints of sampled values, inferring the zero count from ``expected_rows``."""
    nonzero = sample[sample != 0].clip(-_MAX_FEATURE_VALUE, _MAX_FEATURE_VALUE)
    values, counts = np.unique(nonzero, return_counts=True)
    if (zero_count := expected_rows - len(nonzero)) > 0.5:
        zero_idx = values.searchsorted(0.0)
        values = np.insert(values, zero_idx, 0.0)
        counts = np.insert(counts.astype(float), zero_idx, zero_count)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < bins:
        return midpoints
    cum_counts, edges = counts.cumsum().tolist(), []
    target = stride = expected_rows / bins
    for midpoint, cum_count, next_cum_count in zip(
        midpoints, cum_counts[:-1], cum_counts[1:], strict=True
    ):
        if abs(cum_count - target) < abs(next_cum_count - target):
            edges.append(midpoint)
            target += stride
    return np.array(edges)
