"""Generate candidate pairs of set families using prefix, length and positional filtering.

Two sets that require an overlap of n shingles share at least n - s within their prefixes, where s
is the suffix size of the larger set. An index entry's position is stored as ``rest``: the number of
shingles from that entry to the end of its prefix. At the first shingles the two prefixes share,
both ``rest`` values must still be large enough to reach that overlap.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    signum,
    struct,
    when,
    xxhash64,
)

from kerbline.llm.arrays import expand_ranges, slice_by_weight, is_run_start
from kerbline.llm.jaccard.shingles import MIN_PREFIX_MATCHES, SimilarityConfig
from kerbline.operators.skew import count_per_key, salted_join
from kerbline.storage import materialize

POSTINGS_PER_PART = 2048
_PAIRS_PER_BATCH = 1 << 19


def build_prefix_index(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build an inverted index of the prefix tokens that can be a similar pair's first matches.

    The output columns are ``token``, ``id``, ``size``, ``rest`` and ``family``.

    Prefixes are reordered by exact posting list length, so most entries of the longest lists are
    pruned. A set's family is the most common minimum ID across its posting lists, provided it occurs
    often enough for a link, and otherwise the set's own ID. Families only batch the work: any other
    assignment would produce the same links.
    """
    entries = sets.select("id", "size", explode("prefix").alias("token"))
    token_stats = count_per_key(entries, ["token"], F.min("id").alias("lowest"))
    token_stats = materialize(token_stats.filter("n_rows > 1"))
    shared_entries = salted_join(
        entries, token_stats, ["token"], ["id"], counts=token_stats
    )
    id_window = Window.partitionBy("id")
    min_overlap = floor(
        (similarity.percent / 100 - similarity.suffix_share) * col("size")
    )
    sort_key = struct("votes", bitwise_not("lowest"))
    best_family = max_by("lowest", when(col("votes") > min_overlap, sort_key)).over(
        id_window
    )
    return (
        shared_entries.withColumn(
            "rest", row_number().over(id_window.orderBy(desc("n_rows"), "token"))
        )
        .withColumn("votes", count("*").over(Window.partitionBy("id", "lowest")))
        .select(
            "token", "id", "size", "rest", coalesce(best_family, "id").alias("family")
        )
        .filter(col("rest") + MIN_PREFIX_MATCHES > min_overlap)
    )


def find_candidate_families(
    entries: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return candidate pairs of distinct families as ``home`` (the larger one) and ``family``.

    Sets with the same family and size are collapsed into one posting, so near-duplicates do not
    inflate a posting list. Lists that are still long are partitioned, and each pair of partitions
    is probed independently.
    """
    postings = entries.groupBy("token", "family", "size").agg(
        F.max("rest").cast("long").alias("rest"), count("*").alias("n_sets")
    )
    has_multiple_families = (F.min("family") < F.max("family")).alias("is_mixed")
    token_stats = materialize(
        count_per_key(postings, ["token"], has_multiple_families).filter("is_mixed")
    )
    n_parts = ceil(col("n_rows") / POSTINGS_PER_PART)
    part = pmod(xxhash64("family", "size"), n_parts)
    other_part = col("other")
    prefix_matches = (
        salted_join(
            postings, token_stats, ["token"], ["family", "size"], counts=token_stats
        )
        .withColumn("other", explode(sequence(lit(0), n_parts - 1)))
        .withColumn(
            "list",
            xxhash64("token", least(part, other_part), greatest(part, other_part)),
        )
        .withColumn("side", signum(part - other_part).cast("byte"))
        .select("list", "side", "family", "size", "rest", "n_sets")
        .repartition("list")
        .sortWithinPartitions("list", "size", desc("rest"))
        .mapInArrow(
            partial(_probe_posting_lists, similarity),
            "low long, high long, needed long, lead long",
        )
    )
    larger_family = when(col("lead") >= 0, col("low")).otherwise(col("high"))
    smaller_family = when(col("lead") >= 0, col("high")).otherwise(col("low"))
    aggs = F.min("needed").alias("needed"), F.sum("lead").alias("lead")
    return (
        count_per_key(prefix_matches, ["low", "high"], *aggs)
        .filter("n_rows >= needed")
        .select(larger_family.alias("home"), smaller_family.alias("family"))
    )


def _probe_posting_lists(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for postings in _rebatch_posting_lists(batches):
        list_keys, side, family, size, remaining, n_sets = (
            values.to_numpy() for values in postings.columns
        )
        for probe, entry, min_overlap in iter_candidate_pairs(
            list_keys, size, remaining, similarity
        ):
            is_candidate = (side[probe] == -side[entry]) & (
                family[probe] != family[entry]
            )
            probe = probe[is_candidate]
            entry = entry[is_candidate]
            low, high = np.where(
                family[probe] < family[entry], (probe, entry), (entry, probe)
            )
            yield pa.record_batch(
                {
                    "low": family[low],
                    "high": family[high],
                    "needed": np.minimum(min_overlap[is_candidate], MIN_PREFIX_MATCHES),
                    "lead": n_sets[low] - n_sets[high],
                }
            )


def _rebatch_posting_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch a stream of sorted postings so that no posting list spans two batches."""
    pending = []
    for batch in batches:
        postings = pa.Table.from_batches([*pending, batch])
        list_keys = postings["list"].to_numpy()
        last_list_start = np.searchsorted(list_keys, list_keys[-1])
        yield postings[:last_list_start]
        pending = postings[last_list_start:].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def iter_candidate_pairs(
    list_keys: np.ndarray,
    size: np.ndarray,
    remaining: np.ndarray,
    similarity: SimilarityConfig,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield posting pairs that pass the length and positional filters, with their required overlap.

    Postings must be sorted by list, size and descending ``remaining`` (the ``rest`` column). Those
    of equal size within a list form a block. A probe scans only the blocks whose size is compatible
    with its own position. All postings in a block require the same overlap, so once one fails the
    positional filter, the remainder of the block is skipped.
    """
    percent = similarity.percent
    suffix_size = similarity.suffix_size(size)
    list_base = np.cumsum(is_run_start(list_keys)) << 32
    is_block_start = is_run_start(list_base + size)
    block_keys = (list_base + size)[is_block_start]
    block_offsets = np.append(np.flatnonzero(is_block_start), len(size))
    position_keys = ((np.cumsum(is_block_start) - 1) << 32) - remaining

    min_size = -(-percent * size // 100)
    max_size = (remaining + MIN_PREFIX_MATCHES - 1 + suffix_size) * (
        100 + percent
    ) // percent - size
    start_block = np.searchsorted(block_keys, list_base + min_size)
    end_block = np.searchsorted(
        block_keys, list_base + np.clip(max_size, min_size - 1, size), "right"
    )
    for chunk in slice_by_weight(
        block_offsets[end_block] - block_offsets[start_block], _PAIRS_PER_BATCH
    ):
        probe, block = expand_ranges(start_block[chunk], end_block[chunk])
        probe += chunk.start
        min_overlap = (
            similarity.overlap_needed(size[probe], size[block_offsets[block]])
            - suffix_size[probe]
        )
        cutoff = np.searchsorted(
            position_keys, (block << 32) - (min_overlap - MIN_PREFIX_MATCHES)
        )
        range_idx, entry = expand_ranges(
            block_offsets[block], np.minimum(cutoff, probe)
        )
        yield probe[range_idx], entry, min_overlap[range_idx]
