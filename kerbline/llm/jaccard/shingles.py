"""Convert texts to sets of hashed word shingles and define the Jaccard similarity threshold."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from kerbline.errors import InputError
from kerbline.llm.arrays import (
    counts_to_offsets,
    sorted_distinct,
    to_list_array,
    rolling_hashes,
)
from kerbline.llm.frames import iter_row_blocks, with_text_udf_columns
from kerbline.llm.text import split_words

# Similar sets must co-occur in this many posting lists, which prunes nearly all chance matches.
MIN_PREFIX_MATCHES = 3
_COUNTER_BITS = 20
_REST_BITS = 64 - _COUNTER_BITS
_COUNTER_SLICES = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """The shingle width in ``words`` and the minimum Jaccard similarity in ``percent``."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 1 <= self.percent <= 100:
            raise InputError(f"not a usable similarity: {self}")

    def overlap_needed(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap for sets of the given sizes to meet the threshold."""
        return -(-self.percent * (size + other_size) // (100 + self.percent))

    @property
    def suffix_share(self) -> float:
        """The fraction of a set that is not indexed. The prefix is 25% longer than the minimum."""
        return max(5 * self.percent - 100, 0) / 400

    def suffix_size(self, size: np.ndarray) -> np.ndarray:
        """Return the number of shingles after the prefix, which bounds the unindexed overlap."""
        return np.maximum(
            np.floor(self.suffix_share * size).astype(np.int64) - MIN_PREFIX_MATCHES, 0
        )


def shingle_hashes(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the 64-bit shingle hashes of each text, including duplicates.

    A text with fewer than ``width`` words is treated as a single shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    window_hashes = rolling_hashes(word_hashes, width)
    return [
        (
            window_hashes[start : end - width + 1]
            if end - start >= width
            else rolling_hashes(word_hashes[start:end], end - start)
        )
        for start, end in pairwise(words.bounds.tolist())
    ]


def shingle_sets(texts: pa.Array, width: int) -> pa.ListArray:
    """Return the distinct :func:`shingle_hashes` of each text."""
    return _to_arrow_column(
        [sorted_distinct(hashes) for hashes in shingle_hashes(texts, width)]
    )


def with_prefixes(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Replace ``text`` with its set's ``size``, ``digest`` and ``prefix`` (the rarest shingles)."""
    ranks = _compute_frequency_ranks(texts, similarity.words)

    def sort_by_frequency(hashes: np.ndarray) -> np.ndarray:
        """Deduplicate hashes and sort them from rarest to most frequent.

        Replacing a hash's counter bits with that counter's rank is a one-to-one mapping.
        """
        rank = ranks[hashes >> _REST_BITS].astype(np.uint64)
        return sorted_distinct(rank << _REST_BITS | hashes & ((1 << _REST_BITS) - 1))

    def summarize(block: pa.Array) -> list:
        sets = list(map(sort_by_frequency, shingle_hashes(block, similarity.words)))
        sizes = np.array([len(shingles) for shingles in sets])
        prefix_lengths = sizes - similarity.suffix_size(sizes)
        prefixes = [
            shingles[:length]
            for shingles, length in zip(sets, prefix_lengths, strict=True)
        ]
        return [
            sizes,
            list(map(xxhash.xxh3_128_digest, sets)),
            _to_arrow_column(prefixes),
        ]

    result_ddl = "size long, digest binary, prefix array<bigint>"
    return with_text_udf_columns(texts, "text", result_ddl, summarize).drop("text")


def _to_arrow_column(arrays: list[np.ndarray]) -> pa.Array:
    return to_list_array(
        np.concatenate(arrays).view(np.int64), counts_to_offsets(list(map(len, arrays)))
    )


def _compute_frequency_ranks(texts: DataFrame, width: int) -> np.ndarray:
    """Count shingles in a fixed-size counter table and rank the counters by ascending count.

    Any ordering produces the same links; this one keeps common passages out of the prefixes.
    """
    schema = "slice long, counts array<bigint>"
    partial_counts = texts.select("text").mapInArrow(
        partial(_count_shingles, width), schema
    )
    totals = (
        partial_counts.repartition("slice")
        .mapInArrow(_sum_counter_slices, schema)
        .toArrow()
    )
    counts = np.zeros(1 << _COUNTER_BITS, np.int64).reshape(_COUNTER_SLICES, -1)
    for slice_idx, slice_counts in zip(
        totals["slice"].to_pylist(), totals["counts"], strict=True
    ):
        counts[slice_idx] = slice_counts.values
    return np.argsort(np.argsort(counts.ravel(), kind="stable")).astype(np.uint32)


def _count_shingles(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << _COUNTER_BITS, np.int64)
    for block in iter_row_blocks(batches):
        counter_idx = np.concatenate(shingle_hashes(block["text"], width)) >> _REST_BITS
        np.add.at(counts, counter_idx.view(np.int64), 1)
    if counts.any():
        yield _slices_to_batch(dict(enumerate(counts.reshape(_COUNTER_SLICES, -1))))


def _sum_counter_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(int)
    for batch in batches:
        for slice_idx, slice_counts in zip(
            batch["slice"].to_pylist(), batch["counts"], strict=True
        ):
            totals[slice_idx] = totals[slice_idx] + slice_counts.values.to_numpy()
    if totals:
        yield _slices_to_batch(totals)


def _slices_to_batch(slices: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch(
        {"slice": list(slices), "counts": _to_arrow_column(list(slices.values()))}
    )
