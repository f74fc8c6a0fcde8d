"""Document fingerprinting with the winnowing algorithm (Schleimer, Wilkerson and Aiken, 2003)."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    coalesce,
    lit,
    size,
    try_divide,
)

from kerbline.errors import InputError
from kerbline.llm.arrays import (
    counts_to_offsets,
    mix_hashes,
    is_run_start,
    to_list_array,
    rolling_hashes,
)
from kerbline.llm.frames import pack_row, apply_text_udf
from kerbline.llm.text import normalize_texts

GRAM, WINDOW = 16, 17
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def with_fingerprints(
    docs: DataFrame, gram: int = GRAM, window: int = WINDOW, text_col: str = "text"
) -> DataFrame:
    """Add the ``hashes`` and ``positions`` columns produced by :func:`compute_fingerprint`."""
    fingerprint = compute_fingerprint(text_col, gram, window).alias("found")
    return docs.select(pack_row(docs, "hashes", "positions"), fingerprint).select(
        "row.*", "found.*"
    )


def compute_fingerprint(
    text_col: str, gram: int = GRAM, window: int = WINDOW
) -> Column:
    """Return the full text's fingerprint as a struct of ``hashes`` and ``positions`` arrays.

    Selects the minimum of every ``window`` consecutive hashes of ``gram``-character n-grams, taking
    the rightmost on ties. Two texts with a common substring of ``gram + window - 1`` characters
    therefore share a hash, and its positions (code point offsets in the original texts) locate the
    match. Case and the type and amount of whitespace are ignored.

    Shorter texts get a single hash; null, empty and blank texts get none. The result depends only
    on the text, so duplicate rows get identical fingerprints.
    """
    if min(gram, window) < 1:
        raise InputError("gram and window must be at least 1")

    def fingerprint_batch(texts: pa.Array) -> list[pa.Array]:
        normalized = normalize_texts(texts, lambda char: not char.isspace())
        hashes, positions = [], []
        for text_id, (start, end) in enumerate(pairwise(normalized.bounds.tolist())):
            ngram_hashes = mix_hashes(
                rolling_hashes(normalized.points[start:end], min(gram, end - start))
            )
            selected_idx = winnow(ngram_hashes, window)
            hashes.append(ngram_hashes[selected_idx].view(np.int64))
            positions.append(
                normalized.offsets(start + selected_idx, text_id).astype(np.int32)
            )
        offsets = counts_to_offsets([len(text_hashes) for text_hashes in hashes])
        return [
            to_list_array(np.concatenate(values), offsets)
            for values in (hashes, positions)
        ]

    return apply_text_udf(
        text_col, "hashes array<bigint>, positions array<int>", fingerprint_batch
    )


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the sorted indices of each window's rightmost minimum, comparing the high 32 bits.

    The low 32 bits are replaced with the inverted index, so a single minimum also breaks ties.
    """
    keys = (hashes | _LOW_32_BITS_MASK) - np.arange(len(hashes), dtype=np.uint64)
    span, window = 1, min(window, len(hashes))
    while span < window:
        step = min(span, window - span)
        keys = np.minimum(keys[:-step], keys[step:])
        span += step
    return (~keys[is_run_start(keys)] & _LOW_32_BITS_MASK).view(np.int64)


def fingerprint_similarity(
    left_hashes: Column | str, right_hashes: Column | str
) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    intersection_size = size(array_intersect(left_hashes, right_hashes))
    return coalesce(
        try_divide(intersection_size, size(array_union(left_hashes, right_hashes))),
        lit(1.0),
    )
