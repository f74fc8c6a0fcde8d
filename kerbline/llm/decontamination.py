"""Detect exact and approximate benchmark matches in documents using the q-gram lemma.

A passage of m characters keeps at least m - q + 1 - kq of its q-grams under k edits, and these lie
on at most k + 1 adjacent diagonals of the alignment matrix (Jokinen and Ukkonen, 1991; Rasmussen,
Stoye and Myers, 2006). Shared q-grams are therefore counted in overlapping diagonal bands, and only
bands that reach this lower bound are aligned. No match within the edit budget is missed.

The benchmark is indexed in blocks of bounded size, and the documents are scanned once per block
without being shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from kerbline.errors import InputError
from kerbline.llm.arrays import (
    counts_to_offsets,
    expand_ranges,
    offsets_to_segment_ids,
    slice_by_weight,
    hash_buckets,
    rolling_hashes,
)
from kerbline.llm.frames import quoted_col, pack_row, iter_row_blocks, sanitize_text
from kerbline.llm.text import NormalizedTexts, normalize_texts, is_letter_or_mark
from kerbline.storage import materialize

_BLOCK_BYTES = 1 << 18
_HITS_PER_BATCH = 1 << 19
_REGIONS_PER_BATCH = 1 << 13
_COUNTER_BITS = 19


@dataclass(frozen=True)
class ContaminationConfig:
    """Matching thresholds. Lengths are in characters, ignoring case, punctuation and whitespace.

    Each benchmark item is split into passages of ``passage_chars``, one every ``stride`` characters
    plus one at the end; a shorter item is a single passage. A document is contaminated if it
    contains a passage with at most ``edit_percent`` edits per 100 characters. Items shorter than
    ``min_chars`` are skipped because they would match by chance. ``gram``, the q-gram length, only
    tunes the filter and does not affect the results. The default passage is about thirteen words.
    """

    passage_chars: int = 75
    stride: int = 10
    edit_percent: int = 10
    min_chars: int = 32
    gram: int = 8

    def __post_init__(self) -> None:
        lengths = np.arange(self.min_chars, self.passage_chars + 1)
        if not len(lengths) or min(self.stride, self.gram) < 1 or self.edit_percent < 0:
            raise InputError(f"not a usable rule: {self}")
        if self.surviving_grams(lengths).min() < 1:
            raise InputError(
                "so many edits can destroy every gram of a passage: shorten the gram"
            )

    def edit_budget(self, lengths: np.ndarray | int) -> np.ndarray | int:
        """Return the maximum edit distance allowed for passages of the given lengths."""
        return lengths * self.edit_percent // 100

    def surviving_grams(self, lengths: np.ndarray) -> np.ndarray:
        """Return the minimum number of q-grams a match shares with passages of these lengths."""
        return lengths - self.gram + 1 - self.gram * self.edit_budget(lengths)


def find_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
    index_chars: int = 1 << 21,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the document spans that match an item in ``benchmark`` (``item_id``, ``text``).

    The output columns are ``doc_id``, ``item_id``, ``start`` and ``end`` (zero-based code point
    offsets, end exclusive) and ``edits``, the minimum edit distance of any passage in the span.
    Overlapping matches of the same item are merged into one span. Null and empty texts on either
    side never match. IDs are passed through unchanged, and duplicate documents are reported once
    per occurrence. Each index holds up to ``index_chars`` characters plus at most one more item.
    """
    texts = docs.select(
        quoted_col(id_col).alias("doc_id"), sanitize_text(text_col).alias("text")
    )
    items = benchmark.select("item_id", sanitize_text("text").alias("text")).distinct()
    span_schema = StructType.fromDDL("start long, end long, edits long")
    schema = StructType([texts.schema["doc_id"], items.schema["item_id"], *span_schema])
    span_dfs = [
        materialize(
            texts.mapInArrow(
                partial(_scan_batches, ids, _PassageIndex(block, config)), schema
            )
        )
        for ids, block in _iter_item_blocks(items, index_chars)
    ]
    return reduce(DataFrame.union, span_dfs)


def drop_contaminated(
    docs: DataFrame, spans: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Drop the documents that have a contaminated span.

    Rows with the same ID, including a null ID, are kept or dropped together.
    """
    contaminated_ids = materialize(
        spans.select(col("doc_id").alias("leaking")).distinct()
    )
    packed = docs.select(pack_row(docs), quoted_col(id_col).alias("id"))
    return packed.join(
        contaminated_ids, col("id").eqNullSafe(col("leaking")), "left_anti"
    ).select("row.*")


def _iter_item_blocks(
    items: DataFrame, index_chars: int
) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Yield item IDs and texts in blocks. Always yields at least one block, which may be empty."""
    id_type = items.limit(0).toArrow().schema.field("item_id").type
    ids, texts, n_chars = [], [], 0
    for item_id, text in items.toLocalIterator():
        if n_chars >= index_chars:
            yield pa.array(ids, id_type), pa.array(texts, pa.string())
            ids, texts, n_chars = [], [], 0
        ids.append(item_id)
        texts.append(text)
        n_chars += len(text) + 1
    yield pa.array(ids, id_type), pa.array(texts, pa.string())


def _normalize_for_matching(texts: pa.Array) -> NormalizedTexts:
    return normalize_texts(
        texts, lambda char: char.isalnum() or is_letter_or_mark(char)
    )


class _PassageIndex:
    """A q-gram index over the passages of a block of benchmark items."""

    def __init__(self, texts: pa.Array, config: ContaminationConfig) -> None:
        self.rule = config
        self.points, self.item_bounds, _, _ = _normalize_for_matching(texts)
        self.item_at = offsets_to_segment_ids(self.item_bounds).astype(np.int32)
        # Bands are two cells wide, so any alignment within the edit budget fits in a single band.
        self.cell = config.edit_budget(config.passage_chars) + 1
        passages = []
        for item_start, item_end in zip(
            self.item_bounds[:-1], self.item_bounds[1:] - 1, strict=True
        ):
            length = min(item_end - item_start, config.passage_chars)
            if length >= config.min_chars:
                starts = [
                    *range(item_start, item_end - length, config.stride),
                    item_end - length,
                ]
                passages += [(start, length) for start in starts]
        self.starts, self.lengths = np.array(passages, np.int64).reshape(-1, 2).T
        self.needed = np.full(len(texts), np.iinfo(np.int64).max)
        self.needed[self.item_at[self.starts]] = config.surviving_grams(self.lengths)

        self.grams = rolling_hashes(self.points, config.gram)
        self.bits = len(self.grams).bit_length() + 2
        buckets = hash_buckets(self.grams, self.bits)
        self.by_slot = np.argsort(buckets).astype(np.int32)
        self.slot_sizes = np.bincount(buckets, minlength=1 << self.bits).astype(
            np.int32
        )
        self.slot_starts = counts_to_offsets(self.slot_sizes).astype(np.int32)

    def matches(self, texts: NormalizedTexts) -> Iterator[np.ndarray]:
        """Yield arrays of (text, item, start, end, edits) rows, which may contain duplicates."""
        grams = rolling_hashes(texts.points, self.rule.gram)
        buckets = hash_buckets(grams, self.bits)
        n_hits = self.slot_sizes[buckets]
        overlap = self.rule.passage_chars + self.cell
        for chunk in slice_by_weight(n_hits, _HITS_PER_BATCH):
            text_pos = chunk.start + np.flatnonzero(
                n_hits[chunk.start : chunk.stop + overlap]
            )
            bucket_starts = self.slot_starts[buckets[text_pos]]
            hit_idx, entry_idx = expand_ranges(
                bucket_starts, bucket_starts + n_hits[text_pos]
            )
            text_pos = text_pos[hit_idx]
            index_pos = self.by_slot[entry_idx]
            is_shared = grams[text_pos] == self.grams[index_pos]
            regions = self._regions(texts, text_pos[is_shared], index_pos[is_shared])
            for start in range(0, len(regions), _REGIONS_PER_BATCH):
                yield self._align(texts, *regions[start : start + _REGIONS_PER_BATCH].T)

    def _regions(
        self, texts: NormalizedTexts, text_pos: np.ndarray, index_pos: np.ndarray
    ) -> np.ndarray:
        """Return the (text, passage, band) regions with enough shared q-grams to hold a match."""
        item_idx = self.item_at[index_pos]
        cell = (text_pos - index_pos + self.item_bounds[item_idx]) // self.cell
        # Prefilter most hits using hashed per-item counters, which can only overestimate.
        mask = (1 << _COUNTER_BITS) - 1
        counter_idx = (
            hash_buckets(item_idx.astype(np.uint64), _COUNTER_BITS) + cell
        ) & mask
        counts = np.bincount(counter_idx, minlength=mask + 1)
        adjacent_counts = np.maximum(
            counts[counter_idx - 1], counts[(counter_idx + 1) & mask]
        )
        candidate_hits = np.flatnonzero(
            counts[counter_idx] + adjacent_counts >= self.needed[item_idx]
        )

        last_gram_pos = self.starts + self.lengths - self.rule.gram
        hit_idx, passage_idx = expand_ranges(
            np.searchsorted(last_gram_pos, index_pos[candidate_hits]),
            np.searchsorted(self.starts, index_pos[candidate_hits], "right"),
        )
        hit_idx = candidate_hits[hit_idx]
        text_idx = np.searchsorted(texts.bounds, text_pos[hit_idx], "right") - 1
        hits = {"text": text_idx, "passage": passage_idx, "source": index_pos[hit_idx]}
        band_hits = pa.concat_tables(
            pa.table(hits | {"band": cell[hit_idx] - shift}) for shift in (0, 1)
        )
        keys = ["text", "passage", "band"]
        band_counts = band_hits.group_by(keys, use_threads=False).aggregate(
            [("source", "count_distinct")]
        )
        regions = np.column_stack([band_counts[key].to_numpy() for key in keys])
        min_grams = self.rule.surviving_grams(self.lengths[regions[:, 1]])
        return regions[band_counts["source_count_distinct"].to_numpy() >= min_grams]

    def _align(
        self,
        texts: NormalizedTexts,
        text_idx: np.ndarray,
        passage_idx: np.ndarray,
        band: np.ndarray,
    ) -> np.ndarray:
        """Return the best banded alignment of each passage, if it is within the edit budget.

        The dynamic program is vectorized across regions and advances one passage character per
        step. Each cost is encoded as ``edits * band width + starting diagonal``.
        """
        width = 2 * self.cell
        max_length = self.rule.passage_chars
        start = self.starts[passage_idx]
        length = self.lengths[passage_idx]
        item_idx = self.item_at[start]
        band_start = band * self.cell + start - self.item_bounds[item_idx]
        text_start = texts.bounds[text_idx]
        text_end = texts.bounds[text_idx + 1] - 1
        pos = band_start + np.arange(max_length + width)[:, None]
        text_points = np.where(
            (pos >= text_start) & (pos < text_end),
            texts.points.take(pos, mode="clip"),
            0,
        )
        passage_points = self.points.take(
            start + np.arange(max_length)[:, None], mode="clip"
        )
        diagonals = np.arange(width, dtype=np.int32)[:, None]
        costs = diagonals.repeat(len(text_idx), axis=1)
        insertion_costs = diagonals * width
        for row in range(length.max()):
            next_costs = costs + np.int32(width) * (
                text_points[row : row + width] != passage_points[row]
            )
            next_costs[:-1] = np.minimum(next_costs[:-1], costs[1:] + width)
            next_costs = (
                np.minimum.accumulate(next_costs - insertion_costs) + insertion_costs
            )
            costs = np.where(row < length, next_costs, costs)
        edits, start_diagonal = np.divmod(costs.min(axis=0), width)
        ends = np.minimum(band_start + length + costs.argmin(axis=0), text_end)
        alignments = np.column_stack(
            [
                text_idx,
                item_idx,
                np.maximum(band_start + start_diagonal, text_start),
                ends,
                edits,
            ]
        )
        return alignments[edits <= self.rule.edit_budget(length)]


def _scan_batches(
    item_ids: pa.Array, index: _PassageIndex, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_row_blocks(batches, _BLOCK_BYTES):
        texts = _normalize_for_matching(block["text"])
        spans = _merge_overlapping_matches(
            [match for matches in index.matches(texts) for match in matches.tolist()]
        )
        if spans:
            text_idx, item_idx, start, end, edits = np.array(spans).T
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(text_idx),
                    "item_id": item_ids.take(item_idx),
                    "start": texts.offsets(start, text_idx),
                    "end": texts.offsets(end - 1, text_idx) + 1,
                    "edits": edits,
                }
            )


def _merge_overlapping_matches(matches: list[list[int]]) -> list[list[int]]:
    """Merge overlapping matches of the same item and text, keeping the minimum edit distance."""
    spans: list[list[int]] = []
    for text_idx, item_idx, start, end, edits in sorted(matches):
        if spans and spans[-1][:2] == [text_idx, item_idx] and start < spans[-1][3]:
            spans[-1][3:] = max(end, spans[-1][3]), min(edits, spans[-1][4])
        else:
            spans.append([text_idx, item_idx, start, end, edits])
    return spans
