"""Regression trees fitted from histograms that Spark aggregates over all binned rows."""

from collections import Counter, deque
from collections.abc import Callable, Sequence
from functools import partial
from itertools import chain

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from kerbline.learning import blocks
from kerbline.learning.blocks import Split, TreeUpdate
from kerbline.learning.preview import LookaheadHistogram
from kerbline.learning.splitting import Node, SplitFinder
from kerbline.learning.tally import HistogramCache
from kerbline.storage import remove_temp_folder

_TREES_PER_UPDATE = 6
# Above this many tasks, or leaves across all tasks, use treeReduce to merge results on executors.
_MAX_DIRECT_RESULTS = 128
_MAX_DIRECT_LEAVES = 1536
_LOOKAHEAD_FEATURES = 3
_TREE_HISTORY_SIZE = 20
# Building a lookahead costs a few passes, so rebuild it only after enough trees and cache misses.
_TREES_PER_LOOKAHEAD = 10
_MISSES_PER_LOOKAHEAD = 5
# Recompute the squared error if its relative drop is outside these bounds, to limit rounding error.
_LEAST_FALL, _MOST_FALL = 1e-9, 0.5


class Errors:
    """The binned rows and residuals of one training run, cached on the executors.

    Residuals are quantized to integer multiples of ``unit``. Their sums are exact, so the trees do
    not depend on the partitioning or on which pass computed a histogram. Feature ``i`` has
    ``sizes[i]`` bins, which are unordered if ``i`` is in ``categorical``.
    """

    def __init__(
        self,
        packed_df: DataFrame,
        sizes: Sequence[int],
        categorical: Sequence[int],
        unit: float,
    ):
        self._spark = packed_df.sparkSession
        self._splitter = SplitFinder(sizes, categorical, unit)
        unpacked_rdd = packed_df.rdd.mapPartitions(partial(blocks.unpack, sizes=sizes))
        self._blocks = _persist_blocks(
            unpacked_rdd.map(partial(blocks.in_units, unit=unit))
        )
        self._recent: list[TreeUpdate] = []
        self._tally: HistogramCache | None = None
        self._rows_per_bin: np.ndarray | None = None
        self._rows = self._squares = 0.0
        self._checkpoint: str | None = None
        self._preview: LookaheadHistogram | None = None
        self._preview_features = _LOOKAHEAD_FEATURES
        self._next_preview = _TREES_PER_LOOKAHEAD
        self._upper_features: deque[set[int]] = deque(maxlen=_TREE_HISTORY_SIZE)
        self._all_features: deque[set[int]] = deque(maxlen=_TREE_HISTORY_SIZE)
        self._trees = self._misses = self._outlined = 0

    def fit_tree(
        self, max_depth: int, min_leaf_rows: int, learning_rate: float
    ) -> Node:
        """Fit a tree to the residuals, then subtract its predictions scaled by ``learning_rate``.

        Each level takes one pass, unless :meth:`measure` has already cached its histograms.
        """
        (root_histogram,) = self._leaf_sums([], [0])
        root, splits, leaves = self._splitter.grow(
            root_histogram, self._leaf_sums, max_depth, min_leaf_rows
        )
        leaf_values = np.rint(
            [learning_rate * node.error / self._splitter.unit for node in leaves]
        )
        self._recent.append((splits, leaf_values))
        self._rows_per_bin = root_histogram[0]
        self._upper_features.append(_get_split_features(root, max_depth - 1))
        self._all_features.append(_get_split_features(root, max_depth))
        self._trees += 1
        if self._preview:
            self._preview.advance(root, learning_rate)
        self._advance_tally()
        return root

    def outline(
        self, max_depth: int, min_leaf_rows: int, learning_rate: float, max_trees: int
    ) -> list[Split]:
        """Return the likely splits of up to ``max_trees`` next trees, or none if unpredictable."""
        if self._trees >= self._next_preview and self._misses >= _MISSES_PER_LOOKAHEAD:
            self._preview, self._misses = self._new_preview(), 0
            self._next_preview = self._trees + _TREES_PER_LOOKAHEAD
        if not self._preview:
            return []
        max_trees = min(max_trees, self._likely_run())
        splits, num_trees = self._preview.outline(
            max_depth, min_leaf_rows, learning_rate, max_trees
        )
        self._outlined = self._trees + num_trees
        return splits

    def known_rmse(self) -> dict[str, float] | None:
        """Return the train RMSE without a pass if the cache is valid for the next tree, or None."""
        return {"train": self._rmse(self._rows, self._squares)} if self._tally else None

    def measure(
        self, checkpoint: bool, planned_splits: Sequence[Split] = ()
    ) -> dict[str, float]:
        """Compute the RMSE of the train and test sets, omitting an empty set.

        The same pass caches the histogram of the next root, or of each leaf of ``planned_splits``.
        """
        stale_rdd = None
        if checkpoint or len(self._recent) >= _TREES_PER_UPDATE:
            stale_rdd = self._blocks
            update_fn = partial(blocks.advance, steps=self._recent)
            self._blocks, self._recent = _persist_blocks(stale_rdd.map(update_fn)), []
        if checkpoint:
            self._blocks.checkpoint()
        if planned_splits:
            histogram_fn = partial(blocks.outline_sums, splits=planned_splits)
            error_stats, histograms = self._total(histogram_fn, len(planned_splits) + 1)
        else:
            error_stats, residual_sums = self._total(blocks.root_sums)
            histograms = np.array([[self._rows_per_bin, residual_sums]])
        self._tally = HistogramCache(histograms, self._splitter.sizes)
        self._rows, self._squares = error_stats[0].tolist()
        if stale_rdd is not None:
            stale_rdd.unpersist()
        if checkpoint:
            self._replace_checkpoint(self._blocks.getCheckpointFile())
        splits = zip(("train", "test"), error_stats.tolist(), strict=True)
        return {
            split: self._rmse(row_count, sse)
            for split, (row_count, sse) in splits
            if row_count
        }

    def close(self) -> None:
        """Unpersist the cached blocks and delete their checkpoint."""
        self._blocks.unpersist()
        self._replace_checkpoint(None)

    def _rmse(self, row_count: float, sse: float) -> float:
        return (sse / row_count) ** 0.5 * self._splitter.unit

    def _advance_tally(self) -> None:
        """Apply the latest tree to the histogram cache, dropping the cache if it can't be reused."""
        is_needed = self._tally and self._trees < self._outlined
        sse_drop = self._tally.advance(self._recent[-1]) if is_needed else None
        if (
            sse_drop
            and _LEAST_FALL * self._squares < sse_drop < _MOST_FALL * self._squares
        ):
            self._squares -= sse_drop
        else:
            self._tally = None

    def _likely_run(self) -> int:
        """Estimate from recent trees how many in a row will use only the lookahead's features."""
        if len(self._all_features) < _TREE_HISTORY_SIZE:
            return 1
        num_uncovered = sum(
            not used.issubset(self._preview.features) for used in self._all_features
        )
        return round(_TREE_HISTORY_SIZE / max(num_uncovered, 1))

    def _replace_checkpoint(self, checkpoint_dir: str | None) -> None:
        if self._checkpoint:
            remove_temp_folder(self._spark, self._checkpoint)
        self._checkpoint = checkpoint_dir

    def _of_blocks(self, aggregate_fn: Callable) -> RDD:
        return self._blocks.map(
            partial(aggregate_fn, steps=self._recent, sizes=self._splitter.sizes)
        )

    def _total(
        self, aggregate_fn: Callable, num_leaves: int = 1
    ) -> Sequence[np.ndarray]:
        partial_sums = self._of_blocks(aggregate_fn)
        if partial_sums.getNumPartitions() > min(
            _MAX_DIRECT_RESULTS, _MAX_DIRECT_LEAVES // num_leaves
        ):
            return partial_sums.treeReduce(blocks.add)
        return partial_sums.reduce(blocks.add)

    def _leaf_sums(self, splits: Sequence[Split], wanted: Sequence[int]) -> np.ndarray:
        histograms = self._tally.leaf_sums(splits, wanted) if self._tally else {}
        if missing := [leaf for leaf in wanted if leaf not in histograms]:
            (computed,) = self._total(
                partial(blocks.leaf_sums, splits=splits, wanted=missing)
            )
            histograms.update(zip(missing, computed, strict=True))
            self._misses += 1
        return np.array([histograms[leaf] for leaf in wanted])

    def _new_preview(self) -> LookaheadHistogram | None:
        """Build a lookahead on the most used features, if they cover at least half of recent trees.

        The last level of each tree is ignored, since no histograms are needed below it.
        """
        feature_counts = Counter(chain.from_iterable(self._upper_features))
        while features := sorted(
            dict(feature_counts.most_common(self._preview_features))
        ):
            num_covered = sum(used.issubset(features) for used in self._upper_features)
            if 2 * num_covered < len(self._upper_features):
                break
            partial_sums = self._of_blocks(partial(blocks.cell_sums, features=features))
            if cells := partial_sums.treeReduce(blocks.add_cells):
                return LookaheadHistogram(cells, features, self._splitter)
            self._preview_features = len(features) - 1
        return None


def _get_split_features(node: Node, depth: int) -> set[int]:
    """Return the features used by splits in the first ``depth`` levels."""
    if not depth or not node.children:
        return set()
    return {node.split[1]}.union(
        *(_get_split_features(child, depth - 1) for child in node.children)
    )


def _persist_blocks(rdd: RDD) -> RDD:
    """Persist the already pickled blocks deserialized.

    The default storage level would decompress them on every pass.
    """
    return rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER)
