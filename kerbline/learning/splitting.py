"""Level-wise split finding from histograms of row counts and residual sums."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from kerbline.learning.blocks import Split, TreeUpdate

# Given splits and leaf IDs, returns the row count and residual sum per bin for those leaves.
LeafHistogramFn = Callable[[Sequence[Split], Sequence[int]], np.ndarray]


@dataclass
class Node:
    """A tree node with its row count, mean residual and the variance reduction of its split."""

    rows: int
    error: float
    gain: float = 0.0
    split: Split | None = None
    children: Sequence["Node"] = ()

    def as_step(self, learning_rate: float) -> TreeUpdate:
        """Flatten this subtree into the splits and scaled leaf values that tasks apply."""
        leaves, splits = [self], []
        for leaf, _ in enumerate(leaves):
            while (node := leaves[leaf]).children:
                splits.append((leaf, *node.split[1:]))
                leaves[leaf], right = node.children
                leaves.append(right)
        return splits, learning_rate * np.array([node.error for node in leaves])


class SplitFinder:
    """Finds the best splits in histograms of residuals quantized to multiples of ``unit``.

    Feature ``i`` has ``sizes[i]`` bins, which are unordered if ``i`` is in ``categorical``.
    """

    def __init__(self, sizes: Sequence[int], categorical: Sequence[int], unit: float):
        self.sizes = sizes
        self.categorical = categorical
        self.unit = unit
        self._starts = np.cumsum([0, *sizes])
        self._feature_of_bin = np.repeat(range(len(sizes)), sizes)

    def grow(
        self,
        root_histogram: np.ndarray,
        histogram_fn: LeafHistogramFn,
        max_depth: int,
        min_leaf_rows: int,
    ) -> tuple[Node, list[Split], list[Node]]:
        """Grow a tree and return its root, splits and leaves.

        ``histogram_fn`` is called once per level, and only for the smaller child of each split.
        The sibling's histogram is derived by subtraction from the parent's.
        """
        root = self._node(root_histogram[:, : self.sizes[0]].sum(axis=1))
        leaves = [root]
        splits = []
        frontier = {0: root_histogram}
        for depth in range(1, max_depth + 1):
            smaller_ids, larger_ids, parent_hists = [], [], []
            for leaf, histogram in frontier.items():
                if self._split(node := leaves[leaf], leaf, histogram, min_leaf_rows):
                    splits.append(node.split)
                    leaves[leaf], right = node.children
                    leaves.append(right)
                    smaller_id, larger_id = sorted(
                        [leaf, len(splits)], key=lambda i: leaves[i].rows
                    )
                    smaller_ids.append(smaller_id)
                    larger_ids.append(larger_id)
                    parent_hists.append(histogram)
            if depth == max_depth or not parent_hists:
                break
            smaller_hists = histogram_fn(splits, smaller_ids)
            frontier = dict(
                zip(
                    smaller_ids + larger_ids,
                    [*smaller_hists, *(parent_hists - smaller_hists)],
                    strict=True,
                )
            )
        return root, splits, leaves

    def _node(self, total: np.ndarray) -> Node:
        row_count, residual_sum = total.tolist()
        return Node(row_count, residual_sum / row_count * self.unit)

    def _split(
        self, node: Node, leaf: int, histogram: np.ndarray, min_leaf_rows: int
    ) -> bool:
        """Apply the best split to ``node`` if it has positive gain, and return whether it did.

        Categories are scanned in ascending order of mean residual.
        """
        order = np.arange(histogram.shape[1])
        for feature in self.categorical:
            start, end = self._starts[feature : feature + 2]
            row_counts, residual_sums = histogram[:, start:end]
            means = np.divide(
                residual_sums,
                row_counts,
                out=np.full(len(row_counts), np.inf),
                where=row_counts > 0,
            )
            order[start:end] = start + means.argsort(kind="stable")
        total = histogram[:, : self.sizes[0]].sum(axis=1, keepdims=True)
        left = histogram[:, order].cumsum(axis=1) - total * self._feature_of_bin
        right = total - left
        candidates = np.flatnonzero(np.minimum(left[0], right[0]) >= min_leaf_rows)
        left = left[:, candidates]
        right = right[:, candidates]
        mean_diffs = (left[1] / left[0] - right[1] / right[0]) * self.unit
        gains = mean_diffs**2 * (left[0] / node.rows * (right[0] / node.rows))
        if not gains.any():
            return False
        best = gains.argmax()
        feature = int(self._feature_of_bin[last_left_bin := candidates[best]])
        start, end = self._starts[feature : feature + 2]
        condition = int(last_left_bin - start)
        if feature in self.categorical:
            condition = np.isin(np.arange(start, end), order[last_left_bin + 1 : end])
        node.gain, node.split = float(gains[best]), (leaf, feature, condition)
        node.children = self._node(left[:, best]), self._node(right[:, best])
        return True
