"""Predict which histograms the next trees will need, so that one pass can compute them all."""

from collections.abc import Sequence

import numpy as np

from kerbline.learning import blocks
from kerbline.learning.blocks import HistogramCells, Split
from kerbline.learning.splitting import Node, SplitFinder

# Each task returns one histogram per planned leaf. With many leaves, that costs more than a pass.
_TARGET_LEAVES = 40
_MAX_LEAVES = 128


class LookaheadHistogram:
    """A joint histogram of the residuals over a few ``features``, updated after each tree.

    It does not affect the fitted model: a misprediction only costs an extra pass.
    """

    def __init__(
        self, cells: HistogramCells, features: Sequence[int], splitter: SplitFinder
    ):
        codes, self._rows, self._units = cells
        sizes = [splitter.sizes[feature] for feature in features]
        categorical = [
            i for i, feature in enumerate(features) if feature in splitter.categorical
        ]
        self.features = features
        self._splitter = SplitFinder(sizes, categorical, splitter.unit)
        self._bins = [
            bins.astype(np.min_scalar_type(size - 1))
            for bins, size in zip(np.unravel_index(codes, sizes), sizes, strict=True)
        ]

    def advance(self, tree: Node, learning_rate: float) -> None:
        """Subtract the tree's predictions, scaled by ``learning_rate``, from the residuals."""
        self._units = self._after(self._units, tree, learning_rate)

    def outline(
        self, max_depth: int, min_leaf_rows: int, learning_rate: float, max_trees: int
    ) -> tuple[list[Split], int]:
        """Return the merged likely splits of the next trees, and the number of trees covered.

        At most ``max_trees`` trees are covered. The last level of the last tree is omitted, since
        no histograms are needed below it.
        """
        residuals = self._units
        leaves = [np.arange(len(self._rows))]
        splits = []
        planned_splits = []
        for num_trees in range(1, max_trees + 1):
            tree = self._guess(
                residuals, max_depth - (num_trees == max_trees), min_leaf_rows
            )
            nodes = [tree] * len(leaves)
            for _ in range(max_depth - 1):
                self._descend(nodes, leaves, splits)
            if num_trees > 1 and len(leaves) > _MAX_LEAVES:
                return planned_splits, num_trees - 1
            planned_splits = list(splits)
            if num_trees == max_trees or len(leaves) >= _TARGET_LEAVES:
                break
            self._descend(nodes, leaves, splits)
            residuals = self._after(residuals, tree, learning_rate)
        return planned_splits, num_trees

    def _descend(
        self, nodes: list[Node], leaves: list[np.ndarray], splits: list[Split]
    ) -> None:
        """Route each leaf's cells one level down, splitting the leaf if they go to both sides."""
        for leaf, node in enumerate(list(nodes)):
            if not node.children:
                continue
            cells, (_, feature, condition) = leaves[leaf], node.split
            is_right = blocks.goes_right(
                self._bins[self.features.index(feature)].take(cells), condition
            )
            if 0 < (num_right := np.count_nonzero(is_right)) < len(cells):
                splits.append((leaf, feature, condition))
                leaves[leaf], nodes[leaf] = cells[~is_right], node.children[0]
                leaves.append(cells[is_right])
                nodes.append(node.children[1])
            else:
                nodes[leaf] = node.children[bool(num_right)]

    def _after(
        self, residuals: np.ndarray, tree: Node, learning_rate: float
    ) -> np.ndarray:
        return residuals - self._rows * (
            learning_rate / self._splitter.unit * self._predict(tree)
        )

    def _guess(self, residuals: np.ndarray, max_depth: int, min_leaf_rows: int) -> Node:
        weights = [self._rows, np.rint(residuals)]
        sizes = self._splitter.sizes

        def compute_leaf_histograms(
            splits: Sequence[Split], leaf_ids: Sequence[int]
        ) -> np.ndarray:
            cells, cell_leaves = blocks.find_leaf_rows(self._bins, splits, leaf_ids)
            bins = [feature_bins.take(cells) for feature_bins in self._bins]
            cell_weights = [weight.take(cells) for weight in weights]
            return blocks.compute_histograms(
                bins, sizes, cell_weights, cell_leaves, len(leaf_ids)
            )

        (root_histogram,) = blocks.compute_histograms(self._bins, sizes, weights)
        root, _, _ = self._splitter.grow(
            root_histogram, compute_leaf_histograms, max_depth, min_leaf_rows
        )
        nodes = [root]
        for node in nodes:
            if node.children:
                leaf, local_index, condition = node.split
                node.split = leaf, self.features[local_index], condition
                nodes.extend(node.children)
        return root

    def _predict(self, node: Node) -> np.ndarray | float:
        """Return the prediction for each cell.

        A split on an untracked feature is assumed to divide every cell in the node's row ratio.
        """
        if not node.children:
            return node.error
        _, feature, condition = node.split
        left, right = map(self._predict, node.children)
        if feature not in self.features:
            return left + (right - left) * (node.children[1].rows / node.rows)
        bins = self._bins[self.features.index(feature)]
        return np.where(blocks.goes_right(bins, condition), right, left)
