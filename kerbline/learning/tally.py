"""Cache the histograms from one pass for reuse by subsequent trees."""

from collections.abc import Sequence

import numpy as np

from kerbline.learning import blocks
from kerbline.learning.blocks import Split, TreeUpdate


class HistogramCache:
    """Row counts and residual sums per bin, for a few groups that partition the training rows.

    A group's bin counts show whether a split divides it. The histogram of a leaf made up of whole
    groups is exact, and all histograms stay exact after applying a tree with only such leaves.
    """

    def __init__(self, histograms: np.ndarray, sizes: Sequence[int]):
        row_counts = histograms[:, 0, : sizes[0]].sum(axis=1)
        self._sums = histograms[row_counts > 0]
        self._rows = row_counts[row_counts > 0]
        self._starts = np.cumsum([0, *sizes])

    def leaf_sums(
        self, splits: Sequence[Split], wanted: Sequence[int]
    ) -> dict[int, np.ndarray]:
        """Return histograms for the ``wanted`` leaves of ``splits`` made up of whole groups."""
        leaf_groups = self._groups_by_leaf(splits)
        return {
            i: self._sums[leaf_groups[i]].sum(axis=0)
            for i in wanted
            if leaf_groups[i] is not None
        }

    def advance(self, update: TreeUpdate) -> float | None:
        """Subtract a tree's predictions from the residuals and return the drop in squared error.

        Return None if the tree divides a group, in which case the cache must be discarded.
        """
        splits, leaf_values = update
        predictions = np.zeros(len(self._rows))
        for groups, value in zip(
            self._groups_by_leaf(splits), leaf_values, strict=True
        ):
            if groups is None:
                return None
            predictions[groups] = value
        residual_sums = self._sums[:, 1, : self._starts[1]].sum(axis=1)
        self._sums[:, 1] -= self._sums[:, 0] * predictions.astype(np.int64)[:, None]
        return float(
            (predictions * (2 * residual_sums - self._rows * predictions)).sum()
        )

    def _groups_by_leaf(self, splits: Sequence[Split]) -> list[np.ndarray | None]:
        """Return each leaf's group indices, or None for leaves below a group-dividing split."""
        leaf_groups = [np.arange(len(self._rows))]
        for leaf, feature, condition in splits:
            left = right = None
            if (groups := leaf_groups[leaf]) is not None:
                counts = self._sums[
                    groups, 0, self._starts[feature] : self._starts[feature + 1]
                ]
                right_counts = counts @ blocks.goes_right(
                    np.arange(counts.shape[1]), condition
                )
                if not (right_counts % self._rows[groups]).any():
                    left = groups[right_counts == 0]
                    right = groups[right_counts > 0]
            leaf_groups[leaf] = left
            leaf_groups.append(right)
        return leaf_groups
