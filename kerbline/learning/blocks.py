"""Executor-side tree training functions: bin rows, update residuals and build histograms."""

import gc
import sys
from collections.abc import Iterable, Iterator, Sequence
from math import prod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PACKED_BLOCK_SCHEMA = "is_test boolean, bins array<binary>, labels binary"

_BLOCK_ROWS = 200_000
_MAX_LINEAR_SEARCH_EDGES = 80
_MAX_JOINT_CELLS = 1 << 16
_ROWS_PER_JOINT_CELL = 4
_MAX_PREVIEW_CELLS = 1 << 20
_GC_FREEZE_THRESHOLD = 10_000
_MALLOC_REUSE_BYTES = 30 << 20

# One array per feature, holding the bin index of each row.
BinnedFeatures = Sequence[np.ndarray]
# (is_test, binned features, residuals)
Block = tuple[bool, BinnedFeatures, np.ndarray]
# (leaf to split, feature index, condition), where the condition is the last left bin or a mask of
# the right bins. The left child keeps the leaf id; the right child of the n-th split is leaf n.
Split = tuple[int, int, int | np.ndarray]
# (a tree's splits, each leaf's contribution to the prediction)
TreeUpdate = tuple[Sequence[Split], np.ndarray]
# Sparse joint histogram: (flat indices of the observed bin combinations, row counts, residual sums)
HistogramCells = tuple[np.ndarray, np.ndarray, np.ndarray]


def bin_indices(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Count the ``edges`` below each value. With few edges, a scan is faster than binary search."""
    if len(edges) > _MAX_LINEAR_SEARCH_EDGES:
        return edges.searchsorted(values).astype(np.min_scalar_type(len(edges)))
    return (values > edges[:, None]).view(np.uint8).sum(axis=0, dtype=np.uint8)


def pack(
    batches: Iterable[pa.RecordBatch],
    known: Sequence[Sequence[str] | None],
    edges: Sequence[np.ndarray],
    is_test: bool,
) -> Iterator[pa.RecordBatch]:
    """Bin and serialize each batch of labels and features into one ``PACKED_BLOCK_SCHEMA`` row.

    Strings are encoded by index in their column's ``known`` values; unseen ones get the last code.
    """
    for batch in batches:
        labels, *features = columns = list(map(_column_to_numpy, batch.columns, known))
        if any(np.isnan(values).any() for values in columns):
            raise ValueError("labels and features must not be null or NaN")
        bins = [
            bin_indices(values, feature_edges).tobytes()
            for feature_edges, values in zip(edges, features, strict=True)
        ]
        yield pa.record_batch(
            {"is_test": [is_test], "bins": [bins], "labels": [labels.tobytes()]}
        )


def unpack(packed: Iterable[tuple], sizes: Sequence[int]) -> Iterator[Block]:
    """Deserialize packed rows into blocks of bounded size, with the labels as initial residuals."""
    dtypes = [np.min_scalar_type(size - 1) for size in sizes]
    buffers = {}

    def flush_buffer(is_test: bool) -> Block:
        bins, labels = zip(*buffers.pop(is_test), strict=True)
        return (
            is_test,
            [np.hstack(chunks) for chunks in zip(*bins, strict=True)],
            np.hstack(labels),
        )

    for is_test, bins, labels in packed:
        chunk = list(map(np.frombuffer, bins, dtypes)), np.frombuffer(labels)
        buffers.setdefault(is_test, []).append(chunk)
        if sum(len(residuals) for _, residuals in buffers[is_test]) >= _BLOCK_ROWS:
            yield flush_buffer(is_test)
    yield from map(flush_buffer, list(buffers))


def in_units(block: Block, unit: float) -> Block:
    """Quantize the block's residuals to integer counts of ``unit`` so that their sums are exact."""
    is_test, bins, residuals = block
    return is_test, bins, np.rint(residuals / unit)


def advance(block: Block, steps: Sequence[TreeUpdate]) -> Block:
    """Return the block with the tree updates in ``steps`` subtracted from its residuals."""
    is_test, bins, residuals = block
    for splits, leaf_values in steps:
        residuals = residuals - leaf_values.take(_assign_leaves(bins, splits))
    return is_test, bins, residuals


def squares_by_step(block: Block, steps: Sequence[TreeUpdate]) -> np.ndarray:
    """Return the row count, followed by the sum of squared errors after each of ``steps``."""
    _prepare_worker()
    sums = [len(block[2])]
    for step in steps:
        block = advance(block, [step])
        sums.append(np.square(block[2]).sum())
    return np.array(sums)


def root_sums(
    block: Block, steps: Sequence[TreeUpdate], sizes: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Apply ``steps``; return train/test counts and squared errors, and train residuals per bin."""
    _prepare_worker()
    is_test, bins, residuals = advance(block, steps)
    error_stats = _squares(residuals, is_test)
    if is_test:
        return error_stats, np.zeros(sum(sizes), np.int64)
    return error_stats, compute_histograms(bins, sizes, [residuals])[0, 0]


def outline_sums(
    block: Block,
    steps: Sequence[TreeUpdate],
    sizes: Sequence[int],
    splits: Sequence[Split],
) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`root_sums`, but with train count and residual histograms per leaf of ``splits``."""
    _prepare_worker()
    is_test, bins, residuals = advance(block, steps)
    error_stats = _squares(residuals, is_test)
    if is_test:
        return error_stats, np.zeros((len(splits) + 1, 2, sum(sizes)), np.int64)
    leaf_ids = _assign_leaves(bins, splits).astype(np.intp)
    return error_stats, compute_histograms(
        bins, sizes, [None, residuals], leaf_ids, len(splits) + 1
    )


def leaf_sums(
    block: Block,
    steps: Sequence[TreeUpdate],
    sizes: Sequence[int],
    splits: Sequence[Split],
    wanted: Sequence[int],
) -> tuple[np.ndarray]:
    """Build train count and residual histograms for the ``wanted`` leaves, after ``steps``."""
    _prepare_worker()
    is_test, bins, residuals = block
    if is_test:
        return (np.zeros((len(wanted), 2, sum(sizes)), np.int64),)
    row_indices, leaf_positions = find_leaf_rows(bins, splits, wanted)
    residuals = residuals.take(row_indices)
    for step_splits, leaf_values in steps:
        residuals -= leaf_values.take(
            _assign_leaves(bins, step_splits).take(row_indices)
        )
    selected_bins = [feature_bins.take(row_indices) for feature_bins in bins]
    return (
        compute_histograms(
            selected_bins, sizes, [None, residuals], leaf_positions, len(wanted)
        ),
    )


def cell_sums(
    block: Block,
    steps: Sequence[TreeUpdate],
    sizes: Sequence[int],
    features: Sequence[int],
) -> HistogramCells:
    """Build the joint histogram of train counts and residuals over ``features``, after ``steps``."""
    is_test, bins, residuals = advance(block, steps)
    if is_test:
        return np.zeros(0, np.intp), np.zeros(0), np.zeros(0)
    codes = np.ravel_multi_index(
        [bins[i] for i in features], [sizes[i] for i in features]
    )
    return _aggregate_by_code(codes, None, residuals)


def add(left: Sequence[np.ndarray], right: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Add the partial aggregates of two blocks element-wise."""
    return [a + b for a, b in zip(left, right, strict=True)]


def add_cells(
    left: HistogramCells | None, right: HistogramCells | None
) -> HistogramCells | None:
    """Merge two joint histograms; return None once there are too many cells to collect."""
    if left is None or right is None:
        return None
    cells = _aggregate_by_code(*map(np.hstack, zip(left, right, strict=True)))
    return cells if len(cells[0]) <= _MAX_PREVIEW_CELLS else None


def goes_right(bins: np.ndarray, test: int | np.ndarray) -> np.ndarray:
    """Return a mask of the ``bins`` that the split condition ``test`` routes to the right child."""
    return bins > test if isinstance(test, int) else test.take(bins)


def find_leaf_rows(
    bins: BinnedFeatures, splits: Sequence[Split], wanted: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of rows in the ``wanted`` leaves and each one's position in ``wanted``."""
    leaf_ids = _assign_leaves(bins, splits)
    row_indices = np.flatnonzero(
        np.logical_or.reduce([leaf_ids == leaf for leaf in wanted])
    )
    position_by_leaf = np.zeros(len(splits) + 1, np.intp)
    position_by_leaf[wanted] = range(len(wanted))
    return row_indices, position_by_leaf.take(leaf_ids.take(row_indices))


def _column_to_numpy(column: pa.Array, known: Sequence[str] | None) -> np.ndarray:
    if known is not None:
        column = pc.index_in(column, pa.array(known, column.type)).fill_null(len(known))
    return column.to_numpy(False)


def _aggregate_by_code(
    codes: np.ndarray, rows: np.ndarray | None, residuals: np.ndarray
) -> HistogramCells:
    codes, cell_ids = np.unique(codes, return_inverse=True)
    return (
        codes,
        np.bincount(cell_ids, rows).astype(float),
        np.bincount(cell_ids, residuals),
    )


def _squares(errors: np.ndarray, is_test: bool) -> np.ndarray:
    error_stats = np.zeros((2, 2))
    error_stats[int(is_test)] = len(errors), np.square(errors).sum()
    return error_stats


def _prepare_worker() -> None:
    """Reduce GC and allocation overhead, which would otherwise dominate thousands of short tasks.

    Workers run GC after every task; freezing stops it from rescanning the imported libraries.
    Freeing one large buffer makes glibc reuse memory for smaller ones instead of mapping new pages.
    """
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()
        np.empty(_MALLOC_REUSE_BYTES, np.uint8)


def _assign_leaves(bins: BinnedFeatures, splits: Sequence[Split]) -> np.ndarray:
    leaf_ids = np.zeros(len(bins[0]), np.min_scalar_type(len(splits)))
    for new_leaf, (leaf, feature, condition) in enumerate(splits, 1):
        right_mask = goes_right(bins[feature], condition)
        right_mask &= leaf_ids == leaf
        leaf_ids += right_mask.view(np.uint8) * leaf_ids.dtype.type(new_leaf - leaf)
    return leaf_ids


def compute_histograms(
    bins: BinnedFeatures,
    sizes: Sequence[int],
    weights: Sequence[np.ndarray | None],
    parts: np.ndarray | None = None,
    num_parts: int = 1,
) -> np.ndarray:
    """Build histograms indexed by (part, weight, bin). Low-cardinality features share one scan."""
    offsets = np.cumsum([0, *sizes])
    histograms = np.empty((num_parts, len(weights), offsets[-1]), np.int64)
    max_cells = (
        min(len(bins[0]) // _ROWS_PER_JOINT_CELL, _MAX_JOINT_CELLS - 1) // num_parts
    )
    for group in _group_features(sizes, max_cells):
        cell_ids = bins[group[0]]
        for feature in group[1:]:
            cell_ids = cell_ids * np.uint16(sizes[feature]) + bins[feature]
        num_cells = prod(sizes[feature] for feature in group)
        cell_ids = (
            cell_ids.astype(np.intp) if num_parts == 1 else parts * num_cells + cell_ids
        )
        for index, weight in enumerate(weights):
            joint_hist = np.bincount(cell_ids, weight, num_parts * num_cells)
            for feature in group:
                joint_hist = joint_hist.reshape(num_parts, sizes[feature], -1)
                histograms[:, index, offsets[feature] : offsets[feature + 1]] = (
                    joint_hist.sum(axis=2)
                )
                joint_hist = joint_hist.sum(axis=1)
    return histograms


def _group_features(sizes: Sequence[int], max_cells: int) -> Iterator[list[int]]:
    remaining = sorted(range(len(sizes)), key=sizes.__getitem__)
    while remaining:
        group = [remaining.pop()]
        while (
            remaining
            and prod(sizes[feature] for feature in [remaining[0], *group]) <= max_cells
        ):
            group.insert(0, remaining.pop(0))
        yield group
