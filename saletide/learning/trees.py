"""NumPy kernels for histogram gradient boosting with squared error. Input arrays have shape (columns, rows).

The splits of a tree level depend only on per-bin counts and residual sums. Both are additive across blocks of
rows, so a group gets the same trees whether it is trained in a single task or distributed across the cluster.
"""

import math
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from typing import NamedTuple, Protocol

import numpy as np

from saletide.learning.binning import Summary
from saletide.learning.spec import TreeSize

# 2**64 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
MIN_GAIN = 1e-9
_TRAVERSAL_BATCH_SIZE = 1 << 16
# A joint histogram over several features should fit in the CPU cache and have far fewer cells than rows.
_MAX_JOINT_CELLS = 1 << 13
_ROWS_PER_JOINT_CELL = 4


def _quantize(values: np.ndarray) -> np.ndarray:
    """Round to multiples of 2**-20, which sum exactly, so that splits don't depend on row order."""
    return np.rint(values * 2.0**20) / 2.0**20


@dataclass(frozen=True)
class Trees:
    """Complete binary trees used during training, in level order along the last axis, with bins as thresholds."""

    feature: np.ndarray
    last_bin: np.ndarray
    leaf: np.ndarray

    def __getitem__(self, index) -> "Trees":
        return Trees(self.feature[index], self.last_bin[index], self.leaf[index])


class LevelSplits(NamedTuple):
    """One level's splits by model and node, with their gains and each child's row count and residual sum."""

    feature: np.ndarray
    last_bin: np.ndarray
    gain: np.ndarray
    rows: np.ndarray
    sums: np.ndarray


class TrainingRows(Protocol):
    """Local or distributed training data for ``boost``. ``current_trees`` holds each model's tree in progress."""

    def splits(self, current_trees: Trees, level: int) -> LevelSplits:
        """Return the best splits for a level, given the levels above it."""

    def subtract(self, fitted_trees: Trees) -> None:
        """Subtract the predictions of the fitted trees from the residuals."""

    def removed_error(self) -> np.ndarray:
        """Return each model's total reduction in squared error."""


def _compute_leaf_weights(
    rows: np.ndarray, sums: np.ndarray, size: TreeSize
) -> np.ndarray:
    return (sums - np.minimum(np.maximum(sums, -size.l1), size.l1)) / np.maximum(
        rows + size.l2, 1
    )


def cell_offsets(edges: np.ndarray) -> np.ndarray:
    """Return each feature's first histogram cell, followed by the cell count. There is one cell per used bin."""
    return np.append(0, ((edges < np.inf).sum(axis=1) + 1).cumsum())


@lru_cache(maxsize=4096)
def _sample_feature_mask(size: TreeSize, tree: int, n_features: int) -> np.ndarray:
    """Return a mask of the features that a tree may split on."""
    ranks = np.random.default_rng([size.seed, tree]).permutation(n_features)
    return ranks < max(1, round(size.feature_share * n_features))


@lru_cache(maxsize=4096)
def _row_hash_multiplier(seed: int, tree: int) -> np.uint64:
    return np.random.default_rng([seed, tree, 1]).integers(2**64, dtype=np.uint64) | 1


def split_merits(
    left: np.ndarray,
    total: np.ndarray,
    feature: np.ndarray,
    n_features: int,
    size: TreeSize,
    tree: int,
) -> np.ndarray:
    """Compute the gain by node and split from the left child's counts and residual sums. Invalid splits get 0."""
    # n_left * n_right increases with the size of the smaller child, so it also serves to check the minimum leaf size.
    count_product = total[0] - left[0]
    count_product *= left[0]
    is_invalid = count_product < size.min_leaf_rows * np.maximum(
        total[0] - size.min_leaf_rows, size.min_leaf_rows
    )
    if size.l1 or size.l2:
        left_score, right_score, parent_score = (
            _compute_leaf_weights(*stats, size) ** 2 * (stats[0] + size.l2)
            for stats in (left, total - left, total)
        )
        gain = left_score + right_score - parent_score
    else:
        # A split reduces the squared error by n * deviation**2 / (n_left * n_right), where deviation is the sum of
        # the left child's residuals after centering on the node's mean.
        gain = left[0] * (total[1] / np.maximum(total[0], 1))
        gain -= left[1]
        gain *= gain
        with np.errstate(divide="ignore", invalid="ignore"):
            gain /= count_product
            gain *= total[0]
    np.copyto(gain, 0.0, where=is_invalid)
    if size.feature_share < 1:
        gain *= _sample_feature_mask(size, tree, n_features)[feature]
    return gain


def _cumsum_histograms(histograms: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Convert histograms to per-feature cumulative sums, in place."""
    # Every feature's cells sum to the same total, so subtracting it resets the running sum at each feature.
    histograms[..., offsets[1:-1]] -= histograms[..., : offsets[1]].sum(
        axis=-1, keepdims=True
    )
    return histograms.cumsum(axis=-1, out=histograms)


def _choose_splits(
    totals: np.ndarray,
    slots: np.ndarray,
    left: np.ndarray,
    offsets: np.ndarray,
    size: TreeSize,
    tree: int,
) -> LevelSplits:
    """Choose a level's splits given ``totals`` by model and node. ``left`` holds candidates for ``slots`` only."""
    n_models = totals.shape[1]
    totals = totals.reshape(2, -1)
    cell_feature = np.arange(len(offsets) - 1).repeat(offsets[1:] - offsets[:-1])
    cell_gains = split_merits(
        left, totals[:, slots, None], cell_feature, len(offsets) - 1, size, tree
    )

    # A node without enough gain gets a no-op split at the first feature's last bin, which sends all rows left.
    best = np.full(totals.shape[1], offsets[1] - 1)
    gain = np.zeros(totals.shape[1])
    cells = cell_gains.argmax(axis=1)
    children = totals.repeat(2, axis=1)
    (accepted,) = (cell_gains[np.arange(len(cells)), cells] > MIN_GAIN).nonzero()
    nodes, cells = slots[accepted], cells[accepted]
    best[nodes], gain[nodes], children[:, 2 * nodes] = (
        cells,
        cell_gains[accepted, cells],
        left[:, accepted, cells],
    )
    children[:, 1::2] -= children[:, ::2]
    best = best.reshape(n_models, -1)
    feature = cell_feature[best]
    return LevelSplits(
        feature,
        best - offsets[feature],
        gain.reshape(best.shape),
        *children.reshape(2, n_models, -1)
    )


def find_best_splits(
    histograms: np.ndarray, offsets: np.ndarray, size: TreeSize, tree: int
) -> LevelSplits:
    """Find the best splits from counts and residual sums indexed by model, node and cell."""
    totals = histograms[..., : offsets[1]].sum(axis=-1)
    splittable = np.flatnonzero(totals[0] >= 2 * size.min_leaf_rows)
    left = _cumsum_histograms(
        histograms.reshape(2, -1, offsets[-1]).take(splittable, axis=1), offsets
    )
    return _choose_splits(totals, splittable, left, offsets, size, tree)


class BinnedRows:
    """Binned training rows, with their residuals and their node assignment in each model's current tree.

    A row's node is stored as a ``slot``: an index into the current level's nodes, flattened across all models.
    """

    def __init__(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        edges: np.ndarray,
        mean: np.ndarray,
        size: TreeSize,
    ):
        self.size = size
        self.tree = 0
        self.offsets = cell_offsets(edges)
        self._bin(features, edges)
        self.residuals = _quantize(labels - mean[:, None])
        self.initial_error = self.error()
        if size.row_share < 1:
            hashes = np.cumprod(
                np.full(len(features), _HASH_MULTIPLIER)
            ) @ features.view(np.uint32)
            self.hashes = hashes ^ hashes >> 32
        self._start_tree()

    def _bin(self, features: np.ndarray, edges: np.ndarray) -> None:
        bins = np.stack(
            [
                bin_edges.searchsorted(values)
                for bin_edges, values in zip(edges, features)
            ],
            axis=1,
        )
        self.cells = (bins + self.offsets[:-1]).astype(
            np.min_scalar_type(self.offsets[-1])
        )

    def _start_tree(self) -> None:
        self.slot, self.level, self.parents = (
            np.arange(len(self.residuals))[:, None],
            0,
            None,
        )

    def _descend(self, current_trees: Trees, level: int) -> None:
        """Route every row down to ``level``, using one comparison per level and model."""
        row_starts = np.arange(0, self.cells.size, self.cells.shape[1])
        for depth in range(self.level, level):
            nodes = np.s_[:, 2**depth - 1 : 2 * 2**depth - 1]
            feature = current_trees.feature[nodes].astype(np.intp)
            last_cells = (self.offsets[feature] + current_trees.last_bin[nodes]).astype(
                self.cells.dtype
            )
            goes_right = self.cells.take(
                row_starts + feature.take(self.slot)
            ) > last_cells.take(self.slot)
            self.slot = 2 * self.slot + goes_right
        self.level = level

    def _is_sampled(self) -> np.ndarray:
        """Return the current tree's row sample as a mask. Sampling depends on feature values, not row position."""
        return (
            self.hashes * _row_hash_multiplier(self.size.seed, self.tree)
            < self.size.row_share * 2.0**64
        )

    @cached_property
    def _by_cell(self) -> tuple[np.ndarray, np.ndarray]:
        """Row indices sorted by cell, and the row count of each cell."""
        cells = self.cells.ravel()
        return cells.argsort(kind="stable") // self.cells.shape[1], np.bincount(
            cells, minlength=self.offsets[-1]
        )

    def _root_histograms(self) -> np.ndarray:
        """Build the root histograms without row sampling, where each cell has the same rows in every tree."""
        rows, counts = self._by_cell
        totals, (nonempty,) = (
            np.zeros((2, len(self.residuals), len(counts))),
            counts.nonzero(),
        )
        totals[0], starts = counts, (counts.cumsum() - counts)[nonempty]
        for sums, residuals in zip(totals[1], self.residuals):
            sums[nonempty] = np.add.reduceat(residuals.take(rows), starts)
        return totals

    def histograms(
        self, current_trees: Trees, level: int, slots: np.ndarray
    ) -> np.ndarray:
        """Return row counts and residual sums by cell for the given slots of a level."""
        if level == 0 and self.size.row_share == 1:
            return self._root_histograms().take(slots, axis=1)
        self._descend(current_trees, level)
        (n_rows, n_features), n_cells = self.cells.shape, self.offsets[-1]
        slot_offsets = np.full(len(self.residuals) << level, -1)
        slot_offsets[slots] = np.arange(len(slots)) * n_cells
        slot_offsets = slot_offsets.take(
            self.slot if level else self.slot.repeat(n_rows, axis=1)
        )
        is_selected = slot_offsets >= 0
        if self.size.row_share < 1:
            is_selected &= self._is_sampled()
        (selected,) = is_selected.ravel().nonzero()
        cells = slot_offsets.take(selected).repeat(n_features)
        cells += self.cells.take(selected, axis=0, mode="wrap").ravel()
        totals = np.empty((2, len(slots) * n_cells))
        for total, weights in zip(
            totals, (None, self.residuals.take(selected).repeat(n_features))
        ):
            total[:] = np.bincount(cells, weights, len(total))
        return totals.reshape(2, len(slots), n_cells)

    def splits(self, current_trees: Trees, level: int) -> LevelSplits:
        """Return the best splits for a level, assuming this block holds all the training rows.

        Only children of nodes that actually split are searched, which in a deep tree is a small part of a level.
        A histogram is built only for the smaller sibling; the other's is derived by histogram subtraction.
        """
        if level == 0:
            slots = np.arange(len(self.residuals))
            left = _cumsum_histograms(
                self.histograms(current_trees, level, slots), self.offsets
            )
            totals = left[..., -1:]
        else:
            slots, parent_hist, prev = self.parents
            totals, (split_idx,) = (
                np.array([prev.rows, prev.sums]),
                prev.gain.take(slots).nonzero(),
            )
            smaller = 2 * slots[split_idx] + prev.rows.reshape(-1, 2)[
                slots[split_idx]
            ].argmin(axis=1)
            hist = _cumsum_histograms(
                self.histograms(current_trees, level, smaller), self.offsets
            )
            (splittable,) = (
                prev.rows.take(smaller) >= 2 * self.size.min_leaf_rows
            ).nonzero()
            slots = np.concatenate([smaller ^ 1, smaller[splittable]])
            left = np.concatenate(
                [
                    parent_hist.take(split_idx, axis=1) - hist,
                    hist.take(splittable, axis=1),
                ],
                axis=1,
            )
        best_splits = _choose_splits(
            totals, slots, left, self.offsets, self.size, self.tree
        )
        self.parents = slots, left, best_splits
        return best_splits

    def subtract(self, fitted_trees: Trees) -> None:
        """Subtract the predictions of the fitted trees from the residuals."""
        self._descend(fitted_trees, self.size.depth)
        self.residuals = self.residuals - fitted_trees.leaf.take(self.slot)
        self.tree += 1
        self._start_tree()

    def error(self) -> np.ndarray:
        """Return each model's residual sum of squares."""
        return (self.residuals**2).sum(axis=1)

    def removed_error(self) -> np.ndarray:
        """Return each model's total reduction in squared error."""
        return self.initial_error - self.error()


class BinnedColumns(BinnedRows):
    """Columnar ``BinnedRows`` for large blocks, using one byte per value and joint histograms over several features.

    Rows with identical bins may be merged into one, with their number in ``counts`` and their residuals summed.
    """

    counts: np.ndarray | int = 1

    def error(self) -> np.ndarray:
        """Return each model's residual sum of squares, excluding the irreducible error within merged rows."""
        return (self.residuals**2 / self.counts).sum(axis=1)

    def _bin(self, features: np.ndarray, edges: np.ndarray) -> None:
        self.bins = np.zeros(features.shape, np.uint8)
        for bins, values, bin_edges in zip(self.bins, features, edges):
            (values > bin_edges[bin_edges < np.inf, None]).view(np.uint8).sum(
                axis=0, dtype=np.uint8, out=bins
            )

    def _nodes(self, tree: Trees, level: int) -> np.ndarray:
        """Return the node that each row reaches at ``level`` in a single tree."""
        nodes = np.zeros(self.bins.shape[1], np.uint8)
        n_bins = np.diff(self.offsets)
        for depth in range(level):
            level_slice = np.s_[2**depth - 1 : 2 * 2**depth - 1]
            goes_right = np.zeros(len(nodes), bool)
            features = tree.feature[level_slice]
            last_bins = tree.last_bin[level_slice]
            for node in np.flatnonzero(last_bins < n_bins[features] - 1).tolist():
                goes_right |= (nodes == node) & (
                    self.bins[features[node]] > last_bins[node]
                )
            nodes += nodes + goes_right.view(np.uint8)
        return nodes

    def _bundles(self, features: list[int], max_codes: int) -> Iterator[list[int]]:
        """Bundle consecutive features up to ``max_codes`` bin combinations. A feature with more gets its own bundle."""
        n_bins, bundle = np.diff(self.offsets).tolist(), []
        for feature in features:
            if (
                bundle
                and math.prod(n_bins[member] for member in bundle) * n_bins[feature]
                > max_codes
            ):
                yield bundle
                bundle = []
            bundle.append(feature)
        yield bundle

    def _count(
        self,
        rows: np.ndarray | None,
        slot_idx: np.ndarray,
        n_slots: int,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Sum ``weights`` by cell and slot index over the given ``rows``, or over all rows if ``rows`` is None."""
        n_bins = np.diff(self.offsets).tolist()
        is_active = _sample_feature_mask(self.size, self.tree, len(self.bins))
        max_codes = (
            min(_MAX_JOINT_CELLS, len(slot_idx) // _ROWS_PER_JOINT_CELL) // n_slots
        )
        totals = np.zeros((self.offsets[-1], n_slots), complex)
        for bundle in self._bundles(np.flatnonzero(is_active).tolist(), max_codes):
            codes = slot_idx.astype(np.uint16)
            n_codes = n_slots
            for feature in reversed(bundle):
                codes += (
                    self.bins[feature]
                    if rows is None
                    else self.bins[feature].take(rows)
                ) * np.uint16(n_codes)
                n_codes *= n_bins[feature]
            joint_hist = np.zeros(n_codes, complex)
            np.add.at(joint_hist, codes.astype(np.intp), weights)
            for feature in bundle[:-1]:
                joint_hist = joint_hist.reshape(n_bins[feature], -1, n_slots)
                totals[self.offsets[feature] : self.offsets[feature + 1]] = (
                    joint_hist.sum(axis=1)
                )
                joint_hist = joint_hist.sum(axis=0)
            last_feature_cells = np.s_[
                self.offsets[bundle[-1]] : self.offsets[bundle[-1] + 1]
            ]
            totals[last_feature_cells] = joint_hist.reshape(-1, n_slots)
        # Features not sampled for this tree are skipped, and all rows are assigned to their last cell.
        totals[self.offsets[1:][~is_active] - 1] = totals[last_feature_cells].sum(
            axis=0
        )
        return totals

    def histograms(
        self, current_trees: Trees, level: int, slots: np.ndarray
    ) -> np.ndarray:
        """Return row counts and residual sums by cell for the given slots of a level."""
        totals = np.empty((2, len(slots), self.offsets[-1]))
        is_sampled = self._is_sampled() if self.size.row_share < 1 else None
        for model in np.unique(slots >> level):
            (model_positions,) = (slots >> level == model).nonzero()
            nodes = self._nodes(current_trees[model], level)
            slot_idx = np.zeros(len(nodes), np.uint8)
            for i, node in enumerate(
                (slots[model_positions] % 2**level).tolist(), start=1
            ):
                slot_idx += (nodes == node).view(np.uint8) * i
            if is_sampled is not None:
                slot_idx *= is_sampled.view(np.uint8)
            rows = None
            counts = self.counts
            residuals = self.residuals[model]
            if not slot_idx.all():
                (rows,) = (slot_idx > 0).nonzero()
                slot_idx = slot_idx.take(rows)
                residuals = residuals.take(rows)
                counts = counts.take(rows) if np.ndim(counts) else counts
            # Pack each row's count and residual into a complex number to accumulate both in one pass.
            weights = np.empty(len(slot_idx), complex)
            weights.real, weights.imag = counts, residuals
            hist = self._count(rows, slot_idx - 1, len(model_positions), weights).T
            totals[:, model_positions] = hist.real, hist.imag
        return totals

    def subtract(self, fitted_trees: Trees) -> None:
        """Subtract the predictions of the fitted trees from the residuals."""
        trees = (fitted_trees[model] for model in range(len(self.residuals)))
        leaf_values = np.stack(
            [tree.leaf.take(self._nodes(tree, self.size.depth)) for tree in trees]
        )
        self.residuals = self.residuals - leaf_values * self.counts
        self.tree += 1


def boost(
    rows: TrainingRows,
    n_models: int,
    n_features: int,
    size: TreeSize,
    as_spark_ml: bool = False,
) -> list[tuple[Trees, np.ndarray, float]]:
    """Train several models together. Return each model's trees, gain by feature and reduction in squared error.

    With ``as_spark_ml``, the learning rate is not applied to the first tree, and gains are measured after shrinkage.
    """
    shape = (n_models, size.trees, 2**size.depth - 1)
    forest = Trees(
        np.zeros(shape, np.int32),
        np.zeros(shape, np.uint8),
        np.zeros((*shape[:2], 2**size.depth)),
    )
    gains = np.zeros((n_models, n_features))
    for tree in range(size.trees):
        current_trees = forest[:, tree]
        learning_rate = 1.0 if as_spark_ml and tree == 0 else size.rate
        gain_scale = learning_rate * (2 - learning_rate) if as_spark_ml else 1.0
        for level in range(size.depth):
            splits = rows.splits(current_trees, level)
            nodes = np.s_[:, 2**level - 1 : 2 * 2**level - 1]
            current_trees.feature[nodes], current_trees.last_bin[nodes] = (
                splits.feature,
                splits.last_bin,
            )
            np.add.at(
                gains,
                (np.arange(n_models)[:, None], splits.feature),
                gain_scale * splits.gain,
            )
        current_trees.leaf[:] = _quantize(
            learning_rate * _compute_leaf_weights(splits.rows, splits.sums, size)
        )
        rows.subtract(current_trees)
    return [
        (forest[model], gains[model], reduction)
        for model, reduction in enumerate(rows.removed_error())
    ]


def _prune_unused_nodes(trees: Trees, edges: np.ndarray) -> dict:
    """Drop the descendants of unsplit nodes from one model's trees and renumber the rest consecutively."""
    n_trees, n_leaves = trees.leaf.shape
    depth = n_leaves.bit_length() - 1
    thresholds = np.hstack(
        [edges[trees.feature, trees.last_bin], np.full((n_trees, n_leaves), np.inf)]
    )
    is_split = np.isfinite(thresholds)
    is_used = np.hstack(
        [np.ones((n_trees, 1), bool), is_split[:, : n_leaves - 1].repeat(2, axis=1)]
    )
    node_ids = is_used.cumsum(dtype=np.int32).reshape(is_used.shape) - 1
    leftmost_leaves = np.hstack(
        [trees.leaf[:, :: n_leaves >> level] for level in range(depth + 1)]
    )
    leaf_padding = np.zeros((n_trees, n_leaves), np.int32)
    return {
        "depth": depth,
        "roots": node_ids[:, 0],
        "left": np.where(is_split, np.hstack([node_ids[:, 1::2], leaf_padding]), -1)[
            is_used
        ],
        "feature": np.hstack([trees.feature, leaf_padding])[is_used],
        "value": np.where(is_split, thresholds, leftmost_leaves)[is_used],
    }


def build_model_record(
    summary: Summary,
    label_idx: int,
    edges: np.ndarray,
    trees: Trees,
    gain: np.ndarray,
    error_reduction: float,
) -> dict:
    """Build the record for one model, matching the schema of the model table."""
    initial_error = summary.squared_error[label_idx]
    return {
        "base": summary.mean[label_idx],
        **_prune_unused_nodes(trees, edges),
        "gain": gain,
        "label_std": np.sqrt(initial_error / summary.rows),
        "train_rmse": np.sqrt(max(initial_error - error_reduction, 0) / summary.rows),
    }


class Predictor:
    """Scores feature arrays using a record from the model table."""

    def __init__(self, record: dict):
        self.base = record["base"]
        self.depth = record["depth"]
        self.value = np.array(record["value"])
        self.roots, left, self.feature = (
            np.array(record[name], np.intp) for name in ("roots", "left", "feature")
        )
        # Leaves point to themselves, so every row can be traversed for the same number of steps.
        self.left = np.where(left < 0, np.arange(len(left)), left)
        self.threshold = np.where(left < 0, np.inf, self.value).astype(np.float32)

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return deque(self.stages(features), maxlen=1)[0]

    def stages(self, features: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the predictions before the first tree and after each tree. The same array is updated in place."""
        rows = np.arange(features.shape[1])
        predictions = np.full(len(rows), self.base)
        offsets = self.feature * len(rows)
        trees_per_batch = max(1, _TRAVERSAL_BATCH_SIZE // len(rows))
        yield predictions
        for start in range(0, len(self.roots), trees_per_batch):
            node = self.roots[start : start + trees_per_batch, None]
            for _ in range(self.depth):
                node = self.left.take(node) + (
                    features.take(offsets.take(node) + rows) > self.threshold.take(node)
                )
            for leaf_values in self.value.take(node):
                predictions += leaf_values
                yield predictions
