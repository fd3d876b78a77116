"""Grow shallow trees on a small group using a precomputed table of candidate splits.

The trees are identical to those of ``BinnedRows``, because residual sums are exact in any order. Each level uses one
prefix sum over the rows sorted by each feature instead of a histogram per model, and counts rows with bitsets.
"""

import numpy as np

from saletide.learning.spec import TreeSize
from saletide.learning.trees import (
    MIN_GAIN,
    BinnedRows,
    LevelSplits,
    Trees,
    split_merits,
)

# The table is scanned once per level and node, so it is only faster while it fits in the CPU cache and nodes are few.
MAX_TABLE_CELLS = 1 << 19
MAX_TABLE_DEPTH = 4


def _pack_bits(mask: np.ndarray) -> np.ndarray:
    """Pack each row of a boolean matrix into 64-bit words."""
    words = np.zeros((len(mask), -(-mask.shape[1] // 64)), np.uint64)
    words.view(np.uint8)[:, : -(-mask.shape[1] // 8)] = np.packbits(mask, axis=1)
    return words


class SplitTable(BinnedRows):
    """Training rows stored as a left/right mask per candidate split. Split 0 is a no-op that sends all rows left."""

    def _bin(self, features: np.ndarray, edges: np.ndarray) -> None:
        feature, last_bin = np.nonzero(edges < np.inf)
        feature = np.append(0, feature)
        last_bin = np.append(self.offsets[1] - 1, last_bin)
        goes_left = features[feature] <= edges[feature, last_bin, None]
        bits = _pack_bits(goes_left)
        selected = slice(None)
        if self.size.feature_share == 1:
            # Deduplicate splits that partition the rows identically: without feature sampling, only the first can win.
            selected = np.sort(
                np.unique(bits.view(f"V{bits[0].nbytes}"), return_index=True)[1]
            )
        self.feature, self.last_bin, self.goes_left = (
            feature[selected],
            last_bin[selected],
            goes_left[selected],
        )
        self.bits, self.rows = np.ascontiguousarray(bits[selected].T), np.arange(
            features.shape[1]
        )
        self.root_counts = np.bitwise_count(self.bits).sum(axis=0, dtype=np.intp)
        # Concatenate each feature's sorted row indices up to its last split, so every left side is a contiguous range.
        lengths = np.zeros(len(features), np.intp)
        np.maximum.at(lengths, self.feature, self.root_counts)
        self.line = np.append(0, features.argsort(axis=1)[self.rows < lengths[:, None]])
        self.starts = (lengths.cumsum() - lengths)[self.feature]
        self.ends = self.starts + self.root_counts

    def _start_tree(self) -> None:
        super()._start_tree()
        self.sampled = self._is_sampled() if self.size.row_share < 1 else None

    def _counts(self, row_masks: np.ndarray) -> np.ndarray:
        """For each row mask, count the rows that each split sends left."""
        return np.bitwise_count(
            _pack_bits(row_masks).T[:, :, None] & self.bits[:, None]
        ).sum(axis=0, dtype=np.int32)

    def _sums(self, residuals: np.ndarray) -> np.ndarray:
        """For each residual vector, sum the residuals that each split sends left."""
        columns = np.zeros((len(self.rows), len(residuals) + len(residuals) % 2))
        columns[:, : len(residuals)] = residuals.T
        # View pairs of columns as complex numbers to accumulate two residual vectors in one operation.
        prefix_sums = columns.view(complex).take(self.line, axis=0)
        prefix_sums.cumsum(axis=0, out=prefix_sums)
        sums = prefix_sums.take(self.ends, axis=0) - prefix_sums.take(
            self.starts, axis=0
        )
        return sums.view(float).T[: len(residuals)]

    def _left_sides(self, level: int) -> np.ndarray:
        """Return row counts and residual sums left of each split, by node slot.

        A right child's statistics are computed by subtracting its sibling's from its parent's.
        """
        n_models, n_rows = self.residuals.shape
        left_stats = np.empty((2, n_models << level, len(self.feature)))
        if level == 0 and self.sampled is None:
            left_stats[0], left_stats[1] = self.root_counts, self._sums(self.residuals)
            return left_stats
        step = 2 if level else 1
        row_masks = self.slot[:, None] == np.arange(0, n_models << level, step).reshape(
            n_models, -1, 1
        )
        if self.sampled is not None:
            row_masks = row_masks & self.sampled
        left_stats[0, ::step] = self._counts(row_masks.reshape(-1, n_rows))
        left_stats[1, ::step] = self._sums(
            (row_masks * self.residuals[:, None]).reshape(-1, n_rows)
        )
        if level:
            np.subtract(self.parents, left_stats[:, ::2], out=left_stats[:, 1::2])
        return left_stats

    def splits(self, trees: Trees, level: int) -> LevelSplits:
        """Find the best splits for the next level and assign the rows to the resulting child nodes."""
        left_stats = self.parents = self._left_sides(level)
        scores = split_merits(
            left_stats,
            left_stats[..., :1],
            self.feature,
            len(self.offsets) - 1,
            self.size,
            self.tree,
        )
        slots = np.arange(len(scores))
        best = scores.argmax(axis=1)
        best *= scores[slots, best] > MIN_GAIN
        child_stats = np.empty((2, len(slots), 2))
        child_stats[..., 0] = left_stats[:, slots, best]
        child_stats[..., 1] = left_stats[..., 0] - child_stats[..., 0]
        gain = scores[slots, best].reshape(-1, 2**level)
        best = best.reshape(-1, 2**level)
        goes_left = self.goes_left.take(
            (best * len(self.rows)).take(self.slot) + self.rows
        )
        self.slot = 2 * self.slot + ~goes_left
        return LevelSplits(
            self.feature[best],
            self.last_bin[best],
            gain,
            *child_stats.reshape(2, len(best), -1),
        )

    def _descend(self, trees: Trees, level: int) -> None:
        """Do nothing, since ``splits`` has already assigned the rows to their child nodes."""


def build_local_training_rows(
    features: np.ndarray,
    labels: np.ndarray,
    edges: np.ndarray,
    mean: np.ndarray,
    size: TreeSize,
) -> BinnedRows:
    """Build a whole group's training rows as a ``SplitTable`` or ``BinnedRows``, whichever trains faster."""
    is_small = (
        size.depth <= MAX_TABLE_DEPTH
        and features.shape[1] * (edges < np.inf).sum() <= MAX_TABLE_CELLS
    )
    return (SplitTable if is_small else BinnedRows)(features, labels, edges, mean, size)
