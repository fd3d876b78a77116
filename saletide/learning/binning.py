"""Compute a group's bin edges from all of its rows, using summaries that can be merged in any order."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

MAX_HISTOGRAM_CELLS = 2048


@dataclass(frozen=True)
class ValueCounts:
    """Row counts for each distinct value of a feature, in ascending order of value.

    Above ``MAX_HISTOGRAM_CELLS`` distinct values, those that differ only in their lowest ``dropped_bits`` bits share
    a cell, represented by its maximum in ``tops``. Every row is counted, however rare its value, and the quantization
    error is relative to the value.
    """

    tops: np.ndarray
    counts: np.ndarray
    dropped_bits: int

    @classmethod
    def of(
        cls, values: np.ndarray, counts: np.ndarray, dropped_bits: int = 0
    ) -> "ValueCounts":
        """Build value counts from float32 values, which need not be sorted."""
        order = values.argsort()
        # Adding zero normalizes -0.0 to 0.0.
        values = values[order] + 0
        cum_counts = counts[order].cumsum()
        while True:
            cells = values.view(np.uint32) >> dropped_bits
            is_cell_max = np.append(cells[1:] != cells[:-1], True)
            values = values[is_cell_max]
            cum_counts = cum_counts[is_cell_max]
            if len(values) <= MAX_HISTOGRAM_CELLS:
                cum_counts[1:] -= cum_counts[:-1]
                return cls(values, cum_counts, dropped_bits)
            dropped_bits += 1

    @classmethod
    def of_each(cls, features: np.ndarray) -> list["ValueCounts"]:
        """Build value counts for each feature (row) of a float32 matrix, using a single vectorized sort."""
        sorted_values = np.sort(features, axis=1).ravel() + 0
        n_rows = features.shape[1]
        is_run_end = np.append(
            sorted_values[1:] != sorted_values[:-1], True
        ) & ~np.isnan(sorted_values)
        is_run_end[n_rows - 1 :: n_rows] = True
        run_ends = np.flatnonzero(is_run_end)
        values = sorted_values[run_ends]
        counts = np.diff(run_ends, prepend=-1)
        bounds = run_ends.searchsorted(np.arange(len(features) + 1) * n_rows).tolist()
        parts = (
            (values[start:end], counts[start:end]) for start, end in pairwise(bounds)
        )
        return [
            cls(*part, 0) if len(part[0]) <= MAX_HISTOGRAM_CELLS else cls.of(*part)
            for part in parts
        ]

    def __add__(self, other: "ValueCounts") -> "ValueCounts":
        values = np.append(self.tops, other.tops)
        counts = np.append(self.counts, other.counts)
        return ValueCounts.of(
            values, counts, max(self.dropped_bits, other.dropped_bits)
        )

    def edges(self, n_bins: int) -> np.ndarray:
        """Return bin edges at midpoints between adjacent values, with one bin per value if ``n_bins`` allows.

        Otherwise use equal-frequency bins, capping each value's count at the bin size so that frequent values don't
        exhaust the bins. Two extra edges isolate the minimum and maximum values.
        """
        lower_indices = np.arange(len(self.tops) - 1)
        if len(self.tops) > n_bins:
            bins_left = np.arange(n_bins, 0, -1)
            bin_size = (np.sort(self.counts).cumsum()[::-1][:n_bins] / bins_left).min()
            cuts = (
                np.minimum(self.counts[:-2], bin_size)
                .cumsum()
                .searchsorted(bins_left[1:] * bin_size * (1 - 1e-9))
            )
            lower_indices = np.array(sorted({0, *cuts.tolist(), lower_indices[-1]}))
        lower = self.tops[lower_indices]
        upper = self.tops[lower_indices + 1]
        midpoints = lower / 2 + upper / 2
        return np.where(midpoints < upper, midpoints, lower)


@dataclass(frozen=True)
class Summary:
    """A group's summary statistics, computed before boosting: label moments and feature value counts."""

    rows: int
    mean: np.ndarray
    squared_error: np.ndarray
    features: list[ValueCounts]

    @classmethod
    def of(cls, features: np.ndarray, labels: np.ndarray) -> "Summary":
        """Summarize a block of rows. Summaries can be merged with ``+``."""
        mean = labels.mean(axis=1).clip(labels.min(axis=1), labels.max(axis=1))
        value_counts = ValueCounts.of_each(features.astype(np.float32, copy=False))
        return cls(
            labels.shape[1],
            mean,
            ((labels - mean[:, None]) ** 2).sum(axis=1),
            value_counts,
        )

    def __add__(self, other: "Summary") -> "Summary":
        n_rows = self.rows + other.rows
        delta = other.mean - self.mean
        return Summary(
            n_rows,
            self.mean + delta * (other.rows / n_rows),
            self.squared_error
            + other.squared_error
            + delta**2 * (self.rows * other.rows / n_rows),
            [left + right for left, right in zip(self.features, other.features)],
        )

    def bin_edges(self, n_bins: int) -> np.ndarray:
        """Return each feature's upper bin edges, padded with infinity for the last bin and any unused bins."""
        edges = np.full((len(self.features), n_bins + 2), np.inf, np.float32)
        for row, value_counts in zip(edges, self.features):
            feature_edges = value_counts.edges(n_bins)
            row[: len(feature_edges)] = feature_edges
        return edges
