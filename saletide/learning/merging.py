"""Deduplicate training rows that have identical binned features.

No split can separate such rows, so a single row with their count and summed residuals produces identical trees.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from copy import copy

import numpy as np

from saletide.learning.trees import BinnedColumns

# Buffer size for a task's binned rows. A larger buffer would find more duplicates.
MERGED_BYTES = 64 << 20
BLOCK_ROWS = 1 << 17


def _factorize_bins(bins: np.ndarray, bin_counts: list[int]) -> np.ndarray:
    """Return a dense, zero-based ID for each row's combination of bins."""
    codes = np.zeros(bins.shape[1], np.int64)
    n_codes = 1
    for feature_bins, n_bins in zip(bins, bin_counts):
        if n_codes * n_bins >= 2**63:
            unique_codes, codes = np.unique_inverse(codes)
            n_codes = len(unique_codes)
        codes *= n_bins
        codes += feature_bins
        n_codes *= n_bins
    return np.unique_inverse(codes)[1]


def _merge_duplicate_rows(blocks: list[BinnedColumns]) -> Iterator[BinnedColumns]:
    bins = np.hstack([b.bins for b in blocks])
    residuals = np.hstack([b.residuals for b in blocks])
    codes = _factorize_bins(bins, np.diff(blocks[0].offsets).tolist())
    counts = np.bincount(codes).astype(np.int32)
    sums = np.stack([np.bincount(codes, r) for r in residuals])
    unique_indices = np.empty(len(counts), np.intp)
    unique_indices[codes] = np.arange(len(codes))
    for start in range(0, len(counts), BLOCK_ROWS):
        block = copy(blocks[0])
        chunk = slice(start, start + BLOCK_ROWS)
        block.bins, block.counts, block.residuals = (
            bins.take(unique_indices[chunk], 1),
            counts[chunk],
            sums[:, chunk].copy(),
        )
        block.initial_error = block.error()
        yield block


def rebuild_blocks_by_key(
    blocks: Iterable[tuple[tuple, BinnedColumns]],
    rebuild: Callable[[list[BinnedColumns]], Iterator[BinnedColumns]],
) -> Iterator[tuple[tuple, BinnedColumns]]:
    """Apply ``rebuild`` to each key's blocks within a partition, buffering about ``MERGED_BYTES`` at a time."""
    buffers, buffered_bytes = defaultdict(list), 0

    def flush() -> Iterator[tuple[tuple, BinnedColumns]]:
        return (
            (key, block) for key in list(buffers) for block in rebuild(buffers.pop(key))
        )

    for key, block in blocks:
        buffers[key].append(block)
        buffered_bytes += block.bins.nbytes + block.residuals.nbytes
        if buffered_bytes >= MERGED_BYTES:
            yield from flush()
            buffered_bytes = 0
    yield from flush()


def merge_alike(
    blocks: Iterable[tuple[tuple, BinnedColumns]],
) -> Iterator[tuple[tuple, BinnedColumns]]:
    """Merge duplicate rows per key in a partition's newly binned blocks. Not compatible with row subsampling."""
    return rebuild_blocks_by_key(blocks, _merge_duplicate_rows)
