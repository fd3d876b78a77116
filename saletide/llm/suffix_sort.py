"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorized across buckets.

Multikey quicksort orders the suffixes to a shallow depth. Each group that is still tied shares a long prefix
and is sorted with a blind trie, which inspects only the positions at which its members branch.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from saletide.llm.batches import concat_ranges

WORD_BYTES = 8
SHALLOW_DEPTH = 16
_COMPARISON_BATCH_SIZE = 2048
_LEADING_ZEROS = np.array([8 - byte.bit_length() for byte in range(256)])


def read_uint64_words(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each offset as a big-endian integer, which preserves lexicographic order."""
    return np.ndarray(len(data) - WORD_BYTES + 1, ">u8", data, strides=(1,)).astype(
        np.uint64
    )


def _multikey_quicksort(
    data: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    max_depth: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each bucket's suffixes sorted by their first ``max_depth`` bytes, and a mask of where tied groups start.

    Each iteration does a three-way partition of every active range around a pivot word. Only the partition equal to
    the pivot advances to the next word.
    """
    words = read_uint64_words(data)
    sorted_starts = np.empty_like(starts)
    is_group_start = np.zeros(len(starts), bool)
    output_offsets = np.cumsum(sizes) - sizes
    depths = np.zeros(len(sizes), np.int64)
    while len(sizes):
        range_offsets = np.cumsum(sizes) - sizes
        keys = words[starts + np.repeat(depths, sizes)]
        pivots = np.repeat(keys[range_offsets + rng.integers(sizes)], sizes)
        below, above = keys < pivots, keys > pivots
        n_below = np.add.reduceat(below, range_offsets)
        n_above = np.add.reduceat(above, range_offsets)
        starts = starts[
            np.argsort(above.view(np.int8) - below.view(np.int8), kind="stable")
        ]
        output_offsets = np.concatenate(
            (output_offsets, output_offsets + n_below, output_offsets + sizes - n_above)
        )
        depths = np.concatenate((depths, depths + WORD_BYTES, depths))
        sizes = np.concatenate((n_below, sizes - n_below - n_above, n_above))

        is_active = (sizes > 1) & (depths + WORD_BYTES <= max_depth)
        finished = np.flatnonzero(~is_active & (sizes > 0))
        needs_sorting = np.repeat(is_active, sizes)
        sorted_starts[concat_ranges(output_offsets[finished], sizes[finished])] = (
            starts[~needs_sorting]
        )
        is_group_start[output_offsets[finished]] = True
        active = np.flatnonzero(is_active)
        starts = starts[needs_sorting]
        output_offsets = output_offsets[active]
        depths = depths[active]
        sizes = sizes[active]
    return sorted_starts, is_group_start


class _BlindTries:
    """One binary blind trie per group of suffixes, all built together.

    ``links`` holds every trie's root, followed by two child slots for the node that each suffix may add. A link is a
    node index or the bitwise complement of a leaf index. A node stores only the ``branch_bit`` at which its subtrees
    diverge.
    """

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        is_group_start: np.ndarray,
        length: int,
    ):
        self.data = data
        self.starts = starts
        self.length = length
        self.trie = np.cumsum(is_group_start) - 1
        self.n_tries = int(is_group_start.sum())
        self.links = np.concatenate(
            (~np.flatnonzero(is_group_start), np.zeros(2 * len(starts), np.int64))
        )
        self.branch_bit = np.zeros(len(starts), np.int64)
        self.leaf = np.arange(len(starts))

    def _low_cell(self, nodes: np.ndarray) -> np.ndarray:
        return self.n_tries + 2 * nodes

    def _bit(self, suffixes: np.ndarray, bit_offsets: np.ndarray) -> np.ndarray:
        return (
            self.data[self.starts[suffixes] + (bit_offsets >> 3)]
            >> (7 - (bit_offsets & 7))
            & 1
        )

    def _descend(self, suffixes: np.ndarray, stop_bit: np.ndarray) -> np.ndarray:
        """Return the slot at which each suffix reaches a leaf, or a node that branches at ``stop_bit`` or later."""
        slots = self.trie[suffixes]
        active = np.arange(len(suffixes))
        while len(active):
            nodes = self.links[slots[active]]
            can_descend = (nodes >= 0) & (self.branch_bit[nodes] < stop_bit[active])
            active = active[can_descend]
            nodes = nodes[can_descend]
            slots[active] = self._low_cell(nodes) + self._bit(
                suffixes[active], self.branch_bit[nodes]
            )
        return slots

    def _common_bits(
        self, suffixes: np.ndarray, other_suffixes: np.ndarray
    ) -> np.ndarray:
        windows = sliding_window_view(self.data, self.length)
        lcp_bits = np.empty(len(suffixes), np.int64)
        for start in range(0, len(suffixes), _COMPARISON_BATCH_SIZE):
            chunk = slice(start, start + _COMPARISON_BATCH_SIZE)
            left = self.starts[suffixes[chunk]]
            right = self.starts[other_suffixes[chunk]]
            first_mismatch = (windows[left] != windows[right]).argmax(axis=1)
            difference = (
                self.data[left + first_mismatch] ^ self.data[right + first_mismatch]
            )
            lcp_bits[chunk] = np.where(
                difference,
                8 * first_mismatch + _LEADING_ZEROS[difference],
                8 * self.length,
            )
        return lcp_bits

    def insert(self, suffixes: np.ndarray) -> np.ndarray:
        """Insert each suffix by descending to a leaf, comparing with it once, and branching at the first differing bit.

        At most one node is inserted per edge in each call. Return the suffixes that must be retried.
        """
        leaves = ~self.links[
            self._descend(suffixes, np.full(len(suffixes), 8 * self.length))
        ]
        lcp_bits = self._common_bits(suffixes, leaves)
        is_duplicate = lcp_bits == 8 * self.length
        self.leaf[suffixes[is_duplicate]] = leaves[is_duplicate]
        suffixes = suffixes[~is_duplicate]
        lcp_bits = lcp_bits[~is_duplicate]
        slots, insert_indices = np.unique(
            self._descend(suffixes, lcp_bits), return_index=True
        )
        nodes = suffixes[insert_indices]
        self.branch_bit[nodes] = lcp_bits[insert_indices]
        side = self._bit(nodes, lcp_bits[insert_indices])
        self.links[self._low_cell(nodes) + side] = ~nodes
        self.links[self._low_cell(nodes) + 1 - side] = self.links[slots]
        self.links[slots] = nodes
        return np.delete(suffixes, insert_indices)

    def ranks(self) -> np.ndarray:
        """Return each suffix's rank: the number of leaves to the left of its own, across all tries."""
        levels, slots = [], np.arange(self.n_tries)
        while len(slots := slots[self.links[slots] >= 0]):
            left = self._low_cell(self.links[slots])
            levels.append((slots, left))
            slots = np.concatenate((left, left + 1))
        is_leaf = self.links < 0
        leaf_counts = is_leaf.astype(np.int64)
        rank_offsets = np.zeros(len(self.links), np.int64)
        for slots, left in reversed(levels):
            leaf_counts[slots] = leaf_counts[left] + leaf_counts[left + 1]
        rank_offsets[1 : self.n_tries] = np.cumsum(leaf_counts[: self.n_tries - 1])
        for slots, left in levels:
            rank_offsets[left], rank_offsets[left + 1] = (
                rank_offsets[slots],
                rank_offsets[slots] + leaf_counts[left],
            )
        ranks = np.empty(len(self.starts), np.int64)
        ranks[~self.links[is_leaf]] = rank_offsets[is_leaf]
        return ranks[self.leaf]


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, bucket_sizes: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each bucket's suffix array, sorted by the first ``length`` bytes, and ranks that tie on equal prefixes.

    ``starts`` holds the suffix offsets, grouped by bucket. Each suffix must have ``length`` bytes available in
    ``data``, and ``length`` must be at least ``WORD_BYTES``.
    """
    rng = np.random.default_rng(0)
    starts, is_group_start = _multikey_quicksort(
        data, starts, bucket_sizes, min(SHALLOW_DEPTH, length), rng
    )
    tries = _BlindTries(data, starts, is_group_start, length)
    pending = np.flatnonzero(~is_group_start)
    while len(pending):
        pending = rng.permutation(tries.insert(pending))
    ranks = tries.ranks()
    order = np.argsort(ranks, kind="stable")
    return starts[order], ranks[order]
