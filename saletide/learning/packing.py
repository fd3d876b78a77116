"""Repartition binned rows for fits that make hundreds of passes over the data.

Each pass has overhead per task, per block and per key in a task. To reduce it, the rows are shuffled once into
equal-sized partitions and stored by key in large blocks. The partition count is a multiple of the core count, so tasks
run in full waves.
"""

import math
from collections.abc import Iterator, Mapping
from copy import copy
from itertools import accumulate, pairwise

import numpy as np
from pyspark import RDD

from saletide.learning.merging import BLOCK_ROWS, rebuild_blocks_by_key
from saletide.learning.trees import BinnedColumns

_ROWS_PER_TASK = 1 << 22


def _get_row_arrays(block: BinnedColumns) -> dict[str, np.ndarray]:
    return {
        name: array
        for name, array in vars(block).items()
        if name in ("bins", "residuals", "hashes", "counts")
    }


def _with_row_arrays(
    block: BinnedColumns, arrays: dict[str, np.ndarray]
) -> BinnedColumns:
    block = copy(block)
    vars(block).update(arrays)
    block.initial_error = block.error()
    return block


def _slice_block(block: BinnedColumns, start: int, end: int) -> BinnedColumns:
    return _with_row_arrays(
        block,
        {
            name: array[..., start:end].copy()
            for name, array in _get_row_arrays(block).items()
        },
    )


def _coalesce_blocks(blocks: list[BinnedColumns]) -> Iterator[BinnedColumns]:
    arrays = {
        name: np.hstack([getattr(block, name) for block in blocks])
        for name in _get_row_arrays(blocks[0])
    }
    combined = _with_row_arrays(blocks[0], arrays)
    n_rows = arrays["bins"].shape[1]
    bounds = np.linspace(0, n_rows, math.ceil(n_rows / BLOCK_ROWS) + 1, dtype=int)
    return (_slice_block(combined, start, end) for start, end in pairwise(bounds))


def packed(blocks: RDD, n_rows: Mapping[tuple, int]) -> RDD:
    """Repartition newly binned ``(key, block)`` pairs into partitions of equal, bounded size.

    ``n_rows`` maps each key to its row count.
    """
    n_cores = blocks.context.defaultParallelism
    total_rows = sum(n_rows.values())
    n_tasks = n_cores * math.ceil(total_rows / (n_cores * _ROWS_PER_TASK))
    # Give each key a contiguous partition range proportional to its row count, and split its blocks across that range.
    key_ranges = dict(
        zip(
            n_rows,
            pairwise(
                offset * n_tasks / total_rows
                for offset in accumulate(n_rows.values(), initial=0)
            ),
        )
    )

    def split_block(
        pair: tuple[tuple, BinnedColumns],
    ) -> Iterator[tuple[int, tuple[tuple, BinnedColumns]]]:
        (key, block), (low, high) = pair, key_ranges[pair[0]]
        fractions = (
            np.arange(math.floor(low), math.ceil(high) + 1).clip(low, high) - low
        ) / (high - low)
        for partition_id, (start, end) in enumerate(
            pairwise(np.rint(fractions * block.bins.shape[1]).astype(int)), int(low)
        ):
            if start < end:
                yield partition_id, (key, _slice_block(block, start, end))

    def compact(
        pairs: Iterator[tuple[tuple, BinnedColumns]],
    ) -> Iterator[tuple[tuple, BinnedColumns]]:
        return rebuild_blocks_by_key(pairs, _coalesce_blocks)

    return (
        blocks.mapPartitions(compact)
        .flatMap(split_block)
        .partitionBy(n_tasks)
        .values()
        .mapPartitions(compact)
    )
