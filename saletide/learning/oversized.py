"""Distributed histogram learner for groups too large for one task: the occasional huge game and large shared models.

It produces the same trees as single-task training, using one or two bytes per value. Each pass over the rows grows one
tree level for all keys and labels. Executors aggregate the histograms and find the splits, and only the splits are
collected to the driver. Training rows are never collected; long fits shuffle the binned rows once, short fits never.
"""

from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import replace
from functools import partial, reduce
from itertools import groupby
from operator import add, iadd, itemgetter

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from saletide.learning.binning import Summary
from saletide.learning.blocks import to_compressed_blocks, decompressed
from saletide.learning.means import fit_means
from saletide.learning.merging import merge_alike
from saletide.learning.packing import packed
from saletide.learning.pipelines import run_concurrently
from saletide.learning.spec import ModelSpec, TreeSize
from saletide.learning.trees import (
    BinnedColumns,
    LevelSplits,
    Trees,
    find_best_splits,
    boost,
    cell_offsets,
    build_model_record,
)
from saletide.sources.files import resolve_hadoop_path
from saletide.workspace import enable_checkpoints

# The driver holds the trees for all keys, at 13 bytes per split and its leaf.
MAX_GROWING_SPLITS = 50_000_000
TREES_PER_CHECKPOINT = 20
# With fewer passes, shuffling the binned rows into balanced partitions costs more than it saves.
MIN_PACKED_LEVELS = 50
_LEAVES_PER_REDUCER = 4096
# Until the uncached trees reach this many leaves, recomputing residuals on each pass is cheaper than re-caching.
_LEAVES_PER_CACHE = 64


def _merge_level_histograms(
    one: dict[int, np.ndarray], other: dict[int, np.ndarray]
) -> dict[int, np.ndarray]:
    return (
        one
        | other
        | {level: one[level] + other[level] for level in one.keys() & other.keys()}
    )


def _fill_sibling_histograms(
    by_level: dict[int, np.ndarray], is_counted: list[np.ndarray]
) -> np.ndarray:
    """Return the histograms for a tree's deepest level, deriving uncounted nodes as parent minus sibling."""
    histograms = by_level[0]
    for level, nodes in enumerate(map(np.flatnonzero, is_counted[1:]), start=1):
        parents = histograms
        histograms = np.zeros((2, 2**level, histograms.shape[-1]))
        histograms[:, ::2] = parents
        histograms[:, nodes], histograms[:, nodes ^ 1] = (
            by_level[level],
            parents[:, nodes >> 1] - by_level[level],
        )
    return histograms


def _smaller_child_mask(splits: LevelSplits) -> np.ndarray:
    """Return a mask, indexed by model and next-level node, of the smaller child of each split with positive gain."""
    right_is_smaller = splits.rows[:, 1::2] < splits.rows[:, ::2]
    is_smaller = (
        np.stack([~right_is_smaller, right_is_smaller], axis=-1)
        & (splits.gain > 0)[..., None]
    )
    return is_smaller.reshape(splits.rows.shape)


class _DistributedRows:
    """``TrainingRows`` backed by a cached RDD of blocks. Models are ordered by key, then by label."""

    def __init__(
        self,
        spark: SparkSession,
        blocks: RDD,
        edges: dict[tuple, np.ndarray],
        n_labels: int,
        size: TreeSize,
    ):
        self.spark, self.size, self.tree = spark, size, 0
        self.models = {
            key: slice(index * n_labels, (index + 1) * n_labels)
            for index, key in enumerate(edges)
        }
        self.offsets = [cell_offsets(key_edges) for key_edges in edges.values()]
        self.blocks = self.cached = blocks.persist(StorageLevel.MEMORY_AND_DISK)
        self.uncached_leaves = 0
        self.outdated: list[RDD] = []
        self.own_checkpoints: list[str] = []
        n_models = len(edges) * n_labels
        n_cores = spark.sparkContext.defaultParallelism
        self.n_reducers = max(
            min(n_models, n_cores), (n_models << size.depth) // _LEAVES_PER_REDUCER
        )
        # Per level of the current trees: the nodes to build histograms for, and those histograms partitioned by model.
        self.is_counted = [np.ones((n_models, 1), bool)]
        self.counted: RDD | None = None

    def _release(self, checkpoints_kept: int) -> None:
        while self.outdated:
            self.outdated.pop().unpersist()
        while len(self.own_checkpoints) > checkpoints_kept:
            file_system, path = resolve_hadoop_path(
                self.spark, self.own_checkpoints.pop(0)
            )
            file_system.delete(path, True)

    def splits(self, trees: Trees, level: int) -> LevelSplits:
        """Find the best splits for a level using histogram subtraction.

        Only the smaller sibling's histogram is built. Parent histograms are re-read from earlier shuffle output.
        """
        model_slices = self.models
        size = self.size
        tree_index = self.tree
        is_counted = self.is_counted[: level + 1]
        offsets = self.offsets
        n_labels = len(is_counted[0]) // len(model_slices)

        def build_histograms(
            blocks: Iterator[tuple[tuple, BinnedColumns]],
        ) -> Iterator[tuple[int, dict]]:
            for key, key_blocks in groupby(blocks, itemgetter(0)):
                model_slice = model_slices[key]
                slots = np.flatnonzero(is_counted[level][model_slice])
                total = reduce(
                    iadd,
                    (
                        block.histograms(trees[model_slice], level, slots)
                        for _, block in key_blocks
                    ),
                )
                for label in range(n_labels):
                    yield model_slice.start + label, {
                        level: total.compress(slots >> level == label, axis=1)
                    }

        def select_splits(pair: tuple[int, dict]) -> tuple[int, LevelSplits]:
            model, by_level = pair
            histograms = _fill_sibling_histograms(
                by_level, [mask[model] for mask in is_counted]
            )
            return model, find_best_splits(
                histograms[:, None], offsets[model // n_labels], size, tree_index
            )

        level_histograms = self.blocks.mapPartitions(build_histograms).partitionBy(
            self.n_reducers
        )
        self.counted = (
            self.counted.union(level_histograms) if level else level_histograms
        )
        best_splits = (
            self.counted.reduceByKey(_merge_level_histograms, self.n_reducers)
            .map(select_splits)
            .collectAsMap()
        )
        if level == 0 and self.blocks.isCheckpointed():
            self.own_checkpoints.append(self.blocks.getCheckpointFile())
        self._release(checkpoints_kept=1)
        level_splits = LevelSplits(
            *map(
                np.vstack,
                zip(*[best_splits[model] for model in range(len(best_splits))]),
            )
        )
        self.is_counted = [*is_counted, _smaller_child_mask(level_splits)]
        return level_splits

    def subtract(self, trees: Trees) -> None:
        model_slices = self.models

        def update_residuals(
            pair: tuple[tuple, BinnedColumns],
        ) -> tuple[tuple, BinnedColumns]:
            pair[1].subtract(trees[model_slices[pair[0]]])
            return pair

        self.blocks = self.blocks.map(update_residuals)
        self.tree += 1
        self.uncached_leaves += 2**self.size.depth
        if self.tree == self.size.trees:
            return
        needs_checkpoint = self.tree % TREES_PER_CHECKPOINT == 0
        if needs_checkpoint or self.uncached_leaves >= _LEAVES_PER_CACHE:
            self.outdated.append(self.cached)
            self.cached, self.uncached_leaves = (
                self.blocks.persist(StorageLevel.MEMORY_AND_DISK),
                0,
            )
        if needs_checkpoint:
            enable_checkpoints(self.spark)
            self.blocks.checkpoint()

    def removed_error(self) -> np.ndarray:
        reductions = (
            self.blocks.mapValues(BinnedColumns.removed_error)
            .reduceByKey(add, self.n_reducers)
            .collectAsMap()
        )
        return np.concatenate([reductions[key] for key in self.models])

    def close(self) -> None:
        self.outdated.append(self.cached)
        self._release(checkpoints_kept=0)


def _boost_labels(
    spark: SparkSession,
    blocks: RDD,
    summaries: RDD,
    spec: ModelSpec,
    size: TreeSize,
    as_spark_ml: bool,
) -> Iterator[tuple[tuple, dict]]:
    """Fit all labels with the given tree size, yielding ``((*key, label), model)`` pairs."""
    labels = spec.labels_by_size[size]
    stats_by_key = summaries.mapValues(
        lambda s: (replace(s, features=[]), s.bin_edges(size.bins))
    ).collectAsMap()
    moments, edges = (
        {key: stats[i] for key, stats in stats_by_key.items()} for i in (0, 1)
    )

    def bin_rows(pair: tuple[tuple, list[np.ndarray]]) -> tuple[tuple, BinnedColumns]:
        key, (features, targets) = pair
        return key, BinnedColumns(
            features, targets[labels], edges[key], moments[key].mean[labels], size
        )

    model_ids = [(key, label) for key in stats_by_key for label in labels]
    binned = blocks.map(bin_rows)
    if size.row_share == 1:
        binned = binned.mapPartitions(merge_alike)
    if size.trees * size.depth >= MIN_PACKED_LEVELS:
        binned = packed(binned, {key: summary.rows for key, summary in moments.items()})
    with closing(_DistributedRows(spark, binned, edges, len(labels), size)) as rows:
        for (key, label), result in zip(
            model_ids,
            boost(rows, len(model_ids), len(spec.features), size, as_spark_ml),
        ):
            yield (*key, spec.labels[label]), build_model_record(
                moments[key], label, edges[key], *result
            )


def fit_oversized(
    rows: DataFrame, keys: Sequence[str], spec: ModelSpec, as_spark_ml: bool = False
) -> DataFrame:
    """Return the model table for groups with string or integer keys, or for all rows if ``keys`` is empty."""
    if not spec.has_trees:
        return fit_means(rows, keys, spec)
    spark, fitted_models = rows.sparkSession, {}
    vectors_df = rows.select(*keys, *spec.training_vectors())
    row_bytes = 4 * len(spec.features) + 8 * len(spec.labels)
    cached_blocks = to_compressed_blocks(vectors_df, keys, row_bytes).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    blocks = cached_blocks.map(decompressed)
    try:
        summaries = blocks.mapValues(lambda block: Summary.of(*block)).reduceByKey(add)
        n_rows = summaries.mapValues(lambda summary: summary.rows).collectAsMap()
        if (
            len(n_rows) * sum(size.trees << size.depth for size in spec.sizes.values())
            > MAX_GROWING_SPLITS
        ):
            raise ValueError(
                f"Too many large groups to fit at once ({len(n_rows)}); let tasks take more rows"
            )
        # Fit tree sizes concurrently to keep the cluster busy while any one fit waits for its splits.
        sizes = spec.labels_by_size if n_rows else ()
        fits = {
            size: partial(
                dict, _boost_labels(spark, blocks, summaries, spec, size, as_spark_ml)
            )
            for size in sizes
        }
        for models in run_concurrently(spark, fits).values():
            fitted_models.update(models)
    finally:
        cached_blocks.unpersist()
    return spec.model_table(rows, keys, n_rows, fitted_models)
