"""Tests that each distributed training pass aggregates only the rows needed for the next splits."""

import pickle
from contextlib import closing
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark import RDD

from saletide.learning import blocks, oversized
from saletide.learning.binning import Summary
from saletide.learning.spec import TreeSize
from saletide.learning.trees import BinnedColumns, BinnedRows, boost
from saletide.workspace import ship_package

SIZE = TreeSize(trees=2, depth=6, rate=0.5)


def make_training_group(size: TreeSize) -> tuple:
    """Build 3,000 training rows with three labels: noisy, separable by a single split, and constant."""
    rng = np.random.default_rng(3)
    features = np.stack(
        [rng.integers(n, size=3000) for n in (2, 7, 900, 3, 40)]
    ).astype(np.float32)
    labels = np.stack(
        [
            features[1] * features[4] + rng.normal(size=3000),
            4.0 * features[0],
            np.full(3000, 2.5),
        ]
    )
    summary = Summary.of(features, labels)
    return features, labels, summary.bin_edges(size.bins), summary.mean, size


@pytest.mark.parametrize("size", [SIZE, SIZE.regularised()])
def test_shuffling_only_smaller_sibling_histograms_matches_local_training(spark, size):
    features, labels, edges, *rest = training_args = make_training_group(size)
    chunks = [
        ((), BinnedColumns(*chunk, edges, *rest))
        for chunk in zip(np.hsplit(features, 6), np.hsplit(labels, 6))
    ]
    ship_package(spark)
    with closing(
        oversized._DistributedRows(
            spark, spark.sparkContext.parallelize(chunks, 2), {(): edges}, 3, size
        )
    ) as rows:
        distributed_results = boost(rows, 3, 5, size)
        shuffled = rows.counted.values().collect()
    local_results = boost(BinnedRows(*training_args), 3, 5, size)
    for (expected, expected_gain, _), (trees, gain, _) in zip(
        local_results, distributed_results, strict=True
    ):
        np.testing.assert_equal((vars(trees), gain), (vars(expected), expected_gain))
    root_count, *deeper_counts = (
        sum(hists[level][0].sum() for hists in shuffled if level in hists)
        for level in range(size.depth)
    )
    assert 0 < max(deeper_counts) <= root_count / 2


def test_histograms_skip_unsampled_features():
    rows = BinnedColumns(*make_training_group(SIZE.regularised()))
    rows._bundles = Mock(wraps=rows._bundles)
    boost(rows, 3, 5, rows.size)
    assert {len(call.args[0]) for call in rows._bundles.call_args_list} == {4}


@pytest.mark.parametrize(
    ("trees", "depth", "n_copies"), [(4, 2, 1), (4, 5, 2), (2, 6, 2)]
)
def test_rows_are_recached_only_after_leaf_threshold(
    spark, monkeypatch, trees, depth, n_copies
):
    size = TreeSize(trees, depth, rate=0.5).regularised()
    cached_rdds = []
    persist = RDD.persist
    monkeypatch.setattr(
        RDD,
        "persist",
        lambda rdd, level: cached_rdds.append(rdd) or persist(rdd, level),
    )
    training_args = make_training_group(size)
    ship_package(spark)
    chunks_rdd = spark.sparkContext.parallelize(
        [((), BinnedColumns(*training_args))], 1
    )
    with closing(
        oversized._DistributedRows(spark, chunks_rdd, {(): training_args[2]}, 3, size)
    ) as rows:
        distributed_results = boost(rows, 3, 5, size)
    local_results = boost(BinnedRows(*training_args), 3, 5, size)
    for (expected, *expected_errors), (actual, *errors) in zip(
        local_results, distributed_results, strict=True
    ):
        np.testing.assert_equal(
            (vars(actual), errors), (vars(expected), expected_errors)
        )
    assert len(cached_rdds) == n_copies and not any(
        rdd.is_cached for rdd in cached_rdds
    )


def test_block_compression_is_lossless(spark):
    df = spark.range(3000, numPartitions=1).selectExpr(
        "array_repeat(float(id div 100), 50) AS features"
    )
    (block,) = blocks.to_compressed_blocks(df).collect()
    _, (features,) = blocks.decompressed(block)
    np.testing.assert_array_equal(features, np.tile(np.arange(3000) // 100, (50, 1)))
    assert len(pickle.dumps(block)) < features.nbytes / 10
