"""Test that merging identically binned rows reduces the rows scanned per pass without changing the trees."""

import numpy as np
import pytest

from saletide.learning import merging
from saletide.learning.binning import Summary
from saletide.learning.spec import TreeSize
from saletide.learning.trees import BinnedColumns, boost

SIZE = TreeSize(trees=4, depth=3, rate=0.4, bins=16, min_leaf_rows=30)


def make_binned_blocks(
    n_features: int, n_blocks: int
) -> list[tuple[tuple, BinnedColumns]]:
    """Build binned blocks totalling 6,000 rows with 200 distinct feature combinations."""
    rng = np.random.default_rng(6)
    features = rng.integers(16, size=(n_features, 200)).astype(np.float32)[
        :, np.arange(6000) % 200
    ]
    labels = features[:2] * features[-2:] + rng.normal(size=(2, 6000))
    summary = Summary.of(features, labels)
    parts = zip(np.hsplit(features, n_blocks), np.hsplit(labels, n_blocks))
    return [
        ((), BinnedColumns(*part, summary.bin_edges(SIZE.bins), summary.mean, SIZE))
        for part in parts
    ]


@pytest.mark.parametrize("n_features", [8, 53])
def test_merged_rows_produce_identical_trees(n_features):
    ((_, unmerged),), ((_, merged),) = make_binned_blocks(
        n_features, 1
    ), merging.merge_alike(make_binned_blocks(n_features, 4))
    assert merged.counts.tolist() == [30] * 200
    boost_results = (boost(block, 2, n_features, SIZE) for block in (unmerged, merged))
    for (expected_trees, expected_gain, expected_error), (trees, gain, error) in zip(
        *boost_results, strict=True
    ):
        np.testing.assert_equal(
            (vars(trees), gain), (vars(expected_trees), expected_gain)
        )
        assert error == pytest.approx(expected_error, rel=1e-12)


def test_merging_limits_buffered_rows_and_keeps_keys_separate(monkeypatch):
    monkeypatch.setattr(merging, "MERGED_BYTES", 3000 * 24)
    keyed_blocks = [
        ((index % 2,), block)
        for index, (_, block) in enumerate(make_binned_blocks(8, 6))
    ]
    merged_counts = [
        (key, block.counts.sum()) for key, block in merging.merge_alike(keyed_blocks)
    ]
    assert merged_counts == [((0,), 2000), ((1,), 1000), ((1,), 2000), ((0,), 1000)]


def test_small_blocks_of_distinct_rows_are_merged_into_one():
    features = (
        np.random.default_rng(7).integers(16, size=(12, 100_000)).astype(np.float32)
    )
    summary = Summary.of(features, features[:1])
    edges = summary.bin_edges(SIZE.bins)
    blocks = [
        ((), BinnedColumns(part, part[:1], edges, summary.mean, SIZE))
        for part in np.hsplit(features, 5)
    ]
    assert [block.counts.sum() for _, block in merging.merge_alike(blocks)] == [100_000]
