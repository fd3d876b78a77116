"""Test that split-table and histogram training produce the same trees for small groups."""

import numpy as np
import pytest

from saletide.learning.binning import Summary
from saletide.learning.small_groups import SplitTable, build_local_training_rows
from saletide.learning.spec import LARGE, QUICK, SMALL, TreeSize
from saletide.learning.trees import BinnedRows, boost


def make_training_group(n_rows: int, size: TreeSize) -> tuple:
    rng = np.random.default_rng(n_rows)
    features = np.stack(
        [rng.integers(n, size=n_rows) for n in (3, 1, 7, 900, 2, 40)]
    ).astype(np.float32)
    features = np.vstack([features, 2 * features[2], -features[5]])
    labels = np.vstack(
        [
            features[[2, 3]] * features[[0, 5]] + rng.normal(size=(2, n_rows)),
            np.full(n_rows, 3.3),
        ]
    )
    summary = Summary.of(features, labels)
    return features, labels, summary.bin_edges(size.bins), summary.mean, size


@pytest.mark.parametrize("n_rows", [1, 2, 9, 64, 1500])
@pytest.mark.parametrize(
    "size",
    [QUICK, SMALL, QUICK.regularised(), TreeSize(5, 4, 0.3).lightly_regularised()],
)
def test_split_table_and_histograms_produce_identical_trees(n_rows, size):
    training_args = make_training_group(n_rows, size)
    split_table = build_local_training_rows(*training_args)
    assert isinstance(split_table, SplitTable)
    histogram_fits, split_table_fits = (
        boost(rows, 3, 8, size) for rows in (BinnedRows(*training_args), split_table)
    )
    for (expected_trees, *expected_errors), (trees, *errors) in zip(
        histogram_fits, split_table_fits, strict=True
    ):
        np.testing.assert_equal(
            (vars(trees), errors), (vars(expected_trees), expected_errors)
        )


@pytest.mark.parametrize(("n_rows", "size"), [(50_000, QUICK), (100, LARGE)])
def test_large_groups_and_deep_trees_use_histograms(n_rows, size):
    assert (
        type(build_local_training_rows(*make_training_group(n_rows, size)))
        is BinnedRows
    )


def test_split_table_uses_under_two_bytes_per_row_per_split():
    split_table = build_local_training_rows(
        *make_training_group(1500, TreeSize(5, 3, 0.3, bins=254))
    )
    assert (
        sum(
            attr.nbytes
            for attr in vars(split_table).values()
            if isinstance(attr, np.ndarray)
        )
        < 2 * split_table.goes_left.size
    )
