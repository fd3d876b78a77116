"""Tests that training cost scales with a tree's actual node count, not the maximum for its depth."""

from unittest.mock import Mock

import numpy as np
import pytest

from saletide.learning import trees
from saletide.learning.binning import Summary
from saletide.learning.spec import TreeSize


def test_split_search_stops_at_leaf_nodes(monkeypatch):
    monkeypatch.setattr(
        trees, "split_merits", split_spy := Mock(wraps=trees.split_merits)
    )
    size = TreeSize(trees=1, depth=7, rate=1.0)
    features = np.arange(40, dtype=np.float32)[None]
    labels = np.where(features < 10, 0.0, 8.0)
    summary = Summary.of(features, labels)
    edges = summary.bin_edges(size.bins)
    (fit_result,) = trees.boost(
        trees.BinnedRows(features, labels, edges, summary.mean, size), 1, 1, size
    )
    assert (
        trees.Predictor(trees.build_model_record(summary, 0, edges, *fit_result))(
            features
        ).tolist()
        == labels[0].tolist()
    )
    assert sum(call.args[0].shape[1] for call in split_spy.call_args_list) == 3


@pytest.mark.parametrize("min_leaf_rows", [1, 2, 5])
@pytest.mark.parametrize("n_rows", [0, 1, 4, 9, 10, 23])
def test_rejects_only_splits_violating_min_leaf_rows(n_rows, min_leaf_rows):
    counts = np.arange(n_rows + 1.0)
    size = TreeSize(1, 1, 1.0, min_leaf_rows=min_leaf_rows)
    left = np.stack([counts, counts + 1])[:, None]
    total = np.array([n_rows, 0.0]).reshape(2, 1, 1)
    (split_scores,) = trees.split_merits(
        left, total, np.zeros(len(counts), int), 1, size, 0
    )
    assert (split_scores != 0).tolist() == (
        np.minimum(counts, n_rows - counts) >= min_leaf_rows
    ).tolist()
