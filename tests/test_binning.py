import numpy as np
import pytest

from saletide.learning.binning import ValueCounts


@pytest.mark.parametrize("n_rows", [1, 50, 9000])
def test_batched_value_counts_match_per_feature_counts(n_rows):
    rng = np.random.default_rng(4)
    edge_values = rng.choice([-0.0, 0.0, -np.inf, np.inf, np.nan], n_rows)
    features = np.stack(
        [np.ones(n_rows), np.ones(n_rows), edge_values, rng.normal(size=n_rows)]
    ).astype(np.float32)
    for values, value_counts in zip(
        features, ValueCounts.of_each(features), strict=True
    ):
        np.testing.assert_equal(
            vars(value_counts), vars(ValueCounts.of(*np.unique_counts(values)))
        )
