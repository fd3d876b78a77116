import json

import numpy as np
import pandas as pd
import pytest

from saletide.forecasting.ensemble import Stack
from saletide.learning.spec import TreeSize
from saletide.operators.feature_tables import (
    POOLED_CALENDAR_FEATURES,
    POOLED_FEATURES,
    POOLED_LABELS,
    RECORD_FEATURES,
)
from tests.compare import run_reference_query

SIZE = TreeSize(trees=3, depth=2, rate=0.7, bins=16)


@pytest.fixture(scope="module")
def table(market_dir) -> pd.DataFrame:
    return (
        run_reference_query(market_dir, "pooled_feature_table")
        .to_pandas()
        .sort_values(["record_date", "seq"])
    )


def test_feature_lists_are_complete_and_unique():
    assert len(set(POOLED_FEATURES)) == len(POOLED_FEATURES) == 53
    assert len(set(RECORD_FEATURES)) == len(RECORD_FEATURES) == 66


def test_stack_matches_ridge_regression_with_unpenalised_intercept(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"a": rng.normal(50, 1, 30), "constant": 4.0})
    pdf = pdf.assign(twin=1.02 * pdf.a, y=3 * pdf.a + rng.normal(size=30))
    stack = Stack.fit(spark.createDataFrame(pdf), ["a", "constant", "twin"], "y")
    design_matrix = np.vstack(
        [pdf[["a", "constant", "twin"]].assign(one=1.0), np.eye(3, 4)]
    )
    expected = np.linalg.lstsq(design_matrix, [*pdf.y, 0, 0, 0])[0]
    np.testing.assert_allclose(
        [*stack.weights.values(), stack.intercept], expected, atol=1e-8
    )


def reference_exponential_smoothing(
    values: np.ndarray, alpha: float
) -> tuple[float, float]:
    fitted = [values[0]]
    for value in values[:-1]:
        fitted.append(alpha * value + (1 - alpha) * fitted[-1])
    return ((values - fitted) ** 2).sum(), fitted[-1]
