"""Test coefficient significance and confidence bands on many games simulated from one known VAR process."""

import numpy as np
import pandas as pd
import pytest

from saletide.timeseries import inference
from saletide.timeseries.autoregression import fit_autoregressions
from saletide.workspace import materialize

SHOPS = ["61", "7"]
# The first shop affects the second with a one-week lag, but not vice versa.
EFFECTS = np.array([[0.5, 0.0], [0.4, 0.2]])
SHOCKS = np.array([[2.0, 0.0], [1.0, 3.0]])


@pytest.fixture(scope="module")
def fits(spark):
    values = np.random.default_rng(0).normal(size=(400, 150, 2)) @ SHOCKS.T
    for week in range(1, len(values)):
        values[week] += values[week - 1] @ EFFECTS.T
    panel = [
        (str(game), 0, shop, rank, False, values[:, game, rank].tolist())
        for game in range(150)
        for rank, shop in enumerate(SHOPS)
    ]
    columns = [
        "app_id",
        "first_week",
        "shop_id",
        "variance_rank",
        "is_differenced",
        "panel_value",
    ]
    return materialize(
        fit_autoregressions(spark.createDataFrame(panel, columns)).repartition(4)
    )


def compute_coverage(bands: pd.DataFrame) -> float:
    early_bands = bands[(bands.step_no <= 2) & (bands.std_error > 0)]
    true_responses = [
        (np.linalg.matrix_power(EFFECTS, step) @ SHOCKS)[
            SHOPS.index(response), SHOPS.index(shock)
        ]
        for step, response, shock in zip(
            early_bands.step_no, early_bands.response_shop_id, early_bands.shock_shop_id
        )
    ]
    return (
        (early_bands.lower_bound <= true_responses)
        & (true_responses <= early_bands.upper_bound)
    ).mean()


def test_detects_true_effects_with_nominal_false_positive_rate(fits):
    results = inference.run_coefficient_tests(fits).where("lag_weeks <= 1").toPandas()
    by_shop_pair = results.groupby(["cause_shop_id", "effect_shop_id"])
    assert by_shop_pair.is_significant.mean()["61", "7"] == 1
    assert (
        0.02
        < by_shop_pair.is_significant.mean()[
            [("7", "61"), ("const", "61"), ("const", "7")]
        ].mean()
        < 0.09
    )
    true_effects = pd.DataFrame(EFFECTS, SHOPS, SHOPS).assign(const=0.0)
    true_coefficients = [
        true_effects.at[pair]
        for pair in zip(results.effect_shop_id, results.cause_shop_id)
    ]
    assert (
        (results.coefficient - true_coefficients) / results.std_error
    ).std() == pytest.approx(1, abs=0.07)


@pytest.mark.parametrize("bands", [inference.impulse_bands, inference.bootstrap_bands])
@pytest.mark.parametrize("confidence", [0.95, 0.7])
def test_band_coverage_matches_confidence_level(fits, bands, confidence):
    assert compute_coverage(bands(fits, 3, confidence).toPandas()) == pytest.approx(
        confidence, abs=0.04
    )


def test_bootstrap_depends_on_seed_but_not_on_other_games(fits):
    def collect_bands(game_filter: str, seed: int) -> list:
        return sorted(
            inference.bootstrap_bands(fits.where(game_filter), seed=seed)
            .where("app_id = '1'")
            .collect()
        )

    assert (
        collect_bands("app_id = '1'", 1)
        == collect_bands("app_id < '11'", 1)
        != collect_bands("app_id = '1'", 2)
    )


def test_bands_reject_invalid_confidence_and_too_few_resamples(fits):
    with pytest.raises(ValueError, match="between 0 and 1"):
        inference.impulse_bands(fits, confidence=95)
    with pytest.raises(ValueError, match="too few"):
        inference.bootstrap_bands(fits, resamples=10)
