"""Inference for per-game vector autoregressions: coefficient tests, impulse response bands and fit metrics.

Everything is computed per row of ``fit_autoregressions``, so there is no shuffle and games are independent. The
asymptotic formulas follow Lütkepohl, "New Introduction to Multiple Time Series Analysis", chapter 3.
"""

import math
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saletide.timeseries.autoregression import (
    filter_fitted_games,
    propagate_shocks,
    explode_responses,
    get_shop_id_at,
    explode_shop_matrices,
)
from saletide.timeseries.per_series import apply_per_series
from saletide.timeseries.regression import build_lags, normal_cdf, compute_r_factor
from saletide.timeseries.stationarity import SIGNIFICANCE_LEVEL

CONFIDENCE_LEVEL = 0.95
BOOTSTRAP_RESAMPLES = 200
INTERCEPT = "const"

_BAND_TYPE = "array<struct<response: double, std_error: double, lower_bound: double, upper_bound: double>>"
_FIT_METRICS = ("log_likelihood", "aic", "bic", "hqic", "fpe")
_MAX_BOOTSTRAP_BATCH_VALUES = 1 << 22


def _compute_inverse_gram_root(series: np.ndarray, order: int) -> np.ndarray:
    """Return a matrix A such that A A' is the inverse Gram matrix of the regressors (intercept and lags)."""
    return np.linalg.inv(
        compute_r_factor(*build_lags(np.column_stack(list(series)), order))
    )


def _compute_coefficient_statistics(
    series: np.ndarray,
    order: int,
    intercepts: np.ndarray,
    weights: np.ndarray,
    shocks: np.ndarray,
) -> list:
    n_shops = len(series)
    coefficients = np.concatenate([intercepts, weights]).reshape(-1, n_shops)
    residual_stddevs = np.linalg.norm(shocks.reshape(n_shops, n_shops), axis=1)
    std_errors = np.outer(
        np.linalg.norm(_compute_inverse_gram_root(series, order), axis=1),
        residual_stddevs,
    )
    return [
        (
            *index,
            coefficients[index],
            std_errors[index],
            t_stat,
            2 * normal_cdf(-abs(t_stat)),
        )
        for index, t_stat in np.ndenumerate(coefficients / std_errors)
    ]


def _count_fitted_weeks() -> Column:
    return (
        (F.size(F.col("series")[0]) - F.col("lag_order")).cast("long").alias("n_weeks")
    )


def run_coefficient_tests(fits: DataFrame) -> DataFrame:
    """Return each coefficient's standard error and two-sided z-test. Intercepts have cause ``const`` and lag 0."""
    result_type = (
        "array<struct<regressor: int, effect: int, "
        "coefficient: double, std_error: double, t_stat: double, p_value: double>>"
    )
    tests = apply_per_series(
        _compute_coefficient_statistics,
        result_type,
        "series",
        "lag_order",
        "intercepts",
        "coefficients",
        "shocks",
    )
    tests_df = filter_fitted_games(fits).select(
        "app_id", "shops", _count_fitted_weeks(), F.inline(tests)
    )
    regressor = F.col("regressor")
    n_shops = F.size("shops")
    return tests_df.withColumn("cause", F.pmod(regressor - 1, n_shops)).select(
        "app_id",
        get_shop_id_at("effect").alias("effect_shop_id"),
        F.when(regressor == 0, INTERCEPT)
        .otherwise(get_shop_id_at("cause"))
        .alias("cause_shop_id"),
        F.ceil(regressor / n_shops).cast("int").alias("lag_weeks"),
        "n_weeks",
        "coefficient",
        "std_error",
        "t_stat",
        "p_value",
        (F.col("p_value") < SIGNIFICANCE_LEVEL).alias("is_significant"),
    )


def _compute_tail_probability(confidence: float) -> float:
    if not 0 < confidence < 1:
        raise ValueError(f"The confidence must lie between 0 and 1, not {confidence}")
    return (1 - confidence) / 2


def _flatten_to_rows(*matrices: np.ndarray) -> list[tuple]:
    return list(zip(*[matrix.ravel().tolist() for matrix in matrices]))


def _compute_response_variances(
    series: np.ndarray, lag_matrices: np.ndarray, responses: np.ndarray
) -> np.ndarray:
    """Return delta-method variances, splitting both error sources into independent terms that add in quadrature."""
    order = len(lag_matrices)
    n_shops = len(series)
    shocks = responses[0]
    # Coefficient errors, indexed by independent term, lag, effect and cause.
    inverse_gram_root = _compute_inverse_gram_root(series, order)[1:].reshape(
        order, n_shops, -1
    )
    coefficient_errors = np.einsum("lca,eb->ablec", inverse_gram_root, shocks).reshape(
        -1, *lag_matrices.shape
    )
    derivatives = [np.zeros((len(coefficient_errors), n_shops, n_shops))]
    for step in range(1, len(responses)):
        lagged_terms = zip(
            range(order), responses[step - 1 :: -1], reversed(derivatives)
        )
        derivatives.append(
            sum(
                coefficient_errors[:, lag] @ response + lag_matrices[lag] @ derivative
                for lag, response, derivative in lagged_terms
            )
        )
    # Estimation error in the residual covariance rescales each shock and mixes in the shocks ordered after it.
    mixing_weights = (np.tri(n_shops, k=-1) + np.eye(n_shops) / 2) / (
        len(series[0]) - order
    )
    return np.square(derivatives).sum(axis=1) + np.square(responses) @ mixing_weights


def impulse_bands(
    fits: DataFrame, weeks: int = 12, confidence: float = CONFIDENCE_LEVEL
) -> DataFrame:
    """Return the ``compute_impulse_responses`` rows with an asymptotic ``std_error`` and normal confidence bounds."""
    z_critical = -NormalDist().inv_cdf(_compute_tail_probability(confidence))

    def compute_bands(
        series: np.ndarray, weights: np.ndarray, shocks: np.ndarray
    ) -> list[tuple]:
        matrix_shape = len(series), len(series)
        lag_matrices = weights.reshape(-1, *matrix_shape).mT
        responses = propagate_shocks(lag_matrices, shocks.reshape(matrix_shape), weeks)
        std_errors = np.sqrt(
            _compute_response_variances(series, lag_matrices, responses)
        )
        return _flatten_to_rows(
            responses,
            std_errors,
            responses - z_critical * std_errors,
            responses + z_critical * std_errors,
        )

    return explode_responses(
        fits,
        apply_per_series(compute_bands, _BAND_TYPE, "series", "coefficients", "shocks"),
        "value.*",
    )


def _bootstrap_responses(
    values: np.ndarray,
    coefficients: np.ndarray,
    batch_size: int,
    weeks: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Simulate ``batch_size`` series from resampled residuals, refit each one and return the impulse responses."""
    (n_weeks, n_shops), order = values.shape, len(coefficients) // values.shape[1]
    residuals = (
        values[order:]
        - coefficients[0]
        - np.hstack(build_lags(values, order)) @ coefficients[1:]
    )
    # Indexed by week and resample. Each row holds the intercept, the lags (most recent first) and the targets.
    samples = np.ones((n_weeks - order, batch_size, len(coefficients) + n_shops))
    lagged_values = np.tile(values[order - 1 :: -1].ravel(), (batch_size, 1))
    for week_rows, sampled_residuals in zip(
        samples, rng.choice(residuals, (len(samples), batch_size))
    ):
        week_rows[:, 1:-n_shops] = lagged_values
        week_rows[:, -n_shops:] = (
            week_rows[:, :-n_shops] @ coefficients + sampled_residuals
        )
        lagged_values = np.hstack(
            (week_rows[:, -n_shops:], lagged_values[:, :-n_shops])
        )
    r_factors = np.linalg.qr(samples.swapaxes(0, 1), mode="r")
    weights = (
        np.linalg.pinv(r_factors[:, :-n_shops, :-n_shops])
        @ r_factors[:, :-n_shops, -n_shops:]
    )
    residual_blocks = r_factors[:, -n_shops:, -n_shops:]
    shocks = (
        residual_blocks.mT
        * np.sign(residual_blocks.diagonal(axis1=1, axis2=2))[:, None]
        / math.sqrt(len(samples) - len(coefficients))
    )
    lag_matrices = (
        weights[:, 1:].reshape(batch_size, order, n_shops, n_shops).mT.swapaxes(0, 1)
    )
    return propagate_shocks(lag_matrices, shocks, weeks).swapaxes(0, 1)


def bootstrap_bands(
    fits: DataFrame,
    weeks: int = 12,
    confidence: float = CONFIDENCE_LEVEL,
    resamples: int = BOOTSTRAP_RESAMPLES,
    seed: int = 42,
) -> DataFrame:
    """Return the ``compute_impulse_responses`` rows with residual bootstrap standard errors and percentile bounds.

    Unlike ``impulse_bands``, this doesn't assume normal residuals, an assumption that rare, large discount jumps
    violate. Each game's draws depend only on ``seed`` and its ``app_id``, so results are reproducible.
    """
    tail_probability = _compute_tail_probability(confidence)
    if resamples * tail_probability < 1:
        raise ValueError(
            f"{resamples} resamples are too few for a confidence of {confidence}"
        )

    def compute_bands(
        game_seed: int,
        series: np.ndarray,
        intercepts: np.ndarray,
        weights: np.ndarray,
        shocks: np.ndarray,
    ) -> list:
        values = np.column_stack(list(series))
        matrix_shape = (len(series), len(series))
        coefficients = np.concatenate([intercepts, weights]).reshape(-1, len(series))
        rng = np.random.default_rng(int(game_seed) % 2**64)
        max_batch_size = max(
            1, _MAX_BOOTSTRAP_BATCH_VALUES // (len(values) * len(coefficients))
        )
        batch_sizes = [
            min(max_batch_size, resamples - offset)
            for offset in range(0, resamples, max_batch_size)
        ]
        replicates = np.concatenate(
            [
                _bootstrap_responses(values, coefficients, batch_size, weeks, rng)
                for batch_size in batch_sizes
            ]
        )
        responses = propagate_shocks(
            weights.reshape(-1, *matrix_shape).mT, shocks.reshape(matrix_shape), weeks
        )
        return _flatten_to_rows(
            responses,
            replicates.std(axis=0, ddof=1),
            *np.quantile(replicates, [tail_probability, 1 - tail_probability], axis=0),
        )

    input_cols = (
        F.xxhash64(F.lit(seed), "app_id"),
        "series",
        "intercepts",
        "coefficients",
        "shocks",
    )
    return explode_responses(
        fits, apply_per_series(compute_bands, _BAND_TYPE, *input_cols), "value.*"
    )


def _compute_structural_statistics(
    n_weeks: int, order: int, shocks: np.ndarray
) -> list[tuple]:
    n_shops = math.isqrt(len(shocks))
    shocks, n_regressors = shocks.reshape(n_shops, n_shops), n_shops * order + 1
    normalized_shocks = shocks / np.linalg.norm(shocks, axis=1, keepdims=True)
    correlations = normalized_shocks @ normalized_shocks.T
    np.fill_diagonal(correlations, 1)
    log_det_cov = 2 * np.log(shocks.diagonal()).sum() + n_shops * math.log(
        1 - n_regressors / n_weeks
    )
    penalties = 2, math.log(n_weeks), 2 * math.log(math.log(n_weeks))
    fit_metrics = (
        -n_weeks * (n_shops * math.log(math.tau) + log_det_cov + n_shops) / 2,
        *[
            log_det_cov + penalty * n_shops * n_regressors / n_weeks
            for penalty in penalties
        ],
        math.exp(log_det_cov)
        * ((n_weeks + n_regressors) / (n_weeks - n_regressors)) ** n_shops,
    )
    return [
        (*pair, *fit_metrics)
        for pair in _flatten_to_rows(correlations, np.tril(np.linalg.inv(shocks)))
    ]


def build_structural_report(fits: DataFrame) -> DataFrame:
    """Return the residual correlation for each game and ordered pair of shops, along with the game's fit metrics.

    ``structural_weight`` is the weight of the other shop's residual in this shop's orthogonalized shock.
    """
    fields = ", ".join(
        f"{name}: double"
        for name in ("residual_correlation", "structural_weight", *_FIT_METRICS)
    )
    shop_pairs = explode_shop_matrices(
        fits,
        apply_per_series(
            _compute_structural_statistics,
            f"array<struct<{fields}>>",
            _count_fitted_weeks(),
            "lag_order",
            "shocks",
        ),
    )
    return shop_pairs.select(
        "app_id",
        get_shop_id_at("row").alias("shop_id"),
        get_shop_id_at("column").alias("other_shop_id"),
        "value.*",
    )
