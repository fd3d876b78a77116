"""Least-squares helpers for nested models, and tail probabilities for their hypothesis tests."""

import math

import numpy as np

_RANK_TOLERANCE = 1e-10


def build_lags(series: np.ndarray, n_lags: int) -> list[np.ndarray]:
    """Return lags 1 to ``n_lags`` of the series, each aligned with ``series[n_lags:]``."""
    return [series[n_lags - lag : len(series) - lag] for lag in range(1, n_lags + 1)]


def compute_r_factor(*columns: np.ndarray) -> np.ndarray:
    """Return R from the QR decomposition of an intercept followed by ``columns`` (regressors first, targets last).

    A single R factor covers every nested model: the entries below the first j rows of a target's column are its
    residual components after regressing on the first j regressors.
    """
    return np.linalg.qr(np.column_stack([np.ones(len(columns[0])), *columns]), mode="r")


def has_full_rank(r_factor: np.ndarray) -> bool:
    """Check that a ``compute_r_factor`` result has independent regressors and independent, non-zero residuals."""
    if r_factor.shape[0] < r_factor.shape[1]:
        return False
    singular_values = np.linalg.svd(r_factor, compute_uv=False)
    return singular_values[-1] > _RANK_TOLERANCE * singular_values[0]


def normal_cdf(value: float) -> float:
    """Evaluate the standard normal cumulative distribution function."""
    return 0.5 * math.erfc(-value / math.sqrt(2))


def _incomplete_beta(x: float, a: float, b: float) -> float:
    """Evaluate the regularized incomplete beta function by hypergeometric series, using symmetry for convergence."""
    if x > (a + 1) / (a + b + 2):
        return 1 - _sum_beta_series(1 - x, b, a)
    return _sum_beta_series(x, a, b)


def _sum_beta_series(x: float, a: float, b: float) -> float:
    if x <= 0:
        return 0.0
    total, term, step = 0.0, 1.0, 0
    while term > 1e-16 * total:
        total += term
        term *= x * (a + b + step) / (a + 1 + step)
        step += 1
    log_prefactor = (
        a * math.log(x)
        + b * math.log1p(-x)
        + math.lgamma(a + b)
        - math.lgamma(a + 1)
        - math.lgamma(b)
    )
    return math.exp(log_prefactor) * total


def f_survival_function(
    statistic: float, numerator_df: int, denominator_df: int
) -> float:
    """Return the probability that an F-distributed variable exceeds ``statistic``."""
    x = denominator_df / (denominator_df + numerator_df * statistic)
    return _incomplete_beta(float(x), denominator_df / 2, numerator_df / 2)
