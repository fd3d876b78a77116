"""Model sale days as a self-exciting Hawkes process with an exponential decay kernel.

The intensity at time x is ``mu`` plus ``alpha * exp(-beta * (x - t))`` for each earlier sale day t.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saletide.columns import SERIES_KEYS
from saletide.functions.arrays import array_sum
from saletide.operators.series import sale_days
from saletide.operators.skew import repartition_for_compute
from saletide.timeseries.per_series import apply_per_series

MIN_PARAMETER = 1e-5
_MAX_BRANCHING_RATIO = 1 - 1e-6
# Initial grid of per-day decay rates. The search then refines the grid around the best one.
_DECAY_RATE_GRID = np.array(
    [
        2e-5,
        1e-4,
        3e-4,
        0.001,
        0.003,
        0.01,
        0.02,
        0.03,
        0.05,
        0.1,
        0.2,
        0.3,
        0.5,
        1,
        3,
        10,
    ]
)
_GRID_REFINEMENTS = 2
_NEWTON_STEPS = 8


def _compute_log_cumulative_weights(
    days: np.ndarray, beta: np.ndarray | float
) -> np.ndarray:
    """Return the log of the cumulative sum of exp(beta * day), computed in log space to avoid overflow."""
    return np.logaddexp.accumulate(beta * days, axis=-1)


def _compute_kernel_sums(
    days: np.ndarray, window_days: float, beta: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the excitation at each sale and its integral over the window, for a column vector of decay rates."""
    excitation = np.zeros((len(beta), len(days)))
    excitation[:, 1:] = np.exp(
        _compute_log_cumulative_weights(days, beta)[:, :-1] - beta * days[1:]
    )
    return (
        excitation,
        -np.expm1(beta * (days - window_days)).sum(axis=1, keepdims=True) / beta,
    )


def negative_log_likelihood(mu: Column, alpha: Column, beta: Column) -> Column:
    """Return the NLL of a ``sale_days`` row under given parameters (e.g. another shop's); null if they are unstable."""

    def compute_nll(
        days: np.ndarray, mu: float, alpha: float, beta: float
    ) -> float | None:
        if not (mu > 0 and 0 < alpha < beta):
            return None
        excitation, kernel_integral = _compute_kernel_sums(
            days, days[-1] + 1, np.array([[beta]])
        )
        return (
            mu * (days[-1] + 1)
            + alpha * kernel_integral.item()
            - np.log(mu + alpha * excitation).sum()
        )

    return apply_per_series(compute_nll, "double", "days", mu, alpha, beta)


def _compute_profile_likelihood(
    days: np.ndarray, window_days: float, beta: np.ndarray
) -> np.ndarray:
    """Return the optimal (negative log-likelihood, mu, alpha, beta) row for each decay rate in a column vector.

    At the optimum, the expected event count equals the observed count. That leaves one unknown, the
    fraction of self-excited events, in which the log-likelihood is concave.
    """
    n_events = len(days)
    excitation, kernel_integral = _compute_kernel_sums(days, window_days, beta)
    excess_excitation = excitation * (window_days / kernel_integral) - 1
    excited_fraction = np.zeros_like(beta)
    low = np.zeros_like(beta)
    high = np.ones_like(beta)
    for _ in range(_NEWTON_STEPS):
        terms = excess_excitation / (1 + excited_fraction * excess_excitation)
        gradient = terms.sum(axis=1, keepdims=True)
        low = np.where(gradient > 0, excited_fraction, low)
        high = np.where(gradient > 0, high, excited_fraction)
        candidate = excited_fraction + gradient / (terms * terms).sum(
            axis=1, keepdims=True
        )
        excited_fraction = np.where(
            (low <= candidate) & (candidate <= high) & (candidate < 1),
            candidate,
            (low + high) / 2,
        )
    alpha = np.clip(
        excited_fraction * n_events / kernel_integral,
        MIN_PARAMETER,
        _MAX_BRANCHING_RATIO * beta,
    )
    mu = np.maximum((n_events - alpha * kernel_integral) / window_days, MIN_PARAMETER)
    # If alpha was clipped, the event count identity no longer holds, so refine mu by fixed-point iteration.
    for _ in range(3):
        mu = np.maximum(
            (mu / (mu + alpha * excitation)).sum(axis=1, keepdims=True) / window_days,
            MIN_PARAMETER,
        )
    nll = (
        mu * window_days
        + alpha * kernel_integral
        - np.log(mu + alpha * excitation).sum(axis=1, keepdims=True)
    )
    return np.hstack([nll, mu, alpha, beta])


def _fit_hawkes(days: np.ndarray) -> tuple[float, ...]:
    decay_rates = _DECAY_RATE_GRID
    best_fit = (np.inf,)
    for _ in range(1 + _GRID_REFINEMENTS):
        fits = _compute_profile_likelihood(
            days.astype(float), days[-1] + 1.0, decay_rates[:, None]
        )
        best_idx = fits[:, 0].argmin()
        best_fit = min(best_fit, tuple(fits[best_idx]))
        low = decay_rates[max(best_idx - 1, 0)]
        high = decay_rates[min(best_idx + 1, len(decay_rates) - 1)]
        decay_rates = low * (high / low) ** np.linspace(0, 1, 9)
    return best_fit


def fit_hawkes_processes(records: DataFrame, min_events: int = 10) -> DataFrame:
    """Fit a Hawkes process by maximum likelihood to each series with at least ``min_events`` sale days.

    ``expected_wait_days`` is the inverse of the intensity at the end of the window, using the last five sales.
    """
    series = repartition_for_compute(
        sale_days(records).filter(F.size("days") >= min_events)
    )
    fit = apply_per_series(
        _fit_hawkes, "nll double, mu double, alpha double, beta double", "days"
    )
    fitted_series = series.withColumn("_fit", fit).select(
        *SERIES_KEYS,
        "days",
        F.size("days").cast("long").alias("n_events"),
        (F.array_max("days") + 1).alias("window_days"),
        *[f"_fit.{name}" for name in ("mu", "alpha", "beta", "nll")],
    )
    mu = F.col("mu")
    alpha = F.col("alpha")
    beta = F.col("beta")
    recent_excitation = F.transform(
        F.slice(F.reverse("days"), 1, 5),
        lambda day: F.exp(beta * (day - F.col("window_days"))),
    )
    final_intensity = mu + alpha * array_sum(recent_excitation)
    return fitted_series.withColumns(
        {"branching_ratio": alpha / beta, "expected_wait_days": 1 / final_intensity}
    )


def compute_intensity_curves(fits: DataFrame, n_points: int = 500) -> DataFrame:
    """Evaluate each fitted series' intensity at evenly spaced times over its window, using only earlier sales.

    Excitation only decays between consecutive sales, so it is summed once per interval that contains a point.
    """
    n_prior_sales = F.col("_passed")
    window_days = F.col("window_days")
    beta = F.col("beta")

    def get_last_point_index(day: Column) -> Column:
        return F.call_function(
            "div", day.cast("long") * (n_points - 1), window_days
        ).cast("int")

    last_sale_day = F.get("days", n_prior_sales - 1)
    first_point = F.coalesce(get_last_point_index(last_sale_day) + 1, F.lit(0))
    last_point = get_last_point_index(F.col("_until"))
    excitation = array_sum(
        F.transform(
            F.slice("days", 1, n_prior_sales),
            lambda day: F.exp(beta * (day - last_sale_day)),
        )
    )
    intervals = fits.select(
        "*",
        F.posexplode(F.array_append("days", window_days)).alias("_passed", "_until"),
    )
    curve_points = (
        intervals.filter(first_point <= last_point)
        .withColumns(
            {
                "_since": F.coalesce(last_sale_day, F.lit(0)),
                "_sum": excitation,
                "_first": first_point,
                "_last": last_point,
            }
        )
        .withColumn("point_no", F.explode(F.sequence("_first", "_last")))
        .withColumn(
            "t_days", window_days.cast("double") * F.col("point_no") / (n_points - 1)
        )
    )
    decayed_excitation = F.col("_sum") * F.exp(
        beta * (F.col("_since") - F.col("t_days"))
    )
    intensity = F.col("mu") + F.col("alpha") * decayed_excitation
    return curve_points.select(
        *SERIES_KEYS,
        "point_no",
        "t_days",
        "mu",
        "alpha",
        "beta",
        intensity.alias("intensity"),
    )
