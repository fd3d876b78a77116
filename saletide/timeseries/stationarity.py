"""Augmented Dickey-Fuller (ADF) tests on weekly discounts, and differencing of non-stationary series."""

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saletide.operators.skew import repartition_for_compute
from saletide.timeseries.per_series import apply_per_series
from saletide.timeseries.regression import (
    has_full_rank,
    build_lags,
    normal_cdf,
    compute_r_factor,
)

SIGNIFICANCE_LEVEL = 0.05

# MacKinnon (1994) p-value approximation for one series with a constant: polynomial coefficients (lowest power
# first) for small and large test statistics, the cutoff between the two, and the range in which they are valid.
_SMALL_P_COEFFICIENTS = (2.1659, 1.4412, 0.038269)
_LARGE_P_COEFFICIENTS = (1.7339, 0.93202, -0.12745, -0.010368)
_SMALL_P_CUTOFF = -1.61
_LOWEST, _HIGHEST = -18.83, 2.74


def dickey_fuller_p_value(statistic: float) -> float:
    """Return the approximate left-tail p-value of ``statistic`` under the unit root null hypothesis."""
    if not _LOWEST <= statistic <= _HIGHEST:
        return float(statistic > _HIGHEST)
    coefficients = (
        _SMALL_P_COEFFICIENTS if statistic <= _SMALL_P_CUTOFF else _LARGE_P_COEFFICIENTS
    )
    return normal_cdf(
        sum(
            coefficient * statistic**power
            for power, coefficient in enumerate(coefficients)
        )
    )


def _run_adf_test(levels: np.ndarray) -> tuple[int, float, float] | None:
    max_lag = min(math.ceil(12 * (len(levels) / 100) ** 0.25), len(levels) // 2 - 2)
    if max_lag < 0:
        return None
    diffs = np.diff(levels)
    full_r_factor = compute_r_factor(
        levels[max_lag:-1], *build_lags(diffs, max_lag), diffs[max_lag:]
    )
    if not has_full_rank(full_r_factor):
        return None
    rss_by_lag = np.cumsum(full_r_factor[::-1, -1] ** 2)[::-1][2:]
    lag = int(
        np.argmin(
            (len(diffs) - max_lag) * np.log(rss_by_lag) + 2 * np.arange(max_lag + 1)
        )
    )
    # With the lagged level as the last regressor, its t-statistic follows from the bottom-right 2x2 block of R.
    (r_level, r_explained), (_, r_residual) = compute_r_factor(
        *build_lags(diffs, lag), levels[lag:-1], diffs[lag:]
    )[-2:, -2:]
    statistic = (
        np.sign(r_level)
        * r_explained
        / abs(r_residual)
        * math.sqrt(len(diffs) - 2 * lag - 2)
    )
    return lag, statistic, dickey_fuller_p_value(statistic)


def with_stationarity(panel: DataFrame) -> DataFrame:
    """Add ADF results for each ``discount`` array, with the lag selected by AIC; null if too short or degenerate."""
    adf_result = apply_per_series(
        _run_adf_test, "used_lag int, adf_stat double, p_value double", "discount"
    )
    tested_panel = panel.withColumn("_test", adf_result).select(
        *panel.columns, "_test.*"
    )
    return tested_panel.withColumn(
        "is_stationary", F.col("p_value") < SIGNIFICANCE_LEVEL
    )


def make_stationary(tested_panel: DataFrame) -> DataFrame:
    """Add ``panel_value``: first differences for non-stationary series, and the original discounts otherwise.

    If any of a game's series ``is_differenced``, the first week is dropped from all of them to keep them aligned.
    """
    flagged_panel = repartition_for_compute(tested_panel, "app_id").withColumn(
        "is_differenced", F.col("is_stationary").eqNullSafe(False)
    )
    panel_with_offset = flagged_panel.withColumn(
        "_lost",
        F.max(F.col("is_differenced").cast("int")).over(Window.partitionBy("app_id")),
    )
    discount = F.col("discount")
    week_offset = F.col("_lost")
    trimmed_discounts = F.slice(discount, week_offset + 1, F.size(discount))
    diffs = F.transform(trimmed_discounts, lambda value, index: value - discount[index])
    return panel_with_offset.select(
        "app_id",
        "shop_id",
        "variance_rank",
        "is_differenced",
        (F.col("first_week") + week_offset).alias("first_week"),
        F.when(F.col("is_differenced"), diffs)
        .otherwise(trimmed_discounts)
        .alias("panel_value"),
    )
