"""Simple exponential smoothing of each game's days until the next sale."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saletide.operators.skew import repartition_for_compute
from saletide.timeseries.per_series import apply_per_series

MIN_OBSERVATIONS = 6
_ALPHAS = np.arange(101) / 100


def _fit_best_alpha(
    values: np.ndarray, lengths: np.ndarray
) -> tuple[float, float, float] | None:
    """Grid-search alpha on a run-length encoded series, returning it with its SSE and last fitted value.

    The error decays geometrically within a run, so a run of any length is handled in one closed-form step.
    """
    if lengths.sum() < MIN_OBSERVATIONS:
        return None
    decay = 1 - _ALPHAS
    sse, error = np.zeros((2, len(decay)))
    for delta, length in zip(np.diff(values), lengths[1:]):
        error = decay * error + delta
        if length == 1:
            sse += error * error
        else:
            geometric_sum = (1 - decay[1:] ** (2 * length)) / (1 - decay[1:] ** 2)
            sse += error * error * np.append(length, geometric_sum)
            error *= decay ** (length - 1)
    best_index = sse.argmin()
    return _ALPHAS[best_index], sse[best_index], values[-1] - error[best_index]


def smooth_waits(labelled: DataFrame, keys: Sequence[str] = ("app_id",)) -> DataFrame:
    """Fit exponential smoothing per key on one shop's labelled records.

    Returns ``n_values`` and, given enough observations, the best ``alpha`` with its fit. Records from the same day
    share a label, so they are run-length encoded and each key holds at most one run per calendar day.
    """
    wait_days = F.col("days_until_next_sale").cast("double").alias("value")
    daily_runs = labelled.groupBy(*keys, "record_date", wait_days).agg(
        F.count("*").alias("length")
    )
    series = (
        repartition_for_compute(daily_runs, *keys)
        .groupBy(*keys)
        .agg(
            F.sum("length").alias("n_values"),
            F.sum(F.col("value") * F.col("length")).alias("total_days"),
            F.sort_array(
                F.collect_list(F.struct("record_date", "value", "length"))
            ).alias("runs"),
        )
    )
    fit = apply_per_series(
        _fit_best_alpha,
        "alpha double, sse double, smoothed_days double",
        "runs.value",
        "runs.length",
    )
    return series.withColumn("fit", fit).select(
        *keys, "n_values", "total_days", "fit.*"
    )
