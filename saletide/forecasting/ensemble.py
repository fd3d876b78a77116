"""Simple forecasts of the days until the next sale, stacked with the boosted trees by ridge regression."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saletide.forecasting.pooled import WAIT
from saletide.forecasting.smoothing import smooth_waits
from saletide.functions.calendar import YEAR_CYCLES
from saletide.learning.shared import score_shared
from saletide.learning.spec import ModelSpec, raw_prediction
from saletide.operators.metrics import leaderboard
from saletide.operators.skew import HotKeys

NAIVE_MODELS = ("train_mean", "raised_mean", "seasonal_mean")
BASE_MODELS = ("boosted_trees", *NAIVE_MODELS, "smoothed")
_SEASON_COLUMNS = ("month", *YEAR_CYCLES)


def split_date_folds(df: DataFrame, cutoffs: Sequence[date | None]) -> DataFrame:
    """Build one expanding-window fold per cutoff. Each trains up to its cutoff and tests up to the next, if any."""
    n_cutoffs_passed = sum(
        (F.col("record_date") > F.lit(cutoff)).cast("int") for cutoff in cutoffs
    )
    fold_numbers = F.sequence(
        F.greatest(n_cutoffs_passed - 1, F.lit(0)), F.lit(len(cutoffs) - 1)
    )
    return df.withColumn("fold_no", F.explode(fold_numbers)).withColumn(
        "is_training", F.col("fold_no") >= n_cutoffs_passed
    )


def with_naive_forecasts(held_out: DataFrame, folds: DataFrame) -> DataFrame:
    """Add three forecasts based on the fold's mean training wait to the held-out rows of ``split_date_folds``.

    These are the mean itself, the mean raised by 2 percent to account for sale clustering, and the mean scaled by
    0.85 to 1.15 according to the row's seasonal score, min-max normalised over the fold's held-out rows.
    """
    is_training = F.col("is_training")
    season_score = sum(F.abs(F.col(name)) for name in _SEASON_COLUMNS) / len(
        _SEASON_COLUMNS
    )
    fold_stats = folds.groupBy("fold_no").agg(
        F.avg(F.when(is_training, F.col(WAIT))).alias("train_mean"),
        F.min(F.when(~is_training, season_score)).alias("_low"),
        F.max(F.when(~is_training, season_score)).alias("_high"),
    )
    mean = F.col("train_mean")
    scaled_score = (season_score - F.col("_low")) / (
        F.col("_high") - F.col("_low") + 1e-6
    )
    forecasts = {
        "raised_mean": 1.02 * mean,
        "seasonal_mean": mean * (0.85 + 0.3 * scaled_score),
    }
    # Safe to broadcast: there is only one row per fold.
    return (
        held_out.join(F.broadcast(fold_stats), "fold_no")
        .withColumns(forecasts)
        .drop("_low", "_high")
    )


def compute_base_forecasts(
    folds: DataFrame, models: DataFrame, spec: ModelSpec, hot_games: HotKeys
) -> DataFrame:
    """Compute the five base forecasts for the held-out rows of ``split_date_folds``, given per-fold tree ``models``."""
    fold_game_keys = ["fold_no", "app_id"]
    held_out = folds.filter(~F.col("is_training"))
    passthrough_cols = [
        *fold_game_keys,
        "seq",
        "record_date",
        *spec.labels,
        *_SEASON_COLUMNS,
    ]
    scored = score_shared(held_out, models, ["fold_no"], spec, passthrough_cols)
    smoothed = smooth_waits(folds.filter("is_training"), fold_game_keys).select(
        *fold_game_keys, "smoothed_days"
    )
    salted = hot_games.salt(with_naive_forecasts(scored, folds), "seq")
    joined = salted.join(
        hot_games.replicate(smoothed), ["fold_no", *hot_games.partition], "left"
    )
    return joined.withColumns(
        {
            "boosted_trees": raw_prediction(WAIT),
            "smoothed": F.coalesce("smoothed_days", "train_mean"),
        }
    )


@dataclass(frozen=True)
class Stack:
    """A linear stacking model: an intercept plus a weighted sum of base forecasts."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        input_cols: Sequence[str],
        label_col: str,
        penalty: float = 1.0,
    ) -> "Stack":
        """Fit a ridge regression on unscaled inputs with an unpenalised intercept; use equal weights if ``df`` is empty.

        A single aggregation computes the co-moments, and the normal equations are solved on the driver.
        """
        columns = [*input_cols, label_col]
        n_rows, means, covariances = df.agg(
            F.count("*"),
            F.array(*map(F.avg, columns)),
            F.array(
                *[F.array(*[F.covar_pop(x, y) for y in columns]) for x in input_cols]
            ),
        ).first()
        if not n_rows:
            return cls(0.0, dict.fromkeys(input_cols, 1 / len(input_cols)))
        comoments = n_rows * np.array(covariances)
        weights = np.linalg.solve(
            comoments[:, :-1] + penalty * np.eye(len(input_cols)), comoments[:, -1]
        )
        return cls(
            float(means[-1] - weights @ means[:-1]),
            dict(zip(input_cols, weights.tolist())),
        )

    @property
    def forecast(self) -> Column:
        """The stacked forecast as an expression over the input columns."""
        return sum(
            (weight * F.col(name) for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )


def build_leaderboard(forecasts: DataFrame, stack: Stack) -> DataFrame:
    """Rank the base forecasts and their ensemble, with each model's ``weight`` and MAE gain over the boosted trees."""
    rankings = leaderboard(
        forecasts.withColumn("ensemble", stack.forecast),
        WAIT,
        [*BASE_MODELS, "ensemble"],
    )
    model_name = F.col("model_name")
    weights = stack.weights | {"ensemble": stack.intercept}
    weight = F.coalesce(
        *[F.when(model_name == name, value) for name, value in weights.items()]
    )
    trees_mae = F.max(F.when(model_name == "boosted_trees", F.col("mae"))).over(
        Window.partitionBy()
    )
    gain_pct = 100 * (1 - F.try_divide("mae", trees_mae))
    return rankings.select(
        "model_name",
        "n_test",
        weight.alias("weight"),
        "mae",
        "rmse",
        "r2",
        "mae_rank",
        gain_pct.alias("gain_pct"),
    )


def compute_monthly_drift(
    forecasts: DataFrame,
    stack: Stack,
    max_mae: float = 35.0,
    min_gain_pct: float = 10.0,
) -> DataFrame:
    """Summarise ``compute_base_forecasts`` output by month: errors, a tree-model drift flag and a recommended model."""
    actual = F.col(WAIT)
    trees_forecast = F.col("boosted_trees")
    model_forecasts = {
        "train_mean": F.col("train_mean"),
        "trees": trees_forecast,
        "ensemble": stack.forecast,
    }
    monthly_stats = forecasts.groupBy(
        F.trunc("record_date", "month").alias("month_start")
    ).agg(
        F.count("*").alias("n_rows"),
        F.avg(actual).alias("actual_mean"),
        F.avg(trees_forecast).alias("predicted_mean"),
        F.stddev_pop(trees_forecast).alias("predicted_std"),
        *[
            F.avg(F.abs(forecast - actual)).alias(f"{name}_mae")
            for name, forecast in model_forecasts.items()
        ],
    )
    gain_pct = 100 * (1 - F.try_divide("ensemble_mae", "trees_mae"))
    return monthly_stats.withColumns(
        {
            "is_drift": F.col("trees_mae") > max_mae,
            "gain_pct": gain_pct,
            "recommended_model": F.when(gain_pct > min_gain_pct, "ensemble").otherwise(
                "boosted_trees"
            ),
        }
    )
