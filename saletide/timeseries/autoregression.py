"""Per-game vector autoregression (VAR) across shops, with forecasts, Granger tests and impulse response analysis."""

from itertools import permutations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saletide.functions.dates import week_end
from saletide.settings import PRIMARY_SHOP_ID
from saletide.timeseries.per_series import apply_per_series
from saletide.timeseries.regression import (
    f_survival_function,
    has_full_rank,
    build_lags,
    compute_r_factor,
)
from saletide.timeseries.stationarity import SIGNIFICANCE_LEVEL

MAX_LAG = 12
MIN_WEEKS = 52


def _fit_var(series: np.ndarray) -> tuple | None:
    observations = np.column_stack(list(series))
    n_weeks, n_shops = observations.shape
    if n_weeks < MIN_WEEKS:
        return None
    max_lag_r_factor = compute_r_factor(
        *build_lags(observations, MAX_LAG), observations[MAX_LAG:]
    )
    if not has_full_rank(max_lag_r_factor):
        return None

    def compute_aic(order: int) -> float:
        residuals = max_lag_r_factor[1 + n_shops * order :, -n_shops:]
        return np.linalg.slogdet(residuals.T @ residuals)[
            1
        ] + 2 * order * n_shops**2 / (n_weeks - MAX_LAG)

    order = min(range(1, MAX_LAG + 1), key=compute_aic)
    r_factor = compute_r_factor(*build_lags(observations, order), observations[order:])
    coefficients = np.linalg.solve(
        r_factor[:-n_shops, :-n_shops], r_factor[:-n_shops, -n_shops:]
    )
    # The bottom-right block of R is the Cholesky factor of the residual cross-product matrix, up to sign.
    residual_factor = r_factor[-n_shops:, -n_shops:]
    shocks = (
        residual_factor.T
        * np.sign(np.diag(residual_factor))
        / np.sqrt(n_weeks - order - n_shops * order - 1)
    )
    return order, coefficients[0], coefficients[1:].ravel(), shocks.ravel()


def fit_autoregressions(
    panel: DataFrame, primary_shop_id: str = PRIMARY_SHOP_ID
) -> DataFrame:
    """Fit VAR models to a stationary panel, returning one row per game with its ``shops``, ``series`` and ``model``.

    Shop order sets the Cholesky ordering of the shocks: the primary shop first, then by variance rank. The lag
    order is selected by AIC. ``coefficients`` is flattened in (lag, cause, effect) order and ``shocks`` in
    (response, shock) order. The model is null if there are fewer than ``MIN_WEEKS`` weeks or the shops are collinear.
    """
    shop_struct = F.struct(
        F.col("shop_id") != primary_shop_id,
        "variance_rank",
        "shop_id",
        "is_differenced",
        "panel_value",
    )
    games = panel.groupBy("app_id", "first_week").agg(
        F.sort_array(F.collect_list(shop_struct)).alias("members")
    )
    model_schema = "lag_order int, intercepts array<double>, coefficients array<double>, shocks array<double>"
    return games.select(
        "app_id",
        "first_week",
        F.col("members.shop_id").alias("shops"),
        F.col("members.is_differenced").alias("is_differenced"),
        F.col("members.panel_value").alias("series"),
    ).withColumn("model", apply_per_series(_fit_var, model_schema, "series"))


def filter_unfitted_games(fits: DataFrame) -> DataFrame:
    """Return the games that could not be fitted, with the ``reason``."""
    reason = F.when(F.size(F.col("series")[0]) < MIN_WEEKS, "too_few_weeks").otherwise(
        "collinear_shops"
    )
    return fits.filter(F.col("model").isNull()).select("app_id", reason.alias("reason"))


def filter_fitted_games(fits: DataFrame) -> DataFrame:
    """Return the fitted games, flattening the ``model`` struct into columns."""
    # Use a generator that emits zero or one row, because filter pushdown would evaluate the fit twice.
    return fits.select(
        "*", F.inline(F.when(F.col("model").isNotNull(), F.array("model")))
    ).drop("model")


def explode_shop_matrices(
    fits: DataFrame, matrices: Column, *passthrough_columns: str
) -> DataFrame:
    """Explode flattened shop-by-shop matrices into zero-based ``matrix_no``, ``row`` and ``column``, plus ``value``."""
    cells = filter_fitted_games(fits).select(
        "app_id",
        "shops",
        *passthrough_columns,
        F.posexplode(matrices).alias("_index", "value")
    )
    index, n_shops = F.col("_index"), F.size("shops")
    return cells.withColumns(
        {
            "matrix_no": (index / (n_shops * n_shops)).cast("int"),
            "row": (index / n_shops).cast("int") % n_shops,
            "column": index % n_shops,
        }
    )


def get_shop_id_at(index_column: str) -> Column:
    """Return the shop ID from ``shops`` at the index stored in ``index_column``."""
    return F.col("shops")[F.col(index_column)]


def extract_coefficients(fits: DataFrame) -> DataFrame:
    """Return the VAR coefficients, one row per game, equation, regressor and lag."""
    return explode_shop_matrices(
        fits, F.col("coefficients"), "lag_order", "intercepts"
    ).select(
        "app_id",
        get_shop_id_at("column").alias("effect_shop_id"),
        get_shop_id_at("row").alias("cause_shop_id"),
        (F.col("matrix_no") + 1).alias("lag_weeks"),
        "lag_order",
        F.col("value").alias("coefficient"),
        F.col("intercepts")[F.col("column")].alias("intercept"),
    )


def compute_forecasts(fits: DataFrame, steps: int = 4) -> DataFrame:
    """Forecast each shop ``steps`` weeks ahead on the panel's scale, so differenced series are forecast as changes."""

    def forecast_game(
        series: np.ndarray, intercepts: np.ndarray, coefficients: np.ndarray
    ) -> list[tuple]:
        coefficients = coefficients.reshape(-1, len(series))
        lagged_values = np.column_stack(list(series))[::-1].ravel()
        rows = []
        for step in range(1, steps + 1):
            lagged_values = np.concatenate(
                [
                    intercepts + lagged_values[: len(coefficients)] @ coefficients,
                    lagged_values,
                ]
            )
            rows += [
                (shop_index, step, lagged_values[shop_index])
                for shop_index in range(len(series))
            ]
        return rows

    return_type = "array<struct<shop: int, step_no: int, forecast_value: double>>"
    last_week = (F.col("first_week") + F.size(F.col("series")[0]) - 1).alias(
        "last_week"
    )
    forecasts = F.inline(
        apply_per_series(
            forecast_game, return_type, "series", "intercepts", "coefficients"
        )
    )
    return (
        filter_fitted_games(fits)
        .select("app_id", "shops", "is_differenced", last_week, forecasts)
        .select(
            "app_id",
            get_shop_id_at("shop").alias("shop_id"),
            "step_no",
            week_end(F.col("last_week") + F.col("step_no")).alias("week_end"),
            F.col("is_differenced")[F.col("shop")].alias("is_differenced"),
            "forecast_value",
        )
    )


def _compute_granger_statistics(series: np.ndarray, order: int) -> list[tuple]:
    rows = []
    for cause, effect in permutations(range(len(series)), 2):
        for lag in range(1, order + 1):
            projected_target = compute_r_factor(
                *build_lags(series[effect], lag),
                *build_lags(series[cause], lag),
                series[effect][lag:]
            )[:, -1]
            residual_dof = len(series[effect]) - 3 * lag - 1
            f_stat = np.mean(projected_target[1 + lag : -1] ** 2) / (
                projected_target[-1] ** 2 / residual_dof
            )
            rows.append(
                (
                    cause,
                    effect,
                    lag,
                    f_stat,
                    f_survival_function(f_stat, lag, residual_dof),
                )
            )
    return rows


def run_granger_tests(fits: DataFrame) -> DataFrame:
    """Run Granger causality F-tests for each ordered pair of shops, at every lag up to the game's lag order."""
    return_type = "array<struct<cause: int, effect: int, lag_weeks: int, f_stat: double, p_value: double>>"
    granger_stats = apply_per_series(
        _compute_granger_statistics, return_type, "series", "lag_order"
    )
    test_results = filter_fitted_games(fits).select(
        "app_id", "shops", F.inline(granger_stats)
    )
    min_p_value = F.min("p_value").over(Window.partitionBy("app_id", "cause", "effect"))
    return test_results.select(
        "app_id",
        get_shop_id_at("cause").alias("cause_shop_id"),
        get_shop_id_at("effect").alias("effect_shop_id"),
        "lag_weeks",
        "f_stat",
        "p_value",
        (min_p_value < SIGNIFICANCE_LEVEL).alias("is_significant"),
    )


def propagate_shocks(
    lag_matrices: np.ndarray, shocks: np.ndarray, horizon: int
) -> np.ndarray:
    """Compute per-step responses to ``shocks`` from each lag's (effect, cause) matrix. Both inputs may be batched."""
    responses = [shocks]
    for _ in range(horizon):
        responses.append(
            sum(
                lag_matrix @ past_response
                for lag_matrix, past_response in zip(lag_matrices, reversed(responses))
            )
        )
    return np.array(responses)


def explode_responses(
    fits: DataFrame, matrices: Column, value_expr: Column | str
) -> DataFrame:
    """Explode flattened ``matrices`` into one row per game, shock, responding shop and step.

    ``value_expr`` selects the output columns derived from each cell's ``value``.
    """
    return explode_shop_matrices(fits, matrices).select(
        "app_id",
        get_shop_id_at("column").alias("shock_shop_id"),
        get_shop_id_at("row").alias("response_shop_id"),
        F.col("matrix_no").alias("step_no"),
        value_expr,
    )


def compute_impulse_responses(fits: DataFrame, horizon: int = 12) -> DataFrame:
    """Compute orthogonalized responses to a one-standard-deviation shock in each shop, for weeks 0 to ``horizon``."""

    def compute_game_responses(
        n_shops: int, coefficients: np.ndarray, shocks: np.ndarray
    ) -> np.ndarray:
        return propagate_shocks(
            coefficients.reshape(-1, n_shops, n_shops).mT,
            shocks.reshape(n_shops, n_shops),
            horizon,
        ).ravel()

    responses = apply_per_series(
        compute_game_responses,
        "array<double>",
        F.size("shops"),
        "coefficients",
        "shocks",
    )
    return explode_responses(fits, responses, F.col("value").alias("response"))


def decompose_forecast_variance(responses: DataFrame, horizon: int = 12) -> DataFrame:
    """Compute each shock's share of a shop's forecast error variance over the first ``horizon`` steps."""
    contributions = (
        responses.filter(F.col("step_no") < horizon)
        .groupBy("app_id", "response_shop_id", "shock_shop_id")
        .agg(F.sum(F.col("response") * F.col("response")).alias("_variance"))
    )
    total_variance = F.sum("_variance").over(
        Window.partitionBy("app_id", "response_shop_id")
    )
    return contributions.withColumn(
        "variance_share", F.col("_variance") / total_variance
    ).drop("_variance")
