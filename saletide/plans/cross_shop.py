"""Jobs that analyse lead-lag relationships between a game's discounts across shops."""

from pyspark.sql import DataFrame, SparkSession

from saletide.columns import SERIES_KEYS
from saletide.operators.skew import repartition_for_compute
from saletide.plans.job import Job
from saletide.timeseries import autoregression, inference, panels, stationarity
from saletide.workspace import materialize


def _select_panel_members(job: Job) -> DataFrame:
    return panels.cross_shop_members(job.records)


def _build_stationary_panel(job: Job) -> DataFrame:
    return stationarity.make_stationary(
        stationarity.with_stationarity(_select_panel_members(job))
    )


def _fit_var_models(job: Job) -> DataFrame:
    return autoregression.fit_autoregressions(
        _build_stationary_panel(job), job.settings.primary_shop_id
    )


def weekly_shop_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each game's discounts in all its shops to a common weekly calendar."""
    return panels.explode_weeks(
        panels.build_shop_panel(Job(spark, data_dir).records),
        [*SERIES_KEYS],
        ["n_records", "discount"],
    )


def cross_shop_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three shops by discount variance for each game eligible for cross-shop analysis."""
    members = _select_panel_members(Job(spark, data_dir))
    return members.select(
        *SERIES_KEYS,
        "variance_rank",
        "discount_variance",
        "n_weeks",
        "n_shops",
        "game_records"
    )


def stationarity_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the augmented Dickey-Fuller stationarity test on each selected shop's weekly discounts."""
    adf_results = stationarity.with_stationarity(
        _select_panel_members(Job(spark, data_dir))
    )
    return adf_results.select(
        *SERIES_KEYS, "used_lag", "adf_stat", "p_value", "is_stationary"
    )


def stationary_shop_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selected shops' weekly discounts, with non-stationary series differenced."""
    weekly_df = panels.explode_weeks(
        _build_stationary_panel(Job(spark, data_dir)),
        [*SERIES_KEYS, "is_differenced"],
        ["panel_value"],
    )
    return weekly_df.select(*SERIES_KEYS, "week_end", "is_differenced", "panel_value")


def cross_shop_var_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a vector autoregression (VAR) per game and return its coefficients.

    Games that cannot be fitted are written to ``skipped_games``.
    """
    job = Job(spark, data_dir, output_dir)
    var_models = materialize(_fit_var_models(job))
    job.write(autoregression.filter_unfitted_games(var_models), "skipped_games")
    return autoregression.extract_coefficients(var_models)


def cross_shop_coefficient_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test cross-shop effects for significance, returning each VAR coefficient's standard error and p-value."""
    return inference.run_coefficient_tests(_fit_var_models(Job(spark, data_dir)))


def shop_structural_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report contemporaneous (same-week) relationships between shops and VAR goodness of fit for each fitted game."""
    return inference.build_structural_report(_fit_var_models(Job(spark, data_dir)))


def cross_shop_var_forecast(
    spark: SparkSession, data_dir: str, n_weeks: int = 4
) -> DataFrame:
    """Forecast each fitted game's discounts in its selected shops for the next ``n_weeks`` weeks."""
    return autoregression.compute_forecasts(
        _fit_var_models(Job(spark, data_dir)), n_weeks
    )


def shop_granger_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test for Granger causality between shops' discounts for each fitted game."""
    return autoregression.run_granger_tests(_fit_var_models(Job(spark, data_dir)))


def shop_impulse_responses(
    spark: SparkSession, data_dir: str, n_weeks: int = 12
) -> DataFrame:
    """Compute the weekly impulse responses of a game's shops to a discount shock in one shop."""
    return autoregression.compute_impulse_responses(
        _fit_var_models(Job(spark, data_dir)), n_weeks
    )


def shop_impulse_bands(
    spark: SparkSession,
    data_dir: str,
    n_weeks: int = 12,
    confidence: float = inference.CONFIDENCE_LEVEL,
) -> DataFrame:
    """Compute impulse responses with asymptotic standard errors and confidence bands."""
    return inference.impulse_bands(
        _fit_var_models(Job(spark, data_dir)), n_weeks, confidence
    )


def shop_bootstrap_bands(
    spark: SparkSession,
    data_dir: str,
    n_weeks: int = 12,
    confidence: float = inference.CONFIDENCE_LEVEL,
    resamples: int = inference.BOOTSTRAP_RESAMPLES,
    seed: int = 42,
) -> DataFrame:
    """Compute impulse responses with confidence bands from a per-game residual bootstrap. Does not assume normality."""
    var_models = repartition_for_compute(
        _fit_var_models(Job(spark, data_dir)), "app_id"
    )
    return inference.bootstrap_bands(var_models, n_weeks, confidence, resamples, seed)


def shop_variance_shares(
    spark: SparkSession, data_dir: str, n_weeks: int = 12
) -> DataFrame:
    """Decompose each shop's forecast error variance by the shop in which the shocks originate."""
    return autoregression.decompose_forecast_variance(
        shop_impulse_responses(spark, data_dir, n_weeks), n_weeks
    )
