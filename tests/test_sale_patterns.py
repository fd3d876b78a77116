from datetime import date, timedelta
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from saletide.operators import series
from saletide.plans import sale_patterns
from saletide.plans.job import Job
from saletide.timeseries.factors import fit_factors
from saletide.timeseries.hawkes import negative_log_likelihood
from tests.compare import run_reference_query
from tests.market import make_price_change, write_market_data


def simulate_hawkes_days(
    rng: np.random.Generator,
    mu: float,
    branching_ratio: float,
    beta: float,
    length: int,
) -> list[int]:
    """Simulate sale days from a Hawkes process where each sale triggers ``branching_ratio`` more on average."""
    events = list(rng.uniform(0, length, rng.poisson(mu * length)))
    for event in events:
        events += list(
            event + 1 + rng.exponential(1 / beta, rng.poisson(branching_ratio))
        )
    return sorted({int(event) for event in events if event < length})


@pytest.fixture(scope="module")
def sale_days() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(11)
    patterns = {
        "clustered": simulate_hawkes_days(rng, 0.02, 0.5, 0.1, 30_000),
        "regular": range(0, 900, 30),
        "daily": range(499),
        "burst": [0, *range(4000, 4012)],
        "speeding": np.cumsum(np.geomspace(400, 1, 40).round()),
        "rare": range(9),
        **{f"random {i}": np.unique(rng.integers(0, 50 * i, 25)) for i in range(1, 30)},
    }
    return {
        app_id: np.array(days, float) - days[0] for app_id, days in patterns.items()
    }


@pytest.fixture(scope="module")
def hawkes_dir(sale_days, tmp_path_factory) -> str:
    start_date = date(1950, 1, 1)
    changes = [
        make_price_change(start_date + timedelta(day), 50, app_id)
        for app_id, days in sale_days.items()
        for day in days
    ]
    return write_market_data(tmp_path_factory.mktemp("hawkes"), changes + changes[::7])


def intensity(
    times: np.ndarray, days: np.ndarray, mu: float, alpha: float, beta: float
) -> np.ndarray:
    elapsed = times[:, None] - days
    return mu + alpha * np.exp(-beta * np.where(elapsed > 0, elapsed, np.inf)).sum(
        axis=1
    )


def nll(days: np.ndarray, mu: float, alpha: float, beta: float) -> float:
    window_days = days[-1] + 1
    expected_events = (
        mu * window_days
        + alpha / beta * (1 - np.exp(-beta * (window_days - days))).sum()
    )
    return expected_events - np.log(intensity(days, days, mu, alpha, beta)).sum()


def test_hawkes_fit_is_no_worse_than_grid_search_and_recovers_true_parameters(
    spark, hawkes_dir, sale_days
):
    fits = {
        row.app_id: row
        for row in sale_patterns.hawkes_sale_fit(spark, hawkes_dir).collect()
    }
    assert set(fits) == set(sale_days) - {"rare"}
    for app_id, fit in fits.items():
        days, parameters = sale_days[app_id], (fit.mu, fit.alpha, fit.beta)
        assert (fit.n_events, fit.window_days) == (len(days), days[-1] + 1)
        assert min(parameters) >= 1e-5 and fit.alpha < fit.beta
        assert fit.nll == pytest.approx(nll(days, *parameters))
        grid = product((0.01, 0.03, 0.1, 0.3, 1), (0.001, 0.1, 0.3, 0.5, 0.7, 0.9))
        rate = len(days) / fit.window_days
        assert (
            fit.nll
            <= min(
                nll(days, (1 - ratio) * rate, ratio * beta, beta)
                for beta, ratio in grid
            )
            + 1e-6
        )
        final_intensity = intensity(
            np.array([fit.window_days]), days[-5:], *parameters
        )[0]
        assert fit.expected_wait_days == pytest.approx(1 / final_intensity)
    clustered_fit = fits["clustered"]
    assert (
        clustered_fit.mu,
        clustered_fit.branching_ratio,
        clustered_fit.beta,
    ) == pytest.approx((0.02, 0.5, 0.1), rel=0.3)


def test_nll_matches_reference_and_is_null_for_unstable_parameters(
    spark, hawkes_dir, sale_days
):
    stable_nll, unstable_nll = (
        negative_log_likelihood(F.lit(0.02), F.lit(alpha), F.lit(0.1))
        for alpha in (0.05, 0.1)
    )
    scored_df = series.sale_days(Job(spark, hawkes_dir).records).select(
        "app_id", stable_nll, unstable_nll
    )
    for app_id, *scores in scored_df.collect():
        assert scores == [pytest.approx(nll(sale_days[app_id], 0.02, 0.05, 0.1)), None]


def test_intensity_counts_only_earlier_sales(spark, hawkes_dir, sale_days):
    curves = (
        sale_patterns.hawkes_intensity_curves(spark, hawkes_dir)
        .toPandas()
        .sort_values("point_no")
    )
    for app_id, curve in curves.groupby("app_id"):
        days = sale_days[app_id]
        times = (days[-1] + 1) * np.arange(500) / 499
        np.testing.assert_allclose(curve.t_days, times)
        np.testing.assert_allclose(
            curve.intensity,
            intensity(times, days, *curve[["mu", "alpha", "beta"]].iloc[0]),
        )


def log_likelihood(observations: np.ndarray, covariance: np.ndarray) -> float:
    """Return the log-likelihood of independent columns under a zero-mean multivariate normal distribution."""
    squared_mahalanobis = (
        observations * np.linalg.solve(covariance, observations)
    ).sum()
    return (
        -(
            observations.shape[1] * np.linalg.slogdet(2 * np.pi * covariance)[1]
            + squared_mahalanobis
        )
        / 2
    )


def test_factors_match_dense_reference_model(spark, rough_dir):
    panel = (
        run_reference_query(rough_dir, "weekly_game_panel")
        .to_pandas()
        .pivot(index="app_id", columns="week_end")
        .z_score
    )
    loadings_pdf = (
        sale_patterns.sale_factor_loadings(spark, rough_dir)
        .toPandas()
        .pivot(index="app_id", columns="factor_no")
    )
    z = panel.to_numpy()
    loadings = loadings_pdf.loading.to_numpy()
    covariance = loadings @ loadings.T + np.diag(loadings_pdf.noise_variance[1])

    eigenvalues, eigenvectors = np.linalg.eigh(z @ z.T / z.shape[1])
    eigenvalues[:-3] = eigenvalues[:-3].mean()
    assert log_likelihood(z, covariance) > log_likelihood(
        z, eigenvectors * eigenvalues @ eigenvectors.T
    )

    scores_pdf = sale_patterns.sale_factor_scores(spark, rough_dir).toPandas()
    scores = scores_pdf.pivot(index="factor_no", columns="week_end", values="score")
    assert list(scores.columns) == list(panel.columns)
    np.testing.assert_allclose(
        scores, loadings.T @ np.linalg.solve(covariance, z), atol=1e-9
    )
    residual_sum_squares = ((z - loadings @ scores.to_numpy()) ** 2).sum()
    np.testing.assert_allclose(
        scores_pdf.explained_share, 1 - residual_sum_squares / (z**2).sum()
    )

    top_games = (
        sale_patterns.top_factor_games(spark, rough_dir)
        .orderBy("factor_no", "loading_rank")
        .collect()
    )
    expected_app_ids = [
        app_id
        for factor in (1, 2, 3)
        for app_id in loadings_pdf.loading[factor].abs().nlargest(3).index
    ]
    assert [row.app_id for row in top_games] == expected_app_ids


def make_panel(spark, z_scores: np.ndarray):
    return spark.createDataFrame(pa.table({"z_score": list(z_scores)}))


def test_dynamic_factors_recover_persistence_and_report_exact_likelihood(spark):
    rng, n_weeks = np.random.default_rng(13), 150
    factors = rng.normal(size=(n_weeks, 2))
    for week in range(1, n_weeks):
        factors[week] += [0.85, -0.4] * factors[week - 1]
    z = rng.normal(size=(10, 2)) @ factors.T + rng.normal(size=(10, n_weeks))
    z = (z - z.mean(axis=1, keepdims=True)) / z.std(axis=1, keepdims=True)

    fit = fit_factors(make_panel(spark, z), max_factors=2, dynamic=True)
    assert sorted(np.linalg.eigvals(fit.transition).real) == pytest.approx(
        [-0.4, 0.85], abs=0.15
    )
    assert (
        fit.log_likelihood
        > fit_factors(make_panel(spark, z), max_factors=2).log_likelihood + 20
    )

    impulse_response = np.linalg.inv(
        np.eye(2 * n_weeks) - np.kron(np.eye(n_weeks, k=-1), fit.transition)
    )
    shock_covariance = np.kron(np.eye(n_weeks), fit.shocks)
    shock_covariance[:2, :2] = np.eye(2)
    loadings, noise_variance = fit.rule(z.T)
    shock_loadings = np.kron(np.eye(n_weeks), loadings.T) @ impulse_response
    covariance = shock_loadings @ shock_covariance @ shock_loadings.T + np.diag(
        np.tile(noise_variance, n_weeks)
    )
    assert fit.log_likelihood == pytest.approx(
        log_likelihood(z.T.reshape(-1, 1), covariance)
    )


@pytest.mark.parametrize("dynamic", [False, True])
def test_factor_fit_handles_constant_and_identical_series(spark, dynamic):
    periodic = np.tile([1.0, -1.0, -1.0, 1.0], 10)
    constant = np.zeros(40)
    for game_series in ([periodic, periodic, constant], [constant, constant]):
        fit = fit_factors(make_panel(spark, np.array(game_series)), dynamic=dynamic)
        loadings, noise_variance = fit.rule(np.array(game_series).T)
        assert (
            np.isfinite(fit.log_likelihood)
            and (noise_variance > 0).all()
            and not loadings[:, -1].any()
        )


@pytest.mark.parametrize(
    "job", [sale_patterns.sale_factor_scores, sale_patterns.dynamic_sale_factors]
)
def test_single_game_has_no_common_factors(spark, tmp_path, job):
    changes = [
        make_price_change(date(2020, 1, 1) + timedelta(weeks=week), 10 * (week % 2))
        for week in range(120)
    ]
    assert job(spark, write_market_data(tmp_path, changes)).isEmpty()


def test_dynamic_factor_job_reports_one_likelihood_for_all_weeks(spark, market_dir):
    result_pdf = sale_patterns.dynamic_sale_factors(spark, market_dir).toPandas()
    assert set(result_pdf.week_end) == set(
        run_reference_query(market_dir, "weekly_game_panel")["week_end"].to_pylist()
    )
    assert (
        set(result_pdf.factor_no) == {1, 2}
        and result_pdf.log_likelihood.nunique() == 1
        and result_pdf.notna().all().all()
    )


def test_far_future_date_keeps_memory_linear_in_week_count(spark, tmp_path):
    changes = [
        make_price_change(
            date(2020, 1, 1) + timedelta(weeks=week),
            10 * (week % period == 0),
            str(period),
        )
        for period in (2, 4, 8)
        for week in range(120)
    ]
    data_dir = write_market_data(
        tmp_path, [*changes, make_price_change("9999-12-31", 0, "2")]
    )
    loadings_pdf = sale_patterns.sale_factor_loadings(spark, data_dir).toPandas()
    assert (
        len(loadings_pdf) == 6
        and (loadings_pdf[loadings_pdf.factor_no == 1].loading > 0.5).all()
    )
