"""Compare cross-shop statistics with a reference that runs one least-squares fit per candidate model."""

import math
from datetime import date, timedelta
from itertools import permutations
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from saletide.plans import cross_shop
from saletide.timeseries.regression import f_survival_function
from saletide.timeseries.stationarity import dickey_fuller_p_value
from tests.compare import run_reference_query
from tests.market import make_price_change, write_market_data


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """Write synthetic discounts. For game ``led``, shop 7 lags the primary shop by two weeks with coefficient 0.8."""
    noise = np.random.default_rng(5).normal(0, 5, (7, 300))
    discounts = {
        "led": {
            "61": 30 + noise[0],
            "7": 0.8 * np.roll(noise[0], 2) + noise[1],
            "8": noise[2].cumsum() / 4,
        },
        "loose": {
            "3": noise[3, :90],
            "4": 2 * noise[4, :90],
            "5": 3 * noise[5, :90],
            "6": noise[6, :90] / 9,
        },
        "twins": {"61": noise[0, :100], "7": noise[0, :100], "8": np.full(100, 10.0)},
        "brief": {shop: noise[int(shop), :45] for shop in "12345"},
    }
    changes = [
        make_price_change(
            date(2018, 1, 3) + timedelta(weeks=week),
            float(discount),
            app_id,
            shop_id=shop_id,
        )
        for app_id, shops in discounts.items()
        for shop_id, series in shops.items()
        for week, discount in enumerate(series)
    ]
    return write_market_data(tmp_path_factory.mktemp("shops"), changes)


def build_lag_matrix(series: np.ndarray, order: int, start: int) -> np.ndarray:
    """Build a design matrix with an intercept and lags 1 to ``order`` for each step from ``start`` onward."""
    return np.array(
        [
            [1, *series[step - order : step][::-1].ravel()]
            for step in range(start, len(series))
        ]
    )


def fit(design: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    coefs = np.linalg.lstsq(design, target)[0]
    residuals = target - design @ coefs
    return coefs, residuals.T @ residuals


def reference_dickey_fuller(levels: np.ndarray) -> tuple:
    if np.ptp(levels) == 0:
        return None, None
    diffs = np.diff(levels)
    max_lag = min(math.ceil(12 * (len(levels) / 100) ** 0.25), len(levels) // 2 - 2)

    def build_design(lag: int, start: int) -> np.ndarray:
        return np.column_stack([levels[start:-1], build_lag_matrix(diffs, lag, start)])

    rss_by_lag = [
        fit(build_design(lag, max_lag), diffs[max_lag:])[1]
        for lag in range(max_lag + 1)
    ]
    lag = np.argmin(
        [
            (len(diffs) - max_lag) * math.log(rss) + 2 * lag
            for lag, rss in enumerate(rss_by_lag)
        ]
    )
    design = build_design(lag, lag)
    coefs, rss = fit(design, diffs[lag:])
    return lag, coefs[0] / math.sqrt(
        rss / (len(design) - design.shape[1]) * np.linalg.inv(design.T @ design)[0, 0]
    )


@pytest.fixture(scope="module")
def members(data_dir) -> dict[str, pd.DataFrame]:
    """Return each game's weekly discounts, with one column per selected shop in Cholesky order."""
    weekly_panel = run_reference_query(data_dir, "weekly_shop_panel").to_pandas()
    selected_shops = (
        run_reference_query(data_dir, "cross_shop_members")
        .to_pandas()
        .sort_values("variance_rank")
    )
    return {
        app_id: weekly_panel[weekly_panel.app_id == app_id]
        .pivot(index="week_end", columns="shop_id", values="discount")
        .loc[:, sorted(shops.shop_id, key=lambda shop: shop != "61")]
        for app_id, shops in selected_shops.groupby("app_id")
    }


def needs_differencing(levels: pd.Series) -> bool:
    statistic = reference_dickey_fuller(levels.to_numpy())[1]
    return statistic is not None and dickey_fuller_p_value(statistic) >= 0.05


@pytest.fixture(scope="module")
def panels(members) -> dict[str, pd.DataFrame]:
    return {
        app_id: panel.apply(
            lambda levels: levels.diff() if needs_differencing(levels) else levels
        ).dropna()
        for app_id, panel in members.items()
    }


@pytest.fixture(scope="module")
def models(panels) -> dict[str, tuple]:
    """Return the VAR lag order, coefficients and residual covariance for each game that can be fitted."""
    fitted = {}
    for app_id in ("led", "loose"):
        panel = panels[app_id].to_numpy()
        criteria = [
            np.linalg.slogdet(fit(build_lag_matrix(panel, order, 12), panel[12:])[1])[1]
            + 18 * order / (len(panel) - 12)
            for order in range(1, 13)
        ]
        order = np.argmin(criteria) + 1
        coefs, rss_matrix = fit(build_lag_matrix(panel, order, order), panel[order:])
        fitted[app_id] = order, coefs, rss_matrix / (len(panel) - 4 * order - 1)
    return fitted


def assert_values(df, n_keys: int, expected: dict) -> None:
    actual = {row[:n_keys]: row[n_keys:] for row in df.collect()}
    assert actual == {
        key: pytest.approx(values, abs=1e-9) for key, values in expected.items()
    }


def test_tail_probabilities_match_published_critical_values():
    for statistic, dof, p_value in (
        (4.9646, (1, 10), 0.05),
        (3.3389, (5, 60), 0.01),
        (1.8337, (12, 120), 0.05),
    ):
        assert f_survival_function(statistic, *dof) == pytest.approx(p_value, rel=1e-3)
    for statistic in (0.0, 0.01, 1.0, 30.0):
        assert f_survival_function(statistic, 2, 700) == pytest.approx(
            (1 + statistic / 350) ** -350, rel=1e-10
        )
    for statistic, p_value in {
        -20: 0,
        -3.43: 0.01,
        -2.86: 0.05,
        -2.57: 0.1,
        3: 1,
    }.items():
        assert round(dickey_fuller_p_value(statistic), 2) == p_value


def test_stationarity(spark, data_dir, members):
    expected = {
        (app_id, shop): reference_dickey_fuller(panel[shop].to_numpy())
        for app_id, panel in members.items()
        for shop in panel
    }
    result_df = cross_shop.stationarity_tests(spark, data_dir)
    assert_values(result_df.drop("p_value", "is_stationary"), 2, expected)
    outcomes = {row[:2]: row.is_stationary for row in result_df.collect()}
    assert (outcomes["led", "61"], outcomes["led", "8"], outcomes["twins", "8"]) == (
        True,
        False,
        None,
    )


def test_only_nonstationary_series_are_differenced(spark, data_dir, members, panels):
    expected = {}
    for app_id, panel in panels.items():
        for shop in panel:
            is_differenced = needs_differencing(members[app_id][shop])
            expected |= {
                (app_id, shop, week): (is_differenced, value)
                for week, value in panel[shop].items()
            }
    assert_values(cross_shop.stationary_shop_panel(spark, data_dir), 3, expected)


def test_var_fit_recovers_simulated_lag_coefficient(
    spark, data_dir, panels, models, tmp_path
):
    expected = {
        (app_id, effect, cause, lag + 1): (
            order,
            coefs[1 + 3 * lag + row, column],
            coefs[0, column],
        )
        for app_id, (order, coefs, _) in models.items()
        for lag in range(order)
        for row, cause in enumerate(panels[app_id])
        for column, effect in enumerate(panels[app_id])
    }
    assert_values(
        cross_shop.cross_shop_var_fit(spark, data_dir, str(tmp_path)), 4, expected
    )
    assert expected["led", "7", "61", 2][1] == pytest.approx(0.8, abs=0.1)
    skipped = spark.read.parquet(str(tmp_path / "skipped_games")).collect()
    assert dict(skipped) == {"twins": "collinear_shops", "brief": "too_few_weeks"}


def test_var_forecast_is_recursive(spark, data_dir, panels, models):
    expected = {}
    for app_id, (order, coefs, _) in models.items():
        panel = panels[app_id].to_numpy()
        for step in range(1, 5):
            panel = np.vstack([panel, [1, *panel[-order:][::-1].ravel()] @ coefs])
            week_end = panels[app_id].index[-1] + timedelta(weeks=step)
            expected |= {
                (app_id, shop, step, week_end): (value,)
                for shop, value in zip(panels[app_id], panel[-1])
            }
    assert_values(
        cross_shop.cross_shop_var_forecast(spark, data_dir).drop("is_differenced"),
        4,
        expected,
    )


def test_granger_causality(spark, data_dir, panels, models):
    expected = {}
    for app_id, (order, _, _) in models.items():
        for cause, effect in permutations(panels[app_id], 2):
            pair, tests = panels[app_id][[effect, cause]].to_numpy(), {}
            for lag in range(1, order + 1):
                restricted_rss, full_rss = (
                    fit(build_lag_matrix(pair[:, :width], lag, lag), pair[lag:, 0])[1]
                    for width in (1, 2)
                )
                residual_dof = len(pair) - 3 * lag - 1
                statistic = (
                    (restricted_rss - full_rss) / lag / (full_rss / residual_dof)
                )
                tests[lag] = statistic, f_survival_function(
                    statistic, lag, residual_dof
                )
            is_significant = min(p_value for _, p_value in tests.values()) < 0.05
            expected |= {
                (app_id, cause, effect, lag): (*test, is_significant)
                for lag, test in tests.items()
            }
    assert_values(cross_shop.shop_granger_tests(spark, data_dir), 4, expected)
    assert expected["led", "61", "7", 1][2]


def test_impulse_responses_and_variance_shares(spark, data_dir, panels, models):
    responses, shares = {}, {}
    for app_id, (order, coefs, covariance) in models.items():
        companion = np.vstack([coefs[1:].T, np.eye(3 * order - 3, 3 * order)])
        paths = np.array(
            [np.linalg.matrix_power(companion, step)[:3, :3] for step in range(13)]
        )
        paths = paths @ np.linalg.cholesky(covariance)
        variances = (paths[:12] ** 2).sum(axis=0)
        shops = panels[app_id].columns
        for (step, response, shock), value in np.ndenumerate(paths):
            responses[app_id, shops[shock], shops[response], step] = (value,)
            shares[app_id, shops[response], shops[shock]] = (
                variances[response, shock] / variances[response].sum(),
            )
    assert_values(cross_shop.shop_impulse_responses(spark, data_dir), 4, responses)
    assert_values(cross_shop.shop_variance_shares(spark, data_dir), 3, shares)


def test_coefficient_significance(spark, data_dir, panels, models):
    expected = {}
    for app_id, (order, coefs, covariance) in models.items():
        design, shops = (
            build_lag_matrix(panels[app_id].to_numpy(), order, order),
            panels[app_id].columns,
        )
        std_errors = np.sqrt(
            np.outer(np.linalg.inv(design.T @ design).diagonal(), covariance.diagonal())
        )
        regressors = [
            ("const", 0),
            *[(shop, lag + 1) for lag in range(order) for shop in shops],
        ]
        for (row, column), std_error in np.ndenumerate(std_errors):
            statistic = coefs[row, column] / std_error
            p_value = 2 * NormalDist().cdf(-abs(statistic))
            test = (coefs[row, column], std_error, statistic, p_value, p_value < 0.05)
            expected[app_id, shops[column], *regressors[row]] = (len(design), *test)
    assert_values(cross_shop.cross_shop_coefficient_tests(spark, data_dir), 4, expected)
    assert expected["led", "7", "61", 2][-1]


def compute_response_paths(params: np.ndarray) -> np.ndarray:
    """Compute impulse responses from the lag coefficients followed by the residual covariance's lower triangle."""
    coefs = params[:-6].reshape(-1, 3)
    covariance = np.zeros((3, 3))
    covariance[np.tril_indices(3)] = params[-6:]
    companion = np.vstack([coefs.T, np.eye(len(coefs) - 3, len(coefs))])
    paths = np.array(
        [np.linalg.matrix_power(companion, step)[:3, :3] for step in range(13)]
    )
    return paths @ np.linalg.cholesky(covariance)


def test_error_bands_match_numerical_delta_method(spark, data_dir, panels, models):
    expected = {}
    tril_pairs = list(zip(*np.tril_indices(3)))
    for app_id, (order, coefs, cov) in models.items():
        design = build_lag_matrix(panels[app_id].to_numpy(), order, order)
        shops = panels[app_id].columns
        params = np.array([*coefs[1:].ravel(), *cov[np.tril_indices(3)]])
        param_cov = np.zeros((len(params), len(params)))
        param_cov[:-6, :-6] = np.kron(np.linalg.inv(design.T @ design)[1:, 1:], cov)
        param_cov[-6:, -6:] = [
            [cov[i, u] * cov[j, v] + cov[i, v] * cov[j, u] for u, v in tril_pairs]
            for i, j in tril_pairs
        ]
        param_cov[-6:, -6:] /= len(design)
        deltas = 1e-6 * np.eye(len(params))
        jacobian = (
            np.array(
                [
                    compute_response_paths(params + delta)
                    - compute_response_paths(params - delta)
                    for delta in deltas
                ]
            )
            / 2e-6
        )
        std_errors = np.sqrt(
            np.einsum("a...,ab,b...->...", jacobian, param_cov, jacobian)
        )
        for (step, response, shock), value in np.ndenumerate(
            compute_response_paths(params)
        ):
            std_error = std_errors[step, response, shock]
            bounds = value - 1.959963985 * std_error, value + 1.959963985 * std_error
            expected[app_id, shops[shock], shops[response], step] = pytest.approx(
                (value, std_error, *bounds), abs=1e-6
            )
    assert {
        row[:4]: row[4:]
        for row in cross_shop.shop_impulse_bands(spark, data_dir).collect()
    } == expected

    bootstrap_bands = cross_shop.shop_bootstrap_bands(
        spark, data_dir, resamples=400
    ).collect()
    assert len(bootstrap_bands) == len(expected)
    for row in bootstrap_bands:
        response, std_error, *_ = expected[row[:4]].expected
        assert (
            row.response == pytest.approx(response)
            and row.lower_bound <= row.upper_bound
        )
        assert (
            row.app_id != "led"
            or row.step_no > 2
            or row.std_error == pytest.approx(std_error, rel=0.25)
        )


def test_structural_report(spark, data_dir, panels, models):
    expected = {}
    for app_id, (order, coefs, covariance) in models.items():
        panel = panels[app_id].to_numpy()
        shops = panels[app_id].columns
        residuals = panel[order:] - build_lag_matrix(panel, order, order) @ coefs
        n_obs, mle_cov = len(residuals), residuals.T @ residuals / len(residuals)
        log_det = math.log(np.linalg.det(mle_cov))
        mahalanobis_sq = (residuals @ np.linalg.inv(mle_cov) * residuals).sum(axis=1)
        log_densities = -(3 * math.log(2 * math.pi) + log_det + mahalanobis_sq) / 2
        criteria = [
            log_det + coefs.size * penalty / n_obs
            for penalty in (2, math.log(n_obs), 2 * math.log(math.log(n_obs)))
        ]
        fit_metrics = (
            log_densities.sum(),
            *criteria,
            math.exp(log_det) * ((n_obs + len(coefs)) / (n_obs - len(coefs))) ** 3,
        )
        for (row, column), weight in np.ndenumerate(
            np.linalg.inv(np.linalg.cholesky(covariance))
        ):
            expected[app_id, shops[row], shops[column]] = (
                np.corrcoef(residuals.T)[row, column],
                weight,
                *fit_metrics,
            )
    result = cross_shop.shop_structural_report(spark, data_dir).collect()
    assert {row[:3]: row[3:] for row in result} == {
        key: pytest.approx(values) for key, values in expected.items()
    }
