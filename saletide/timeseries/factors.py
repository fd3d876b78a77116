"""Static and dynamic factor models of weekly discounts across all games.

There are far more games than weeks. Given the weekly factor scores, a game's loadings and noise variance
depend only on its own row, so they are computed within each partition. Each iteration is a single pass that
aggregates arrays sized by the number of weeks; nothing that scales with the number of games leaves the executors.
"""

import math
from dataclasses import dataclass, replace
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saletide.functions.dates import week_end
from saletide.learning.blocks import to_blocks, to_matrix

MAX_ITERATIONS = 500
# Convergence threshold on an iteration's log-likelihood improvement, per game and week.
TOLERANCE = 1e-5
# Without a floor, two games with identical discounts would make the likelihood unbounded.
_MIN_NOISE_VARIANCE = 0.005
_EPSILON = 1e-9
# Randomized subspace iteration: extra basis dimensions, and power iterations applied to the random initial basis.
_OVERSAMPLING_DIMS = 13
_INITIAL_POWER_ITERATIONS = 3
_MAX_FAN_IN = 64


@dataclass(frozen=True)
class LoadingEstimator:
    """Estimates each game's loadings and noise variance from its weekly z-scores."""

    projection: np.ndarray
    factor_moments: np.ndarray
    noise_floor: float

    def __call__(self, z_scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        loadings = self.projection.T @ z_scores
        explained_variance = (loadings * (self.factor_moments @ loadings)).sum(axis=0)
        return loadings, np.maximum(
            (z_scores * z_scores).mean(axis=0) - explained_variance, self.noise_floor
        )


@dataclass(frozen=True)
class FactorFit:
    """A fitted factor model: the loading estimator (``rule``), expected weekly factor ``scores`` and fit metrics.

    Dynamic factors follow a VAR(1) process with coefficient matrix ``transition`` and shock covariance ``shocks``.
    """

    rule: LoadingEstimator
    scores: np.ndarray
    log_likelihood: float
    iterations: int
    n_games: int
    explained_share: float | None = None
    transition: np.ndarray | None = None
    shocks: np.ndarray | None = None


@dataclass(frozen=True)
class _Evidence:
    """Precision-weighted statistics summed over games: z z' times a basis, and the noise-only log-likelihood."""

    products: np.ndarray
    noise_log_likelihood: float

    def __add__(self, other: "_Evidence") -> "_Evidence":
        return _Evidence(
            self.products + other.products,
            self.noise_log_likelihood + other.noise_log_likelihood,
        )


def _tree_sum(partial_sums: RDD):
    """Sum an RDD with ``treeReduce``, using the smallest depth that keeps the fan-in within ``_MAX_FAN_IN``."""
    return partial_sums.treeReduce(
        add,
        depth=max(1, math.ceil(math.log(partial_sums.getNumPartitions(), _MAX_FAN_IN))),
    )


def _aggregate_weighted_statistics(
    blocks: RDD, rule: LoadingEstimator, basis: np.ndarray
) -> _Evidence:
    def compute_block_statistics(z_scores: np.ndarray) -> _Evidence:
        noise_variance = rule(z_scores)[1]
        weighted = z_scores / noise_variance
        deviance = (
            len(z_scores) * np.log(2 * math.pi * noise_variance).sum()
            + (weighted * z_scores).sum()
        )
        return _Evidence(weighted @ (z_scores.T @ basis), -deviance / 2)

    return _tree_sum(blocks.map(compute_block_statistics))


def _compute_gram_product(blocks: RDD, basis: np.ndarray) -> np.ndarray:
    """Multiply the weeks-by-weeks Gram matrix (z z' summed over games) by a basis, without materializing it."""
    return _tree_sum(blocks.map(lambda z_scores: z_scores @ (z_scores.T @ basis)))


def _compute_top_eigenpairs(
    matrix: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the largest eigenvalues of a symmetric matrix in descending order, with their eigenvectors."""
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    return eigenvalues[::-1][:count], eigenvectors[:, ::-1][:, :count]


def _normalize_signs(components: np.ndarray) -> np.ndarray:
    """Resolve each factor's sign ambiguity by making its largest-magnitude weekly value positive."""
    peaks = np.take_along_axis(
        components, np.abs(components).argmax(axis=0)[None], axis=0
    )
    return components * np.where(peaks < 0, -1, 1)


def _fit_static(
    blocks: RDD, n_games: int, n_weeks: int, sum_squares: float, n_factors: int
) -> FactorFit:
    """Fit a static factor model by alternating between loading and noise variance updates.

    Starts from the optimal model with one noise variance shared by all games; no step decreases the likelihood.
    Components are estimated in a low-dimensional basis that tracks the leading eigenvectors by subspace iteration.
    """
    identity = np.eye(n_factors)
    gram_product = np.random.default_rng(0).normal(
        size=(n_weeks, n_factors + _OVERSAMPLING_DIMS)
    )
    for _ in range(_INITIAL_POWER_ITERATIONS):
        basis = np.linalg.qr(gram_product)[0]
        gram_product = _compute_gram_product(blocks, basis)
    eigenvalues, rotation = _compute_top_eigenpairs(
        basis.T @ gram_product / n_weeks, basis.shape[1]
    )
    shared_noise = max(
        (sum_squares / n_weeks - eigenvalues[:n_factors].sum()) / (n_games - n_factors),
        _EPSILON,
    )
    scaled_eigenvalues = eigenvalues / shared_noise
    components = basis @ rotation
    fit = None
    for iteration in range(1, MAX_ITERATIONS + 1):
        shrinkage = np.sqrt(
            (1 - 1 / np.maximum(scaled_eigenvalues[:n_factors], 1)) / n_weeks
        )
        estimator = LoadingEstimator(
            _normalize_signs(components[:, :n_factors]) * shrinkage,
            identity,
            min(_MIN_NOISE_VARIANCE, shared_noise),
        )
        stats = _aggregate_weighted_statistics(blocks, estimator, basis)
        signal = stats.products @ (basis.T @ estimator.projection)
        precision = identity + estimator.projection.T @ signal
        scores = np.linalg.solve(precision, signal.T).T
        log_likelihood_gain = (
            (scores * signal).sum() - n_weeks * np.linalg.slogdet(precision)[1]
        ) / 2
        previous_fit = fit
        fit = FactorFit(
            estimator,
            scores,
            stats.noise_log_likelihood + log_likelihood_gain,
            iteration,
            n_games,
        )
        if _has_converged(previous_fit, fit):
            break
        scaled_eigenvalues, rotation = _compute_top_eigenpairs(
            basis.T @ stats.products / n_weeks, basis.shape[1]
        )
        components = basis @ rotation
        expanded_basis = np.hstack(
            [components[:, :n_factors], stats.products @ rotation]
        )
        basis = np.linalg.qr(expanded_basis)[0][:, : basis.shape[1]]
    return replace(
        fit, explained_share=_compute_explained_variance_ratio(fit, blocks, sum_squares)
    )


def _compute_explained_variance_ratio(
    fit: FactorFit, blocks: RDD, sum_squares: float
) -> float | None:
    """Return the fraction of the z-scores' total sum of squares explained by loadings times scores."""
    if not sum_squares:
        return None
    gram_product = _compute_gram_product(blocks, fit.rule.projection)
    fitted_sum_squares = np.trace(
        fit.rule.projection.T @ gram_product @ fit.scores.T @ fit.scores
    )
    return float(
        (2 * np.trace(fit.scores.T @ gram_product) - fitted_sum_squares) / sum_squares
    )


def _has_converged(previous_fit: FactorFit | None, fit: FactorFit) -> bool:
    min_improvement = TOLERANCE * fit.n_games * len(fit.scores)
    return (
        previous_fit is not None
        and fit.log_likelihood - previous_fit.log_likelihood < min_improvement
    )


def _run_kalman_smoother(
    signal: np.ndarray,
    precision: np.ndarray,
    transition: np.ndarray,
    shock_cov: np.ndarray,
) -> tuple:
    """Run a Kalman filter and smoother, collapsing all games in a week into one observation of the factors.

    Returns the weekly factor means and covariances, the summed lag-one cross-covariance, and the
    log-likelihood gain over the noise-only model.
    """
    n_weeks, n_factors = signal.shape
    identity = np.eye(n_factors)
    means = np.zeros_like(signal)
    covariances = np.zeros((n_weeks, n_factors, n_factors))
    predicted_mean = np.zeros(n_factors)
    predicted_cov = identity
    log_likelihood_gain = 0.0
    for week in range(n_weeks):
        update_matrix = identity + predicted_cov @ precision
        innovation = signal[week] - precision @ predicted_mean
        covariances[week] = np.linalg.solve(update_matrix, predicted_cov)
        means[week] = predicted_mean + covariances[week] @ innovation
        log_likelihood_gain += (
            predicted_mean @ signal[week]
            + means[week] @ innovation
            - np.linalg.slogdet(update_matrix)[1]
        ) / 2
        predicted_mean = transition @ means[week]
        predicted_cov = transition @ covariances[week] @ transition.T + shock_cov
    forecast_covs = transition @ covariances @ transition.T + shock_cov
    smoother_gains = covariances @ transition.T @ np.linalg.inv(forecast_covs)
    for week in range(n_weeks - 2, -1, -1):
        means[week] += smoother_gains[week] @ (
            means[week + 1] - transition @ means[week]
        )
        covariances[week] += (
            smoother_gains[week]
            @ (covariances[week + 1] - forecast_covs[week])
            @ smoother_gains[week].T
        )
    return (
        means,
        covariances,
        (covariances[1:] @ smoother_gains[:-1].mT).sum(axis=0),
        log_likelihood_gain,
    )


def _fit_dynamic(blocks: RDD, static_fit: FactorFit) -> FactorFit:
    """Fit a dynamic factor model by expectation-maximization, starting from the static (zero-transition) fit."""
    n_weeks, n_factors = static_fit.scores.shape
    estimator = static_fit.rule
    transition = np.zeros((n_factors, n_factors))
    shock_cov = np.eye(n_factors)
    fit = None
    for iteration in range(1, MAX_ITERATIONS + 1):
        stats = _aggregate_weighted_statistics(blocks, estimator, estimator.projection)
        signal = stats.products
        scores, covariances, lag_one_cov, log_likelihood_gain = _run_kalman_smoother(
            signal, estimator.projection.T @ signal, transition, shock_cov
        )
        log_likelihood = stats.noise_log_likelihood + log_likelihood_gain
        previous_fit = fit
        fit = FactorFit(
            estimator,
            scores,
            log_likelihood,
            iteration,
            static_fit.n_games,
            None,
            transition,
            shock_cov,
        )
        if _has_converged(previous_fit, fit):
            break
        moments = covariances + scores[:, :, None] * scores[:, None]
        cross_moments = lag_one_cov + scores[1:].T @ scores[:-1]
        transition = cross_moments @ np.linalg.inv(moments[:-1].sum(axis=0))
        shock_cov = (moments[1:].sum(axis=0) - transition @ cross_moments.T) / (
            n_weeks - 1
        ) + _EPSILON * np.eye(n_factors)
        projection = scores @ np.linalg.inv(moments.sum(axis=0))
        estimator = LoadingEstimator(
            projection, moments.mean(axis=0), estimator.noise_floor
        )
    return fit


def fit_factors(
    panel: DataFrame, max_factors: int = 3, dynamic: bool = False
) -> FactorFit | None:
    """Fit a Gaussian factor model to ``build_game_panel`` output by maximum likelihood.

    Factors are independent across weeks, or follow a VAR(1) if ``dynamic``. Returns None for fewer than two games.
    """
    blocks = (
        to_blocks(panel.select("z_score"))
        .flatMap(lambda block: block[1])
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        block_stats = blocks.map(
            lambda z_scores: np.array(
                [z_scores.shape[1], z_scores.size, (z_scores**2).sum()]
            )
        )
        n_games, n_values, sum_squares = block_stats.fold(np.zeros(3), add)
        if n_games < 2:
            return None
        fit = _fit_static(
            blocks,
            int(n_games),
            int(n_values // n_games),
            sum_squares,
            min(max_factors, int(n_games) - 1),
        )
        return _fit_dynamic(blocks, fit) if dynamic else fit
    finally:
        blocks.unpersist()


def compute_factor_loadings(panel: DataFrame, fit: FactorFit | None) -> DataFrame:
    """Return one row per game and factor with the loading and the game's noise variance."""

    def compute_batch_loadings(batch: pa.RecordBatch) -> pa.RecordBatch:
        loadings, noise_variance = fit.rule(to_matrix(batch["z_score"]))
        factor_idx, game_idx = np.indices(loadings.shape, np.int32).reshape(2, -1)
        columns = {
            "factor_no": factor_idx + 1,
            "loading": loadings.ravel(),
            "noise_variance": noise_variance[game_idx],
        }
        return pa.record_batch({"app_id": batch["app_id"].take(game_idx), **columns})

    fitted_games = panel.select("app_id", "z_score").filter(F.lit(fit is not None))
    schema = "app_id string, factor_no int, loading double, noise_variance double"
    return fitted_games.mapInArrow(
        lambda batches: map(compute_batch_loadings, batches), schema
    )


def compute_factor_scores(panel: DataFrame, fit: FactorFit | None) -> DataFrame:
    """Return one row per week and factor with the factor's posterior mean given all games."""
    scores = fit.scores if fit else np.zeros((0, 0))
    week_idx, factor_idx = np.indices(scores.shape, np.int32).reshape(2, scores.size)
    table = pa.table(
        {"week": week_idx, "factor_no": factor_idx + 1, "score": scores.ravel()}
    )
    scores_df = panel.sparkSession.createDataFrame(table)
    first_week = panel.select("first_week").limit(1).scalar()
    return scores_df.select(
        week_end(first_week + F.col("week")).alias("week_end"), "factor_no", "score"
    )


def compute_dynamic_factor_scores(panel: DataFrame, fit: FactorFit | None) -> DataFrame:
    """Extend ``compute_factor_scores`` for a dynamic fit with each factor's lag-one weights and the fit metrics."""
    transition = fit.transition if fit else np.zeros((1, 1))
    own_lag_weights = np.diag(transition)
    return compute_factor_scores(panel, fit).withColumns(
        {
            "own_lag_weight": F.element_at(
                F.lit(own_lag_weights.tolist()), F.col("factor_no")
            ),
            "other_lag_weight": F.element_at(
                F.lit((transition.sum(axis=1) - own_lag_weights).tolist()),
                F.col("factor_no"),
            ),
            "log_likelihood": F.lit(float(fit.log_likelihood) if fit else 0.0),
            "n_games": F.lit(fit.n_games if fit else 0).cast("long"),
            "iterations": F.lit(fit.iterations if fit else 0),
        }
    )
