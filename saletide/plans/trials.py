"""Smoke-test variants of the jobs that train deep tree models. They run every step on all rows with ``QUICK`` trees.

They finish in seconds rather than many minutes and verify that a new data directory or cluster works end to end.
Their forecasts are less accurate and should not be published.
"""

from collections.abc import Callable
from functools import partial, update_wrapper

from pyspark.sql import DataFrame

from saletide.learning.spec import QUICK
from saletide.plans import (
    bucket_models,
    deployment,
    evaluation,
    game_models,
    pooled_models,
)


def make_trial_job(job_fn: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap a job so that its ``size`` defaults to ``QUICK``."""
    return update_wrapper(partial(job_fn, size=QUICK), job_fn)


train_bucket_models = make_trial_job(bucket_models.train_bucket_models)
catalog_sale_forecast = make_trial_job(bucket_models.catalog_sale_forecast)
serve_next_sale_requests = make_trial_job(bucket_models.serve_next_sale_requests)
train_two_stage_models = make_trial_job(game_models.train_two_stage_models)
compare_requested_forecasts = make_trial_job(game_models.compare_requested_forecasts)
pooled_holdout_predictions = make_trial_job(pooled_models.pooled_holdout_predictions)
pooled_feature_importance = make_trial_job(pooled_models.pooled_feature_importance)
pooled_sale_forecast = make_trial_job(pooled_models.pooled_sale_forecast)
compare_training_strategies = make_trial_job(pooled_models.compare_training_strategies)
stacked_ensemble_leaderboard = make_trial_job(
    pooled_models.stacked_ensemble_leaderboard
)
forecast_from_saved_models = make_trial_job(deployment.forecast_from_saved_models)
monitor_model_drift = make_trial_job(deployment.monitor_model_drift)
verify_issued_forecasts = make_trial_job(deployment.verify_issued_forecasts)
backtest_models = make_trial_job(evaluation.backtest_models)
point_in_time_backtest = make_trial_job(evaluation.point_in_time_backtest)
tree_overfit_report = make_trial_job(evaluation.tree_overfit_report)
