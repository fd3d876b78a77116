"""Shared job step that trains and saves the stacked ensemble."""

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saletide.columns import GAME_KEYS
from saletide.forecasting import ensemble, pooled
from saletide.learning.few_groups import fit_few_groups
from saletide.learning.spec import ModelSpec, TreeSizeOverride, raw_prediction
from saletide.learning.store import save_models
from saletide.operators.skew import HotKeys
from saletide.operators.splits import TRAIN_SHARE, cutoff_dates
from saletide.plans.families import PooledFamily
from saletide.plans.job import Job
from saletide.sources.files import write_json
from saletide.workspace import materialize

ENSEMBLE_FILE = "ensemble.json"
_STACKING_FOLDS = 3


def _build_ensemble_metadata(
    spec: ModelSpec,
    models: DataFrame,
    test_forecasts: DataFrame,
    leaderboard: DataFrame,
) -> dict:
    """Build the deployment metadata that is saved alongside the ensemble weights."""
    discount_error = F.abs(raw_prediction(pooled.DISCOUNT) - F.col(pooled.DISCOUNT))
    n_test, discount_mae = test_forecasts.agg(
        F.count("*"), F.avg(discount_error)
    ).first()
    return {
        "features": spec.features,
        "targets": spec.labels,
        "tree_sizes": {label: asdict(size) for label, size in spec.sizes.items()},
        "train_size": models.agg(F.sum("n_rows")).first()[0] or 0,
        "test_size": n_test,
        "wait_errors": [
            row.asDict() for row in leaderboard.drop("weight", "n_test").collect()
        ],
        "discount_mae": discount_mae,
    }


def train_ensemble(job: Job, size: TreeSizeOverride = None) -> DataFrame:
    """Run ``stacked_ensemble_leaderboard`` within an existing job, so later steps can reuse the feature table."""
    spec = pooled.POOLED.resized(size)
    features = job.primary_pooled_table
    train_shares = [
        TRAIN_SHARE * (fold + 1) / (_STACKING_FOLDS + 1)
        for fold in range(_STACKING_FOLDS + 1)
    ]
    cutoffs = cutoff_dates(features, train_shares)
    folds = ensemble.split_date_folds(features, cutoffs)
    is_final_fold = F.col("fold_no") == _STACKING_FOLDS
    models = fit_few_groups(folds.filter("is_training"), ["fold_no"], spec)
    forecasts = materialize(
        ensemble.compute_base_forecasts(
            folds, models, spec, HotKeys.find(features, GAME_KEYS)
        )
    )
    stack = ensemble.Stack.fit(
        forecasts.filter(~is_final_fold), ensemble.BASE_MODELS, pooled.WAIT
    )
    test_forecasts = forecasts.filter(is_final_fold)
    leaderboard = job.store(
        ensemble.build_leaderboard(test_forecasts, stack), "leaderboard"
    )
    saved_models = save_models(
        models.filter(is_final_fold).drop("fold_no"),
        spec,
        job.output(PooledFamily.folder),
    )
    metadata = _build_ensemble_metadata(
        spec, saved_models, test_forecasts, leaderboard
    ) | {"cutoff_date": cutoffs[-1] and cutoffs[-1].isoformat()}
    write_json(job.spark, job.output(ENSEMBLE_FILE), asdict(stack) | metadata)
    return leaderboard
