"""Backtest the three model families on each game's most recent primary-shop history.

Features are built separately for the train and test splits, so records after a game's cutoff cannot leak
into training features or labels.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saletide.columns import GAME_KEYS
from saletide.forecasting import baseline, daily_sales
from saletide.forecasting.bucketed import BUCKETED
from saletide.forecasting.two_stage import TWO_STAGE
from saletide.functions.numbers import zero_if_null
from saletide.functions.records import is_from_shop
from saletide.learning.few_groups import fit_few_groups
from saletide.learning.per_group import (
    find_oversized_groups,
    fit_and_score_per_group,
    fit_per_group,
    score_per_group,
)
from saletide.learning.shared import score_shared
from saletide.learning.spec import ModelSpec, TreeSizeOverride
from saletide.operators.buckets import history_buckets
from saletide.operators.daily import (
    DAILY_LABELS,
    daily_features,
    is_labelled,
    price_spans,
    materialize_spans,
    join_game_attributes,
)
from saletide.operators.feature_tables import (
    RECORD_LABELS,
    record_features,
    record_labels,
)
from saletide.operators.games import with_price_summary
from saletide.operators.metrics import window_metrics
from saletide.operators.reshape import aggregate_to_rows, union_with_label
from saletide.operators.skew import skew_join_lookup
from saletide.operators.splits import TRAIN_SHARE, game_cutoffs
from saletide.settings import Settings
from saletide.workspace import materialize

TRAIN_MODES = ("primary_only", "all_shops")
MODEL_NAMES = ("baseline", "two_stage", "bucketed")
METRICS = ("days_mae", "discount_mae", "duration_mae", "window_f1", "window_pr_auc")

_TEST_SPLIT = "test"
_MODE_GAME_KEYS = ["train_mode", "app_id"]


def _split_records(
    records: DataFrame, train_share: float, primary_shop: str
) -> DataFrame:
    """Return eligible games' records, once per split they belong to. ``side`` is a training mode or the test split."""
    cutoffs = game_cutoffs(records, train_share, primary_shop).select(
        "app_id", "cutoff_date"
    )
    in_train_period = F.col("record_date") <= F.col("cutoff_date")
    is_primary = is_from_shop(primary_shop)
    split_names = (
        F.when(in_train_period & is_primary, F.lit(list(TRAIN_MODES)))
        .when(in_train_period, F.lit(["all_shops"]))
        .when(is_primary, F.lit([_TEST_SPLIT]))
    )
    eligible = skew_join_lookup(records, cutoffs, GAME_KEYS, "inner")
    return materialize(
        eligible.select(*records.columns, F.explode(split_names).alias("side"))
    )


def _compute_baseline_metrics(
    splits: DataFrame, details: DataFrame, spec: ModelSpec, settings: Settings
) -> DataFrame:
    # Prefix app_id with the split name so a single feature pass processes each split independently.
    split_id = F.concat_ws(":", "side", "app_id")
    records = splits.withColumn("app_id", split_id)
    games = details.withColumn(
        "side", F.explode(F.lit([*TRAIN_MODES, _TEST_SPLIT]))
    ).withColumn("app_id", split_id)
    games = with_price_summary(games.drop("side"), records)
    split, app_id = (F.split("app_id", ":", 2)[index] for index in (0, 1))
    modes = F.when(split == _TEST_SPLIT, F.lit(list(TRAIN_MODES))).otherwise(
        F.array(split)
    )
    feature_df = (
        record_features(records, games, settings.as_of)
        if spec.has_trees
        else record_labels(records)
    )
    rows = feature_df.withColumn("train_mode", F.explode(modes)).withColumns(
        {"is_training": split != _TEST_SPLIT, "app_id": app_id}
    )
    passthrough_cols = [*_MODE_GAME_KEYS, *RECORD_LABELS]
    dataset = materialize(
        rows.select(
            *passthrough_cols,
            "seq",
            "is_training",
            *(spec.features if spec.has_trees else ())
        )
    )
    scored = fit_and_score_per_group(
        dataset,
        _MODE_GAME_KEYS,
        spec,
        passthrough_cols,
        find_oversized_groups(dataset, GAME_KEYS),
    )
    metrics = baseline.gap_metrics(
        scored.withColumns(baseline.finished_predictions()), _MODE_GAME_KEYS
    )
    return metrics.withColumns(
        {"days_mae": F.col("gap_mae"), "duration_mae": F.lit(0.0)}
    )


def _compute_daily_metrics(
    scored: DataFrame, keys: list[str], within_days: int | None, labelled_only: bool
) -> DataFrame:
    predictions = scored.withColumns(daily_sales.finished_predictions())
    errors = {
        "days_mae": F.abs(F.col("offset_days") - F.col("days_to_next_sale")),
        "discount_mae": F.abs(
            F.col("predicted_discount") - F.col("target_discount_pct")
        ),
        "duration_mae": F.abs(F.col("duration_days") - F.col("target_duration_days")),
    }
    is_positive = (
        is_labelled()
        if within_days is None
        else F.col("days_to_next_sale") <= within_days
    )
    eval_df = predictions.filter(is_labelled()) if labelled_only else predictions
    return window_metrics(eval_df, keys, is_positive, F.col("probability"), errors)


def _score_two_stage(
    train_df: DataFrame, test_df: DataFrame, spec: ModelSpec
) -> DataFrame:
    return score_per_group(
        test_df,
        fit_per_group(train_df, GAME_KEYS, spec),
        GAME_KEYS,
        spec,
        ["app_id", *DAILY_LABELS],
    )


def _score_bucketed(
    train_df: DataFrame, test_df: DataFrame, buckets: DataFrame, spec: ModelSpec
) -> DataFrame:
    keys = ["train_mode", "bucket"]
    assignments = materialize(
        buckets.filter(F.col("bucket").isNotNull()).select("app_id", *keys)
    )
    models = fit_few_groups(join_game_attributes(train_df, assignments), keys, spec)
    return score_shared(
        join_game_attributes(test_df, assignments),
        models,
        keys,
        spec,
        [*_MODE_GAME_KEYS, *DAILY_LABELS],
    )


def backtest(
    records: DataFrame,
    details: DataFrame,
    train_share: float = TRAIN_SHARE,
    size: TreeSizeOverride = None,
    settings: Settings = Settings(),
    within_days: int | None = None,
    labelled_only: bool = False,
) -> DataFrame:
    """Compute test errors and sale-window metrics per training mode, model family and game.

    For the daily models, a day is positive if any later sale is known or, when ``within_days`` is set, if one
    starts within that many days. Days without a later sale are scored against a duration and discount of 0,
    unless ``labelled_only`` excludes them.
    """
    splits = _split_records(records, train_share, settings.primary_shop)

    def get_split(name: str) -> DataFrame:
        return splits.filter(F.col("side") == name)

    def build_daily_features(name: str) -> DataFrame:
        return daily_features(
            materialize_spans(price_spans(get_split(name), settings.primary_shop))
        )

    # The daily grid prefers the primary shop, so both modes have the same daily rows and per-game daily models.
    train_df = build_daily_features("primary_only").filter(is_labelled())
    test_df = build_daily_features(_TEST_SPLIT)
    buckets = union_with_label(
        "train_mode", {mode: history_buckets(get_split(mode)) for mode in TRAIN_MODES}
    )
    two_stage_scored = _score_two_stage(train_df, test_df, TWO_STAGE.resized(size))
    bucketed_scored = _score_bucketed(
        train_df, test_df, buckets, BUCKETED.resized(size)
    )
    metrics_by_family = {
        "baseline": _compute_baseline_metrics(
            splits, details, baseline.BASELINE.resized(size), settings
        ),
        "two_stage": _compute_daily_metrics(
            two_stage_scored, ["app_id"], within_days, labelled_only
        ).withColumn("train_mode", F.explode(F.lit(list(TRAIN_MODES)))),
        "bucketed": _compute_daily_metrics(
            bucketed_scored, _MODE_GAME_KEYS, within_days, labelled_only
        ),
    }
    return union_with_label("model_name", metrics_by_family).select(
        "train_mode", "model_name", "app_id", F.col("n_rows").alias("n_test"), *METRICS
    )


def summarize(results: DataFrame) -> DataFrame:
    """Count the evaluated games and average each metric per training mode and model. Empty groups report 0."""

    def build_aggregates(mode: str, model: str) -> dict[str, Column]:
        in_group = (F.col("train_mode") == mode) & (F.col("model_name") == model)
        means = {
            name: zero_if_null(F.avg(F.when(in_group, F.col(name)))) for name in METRICS
        }
        return {
            "train_mode": F.lit(mode),
            "model_name": F.lit(model),
            "games_evaluated": F.count_if(in_group),
            **means,
        }

    return aggregate_to_rows(
        results,
        [
            build_aggregates(mode, model)
            for mode in TRAIN_MODES
            for model in MODEL_NAMES
        ],
    )
